"""Document fingerprints by winnowing, computed by Spark's own functions.

Every stretch of GRAM characters has a rolling hash, mixed from the hashes of its
two halves; as the stretch moves on, the hash of its second half serves again as
that of a first half. Of every WINDOW neighbouring hashes the least is chosen,
the rightmost of equal ones. Chosen hashes keep their places.

Two texts that share GRAM + WINDOW - 1 characters in a row share a chosen hash,
wherever the characters stand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.sources.files import read_table

GRAM, WINDOW = 16, 32
#: Places of a text that are worked on at a time (4,096); they take the lowest bits of a chosen value.
PLACE_BITS = 12
PLACES = 1 << PLACE_BITS
#: Text that one window of neighbouring documents should hold, and quantiles of ids that divide them.
STRETCH_BYTES, QUANTILES = 16 << 20, 200


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _grams(piece: Column, gram: int) -> Column:
    """Hash of every stretch of ``gram`` characters, with its place in the lowest bits, counted back from the last possible one.

    So the rightmost of equal hashes has the least value.
    """
    half = (gram + 1) // 2
    four = lambda codes: F.sequence(F.lit(1), F.octet_length(codes) - 4 * half + 1, F.lit(4))  # bytes per character
    halves = _let(F.encode(piece, "UTF-32"), lambda codes: F.transform(four(codes), lambda i: F.xxhash64(F.substring(codes, i, F.lit(4 * half)))))

    def mix(all_: Column) -> Column:
        # The bits below a hash are all set, so taking the place off them leaves its distance from the last one.
        return F.transform(F.slice(all_, F.lit(1), F.size(all_) - (gram - half)),
                           lambda first, i: F.xxhash64(first, F.get(all_, i + (gram - half))).bitwiseOR(F.lit(PLACES - 1).cast("long")) - i)
    return _let(halves, mix)


def _least(values: Column, window: int) -> Column:
    """The least of every ``window`` neighbours, from the least ones of ever longer stretches."""
    def grow(least: Column, reached: int) -> Column:
        if reached == window:
            return F.slice(least, F.lit(1), F.size(least) - (window - 1))
        step = min(reached, window - reached)
        return _let(F.transform(least, lambda x, i: F.least(x, F.get(least, i + step))), lambda longer: grow(longer, reached + step))
    return grow(values, 1)


def _chosen(piece: Column, gram: int, window: int) -> Column:
    """The least values of all windows of a piece, without repeats; a shorter piece is one window."""
    return _let(_grams(piece, gram), lambda v: F.when(F.size(v) < window, F.array(F.array_min(v))).otherwise(F.array_distinct(_least(v, window))))


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Chosen hashes of a text and their places: a struct of two arrays, ``hashes`` and ``places``, by rising place.

    Places count characters from 0. A text of fewer than ``gram`` characters counts
    as one stretch, a text of fewer than ``window`` stretches as one window; a null
    or empty text has no hashes. ``gram`` is 2 or more. Long texts are worked on in overlapping pieces,
    so that only the chosen hashes of a whole text are held at once.
    """
    step, least = PLACES - window + 1, gram + window - 1
    # Every piece starts ``step`` characters after the one before and holds all windows that start in between.
    pieces = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{least},{PLACES + gram - 1}}})).{{1,{step}}}"), F.lit(1))
    length = F.length(text)
    chosen = F.transform(F.when(length < least, F.array(text)).otherwise(pieces), lambda piece, n: F.transform(
        _chosen(piece, gram, window), lambda v: F.struct(
            F.shiftrightunsigned(v, PLACE_BITS).alias("hash"),
            (n * step + PLACES - 1 - v.bitwiseAND(F.lit(PLACES - 1).cast("long"))).cast("int").alias("place"))))
    # The window across a border of pieces may choose the same place again, right behind the first time.
    found = _let(F.flatten(chosen), lambda all_: F.filter(all_, lambda x, i: (i == 0) | (x["place"] != F.get(all_, i - 1)["place"])))
    whole = F.struct(F.array(F.shiftrightunsigned(F.xxhash64(text), PLACE_BITS)).alias("hashes"), F.array(F.lit(0)).alias("places"))
    none = F.struct(F.array().cast("array<long>").alias("hashes"), F.array().cast("array<int>").alias("places"))
    return (F.when(F.coalesce(length, F.lit(0)) == 0, none).when(length < gram, whole).otherwise(
        _let(found, lambda f: F.struct(f["hash"].alias("hashes"), f["place"].alias("places")))))


def rewinnow(chosen: Column, text: Column, same: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Fingerprint of a text whose first ``same`` characters are those of a text with the fingerprint ``chosen``.

    Only windows that reach beyond these characters are searched again, and one
    before them. Windows choose rising places, so all that was chosen before its place stays.
    """
    start = F.greatest(same - (gram + window - 1), F.lit(0))

    def join(new: Column) -> Column:
        first = F.get(new["places"], F.lit(0)) + start
        kept = F.when(start == 0, F.lit(0)).otherwise(F.size(F.filter(chosen["places"], lambda p: p < first)))
        return F.struct(F.concat(F.slice(chosen["hashes"], F.lit(1), kept), new["hashes"]).alias("hashes"),
                        F.concat(F.slice(chosen["places"], F.lit(1), kept), F.transform(new["places"], lambda p: p + start)).alias("places"))
    return _let(winnow(F.substring(text, start + 1, F.length(text)), gram, window), join)


def as_text(chosen: Column) -> Column:
    """A fingerprint as text: ``hash@place`` for every chosen hash, in hexadecimal and decimal digits."""
    return F.array_join(F.zip_with(chosen["hashes"], chosen["places"], lambda h, p: F.concat(F.hex(h), F.lit("@"), p.cast("string"))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct hashes of two fingerprints that both have; two empty ones are alike."""
    common, either = F.size(F.array_intersect(a["hashes"], b["hashes"])), F.size(F.array_union(a["hashes"], b["hashes"]))
    return F.when(either == 0, F.lit(1.0)).otherwise(common / either)


def with_next(docs: DataFrame, key: str, columns: list[str], size: Column) -> DataFrame:
    """``docs`` with a struct ``_next``: ``columns`` of the document that follows by ``key``; the first follows the last.

    ``key`` is a whole number; nulls come first and rows with equal keys follow each other by the hash of ``columns``.
    ``size`` is what a row weighs in bytes. Rows are cut into stretches of neighbouring keys, each
    small enough for one task; the first row of a stretch also stands at the end
    of the one before.
    """
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    shares = F.array(*[F.lit(i / QUANTILES) for i in range(QUANTILES + 1)])
    total, borders = docs.agg(F.sum(size), F.percentile_approx(order, shares, 50 * QUANTILES)).first()
    if total is None:
        return docs.withColumn("_next", F.struct(*columns))
    # Quantiles divide the rows evenly; large tables are divided further by even steps between two quantiles.
    parts = 1 + total // (STRETCH_BYTES * QUANTILES)
    limits = F.array(*[F.lit(b).cast("long") for b in borders])
    cell = F.greatest(F.size(F.filter(limits, lambda b: b <= order)), F.lit(1))
    low, high = (F.get(limits, cell - 1 + i).cast("double") for i in (0, 1))
    part = F.coalesce(F.floor(parts * (order.cast("double") - low) / F.nullif(high - low, F.lit(0.0))), F.lit(0))
    stretch = cell.cast("long") * parts + F.greatest(F.least(part, F.lit(parts - 1)), F.lit(0))
    dealt = docs.select(F.struct(*[c for c in docs.columns if c != "_next"]).alias("row"), order.alias("_order"), stretch.alias("_stretch"),
                        F.xxhash64(*columns).alias("_tie"))
    starts = dealt.groupBy("_stretch").agg(F.min("_order").alias("_order"))
    by_start = Window.orderBy("_stretch")
    # One row per stretch: small enough to send to every task.
    guests = starts.select("_order", F.coalesce(F.lag("_stretch").over(by_start), F.max("_stretch").over(Window.partitionBy())).alias("_before"))
    seats = F.array_compact(F.array(F.struct(F.lit(False).alias("guest"), F.col("_stretch").alias("at")),
                                    F.when(F.col("_before").isNotNull(), F.struct(F.lit(True).alias("guest"), F.col("_before").alias("at")))))
    seated = dealt.join(F.broadcast(guests), "_order", "left").withColumn("_seat", F.explode(seats))
    row = Window.partitionBy("_seat.at").orderBy("_seat.guest", "_order", "_tie")
    return (seated.withColumn("_after", F.lead("row").over(row)).where("not _seat.guest")
            .select("row.*", F.struct(*[F.col("_after")[c].alias(c) for c in columns]).alias("_next")))


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of the document with its last quarter overwritten by the start of the next.

    ``near_edited`` and ``near_next`` tell how much the fingerprint has in common with the
    edited text's and with the next document's.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    chosen = with_next(docs.withColumn("chosen", winnow(F.col("text"))), "doc_id", ["text", "chosen"], F.octet_length("text"))
    length = F.length("text")
    tail = F.floor(length / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), length - tail), F.substring(F.col("_next.text"), F.lit(1), tail))
    both = (chosen.select("doc_id", length.cast("long").alias("n_chars"), (length - tail).alias("same"), "chosen", F.col("_next.chosen").alias("next"), edited.alias("edited"))
            .withColumn("edited_chosen", rewinnow(F.col("chosen"), F.col("edited"), F.col("same"))))
    return both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("chosen")).alias("fingerprint"),
                       as_text(F.col("edited_chosen")).alias("edited_fingerprint"), likeness(F.col("chosen"), F.col("edited_chosen")).alias("near_edited"),
                       likeness(F.col("chosen"), F.col("next")).alias("near_next"))
