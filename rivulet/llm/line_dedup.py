"""Remove passages of several lines that occur earlier in the corpus.

A rolling hash over neighbouring lines chooses the boundaries between chunks: the
least hash within every stretch of ``LEAST_BYTES`` is one. They depend on the lines
around them alone, so a repeated passage has a boundary in common with its first
copy, wherever it starts. Only lines near boundaries that occur twice travel as text.
They are compared byte by byte in overlapping pairs, which extends each match to
the end of the passage.

Pairs travel once per group of documents, however often the group holds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.llm.common import mix64, unused_names
from rivulet.llm.substring_dedup import BASE, GROUP_CHARS, MESSAGE, NO_ID, _find_shared, _received, _send
from rivulet.session import ship_package
from rivulet.sources.files import read_table

#: Least size of a repeated passage, without its line ends; shorter ones, such as closing brackets of code, stay.
LEAST_BYTES = 100

PLACE = "id long, text_key long, line long"
SHOWN = f"receiver long, sender long, {PLACE}, passage binary"
LATER = f"receiver long, {PLACE}"


def _table(rows: list[tuple], schema: str) -> pa.Table:
    types = {"long": pa.int64(), "binary": pa.binary()}
    fields = [c.split() for c in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.table([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def _texts(docs: pa.Table) -> list[bytes | None]:
    return docs.column("text").cast(pa.binary()).to_pylist()


def neighbours(text: bytes) -> tuple[list[bytes], list[int], np.ndarray]:
    """Lines of a text, which of them are not blank, and the rolling hash of each two neighbours among those."""
    lines = text.split(b"\n")
    filled = [i for i, line in enumerate(lines) if line.strip()]
    hashes = np.fromiter((xxhash.xxh64_intdigest(lines[i]) for i in filled), np.uint64, len(filled))
    return lines, filled, mix64(hashes[:-1] * BASE + hashes[1:])


def line_ends(lines: list[bytes], filled: list[int]) -> np.ndarray:
    """Bytes in the filled lines before each of them, and in all."""
    return np.cumsum([0, *(len(lines[i]) for i in filled)])


def boundaries(names: np.ndarray, ends: np.ndarray, least: int = LEAST_BYTES) -> np.ndarray:
    """Pairs with the least hash in any stretch of two or more lines that just reaches ``least`` bytes."""
    first = np.arange(len(names))
    stop = np.maximum(np.searchsorted(ends, ends[first] + least), first + 2) - 1  # one after the stretch's last pair
    first, stop = first[stop <= len(names)], stop[stop <= len(names)]
    chosen = first.copy()
    for step in range(1, int((stop - first).max(initial=1))):
        wide = np.flatnonzero(first + step < stop)
        lower = wide[names[first[wide] + step] <= names[chosen[wide]]]
        chosen[lower] = first[lower] + step
    return np.unique(chosen)


def near(chosen: np.ndarray, ends: np.ndarray, least: int = LEAST_BYTES) -> np.ndarray:
    """Pairs with fewer than ``least`` bytes between them and one of the ``chosen`` pairs."""
    low = np.minimum(np.searchsorted(ends, ends[chosen + 1] - least, "right"), chosen)
    high = np.maximum(np.searchsorted(ends, ends[chosen + 1] + least) - 1, chosen + 1)
    change = np.zeros(len(ends) + 1, np.int64)
    np.add.at(change, low, 1)
    np.add.at(change, high, -1)
    return np.flatnonzero(np.cumsum(change)[:len(ends) - 2] > 0)


class Lines:
    """Lines of one text, the pairs of neighbours among those that are not blank, and its boundaries."""

    def __init__(self, text: bytes):
        self.lines, self.filled, self.names = neighbours(text)
        self.ends = line_ends(self.lines, self.filled)
        self.chosen = boundaries(self.names, self.ends)

    def passage(self, pair: int) -> bytes:
        return b"\n".join(self.lines[self.filled[pair]:self.filled[pair + 1] + 1])


def _documents(docs: pa.Table) -> Iterator[tuple[int, int, int, Lines]]:
    """Row, id and text key of each text with several lines. The helper columns are the last three."""
    ids, keys = (docs.column(docs.num_columns - i).to_pylist() for i in (3, 2))
    for row, text in enumerate(_texts(docs)):
        if text and b"\n" in text:
            yield row, ids[row], keys[row], Lines(text)


def _ask(groups: int):
    def ask(key: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        names = [lines.names[lines.chosen] for *_, lines in _documents(docs)]
        return _send(np.unique(np.concatenate([np.zeros(0, np.uint64), *names])), None, groups, key[0].as_py())
    return ask


def _show(groups: int):
    """Send the bytes and first place of each pair near a boundary that other groups hold too."""
    def show(key: tuple[pa.Scalar, ...], docs: pa.Table, shared: pa.Table) -> pa.Table:
        first: dict[bytes, tuple] = {}
        if docs.num_rows and shared.num_rows:
            known = np.sort(_received(shared)[0])
            for _, doc, text_key, lines in _documents(docs):
                names = lines.names[lines.chosen]
                found = lines.chosen[known[np.minimum(np.searchsorted(known, names), len(known) - 1)] == names]
                for k in near(found, lines.ends).tolist():
                    passage, place = lines.passage(k), (doc, text_key, k)
                    if passage not in first or place < first[passage][1]:
                        first[passage] = int(lines.names[k]), place
        return _table([((name * groups) >> 64, key[0].as_py(), *place, passage) for passage, (name, place) in first.items()], SHOWN)
    return show


def _find_later(key: tuple[pa.Scalar, ...], shown: pa.Table) -> pa.Table:
    """Tell each sender which of its pairs have an earlier place in another group."""
    senders, *places, passages = (shown.column(c).to_pylist() for c in ("sender", "id", "text_key", "line", "passage"))
    places = list(zip(*places, strict=True))
    first: dict[bytes, tuple] = {}
    for place, passage in zip(places, passages, strict=True):
        first[passage] = min(first.get(passage, place), place)
    return _table([(s, *place) for s, place, passage in zip(senders, places, passages, strict=True) if first[passage] < place], LATER)


def _runs(numbers: list[int]) -> list[tuple[int, int]]:
    """First and last of each run of consecutive ``numbers``."""
    at = np.array(numbers, np.int64)
    cut = np.flatnonzero(np.diff(at) != 1)
    return list(zip(at[np.append(0, cut + 1)].tolist(), at[np.append(cut, len(at) - 1)].tolist(), strict=True)) if numbers else []


def _remove(schema: StructType):
    def remove(key: tuple[pa.Scalar, ...], docs: pa.Table, later: pa.Table) -> pa.Table:
        elsewhere = set(zip(*(later.column(c).to_pylist() for c in ("id", "text_key", "line")), strict=True)) if later.num_rows else set()
        texts_of = list(_documents(docs))
        first: dict[bytes, tuple] = {}
        for _, doc, text_key, lines in texts_of:
            for k in range(len(lines.names)):
                passage, place = lines.passage(k), (doc, text_key, k)
                first[passage] = min(first.get(passage, place), place)
        gone: dict[int, set[int]] = {}
        for row, doc, text_key, lines in texts_of:
            starts = [first[lines.passage(k)] for k in range(len(lines.names))]
            # Within a document, a pair that overlaps its first place is no second copy.
            repeated = [k for k, start in enumerate(starts) if start in elsewhere or start[:2] != (doc, text_key) or k - start[2] > 1]
            for begin, end in _runs(repeated):
                if lines.ends[end + 2] - lines.ends[begin] >= LEAST_BYTES:
                    gone.setdefault(row, set()).update(range(lines.filled[begin], lines.filled[end + 1] + 1))
        texts = _texts(docs)
        sizes = [0 if t is None else t.count(b"\n") + 1 for t in texts]
        for row, drop in gone.items():
            texts[row] = b"\n".join(line for i, line in enumerate(texts[row].split(b"\n")) if i not in drop)
        new = {"text": pa.array(texts, pa.binary()).view(pa.string()), "n_lines": pa.array(sizes, pa.int32()),
               "n_removed": pa.array([len(gone.get(row, ())) for row in range(len(texts))], pa.int32())}
        return pa.table({c: new[c] if c in new else docs.column(c) for c in schema.names})
    return remove


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and others) without passages that occur earlier, plus two counts.

    A passage has two or more lines and ``LEAST_BYTES`` or more; each of its lines
    stands next to the same neighbour earlier. Every passage that an earlier
    document holds as a whole goes. Earlier means a smaller doc_id (null ids last), then an earlier line; places
    are those of the input. Blank lines do not count as lines of a passage, but go
    with it when they stand inside. Columns ``n_lines`` and ``n_removed`` are
    added, replacing any of these names. A null text stays null with 0 lines; a
    line that is repeated without a neighbour stays; rows equal in doc_id and text
    count as one document and are treated alike. ``n_chars``, if present, follows
    the new text.
    """
    ship_package(docs.sparkSession)
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    docs = docs.select(*columns)
    schema = StructType(list(docs.schema)).add("n_lines", "integer").add("n_removed", "integer")
    groups = 1 + (docs.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0) // GROUP_CHARS
    doc, text_key, group = unused_names(columns, "doc", "text_key", "group")
    by_group = (docs.withColumn(doc, F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))).withColumn(text_key, F.xxhash64("text"))
                .withColumn(group, F.pmod(F.xxhash64(doc, text_key), F.lit(groups))).groupBy(group))
    shared = by_group.applyInArrow(_ask(groups), MESSAGE).groupBy("receiver").applyInArrow(_find_shared, MESSAGE)
    later = (by_group.cogroup(shared.groupBy("receiver")).applyInArrow(_show(groups), SHOWN)
             .groupBy("receiver").applyInArrow(_find_later, LATER))
    out = by_group.cogroup(later.groupBy("receiver")).applyInArrow(_remove(schema), schema)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in columns else out


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without multi-line passages that an earlier document holds."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))
