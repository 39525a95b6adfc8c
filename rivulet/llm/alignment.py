"""Align the tokens of two tokenizers and count which of them stand for the same text.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte,
the text can be divided. The search takes a stretch, looks by bisection for the
shared end nearest to its middle, and goes on with both halves; a stretch without
a shared end inside is one group. All stretches of a batch of texts take each
step together. Within a group, every token of the first tokenizer is linked to
every token of the second.

Link counts cover the whole corpus. Each part of the documents reports its pairs
once and gets back the totals of these pairs, so the table of all pairs may be
larger than any machine.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.llm.common import slices
from rivulet.llm.token_counts import PIECES
from rivulet.session import ship_package, store
from rivulet.sources.files import read_table

BYTE_LEVEL, PIECE_LEVEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Distinct pairs of all documents in one part, links formed at a time, and tokens of the texts worked on at a time.
PART_PAIRS, LINKS, TOKENS = 2_000_000, 1 << 20, 1 << 18
COLUMNS = ["a_ids", "b_ids", "a_ends", "b_ends"]
ALIGNED = ", ".join(f"{c} array<int>" for c in COLUMNS)
#: The id of the first tokenizer stands in the upper half of a pair, that of the second in the lower one.
PAIRS = "n_links long, pairs array<long>, times array<int>"
SUMMARY = f"n_a long, n_b long, n_groups long, groups_sha256 string, {PAIRS}"


class ByteLevel:
    """A byte-level BPE vocabulary whose ids follow the order of its merges."""

    def __init__(self, vocabulary: bytes):
        import tiktoken
        # Printable Latin-1 characters stand for their own bytes, and those from 256 on for the other bytes in order.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in own]
        byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}
        content = json.loads(vocabulary)
        special = {t["content"] for t in content.get("added_tokens", ())}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + t) for t in texts]


class PieceLevel:
    """A piece vocabulary that puts a space before each text and writes unknown characters as bytes."""

    def __init__(self, model: bytes):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(self.model.id_to_piece(list(range(self.model.get_piece_size()))))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def shared_ends(a: np.ndarray, b: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Positions in ``a`` of the token ends that ``b`` has too; both hold rising byte offsets from 0.

    ``known`` are positions of shared ends at which the search may start, such
    as the ends of texts; the last end must be among them.
    """
    low, high = np.concatenate([[0], known[:-1]]), known
    found = [low[:1]]
    while len(low):
        single = high - low == 1
        found.append(high[single])
        low, high = low[~single], high[~single]
        middle = (low + high) // 2
        cut = _leap(a, b, middle, up=True)
        none = cut == high
        cut[none] = _leap(a, b, middle[none] - 1, up=False)
        found.append(high[none])  # nothing is shared between the cut and this end
        left = cut > low
        low, high = np.concatenate([low[left], cut[~none]]), np.concatenate([cut[left], high[~none]])
    return np.sort(np.concatenate(found))


def _leap(a: np.ndarray, b: np.ndarray, start: np.ndarray, up: bool) -> np.ndarray:
    """For each position in ``a`` the next one (or the one before, unless ``up``) whose end ``b`` has too, itself included."""
    at, open_ = start.copy(), np.arange(len(start))
    side, step = ("left", 0) if up else ("right", -1)
    while len(open_):
        ends = a[at[open_]]
        near = b[np.searchsorted(b, ends, side) + step]
        open_, near = open_[near != ends], near[near != ends]
        at[open_] = np.searchsorted(a, near, side) + step
    return at


def _lists(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and offsets of a column of lists without nulls."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    offsets = column.offsets.to_numpy()
    return column.flatten().to_numpy(), offsets - offsets[0]


def _list_array(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


class Aligner:
    """Tokenizes texts both ways and finds their groups."""

    def __init__(self, first: ByteLevel, second: PieceLevel):
        self.sides = first, second
        self.sizes = [np.array([len(t) for t in side.tokens], np.int64) for side in self.sides]

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """Ids of both sides per text, and per group the number of the text's tokens up to its end."""
        wanted = [b" " + t.encode() if t else b"" for t in texts]
        ids = []
        for side in self.sides:
            filled = iter(side.encode([t for t in texts if t]))
            ids.append([next(filled) if t else [] for t in texts])
        for row, want in enumerate(wanted):
            if any(b"".join(map(side.tokens.__getitem__, own[row])) != want for side, own in zip(self.sides, ids, strict=True)):
                ids[0][row] = ids[1][row] = []
        flat = [np.fromiter(chain.from_iterable(own), np.int64, sum(map(len, own))) for own in ids]
        starts = [np.concatenate([[0], np.cumsum([len(row) for row in own])]).astype(np.int64) for own in ids]
        ends = [np.concatenate([[0], np.cumsum(sizes[own])]) for sizes, own in zip(self.sizes, flat, strict=True)]
        texts_end = np.unique(starts[0])[1:]
        at = shared_ends(*ends, texts_end) if len(texts_end) else np.zeros(1, np.int64)
        cuts = at, np.searchsorted(ends[1], ends[0][at])
        row = np.searchsorted(starts[0], cuts[0][1:], "left") - 1  # the text in which a group ends
        groups = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts)))])
        return ([_list_array(own, start, pa.int32()) for own, start in zip(flat, starts, strict=True)]
                + [_list_array(cut[1:] - start[row], groups, pa.int32()) for cut, start in zip(cuts, starts, strict=True)])


def _map_aligned(docs: DataFrame, files: tuple[str, str], kept: list[str], schema: str, work: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Columns ``kept`` of ``docs`` and those that ``work`` makes of its aligned texts, stretch by stretch."""
    spark = docs.sparkSession
    ship_package(spark)
    contents = []
    for path in files:
        with open(path, "rb") as f:
            contents.append(f.read())
    vocabularies = spark.sparkContext.broadcast(contents)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteLevel(vocabularies.value[0]), PieceLevel(vocabularies.value[1]))
        for batch in batches:
            for at, texts in slices(batch.column(len(kept)).to_pylist()):
                made = work(pa.StructArray.from_arrays(aligner.align(texts), COLUMNS))
                rows = batch.slice(at, len(texts)).columns[:len(kept)]
                yield pa.RecordBatch.from_arrays([*rows, *made.flatten()], [*kept, *[f.name for f in made.type]])
    rows = docs.select(*kept, F.col("text").alias("_text"))
    return rows.mapInArrow(align, StructType([*rows.schema[:-1], *StructType.fromDDL(schema)]))


def align_tokens(docs: DataFrame, byte_level: str, piece_level: str) -> DataFrame:
    """``docs`` with the token ids of its column ``text`` by two tokenizers and their groups.

    The arguments are paths of vocabulary files, read on the driver. Group ``i`` holds the tokens
    from ``a_ends[i - 1]`` up to ``a_ends[i]`` of ``a_ids``, and likewise for ``b``. Texts that are null or
    empty, or that a tokenizer does not keep byte by byte, have no tokens. Columns
    that bear one of the four new names are replaced; repeated rows are treated alike.
    """
    return _map_aligned(docs, (byte_level, piece_level), [c for c in docs.columns if c not in COLUMNS], ALIGNED, lambda aligned: aligned)


def _text_of_groups(aligned: pa.Array) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Ids and group borders of both sides, each over all texts, and the text (row) of every group."""
    sides = []
    for ids, ends in (("a_ids", "a_ends"), ("b_ids", "b_ends")):
        values, starts = _lists(aligned.field(ids))
        ends, groups = _lists(aligned.field(ends))
        row = np.repeat(np.arange(len(aligned)), np.diff(groups))
        sides.append((values, np.concatenate([[0], ends + starts[row]]).astype(np.int64)))
    return sides, row


def _in_slices(work: Callable[[pa.Array], pa.Array], aligned: pa.Array) -> pa.Array:
    """Apply ``work`` to stretches of texts with about TOKENS tokens each."""
    starts = _lists(aligned.field("a_ids"))[1]
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, starts[-1] + 1, TOKENS)), [0, len(aligned)]))
    parts = [work(aligned.slice(i, j - i)) for i, j in zip(cuts.tolist(), cuts[1:].tolist(), strict=False)]
    return pa.concat_arrays(parts or [work(aligned)])


def link_pairs(aligned: pa.Array) -> pa.Array:
    """The distinct id pairs linked in each text, rising, and how often each is linked there."""
    return _in_slices(_link_pairs, aligned)


def _link_pairs(aligned: pa.Array) -> pa.Array:
    ((a_ids, a_cuts), (b_ids, b_cuts)), row = _text_of_groups(aligned)
    group = np.repeat(np.arange(len(row)), np.diff(a_cuts))  # of every token of the first side
    partners = np.diff(b_cuts)[group]
    text, total = row[group], np.concatenate([[0], np.cumsum(partners)])
    keys, times = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
    at = 0
    while at < len(group):  # tokens with about LINKS links together
        end = max(at + 1, int(np.searchsorted(total, total[at] + LINKS, "right")) - 1)
        n = partners[at:end]
        b = np.arange(total[end] - total[at]) + np.repeat(b_cuts[group[at:end]] - (total[at:end] - total[at]), n)
        pair = np.repeat(a_ids[at:end].astype(np.int64) << 32, n) | b_ids[b]
        keys, times = _summed(np.concatenate([keys, np.stack([np.repeat(text[at:end], n), pair], axis=1)]),
                              np.concatenate([times, np.ones(len(b), np.int64)]))
        at = end
    found = np.concatenate([[0], np.cumsum(np.bincount(keys[:, 0], minlength=len(aligned)))])
    sums = np.concatenate([[0], np.cumsum(times)])[found]
    return pa.StructArray.from_arrays([pa.array(np.diff(sums)), _list_array(keys[:, 1], found, pa.int64()),
                                       _list_array(times, found, pa.int32())], ["n_links", "pairs", "times"])


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ``keys``, sorted, with the sum of their ``times``."""
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(keys, axis=0) != 0).any(axis=1)])[:len(keys)])
    return keys[first], np.add.reduceat(times, first) if len(first) else times


@cache
def _marked_numbers(limit: int) -> list[str]:
    """Every number below ``limit`` in decimal, followed by each of the three separators."""
    return [f"{n}{mark}" for n in range(limit) for mark in ",|;"]


def group_digests(aligned: pa.Array) -> pa.Array:
    """SHA-256 (hex) of each text's groups, written ``a1,a2|b1;a3|b2``; an empty string without tokens."""
    return _in_slices(_group_digests, aligned)


def _group_digests(aligned: pa.Array) -> pa.Array:
    ((a_ids, a_cuts), (b_ids, b_cuts)), row = _text_of_groups(aligned)
    # Tokens in writing order: each goes behind the tokens of both sides that stand before it.
    size = np.diff(a_cuts), np.diff(b_cuts)
    a_at = np.arange(len(a_ids)) + np.repeat(b_cuts[:-1], size[0])
    b_at = np.arange(len(b_ids)) + np.repeat(a_cuts[1:], size[1])
    ids, mark = np.empty(len(a_ids) + len(b_ids), np.int64), np.zeros(len(a_ids) + len(b_ids), np.int64)
    ids[a_at], ids[b_at] = a_ids, b_ids
    mark[a_at[a_cuts[1:] - 1]], mark[b_at[b_cuts[1:] - 1]] = 1, 2
    words = _marked_numbers(1 << int(ids.max(initial=0)).bit_length())
    written = np.concatenate([[0], np.cumsum(np.bincount(np.repeat(row, size[0] + size[1]), minlength=len(aligned)))]).tolist()
    place = (ids * 3 + mark).tolist()
    return pa.array([sha256("".join(map(words.__getitem__, place[i:j]))[:-1].encode()).hexdigest() if i < j else ""
                     for i, j in zip(written, written[1:], strict=False)])


def summarize(aligned: pa.Array) -> pa.Array:
    """Numbers of tokens and groups, the groups' digest and the linked pairs of each text."""
    numbers = [pa.array(np.diff(_lists(aligned.field(c))[1]).astype(np.int64)) for c in ("a_ids", "b_ids", "a_ends")]
    return pa.StructArray.from_arrays([*numbers, group_digests(aligned), *link_pairs(aligned).flatten()],
                                      ["n_a", "n_b", "n_groups", "groups_sha256", "n_links", "pairs", "times"])


def _report(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
    """How many texts of a part hold each pair."""
    pair, n = np.unique(_lists(texts.column("pairs"))[0], return_counts=True)
    return pa.table({"part": pa.array(np.full(len(pair), key[0].as_py())), "pair": pa.array(pair), "n": pa.array(n)})


def _weigh(names: list[str]) -> Callable:
    def weigh(key: tuple[pa.Scalar, ...], texts: pa.Table, totals: pa.Table) -> pa.Table:
        pairs, starts = _lists(texts.column("pairs"))
        times = _lists(texts.column("times"))[0].astype(np.int64)
        totals = totals.sort_by("pair")
        at = np.searchsorted(totals.column("pair").to_numpy(), pairs)
        sums = []
        for column in ("best", "total"):
            weighed = times * totals.column(column).to_numpy()[at].astype(np.int64)
            sums.append(pa.array(np.diff(np.concatenate([[0], np.cumsum(weighed)])[starts])))
        return pa.table({"n_best": sums[0], "count_sum": sums[1]} | {c: texts.column(c) for c in names}).select([*names, "n_best", "count_sum"])
    return weigh


def with_link_counts(texts: DataFrame, part_pairs: int = PART_PAIRS) -> DataFrame:
    """``texts`` (columns of ``link_pairs`` and others) with ``n_best`` and ``count_sum`` instead of the pairs.

    A pair's count is the number of texts that hold it. ``count_sum`` adds it up
    over a text's links; ``n_best`` counts the links whose pair has the highest
    count of all pairs with the same first id, ties included.
    """
    texts = store(texts.withColumn("_row", F.monotonically_increasing_id()), "linked-texts")
    parts = 1 + (texts.agg(F.sum(F.size("pairs").cast("long"))).first()[0] or 0) // part_pairs
    dealt = texts.withColumn("_part", F.pmod(F.xxhash64("_row"), F.lit(parts)))
    reports = store(dealt.select("_part", "pairs").groupBy("_part").applyInArrow(_report, "part long, pair long, n long"), "link-reports")
    first = F.shiftright("pair", 32).alias("first")
    counts = store(reports.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("first", first), "link-counts")
    highest = counts.groupBy("first").agg(F.max("total").alias("highest"))
    totals = counts.join(highest, "first").select("pair", "total", (F.col("total") == F.col("highest")).cast("int").alias("best"))
    kept = [f for f in texts.schema if f.name not in ("pairs", "times", "_row")]
    schema = StructType(list(kept)).add("n_best", "long").add("count_sum", "long")
    return dealt.groupBy("_part").cogroup(reports.drop("n").join(totals, "pair").groupBy("part")).applyInArrow(
        _weigh([f.name for f in kept]), schema)


def count_links(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Groups and links between the tokens of two vocabularies, for every document.

    ``tokenizers`` is the folder of vocabulary files, by default the one named by
    the environment variable TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, BYTE_LEVEL), os.path.join(folder, PIECE_LEVEL)
    linked = _map_aligned(read_table(spark, data_dir, "documents"), files, ["doc_id"], SUMMARY, summarize)
    return with_link_counts(linked).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
