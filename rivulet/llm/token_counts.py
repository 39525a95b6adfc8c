"""Token counts that follow edits without encoding whole texts again.

A tokenizer first splits a text into pieces that it encodes one by one. Pieces
are grouped into the leaves of a tree of token sums. An edit re-encodes the
leaves that it touches and a little context, up to the first piece that starts
where one started before; beyond it nothing can change. Then only the sums above
these leaves are updated.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import ship_package
from rivulet.sources.files import read_table

#: Pieces per leaf, and characters between an edit and the piece at which encoding resumes.
LEAF_PIECES, CONTEXT = 32, 4
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: How the byte-level vocabularies split texts.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: An address starts where a run of its characters does, so that long words are read once.
EMAIL = regex.compile(r"(?:(?<![\w.+-])|\G)[\w.+-]++@[\w-]+(?:\.[\w-]+)+")
SECRET = regex.compile(r"[0-9a-f]{32,}|\d{12,}")


class PieceCounts(dict):
    """Number of tokens of each piece, encoded once; forgets all when it holds too many."""

    def __init__(self, vocabulary: bytes, limit: int = 500_000):
        super().__init__()
        import tiktoken
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("pieces", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.pattern, self.limit = regex.compile(PIECES), limit

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        found = self[piece] = len(self.encoding.encode_ordinary(piece))
        return found


class TokenTree:
    """Token counts of a text, summed over a binary tree whose leaves are stretches of pieces."""

    def __init__(self, text: str, counts: PieceCounts, leaf_pieces: int = LEAF_PIECES):
        self.text, self.counts, self.encoded = text, counts, 0
        pieces = counts.pattern.findall(text)
        first = np.arange(0, max(len(pieces), 1), leaf_pieces)
        tokens = np.fromiter(map(counts.__getitem__, pieces), np.int64, len(pieces))
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.starts = [0, *np.cumsum(np.add.reduceat(sizes, first)).tolist()] if pieces else [0, 0]
        self.levels = [np.add.reduceat(tokens, first).tolist() if pieces else [0]]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append([sum(below[i:i + 2]) for i in range(0, len(below), 2)])

    @property
    def total(self) -> int:
        return self.levels[-1][0]

    def replace(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end`` by ``new``."""
        grown = len(new) - (end - start)
        self.text = self.text[:start] + new + self.text[end:]
        first = bisect_right(self.starts, start) - 1
        while first > 0 and not (start - self.starts[first] >= CONTEXT and self.text[self.starts[first]:start].strip()):
            first -= 1
        first = max(min(first, len(self.levels[0]) - 1), 0)
        last = bisect_left(self.starts, end, first + 1)  # first old border that the edit leaves in place
        ends = {border + grown: i for i, border in enumerate(self.starts[last:], last)}
        at, tokens, stop = self.starts[first], 0, len(self.starts) - 1
        for match in self.counts.pattern.finditer(self.text, at):
            if match.start() in ends and match.start() >= start + len(new) and ends[match.start()] > first:
                stop = ends[match.start()]
                break
            tokens += self.counts[match.group()]
            at = match.end()
        self.encoded += at - self.starts[first]
        # The first leaf takes the whole stretch; the others that were read again are left empty.
        self.starts = (self.starts[:first + 1] + [self.starts[stop] + grown] * (stop - first - 1)
                       + [s + grown for s in self.starts[stop:]])
        self._update(range(first, stop), tokens)

    def _update(self, leaves: range, tokens: int) -> None:
        for leaf in leaves:
            self.levels[0][leaf] = tokens if leaf == leaves.start else 0
        low, high = leaves.start, leaves.stop - 1
        for below, level in zip(self.levels, self.levels[1:], strict=False):
            low, high = low // 2, high // 2
            for i in range(low, high + 1):
                level[i] = sum(below[2 * i:2 * i + 2])


def private_spans(text: str | None) -> list[tuple[int, int, str]]:
    """Places of mail addresses, long numbers and keys in a text, with what replaces them."""
    found, at = [], text.find("@") if text else -1
    while at >= 0:
        begin, end = at, at
        while begin and not text[begin - 1].isspace():
            begin -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        found += [(m.start(), m.end(), "<mail>") for m in EMAIL.finditer(text, begin, end)]
        at = text.find("@", end)
    found += [(m.start(), m.end(), "<secret>") for m in SECRET.finditer(text or "")]
    spans: list[tuple[int, int, str]] = []
    for span in sorted(found):
        if not spans or span[0] >= spans[-1][1]:
            spans.append(span)
    return spans


def redactions(text: Column) -> Column:
    """Edits that mask private data: an array of (first, last, new), in text order."""
    def edits(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("new", pa.string())]))
        return pa.array([[{"first": a, "last": b, "new": new} for a, b, new in private_spans(t)] for t in texts.to_pylist()], kind)
    return F.arrow_udf(edits, "array<struct<first:int,last:int,new:string>>")(text)


def count_tokens(docs: DataFrame, vocabulary: str, edits: str = "edits") -> DataFrame:
    """``docs`` (text and ``edits``) with a struct ``_tokens``: ``before`` and ``after`` all edits, and ``encoded_again``.

    ``vocabulary`` is the path of a rank file, read on the driver. ``edits`` is an
    array of (first, last, new) on the original text, in order and apart from each
    other: the characters from ``first`` up to ``last`` become ``new``. Null texts and empty ones
    have no tokens; a null array means no edits. ``encoded_again`` counts the characters read again.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    loaded: list[PieceCounts] = []

    def tokens(texts: pa.Array, changes: pa.Array) -> pa.Array:
        if not loaded:
            loaded.append(PieceCounts(ranks.value))
        rows = []
        for at in range(0, len(texts), 256):
            for text, edited in zip(texts.slice(at, 256).to_pylist(), changes.slice(at, 256).to_pylist(), strict=True):
                tree = TokenTree(text or "", loaded[0])
                before = tree.total
                for edit in reversed(edited or ()):  # from the end, so that earlier places stay right
                    tree.replace(edit["first"], edit["last"], edit["new"] or "")
                rows.append((before, tree.total, tree.encoded))
        columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 3
        return pa.StructArray.from_arrays(columns, ["before", "after", "encoded_again"])
    return docs.withColumn("_tokens", F.arrow_udf(tokens, "before long, after long, encoded_again long")("text", edits))


def count_redacted(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document before and after mail addresses, long numbers and keys are masked.

    ``tokenizers`` is the folder of vocabulary files, by default the one named by
    the environment variable TOKENIZER_DIR.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("edits", redactions(F.col("text")))
    counted = count_tokens(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return counted.select("doc_id", F.size("edits").alias("n_edits"), F.col("_tokens.before").alias("n_tokens"),
                          F.col("_tokens.after").alias("n_tokens_masked"), F.col("_tokens.encoded_again").alias("chars_encoded_again"))
