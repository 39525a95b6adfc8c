"""Score documents for toxicity, also where the wording is disguised.

Disguised words (``1d10t``, ``i d i o t``, ``idiooot``) are read as noisy copies of
plain ones: each character may stand for several letters, and a Viterbi search
over these choices finds the likeliest spelling under a character model
of the corpus. Where letters stand apart, a second search also finds where words
begin, from the words of the labelled documents. Restored words are weighed by how often toxic and other
documents use them and words with the same beginning.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.logistic import fit_rows
from rivulet.session import ship_package, store
from rivulet.sources.files import read_table

#: Letters that a disguising character may stand for; "" means that it was put in between.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
              "!": "i", "|": "il", "+": "t", "*": "aeiou", ".": ("",), "-": ("",), "_": ("",), "'": ("",)}
#: Log-probability that a writer replaces, repeats or inserts a character.
CHANGE = -1.5
#: Most characters, with those put in between, that one word of letters standing apart may have.
LONGEST = 40
#: Lengths of word beginnings that have weights of their own, besides whole words.
BEGINNINGS = (4, 5, 6, 7)
#: Prior documents behind each word's share, and the least weight worth keeping.
PRIOR, MIN_WEIGHT = 2.0, 1.0

SYMBOLS = 64
_CODE = np.array([0 if c < 33 else 1 + (c | 32) - 97 if chr(c).isascii() and chr(c).isalpha() else 27 if 48 <= c <= 57
                  else 29 + (c & 31) if c >= 128 else 28 for c in range(256)], np.int64)

STRETCHED, LETTER, SIGN = re.compile(r"(.)\1\1"), re.compile(r"[^\W\d_]"), re.compile(r"[\d@$!|+*._-]")
SPACED = re.compile(r"(?<!\S)[^\w\s]*?(\S(?:\s\S)+)[^\w\s]*(?!\S)")
INNER = re.compile(r"[\w@$|+*]")
#: Common punctuation around words; none of it may stand for a letter there.
EDGES = ".,;:!?\"'()[]-"
#: Most tokens that a task remembers at a time.
REMEMBERED = 300_000
#: Runs of scripts that put no spaces between words (Thai to Khmer, kana, Chinese), and the lengths of the pieces read from them.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]{2,}")
PIECES = (2, 3)


@lru_cache(maxsize=4096)
def _classes(letters: str) -> tuple[int, ...]:
    """Character classes of the bytes of some letters."""
    return tuple(_CODE[np.frombuffer(letters.encode("utf-8", "surrogatepass"), np.uint8)].tolist())


def looks_disguised(token: str) -> bool:
    """Whether characters are stretched, or letters stand beside signs that may replace or part them."""
    letter = LETTER.search(token)
    return bool(STRETCHED.search(token) or letter and (SIGN.search(token) or token.rfind("'") > letter.start()))


def without_edges(token: str) -> str:
    """A token without the punctuation before and after it."""
    first, last = INNER.search(token), INNER.search(token[::-1])
    return token[first.start():len(token) - last.start()] if first and last else ""


def _triples(batches):
    """Counts of neighbouring character classes, summed over everything a task reads."""
    counts = np.zeros(SYMBOLS ** 3, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            text = "\n".join(t for t in batch.column(0).slice(at, 256).to_pylist() if t)
            code = _CODE[np.frombuffer(f"\n{text}\n".encode("utf-8", "surrogatepass"), np.uint8)]
            if len(code) > 2:
                counts += np.bincount((code[:-2] * SYMBOLS + code[1:-1]) * SYMBOLS + code[2:], minlength=SYMBOLS ** 3)
    seen = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(seen), pa.array(counts[seen])], ["triple", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each character class after any two others, from all texts of ``docs``."""
    rows = docs.select("text").mapInArrow(_triples, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SYMBOLS ** 3)
    counts[rows["triple"].to_numpy()] = rows["n"].to_numpy()
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    single = counts.sum(axis=(0, 1)) + 1
    pairs = counts.sum(axis=0) + 5 * single / single.sum()
    pairs /= pairs.sum(axis=1, keepdims=True)
    counts += 5 * pairs[None]
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


def word_counts(docs: DataFrame) -> pa.Table:
    """In how many texts of ``docs`` each word stands (word, n), for words of letters only in two texts or more."""
    words = F.array_distinct(F.transform(F.split(F.lower("text"), "\\s+"), lambda w: F.regexp_replace(w, r"^\P{L}+|\P{L}+$", "")))
    return (docs.select(F.explode(words).alias("word")).where(F.col("word").rlike(r"^\p{L}+$"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("n > 1").toArrow())


class Restorer:
    """Plain spelling of disguised words.

    ``counts`` (word, n) says how often words are used; with it, letters that stand apart are
    divided into words. It stays a packed table until the first such letters are met, which
    happens in tasks: there may be too many words to hold each as an object where the model is learned.
    """

    def __init__(self, model: np.ndarray, counts: pa.Table | dict[str, int] | None = None):
        self.model = model
        if not isinstance(counts, pa.Table):
            counts = pa.table({"word": pa.array(list(counts or {}), pa.string()), "n": pa.array(list((counts or {}).values()), pa.int64())})
        self.counts = counts

    @cached_property
    def unknown(self) -> float:
        """Log-probability of a letter outside known words."""
        return -float(np.log(1 + self.counts["n"].to_numpy().sum()))

    @cached_property
    def known(self) -> dict[str, float]:
        """Log-probability of each known word."""
        chances = np.log(self.counts["n"].to_numpy()) + self.unknown
        return dict(zip(self.counts["word"].to_pylist(), chances.tolist(), strict=True))

    @cached_property
    def ordered(self) -> list[str]:
        return sorted(self.known)

    def choices(self, word: str) -> list[list[tuple[str, float]]]:
        """What each character may stand for, with the log-probability of the disguise."""
        lattice, i = [], 0
        while i < len(word):
            end = i
            while end < len(word) and word[end] == word[i]:
                end += 1
            letters = STANDS_FOR.get(word[i])
            options = [(c, CHANGE if letters else 0.0) for c in letters or word[i]]
            if end - i >= 3 and not (letters and "" in letters):  # stretched: once or twice
                options = [(c * n, cost + CHANGE) for c, cost in options for n in (1, 2)]
                i = end
            else:
                i += 1
            lattice.append(options)
        return lattice

    def restore(self, word: str) -> str:
        """The likeliest letters behind ``word``."""
        states = {(0, 0): (0.0, None)}  # last two character classes: score, letters as a linked list
        for options in self.choices(word):
            reached: dict[tuple[int, int], tuple] = {}
            for (a, b), (score, spelt) in states.items():
                for letters, cost in options:
                    total, x, y = score + cost, a, b
                    for code in _classes(letters):
                        total += self.model.item(x, y, code)
                        x, y = y, code
                    if (x, y) not in reached or total > reached[x, y][0]:
                        reached[x, y] = (total, (spelt, letters))
            states = reached
        _, spelt = max(((score + float(self.model[a, b, 0]), spelt) for (a, b), (score, spelt) in states.items()), key=lambda s: s[0])
        out = []
        while spelt:
            spelt, letters = spelt
            out.append(letters)
        return "".join(reversed(out))

    def _begins_word(self, head: str) -> bool:
        at = bisect_left(self.ordered, head)
        return at < len(self.ordered) and self.ordered[at].startswith(head)

    def divide(self, letters: str) -> list[str]:
        """The likeliest words behind letters that stood apart; what fits no known word stays together."""
        options = []
        for i, c in enumerate(letters):
            plain = STANDS_FOR.get(c)
            options.append([(x, CHANGE if plain else 0.0) for x in plain or c])
            if i and letters[i - 1] == c:  # stretched
                options[-1].append(("", CHANGE))
        best = [(0.0, 0, "")] + [(-np.inf, 0, "")] * len(letters)  # up to each letter: score, start of the last word, the word
        for i, c in enumerate(letters):
            so_far = best[i][0]
            if so_far + self.unknown > best[i + 1][0]:
                best[i + 1] = (so_far + self.unknown, i, c)
            heads = {"": so_far}
            for j in range(i, min(i + LONGEST, len(letters))):
                reached: dict[str, float] = {}
                for head, score in heads.items():
                    for x, cost in options[j]:
                        word = head + x
                        if word and score + cost > reached.get(word, -np.inf) and self._begins_word(word):
                            reached[word] = score + cost
                heads = reached
                if not heads:
                    break
                for word, score in heads.items():
                    total = score + self.known.get(word, -np.inf)
                    if total > best[j + 1][0]:
                        best[j + 1] = (total, i, word)
        words: list[str] = []
        end, joins = len(letters), False
        while end:
            _, end, word = best[end]
            unknown = word not in self.known
            if unknown and joins:
                words[-1] = word + words[-1]
            else:
                words.append(word)
            joins = unknown
        return words[::-1]

    def tokens(self, text: str) -> set[str]:
        """Distinct tokens of a text in lower case, words spelt by letters that stand apart, and pieces of scripts without spaces."""
        text = text.lower()
        tokens = set(text.split())
        for spaced in set(SPACED.findall(text)):
            letters = "".join(spaced.split())
            if any(map(str.isalpha, letters)):
                tokens.update(self.divide(letters))
        for run in () if text.isascii() else UNSPACED.findall(text):
            tokens.update(run[i:i + n] for n in PIECES for i in range(len(run) - n + 1))
        return tokens

    def plain(self, token: str) -> str:
        """A token in lower case without punctuation around it, restored if it looks disguised."""
        core = token.strip(EDGES)
        if core.isalpha() and not STRETCHED.search(core):
            return core
        core = without_edges(token)
        bare = core.strip("*$%&|+")
        if bare.isalpha() and not STRETCHED.search(bare):
            return bare
        letters = sum(map(str.isalpha, core))
        return self.restore(core) if 3 * letters >= len(core) > 0 and looks_disguised(core) else core


def features_of(word: str) -> list[str]:
    """A word and its beginnings, marked as such."""
    return [word, *(f"^{word[:n]}" for n in BEGINNINGS if len(word) >= n)]


class TokenFeatures(dict):
    """Features of each raw token (those among ``wanted``, if given), worked out once; forgets all when it holds too many."""

    def __init__(self, restorer: Restorer, wanted: set[str] | None = None, limit: int = REMEMBERED):
        super().__init__()
        self.restorer, self.wanted, self.limit = restorer, wanted, limit

    def __missing__(self, token: str) -> list[str]:
        if len(self) >= self.limit:
            self.clear()
        features, wanted = features_of(self.restorer.plain(token)), self.wanted
        found = self[token] = features if wanted is None else [f for f in features if f in wanted]
        return found

    def __reduce__(self):
        return TokenFeatures, (self.restorer, self.wanted, self.limit)

    def document(self, text: str) -> set[str]:
        """Distinct features of a text."""
        return set().union(*filter(None, map(self.__getitem__, self.restorer.tokens(text))))


class WordWeights(dict):
    """Weight of each raw token, worked out once; forgets all when it holds too many."""

    def __init__(self, weights: dict[str, float], restorer: Restorer, limit: int = REMEMBERED):
        super().__init__()
        self.weights, self.restorer, self.limit = weights, restorer, limit
        self.beginnings = {f[1:]: w for f, w in weights.items() if f.startswith("^")}

    def __missing__(self, token: str) -> float:
        if len(self) >= self.limit:
            self.clear()
        word, begins = self.restorer.plain(token), self.beginnings
        found = self[token] = max(self.weights.get(word, 0.0), *[begins.get(word[:n], 0.0) for n in BEGINNINGS])
        return found

    def __reduce__(self):
        return WordWeights, (self.weights, self.restorer, self.limit)

    def document(self, text: str | None) -> list[float]:
        """The three largest weights in a text, their sum over all words, and the text's size."""
        if not text:
            return [0.0] * 5
        tokens = self.restorer.tokens(text)
        found = sorted(filter(None, map(self.__getitem__, tokens)), reverse=True)
        return [*(found + [0.0] * 3)[:3], sum(found) / (1 + np.sqrt(len(tokens))), float(np.log1p(len(tokens)))]


def _count_words(features):
    def count(batches):
        for batch in batches:
            counts: defaultdict[int, Counter] = defaultdict(Counter)
            for text, fold in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts[fold].update(features.value.document(text))
            for fold, found in counts.items():
                yield pa.record_batch([pa.array(list(found), pa.string()), pa.array(np.full(len(found), fold), pa.int32()),
                                       pa.array(list(found.values()), pa.int64())], ["word", "fold", "n"])
    return count


def _weigh(toxic: np.ndarray, other: np.ndarray, share: float) -> np.ndarray:
    """Log-odds of toxicity given a word, held towards the overall share where documents are few."""
    chance = (toxic + PRIOR * share) / (toxic + other + PRIOR)
    return np.log(chance / (1 - chance)) - np.log(share / (1 - share))


def train_toxicity(docs: DataFrame, labels: DataFrame):
    """Word weights and a model on them, from all documents that ``labels`` (doc_id, toxic) names.

    Weights are first learned on either half of these and tried on the
    other, so that the model sees them as they act on new documents.
    """
    spark = docs.sparkSession
    marks = (labels.where("doc_id is not null and toxic in (0, 1)")
             .groupBy(F.col("doc_id").alias("marked")).agg(F.max("toxic").cast("int").alias("toxic")))
    half = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(2)).cast("int").alias("fold")
    labelled = store(docs.where(F.length("text") > 0).select("doc_id", "text").join(marks, F.col("doc_id") == F.col("marked"))
                   .repartition("doc_id").select("text", half, "toxic"), "toxicity-labelled")
    restorer = Restorer(character_model(docs), word_counts(labelled))
    sizes = {(r["fold"], r["toxic"]): r["count"] for r in labelled.groupBy("fold", "toxic").count().collect()}
    total = sum(sizes.values())
    share = (sum(n for (_, t), n in sizes.items() if t) + 1) / (total + 2)

    def counted(toxic: int, wanted: set[str] | None = None) -> DataFrame:
        """Number of toxic or other documents with each feature, in either half."""
        name = "toxic" if toxic else "other"
        halves = [F.sum(F.when(F.col("fold") == fold, F.col("n")).otherwise(0)).alias(f"{name}{fold}") for fold in (0, 1)]
        features = spark.sparkContext.broadcast(TokenFeatures(restorer, wanted))
        return (labelled.where(F.col("toxic") == toxic).mapInArrow(_count_words(features), "word string, fold int, n long")
                .groupBy("word").agg(*halves))
    # Only words of several toxic documents can tell; the many other documents are searched for these alone.
    words = counted(1).where("toxic0 + toxic1 >= 2").toArrow().to_pandas()
    words = words.merge(counted(0, set(words["word"])).toArrow().to_pandas(), "left", "word").fillna({"other0": 0, "other1": 0})
    words = words[words.toxic0 + words.toxic1 > 0.3 * (words.other0 + words.other1)]
    toxic, other = words[["toxic0", "toxic1"]].to_numpy(float), words[["other0", "other1"]].to_numpy(float)

    def weights(t: np.ndarray, o: np.ndarray) -> dict[str, float]:
        w = _weigh(t, o, share)
        return {word: float(x) for word, x, n in zip(words["word"], w, t, strict=True) if x >= MIN_WEIGHT and n >= 2}
    # Half 0 is judged with what half 1 teaches, and the other way round.
    halves = spark.sparkContext.broadcast([WordWeights(weights(toxic[:, i], other[:, i]), restorer) for i in (1, 0)])

    def judge(texts: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array([halves.value[f].document(t) for t, f in zip(texts.to_pylist(), folds.to_pylist(), strict=True)],
                        pa.list_(pa.float64()))
    judged = store(labelled.select(F.arrow_udf(judge, "array<double>")("text", "fold").alias("x"), "toxic"), "toxicity-features")
    model = fit_rows(judged, 5)
    return WordWeights(weights(toxic.sum(axis=1), other.sum(axis=1)), restorer), model


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``_toxicity``, the chance from 0 to 1 that the text is toxic.

    Only texts are judged. Null and empty texts are judged as texts without
    weighty words; without labels all documents score the same.
    """
    ship_package(docs.sparkSession)
    trained = docs.sparkSession.sparkContext.broadcast(train_toxicity(docs, labels))

    def score(texts: pa.Array) -> pa.Array:
        weights, model = trained.value
        parts = [np.zeros(0)]
        for at in range(0, len(texts), 256):
            parts.append(model.chance(np.array([weights.document(t) for t in texts.slice(at, 256).to_pylist()])))
        return pa.array(np.concatenate(parts))
    return docs.withColumn("_toxicity", F.arrow_udf(score, "double")("text"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return with_toxicity(read_table(spark, data_dir, "documents").select("doc_id", "text"), labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("_toxicity").alias("score"),
        (F.col("_toxicity") >= 0.5).cast("int").alias("predicted"))
