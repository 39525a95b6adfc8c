"""Winnowed fingerprints against a plain loop over all windows."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from rivulet.llm import fingerprint


def plain_winnow(text, gram, window):
    """(hash, place) of every chosen stretch; hashes compare as signed numbers of their upper 52 bits."""
    def code(part):
        return xxhash.xxh64_intdigest(part.encode("utf-32-be"), 42)
    if not text:
        return []
    if len(text) < gram:
        return [(xxhash.xxh64_intdigest(text.encode(), 42) >> 12, 0)]
    half, hashes = (gram + 1) // 2, []
    for i in range(len(text) - gram + 1):
        mixed = 42
        for part in (text[i:i + half], text[i + gram - half:i + gram]):
            mixed = xxhash.xxh64_intdigest(code(part).to_bytes(8, "little"), mixed)
        hashes.append(mixed >> 12)
    order = [h - (1 << 52) if h >> 51 else h for h in hashes]
    places = {min(range(i, min(i + window, len(order))), key=lambda k: (order[k], -k)) for i in range(max(1, len(order) - window + 1))}
    return [(hashes[k], k) for k in sorted(places)]


def test_every_window_has_its_least_hash(spark):
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(list("ab é𝒳"), n)) for n in (1, 5, 6, 15, 16, 20, 80, 4090, 4110, 9000, 13000)] + ["a" * 9000, "", None]
    for gram, window in ((6, 10), (5, 1), (16, 32)):
        rows = spark.createDataFrame(list(enumerate(texts)), "i long, text string").select("i", fingerprint.winnow(F.col("text"), gram, window).alias("w")).collect()
        for r in rows:
            assert list(zip(r["w"]["hashes"], r["w"]["places"], strict=True)) == plain_winnow(texts[r["i"]], gram, window), (r["i"], gram)


def test_changed_endings(spark):
    rng = np.random.default_rng(9)
    rows = []
    for n in (0, 3, 10, 21, 22, 40, 300, 5000):
        for m in (0, 1, 30, 400):
            start = "".join(rng.choice(list("abc"), n))
            rows.append((start + "".join(rng.choice(list("abc"), 100)), start + "".join(rng.choice(list("abc"), m)), n))
    texts = spark.createDataFrame(rows, "old string, new string, same int")
    old, new = (fingerprint.winnow(F.col(c), 8, 14) for c in ("old", "new"))
    changed = fingerprint.rewinnow(old, F.col("new"), F.least("same", F.length("new")), 8, 14)
    assert texts.where(changed != new).count() == 0


def test_following_rows(spark, monkeypatch):
    keys = [5, 3, None, 900, 3, 12, 7_000_000, -4, 13, 14, 15]
    for size in (1, 1 << 20):
        monkeypatch.setattr(fingerprint, "STRETCH_BYTES", size)
        docs = spark.createDataFrame([(k, f"t{n}", 1) for n, k in enumerate(keys)], "doc_id long, text string, _order int")
        got = fingerprint.with_next(docs, "doc_id", ["doc_id", "text"], F.lit(100)).collect()
        assert all(r["_order"] == 1 for r in got)
        ring = {r["text"]: r["_next"]["text"] for r in got}
        assert len(got) == len(ring) == len(keys) and set(ring.values()) == set(ring)
        rank = {f"t{n}": -5 if k is None else k for n, k in enumerate(keys)}
        assert sum(rank[b] < rank[a] for a, b in ring.items()) == 1  # only from the last to the first
    assert fingerprint.with_next(docs.limit(0), "doc_id", ["text"], F.lit(1)).count() == 0


def test_likeness(spark):
    pair = spark.createDataFrame([("x" * 10 + "shared text that is long enough for one window of hashes" * 2, "another start, then "
                                   "shared text that is long enough for one window of hashes" * 2), ("", None), ("", "abc")], "a string, b string")
    got = [r[0] for r in pair.select(fingerprint.likeness(*[fingerprint.winnow(F.col(c)) for c in "ab"])).collect()]
    assert 0.3 < got[0] < 1 and got[1:] == [1.0, 0.0]
