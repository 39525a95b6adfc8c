"""Token groups, links and their corpus counts against plain loops."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm import alignment

TEXTS = ["The quick brown fox, naïve and <|endoftext|> bold", None, "", "长" * 60 + " end", "é" * 90 + "x=====  ==", "has ▁ inside", "  two\n\nlines ",
         "The quick brown fox again", "The quick brown fox again", "<s>[0x41]<0x41>"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (alignment.BYTE_LEVEL, alignment.PIECE_LEVEL)]


def plain_groups(text, paths):
    """Groups of (a ids, b ids), found by comparing all token ends."""
    first, second = alignment.ByteLevel(open(paths[0], "rb").read()), alignment.PieceLevel(open(paths[1], "rb").read())
    tokenizer = Tokenizer.from_file(paths[0])
    tokenizer.encode_special_tokens = True
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, second.encode([text])[0]
    pieces = [[side.tokens[i] for i in ids] for side, ids in ((first, a), (second, b))]
    if any(b"".join(p) != (" " + text).encode() for p in pieces):
        return []
    ends = [list(accumulate(map(len, p))) for p in pieces]
    cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
    return [tuple([i for i, e in zip(ids, own, strict=True) if low < e <= high] for ids, own in zip((a, b), ends, strict=True))
            for low, high in zip(cuts, cuts[1:], strict=False)]


def test_links_and_counts(spark, paths, monkeypatch):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, a_ids string")
    aligned = alignment.align_tokens(docs, *paths)
    tokens = F.struct(*alignment.COLUMNS)
    linked = aligned.select("doc_id", F.arrow_udf(alignment.group_digests, "string")(tokens).alias("digest"),
                            F.arrow_udf(alignment.link_pairs, alignment.PAIRS)(tokens).alias("links")).select("doc_id", "digest", "links.*")
    got = {r["doc_id"]: r for r in alignment.with_link_counts(linked, part_pairs=20).collect()}
    groups = [plain_groups(t, paths) if t else [] for t in TEXTS]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    held = Counter(pair for own in links for pair in own)
    best = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    for i, (own, count) in enumerate(zip(groups, links, strict=True)):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        assert got[i]["digest"] == (hashlib.sha256(text.encode()).hexdigest() if own else "")
        assert got[i]["n_links"] == sum(count.values())
        assert got[i]["count_sum"] == sum(n * held[pair] for pair, n in count.items())
        assert got[i]["n_best"] == sum(n for pair, n in count.items() if held[pair] == best[pair[0]])
    assert not groups[5] and len(groups[0]) > 5
    assert alignment.with_link_counts(linked.limit(0)).count() == 0


def test_shared_ends_and_large_groups(monkeypatch):
    rng = np.random.default_rng(4)
    for _ in range(200):
        a, b = (np.unique(np.append(rng.integers(1, 60, rng.integers(1, 40)), [0, 60])) for _ in range(2))
        assert a[alignment.shared_ends(a, b, np.array([len(a) - 1]))].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
    arrays = [alignment._list_array(np.array(v), np.array([0, len(v)]), "int32") for v in ([1, 2, 1], [5, 6], [3], [2])]
    group = alignment.pa.StructArray.from_arrays(arrays, alignment.COLUMNS)
    want = {(1, 5): 2, (1, 6): 2, (2, 5): 1, (2, 6): 1}
    for limit in (1, 3, 100):
        monkeypatch.setattr(alignment, "LINKS", limit)
        row = alignment.link_pairs(group).to_pylist()[0]
        assert {(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(row["pairs"], row["times"], strict=True)} == want
