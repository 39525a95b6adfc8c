"""Merkle proofs against a tree built plainly in memory."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from rivulet.llm import manifest

ROWS = "lang string, doc_id long, text string, root string"


def joined(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def plain_root(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [joined(*digests[i:i + 2]) for i in range(0, len(digests), 2)]
    return digests[0]


def leaf_of(*values) -> str:
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


@pytest.mark.parametrize("levels", [2, 12])
def test_proofs_lead_to_the_root(spark, levels):
    rows = [("en", i, f"text {i}", None) for i in range(11)] + [(None, 5, "é", "x"), ("de", 1, None, None), ("de", None, "", None),
                                                               ("", 3, "a", None), ("en", 4, "text 4", None), ("zh", 2, "长" * 9000, None)]
    table = spark.createDataFrame(rows, ROWS).withColumn("leaf", manifest.digest("doc_id", "text"))
    got = manifest.prove_rows(table, "lang", "doc_id", "leaf", levels).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    trees: dict = {}
    for lang, i, text, _ in rows:
        trees.setdefault(lang, []).append((-1 if i is None else i, leaf_of(i, text)))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = {lang: plain_root([d for _, d in sorted(trees[lang])]) for lang in order}
    root = plain_root([subroots[lang] for lang in order])
    assert len(got) == len(rows)
    for r in got:
        assert (r["leaf"], r["subroot"], r["root"], r["folded"]) == (leaf_of(r["doc_id"], r["text"]), subroots[r["lang"]], root, root)
    changed = next(r for r in got if r["doc_id"] == 7)
    steps = [(s["before"], s["after"]) for s in changed["proof"]]
    node = leaf_of(7, "another text")
    for before, after in steps:
        node = joined(before, node, after)
    assert node != root


def test_small_tables(spark):
    empty = spark.createDataFrame([], ROWS).withColumn("leaf", manifest.digest("text"))
    assert manifest.prove_rows(empty, "lang", "doc_id", "leaf").count() == 0
    one = spark.createDataFrame([("en", 1, "a", None)], ROWS).withColumn("leaf", manifest.digest("text"))
    row = manifest.prove_rows(one, "lang", "doc_id", "leaf").first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == []
    pair = spark.createDataFrame([("en", 1, "a", None), ("de", 1, "b", None)], ROWS).withColumn("leaf", manifest.digest("text"))
    assert manifest.prove_rows(pair, "lang", "doc_id", "leaf").select("root").distinct().collect()[0][0] == joined(leaf_of("b"), leaf_of("a"))
