"""Corpus operators against plain computations on small invented rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from rivulet.llm import (components, decontaminate, line_dedup, page_text, quality, simhash, source_mix,
                         substring_dedup, token_counts, toxicity, vector_search)
from rivulet.llm.logistic import Logistic, fit_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SHARED = " ".join(f"shared{i}" for i in range(20))


def make(spark, texts, sources=("a",)):
    """Documents from (doc_id, text) pairs, with ``sources`` in turn."""
    rows = [(i, t, "en", sources[n % len(sources)], len(t) if t is not None else None) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [(5, f"one two {SHARED} three"), (2, f"x {SHARED}\ty\n{SHARED}"), (9, None), (7, ""), (3, " \n "), (None, SHARED), (2, f"x {SHARED}\ty\n{SHARED}"),
       (11, "la " * 40), (12, "la " * 15 + "end"), (13, "a b " * 20), (14, "c a b " + "a b " * 9), (15, "w" * 5000)]


def test_substrings_match_plain_windows(spark):
    got = substring_dedup.drop_repeated_words(make(spark, ODD)).collect()
    words = [(math.inf if i is None else i, WORD.findall(t or "")) for i, t in ODD]
    first: dict = {}
    for i, w in words:
        for k in range(len(w) - 12):
            first[tuple(w[k:k + 13])] = min(first.get(tuple(w[k:k + 13]), math.inf), i)
    want = []
    for (i, _), (order, w) in zip(ODD, words, strict=True):
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < order for j in range(13)}
        want.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert substring_dedup.drop_repeated_words(make(spark, [])).count() == 0


def test_substring_anchors_agree_in_equal_windows():
    rng = np.random.default_rng(7)
    shared = " ".join(rng.choice(list("abcd"), 60))
    words = substring_dedup.Words([f"{' '.join(rng.choice(list('abcd'), n))} {shared} z" for n in range(1, 30)])
    anchors, starts = words.anchors(13), words.windows(13)
    names = words.name(starts, starts + 13)
    by_name: dict = {}
    for name, anchor in zip(names.tolist(), anchors[starts].tolist(), strict=True):
        assert by_name.setdefault(name, anchor) == anchor


def without_repeated_runs(texts, least):
    """Texts by (doc_id, text) without lines in a run of ``least`` bytes that stands earlier, by plain comparison of all pairs."""
    seen, want = {}, {}
    for i, text in sorted({t for t in texts if t[1] is not None}, key=lambda r: (r[0] is None, r[0])):
        lines, gone, run = text.split("\n"), set(), set()
        for k, pair in enumerate(zip(lines, [*lines[1:], None], strict=True)):
            doc, at = seen.setdefault(pair, (i, k))
            if pair[1] is not None and (doc != i or k - at > 1):
                run |= {k, k + 1}
            else:
                gone |= run if sum(len(lines[j]) for j in run) >= least else set()
                run = set()
        want[i, text] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return want


def test_repeated_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "GROUP_CHARS", 2000)  # several groups
    body = "\n".join(f"line {i} of a passage" for i in range(40))
    texts = [(4, f"start\n{body}\nend"), (1, f"{body}\nother"), (6, body), (8, None), (9, ""), (10, "single"), (6, body), (None, body),
             (11, "la\n" * 5 + "end"), (12, "single\nla"), (13, "a\nb\n" * 4), (14, "la la la\n" * 30 + "end")]
    for n in range(2, 9):  # passages of 100 bytes or little more inside otherwise different documents
        passage = "\n".join(f"shared {n} {k} ".ljust(-(-100 // n), "x") for k in range(n))
        texts += [(100 * n + d, f"own {n} {d}\n{passage}\nlast {n} {d}\nafter {n} {d}") for d in range(4)]
        texts += [(100 * n + d, f"own {n} {d}\n{passage[5:-9]}\nlast {n} {d}\nafter {n} {d}") for d in range(4, 8)]  # too short
    got = line_dedup.drop_repeated_lines(make(spark, texts)).collect()
    want = without_repeated_runs(texts, 100)
    expected = [(i, want.get((i, t)), len(want.get((i, t)) or ""), 0 if t is None else t.count("\n") + 1) for i, t in texts]
    assert sorted(((r["doc_id"], r["text"], r["n_chars"] or 0, r["n_lines"]) for r in got), key=str) == sorted(expected, key=str)
    kept = {r["doc_id"]: r for r in got}
    assert kept[4]["text"] == "start\nend" and kept[4]["n_removed"] == 40
    assert all(kept[100 * n + 1]["text"] == f"own {n} 1\nlast {n} 1\nafter {n} 1" for n in range(2, 9))
    assert line_dedup.drop_repeated_lines(make(spark, [])).count() == 0


def test_passages_share_a_boundary_and_lie_near_it():
    rng = np.random.default_rng(4)
    line = lambda: bytes(rng.choice(list(b"abc"), rng.integers(1, rng.choice([4, 30, 130]))).tolist())
    for _ in range(300):
        passage = [line() for _ in range(rng.integers(2, 12))]
        if sum(map(len, passage)) < line_dedup.LEAST_BYTES:
            continue
        found = []
        for _ in range(2):
            before = [line() for _ in range(rng.integers(0, 9))]
            text = line_dedup.Lines(b"\n".join([*before, *passage, *(line() for _ in range(rng.integers(0, 9)))]))
            found.append((text, len(before), {k - len(before) for k in text.chosen.tolist() if 0 <= k - len(before) < len(passage) - 1}))
        common = found[0][2] & found[1][2]
        assert common
        for text, begin, _ in found:
            shown = line_dedup.near(np.array(sorted(common)) + begin, text.ends).tolist()
            assert set(range(begin, begin + len(passage) - 1)) <= set(shown) <= set(range(len(text.names)))


def test_short_repeats_and_columns_of_any_name_stay(spark):
    code = ["int first(void)\n{\n    open_door();\n    return 0;\n}", "int second(int n)\n{\n    close_window(n);\n    return 0;\n}"]
    docs = make(spark, list(enumerate(code))).withColumns({c: F.lit("own") for c in ("_doc", "_Group", "_id", "__text_key")})
    rows = line_dedup.drop_repeated_lines(docs).collect()
    assert sorted(r["text"] for r in rows) == sorted(code) and all(r["_doc"] == r["_Group"] == r["_id"] == r["__text_key"] == "own" for r in rows)


def test_blank_lines_do_not_make_a_passage(spark):
    first, second = "first " * 12, "second " * 12
    texts = [(1, f"Title\n\n{first}\n\n{second}\n"), (2, f"Title\n\nother\n\n{first}\n\n{second}\n\nend")]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(make(spark, texts)).collect()}
    assert got == {1: texts[0][1], 2: "Title\n\nother\n\n\nend"}


def test_simhash_groups(spark):
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"the big cat", b"big cat sat", b"cat sat down")]
    assert simhash.fingerprint("The BIG\tcat sat  down") == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    docs = make(spark, [(8, SHARED), (3, SHARED.upper()), (5, ""), (4, None), (6, "quite another text"), (None, SHARED)])
    got = {r["doc_id"]: r["_least_id"] for r in simhash.with_groups(docs).collect()}
    assert got == {8: 3, 3: 3, None: 3, 5: 4, 4: 4, 6: 6}
    assert sorted(r["doc_id"] for r in simhash.keep_first_of_groups(docs).collect()) == [3, 4, 6]


def test_close_fingerprints_are_linked(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (300, 2)).astype(np.uint64)
    points = np.unique(np.concatenate([base, base ^ flips[:, 0], base ^ flips[:, 0] ^ flips[:, 1]]))
    table = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "print long")
    edges = simhash.link_fingerprints(table, sample=200, leaf_rows=40)
    got = {r["node"]: r["root"] for r in components.connected_components(edges).collect()}
    label = points.view(np.int64).copy()
    near = np.bitwise_count(points[:, None] ^ points) <= 2
    while True:
        least = np.where(near, label, np.iinfo(np.int64).max).min(axis=1)
        if (least == label).all():
            break
        label = least
    groups = {}
    for p, want in zip(points.view(np.int64).tolist(), label.tolist(), strict=True):
        assert groups.setdefault(want, got.get(p, p)) == got.get(p, p)
    assert len(set(groups.values())) == len(groups)


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["root"] for r in components.connected_components(edges).collect()} == {0}
    assert components.connected_components(edges.limit(0)).count() == 0


def test_vector_search(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=4)]) for i in range(120)] + [(500, None), (501, [1.0, None, 0.0, 0.0]), (502, [math.nan] * 4),
                                                                                 (None, [1.0] * 4), (503, [1e30, 0.0, 0.0, 0.0]), (504, [])]
    rows += [(200, rows[3][1]), (201, rows[3][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()]
    clip = lambda x: max(-(1 << 63), min((1 << 63) - 1, x))
    ints = {i: [clip(math.floor(256 * x)) for x in v] for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in ints if i % 50 == 0):
        scores = sorted((-clip(sum(a * b for a, b in zip(ints[q], v, strict=True))), i) for i, v in ints.items() if i != q)
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(got) == sorted(want)


def test_mix_meets_targets(spark):
    docs = make(spark, [(i, "w " * (i % 7 + 1)) for i in range(400)] + [(900, None), (901, "")], ("b", "a", "a", "a", "a", "a", None))
    rows = source_mix.mix_amounts(docs).collect()
    assert len(rows) == 402 and sum(r["size"] for r in rows) == pytest.approx(sum({r["source"]: r["target"] for r in rows}.values()))
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert all(0 <= r["taken"] <= 3 * r["size"] for r in own)
    texts = source_mix.mixed_documents(docs)
    assert texts.select(F.sum(F.size(F.split(F.trim("text"), " +")))).first()[0] == sum(r["taken"] for r in rows)
    assert source_mix.share_out([100, 1, 100], [1, 2, 3]) == pytest.approx([49.5, 3, 148.5])
    assert source_mix.mix_amounts(docs.limit(0)).count() == 0


def test_benchmark_items(spark):
    question = "Which river runs through the old town of the northern valley? The long grey one."
    items = spark.createDataFrame([(1, question), (2, "What is the name of the tallest tree in the royal park? Green giant."), (3, None), (4, "")],
                                  "item_id long, text string")
    filler = " ".join(f"filler{i}" for i in range(300))
    docs = make(spark, [(1, f"{filler} {question.upper()} {filler}"), (2, filler), (3, "Which river runs through the old town?"), (4, None), (5, question)])
    assert sorted((r["doc_id"], r["item_id"]) for r in decontaminate.find_benchmark_items(docs, items).collect()) == [(1, 1), (5, 1)]
    assert sorted(r["doc_id"] for r in decontaminate.drop_contaminated(docs, items).collect()) == [2, 3, 4]


def test_items_do_not_depend_on_each_other(spark):
    rng = np.random.default_rng(6)
    text = lambda n: " ".join(f"w{x}" for x in rng.zipf(1.3, n) % 3000)
    items = [(i, f"{text(rng.integers(8, 60))}. {text(4)}.") for i in range(40)] + [(90, f"{text(12)}. far apart answer")]
    question = items[-1][1].split(".")[0]
    docs = make(spark, [(i, f"{text(200)} {items[i][1]} {text(500)}") for i in range(0, 40, 3)] + [(90, f"{question} {text(300)} far apart answer")])
    table = lambda rows: spark.createDataFrame(rows, "item_id long, text string")
    found = lambda rows, **how: sorted(
        (r["doc_id"], r["item_id"], round(r["score"], 9)) for r in decontaminate.find_benchmark_items(docs, table(rows), **how).collect())
    want = found(items)
    assert [r[:2] for r in want] == [(i, i) for i in range(0, 40, 3)]
    assert found(items, index_items=7) == want  # several scans, same scores
    assert [r[:2] for r in found([*items, (99, text(1000))])] == [r[:2] for r in want]


def test_index_search_finds_all_items_above_the_threshold():
    rng = np.random.default_rng(1)
    index = decontaminate.ItemIndex([(i, " ".join(f"w{x}" for x in rng.zipf(1.4, 12) % 200)) for i in range(500)])
    for _ in range(40):
        terms = sorted(set(rng.integers(1, len(index.lists), 30).tolist()))
        scores = np.zeros(500)
        for t in terms:
            for item, x in index.lists[t]:
                scores[item] += x
        assert sorted(i for i, _ in index.search(terms, 0.3)) == np.flatnonzero(scores >= 0.3 - 1e-9).tolist()


def test_page_text(spark):
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><div class='box'>Join our club</div><article><header><h1>A &amp; B</h1></header>"
            "<p>First\n<b>bold</b><br>line<p>No {i}</p><div class=promo>buy</div><div class=box>Share this</div><section id=comments><p>nice</p></section>"
            "<script>x='</p>'</script></article><footer>f</footer></body>")
    rows = [(i, f"http://site.example/{i}", page.replace("{i}", str(i))) for i in range(8)]
    rows += [(20, None, "<p>bare &lt;text&gt;</p>tail"), (21, "x", None), (22, "http://other.example", ""), (23, "http://o.example", "<p <b>'unclosed")]
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "A & B\n\nFirst bold line\n\nNo 3"
    assert got[20] == "bare <text>\n\ntail" and got[21] == got[22] == "" and len(got) == 12


def test_names_do_not_cost_article_text():
    for part in ("<h2 id='related-work'>Kept</h2>", "<h2 id='search-algorithms'>Kept</h2>", "<p class='share-price'>Kept</p>",
                 "<math><mi>Kept</mi></math>", "<div class='content has-sidebar'>Kept</div>", "<span class=ad>Kept</span>"):
        assert "Kept" in page_text.Page(f"<article><p>First</p>{part}</article>").main_text(set()), part
    for page in ("<article class='post comments-open'><p>Kept</p></article>", "<div class='content has-sidebar'>Kept</div>", "<div id=search>Kept</div>"):
        assert page_text.Page(page).main_text(set()) == "Kept"
    for gone in ("<div class='site-footer'>Gone</div>", "<section id=comments>Gone</section>", "<ul class='main-nav'><li>Gone</ul>", "<div class='box ad-slot'>Gone</div>"):
        assert page_text.Page(f"<article><p>Kept</p>{gone}</article>").main_text(set()) == "Kept"


def test_broken_pages_take_linear_time():
    start = time.process_time()
    for page in ("<p " * 40_000, "<p '>" * 40_000, "<div>x" * 40_000, "<p \">" * 40_001):
        page_text.Page(page)
    assert time.process_time() - start < 10
    assert page_text.Page("a <b").main_text(set()) == "a <b"


def test_quality_of_an_empty_table(spark):
    docs = make(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.keep_good(docs, labels).count() == 0
    assert quality.keep_good(make(spark, [(1, "a text"), (2, None)]), labels).count() in (0, 2)


def test_views_teach_each_other_from_all_rows(spark):
    rng = np.random.default_rng(2)
    good = rng.random(3000) < 0.5
    words = [" ".join(rng.choice(["tree", "house", "river", "stone", "cloud", "field", "bridge"], 30)) if g else "buy! " * 30 for g in good]
    rows = [(i, w, "en", f"{'good' if g else 'poor'}{rng.integers(3)}", len(w)) for i, (w, g) in enumerate(zip(words, good, strict=True))]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    # Labelled documents come from the first source of either kind, so the others are known from handed-over labels alone.
    labels = docs.where("source like '%0' and doc_id % 10 = 0").selectExpr("doc_id", "int(source = 'good0') as quality", "0 as toxic")
    scored = quality.with_quality(docs, labels).selectExpr("source like 'good%' as good", "_quality.by_metadata as known", "_quality.score as score").collect()
    assert np.mean([r["good"] == (r["score"] >= 0.5) for r in scored]) > 0.99
    assert np.mean([r["good"] == (r["known"] >= 0.5) for r in scored]) > 0.9


def test_quality_and_toxicity_on_stored_rows(spark, sf01):
    docs, labels = (spark.read.parquet(os.path.join(sf01, f"{t}.parquet")) for t in ("documents", "labels"))
    rows = quality.score_quality(spark, sf01).join(labels, "doc_id").where("quality is not null").select("quality", "keep").collect()
    assert np.mean([r["keep"] == bool(r["quality"]) for r in rows]) > 0.97
    rows = toxicity.score_toxicity(spark, sf01).join(labels, "doc_id").where("held_out and toxic is not null").select("toxic", "predicted").collect()
    assert np.mean([r["toxic"] == r["predicted"] for r in rows]) > 0.95
    none = toxicity.with_toxicity(docs.limit(20), labels.limit(0)).select("_toxicity").distinct().collect()
    assert len(none) == 1 and 0 <= none[0][0] <= 1


def test_restored_spelling():
    texts = "you are an idiot and a clown so stupid it is all idiot talk " * 50
    counts = next(toxicity._triples([pa.record_batch([[texts]], ["text"])]))
    model = np.full(toxicity.SYMBOLS ** 3, 0.01)
    model[counts.column(0).to_numpy()] += counts.column(1).to_numpy()
    model = model.reshape([toxicity.SYMBOLS] * 3)
    restorer = toxicity.Restorer(np.log(model / model.sum(axis=2, keepdims=True)))
    assert [restorer.plain(w) for w in ("1d10t", "idiooot!!", "st*pid", "c.l.o.w.n", "plain,")] == ["idiot", "idiot", "stupid", "clown", "plain"]
    assert "idiot" in restorer.tokens("what an I D I O T he is")
    # Insults with stretched letters and no punctuation, made up for the test.
    assert [restorer.plain(w) for w in ("stuuupid", "idiooot", "clooown", "plain")] == ["stupid", "idiot", "clown", "plain"]


def test_letters_standing_apart():
    counts = {"you": 90, "a": 200, "an": 80, "idiot": 9, "moron": 7, "scum": 5, "total": 6, "i": 50, "stupid": 4, "ass": 3}
    restorer = toxicity.Restorer(np.zeros([toxicity.SYMBOLS] * 3), counts)
    # Disguised insults, made up for the test.
    for text, words in (("you are a m o r o n today", {"moron"}), ("Y O U I D I O T", {"you", "idiot"}), ("he is s c u m.", {"scum"}),
                        ("a t o t a l 1 d 1 0 t!", {"total", "idiot"}), ("s t u u u u p i d a s s", {"stupid", "ass"}),
                        ("m - o - r - o - n", {"moron"}), ("x q z s c u m", {"xqz", "scum"})):
        assert words <= restorer.tokens(text), text
    assert restorer.tokens("rooms 1 2 3") == {"rooms", "1", "2", "3"}


def test_token_trees_follow_edits():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    with open(path, "rb") as f:
        counts = token_counts.PieceCounts(f.read())
    rng = np.random.default_rng(11)
    parts = ["word", " ", "  ", "\n", "\n\n ", "don't", "'ll", "12", "é", "?!", " naïve", "\t", "'"]
    for _ in range(60):
        text = "".join(rng.choice(parts, rng.integers(0, 60)))
        tree = token_counts.TokenTree(text, counts, leaf_pieces=3)
        for _ in range(6):
            start = int(rng.integers(0, len(tree.text) + 1))
            end = int(rng.integers(start, min(len(tree.text), start + 12) + 1))
            tree.replace(start, end, "".join(rng.choice(parts, rng.integers(0, 4))))
            assert tree.total == len(counts.encoding.encode_ordinary(tree.text)), repr(tree.text)


def test_kept_words_round_trip(spark):
    row = substring_dedup.drop_repeated_words(make(spark, [(1, "a b  c\x1cd\ne")])).first()
    assert row["kept"] == "a b c\x1cd e" and hashlib.sha256(row["kept"].encode()).hexdigest()


def test_words_are_searched_only_for_wanted_features():
    restorer = toxicity.Restorer(np.zeros([toxicity.SYMBOLS] * 3))
    text = 'Plainly, "plain" planes; plan.'  # made up for the test
    everything = toxicity.TokenFeatures(restorer).document(text)
    assert everything == {"plainly", "^plai", "^plain", "^plainl", "^plainly", "plain", "planes", "^plan", "^plane", "^planes", "plan"}
    wanted = {"plain", "^plan", "^other"}
    assert toxicity.TokenFeatures(restorer, wanted).document(text) == {"plain", "^plan"}
    weights = toxicity.WordWeights({"plain": 2.0, "^plan": 3.0}, restorer)
    assert [weights[t] for t in ("plain,", "planes;", "Plan.".lower(), "plai")] == [2.0, 3.0, 3.0, 0.0]


def test_long_tokens_take_linear_time():
    restorer = toxicity.Restorer(np.zeros([toxicity.SYMBOLS] * 3), {"a": 2})
    start = time.process_time()
    for text in ("\u7684\u4e00\u662f" * 30_000, "x," * 50_000, "," * 50_000 + "x" + "," * 50_000, "w" * 100_000 + "@", "1. " * 30_000):
        for token in restorer.tokens(text):
            restorer.plain(token)
        assert token_counts.private_spans(text) == []
    assert time.process_time() - start < 15
    assert "\u4e00\u662f" in restorer.tokens("\u7684\u4e00\u662f")
    mail = "write to a.b@mail.example, c@d.example+e@f.example or @none"  # made up for the test
    assert [mail[a:b] for a, b, _ in token_counts.private_spans(mail)] == ["a.b@mail.example", "c@d.example", "+e@f.example"]


def test_known_words_stay_packed_where_the_model_is_learned(spark):
    """100,000 made-up words in two texts each take a few bytes more than their letters."""
    docs = spark.range(200_000).selectExpr("translate(id % 100000, '0123456789', 'abcdefghij') as text")
    tracemalloc.start()
    try:
        restorer = toxicity.Restorer(np.zeros([toxicity.SYMBOLS] * 3, np.float32), toxicity.word_counts(docs))
        assert tracemalloc.get_traced_memory()[1] < 5e6
    finally:
        tracemalloc.stop()
    assert len(restorer.known) == 100_000 and restorer.ordered[:2] == ["a", "b"]


def test_toxic_words_are_learned_from_all_labelled_documents(spark):
    """Made-up words, each in three toxic documents among 24,000 labelled ones."""
    words = ["".join("bdfgklmnprst"[(i // 12 ** k) % 12] + "aeiou"[(i + k) % 5] for k in range(4)) for i in range(40)]
    rows = [(i, f"plain talk {words[i // 3]}" if i < 120 else "plain talk again", int(i < 120)) for i in range(24_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights, model = toxicity.train_toxicity(docs, docs.select("doc_id", "toxic"))
    assert set(words) <= set(weights.weights)
    toxic, plain = model.chance(np.array([weights.document(f"talk {words[0]}"), weights.document("plain talk")]))
    assert toxic > plain


def test_logistic_fit_by_sums_equals_the_fit_in_memory(spark):
    x = np.random.default_rng(3).normal(size=(600, 2))
    y = (x @ [2.0, -1.0] + np.random.default_rng(4).normal(size=600) > 0.5).astype(int)
    rows = spark.createDataFrame([(a.tolist(), int(b)) for a, b in zip(x, y, strict=True)], "x array<double>, toxic int")
    assert np.allclose(fit_rows(rows, 2).chance(x), Logistic(x, y).chance(x), atol=1e-6)
