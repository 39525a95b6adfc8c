"""Streaming jobs: final results against DuckDB SQL, replays, restarts and known batches."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from rivulet.plans import streams as P
from rivulet.session import checkpoint_dir
from rivulet.streaming import jobs as J
from rivulet.streaming import keyed_table, sinks
from rivulet.streaming.keyed_table import KeyedTable
from rivulet.streaming.sources import folder_stream, ordered_stream
from tests.compare import assert_same, duck

CASES = [
    (P.stream_running_word_count, P.STREAM_RUNNING_WORD_COUNT_SQL),
    (P.ordered_row_pairs, P.ORDERED_ROW_PAIRS_SQL),
    (P.stream_top_words, P.STREAM_TOP_WORDS_SQL),
    (P.stream_batch_word_count, P.STREAM_BATCH_WORD_COUNT_SQL),
    (P.stream_trailing_word_count, P.STREAM_TRAILING_WORD_COUNT_SQL),
    (P.stream_saved_counts, P.STREAM_SAVED_COUNTS_SQL),
    (P.stream_message_word_count, P.STREAM_MESSAGE_WORD_COUNT_SQL),
    (P.stream_upsert_counts, P.STREAM_UPSERT_COUNTS_SQL),
    (P.stream_leaderboard, P.STREAM_LEADERBOARD_SQL),
    (P.stream_post_word_count, P.STREAM_POST_WORD_COUNT_SQL),
    (P.stream_event_time, P.STREAM_EVENT_TIME_SQL),
    (P.stream_number_model, P.STREAM_NUMBER_MODEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, job, sql, folder):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), d, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_window_counts_lie_within_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    _, rows = duck(d, P.WINDOW_LINE_COUNT_BOUNDS_SQL)
    bounds = {(a.replace(tzinfo=None), b.replace(tzinfo=None), value): (least, most) for a, b, value, least, most in rows}
    got = [tuple(r) for r in P.stream_window_line_count(spark, d).collect()]
    label = lambda t, form: t.strftime(form)
    for form, job in ((None, None), ("%H%M%S", P.stream_windows_to_csv), ("%Y%m%d%H%M%S", P.stream_windows_to_csv_dated)):
        want = {(f"{label(a, form)}-{label(b, form)}" if form else (a, b), value): n for (a, b, value), n in bounds.items()}
        found = [(r.window, r.value, r["count"]) for r in job(spark, d).collect()] if form else [((a, b), value, n) for a, b, value, n in got]
        assert len({r[:2] for r in found}) == len(found)
        assert all(want[window, value][0] <= n <= want[window, value][1] for window, value, n in found)
        assert {k for k, (least, _) in want.items() if least} <= {r[:2] for r in found}


def test_window_state_has_no_spare_partitions(spark, data_root):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        found = set(glob.glob(os.path.join(checkpoint_dir(spark).removeprefix("file:"), "window-line-count-*")))
        P.stream_window_line_count(spark, os.path.join(data_root, "sf0.001"), batch_rows=20_000)
        (new,) = set(glob.glob(os.path.join(checkpoint_dir(spark).removeprefix("file:"), "window-line-count-*"))) - found
        assert len([p for p in os.listdir(os.path.join(new, "checkpoint", "state", "0")) if p.isdigit()]) == 2
        assert spark.conf.get(key) == "7"
    finally:
        spark.conf.set(key, before)


def test_tables_are_replayed_in_order(spark, tmp_out):
    rows = [(i, f"line {i}") for i in range(95)]
    path = os.path.join(tmp_out, "lines.parquet")
    for at in (0, 40):  # two files, in order by name
        spark.createDataFrame(rows[at:at + 40 if at == 0 else None], "n long, _order string").coalesce(1).write.parquet(os.path.join(path, f"part={at:02d}"))
    seen = {}

    def keep(df, batch_id):
        seen[batch_id] = [r["n"] for r in df.collect()]
    for limit, sizes in ((30, [24, 24, 24, 23]), (10, [10] * 9 + [5])):
        seen.clear()
        lines = ordered_stream(spark, tmp_out, "lines", batch_rows=limit)
        lines.writeStream.foreachBatch(keep).option("checkpointLocation", os.path.join(tmp_out, f"ck{limit}")).trigger(availableNow=True).start().awaitTermination()
        batches = [seen[i] for i in sorted(seen) if seen[i]]
        assert [len(b) for b in batches] == sizes and [n for b in batches for n in sorted(b)] == list(range(95))


def test_replayed_batch_keeps_its_time(spark, tmp_out):
    src, out, ckpt = (os.path.join(tmp_out, n) for n in ("src", "out", "ckpt"))
    spark.createDataFrame([("a",), ("b",)], "value string").coalesce(1).write.parquet(src)
    stamped = J.stamp_batch_time(folder_stream(spark, src, "value string"))
    times = []

    def fail_once(df, batch_id):
        times.append({r["batch_time"] for r in df.collect()})
        if len(times) == 1:
            raise RuntimeError("lost")
    for _ in range(2):
        query = stamped.writeStream.foreachBatch(fail_once).option("checkpointLocation", ckpt).trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        except Exception:
            time.sleep(1.5)
    assert len(times) == 2 and times[0] == times[1] and len(times[0]) == 1


def _write_batches(spark, folder, batches, schema):
    """Write each batch as its own file with rising modification times."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"b{i:03d}"))
        time.sleep(1.1)


def test_output_modes_and_restart(spark, tmp_out):
    src = os.path.join(tmp_out, "src")
    os.makedirs(src)
    b1 = [("a a b c",), ("b d e",)]
    b2 = [("a b c",), ("a c",)]
    spark.createDataFrame(b1, "value string").coalesce(1).write.parquet(os.path.join(src, "f1.parquet"))
    out, ckpt = os.path.join(tmp_out, "out"), os.path.join(tmp_out, "ckpt")
    lines = folder_stream(spark, src, "value string", max_files_per_trigger=1, recursive=True)
    J.start_running_word_count(lines, out, ckpt, "update").awaitTermination()
    time.sleep(1.1)
    spark.createDataFrame(b2, "value string").coalesce(1).write.parquet(os.path.join(src, "f2.parquet"))
    # restart from the same checkpoint: only the new file is processed
    J.start_running_word_count(folder_stream(spark, src, "value string", max_files_per_trigger=1, recursive=True),
                               out, ckpt, "update").awaitTermination()
    batches = sinks.read_batches(spark, out)
    second = {r.word: r["count"] for r in batches.where(F.col("batch_id") == 1).collect()}
    assert second == {"a": 4, "b": 3, "c": 3}
    totals = {r.word: r["count"] for r in J.read_running_totals(spark, out).collect()}
    assert totals == {"a": 4, "b": 3, "c": 3, "d": 1, "e": 1}


def test_top_words_complete_and_update(spark, tmp_out):
    src = os.path.join(tmp_out, "src")
    _write_batches(spark, src, [[("a a b c",), ("b d e",)], [("a b c",), ("a c",)]], "value string")
    for mode, n in (("complete", 4), ("update", 3)):
        out, ckpt = os.path.join(tmp_out, f"o-{mode}"), os.path.join(tmp_out, f"c-{mode}")
        J.start_top_words(folder_stream(spark, src, "value string", max_files_per_trigger=1, recursive=True), out, ckpt, 4, mode).awaitTermination()
        last = sinks.last_batch(sinks.read_batches(spark, out)).orderBy("rank").collect()
        assert len(last) == n
        assert [(r.word, r["count"]) for r in last][:3] == [("a", 4), ("b", 3), ("c", 3)]


def test_watermark_windows_known_batches(spark, tmp_out):
    src = os.path.join(tmp_out, "src")
    t0 = dt.datetime(2026, 1, 1, 0, 0, 0)

    def at(k, s):
        return (k, t0 + dt.timedelta(seconds=s))

    batches = [[at("a", 5), at("a", 20)], [at("b", 70)], [at("b", 71)], [at("late", 6), at("half", 44)], [at("z", 200)]]
    _write_batches(spark, src, batches, "value string, timestamp timestamp")
    out, ckpt = os.path.join(tmp_out, "csv"), os.path.join(tmp_out, "ck")
    J.start_windows_to_csv(folder_stream(spark, src, "value string, timestamp timestamp", max_files_per_trigger=1, recursive=True), out, ckpt).awaitTermination()
    got = sorted((r.window, r.value, r["count"]) for r in
                 P.read_window_csv(spark, out).collect())

    def label(s):
        a, b = t0 + dt.timedelta(seconds=s), t0 + dt.timedelta(seconds=s + 30)
        return a.strftime("%H%M%S") + "-" + b.strftime("%H%M%S")

    want = sorted([(label(-15), "a", 1), (label(0), "a", 2), (label(15), "a", 1), (label(30), "half", 1),
                   (label(45), "b", 2), (label(60), "b", 2)])
    assert got == want


def test_arrival_time_of_a_table(spark, odd_dir):
    got = P.stream_arrival_time(spark, odd_dir)
    path = os.path.join(odd_dir, "number_events.parquet")
    assert [r.timestamp.timestamp() for r in got.select("timestamp").distinct().collect()] == [
        pytest.approx(os.path.getmtime(path), abs=0.001)]
    assert got.select("number").exceptAll(spark.read.parquet(path).select("value")).isEmpty()
    assert got.count() == spark.read.parquet(path).count()


def test_window_csv_keeps_odd_lines(spark, tmp_out):
    t0 = dt.datetime(2026, 1, 1)
    odd = [' "a" , b ', "two\nlines", "cr\r\nlf", 'back\\"slash', "tab\t", ""]
    rows = [(v, t0) for v in odd] + [("last", t0 + dt.timedelta(seconds=90))]
    src, out = os.path.join(tmp_out, "src"), os.path.join(tmp_out, "out")
    _write_batches(spark, src, [rows], "value string, timestamp timestamp")
    lines = folder_stream(spark, src, "value string, timestamp timestamp", recursive=True)
    J.start_windows_to_csv(lines, out, out + "-ck", dated=True).awaitTermination()
    back = P.read_window_csv(spark, out).where(F.col("window") == "20260101000000-20260101000030").collect()
    assert sorted(r.value for r in back) == sorted(odd)


def test_number_model_reload_between_batches(spark, tmp_out):
    store = os.path.join(tmp_out, "store")
    P.publish_number_model(spark, store, 3)
    clock = {"t": 0.0}
    reloader = J.ModelReloader(lambda: P.load_current(spark, store, lambda p: P.NumberModel.load(spark, p)),
                               60, lambda: clock["t"])
    src = os.path.join(tmp_out, "src")
    _write_batches(spark, src, [[('{"number": "7", "timestamp": "2026-01-01T00:00:00"}',)]] * 2, "value string")
    out, ckpt = os.path.join(tmp_out, "out"), os.path.join(tmp_out, "ck")

    class Switch:
        def __init__(self):
            self.n = 0

        def __call__(self, df, batch_id):
            if batch_id == 1:
                P.publish_number_model(spark, store, 1)
                clock["t"] = 61.0
            v, times = reloader.current()
            sinks.write_batch(df.select(F.lit(v).alias("v"), F.lit(times).alias("t")), out, batch_id)

    q = folder_stream(spark, src, "value string", max_files_per_trigger=1, recursive=True).writeStream.foreachBatch(Switch())
    J._start(q, ckpt, True).awaitTermination()
    got = sorted((r.batch_id, r.v, r.t) for r in sinks.read_batches(spark, out).collect())
    assert got == [(0, 1, 3), (1, 2, 1)]
    assert spark.range(1).select(J.pad_repeat(F.lit("7"), 2, 3).alias("p")).first().p == "070707"
    assert spark.range(1).select(J.pad_repeat(F.lit("123"), 2, 1).alias("p")).first().p == "123"


def test_batch_time_is_shared_within_batch(spark, sf001):
    df = P.stream_batch_time(spark, sf001)
    per = df.groupBy("batch").agg(F.count_distinct("batch_time").alias("n"))
    assert per.where(F.col("n") != 1).count() == 0


def test_window_csv_round_trip(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "w")
    written = P.stream_windows_to_csv(spark, sf001, out)
    back = P.read_window_csv(spark, out)
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, back.collect()), key=repr)


def test_arrival_time_and_text_sink(spark, tmp_out):
    src = os.path.join(tmp_out, "src")
    _write_batches(spark, src, [[("a b",)], [("c",)]], "value string")
    stream = J.stamp_arrival_time(folder_stream(spark, src, "value string", max_files_per_trigger=1, recursive=True))
    out, ckpt = os.path.join(tmp_out, "txt"), os.path.join(tmp_out, "ck")
    J.start_text_sink(stream.select("value", "arrival"), out, ckpt).awaitTermination()
    lines = [r.value for r in spark.read.text(out).collect()]
    assert sorted(x.split("\t")[0] for x in lines) == ["a b", "c"]
    assert all(x.split("\t")[1] != "null" for x in lines)


def test_running_counts_can_be_saved_as_text(spark, tmp_out):
    src = os.path.join(tmp_out, "src")
    _write_batches(spark, src, [[("a",)], [("a",)]], "value string")
    counts = folder_stream(spark, src, "value string", max_files_per_trigger=1, recursive=True).groupBy("value").count()
    for mode in ("update", "complete"):
        out = os.path.join(tmp_out, mode)
        J.start_text_sink(counts, out, out + "-ck", mode=mode).awaitTermination()
        assert sorted(r.value for r in spark.read.text(out).collect()) == ["a\t1", "a\t2"]


def test_utc_results_do_not_depend_on_session_zone(spark):
    from rivulet.functions.scalars import utc_year
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([('{"number": "5", "timestamp": "2026-01-01T00:00:31.5Z"}',)], "value string")
        p = J.parse_number_events(df.withColumn("timestamp", F.current_timestamp()))
        r = p.select(F.unix_micros("event_time").alias("us"),
                     J.window_label(F.col("event_time"), F.col("event_time")).alias("label"),
                     utc_year(F.col("event_time")).alias("year")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.us == 1767225631500000 and r.label == "000031-000031" and r.year == 2026


def test_upsert_replay_and_snapshot_pointer(spark, tmp_out):
    target = os.path.join(tmp_out, "upsert")
    b0 = spark.createDataFrame([("a", 1), ("b", 2)], "word string, count long")
    b1 = spark.createDataFrame([("a", 3)], "word string, count long")
    for batch_id, df in ((0, b0), (1, b1), (1, b1)):  # batch 1 is replayed
        sinks.write_batch(df, target, batch_id)
    table = {r.word: r["count"] for r in sinks.latest_per_key(sinks.read_batches(spark, target), "word").collect()}
    assert table == {"a": 3, "b": 2}
    board = os.path.join(tmp_out, "board")
    sinks.publish_snapshot(J.top_k_rows(b0, 10), board, 0)
    # a version folder written without its pointer entry is not visible to readers
    J.top_k_rows(b1, 10).write.parquet(os.path.join(board, "versions", f"{5:012d}"))
    assert [(r.rank, r.word) for r in sinks.read_snapshot(spark, board).orderBy("rank").collect()] == [(1, "b"), (2, "a")]
    sinks.publish_snapshot(J.top_k_rows(b1, 10), board, 1)
    assert [(r.word, r["count"]) for r in sinks.read_snapshot(spark, board).collect()] == [("a", 3)]
    reader = sinks.read_snapshot(spark, board)
    sinks.publish_snapshot(J.top_k_rows(b0, 10), board, 1)  # a replayed batch leaves the version in use alone
    assert reader.count() == 1 and sinks.read_snapshot(spark, board).count() == 2


def test_keyed_table_merges_and_ignores_replays(spark, tmp_out):
    table, want = KeyedTable(os.path.join(tmp_out, "totals"), "word", buckets=4, merge_every=4), {}
    words = ["a", "b", "c", None, "d", "e", "f"]
    for batch in range(11):
        rows = [(w, 100 * batch + i) for i, w in enumerate(words) if (batch + i) % 3 == 0]
        changes = spark.createDataFrame(rows, "word string, count long")
        want |= dict(rows)
        if batch == 7:  # the merge fails after its base is written and before the log names it
            generation, _, folders = table._current(spark)
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(keyed_table, "LOG", "broken")
                with pytest.raises(Exception):
                    table._merge(spark, generation, batch, folders)
        table.upsert(changes, batch)
        table.upsert(changes, batch)
        assert {r["word"]: r["count"] for r in table.read(spark).collect()} == want
    generation, last_batch, folders = table._current(spark)
    assert (generation, last_batch) == (2, 7)
    # A merged base holds one row per key, whatever the number of batches.
    assert spark.read.parquet(*folders.values()).count() == len(words)
    table.upsert(spark.createDataFrame([("a", -1)], "word string, count long"), 3)  # an old batch again
    assert {r["word"]: r["count"] for r in table.read(spark).collect()} == want


def test_dated_window_labels(spark):
    t = dt.datetime(2026, 1, 1, 23, 59, 45)
    df = spark.createDataFrame([(t, t + dt.timedelta(seconds=30))], "s timestamp, e timestamp")
    r = df.select(J.window_label(F.col("s"), F.col("e")).alias("a"),
                  J.window_label(F.col("s"), F.col("e"), dated=True).alias("b")).first()
    assert r.a == "235945-000015" and r.b == "20260101235945-20260102000015"


def test_upsert_job_restart_from_checkpoint(spark, tmp_out):
    src = os.path.join(tmp_out, "src")
    _write_batches(spark, src, [[("a b",), ("a",)]], "value string")
    out, ckpt = KeyedTable(os.path.join(tmp_out, "t"), "word"), os.path.join(tmp_out, "ck")

    def run():
        lines = folder_stream(spark, src, "value string", max_files_per_trigger=1, recursive=True)
        J.start_upsert_counts(J.running_word_counts(lines), out, ckpt).awaitTermination()
        return {r.word: r["count"] for r in out.read(spark).collect()}

    first = run()
    assert first == {"a": 2, "b": 1}
    assert run() == first  # nothing new: the restart replays nothing and changes nothing
    _write_batches(spark, os.path.join(src, "more"), [[("b c",)]], "value string")
    assert run() == {"a": 2, "b": 2, "c": 1}
