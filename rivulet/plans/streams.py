"""Streaming jobs run end to end over replayed tables.

Each function replays a table as a file stream (``availableNow``), runs the
Structured Streaming job with a fresh checkpoint under the session's shared
checkpoint folder, and returns the job's final result read back from its
sink as a batch DataFrame. Production runs attach the same jobs to a socket
or broker source instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.relational import row_index
from rivulet.models.store import load_current, publish_with
from rivulet.plans.reviews import WORD_REGEX_SQL
from rivulet.session import scratch_path
from rivulet.sources.files import read_table
from rivulet.streaming import jobs as J
from rivulet.streaming import sinks
from rivulet.streaming.keyed_table import KeyedTable
from rivulet.streaming.sources import BATCH_ROWS, ordered_stream, state_for_batches, table_stream


def _paths(spark: SparkSession, name: str):
    base = scratch_path(spark, name)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def _await(q):
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def stream_running_word_count(spark: SparkSession, data_dir: str, mode: str = "update") -> DataFrame:
    """Running word totals over the socket lines, surviving restarts through the checkpoint."""
    out, ckpt = _paths(spark, "running-word-count")
    _await(J.start_running_word_count(table_stream(spark, data_dir, "socket_lines"), out, ckpt, mode))
    return J.read_running_totals(spark, out, mode)


def stream_top_words(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The four words with the highest running totals after the last batch."""
    out, ckpt = _paths(spark, "top-words")
    _await(J.start_top_words(table_stream(spark, data_dir, "socket_lines"), out, ckpt, k))
    return sinks.last_batch(sinks.read_batches(spark, out)).select("rank", "word", "count")


def stream_batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per 10-second batch of arrival time, nothing carried over between batches.

    Each micro-batch stores its per-interval counts under its batch id; an
    interval whose rows arrive in two micro-batches is summed on read.
    """
    out, ckpt = _paths(spark, "batch-word-count")

    def write(df, batch_id):
        sinks.write_batch(J.batch_word_counts(df), out, batch_id)

    q = table_stream(spark, data_dir, "socket_lines").writeStream.foreachBatch(write)
    _await(J._start(q, ckpt, True))
    stored = sinks.read_batches(spark, out)
    return stored.groupBy("batch_start", "word").agg(F.sum("count").alias("count"))


def stream_trailing_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over 20-second windows sliding every 10 seconds of arrival time."""
    out, ckpt = _paths(spark, "trailing-word-count")
    counts = J.trailing_word_counts(table_stream(spark, data_dir, "socket_lines"))
    q = counts.writeStream.outputMode("update").foreachBatch(sinks.batch_folder_writer(out))
    _await(J._start(q, ckpt, True))
    return sinks.latest_per_key(sinks.read_batches(spark, out), ["window_start", "word"]).select(
        "window_start", "window_end", "word", "count")


def stream_window_line_count(spark: SparkSession, data_dir: str, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Counts of identical lines in 30-second windows every 15 seconds, each written once when it closes.

    The lines are replayed in stored order in batches of at most ``batch_rows`` rows. After each
    batch the watermark moves on: closed windows are written and forgotten, and
    rows that come too late for a closed window no longer count in it.
    """
    out, ckpt = _paths(spark, "window-line-count")
    counts = J.window_line_counts(ordered_stream(spark, data_dir, "socket_lines", batch_rows))
    with state_for_batches(spark, batch_rows):
        query = J.start_append(counts, out, ckpt)
    _await(query)
    return spark.read.schema(counts.schema).parquet(out)


def _windows_to_csv(spark: SparkSession, data_dir: str, output: str | None, dated: bool) -> DataFrame:
    out, ckpt = _paths(spark, "windows-csv")
    out = output or out
    lines = ordered_stream(spark, data_dir, "socket_lines")
    with state_for_batches(spark):
        query = J.start_windows_to_csv(lines, out, ckpt, dated=dated)
    _await(query)
    return read_window_csv(spark, out)


def stream_windows_to_csv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Closed window counts written as CSV under one folder per ``HHmmss-HHmmss`` label."""
    return _windows_to_csv(spark, data_dir, output, dated=False)


def stream_windows_to_csv_dated(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The same under labels with dates, so that different days never share a folder."""
    return _windows_to_csv(spark, data_dir, output, dated=True)


def stream_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word totals saved as text after every batch, highest first; returns the last batch's lines."""
    out, ckpt = _paths(spark, "saved-counts")
    counts = J.running_word_counts(table_stream(spark, data_dir, "socket_lines"))
    _await(J.start_text_sink(counts.orderBy(F.desc("count"), "word"), out, ckpt, mode="complete"))
    return sinks.last_batch(spark.read.text(out)).select(F.col("value").alias("line"))


def stream_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of a file stream with the time at which its file arrived."""
    out, ckpt = _paths(spark, "arrival-time")
    stamped = J.stamp_arrival_time(table_stream(spark, data_dir, "number_events"))
    _await(J.start_append(stamped.select(F.col("value").alias("number"), F.col("arrival").alias("timestamp")), out, ckpt))
    return spark.read.schema("number string, timestamp timestamp").parquet(out)


def read_window_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back the labelled window counts written by ``stream_windows_to_csv``."""
    return (spark.read.options(**J.CSV_OPTIONS).option("multiLine", "true")
            .schema("value string, count long, window string").csv(path).select("window", "value", "count"))


def stream_message_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word totals over the content of broker messages (re-sent messages count again)."""
    out, ckpt = _paths(spark, "message-word-count")
    contents = J.message_contents(table_stream(spark, data_dir, "topic_records"))
    _await(J.start_running_word_count(contents, out, ckpt, "update", text_col="content"))
    return J.read_running_totals(spark, out, "update")


def stream_upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table of latest totals per word, upserted each batch."""
    out, ckpt = _paths(spark, "upsert-counts")
    totals = KeyedTable(out, "word", merge_every=3)
    counts = J.running_word_counts(J.message_contents(ordered_stream(spark, data_dir, "topic_records")), "content")
    _await(J.start_upsert_counts(counts, totals, ckpt))
    return totals.read(spark).select("word", "count")


def stream_leaderboard(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The top-ten leaderboard after the last batch, read from the newest published snapshot."""
    out, ckpt = _paths(spark, "leaderboard")
    counts = J.running_word_counts(J.message_contents(table_stream(spark, data_dir, "topic_records")), "content")
    _await(J.start_leaderboard(counts, out, ckpt, k))
    return sinks.read_snapshot(spark, out).select("rank", "word", "count")


def stream_post_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts over post texts, most frequent first."""
    out, ckpt = _paths(spark, "post-word-count")
    texts = J.post_texts(table_stream(spark, data_dir, "topic_records"))
    _await(J.start_running_word_count(texts, out, ckpt, "update", text_col="text"))
    return J.read_running_totals(spark, out, "update").orderBy(F.desc("count"), F.asc("word"))


def stream_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number events with the event time taken from the payload beside the arrival time."""
    out, ckpt = _paths(spark, "event-time")
    parsed = J.parse_number_events(table_stream(spark, data_dir, "number_events"))
    _await(J.start_append(parsed, out, ckpt))
    return spark.read.parquet(out).select("raw", "arrival", "number", "event_time")


def stream_batch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event stamped with the time its micro-batch started (shared by the batch)."""
    out, ckpt = _paths(spark, "batch-time")
    _await(J.start_batch_time(ordered_stream(spark, data_dir, "number_events"), out, ckpt))
    return sinks.read_batches(spark, out).select("value", F.col("timestamp").alias("arrival"), "batch_time",
                                                 F.col(sinks.BATCH_COL).alias("batch"))


class NumberModel:
    """The toy number model: its only parameter is how often to repeat the padded number."""

    def __init__(self, times: int):
        self.times = times

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.times,)], "times int").coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> int:
        return spark.read.parquet(path).first().times


def publish_number_model(spark: SparkSession, store: str, times: int) -> int:
    """Publish a number model version with the store's write-then-point protocol."""
    return publish_with(spark, store, lambda path: NumberModel(times).save(spark, path))


def stream_number_model(spark: SparkSession, data_dir: str, times: int = 3) -> DataFrame:
    """Apply the current number model to each event, reloading newer versions between batches."""
    out, ckpt = _paths(spark, "number-model")
    store = scratch_path(spark, "number-model-store")
    publish_number_model(spark, store, times)
    reloader = J.ModelReloader(lambda: load_current(spark, store, lambda p: NumberModel.load(spark, p)))
    _await(J.start_number_model(table_stream(spark, data_dir, "number_events"), out, ckpt, reloader))
    return sinks.read_batches(spark, out).select("number", "prediction")


def stream_classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label replayed messages as spam or ham with the published text classifier."""
    from rivulet.plans.messages import best_text_classifier
    store = scratch_path(spark, "spam-model-store")
    best_text_classifier(spark, data_dir, store)
    _, model = load_current(spark, store)
    out, ckpt = _paths(spark, "classify-messages")
    lines = table_stream(spark, data_dir, "sms_lines")
    v = F.col("value")
    message = F.when(F.instr(v, "\t") > 0, F.expr("substr(value, instr(value, '\t') + 1)")).otherwise(v)
    _await(J.start_classifier(lines.select(message.alias("message")), model, out, ckpt))
    return spark.read.parquet(out).select("label", "message")


# ---------------------------------------------------------------------------
# DuckDB SQL for the final results.

_WORDS_SQL = f"SELECT unnest(regexp_extract_all(value, '{WORD_REGEX_SQL}')) AS word FROM socket_lines"

STREAM_RUNNING_WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({_WORDS_SQL}) GROUP BY word"

STREAM_TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({STREAM_RUNNING_WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 4
"""

STREAM_BATCH_WORD_COUNT_SQL = f"""
SELECT to_timestamp(floor(epoch_us("timestamp") / 10000000) * 10) AS batch_start, word, count(*) AS count
FROM (SELECT "timestamp", unnest(regexp_extract_all(value, '{WORD_REGEX_SQL}')) AS word FROM socket_lines)
GROUP BY 1, 2
"""

STREAM_TRAILING_WORD_COUNT_SQL = f"""
WITH w AS (SELECT floor(epoch_us("timestamp") / 10000000) * 10 AS s0,
                  unnest(regexp_extract_all(value, '{WORD_REGEX_SQL}')) AS word FROM socket_lines),
x AS (SELECT s0 AS s, word FROM w UNION ALL SELECT s0 - 10 AS s, word FROM w)
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 20) AS window_end, word, count(*) AS count
FROM x GROUP BY s, word
"""

_CONTENT_WORDS_SQL = f"""
WITH v AS (SELECT value FROM topic_records WHERE topic = 'messages' AND json_valid(value)),
o AS (SELECT value FROM v WHERE json_type(value) = 'OBJECT')
SELECT unnest(regexp_extract_all(value ->> '$.content', '{WORD_REGEX_SQL}')) AS word
FROM o WHERE json_type(value, '$.content') = 'VARCHAR'
"""

STREAM_MESSAGE_WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({_CONTENT_WORDS_SQL}) GROUP BY word"
STREAM_UPSERT_COUNTS_SQL = STREAM_MESSAGE_WORD_COUNT_SQL
STREAM_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({STREAM_MESSAGE_WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 10
"""

STREAM_POST_WORD_COUNT_SQL = f"""
WITH v AS (SELECT value FROM topic_records WHERE topic = 'posts' AND json_valid(value)),
p AS (SELECT value FROM v WHERE json_type(value) = 'OBJECT'),
t AS (SELECT coalesce(value ->> '$.extended_tweet.full_text', value ->> '$.text') AS text FROM p)
SELECT word, count(*) AS count FROM (SELECT unnest(regexp_extract_all(text, '{WORD_REGEX_SQL}')) AS word FROM t WHERE text IS NOT NULL)
GROUP BY word ORDER BY count DESC, word
"""

STREAM_EVENT_TIME_SQL = r"""
WITH e AS (SELECT value, "timestamp", json_valid(value) AS ok FROM number_events),
v AS (SELECT value, "timestamp", json_type(value) = 'OBJECT' AS obj FROM e WHERE ok),
f AS (SELECT value, "timestamp", CASE WHEN obj THEN value ->> '$.number' END AS n,
             CASE WHEN obj THEN value ->> '$.timestamp' END AS t FROM v
      UNION ALL SELECT value, "timestamp", NULL, NULL FROM e WHERE NOT ok)
SELECT value AS raw, "timestamp" AS arrival,
       CASE WHEN regexp_full_match(n, '-?[0-9]+') THEN TRY_CAST(n AS INTEGER) END AS number,
       CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')
            THEN TRY_CAST(replace(t, 'Z', '') || '+00' AS TIMESTAMPTZ) END AS event_time
FROM f
"""

STREAM_NUMBER_MODEL_SQL = """
WITH v AS (SELECT value FROM number_events WHERE json_valid(value)),
e AS (SELECT value FROM v WHERE json_type(value) = 'OBJECT'),
n AS (SELECT value ->> '$.number' AS number FROM e)
SELECT number, repeat(lpad(number, CAST(greatest(2, length(number)) AS INTEGER), '0'), 3) AS prediction FROM n WHERE number IS NOT NULL
"""


# Where batches end decides whether a late row still counts. ``most`` counts every row; ``least`` leaves out
# the rows that stand behind one with a time at least 15 seconds after the window's end.
WINDOW_LINE_COUNT_BOUNDS_SQL = """
WITH l AS (SELECT value, epoch_us("timestamp") AS t, row_number() OVER () AS n FROM socket_lines),
p AS (SELECT value, t, max(t) OVER (ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM l),
w AS (SELECT value, before, unnest([t // 15000000 * 15 - 15, t // 15000000 * 15]) AS s FROM p),
f AS (SELECT max(t) / 1000000 - 15 AS closed FROM l)
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 30) AS window_end, value,
       count(*) FILTER (WHERE before IS NULL OR before < (s + 45) * 1000000) AS least, count(*) AS most
FROM w, f WHERE s + 30 <= closed GROUP BY s, value
"""

STREAM_SAVED_COUNTS_SQL = f"SELECT word || chr(9) || count AS line FROM ({STREAM_RUNNING_WORD_COUNT_SQL})"


def ordered_row_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Socket lines and number events side by side, each in order of time and text."""
    lines, events = (row_index(read_table(spark, data_dir, t).select("value", "timestamp"), ["timestamp", "value"])
                     for t in ("socket_lines", "number_events"))
    return (lines.select("_idx", F.col("value").alias("line"), F.col("timestamp").alias("line_time"))
            .join(events.select("_idx", F.col("value").alias("event"), F.col("timestamp").alias("event_time")), "_idx", "full")
            .select((F.col("_idx") + 1).alias("position"), "line", "line_time", "event", "event_time"))


ORDERED_ROW_PAIRS_SQL = """
WITH l AS (SELECT row_number() OVER (ORDER BY timestamp, value) AS position, value, timestamp FROM socket_lines),
     e AS (SELECT row_number() OVER (ORDER BY timestamp, value) AS position, value, timestamp FROM number_events)
SELECT coalesce(l.position, e.position) AS position, l.value AS line, l.timestamp AS line_time,
       e.value AS event, e.timestamp AS event_time
FROM l FULL JOIN e ON l.position = e.position
"""
