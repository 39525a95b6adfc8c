"""Structured Streaming jobs: word counts, windows, event-time parsing,
model scoring and published tables.

Transforms (``*_counts``, ``parse_*``) work on batch and streaming
DataFrames alike. ``start_*`` functions attach the sink, checkpoint and
output mode and return the running ``StreamingQuery``.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.json_text import json_object, json_string
from rivulet.functions.text import pad_repeat, words
from rivulet.streaming import sinks
from rivulet.streaming.keyed_table import KeyedTable


# --- transforms ------------------------------------------------------------

def word_rows(lines: DataFrame, text_col: str = "value", keep=()) -> DataFrame:
    """One row per word of each line (Unicode white-space tokenizer; case kept)."""
    return lines.select(*keep, F.explode(words(F.col(text_col))).alias("word"))


def running_word_counts(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Totals per word since the start of the stream (stateful)."""
    return word_rows(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def batch_word_counts(lines: DataFrame, ts: str = "timestamp", interval: str = "10 seconds",
                      text_col: str = "value") -> DataFrame:
    """Counts per word within each ``interval`` of arrival time, aligned to the epoch."""
    w = word_rows(lines, text_col, keep=[F.window(ts, interval).start.alias("batch_start")])
    return w.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))


def trailing_word_counts(lines: DataFrame, ts: str = "timestamp", length: str = "20 seconds",
                         slide: str = "10 seconds", text_col: str = "value", watermark: str | None = None) -> DataFrame:
    """Counts per word over sliding windows; only words present in a window appear."""
    src = lines.withWatermark(ts, watermark) if watermark else lines
    w = word_rows(src, text_col, keep=[F.window(ts, length, slide).alias("w")])
    return (w.groupBy("w", "word").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"))


def window_line_counts(df: DataFrame, key: str = "value", ts: str = "timestamp", length: str = "30 seconds",
                       slide: str = "15 seconds", watermark: str = "15 seconds") -> DataFrame:
    """Event-time sliding-window counts per key with a watermark (for append mode)."""
    return (df.withWatermark(ts, watermark).groupBy(F.window(ts, length, slide).alias("w"), F.col(key).alias("value"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "value", "count"))


# CSV options that keep values exactly: no trimming, and nulls spelled \N so
# that an empty string reads back as an empty string.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "nullValue": "\\N"}


def utc_clock(ts: Column) -> Column:
    """``HHmmss`` of an instant in UTC, whatever the session time zone."""
    sec = F.pmod(F.unix_seconds(ts), F.lit(86400))
    return F.format_string("%02d%02d%02d", (sec / 3600).cast("int"), ((sec % 3600) / 60).cast("int"), sec % 60)


def utc_day(ts: Column) -> Column:
    """``yyyyMMdd`` of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(ts) / 86400).cast("int")
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyyMMdd")


def window_label(start: Column, end: Column, dated: bool = False) -> Column:
    """``start-end`` window label, each end as ``HHmmss`` in UTC.

    Labels carry no date by default, so windows of different days share a
    label; ``dated=True`` prefixes each end with ``yyyyMMdd`` for multi-day data.
    """
    if dated:
        return F.concat(utc_day(start), utc_clock(start), F.lit("-"), utc_day(end), utc_clock(end))
    return F.concat(utc_clock(start), F.lit("-"), utc_clock(end))


def message_contents(records: DataFrame, topic: str = "messages") -> DataFrame:
    """``content`` of ``{uuid, content}`` JSON messages; unparseable records are skipped."""
    content = json_string(json_object(F.col("value"), "content variant")["content"])
    return records.where(F.col("topic") == topic).select(content.alias("content")).where(F.col("content").isNotNull())


def post_texts(records: DataFrame, topic: str = "posts") -> DataFrame:
    """Full text of truncated posts, else their text; records with neither are skipped."""
    j = json_object(F.col("value"), "text string, extended_tweet struct<full_text string>")
    text = F.coalesce(F.col("j.extended_tweet.full_text"), F.col("j.text"))
    return (records.where(F.col("topic") == topic).select(j.alias("j"))
            .select(text.alias("text")).where(F.col("text").isNotNull()))


EVENT_FIELDS = "number string, timestamp string"
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"


def parse_number_events(events: DataFrame, value: str = "value", arrival: str = "timestamp") -> DataFrame:
    """``(raw, arrival, number, event_time)`` from ``{"number": "N", "timestamp": ISO}`` payloads.

    ``number`` is an int when the text is an optional minus sign and digits;
    ``event_time`` accepts ISO-8601 date-times with an optional fraction and an
    optional ``Z``, read as UTC. A payload that is not a JSON object gives
    null for both.
    """
    j = json_object(F.col(value), EVENT_FIELDS)
    num = j["number"]
    ts = j["timestamp"]
    number = F.when(num.rlike(r"^-?[0-9]+$"), num.try_cast("int"))
    # An explicit +00:00 offset makes the parse independent of the session time zone.
    utc_text = F.concat(F.regexp_replace(ts, "Z$", ""), F.lit("+00:00"))
    event_time = F.when(ts.rlike(ISO_DATETIME),
                        F.try_to_timestamp(utc_text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX")))
    return events.select(F.col(value).alias("raw"), F.col(arrival).alias("arrival"),
                         number.alias("number"), event_time.alias("event_time"))


def event_numbers(events: DataFrame, value: str = "value") -> DataFrame:
    """The ``number`` text of parseable events; rows without it are skipped."""
    j = json_object(F.col(value), EVENT_FIELDS)
    return events.select(j["number"].alias("number")).where(F.col("number").isNotNull())


def stamp_arrival_time(df: DataFrame, source_col: str | None = None) -> DataFrame:
    """The time each record was received, as ``arrival``.

    Socket sources carry it in ``timestamp`` (pass ``source_col``); for file
    streams it is the modification time of the file that brought the record.
    """
    if source_col:
        return df.withColumn("arrival", F.col(source_col))
    return df.withColumn("arrival", F.col("_metadata.file_modification_time"))


def stamp_batch_time(df: DataFrame) -> DataFrame:
    """One timestamp shared by every row of a micro-batch (the batch's start time).

    ``df`` is the stream itself: its clock is part of the checkpoint, so a batch that is
    replayed after a failure gets the same time again. Inside ``foreachBatch`` it would get a new one.
    """
    return df.withColumn("batch_time", F.current_timestamp())


# --- jobs (sinks, modes, checkpoints) ----------------------------------------

def start_running_word_count(lines: DataFrame, output: str, checkpoint: str, mode: str = "update",
                             text_col: str = "value", available_now: bool = True):
    """Running totals per word, checkpointed; each batch stored under its batch id.

    ``update`` emits only words whose total changed in the batch; ``complete``
    emits every word every batch.
    """
    counts = running_word_counts(lines, text_col)
    writer = counts.writeStream.outputMode(mode).foreachBatch(sinks.batch_folder_writer(output))
    return _start(writer, checkpoint, available_now)


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None = None):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_running_totals(spark, output: str, mode: str = "update") -> DataFrame:
    """Final totals from the stored batches of ``start_running_word_count``."""
    b = sinks.read_batches(spark, output)
    return sinks.latest_per_key(b, "word") if mode == "update" else sinks.last_batch(b)


def top_k_rows(df: DataFrame, k: int) -> DataFrame:
    """``(rank, word, count)``: the ``k`` largest counts, ties by word."""
    w = Window.orderBy(F.desc("count"), F.asc("word"))
    top = df.orderBy(F.desc("count"), F.asc("word")).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def start_top_words(lines: DataFrame, output: str, checkpoint: str, k: int = 4, mode: str = "complete",
                    text_col: str = "value", available_now: bool = True):
    """After every batch, the top ``k`` of all words (complete) or of changed words (update)."""
    counts = running_word_counts(lines, text_col)

    def write(df, batch_id):
        sinks.write_batch(top_k_rows(df, k), output, batch_id)

    return _start(counts.writeStream.outputMode(mode).foreachBatch(write), checkpoint, available_now)


def start_upsert_counts(counts: DataFrame, target: KeyedTable, checkpoint: str, available_now: bool = True):
    """Keep the latest total of every key in ``target``; a replayed batch changes nothing."""
    return _start(counts.writeStream.outputMode("update").foreachBatch(target.upsert), checkpoint, available_now)


def start_batch_time(df: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Store every batch under its id, each row with the time at which its batch first started."""
    return _start(stamp_batch_time(df).writeStream.foreachBatch(sinks.batch_folder_writer(output)), checkpoint, available_now)


def start_leaderboard(counts: DataFrame, target: str, checkpoint: str, k: int = 10, available_now: bool = True):
    """Replace a top-``k`` snapshot after each batch: new version first, then the pointer."""
    def write(df, batch_id):
        sinks.publish_snapshot(top_k_rows(df, k), target, batch_id)

    return _start(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)


def start_windows_to_csv(df: DataFrame, output: str, checkpoint: str, key: str = "value", ts: str = "timestamp",
                         available_now: bool = True, dated: bool = False):
    """Closed sliding-window counts as CSV, one folder per label (append mode).

    Labels are ``HHmmss-HHmmss``, or ``yyyyMMddHHmmss-yyyyMMddHHmmss`` with ``dated``.
    """
    counts = window_line_counts(df, key, ts)
    labelled = counts.select(window_label(F.col("window_start"), F.col("window_end"), dated).alias("window"), "value", "count")
    # One task per label, so each folder gets one file instead of one per task.
    writer = (labelled.repartition("window").writeStream.outputMode("append").format("csv").options(**CSV_OPTIONS)
              .partitionBy("window").option("path", output))
    return _start(writer, checkpoint, available_now)


def start_text_sink(df: DataFrame, output: str | None, checkpoint: str, sep: str = "\t",
                    available_now: bool = True, mode: str = "append"):
    """Print every batch (``output=None``) or save it as text lines in one folder per batch id.

    Running counts need ``mode`` ``update`` (changed totals) or ``complete`` (all totals).
    A replayed batch replaces its own folder.
    """
    if output is None:
        return _start(df.writeStream.outputMode(mode).format("console").option("truncate", "false"), checkpoint, available_now)
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]

    def write(batch, batch_id):
        sinks.write_batch(batch.select(F.concat_ws(sep, *cols).alias("value")), output, batch_id, fmt="text")

    return _start(df.writeStream.outputMode(mode).foreachBatch(write), checkpoint, available_now)


def start_append(df: DataFrame, output: str, checkpoint: str, fmt: str = "parquet", available_now: bool = True):
    """Append a stateless stream to files (exactly-once through the file sink's log)."""
    writer = df.writeStream.outputMode("append").format(fmt).option("path", output)
    return _start(writer, checkpoint, available_now)


class ModelReloader:
    """Resolve the current published model before each batch, at most every ``interval`` seconds.

    ``load`` returns ``(version, model)``; ``clock`` is injectable so tests
    control when a reload is due. Each batch uses exactly one model version.
    """

    def __init__(self, load, interval: float = 60.0, clock=time.time):
        self.load, self.interval, self.clock = load, interval, clock
        self.version, self.model, self.loaded_at = None, None, None

    def current(self):
        now = self.clock()
        if self.model is None or now - self.loaded_at > self.interval:
            self.version, self.model = self.load()
            self.loaded_at = now
        return self.version, self.model


def start_number_model(events: DataFrame, output: str, checkpoint: str, reloader: ModelReloader,
                       available_now: bool = True):
    """Score each batch's numbers with the current number model, recording its version."""
    numbers = event_numbers(events)

    def write(df, batch_id):
        version, times = reloader.current()
        scored = df.select("number", pad_repeat(F.col("number"), 2, int(times)).alias("prediction"),
                           F.lit(version).cast("long").alias("model_version"))
        sinks.write_batch(scored, output, batch_id)

    return _start(numbers.writeStream.foreachBatch(write), checkpoint, available_now)


def start_classifier(messages: DataFrame, model, output: str, checkpoint: str, text_col: str = "message",
                     names=("ham", "spam"), available_now: bool = True):
    """Label streamed messages with a fitted pipeline loaded once on the driver.

    Spark ships the fitted model to the executors with the tasks; nothing is
    reloaded per row or per batch.
    """
    scored = model.transform(messages.withColumnRenamed(text_col, "message"))
    label = F.array(*[F.lit(n) for n in names])[F.col("prediction").cast("int")]
    out = scored.select(label.alias("label"), "message")
    return start_append(out, output, checkpoint, available_now=available_now)
