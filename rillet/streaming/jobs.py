"""Incremental versions of the reports, fed by folders that receive new files.

Each job reads its folder as a stream, keeps its state in Spark's checkpointed state
store and commits the current result after every batch (see ``snapshots``). When all
input has been processed, the committed result equals the batch report over the same
rows, whatever the batch sizes and however often the job was stopped and restarted.
No watermark is set: late rows count like any other, as the batch reports define.

``run`` starts a job and, with ``until_done``, processes everything available in as
many batches as ``files_per_batch`` allows, then stops.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.dates import month_text
from rillet.functions.text import quote_fields, split_answer
from rillet.streaming.lookup import bucketed_lookup, join_lookup
from rillet.streaming.snapshots import keyed_delta_writer, read_current, read_current_keyed, snapshot_writer

STATION_MIN_SCHEMA = T.StructType(
    [T.StructField("stationID", T.StringType()), T.StructField("min_temp", T.FloatType())]
)
SPEND_STATS_SCHEMA = T.StructType(
    [
        T.StructField("cust_id", T.StringType()),
        T.StructField("total_spent", T.DoubleType()),
        T.StructField("max_spent", T.FloatType()),
        T.StructField("avg_spent", T.DoubleType()),
    ]
)
CHANNEL_COUNT_SCHEMA = T.StructType(
    [T.StructField("channel", T.StringType()), T.StructField("count", T.LongType())]
)
MONTHLY_USERS_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("mau", T.LongType())]
)
LANGUAGE_RANKING_SCHEMA = T.StructType(
    [T.StructField("language_have", T.StringType()), T.StructField("count", T.LongType())]
)


def _stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def run(
    result: DataFrame,
    checkpoint: str,
    sink,
    output_mode: str = "complete",
    until_done: bool = True,
) -> StreamingQuery:
    """Start ``result`` with ``sink`` as its ``foreachBatch`` function."""
    writer = (
        result.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


def _full_state(batch: DataFrame, previous, spark) -> DataFrame:
    return batch


# ---- lowest TMIN per station ---------------------------------------------------------


def station_min_temperature_job(
    spark: SparkSession,
    readings_folder: str,
    result_folder: str,
    checkpoint: str,
    files_per_batch: int = 1,
    compact_every: int = 8,
) -> StreamingQuery:
    """Keep the lowest TMIN per station current as reading files arrive.

    Each batch emits only the stations whose minimum changed (update mode).
    """
    readings = _stream(spark, readings_folder, spark.read.parquet(readings_folder).schema, files_per_batch)
    lowest = (
        readings.where(F.col("measure_type") == "TMIN")
        .groupBy("stationID")
        .agg(F.min("temperature").alias("min_temp"))
    )
    sink = keyed_delta_writer(result_folder, STATION_MIN_SCHEMA, ["stationID"], compact_every)
    return run(lowest, checkpoint, sink, output_mode="update")


def current_station_min_temperature(spark: SparkSession, result_folder: str) -> DataFrame:
    return read_current_keyed(spark, result_folder, STATION_MIN_SCHEMA, ["stationID"])


# ---- spend per customer --------------------------------------------------------------


def customer_spend_stats_job(
    spark: SparkSession,
    lines_folder: str,
    result_folder: str,
    checkpoint: str,
    files_per_batch: int = 1,
    compact_every: int = 8,
) -> StreamingQuery:
    """Keep per-customer total, largest and mean spend current as purchase files arrive.

    Each batch emits only the customers it touched (update mode).
    """
    lines = _stream(spark, lines_folder, spark.read.parquet(lines_folder).schema, files_per_batch)
    amount = F.col("amount_spent")
    stats = lines.groupBy("cust_id").agg(
        F.sum(amount.cast("double")).alias("total_spent"),
        F.max(amount).alias("max_spent"),
        F.avg(amount.cast("double")).alias("avg_spent"),
    )
    sink = keyed_delta_writer(result_folder, SPEND_STATS_SCHEMA, ["cust_id"], compact_every)
    return run(stats, checkpoint, sink, output_mode="update")


def current_customer_spend_stats(spark: SparkSession, result_folder: str) -> DataFrame:
    return read_current_keyed(spark, result_folder, SPEND_STATS_SCHEMA, ["cust_id"])


# ---- sessions ------------------------------------------------------------------------


def _joined_starts(
    spark: SparkSession, starts_folder: str, channels: DataFrame, checkpoint: str, files_per_batch: int
) -> DataFrame:
    """New start rows joined to a bucketed snapshot of the channel table.

    The snapshot is written next to the checkpoint when the job starts; see ``lookup``
    for how each batch joins it without shuffling it again.
    """
    starts = _stream(spark, starts_folder, spark.read.parquet(starts_folder).schema, files_per_batch)
    lookup_folder = f"{checkpoint.rstrip('/')}-lookup-{uuid.uuid4().hex[:8]}"
    lookup, size = bucketed_lookup(
        spark, channels.select("sessionid", "userid", "channel"), "sessionid", lookup_folder
    )
    return join_lookup(spark, starts, lookup, size, "sessionid")


def channel_session_counts_job(
    spark: SparkSession,
    starts_folder: str,
    channels: DataFrame,
    result_folder: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep joined session rows per channel current as session start files arrive."""
    joined = _joined_starts(spark, starts_folder, channels, checkpoint, files_per_batch)
    counts = joined.groupBy("channel").agg(F.count(F.lit(1)).alias("count"))
    return run(counts, checkpoint, snapshot_writer(result_folder, _full_state, needs_previous=False))


def current_channel_session_counts(spark: SparkSession, result_folder: str) -> DataFrame:
    return read_current(spark, result_folder, CHANNEL_COUNT_SCHEMA).orderBy(F.col("count").desc())


def _add_new_users(batch: DataFrame, previous, spark) -> DataFrame:
    increments = batch.groupBy("month").agg(F.count("userid").alias("mau"))
    if previous is None:
        return increments
    return (
        previous.unionByName(increments)
        .groupBy("month")
        .agg(F.sum("mau").cast("long").alias("mau"))
    )


def monthly_active_users_job(
    spark: SparkSession,
    starts_folder: str,
    channels: DataFrame,
    result_folder: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep distinct users per month current as session start files arrive.

    The stream keeps each (month, user) pair once in its deduplication state, so a
    pair is emitted only the first time it is seen; each batch adds the new pairs per
    month to the previous result, a table with one row per month.
    """
    joined = _joined_starts(spark, starts_folder, channels, checkpoint, files_per_batch)
    first_seen = joined.select(month_text("ts").alias("month"), "userid").dropDuplicates(["month", "userid"])
    return run(first_seen, checkpoint, snapshot_writer(result_folder, _add_new_users), output_mode="append")


def current_monthly_active_users(spark: SparkSession, result_folder: str) -> DataFrame:
    return read_current(spark, result_folder, MONTHLY_USERS_SCHEMA).orderBy(F.col("month").asc_nulls_first())


# ---- survey ranking --------------------------------------------------------------------


def _top_50(batch: DataFrame, previous, spark) -> DataFrame:
    return batch.orderBy(F.col("count").desc(), F.col("language_have").asc()).limit(50)


def top_languages_used_job(
    spark: SparkSession, survey_folder: str, result_folder: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Keep the 50 most-mentioned used languages current as survey files arrive."""
    answers = _stream(spark, survey_folder, spark.read.parquet(survey_folder).schema, files_per_batch)
    counts = (
        answers.select(F.explode(split_answer("LanguageHaveWorkedWith")).alias("language_have"))
        .groupBy("language_have")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return run(counts, checkpoint, snapshot_writer(result_folder, _top_50, needs_previous=False))


def current_top_languages_used(spark: SparkSession, result_folder: str) -> DataFrame:
    return read_current(spark, result_folder, LANGUAGE_RANKING_SCHEMA).orderBy(
        F.col("count").desc(), F.col("language_have").asc()
    )


# ---- quote parsing -----------------------------------------------------------------------


def parse_quotes_job(
    spark: SparkSession, text_folder: str, output_folder: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Parse quote lines of every new text file and append them to ``output_folder``.

    Spark's file sink records each committed batch in the output folder's metadata
    log, so readers see every line exactly once even across restarts.
    """
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(text_folder)
    parsed = lines.select(*quote_fields("value"))
    query = (
        parsed.writeStream.format("parquet")
        .option("path", output_folder)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
