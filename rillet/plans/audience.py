"""The audience of the session log: distinct users of any span of time, and who is likely to come back.

Both start from sessions with a user and a start time. Distinct users are estimated from one small
sketch per day, which can be stored and merged for any span without reading the log again.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.dates import calendar_day, month_index, month_text
from rillet.plans.sessions import distinct_session_rows
from rillet.scratch import new_run_folder, saved
from rillet.sources.files import read_table
from rillet.sources.sinks import write_parquet

#: Base-2 logarithm of a sketch's size. 12 takes up to 4 KB a day and errs by 1.6% (standard deviation).
SKETCH_SIZE = 12
#: Months before the scored one from which the model learns, each with the users known by then.
TRAINING_MONTHS = 3


def daily_summaries(joined: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``(day, users)``: one sketch of the distinct users of each calendar day."""
    known = joined.where("userid IS NOT NULL AND ts IS NOT NULL")
    return known.groupBy(calendar_day("ts").alias("day")).agg(F.hll_sketch_agg("userid", F.lit(size)).alias("users"))


def active_users_between(summaries: DataFrame, first_day: str, last_day: str) -> int:
    """Estimated distinct users from ``first_day`` to ``last_day`` (``yyyy-MM-dd``, both included)."""
    span = summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return span.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0))).first()[0]


def active_users_of_month_spans(summaries: DataFrame) -> DataFrame:
    """Estimated distinct users of every span between two months that have any.

    Days are merged into months first. Each span adds one month to the span before it, so the number of
    merges is the number of spans.
    """
    months = summaries.groupBy(month_text("day").alias("last_month")).agg(F.hll_union_agg("users").alias("users"))
    # One row per month in a single task: the calendar bounds it.
    starts = F.collect_list("last_month").over(Window.orderBy("last_month"))
    growing = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    spans = months.withColumn("_starts", starts).withColumn("first_month", F.explode("_starts"))
    return spans.select(
        "first_month", "last_month", F.hll_sketch_estimate(F.hll_union_agg("users").over(growing)).alias("active_users")
    )


def _month_features(user_months: DataFrame, month: int) -> DataFrame:
    """Each user's activity before ``month`` as a vector, and whether the user is active in it."""
    ago, before = F.lit(month) - F.col("month"), F.col("month") < month
    sessions_within = lambda months: F.log1p(F.sum(F.when(before & (ago <= months), F.col("sessions")).otherwise(0)))
    known_for, away_for = F.max(ago), F.min(F.when(before, ago))
    features = [
        *(F.max(F.when(ago == k, 1.0).otherwise(0.0)) for k in range(1, 7)),
        sessions_within(3),
        sessions_within(12),
        sessions_within(month),
        F.log(F.least(known_for, F.lit(36))),
        F.log(F.least(away_for, F.lit(13))),
        1 / known_for,
        F.count(F.when(before & (ago <= 12), 1)) / F.least(known_for, F.lit(12)),
    ]
    return (
        user_months.where(F.col("month") <= month)
        .groupBy("userid")
        .agg(F.min("month").alias("_first"), F.array(*features).alias("features"), F.max((ago == 0).cast("double")).alias("label"))
        .where(F.col("_first") < month)
        .select("userid", array_to_vector("features").alias("features"), "label")
    )


def return_scores(joined: DataFrame, month: str = "2024-12") -> DataFrame:
    """The chance that each user known before ``month`` (``yyyy-MM``) is active in it, and whether they were.

    A logistic regression learns from the months before: what users had done by then, and who came
    back. Nothing from ``month`` or later takes part. Without any earlier month to learn from, the
    chance is 0.5.
    """
    year, number = map(int, month.split("-"))
    scored = year * 12 + number - 1
    user_months, _ = saved(
        joined.where("userid IS NOT NULL AND ts IS NOT NULL")
        .groupBy("userid", month_index("ts").alias("month"))
        .agg(F.count_distinct("sessionid").alias("sessions")),
        "user-months",
    )
    examples = _month_features(user_months, scored - 1)
    for back in range(2, TRAINING_MONTHS + 1):
        examples = examples.unionByName(_month_features(user_months, scored - back))
    examples, _ = saved(examples, "return-examples")
    users = _month_features(user_months, scored)
    chance = F.lit(0.5)
    if not examples.isEmpty():
        users = LogisticRegression(regParam=1e-3, maxIter=100).fit(examples).transform(users)
        chance = vector_to_array("probability")[1]
    return users.select("userid", chance.alias("return_probability"), (F.col("label") == 1).alias("returned"))


def _joined_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    channels, starts = (read_table(spark, tables_dir, t) for t in ("user_session_channel", "session_timestamp"))
    return distinct_session_rows(channels, starts)


def active_users_any_span(
    spark: SparkSession, tables_dir: str, folder: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Store a sketch of each day's users in ``folder``, and answer all spans of months from those alone."""
    folder = folder or new_run_folder(spark, "daily-users")
    write_parquet(daily_summaries(_joined_once(spark, tables_dir)), folder, mode)
    return active_users_of_month_spans(spark.read.parquet(folder))


def user_return_scores(spark: SparkSession, tables_dir: str, month: str = "2024-12") -> DataFrame:
    """How likely each known user is to be active in ``month``."""
    return return_scores(_joined_once(spark, tables_dir), month)
