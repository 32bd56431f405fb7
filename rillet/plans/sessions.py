"""Sessions: which user started a session through which channel, and when.

The two inputs join on ``sessionid`` compared as exact text; repeated keys on either
side multiply, as an inner join defines. Timestamps are wall-clock values, so a day
or month is the one written in the data. Distinct-user counts are exact unless the
name says ``approx``. A hot user is bounded by partial aggregation, and the
per-user windows below run over one row per user and day or month, never over a
user's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.dates import calendar_day, month_index, month_text, week_monday
from rillet.operators.graph import connected_components
from rillet.operators.sequences import consecutive_gaps
from rillet.scratch import checkpoint_root, new_run_folder
from rillet.sources.files import read_table
from rillet.sources.jdbc import hash_slice_predicates, read_jdbc_table
from rillet.sources.sinks import write_parquet

SESSION_COLUMNS = ["userid", "sessionid", "channel", "ts"]
ROLLING_DAYS = 28


def session_rows(channels: DataFrame, starts: DataFrame, how: str = "inner") -> DataFrame:
    """Channel rows joined to start rows on ``sessionid``; one ``sessionid`` column.

    ``how`` is any Spark join type. For right and full outer joins ``sessionid`` is
    the value of whichever side has one.
    """
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return channels.join(starts.select("sessionid"), "sessionid", how).select(
            "userid", "sessionid", "channel"
        )
    return channels.join(starts, "sessionid", how).select(*SESSION_COLUMNS)


def sessions_per_channel(channels: DataFrame, starts: DataFrame) -> DataFrame:
    """Joined rows per channel, largest first (equal counts by channel).

    Start rows are first reduced to one count per session, so the shuffle of the
    larger side carries one row per session instead of one per start row.
    """
    starts_per_session = starts.groupBy("sessionid").agg(F.count(F.lit(1)).alias("_starts"))
    return (
        channels.join(starts_per_session, "sessionid")
        .groupBy("channel")
        .agg(F.sum("_starts").cast("long").alias("count"))
        .orderBy(F.col("count").desc(), F.col("channel").asc_nulls_first())
    )


def monthly_active(joined: DataFrame) -> DataFrame:
    """Exact distinct users per ``yyyy-MM`` month, oldest first, NULL month first."""
    return (
        joined.groupBy(month_text("ts").alias("month"))
        .agg(F.count_distinct("userid").alias("mau"))
        .orderBy(F.col("month").asc_nulls_first())
    )


def monthly_active_approx(joined: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per month; the months are exact."""
    return joined.groupBy(month_text("ts").alias("month")).agg(
        F.approx_count_distinct("userid", rsd).alias("mau_approx")
    )


def active_by_period(joined: DataFrame, period, name: str, count_name: str) -> DataFrame:
    """Distinct users per calendar period of ``ts``; rows without ``ts`` are left out."""
    return (
        joined.where(F.col("ts").isNotNull())
        .groupBy(period(F.col("ts")).alias(name))
        .agg(F.count_distinct("userid").alias(count_name))
    )


def monthly_active_by_channel(joined: DataFrame) -> DataFrame:
    """Distinct users per month and channel."""
    return joined.groupBy(month_text("ts").alias("month"), "channel").agg(
        F.count_distinct("userid").alias("mau")
    )


def monthly_channel_share(joined: DataFrame) -> DataFrame:
    """Per month and channel: joined rows and their share of the month's rows.

    The month total is a window over the already aggregated (month, channel) rows, so
    each window partition holds one row per channel.
    """
    counts = joined.groupBy(month_text("ts").alias("month"), "channel").agg(F.count(F.lit(1)).alias("sessions"))
    total = F.sum("sessions").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("sessions") / total)


def _user_days(joined: DataFrame) -> DataFrame:
    return (
        joined.where(F.col("ts").isNotNull() & F.col("userid").isNotNull())
        .select("userid", calendar_day("ts").alias("day"))
        .distinct()
    )


def rolling_active(joined: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """For each active day, distinct users active in the ``days`` days ending that day.

    Each user-day covers the window ends from that day until the user's next active
    day or ``days - 1`` days later, whichever is first, so the covered spans of one
    user never overlap; counting covered ends per day is then an exact distinct count
    done with map-side partial sums in a single pass over the joined rows.
    """
    user_days = _user_days(joined)
    nxt = F.lead("day").over(Window.partitionBy("userid").orderBy("day"))
    spans = user_days.withColumn("_next", nxt).select(
        F.col("day").alias("_from"),
        F.least(
            F.date_add(F.col("day"), days - 1),
            F.coalesce(F.date_sub(F.col("_next"), 1), F.date_add(F.col("day"), days - 1)),
        ).alias("_to"),
    )
    # Offset 0 of a span is the user-day itself, so it also marks the day as active.
    return (
        spans.select(F.posexplode(F.sequence("_from", "_to")).alias("_offset", "day"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("active_28d"),
            F.max(F.col("_offset") == 0).alias("_active"),
        )
        .where(F.col("_active"))
        .drop("_active")
    )


def first_session(joined: DataFrame) -> DataFrame:
    """Each user's earliest start time, over rows with a user and a time."""
    return (
        joined.where(F.col("userid").isNotNull() & F.col("ts").isNotNull())
        .groupBy("userid")
        .agg(F.min("ts").alias("first_ts"))
    )


def new_users_per_month(joined: DataFrame) -> DataFrame:
    """Users counted in the ``yyyy-MM`` month of their earliest session."""
    return (
        first_session(joined)
        .groupBy(month_text("first_ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )


def retention_cohorts(joined: DataFrame) -> DataFrame:
    """Active users per first-session month and whole months since it."""
    user_months = (
        joined.where(F.col("userid").isNotNull() & F.col("ts").isNotNull())
        .select("userid", month_index("ts").alias("_m"))
        .distinct()
    )
    cohort = F.min("_m").over(Window.partitionBy("userid"))
    labelled = user_months.withColumn("_cohort", cohort)
    cohort_text = F.format_string(
        "%04d-%02d", F.floor(F.col("_cohort") / 12).cast("int"), (F.pmod(F.col("_cohort"), F.lit(12)) + 1).cast("int")
    )
    return labelled.groupBy(
        cohort_text.alias("cohort_month"), (F.col("_m") - F.col("_cohort")).cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("users"))


def first_touch(joined: DataFrame) -> DataFrame:
    """Each user's earliest start time and the smallest non-NULL channel at that time."""
    first = F.min(
        F.struct(
            F.col("ts").alias("t"),
            F.col("channel").isNull().alias("missing"),
            F.col("channel").alias("c"),
        )
    )
    return (
        joined.where(F.col("userid").isNotNull() & F.col("ts").isNotNull())
        .groupBy("userid")
        .agg(first.alias("_first"))
        .select("userid", F.col("_first.t").alias("first_ts"), F.col("_first.c").alias("channel"))
    )


def activity_summary(joined: DataFrame) -> DataFrame:
    """Per user: distinct sessions, first and last start, distinct active days."""
    return (
        joined.where(F.col("userid").isNotNull())
        .groupBy("userid")
        .agg(
            F.count_distinct("sessionid").alias("sessions"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_distinct(calendar_day("ts")).alias("active_days"),
        )
    )


def session_intervals(channels: DataFrame, starts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per user: sessions with a start time, and the approximate median gap in seconds
    between consecutive session starts (NULL for a user with one session).

    A session starts at its earliest recorded time. The gaps come from
    ``consecutive_gaps``, which never gathers one user's sessions into one task.
    """
    checkpoint_root(channels.sparkSession)
    first = starts.where(F.col("ts").isNotNull()).groupBy("sessionid").agg(F.min("ts").alias("start"))
    user_sessions = (
        channels.where(F.col("userid").isNotNull())
        .select("userid", "sessionid")
        .distinct()
        .join(first, "sessionid")
        .checkpoint()
    )
    counts = user_sessions.groupBy("userid").agg(F.count(F.lit(1)).alias("sessions"))
    medians = (
        consecutive_gaps(user_sessions, "userid", "start", "gap")
        .groupBy("userid")
        .agg(F.percentile_approx("gap", 0.5, accuracy).alias("median_gap_seconds"))
    )
    return counts.join(medians, "userid", "left")


def channel_paths(channels: DataFrame, starts: DataFrame, sessions_in_path: int = 3) -> DataFrame:
    """Users per path: the channels of a user's first sessions, in start order.

    A session starts at its earliest recorded time and counts under the smallest
    channel listed for it with that user ('(none)' if none); ties in start time are
    ordered by session id. Keeping only the first sessions per user is a window with a
    row limit, which Spark applies on each task before the shuffle, so a user with
    many sessions sends at most ``sessions_in_path`` rows per task.
    """
    first = starts.where(F.col("ts").isNotNull()).groupBy("sessionid").agg(F.min("ts").alias("start"))
    user_sessions = (
        channels.where(F.col("userid").isNotNull())
        .groupBy("userid", "sessionid")
        .agg(F.min("channel").alias("channel"))
        .join(first, "sessionid")
    )
    order = Window.partitionBy("userid").orderBy("start", "sessionid")
    firsts = user_sessions.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= sessions_in_path)
    steps = F.array_sort(F.collect_list(F.struct("_n", F.coalesce("channel", F.lit("(none)")).alias("c"))))
    paths = firsts.groupBy("userid").agg(F.array_join(F.transform(steps, lambda x: x["c"]), " > ").alias("path"))
    return paths.groupBy("path").agg(F.count(F.lit(1)).alias("users"))


def earliest_start(starts: DataFrame) -> DataFrame:
    """One row per session: its earliest non-NULL start and its number of start rows."""
    return starts.groupBy("sessionid").agg(
        F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("rows")
    )


def conflicting_sessions(channels: DataFrame) -> DataFrame:
    """Sessions listed with two or more different (user, channel) combinations.

    One pass finds them: a session has two combinations exactly when the smallest and
    largest (user, channel) pair differ (NULL counting as a value). The distinct user
    and channel counts are then taken over the rows of those sessions only, so the
    costly distinct aggregation never runs over the whole table.
    """
    combo = F.struct("userid", "channel")
    found = (
        channels.groupBy("sessionid")
        .agg(F.count(F.lit(1)).alias("rows"), F.min(combo).alias("_lo"), F.max(combo).alias("_hi"))
        .where(~F.col("_lo").eqNullSafe(F.col("_hi")))
        .select("sessionid", "rows")
    )
    counts = (
        channels.join(found.select("sessionid"), "sessionid", "left_semi")
        .groupBy("sessionid")
        .agg(F.count_distinct("userid").alias("users"), F.count_distinct("channel").alias("channels"))
    )
    return found.join(counts, "sessionid").select("sessionid", "rows", "users", "channels")


def identity_components(channels: DataFrame) -> DataFrame:
    """Users linked through shared sessions, labelled by the smallest user id.

    Only sessions with two or more distinct users link anyone; each such session
    contributes star edges from its users to its smallest user, never all pairs.
    """
    pairs = channels.where(F.col("userid").isNotNull()).select("sessionid", "userid").distinct()
    shared = (
        pairs.groupBy("sessionid")
        .agg(F.min("userid").alias("hub"), F.count(F.lit(1)).alias("_users"))
        .where(F.col("_users") >= 2)
    )
    edges = pairs.join(shared, "sessionid").where(F.col("userid") != F.col("hub")).select(
        F.col("userid").alias("src"), F.col("hub").alias("dst")
    )
    nodes = pairs.select(F.col("userid").alias("userid")).distinct()
    return connected_components(edges, nodes, "src", "dst", "userid", "component_id")


def read_session_tables_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    schema: str,
    slices: int = 16,
) -> tuple[DataFrame, DataFrame]:
    """Both session tables from a relational database, each read in ``slices`` parallel parts.

    Rows are split by ranges of ``sessionid``, so every slice is a plain
    predicate the database can answer from its own index; column names and types come
    from the database. ``url`` and ``properties`` (user, password, driver) come from the
    caller and are never written in a job.
    """
    predicates = hash_slice_predicates("sessionid", slices)
    channels = read_jdbc_table(spark, url, f"{schema}.user_session_channel", properties=properties, predicates=predicates)
    starts = read_jdbc_table(spark, url, f"{schema}.session_timestamp", properties=properties, predicates=predicates)
    return channels, starts


def copy_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    target: str,
    slices: int = 16,
    mode: str = "errorifexists",
) -> DataFrame:
    """Copy a schema-qualified session table into a Parquet folder, read in parallel slices.

    Every row is copied unchanged, repeated rows included; returns the copy.
    """
    source = read_jdbc_table(spark, url, table, properties=properties, predicates=hash_slice_predicates("sessionid", slices))
    write_parquet(source, target, mode)
    return spark.read.parquet(target)


# ---- the SQL forms ----------------------------------------------------------------

CHANNEL_UNIQUE_USERS_SQL = """
WITH started AS (SELECT DISTINCT sessionid FROM {starts}),
     visits AS (SELECT DISTINCT channel, sessionid, userid FROM {channels})
SELECT channel, count(DISTINCT userid) AS unique_users
FROM visits LEFT SEMI JOIN started USING (sessionid)
GROUP BY channel
ORDER BY channel ASC NULLS FIRST
"""

MONTHLY_ACTIVE_USERS_SQL = """
WITH session_months AS (SELECT DISTINCT sessionid, left(ts, 7) AS month FROM {starts}),
     session_users AS (SELECT DISTINCT sessionid, userid FROM {channels}),
     active AS (SELECT DISTINCT month, userid FROM session_months JOIN session_users USING (sessionid))
SELECT month, count(userid) AS mau
FROM active
GROUP BY month
ORDER BY month DESC
"""


def register_session_views(
    channels: DataFrame,
    starts: DataFrame,
    channels_view: str = "user_session_channel",
    starts_view: str = "session_timestamp",
) -> dict[str, str]:
    """Register both inputs as temporary views, replacing earlier ones of those names."""
    channels.createOrReplaceTempView(channels_view)
    starts.createOrReplaceTempView(starts_view)
    return {"channels": channels_view, "starts": starts_view}


def channel_unique_users_by_sql(spark: SparkSession, channels: DataFrame, starts: DataFrame) -> DataFrame:
    views = register_session_views(channels, starts)
    return spark.sql(CHANNEL_UNIQUE_USERS_SQL.format(**views))


def monthly_active_by_sql(spark: SparkSession, channels: DataFrame, starts: DataFrame) -> DataFrame:
    views = register_session_views(channels, starts)
    return spark.sql(MONTHLY_ACTIVE_USERS_SQL.format(**views))


def monthly_growth(channels: DataFrame, starts: DataFrame) -> DataFrame:
    """Per month: active users, split into new, retained and returned ones, and users lost.

    Each side is reduced to one row per session and user, or session and month, before
    the join. The window per user runs over one row per active month, the one over
    months over one row per month.
    """
    users = channels.where(F.col("userid").isNotNull()).select("sessionid", "userid").distinct()
    months = starts.where(F.col("ts").isNotNull()).select("sessionid", month_index("ts").alias("_month")).distinct()
    month, previous = F.col("_month"), F.col("_previous")
    per_month = (
        users.join(months, "sessionid")
        .select("userid", "_month")
        .distinct()
        .withColumn("_previous", F.lag("_month").over(Window.partitionBy("userid").orderBy("_month")))
        .groupBy("_month")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.count_if(previous.isNull()).alias("new_users"),
            F.count_if(previous == month - 1).alias("retained_users"),
            F.count_if(previous < month - 1).alias("returned_users"),
        )
    )
    in_order = Window.orderBy("_month")
    month_before = F.when(F.lag("_month").over(in_order) == month - 1, F.lag("active_users").over(in_order))
    return per_month.select(
        F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1).alias("month"),
        "active_users",
        "new_users",
        "retained_users",
        "returned_users",
        F.coalesce(month_before - F.col("retained_users"), F.lit(0)).cast("long").alias("churned_users"),
    )


def checked_sessions(channels: DataFrame, starts: DataFrame) -> DataFrame:
    """One row per session of either table, with the first reason to reject it, if any.

    Both tables meet in one aggregation by session, so repeated rows never multiply.
    User and channel are NULL when the session has none or its rows disagree.
    """
    owner = F.struct("userid", "channel")
    rows = channels.select("sessionid", owner.alias("_owner")).unionByName(
        starts.select("sessionid", F.col("ts").alias("_ts")), allowMissingColumns=True
    )
    known, agreed = F.col("_first").isNotNull(), F.col("_first").eqNullSafe(F.col("_last"))
    return (
        rows.groupBy("sessionid")
        .agg(F.min("_owner").alias("_first"), F.max("_owner").alias("_last"), F.min("_ts").alias("started_at"))
        .select(
            "sessionid",
            F.when(agreed, F.col("_first.userid")).alias("userid"),
            F.when(agreed, F.col("_first.channel")).alias("channel"),
            "started_at",
            F.when(~known, "unknown_session")
            .when(~agreed, "conflict")
            .when(F.col("_first.userid").isNull(), "missing_user")
            .when(F.col("started_at").isNull(), "missing_start")
            .alias("reject_reason"),
        )
    )


def save_checked_sessions(checked: DataFrame, folder: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write accepted sessions split by start month, and rejected ones with their reason.

    Both tables are written in one pass. Rows are first brought together by month in
    even parts, so a month becomes a few files of good size, and a busy month several.
    With ``mode="overwrite"`` a rerun replaces both tables. Returns their paths.
    """
    accepted = F.col("reject_reason").isNull()
    placed = checked.select(
        "*",
        F.when(accepted, "accepted").otherwise("rejected").alias("outcome"),
        F.when(accepted, month_text("started_at")).alias("start_month"),
    )
    write_parquet(placed.hint("rebalance", "outcome", "start_month"), folder, mode, ["outcome", "start_month"])
    return {"accepted": f"{folder}/outcome=accepted", "rejected": f"{folder}/outcome=rejected"}


# ---- reports over a folder of tables --------------------------------------------


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, "user_session_channel"),
        read_table(spark, tables_dir, "session_timestamp"),
    )


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_rows(*_tables(spark, tables_dir))


def distinct_session_rows(channels: DataFrame, starts: DataFrame) -> DataFrame:
    """Joined rows without repeats, which are removed before the join.

    For reports that count or compare distinct values: a session sent m times on one
    side and n times on the other joins to one row, not to m * n.
    """
    return session_rows(channels.distinct(), starts.distinct())


def _joined_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_session_rows(*_tables(spark, tables_dir))


def channel_session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined session rows per channel, largest first."""
    return sessions_per_channel(*_tables(spark, tables_dir))


def monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per month of session start, oldest first."""
    return monthly_active(_joined_once(spark, tables_dir))


def oldest_months_active_users(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """Monthly active users of the ``months`` oldest months (NULL month first)."""
    return monthly_active(_joined_once(spark, tables_dir)).limit(months)


def monthly_active_users_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per month as SQL over temporary views, newest first."""
    return monthly_active_by_sql(spark, *_tables(spark, tables_dir))


def channel_unique_users_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per channel as SQL over temporary views, by channel."""
    return channel_unique_users_by_sql(spark, *_tables(spark, tables_dir))


def session_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every channel row paired with every start row of its session."""
    return session_rows(*_tables(spark, tables_dir), "inner")


def session_join_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel rows with their start times, keeping sessions with none."""
    return session_rows(*_tables(spark, tables_dir), "left")


def session_join_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start rows with their user and channel, keeping starts with no channel row."""
    return session_rows(*_tables(spark, tables_dir), "right")


def session_join_full_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel rows and start rows combined, keeping unmatched rows of both."""
    return session_rows(*_tables(spark, tables_dir), "full_outer")


def sessions_with_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel rows whose session has a start row."""
    return session_rows(*_tables(spark, tables_dir), "left_semi")


def sessions_without_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel rows whose session has no start row."""
    return session_rows(*_tables(spark, tables_dir), "left_anti")


def orphan_session_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start rows whose session is missing from the channel table."""
    channels, starts = _tables(spark, tables_dir)
    return starts.join(channels.select("sessionid"), "sessionid", "left_anti").select("sessionid", "ts")


def session_conflicts(
    spark: SparkSession, tables_dir: str, folder: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Find conflicting sessions, save them to a quarantine table, return what was saved.

    ``folder`` is a new one for this run unless given.
    """
    channels, _ = _tables(spark, tables_dir)
    folder = folder or new_run_folder(spark, "session-conflicts")
    write_parquet(conflicting_sessions(channels), folder, mode)
    return spark.read.parquet(folder)


def session_first_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest start and number of start rows per session."""
    _, starts = _tables(spark, tables_dir)
    return earliest_start(starts)


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per calendar day of session start."""
    return active_by_period(_joined_once(spark, tables_dir), calendar_day, "day", "dau")


def weekly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per week (Monday start) of session start."""
    return active_by_period(_joined_once(spark, tables_dir), week_monday, "week_start", "wau")


def monthly_active_users_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per month and channel."""
    return monthly_active_by_channel(_joined_once(spark, tables_dir))


def channel_monthly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined rows per month and channel, and their share of the month."""
    return monthly_channel_share(_joined(spark, tables_dir))


def rolling_28d_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users in the 28 days ending at each active day."""
    return rolling_active(_joined_once(spark, tables_dir))


def monthly_new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users counted in the month of their first session."""
    return new_users_per_month(_joined_once(spark, tables_dir))


def monthly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users per first-session month and months since it."""
    return retention_cohorts(_joined_once(spark, tables_dir))


def user_first_touch_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's first session time and its channel."""
    return first_touch(_joined_once(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, first and last start and active days per user."""
    return activity_summary(_joined_once(spark, tables_dir))


def monthly_active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per month."""
    return monthly_active_approx(_joined_once(spark, tables_dir))


def user_session_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and approximate median gap between consecutive sessions per user."""
    return session_intervals(*_tables(spark, tables_dir))


def channel_conversion_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per path of channels of their first three sessions."""
    return channel_paths(*_tables(spark, tables_dir))


def user_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user with the smallest user id of the group sharing sessions with it."""
    channels, _ = _tables(spark, tables_dir)
    return identity_components(channels)


def monthly_user_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users per month: how many are new, stayed or came back, and how many left."""
    return monthly_growth(*_tables(spark, tables_dir))


def session_table_load(
    spark: SparkSession, tables_dir: str, folder: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Publish one checked row per session and set unusable ones aside; return all that was saved.

    ``folder`` is a new one for this run unless given; ``mode="overwrite"`` makes a rerun
    replace what an earlier run left there.
    """
    checked = checked_sessions(*_tables(spark, tables_dir))
    folder = folder or new_run_folder(spark, "sessions")
    save_checked_sessions(checked, folder, mode)
    return spark.read.schema(checked.schema).parquet(folder).select(checked.columns)


# ---- DuckDB statements that state the same results, used by the tests ------------

_JOINED_DUCKDB = """
SELECT c.userid, c.sessionid, c.channel, s.ts
FROM user_session_channel c JOIN session_timestamp s ON c.sessionid = s.sessionid
"""

JOINED_ROWS_PER_CHANNEL_DUCKDB = f"""
SELECT channel, COUNT(*) AS count FROM ({_JOINED_DUCKDB}) j GROUP BY channel
"""

USERS_PER_MONTH_DUCKDB = f"""
SELECT strftime(ts, '%Y-%m') AS month, COUNT(DISTINCT userid) AS mau
FROM ({_JOINED_DUCKDB}) j GROUP BY 1
"""

USERS_PER_CHANNEL_DUCKDB = f"""
SELECT channel, COUNT(DISTINCT userid) AS unique_users FROM ({_JOINED_DUCKDB}) j GROUP BY channel
"""

OLDEST_12_MONTHS_DUCKDB = f"""
SELECT strftime(ts, '%Y-%m') AS month, COUNT(DISTINCT userid) AS mau
FROM ({_JOINED_DUCKDB}) j GROUP BY 1 ORDER BY 1 ASC NULLS FIRST LIMIT 12
"""

INNER_SESSION_ROWS_DUCKDB = _JOINED_DUCKDB

LEFT_SESSION_ROWS_DUCKDB = """
SELECT c.userid, c.sessionid, c.channel, s.ts
FROM user_session_channel c LEFT JOIN session_timestamp s ON c.sessionid = s.sessionid
"""

RIGHT_SESSION_ROWS_DUCKDB = """
SELECT c.userid, s.sessionid, c.channel, s.ts
FROM user_session_channel c RIGHT JOIN session_timestamp s ON c.sessionid = s.sessionid
"""

FULL_SESSION_ROWS_DUCKDB = """
SELECT c.userid, coalesce(c.sessionid, s.sessionid) AS sessionid, c.channel, s.ts
FROM user_session_channel c FULL JOIN session_timestamp s ON c.sessionid = s.sessionid
"""

CHANNEL_ROWS_WITH_START_DUCKDB = """
SELECT * FROM user_session_channel c
WHERE EXISTS (SELECT 1 FROM session_timestamp s WHERE s.sessionid = c.sessionid)
"""

CHANNEL_ROWS_WITHOUT_START_DUCKDB = """
SELECT * FROM user_session_channel c
WHERE NOT EXISTS (SELECT 1 FROM session_timestamp s WHERE s.sessionid = c.sessionid)
"""

STARTS_WITHOUT_CHANNEL_DUCKDB = """
SELECT * FROM session_timestamp s
WHERE NOT EXISTS (SELECT 1 FROM user_session_channel c WHERE s.sessionid = c.sessionid)
"""

CONFLICTING_SESSIONS_DUCKDB = """
SELECT sessionid, COUNT(*) AS rows, COUNT(DISTINCT userid) AS users, COUNT(DISTINCT channel) AS channels
FROM user_session_channel GROUP BY sessionid
HAVING COUNT(DISTINCT (userid, channel)) >= 2
"""

EARLIEST_START_PER_SESSION_DUCKDB = """
SELECT sessionid, MIN(ts) AS first_ts, COUNT(*) AS rows FROM session_timestamp GROUP BY sessionid
"""

USERS_PER_DAY_DUCKDB = f"""
SELECT CAST(ts AS DATE) AS day, COUNT(DISTINCT userid) AS dau
FROM ({_JOINED_DUCKDB}) j WHERE ts IS NOT NULL GROUP BY 1
"""

USERS_PER_WEEK_DUCKDB = f"""
SELECT CAST(date_trunc('week', ts) AS DATE) AS week_start, COUNT(DISTINCT userid) AS wau
FROM ({_JOINED_DUCKDB}) j WHERE ts IS NOT NULL GROUP BY 1
"""

USERS_PER_MONTH_AND_CHANNEL_DUCKDB = f"""
SELECT strftime(ts, '%Y-%m') AS month, channel, COUNT(DISTINCT userid) AS mau
FROM ({_JOINED_DUCKDB}) j GROUP BY 1, 2
"""

CHANNEL_SHARE_PER_MONTH_DUCKDB = f"""
SELECT month, channel, sessions, sessions / SUM(sessions) OVER (PARTITION BY month) AS share
FROM (SELECT strftime(ts, '%Y-%m') AS month, channel, COUNT(*) AS sessions
      FROM ({_JOINED_DUCKDB}) j GROUP BY 1, 2) c
"""

USERS_IN_TRAILING_28_DAYS_DUCKDB = f"""
WITH ud AS (SELECT DISTINCT userid, CAST(ts AS DATE) AS day FROM ({_JOINED_DUCKDB}) j
            WHERE ts IS NOT NULL AND userid IS NOT NULL),
days AS (SELECT DISTINCT day FROM ud)
SELECT d.day, COUNT(DISTINCT ud.userid) AS active_28d
FROM days d JOIN ud ON ud.day BETWEEN d.day - INTERVAL 27 DAY AND d.day
GROUP BY d.day
"""

NEW_USERS_PER_MONTH_DUCKDB = f"""
SELECT strftime(first_ts, '%Y-%m') AS month, COUNT(*) AS new_users
FROM (SELECT userid, MIN(ts) AS first_ts FROM ({_JOINED_DUCKDB}) j
      WHERE userid IS NOT NULL AND ts IS NOT NULL GROUP BY userid) f
GROUP BY 1
"""

RETENTION_BY_COHORT_DUCKDB = f"""
WITH um AS (SELECT DISTINCT userid, year(ts) * 12 + month(ts) - 1 AS m FROM ({_JOINED_DUCKDB}) j
            WHERE userid IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT userid, MIN(m) AS cm FROM um GROUP BY userid)
SELECT printf('%04d-%02d', c.cm // 12, c.cm % 12 + 1) AS cohort_month,
       CAST(um.m - c.cm AS INTEGER) AS months_since, COUNT(*) AS users
FROM um JOIN c USING (userid) GROUP BY 1, 2
"""

FIRST_TOUCH_DUCKDB = f"""
WITH j AS (SELECT * FROM ({_JOINED_DUCKDB}) x WHERE userid IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT userid, MIN(ts) AS first_ts FROM j GROUP BY userid)
SELECT f.userid, f.first_ts, MIN(j.channel) AS channel
FROM f JOIN j ON j.userid = f.userid AND j.ts = f.first_ts GROUP BY f.userid, f.first_ts
"""

ACTIVITY_PER_USER_DUCKDB = f"""
SELECT userid, COUNT(DISTINCT sessionid) AS sessions, MIN(ts) AS first_ts, MAX(ts) AS last_ts,
       COUNT(DISTINCT CAST(ts AS DATE)) AS active_days
FROM ({_JOINED_DUCKDB}) j WHERE userid IS NOT NULL GROUP BY userid
"""

FIRST_THREE_CHANNEL_PATHS_DUCKDB = """
WITH first AS (SELECT sessionid, MIN(ts) AS start FROM session_timestamp
               WHERE ts IS NOT NULL GROUP BY sessionid),
us AS (SELECT userid, sessionid, MIN(channel) AS channel FROM user_session_channel
       WHERE userid IS NOT NULL GROUP BY userid, sessionid),
r AS (SELECT us.userid, us.channel,
             row_number() OVER (PARTITION BY us.userid ORDER BY first.start, us.sessionid) AS n
      FROM us JOIN first USING (sessionid)),
p AS (SELECT userid, string_agg(coalesce(channel, '(none)'), ' > ' ORDER BY n) AS path
      FROM r WHERE n <= 3 GROUP BY userid)
SELECT path, COUNT(*) AS users FROM p GROUP BY path
"""

USER_GROWTH_PER_MONTH_DUCKDB = """
WITH active AS (
  SELECT DISTINCT c.userid, date_trunc('month', s.ts) AS m
  FROM user_session_channel c JOIN session_timestamp s USING (sessionid)
  WHERE c.userid IS NOT NULL AND s.ts IS NOT NULL),
months AS (SELECT DISTINCT m FROM active),
firsts AS (SELECT userid, min(m) AS first_month FROM active GROUP BY userid),
here AS (
  SELECT a.m, COUNT(*) AS active_users, COUNT(*) FILTER (WHERE a.m = f.first_month) AS new_users,
         COUNT(p.userid) AS retained_users,
         COUNT(*) FILTER (WHERE a.m > f.first_month AND p.userid IS NULL) AS returned_users
  FROM active a JOIN firsts f USING (userid)
  LEFT JOIN active p ON p.userid = a.userid AND p.m = a.m - INTERVAL 1 MONTH
  GROUP BY a.m),
gone AS (
  SELECT p.m + INTERVAL 1 MONTH AS m, COUNT(*) AS churned_users
  FROM active p LEFT JOIN active a ON a.userid = p.userid AND a.m = p.m + INTERVAL 1 MONTH
  WHERE a.userid IS NULL GROUP BY p.m)
SELECT strftime(h.m, '%Y-%m') AS month, active_users, new_users, retained_users, returned_users,
       COALESCE(churned_users, 0) AS churned_users
FROM here h LEFT JOIN gone g ON g.m = h.m
"""

CHECKED_SESSIONS_DUCKDB = """
WITH owners AS (SELECT DISTINCT sessionid, userid, channel FROM user_session_channel),
known AS (SELECT sessionid, COUNT(*) AS n, any_value(userid) AS userid, any_value(channel) AS channel
          FROM owners GROUP BY sessionid),
started AS (SELECT sessionid, MIN(ts) AS started_at FROM session_timestamp GROUP BY sessionid)
SELECT sessionid, CASE WHEN n = 1 THEN userid END AS userid, CASE WHEN n = 1 THEN channel END AS channel,
       started_at,
       CASE WHEN n IS NULL THEN 'unknown_session' WHEN n > 1 THEN 'conflict'
            WHEN userid IS NULL THEN 'missing_user' WHEN started_at IS NULL THEN 'missing_start' END AS reject_reason
FROM known FULL JOIN started USING (sessionid)
"""
