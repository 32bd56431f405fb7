"""Daily station readings: lowest and highest values, coverage, repeats and validation.

Measure types are matched exactly as stored ('tmin' and 'TMIN ' are not 'TMIN'),
station codes are compared as stored, NULL temperatures are ignored by the
aggregates and NaN sorts above every number, as Spark's min and max define it.
Every aggregate is planned as partial aggregation before the shuffle, so a hot
station costs one partial row per task, not its whole share of the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.dates import is_calendar_day, yyyy, yyyymm
from rillet.scratch import new_run_folder
from rillet.sources.files import READINGS_SCHEMA, read_headerless_csv, read_table
from rillet.sources.sinks import write_parquet

READING_COLUMNS = ["stationID", "date", "measure_type", "temperature"]


def _measure(df: DataFrame, measure: str) -> DataFrame:
    return df.where(F.col("measure_type") == F.lit(measure))


def readings_of(df: DataFrame, measure: str = "TMIN") -> DataFrame:
    """Every reading of one measure type, as station and value, unaggregated."""
    return _measure(df, measure).select("stationID", "temperature")


def lowest_per_station(df: DataFrame, measure: str = "TMIN", name: str = "min_temp") -> DataFrame:
    """Smallest reading of ``measure`` per station."""
    return _measure(df, measure).groupBy("stationID").agg(F.min("temperature").alias(name))


def highest_per_station(df: DataFrame, measure: str = "TMAX", name: str = "max_temp") -> DataFrame:
    """Largest reading of ``measure`` per station."""
    return _measure(df, measure).groupBy("stationID").agg(F.max("temperature").alias(name))


def lowest_per_station_month(df: DataFrame) -> DataFrame:
    """Smallest TMIN per station and ``yyyyMM`` month of the integer date."""
    return (
        _measure(df, "TMIN")
        .groupBy("stationID", yyyymm("date").alias("month"))
        .agg(F.min("temperature").alias("min_temp"))
    )


def yearly_extremes(df: DataFrame) -> DataFrame:
    """Per station and year: lowest TMIN and highest TMAX."""
    mt = F.col("measure_type")
    return (
        df.where(mt.isin("TMIN", "TMAX"))
        .groupBy("stationID", yyyy("date").alias("year"))
        .agg(
            F.min(F.when(mt == "TMIN", F.col("temperature"))).alias("min_tmin"),
            F.max(F.when(mt == "TMAX", F.col("temperature"))).alias("max_tmax"),
        )
    )


def measure_counts(df: DataFrame) -> DataFrame:
    """Rows per station and measure type, as stored."""
    return df.groupBy("stationID", "measure_type").count()


def distinct_readings(df: DataFrame) -> DataFrame:
    """One copy of each distinct row; NULL equals NULL and NaN equals NaN."""
    return df.dropDuplicates()


def label_rejects(df: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the first failing check, or NULL for a usable reading."""
    temp = F.col("temperature")
    reason = (
        F.when(F.col("measure_type").isNull(), F.lit("missing_measure"))
        .when(temp.isNull() | F.isnan(temp), F.lit("missing_value"))
        .when(F.col("date").isNull() | ~is_calendar_day("date"), F.lit("bad_date"))
    )
    return df.select(*READING_COLUMNS, reason.alias("reject_reason"))


def save_validated(labelled: DataFrame, folder: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write accepted and rejected readings in one pass; return both table paths.

    Rows land under ``outcome=accepted`` or ``outcome=quarantined``, so each side is a
    table of its own and the input is scanned once.
    """
    outcome = F.when(F.col("reject_reason").isNull(), "accepted").otherwise("quarantined")
    write_parquet(labelled.withColumn("outcome", outcome), folder, mode, partition_by=["outcome"])
    return {
        "accepted": f"{folder}/outcome=accepted",
        "quarantined": f"{folder}/outcome=quarantined",
    }


def daily_range(df: DataFrame) -> DataFrame:
    """Per station and real calendar day: lowest TMIN, highest TMAX and their spread.

    Only readings with a usable value count (not NULL, not NaN); a station-day appears
    when it has both a TMIN and a TMAX reading.
    """
    mt, temp = F.col("measure_type"), F.col("temperature")
    usable = df.where(
        mt.isin("TMIN", "TMAX") & temp.isNotNull() & ~F.isnan(temp) & is_calendar_day("date")
    )
    return (
        usable.groupBy("stationID", "date")
        .agg(
            F.min(F.when(mt == "TMIN", temp)).alias("min_tmin"),
            F.max(F.when(mt == "TMAX", temp)).alias("max_tmax"),
        )
        .where(F.col("min_tmin").isNotNull() & F.col("max_tmax").isNotNull())
        .withColumn("daily_range", (F.col("max_tmax") - F.col("min_tmin")).cast("float"))
    )


def reading_coverage(df: DataFrame) -> DataFrame:
    """Per station and measure type: first and last reading day, days with a usable
    reading, and the days without one in between.

    Only real calendar days and usable values (not NULL, not NaN) count; station and
    measure type are compared as stored.
    """
    temp = F.col("temperature")
    day = F.try_to_date(F.col("date").cast("string"), "yyyyMMdd")
    usable = df.where(
        F.col("measure_type").isNotNull() & temp.isNotNull() & ~F.isnan(temp) & is_calendar_day("date")
    ).select("stationID", "measure_type", day.alias("day"))
    return (
        usable.groupBy("stationID", "measure_type")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count_distinct("day").alias("reading_days"),
        )
        .withColumn(
            "missing_days",
            (F.datediff("last_day", "first_day") + 1 - F.col("reading_days")).cast("long"),
        )
    )


def anomalous_readings(df: DataFrame, limit: float = 3.0) -> DataFrame:
    """Readings more than ``limit`` population standard deviations away from the mean of
    the same station, measure type and calendar month (month of year, all years).

    Only usable readings count (real calendar day, value not NULL or NaN). The mean and
    deviation per group come from one aggregation with partial sums before its shuffle
    and are joined back on the group, so a hot station is never gathered into one task.
    """
    temp = F.col("temperature").cast("double")
    usable = df.where(
        F.col("measure_type").isNotNull() & F.col("temperature").isNotNull()
        & ~F.isnan("temperature") & is_calendar_day("date")
    ).select("stationID", "measure_type", "date", "temperature",
             F.pmod(yyyymm("date"), F.lit(100)).alias("_month"))
    keys = ["stationID", "measure_type", "_month"]
    stats = usable.groupBy(*keys).agg(
        F.avg(temp).alias("mean"), F.stddev_pop(temp).alias("stddev")
    ).where(F.col("stddev") > 0)
    z = (F.col("temperature").cast("double") - F.col("mean")) / F.col("stddev")
    return (
        usable.join(stats, keys)
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > limit)
        .select("stationID", "measure_type", "date", "temperature", "mean", "stddev", "z")
    )


def frost_season_bounds(df: DataFrame) -> DataFrame:
    """Per station and winter season: first and last day with a TMIN reading below zero,
    and the number of such days.

    A season runs from July 1 to June 30 and is labelled by the year it starts in
    ('2019/20'). Only real calendar days count; the value is compared as stored.
    """
    day = F.col("day")
    start_year = F.when(F.month(day) >= 7, F.year(day)).otherwise(F.year(day) - 1)
    season = F.format_string("%d/%02d", start_year, F.pmod(start_year + 1, F.lit(100)))
    frost = _measure(df, "TMIN").where(
        (F.col("temperature") < 0) & ~F.isnan("temperature") & is_calendar_day("date")
    ).select("stationID", F.try_to_date(F.col("date").cast("string"), "yyyyMMdd").alias("day"))
    return frost.groupBy("stationID", season.alias("season")).agg(
        F.min("day").alias("first_frost"),
        F.max("day").alias("last_frost"),
        F.count_distinct("day").alias("frost_days"),
    )


def read_readings_file(spark: SparkSession, path: str) -> DataFrame:
    """Headerless readings file read with the four declared leading fields."""
    return read_headerless_csv(spark, path, READINGS_SCHEMA)


def daily_series(df: DataFrame, missing: float = -9999.0) -> DataFrame:
    """Lowest TMIN per station for every day from its first to its last reading.

    Days without a reading lie on the straight line between the readings around them and
    have ``filled`` set. NULL, NaN and the code ``missing`` are no readings. The window per
    station runs over one row per day with a reading.
    """
    temp = F.col("temperature")
    usable = _measure(df, "TMIN").where(
        temp.isNotNull() & ~F.isnan(temp) & (temp != F.lit(missing)) & is_calendar_day("date")
    )
    by_day = Window.partitionBy("stationID").orderBy("_day")
    readings = (
        usable.groupBy("stationID", "date")
        .agg(F.min("temperature").cast("double").alias("_reading"))
        .select("stationID", F.try_to_date(F.col("date").cast("string"), "yyyyMMdd").alias("_day"), "_reading")
        .select("*", F.lead("_day").over(by_day).alias("_next_day"), F.lead("_reading").over(by_day).alias("_next"))
    )
    last_filled = F.coalesce(F.date_sub("_next_day", 1), F.col("_day"))
    since, between = F.datediff("day", "_day"), F.datediff("_next_day", "_day")
    on_line = (F.col("_reading") * (between - since) + F.col("_next") * since) / between
    return readings.select("*", F.explode(F.sequence("_day", last_filled)).alias("day")).select(
        "stationID",
        "day",
        F.when(since == 0, F.col("_reading")).otherwise(on_line).alias("min_temp"),
        (since > 0).alias("filled"),
    )


def temperature_trend(df: DataFrame, min_days: int = 365, missing: float = -9999.0) -> DataFrame:
    """Per station: the yearly trend of its daily lowest TMIN, the range of its season, and what is left.

    The readings are fitted by a straight line plus a yearly wave, with the smallest sum of
    squares. All that a fit needs are sums over the station's days, so Spark adds those up and
    one small system of equations per station is solved. Times and readings count from the
    station's mean, which keeps the sums exact enough for any years. The three results are NULL for
    stations with readings on fewer than ``min_days`` days.
    """
    temp = F.col("temperature")
    usable = _measure(df, "TMIN").where(
        temp.isNotNull() & ~F.isnan(temp) & (F.abs(temp) < float("inf")) & (temp != F.lit(missing)) & is_calendar_day("date")
    )
    station = Window.partitionBy("stationID")
    day = F.try_to_date(F.col("date").cast("string"), "yyyyMMdd")
    years = F.datediff(day, F.lit("2000-01-01").cast("date")) / F.lit(365.25)
    days = (
        usable.groupBy("stationID", "date")
        .agg(F.min("temperature").cast("double").alias("_reading"))
        .select("stationID", years.alias("_years"), "_reading")
        .select(
            "stationID",
            F.lit(1.0).alias("_one"),
            (F.col("_years") - F.avg("_years").over(station)).alias("_time"),
            F.cos(2 * math.pi * F.col("_years")).alias("_cos"),
            F.sin(2 * math.pi * F.col("_years")).alias("_sin"),
            (F.col("_reading") - F.avg("_reading").over(station)).alias("_reading"),
        )
    )
    products = [F.sum(F.col(a) * F.col(b)).alias(f"{a}{b}") for a, b in combinations_with_replacement(_FIT_TERMS, 2)]
    sums = days.groupBy("stationID").agg(F.count(F.lit(1)).alias("days"), *products)
    return sums.mapInArrow(
        partial(_fitted, min_days),
        "stationID string, days long, trend_per_year double, season_range double, residual_std double",
    )


_FIT_TERMS = ("_one", "_time", "_cos", "_sin", "_reading")


def _fitted(min_days: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve the normal equations of all stations of a batch at once."""
    for batch in batches:
        days = batch.column("days").to_numpy()
        sums = np.empty((len(days), 5, 5))
        for (i, a), (j, b) in combinations_with_replacement(enumerate(_FIT_TERMS), 2):
            sums[:, i, j] = sums[:, j, i] = batch.column(f"{a}{b}").to_numpy(zero_copy_only=False)
        enough = days >= min_days
        sums = sums[enough]
        fit = np.linalg.solve(sums[:, :4, :4], sums[:, :4, 4:])[:, :, 0]
        left = sums[:, 4, 4] - (fit * sums[:, :4, 4]).sum(axis=1)
        results = np.full((3, len(days)), np.nan)
        results[:, enough] = fit[:, 1], 2 * np.hypot(fit[:, 2], fit[:, 3]), np.sqrt(np.maximum(left, 0) / days[enough])
        columns = [pa.array(column, pa.float64(), mask=~enough) for column in results]
        yield pa.RecordBatch.from_arrays(
            [batch.column("stationID"), batch.column("days"), *columns],
            ["stationID", "days", "trend_per_year", "season_range", "residual_std"],
        )


# ---- the SQL form --------------------------------------------------------------

LOWEST_TMIN_SQL = """
SELECT stationID, MIN(temperature) AS min_temp
FROM {view}
WHERE measure_type = 'TMIN'
GROUP BY stationID
"""


def lowest_tmin_sql(spark: SparkSession, readings: DataFrame, view: str = "station_readings") -> DataFrame:
    """Lowest TMIN per station as SQL over ``readings`` registered as a temporary view."""
    readings.createOrReplaceTempView(view)
    return spark.sql(LOWEST_TMIN_SQL.format(view=view))


# ---- reports over a folder of tables --------------------------------------------


def _weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather")


def station_lowest_tmin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest TMIN per station over the readings table, in DataFrame form."""
    return lowest_per_station(_weather(spark, tables_dir))


def station_min_temperature_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest TMIN reading per station, as SQL over a temporary view of the readings."""
    return lowest_tmin_sql(spark, _weather(spark, tables_dir))


def station_temperature_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every TMIN reading as station and value."""
    return readings_of(_weather(spark, tables_dir), "TMIN")


def tmin_readings_by_sql_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every TMIN reading, with the filter written as SQL text instead of a column."""
    return _weather(spark, tables_dir).where("measure_type = 'TMIN'").select("stationID", "temperature")


def station_max_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest TMAX reading per station."""
    return highest_per_station(_weather(spark, tables_dir), "TMAX", "max_temp")


def station_monthly_min_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest TMIN reading per station and yyyyMM month."""
    return lowest_per_station_month(_weather(spark, tables_dir))


def station_yearly_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest TMIN and highest TMAX per station and year."""
    return yearly_extremes(_weather(spark, tables_dir))


def station_measure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per station and measure type, as a coverage report."""
    return measure_counts(_weather(spark, tables_dir))


def weather_readings_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct reading row."""
    return distinct_readings(_weather(spark, tables_dir))


def station_temperature_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count and approximate median and 90th percentile of TMIN per station."""
    return tmin_quantiles(_weather(spark, tables_dir))


def station_reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last reading day, reading days and missing days per station and measure type."""
    return reading_coverage(_weather(spark, tables_dir))


def station_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their station-month mean."""
    return anomalous_readings(_weather(spark, tables_dir))


def station_first_frost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last frost day per station and winter season."""
    return frost_season_bounds(_weather(spark, tables_dir))


def station_daily_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest TMIN, highest TMAX and their spread per station and day."""
    return daily_range(_weather(spark, tables_dir))


def tmin_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of TMIN per station.

    The quantile sketch keeps rank error below ``n / accuracy`` and always returns one
    of the group's own values; its size per group is bounded by ``accuracy``.
    """
    temp = F.col("temperature")
    usable = _measure(df, "TMIN").where(temp.isNotNull() & ~F.isnan(temp))
    q = F.percentile_approx(temp, [0.5, 0.9], accuracy)
    return (
        usable.groupBy("stationID")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "stationID",
            "n",
            F.col("_q")[0].cast("float").alias("p50"),
            F.col("_q")[1].cast("float").alias("p90"),
        )
    )


def weather_reading_validation(
    spark: SparkSession, tables_dir: str, folder: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Label every reading, save accepted and quarantined rows, return what was saved.

    ``folder`` is a new one for this run unless given.
    """
    labelled = label_rejects(_weather(spark, tables_dir))
    folder = folder or new_run_folder(spark, "weather-validation")
    save_validated(labelled, folder, mode)
    return spark.read.parquet(folder).select(*READING_COLUMNS, "reject_reason")


def station_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily series of the lowest temperature per station."""
    return daily_series(_weather(spark, tables_dir))


def station_temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each station's low temperatures rise or fall over the years, without the season."""
    return temperature_trend(_weather(spark, tables_dir))


# ---- DuckDB statements that state the same results, used by the tests ------------

LOWEST_TMIN_PER_STATION_DUCKDB = """
SELECT stationID, MIN(temperature) AS min_temp
FROM weather WHERE measure_type = 'TMIN' GROUP BY stationID
"""

TMIN_READINGS_DUCKDB = """
SELECT stationID, temperature FROM weather WHERE measure_type = 'TMIN'
"""

HIGHEST_TMAX_PER_STATION_DUCKDB = """
SELECT stationID, MAX(temperature) AS max_temp
FROM weather WHERE measure_type = 'TMAX' GROUP BY stationID
"""

LOWEST_TMIN_PER_STATION_MONTH_DUCKDB = """
SELECT stationID, CAST(floor(date / 100) AS INTEGER) AS month, MIN(temperature) AS min_temp
FROM weather WHERE measure_type = 'TMIN' GROUP BY ALL
"""

YEARLY_EXTREMES_DUCKDB = """
SELECT stationID, CAST(floor(date / 10000) AS INTEGER) AS year,
       MIN(temperature) FILTER (WHERE measure_type = 'TMIN') AS min_tmin,
       MAX(temperature) FILTER (WHERE measure_type = 'TMAX') AS max_tmax
FROM weather WHERE measure_type IN ('TMIN', 'TMAX') GROUP BY ALL
"""

MEASURE_COUNTS_DUCKDB = """
SELECT stationID, measure_type, COUNT(*) AS count FROM weather GROUP BY ALL
"""

DISTINCT_READINGS_DUCKDB = """
SELECT DISTINCT * FROM weather
"""

READINGS_WITH_REJECT_REASON_DUCKDB = """
SELECT stationID, date, measure_type, temperature,
  CASE WHEN measure_type IS NULL THEN 'missing_measure'
       WHEN temperature IS NULL OR isnan(temperature) THEN 'missing_value'
       WHEN date IS NULL OR date < 10000101 OR date > 99991231
            OR try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NULL THEN 'bad_date'
  END AS reject_reason
FROM weather
"""

DAILY_TEMPERATURE_RANGE_DUCKDB = """
SELECT stationID, date,
       MIN(temperature) FILTER (WHERE measure_type = 'TMIN') AS min_tmin,
       MAX(temperature) FILTER (WHERE measure_type = 'TMAX') AS max_tmax,
       CAST(MAX(temperature) FILTER (WHERE measure_type = 'TMAX')
            - MIN(temperature) FILTER (WHERE measure_type = 'TMIN') AS FLOAT) AS daily_range
FROM weather
WHERE measure_type IN ('TMIN', 'TMAX') AND temperature IS NOT NULL AND NOT isnan(temperature)
  AND date BETWEEN 10000101 AND 99991231 AND try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NOT NULL
GROUP BY ALL
HAVING min_tmin IS NOT NULL AND max_tmax IS NOT NULL
"""

READING_COVERAGE_DUCKDB = """
SELECT stationID, measure_type, MIN(d) AS first_day, MAX(d) AS last_day,
       COUNT(DISTINCT d) AS reading_days,
       CAST(date_diff('day', MIN(d), MAX(d)) + 1 - COUNT(DISTINCT d) AS BIGINT) AS missing_days
FROM (SELECT stationID, measure_type, CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS d
      FROM weather
      WHERE measure_type IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
        AND date BETWEEN 10000101 AND 99991231) r
WHERE d IS NOT NULL
GROUP BY ALL
"""

FROST_SEASON_BOUNDS_DUCKDB = """
SELECT stationID,
       printf('%d/%02d', sy, (sy + 1) % 100) AS season,
       MIN(d) AS first_frost, MAX(d) AS last_frost, COUNT(DISTINCT d) AS frost_days
FROM (SELECT stationID, d, CASE WHEN month(d) >= 7 THEN year(d) ELSE year(d) - 1 END AS sy
      FROM (SELECT stationID, CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS d
            FROM weather
            WHERE measure_type = 'TMIN' AND temperature < 0 AND NOT isnan(temperature)
              AND date BETWEEN 10000101 AND 99991231) x
      WHERE d IS NOT NULL) y
GROUP BY ALL
"""

FIRST_FOUR_READING_FIELDS_DUCKDB = """
SELECT stationID, date, measure_type, temperature FROM weather
"""

DAILY_TMIN_SERIES_DUCKDB = """
WITH readings AS (
  SELECT stationID, try_strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS d, MIN(CAST(temperature AS DOUBLE)) AS t
  FROM weather
  WHERE measure_type = 'TMIN' AND date BETWEEN 10000101 AND 99991231 AND temperature IS NOT NULL
    AND NOT isnan(temperature) AND temperature <> -9999
  GROUP BY ALL HAVING d IS NOT NULL),
spans AS (SELECT *, LEAD(d) OVER w AS next_d, LEAD(t) OVER w AS next_t
          FROM readings WINDOW w AS (PARTITION BY stationID ORDER BY d)),
days AS (SELECT *, unnest(range(COALESCE(next_d - d, 1))) AS since FROM spans)
SELECT stationID, d + CAST(since AS INTEGER) AS day,
       CASE WHEN since = 0 THEN t ELSE (t * (next_d - d - since) + next_t * since) / (next_d - d) END AS min_temp,
       since > 0 AS filled
FROM days
"""
