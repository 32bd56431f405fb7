"""Freight quote lines: sentence parsing, a quarantine of unparsed lines, dollar costs
and lane and vendor summaries.

A line is parsed by the first unanchored match of the quote sentence; the five
captured fields stay text exactly as written (leading zeros, '$', commas, Unicode
and trailing spaces kept). Parsing is a narrow projection, so it pipelines with the
scan inside one code-generated stage and never shuffles.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.dates import quote_date, quote_week_start
from rillet.functions.text import QUOTE_FIELDS, dollar_amount, matches_quote, quote_fields
from rillet.operators.importance import node_importance
from rillet.operators.routes import cheapest_routes
from rillet.scratch import new_run_folder, saved
from rillet.sources.files import read_headerless_csv, read_table, read_text_lines
from rillet.sources.sinks import write_csv, write_json_lines, write_parquet




PARSED_SCHEMA = ", ".join(f"{name} string" for name in QUOTE_FIELDS)


def parse_quotes(lines: DataFrame, text: str = "text") -> DataFrame:
    """Five quote fields per line; '' in each for a line that does not match."""
    return lines.select(*quote_fields(text))


def parse_quotes_in_place(lines: DataFrame, text: str = "text") -> DataFrame:
    """The table with each line replaced by its five quote fields; a ``source_file`` column goes too, if there is one."""
    return lines.select("*", *quote_fields(text)).drop(text, "source_file")


def unmatched_lines(lines: DataFrame, text: str = "text") -> DataFrame:
    """Distinct lines with no quote sentence in them, with how often each occurs."""
    return (
        lines.where(~matches_quote(text))
        .groupBy(F.col(text).alias("text"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def priced_quotes(lines: DataFrame, text: str = "text") -> DataFrame:
    """Matching lines with their fields and ``cost_usd`` where the cost is in dollars."""
    return (
        lines.where(matches_quote(text))
        .select(*quote_fields(text))
        .withColumn("cost_usd", dollar_amount("cost"))
    )


def lane_summary(quotes: DataFrame) -> DataFrame:
    """Quote count and dollar cost range per (departure, arrival) lane."""
    return quotes.groupBy("departure_zipcode", "arrival_zipcode").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count(F.col("cost_usd")).alias("priced"),
        F.try_divide(F.sum(F.col("cost_usd")).cast("double"), F.count(F.col("cost_usd"))).alias("avg_cost"),
        F.min(F.col("cost_usd")).alias("min_cost"),
        F.max(F.col("cost_usd")).alias("max_cost"),
    )


def vendor_counts(quotes: DataFrame) -> DataFrame:
    """Parsed quotes per vendor, largest first, then vendor ascending."""
    return (
        quotes.groupBy("vendor")
        .agg(F.count(F.lit(1)).alias("quotes"))
        .orderBy(F.col("quotes").desc(), F.col("vendor").asc())
    )


def cheapest_vendor_per_lane(quotes: DataFrame) -> DataFrame:
    """Per lane: the lowest dollar cost, the smallest vendor quoting it, its first week.

    The smallest (cost, vendor, week) triple is found with one min aggregate, which
    Spark merges partially on each task before the shuffle. Lanes without a dollar cost
    are dropped after it: a filter on the cost before it would parse every line again.
    """
    offer = F.struct(F.col("cost_usd").alias("c"), F.col("vendor").alias("v"), F.col("week").alias("w"))
    return (
        quotes.groupBy("departure_zipcode", "arrival_zipcode")
        .agg(F.min(F.when(F.col("cost_usd").isNotNull(), offer)).alias("_best"))
        .where(F.col("_best").isNotNull())
        .select(
            "departure_zipcode",
            "arrival_zipcode",
            F.col("_best.v").alias("vendor"),
            F.col("_best.c").alias("min_cost"),
            F.col("_best.w").alias("week"),
        )
    )


def weekly_lane_costs(quotes: DataFrame) -> DataFrame:
    """Quote count and dollar cost range per lane and quote week (Monday date).

    Weeks written without a year cannot be placed and form a NULL week of their own.
    """
    return quotes.groupBy(
        "departure_zipcode", "arrival_zipcode", quote_week_start("week").alias("week_start")
    ).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count(F.col("cost_usd")).alias("priced"),
        F.min(F.col("cost_usd")).alias("min_cost"),
        F.max(F.col("cost_usd")).alias("max_cost"),
    )


def vendor_quarter_prices(quotes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per vendor and calendar quarter of the quote week: quotes and their approximate
    median dollar cost. Only quotes priced in dollars count; weeks that cannot be
    placed (no year) form a NULL quarter of their own.
    """
    week = F.col("_week")
    quarter = F.format_string("%d-Q%d", F.year(week), F.quarter(week))
    return (
        # The week is parsed once here, not once per use in the grouping key.
        quotes.select("vendor", "cost_usd", quote_week_start("week").alias("_week"))
        .groupBy("vendor", F.when(week.isNotNull(), quarter).alias("quarter"))
        .agg(
            F.count("cost_usd").alias("quotes"),
            F.percentile_approx("cost_usd", 0.5, accuracy).alias("median_cost"),
        )
        # Not before the aggregation, where it would parse every line again.
        .where(F.col("quotes") > 0)
    )


def price_periods(quotes: DataFrame) -> DataFrame:
    """Per lane and vendor, the price in force from day to day: one row per unbroken period of equal price.

    The price at a date is the lowest dollar cost quoted then, and holds until the vendor's next
    date on that lane. Quotes without a dollar cost or a dated week are left out. The windows run
    over one row per lane, vendor and date.
    """
    keys = ["departure_zipcode", "arrival_zipcode", "vendor"]
    by_date = Window.partitionBy(*keys).orderBy("valid_from")
    return (
        quotes.groupBy(*keys, quote_date("week").alias("valid_from"))
        .agg(F.min("cost_usd").alias("cost_usd"))
        .where(F.col("valid_from").isNotNull() & F.col("cost_usd").isNotNull())
        .withColumn("_before", F.lag("cost_usd").over(by_date))
        .where(~F.col("cost_usd").eqNullSafe(F.col("_before")))
        .withColumn("valid_to", F.date_sub(F.lead("valid_from").over(by_date), 1))
        .select(*keys, "cost_usd", "valid_from", "valid_to")
    )


def hub_importance(lines: DataFrame, text: str = "text") -> DataFrame:
    """How much of the quoted freight network flows through each zip code.

    A lane counts once however often it is quoted, at any price; lanes from a zip code to itself don't count.
    """
    fields = dict(zip(QUOTE_FIELDS, quote_fields(text)))
    lanes = lines.where(matches_quote(text)).select(
        fields["departure_zipcode"].alias("departure"), fields["arrival_zipcode"].alias("arrival")
    )
    return node_importance(lanes, "departure", "arrival").withColumnRenamed("node", "zipcode")


def save_parsed(parsed: DataFrame, csv_folder: str, json_folder: str, mode: str = "errorifexists") -> None:
    """Write parsed quotes as headerless CSV and as JSON Lines."""
    write_csv(parsed, csv_folder, mode)
    write_json_lines(parsed, json_folder, mode)


def read_quote_lines(spark: SparkSession, path: str) -> DataFrame:
    """Quote text files, one row per line in a ``text`` column."""
    return read_text_lines(spark, path, "text")


def parse_and_save(
    spark: SparkSession, text_path: str, csv_folder: str, json_folder: str, mode: str = "errorifexists"
) -> DataFrame:
    """Read quote text files, parse every line, save CSV and JSON; return the saved rows.

    The parsed rows are kept (memory, then disk) for the two writes so the lines are
    read and matched once, and released afterwards. A lost copy is recomputed from the
    text. The rows returned are the JSON copy read back, which keeps '' and NULL apart.
    """
    parsed = parse_quotes(read_quote_lines(spark, text_path)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        save_parsed(parsed, csv_folder, json_folder, mode)
    finally:
        parsed.unpersist()
    return spark.read.schema(PARSED_SCHEMA).json(json_folder)


def cheapest_lanes(quotes: DataFrame) -> DataFrame:
    """Lowest dollar cost per lane between two different zip codes, over all weeks and vendors."""
    return (
        quotes.where(F.col("departure_zipcode") != F.col("arrival_zipcode"))
        .groupBy(F.col("departure_zipcode").alias("departure"), F.col("arrival_zipcode").alias("arrival"))
        .agg(F.min("cost_usd").alias("cost"))
        .where(F.col("cost").isNotNull())
    )


def routes_from(lanes: DataFrame, origin: str | None = None) -> DataFrame:
    """The cheapest route from ``origin`` to every zip code it reaches over any number of lanes.

    Without an ``origin``, it is the departure with the most different arrivals, the
    smallest text on ties. No lanes, no rows.
    """
    lanes, _ = saved(lanes, "cheapest-lanes")
    if origin is None:
        arrivals = lanes.groupBy("departure").agg(F.count(F.lit(1)).alias("_arrivals"))
        busiest = arrivals.orderBy(F.col("_arrivals").desc(), "departure").first()
        origin = busiest["departure"] if busiest else ""
    return cheapest_routes(lanes, origin).select(
        F.lit(origin).alias("departure_zipcode"),
        F.col("node").alias("arrival_zipcode"),
        "total_cost",
        "legs",
        F.col("previous").alias("previous_zipcode"),
    )


# ---- reports over a folder of tables --------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transfer_cost")


def quotes_in_place_of_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's quote fields, with the line itself dropped."""
    return parse_quotes_in_place(read_table(spark, tables_dir, "transfer_cost"))


def quote_fields_of_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five quote fields of every line of the quote table."""
    return parse_quotes(_lines(spark, tables_dir))


def transfer_cost_unmatched_lines(
    spark: SparkSession, tables_dir: str, folder: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Count unmatched lines, save them to a quarantine folder, return what was saved.

    ``folder`` is a new one for this run unless given.
    """
    report = unmatched_lines(_lines(spark, tables_dir))
    folder = folder or new_run_folder(spark, "quote-quarantine")
    write_parquet(report, folder, mode)
    return spark.read.parquet(folder)


def transfer_cost_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching quote lines with their fields and the dollar cost as a decimal."""
    return priced_quotes(_lines(spark, tables_dir))


def lane_cost_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote count and dollar cost range per lane."""
    return lane_summary(priced_quotes(_lines(spark, tables_dir)))


def vendor_quote_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed quotes per vendor, largest first."""
    lines = _lines(spark, tables_dir)
    return vendor_counts(lines.where(matches_quote("text")).select(*quote_fields("text")))


def lane_weekly_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote count and dollar cost range per lane and quote week."""
    return weekly_lane_costs(priced_quotes(_lines(spark, tables_dir)))


def vendor_quarterly_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes and approximate median dollar cost per vendor and quarter."""
    return vendor_quarter_prices(priced_quotes(_lines(spark, tables_dir)))


def vendor_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price of every vendor and lane in force on any day, as periods."""
    return price_periods(transfer_cost_amounts(spark, tables_dir))


def freight_hub_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zip codes by their importance in the quoted freight network."""
    return hub_importance(_lines(spark, tables_dir))


def lane_cheapest_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest vendor per lane, with its cost and first week."""
    return cheapest_vendor_per_lane(priced_quotes(_lines(spark, tables_dir)))


def parsed_quotes_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every line, write headerless CSV twice into one new folder, read it back.

    The second write replaces the first, so the folder holds each line once.
    """
    parsed = parse_quotes(_lines(spark, tables_dir))
    folder = new_run_folder(spark, "quotes-csv")
    write_csv(parsed, folder)
    write_csv(parsed, folder, mode="overwrite")
    return read_headerless_csv(spark, folder, PARSED_SCHEMA)


def parsed_quotes_json_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every line, write JSON Lines twice into one new folder, read it back."""
    parsed = parse_quotes(_lines(spark, tables_dir))
    folder = new_run_folder(spark, "quotes-json")
    write_json_lines(parsed, folder)
    write_json_lines(parsed, folder, mode="overwrite")
    return spark.read.schema(PARSED_SCHEMA).json(folder)


def origin_cheapest_routes(spark: SparkSession, tables_dir: str, origin: str | None = None) -> DataFrame:
    """The cheapest route from one zip code to every other it can reach over quoted lanes."""
    return routes_from(cheapest_lanes(priced_quotes(_lines(spark, tables_dir))), origin)


# ---- DuckDB statements that state the same results, used by the tests ------------

_QUOTE_RE = r"On (\S+) the cost per ton from (\d+) to (\d+) is (\S+) at (.*)"

PARSED_QUOTE_FIELDS_DUCKDB = f"""
SELECT {", ".join(f"regexp_extract(text, '{_QUOTE_RE}', {i + 1}) AS {n}" for i, n in enumerate(QUOTE_FIELDS))}
FROM transfer_cost
"""

UNMATCHED_LINE_COUNTS_DUCKDB = f"""
SELECT text, COUNT(*) AS occurrences FROM transfer_cost
WHERE NOT regexp_matches(text, '{_QUOTE_RE}') GROUP BY text
"""

_FIELDS_SELECT = ", ".join(
    f"regexp_extract(text, '{_QUOTE_RE}', {i + 1}) AS {n}" for i, n in enumerate(QUOTE_FIELDS)
)

_PRICED_DUCKDB = f"""
SELECT *, CASE WHEN regexp_full_match(cost, '\\$(\\d{{1,3}}(,\\d{{3}})+|\\d+)(\\.\\d{{2}})?')
               THEN TRY_CAST(replace(replace(cost, '$', ''), ',', '') AS DECIMAL(12, 2)) END AS cost_usd
FROM (SELECT {_FIELDS_SELECT} FROM transfer_cost WHERE regexp_matches(text, '{_QUOTE_RE}')) q
"""

QUOTES_WITH_DOLLAR_COST_DUCKDB = _PRICED_DUCKDB

LANE_COST_RANGE_DUCKDB = f"""
SELECT departure_zipcode, arrival_zipcode, COUNT(*) AS quotes, COUNT(cost_usd) AS priced,
       CAST(SUM(cost_usd) AS DOUBLE) / COUNT(cost_usd) AS avg_cost,
       MIN(cost_usd) AS min_cost, MAX(cost_usd) AS max_cost
FROM ({_PRICED_DUCKDB}) p GROUP BY ALL
"""

QUOTES_PER_VENDOR_DUCKDB = f"""
SELECT vendor, COUNT(*) AS quotes FROM ({_PRICED_DUCKDB}) p GROUP BY vendor
"""

CHEAPEST_VENDOR_PER_LANE_DUCKDB = f"""
SELECT departure_zipcode, arrival_zipcode,
       arg_min(vendor, (cost_usd, vendor, week)) AS vendor,
       MIN(cost_usd) AS min_cost,
       arg_min(week, (cost_usd, vendor, week)) AS week
FROM ({_PRICED_DUCKDB}) p WHERE cost_usd IS NOT NULL GROUP BY ALL
"""

PRICE_PERIODS_DUCKDB = f"""
WITH dated AS (
  SELECT *, CASE
      WHEN regexp_full_match(week, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(week AS DATE)
      WHEN regexp_full_match(week, 'W\\d{{1,2}}-\\d{{4}}') THEN CAST(
        TRY_STRPTIME(regexp_replace(week, 'W(\\d{{1,2}})-(\\d{{4}})', '\\2 \\1 1'), '%G %V %u') AS DATE)
    END AS quoted_on
  FROM ({_PRICED_DUCKDB})
), prices AS (
  SELECT departure_zipcode, arrival_zipcode, vendor, quoted_on, MIN(cost_usd) AS cost_usd
  FROM dated WHERE quoted_on IS NOT NULL AND cost_usd IS NOT NULL GROUP BY ALL
), changes AS (
  SELECT * FROM prices
  QUALIFY cost_usd IS DISTINCT FROM LAG(cost_usd) OVER (PARTITION BY departure_zipcode, arrival_zipcode, vendor ORDER BY quoted_on)
)
SELECT departure_zipcode, arrival_zipcode, vendor, cost_usd, quoted_on AS valid_from,
  CAST(LEAD(quoted_on) OVER (PARTITION BY departure_zipcode, arrival_zipcode, vendor ORDER BY quoted_on) - 1 AS DATE) AS valid_to
FROM changes
"""

WEEKLY_LANE_COSTS_DUCKDB = f"""
SELECT departure_zipcode, arrival_zipcode,
       CASE WHEN regexp_full_match(week, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND try_strptime(week, '%Y-%m-%d') IS NOT NULL
                 THEN CAST(date_trunc('week', CAST(try_strptime(week, '%Y-%m-%d') AS DATE)) AS DATE)
            WHEN regexp_full_match(week, 'W\\d{{2}}-[1-9]\\d{{3}}')
                 AND CAST(substr(week, 2, 2) AS INTEGER) BETWEEN 1 AND 53
                 AND weekofyear(date_trunc('week', make_date(CAST(substr(week, 5, 4) AS INTEGER), 1, 4))
                     + INTERVAL (7 * (CAST(substr(week, 2, 2) AS INTEGER) - 1)) DAY) = CAST(substr(week, 2, 2) AS INTEGER)
                 THEN CAST(date_trunc('week', make_date(CAST(substr(week, 5, 4) AS INTEGER), 1, 4))
                           + INTERVAL (7 * (CAST(substr(week, 2, 2) AS INTEGER) - 1)) DAY AS DATE)
       END AS week_start,
       COUNT(*) AS quotes, COUNT(cost_usd) AS priced, MIN(cost_usd) AS min_cost, MAX(cost_usd) AS max_cost
FROM ({_PRICED_DUCKDB}) p GROUP BY ALL
"""
