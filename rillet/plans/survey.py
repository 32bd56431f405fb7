"""Developer survey answers: language arrays, mention rankings, respondent counts,
co-occurrence and frequent language sets.

A multi-select answer is trimmed of spaces at the two ends of the whole cell and
split at every ';', keeping empty tokens and spaces next to inner separators;
tokens are compared exactly. Mentions count every token occurrence (repeats, empty
tokens and 'NA' included); respondent counts count distinct ``ResponseId`` values,
since rows sharing a ``ResponseId`` are copies of one response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import distinct_tokens, split_answer
from rillet.operators.itemsets import cross_pairs, frequent_itemsets, pair_counts
from rillet.operators.ranking import group_medians, top_k, top_k_per_group
from rillet.scratch import checkpoint_root, new_run_folder, saved
from rillet.sources.files import read_csv_with_header, read_table
from rillet.sources.sinks import write_csv

HAVE = "LanguageHaveWorkedWith"
WANT = "LanguageWantToWorkWith"
ANSWER_COLUMNS = ["ResponseId", HAVE, WANT]


def language_arrays(df: DataFrame) -> DataFrame:
    """``ResponseId`` with both language answers as arrays of tokens."""
    return df.select(
        "ResponseId",
        split_answer(HAVE).alias("language_have"),
        split_answer(WANT).alias("language_want"),
    )


def mentions(arrays: DataFrame, column: str) -> DataFrame:
    """One row per token of ``column`` with its ``ResponseId``; NULL tokens dropped."""
    return arrays.select("ResponseId", F.explode(column).alias(column)).where(F.col(column).isNotNull())


def mention_counts(arrays: DataFrame, column: str) -> DataFrame:
    """Mentions per token of the array column ``column``, in a column of the same name."""
    return arrays.select(F.explode(column).alias(column)).groupBy(column).count()


def ranking_order(column: str) -> list[Column]:
    return [F.col("count").desc(), F.col(column).asc()]


def top_mentions(arrays: DataFrame, column: str, k: int = 50) -> DataFrame:
    """The ``k`` most-mentioned tokens, ties by token ascending."""
    return top_k(mention_counts(arrays, column), k, ranking_order(column))


def save_ranking(ranking: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write a ranking as headerless CSV, one part file, in ranking order."""
    write_csv(ranking.coalesce(1), folder, mode)


def have_and_want_mentions(arrays: DataFrame) -> DataFrame:
    """Mentions of every token as used and as wanted, 0 where absent, in one pass."""
    have = F.transform(F.coalesce(F.col("language_have"), F.array()), lambda t: F.struct(t.alias("t"), F.lit(1).alias("k")))
    want = F.transform(F.coalesce(F.col("language_want"), F.array()), lambda t: F.struct(t.alias("t"), F.lit(2).alias("k")))
    return (
        arrays.select(F.explode(F.concat(have, want)).alias("m"))
        .groupBy(F.col("m.t").alias("language"))
        .agg(
            F.count_if(F.col("m.k") == 1).alias("have_mentions"),
            F.count_if(F.col("m.k") == 2).alias("want_mentions"),
        )
    )


def respondents_per_language(arrays: DataFrame, approx: bool = False, rsd: float = 0.02) -> DataFrame:
    """Distinct respondents naming each used language (exact, or HyperLogLog++)."""
    mentions = arrays.select("ResponseId", F.explode(F.array_distinct("language_have")).alias("language"))
    if approx:
        agg = F.approx_count_distinct("ResponseId", rsd).alias("respondents_approx")
    else:
        agg = F.count_distinct("ResponseId").alias("respondents")
    return mentions.groupBy("language").agg(agg)


def top_languages_per_country(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most-mentioned used languages per country, ties by token ascending."""
    counts = (
        df.select("Country", F.explode(split_answer(HAVE)).alias("language"))
        .groupBy("Country", "language")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    ranked = top_k_per_group(counts, ["Country"], [F.col("mentions").desc(), F.col("language").asc()], k)
    return ranked.select("Country", F.col("rank").cast("int"), "language", "mentions")


def used_language_pairs(df: DataFrame) -> DataFrame:
    """Rows naming each unordered pair of different used languages."""
    baskets = df.select(distinct_tokens(split_answer(HAVE), drop_empty=True).alias("items"))
    return pair_counts(baskets, "items")


def one_row_per_response(df: DataFrame) -> DataFrame:
    """One row per ``ResponseId``.

    Rows sharing a ``ResponseId`` are copies of one response, so dropping repeated
    whole rows leaves one row per id; that is a hash aggregate on the row itself, with
    no per-group buffer to sort.
    """
    return df.distinct()


def have_want_pairs(df: DataFrame) -> DataFrame:
    """Respondents naming each (used language, wanted language) pair.

    Responses with identical token sets are grouped first and counted by distinct
    ``ResponseId``, so copies of a response count once and each shape expands once.
    """
    shapes = (
        df.where(F.col(HAVE).isNotNull() & F.col(WANT).isNotNull())
        .select(
            "ResponseId",
            distinct_tokens(split_answer(HAVE)).alias("have"),
            distinct_tokens(split_answer(WANT)).alias("want"),
        )
        .groupBy("have", "want")
        .agg(F.count_distinct("ResponseId").alias("_respondents"))
    )
    return cross_pairs(shapes, "have", "want", "have_language", "want_language", "_respondents")


def language_sets(df: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Sets of used languages found in at least ``min_support`` of the responses."""
    baskets = one_row_per_response(df.select("ResponseId", HAVE)).where(F.col(HAVE).isNotNull())
    items = baskets.select(distinct_tokens(split_answer(HAVE), drop_empty=True).alias("items"))
    return frequent_itemsets(items, "items", min_support)


def yearly_pay(cell: str = "ConvertedCompYearly"):
    """Yearly pay as a whole number where the answer is digits (cell ends trimmed), else NULL."""
    text = F.trim(F.col(cell))
    return F.when(text.rlike(r"^\d+$"), text.try_cast("decimal(38,0)"))


def completed_pay(df: DataFrame) -> DataFrame:
    """Every response with its stated yearly pay, or the median pay of comparable respondents.

    Comparable are those with the same country and years of coding; if none of them states a pay,
    those of the country, and then all. ``basis`` tells which: ``stated``, ``country_years``, ``country``
    or ``all``. A pay is stated by 1 to 38 digits and nothing else. Countries and years are compared as
    stored; NULL and ``NA`` are values like any other.
    """
    stated = F.when(F.col("ConvertedCompYearly").rlike(r"^[0-9]{1,38}\z"), F.col("ConvertedCompYearly"))
    answers = one_row_per_response(df.select("ResponseId", "Country", "YearsCode", "ConvertedCompYearly"))
    answers, _ = saved(
        answers.select("ResponseId", "Country", "YearsCode", stated.try_cast("decimal(38,0)").alias("pay_stated")), "pay"
    )
    completed, bases = answers, ["stated"]
    for basis, group in (("country_years", ("Country", "YearsCode")), ("country", ("Country",)), ("all", ())):
        medians = group_medians(answers, group, "pay_stated", f"pay_{basis}")
        medians = medians.select(*(F.col(c).alias(f"{basis}_{c}") for c in group), f"pay_{basis}")
        same = [F.col(c).eqNullSafe(F.col(f"{basis}_{c}")) for c in group] or [F.lit(True)]
        completed = completed.join(medians, same, "left")
        bases.append(basis)
    return completed.select(
        "ResponseId",
        F.coalesce(*(f"pay_{basis}" for basis in bases)).alias("pay"),
        F.coalesce(*(F.when(F.col(f"pay_{basis}").isNotNull(), F.lit(basis)) for basis in bases)).alias("basis"),
    )


def median_pay_per_language(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per used language: respondents stating a yearly pay and their approximate median pay.

    Each response counts once (copies share a ``ResponseId``), each language once per
    response; empty tokens are not languages here.
    """
    answers = one_row_per_response(df.select("ResponseId", HAVE, "ConvertedCompYearly"))
    paid = answers.select(
        F.explode(distinct_tokens(split_answer(HAVE), drop_empty=True)).alias("language"),
        yearly_pay().alias("pay"),
    ).where(F.col("pay").isNotNull())
    return paid.groupBy("language").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.percentile_approx("pay", 0.5, accuracy).alias("median_pay"),
    )


def experience_band(cell: str = "YearsCode"):
    """Band of a years-of-coding answer: '<1', '1-5', '6-10', '11-20' or '>20'; NULL for
    'NA', NULL or anything else. Cell ends are trimmed first."""
    text = F.trim(F.col(cell))
    years = F.when(text.rlike(r"^\d+$"), text.try_cast("decimal(38,0)"))
    return (
        F.when(text == "Less than 1 year", F.lit("<1"))
        .when(text == "More than 50 years", F.lit(">20"))
        .when(years < 1, F.lit("<1"))
        .when(years <= 5, F.lit("1-5"))
        .when(years <= 10, F.lit("6-10"))
        .when(years <= 20, F.lit("11-20"))
        .when(years.isNotNull(), F.lit(">20"))
    )


def median_pay_per_experience(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per experience band: respondents stating a yearly pay and their approximate median.

    Each response counts once; unknown experience forms a NULL band of its own.
    """
    answers = one_row_per_response(df.select("ResponseId", "YearsCode", "ConvertedCompYearly"))
    paid = answers.select(experience_band().alias("experience_band"), yearly_pay().alias("pay")).where(
        F.col("pay").isNotNull()
    )
    return paid.groupBy("experience_band").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.percentile_approx("pay", 0.5, accuracy).alias("median_pay"),
    )


def growth_gap(df: DataFrame) -> DataFrame:
    """Per non-empty language: respondents using it, respondents wanting it, and the
    difference as a share of all responses (positive for rising languages).

    Responses are deduplicated first, so each (response, language, side) occurs once
    and the counts need no distinct aggregation. The number of responses is joined as one row.
    """
    answers = one_row_per_response(df.select("ResponseId", HAVE, WANT))
    total = answers.agg(F.count("*").cast("double").alias("_responses"))
    have = F.transform(distinct_tokens(split_answer(HAVE), drop_empty=True), lambda t: F.struct(t.alias("t"), F.lit(1).alias("k")))
    want = F.transform(distinct_tokens(split_answer(WANT), drop_empty=True), lambda t: F.struct(t.alias("t"), F.lit(2).alias("k")))
    sides = answers.select(F.explode(F.concat(F.coalesce(have, F.array()), F.coalesce(want, F.array()))).alias("m"))
    counts = sides.groupBy(F.col("m.t").alias("language")).agg(
        F.count_if(F.col("m.k") == 1).alias("have_respondents"),
        F.count_if(F.col("m.k") == 2).alias("want_respondents"),
    )
    gap = (F.col("want_respondents") - F.col("have_respondents")).cast("double") / F.col("_responses")
    return counts.join(F.broadcast(total)).withColumn("gap_share", gap).drop("_responses")


def read_survey_file(spark: SparkSession, path: str) -> DataFrame:
    """Survey CSV with a header line; keeps the id and the two language answers."""
    return read_csv_with_header(spark, path, ANSWER_COLUMNS)


# ---- reports over a folder of tables --------------------------------------------


def _survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "survey_responses")


def _ranking_report(
    spark: SparkSession, tables_dir: str, column: str, purpose: str, folder: str | None, mode: str
) -> DataFrame:
    arrays = language_arrays(_survey(spark, tables_dir).select(*ANSWER_COLUMNS))
    # The ranking is saved once and both the CSV and the returned rows come from it.
    checkpoint_root(spark)
    ranking = top_mentions(arrays, column).checkpoint()
    save_ranking(ranking, folder or new_run_folder(spark, purpose), mode)
    return ranking.orderBy(*ranking_order(column))


def top_languages_used(
    spark: SparkSession, tables_dir: str, folder: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """The 50 most-mentioned languages used, saved as headerless CSV and returned in order.

    ``folder`` is a new one for this run unless given.
    """
    return _ranking_report(spark, tables_dir, "language_have", "top-languages-used", folder, mode)


def top_languages_wanted(
    spark: SparkSession, tables_dir: str, folder: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """The 50 most-mentioned languages wanted, saved as headerless CSV and returned in order.

    ``folder`` is a new one for this run unless given.
    """
    return _ranking_report(spark, tables_dir, "language_want", "top-languages-wanted", folder, mode)


def language_arrays_of_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both language answers of every response as token arrays."""
    return language_arrays(_survey(spark, tables_dir))


def used_language_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every used-language mention as its own row, with the response it came from."""
    return mentions(language_arrays(_survey(spark, tables_dir)), "language_have")


def language_have_want_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions of every token as used and as wanted."""
    return have_and_want_mentions(language_arrays(_survey(spark, tables_dir)))


def language_respondent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct respondents per used language."""
    return respondents_per_language(language_arrays(_survey(spark, tables_dir)))


def language_respondent_counts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct respondents per used language."""
    return respondents_per_language(language_arrays(_survey(spark, tables_dir)), approx=True)


def top_languages_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most-mentioned used languages per country."""
    return top_languages_per_country(_survey(spark, tables_dir))


def language_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers naming each pair of different used languages."""
    return used_language_pairs(_survey(spark, tables_dir))


def have_want_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents naming each (used language, wanted language) pair."""
    return have_want_pairs(_survey(spark, tables_dir))


def language_frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of used languages named together by at least 5% of responses."""
    return language_sets(_survey(spark, tables_dir))


def language_median_compensation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents stating a pay and their approximate median pay per used language."""
    return median_pay_per_language(_survey(spark, tables_dir))


def survey_pay_by_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents stating a pay and their approximate median pay per experience band."""
    return median_pay_per_experience(_survey(spark, tables_dir))


def language_growth_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents using and wanting each language, and the gap as a share of responses."""
    return growth_gap(_survey(spark, tables_dir))


def survey_pay_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every respondent's yearly pay, filled in from comparable respondents where none was given."""
    return completed_pay(_survey(spark, tables_dir))


def survey_responses_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per survey response."""
    return one_row_per_response(_survey(spark, tables_dir))


# ---- DuckDB statements that state the same results, used by the tests ------------

_TOKENS_DUCKDB = """
SELECT ResponseId, Country,
       string_split(trim(LanguageHaveWorkedWith, ' '), ';') AS have,
       string_split(trim(LanguageWantToWorkWith, ' '), ';') AS want
FROM survey_responses
"""

TOP_50_USED_DUCKDB = f"""
SELECT language_have, COUNT(*) AS count
FROM (SELECT unnest(have) AS language_have FROM ({_TOKENS_DUCKDB}) s) m
GROUP BY ALL ORDER BY count DESC, language_have LIMIT 50
"""

TOP_50_WANTED_DUCKDB = f"""
SELECT language_want, COUNT(*) AS count
FROM (SELECT unnest(want) AS language_want FROM ({_TOKENS_DUCKDB}) s) m
GROUP BY ALL ORDER BY count DESC, language_want LIMIT 50
"""

USED_AND_WANTED_MENTIONS_DUCKDB = f"""
SELECT language, COUNT(*) FILTER (WHERE k = 1) AS have_mentions,
       COUNT(*) FILTER (WHERE k = 2) AS want_mentions
FROM (SELECT unnest(have) AS language, 1 AS k FROM ({_TOKENS_DUCKDB}) a
      UNION ALL SELECT unnest(want), 2 FROM ({_TOKENS_DUCKDB}) b) m
GROUP BY language
"""

RESPONDENTS_PER_USED_LANGUAGE_DUCKDB = f"""
SELECT language, COUNT(DISTINCT ResponseId) AS respondents
FROM (SELECT ResponseId, unnest(have) AS language FROM ({_TOKENS_DUCKDB}) s) m
GROUP BY language
"""

TOP_5_USED_PER_COUNTRY_DUCKDB = f"""
SELECT Country, CAST(rank AS INTEGER) AS rank, language, mentions FROM (
  SELECT Country, language, mentions,
         row_number() OVER (PARTITION BY Country ORDER BY mentions DESC, language) AS rank
  FROM (SELECT Country, language, COUNT(*) AS mentions
        FROM (SELECT Country, unnest(have) AS language FROM ({_TOKENS_DUCKDB}) s) m
        GROUP BY ALL) c) r
WHERE rank <= 5
"""

USED_LANGUAGE_PAIRS_DUCKDB = f"""
WITH rows AS (SELECT row_number() OVER () AS rid, have FROM ({_TOKENS_DUCKDB}) s),
toks AS (SELECT DISTINCT rid, unnest(have) AS t FROM rows)
SELECT a.t AS lang_a, b.t AS lang_b, COUNT(*) AS rows
FROM toks a JOIN toks b ON a.rid = b.rid AND a.t < b.t
WHERE a.t <> '' AND b.t <> ''
GROUP BY ALL
"""

HAVE_WANT_RESPONDENTS_DUCKDB = f"""
WITH t AS ({_TOKENS_DUCKDB}),
h AS (SELECT DISTINCT ResponseId, unnest(have) AS have_language FROM t),
w AS (SELECT DISTINCT ResponseId, unnest(want) AS want_language FROM t)
SELECT have_language, want_language, COUNT(DISTINCT h.ResponseId) AS respondents
FROM h JOIN w USING (ResponseId) GROUP BY ALL
"""

ONE_ROW_PER_RESPONSE_DUCKDB = """
SELECT DISTINCT * FROM survey_responses
"""

USED_LANGUAGE_MENTIONS_DUCKDB = f"""
SELECT ResponseId, unnest(have) AS language_have FROM ({_TOKENS_DUCKDB}) s
"""

LANGUAGE_ARRAYS_DUCKDB = """
SELECT ResponseId,
       string_split(trim(LanguageHaveWorkedWith, ' '), ';') AS language_have,
       string_split(trim(LanguageWantToWorkWith, ' '), ';') AS language_want
FROM survey_responses
"""

COMPLETED_PAY_DUCKDB = """
WITH answers AS (
  SELECT DISTINCT ResponseId, Country, YearsCode,
    CASE WHEN regexp_full_match(ConvertedCompYearly, '[0-9]{1,38}') THEN CAST(ConvertedCompYearly AS DECIMAL(38,0)) END AS own
  FROM survey_responses
), medians AS (
  SELECT *,
    quantile_disc(own, 0.5) OVER (PARTITION BY Country, YearsCode) AS alike,
    quantile_disc(own, 0.5) OVER (PARTITION BY Country) AS compatriots,
    quantile_disc(own, 0.5) OVER () AS everybody
  FROM answers
)
SELECT ResponseId, COALESCE(own, alike, compatriots, everybody) AS pay,
  CASE WHEN own IS NOT NULL THEN 'stated' WHEN alike IS NOT NULL THEN 'country_years'
       WHEN compatriots IS NOT NULL THEN 'country' WHEN everybody IS NOT NULL THEN 'all' END AS basis
FROM medians
"""

LANGUAGE_GROWTH_GAP_DUCKDB = """
WITH r AS (SELECT DISTINCT ResponseId, LanguageHaveWorkedWith AS h, LanguageWantToWorkWith AS w
           FROM survey_responses),
total AS (SELECT COUNT(*) AS n FROM r),
hv AS (SELECT DISTINCT ResponseId, unnest(string_split(trim(h, ' '), ';')) AS language FROM r),
wt AS (SELECT DISTINCT ResponseId, unnest(string_split(trim(w, ' '), ';')) AS language FROM r),
c AS (SELECT language, COUNT(*) FILTER (WHERE k = 1) AS have_respondents,
             COUNT(*) FILTER (WHERE k = 2) AS want_respondents
      FROM (SELECT language, 1 AS k FROM hv UNION ALL SELECT language, 2 FROM wt) x
      WHERE language <> '' GROUP BY language)
SELECT language, have_respondents, want_respondents,
       CAST(want_respondents - have_respondents AS DOUBLE) / GREATEST((SELECT n FROM total), 1) AS gap_share
FROM c
"""
