"""File readers: headerless CSV with a declared schema, CSV with a header, text lines, Parquet.

All readers stay lazy and let Spark split the files; none infers a schema, because
inference costs a full extra pass over the data and guesses differently per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared layouts of the raw inputs, in file order.
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("stationID", T.StringType(), True),
        T.StructField("date", T.IntegerType(), True),
        T.StructField("measure_type", T.StringType(), True),
        T.StructField("temperature", T.FloatType(), True),
    ]
)

PURCHASE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("cust_id", T.StringType(), True),
        T.StructField("item_id", T.StringType(), True),
        T.StructField("amount_spent", T.FloatType(), True),
    ]
)

QUOTE_LINES_SCHEMA = T.StructType([T.StructField("text", T.StringType(), True)])

# Text that reads as NULL besides an unquoted empty field; lets '' stay an empty string.
NULL_MARKER = "\\N"


def read_headerless_csv(
    spark: SparkSession, path: str, schema: T.StructType, **options: str
) -> DataFrame:
    """Read headerless CSV whose leading fields follow ``schema``.

    Fields are matched by position. A field that does not parse as its declared type
    becomes NULL and the row is kept (PERMISSIVE mode); fields beyond the declared ones
    are ignored, so a schema naming only the first n fields reads a wider file. Leading
    and trailing blanks are kept, because keys such as ``' 42'`` are distinct values.
    An unquoted empty field is NULL and a quoted one (``""``) is the empty string, as
    Spark's CSV writer spells them.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("nullValue", NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_csv_with_header(
    spark: SparkSession, path: str, columns: list[str] | None = None, **options: str
) -> DataFrame:
    """Read CSV taking column names from the first line; every column stays text.

    ``columns`` keeps only the named columns, which Spark pushes into the scan. Empty
    fields are read as ``read_headerless_csv`` reads them.
    """
    reader = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        .option("nullValue", NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.csv(path)
    return df.select(*columns) if columns else df


def read_text_lines(spark: SparkSession, path: str, column: str = "text") -> DataFrame:
    """One row per line of the text files under ``path``, in a string column ``column``."""
    return spark.read.text(path).withColumnRenamed("value", column)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
