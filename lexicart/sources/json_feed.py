"""Article feed files: whole-file JSON arrays that may end with a stray comma.

Each file is read whole (one row per file), a single comma followed only by
white space before a closing bracket or brace is removed outside strings,
and the text is parsed against a declared schema.  Files that still fail to
parse are returned as a rejected-files table instead of silently producing
an all-null row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One JSON string literal (kept), or a comma followed only by white space and
# a closing bracket or brace (dropped).  Possessive quantifiers keep long
# strings from backtracking.
TRAILING_COMMA = r'("(?:[^"\\]++|\\.)*+")|,(?=\s*+[\]}])'

ARTICLE_OBJECT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("journal", T.StringType()),
])
FEED = T.ArrayType(ARTICLE_OBJECT)
WRAPPED = T.StructType([
    T.StructField("items", FEED),
    T.StructField("end", T.IntegerType()),
    T.StructField("corrupt", T.StringType()),
])


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, body) with one row per file under ``path``, each read whole."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")
    )


def _parsed(files: DataFrame) -> DataFrame:
    cleaned = F.regexp_replace("body", TRAILING_COMMA, "$1")
    is_array = F.coalesce(F.col("body").rlike(r"^\s*\["), F.lit(False))
    # The parser stops after the first value, so the body is wrapped in an object
    # whose last field is only reached when the body is one array and nothing else.
    wrapped = F.concat(F.lit('{"items":'), cleaned, F.lit(',"end":1}'))
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": "corrupt"}
    read = F.from_json(wrapped, WRAPPED, options)
    whole = F.coalesce(is_array & (read["end"] == 1) & read["corrupt"].isNull(), F.lit(False))
    return files.select("path", F.when(whole, read["items"]).alias("items"))


def parse_feed(files: DataFrame, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(articles, rejected) from feed files (path, body).

    With a ``folder``, each file is parsed once: the parsed files are written
    there and both results read them.

    ``articles``: path, pos (0-based in its array), id as text (a JSON number
    becomes its digits), title, date, journal (null when missing).
    ``rejected``: path of every file that still fails to parse.
    """
    parsed = _parsed(files)
    if folder:
        parsed.write.parquet(f"{folder}/parsed_files")
        parsed = files.sparkSession.read.schema(parsed.schema).parquet(f"{folder}/parsed_files")
    articles = parsed.where(F.col("items").isNotNull()).select(
        "path", F.posexplode("items").alias("pos", "item")
    ).select(
        "path",
        F.col("pos").cast("int").alias("pos"),
        F.col("item.id").alias("id"),
        F.col("item.title").alias("title"),
        F.col("item.date").alias("date"),
        F.col("item.journal").alias("journal"),
    )
    rejected = parsed.where(F.col("items").isNull()).select("path")
    return articles, rejected
