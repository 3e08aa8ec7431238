"""Publication CSV exports read with a declared all-string schema.

The dialect is RFC 4180: fields in double quotes, inner quotes doubled,
backslashes literal.  ``escape='"'`` makes Spark treat a doubled quote as a
quote (its default escape is a backslash, which corrupts fields ending in a
backslash).  Empty fields read as null; white-space-only fields are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARTICLE_CSV = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("journal", T.StringType()),
    T.StructField("line_no", T.LongType()),
])
TRIAL_CSV = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("scientific_title", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("journal", T.StringType()),
    T.StructField("line_no", T.LongType()),
])


def read_publication_csv(
    spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False
) -> DataFrame:
    """Read CSV files with a header under ``path``.

    ``multiline`` allows quoted line breaks, at the cost of reading each file
    in one task.  Lines of white space alone are skipped in both modes; any
    other line that doesn't fit the schema fails the read.
    """
    reader = (
        spark.read
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", True)
    )
    if not multiline:
        return reader.schema(schema).option("mode", "FAILFAST").csv(path)
    # In this mode the parser takes a white-space line for a record of one field.
    raw = "_unfitting_record"
    rows = (
        reader.schema(T.StructType([*schema.fields, T.StructField(raw, T.StringType())]))
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", raw)
        .option("columnPruning", False)
        .csv(path)
    )
    blank = F.col(raw).rlike(r"^\s*$") & F.coalesce(F.col(schema[0].name).cast("string").rlike(r"^\s*$"), F.lit(True))
    fails = F.raise_error(F.concat(F.lit("a CSV record doesn't fit the schema: "), F.col(raw))).cast("boolean")
    kept = F.when(F.col(raw).isNull(), F.lit(True)).when(blank, F.lit(False)).otherwise(fails)
    return rows.where(kept).select(*schema.fieldNames())


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """Read any CSV table with a header under ``path`` with a declared schema (same dialect)."""
    return read_publication_csv(spark, path, schema, multiline)


def with_line_numbers(spark: SparkSession, scanned: DataFrame, folder: str) -> DataFrame:
    """Number the rows of a file scan 1, 2, ... in file order, as ``line_no``.

    The file position (path, split start, row id within the split) is taken
    right after the scan, the rows are range-sorted on it and written once
    under ``folder`` with their post-sort row id, which encodes the sorted
    partition and the position inside it.  Each partition's offset comes
    from per-partition counts (one row per partition), so no step gathers the
    rows in one task.
    """
    positioned = scanned.select(
        "*",
        F.struct(
            F.col("_metadata.file_path").alias("f"),
            F.col("_metadata.file_block_start").alias("b"),
            F.monotonically_increasing_id().alias("i"),
        ).alias("_pos"),
    )
    path = f"{folder}/numbered"
    positioned.orderBy("_pos").withColumn("_rid", F.monotonically_increasing_id()).drop("_pos").write.parquet(path)
    saved = spark.read.parquet(path)
    part = F.shiftright("_rid", 33)
    counts = saved.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_p",
        (F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    # One offset row per sorted partition: a bounded side, broadcast.
    numbered = saved.withColumn("_p", part).join(F.broadcast(offsets), "_p")
    line_no = F.coalesce("_off", F.lit(0)) + F.col("_rid").bitwiseAND((1 << 33) - 1) + 1
    return numbered.select(*[c for c in scanned.columns], line_no.cast("bigint").alias("line_no"))


# Column layouts of the publication CSV files as delivered (no line numbers).
DRUGS_FILE = T.StructType([T.StructField("atccode", T.StringType()), T.StructField("drug", T.StringType())])
ARTICLES_FILE = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "title", "date", "journal")])
TRIALS_FILE = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "scientific_title", "date", "journal")])
TRANSACTIONS_FILE = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("prod_id", T.LongType()),
    T.StructField("prod_price", T.DecimalType(18, 2)),
    T.StructField("prod_qty", T.IntegerType()),
])
PRODUCTS_FILE = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("product_name", T.StringType()),
])
