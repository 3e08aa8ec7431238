"""Daily loading of sales lines into a clean table, safe to repeat and to stop.

Lines belong to the UTC day on which they arrived.  A load writes the clean
lines, the rejected lines and one report row per day to new folders, and
publishes its days last (see ``sources.manifest``).  Loading a day again
replaces that day alone, and a stopped load changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicart import session
from lexicart.functions.dates import sale_date
from lexicart.functions.money import line_amount, revenue
from lexicart.operators.sizing import broadcast_if_small
from lexicart.plans.sales_jobs import TX_COLUMNS, transactions
from lexicart.session import RunTables
from lexicart.sources.manifest import Manifest

_LINE = (
    "date date, order_id long, client_id long, prod_id long, prod_price decimal(18,2), prod_qty int, ingested_at timestamp"
)
_PLACE = ", load_day date, load string"
SCHEMAS = {
    "clean": _LINE + _PLACE,
    "rejected": _LINE.replace("date date", "date string") + _PLACE,
    "days": "n_received long, n_repeats long, n_rejected long, n_loaded long, ventes double" + _PLACE,
}


class SalesStore:
    """The clean sales table of a folder, with its rejected lines and daily reports."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.manifest = Manifest(spark, folder)

    def read(self, table: str) -> DataFrame:
        """``clean`` lines with the sale day as ``date``, ``rejected`` lines as received, or ``days``, each with load_day."""
        days = self.manifest.latest().select(F.to_date("part").alias("load_day"), F.col("run").alias("load"))
        loads = [r["load"] for r in days.select("load").distinct().collect()]
        root = f"{self.manifest.folder}/{table}"
        reader = self.spark.read.schema(SCHEMAS[table])
        if not loads:
            return self.spark.createDataFrame([], SCHEMAS[table]).drop("load")
        saved = reader.option("basePath", root).parquet(*(f"{root}/load={load}" for load in loads))
        return saved.join(broadcast_if_small(days), ["load", "load_day"]).select(*[c for c in saved.columns if c != "load"])

    def load(self, lines: DataFrame) -> None:
        """Load all arrival days of raw ``lines``, each given whole."""
        tables = RunTables(self.spark, "sales-load")
        day = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / F.lit(86_400_000_000)).cast("int"))
        distinct = tables.save(
            lines.groupBy(*TX_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("load_day", day).withColumn("sale_day", sale_date("date"))
        )
        run = self.manifest.new_run()

        def write(table: str, rows: DataFrame) -> None:
            # Sorted by day, so that reading some days opens only the files and row groups that hold them.
            by_day = rows.repartitionByRange("load_day").sortWithinPartitions("load_day")
            by_day.write.parquet(f"{self.manifest.folder}/{table}/load={run}")

        loaded = F.col("sale_day").isNotNull()
        write("clean", distinct.where(loaded).withColumn("date", F.col("sale_day")).drop("copies", "sale_day"))
        write("rejected", distinct.where(~loaded).drop("copies", "sale_day"))
        write("days", distinct.groupBy("load_day").agg(
            F.sum("copies").alias("n_received"), F.sum(F.col("copies") - 1).alias("n_repeats"),
            F.count_if(~loaded).alias("n_rejected"), F.count_if(loaded).alias("n_loaded"),
            revenue(F.when(loaded, line_amount())).alias("ventes"),
        ))
        self.manifest.publish(run, distinct.select(F.col("load_day").cast("string").alias("part")).distinct())


def sales_daily_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load every arrival day into the clean sales table of ``folder``; one row per day accounts for all its lines.

    n_received = n_repeats (copies left out) + n_rejected (no readable sale
    day) + n_loaded; ventes is the revenue of the loaded lines.
    """
    store = SalesStore(spark, folder or session.run_folder(spark, "sales_daily_load"))
    store.load(transactions(spark, data_dir))
    return store.read("days").select("load_day", "n_received", "n_repeats", "n_rejected", "n_loaded", "ventes")
