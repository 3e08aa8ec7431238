"""Sales reports over shop transactions and the product dimension.

Sale days are month-first ``M/d/yy`` text read as year 20yy; unreadable
days are null.  Amounts are exact decimals (price x quantity); sums skip
nulls, are null when nothing is left, and are reported as double.

The product dimension is a reference table: it is broadcast after a row
count check, so the large transaction side is never shuffled for the join.
Aggregations on clients or days combine partially on the map side, which
keeps a client holding a large share of all lines from overloading a task.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicart import session
from lexicart.functions.dates import day_label, month_label, sale_date, sale_year_text, year_range
from lexicart.functions.money import line_amount, revenue, revenue_if
from lexicart.operators.pairs import pairs_within
from lexicart.operators.sizing import broadcast_if_small
from lexicart.session import RunTables
from lexicart.sources.csv_files import PRODUCTS_FILE, TRANSACTIONS_FILE, read_csv_table
from lexicart.sources.tables import read_table

MEUBLE = "MEUBLE"
DECO = "DECO"
# The main product type codes, in report column order.
MAIN_TYPES = ("MEUBLE", "DECO", "JARDIN", "LUMINAIRE", "TEXTILE", "CUISINE")

TX_COLUMNS = ["date", "order_id", "client_id", "prod_id", "prod_price", "prod_qty", "ingested_at"]


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sales lines of ``data_dir`` (date as text)."""
    return read_table(spark, data_dir, "shop_transactions")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension of ``data_dir``."""
    return read_table(spark, data_dir, "product_nomenclature")


def in_year(tx: DataFrame, year: int) -> DataFrame:
    """Typed lines of raw ``tx`` whose sale day is in ``year``.

    The text test runs first and is exact as a necessary condition, so only
    lines written with that year's suffix are parsed.
    """
    return typed(tx.where(sale_year_text("date", year))).where(year_range("date", year))


def typed(tx: DataFrame) -> DataFrame:
    """Transactions with ``date`` read as a calendar day (null when unreadable)."""
    return tx.withColumn("date", sale_date("date"))


def with_amount(tx: DataFrame) -> DataFrame:
    """Add ``amount`` = price x quantity (exact decimal, null if either is null)."""
    return tx.withColumn("amount", line_amount())


def join_products(tx: DataFrame, dim: DataFrame) -> DataFrame:
    """Inner join on prod_id = product_id: unknown products drop, duplicate ids multiply."""
    side = broadcast_if_small(dim.select("product_id", "product_type", "product_name"))
    return tx.join(side, tx["prod_id"] == side["product_id"], "inner").drop("product_id")


# ---------------------------------------------------------------- typed lines


def typed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with the month-first date text read as a calendar day; repeats kept."""
    return typed(transactions(spark, data_dir))


def transactions_in_year(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Typed sales lines whose sale day falls in ``year`` (unreadable days excluded)."""
    return in_year(transactions(spark, data_dir), year)


def transactions_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales line joined to each product dimension row of its product, with its amount."""
    tx = with_amount(typed_transactions(spark, data_dir))
    joined = join_products(tx, products(spark, data_dir))
    return joined.select(
        "date", "order_id", "client_id", "prod_id", "prod_price", "prod_qty",
        F.col("amount").cast("double").alias("amount"), "product_type", "product_name",
    )


# ---------------------------------------------------------------- day reports


def daily_totals(tx: DataFrame) -> DataFrame:
    """(day, ventes DECIMAL) for every readable sale day with at least one row."""
    return (
        with_amount(typed(tx))
        .where(F.col("date").isNotNull())
        .groupBy(F.col("date").alias("day"))
        .agg(F.sum("amount").alias("ventes"))
    )


def daily_sales_report(tx: DataFrame, year: int = 2019) -> DataFrame:
    """Revenue per day of ``year`` from raw sales lines, labelled dd-MM-yyyy, ordered by day."""
    lines = with_amount(in_year(tx, year))
    per_day = lines.groupBy("date").agg(revenue(F.col("amount")).alias("ventes"))
    return per_day.orderBy("date").select(day_label("date").alias("date"), "ventes")


def daily_sales(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Revenue per day of ``year``, labelled dd-MM-yyyy and ordered by day."""
    return daily_sales_report(transactions(spark, data_dir), year)


def daily_sales_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue for every readable sale day of any year."""
    days = daily_totals(transactions(spark, data_dir))
    return days.select("day", F.col("ventes").cast("double").alias("ventes"))


def running_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with a year-to-date running total.

    The window runs over the per-day table (one row per day), partitioned by
    year, so it never sees individual sales lines.
    """
    days = daily_totals(transactions(spark, data_dir))
    w = Window.partitionBy(F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "day",
        F.col("ventes").cast("double").alias("ventes"),
        F.sum("ventes").over(w).cast("double").alias("ytd"),
    )


def approx_daily_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clients per day from a HyperLogLog++ sketch (1% standard error)."""
    tx = typed(transactions(spark, data_dir)).where(F.col("date").isNotNull())
    return tx.groupBy(F.col("date").alias("day")).agg(
        F.approx_count_distinct("client_id", 0.01).cast("bigint").alias("n_clients")
    )


def late_transactions(spark: SparkSession, data_dir: str, max_hours: float = 48.0) -> DataFrame:
    """Lines ingested more than ``max_hours`` after the start (00:00 UTC) of their sale day."""
    tx = typed(transactions(spark, data_dir)).where(F.col("date").isNotNull())
    micros = F.unix_micros("ingested_at") - F.unix_date("date").cast("bigint") * F.lit(86_400_000_000)
    delay = (micros / F.lit(3_600_000_000.0)).alias("delay_hours")
    out = tx.select("order_id", "client_id", "prod_id", F.col("date").alias("day"), "ingested_at", delay)
    return out.where(F.col("delay_hours") > max_hours)


# ---------------------------------------------------------------- month reports


def monthly(tx: DataFrame) -> DataFrame:
    """(month, ventes DECIMAL, n_orders, n_lines) over lines with a readable day."""
    lines = with_amount(typed(tx)).where(F.col("date").isNotNull())
    return lines.groupBy(month_label("date").alias("month")).agg(
        F.sum("amount").alias("ventes"),
        F.count_distinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, distinct orders and lines per calendar month."""
    m = monthly(transactions(spark, data_dir))
    return m.select("month", F.col("ventes").cast("double").alias("ventes"), "n_orders", "n_lines")


def sales_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue beside the same month one year earlier."""
    lines = with_amount(typed(transactions(spark, data_dir))).where(F.col("date").isNotNull())
    m = lines.groupBy(F.trunc("date", "month").alias("m")).agg(
        F.sum("amount").cast("double").alias("ventes")
    )
    prev = m.select(F.add_months("m", 12).alias("m"), F.col("ventes").alias("ventes_prev_year"))
    out = m.join(prev, "m", "left")
    growth = F.when(
        F.col("ventes_prev_year") != 0, F.col("ventes") / F.col("ventes_prev_year") - 1
    )
    return out.select(
        month_label("m").alias("month"), "ventes", "ventes_prev_year", growth.alias("growth")
    )


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active clients per first-purchase month and months since it."""
    tx = typed(transactions(spark, data_dir)).where(F.col("date").isNotNull())
    client_months = tx.select("client_id", F.trunc("date", "month").alias("m")).distinct()
    w = Window.partitionBy("client_id")
    with_cohort = client_months.withColumn("cohort", F.min("m").over(w))
    months_since = (
        (F.year("m") - F.year("cohort")) * 12 + F.month("m") - F.month("cohort")
    ).cast("int")
    return with_cohort.groupBy(
        month_label("cohort").alias("cohort_month"), months_since.alias("months_since")
    ).agg(F.count(F.lit(1)).alias("n_clients"))


# ---------------------------------------------------------------- client reports


def category_sums(lines: DataFrame, keys: list[str], categories: dict[str, str]) -> DataFrame:
    """One conditional revenue column per ``{column name: product type}``, grouped by ``keys``."""
    return lines.groupBy(*keys).agg(
        *[revenue_if(F.col("product_type") == F.lit(t), F.col("amount")).alias(c) for c, t in categories.items()]
    )


def client_category_report(
    tx: DataFrame, dim: DataFrame, year: int = 2020, meuble: str = MEUBLE, deco: str = DECO
) -> DataFrame:
    """Furniture and decoration revenue per client for ``year`` from raw lines, ordered by client."""
    lines = with_amount(in_year(tx, year))
    joined = join_products(lines, dim)
    out = category_sums(joined, ["client_id"], {"ventes_meuble": meuble, "ventes_deco": deco})
    return out.orderBy("client_id")


def client_category_sales(
    spark: SparkSession, data_dir: str, year: int = 2020, meuble: str = MEUBLE, deco: str = DECO
) -> DataFrame:
    """Furniture and decoration revenue per client for ``year``, ordered by client."""
    return client_category_report(transactions(spark, data_dir), products(spark, data_dir), year, meuble, deco)


CLIENT_CATEGORY_SQL = (Path(__file__).with_name("client_category_sales.sql")).read_text()


def client_category_sales_sql(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """The client category report answered from SQL text over registered views."""
    transactions(spark, data_dir).createOrReplaceTempView("shop_transactions")
    products(spark, data_dir).createOrReplaceTempView("product_nomenclature")
    return spark.sql(CLIENT_CATEGORY_SQL, args={"year": year, "meuble": MEUBLE, "deco": DECO})


def client_category_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Furniture and decoration revenue per year and client, every year at once."""
    tx = with_amount(typed(transactions(spark, data_dir))).where(F.col("date").isNotNull())
    joined = join_products(tx, products(spark, data_dir)).withColumn("year", F.year("date"))
    return category_sums(joined, ["year", "client_id"], {"ventes_meuble": MEUBLE, "ventes_deco": DECO})


def client_sales_all_types(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Revenue per client in ``year`` for each main product type, one column per type."""
    tx = with_amount(in_year(transactions(spark, data_dir), year))
    joined = join_products(tx, products(spark, data_dir))
    return category_sums(joined, ["client_id"], {t.lower(): t for t in MAIN_TYPES})


def client_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's revenue per product type and its share of the client's total."""
    tx = with_amount(typed(transactions(spark, data_dir)))
    joined = join_products(tx, products(spark, data_dir))
    per_type = joined.groupBy("client_id", "product_type").agg(F.sum("amount").alias("rev"))
    total = F.sum("rev").over(Window.partitionBy("client_id"))
    out = per_type.withColumn("total", total)
    share = F.when(F.col("total") != 0, F.col("rev").cast("double") / F.col("total").cast("double"))
    return out.select(
        "client_id", "product_type", F.col("rev").cast("double").alias("revenue"), share.alias("share")
    )


def top_clients_by_revenue(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest-spending clients of each year.

    ``row_number() <= n`` lets Spark insert a per-partition group limit
    before the shuffle, so only n candidates per year and partition move.
    """
    tx = with_amount(typed(transactions(spark, data_dir))).where(F.col("date").isNotNull())
    per_client = (
        tx.groupBy(F.year("date").alias("year"), "client_id")
        .agg(F.sum("amount").cast("double").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    w = Window.partitionBy("year").orderBy(F.desc("revenue"), F.asc("client_id"))
    ranked = per_client.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("year", "rank", "client_id", "revenue")


def yearly_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per (year, product type), yearly subtotals and a grand total."""
    tx = with_amount(typed(transactions(spark, data_dir))).where(F.col("date").isNotNull())
    joined = join_products(tx, products(spark, data_dir)).withColumn("year", F.year("date"))
    rolled = joined.rollup("year", "product_type").agg(
        F.sum("amount").cast("double").alias("revenue"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "type").when(F.col("_g") == 1, "year").otherwise("all")
    return rolled.select(level.alias("level"), "year", "product_type", "revenue")


# ---------------------------------------------------------------- order and product reports


def order_totals_of(tx: DataFrame) -> DataFrame:
    """Per order: smallest client, earliest readable day, line count and total."""
    lines = with_amount(typed(tx))
    return lines.groupBy("order_id").agg(
        F.min("client_id").alias("client_id"),
        F.min("date").alias("day"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("amount").cast("double").alias("total"),
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: buyer, day, number of lines and total value."""
    return order_totals_of(transactions(spark, data_dir))


def order_value_quantiles(
    spark: SparkSession, data_dir: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Order value quantiles from mergeable quantile sketches (rank error 1e-5)."""
    totals = order_totals(spark, data_dir).where(F.col("total").isNotNull())
    values = totals.agg(
        F.percentile_approx("total", [float(q) for q in qs], 100_000).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return values.select(F.inline(pairs)).select(
        F.col("q").cast("double").alias("q"), F.col("value").cast("double").alias("value")
    )


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and line count per product id over all lines, known products or not."""
    lines = with_amount(transactions(spark, data_dir))
    return lines.groupBy("prod_id").agg(
        revenue(F.col("amount")).alias("revenue"), F.count(F.lit(1)).alias("n_lines")
    )


def product_revenue_rank_by_type(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` best-selling products of each product type by revenue."""
    tx = with_amount(transactions(spark, data_dir))
    joined = join_products(tx, products(spark, data_dir))
    per_product = (
        joined.groupBy("product_type", "prod_id")
        .agg(F.sum("amount").cast("double").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    w = Window.partitionBy("product_type").orderBy(F.desc("revenue"), F.asc("prod_id"))
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("product_type", "rank", "prod_id", "revenue")


def unknown_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of product ids absent from the product dimension."""
    tx = with_amount(transactions(spark, data_dir))
    known = broadcast_if_small(products(spark, data_dir).select("product_id").distinct())
    unknown = tx.join(known, tx["prod_id"] == known["product_id"], "left_anti")
    return unknown.groupBy("prod_id").agg(
        F.count(F.lit(1)).alias("n_lines"), revenue(F.col("amount")).alias("revenue")
    )


def product_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids listed more than once in the dimension, with their distinct types."""
    dim = products(spark, data_dir)
    return (
        dim.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("product_type")).alias("types"))
        .where(F.col("n_rows") > 1)
    )


def product_pairs_in_orders(spark: SparkSession, data_dir: str, min_orders: int = 2) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders.

    A pair can only be frequent if both products are, so products found in
    fewer than ``min_orders`` orders are pruned before pairs are formed (the
    a-priori rule); pairs are then formed per order from its distinct
    products and counted with map-side combining.
    """
    lines = transactions(spark, data_dir).select("order_id", "prod_id").distinct()
    lines = RunTables(spark, "product_pairs_in_orders").save(lines)
    support = lines.groupBy("prod_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = support.where(F.col("n") >= min_orders).select("prod_id")
    kept = lines.join(frequent, "prod_id", "left_semi")
    baskets = kept.groupBy("order_id").agg(F.array_sort(F.collect_list("prod_id")).alias("p"))
    counted = pairs_within(baskets, "p", "prod_a", "prod_b").groupBy("prod_a", "prod_b").agg(
        F.count(F.lit(1)).alias("n_orders")
    )
    return counted.where(F.col("n_orders") >= min_orders)


# ---------------------------------------------------------------- CSV deliveries


def sales_reports_from_csv(
    spark: SparkSession, sales_path: str, products_path: str, day_year: int = 2019, client_year: int = 2020
) -> DataFrame:
    """The daily and the client category reports from CSV files of sales lines and products.

    ``report`` names the report of a row; the columns of the other one are
    null.  Product names may hold line breaks, so each file is read by one
    task.
    """
    tx = read_csv_table(spark, sales_path, TRANSACTIONS_FILE, multiline=True)
    dim = read_csv_table(spark, products_path, PRODUCTS_FILE, multiline=True)
    days = daily_sales_report(tx, day_year).withColumn("report", F.lit("daily_sales"))
    clients = client_category_report(tx, dim, client_year).withColumn("report", F.lit("client_category_sales"))
    both = days.unionByName(clients, allowMissingColumns=True)
    return both.select("report", "date", "client_id", "ventes", "ventes_meuble", "ventes_deco")


# ---------------------------------------------------------------- duplicates


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of sales lines identical in all seven columns, with the copy count."""
    tx = transactions(spark, data_dir)
    return (
        tx.groupBy(*TX_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def transactions_deduplicated(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Distinct sales lines, written as a Parquet table and read back."""
    path = f"{folder or session.run_folder(spark, 'transactions_deduplicated')}/lines"
    transactions(spark, data_dir).distinct().write.parquet(path)
    return spark.read.parquet(path)



def client_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: distinct purchase days, first and last day, mean and longest gap in days.

    Gaps are taken between consecutive distinct purchase days, so the window
    sees at most one row per client and day however many lines a client
    has; gaps are null for a client with a single purchase day.
    """
    days = typed(transactions(spark, data_dir)).where(F.col("date").isNotNull()).select(
        "client_id", F.col("date").alias("day")
    ).distinct()
    w = Window.partitionBy("client_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    return gaps.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.avg("gap").alias("mean_gap_days"),
        F.max("gap").alias("max_gap_days"),
    )
