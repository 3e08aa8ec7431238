"""Sales reports on hand-made rows: month-first dates, NULL sums, unknown products, order."""

from __future__ import annotations

import tempfile

from lexicart.plans import sales_jobs as S
from tests.fixtures import PRODUCTS, write_tables


def fixture_dir(spark, **overrides) -> str:
    return write_tables(spark, tempfile.mkdtemp(prefix="lexicart-fx-"), **overrides)


def test_daily_sales_ordered_by_day_not_label(spark):
    rows = [tuple(r) for r in S.daily_sales(spark, fixture_dir(spark)).collect()]
    assert rows == [("15-01-2019", 12.0), ("01-02-2019", 40.0), ("31-12-2019", 20.0)]


def test_client_category_sales(spark):
    rows = [tuple(r) for r in S.client_category_sales(spark, fixture_dir(spark)).collect()]
    assert rows == [(10, 60.0, 2.5), (20, None, 10.0), (30, None, None)]


def test_client_category_sales_sql_equals_dataframe_job(spark):
    folder = fixture_dir(spark)
    assert [tuple(r) for r in S.client_category_sales_sql(spark, folder).collect()] == [
        tuple(r) for r in S.client_category_sales(spark, folder).collect()
    ]


def test_duplicate_product_rows_multiply_sales(spark):
    folder = fixture_dir(spark, product_nomenclature=PRODUCTS + [(100, "MEUBLE", "Table bis")])
    rows = {r["client_id"]: r for r in S.client_category_sales(spark, folder).collect()}
    assert rows[10]["ventes_meuble"] == 120.0


def test_impossible_and_null_dates_give_no_day(spark):
    typed = S.typed_transactions(spark, fixture_dir(spark)).collect()
    by_order = {r["order_id"]: r["date"] for r in typed}
    assert by_order[10] is None and by_order[11] is None
    assert str(by_order[1]) == "2019-02-01"


def test_day_with_only_null_amounts_still_reported(spark):
    from tests.fixtures import TS

    folder = fixture_dir(spark, shop_transactions=[("01/05/19", 1, 1, 100, None, 2, TS)])
    assert [tuple(r) for r in S.daily_sales(spark, folder).collect()] == [("05-01-2019", None)]


def test_top_clients_keeps_ten_per_year(spark, sf001):
    rows = S.top_clients_by_revenue(spark, sf001).collect()
    per_year = {}
    for r in rows:
        per_year.setdefault(r["year"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, 11)) for v in per_year.values())


def test_order_value_quantiles_within_rank_bounds(spark, sf001):
    totals = sorted(
        r["total"] for r in S.order_totals(spark, sf001).collect() if r["total"] is not None
    )
    n = len(totals)
    for r in S.order_value_quantiles(spark, sf001).collect():
        q, v = r["q"], r["value"]
        assert v in totals
        assert sum(t <= v for t in totals) >= (q - 0.001) * n
        assert sum(t < v for t in totals) <= (q + 0.001) * n


def test_approx_daily_distinct_clients_close_to_exact(spark, sf001):
    from pyspark.sql import functions as F

    exact = {
        r["day"]: r["n"]
        for r in S.typed(S.transactions(spark, sf001))
        .where(F.col("date").isNotNull())
        .groupBy(F.col("date").alias("day"))
        .agg(F.count_distinct("client_id").alias("n"))
        .collect()
    }
    approx = {r["day"]: r["n_clients"] for r in S.approx_daily_distinct_clients(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= max(1, 0.05 * exact[d]) for d in exact)


def test_reports_from_csv_files(spark, tmp_path):
    # Made-up deliveries: a line break in a name, a type with a trailing space, a repeated line.
    (tmp_path / "sales.csv").write_text(
        "date,order_id,client_id,prod_id,prod_price,prod_qty\n"
        '"1/5/19",1,10,1,2.50,2\n"1/5/19",1,10,1,2.50,2\n"01/06/20",2,10,1,3.00,1\n"1/7/20",3,20,2,4.00,1\n"13/32/20",4,30,1,9.00,1\n'
    )
    (tmp_path / "products.csv").write_text(
        'product_id,product_type,product_name\n1,"MEUBLE","Table ""ronde"",\nbois"\n2,"MEUBLE ","Lit"\n'
    )
    rows = S.sales_reports_from_csv(spark, str(tmp_path / "sales.csv"), str(tmp_path / "products.csv")).collect()
    assert sorted(map(tuple, rows), key=str) == [
        ("client_category_sales", None, 10, None, 3.0, None),
        ("client_category_sales", None, 20, None, None, None),
        ("daily_sales", "05-01-2019", None, 10.0, None, None),
    ]
