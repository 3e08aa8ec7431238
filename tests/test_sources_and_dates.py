"""Feed files, CSV exports and date reading on small made-up inputs."""

from __future__ import annotations

import datetime

import pytest

from lexicart.functions.dates import publication_date_parts, sale_date
from lexicart.plans.ingest_jobs import publications_from_csv
from lexicart.sources import csv_files
from lexicart.sources.json_feed import parse_feed, read_feed_files

D = datetime.date


@pytest.mark.parametrize(
    "text, date, form",
    [
        ("03/02/2021", D(2021, 2, 3), "dmy"),
        ("3/7/2020", D(2020, 7, 3), "dmy"),
        ("2021-02-03", D(2021, 2, 3), "ymd"),
        ("2020-1-5", D(2020, 1, 5), "ymd"),
        ("9 January 2021", D(2021, 1, 9), "dmonthy"),
        ("09 january 2021", D(2021, 1, 9), "dmonthy"),
        ("1 DECEMBER 2019", D(2019, 12, 1), "dmonthy"),
        ("25  March   2020", D(2020, 3, 25), "dmonthy"),
        ("29/02/2020", D(2020, 2, 29), "dmy"),
        ("29/02/2021", None, None),
        ("31/04/2020", None, None),
        ("12-01-2021", None, None),
        ("not a date", None, None),
        ("", None, None),
        (None, None, None),
        ("1/1/0000", None, None),
        ("1/1/12022", None, None),
        ("3 Jun 2020", None, None),
        (" 3/7/2020", None, None),
        ("3/7/2020 ", None, None),
        ("13/13/2020", None, None),
        ("2020/07/13", None, None),
        ("1 January 0001", D(1, 1, 1), "dmonthy"),
    ],
)
def test_publication_dates(spark, text, date, form):
    df = spark.createDataFrame([(text,)], "t string")
    d, f = publication_date_parts("t")
    row = df.select(d.alias("d"), f.alias("f")).first()
    assert (row["d"], row["f"]) == (date, form)


@pytest.mark.parametrize(
    "text, date",
    [
        ("01/02/19", D(2019, 1, 2)),
        ("1/5/20", D(2020, 1, 5)),
        ("12/31/19", D(2019, 12, 31)),
        ("13/32/20", None),
        ("2/30/20", None),
        ("02/29/20", D(2020, 2, 29)),
        ("1/5/2020", None),
        ("", None),
        (None, None),
    ],
)
def test_sale_dates_are_month_first(spark, text, date):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(sale_date("t").alias("d")).first()["d"] == date


def write_files(folder, files: dict[str, str]) -> None:
    for name, body in files.items():
        (folder / name).write_text(body, encoding="utf-8")


def test_feed_files_with_trailing_commas(spark, tmp_path):
    # Made-up feed files: a trailing comma, a comma inside a string before a
    # bracket, escaped non-ASCII text, number and empty ids, and a broken file.
    write_files(
        tmp_path,
        {
            "a.json": '[\n {"id": 1, "title": "Korv, ]", "date": "1/1/2020", "journal": "J"},\n'
            ' {"id": "", "title": "\\u00e9t\\u00e9", "date": "2020-01-02"},\n]\n',
            "b.json": '[{"id": "007", "title": "x", "date": "d", "journal": null}]',
            "c.json": '[{"id": 1, "title": "x",, }]',
            "d.json": "[]",
        },
    )
    files = read_feed_files(spark, str(tmp_path))
    articles, rejected = parse_feed(files)
    rows = sorted(
        (r["path"].rsplit("/", 1)[-1], r["pos"], r["id"], r["title"], r["date"], r["journal"])
        for r in articles.collect()
    )
    assert rows == [
        ("a.json", 0, "1", "Korv, ]", "1/1/2020", "J"),
        ("a.json", 1, "", "été", "2020-01-02", None),
        ("b.json", 0, "007", "x", "d", None),
    ]
    assert [r["path"].rsplit("/", 1)[-1] for r in rejected.collect()] == ["c.json"]


def test_csv_round_trip_keeps_quotes_commas_and_backslashes(spark, tmp_path):
    # Made-up CSV export in the RFC 4180 dialect, nulls as empty unquoted fields.
    (tmp_path / "a").mkdir()
    (tmp_path / "t").mkdir()
    (tmp_path / "a" / "part.csv").write_text(
        '"id","title","date","journal","line_no"\n'
        '"1","He said ""korv"", then left\\","1/1/2020","J","1"\n'
        ',"  ","2020-01-02",,"2"\n'
        '"3","","x","J ","3"\n',
        encoding="utf-8",
    )
    (tmp_path / "t" / "part.csv").write_text(
        '"id","scientific_title","date","journal","line_no"\n"T1","a,b","d","J","7"\n', encoding="utf-8"
    )
    rows = sorted(tuple(r) for r in publications_from_csv(spark, str(tmp_path / "a"), str(tmp_path / "t")).collect())
    assert rows == [
        ("article", 1, "1", 'He said "korv", then left\\', "1/1/2020", "J"),
        ("article", 2, None, "  ", "2020-01-02", None),
        ("article", 3, "3", None, "x", "J "),
        ("clinical_trial", 7, "T1", "a,b", "d", "J"),
    ]


def test_year_range_filter_reaches_the_scan(spark, tmp_path):
    from lexicart.functions.dates import year_range

    spark.createDataFrame([(D(2019, 5, 1),), (D(2020, 1, 1),)], "d date").write.parquet(str(tmp_path / "p"))
    df = spark.read.parquet(str(tmp_path / "p")).where(year_range("d", 2019))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(d), GreaterThanOrEqual(d,2019-01-01), LessThan(d,2020-01-01)]" in plan
    assert [r["d"] for r in df.collect()] == [D(2019, 5, 1)]


def test_split_months_by_day_not_label(spark):
    df = spark.createDataFrame([("12/31/19",), ("1/1/20",)], "t string")
    days = [r["d"] for r in df.select(sale_date("t").alias("d")).orderBy("d").collect()]
    assert days == [D(2019, 12, 31), D(2020, 1, 1)]


def test_csv_rows_numbered_in_file_order_across_splits(spark, tmp_path):
    from lexicart.sources import csv_files

    # Made-up publication rows, enough to split one file into several partitions.
    lines = ['"id","title","date","journal"'] + [f'"{i}","title {i:05d}","1/1/2020","J{i % 7}"' for i in range(20000)]
    (tmp_path / "src").mkdir()
    (tmp_path / "src" / "articles.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        scanned = csv_files.read_csv_table(spark, str(tmp_path / "src"), csv_files.ARTICLES_FILE)
        assert scanned.rdd.getNumPartitions() > 3
        numbered = csv_files.with_line_numbers(spark, scanned, str(tmp_path / "work"))
        rows = numbered.select("id", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted((r["line_no"], r["id"]) for r in rows) == [(i + 1, str(i)) for i in range(20000)]


def test_csv_catalogue_builds_the_graph(spark, tmp_path):
    from lexicart.plans.mention_jobs import mention_graph_from
    from lexicart.sources.tables import load_catalogue_csv

    # Made-up dictionary and publications, with a trailing tab-only line.
    (tmp_path / "drugs.csv").write_text("atccode,drug\nX01,ZORAMINE\n007,5-KX\n", encoding="utf-8")
    (tmp_path / "a.csv").write_text(
        'id,title,date,journal\n1,"Zoramine, then ""zoramine""",03/02/2021,Acta\n2,"5-kx and zoramine",2021-02-04,Acta\n\t\n',
        encoding="utf-8",
    )
    (tmp_path / "t.csv").write_text('id,scientific_title,date,journal\nT1,"Zoramine study","3 February 2021",Acta\n', encoding="utf-8")
    cat = load_catalogue_csv(spark, str(tmp_path / "drugs.csv"), str(tmp_path / "a.csv"), str(tmp_path / "t.csv"), str(tmp_path / "w"))
    assert cat.articles.count() == 2
    graph = {r["id"]: r for r in mention_graph_from(spark, cat, str(tmp_path / "g")).collect()}
    assert [a["date"] for a in graph["X01"]["article_references"]] == ["2021-02-03", "2021-02-04"]
    assert [tuple(j) for j in graph["X01"]["journal_references"]] == [("2021-02-03", "Acta", 2), ("2021-02-04", "Acta", 1)]
    assert graph["007"]["article_references"][0]["article_name"] == "5-kx and zoramine"


def test_dates_do_not_depend_on_the_parser_policy(spark):
    texts = ["3 Jun 2020", "31/04/2020", "1/1/12022", "29 February 2021", "9 January 2021", "2/30/20"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    d, _ = publication_date_parts("t")
    previous = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    results = {}
    try:
        for policy in ("CORRECTED", "EXCEPTION"):
            spark.conf.set("spark.sql.legacy.timeParserPolicy", policy)
            results[policy] = df.select(d.alias("d"), sale_date("t").alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", previous)
    assert results["CORRECTED"] == results["EXCEPTION"]
    assert [r["d"] for r in results["EXCEPTION"]] == [None, None, None, None, D(2021, 1, 9), None]


def test_white_space_lines_are_skipped_in_both_modes(spark, tmp_path):
    path = tmp_path / "articles.csv"
    path.write_text('id,title,date,journal\n1,"a, ""b""\\",1/1/2020,J\n\n  \n2,c,,\n\t\t\n', encoding="utf-8")
    want = [("1", 'a, "b"\\', "1/1/2020", "J"), ("2", "c", None, None)]
    for multiline in (False, True):
        rows = csv_files.read_publication_csv(spark, str(path), csv_files.ARTICLES_FILE, multiline)
        assert sorted(map(tuple, rows.collect())) == want
        assert rows.count() == 2 and [r["title"] for r in rows.select("title").orderBy("title").collect()] == [want[0][1], "c"]


def test_other_unfitting_lines_fail_in_both_modes(spark, tmp_path):
    path = tmp_path / "drugs.csv"
    path.write_text("atccode,drug\nX01,A\nX02\n", encoding="utf-8")
    for multiline in (False, True):
        with pytest.raises(Exception, match="MALFORMED|fit the schema"):
            csv_files.read_csv_table(spark, str(path), csv_files.DRUGS_FILE, multiline).collect()
