"""Small hand-made tables with the declared schemas, including odd rows.

All names, titles and journals here are made up for the tests.
"""

from __future__ import annotations

import datetime
import decimal
import os

from lexicart import schemas

DRUGS = [("X01", "ZORAMINE"), ("X02", "VELTROL"), ("007", "5-KX"), ("X04", "NULLAVIN")]

ARTICLES = [
    (1, "1", 'Zoramine, then "zoramine" again', "03/02/2021", "Acta Alpha"),
    (2, "2", "VELTROL versus zoramine", "2021-02-03", "Acta Alpha"),
    (3, "3", "Veltrol-induced rash", "9 January 2021", "Revue Bêta"),
    (4, "4", "Metaveltrol and veltrol_2", "not a date", "Acta Alpha"),
    (5, "5", "Dosing 5-kx weekly", "1/3/2021", None),
    (6, "6", "Dosing 5 kx weekly", "1/3/2021", "Revue Bêta"),
]

TRIALS = [
    (1, "T1", "Zoramine in adults", "3 February 2021", "Acta Alpha"),
    (2, "T2", "  ", "3 February 2021", "Acta Alpha"),
    (3, "", "Veltrol™ pilot", "25/12/2020", "Revue Bêta\\xc3\\x28"),
]

D = decimal.Decimal
TS = datetime.datetime(2021, 1, 1, 12, 0, 0)

TRANSACTIONS = [
    ("02/01/19", 1, 10, 100, D("20.00"), 2, TS),
    ("01/15/19", 2, 10, 200, D("1.25"), 4, TS),
    ("01/15/19", 3, 20, 999, D("7.00"), 1, TS),
    ("12/31/19", 4, 20, 100, D("20.00"), 1, TS),
    ("01/01/20", 5, 10, 100, D("20.00"), 3, TS),
    ("03/04/20", 6, 10, 200, D("1.25"), 2, TS),
    ("03/04/20", 7, 20, 200, D("1.25"), 8, TS),
    ("03/05/20", 8, 30, 300, D("9.00"), 1, TS),
    ("03/05/20", 9, 40, 999, D("7.00"), 1, TS),
    ("13/32/20", 10, 50, 100, D("1.00"), 1, TS),
    (None, 11, 50, 100, D("1.00"), 1, TS),
]

PRODUCTS = [(100, "MEUBLE", "Table"), (200, "DECO", "Vase"), (300, "JARDIN", "Pelle")]


def write_tables(spark, folder: str, **overrides) -> str:
    """Write the fixture tables as Parquet under ``folder``; keyword args replace a table's rows."""
    tables = {
        "drugs": DRUGS,
        "articles": ARTICLES,
        "clinical_trials": TRIALS,
        "shop_transactions": TRANSACTIONS,
        "product_nomenclature": PRODUCTS,
        "drug_batches": [],
        "article_files": [],
    }
    tables.update(overrides)
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
