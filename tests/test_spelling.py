"""Words one character away from a name, against comparing every pair."""

from __future__ import annotations

import random
import tempfile
from lexicart.plans.mention_jobs import drug_spelling_variants
from tests.fixtures import write_tables


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_of_dictionary_names(spark):
    titles = [
        "Zoramin and ZORAMINES, zoramin again", "Zorramine", "zorámine 2", "zoramine itself", "zoraminess", "VELTROLL or veltol", None,
        "Nullavin", "nullavim", "nullavim", "ſoramine",
    ]
    articles = [(i + 1, str(i), t, "1/1/2020", "J") for i, t in enumerate(titles)]
    drugs = [("X01", "ZORAMINE"), ("X01", "ZORAMINE"), ("X02", "VELTROL"), ("X03", "NULLAVIN"), ("X04", "NULLAVIM"), ("X05", "ABCDE"),
             ("X06", None), ("X07", "5-KX")]
    trials = [(1, "T", "zoramin abcdf", None, None)]
    data = write_tables(spark, tempfile.mkdtemp(prefix="lexicart-test-"), drugs=drugs, articles=articles, clinical_trials=trials)
    got = sorted(map(tuple, drug_spelling_variants(spark, data).collect()))
    assert got == [
        ("soramine", "ZORAMINE", 1), ("veltol", "VELTROL", 1), ("veltroll", "VELTROL", 1), ("zoramin", "ZORAMINE", 2),
        ("zoramines", "ZORAMINE", 1), ("zorramine", "ZORAMINE", 1), ("zorámine", "ZORAMINE", 1),
    ]
