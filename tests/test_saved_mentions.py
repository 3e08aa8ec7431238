"""Reports over one saved mentions table equal those that match the titles themselves."""

from __future__ import annotations

import pytest

from lexicart.plans import mention_jobs as M
from tests.compare import rows_of_spark

REPORTS = [
    M.journal_ref_counts, M.distinct_drug_journals, M.journal_diversity, M.top_journals, M.unmentioned_drugs,
    M.drug_mention_summary, M.drug_top_journal, M.drug_first_mention, M.drug_mentions_by_year, M.drug_cooccurrence,
    M.journal_drug_trends,
]


@pytest.fixture(scope="module")
def saved(spark, sf0001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("mentions")
    found = M.drug_mentions(spark, sf0001, folder=str(folder))
    assert (folder / "mentions").is_dir()
    return found


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_report_from_saved_mentions(spark, sf0001, saved, report):
    assert rows_of_spark(report(spark, sf0001, saved=saved)) == rows_of_spark(report(spark, sf0001))
