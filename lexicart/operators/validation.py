"""Dictionary and publication checks.

Checks are tables of violations, so they can be written, reported or joined.
``require_empty`` turns a violation table into an error for strict jobs; it
reads at most a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicart.errors import DataQualityError
from lexicart.functions import text as T


def invalid_terms(terms: DataFrame, term_col: str = "drug") -> DataFrame:
    """Rows whose term is null or not made only of A-Z, 0-9 and '-'."""
    return terms.where(~T.is_valid_term(term_col))


def conflicting_codes(
    terms: DataFrame, group_cols: list[str] | None = None, code_col: str = "atccode", term_col: str = "drug"
) -> DataFrame:
    """Codes carrying two or more distinct non-null terms within each group."""
    keys = [*(group_cols or []), code_col]
    return (
        terms.where(F.col(code_col).isNotNull() & F.col(term_col).isNotNull())
        .groupBy(*keys)
        .agg(F.count_distinct(term_col).alias("n_names"))
        .where(F.col("n_names") > 1)
    )


def name_collisions(terms: DataFrame, code_col: str = "atccode", term_col: str = "drug") -> DataFrame:
    """Terms listed under two or more distinct codes, with the sorted codes."""
    return (
        terms.where(F.col(term_col).isNotNull())
        .groupBy(term_col)
        .agg(F.array_sort(F.collect_set(code_col)).alias("atccodes"))
        .select(
            term_col,
            F.size("atccodes").cast("bigint").alias("n_codes"),
            "atccodes",
        )
        .where(F.col("n_codes") > 1)
    )


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` when ``violations`` has any row."""
    sample = violations.limit(3).collect()
    if sample:
        shown = "; ".join(str(r.asDict()) for r in sample)
        raise DataQualityError(f"{message}: {shown}")


def dictionary_violations(drugs: DataFrame) -> DataFrame:
    """(problem, detail) per dictionary code with an invalid name or two names."""
    per_code = drugs.groupBy("atccode").agg(
        F.count_distinct("drug").alias("n_names"),
        F.count(F.when(~T.is_valid_term("drug"), 1)).alias("n_invalid"),
    )
    return per_code.where((F.col("n_names") > 1) | (F.col("n_invalid") > 0)).select(
        F.when(F.col("n_invalid") > 0, F.lit("dictionary name must match ^[A-Z0-9-]+$"))
        .otherwise(F.lit("dictionary code carries two names"))
        .alias("problem"),
        F.col("atccode").alias("detail"),
    )


def title_violations(publications: DataFrame) -> DataFrame:
    """(problem, detail) per publication row with a null title."""
    return publications.where(F.col("title").isNull()).select(
        F.lit("publication title is null").alias("problem"),
        F.concat_ws(" line ", "kind", F.col("line_no").cast("string")).alias("detail"),
    )


def validate_dictionary(drugs: DataFrame) -> None:
    """Strict dictionary rules: every name valid, one name per code (one small job)."""
    require_empty(dictionary_violations(drugs), "the dictionary breaks a strict rule")


def validate_catalogue(drugs: DataFrame, publications: DataFrame) -> None:
    """Strict dictionary and title rules checked together in one small job."""
    require_empty(
        dictionary_violations(drugs).unionByName(title_violations(publications)),
        "the input breaks a strict rule",
    )


def validate_titles(publications: DataFrame) -> None:
    """Strict publication rule: no null title."""
    require_empty(title_violations(publications), "a publication title is null")
