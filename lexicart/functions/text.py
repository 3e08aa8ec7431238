"""Case folding, word tokens and whole-word patterns for term matching.

A term is mentioned in a text when it occurs with no Unicode letter, digit
or underscore directly before or after it, ignoring case under Unicode simple
case folding.  Spark's ``lower`` follows Java's lower-casing, which differs
from simple case folding on two characters that matter for ASCII terms:

* U+0130 (capital I with dot) lower-cases to ``i`` plus a combining dot, but
  has no simple case folding, so it must not equal ``i``;
* U+017F (long s) stays itself under ``lower`` but folds to ``s``.

``fold_case`` fixes both with one ``translate`` before ``lower``; U+212A
(Kelvin sign) already lower-cases to ``k``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as part of a word: Unicode letters, numbers, underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
WORD_RUN = r"[\p{L}\p{N}_]+"

# A valid dictionary term: upper-case ASCII letters, digits and hyphens only.
VALID_TERM = r"^[A-Z0-9-]+\z"

# Characters whose Java lower case disagrees with simple case folding, and
# what simple case folding makes of them (dotless i keeps U+0130 a letter that
# equals no ASCII letter).
_FOLD_FROM = "İſ"
_FOLD_TO = "ıs"


def fold_case(col: Column | str) -> Column:
    """Unicode simple case folding, exact for every character that folds to ASCII."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.translate(c, _FOLD_FROM, _FOLD_TO))


def word_tokens(folded: Column | str) -> Column:
    """Distinct maximal runs of word characters of an already folded text."""
    c = F.col(folded) if isinstance(folded, str) else folded
    return F.array_distinct(F.array_remove(F.split(c, NON_WORD_RUN), ""))


def first_word(folded: Column | str) -> Column:
    """First maximal run of word characters, or '' when there is none."""
    c = F.col(folded) if isinstance(folded, str) else folded
    return F.regexp_extract(c, WORD_RUN, 0)


def whole_word_regex(folded_term: Column | str) -> Column:
    """Java regex matching ``folded_term`` literally with non-word neighbours."""
    c = F.col(folded_term) if isinstance(folded_term, str) else folded_term
    quoted = F.concat(F.lit(r"\Q"), F.replace(c, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.concat(F.lit(f"(?<!{WORD_CHAR})"), quoted, F.lit(f"(?!{WORD_CHAR})"))


def is_valid_term(col: Column | str) -> Column:
    """True when the term is non-null and made only of A-Z, 0-9 and '-'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(VALID_TERM), F.lit(False))
