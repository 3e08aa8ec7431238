"""Whole-word dictionary matching as a token equi-join.

Testing every term against every text costs terms x texts regex scans.
Instead each text is split into its distinct folded word tokens and joined
on equality with the first word of each folded term.  A term that is a
single word matches exactly when a token equals it; a term with hyphens (or
other non-word characters) is verified with an anchored whole-word regex on
the candidate pairs only.

Terms with no word character are keyed by their first character instead
(see ``find_mentions``).

A dictionary too large to broadcast is joined by shuffling the tokens.  Only
tokens that may start a term are shuffled, and each carries a digest of its
text rather than the text; see ``sharing_a_key``.

Each term row has one key and each text's tokens are distinct, so one
(term row, text row) pair yields at most one output row however often the
term occurs; repeated term rows and repeated text rows each count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicart.functions import text as T
from lexicart.operators.sizing import (
    DEFAULT_BROADCAST_BYTES,
    DEFAULT_BROADCAST_ROWS,
    fits_broadcast,
    side_size,
    spread,
)

_KEY = "_mkey"
_FOLD = "_mfold"
_PATTERN = "_mpattern"
_SINGLE = "_msingle"
_TEXT = "_mtext"
_DIGEST = "_mdigest"
_BITS = "_mbits"

# Slots of the filter that tells which words start a term: one bit each, 16 MB in all.
FILTER_SLOTS = 1 << 27


def prepare_terms(terms: DataFrame, term_col: str) -> DataFrame:
    """Add the folded term, its join key and its whole-word pattern."""
    folded = T.fold_case(term_col)
    return (
        terms.where(F.col(term_col).isNotNull())
        .withColumn(_FOLD, folded)
        .withColumn(_KEY, T.first_word(F.col(_FOLD)))
        .withColumn(_SINGLE, F.col(_FOLD) == F.col(_KEY))
        .withColumn(_PATTERN, T.whole_word_regex(F.col(_FOLD)))
    )


def _that_may_match(keyed: DataFrame, terms: DataFrame) -> DataFrame:
    """``keyed`` without most rows whose key no term has, by a bitmap of fixed size."""
    slot = F.pmod(F.xxhash64(_KEY), F.lit(FILTER_SLOTS)) + 1
    place, bucket = F.bitmap_bit_position(slot), F.bitmap_bucket_number(slot)
    bitmaps = terms.groupBy(bucket.alias("_mbucket")).agg(F.bitmap_construct_agg(place).alias(_BITS))
    byte = F.substring(F.col(_BITS), (F.floor(place / 8) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1
    return keyed.join(F.broadcast(bitmaps), bucket == F.col("_mbucket")).where(is_set).select(*keyed.columns)


def sharing_a_key(texts: DataFrame, text_col: str, keys: Column, terms: DataFrame, key_col: str, small: bool) -> DataFrame:
    """Rows of ``texts`` x ``terms`` where the term's key is among the text's distinct ``keys``.

    ``keys`` must follow from ``text_col`` alone.  ``small`` terms are
    broadcast.  Otherwise (key, text digest) rows meet the terms, and each text
    is fetched once for the terms found, however many keys it has.
    """
    terms = terms.withColumnRenamed(key_col, _KEY)
    if small or texts.isStreaming:
        return texts.withColumn(_KEY, F.explode(keys)).join(F.broadcast(terms) if small else terms, _KEY)
    marked = texts.withColumn(_DIGEST, F.unhex(F.md5(F.col(text_col).cast("binary"))))
    keyed = _that_may_match(marked.select(_DIGEST, F.explode(keys).alias(_KEY)), terms)
    # Texts that repeat share their digest: their keys count once, their rows all come back.
    return marked.join(keyed.distinct().join(terms, _KEY), _DIGEST).drop(_DIGEST)


def find_mentions(
    texts: DataFrame,
    terms: DataFrame,
    *,
    text_col: str = "title",
    term_col: str = "drug",
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    spread_texts: bool = True,
) -> DataFrame:
    """Rows of ``texts`` x ``terms`` where the term occurs in the text as a whole word.

    Output columns are all columns of ``texts`` followed by all columns of
    ``terms``.  Null texts and null terms match nothing.  The term side is
    broadcast when it is within ``broadcast_rows`` and ``broadcast_bytes``
    (checked in one small job that also counts terms without a word).
    Texts arriving in fewer partitions than the cluster's parallelism are
    spread first unless ``spread_texts`` is false (for callers that
    partition the texts themselves).
    """
    text_cols = texts.columns
    term_cols = [c for c in terms.columns if c not in text_cols]
    prepared = prepare_terms(terms, term_col)
    keyed = prepared.where(F.col(_KEY) != "")
    keyless = prepared.where(F.col(_KEY) == "")
    size = side_size(prepared, {"keyless": F.count(F.when(F.col(_KEY) == "", 1))})
    small = fits_broadcast(size, broadcast_rows, broadcast_bytes)

    present = texts.where(F.col(text_col).isNotNull())
    folded_texts = (spread(present) if spread_texts else present).withColumn(_TEXT, T.fold_case(text_col))
    candidates = sharing_a_key(folded_texts, _TEXT, T.word_tokens(F.col(_TEXT)), keyed, _KEY, small)
    verified = candidates.where(F.col(_SINGLE) | F.regexp_like(F.col(_TEXT), F.col(_PATTERN)))
    out = verified.select(*text_cols, *term_cols)

    # Terms made only of non-word characters have no word to join on.  Such a
    # term can only occur in a text holding its first character, so the join
    # key is that character against each text's distinct non-word
    # characters, and candidates are verified by regex.
    if size["keyless"] > 0:
        first_char = F.regexp_extract(F.col(_FOLD), r"(?s)^.", 0)
        rare = keyless.withColumn(_KEY, first_char)
        chars = F.array_distinct(
            F.regexp_extract_all(F.regexp_replace(F.col(_TEXT), T.WORD_RUN, ""), F.lit("(?s)."), 0)
        )
        extra = sharing_a_key(folded_texts, _TEXT, chars, rare, _KEY, small).where(
            F.regexp_like(F.col(_TEXT), F.col(_PATTERN))
        )
        out = out.unionByName(extra.select(*text_cols, *term_cols))
    return out


def mentions_term(text: Column | str, term: str) -> Column:
    """Boolean column: ``text`` mentions the literal ``term`` as a whole word."""
    c = F.col(text) if isinstance(text, str) else text
    pattern = T.whole_word_regex(T.fold_case(F.lit(term)))
    return F.coalesce(F.regexp_like(T.fold_case(c), pattern), F.lit(False))
