"""Whole-word search over listing names, descriptions and categories."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import record

_WORD_CHARACTERS = r"\p{L}\p{Nd}"


def search(listings_df: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Return one row per term and matching listing, with the whole-word match count in `hits`.

    A word is a maximal sequence of letters and digits. Matching is case-insensitive, with no
    stemming: 'phone' matches 'phone/tablet' but not 'phones'.
    """
    terms = list(dict.fromkeys(terms))
    if not terms or not all(term.isalnum() for term in terms):
        raise ValueError(f"search terms must be single words, got {terms}")
    text = F.concat_ws(" ", "name_text", "description_text", "category_text")
    # Scan the full text once for all terms, then count each term among the few matched words.
    matched_words = F.array_join(
        F.regexp_extract_all(text, _whole_word_regex("|".join(terms))), " "
    )
    term_counts = [
        record(
            term=F.lit(term),
            hits=F.regexp_count("found", _whole_word_regex(term)).cast("long"),
        )
        for term in terms
    ]
    return (
        listings_df.select("row_no", "product_name", matched_words.alias("found"))
        .select("*", F.inline(F.array(*term_counts)))
        .filter(F.col("hits") > 0)
        .select("term", "row_no", "product_name", "hits")
    )


def _whole_word_regex(pattern: str) -> Column:
    # Consume the leading boundary instead of using a lookbehind, because Java's lookbehind sees
    # only half of the surrogate pair for a letter outside the Basic Multilingual Plane.
    return F.lit(
        rf"(?iu)(?:\A|[^{_WORD_CHARACTERS}])({pattern})(?![{_WORD_CHARACTERS}])"
    )
