"""Fuzzy dictionary lookup by edit distance, using an equi-join on deletion variants (symmetric delete).

Two words at most k edits apart can be made equal by deleting at most k characters from each, so only words that
share a deletion variant are compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    flatten,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    transform,
)

from porchlight.operators.groups import first_per_group
from porchlight.operators.joins import broadcast_or_salted_join


def closest_entries(
    words: DataFrame, dictionary: DataFrame, max_distance: int
) -> DataFrame:
    """Return the closest ``entry`` and its ``distance`` for each ``word`` with a match within ``max_distance``.

    Ties are broken by ascending entry. The dictionary's other columns are included in the result.
    """
    max_entry_length = dictionary.agg(F.max(length("entry"))).first()[0] or 0
    eligible_words = words.select("word").filter(
        length("word") <= max_entry_length + max_distance
    )
    pairs = broadcast_or_salted_join(
        eligible_words.withColumn(
            "_form", explode(_deletion_variants("word", max_distance))
        ),
        dictionary.withColumn(
            "_form", explode(_deletion_variants("entry", max_distance))
        ),
        ["_form"],
    )
    scored_pairs = pairs.drop("_form").withColumn(
        "distance", levenshtein("word", "entry")
    )
    return first_per_group(scored_pairs, ["word"], ["distance", "entry"]).filter(
        col("distance") <= max_distance
    )


def _deletion_variants(word_col: str, max_deletions: int) -> Column:
    """Return all distinct strings obtained by deleting up to ``max_deletions`` characters."""

    def delete_one_char(text: Column) -> Column:
        positions = sequence(lit(1), length(text) + 1)
        return transform(
            positions, lambda position: overlay(text, lit(""), position, 1)
        )

    variants = array(word_col)
    for _ in range(max_deletions):
        variants = array_distinct(flatten(transform(variants, delete_one_char)))
    return variants
