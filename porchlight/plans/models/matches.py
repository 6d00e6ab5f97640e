"""Account match prediction from address fields alone."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    log1p,
    regexp_replace,
    trim,
    upper,
    when,
)

from porchlight.functions.address import address_null_pattern, search_address
from porchlight.functions.geo import has_valid_coordinates
from porchlight.functions.text import has_text, is_blank
from porchlight.operators.joins import broadcast_or_salted_join
from porchlight.sources.scratch import checkpoint

_NUM_FEATURES = 2**10


def score_addresses(training_data: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add each address's match probability as ``score``, training on the ``matched`` label.

    Addresses that are not eligible for lookup score 0. The rest are scored by logistic regression on their field
    formats and the frequency of their city spelling, since a rare spelling is usually a typo.
    """
    is_searchable = search_address().isNotNull() & ~is_blank("city")
    training_data = training_data.filter(is_searchable)
    if training_data.isEmpty():
        return addresses.withColumn("score", when(is_searchable, 0.5).otherwise(0.0))

    spelling_counts = checkpoint(
        training_data.groupBy(upper("city").alias("spelling")).agg(
            count("*").alias("uses")
        )
    )
    training_features = _with_features(
        training_data, spelling_counts, own_use=1
    ).withColumn("label", col("matched").cast("double"))
    model = LogisticRegression(maxIter=15, regParam=0.01).fit(training_features)
    no_match_probability = vector_to_array(col("probability"))[0]
    scored = model.transform(_with_features(addresses, spelling_counts, own_use=0))
    return scored.select(
        *addresses.columns,
        when(is_searchable, 1 - no_match_probability).otherwise(0.0).alias("score")
    )


def _with_features(
    addresses: DataFrame, spelling_counts: DataFrame, own_use: int
) -> DataFrame:
    """Add the ``features`` vector.

    Pass ``own_use=1`` for training rows to get leave-one-out spelling counts. This keeps training consistent with
    inference, where an address does not contribute to its own count.
    """
    adjusted_count = coalesce("uses", lit(0)) - own_use
    feature_columns = {
        "_spelling_uses": log1p(adjusted_count),
        "_unique_spelling": adjusted_count == 0,
        "_padded_city": col("city") != trim("city"),
        "_padded_name": col("street_name") != trim("street_name"),
        "_has_name": has_text("street_name"),
        "_has_unit": ~is_blank("unit_number"),
        "_has_point": has_valid_coordinates(),
        "_shape": address_null_pattern(),
        "_number_form": _form("street_number"),
        "_zip_form": _form("zip_code"),
    }
    addresses_with_counts = broadcast_or_salted_join(
        addresses.withColumn("spelling", upper("city")),
        spelling_counts,
        ["spelling"],
        "left",
    )
    hasher = FeatureHasher(
        inputCols=list(feature_columns), outputCol="features", numFeatures=_NUM_FEATURES
    )
    return hasher.transform(addresses_with_counts.withColumns(feature_columns))


def _form(column: str) -> Column:
    """Return a column's format pattern, replacing digit runs with 9 and letter runs with A (12-B becomes 9-A)."""
    return regexp_replace(regexp_replace(column, "[0-9]+", "9"), r"\p{L}+", "A")
