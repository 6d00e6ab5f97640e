"""Train/test split for model evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def is_held_out(id_col: str) -> Column:
    """Flag every fifth ID as held out from training. Splitting by ID keeps the split deterministic across runs."""
    return col(id_col) % 5 == 0
