"""Apply vectorized NumPy functions to DataFrame columns in size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from porchlight.sources.shipping import ship_package

SLICE_SIZE = 2**21

BatchFunction = Callable[..., Mapping[str, Any]]


def add_batch_columns(
    df: DataFrame,
    batch_fn: BatchFunction,
    new_columns_ddl: str,
    input_cols: Sequence[str] = ("text",),
    keep_inputs: bool = True,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add columns computed by ``batch_fn``, without a shuffle. Existing columns with the same names are replaced.

    Args:
        batch_fn: Takes one Arrow array per input, with nulls filled as empty, and returns the new columns by name.
        new_columns_ddl: DDL schema of the new columns.
        input_cols: Names of the string, binary or array columns passed to ``batch_fn``.
        keep_inputs: Whether to keep the input columns. Dropping them avoids serializing them back to the JVM.
        slice_size: Approximate number of bytes or array elements per ``batch_fn`` call. Larger values are not split.
    """
    new_schema = StructType.fromDDL(new_columns_ddl)
    new_arrow_schema = to_arrow_schema(new_schema)
    dropped_cols = {
        name.lower()
        for name in (*new_schema.names, *(() if keep_inputs else input_cols))
    }
    passthrough_indices = [
        index
        for index, name in enumerate(df.columns)
        if name.lower() not in dropped_cols
    ]
    schema = StructType(
        [*(df.schema[index] for index in passthrough_indices), *new_schema]
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, input_cols, slice_size):
            values = batch_fn(
                *(fill_nulls_with_empty(batch[name]) for name in input_cols)
            )
            columns = [
                pa.array(values[field.name], field.type) for field in new_arrow_schema
            ]
            yield pa.record_batch(
                [*(batch.column(index) for index in passthrough_indices), *columns],
                names=schema.names,
            )

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def aggregate_partitions(
    docs: DataFrame,
    agg_fn: Callable[[Iterator[pa.Array]], Mapping[str, Any]],
    output_ddl: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Compute partial aggregates over each partition's texts, for the caller to merge.

    ``agg_fn`` takes an iterator over the partition's text slices and returns the ``output_ddl`` columns by name.
    """
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        texts = (
            fill_nulls_with_empty(batch["text"])
            for batch in slices(batches, ["text"], slice_size)
        )
        yield pa.RecordBatch.from_pydict(dict(agg_fn(texts)), schema)

    ship_package(docs.sparkSession)
    return docs.select("text").mapInArrow(process_partition, output_ddl)


def slices(
    batches: Iterator[pa.RecordBatch], input_cols: Sequence[str], slice_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly on row boundaries, limiting each slice's ``input_cols`` data to roughly ``slice_size``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        cumulative_sizes = np.cumsum(
            sum(_lengths(batch[name]) + 1 for name in input_cols), dtype=np.int64
        )
        thresholds = np.linspace(
            0, cumulative_sizes[-1], -(-cumulative_sizes[-1] // slice_size) + 1
        )
        boundaries = np.unique(
            np.searchsorted(cumulative_sizes, thresholds, side="right")
        )
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def fill_nulls_with_empty(values: pa.Array) -> pa.Array:
    """Replace nulls with empty values in a string, binary or list array."""
    if not values.null_count:
        return values
    return values.fill_null(
        pa.scalar([] if pa.types.is_nested(values.type) else "", values.type)
    )


def _lengths(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()
