"""Flat-map Python functions over DataFrame rows, transferring data as Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from codeloom.schemas import struct

BATCH_ROWS = 8192


def flat_map_rows(
    df: DataFrame,
    keep: Sequence[str],
    arguments: Sequence[str | Column],
    produce: Callable[..., Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Call `produce(*arguments)` on each row and emit one row per returned tuple, prefixed with the `keep` columns.

    Output batches hold at most `BATCH_ROWS` rows, regardless of how many rows a single input row produces.
    """
    keep_cols = list(keep)
    row_type = to_arrow_type(schema)

    def build_output_batch(
        batch: pa.RecordBatch, input_indices: list[int], output_rows: list[tuple]
    ) -> pa.RecordBatch:
        columns = (
            batch.select(keep_cols).take(pa.array(input_indices, pa.int32())).columns
        )
        return pa.record_batch(
            columns + pa.array(output_rows, row_type).flatten(),
            names=keep_cols + row_type.names,
        )

    def flat_map_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        input_indices, output_rows = [], []
        for input_index, scalars in enumerate(zip(*batch.columns[len(keep_cols) :])):
            results = iter(produce(*(scalar.as_py() for scalar in scalars)))
            while chunk := list(islice(results, BATCH_ROWS - len(output_rows))):
                output_rows += chunk
                input_indices += [input_index] * len(chunk)
                if len(output_rows) == BATCH_ROWS:
                    yield build_output_batch(batch, input_indices, output_rows)
                    input_indices, output_rows = [], []
        if output_rows:
            yield build_output_batch(batch, input_indices, output_rows)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from flat_map_batch(batch)

    inputs = df.select(*keep_cols, *arguments)
    inputs = inputs.toDF(
        *keep_cols, *(f"_argument_{index}" for index in range(len(arguments)))
    )
    return inputs.mapInArrow(
        process_partition, struct(inputs.schema[: len(keep_cols)], schema)
    )
