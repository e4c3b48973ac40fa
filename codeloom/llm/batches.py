"""Run vectorised Python kernels over columns in size-limited slices of Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Takes one Arrow array per input and returns one array or list per output column.
Kernel = Callable[..., Sequence]

# Kernels need tens of bytes of working memory per byte of input.
SLICE_BYTES = 4 * 2**20
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column_name: str) -> Column:
    """Prepare a text column for kernels: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def with_kernel_columns(
    df: DataFrame, kernel: Kernel, inputs: Sequence[Column | str], schema: StructType
) -> DataFrame:
    """Add or replace the columns in `schema` using a kernel that returns one value per row for each.

    Only `inputs` are sent to Python, and the kernel runs once no matter how often its columns are referenced.
    """
    row_type = to_arrow_type(schema)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        return pa.chunked_array(
            list(_run_kernel_in_slices(kernel, columns, row_type)), row_type
        ).combine_chunks()

    _limit_batch_bytes(df)
    temp_col = "_" * (1 + max(map(len, df.columns)))
    # Mark the UDF nondeterministic, or Catalyst would duplicate it into every filter on its result.
    result_df = df.withColumn(
        temp_col, arrow_udf(apply_kernel, schema).asNondeterministic()(*inputs)
    )
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def aggregate_slices(
    df: DataFrame, kernel: Kernel, inputs: Sequence[Column | str], schema: StructType
) -> DataFrame:
    """Map each slice to any number of output rows, such as partial counts for an aggregation."""
    row_type = to_arrow_type(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                pa.RecordBatch.from_struct_array,
                _run_kernel_in_slices(kernel, batch.columns, row_type),
            )

    _limit_batch_bytes(df)
    return (
        df.select(*inputs)
        .toDF(*(f"input_{index}" for index in range(len(inputs))))
        .mapInArrow(apply_kernel, schema)
    )


def make_row_kernel(func: Callable[..., tuple]) -> Kernel:
    """Build a kernel that applies `func` to the Python values of each row."""
    return lambda *columns: list(
        zip(*map(func, *(column.to_pylist() for column in columns)))
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _limit_batch_bytes(df: DataFrame) -> None:
    """Cap Arrow batches at one slice unless already configured, with headroom for the row that crosses the limit."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES, None) is None:
        conf.set(_BATCH_BYTES, str(SLICE_BYTES * 3 // 4))


def _run_kernel_in_slices(
    kernel: Kernel, columns: Sequence[pa.Array], row_type: pa.StructType
) -> Iterator[pa.StructArray]:
    """Halve the batch until each slice fits in `SLICE_BYTES`, then run the kernel. Oversized rows run alone, unsplit."""
    num_rows = len(columns[0])
    if num_rows > 1 and sum(column.nbytes for column in columns) > SLICE_BYTES:
        yield from _run_kernel_in_slices(
            kernel, [column[: num_rows // 2] for column in columns], row_type
        )
        yield from _run_kernel_in_slices(
            kernel, [column[num_rows // 2 :] for column in columns], row_type
        )
    elif num_rows:
        outputs = [
            pa.array(values, field.type)
            for values, field in zip(kernel(*columns), row_type, strict=True)
        ]
        # Python workers are reused across tasks and would otherwise retain the memory of their largest slice.
        pa.default_memory_pool().release_unused()
        yield pa.StructArray.from_arrays(outputs, fields=list(row_type))
