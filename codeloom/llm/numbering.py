"""Global row numbering using a single range shuffle and only built-in functions."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
)

from codeloom.workspace import materialize

# `monotonically_increasing_id` stores a row counter in these lower bits and the partition ID in the upper bits.
_COUNTER_BITS = 33


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row number by `order` as `output_col`. Return the DataFrame and its row count.

    Ties in `order` are broken arbitrarily. The sorted rows are materialized to shared storage, so the
    numbers remain stable after executor loss. Only one count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    with_ids = sorted_df.withColumn(output_col, monotonically_increasing_id())
    # Parquet does not allow duplicate column names.
    materialized = materialize(
        with_ids.toDF(*(f"column_{index}" for index in range(len(with_ids.columns)))),
        "numbered",
    )
    with_ids = materialized.toDF(*with_ids.columns)

    partition_id = shiftright(output_col, _COUNTER_BITS).cast("int")
    counter = col(output_col) % 2**_COUNTER_BITS
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return with_ids.withColumn(output_col, offset + counter), offsets[-1]
