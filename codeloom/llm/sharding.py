"""A reproducible shuffle into shards: a Feistel permutation of global row numbers, with cycle walking.

The permutation is a formula, so anyone who knows the seed and the number of rows can compute where a
row went, or which row fills a slot, without reading the data. Only built-in functions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, BooleanType, NumericType, StringType

from codeloom.llm.numbering import add_row_numbers


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed bijection of 0 to `size` - 1 (Black and Rogaway, 2002).

    A number is written as two digits in the least base whose square holds `size`. Each round adds a hash
    of one digit to the other and swaps them. A result beyond `size` is permuted again until it is inside.
    """

    size: int
    seed: int = 0
    rounds: int = 8

    def forward(self, number: Column) -> Column:
        def mix(value: Column, round_no: Column) -> Column:
            high, low = self._digits(value)
            return low * self._base + pmod(high + self._mask(low, round_no), self._base)

        return self._walk(number, mix, sequence(lit(1), lit(self.rounds)))

    def backward(self, number: Column) -> Column:
        def unmix(value: Column, round_no: Column) -> Column:
            low, mixed = self._digits(value)
            return (
                pmod(mixed - self._mask(low, round_no), self._base) * self._base + low
            )

        return self._walk(number, unmix, sequence(lit(self.rounds), lit(1)))

    @property
    def _base(self) -> int:
        return isqrt(max(self.size - 1, 0)) + 1

    def _digits(self, value: Column) -> tuple[Column, Column]:
        return _integer_divide(value, self._base), value % self._base

    def _mask(self, digit: Column, round_no: Column) -> Column:
        return pmod(xxhash64(lit(self.seed).cast("long"), round_no, digit), self._base)

    def _walk(
        self,
        number: Column,
        one_round: Callable[[Column, Column], Column],
        rounds: Column,
    ) -> Column:
        def permute(
            value: Column, finish: Callable[[Column], Column] | None = None
        ) -> Column:
            return aggregate(rounds, value, one_round, finish)

        def if_outside(value: Column, moved: Column) -> Column:
            return when(value < self.size, value).otherwise(moved)

        # A walk meets each outside value at most once, so this many steps always suffice. There are
        # under 2 * sqrt(size) such values, and no more rows than that start a walk.
        steps = sequence(lit(0), lit(self._base**2 - self.size))

        def walk_inside(value: Column) -> Column:
            return if_outside(
                value,
                aggregate(steps, value, lambda at, _: if_outside(at, permute(at))),
            )

        return permute(number.cast("long"), walk_inside)


def assign_shards(
    rows: DataFrame, shards: int, order: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add `row_number` (from 0, by `order`), `shard` and `slot`, which replace columns of those names.

    Shuffled position `p` is slot `p // shards` of shard `p % shards`, so slots have no gaps and shards
    differ by at most one row, whatever the rows hold and however they are partitioned.

    Nulls sort first. Ties in `order` go by a hash of the text, number and boolean columns; repeated rows
    each get a place of their own. Empty and very long texts are rows like any other. No rows give none.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    plain = (StringType, BinaryType, NumericType, BooleanType)
    names = [name.lower() for name in rows.columns]
    content = [
        col("`" + field.name.replace("`", "``") + "`")
        for field in rows.schema
        if isinstance(field.dataType, plain) and names.count(field.name.lower()) == 1
    ]
    numbered, count = add_row_numbers(
        rows, [*order, xxhash64(*order, *content)], "row_number"
    )
    shuffled = numbered.withColumn(
        "slot", FeistelPermutation(count, seed).forward(col("row_number"))
    )
    return shuffled.withColumns(
        {
            "shard": (col("slot") % shards).cast("int"),
            "slot": _integer_divide(col("slot"), shards),
        }
    )


def row_number_at(
    shard: Column, slot: Column, rows: int, shards: int, seed: int = 0
) -> Column:
    """The inverse of `assign_shards`: which row fills a slot."""
    return FeistelPermutation(rows, seed).backward(slot * shards + shard)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new folder with one `shard=N` each, whose files hold the slots in the order of their names."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor).cast("long"))
