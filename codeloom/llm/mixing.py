"""Curriculum-based data mixing, with source weights that change during training.

A source's schedule defines its weight at evenly spaced points from the start to the end of training,
with linear interpolation in between. The schedule's integral determines the source's target word count,
and the running integral is its cumulative demand for words. A source's documents are concatenated and
repeated for each epoch. Each is scheduled at the time when cumulative demand reaches its midpoint.
"""

from collections.abc import Sequence
from math import inf

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    count,
    element_at,
    floor,
    forall,
    get,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from codeloom.llm.batches import with_kernel_columns, sanitize_text
from codeloom.llm.numbering import add_row_numbers
from codeloom.llm.words import tokenize
from codeloom.operators.ordering import with_sequence_columns
from codeloom.operators.relational import skew_join
from codeloom.schemas import LONG, struct
from codeloom.workspace import materialize


def assign_schedules(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to sources in code-point order, nulls last. Return `source` and `weights`."""
    sources, _ = add_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")], "number"
    )
    schedule_array = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    return sources.select(
        "source",
        get(schedule_array, (col("number") % len(schedules)).cast("int")).alias(
            "weights"
        ),
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how often and at which positions each document appears in the training mix.

    `docs` needs `doc_id`, `source` and `text`; other columns are ignored. `schedules` needs `source` and
    `weights`, equal-length arrays of at least two values. The word budget is `share` times the corpus size.
    Each target is capped at `max_epochs` times its source's size; the excess is redistributed by weight.

    Returns `doc_id`, `source`, `size` (word count, split on ASCII whitespace), `source_size`, the source's
    `target`, `taken` (words this document contributes to the mix), `positions` (the word offset in training
    of each occurrence's midpoint), and a join `key` for `apply_curriculum`. Documents are never truncated,
    so a source can miss its target by at most half a document.

    Null sources and IDs are treated as regular values. A source without a schedule has weight 0, and one
    with several uses the maximum. Null and empty texts have no words and are never sampled. Duplicate rows
    are planned as one, with their count in `repeats`, and `taken` includes every copy. Empty input produces
    empty output.
    """
    word_counts = with_kernel_columns(
        docs.select(_key(), "source", "text"),
        _count_words,
        [sanitize_text("text")],
        struct(size=LONG),
    )
    deduplicated = word_counts.groupBy("key", _group_key(), "size").agg(
        count("*").alias("repeats")
    )
    doc_sizes = materialize(
        deduplicated.withColumn("words", col("size") * col("repeats")), "sizes"
    )
    sources = _compute_source_demands(doc_sizes, schedules, share, max_epochs)

    with_sort_key = doc_sizes.withColumn(
        "draw", F.struct(xxhash64(lit(seed), "key"), "key")
    )
    running_totals = with_sequence_columns(
        with_sort_key, ["group"], "draw", split=True, totals={"through": col("words")}
    )
    midpoints = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: epoch * col("source_size") + col("through") - col("words") / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    times = transform(
        sampled_midpoints,
        lambda midpoint: _time_at_demand(midpoint, col("rates"), col("demands")),
    )
    total_rates = _sum_source_rates(sources)
    positions = transform(
        times,
        lambda time: floor(_demand_at(time, total_rates, _integrate(total_rates))),
    )
    return (
        skew_join(running_totals, sources, ["group"])
        .withColumn("positions", positions)
        .withColumn("taken", col("words") * size("positions"))
        .select(
            "key.doc_id",
            "group.source",
            "size",
            "repeats",
            "source_size",
            "target",
            "taken",
            "positions",
            "key",
        )
    )


def apply_curriculum(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the training mix: one row per occurrence, range-partitioned and sorted by `position`, then `doc_id`.

    Keeps all columns of `docs` and adds or overwrites `epoch` (zero-based) and `position`.
    """
    doc_positions = plan.filter(size("positions") > 0).select("key", "positions")
    keyed_docs = docs.select(_key(), F.struct("*").alias("row"))
    exploded = skew_join(keyed_docs, doc_positions, ["key"]).select(
        "row", posexplode("positions").alias("epoch", "position")
    )
    row = (
        col("row")
        .withField("epoch", col("epoch"))
        .withField("position", col("position"))
    )
    return (
        exploded.select(row.alias("row"))
        .select("row.*")
        .orderBy("position", "doc_id", "epoch")
    )


def _key() -> Column:
    """Build a null-safe join key. Structs compare equal even when their fields are null."""
    return F.struct(
        "doc_id", xxhash64(isnull("source"), "source", "text").alias("content")
    ).alias("key")


def _group_key() -> Column:
    return F.struct("source").alias("group")


def _count_words(texts: pa.Array) -> list[pa.Array]:
    return [pc.list_value_length(tokenize(texts)).fill_null(0)]


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so the result is independent of row order and bit-identical across reruns."""
    return coalesce(F.sum(value.cast("decimal(38, 15)")).cast("double"), lit(0.0))


def _compute_source_demands(
    doc_sizes: DataFrame, schedules: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target, plus its rate and cumulative demand per schedule point, in words."""
    weights = col("weights").cast("array<double>")
    schedules = (
        schedules.groupBy(_group_key()).agg(F.max(weights).alias("weights")).dropna()
    )
    has_valid_weights = forall(
        "weights", lambda weight: coalesce((weight >= 0) & (weight < inf), lit(False))
    )
    shapes = schedules.select(size("weights"), has_valid_weights).distinct().take(
        2
    ) or [(2, True)]
    num_points, is_valid = shapes[0]
    if len(shapes) > 1 or num_points < 2 or not is_valid or max_epochs < 1:
        raise ValueError(
            "schedules need equally many finite, non-negative weights, two at least, and one epoch"
        )

    source_sizes = doc_sizes.groupBy("group").agg(F.sum("words").alias("source_size"))
    sources = source_sizes.join(schedules, "group", "left").withColumn(
        "weights", coalesce("weights", lit([0.0] * num_points))
    )
    sources = materialize(
        sources.withColumn("weight", element_at(_integrate(col("weights")), -1)),
        "sources",
    )
    cap = col("source_size") * float(max_epochs)
    target = when(
        col("weight") > 0,
        least(col("weight") * _solve_words_per_weight(sources, cap, share), cap),
    )
    scale = coalesce(try_divide("target", "weight"), lit(0.0))
    return (
        sources.withColumn("target", target.otherwise(0.0))
        .withColumn("rates", transform("weights", lambda weight: weight * scale))
        .select(
            "group",
            "source_size",
            "target",
            "rates",
            _integrate(col("rates")).alias("demands"),
        )
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, share: float) -> float:
    """Solve for the words per unit weight at which the capped targets sum to the budget.

    Uses water-filling: the estimate only increases, and converges once an iteration caps no additional source.
    """
    words_per_weight = 0.0
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * words_per_weight >= cap)
        sum_columns = [
            col("source_size"),
            when(is_capped, cap),
            when(~is_capped, col("weight")),
        ]
        total_words, capped_words, uncapped_weight = sources.agg(
            *map(_exact_sum, sum_columns)
        ).first()
        if (
            not uncapped_weight
            or (estimate := (share * total_words - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = estimate


def _sum_source_rates(sources: DataFrame) -> Column:
    """Sum the rates across all sources at each schedule point."""
    points = sources.select(posexplode("rates").alias("point", "rate"))
    rates = sorted(points.groupBy("point").agg(_exact_sum(col("rate"))).collect())
    return lit([rate for _, rate in rates] or [0.0, 0.0])


def _integrate(rates: Column) -> Column:
    """Compute the cumulative trapezoidal integral of a piecewise linear curve with unit-spaced points."""

    def append_area(areas: Column, point: Column) -> Column:
        return array_append(
            areas,
            element_at(areas, -1) + (get(rates, point - 1) + get(rates, point)) / 2,
        )

    return aggregate(sequence(lit(1), size(rates) - 1), array(lit(0.0)), append_area)


def _demand_at(time: Column, rates: Column, demands: Column) -> Column:
    segment = least(floor(time).cast("int"), size(rates) - 2)
    rate = get(rates, segment)
    elapsed = time - segment
    return get(demands, segment) + elapsed * (
        rate + elapsed * (get(rates, segment + 1) - rate) / 2
    )


def _time_at_demand(demand: Column, rates: Column, demands: Column) -> Column:
    """Invert `_demand_at` using a form of the quadratic formula that also handles constant-rate segments."""
    segment = least(
        size(F.filter(demands, lambda cumulative: cumulative < demand)) - 1,
        size(rates) - 2,
    )
    rate = get(rates, segment)
    remaining = demand - get(demands, segment)
    rate_at_demand = sqrt(
        greatest(
            rate * rate + 2 * (get(rates, segment + 1) - rate) * remaining, lit(0.0)
        )
    )
    return segment + coalesce(
        try_divide(2 * remaining, rate + rate_at_demand), lit(0.0)
    )
