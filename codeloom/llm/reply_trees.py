"""Depth-first ordering of reply trees of any size and depth."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, sort_array

from codeloom.operators.ordering import with_sequence_columns
from codeloom.operators.relational import get_max_group_rows, union_all
from codeloom.operators.rowwise import flat_map_rows
from codeloom.schemas import LONG, struct
from codeloom.workspace import materialize


def reply_order(nodes: DataFrame) -> DataFrame:
    """Return each `message` with its zero-based preorder `position` and `depth`, visiting earlier siblings first.

    A tree's `size` messages must have consecutive IDs starting at `root`, and every reply's `parent` must have a
    smaller ID. Trees within `spark.codeloom.maxGroupRows` are ordered in a single task; larger trees use joins.
    """
    is_small_tree = col("size") <= get_max_group_rows(nodes.sparkSession)
    parents = sort_array(collect_list(F.struct("message", "parent")))["parent"]
    trees = nodes.filter(is_small_tree).groupBy("root").agg(parents.alias("parents"))
    ordered = flat_map_rows(
        trees,
        [],
        ["root", "parents"],
        _order_tree,
        struct(message=LONG, position=LONG, depth=LONG),
    )
    (max_size,) = nodes.filter(~is_small_tree).agg(F.max("size")).first()
    return (
        ordered.union(_order_by_euler_tour(nodes.filter(~is_small_tree), max_size))
        if max_size
        else ordered
    )


def _order_tree(root: int, parents: list[int | None]) -> Iterator[tuple[int, int, int]]:
    count = len(parents)
    subtree_sizes = [1] * count
    positions = [0] * count
    depths = [0] * count
    next_free = [1] * count
    for node in range(count - 1, 0, -1):
        subtree_sizes[parents[node] - root] += subtree_sizes[node]
    for node in range(1, count):
        parent = parents[node] - root
        positions[node], depths[node], next_free[node] = (
            next_free[parent],
            depths[parent] + 1,
            next_free[parent] + 1,
        )
        next_free[parent] += subtree_sizes[node]
    return zip(range(root, root + count), positions, depths)


def _order_by_euler_tour(nodes: DataFrame, max_size: int) -> DataFrame:
    """Rank each tree's Euler tour by pointer doubling, in O(log `max_size`) passes.

    Step 2m of a tour enters message m and step 2m + 1 exits it. Every step has one successor and one
    predecessor, so the joins have no hot key even if all messages reply to the same parent.
    """
    message = col("message")
    parent = col("parent")
    children = with_sequence_columns(
        nodes.dropna(subset="parent"), ["parent"], "message", split=True
    )
    exit_successor = coalesce(2 * col("following.message"), 2 * parent + 1)
    transitions = [
        nodes.select(2 * message, 2 * message + 1),
        # A first child's entry step is greater than its parent's exit step above, so the max aggregate selects it.
        children.filter(col("previous").isNull()).select(2 * parent, 2 * message),
        children.select(2 * message + 1, exit_successor),
        nodes.filter(parent.isNull()).select(2 * message + 1, parent),
    ]
    tour = (
        union_all(df.toDF("step", "next") for df in transitions)
        .groupBy("step")
        .agg(F.max("next").alias("next"))
    )
    tour = materialize(
        tour.withColumns({"entered": 1 - col("step") % 2, "left": col("step") % 2}),
        "tour",
    )
    for _ in range((2 * max_size - 1).bit_length()):
        successors = tour.select(
            col("step").alias("next"),
            F.struct("next", "entered", "left").alias("ahead"),
        )
        sums = [
            (col(name) + coalesce(col("ahead")[name], lit(0))).alias(name)
            for name in ("entered", "left")
        ]
        tour = materialize(
            tour.join(successors, "next", "left").select("step", "ahead.next", *sums),
            "tour",
        )
    entry_steps = nodes.join(tour, col("step") == 2 * message)
    return entry_steps.select(
        "message", col("size") - col("entered"), col("left") - col("entered")
    )
