"""Changes to each file's graph between consecutive parses, derived from the event logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, max_by, struct, when

from codeloom.operators import id_sets
from codeloom.operators.extraction import Events
from codeloom.operators.ordering import has_large_group, with_sequence_columns
from codeloom.operators.relational import skew_join, top_k_per_group, union_all
from codeloom.schemas import FILE_KEY, PARSE_KEY
from codeloom.workspace import checkpoint


def get_published_ids(logs: Events) -> DataFrame:
    """Return the parse key and `id` of each logged event. Error events also include an `error` struct."""
    error = struct("seq", "error_type").alias("error")
    return union_all(
        [
            logs.nodes.select(*PARSE_KEY, col("element_id").alias("id")),
            logs.edges.select(*PARSE_KEY, col("edge_id").alias("id")),
            logs.metadata.select(*PARSE_KEY, id_sets.marker_id("metadata").alias("id")),
            logs.errors.select(
                *PARSE_KEY, id_sets.marker_id("error").alias("id"), error
            ),
        ]
    )


def get_latest_id_changes(logs: Events) -> DataFrame:
    """Classify ID changes between each file's last two parses. A single parse is compared with itself."""
    ids = get_published_ids(logs)
    event_time = col("event_time")
    latest_parses = top_k_per_group(
        ids.select(*PARSE_KEY).distinct(), FILE_KEY, [event_time.desc()], 2
    )
    time_bounds = latest_parses.groupBy(*FILE_KEY).agg(
        F.min(event_time).alias("before"), F.max(event_time).alias("after")
    )
    occurrences = (
        skew_join(ids, time_bounds, FILE_KEY)
        .filter(event_time >= col("before"))
        .withColumns(
            {
                "in_before": event_time == col("before"),
                "in_after": event_time == col("after"),
            }
        )
    )
    return id_sets.classify(occurrences, FILE_KEY)


def summarize_reparses(logs: Events) -> DataFrame:
    """Count the added, removed and stable IDs for each pair of consecutive parses of a file."""
    ids = get_published_ids(logs)
    parses = checkpoint(
        ids.groupBy(*PARSE_KEY).agg(F.max("error")["error_type"].alias("error_type"))
    )
    parses = with_sequence_columns(
        parses,
        FILE_KEY,
        "event_time",
        split=has_large_group(parses, FILE_KEY),
        carry=["error_type"],
    )

    # Each parse is the "after" side of its own comparison and the "before" side of the next one.
    current_time = when(col("previous").isNotNull(), col("event_time"))
    next_time = col("following.event_time")
    side_structs = [
        struct(
            after_time.alias("after_time"),
            lit(not is_after).alias("in_before"),
            lit(is_after).alias("in_after"),
        )
        for after_time, is_after in [(current_time, True), (next_time, False)]
    ]
    comparison_sides = parses.select(*PARSE_KEY, inline(array(*side_structs))).filter(
        col("after_time").isNotNull()
    )
    comparison_key = [*FILE_KEY, "after_time"]
    classified = id_sets.classify(
        skew_join(ids, comparison_sides, PARSE_KEY), comparison_key
    )
    counts = classified.groupBy(*comparison_key).agg(
        struct(*id_sets.summary_counts()).alias("counts")
    )
    comparison_metadata = parses.select(
        *FILE_KEY,
        col("event_time").alias("after_time"),
        col("previous.event_time").alias("before_time"),
        id_sets.failure_notes(col("previous.error_type"), col("error_type")).alias(
            "notes"
        ),
    )
    return comparison_metadata.join(counts, comparison_key).select(
        *comparison_key, "before_time", "counts.*", "notes"
    )


def node_lifetimes(node_events: DataFrame) -> DataFrame:
    """Return each node's validity intervals in its file's graph. A node that reappears has multiple intervals."""
    parses = checkpoint(node_events.select(*PARSE_KEY).distinct())
    split = has_large_group(parses, FILE_KEY)
    numbered_parses = with_sequence_columns(
        parses, FILE_KEY, "event_time", split=split
    ).select(
        *PARSE_KEY,
        col("position").alias("parse_no"),
        col("following.event_time").alias("next_parse"),
    )
    node_key = [*FILE_KEY, "element_id"]
    occurrences = skew_join(
        node_events.select(*PARSE_KEY, "element_id").distinct(),
        numbered_parses,
        PARSE_KEY,
    )
    # Gaps and islands: a node's missed parse count is constant within an interval and increases between intervals.
    missed_parses = (col("parse_no") - col("position")).alias("missed")
    return (
        with_sequence_columns(occurrences, node_key, "event_time", split=split)
        .groupBy(*node_key, missed_parses)
        .agg(
            F.min("event_time").alias("valid_from"),
            max_by("next_parse", "event_time").alias("valid_to"),
            count("*").alias("parses"),
        )
        .drop("missed")
    )
