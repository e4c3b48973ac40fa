"""Parse JSON Lines event logs, which may contain blank, truncated or non-event lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, desc, lit, when
from pyspark.sql.types import StructType

from codeloom.operators import strict_json
from codeloom.operators.events import TOPICS, Topic, Topics
from codeloom.operators.relational import union_all
from codeloom.schemas import FILE_KEY, STRING, to_wire_schema, struct
from codeloom.workspace import checkpoint

_PROFILED_FIELDS_SCHEMA = struct(
    repo=STRING, file_path=STRING, kind=STRING, edge_type=STRING
)


def parse_envelopes(lines: DataFrame, value_schema: StructType) -> DataFrame:
    """Parse each line into `topic` and a typed `value`, recording strict decoding errors in `fault`.

    `topic` and `value` are null unless the line is exactly one JSON object with a string topic and an object value.
    """
    decoded = strict_json.decode(
        lines, col("line"), struct(topic=STRING, value=value_schema)
    )
    topic = col("value.topic")
    value = col("value.value")
    is_event = (
        ~col("fault").eqNullSafe("not_json_object")
        & topic.isNotNull()
        & value.isNotNull()
    )
    return decoded.withColumns(
        {"topic": when(is_event, topic), "value": when(is_event, value)}
    )


def parse_topic_lines(lines: DataFrame, topic: Topic) -> DataFrame:
    """Return the lines for `topic` with a typed `value`, plus malformed lines with a rejection `reason`."""
    is_non_event = col("topic").isNull()
    reason = coalesce(
        "fault",
        when(is_non_event, "not_an_event").when(
            topic.lacks_key(col("value")), "missing_key"
        ),
    )
    envelopes = parse_envelopes(lines, to_wire_schema(topic.schema)).filter(
        is_non_event | (col("topic") == topic.name)
    )
    return envelopes.select(*lines.columns, "value", reason.alias("reason"))


def profile_logs(
    lines: DataFrame, topics: Topics = TOPICS, top_kinds: int = 20
) -> DataFrame:
    """Return `(section, name, amount)` rows with totals and counts for topics, top node kinds and all edge types."""
    topic = col("topic")
    counts = checkpoint(
        parse_envelopes(lines.select("line"), _PROFILED_FIELDS_SCHEMA)
        .groupBy(
            topic,
            *(col("value")[name].alias(name) for name in FILE_KEY),
            when(topic == topics.nodes.name, col("value.kind")).alias("node_kind"),
            when(topic == topics.edges.name, col("value.edge_type")).alias("edge_type"),
        )
        .count()
    )

    def count_by(column: str) -> DataFrame:
        groups = counts.dropna(subset=column).groupBy(
            lit(column).alias("section"), col(column).alias("name")
        )
        return groups.agg(F.sum("count").alias("amount"))

    totals = counts.agg(
        lit("total").alias("section"),
        coalesce(F.sum(when(topic.isNotNull(), col("count"))), lit(0)).alias(
            "event_lines"
        ),
        coalesce(F.sum(when(topic.isNull(), col("count"))), lit(0)).alias(
            "other_lines"
        ),
        count_distinct(*FILE_KEY).alias("unique_files"),
    )
    return union_all(
        [
            totals.unpivot("section", None, "name", "amount"),
            count_by("topic"),
            count_by("node_kind").orderBy(desc("amount"), "name").limit(top_kinds),
            count_by("edge_type"),
        ]
    )
