"""Current state and history of each file, derived from the metadata and error logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    lit,
    make_dt_interval,
    max_by,
    when,
)

from codeloom.functions.paths import enclosing_folders
from codeloom.operators.graph import exclude_deleted_files
from codeloom.operators.ordering import has_large_group, with_sequence_columns, runs
from codeloom.operators.relational import latest, skew_join, top_k_per_group, union_all
from codeloom.schemas import (
    DOCUMENT_FIELDS,
    FILE_KEY,
    LONG,
    PARSE_KEY,
    STRING,
    TIMESTAMP_NTZ,
    struct,
)

ATTEMPT_SCHEMA = struct(
    repo=STRING,
    file_path=STRING,
    event_time=TIMESTAMP_NTZ,
    error=struct(seq=LONG, error_type=STRING, message=STRING),
)
# Maps each folder metric to the metadata field it sums.
FOLDER_METRICS = {
    "bytes": "file_size_bytes",
    "lines": "line_count",
    "nodes": "ast_node_count",
    "classes": "class_count",
    "functions": "function_count",
}


def get_latest_metadata(metadata_events: DataFrame, *fields: str) -> DataFrame:
    """Return `fields` from each file's latest parse. Late or redelivered older events cannot overwrite it."""
    return latest(metadata_events, FILE_KEY, ["event_time", "seq"]).select(
        *FILE_KEY, *fields
    )


def build_metadata_table(metadata_events: DataFrame) -> DataFrame:
    """Return each file's full latest record, its event count, and whether the last event to arrive was stale."""
    fields = [name for name in DOCUMENT_FIELDS if name not in FILE_KEY]
    files = metadata_events.groupBy(*FILE_KEY).agg(
        max_by(F.struct("seq", *fields), F.struct("event_time", "seq")).alias("newest"),
        count("*").alias("events"),
        (max_by("event_time", "seq") < F.max("event_time")).alias(
            "last_arrival_is_stale"
        ),
    )
    return files.select(*FILE_KEY, "newest.*", "events", "last_arrival_is_stale")


def compute_folder_totals(
    metadata_events: DataFrame, head_files: DataFrame
) -> DataFrame:
    """Roll up the latest file metrics by repository and folder, excluding deleted files."""
    files = exclude_deleted_files(
        get_latest_metadata(metadata_events, *FOLDER_METRICS.values()), head_files
    )
    totals = [
        F.sum(coalesce(field, lit(0))).alias(metric)
        for metric, field in FOLDER_METRICS.items()
    ]
    return (
        files.withColumn("folder", explode(enclosing_folders(col("file_path"))))
        .groupBy("repo", "folder")
        .agg(count("*").alias("files"), *totals)
    )


def get_hashed_parses(metadata_events: DataFrame) -> DataFrame:
    """Return the latest event of each parse, dropping those without a content hash."""
    events = metadata_events.select(
        *PARSE_KEY, "seq", "commit_sha", "content_hash", "line_count"
    )
    return latest(events, PARSE_KEY, ["seq"]).filter(col("content_hash").isNotNull())


def build_content_versions(metadata_events: DataFrame) -> DataFrame:
    """Build each file's content versions with validity intervals (SCD Type 2). A revert starts a new version."""
    parses = get_hashed_parses(metadata_events)
    is_skewed = has_large_group(metadata_events, FILE_KEY)
    versions = runs(
        parses,
        FILE_KEY,
        "event_time",
        "content_hash",
        split=is_skewed,
        carry=["line_count"],
    )
    return versions.select(
        *FILE_KEY,
        col("run_no").cast("int").alias("version_no"),
        "content_hash",
        "commit_sha",
        col("event_time").alias("valid_from"),
        col("following.event_time").alias("valid_to"),
        col("run_length").alias("parses"),
        "line_count",
        (col("line_count") - col("previous.line_count")).alias("line_delta"),
    )


def churn_hotspots(metadata_events: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the `top_k` most frequently changed files in each repository."""
    is_skewed = has_large_group(metadata_events, FILE_KEY)
    line_change = coalesce(
        F.abs(col("line_count") - col("previous.line_count")), lit(0)
    )
    churn = (
        with_sequence_columns(
            get_hashed_parses(metadata_events),
            FILE_KEY,
            "event_time",
            split=is_skewed,
            carry=["content_hash", "line_count"],
        )
        .filter(col("content_hash") != col("previous.content_hash"))
        .groupBy(*FILE_KEY)
        .agg(
            count("*").alias("changes"),
            F.sum(line_change).alias("line_churn"),
            F.max("event_time").alias("last_changed"),
        )
    )
    return top_k_per_group(
        churn, ["repo"], [desc("changes"), desc("line_churn"), "file_path"], top_k
    )


def outcomes(metadata_events: DataFrame, error_events: DataFrame) -> DataFrame:
    """Union both logs (batch or streaming) into `ATTEMPT_SCHEMA` rows. `error` is null for a success."""
    errors = error_events.select(
        *PARSE_KEY, F.struct("seq", "error_type", "message").alias("error")
    )
    return union_all([errors, metadata_events.select(*PARSE_KEY)])


def merge_attempts(rows: DataFrame) -> DataFrame:
    """Deduplicate to one row per parse attempt. Any error marks it as failed, and the latest error is kept."""
    return rows.groupBy(*PARSE_KEY).agg(F.max("error").alias("error"))


def find_failure_periods(
    metadata_events: DataFrame, error_events: DataFrame
) -> DataFrame:
    """Find each file's periods of consecutive parse failures, with the previous and next success times."""
    parse_outcomes = outcomes(metadata_events, error_events)
    attempts = merge_attempts(parse_outcomes).withColumn(
        "failed", col("error").isNotNull()
    )
    return (
        runs(
            attempts,
            FILE_KEY,
            "event_time",
            "failed",
            split=has_large_group(parse_outcomes, FILE_KEY),
        )
        .filter("failed")
        .select(
            *FILE_KEY,
            col("event_time").alias("broken_at"),
            col("run_length").alias("failures"),
            "error.error_type",
            col("following.event_time").alias("fixed_at"),
            col("row_before").alias("last_good_at"),
        )
    )


def compute_file_health(attempts: DataFrame) -> DataFrame:
    """Compute each file's current status (`healthy`, `broken` or `never_parsed`) from its deduplicated attempts.

    `evidence` increases whenever new events could change the row, so it acts as a version for ordering results.
    """
    event_time = col("event_time")
    failed = col("error").isNotNull()
    last_good_at = col("last_good_at")
    files = attempts.groupBy(*FILE_KEY).agg(
        F.max(event_time).alias("last_attempt_at"),
        F.max(when(~failed, event_time)).alias("last_good_at"),
        max_by("error", event_time).alias("error"),
        array(count("*"), count("error"), max_by("error.seq", event_time)).alias(
            "evidence"
        ),
    )
    consecutive_failures = (
        skew_join(
            attempts.filter(failed), files.select(*FILE_KEY, last_good_at), FILE_KEY
        )
        .groupBy(*FILE_KEY)
        .agg(
            count_if(last_good_at.isNull() | (event_time > last_good_at)).alias(
                "streak"
            )
        )
    )
    return files.join(consecutive_failures, FILE_KEY, "left").select(
        *FILE_KEY,
        when(~failed, "healthy")
        .when(last_good_at.isNotNull(), "broken")
        .otherwise("never_parsed")
        .alias("status"),
        "last_attempt_at",
        "last_good_at",
        coalesce("streak", lit(0)).alias("failures_since_good"),
        "error.error_type",
        "error.message",
        "evidence",
    )


def sessionize_attempts(attempts: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Group each repository's deduplicated attempts into sessions separated by more than `gap_minutes`.

    Attempts in the same time bucket of that length always share a session, so sessions are built from buckets.
    The time range bounds the bucket count, so a busy repository's attempts are never sorted in a single task.
    """
    bucketed = attempts.withColumn(
        "slot", F.window("event_time", f"{gap_minutes} minutes")["start"]
    )
    bounds = bucketed.groupBy("repo", "slot").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    window = Window.partitionBy("repo").orderBy("slot")
    is_session_start = col("first") - lag("last").over(window) > make_dt_interval(
        mins=lit(gap_minutes)
    )
    session_ids = bounds.withColumn("opens", is_session_start).withColumn(
        "run", count_if("opens").over(window)
    )
    return (
        skew_join(bucketed, session_ids, ["repo", "slot"])
        .groupBy("repo", "run")
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("attempts"),
            count_distinct("file_path").alias("files"),
            count("error").alias("failures"),
            (count("error") / count("*")).alias("error_rate"),
        )
        .drop("run")
    )
