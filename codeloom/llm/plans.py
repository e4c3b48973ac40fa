"""Predefined corpus jobs that take `(spark, data_dir)` and read from a directory of tables.

The tables are `documents` (doc_id, text, lang, source), `embeddings` (vec_id, embedding, label),
`benchmark` (item_id, text) and `labels` (doc_id, quality).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from codeloom.llm.decontamination import find_contamination
from codeloom.llm.embedding_dedup import find_near_duplicate_vectors
from codeloom.llm.jaccard import find_similar_groups
from codeloom.llm.language import identify_language, learn_profiles
from codeloom.llm.mixing import assign_schedules, plan_curriculum
from codeloom.llm.personal_data import KINDS, find_personal_data
from codeloom.llm.quality import QualityModel, score_quality, train_quality
from codeloom.llm.sharding import assign_shards

SHARDS = 8
QUALITY_THRESHOLD = 0.3
# Metadata features for the quality classifier. Language and source are excluded to avoid bias towards any of them.
QUALITY_METADATA = [
    "floor(log2(1 + length(coalesce(text, ''))))",
    "coalesce(octet_length(text) > length(text), false)",
]
# Weights at the start, middle and end of training, averaging 5, 2 and 1 over time. Low-weight sources ramp up late.
SCHEDULES = [(7, 5, 3), (2, 2, 2), (0.5, 0.5, 2.5)]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors within each label at a cosine similarity of at least 0.93, and keep one per group."""
    return find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), threshold=0.93
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans. The per-kind counts and the digest cover only unobfuscated identifiers."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(spans: Column, kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: ~span["disguised"])
    return find_personal_data(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(plain_spans, kind) for kind in KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles learned from a 75% training split."""
    docs = read(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    profiles = learn_profiles(docs.filter(~col("held_out")))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark, and flag coverage of 5% or more."""
    contamination = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        array_join(
            transform("spans", lambda s: concat_ws(":", s["start"], s["end"])), ","
        ).alias("spans"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into eight shards with equal row counts, recording each document's size and checksum."""
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    size_and_checksum = [
        (octet_length(text_bytes) + 1).cast("long").alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    ]
    manifest = read(spark, data_dir, "documents").select(
        "doc_id", *size_and_checksum, lit("rows").alias("law")
    )
    # With equal row counts, shard assignments cannot remain stable when a shard is added.
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(manifest, SHARDS).select(
        *manifest.columns, "shard", "slot", grown_shard, "row_number"
    )


def curriculum(docs: DataFrame) -> DataFrame:
    """Plan a mix with the corpus's word count and at most 3 epochs, assigning `SCHEDULES` to sources round-robin."""
    return plan_curriculum(
        docs, assign_schedules(docs, SCHEDULES), share=1.0, max_epochs=3
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, ordered by first position in training."""
    plan = curriculum(read(spark, data_dir, "documents")).withColumn(
        "first_position", get("positions", 0)
    )
    plan = plan.withColumn("positions", array_join("positions", ","))
    columns = [
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "first_position",
        "positions",
    ]
    return plan.select(*columns).orderBy(asc_nulls_last("first_position"), "doc_id")


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on an 80% split of the labelled documents."""
    labels = (
        read(spark, data_dir, "labels")
        .filter(_assign_fold(5) != 0)
        .select("doc_id", col("quality").alias("label"))
    )
    return train_quality(read(spark, data_dir, "documents"), labels, QUALITY_METADATA)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it meets `QUALITY_THRESHOLD`."""
    scored = score_quality(
        read(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose sets of 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return find_similar_groups(
        read(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
