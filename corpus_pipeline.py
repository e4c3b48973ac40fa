"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve the columns of `docs`. Run with `spark-submit corpus_pipeline.py DATA_DIR OUTPUT`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from codeloom.llm import plans
from codeloom.llm.decontamination import find_contamination
from codeloom.llm.jaccard import drop_near_duplicates
from codeloom.llm.mixing import apply_curriculum
from codeloom.llm.quality import score_quality
from codeloom.llm.sharding import assign_shards, write_shards
from codeloom.session import build_session
from codeloom.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which is trained on `documents` and `labels` in `sf_dir`.

    Each row is scored independently on its full text, with null treated as empty. Other columns pass through
    unchanged, regardless of their names and values. Empty input produces empty output.
    """
    scored_df = score_quality(
        _with_row_struct(docs, "text"), plans.quality_model(spark, sf_dir)
    )
    return scored_df.filter(col("score") >= plans.QUALITY_THRESHOLD).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` per near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles of the full text).

    Rows with no words or a null ID are not clustered and are retained, as are all rows of a retained ID. Other
    columns pass through unchanged. Empty input produces empty output.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the `benchmark` in `sf_dir`.

    All other documents, including those with null or empty text, pass through with all columns unchanged. Each
    row is checked independently on its full text. Empty input produces empty output.
    """
    contamination_df = find_contamination(
        _with_row_struct(docs, "text"), plans.read(spark, sf_dir, "benchmark")
    )
    return contamination_df.filter(~col("contaminated")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each full document 0 to 3 times according to the curriculum, in training order.

    Documents with no words are dropped. Null is treated as its own source, identical rows are sampled equally
    often, and other columns pass through unchanged. Empty input produces empty output.
    """
    return apply_curriculum(
        _with_row_struct(docs, "doc_id", "source", "text"), plans.curriculum(docs)
    ).select("row.*")


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `row_number`, `shard` and `slot` columns, overwriting any existing columns with those names.

    Every row gets a unique slot, even if it is duplicated, null, empty or very long. Empty input produces empty output.
    """
    return assign_shards(docs, plans.SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in shared storage."""
    docs = plans.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns, plus a `row` struct that keeps the originals from being overwritten."""
    return docs.select(*columns, struct("*").alias("row"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.data_dir), args.output)


if __name__ == "__main__":
    main()
