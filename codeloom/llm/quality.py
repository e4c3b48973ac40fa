"""Quality classification using a factorisation machine over hashed words, text statistics and metadata.

Low-rank feature interactions capture patterns such as low lexical diversity being normal in long texts but
not in short ones. The model is trained on a bounded sample and scores the corpus without a shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, lit, size, xxhash64
from pyspark.sql.types import ArrayType, FloatType

from codeloom.llm import factorisation
from codeloom.llm.arrays import is_run_start, offsets_to_row_indices, count_values
from codeloom.llm.batches import with_kernel_columns, to_list_array, sanitize_text
from codeloom.llm.factorisation import FactorisationMachine, SparseRows
from codeloom.llm.words import TokenizedTexts, encode_words, text_bytes
from codeloom.schemas import DOUBLE, INT, STRING, struct
from codeloom.sources.folders import resolve_current_path, replace_table
from codeloom.workspace import materialize, scratch_scope

# The fraction of a text's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    b".,;:",
    b"!?",
    b"|\t",
    b"#$%&*+<=>@\\^_`{}~",
    bytes(range(128, 256)),
]
NUM_STATISTICS = len(_BYTE_CLASSES) + 6
_FEATURES = struct(indices=ArrayType(INT), values=ArrayType(FloatType()))
_SAVED_MODEL = struct(
    bias=DOUBLE,
    weights=ArrayType(FloatType()),
    factors=ArrayType(ArrayType(FloatType())),
    metadata=ArrayType(STRING),
    centre=ArrayType(FloatType()),
    spread=ArrayType(FloatType()),
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most `max_examples` labelled rows and `max_values` total feature values are collected."""

    buckets: int = 2**16
    rank: int = 4
    steps: int = 400
    max_examples: int = 10_000
    max_values: int = 5_000_000
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. `metadata` holds SQL expressions; `centre` and `spread` standardise the statistics."""

    machine: FactorisationMachine
    metadata: Sequence[str]
    centre: np.ndarray
    spread: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save a new version of the model so future documents can be scored on the same scale."""
        bias, weights, factors = self.machine
        row = (
            bias,
            weights.tolist(),
            factors.tolist(),
            list(self.metadata),
            self.centre.tolist(),
            self.spread.tolist(),
        )
        replace_table(spark.createDataFrame([row], _SAVED_MODEL).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        saved = spark.read.parquet(resolve_current_path(spark, path)).first()
        machine = FactorisationMachine(
            saved.bias, np.float32(saved.weights), np.float32(saved.factors)
        )
        return cls(
            machine,
            tuple(saved.metadata),
            np.float32(saved.centre),
            np.float32(saved.spread),
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a classifier on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`: 1 for good, 0 for bad).

    `metadata` lists columns of `docs`, or SQL expressions over them, to use as categorical features; null is
    its own category. Sampling uses a hash of the ID, so the model does not depend on partitioning.

    Null IDs, labels other than 0 or 1, and labels without a matching document are ignored. Rows are
    deduplicated, and conflicting labels resolve to 0. Null text is treated as empty. With a single class or
    empty input, the model predicts the smoothed positive rate for every text, which is 0.5 for empty input.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
    )
    candidates = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    candidates = candidates.withColumn("draw", xxhash64(lit(training.seed), "doc_id"))
    sample = candidates.orderBy("draw", "doc_id").limit(training.max_examples)
    examples = docs.select("doc_id", *_input_columns(metadata)).join(
        broadcast(sample), "doc_id"
    )
    examples = examples.withColumn("draw", xxhash64("draw", "text", "metadata"))
    features_df = with_kernel_columns(
        examples,
        partial(_extract_feature_lists, training.buckets),
        ["text", "metadata"],
        _FEATURES,
    )
    with scratch_scope():
        table = _sample_examples(
            materialize(
                features_df.select("draw", "label", *_FEATURES.names), "examples"
            ),
            training,
        )

    indices, values = (table[name].combine_chunks() for name in _FEATURES.names)
    features = SparseRows(
        indices.offsets.to_numpy(),
        indices.flatten().to_numpy(),
        values.flatten().to_numpy().copy(),
    )
    statistics = (
        features.values[_statistic_indices(features)]
        if len(table)
        else np.zeros((1, NUM_STATISTICS))
    )
    # Floor the standard deviation so a statistic that is nearly constant in the sample cannot dominate at inference.
    mean = statistics.mean(axis=0)
    std = np.maximum(statistics.std(axis=0), 0.05)
    machine = factorisation.fit(
        _standardise(features, mean, std),
        table["label"].to_numpy(),
        NUM_STATISTICS + training.buckets,
        training.rank,
        training.steps,
        training.seed,
    )
    return QualityModel(machine, tuple(metadata), mean, std)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite `score`, the probability that the full `text` is of good quality.

    Rows are scored independently, in time linear in text length, so duplicates get identical scores and
    empty input produces empty output. Null text is treated as empty.
    """
    machine = model.machine
    mean = model.centre
    std = model.spread

    def kernel(texts: pa.Array, metadata: pa.Array) -> list[np.ndarray]:
        features = _extract_features(
            len(machine.weights) - NUM_STATISTICS, texts, metadata
        )
        return [machine.probabilities(_standardise(features, mean, std))]

    return with_kernel_columns(
        docs, kernel, _input_columns(model.metadata), struct(score=DOUBLE)
    )


def _input_columns(metadata: Sequence[str]) -> list[Column]:
    categories = array(
        *(xxhash64(lit(field), expr(field).cast("string")) for field in metadata)
    )
    return [
        sanitize_text("text").alias("text"),
        categories.cast("array<long>").alias("metadata"),
    ]


def _sample_examples(examples: DataFrame, training: TrainingConfig) -> pa.Table:
    """Collect distinct examples in `draw` order, up to the `max_examples` and `max_values` limits."""
    sizes = (
        examples.select("draw", size("indices").alias("size"))
        .distinct()
        .orderBy("draw")
    )
    sizes = sizes.limit(training.max_examples).toArrow().sort_by("draw")
    sampled_hashes = sizes["draw"].to_numpy()[
        sizes["size"].to_numpy().cumsum() <= training.max_values
    ]
    is_sampled = (
        col("draw") <= int(sampled_hashes[-1]) if len(sampled_hashes) else lit(False)
    )
    return (
        examples.filter(is_sampled).dropDuplicates(["draw"]).toArrow().sort_by("draw")
    )


def _statistic_indices(features: SparseRows) -> np.ndarray:
    return features.bounds[:-1, None] + np.arange(NUM_STATISTICS)


def _standardise(features: SparseRows, mean: np.ndarray, std: np.ndarray) -> SparseRows:
    indices = _statistic_indices(features)
    features.values[indices] = np.clip((features.values[indices] - mean) / std, -5, 5)
    return features


def _compute_text_statistics(
    texts: pa.Array, words: TokenizedTexts, doc_indices: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute one row of statistics per text. `counts[i]` is a distinct word's frequency in text `doc_indices[i]`."""
    data, offsets = text_bytes(texts)
    histograms = [
        np.bincount(text, minlength=256)
        for text in np.split(np.frombuffer(data, np.uint8), offsets[1:-1])
    ]
    num_bytes = np.maximum(np.diff(offsets), 1)
    num_words = np.maximum(np.diff(words.bounds), 1)
    byte_freqs = np.stack(histograms) / num_bytes[:, None]
    repeat_indices = (~is_run_start(words.ids)).nonzero()[0]
    max_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_counts, doc_indices, counts)
    ratios = [
        *(byte_freqs[:, list(byte_class)].sum(axis=1) for byte_class in _BYTE_CLASSES),
        np.bincount(doc_indices, minlength=len(texts)) / num_words,
        np.maximum(max_counts - 1, 0) / num_words,
        np.maximum(
            repeat_indices.searchsorted(words.bounds[1:])
            - repeat_indices.searchsorted(words.bounds[:-1], "right"),
            0,
        )
        / num_words,
    ]
    entropy = -(byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))).sum(
        axis=1
    )
    return np.column_stack(
        [*np.sqrt(ratios), entropy, np.log(num_words), np.log(num_bytes / num_words)]
    )


def _extract_features(buckets: int, texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build sparse rows of statistics, one-hot categories, then square roots of relative hashed-word frequencies."""
    words = encode_words(texts)
    doc_bucket_keys, counts = count_values(
        offsets_to_row_indices(words.bounds) * buckets
        + (words.hashes() % buckets).astype(np.int64)
    )
    doc_indices, bucket_indices = np.divmod(doc_bucket_keys, buckets)
    offsets = doc_indices.searchsorted(np.arange(len(texts) + 1))

    categories = metadata.flatten().to_numpy().reshape(len(texts), -1) % buckets
    fixed_indices = np.hstack(
        (
            np.tile(np.arange(NUM_STATISTICS), (len(texts), 1)),
            NUM_STATISTICS + categories,
        )
    )
    fixed_values = np.hstack(
        (
            _compute_text_statistics(texts, words, doc_indices, counts),
            np.ones(categories.shape),
        )
    )
    row_starts = np.repeat(offsets[:-1], fixed_indices.shape[1])
    word_values = np.sqrt(counts / np.diff(words.bounds)[doc_indices]).astype(
        np.float32
    )
    return SparseRows(
        offsets + fixed_indices.shape[1] * np.arange(len(offsets)),
        np.insert(NUM_STATISTICS + bucket_indices, row_starts, fixed_indices.ravel()),
        np.insert(word_values, row_starts, fixed_values.ravel()),
    )


def _extract_feature_lists(
    buckets: int, texts: pa.Array, metadata: pa.Array
) -> list[pa.Array]:
    features = _extract_features(buckets, texts, metadata)
    return [
        to_list_array(features.bounds, features.indices),
        to_list_array(features.bounds, features.values),
    ]
