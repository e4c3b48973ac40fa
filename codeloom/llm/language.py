"""Language identification using rank-order profiles and the out-of-place distance (Cavnar and Trenkle, 1994).

Character n-grams of length one to three are extracted from lowercased words padded with a space on each
side. A profile lists the most frequent n-grams in descending frequency, with ties broken by code point.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array
from pyspark.sql.types import ArrayType, MapType

from codeloom.llm.arrays import lengths_to_offsets, is_run_start, count_values
from codeloom.llm.batches import with_kernel_columns, aggregate_slices, sanitize_text
from codeloom.llm.words import text_bytes
from codeloom.operators.relational import top_k_per_group
from codeloom.schemas import DOUBLE, INT, LONG, STRING, struct
from codeloom.sources.folders import resolve_current_path, replace_table

UNDETERMINED = "und"
# Exceeds the number of ISO 639-3 languages. Limits the size of the model, which is sent to every task.
MAX_LANGUAGES = 10_000

# Each n-gram is packed into one integer as three code points, zero-padded on the right.
_BITS_PER_CHAR = 21
_CHAR_MASK = 2**_BITS_PER_CHAR - 1
_SPACE = ord(" ")
_COUNTS = struct(lang=STRING, gram=LONG, count=LONG)
_SAVED_PROFILES = struct(ranked=MapType(STRING, ArrayType(STRING)), size=INT)


@dataclass(frozen=True)
class Profiles:
    """Up to `size` of the most frequent n-grams per language, in descending frequency."""

    ranked: Mapping[str, Sequence[str]]
    size: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Save a new version of the profiles so they can be reused without the labelled corpus."""
        row = {
            language: list(ngrams) for language, ngrams in self.ranked.items()
        }, self.size
        replace_table(spark.createDataFrame([row], _SAVED_PROFILES).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Profiles":
        return cls(*spark.read.parquet(resolve_current_path(spark, path)).first())


def learn_profiles(
    docs: DataFrame, size: int = 500, text: str = "text", lang: str = "lang"
) -> Profiles:
    """Build a profile for each language from the n-gram counts of its untruncated texts.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time. Empty input
    produces no language profiles. Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    inputs = [sanitize_text(text), sanitize_text(lang)]
    partial_counts = aggregate_slices(
        docs.filter(col(lang).isNotNull()), _count_by_language, inputs, _COUNTS
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    top_ngrams = top_k_per_group(counts, ["lang"], [desc("count"), "gram"], size)
    profiles = top_ngrams.groupBy("lang").agg(
        sort_array(collect_list(F.struct("place", "gram")))["gram"]
    )
    rows = profiles.take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"{lang} has more than {MAX_LANGUAGES} values")
    return Profiles(
        {
            language: [_unpack_ngram(ngram) for ngram in ngrams]
            for language, ngrams in sorted(rows)
        },
        size,
    )


def identify_language(
    docs: DataFrame, profiles: Profiles, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the language whose profile is closest to that of the full text, and its `score`.

    Each n-gram in the text's profile adds its rank difference to the distance, or `profiles.size` if it is
    missing from the language's profile. The score ranges from 1 (zero distance) to 0 (maximum distance).

    Ties go to the first language in code-point order. Texts that are null, empty or contain no letters get
    `und` with score 0, as do all texts if `profiles` has no languages. Rows are classified independently,
    regardless of length, so duplicates get identical results and empty input produces empty output.
    Existing `lang_pred` and `score` columns are overwritten.
    """
    languages = sorted(profiles.ranked)
    packed_profiles = {
        language: [_pack_ngram(ngram) for ngram in profiles.ranked[language]]
        for language in languages
    }
    # The last entry is a sentinel that sorts after every n-gram and appears in no profile.
    vocabulary = np.array(
        [*sorted(set().union(*packed_profiles.values())), np.iinfo(np.int64).max]
    )
    ranks = np.full((len(languages), len(vocabulary)), 2 * profiles.size, np.int32)
    for row, language in zip(ranks, languages):
        row[vocabulary.searchsorted(packed_profiles[language])] = np.arange(
            len(packed_profiles[language])
        )

    def predict_language(trigrams: np.ndarray | None) -> tuple[str, float]:
        if trigrams is None or not languages:
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(trigrams)
        profile = ngrams[np.lexsort((ngrams, -counts))[: profiles.size]]
        indices = vocabulary.searchsorted(profile)
        indices[vocabulary[indices] != profile] = -1
        rank_diffs = np.abs(ranks[:, indices] - np.arange(len(profile)))
        distances = np.minimum(rank_diffs, profiles.size).sum(axis=1)
        best = distances.argmin()
        return languages[best], 1 - distances[best] / (len(profile) * profiles.size)

    def kernel(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(predict_language, _extract_trigrams(texts))))

    return with_kernel_columns(
        docs, kernel, [sanitize_text(text)], struct(lang_pred=STRING, score=DOUBLE)
    )


def _pack_ngram(ngram: str) -> int:
    return sum(
        ord(character) << _BITS_PER_CHAR * (2 - index)
        for index, character in enumerate(ngram)
    )


def _unpack_ngram(ngram: int) -> str:
    return "".join(
        chr(code)
        for index in (2, 1, 0)
        if (code := ngram >> _BITS_PER_CHAR * index & _CHAR_MASK)
    )


def _extract_trigrams(texts: pa.Array) -> Iterator[np.ndarray | None]:
    """Yield each text's packed trigrams, or None if it has no letters. Non-word characters become spaces."""
    codes = np.frombuffer(
        text_bytes(texts)[0].decode().encode("utf-32-le"), np.int32
    ).astype(np.intp)
    occurrences = np.bincount(codes)
    lowercase_map = np.full(len(occurrences), _SPACE)
    is_letter = np.zeros(len(occurrences), bool)
    for code in occurrences.nonzero()[0]:
        # Keep combining marks, which many scripts use for vowels.
        if (major_category := category(chr(code))[0]) in "LM":
            lowercase_map[code], is_letter[code] = (
                ord(chr(code).lower()[0]),
                major_category == "L",
            )
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy()).tolist()
    padding = np.full(2, _SPACE)
    for start, end in zip(offsets, offsets[1:]):
        if is_letter[codes[start:end]].any():
            padded = np.concatenate((padding, lowercase_map[codes[start:end]], padding))
            yield padded[:-2] << 2 * _BITS_PER_CHAR | padded[
                1:-1
            ] << _BITS_PER_CHAR | padded[2:]
        else:
            yield None


def _count_ngrams(trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their counts. Shorter n-grams are trigram prefixes, so one sort is enough."""

    def count_prefixes(
        ngrams: np.ndarray, counts: np.ndarray, dropped_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        ngrams = ngrams >> dropped_bits << dropped_bits
        starts = is_run_start(ngrams).nonzero()[0]
        return ngrams[starts], np.add.reduceat(counts, starts)

    trigram_counts = count_values(trigrams)
    bigram_counts = count_prefixes(*trigram_counts, _BITS_PER_CHAR)
    unigram_counts = count_prefixes(*bigram_counts, 2 * _BITS_PER_CHAR)
    is_within_word = np.concatenate(
        (
            unigram_counts[0] != _pack_ngram(" "),
            bigram_counts[0] != _pack_ngram("  "),
            trigram_counts[0] >> _BITS_PER_CHAR & _CHAR_MASK != _SPACE,
        )
    )
    ngrams, counts = map(
        np.concatenate, zip(unigram_counts, bigram_counts, trigram_counts)
    )
    return ngrams[is_within_word], counts[is_within_word]


def _count_by_language(texts: pa.Array, labels: pa.Array) -> tuple[list, list, list]:
    trigrams_by_language = defaultdict(list)
    for language, trigrams in zip(labels.to_pylist(), _extract_trigrams(texts)):
        if trigrams is not None:
            trigrams_by_language[language].append(trigrams)
    languages, ngrams, counts = [], [], []
    for language, trigram_arrays in trigrams_by_language.items():
        language_ngrams, language_counts = _count_ngrams(np.concatenate(trigram_arrays))
        languages += [language] * len(language_ngrams)
        ngrams += language_ngrams.tolist()
        counts += language_counts.tolist()
    return languages, ngrams, counts
