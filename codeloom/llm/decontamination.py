"""Detect and remove benchmark contamination in training documents.

The corpus is never shuffled. Each task processes its documents in shards of a few megabytes, builds an
FM-index over each shard's words and runs a backward search for every benchmark phrase. Words are
compared exactly rather than by hash, so there are no false positives or false negatives.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from codeloom.llm.arrays import is_run_start, concat_ranges
from codeloom.llm.batches import with_kernel_columns, sanitize_text
from codeloom.llm.fm_index import FMIndex
from codeloom.llm.words import TokenizedTexts, encode_words
from codeloom.schemas import LONG, STRING, struct
from codeloom.workspace import materialize

SPANS = ArrayType(struct(first_word=LONG, end_word=LONG, start=LONG, end=LONG))
_ITEMS = ArrayType(STRING)
_HITS = struct(n_words=LONG, n_hit=LONG, items=_ITEMS, spans=SPANS, cleaned=STRING)

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# Symbol 0 is the index's end-of-text sentinel. The end-of-document symbol never appears in a phrase.
_DOCUMENT_END, _FIRST_WORD = 1, 2
_PHRASE_BATCH_SIZE = 2**18


class _Phrases(NamedTuple):
    """Benchmark n-grams. Phrase `i` is the `lengths[i]` words before `ends[i]`, from item `names[items[i]]`."""

    words: TokenizedTexts
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: list[str | None]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_percent: int = 5,
    text_col: str = "text",
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Scan each document in full and mark the words that match a phrase from `benchmark` (`item_id`, `text`).

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters; matching ignores ASCII case.
    A phrase is an n-gram of `window` words from an item, or the whole item if it is shorter. The following
    columns are added, replacing any with the same names:

    - `n_words` and `n_hit`: the total and matched word counts;
    - `contaminated`: true if at least one word, and at least `threshold_percent` per cent of words, matched;
    - `items`: the distinct IDs of the matched items, as sorted strings;
    - `spans`: the maximal runs of matched words, as word and code point offsets with exclusive ends;
    - `cleaned`: the text with these spans removed.

    The benchmark is sent to tasks in blocks whose measured size is at most `block_bytes`, excluding each
    block's largest item. Each additional block requires another pass over the documents.

    Null and empty texts have no words, in either table. An item with a null ID still matches but is not
    listed, and items that share an ID are listed once. Duplicate documents get identical results. An empty
    benchmark matches nothing, and an empty corpus returns no rows.
    """
    if window < 1:
        raise ValueError("a phrase needs at least one word")
    marked_docs = docs.withColumns(
        {"items": array().cast(_ITEMS), "spans": array().cast(SPANS)}
    )
    for block_index, items in enumerate(_split_benchmark(benchmark, block_bytes)):
        marked_docs = materialize(marked_docs, "hits") if block_index else marked_docs
        marked_docs = with_kernel_columns(
            marked_docs,
            partial(_mark_contamination, _build_phrases(items, window)),
            [sanitize_text(text_col), "items", "spans"],
            _HITS,
        )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= threshold_percent * col("n_words")
    )
    cleaned = coalesce("cleaned", col(text_col).cast("string"))
    return marked_docs.withColumns(
        {"cleaned": cleaned, "contaminated": is_contaminated}
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    ).distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    num_blocks = 1
    while True:
        block_id = pmod(xxhash64("item_id", "text"), num_blocks)
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        if block_sizes.filter(col("bytes") > block_bytes).isEmpty():
            return (
                items.filter(block_id == block_index).toArrow()
                for block_index in range(num_blocks)
            )
        num_blocks *= 2


def _build_phrases(items: pa.Table, window: int) -> _Phrases:
    words = encode_words(items["text"].combine_chunks(), _SEPARATORS)
    word_counts = np.diff(words.bounds)
    lengths = np.minimum(word_counts, window)
    phrase_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
    item_indices = np.repeat(np.arange(len(word_counts), dtype=np.int32), phrase_counts)
    ends = concat_ranges(words.bounds[:-1] + lengths, phrase_counts)
    return _Phrases(
        words,
        ends.astype(np.int32),
        lengths[item_indices].astype(np.int32),
        item_indices,
        items["item_id"].to_pylist(),
    )


def _find_phrase_matches(
    phrases: _Phrases, shard: TokenizedTexts
) -> Iterator[tuple[int, np.ndarray, np.ndarray, set]]:
    """Yield each matching document's index, the start and end word offsets of its matches, and the matched item IDs."""
    index = FMIndex(np.insert(shard.ids + _FIRST_WORD, shard.bounds[1:], _DOCUMENT_END))
    doc_offsets = shard.bounds + np.arange(len(shard.bounds))
    word_to_symbol = pc.add(
        pc.index_in(phrases.words.vocabulary, shard.vocabulary), _FIRST_WORD
    ).fill_null(-1)
    symbols = word_to_symbol.to_numpy()[phrases.words.ids]
    for offset in range(0, len(phrases.ends), _PHRASE_BATCH_SIZE):
        batch = slice(offset, offset + _PHRASE_BATCH_SIZE)
        lengths = phrases.lengths[batch]
        items = phrases.items[batch]
        rows, counts = index.search(symbols, phrases.ends[batch], lengths)

        # Identical phrases have the same index rows and length. Deduplicate across items to locate each only once.
        matched = counts.nonzero()[0]
        matched = matched[np.lexsort((lengths[matched], rows[matched]))]
        group_starts = (
            is_run_start(rows[matched]) | is_run_start(lengths[matched])
        ).nonzero()[0]
        distinct_phrases = matched[group_starts]
        group_sizes = np.diff(group_starts, append=len(matched))
        positions = index.locate(
            concat_ranges(rows[distinct_phrases], counts[distinct_phrases])
        )
        sort_order = np.argsort(positions)
        group_ids = np.repeat(
            np.arange(len(distinct_phrases)), counts[distinct_phrases]
        )[sort_order]
        positions = positions[sort_order]

        match_offsets = positions.searchsorted(doc_offsets)
        for doc in np.diff(match_offsets).nonzero()[0]:
            doc_slice = slice(match_offsets[doc], match_offsets[doc + 1])
            word_starts = positions[doc_slice] - doc_offsets[doc]
            doc_groups = np.unique(group_ids[doc_slice])
            item_indices = np.unique(
                items[
                    matched[
                        concat_ranges(group_starts[doc_groups], group_sizes[doc_groups])
                    ]
                ]
            )
            yield doc, word_starts, word_starts + lengths[
                distinct_phrases[group_ids[doc_slice]]
            ], {phrases.names[item] for item in item_indices}


def _merge(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return starts[np.append(True, gaps)], ends[np.append(gaps, True)]


def _mark_contamination(
    phrases: _Phrases, texts: pa.Array, earlier_items: pa.Array, earlier_spans: pa.Array
) -> tuple:
    """Match one benchmark block against one shard and merge the results with those of earlier blocks."""
    shard = encode_words(texts, _SEPARATORS)
    items = earlier_items.to_pylist()
    intervals_by_doc = {
        doc: [
            (
                [span["first_word"] for span in spans],
                [span["end_word"] for span in spans],
            )
        ]
        for doc, spans in enumerate(earlier_spans.to_pylist())
        if spans
    }
    for doc, word_starts, word_ends, item_ids in _find_phrase_matches(phrases, shard):
        intervals_by_doc.setdefault(doc, []).append((word_starts, word_ends))
        items[doc] = sorted(item_ids.union(items[doc]) - {None})

    hit_counts = np.zeros(len(texts), np.int64)
    spans = [[]] * len(texts)
    cleaned = [None] * len(texts)
    for doc, intervals in intervals_by_doc.items():
        text = texts[doc].as_py()
        word_starts, word_ends = _merge(*map(np.concatenate, zip(*intervals)))
        char_spans = np.fromiter(
            map(re.Match.span, _WORD.finditer(text)), (np.int64, 2)
        )
        char_starts, char_ends = (
            char_spans[word_starts, 0].tolist(),
            char_spans[word_ends - 1, 1].tolist(),
        )
        hit_counts[doc], spans[doc] = (word_ends - word_starts).sum(), list(
            zip(word_starts.tolist(), word_ends.tolist(), char_starts, char_ends)
        )
        cleaned[doc] = "".join(
            text[left:right]
            for left, right in zip([0, *char_ends], [*char_starts, len(text)])
        )
    return np.diff(shard.bounds), hit_counts, items, spans, cleaned
