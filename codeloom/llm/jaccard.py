"""An exact Jaccard self-join on word shingles, in size-banded tiles with bitmap signatures.

1. *Blocking.* Every set gets blocking keys and shares at least one with each similar set
   (`shingles.SetPartitions`). Frequent keys are chosen last, so boilerplate alone produces no candidate pairs.
   Documents that share a key go into a block identified by one of their IDs.
2. *Tiling.* A small block is one tile. A large one is split into size bands, and these into chunks of bounded
   weight; a tile is then one chunk, or two whose set sizes are close enough to link.
3. *Verification.* A tile is sorted by size, and each set is compared only with sets whose size can meet the
   threshold. Bit counts of hashed bitmaps give an upper bound on each overlap, and only the remaining
   candidates have their sorted arrays intersected.

Identical sets are deduplicated first, and only documents that share a block have their shingles shuffled. No
step drops a pair that meets the threshold. Shingles are compared by 64-bit hashes.

Text is tokenised on ASCII whitespace, with A-Z lowercased. A text's set holds its distinct n-grams of `width`
words; a shorter text is one shingle. Texts are never truncated. Null and empty texts have empty sets and no
links, and rows with a null `doc_id` have no links either. Rows that share a `doc_id` are one document with the
union of their links. The threshold is inclusive. Columns other than the integer `doc_id` and `text` are
ignored, and empty input gives empty output.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log2,
    min_by,
    pmod,
    sequence,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from codeloom.llm.arrays import offsets_to_row_indices, count_values
from codeloom.llm.batches import (
    with_kernel_columns,
    to_list_array,
    aggregate_slices,
    sanitize_text,
)
from codeloom.llm.components import find_connected_components, union_find
from codeloom.llm.shingles import partition_sets, shingle_sets, find_similar_in_tile
from codeloom.operators.relational import skew_join, top_k_per_group, union_all
from codeloom.schemas import BINARY, BOOLEAN, DOUBLE, LONG, struct
from codeloom.workspace import materialize, scratch_folder, scratch_scope

# Target chunk weight, in shingles. A document's weight is its shingle count plus `_ROW_WEIGHT`.
PIECE_WEIGHT = 2**19
_ROW_WEIGHT = 256
# Limits on the data sent to every task. Both affect only performance, not results.
_MAX_COMMON_KEYS = 2**19
_MAX_BROADCAST_IDS = 2**21
# The most frequent keys are selected within this many hash partitions, so that no single task ranks them all.
_KEY_SHARES = 1024
_LABELLED = struct(block=LONG, id=LONG, size=LONG, unfinished=BOOLEAN, component=LONG)


class SimilarPairs(NamedTuple):
    """`members` (`doc_id`, `representative`) and `pairs` of representatives (`left`, `right`, `similarity`)."""

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    piece_weight: int = PIECE_WEIGHT,
) -> SimilarPairs:
    """Return each similar pair of distinct sets once. The minimum ID represents documents with identical sets."""
    join = _SimilarityJoin(docs, width, threshold, piece_weight)
    tiles = join.crossed_tiles(join.members.withColumn("settled", lit(False)))
    pairs = join.run(
        tiles, _list_pairs, struct(left=LONG, right=LONG, similarity=DOUBLE)
    )
    return SimilarPairs(
        join.membership().toDF("doc_id", "representative"), pairs.distinct()
    )


def find_similar_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    piece_weight: int = PIECE_WEIGHT,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (minimum ID in the connected component) for each input row.

    Documents that are already connected need not be compared. Each chunk is therefore self-joined first, which
    connects most of a large near-duplicate cluster, and two chunks are compared only if at least one is outside
    the block's largest component.
    """
    join = _SimilarityJoin(docs, width, threshold, piece_weight)
    labelled = materialize(
        join.run(join.own_tiles(), _label_groups, _LABELLED), "groups"
    )
    links = [labelled, join.membership()]
    if not (unfinished := labelled.filter("unfinished")).isEmpty():
        join.keep_shingles_of(unfinished)
        cross_chunk_labels = join.run(
            join.crossed_tiles(_flag_largest_component(unfinished)),
            _label_groups,
            _LABELLED,
        )
        links.append(
            materialize(cross_chunk_labels.filter("id != component"), "groups")
        )
    links = (
        union_all(links)
        .select("id", "component")
        .filter("id != component")
        .toDF("src", "dst")
    )
    grouped = skew_join(join.sets, find_connected_components(links), ["id"], "left")
    return grouped.select("id", "size", coalesce("component", "id")).toDF(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows whose `doc_id` is null or the minimum in its connected component, preserving all columns."""
    path = f"{scratch_folder(docs.sparkSession, 'dropped')}/rows"
    # Only the IDs outlive this call; the join's intermediate tables are about as large as the corpus.
    with scratch_scope():
        duplicate_ids = (
            find_similar_groups(docs, width, threshold)
            .filter("doc_id != component_id")
            .select("doc_id")
        )
        duplicate_ids.write.parquet(path)
    return _filter_by_ids(
        docs,
        docs.sparkSession.read.schema(duplicate_ids.schema).parquet(path),
        "left_anti",
    )


class _CommonKeys(NamedTuple):
    """Sorted keys shared by several documents, with the log2 document frequency and block ID of each."""

    keys: np.ndarray
    levels: np.ndarray
    blocks: np.ndarray


class _SimilarityJoin:
    """Intermediate tables and tiling strategies shared by `find_similar_pairs` and `find_similar_groups`."""

    def __init__(
        self, docs: DataFrame, width: int, threshold: float, piece_weight: int
    ):
        if width < 1 or not 0.01 <= threshold <= 1:
            raise ValueError(
                "shingles need a word at least, and the threshold must be between 0.01 and 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self._pieces = ceil(F.sum(col("size") + _ROW_WEIGHT) / piece_weight).alias(
            "pieces"
        )
        docs = docs.select(
            col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )

        kernel = partial(
            _compute_signatures,
            width,
            self.threshold,
            _find_common_keys(docs.dropna(), width, self.threshold),
        )
        schema = struct(
            size=LONG, digest=BINARY, keys=ArrayType(LONG), blocks=ArrayType(LONG)
        )
        sets = with_kernel_columns(docs, kernel, ["text"], schema).select(
            col("doc_id").alias("id"), *schema.names
        )
        self.sets = materialize(sets, "sets")
        self._linkable = self.sets.filter(col("id").isNotNull() & (col("size") > 0))
        self._classes = materialize(_classes(self._linkable), "classes")

        members = _merge_blocks(self._classes)
        blocks = (
            members.groupBy("block")
            .agg(count("*").alias("count"), self._pieces)
            .filter(col("count") > 1)
        )
        members = materialize(
            skew_join(members, blocks.drop("count"), ["block"]), "blocks"
        )
        self.members = members.withColumn("component", col("id"))

        candidates = _filter_by_ids(
            docs, members.select(col("id").alias("doc_id")), "left_semi"
        )
        shingles = with_kernel_columns(
            candidates,
            partial(_pack_shingle_sets, width),
            ["text"],
            struct(shingles=BINARY),
        )
        shingles = shingles.select(col("doc_id").alias("id"), "shingles").filter(
            length("shingles") > 0
        )
        self._shingles = materialize(shingles, "shingles")

    def keep_shingles_of(self, members: DataFrame) -> None:
        self._shingles = _filter_by_ids(
            self._shingles, members.select("id"), "left_semi"
        )

    def membership(self) -> DataFrame:
        """Return each `id` that has a non-empty set, with that set's representative as `component`."""
        representatives = self._classes.select("digest", col("id").alias("component"))
        return skew_join(self._linkable, representatives, ["digest"]).select(
            "id", "component"
        )

    def own_tiles(self) -> DataFrame:
        """Build one tile per chunk.

        An eighth of one chunk is replicated to every tile of its block, as anchors that connect the tiles.
        """
        slot = pmod(xxhash64("id"), 8 * col("pieces"))
        n_chunks = col("pieces")
        chunk_ids = when(slot == 0, sequence(lit(0), n_chunks - 1)).otherwise(
            array(slot % n_chunks)
        )
        is_unfinished = (n_chunks > 1) & (col("piece") == slot % n_chunks)
        tiled = self.members.withColumn("piece", explode(chunk_ids))
        return tiled.withColumns(
            {
                "tile": xxhash64("block", "piece"),
                "anchor": slot == 0,
                "unfinished": is_unfinished,
            }
        )

    def crossed_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles that cover all size-compatible pairs in a block, except pairs of two `settled` members."""
        # A band is slightly wider than the maximum size ratio, so rounding cannot put a similar pair two bands apart.
        members = members.withColumn("band", floor(log(1.01 / self.threshold, "size")))
        bands = members.groupBy("block", "band", "settled").agg(self._pieces)
        layouts = bands.groupBy("block").agg(
            collect_list(F.struct("band", "settled", "pieces")).alias("layout")
        )
        band, settled = col("band"), col("settled")

        def make_chunk_key(entry: Column, index: Column) -> Column:
            return array(entry["band"], entry["settled"].cast("long"), index)

        def list_chunk_keys(entry: Column) -> Column:
            return transform(
                sequence(lit(0), entry["pieces"] - 1),
                lambda index: make_chunk_key(entry, index),
            )

        own_band = get(
            F.filter(
                "layout",
                lambda entry: (entry["band"] == band) & (entry["settled"] == settled),
            ),
            0,
        )
        candidate_bands = F.filter(
            "layout",
            lambda entry: (F.abs(entry["band"] - band) <= 1)
            & ~(entry["settled"] & settled),
        )
        tile_id = xxhash64("block", least("own", "partner"), greatest("own", "partner"))
        return (
            skew_join(members, layouts, ["block"])
            .withColumn(
                "own",
                make_chunk_key(own_band, pmod(xxhash64("id"), own_band["pieces"])),
            )
            .withColumn(
                "partner", explode(flatten(transform(candidate_bands, list_chunk_keys)))
            )
            .withColumns({"tile": tile_id, "anchor": settled, "unfinished": lit(False)})
        )

    def run(
        self,
        tiled: DataFrame,
        kernel: Callable[[pa.Table, Fraction], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Join members to their shingles and apply `kernel` per tile. Shingles of duplicate rows are shuffled once."""
        threshold = self.threshold
        distinct_sets = explode(collect_set("shingles")).alias("shingles")

        def join_tile(tile: pa.Table) -> pa.Table:
            return kernel(tile, threshold)

        tiles = tiled.select("tile", "anchor", *_LABELLED.names).join(
            self._shingles.groupBy("id").agg(distinct_sets), "id"
        )
        return tiles.groupBy("tile").applyInArrow(join_tile, schema)


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter `docs` by a materialised ID column, broadcasting it if small enough to avoid shuffling wide rows."""
    (id_col,) = ids.columns
    return docs.join(
        broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids,
        docs[id_col] == ids[id_col],
        how,
    )


def _find_common_keys(docs: DataFrame, width: int, threshold: Fraction) -> _CommonKeys:
    """Return the keys that repeat most often within slices, which include any key that would create a large block."""
    schema = struct(key=LONG, count=LONG, id=LONG)
    by_key = aggregate_slices(
        docs,
        partial(_count_repeated_keys, width, threshold),
        ["text", "doc_id"],
        schema,
    ).groupBy("key")
    key_stats = by_key.agg(
        floor(log2(F.sum("count"))).alias("level"), F.min("id").alias("block")
    )
    partitioned = key_stats.withColumn("share", pmod("key", lit(_KEY_SHARES)))
    top_keys = top_k_per_group(
        partitioned, ["share"], [desc("level"), "key"], _MAX_COMMON_KEYS // _KEY_SHARES
    )
    table = top_keys.select(*key_stats.columns).toArrow().sort_by("key")
    return _CommonKeys(*(column.to_numpy() for column in table.columns))


def _classes(sets: DataFrame) -> DataFrame:
    """Return the `digest`, `size`, minimum `id` and `blocks` (at most one per key) of each distinct set.

    Only common keys can be hot keys, and their blocks are precomputed, so they need no shuffle by key.
    """
    postings = sets.select("id", explode("keys").alias("key"))
    assignments = postings.select(
        "id", F.min("id").over(Window.partitionBy("key")).alias("block")
    ).filter("id != block")
    sources = [
        assignments.select(explode(array("id", "block")).alias("id"), "block"),
        sets.select("id", explode(array_distinct("blocks")).alias("block")),
        sets.select(
            "id", F.struct(F.hex("digest").alias("digest"), "size").alias("set")
        ),
    ]
    per_doc = (
        union_all(sources)
        .groupBy("id")
        .agg(*(collect_set(name).alias(f"{name}s") for name in ["block", "set"]))
    )
    by_digest = per_doc.select("id", "blocks", inline("sets")).groupBy(
        unhex("digest").alias("digest"), "size"
    )
    return by_digest.agg(
        F.min("id").alias("id"), min_by("blocks", "id").alias("blocks")
    )


def _merge_blocks(classes: DataFrame) -> DataFrame:
    """Merge each block into the lowest-ID block of the document that identifies it; return `block`, `id`, `size`.

    Near-duplicates share many small blocks, and their shingles would be shuffled to each. One merge step combines
    most of these, and unlike a transitive closure it cannot build one giant block from incidental key matches.
    """
    merge_targets = classes.select(
        col("id").alias("block"), array_min("blocks").alias("home")
    ).filter("home < block")
    members = skew_join(
        classes.select(explode("blocks").alias("block"), "id", "size"),
        merge_targets,
        ["block"],
        "left",
    )
    return members.select(
        coalesce("home", "block").alias("block"), "id", "size"
    ).distinct()


def _flag_largest_component(members: DataFrame) -> DataFrame:
    """Add a `settled` flag that is true for members of the largest `component` in their block."""
    sizes = members.groupBy("block", "component").count()
    largest = sizes.groupBy("block").agg(
        F.max(F.struct("count", "component"))["component"].alias("bulk")
    )
    return skew_join(members, materialize(largest, "bulks"), ["block"]).withColumn(
        "settled", expr("component = bulk")
    )


def _lookup_keys(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `keys` found in the sorted `table`, and their positions in it.

    A bitmap prefilter skips the binary search for most keys.
    """
    mask = 2**22 - 1
    bitmap = np.zeros(mask + 1, bool)
    bitmap[table & mask] = True
    candidates = bitmap[keys & mask].nonzero()[0]
    positions = np.minimum(table.searchsorted(keys[candidates]), len(table) - 1)
    is_match = table[positions] == keys[candidates]
    return candidates[is_match], positions[is_match]


def _count_repeated_keys(
    width: int, threshold: Fraction, texts: pa.Array, ids: pa.Array
) -> tuple:
    partitions = partition_sets(shingle_sets(texts, width), threshold)
    keys, counts = count_values(partitions.keys)
    keys = keys[counts > 1]
    counts = counts[counts > 1]
    matched, positions = _lookup_keys(keys, partitions.keys)
    min_ids = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(
        min_ids,
        positions,
        ids.to_numpy()[
            partitions.sets[offsets_to_row_indices(partitions.bounds)[matched]]
        ],
    )
    return keys, counts, min_ids


def _compute_signatures(
    width: int, threshold: Fraction, common: _CommonKeys, texts: pa.Array
) -> tuple:
    """Return each set's size, digest, selected rare keys, and the blocks of its selected common keys."""
    sets = shingle_sets(texts, width)
    partitions = partition_sets(sets, threshold)
    levels, blocks = np.zeros((2, len(partitions.keys)), np.int64)
    matched, positions = _lookup_keys(common.keys, partitions.keys)
    levels[matched], blocks[matched] = (
        common.levels[positions],
        common.blocks[positions],
    )
    selected = partitions.first(levels)
    set_indices = np.repeat(partitions.sets, partitions.needed)
    is_rare = levels[selected] == 0

    def group_by_set(values: np.ndarray, mask: np.ndarray) -> pa.Array:
        return to_list_array(
            set_indices[mask].searchsorted(np.arange(len(sets) + 1)),
            values[selected[mask]],
        )

    digests = [xxhash.xxh3_128_digest(values) for values in sets]
    return (
        [len(values) for values in sets],
        digests,
        group_by_set(partitions.keys, is_rare),
        group_by_set(blocks, ~is_rare),
    )


def _pack_shingle_sets(width: int, texts: pa.Array) -> list[list[bytes]]:
    return [[values.tobytes() for values in shingle_sets(texts, width)]]


def _find_similar_rows(
    tile: pa.Table, threshold: Fraction, every_pair: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that link different components, and their Jaccard similarities."""
    sets = [np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()]
    sizes = np.array([len(values) for values in sets])
    order = np.lexsort((tile["id"].to_numpy(), sizes))
    matches = find_similar_in_tile(
        [sets[row] for row in order],
        tile["component"].to_numpy()[order],
        threshold,
        every_pair,
    )
    matches = np.array(list(matches), np.int64).reshape(-1, 3)
    pairs = order[matches[:, :2]]
    overlaps = matches[:, 2]
    return pairs, overlaps / (sizes[pairs].sum(axis=1) - overlaps)


def _list_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    pairs, similarity = _find_similar_rows(tile, threshold, every_pair=True)
    ids = tile["id"].to_numpy()[pairs]
    return pa.table(
        {"left": ids.min(axis=1), "right": ids.max(axis=1), "similarity": similarity}
    )


def _label_groups(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Label each row's `component` within the tile by its minimum anchor ID, or its minimum ID if it has no anchor."""
    pairs, _ = _find_similar_rows(tile, threshold, every_pair=False)
    ids = tile["id"].to_numpy()
    priority_order = np.lexsort((ids, ~tile["anchor"].to_numpy()))
    ranks = np.argsort(priority_order)
    labels = ids[priority_order[union_find(len(ids), *ranks[pairs].T)[ranks]]]
    return tile.select(_LABELLED.names[:-1]).append_column(
        "component", pa.array(labels)
    )
