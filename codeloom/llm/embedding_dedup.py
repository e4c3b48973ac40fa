"""Near-duplicate vector detection with sorted random-projection LSH (Charikar, 2002).

Each pass packs the signs of random projections into a key, sorts the vectors by it, and compares every vector
with a sliding window of its successors and with its whole *bucket*: the vectors that share its key prefix.
Whether a pair shares a bucket depends only on its angle, so other vectors cannot separate it. A bucket too large
for a tile is *dense*, and is compared in chunks after the windowed comparisons have built initial components.
The verified pairs of all passes are merged into connected components. The links within each component are then
counted exactly, without materialising the pairs.

Each pass shuffles only a *sketch*: the vector's direction, quantised to one byte per dimension. Its quantisation
error (`blur`) is its distance from the true direction, so the triangle inequality accepts or rejects nearly every
candidate pair. The search shuffles full vectors only for ambiguous pairs and dense buckets.
"""

from collections.abc import Callable
from functools import partial
from math import acos, ceil, cos, inf, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, FloatType, StructType

from codeloom.llm.batches import with_kernel_columns, to_list_array
from codeloom.llm.components import find_connected_components, union_find
from codeloom.llm.numbering import add_row_numbers
from codeloom.operators.relational import skew_join
from codeloom.schemas import BINARY, LONG, STRING, struct
from codeloom.workspace import materialize

_KEY_BITS = 48
# A task processes one tile of a sorted pass at a time, or two chunks of a group. Buckets larger than a chunk are dense.
_WINDOWS_PER_TILE = 8
_WINDOWS_PER_CHUNK = 4
# A bucket's ID (`run`) is its first rank. This sentinel ID stands for the union of a scope's dense buckets.
_POOL = -1
# Number of tile rows per matrix multiplication.
_BLOCK_ROWS = 128
# Added to each quantisation error to allow for floating-point rounding.
_ROUNDING_TOLERANCE = 1e-6
_LINK = struct(src=LONG, dst=LONG)
_TILE_POSITION = struct(scope=LONG, tile=LONG, rank=LONG, last=LONG, point=LONG)

# A kernel that takes a sorted tile and the threshold.
_Scan = Callable[[pa.Table, float], pa.Table]


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.93,
    window: int = 256,
    miss_rate: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Link `embedding` vectors with the same `label` and dimension and a cosine similarity of at least `threshold`.

    Returns one row per input row: the integer `vec_id`, `n_links` (number of other rows linked directly),
    `component_id` (minimum ID in the connected component) and `kept` (whether that is the row's own ID).
    Similarities are computed in double precision, and no link is below the threshold. Enough passes are run to miss
    an isolated pair at the threshold with probability at most `miss_rate`, regardless of how a label's vectors are
    distributed; closer pairs are missed far more rarely. Dense clusters increase the run time instead, up to one
    all-pairs comparison within the label.

    A row has no links if its ID, label or vector is null, or if the vector is empty, zero, or has a null or
    non-finite element; a null ID has no component and is kept. Identical vectors, including duplicate rows, link
    with each other and are deduplicated before the search. Rows that share an ID share a component. Ties in a pass
    are broken by a hash of the vector. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold < 1 or not 0 < miss_rate < 1 or window < 1:
        raise ValueError(
            "threshold and miss_rate must lie between 0 and 1, and the window must be positive"
        )
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < inf, lit(False))
    )
    is_valid = (
        isnotnull("vec_id")
        & isnotnull("label")
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    digest = concat_ws(
        " ", *(F.hex(xxhash64(lit(salt), "label", "embedding")) for salt in (0, 1))
    )
    df = df.select(
        col("vec_id").cast("long").alias("id"),
        when(is_valid, digest).alias("digest"),
        xxhash64("label", size("embedding")).alias("scope"),
        col("embedding").alias("vector"),
    )
    by_vector = df.dropna(subset="digest").groupBy("digest", "scope", "vector")
    points = materialize(
        by_vector.agg(F.min("id").alias("id"), count("*").alias("copies")), "points"
    )
    representatives = points.select(
        "digest", col("id").alias("representative"), "copies"
    )
    df = materialize(
        skew_join(df.select("id", "digest"), representatives, ["digest"], "left"),
        "classes",
    )

    (max_count,) = points.groupBy("scope").count().agg(F.max("count")).first()
    passes = passes_needed(max_count or 0, threshold, window, miss_rate)
    prefix_bits = _count_prefix_bits(max_count or 0, window)
    duplicate_links = df.filter(col("id") != col("representative")).select(
        "id", "representative"
    )
    # Use the digest hash as the join key: unlike an ID, it is never shared by many vectors.
    keyed_points = points.select(
        "scope", xxhash64("digest").alias("point"), "id", "vector"
    )
    links, dense_buckets = _find_links(
        keyed_points, threshold, window, passes, prefix_bits, seed
    )
    components = find_connected_components(
        materialize(links.distinct().union(duplicate_links), "links")
    )
    if dense_buckets is not None:
        links = _search_dense_buckets(
            dense_buckets,
            keyed_points,
            components,
            threshold,
            window * _WINDOWS_PER_TILE,
        )
        components = find_connected_components(
            materialize(links.distinct().union(components), "links")
        )

    neighbour_counts = _count_neighbours(
        skew_join(points, components, ["id"]), threshold, window * _WINDOWS_PER_CHUNK
    )
    component_id = coalesce("component", "id")
    return skew_join(
        skew_join(df, neighbour_counts, ["digest"], "left"), components, ["id"], "left"
    ).select(
        col("id").alias("vec_id"),
        (coalesce("reach", "copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def passes_needed(vectors: int, threshold: float, window: int, miss_rate: float) -> int:
    """Return the number of passes needed to miss a pair at `threshold` with probability at most `miss_rate`.

    A pair is compared whenever it shares a bucket prefix, which has at most log2(vectors / window) bits.
    """
    if vectors <= window:
        return 1
    collision_probability = (1 - acos(threshold) / pi) ** log2(vectors / window)
    return ceil(log(miss_rate) / log(1 - collision_probability))


def _count_prefix_bits(vectors: int, window: int) -> int:
    """Return the bucket prefix length in bits. Rounding up would need more passes than `passes_needed` gives."""
    return max(vectors // window, 1).bit_length() - 1


def _find_links(
    points: DataFrame,
    threshold: float,
    window: int,
    passes: int,
    prefix_bits: int,
    seed: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Return links with the same connectivity as the verified pairs, and the points of each dense bucket, or None.

    Only keys are sorted; sketches are joined afterwards.
    """
    sketch_schema = struct(keys=ArrayType(LONG), sketch=BINARY, blur=FloatType())
    sketches = with_kernel_columns(
        points, partial(_compute_sketches, passes, seed), ["vector"], sketch_schema
    ).drop("vector")
    sketches = materialize(sketches, "sketches")
    pass_keys = sketches.select(
        "scope", "point", posexplode("keys").alias("pass", "key")
    )
    ranked, _ = add_row_numbers(pass_keys, ["pass", "scope", "key", "point"], "rank")
    ranked = ranked.withColumn("prefix", shiftright("key", _KEY_BITS - prefix_bits))
    bucket_cols = ["pass", "scope", "prefix"]
    buckets = ranked.groupBy(*bucket_cols).agg(
        F.min("rank").alias("run"), count("*").alias("size")
    )
    buckets = materialize(buckets.filter(col("size") > window), "runs")
    ranked = skew_join(ranked, buckets, bucket_cols, "left")
    is_dense = col("size") > window * _WINDOWS_PER_CHUNK
    # Each row is compared with the following rows, up to `last_rank`.
    last_rank = greatest(
        col("rank") + window, when(~is_dense, col("run") + col("size") - 1)
    )
    # Tiles are split by rank, so duplicate keys cannot skew them. Rows whose range extends into the next tile
    # are replicated there.
    tile_ids = array_distinct(
        array(
            *(
                floor(rank / (window * _WINDOWS_PER_TILE))
                for rank in (col("rank"), last_rank)
            )
        )
    )
    tiled = ranked.select(
        "scope",
        "point",
        "rank",
        last_rank.alias("last"),
        explode(tile_ids).alias("tile"),
    )

    def scan_tiles(
        positions: DataFrame, payload: DataFrame, kernel: _Scan, schema: StructType
    ) -> DataFrame:
        def scan_tile(tile: pa.Table) -> pa.Table:
            return kernel(tile.sort_by("rank"), threshold)

        return (
            skew_join(positions, payload, ["scope", "point"])
            .groupBy("scope", "tile")
            .applyInArrow(scan_tile, schema)
        )

    results = materialize(
        scan_tiles(
            tiled, sketches.drop("keys"), _scan_sketches, struct(_LINK, _TILE_POSITION)
        ),
        "findings",
    )
    ambiguous = materialize(results.select(*_TILE_POSITION.names).dropna(), "doubts")
    links = (
        results.select(*_LINK.names)
        .dropna()
        .union(scan_tiles(ambiguous, points, _scan_vectors, _LINK))
    )
    return links, (
        None
        if buckets.filter(is_dense).isEmpty()
        else ranked.filter(is_dense).select("scope", "run", "point")
    )


def _search_dense_buckets(
    buckets: DataFrame,
    points: DataFrame,
    components: DataFrame,
    threshold: float,
    chunk_rows: int,
) -> DataFrame:
    """Return links between the `components` that are connected by any similar pair within a dense bucket.

    A bucket's largest component is its core. Pairs within the core are already connected, so they are skipped.
    If a scope's dense buckets overlap enough to make it cheaper, they are pooled and compared once.
    """
    labelled = skew_join(points, components, ["id"], "left")
    labelled = labelled.select(
        "scope", "point", coalesce("component", "id").alias("component")
    )
    buckets = buckets.union(buckets.withColumn("run", lit(_POOL)).distinct())
    members = materialize(skew_join(buckets, labelled, ["scope", "point"]), "crowds")
    bucket_cols = ["scope", "run"]
    is_pool = col("run") == _POOL
    component_sizes = members.groupBy(*bucket_cols, "component").count()
    bucket_sizes = component_sizes.groupBy(*bucket_cols).agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.max("count").alias("core_rows"),
        (F.sum("count") - F.max("count")).alias("outer_rows"),
    )
    bucket_sizes = materialize(bucket_sizes, "sizes")
    cost = col("outer_rows").cast("double") * (col("outer_rows") / 2 + col("core_rows"))
    strategies = bucket_sizes.groupBy("scope").agg(
        (F.sum(when(is_pool, cost)) <= F.sum(when(~is_pool, cost))).alias("pooled")
    )
    selected = skew_join(bucket_sizes, strategies, ["scope"]).filter(
        is_pool == col("pooled")
    )
    chunk_counts = (
        F.ceil(col(f"{part}_rows") / chunk_rows).alias(f"{part}_pieces")
        for part in ("outer", "core")
    )
    members = skew_join(
        members, selected.select(*bucket_cols, "largest", *chunk_counts), bucket_cols
    )
    members = skew_join(
        members, points.select("scope", "point", "vector"), ["scope", "point"]
    )
    tiled = _assign_chunk_pairs(
        members.withColumn("core", col("component") == col("largest")), col("point")
    )
    tile_cols = [*bucket_cols, "low", "high"]

    def link_tile(table: pa.Table) -> pa.Table:
        return _link_tile(table, threshold)

    return (
        tiled.select(*tile_cols, "piece", "component", "vector")
        .groupBy(*tile_cols)
        .applyInArrow(link_tile, _LINK)
    )


def _count_neighbours(
    members: DataFrame, threshold: float, chunk_rows: int
) -> DataFrame:
    """For each `digest`, count as `reach` the rows of its component within the threshold, including its own.

    A component's core holds the vectors within half the threshold angle of its centroid, which all link with
    each other. Only pairs with a vector outside the core are compared, in tiles of two chunks.
    """
    near_centroid = (
        _cosine_similarity(_scale_by_max_abs(col("vector")), col("centre"))
        >= cos(acos(threshold) / 2) + 1e-9
    )
    members = skew_join(members, _compute_centroids(members), ["component"])
    members = materialize(
        members.withColumn("core", coalesce(near_centroid, lit(False))).drop("centre"),
        "members",
    )
    component_stats = members.groupBy("component", "scope").agg(
        F.ceil(count_if(~col("core")) / chunk_rows).alias("outer_pieces"),
        F.ceil(count_if("core") / chunk_rows).alias("core_pieces"),
        F.sum(when(col("core"), col("copies"))).alias("reach"),
    )
    members = skew_join(members, component_stats, ["component", "scope"])
    tiled = _assign_chunk_pairs(members, xxhash64("digest"))
    tile_cols = ["component", "scope", "low", "high"]

    def count_in_tile(table: pa.Table) -> pa.Table:
        return _count_tile_neighbours(table, threshold)

    tiles = tiled.select(*tile_cols, "piece", "digest", "copies", "vector").groupBy(
        *tile_cols
    )
    partial_counts = tiles.applyInArrow(
        count_in_tile, struct(digest=STRING, reach=LONG)
    )
    partial_counts = partial_counts.union(
        members.filter("core").select("digest", "reach")
    )
    return partial_counts.groupBy("digest").agg(F.sum("reach").alias("reach"))


def _assign_chunk_pairs(members: DataFrame, row_hash: Column) -> DataFrame:
    """Hash each row to a chunk (`piece`) and replicate it per chunk pair (`low`, `high`), except core-core pairs."""
    n_outer = col("outer_pieces")
    chunk_id = when(
        col("core"), n_outer + pmod(row_hash, col("core_pieces"))
    ).otherwise(pmod(row_hash, n_outer))
    partner_ids = sequence(
        lit(0), when(col("core"), n_outer).otherwise(n_outer + col("core_pieces")) - 1
    )
    replicated = (
        members.filter(n_outer > 0)
        .withColumn("piece", chunk_id)
        .withColumn("partner", explode(partner_ids))
    )
    return replicated.withColumns(
        {"low": least("piece", "partner"), "high": greatest("piece", "partner")}
    )


def _scale_by_max_abs(vector: Column) -> Column:
    """Scale a vector to a maximum absolute value of 1, in double precision, so that squaring cannot overflow."""
    max_abs = array_max(transform(vector, lambda value: F.abs(value.cast("double"))))
    return zip_with(
        vector, array_repeat(max_abs, size(vector)), lambda value, scale: value / scale
    )


def _cosine_similarity(left: Column, right: Column) -> Column:
    def dot(u: Column, v: Column) -> Column:
        return aggregate(
            zip_with(u, v, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
        )

    return try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))


def _compute_centroids(members: DataFrame) -> DataFrame:
    values = members.select(
        "component", posexplode(_scale_by_max_abs(col("vector"))).alias("axis", "value")
    )
    means = values.groupBy("component", "axis").agg(avg("value").alias("value"))
    centroid = sort_array(collect_list(F.struct("axis", "value")))["value"]
    return materialize(
        means.groupBy("component").agg(centroid.alias("centre")), "centres"
    )


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _normalise_rows(
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_sketches(passes: int, seed: int, vectors: pa.Array) -> tuple:
    """Return each vector's sort key for every pass, its int8 sketch and its quantisation error."""
    keys = np.empty((len(vectors), passes), np.int64)
    dims = pc.list_value_length(vectors).to_numpy()
    sketches = np.empty(len(vectors), object)
    errors = np.empty(len(vectors), np.float32)
    for dim in np.unique(dims):
        rows = (dims == dim).nonzero()[0]
        unit_vectors = _to_unit_matrix(vectors.take(rows))
        rng = np.random.default_rng([seed, dim])
        for pass_index in range(passes):
            keys[rows, pass_index] = (
                unit_vectors @ rng.normal(size=(dim, _KEY_BITS)) > 0
            ) @ 2 ** np.arange(_KEY_BITS)
        quantised = np.rint(
            127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
        ).astype(np.int8)
        sketches[rows] = np.array([row.tobytes() for row in quantised], object)
        errors[rows] = (
            np.linalg.norm(unit_vectors - _normalise_rows(quantised), axis=1)
            + _ROUNDING_TOLERANCE
        )
    return (
        to_list_array(passes * np.arange(len(vectors) + 1), keys.ravel()),
        sketches,
        errors,
    )


def _find_similar_pairs(
    tile: pa.Table, unit_vectors: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs at or above `min_cosine`, as a (2, n) array of row indices, and their cosines."""
    ends = np.searchsorted(tile["rank"].to_numpy(), tile["last"].to_numpy(), "right")
    pairs, cosines = [], []
    for start in range(0, len(unit_vectors), _BLOCK_ROWS):
        stops = ends[start : start + _BLOCK_ROWS, None]
        block = (
            unit_vectors[start : start + _BLOCK_ROWS]
            @ unit_vectors[start : stops.max()].T
        )
        is_similar = np.triu(
            (block >= min_cosine) & (np.arange(start, stops.max()) < stops), 1
        )
        pairs.append(start + np.stack(is_similar.nonzero()))
        cosines.append(block[is_similar])
    return np.hstack(pairs), np.concatenate(cosines)


def _min_connected_ids(ids: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return the minimum ID in each row's connected component, using the row index `pairs` as edges."""
    unique_ids, vertices = np.unique(ids, return_inverse=True)
    return unique_ids[union_find(len(unique_ids), *vertices[pairs])][vertices]


def _build_links(ids: np.ndarray, min_ids: np.ndarray) -> pa.Table:
    return pa.table({"src": ids[ids != min_ids], "dst": min_ids[ids != min_ids]})


def _scan_sketches(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the links confirmed by sketches, and the tile positions of rows that need full-vector verification."""
    ids = tile["id"].to_numpy()
    errors = tile["blur"].to_numpy().astype(np.float64)
    radius = sqrt(2 - 2 * threshold)
    unit_vectors = _normalise_rows(
        np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.int8).reshape(
            len(tile), -1
        )
    )
    pairs, cosines = _find_similar_pairs(
        tile, unit_vectors, 1 - (radius + 2 * errors.max()) ** 2 / 2
    )
    excess = np.sqrt(np.maximum(2 - 2 * cosines, 0)) - radius
    error_bound = errors[pairs].sum(axis=0)
    min_ids = _min_connected_ids(ids, pairs[:, excess <= -error_bound])
    ambiguous = np.unique(
        pairs[:, (excess <= error_bound) & (min_ids[pairs[0]] != min_ids[pairs[1]])]
    )
    return pa.concat_tables(
        [_build_links(ids, min_ids), tile.select(_TILE_POSITION.names).take(ambiguous)],
        promote_options="default",
    )


def _scan_vectors(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each full vector with the following ones, up to its `last` rank, and return the links."""
    ids = tile["id"].to_numpy()
    pairs, _ = _find_similar_pairs(tile, _to_unit_matrix(tile["vector"]), threshold)
    return _build_links(ids, _min_connected_ids(ids, pairs))


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    ids = tile["component"].to_numpy()
    unit_vectors = _to_unit_matrix(tile["vector"])
    left, right = (
        np.flatnonzero(tile["piece"].to_numpy() == tile[side].to_numpy())
        for side in ("low", "high")
    )
    rows, columns = (
        (unit_vectors[left] @ unit_vectors[right].T >= threshold)
        & (ids[left, None] != ids[right])
    ).nonzero()
    return _build_links(
        ids, _min_connected_ids(ids, np.stack([left[rows], right[columns]]))
    )


def _count_tile_neighbours(tile: pa.Table, threshold: float) -> pa.Table:
    left, right = (
        tile.filter(pc.equal(tile["piece"], tile[side])) for side in ("low", "high")
    )
    counts = [np.zeros(len(side), np.int64) for side in (left, right)]
    if len(left) and len(right):
        adjacency = (
            _to_unit_matrix(left["vector"]) @ _to_unit_matrix(right["vector"]).T
            >= threshold
        )
        counts[0] = adjacency @ right["copies"].to_numpy()
        if tile["low"][0] != tile["high"][0]:
            counts[1] = left["copies"].to_numpy() @ adjacency
    return pa.table(
        {
            "digest": pa.concat_tables([left, right])["digest"],
            "reach": np.concatenate(counts),
        }
    )
