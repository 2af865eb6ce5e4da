"""Near-duplicate detection using 64-bit SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance `d` are split into `d // 2 + 1` segments, at least one
segment differs in at most one bit. Masking that bit makes the segments equal. Each distinct
fingerprint is therefore indexed under its 64 single-bit deletion variants, the index is self-joined
on variant, and each candidate pair's distance is verified (based on Zhang et al., "HmSearch", 2013).
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import text
from footfall.llm.rows import document_key, sanitize_text
from footfall.llm.tasks import map_groups, with_computed_columns
from footfall.operators.graphs import connected_components
from footfall.operators.joins import Lookup
from footfall.storage import frees_intermediates, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_ROWS = 1024

_BITS = 64
_HASH_SEED = 42
_INDEX_ROWS_PER_BATCH = 200_000


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash `fingerprint`: the bits set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. Text shorter than
    `shingle_words` is treated as a single shingle. Null or blank text has fingerprint 0.
    """
    kernel = partial(_compute_fingerprints, shingle_words)
    return with_computed_columns(docs, kernel, [sanitize_text()], "fingerprint bigint")


@frees_intermediates
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for every row, including duplicates.

    `component_id` is the smallest `doc_id` in the row's connected component. Rows with null IDs
    are linked like any other; `component_id` is null only if every ID in the component is null.
    """
    fingerprints_df = with_fingerprints(
        docs.select("doc_id", "text"), shingle_words
    ).drop("text")
    members_df = _with_components(
        materialize(fingerprints_df), max_distance, bucket_rows
    )
    groups_df = members_df.groupBy("component").agg(F.min("doc_id"), F.count("*"))
    duplicate_groups_df = (
        groups_df.toDF("component", "first", "size")
        .where(F.col("size") > 1)
        .drop("size")
    )
    joined_df = Lookup.of(duplicate_groups_df).join_to(
        members_df, ["component"], "left"
    )
    component_id = F.coalesce("first", "doc_id").alias("component_id")
    return joined_df.select("doc_id", "fingerprint", component_id)


@frees_intermediates
def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group, by smallest `doc_id` (nulls last)."""
    keyed_df = docs.select(
        document_key().alias("key"), F.isnull("doc_id").alias("unnamed"), "text"
    )
    fingerprints_df = materialize(
        with_fingerprints(keyed_df, shingle_words).drop("text")
    )
    groups = _with_components(fingerprints_df, max_distance, bucket_rows).groupBy(
        "component"
    )
    canonical_keys_df = groups.agg(
        F.min(F.struct("unnamed", "key"))["key"].alias("key")
    )
    packed_df = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    canonical_df = packed_df.join(canonical_keys_df.hint("merge"), "key", "left_semi")
    return canonical_df.dropDuplicates(["key"]).select("row.*")


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return `(source, target)` edges that span each connected component of near-duplicates.

    `fingerprints_df` must be a materialized table of distinct values. The self-join scans the
    sorted index and merges verified pairs directly into a spanning forest, so the edge count is
    linear in cluster size. No pairs are missed in buckets larger than `bucket_rows`: they are split
    on the bits outside their segment, and any that remain oversized are compared in tiles.
    """
    if not 0 <= max_distance < _BITS // 2:
        raise ValueError(f"the distance must lie between 0 and 31, not {max_distance}")
    segments = np.array_split(np.arange(_BITS), max_distance // 2 + 1)
    variant_masks = [
        _build_bitmask(segment[segment != bit])
        for segment in segments
        for bit in segment
    ]
    index = fingerprints_df.select(
        "fingerprint",
        F.posexplode(_long_array_literal(variant_masks)).alias("bit", "mask"),
    )
    index = index.select("fingerprint", "bit", _signature(F.col("bit")).alias("bucket"))

    index, skewed_df = _split_skewed_buckets(index, bucket_rows)
    if skewed_df is not None:
        refined_df, still_skewed_df = _split_skewed_buckets(
            _refine_index(skewed_df, segments, max_distance), bucket_rows
        )
        index = index.drop("bit").unionByName(refined_df)
        if still_skewed_df is not None:
            index = index.unionByName(_tile_buckets(still_skewed_df))
    verify_pairs = partial(_build_verified_forest, max_distance)
    schema = "source bigint, target bigint"
    index = index.select("bucket", "fingerprint")
    return map_groups(
        index, "bucket", verify_pairs, schema, _INDEX_ROWS_PER_BATCH
    ).distinct()


def _with_components(
    fingerprints_df: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    distinct_df = materialize(fingerprints_df.select("fingerprint").distinct())
    edges_df = materialize(
        find_spanning_edges(
            _repartition_fingerprints(distinct_df), max_distance, bucket_rows
        )
    )
    component_lookup = Lookup.of(connected_components(edges_df)).renamed(
        node="fingerprint"
    )
    members_df = component_lookup.join_to(fingerprints_df, ["fingerprint"], "left")
    return members_df.withColumn("component", F.coalesce("component", "fingerprint"))


def _repartition_fingerprints(fingerprints_df: DataFrame) -> DataFrame:
    """Repartition for full parallelism, as the table is small on disk but about to explode 64x."""
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return fingerprints_df.repartition(num_partitions, "fingerprint")


def _build_bitmask(bit_positions: np.ndarray) -> int:
    return int(np.bitwise_or.reduce(np.int64(1) << bit_positions))


def _long_array_literal(values: list[int]) -> Column:
    return F.lit(np.array(values, np.int64))


def _signature(*within: Column) -> Column:
    """Hash the masked fingerprint. Collisions only add candidates, which are verified later."""
    return F.xxhash64(*within, F.col("fingerprint").bitwiseAND(F.col("mask")))


def _split_skewed_buckets(
    index: DataFrame, bucket_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return entries in small buckets, and those in skewed ones with a `blocks` count (or None)."""
    sizes_df = index.groupBy("bucket").agg(
        F.ceil(F.count("*") / bucket_rows).alias("blocks")
    )
    skewed_buckets = Lookup.of(sizes_df.where(F.col("blocks") > 1))
    if not skewed_buckets.count:
        return index, None
    return skewed_buckets.join_to(
        index, ["bucket"], "left_anti"
    ), skewed_buckets.join_to(index, ["bucket"])


def _refine_index(
    index: DataFrame, segments: list[np.ndarray], max_distance: int
) -> DataFrame:
    """Re-bucket entries on the bits outside their segment.

    The bits are split into `max_distance + 1` parts, so near-duplicates match on at least one.
    """
    masks_by_bit = []
    for segment in segments:
        parts = np.array_split(
            np.setdiff1d(np.arange(_BITS), segment), max_distance + 1
        )
        masks_by_bit += [
            _long_array_literal([_build_bitmask(part) for part in parts])
        ] * len(segment)
    parts = F.posexplode(F.array(*masks_by_bit)[F.col("bit")]).alias("part", "mask")
    sub_bucket = _signature(F.col("bucket"), F.col("part")).alias("bucket")
    return index.select("bucket", "fingerprint", parts).select(
        sub_bucket, "fingerprint"
    )


def _tile_buckets(index: DataFrame) -> DataFrame:
    """Hash-partition each bucket into blocks and create a bucket for each pair of distinct blocks."""
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other_block = F.col("other")
    tile = F.xxhash64(
        "bucket", F.least(block, other_block), F.greatest(block, other_block)
    ).alias("bucket")
    paired_df = index.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return paired_df.where(block != other_block).select(tile, "fingerprint")


def _build_verified_forest(max_distance: int, index: pa.RecordBatch) -> dict:
    """Compare all pairs in each bucket and merge those within `max_distance` using union-find.

    Every edge points to the smallest fingerprint in its tree, regardless of row order. This keeps
    the output deterministic when a task is retried after executor loss.
    """
    buckets = index["bucket"].to_numpy()
    fingerprints = index["fingerprint"].to_numpy()
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    bits = fingerprints.view(np.uint64)
    left, offset = np.arange(len(index)), 0
    while len(left):
        offset += 1
        left = left[left + offset < len(index)]
        left = left[buckets[left] == buckets[left + offset]]
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        roots = _union_components(roots, nodes[matches], nodes[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return {"source": distinct[non_roots], "target": distinct[roots[non_roots]]}


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (is_disjoint := roots[left] != roots[right]).any():
        left_roots = roots[left[is_disjoint]]
        right_roots = roots[right[is_disjoint]]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict:
    words = text.Words(pc.ascii_lower(texts))
    remaining = words.remaining()
    word_counts = np.diff(words.firsts)
    is_shingle_start = remaining >= shingle_words
    is_shingle_start[words.firsts[:-1][word_counts > 0]] = True
    starts = np.flatnonzero(is_shingle_start)
    ends = starts + np.minimum(remaining[starts], shingle_words)
    hashes = words.hashes(starts, ends, xxhash.xxh64_intdigest, _HASH_SEED)

    shingle_offsets = np.searchsorted(starts, words.firsts)
    shingle_counts = np.diff(shingle_offsets)
    non_empty = np.flatnonzero(word_counts)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(_BITS):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, shingle_offsets[non_empty])
        fingerprints[non_empty] |= (2 * bit_counts > shingle_counts[non_empty]).astype(
            np.uint64
        ) << bit
    return {"fingerprint": fingerprints.view(np.int64)}
