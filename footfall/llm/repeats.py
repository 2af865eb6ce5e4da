"""Exact substring deduplication of word sequences across a corpus, with one FM-index per shard.

Querying every shard with every document would be quadratic, so text is partitioned by content.
A window's *anchor* is its minimizer: the n-gram with the smallest hash, where n is a third of the
window length. Identical windows have identical anchors. Adjacent windows that share an anchor form
a *passage*, and passages are sharded by anchor, so a shard sees every occurrence of its windows.
Each shard indexes its passages, queries the index with them, and reports where the matching
statistics for two occurrences reach the window length. Passages whose anchor occurs only once are
skipped, and passages that share an anchor are distinguished by a 64-bit digest.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm import text
from footfall.llm.fm_index import FmIndex
from footfall.llm.rows import (
    join_lookup,
    document_key,
    make_unique_column_name,
    sanitize_text,
)
from footfall.llm.tasks import map_groups, map_slices, with_computed_columns
from footfall.operators.joins import Lookup
from footfall.storage import frees_intermediates, materialize

WINDOW_WORDS = 35
SHARD_PASSAGES = 3000

_LOCATION_SCHEMA = "key struct<id: bigint, hash: bigint>, start int"
_PASSAGES_SCHEMA = (
    f"{_LOCATION_SCHEMA}, length int, anchor bigint, digest bigint, sightings int"
)
_PASSAGE_KEY_COLUMNS = ["anchor", "digest"]
# Fibonacci hashing constant: an odd integer close to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@frees_intermediates
def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_passages: int = SHARD_PASSAGES
) -> DataFrame:
    """Add `repeated_spans`, `n_words`, `n_removed` and `kept_text` to every document.

    A word is removed if it is part of a `window`-word sequence that also occurs at another position
    in the same or any other document. All occurrences are removed. Spans are zero-based, half-open
    `(start, end)` word offsets, and `kept_text` joins the remaining words with single spaces.

    Null or blank text has no words. Duplicate rows count as repeats of each other, and `doc_id` may
    be null or non-unique. Existing columns with these names are replaced; all others are preserved.
    """
    temp_col = make_unique_column_name(docs, "found")
    joined_df = join_lookup(
        docs,
        document_key(),
        _find_repeated_spans(docs, window, shard_passages),
        temp_col,
    )
    spans_df = joined_df.withColumn(
        "repeated_spans", F.coalesce(F.col(temp_col)["spans"], F.array())
    )
    schema = "n_words bigint, n_removed bigint, kept_text string"
    inputs = [sanitize_text(), F.col("repeated_spans")]
    return with_computed_columns(spans_df.drop(temp_col), _remove_spans, inputs, schema)


def _find_repeated_spans(
    docs: DataFrame, window: int, shard_passages: int
) -> DataFrame:
    """Return `(key, spans)` for each document that contains a repeated window."""
    if window < 1:
        raise ValueError(f"a window needs a word at least, not {window}")
    texts = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    candidates_df = _find_candidate_passages(
        texts.withColumn("start", F.lit(0)), window, anchor_words=-(-window // 3)
    )
    candidates_df = _split_skewed_anchors(texts, candidates_df, window, shard_passages)

    # Deduplicate passages so each is read from a single document and indexed only once.
    first_location = F.min(F.struct("key", "start", "length")).alias("one")
    distinct_df = candidates_df.groupBy(_PASSAGE_KEY_COLUMNS).agg(
        first_location, (F.count("*") > 1).alias("copied")
    )
    passages_df = _with_passage_text(
        texts, distinct_df.select("one.*", *_PASSAGE_KEY_COLUMNS, "copied")
    )
    schema = "anchor bigint, digest bigint, since int, until int"
    shards_df = passages_df.select(*_PASSAGE_KEY_COLUMNS, "copied", "text")
    intervals_df = map_groups(
        shards_df, "anchor", partial(_search_shard, window), schema, shard_passages
    )

    start, end = (F.col("start") + F.col(bound) for bound in ("since", "until"))
    occurrences_df = Lookup.of(intervals_df).join_to(
        candidates_df, _PASSAGE_KEY_COLUMNS
    )
    return _merge_intervals(
        occurrences_df.select("key", start.alias("start"), end.alias("end"))
    )


@frees_intermediates
def _find_candidate_passages(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Split `(key, start, text)` into passages and materialize locations with a repeated anchor."""
    passages_df = materialize(
        map_slices(
            texts,
            partial(_split_into_passages, window, anchor_words),
            "text",
            _PASSAGES_SCHEMA,
        )
    )
    anchor_counts_df = passages_df.groupBy("anchor").agg(
        F.sum("sightings").alias("total")
    )
    repeated_anchors = Lookup.of(
        anchor_counts_df.where(F.col("total") > 1).select("anchor")
    )
    return materialize(
        repeated_anchors.join_to(passages_df.drop("sightings"), ["anchor"], "left_semi")
    )


def _split_skewed_anchors(
    texts: DataFrame, cuts: DataFrame, window: int, shard_passages: int
) -> DataFrame:
    """Re-shard by full window where a common phrase anchors more passages than fit in a shard."""
    passage_counts_df = cuts.groupBy("anchor").agg(
        F.count_distinct("digest").alias("passages")
    )
    skewed_anchors = Lookup.of(
        passage_counts_df.where(F.col("passages") > shard_passages).select("anchor")
    )
    if not skewed_anchors.count:
        return cuts
    passages_df = _with_passage_text(
        texts, skewed_anchors.join_to(cuts, ["anchor"]).select("key", "start", "length")
    )
    windows_df = _find_candidate_passages(passages_df, window, anchor_words=window)
    return skewed_anchors.join_to(cuts, ["anchor"], "left_anti").unionByName(windows_df)


def _with_passage_text(texts: DataFrame, cuts: DataFrame) -> DataFrame:
    """Return one row per row of `cuts`, adding `text`: the `length` words starting at `start`."""
    locations = F.collect_list(F.struct(*cuts.drop("key").columns)).alias("cuts")
    locations_by_doc = Lookup.of(cuts.groupBy("key").agg(locations))
    matched_df = Lookup.of(locations_by_doc.table.select("key")).join_to(
        texts, ["key"], "left_semi"
    )
    sources_df = matched_df.dropDuplicates(["key"]).join(
        locations_by_doc.table.hint("merge"), "key"
    )
    inputs = [F.col("text"), F.col("cuts")]
    extracted_df = with_computed_columns(
        sources_df, _read_passages, inputs, "text array<string>"
    )
    passages_df = extracted_df.select("key", F.inline(F.arrays_zip("cuts", "text")))
    return passages_df.select("key", "cuts.*", "text")


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping intervals into a sorted list of spans."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.distinct().withColumn(
        "opens", F.col("start") > prev_max_end
    )
    span_groups = flagged_df.withColumn(
        "span", F.count_if("opens").over(window_spec)
    ).groupBy("key", "span")
    bounds = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    spans_df = span_groups.agg(bounds.alias("bounds"))
    return spans_df.groupBy("key").agg(
        F.array_sort(F.collect_list("bounds")).alias("spans")
    )


def _split_into_passages(window: int, anchor_words: int, batch: pa.RecordBatch) -> dict:
    """Return each passage's location, anchor, digest and anchor occurrence count."""
    words = text.Words(batch["text"])
    window_starts = np.flatnonzero(words.remaining() >= window)
    ngrams_per_window = window - anchor_words + 1
    hashes = _hash_ngrams(words, anchor_words)
    anchor_positions = _find_minimizer_positions(hashes, ngrams_per_window)[
        window_starts
    ]
    anchors = hashes[anchor_positions]
    window_rows = text.offsets_to_segment_ids(words.firsts)[window_starts]

    is_run_start = np.ones(len(window_starts), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (
        window_rows[1:] != window_rows[:-1]
    )
    # Periodic text can keep the same anchor indefinitely, so split long runs into several passages.
    indices = np.arange(len(window_starts))
    first_windows = np.flatnonzero(
        (indices - np.maximum.accumulate(indices * is_run_start)) % ngrams_per_window
        == 0
    )
    end_windows = np.append(first_windows, len(window_starts))[1:]
    occurrence_ids = np.cumsum(np.diff(anchor_positions, prepend=-1) > 0)
    starts = window_starts[first_windows]
    ends = window_starts[end_windows - 1] + window
    passage_rows = window_rows[first_windows]
    return {
        "key": batch["key"].take(passage_rows),
        "start": batch["start"].to_numpy()[passage_rows]
        + starts
        - words.firsts[passage_rows],
        "length": ends - starts,
        "anchor": anchors[first_windows].view(np.int64),
        "digest": words.hashes(starts, ends, xxhash.xxh3_64_intdigest, 0).view(
            np.int64
        ),
        "sightings": occurrence_ids[end_windows - 1]
        - occurrence_ids[first_windows]
        + 1,
    }


def _hash_ngrams(words: text.Words, length: int) -> np.ndarray:
    """Hash the `length`-word n-gram at each position; those that cross a text's end are invalid."""
    word_ids, vocab = words.ids()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab.to_pylist()), np.uint64
    )[word_ids]
    hashes = word_hashes.copy()
    for offset in range(1, length):
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
        hashes[:-offset] += word_hashes[offset:]
    return hashes


def _find_minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of `width` hashes, by their top 32 bits."""
    keys = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while step := min(current_width, width - current_width):
        keys[:-step] = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return (keys & 0xFFFFFFFF).astype(np.int64)


def _read_passages(texts: pa.Array, cuts: pa.ListArray) -> dict:
    words = text.Words(texts)
    locations = cuts.flatten()
    offsets = text.lengths_to_offsets(cuts.value_lengths().to_numpy())
    starts = (
        words.firsts[text.offsets_to_segment_ids(offsets)]
        + locations.field("start").to_numpy()
    )
    passages = pa.array(
        words.runs(starts, starts + locations.field("length").to_numpy()), pa.string()
    )
    return {"text": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), passages)}


def _search_shard(window: int, passages: pa.RecordBatch) -> dict:
    """Build a shard's FM-index and return the passage intervals that occur in it at least twice."""
    words = text.Words(passages["text"])
    symbols = np.insert(words.ids()[0] + 1, words.firsts[1:], 0)
    offsets = words.firsts + np.arange(len(words.firsts))
    passage_indices = text.offsets_to_segment_ids(offsets)
    is_duplicated = passages["copied"].to_numpy(zero_copy_only=False)[passage_indices]
    index = FmIndex(symbols, doubled=is_duplicated)

    match_lengths = index.matching_statistics(symbols, occurrences=2)
    maximal_matches = np.flatnonzero(
        (match_lengths >= window) & (match_lengths >= np.roll(match_lengths, 1))
    )
    starts = maximal_matches - offsets[passage_indices[maximal_matches]]
    key_columns = {
        name: passages[name].take(passage_indices[maximal_matches])
        for name in _PASSAGE_KEY_COLUMNS
    }
    return key_columns | {
        "since": starts,
        "until": starts + match_lengths[maximal_matches],
    }


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> dict:
    words = text.Words(texts)
    flat_spans = spans.flatten()
    doc_starts = np.repeat(words.firsts[:-1], spans.value_lengths().to_numpy())
    start_counts, end_counts = (
        np.bincount(
            doc_starts + flat_spans.field(bound).to_numpy(), minlength=len(words) + 1
        )
        for bound in ("start", "end")
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    byte_lengths = np.diff(words.starts)
    offsets = text.lengths_to_offsets(byte_lengths * keep_mask)[words.firsts]
    space_terminated = text.to_binary_array(
        words.data[np.repeat(keep_mask, byte_lengths)], offsets
    )
    return {
        "n_words": np.diff(words.firsts),
        "n_removed": text.count_true_per_segment(~keep_mask, words.firsts),
        "kept_text": pc.binary_slice(space_terminated, 0, -1).cast(pa.string()),
    }
