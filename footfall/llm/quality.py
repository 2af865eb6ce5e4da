"""Document quality filtering using two fixed rules and an isolation forest on text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import text
from footfall.llm.isolation import IsolationForest
from footfall.llm.rows import hash_sample, sanitize_text
from footfall.llm.tasks import with_computed_columns
from footfall.storage import staged

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)

_SYMBOLS = b"#*$%&|<>"
# ASCII punctuation that is uncommon in prose.
_MARKS = _SYMBOLS + b"!+/=@[\\]^_`{}~"
_SCORE_STEPS = 1000
_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in STATISTICS)


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly score threshold above which documents are rejected."""

    forest: IsolationForest
    threshold: float


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns, computed over the full `text`, and a `base_failed` flag.

    - `word_chars`: code points in words. `n_symbols`: characters in `#*$%&|<>`.
    - `n_lines`: non-blank lines. `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.
    - `n_capitals`: uppercase ASCII letters. `n_marks`: punctuation that is uncommon in prose.
    - `base_failed`: the text has fewer than 50 words, or over half are in repeated trigrams.

    Null or empty text gets zero counts and fails. Rows are processed independently, including
    duplicates. Existing columns with these names are replaced; all others are preserved.
    """
    stats_df = with_computed_columns(
        docs, _compute_text_statistics, [sanitize_text()], _STATISTICS_SCHEMA
    )
    return stats_df.withColumn("base_failed", _fails_any_rule())


def fit_quality_model(
    stats_df: DataFrame,
    labels_df: DataFrame,
    max_samples: int = 20_000,
    num_trees: int = 100,
    samples_per_tree: int = 256,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the labelled rows from `compute_rule_statistics` that pass the fixed rules.

    `labels_df` has `doc_id` and `quality` (1 for good, 0 for bad). Null labels are ignored, and
    conflicting labels resolve to good. The forest is trained on a hash-based sample of at most
    `max_samples` rows. The threshold minimizes misclassifications over all labelled rows, not just
    the sample. If either class is missing, it cannot be tuned and the forest rejects no documents.
    """
    labels_by_doc = labels_df.where(F.col("quality").isNotNull()).groupBy("doc_id")
    passed_df = stats_df.where(~F.col("base_failed")).select("doc_id", *STATISTICS)
    resolved_labels_df = labels_by_doc.agg((F.max("quality") > 0).alias("good"))
    with staged(
        passed_df.join(resolved_labels_df.hint("merge"), "doc_id")
    ) as labelled_df:
        hash_col = F.xxhash64("doc_id", *STATISTICS, F.lit(seed))
        sample = hash_sample(
            labelled_df, hash_col, max_samples, labelled_df.count()
        ).toArrow()
        features = _features({name: sample[name].to_numpy() for name in STATISTICS})
        forest = IsolationForest.fit(
            features, sample["good"].to_numpy(), num_trees, samples_per_tree, seed
        )
        score_bin = F.ceil(F.col("anomaly") * _SCORE_STEPS).alias("step")
        histogram_df = (
            _with_anomaly_score(labelled_df, forest).groupBy(score_bin, "good").count()
        )
        return QualityModel(forest, _find_best_threshold(histogram_df.collect()))


def predict_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add the `anomaly` score and a `kept` flag for rows that pass the rules and the threshold."""
    return _with_anomaly_score(stats_df, model.forest).withColumn(
        "kept", _passes_quality_filter(model)
    )


def drop_low_quality(docs: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Fit a quality model on `docs` and return the rows that pass, with columns unchanged."""
    model = fit_quality_model(
        compute_rule_statistics(docs.select("doc_id", "text")), labels_df
    )

    def compute_stats_and_score(texts: pa.Array) -> dict:
        counts = _compute_text_statistics(texts)
        return counts | {"anomaly": model.forest.score(_features(counts))}

    # Fuse both steps into one kernel so each task needs only one Python worker.
    packed_df = docs.select(F.struct("*").alias("row"), "text")
    scored_df = with_computed_columns(
        packed_df,
        compute_stats_and_score,
        [sanitize_text()],
        f"{_STATISTICS_SCHEMA}, anomaly double",
    )
    return scored_df.where(_passes_quality_filter(model)).select("row.*")


def _fails_any_rule() -> Column:
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _passes_quality_filter(model: QualityModel) -> Column:
    return ~_fails_any_rule() & (F.col("anomaly") <= model.threshold)


def _features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Convert counts to length-normalized features with roughly unit range."""

    def ratio(numerator: str, denominator: str) -> np.ndarray:
        return counts[numerator] / np.maximum(counts[denominator], 1)

    ratios = [
        np.log1p(ratio("word_chars", "n_words")),
        np.sqrt(ratio("n_symbols", "n_words")),
        np.sqrt(ratio("n_marks", "n_words")),
        ratio("n_capitals", "word_chars"),
        ratio("n_dup_lines", "n_lines"),
        ratio("n_repeat_words", "n_words"),
    ]
    return np.column_stack(ratios)


def _with_anomaly_score(stats_df: DataFrame, forest: IsolationForest) -> DataFrame:
    def score_batch(rows: pa.Array) -> dict:
        columns = rows.flatten().to_numpy().reshape(len(rows), -1).T
        return {"anomaly": forest.score(_features(dict(zip(STATISTICS, columns))))}

    return with_computed_columns(
        stats_df, score_batch, [F.array(*STATISTICS)], "anomaly double", 1 << 14
    )


def _find_best_threshold(histogram: list[tuple[int, bool, int]]) -> float:
    """Return the threshold with the fewest misclassifications, taking the middle one on ties."""
    bad_counts, good_counts = counts = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for score_bin, is_good, count in histogram:
        counts[int(is_good), score_bin] = count
    if not (bad_counts.any() and good_counts.any()):
        return 1.0
    errors = np.cumsum(bad_counts) + good_counts.sum() - np.cumsum(good_counts)
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)


def _compute_text_statistics(texts: pa.Array) -> dict:
    words = text.Words(texts)
    data = words.data
    offsets = words.starts[words.firsts]

    def count_characters(characters: bytes) -> np.ndarray:
        return text.count_true_per_segment(
            np.isin(np.arange(256), list(characters)).take(data), offsets
        )

    n_words = np.diff(words.firsts)
    n_code_points = np.diff(offsets) - text.count_true_per_segment(
        text.is_continuation(data), offsets
    )
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": n_words,
        "word_chars": n_code_points - n_words,
        "n_symbols": count_characters(_SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": text.count_true_per_segment(
            _mark_repeated_trigrams(words), words.firsts
        ),
        "n_lines": n_lines,
        "n_capitals": text.count_true_per_segment(
            (data >= ord("A")) & (data <= ord("Z")), offsets
        ),
        "n_marks": count_characters(_MARKS),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    data, offsets = text.flatten_with_newlines(texts)
    line_starts = np.concatenate([[0], np.flatnonzero(data == ord("\n")) + 1])
    line_ids, distinct_lines = text.numbered(text.to_binary_array(data, line_starts))
    is_non_blank = ~np.logical_and.reduceat(text.is_whitespace(data), line_starts[:-1])
    doc_indices = text.offsets_to_segment_ids(np.searchsorted(line_starts, offsets))[
        is_non_blank
    ]
    distinct_line_docs = np.unique(
        doc_indices * len(distinct_lines) + line_ids[is_non_blank]
    ) // len(distinct_lines)
    return np.bincount(doc_indices, minlength=len(texts)), np.bincount(
        distinct_line_docs, minlength=len(texts)
    )


def _mark_repeated_trigrams(words: text.Words) -> np.ndarray:
    word_ids, vocab = words.ids()
    starts = np.flatnonzero(words.remaining() >= 3)
    doc_indices = text.offsets_to_segment_ids(words.firsts)[starts]
    vocab_size = len(vocab)
    bigram_ids, _ = text.numbered(
        (doc_indices * vocab_size + word_ids[starts]) * vocab_size
        + word_ids[starts + 1]
    )
    is_repeated_bigram = np.bincount(bigram_ids)[bigram_ids] > 1
    starts = starts[is_repeated_bigram]
    trigram_ids, _ = text.numbered(
        bigram_ids[is_repeated_bigram] * vocab_size + word_ids[starts + 2]
    )
    starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    repeat_mask = np.zeros(len(words), bool)
    repeat_mask[np.concatenate([starts, starts + 1, starts + 2])] = True
    return repeat_mask
