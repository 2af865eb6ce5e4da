import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from footfall.llm import quality, queries
from footfall.llm.isolation import IsolationForest
from tests.llm import corpora
from tests.llm.corpora import split_words

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id bigint, quality int"


def base_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_edge_case_statistics_match_python_reference(spark):
    docs_df = corpora.edge_case_df(spark).withColumn("n_words", F.lit("x"))
    rows = quality.compute_rule_statistics(docs_df).collect()
    corpora.assert_same_documents(rows, corpora.edge_case_documents())
    for row in rows:
        assert tuple(row[name] for name in BASE_COLUMNS) == base_statistics(row.text)


def test_report_matches_python_reference(spark, corpus_dir, corpus):
    rows = queries.quality_verdicts(spark, corpus_dir).collect()
    expected = {
        doc["doc_id"]: base_statistics(doc["text"]) for doc in corpus["documents"]
    }
    assert {
        row.doc_id: tuple(row[name] for name in BASE_COLUMNS) for row in rows
    } == expected
    assert not any(row.kept and row.base_failed for row in rows)


def test_isolation_forest_separates_held_out_labels(spark, samples):
    docs_df = queries.read_corpus(spark, f"{samples}/sf0.1", "documents")
    labels_df = queries.read_corpus(spark, f"{samples}/sf0.1", "labels")
    stats_df = quality.compute_rule_statistics(docs_df)
    is_held_out = F.col("doc_id") % 2 == 1
    model = quality.fit_quality_model(stats_df, labels_df.where(~is_held_out))
    predictions_df = quality.predict_quality(stats_df, model).join(
        labels_df.where(is_held_out), "doc_id"
    )
    by_label = predictions_df.where("not base_failed").groupBy("quality")
    retention_rates = dict(by_label.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.05


def test_quality_filter_matches_report(spark, corpus_dir):
    docs_df = queries.read_corpus(spark, corpus_dir, "documents")
    filtered_df = quality.drop_low_quality(
        docs_df, queries.read_corpus(spark, corpus_dir, "labels")
    )
    expected_df = queries.quality_verdicts(spark, corpus_dir).where("kept")
    assert sorted(filtered_df.select("doc_id").collect()) == sorted(
        expected_df.select("doc_id").collect()
    )


def test_applies_only_base_rules_without_usable_labels(spark):
    expected = [
        doc for doc in corpora.edge_case_documents() if not base_statistics(doc[1])[-1]
    ]
    for labels in ([], [(6, 1), (6, 0), (7, None), (None, 0)]):
        labels_df = spark.createDataFrame(labels, LABELS_SCHEMA)
        filtered_df = quality.drop_low_quality(corpora.edge_case_df(spark), labels_df)
        corpora.assert_same_documents(filtered_df.collect(), expected)


def test_outliers_have_higher_anomaly_scores():
    points = np.random.default_rng(0).normal(size=(1000, 3))
    forest = IsolationForest.fit(
        points, np.ones(1000, bool), trees=50, tree_rows=128, seed=1
    )
    inlier_score, outlier_score = forest.score(np.array([[0, 0, 0], [6, -6, 6]]))
    assert inlier_score < 0.5 < 0.65 < outlier_score
