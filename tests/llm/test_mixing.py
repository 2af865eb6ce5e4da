from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.llm import mixing, queries
from footfall.session import settings
from tests.helpers import LARGE_DATA_SETTINGS
from tests.llm import corpora

SCHEDULE_SCHEMA = "source string, weights array<double>"


def expected_targets(sizes):
    """Allocate a 150% budget by cyclic weights 3, 1, 2, iteratively capping sources at 2x their size."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            s: budget * weight / sum(weights.values()) for s, weight in weights.items()
        }
        if not (
            over_cap := [
                source
                for source in allocations
                if allocations[source] > 2 * sizes[source]
            ]
        ):
            return targets | allocations
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_matches_targets(doc_plan_pairs):
    """Assert that the `((text, source), plan_row)` pairs meet the expected per-source targets."""
    sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    for (text, source), row in doc_plan_pairs:
        assert row.size == len(corpora.split_words(text))
        assert row.taken in (0, row.size, 2 * row.size)
        sizes[source] += row.size
        sampled_words[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    targets = expected_targets(sizes)
    for (_, source), row in doc_plan_pairs:
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_words[source] - targets[source]) <= max_doc_sizes[source] / 2


def test_report_meets_targets(spark, corpus_dir, corpus):
    rows_by_id = {
        row.doc_id: row for row in queries.curriculum_mix(spark, corpus_dir).collect()
    }
    assert len(rows_by_id) == len(corpus["documents"])
    docs = corpus["documents"]
    assert_matches_targets(
        [((doc["text"], doc["source"]), rows_by_id[doc["doc_id"]]) for doc in docs]
    )


def test_report_steps_match_document_positions_in_mix(spark, tmp_path):
    rows = [(n, "w " * (n % 7), ("a", "b", "c", None)[n % 4]) for n in range(90)]
    docs_df = spark.createDataFrame(rows, corpora.DOCUMENTS_SCHEMA)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    mixed_docs = mixing.mix_documents(
        docs_df, mixing.build_cyclic_schedule(docs_df, queries.CURRICULUM)
    ).collect()
    with settings(spark, LARGE_DATA_SETTINGS):
        report = queries.curriculum_mix(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in report) == list(range(90))
    for row in report:
        steps = [
            step for step, doc in enumerate(mixed_docs) if doc.doc_id == row.doc_id
        ]
        assert row.first_step == min(steps, default=None)
        assert row.last_step == max(steps, default=None)
        assert row.taken == len(steps) * row.size


def test_edge_case_rows_meet_targets_regardless_of_partitioning(
    spark, without_broadcasts
):
    def collect_plan(df):
        return mixing.plan_mix(
            df, mixing.build_cyclic_schedule(df, queries.CURRICULUM)
        ).collect()

    docs_df = corpora.edge_case_df(spark).withColumn("size", F.lit("x"))
    rows = collect_plan(docs_df)
    corpora.assert_same_documents(rows, corpora.edge_case_documents())
    assert_matches_targets([((row.text, row.source), row) for row in rows])
    assert sorted(map(str, collect_plan(docs_df.repartition(7)))) == sorted(
        map(str, rows)
    )


def test_mix_order_follows_schedule(spark):
    source_names = F.lit(["rising", "falling", "middle", "unscheduled"])
    source_col = source_names[F.col("id") % 4].alias("source")
    docs_df = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("w").alias("text"), source_col
    )
    schedule = [
        ("rising", [0.0, 0.0, 1.0]),
        ("falling", [1.0, 0.0, 0.0]),
        ("middle", [0.0, 1.0, 0.0]),
    ]
    mixed_df = mixing.mix_documents(
        docs_df, spark.createDataFrame(schedule, SCHEDULE_SCHEMA), budget_share=0.8
    )
    source_order = [row.source for row in mixed_df.collect()]
    assert [
        Counter(source_order[i : i + 800]) for i in range(0, len(source_order), 800)
    ] == [
        {"falling": 600, "middle": 200},
        {"falling": 200, "middle": 600},
        {"middle": 600, "rising": 200},
        {"middle": 200, "rising": 600},
    ]


def test_rejects_negative_weights(spark):
    schedule_df = spark.createDataFrame([("a", [1.0, -1.0])], SCHEDULE_SCHEMA)
    with pytest.raises(Exception, match="not negative"):
        mixing.plan_mix(corpora.edge_case_df(spark), schedule_df)


def test_samples_nothing_from_tables_without_words(spark):
    for docs in ([], [(1, None, "a"), (2, "", None)]):
        docs_df = spark.createDataFrame(docs, corpora.DOCUMENTS_SCHEMA)
        rows = mixing.plan_mix(
            docs_df, mixing.build_cyclic_schedule(docs_df, queries.CURRICULUM)
        ).collect()
        assert [(row.target, row.taken, row.positions) for row in rows] == [
            (0, 0, [])
        ] * len(docs)
