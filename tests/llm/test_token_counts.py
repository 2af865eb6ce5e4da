import pyarrow as pa
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from footfall.llm import queries, token_counts
from footfall.storage import materialize
from tests.llm import corpora
from tests.llm.test_bpe import FRAGMENTS, tricky_text

EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"
fragment_strategy = strategies.sampled_from(FRAGMENTS)
long_text_strategy = strategies.lists(fragment_strategy, min_size=80, max_size=200).map(
    "".join
)
edit_strategy = strategies.tuples(
    strategies.integers(0, 90), strategies.integers(0, 12), tricky_text
)


def count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def edits_column(*edits):
    return F.array(*(F.struct(*map(F.lit, edit)) for edit in edits)).cast(EDITS_TYPE)


@settings(max_examples=300, deadline=None)
@given(
    long_text_strategy | tricky_text,
    strategies.lists(strategies.lists(edit_strategy, max_size=3), max_size=4),
    strategies.integers(1, 4),
)
def test_counts_stay_exact_through_successive_edits(
    vocabulary, tokenizer, text, edit_rounds, pretokens
):
    trees = token_counts.count_batch(vocabulary, pa.array([text]), pretokens)[
        "count_tree"
    ]
    for edit_specs in edit_rounds:
        edits, expected, offset = [], "", 0
        for skip, length, replacement in edit_specs:
            start = offset + skip
            edits.append(
                {"start": start, "end": start + length, "replacement": replacement}
            )
            expected += text[offset : offset + skip] + replacement
            offset += skip + length
        batch = pa.array([text]), trees, pa.array([edits])
        edited = token_counts.edit_batch(vocabulary, *batch, pretokens)
        text = expected + text[offset:]
        trees = edited["count_tree"]
        assert edited["text"].to_pylist() == [text]
        assert edited["n_tokens"].to_pylist() == [count(tokenizer, text)]


def test_materialized_trees_update_incrementally_on_edge_case_rows(spark, tokenizer):
    counts_df = materialize(token_counts.count_tokens(corpora.edge_case_df(spark)))
    corpora.assert_same_documents(counts_df.collect(), corpora.edge_case_documents())
    edits = edits_column(
        (700_000, 700_004, None), (-5, 1, "Ünder "), (None, 3, "x"), (0, 2, "!")
    )
    with_edits_df = counts_df.withColumns(
        {"before": F.coalesce("text", F.lit("")), "edits": edits}
    )
    for row in token_counts.apply_edits(with_edits_df).collect():
        assert row.text == "Ünder !" + row.before[2:700_000] + row.before[700_004:]
        assert row.n_tokens == count(tokenizer, row.text)
        assert row.doc_id != -8 or row.n_chars_encoded < 1500


def test_rebuilds_missing_or_stale_tree(spark, tokenizer):
    counts_df = token_counts.count_tokens(
        spark.createDataFrame([("short",)], "text string")
    )
    text = corpora.generate_text("rewritten", 200)
    stale_df = counts_df.withColumns(
        {"text": F.lit(text), "edits": F.lit(None).cast(EDITS_TYPE)}
    )
    for df in (stale_df, stale_df.withColumn("count_tree", F.lit(None).cast("binary"))):
        assert token_counts.apply_edits(df).first().n_tokens == count(tokenizer, text)
    assert token_counts.count_tokens(corpora.empty_df(spark)).collect() == []
