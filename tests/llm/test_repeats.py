from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from footfall.llm import queries, repeats
from footfall.llm.fm_index import FmIndex, WaveletTree
from tests.llm import corpora
from tests.llm.corpora import generate_text


def brute_force_deduplicate(texts, window):
    """Map each text to `(n_words, n_removed, kept_text)` by counting all `window`-word n-grams."""
    documents = [corpora.split_words(text) for text in texts]
    ngrams_by_doc = [
        [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in documents
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = {}
    for text, words, ngrams in zip(texts, documents, ngrams_by_doc):
        removed = {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(window)
        }
        kept_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results[text] = (len(words), len(removed), kept_text)
    return results


def assert_matches_brute_force(rows, texts, window):
    expected = brute_force_deduplicate(texts, window)
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        assert (row.n_words, row.n_removed, row.kept_text) == expected[row.text]
        assert sum(end - start for start, end in row.repeated_spans) == row.n_removed


@settings(deadline=None)
@given(
    strategies.lists(
        strategies.text("abc", min_size=1, max_size=20), min_size=1, max_size=6
    ),
    strategies.integers(1, 3),
)
def test_matching_statistics_agree_with_substring_counts(passages, min_occurrences):
    text = "".join(f"{passage} " for passage in passages)
    symbols = np.unique(list(text), return_inverse=True)[1]
    index = FmIndex(symbols, doubled=np.arange(len(text)) <= len(passages[0]))
    counted_passages = [passages[0], *passages]
    counts = Counter(
        p[i:j] for p in counted_passages for j in range(len(p) + 1) for i in range(j)
    )
    expected = [
        max(
            (
                n
                for n in range(1, 21)
                if counts[text[start : start + n]] >= min_occurrences
            ),
            default=0,
        )
        for start in range(len(text))
    ]
    assert index.matching_statistics(symbols, min_occurrences).tolist() == expected


def test_wavelet_tree_rank_is_correct_and_size_is_near_entropy():
    rng = np.random.default_rng(0)
    symbols = np.unique(rng.zipf(1.5, 20_000), return_inverse=True)[1]
    tree = WaveletTree(symbols)
    query_symbols = symbols[:200]
    ends = rng.integers(0, 20_001, (1, 200))
    expected_ranks = [
        (symbols[:end] == symbol).sum() for symbol, end in zip(query_symbols, ends[0])
    ]
    assert tree.rank(query_symbols, ends)[0].tolist() == expected_ranks
    probs = np.bincount(symbols) / len(symbols)
    assert (
        8 * tree.bits.words.nbytes / len(symbols) < 2 - (probs * np.log2(probs)).sum()
    )


def test_report_matches_brute_force(spark, corpus_dir, corpus):
    texts = {doc["doc_id"]: doc["text"] for doc in corpus["documents"]}
    results = brute_force_deduplicate(list(texts.values()), 35)
    expected = {
        i: (*results[t][:2], corpora.sha256(results[t][2])) for i, t in texts.items()
    }
    rows = queries.deduplicate_passages(spark, corpus_dir).collect()
    assert {row.doc_id: row[1:] for row in rows} == expected


def test_handles_edge_case_rows_and_window_boundaries(spark):
    boundary_texts = [
        *(
            f"{generate_text(n, 50)} <{n} {generate_text('long enough', 35)} {n}> {generate_text(-n, 9)}"
            for n in (1, 2)
        ),
        *(
            f"{generate_text(n, 50)} <{n} {generate_text('too short', 34)} {n}>"
            for n in (3, 4)
        ),
        f"{generate_text('own', 40)} between\n{generate_text('own', 40)}",
        "a " * 35,
        "b " * 36,
        "c d e " * 13,
    ]
    docs = corpora.edge_case_documents() + [
        (100 + n, text, None) for n, text in enumerate(boundary_texts)
    ]
    docs_df = corpora.with_conflicting_columns(
        spark.createDataFrame(docs, corpora.DOCUMENTS_SCHEMA)
    )
    rows = repeats.remove_repeats(docs_df.withColumn("n_removed", F.lit("x"))).collect()
    corpora.assert_same_documents(rows, docs)
    assert_matches_brute_force(rows, [text for _, text, _ in docs], 35)


@pytest.mark.parametrize("window, shard_passages", [(9, 20), (2, 3000)])
def test_finds_all_repeated_windows_with_skewed_anchors(
    spark, without_broadcasts, window, shard_passages
):
    rng = Random(window)
    texts = [" ".join(rng.choices("aabc", k=rng.randint(0, 60))) for _ in range(80)]
    texts += [
        f"{generate_text(n, 12)} all rights are reserved here {generate_text(-n, 12)}"
        for n in range(1, 60)
    ]
    docs_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    )
    rows = repeats.remove_repeats(docs_df, window, shard_passages).collect()
    assert_matches_brute_force(rows, texts, window)


def test_empty_table(spark):
    assert repeats.remove_repeats(corpora.empty_df(spark)).collect() == []
