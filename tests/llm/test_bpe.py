import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from footfall.llm import bpe, queries
from footfall.llm.vocabulary import Trie
from tests.llm import corpora

FRAGMENTS = [*"aSé7²' \t\n\r\x1c\x85 　!<|>語\U0001f600́", "<|endoftext|>"]
FRAGMENTS += [
    "'s",
    "'t",
    "'re",
    "'ve",
    "'m",
    "'ll",
    "'d",
    "l",
    "e",
    "the",
    "aaa",
    "  ",
    "===",
]
tricky_text = strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=60).map(
    "".join
)


@settings(max_examples=400, deadline=None)
@given(strategies.lists(tricky_text | strategies.text(), min_size=1, max_size=5))
def test_batch_encoding_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    ids = bpe.encode_batch(vocabulary, pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert bpe.decode_batch(vocabulary, ids).to_pylist() == texts


def test_consecutive_token_pairs_match_reference_tokenizer(vocabulary, tokenizer):
    texts = tokenizer.decode_batch([[token, token + 1] for token in range(50_255)])
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert bpe.encode_batch(vocabulary, pa.array(texts)).to_pylist() == expected


def test_trie_has_one_node_per_distinct_prefix():
    words = [b"then", b"the", b"a", b"them", b"to", b"an"]
    trie = Trie(pa.array(words))
    assert bytes(trie.labels) == b"anthemno"
    assert trie.depths[trie.ends].tolist() == [len(word) for word in words]


def test_report_matches_reference_tokenizer(spark, corpus_dir, corpus, tokenizer):
    expected = {}
    for doc in corpus["documents"]:
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected[doc["doc_id"]] = (len(ids), *map(corpora.sha256, hash_inputs))
    rows = queries.run_token_round_trip(spark, corpus_dir).collect()
    assert {row.doc_id: row[1:] for row in rows} == expected


def test_round_trip_preserves_edge_case_rows(spark, tokenizer):
    docs_df = corpora.edge_case_df(spark).withColumn("token_ids", F.lit(0))
    rows = bpe.decode(bpe.encode(docs_df)).collect()
    corpora.assert_same_documents(rows, corpora.edge_case_documents())
    for row in rows:
        assert (
            row.token_ids
            == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")
    assert bpe.round_trip(corpora.empty_df(spark)).collect() == []


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, tokenizer):
    id_lists = [None, [], [64, None, -1, 99_999, 65], [127], [172, 253, 64]]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    )
    for row in bpe.decode(tokens_df).collect():
        non_negative_ids = [
            token for token in row.token_ids or [] if token is not None and token >= 0
        ]
        assert row.decoded == tokenizer.decode(
            non_negative_ids, skip_special_tokens=False
        )


def test_rejects_unsupported_tokenizer():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert json.loads(path.read_text())["normalizer"]
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_tokenizer(str(path))
