import re
from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash

from footfall.llm import queries, simhash
from tests.llm import corpora


def fingerprint(text):
    words = corpora.split_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_distance(fingerprints, max_distance):
    return (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def expected_clusters(docs):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    distinct_fingerprints = {fp for _, fp in fingerprints}
    components = reference_components(
        distinct_fingerprints, pairs_within_distance(distinct_fingerprints, 4)
    )
    return Counter(
        (
            doc_id,
            fp,
            min(
                {i for i, other_fp in fingerprints if other_fp in components[fp]}
                - {None},
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    )


def test_report_matches_brute_force(spark, corpus_dir, corpus):
    rows = queries.find_near_duplicates(spark, corpus_dir).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows)
    actual = Counter(
        (row.doc_id, int(row.fingerprint, 16), row.component_id) for row in rows
    )
    assert actual == expected_clusters(
        [(doc["doc_id"], doc["text"]) for doc in corpus["documents"]]
    )


def test_edge_case_rows_match_brute_force(spark, without_broadcasts):
    rows = simhash.near_duplicate_groups(corpora.edge_case_df(spark)).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    )
    assert actual == expected_clusters(
        [doc[:2] for doc in corpora.edge_case_documents()]
    )


@pytest.mark.parametrize(
    "distance, bucket_rows", [(4, 1024), (4, 8), (1, 8), (7, 1024)]
)
def test_bucket_splitting_preserves_connected_components(spark, distance, bucket_rows):
    rng, fingerprints = Random(distance), set()
    for cluster_id in range(40):
        centre = rng.getrandbits(64)
        for _ in range(5 if cluster_id else 150):
            flipped_bits = rng.sample(
                range(64 if cluster_id else 30), rng.randint(0, distance + 1)
            )
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = {fp - 2**63 for fp in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges = simhash.find_spanning_edges(
        fingerprints_df, distance, bucket_rows
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )
    assert all(target < source for source, target in edges)


def test_deduplication_keeps_one_row_per_group(spark):
    docs = corpora.edge_case_documents()
    duplicates = {(2, "", None), docs[2], docs[10], (None, None, None)}
    deduplicated_rows = simhash.drop_near_duplicates(
        corpora.edge_case_df(spark)
    ).collect()
    corpora.assert_same_documents(deduplicated_rows, list(set(docs) - duplicates))


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(corpora.empty_df(spark)).isEmpty()
