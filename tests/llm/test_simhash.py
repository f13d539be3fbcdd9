"""Tests for SimHash fingerprints, the Gray-order Hamming index and connected components."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from scoreframe.llm import queries
from scoreframe.llm.components import EDGE_SCHEMA, connected_components
from scoreframe.llm.hamming_index import find_pairs_within_distance
from scoreframe.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpora import ascii_lower, find_connected_components, words
from tests.support import to_tuples


def reference_simhash(text):
    tokens = words(ascii_lower(text))
    shingles = (
        [tokens[start : start + 4] for start in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance=4):
    edges = [
        (a, b)
        for (a, code_a), (b, code_b) in combinations(fingerprints, 2)
        if (code_a ^ code_b).bit_count() <= max_distance
    ]
    return find_connected_components([node for node, _ in fingerprints], edges)


def generate_clustered_codes(count):
    """Generate distinct 64-bit codes, most at Hamming distance 1-6 from an earlier code and a third in one cluster."""
    rng, codes = random.Random(3), [0, 2**64 - 1]
    while len(codes) < count:
        base = rng.choice([codes[1], rng.choice(codes), rng.getrandbits(64)])
        code = base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        codes += [code] * (code not in codes)
    return codes


def test_near_duplicate_groups_match_brute_force(odd_documents, odd_rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, _ in odd_rows]
    component_by_id = brute_force_components(
        [(doc_id, code) for doc_id, code in fingerprints if doc_id is not None]
    )
    component_by_code = {
        code: component_by_id[doc_id]
        for doc_id, code in fingerprints
        if doc_id is not None
    }
    actual = [
        (doc_id, code % 2**64, group)
        for doc_id, code, group in to_tuples(find_near_duplicate_groups(odd_documents))
    ]
    assert Counter(actual) == Counter(
        (doc_id, code, component_by_code.get(code)) for doc_id, code in fingerprints
    )

    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [*set(component_by_id.values()), None, None]
    )


def test_report_matches_brute_force_on_sample_corpus(spark, corpus_dir):
    texts = to_tuples(
        queries.read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in texts]
    component_by_id = brute_force_components(fingerprints)
    expected = [
        (doc_id, f"{code:016x}", component_by_id[doc_id])
        for doc_id, code in fingerprints
    ]
    assert sorted(
        to_tuples(queries.near_duplicate_documents(spark, corpus_dir))
    ) == sorted(expected)


@pytest.mark.parametrize("distance, page_size", [(4, 16), (2, 5), (0, 100)])
def test_connectivity_is_preserved_across_page_boundaries(spark, distance, page_size):
    fingerprints = list(enumerate(generate_clustered_codes(400)))
    rows = [(node, code - 2**64 * (code >> 63)) for node, code in fingerprints]
    edges = to_tuples(
        link_fingerprints(
            spark.createDataFrame(rows, "node long, code long"), distance, page_size
        )
    )
    assert find_connected_components(range(400), edges) == brute_force_components(
        fingerprints, distance
    )


def test_hamming_index_pairs_match_brute_force():
    codes = np.sort(np.array(generate_clustered_codes(1500), np.uint64))
    is_close = np.bitwise_count(codes[:, None] ^ codes) <= 4
    self_join_pairs = [
        pair
        for batch in find_pairs_within_distance(codes, None, 4)
        for pair in zip(*batch)
    ]
    cross_pairs = [
        pair
        for batch in find_pairs_within_distance(codes[-7:], codes, 4)
        for pair in zip(*batch)
    ]
    assert sorted(self_join_pairs) == list(zip(*np.nonzero(np.triu(is_close, 1))))
    assert sorted(cross_pairs) == list(zip(*np.nonzero(is_close[-7:])))


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    path_nodes = random.Random(5).sample(range(1000), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5000, leaf) for leaf in range(2000, 2500)),
        (7000, 7000),
        (1, 1),
    ]
    actual = dict(
        to_tuples(
            connected_components(
                spark.createDataFrame(edges, EDGE_SCHEMA).repartition(8)
            )
        )
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_empty_input_returns_no_rows(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []
