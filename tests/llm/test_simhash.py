"""Test SimHash fingerprints and near-duplicate groups against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from garimpo.llm import queries
from garimpo.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
    iter_candidate_pairs,
)
from tests.llm.brute_force import connected_components, hamming_groups, simhash
from tests.support import assert_same_rows, get_executed_plan, collect_rows, table


def planted_fingerprints() -> list[int]:
    """Generate pairs at Hamming distance 1 to 6, a chain of 4-bit steps, and a dense cluster of similar values."""
    rng = random.Random(0)

    def flip_bits(value: int, count: int, positions=range(64)) -> int:
        return value ^ sum(1 << position for position in rng.sample(positions, count))

    bases = [rng.getrandbits(64) for _ in range(200)]
    chain = [2**64 - 1]
    while len(chain) < 50:
        chain.append(flip_bits(chain[-1], 4))
    cluster = [flip_bits(bases[0], 7, range(40, 64)) for _ in range(400)]
    return sorted(
        {
            *bases,
            *(flip_bits(base, rng.randint(1, 6)) for base in bases),
            *chain,
            *cluster,
        }
    )


def test_pivot_filter_prunes_most_distant_pairs():
    fingerprints = np.random.default_rng(1).integers(2**64, size=2000, dtype=np.uint64)
    fingerprints[1999] = fingerprints[3] ^ np.uint64(0b1111)
    candidates = {
        pair
        for left, right in iter_candidate_pairs(fingerprints, 4, 32)
        for pair in zip(left, right)
    }
    assert (3, 1999) in candidates and len(candidates) < 10


@pytest.mark.parametrize(
    ("max_distance", "cell_rows"), [(4, 4096), (4, 25), (0, 25), (2, 25)]
)
def test_edge_components_match_brute_force_hamming_groups(
    spark, max_distance, cell_rows
):
    fingerprints = planted_fingerprints()
    signed_df = table(
        spark,
        "fingerprint long",
        [(value - (value >> 63 << 64),) for value in fingerprints],
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in build_fingerprint_edges(
            signed_df, max_distance, 8, cell_rows
        ).collect()
    ]
    assert connected_components(fingerprints, edges) == hamming_groups(
        {value: value for value in fingerprints}, max_distance
    )


def test_groups_and_deduplicates_edge_case_documents(odd_docs, odd_rows):
    rows = [(doc_id, simhash(text)) for doc_id, text in odd_rows]
    duplicate_of = {1: 0, 2: 0, 12: 11}
    actual = [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in find_near_duplicate_groups(odd_docs).collect()
    ]
    assert_same_rows(
        actual,
        [(doc_id, value, duplicate_of.get(doc_id, doc_id)) for doc_id, value in rows],
    )

    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        {row for row in odd_rows if row[0] not in duplicate_of},
    )


def test_deduplication_shuffles_text_once(odd_docs, as_if_large):
    plan = get_executed_plan(drop_near_duplicates(odd_docs))
    assert plan[: plan.index("Partial")].count("Exchange hashpartitioning") == 1


def test_empty_input_returns_no_rows(odd_docs):
    assert (
        find_near_duplicate_groups(odd_docs.limit(0)).collect()
        == drop_near_duplicates(odd_docs.limit(0)).collect()
        == []
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    texts = dict(
        collect_rows(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    rows = queries.near_duplicates(spark, sample_dir).collect()
    assert all(row.fingerprint == f"{simhash(texts[row.doc_id]):016x}" for row in rows)
    groups = hamming_groups({row.doc_id: int(row.fingerprint, 16) for row in rows})
    assert {row.doc_id: row.component_id for row in rows} == groups
    assert len(set(groups.values())) < len(set(texts.values()))
