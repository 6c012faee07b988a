"""Test the Merkle manifest against in-memory reference trees hashed level by level."""

import random

import pytest
from pyspark.sql import functions as F

from garimpo.llm.merkle import (
    SUBROOT_TREE_ID,
    UntrustedManifestError,
    audit_rows,
    build_manifest,
    compute_root_from_proof,
    siblings,
    verify_rows,
)
from garimpo.plans.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, table

_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def _make_corpus(lang_counts: dict[str | None, int]) -> list[tuple]:
    langs = [lang for lang, count in lang_counts.items() for _ in range(count)]
    ids = random.Random(0).sample(range(-500, 5000), len(langs))
    return [
        (doc_id, "web", lang, 9, f"text {doc_id}") for doc_id, lang in zip(ids, langs)
    ]


def _assert_matches_brute_force(entries_df, rows):
    actual = collect_rows(
        entries_df.orderBy("rank"),
        "rank",
        "id",
        "group",
        "leaf",
        "subroot",
        "root",
        "proof",
    )
    assert [(*entry[:-1], list(map(tuple, entry[-1]))) for entry in actual] == [
        (rank, row[0], row[2], *rest)
        for rank, (row, *rest) in enumerate(brute_force.manifest(rows))
    ]


@pytest.fixture(scope="module")
def rows():
    # U+FF5E sorts before U+1F600 in UTF-8 byte order, but after it in UTF-16.
    return _make_corpus(
        {
            "en": 130,
            None: 3,
            "": 2,
            "B": 1,
            "a": 16,
            "b": 17,
            "c": 4,
            "d": 5,
            "～": 64,
            "😀": 7,
        }
    )


@pytest.fixture(scope="module")
def manifest(spark, rows):
    lazy_manifest = build_manifest(table(spark, _SCHEMA, rows), band_levels=3)
    return lazy_manifest._replace(entries=materialize(lazy_manifest.entries))


def test_matches_brute_force_for_groups_ending_in_different_bands(manifest, rows):
    _assert_matches_brute_force(manifest.entries, rows)
    assert manifest.entries.filter(
        compute_root_from_proof("leaf", "proof") != F.col("root")
    ).isEmpty()


def test_child_intervals_exactly_cover_parent_interval(manifest, rows):
    nodes = manifest.nodes.collect()
    for node in nodes:
        assert [node.lo, *(child.hi for child in node.children)] == [
            *(child.lo for child in node.children),
            node.hi,
        ]
        assert node.digest == brute_force.digest(
            *(child.digest for child in node.children)
        )
    root_node = max(
        (node for node in nodes if node.tree == SUBROOT_TREE_ID),
        key=lambda node: node.level,
    )
    assert (root_node.lo, root_node.hi, root_node.digest) == (
        0,
        len(rows),
        manifest.entries.first().root,
    )


def test_verification_rejects_changed_rows_added_rows_and_forged_entries(
    spark, manifest, rows
):
    changed = (*rows[0][:-1], "another text")
    added = (9999, "web", "en", 1, "new")
    modified_df = table(spark, _SCHEMA, [changed, added, *rows[1:]])
    forged_df = manifest.entries.filter(F.col("id") == changed[0]).withColumn(
        "leaf", F.lit(brute_force.leaf(*changed))
    )

    results = verify_rows(
        modified_df, manifest.entries.union(forged_df), manifest.entries.first().root
    ).collect()
    assert len(results) == len(rows) + 1
    assert {row.id for row in results if not row.verified} == {changed[0], added[0]}


def test_audit_classifies_changed_added_duplicate_and_missing_rows(
    spark, manifest, rows
):
    edited, dropped, duplicated, *unchanged = rows
    changed = (*edited[:-1], None)
    added = (9999, "web", "en", 1, "new")
    null_row = (None,) * 5
    modified_df = with_conflicting_columns(
        table(
            spark,
            _SCHEMA,
            [changed, added, null_row, duplicated, duplicated, *unchanged],
        )
    )
    expected = [
        (edited, 1, 0, "missing"),
        (changed, 0, 1, "changed"),
        (dropped, 1, 0, "missing"),
    ]
    expected += [
        (added, 0, 1, "added"),
        (null_row, 0, 1, "added"),
        (duplicated, 1, 2, "repeated"),
    ]
    expected += [(row, 1, 1, "intact") for row in unchanged]
    audit_df = audit_rows(modified_df, manifest.entries, manifest.entries.first().root)
    assert_same_rows(
        audit_df, [(row[0], brute_force.leaf(*row), *rest) for row, *rest in expected]
    )


def test_audit_raises_when_row_and_manifest_entry_are_both_deleted(
    spark, manifest, rows
):
    modified_df = table(spark, _SCHEMA, rows[1:])
    root = manifest.entries.first().root
    with pytest.raises(UntrustedManifestError, match=root):
        audit_rows(
            modified_df, manifest.entries.filter(F.col("id") != rows[0][0]), root
        )
    assert audit_rows(modified_df.limit(0), manifest.entries.limit(0), None).isEmpty()


def test_handles_edge_case_rows_across_many_partitions(spark, odd_rows, as_if_large):
    rows = [
        (doc_id, [None, "", "é:"][len(text or "") % 3], text and text[0], None, text)
        for doc_id, text in odd_rows
    ]
    rows += _make_corpus({"hot": 600})
    entries_df = build_manifest(
        with_conflicting_columns(table(spark, _SCHEMA, rows)),
        carried=F.col("doc_id") + 1,
    ).entries
    entries_df = materialize(entries_df)
    _assert_matches_brute_force(entries_df, rows)
    assert entries_df.filter("NOT carried <=> id + 1").isEmpty()


def test_single_row_leaf_equals_root(spark):
    row = (1, None, "en", 0, "")
    (entry,) = (
        build_manifest(table(spark, _SCHEMA, [row]))
        .entries.withColumn("others", siblings("proof"))
        .collect()
    )
    assert (
        entry.leaf
        == entry.subroot
        == entry.root
        == brute_force.digest("1:1", "-", "2:en", "1:0", "0:")
    )
    assert entry.proof == entry.others == []


def test_empty_table_has_no_entries_or_nodes(spark):
    assert [df.count() for df in build_manifest(table(spark, _SCHEMA, []))] == [0, 0]
