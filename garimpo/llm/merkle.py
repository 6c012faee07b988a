"""Build and verify a dataset's Merkle manifest: a root that commits to every row, and an inclusion proof per row.

Rows are the leaves of one binary tree per group, and the groups' subroots are the leaves of a top-level tree. Leaves
are ranked once, and every node is labelled with the interval ``[lo, hi)`` of the ranks that it covers. A node's
ancestors are those whose intervals contain its own, and its siblings at each level are the children in the rest of the
ancestor's interval.

Trees are processed in bands of a few levels. Within a band, no node has more than ``2 ** band_levels`` descendants, so
no grouping or join key is skewed, however large a group is, and no broadcast is forced.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.errors import GarimpoError
from garimpo.plans.joins import skew_join
from garimpo.plans.ordering import ascending_order, add_row_numbers
from garimpo.plans.scratch import materialize, materialize_with_metrics

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BAND_LEVELS = 8
# Per-group tree ids start at 1.
SUBROOT_TREE_ID = 0
INTACT = "intact"
CHANGED = "changed"
ADDED = "added"
REPEATED = "repeated"
MISSING = "missing"

# ``index`` is a node's position within its level of its tree, and ``width`` is the number of nodes at that level.
_NODE_COLUMNS = ("tree", "index", "width", "lo", "hi", "digest")
_RANK_BUCKET_BITS = 16


class UntrustedManifestError(GarimpoError):
    """Raised when manifest entries do not hash to the trusted root because some were changed, added or removed."""


class Manifest(NamedTuple):
    """The result of ``build_manifest``. Digests are SHA-256 in lower-case hex.

    Attributes:
        entries: One per input row: its ``id``, ``group``, ``rank``, ``leaf``, ``subroot``, ``root``, ``proof`` and
            ``carried`` value. A proof has one step per level, with the sibling digest in ``before`` or ``after``
            and an empty string where there is no sibling.
        nodes: All internal nodes: ``tree``, ``level``, ``lo``, ``hi``, ``digest`` and ``children``.
    """

    entries: DataFrame
    nodes: DataFrame


class _LevelBand(NamedTuple):
    """The ``base`` nodes at one level of all trees, and their ``ancestors`` at the ``levels`` above.

    A tree that ends below this band is represented by its root, which has no ancestors.
    """

    base: DataFrame
    ancestors: DataFrame
    levels: range


def leaf_digest(*fields: Column | str) -> Column:
    """Hash a row's fields. Each is serialized as ``-`` if null, or else as its UTF-8 byte count, a colon and its text."""
    string_cols = (
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in string_cols
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root digest from a leaf and its inclusion proof."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["before"], digest, step["after"]), 256)

    return F.aggregate(proof, leaf, hash_parent)


def siblings(proof: Column | str) -> Column:
    """Return the sibling digests of a proof in level order."""
    return F.array_remove(
        F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
    )


def _shift_right(value: Column | str, bits: Column | int) -> Column:
    return F.call_function("shiftright", value, F.lit(bits))


def _hash_node_pairs(nodes: Column) -> Column:
    """Hash consecutive pairs of nodes into an array of parents. An unpaired last node also gets a parent."""
    child_nodes = F.transform(
        nodes,
        lambda node: F.struct(
            *(node[name].alias(name) for name in ("lo", "hi", "digest"))
        ),
    )

    def build_parent(children: Column) -> Column:
        return F.struct(
            F.array_min(children["lo"]).alias("lo"),
            F.array_max(children["hi"]).alias("hi"),
            F.sha2(F.concat_ws("", children["digest"]), 256).alias("digest"),
            children.alias("children"),
        )

    def split_into_pairs(items: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(items), F.lit(2)),
            lambda start: F.slice(items, start, 2),
        )

    return F.transform(
        F.flatten(F.transform(F.array(child_nodes), split_into_pairs)), build_parent
    )


def _build_ancestors(base_df: DataFrame, levels: range) -> DataFrame:
    """Build the nodes at ``levels``. Each block of base nodes is aggregated once and hashed up to its subtree root."""
    blocks_df = base_df.filter("width > 1").groupBy(
        "tree", "width", _shift_right("index", len(levels)).alias("block")
    )
    blocks_df = blocks_df.agg(
        F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("row0")
    )
    for step in range(len(levels)):
        blocks_df = blocks_df.withColumn(
            f"row{step + 1}", _hash_node_pairs(F.col(f"row{step}"))
        )
    level_arrays = F.array(*(f"row{step + 1}" for step in range(len(levels))))
    levels_df = blocks_df.select(
        "tree", "width", "block", F.posexplode(level_arrays).alias("step", "row")
    )
    step, last_index = F.col("step"), F.col("width") - 1
    nodes_df = levels_df.filter(_shift_right(last_index, step) > 0).select(
        "*", F.posexplode("row").alias("place", "node")
    )
    return nodes_df.select(
        "tree",
        (step + levels.start).alias("level"),
        (
            _shift_right(F.col("block") * 2 ** len(levels), step + 1) + F.col("place")
        ).alias("index"),
        (_shift_right(last_index, step + 1) + 1).alias("width"),
        "node.*",
    )


def _build_bands(
    leaves_df: DataFrame, max_width: int, band_levels: int
) -> tuple[list[_LevelBand], DataFrame]:
    """Return the bands of trees with at most ``max_width`` leaves, and the root node of each tree."""
    bands, base_df = [], leaves_df
    for base_level in range(0, max(1, (max_width - 1).bit_length()), band_levels):
        levels = range(base_level + 1, base_level + band_levels + 1)
        bands.append(
            _LevelBand(base_df, materialize(_build_ancestors(base_df, levels)), levels)
        )
        top_nodes_df = bands[-1].ancestors.filter(f"level = {levels[-1]} OR width = 1")
        base_df = top_nodes_df.select(*_NODE_COLUMNS).unionByName(
            base_df.filter("width = 1").select(*_NODE_COLUMNS)
        )
    return bands, base_df


def _contains(outer: str, inner: str) -> Column:
    return F.expr(
        f"{outer}.tree = {inner}.tree AND {outer}.lo <= {inner}.lo AND {inner}.hi <= {outer}.hi"
    )


def _build_band_proof_steps(band: _LevelBand) -> DataFrame:
    """Build the proof steps within the band for each base node that has ancestors.

    At each level, only one bucket of a tree can hold a node's ancestor. That makes the containment join an equi-join.
    """
    level = F.explode(F.lit(list(band.levels))).alias("level")
    node_levels_df = (
        band.base.filter("width > 1")
        .select("tree", "index", "lo", "hi", level)
        .alias("node")
    )
    bucket = _shift_right("node.index", F.col("node.level") - band.levels.start + 1)
    in_bucket = (F.col("ancestor.level") == F.col("node.level")) & (
        F.col("ancestor.index") == bucket
    )
    joined_df = node_levels_df.join(
        band.ancestors.alias("ancestor").hint("merge"),
        in_bucket & _contains("ancestor", "node"),
    )

    before = F.filter("children", lambda child: child["hi"] <= F.col("node.lo"))
    after = F.filter("children", lambda child: child["lo"] >= F.col("node.hi"))
    step = F.struct(
        F.concat_ws("", before["digest"]).alias("before"),
        F.concat_ws("", after["digest"]).alias("after"),
    )
    sorted_steps = F.sort_array(
        F.collect_list(F.struct("node.level", step.alias("step")))
    )
    return joined_df.groupBy("node.tree", "node.index").agg(
        sorted_steps["step"].alias("steps")
    )


def _build_proofs(
    bands: Sequence[_LevelBand], roots_df: DataFrame, inherited_cols: Sequence[str]
) -> DataFrame:
    """Propagate ``proof`` and ``inherited_cols`` from each tree's root to its leaves, prepending every band's steps."""
    proofs_df = roots_df
    for band in reversed(bands):
        nodes_df = band.base.join(
            _build_band_proof_steps(band).hint("merge"), ["tree", "index"], "left"
        ).alias("node")
        in_bucket = F.col("above.index") == _shift_right("node.index", len(band.levels))
        joined_df = nodes_df.join(
            proofs_df.alias("above"), in_bucket & _contains("above", "node")
        )
        proof = F.coalesce(F.concat("steps", "proof"), "proof").alias("proof")
        proofs_df = joined_df.select(
            *(f"node.{name}" for name in band.base.columns), *inherited_cols, proof
        )
    return proofs_df


def _rank_leaves(leaves_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Rank the leaves and assign each to its group's tree. Returns the nodes, the tree count and the maximum width."""
    keyed_df = leaves_df.withColumn("key", F.struct("group"))
    ranked_df = add_row_numbers(
        keyed_df, ascending_order("key", "id", "digest")
    ).rows.withColumn("lo", F.col("position") - 1)
    rank_ranges_df = ranked_df.groupBy("key").agg(
        F.min("lo").alias("first"), F.count("*").alias("width")
    )
    trees_df, tree_count = add_row_numbers(rank_ranges_df, ascending_order("first"))

    # Replicate each group's row per rank bucket that it spans, so the join for a large group is spread over many tasks.
    bucket_bounds = (
        _shift_right(rank, _RANK_BUCKET_BITS)
        for rank in (F.col("first"), F.col("first") + F.col("width") - 1)
    )
    trees_df = trees_df.withColumnRenamed("position", "tree").withColumn(
        "bucket", F.explode(F.sequence(*bucket_bounds))
    )
    joined_df = ranked_df.withColumn(
        "bucket", _shift_right("lo", _RANK_BUCKET_BITS)
    ).join(materialize(trees_df), ["key", "bucket"])
    nodes_df = joined_df.withColumns(
        {"index": F.col("lo") - F.col("first"), "hi": F.col("position")}
    )
    materialized_df, metrics = materialize_with_metrics(
        nodes_df.select(*_NODE_COLUMNS, "id", "group", "carried"), widest=F.max("width")
    )
    return materialized_df, tree_count, metrics["widest"] or 0


def _build_trees(
    leaves_df: DataFrame, band_levels: int
) -> tuple[list[_LevelBand], list[_LevelBand], DataFrame]:
    """Return the bands of the per-group trees, the bands of the top-level tree over their subroots, and its root."""
    leaves_df, tree_count, max_width = _rank_leaves(materialize(leaves_df))
    lower_bands, subroots_df = _build_bands(leaves_df, max_width, band_levels)
    leaf_cols = {
        "index": F.col("tree") - 1,
        "tree": F.lit(SUBROOT_TREE_ID),
        "width": F.lit(tree_count),
    }
    upper_leaves_df = subroots_df.withColumns(
        {name: value.cast("long") for name, value in leaf_cols.items()}
    )
    return lower_bands, *_build_bands(
        materialize(upper_leaves_df), tree_count, band_levels
    )


def build_manifest(
    df: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_column: str = "lang",
    id_column: str = "doc_id",
    carried: Column | None = None,
    band_levels: int = BAND_LEVELS,
) -> Manifest:
    """Hash every row's ``fields`` into a leaf, then build the trees and inclusion proofs. The input is scanned once.

    A group's leaves are sorted by ascending id. Consecutive pairs of nodes, or an unpaired last node, are hashed into
    parents until one node remains, so a single leaf is its own subroot. The subroots, ordered by group, are hashed into
    the root in the same way.

    Null is a separate group and sorts first. Null ids sort last in their group, ties on id are broken by leaf digest,
    and duplicate rows each get a leaf. Null and empty fields hash differently, and long ones are hashed in full. An
    empty table has no entries and no nodes. Other columns are ignored.

    Args:
        carried: A small per-row value to pass through to the entries, which avoids a join with the proofs.
        band_levels: The number of levels built at a time. It does not affect the result.
    """
    leaves_df = df.select(
        F.col(id_column).alias("id"),
        F.col(group_column).alias("group"),
        leaf_digest(*fields).alias("digest"),
        (F.lit(None).cast("string") if carried is None else carried).alias("carried"),
    )
    lower_bands, upper_bands, root_df = _build_trees(leaves_df, band_levels)

    empty_proof = F.array().cast("array<struct<before: string, after: string>>")
    subroots_df = _build_proofs(
        upper_bands,
        root_df.withColumns({"root": F.col("digest"), "proof": empty_proof}),
        ["root"],
    )
    subroot_cols = {
        "tree": F.col("index") + 1,
        "index": F.lit(0).cast("long"),
        "subroot": F.col("digest"),
    }
    proofs_df = _build_proofs(
        lower_bands,
        materialize(subroots_df.withColumns(subroot_cols)),
        ["subroot", "root"],
    )
    entries_df = proofs_df.selectExpr(
        "id",
        "group",
        "lo AS rank",
        "digest AS leaf",
        "subroot",
        "root",
        "proof",
        "carried",
    )
    nodes_df = reduce(
        DataFrame.unionByName, (band.ancestors for band in [*lower_bands, *upper_bands])
    )
    return Manifest(
        entries_df, nodes_df.select("tree", "level", "lo", "hi", "digest", "children")
    )


def verify_rows(
    df: DataFrame,
    entries_df: DataFrame,
    root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each row's ``id``, ``leaf`` and ``verified``, which is true if an entry proves it under the trusted root.

    Changed rows, added rows and rows with a forged entry all fail. Only the entries for these rows are needed, so this
    cannot detect missing rows; use ``audit_rows`` for that.
    """
    valid_leaves_df = (
        entries_df.filter(compute_root_from_proof("leaf", "proof") == root)
        .select("leaf", F.lit(True).alias("verified"))
        .distinct()
    )
    hashed_df = df.select(
        F.col(id_column).alias("id"), leaf_digest(*fields).alias("leaf")
    )
    return (
        skew_join(hashed_df, valid_leaves_df, "leaf", "left")
        .select("id", "leaf", "verified")
        .fillna({"verified": False})
    )


def audit_rows(
    df: DataFrame,
    entries_df: DataFrame,
    root: str | None,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    id_column: str = "doc_id",
) -> DataFrame:
    """Reconcile a copy of a dataset with its full manifest, of which only ``id``, ``group`` and ``leaf`` are read.

    Returns one row per distinct ``leaf`` on either side, with its ``id``, its counts in the manifest (``listed``) and
    in the data (``found``), and a ``status``. A listed leaf is ``missing`` if it is found less often, ``repeated`` if
    more often, and otherwise ``intact``. An unlisted leaf is ``changed`` if a leaf with its id is missing, and otherwise
    ``added``; null ids never match. The root of an empty dataset is None. Long texts are hashed in full, and other
    columns are ignored.

    Raises:
        UntrustedManifestError: If the root recomputed from exactly these entries does not match ``root``.
    """
    leaves_df = entries_df.selectExpr(
        "id", "group", "leaf AS digest", "CAST(NULL AS string) AS carried"
    )
    root_row = _build_trees(leaves_df, BAND_LEVELS)[-1].first()
    if (root_row and root_row.digest) != root:
        raise UntrustedManifestError(
            f"The entries do not add up to the root {root}. Fetch the manifest again."
        )

    listed_df = entries_df.selectExpr("id", "leaf", "true AS is_listed")
    found_df = df.select(id_column, leaf_digest(*fields), F.lit(False))
    counts = F.count_if("is_listed").alias("listed"), F.count_if(
        ~F.col("is_listed")
    ).alias("found")
    leaf_counts_df = materialize(
        listed_df.union(found_df)
        .groupBy("leaf")
        .agg(F.min_by("id", "is_listed").alias("id"), *counts)
    )
    missing_ids_df = (
        leaf_counts_df.filter("found < listed")
        .select("id", F.lit(True).alias("is_lost"))
        .distinct()
    )
    status = (
        F.when(F.col("listed") == 0, F.when(F.col("is_lost"), CHANGED).otherwise(ADDED))
        .when(F.col("found") < F.col("listed"), MISSING)
        .when(F.col("found") > F.col("listed"), REPEATED)
        .otherwise(INTACT)
    )
    return skew_join(leaf_counts_df, missing_ids_df, "id", "left").select(
        "id", "leaf", "listed", "found", status.alias("status")
    )
