"""A Merkle manifest: one root hash for the whole dataset and a short inclusion proof per row.

Rows are hashed into leaves, each group's leaves into a subroot, and the subroots into the root. One
table holds the same level of all trees. Siblings are found by a self-join on computed indices, and
the first sibling emits the parent. Proofs are then propagated from parents to children, so the
number of rows per join key is bounded by the tree's arity.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    crc32,
    expr,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from pulsemill.llm.numbering import with_global_position, with_group_extents
from pulsemill.scratch import checkpoint_to_parquet

# One element per level: the binary digests of the left and right siblings, concatenated in order.
PROOF_SCHEMA = "array<struct<left: binary, right: binary>>"


@dataclass(frozen=True)
class ManifestLayout:
    """The ``fields`` hashed into a leaf, the ``group`` column (a tree per value) and ``arity``."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    arity: int = 2

    def __post_init__(self) -> None:
        if self.arity < 2:
            raise ValueError("A tree needs at least two children per node")

    def leaf(self) -> Column:
        """Return the SHA-256 of the fields, each encoded as ``<bytes>:<text>`` or ``-`` if null."""
        values = [col(name).cast("string") for name in self.fields]
        length_prefixed = [
            concat(octet_length(v).cast("string"), lit(":"), v) for v in values
        ]
        return sha2(
            concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256
        )


def build_manifest(
    docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Build a manifest with one entry per input row.

    Columns are ``doc_id``, ``group``, ``position``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    Groups are sorted in byte order and their leaves by id, then hash, with nulls first. A parent is
    the SHA-256 of its children's hex digests, even if it has only one child. A single-row group
    uses its leaf as the subroot, and a single subroot is used as the root.

    Duplicate rows and ids each get their own leaf. Texts are never truncated, and null hashes
    differently from empty. Empty input gives empty output, and other columns are ignored.
    """
    hashed = docs.select(
        "doc_id", col(layout.group).alias("group"), layout.leaf().alias("leaf")
    )
    leaves = with_group_extents(
        with_global_position(
            checkpoint_to_parquet(hashed), ["group", "doc_id", "leaf"]
        ),
        "group",
    )
    group_start = col("first")
    group_tree_columns = {
        "tree": group_start,
        "index": col("position") - group_start,
        "digest": unhex("leaf"),
    }
    levels, subroots = _build_tree_levels(
        leaves.withColumns(group_tree_columns).drop("first", "leaf"), layout.arity
    )

    ranked_subroots = with_global_position(
        subroots.select(col("tree").alias("first"), "digest"), ["first"]
    )
    top_tree_columns = {
        "tree": lit(0),
        "index": col("position"),
        "size": lit(subroots.count()),
    }
    top_levels, root = _build_tree_levels(
        ranked_subroots.withColumns(top_tree_columns), layout.arity
    )

    root_path = struct(
        _to_hex("digest").alias("root"), array().cast(PROOF_SCHEMA).alias("proof")
    )
    subroot_proofs = _propagate_proofs(top_levels, root.withColumn("path", root_path))
    subroot_path = col("path").withField("subroot", _to_hex("digest"))
    group_roots = subroot_proofs.withColumns(
        {"tree": group_start, "index": lit(0), "path": subroot_path}
    )
    hash_columns = (
        _to_hex("digest").alias("leaf"),
        "path.subroot",
        "path.root",
        "path.proof",
    )
    return _propagate_proofs(levels, group_roots).select(
        "doc_id", "group", "position", *hash_columns
    )


def verify_rows(
    docs: DataFrame, manifest: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Verify a dataset, or any subset of its rows, against its stored manifest.

    Each row is rehashed and combined with the proof for its id to compute ``folded_root``. It is
    ``verified`` if that equals the manifest's root. The result has those two columns, the manifest
    entry's columns and the number of ``copies``, since duplicate rows are checked only once.

    If an id, including null, has several entries, a row is matched to the first with the same leaf
    hash, falling back to the id's first entry. An id with no entry gets null hashes and is not
    verified. Empty input gives empty output, and other columns are ignored.
    """
    # Wrap the id in a struct for a null-safe join: structs containing nulls compare equal.
    null_safe_id = struct("doc_id").alias("id")
    row_hashes = docs.groupBy(null_safe_id, layout.leaf().alias("leaf")).agg(
        count("*").alias("copies")
    )
    first_by_leaf = manifest.groupBy(null_safe_id, "leaf").agg(
        F.min("position").alias("same")
    )
    first_by_id = manifest.groupBy(null_safe_id).agg(F.min("position").alias("first"))
    matched = (
        row_hashes.join(first_by_leaf.hint("merge"), ["id", "leaf"], "left")
        .join(first_by_id.hint("merge"), "id", "left")
        # Give unmatched rows hashed negative positions to avoid skew on a null join key.
        .withColumn("position", coalesce("same", "first", -1 - crc32("leaf")))
        .select("id.doc_id", "copies", "position", col("leaf").alias("found"))
    )
    computed_root = compute_root_from_proof(col("found"), col("proof"))
    return (
        matched.join(manifest.drop("doc_id").hint("merge"), "position", "left")
        .withColumn("folded_root", computed_root)
        .withColumn("verified", (col("folded_root") == col("root")).eqNullSafe(True))
        .drop("position", "found")
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf and its inclusion proof."""
    return _to_hex(aggregate(proof, unhex(leaf), _hash_parent))


def format_proof_siblings(proof: Column) -> Column:
    """Concatenate a proof's hex digests into one string, level by level and left to right."""
    return array_join(
        transform(proof, lambda step: _to_hex(concat(step.left, step.right))), ""
    )


def _build_tree_levels(
    nodes: DataFrame, arity: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees bottom-up and return their checkpointed levels, leaves first, and roots.

    A node has its ``tree``, its ``index`` among the ``size`` nodes of its level, and a ``digest``.
    Roots of shorter trees are carried up unchanged until the tallest tree is complete.
    """
    (max_leaves,) = nodes.agg(zeroifnull(F.max("size"))).first()
    levels = []
    while not levels or arity ** len(levels) < max_leaves:
        level = _with_siblings(nodes, arity).withColumn(
            "parent", expr(f"index div {arity}")
        )
        levels.append(checkpoint_to_parquet(level))
        parent_digest = when(col("size") > 1, _hash_parent(col("digest"), col("step")))
        nodes = (
            levels[-1]
            .filter(col("index") % arity == 0)
            .select(
                "tree",
                col("parent").alias("index"),
                expr(f"(size + {arity - 1}) div {arity}").alias("size"),
                coalesce(parent_digest, "digest").alias("digest"),
            )
        )
    return levels, nodes


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add each node's proof ``step``: the sibling digests needed to compute its parent."""
    index = col("index")
    sibling_index = col("other")
    empty_bytes = lit(b"")
    slot = index % arity
    siblings = nodes.select(
        "tree", index.alias("other"), col("digest").alias("sibling")
    )
    side_conditions = {"left": sibling_index < index, "right": sibling_index > index}
    appended_digests = {
        side: concat(side, coalesce(when(condition, col("sibling")), empty_bytes))
        for side, condition in side_conditions.items()
    }
    joined = nodes.withColumns(dict.fromkeys(side_conditions, empty_bytes))
    for shift in range(1, arity):
        shifted_index = (
            index.bitwiseXOR(1) if arity == 2 else index - slot + (slot + shift) % arity
        )
        joined = (
            joined.withColumn("other", shifted_index)
            .join(siblings.hint("merge"), ["tree", "other"], "left")
            .withColumns(appended_digests)
            .drop("other", "sibling")
        )
    return joined.withColumn("step", struct(*side_conditions)).drop(*side_conditions)


def _propagate_proofs(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Propagate each root's ``path`` down to its leaves, prepending each level's proof step."""
    node_step = when(col("size") > 1, array("step")).otherwise(array())
    extended_path = col("path").withField("proof", concat(node_step, "path.proof"))
    nodes = roots
    for level in reversed(levels):
        parents = nodes.select("tree", col("index").alias("parent"), "path").hint(
            "merge"
        )
        nodes = level.join(parents, ["tree", "parent"]).withColumn(
            "path", extended_path
        )
    return nodes


def _hash_parent(node: Column, step: Column) -> Column:
    return unhex(sha2(_to_hex(concat(step["left"], node, step["right"])), 256))


def _to_hex(digest: Column | str) -> Column:
    return lower(F.hex(digest))
