"""A Merkle manifest of a table of documents: one root hash that vouches for every row.

Each document is a leaf. The leaves of one language, ordered by doc_id, form a
binary tree, and the roots of the languages form the tree above them. A
document's proof is the list of siblings on its way up: with it, anyone who
knows the root can check the document alone, without the rest of the table.

Trees are cut into superblocks of 2**span neighbouring nodes. On the way up
each superblock is reduced to its root, and the roots are the nodes of the next,
much smaller tier. On the way down the nodes of each superblock meet the one
row that holds the siblings outside it, so a single task finishes the inner
proofs, joins them with the outer ones and folds them. No task ever holds
more than one superblock, whatever the size of a language.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.config import checkpointed
from bazaarlens.operators.running import number_within_groups

#: Levels that one task reduces by default: a superblock has up to 4096 nodes.
SPAN = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = ("tree", "block", "at", "height", "node")
PATHS = "tree string, block long, path array<string>, subroot string, root string"


def leaf_hash(changed: dict[str, Column] | None = None) -> Column:
    """SHA-256 of a row's FIELDS, in hex; `changed` replaces some of them.

    Each value is preceded by its length in bytes, and null is a dash, so no
    two different rows spell the same text.
    """

    def spelled(name: str) -> Column:
        value = (changed or {}).get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(spelled, FIELDS)), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: pd.DataFrame) -> list[list[str]]:
    """The nodes of one superblock and of each level above them, up to its root."""
    levels = [nodes["node"].tolist()]
    for _ in range(int(nodes["height"].iloc[0])):
        below = levels[-1]
        levels.append([_hash("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def _path(levels: list[list[str]], at: int) -> list[str]:
    """The sibling of node `at` on each level: L or R for its side and its hash, or nothing."""
    found = []
    for level in levels[:-1]:
        other = at ^ 1
        found.append(f"{'RL'[at & 1]}{level[other]}" if other < len(level) else "")
        at >>= 1
    return found


def fold(node: str, path: list[str]) -> str:
    """The root that follows from a leaf and its proof."""
    for step in path:
        node = _hash(step[1:] + node if step[:1] == "L" else node + step[1:])
    return node


def _reduced(nodes: pd.DataFrame) -> pd.DataFrame:
    """The root of a superblock, as a node of the next tier."""
    first = nodes.iloc[0]
    root = _levels(nodes.sort_values("at"))[-1][0]
    return pd.DataFrame({"tree": [first["tree"]], "at": [first["block"]], "node": [root]})


def _inner_paths(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The whole path of each node of a superblock, for the superblocks of the tier below."""
    nodes, above = nodes.sort_values("at"), outer.iloc[0]
    levels = _levels(nodes)
    return pd.DataFrame(
        {
            "tree": nodes["tree"],
            "block": nodes["at"],
            "path": [_path(levels, i) + list(above["path"]) for i in range(len(nodes))],
            "subroot": above["subroot"],
            "root": above["root"],
        }
    )


def _proofs(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The proof of each document of a superblock, and the root its presented row leads to."""
    leaves, above = leaves.sort_values("at"), outer.iloc[0]
    levels = _levels(leaves)
    paths = [_path(levels, i) + list(above["path"]) for i in range(len(leaves))]
    found = leaves[["doc_id", "node"]].rename(columns={"node": "leaf"})
    return found.assign(
        subroot=above["subroot"],
        root=above["root"],
        proof=paths,
        folded_root=[fold(leaf, path) for leaf, path in zip(leaves["presented"], paths)],
    )


def _cut(nodes: DataFrame, span: int) -> DataFrame:
    """`nodes` with their superblock, the size of their tree and the levels from there to the superblock's root.

    The sizes come by superblock, so the nodes of a large tree are never dealt by their tree alone.
    """
    nodes = nodes.withColumn("block", F.shiftright("at", span))
    blocks = checkpointed(nodes.groupBy("tree", "block").agg(F.count("*").alias("nodes")))
    sizes = blocks.groupBy("tree").agg(F.sum("nodes").alias("size"))
    levels = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    known = blocks.join(sizes, "tree").select("tree", "block", "size", F.least(levels, F.lit(span)).alias("height"))
    return nodes.join(checkpointed(known), ["tree", "block"])


def _numbered(rows: DataFrame, span: int, *order: str) -> DataFrame:
    """`rows` with their place `at` in their `tree`, and what `_cut` adds."""
    placed = number_within_groups(rows, "tree", [F.col(x).asc_nulls_first() for x in order], order[0])
    return _cut(checkpointed(placed.withColumn("at", F.col("position") - 1).drop("position", "previous")), span)


def _tiers(nodes: DataFrame, span: int) -> tuple[list[DataFrame], DataFrame]:
    """All tiers of the trees of `nodes` from the bottom up, and the roots (tree, node)."""
    tiers = []
    while not tiers or nodes.where("size > 1").limit(1).count():
        tiers.append(nodes)
        blocks = nodes.select(*NODE).groupBy("tree", "block")
        nodes = _cut(checkpointed(blocks.applyInPandas(_reduced, "tree string, at long, node string")), span)
    return tiers, nodes.select("tree", "node")


def _exchanged(nodes: DataFrame, outer: DataFrame, finish, schema: str) -> DataFrame:
    """`finish` applied to each superblock of `nodes` and the path above it."""
    return nodes.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(finish, schema)


def merkle_manifest(docs: DataFrame, presented: dict[str, Column] | None = None, span: int = SPAN) -> DataFrame:
    """The manifest of `docs` (doc_id, source, lang, n_chars, text), and a check against it.

    Returns one row per row of `docs`: doc_id, leaf, subroot (of its language),
    root, proof, folded_root and verified. The last two tell whether the
    row, as presented for the check, leads to the root; `presented` gives the
    columns in which that row differs from the one in the manifest.

    Each step of a proof is L or R, for the side of the sibling, and its hash; it
    is empty where a node has no sibling and is hashed alone. Null and empty
    values have different leaves. Rows without a language are a tree of their
    own, the first; languages follow in the order of their UTF-8 bytes. Rows
    without a doc_id come first in their tree, and rows that share one are
    ordered by their hash; repeated rows are leaves each. `span` sets the size of
    a superblock and doesn't change the result. An empty table
    gives no rows. Other columns are ignored.
    """
    leaves = docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        leaf_hash().alias("node"),
        leaf_hash(presented).alias("presented"),
    )
    leaf_tiers, subroots = _tiers(_numbered(checkpointed(leaves), span, "doc_id", "node", "presented"), span)
    languages = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "node"), span, "of")
    root_tiers, root = _tiers(languages, span)

    nothing = F.array().cast("array<string>").alias("path")
    paths = root.select("tree", F.lit(0).cast("long").alias("block"), nothing, F.lit("").alias("subroot"), F.col("node").alias("root"))
    for nodes in reversed(root_tiers):
        paths = _exchanged(nodes.select(*NODE), paths, _inner_paths, PATHS)
    of_language = languages.select(F.col("at").alias("block"), F.col("of"), F.col("node").alias("of_node"))
    paths = paths.join(of_language, "block").select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("block"), "path", F.col("of_node").alias("subroot"), "root"
    )
    for nodes in reversed(leaf_tiers[1:]):
        paths = _exchanged(nodes.select(*NODE), paths, _inner_paths, PATHS)
    found = _exchanged(
        leaf_tiers[0],
        paths,
        _proofs,
        "doc_id long, leaf string, subroot string, root string, proof array<string>, folded_root string",
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
