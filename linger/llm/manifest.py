"""A manifest of all rows as a tree of SHA-256 digests, and the check of rows against it.

The rows' digests are the leaves. Per source, every ``FAN_OUT`` neighbours are hashed into
a parent until one node remains, and the sources' nodes are hashed likewise into the root.

A parent keeps a copy of the hash state as it was before each child. To see what root a
changed row would give, the fold resumes the state before that row's place with the new
digest and the siblings to its right, and goes on so upwards: nothing to the left is
hashed again.

Trees are cut into blocks of neighbours, one task each. Blocks shrink to
one node, and these are cut into blocks again until one block holds all of a tree. The
rows' own digests thus meet only those of their block and a short path from there up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAN_OUT = 3
# Levels of a tree that one task builds: 6561 leaves.
BLOCK_LEVELS = 8

PATH_SCHEMA = "tree long, place long, top string, path array<struct<before string, after string>>"
RESULT_SCHEMA = "doc_id long, leaf string, subroot string, root string, proof string, folded_root string"


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: of each column's text its byte count, a colon and itself, or a dash for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


class MidstateTree:
    """A block of a tree: so many levels over its nodes, or with None all up to a single node."""

    def __init__(self, digests: list[str], levels: int | None):
        self.levels: list[tuple[list, list[str]]] = []
        while len(self.levels) < levels if levels is not None else len(digests) > 1:
            parents, before = [], []
            for first in range(0, len(digests), FAN_OUT):
                state = hashlib.sha256()
                for child in digests[first : first + FAN_OUT]:
                    before.append(state.copy())
                    state.update(child.encode())
                parents.append(state.hexdigest())
            self.levels.append((before, digests))
            digests = parents
        self.top = digests[0]

    def fold(self, place: int, digest: str) -> str:
        """The top as it would be with ``digest`` in place of a leaf."""
        for before, nodes in self.levels:
            digest = resume(before[place], digest, "".join(nodes[place + 1 : place - place % FAN_OUT + FAN_OUT]))
            place //= FAN_OUT
        return digest

    def path(self, place: int) -> list[tuple[str, str]]:
        """The siblings to the left and to the right of a leaf, then of each node above it."""
        steps = []
        for _, nodes in self.levels:
            first = place - place % FAN_OUT
            steps.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + FAN_OUT])))
            place //= FAN_OUT
        return steps


def resume(before, digest: str, after: str) -> str:
    """A parent's digest from the state before a child, the child's digest and what follows it."""
    state = before.copy()
    state.update((digest + after).encode())
    return state.hexdigest()


def _tree(block: pd.DataFrame, levels: int) -> MidstateTree:
    return MidstateTree(block["digest"].to_list(), None if block["whole"].iloc[0] else levels)


def _blocks(nodes: DataFrame, levels: int, path: str) -> DataFrame:
    """Nodes (tree, place, digest and others) with their block, and whether it is all of their tree."""
    last = nodes.groupBy("tree").agg(F.max("place").alias("last"))
    size = FAN_OUT**levels
    block = F.floor(F.col("place") / F.lit(size)).alias("block")
    return _stored(nodes.join(last, "tree").select(*nodes.columns, block, (F.col("last") < size).alias("whole")), path)


def _tops(blocks: DataFrame, levels: int) -> DataFrame:
    """The node that each block shrinks to, as a node of the tree above."""
    def top(block: pd.DataFrame) -> pd.DataFrame:
        tree = _tree(block.sort_values("place"), levels)
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["block"].iloc[:1], "digest": tree.top})

    nodes = blocks.select("tree", "block", "place", "digest", "whole")
    return nodes.groupBy("tree", "block").applyInPandas(top, "tree long, place long, digest string")


def _paths(nodes: DataFrame, levels: int, work: str) -> DataFrame:
    """For every node the top of its tree and the siblings on the way there (``PATH_SCHEMA``)."""
    def paths(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        tree = _tree(block, levels)
        steps = [[{"before": a, "after": b} for a, b in tree.path(i)] for i in range(len(block))]
        return pd.DataFrame({"tree": block["tree"], "place": block["place"], "top": tree.top, "path": steps})

    blocks = _blocks(nodes, levels, f"{work}/blocks")
    inside = blocks.groupBy("tree", "block").applyInPandas(paths, PATH_SCHEMA)
    if not blocks.where("NOT whole").isEmpty():
        above = _paths(_tops(blocks, levels), levels, f"{work}/above")
        block = F.floor(F.col("place") / F.lit(FAN_OUT**levels))
        inside = _continued(inside.withColumn("block", block), above, ["tree", "block"]).drop("block")
    return _stored(inside, f"{work}/paths")


def _continued(paths: DataFrame, above: DataFrame, node: list[str]) -> DataFrame:
    """Paths that go on, from the node named by two columns, with the path of that node."""
    above = above.select(F.col("tree").alias(node[0]), F.col("place").alias(node[1]), F.col("top").alias("_top"), F.col("path").alias("_path"))
    return paths.join(above, node).withColumns({"top": F.col("_top"), "path": F.concat("path", "_path")}).drop("_top", "_path")


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _numbered(rows: DataFrame, group: Column, order: list[str], path: str) -> DataFrame:
    """Rows with their number in their group in ``place``, from 0.

    They are sorted in parallel and stored with their place in the sort, so that no task
    holds a whole group and a later read finds the same numbers.
    """
    keys = [F.col("_group"), *order]
    ordered = rows.withColumn("_group", group).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = _stored(ordered.withColumn("_at", F.monotonically_increasing_id()), path).withColumn("_part", F.shiftright("_at", 33))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = ordered.groupBy("_group", "_part").agg(F.min("_at").alias("_low"), F.count("*").alias("_n"))
    runs = runs.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_low")).drop("_low", "_n")
    return ordered.join(runs, ["_group", "_part"]).select(*rows.columns, (F.col("_base") + F.col("_at")).alias("place"))


def _check(levels: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Fold the received digests of one block's rows; the other side is the path above it."""
    def check(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        tree, up = _tree(block, levels), above.iloc[0]
        upwards = [(hashlib.sha256(s["before"].encode()), s["after"]) for s in up["path"]]
        rest = "".join(s["before"] + s["after"] for s in up["path"])
        folded, proofs = [], []
        for place, digest in enumerate(block["received"]):
            digest = tree.fold(place, digest)
            for before, after in upwards:
                digest = resume(before, digest, after)
            folded.append(digest)
            proofs.append("".join(a + b for a, b in tree.path(place)) + rest)
        return pd.DataFrame({
            "doc_id": block["doc_id"], "leaf": block["digest"], "subroot": up["subroot"], "root": up["top"],
            "proof": [hashlib.sha256(p.encode()).hexdigest() for p in proofs], "folded_root": folded,
        })

    return check


def check_rows(rows: DataFrame, work: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``rows`` and check against it what was received of each row.

    ``rows`` has doc_id, source, leaf (the digest of the row that the manifest is made
    of) and received (the digest of the row as it is now). Per source rows ascend by
    doc_id, of equal ids by digest, those without id first; sources by name, null first.

    Returns doc_id, leaf, subroot (its source's node), root, proof (digest of all siblings
    on the way to the root), folded_root (the root with the received digest in place of
    the leaf) and verified, whether both roots are equal. No rows give no rows.
    """
    sources = _numbered(rows.select("source").distinct(), F.lit(0), ["source"], f"{work}/sources")
    trees = sources.select(F.col("source").alias("_source"), F.col("place").alias("tree"))
    leaves = rows.join(trees, F.col("source").eqNullSafe(F.col("_source"))).select("tree", "doc_id", F.col("leaf").alias("digest"), "received")
    leaves = _numbered(leaves, F.col("tree"), ["doc_id", "digest"], f"{work}/rows")
    blocks = _blocks(leaves, levels, f"{work}/leaves")
    tops = _paths(_tops(blocks, levels), levels, f"{work}/tops")
    subroots = tops.where("place = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("top").alias("digest"))
    roots = _paths(subroots, levels, f"{work}/roots")
    above = _continued(tops.withColumns({"subroot": F.col("top"), "_root": F.lit(0).cast("long")}), roots, ["_root", "tree"])
    above = above.select("tree", F.col("place").alias("block"), "subroot", "top", "path")
    return (
        blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInPandas(_check(levels), RESULT_SCHEMA)
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
