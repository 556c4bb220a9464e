"""A hash tree over records, with a proof for each record that it belongs there.

Records are dealt by a column into parts of a dataset. In each part, eight
consecutive nodes become one, again and again, until one is left; the parts'
last nodes together give the root of the dataset. Whoever holds the root can
check one record with a few digests, without the other records.

A part of any size is cut into blocks of 4096 leaves, each of them a whole
subtree of four levels. The blocks' tops are joined first. Then each block gets the few nodes
outside it that its records' proofs need, and one task finishes the block:
inner nodes, proofs, and the root as it follows from each record received.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.samples import checkpointed

WIDTH = 8


def record_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a record's values in hexadecimal: `-` for null, else the number of UTF-8 bytes, a colon and the value."""
    def part(column: Column) -> Column:
        value = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)).cast("binary"), 256)


def in_order(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add `at`, each row's position in its group from 0, and `size`, the group's number of rows.

    Rows are dealt by ranges of group and order, so a large group spreads over many tasks.
    """
    dealt = checkpointed(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order))
    numbered = dealt.withColumn("_slice", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    spans = numbered.groupBy(group, "_slice").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        group, "_slice", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(Window.partitionBy(group)).alias("size"))
    return numbered.join(spans, [group, "_slice"]).withColumn("at", F.col("_row") + F.col("_shift")).drop(
        "_slice", "_row", "_shift")


def _joined(nodes: Sequence[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _levels(leaves: list[str], size: int, most: int) -> list[list[str]]:
    """The nodes of a block level by level, up to its top or that of the whole part."""
    levels = [leaves]
    while size > 1 and len(levels) <= most:
        below, size = levels[-1], -(-size // WIDTH)
        levels.append([_joined(below[k:k + WIDTH]) for k in range(0, len(below), WIDTH)])
    return levels


def _top(block_levels: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        top = _levels(rows["leaf"].tolist(), int(rows["size"].iloc[0]), block_levels)[-1]
        return rows[["part", "block", "size"]].head(1).assign(node=top)
    return run


def _outer_nodes(tops: DataFrame, block: int) -> DataFrame:
    """For each block, the runs of nodes above it that its path to the root goes through.

    `own` is the place of the block's own node in the run. `level` counts from the block's
    top; the last run holds the last nodes of all parts, in order.
    """
    most = tops.agg(F.max("size")).first()[0] or 0
    blocks, nodes = tops.select("part", "block"), tops.select("part", F.col("block").alias("at"), "node", F.ceil(
        F.col("size") / block).alias("left"))
    runs, last, level, most = None, nodes.where("left = 1"), 0, -(-most // block)
    while most > 1:
        joined = nodes.where("left > 1").groupBy("part", F.expr(f"at div {WIDTH}").alias("run")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("at", "node"))), lambda n: n["node"]).alias("nodes"), F.max("left").alias("left"))
        path = F.expr(f"block div {WIDTH ** level}")
        found = blocks.withColumn("run", F.expr(f"block div {WIDTH ** (level + 1)}")).join(joined.drop("left"), ["part", "run"]).select(
            "part", "block", F.lit(level).alias("level"), F.pmod(path, F.lit(WIDTH)).cast("int").alias("own"), "nodes")
        runs = found if runs is None else runs.unionByName(found)
        nodes = joined.select("part", F.col("run").alias("at"), F.sha2(F.array_join("nodes", "").cast("binary"), 256).alias("node"),
                              F.ceil(F.col("left") / WIDTH).alias("left"))
        last, level, most = last.unionByName(nodes.where("left = 1")), level + 1, -(-most // WIDTH)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    roots = last.select("part", F.lit(level).alias("level"), (F.row_number().over(Window.orderBy("part")) - 1).alias("own"),
                        F.collect_list("node").over(everything).alias("nodes"))
    above = blocks.join(roots, "part").select("part", "block", "level", "own", "nodes")
    return above if runs is None else runs.unionByName(above)


def _prove(block_levels: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Proofs and folded roots of one block's records."""
    def run(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows, outer = rows.sort_values("at"), outer.sort_values("level")
        levels = _levels(rows["leaf"].tolist(), int(rows["size"].iloc[0]), block_levels)
        above = [("".join(nodes[:own]), "".join(nodes[own + 1:])) for own, nodes in zip(outer["own"], outer["nodes"], strict=True)]
        subroot, root = outer["nodes"].iloc[-1][outer["own"].iloc[-1]], _joined(outer["nodes"].iloc[-1])
        siblings_above = "".join(before + after for before, after in above)
        proofs, folded = [], []
        for k, node in enumerate(rows["received"]):
            path, at = [], k
            for nodes in levels[:-1]:
                first = at - at % WIDTH
                path.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + WIDTH])))
                at //= WIDTH
            proofs.append(_joined([*(part for pair in path for part in pair), siblings_above]))
            for before, after in path + above:
                node = _joined((before, node, after))
            folded.append(node)
        return pd.DataFrame({"key": rows["key"], "leaf": rows["leaf"], "subroot": subroot, "root": root, "proof_sha256": proofs,
                             "folded_root": folded, "verified": [f == root for f in folded]})
    return run


def prove_records(records: DataFrame, key: str, columns: Sequence[str], part: str, received: dict[str, str] | None = None,
                  block_levels: int = 4) -> DataFrame:
    """Build the hash tree of `records` and check a received copy of each against it.

    `columns` are the values that a leaf covers, in this order. `part` names the column,
    of few different values, that deals records into parts: every proof holds the last
    nodes of all other parts. A part's leaves are ordered by `key`, null first, and rows
    of equal keys by their digests, so repeated rows each have a leaf and a proof.
    `received` maps columns to those that hold the received values; the others count as
    received unchanged.

    Returns one row per record: `key`, `leaf`, `subroot` (its part's last node), `root`,
    `proof_sha256` (of its siblings on the way up, left to right), `folded_root` (the
    root that follows from the received record and those siblings) and `verified`,
    whether that is the root. One task finishes `block_levels` levels, 8 to that power leaves. Null values and empty texts have different digests. An
    empty table gives no rows.
    """
    came, block = received or {}, WIDTH ** block_levels
    # The part as text, so that null comes before the empty string and neither is lost in a join.
    leaves = checkpointed(records.select(
        F.col(key).alias("key"), F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("")).alias("part"),
        record_digest([F.col(c) for c in columns]).alias("leaf"),
        record_digest([F.col(came.get(c, c)) for c in columns]).alias("received")))
    placed = checkpointed(in_order(leaves, "part", ["key", "leaf", "received"]).withColumn("block", F.expr(f"at div {block}")))
    tops = checkpointed(placed.select("part", "block", "at", "size", "leaf").groupBy("part", "block").applyInPandas(
        _top(block_levels), "part string, block long, size long, node string"))
    kind = records.schema[key].dataType.simpleString()
    proven = placed.groupBy("part", "block").cogroup(_outer_nodes(tops, block).groupBy("part", "block")).applyInPandas(
        _prove(block_levels), f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    return proven.withColumnRenamed("key", key)
