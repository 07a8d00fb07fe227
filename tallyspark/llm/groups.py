"""Comparing the members of large groups in blocks, and joining links into classes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.corpus import saved


def in_blocks(rows: DataFrame, group: str, member: str, shares: Column) -> DataFrame:
    """Send the members of each group to blocks where every two of them meet once.

    A group is dealt into ``shares`` parts by a hash of the member, and each two parts
    form a block, so no task holds a whole large group. Adds ``block``, the member's
    ``part`` and ``crossing`` (only members of different parts are new to each other
    there). Rows come sorted by block.
    """
    dealt = (rows.withColumn("_shares", F.greatest(shares.cast("int"), F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64(member), F.col("_shares")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)))
             .withColumn("crossing", F.col("part") != F.col("_other"))
             .withColumn("block", F.xxhash64(group, F.least("part", "_other"), F.greatest("part", "_other"))))
    return dealt.drop("_shares", "_other").repartition("block").sortWithinPartitions("block")


def whole_blocks(batches) -> Iterator[pa.Table]:
    """Rows of one block at a time from batches sorted by ``block``."""
    held, current = [], None
    for batch in batches:
        ids = batch.column("block").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)] if len(ids) else [0]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if held and ids[start] != current:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            current = ids[start]
    if held:
        yield pa.Table.from_batches(held)


def many_blocks(batches) -> Iterator[pa.Table]:
    """About a batch of rows at a time, each block whole, from batches sorted by ``block``."""
    held = []
    for batch in batches:
        ids = batch.column("block").to_numpy(zero_copy_only=False)
        if not len(ids):
            continue
        last = int(np.searchsorted(ids, ids[-1]))  # where the block that may go on begins
        if held and (last or held[-1].column("block")[-1].as_py() != ids[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


class Union:
    """Classes of ``n`` things, each named by its least member."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, one: int, others: np.ndarray) -> None:
        roots = np.unique(self.root[np.append(others, one)])
        if len(roots) > 1:
            self.root[np.isin(self.root, roots)] = roots[0]


def classes(links: DataFrame) -> DataFrame:
    """Connected classes of links (``a``, ``b``): one row (``node``, ``class``) per node.

    In each round every node moves to its least neighbour and the links follow, until
    none is left. Nodes must be hashes: in random order the links shrink by a constant
    factor a round. Rounds are saved, so lineage stays short.
    """
    spark = links.sparkSession
    links = saved(spark, links.where("a <> b").distinct(), "links")
    named = saved(spark, links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                  .withColumn("class", F.col("node")), "classes")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = saved(spark, both.groupBy("a").agg(F.min("b").alias("to")).where("to < a"), "moves")
        move = lambda rows, name: (rows.join(moves.withColumnRenamed("a", name), name, "left")
                                   .withColumn(name, F.coalesce("to", name)).drop("to"))
        named = saved(spark, move(named, "class"), "classes")
        links = saved(spark, move(move(links, "a"), "b").where("a <> b").distinct(), "links")
    return named
