"""Groups of linked rows: connected components, and comparing large groups piece by piece."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import saved


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each id of ``edges`` (long columns a, b) reaches: columns ``id`` and ``root``.

    Each pass points every id's larger neighbours at its smallest one, then
    every id at its smallest neighbour, until nothing moves.  Edges never
    multiply and no step gathers a component in one place.
    """

    def towards(pairs: DataFrame) -> DataFrame:
        """``pairs`` (u, v), each with ``low``: the smallest of u and all its v."""
        low = pairs.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("low"))
        return pairs.join(low, F.col("u") == F.col("_u")).select("u", "v", F.least("u", "low").alias("low"))

    def ordered(pairs: DataFrame, a: str, b: str) -> DataFrame:
        return pairs.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()

    edges, before = saved(ordered(edges, "a", "b"), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        large = ordered(towards(both).where("v > u"), "v", "low")
        small = towards(large.select(F.col("a").alias("u"), F.col("b").alias("v")))
        edges = saved(
            ordered(small.select("v", "low").union(small.select("u", "low")), "v", "low"), "links"
        )
    roots = edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
    return roots.union(roots.select(F.col("root").alias("id"), "root").distinct())


def paired_blocks(df: DataFrame, group: list[str], row: Column, size: int) -> DataFrame:
    """Deal the rows of each group so that every two rows of it meet in exactly one small pile.

    A group of n rows is cut by hash into ceil(n / ``size``) blocks and each row
    goes to one pile for every block, its own included.  Adds ``pile`` (long,
    the same for rows that meet), ``side`` (the row's block) and ``across``
    (true where only rows of different sides are to be compared).
    """
    sizes = df.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("_blocks"))
    side = F.pmod(F.xxhash64(F.lit(7), row), F.col("_blocks")).cast("int")
    dealt = df.join(sizes, group).withColumn("side", side)
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return dealt.withColumns(
        {
            "pile": F.xxhash64(*group, F.least("side", "_other"), F.greatest("side", "_other")),
            "across": F.col("side") != F.col("_other"),
        }
    ).drop("_blocks", "_other")


def piled(df: DataFrame) -> DataFrame:
    """``df`` with the rows of each ``pile`` next to each other in one partition."""
    return df.repartition("pile").sortWithinPartitions("pile")


def whole_piles(batches: Iterator[pa.RecordBatch], rows: int = 4096) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of about ``rows`` rows that hold whole piles, with the bounds of the piles in them."""
    held: list[pa.RecordBatch] = []
    count = 0

    def out(table: pa.Table):
        piles = table.column("pile").to_numpy()
        return table, np.flatnonzero(np.concatenate([[True], piles[1:] != piles[:-1], [True]]))

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        piles = table.column("pile").to_numpy()
        last = int(np.flatnonzero(piles != piles[-1])[-1]) + 1 if piles[0] != piles[-1] else 0
        if last:
            yield out(table.slice(0, last))
            held, count = table.slice(last).to_batches(), len(table) - last
    if held:
        yield out(pa.Table.from_batches(held))


def local_roots(links: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix: the first row that each row reaches."""
    root = np.arange(len(links))
    while True:
        low = np.where(links, root[None, :], len(links)).min(axis=1, initial=len(links))
        new = np.minimum(root, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
