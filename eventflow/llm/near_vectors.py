"""Link vectors at a cosine of 0.95 or more, exactly, by comparing blocks of vectors.

Vectors spread evenly over many dimensions leave an exact search little to skip,
so every two blocks are compared, each by one matrix product.  The blocks are
written once, and the tasks that compare them read them from there: however many
pairs of blocks there are, no vector is copied for them.  A task adds up its links
and hands on one row per linked vector, never a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.llm.common import read, saved
from eventflow.llm.groups import components

COSINE = 0.95
#: Vectors of one block, and bytes that they may take.
BLOCK, BLOCK_BYTES = 8192, 4 << 20
#: Rows of a block compared with another block at a time.
STEP = 512


def _units(packed: bytes, kind: str, width: int) -> np.ndarray:
    x = np.frombuffer(packed, kind).reshape(-1, width // np.dtype(kind).itemsize).astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _blocks(vectors: DataFrame) -> DataFrame:
    """One row per block of vectors of ``width`` bytes each; ``nodes`` and ``copies`` hold 8 bytes a vector."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: dict[int, list[tuple[bytes, bytes, bytes]]] = {}

        def block(width: int) -> pa.RecordBatch:
            nonlocal number
            number += 1
            nodes, copies, packed = (b"".join(column) for column in zip(*waiting.pop(width)))
            row = {"block": number, "width": width, "nodes": nodes, "copies": copies, "packed": packed}
            return pa.RecordBatch.from_pylist([row])

        for batch in rows:
            nodes, copies = (batch.column(c).to_numpy().astype("<i8") for c in ("node", "copies"))
            for node, count, packed in zip(nodes, copies, batch.column("packed").to_pylist()):
                width = len(packed)
                waiting.setdefault(width, []).append((node.tobytes(), count.tobytes(), packed))
                if len(waiting[width]) >= min(BLOCK, max(1, BLOCK_BYTES // width)):
                    yield block(width)
        for width in list(waiting):
            yield block(width)

    return vectors.mapInArrow(batches, "block long, width long, nodes binary, copies binary, packed binary")


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of ``root`` that the links (a, b) connect."""
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return root
        low = np.minimum(x, y)
        np.minimum.at(root, x, low)
        np.minimum.at(root, y, low)
        while (root[root] != root).any():
            root = root[root]


def _close(a: np.ndarray, b: np.ndarray, same: bool, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the unit vectors in ``a`` and ``b`` that link; each pair once if both are the ``same`` block."""
    left, right = a.astype(np.float32), b.astype(np.float32).T
    # What single precision may be wrong by; pairs that close to the limit are decided in double precision.
    slack = (a.shape[1] + 8) * 2.0**-22
    for start in range(0, len(a), STEP):
        first = start if same else 0
        product = left[start : start + STEP] @ right[:, first:]
        found = np.flatnonzero(product >= cosine - slack)
        for at in range(0, len(found), 1 << 16):
            some = found[at : at + (1 << 16)]
            x, y = np.divmod(some, product.shape[1])
            x, y, good = x + start, y + first, product.ravel()[some] > cosine + slack
            unsure = np.flatnonzero(~good)
            good[unsure] = np.einsum("ij,ij->i", a[x[unsure]], b[y[unsure]]) >= cosine
            if same:
                good &= x < y
            yield x[good], y[good]


def _linked(blocks: DataFrame, kind: str, cosine: float) -> DataFrame:
    """What each task finds: ``node``, a node it reaches (``root``) and the number of vectors linked."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins: dict[int, int] = {}
        nodes, copies, links, root = (np.zeros(0, np.int64) for _ in range(4))
        last, units = None, None
        for batch in rows:
            for pair in range(batch.num_rows):
                row = {name: batch.column(name)[pair] for name in batch.schema.names}
                one, other, width = (row[c].as_py() for c in ("block", "other_block", "width"))
                for number, side in ((one, ""), (other, "other_")):
                    if number not in begins:
                        begins[number] = len(nodes)
                        new = np.frombuffer(row[f"{side}nodes"].as_buffer(), "<i8")
                        nodes = np.concatenate([nodes, new])
                        copies = np.concatenate([copies, np.frombuffer(row[f"{side}copies"].as_buffer(), "<i8")])
                        links = np.concatenate([links, np.zeros(len(new), np.int64)])
                        root = np.concatenate([root, np.arange(len(root), len(nodes))])
                if one != last:
                    last, units = one, _units(row["packed"].as_buffer(), kind, width)
                others = units if one == other else _units(row["other_packed"].as_buffer(), kind, width)
                for a, b in _close(units, others, one == other, cosine):
                    if len(a):
                        a, b = a + begins[one], b + begins[other]
                        np.add.at(links, a, copies[b])
                        np.add.at(links, b, copies[a])
                        root = _join_roots(root, a, b)
        some = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes[some]), pa.array(nodes[root[some]]), pa.array(links[some])], names=["node", "root", "links"]
        )

    others = blocks.select(*[F.col(c).alias(f"other_{c}") for c in blocks.columns])
    # A product of the two tables reads the blocks where they are stored; a join by width would shuffle them.
    pairs = blocks.hint("shuffle_replicate_nl").join(
        others, (F.col("block") <= F.col("other_block")) & F.col("width").between(F.col("other_width"), F.col("other_width"))
    )
    return pairs.drop("other_width").mapInArrow(batches, "node long, root long, links long")


def _packed(df: DataFrame, kind: str) -> DataFrame:
    """``vec`` and ``packed``: the vector's raw numbers, null where it can link with nothing."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for vector in batch.column("vector"):
                flat = vector.values if vector.is_valid else None
                good = flat is not None and len(flat) > 0 and flat.null_count == 0
                x = flat.to_numpy(zero_copy_only=False).astype(kind) if good else None
                out.append((x + 0).tobytes() if good and np.isfinite(x).all() and x.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column("vec"), pa.array(out, pa.binary())], names=["vec", "packed"])

    return df.mapInArrow(batches, f"vec {df.schema['vec'].dataType.simpleString()}, packed binary")


def linked_vectors(df: DataFrame, key: str = "vec_id", column: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other vectors at ``cosine`` or more, ``component_id``
    is the smallest key reachable by links and ``kept`` marks the vector that
    bears it.  Vectors that are null, empty, all zero, or hold null or
    non-finite numbers, link with nothing, and neither do vectors of different
    length.  Equal vectors are compared once, whatever their number.
    """
    element = df.schema[column].dataType.elementType
    kind = "<f4" if isinstance(element, T.FloatType) else "<f8"
    packed = _packed(df.select(F.col(key).alias("vec"), F.col(column).alias("vector")), kind)
    packed = packed.withColumn("node", F.when(F.col("packed").isNotNull(), F.xxhash64("packed")))
    rows = saved(packed.select("vec", "node"), "vectors")
    distinct = packed.where("packed IS NOT NULL").groupBy("node", "packed").agg(F.count(F.lit(1)).alias("copies"))
    found = saved(_linked(saved(_blocks(distinct), "vector-blocks"), kind, cosine), "linked")
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(F.min("vec").alias("first"), F.count(F.lit(1)).alias("copies"))
    by_node = (
        nodes.join(counts, "node", "left").join(roots.withColumnRenamed("id", "node"), "node", "left")
    ).withColumn("root", F.coalesce("root", "node"))
    named = by_node.groupBy("root").agg(F.min("first").alias("component"))
    answers = by_node.join(named, "root").select(
        F.col("node").alias("_node"), "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    return (
        rows.join(answers, F.col("node") == F.col("_node"), "left")
        .select(
            F.col("vec").alias(key),
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "vec").alias("component_id"),
        )
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
    )


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return linked_vectors(read(spark, base_dir, "embeddings"))
