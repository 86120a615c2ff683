"""Near-duplicate embeddings by tiled comparison in the order of principal components.

Vectors are scaled to length one and turned to their principal components, so
the leading dimensions carry most of every product. They are packed into blocks
of vectors with similar first two components. Vectors with a cosine of at least
t are at most sqrt(2 - 2t) apart, also in each component alone, so blocks further
apart than that never meet. All others meet once, in tasks that read the stored
blocks where they lie: no vector is copied for the blocks that it meets.

Two tiles of vectors are compared by adding up the leading dimensions first.
What the other dimensions can still add is bounded by the product of the
remaining norms, and pairs that cannot reach the threshold are dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.grouping import connected_components, spanning_links
from cadence.llm.support import stored

THRESHOLD = 0.95
#: Vectors in a block, vectors in one tile, and leading dimensions added before each check.
BLOCK_ROWS = 2_000
TILE_ROWS = 500
LEADING = (8, 24)
#: Slack for rounding when a bound is held against the threshold.
ROUNDING = 1e-9


def near_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` (unit vectors, leading dimensions first) with a product of at least ``threshold``."""
    dims = a.shape[1]
    products, done, i = np.zeros((len(a), len(b))), 0, None
    for end in [x for x in LEADING if x < dims]:
        products += a[:, done:end] @ b[:, done:end].T
        done = end
        rest_a, rest_b = np.linalg.norm(a[:, end:], axis=1), np.linalg.norm(b[:, end:], axis=1)
        i, j = np.nonzero(products + np.outer(rest_a, rest_b) >= threshold - ROUNDING)
        if len(i) * 20 < products.size:
            exact = np.einsum("nd,nd->n", a[i], b[j]) >= threshold
            return i[exact], j[exact]
    products += a[:, done:] @ b[:, done:].T
    return np.nonzero(products >= threshold)


def near_rows(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Near pairs between two blocks, or once each within one block, in tiles that fit the processor's cache."""
    same = left is right
    found = [(np.zeros(0, "int64"), np.zeros(0, "int64"))]
    for a in range(0, len(left), TILE_ROWS):
        for b in range(a if same else 0, len(right), TILE_ROWS):
            i, j = near_pairs(left[a : a + TILE_ROWS], right[b : b + TILE_ROWS], threshold)
            if same and a == b:
                i, j = i[i < j], j[i < j]
            found.append((a + i, b + j))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _unit_vectors(rows: pd.DataFrame) -> np.ndarray:
    vectors = np.stack(rows["embedding"].to_numpy()).astype("float64")
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _add_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = 0.0
    for rows in batches:
        if len(rows):
            vectors = _unit_vectors(rows)
            total = total + vectors.T @ vectors
    if np.ndim(total):
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})


def principal_components(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthonormal columns by falling share of the squares of all unit vectors; the driver gets size x size sums."""
    sums = vectors.select("embedding").mapInPandas(_add_products, "place long, value double").groupBy("place").agg(F.sum("value"))
    products = sums.orderBy("place").toPandas().iloc[:, 1].to_numpy().reshape(size, size)
    return np.linalg.eigh((products + products.T) / 2)[1][:, ::-1]


def _turn(components: np.ndarray):
    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                turned = _unit_vectors(rows) @ components
                yield pd.DataFrame({
                    "node": rows["node"], "copies": rows["copies"], "first": turned[:, 0], "second": turned[:, 1 % turned.shape[1]],
                    "vector": [v.tobytes() for v in turned],
                })

    return turn


def _pack(block_rows: int):
    def block(rows: pd.DataFrame) -> pd.DataFrame:
        ranges = {f"{end}_{c}": [getattr(rows[c], end)()] for c in ("first", "second") for end in ("min", "max")}
        packed = {c: [rows[c].to_numpy("int64").tobytes()] for c in ("node", "copies")}
        return pd.DataFrame({**ranges, **packed, "vectors": [b"".join(rows["vector"])]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            kept = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            while len(kept) >= block_rows:
                yield block(kept.iloc[:block_rows])
                kept = kept.iloc[block_rows:]
        if kept is not None and len(kept):
            yield block(kept)

    return pack


_BLOCK = "min_first double, max_first double, min_second double, max_second double, node binary, copies binary, vectors binary"


def packed_blocks(vectors: DataFrame, components: np.ndarray, rows: int) -> DataFrame:
    """All vectors in blocks: cut along the first component, and each slice along the second."""
    turned = vectors.mapInPandas(_turn(components), "node long, copies long, first double, second double, vector binary")
    slices = max(1, round(math.sqrt(rows / BLOCK_ROWS)))
    blocks = turned.repartitionByRange(slices, "first").sortWithinPartitions("second").mapInPandas(_pack(BLOCK_ROWS), _BLOCK)
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


def meeting_blocks(blocks: DataFrame, width: float) -> DataFrame:
    """Every two blocks, and each block with itself, that are at most ``width`` apart in the first two components.

    The hint has each task read its two parts of the stored blocks; otherwise
    small tables would be gathered in the driver.
    """
    left, right = (blocks.select(*[F.col(c).alias(f"{side}_{c}") for c in blocks.columns]) for side in ("a", "b"))
    near = F.col("a_block") <= F.col("b_block")
    for c in ("first", "second"):
        near &= (F.col(f"a_min_{c}") <= F.col(f"b_max_{c}") + width) & (F.col(f"b_min_{c}") <= F.col(f"a_max_{c}") + width)
    return left.join(right.hint("shuffle_replicate_nl"), near).select(
        *[f"{side}_{c}" for side in ("a", "b") for c in ("block", "node", "copies", "vectors")]
    )


def _compare_blocks(threshold: float, size: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in (pair for batch in batches for pair in batch.itertuples(index=False)):
            a, b = (np.frombuffer(v).reshape(-1, size) for v in (pair.a_vectors, pair.b_vectors))
            i, j = near_rows(a, a if pair.a_block == pair.b_block else b, threshold)
            if len(i):
                node_a, node_b, copies_a, copies_b = (np.frombuffer(v, "int64") for v in (pair.a_node, pair.b_node, pair.a_copies, pair.b_copies))
                for node, own, others in ((node_a, i, copies_b[j]), (node_b, j, copies_a[i])):
                    links = np.bincount(own, others, len(node)).astype("int64")
                    linked = np.flatnonzero(links)
                    yield pd.DataFrame({"a": node[linked], "b": node[linked], "links": links[linked]})
                yield spanning_links(node_a[i], node_b[j]).assign(links=0)

    return compare


def link_embeddings(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links and components of all vectors with a cosine of at least ``threshold``.

    ``vectors`` has vec_id and embedding. Returns vec_id, n_links (other vectors
    linked directly), component_id (the least vec_id that links reach) and kept
    (whether the vector names its component), one row per input row. A vector
    that is null, zero, of another length than most, or with a null or
    non-finite component links with nothing. Equal vectors are compared once and
    counted as often as they occur. Rows that share a vec_id are one node.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    size = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    usable = usable.where(F.size("embedding") == size["size"])
    distinct = stored(usable.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors")

    components = principal_components(distinct, size["size"])
    width = math.sqrt(max(2 - 2 * threshold, 1e-6)) * (1 + 1e-9)
    pairs = meeting_blocks(packed_blocks(distinct, components, size["count"]), width)
    linked = stored(pairs.mapInPandas(_compare_blocks(threshold, size["size"]), "a long, b long, links long"), "vector-links")

    n_links = linked.groupBy(F.col("a").alias("linked_node")).agg(F.sum("links").alias("links"))
    groups = connected_components(linked.select("a", "b"))
    named = (
        distinct.join(n_links, F.col("node") == F.col("linked_node"), "left")
        .join(groups.withColumnRenamed("node", "grouped_node"), F.col("node") == F.col("grouped_node"), "left")
        .select(
            F.col("embedding").alias("of_embedding"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(named, F.col("embedding") == F.col("of_embedding"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
