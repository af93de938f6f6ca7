"""Nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is put into the leaf its
greedy descent ends in. A query walks the tree best bin first: a priority queue
holds the branches not taken, nearest first, and gives the order in which leaves
are visited. How many leaves to visit is calibrated: a few sampled queries are
compared with all vectors, and the visit widens until the wanted recall is reached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelog.session import materialize

SAMPLE_ROWS = 20_000
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.96
_BRANCHES = 8
_LEAF_ROWS = 400
_MOST_LEAVES = 1024
_BLOCK_ROWS = 4096
_PLANNED_AT_ONCE = 256


@dataclass
class Node:
    """A bin of the tree: its centre, and either its branches with their centres or the number of its leaf."""

    centre: np.ndarray
    branches: list[Node] = field(default_factory=list)
    centres: np.ndarray | None = None
    leaf: int = -1


class KMeansTree:
    """Hierarchical k-means over a sample, with at most ``leaves`` leaves of similar size."""

    def __init__(self, sample: np.ndarray, leaves: int, seed: int = 7) -> None:
        self._rng = np.random.default_rng(seed)
        self.leaves = 0
        self._most = max(2, len(sample) // max(1, leaves))
        self.root = self._grow(sample)

    def _grow(self, rows: np.ndarray) -> Node:
        node = Node(rows.mean(axis=0) if len(rows) else np.zeros(rows.shape[1]))
        if len(rows) > self._most:
            nearest = self._split(rows)
            parts = [rows[nearest == k] for k in np.unique(nearest)]
            if len(parts) > 1:
                node.branches = [self._grow(part) for part in parts]
                node.centres = np.stack([b.centre for b in node.branches])
                return node
        node.leaf, self.leaves = self.leaves, self.leaves + 1
        return node

    def _split(self, rows: np.ndarray) -> np.ndarray:
        k = min(_BRANCHES, max(2, -(-len(rows) // self._most)))
        centres = rows[self._rng.choice(len(rows), k, replace=False)]
        for _ in range(8):
            nearest = _distances(rows, centres).argmin(axis=1)
            centres = np.stack([rows[nearest == j].mean(axis=0) if (nearest == j).any() else centres[j] for j in range(k)])
        return _distances(rows, centres).argmin(axis=1)

    def visit(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first ``leaves`` leaves, best bin first."""
        found: list[int] = []
        queue: list[tuple[float, int, Node]] = [(0.0, 0, self.root)]
        tie = 0
        while queue and len(found) < leaves:
            node = heapq.heappop(queue)[2]
            while node.branches:
                far = _distances(query[None], node.centres)[0]
                best = int(far.argmin())
                for j, branch in enumerate(node.branches):
                    if j != best:
                        tie += 1
                        heapq.heappush(queue, (float(far[j]), tie, branch))
                node = node.branches[best]
            found.append(node.leaf)
        return found


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances up to a constant of each row."""
    return (centres**2).sum(axis=1) - 2 * rows @ centres.T


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Columns ``id`` and ``vector``: rows with an id and a finite vector that is not zero, of the most common length."""
    fits = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & fits & F.exists(vector_col, lambda x: x != 0))
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.where(F.size("vector") == (lengths[0]["n"] if lengths else 0))


def _blocks(counts: DataFrame) -> dict[int, int]:
    """How many blocks of bounded size each leaf needs; one row a leaf, so bounded by the tree."""
    return {row["leaf"]: -(-row["count"] // _BLOCK_ROWS) for row in counts.collect()}


def _each_block(blocks: Column) -> Column:
    """One row for each block number."""
    return F.explode(F.sequence(F.lit(0), blocks - 1))


def _number_of_blocks(blocks: dict[int, int]) -> Column:
    """Column with the number of blocks of column ``leaf``."""
    table = F.array(*(F.lit(blocks.get(k, 1)) for k in range(max(blocks, default=0) + 1)))
    return F.coalesce(F.get(table, F.col("leaf")), F.lit(1))


def _floor(scores: np.ndarray, k: int) -> float:
    """A score that more than ``k`` of the given ones reach, a little lower for rounding; minus infinity for fewer."""
    if len(scores) <= k:
        return -np.inf
    floor = np.partition(scores, -k - 1)[-k - 1]
    return floor - 1e-9 * abs(floor)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score`` (in double precision);
    ties go to the smaller id, and a row never finds its own id. Rows without an id and
    vectors that are null, zero, not finite or of another length than most take no part.
    Fewer than ``k`` candidates are returned whole; empty tables give an empty result.

    Equal vectors are folded into one before indexing, so a vector that makes up a third
    of the table costs one entry. Leaves larger than a block are split, and a query takes
    from each block only candidates above a floor: its k-th best score among the sampled
    vectors of the leaves it visits, so at least ``k`` pass.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors, id_col, vector_col)
    order = Window.partitionBy("vector").orderBy("id")
    copies = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    distinct = materialize(copies.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("rep", F.col("ids")[0]))
    total = distinct.count()
    sample = distinct.select("rep", "vector").orderBy(F.xxhash64("rep"), "rep").limit(SAMPLE_ROWS).toArrow()
    if not total:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    known = _matrix(sample.column("vector").combine_chunks())
    tree = KMeansTree(known, min(_MOST_LEAVES, max(1, total // _LEAF_ROWS)))

    @F.arrow_udf("int")
    def leaf_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([tree.visit(v, 1)[0] for v in _matrix(batch)], pa.int32())

    placed = materialize(distinct.select("rep", "vector", leaf_of("vector").alias("leaf")))
    visits = _visits_needed(placed, tree, known[:CALIBRATION_QUERIES], k, recall)
    known_leaf = np.array([tree.visit(v, 1)[0] for v in known])
    by_leaf = known[np.argsort(known_leaf, kind="stable")]
    edges = np.concatenate([[0], np.bincount(known_leaf, minlength=tree.leaves).cumsum()])

    @F.arrow_udf("leaves array<int>, floor double")
    def plan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            leaves, floors = [], []
            for start in range(0, len(batch), _PLANNED_AT_ONCE):
                asks = _matrix(batch.slice(start, _PLANNED_AT_ONCE))
                for vector, scores in zip(asks, asks @ by_leaf.T, strict=True):
                    leaves.append(tree.visit(vector, visits))
                    floors.append(_floor(np.concatenate([scores[edges[n] : edges[n + 1]] for n in leaves[-1]]), k))
            yield pa.StructArray.from_arrays([pa.array(leaves, pa.list_(pa.int32())), pa.array(floors, pa.float64())], ["leaves", "floor"])

    asked = usable_vectors(queries, id_col, vector_col)
    query_vectors = materialize(asked.groupBy("vector").agg(F.min("id").alias("query")))
    # Small tables shuffle into few partitions, but planning is arithmetic: give each task a fixed number of queries.
    spread = query_vectors.repartition(-(-query_vectors.count() // _PLANNED_AT_ONCE) or 1, "query")
    visited = spread.withColumn("plan", plan("vector")).select("query", "vector", "plan.floor", F.explode("plan.leaves").alias("leaf"))
    visited = materialize(visited)
    row_blocks = _number_of_blocks(_blocks(placed.groupBy("leaf").count()))
    query_blocks = _number_of_blocks(_blocks(visited.groupBy("leaf").count()))
    left = placed.select("rep", "vector", "leaf", F.pmod(F.xxhash64("rep"), row_blocks).cast("int").alias("a"), _each_block(query_blocks).alias("b"))
    right = visited.select(
        "query", "vector", "floor", "leaf", _each_block(row_blocks).alias("a"), F.pmod(F.xxhash64("query"), query_blocks).cast("int").alias("b")
    )

    def compare(found: pa.Table, wanted: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(found) and len(wanted):
            reps, ids = found.column("rep").to_numpy(), wanted.column("query").to_numpy()
            matrix, asks = (_matrix(t.column("vector").combine_chunks()) for t in (found, wanted))
            floors = wanted.column("floor").to_numpy()
            for start in range(0, len(asks), 512):
                scores = asks[start : start + 512] @ matrix.T
                keep = scores >= floors[start : start + 512, None]
                if len(reps) > k + 1:
                    keep &= scores >= np.partition(scores, -k - 1, axis=1)[:, -k - 1, None]
                q, r = np.nonzero(keep)
                out.append((ids[start + q], reps[r], scores[q, r]))
        parts = [np.concatenate(c) for c in zip(*out, strict=True)] or [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table({"query": parts[0], "rep": parts[1], "score": parts[2]})

    keys = ["leaf", "a", "b"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "query bigint, rep bigint, score double")
    by_query = Window.partitionBy("query").orderBy(F.desc("score"), "rep")
    best = near.withColumn("n", F.row_number().over(by_query)).where(F.col("n") <= k + 1).drop("n")
    spelled = best.join(distinct.select("rep", "ids"), "rep").select("query", "score", F.explode("ids").alias("id"))
    by_query = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    listed = spelled.withColumn("n", F.row_number().over(by_query)).where(F.col("n") <= k + 1)
    asked_as = asked.join(query_vectors, "vector").select(F.col("id").alias("query_id"), "query")
    pairs = asked_as.join(listed, "query").where(F.col("id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return pairs.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)


def _visits_needed(placed: DataFrame, tree: KMeansTree, queries: np.ndarray, k: int, recall: float) -> int:
    """Fewest leaves to visit so that the sampled queries find ``recall`` of their true neighbours among all rows."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = queries @ _matrix(batch.column("vector")).T
                top = np.argsort(-scores, axis=1)[:, : k + 1]
                q = np.repeat(np.arange(len(queries)), top.shape[1])
                leaves = batch.column("leaf").to_numpy()[top.ravel()]
                yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(leaves), pa.array(scores[q, top.ravel()])], ["q", "leaf", "score"])

    top = placed.select("vector", "leaf").mapInArrow(best, "q bigint, leaf int, score double")
    by_query = Window.partitionBy("q").orderBy(F.desc("score"))
    true = top.withColumn("n", F.row_number().over(by_query)).where(F.col("n") <= k + 1).select("q", "leaf").collect()
    order = [{leaf: n for n, leaf in enumerate(tree.visit(q, tree.leaves), 1)} for q in queries]
    needed = np.sort([order[row["q"]][row["leaf"]] for row in true])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))])
