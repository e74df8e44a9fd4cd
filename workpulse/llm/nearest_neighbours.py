"""Nearest neighbours by cosine, found through a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed under one of its leaves. A
search visits a query's leaves best bin first: a priority queue holds the branches not taken,
ordered by the similarity of their centres. How many leaves to visit is calibrated: some
queries are compared with all vectors, and visits widen until they hold the wanted share of the
true neighbours. Leaves are searched in blocks of bounded size, so a crowded leaf is shared by
many tasks, and a query is sent to the blocks that it visits.

Equal vectors are filed once with their smallest ids, since no more of them can be among the
nearest. Vectors that are null, zero or hold null or non-finite components take no part; all
others must have the same length. A repeated row counts once. An empty table gives no rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, fields
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workpulse.functions.shipping import ship_by_value
from workpulse.llm.tables import read_table, saved

ship_by_value(__name__)

NEIGHBOURS = 5
QUERY_EVERY = 50
TREE_SAMPLE = 20_000
LEAF_SAMPLE = 50
BRANCHES = 8
LLOYD_ROUNDS = 12
CALIBRATION_QUERIES = 200
LEAST_RECALL = 0.95
# A block has at least this many vectors; large tables have about ``BLOCKS`` blocks while one holds no more than ``BLOCK_NUMBERS`` numbers.
BLOCK_VECTORS = 16_384
BLOCKS = 64
BLOCK_NUMBERS = 2**23
ROUTED_TOGETHER = 256
ROUGH_SCORES = 2**23


@dataclass(frozen=True)
class Tree:
    """Unit centres of the nodes; node ``i`` has the children ``first[i]`` to ``first[i] + width[i] - 1``, a leaf none."""

    centres: np.ndarray
    first: np.ndarray
    width: np.ndarray

    def leaf_of(self, units: np.ndarray) -> np.ndarray:
        """The leaf that each row reaches by always taking the most similar child."""
        node = np.zeros(len(units), np.int32)
        pending = [(0, np.arange(len(units)))]
        while pending:
            parent, rows = pending.pop()
            if not self.width[parent]:
                node[rows] = parent
                continue
            children = self.first[parent] + np.arange(self.width[parent])
            chosen = (units[rows] @ self.centres[children].T).argmax(axis=1)
            pending += [(int(child), rows[chosen == i]) for i, child in enumerate(children) if (chosen == i).any()]
        return node

    def best_bins(self, unit: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising first."""
        queue = [(-1.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            while self.width[node]:
                children = self.first[node] + np.arange(self.width[node])
                branches = sorted(zip((-(self.centres[children] @ unit)).tolist(), children.tolist()))
                node = branches[0][1]
                for branch in branches[1:]:
                    heapq.heappush(queue, branch)
            yield node


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def k_means(units: np.ndarray, clusters: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Unit centres by cosine, and each row's cluster; clusters that run empty are left out."""
    centres = units[rng.choice(len(units), clusters, replace=False)]
    for _ in range(LLOYD_ROUNDS):
        labels = np.unique((units @ centres.T).argmax(axis=1), return_inverse=True)[1]
        sums = np.zeros((labels.max() + 1, units.shape[1]))
        np.add.at(sums, labels, units)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres, labels


def fit_tree(units: np.ndarray, leaf_rows: int = LEAF_SAMPLE, seed: int = 0) -> Tree:
    """Split the sample into ``BRANCHES`` clusters again and again until ``leaf_rows`` or fewer are left in each."""
    rng = np.random.default_rng(seed)
    centres, first, width = [np.zeros(units.shape[1])], [0], [0]
    pending = [(0, np.arange(len(units)))]
    while pending:
        node, rows = pending.pop()
        if len(rows) <= max(leaf_rows, BRANCHES):
            continue
        found, labels = k_means(units[rows], BRANCHES, rng)
        if len(found) == 1:
            continue
        first[node], width[node] = len(centres), len(found)
        pending += [(len(centres) + i, rows[labels == i]) for i in range(len(found))]
        centres += list(found)
        first += [0] * len(found)
        width += [0] * len(found)
    return Tree(np.array(centres), np.array(first), np.array(width))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def usable(vector: Column) -> Column:
    """Is the vector made of finite numbers that are not all zero?"""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """Each distinct ``vector`` with the ``keep`` smallest ``ids`` that hold it.

    Ranks are limited before the shuffle, so a vector held by most rows does not crowd a task.
    """
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    return rows.withColumn("place", place).where(F.col("place") <= keep).groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def file_vectors(rows: DataFrame, tree: Tree) -> DataFrame:
    """Add the ``leaf`` of every vector."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = tree.leaf_of(unit_rows(_matrix(batch["vector"])))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int32())], [*batch.schema.names, "leaf"])

    return saved(rows.mapInArrow(place, f"{_ddl(rows)}, leaf int"), "filed-vectors")


def block_size(vectors: int, width: int) -> int:
    """How many vectors share a block: more in a large table, as every block that a query visits receives a copy of it.

    A block stays small enough for the memory of one task.
    """
    return max(BLOCK_VECTORS, min(vectors // BLOCKS, BLOCK_NUMBERS // width))


def blocks_of_leaves(filed: DataFrame, width: int) -> pd.DataFrame:
    """For each leaf its ``first`` block and how many ``blocks`` it has.

    Neighbouring leaves share a block; a larger leaf has several of its own.
    """
    leaves = filed.groupBy("leaf").count().toPandas().sort_values("leaf", ignore_index=True)
    size = block_size(int(leaves["count"].sum()), width)
    leaves["blocks"] = -(-leaves["count"] // size)
    crowded = leaves["blocks"] > 1
    leaves["first"] = leaves["count"].where(~crowded, 0).cumsum() // size + leaves["blocks"].where(crowded, 0).cumsum().shift(fill_value=0) + crowded.cumsum()
    return leaves


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``first[i]`` to ``first[i] + count[i] - 1`` of every ``i``, one after another."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def routed(probes: DataFrame, tree: Tree, visits: int, leaves: pd.DataFrame) -> DataFrame:
    """Each probe once per block that it visits, with the leaves ``visits`` that it visits there."""
    first, blocks = np.zeros(len(tree.width), np.int64), np.zeros(len(tree.width), np.int64)
    first[leaves["leaf"]], blocks[leaves["leaf"]] = leaves["first"], leaves["blocks"]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROUTED_TOGETHER):
                asked = batch.slice(start, ROUTED_TOGETHER)
                bins = [np.fromiter(islice(tree.best_bins(unit), visits), np.int64) for unit in unit_rows(_matrix(asked["vector"]))]
                row, leaf = np.repeat(np.arange(len(bins)), [len(b) for b in bins]), np.concatenate(bins)
                block, row, leaf = _ranges(first[leaf], blocks[leaf]), np.repeat(row, blocks[leaf]), np.repeat(leaf, blocks[leaf])
                order = np.lexsort((block, row))
                block, row, leaf = block[order], row[order], leaf[order]
                new = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (row[1:] != row[:-1])][: len(row)])
                lists = pa.ListArray.from_arrays(pa.array(np.r_[new, len(row)], pa.int32()), pa.array(leaf, pa.int32()))
                sent = asked.take(pa.array(row[new]))
                yield pa.RecordBatch.from_arrays([pa.array(block[new]), sent["probe"], sent["vector"], lists], ["block", "probe", "vector", "visits"])

    vector = probes.schema["vector"].dataType.simpleString()
    # Probes are few bytes but much work, and so small a table would be read by one or two tasks.
    spread = probes.select("probe", "vector").repartition(4 * probes.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(route, f"block long, probe long, vector {vector}, visits array<int>")


def search(filed: DataFrame, probes: DataFrame, tree: Tree, visits: int, keep: int) -> DataFrame:
    """The ``keep`` nearest ids of each probe in its ``visits`` most promising leaves: ``probe, leaf, vec_id, score``.

    A task reads the vectors of a block, then compares the probes that visit it as they arrive.
    """
    leaves = blocks_of_leaves(filed, tree.centres.shape[1])
    # One row per leaf of the tree, whose size the sample bounds.
    numbered = filed.join(F.broadcast(filed.sparkSession.createDataFrame(leaves[["leaf", "first", "blocks"]])), "leaf")
    block = (F.col("first") + F.pmod(F.xxhash64("vector"), "blocks")).alias("block")
    both = numbered.select(block, "leaf", "vector", "ids").unionByName(routed(probes, tree, visits, leaves), allowMissingColumns=True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, here = None, [], None
        for batch in batches:
            number, asks = batch["block"].to_numpy(), batch["probe"].is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.r_[True, (number[1:] != number[:-1]) | (asks[1:] != asks[:-1])][: len(number)])
            for start, end in zip(cuts, np.r_[cuts[1:], len(number)]):
                rows = batch.slice(start, end - start)
                if number[start] != current:
                    current, parts, here = number[start], [], None
                if not asks[start]:
                    parts.append(Block.of(rows))
                    continue
                if here is None:
                    here, parts = Block.joined(parts), []
                yield from here.nearest(rows, keep)

    # Vectors come before probes, which have no leaf.
    dealt = both.repartition("block").sortWithinPartitions("block", F.asc_nulls_last("leaf"))
    return dealt.mapInArrow(compare, "probe long, leaf int, vec_id long, score double")


@dataclass(frozen=True)
class Block:
    """Vectors in the order of their leaves; each has ``copies`` of the ``ids``, which follow one another."""

    leaf: np.ndarray
    vectors: np.ndarray
    units: np.ndarray
    copies: np.ndarray
    ids: np.ndarray

    @staticmethod
    def of(rows: pa.RecordBatch) -> Block:
        values = rows["vector"].flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
        copies = rows["ids"].value_lengths().to_numpy().astype(np.int64)
        units = unit_rows(values.astype(np.float64)).astype(np.float32)
        return Block(rows["leaf"].to_numpy().copy(), values.copy(), units, copies, rows["ids"].flatten().to_numpy().copy())

    @staticmethod
    def joined(parts: list[Block]) -> Block:
        return Block(*(np.concatenate([getattr(part, f.name) for part in parts]) for f in fields(Block)))

    def nearest(self, asked: pa.RecordBatch, keep: int) -> Iterator[pa.RecordBatch]:
        """The ``keep`` nearest ids of each probe among the leaves that it visits.

        Products of single-precision units find who can be among the nearest; their scores are
        then computed row by row in double precision, so that equal vectors score equally
        whatever stands beside them.
        """
        first_id = np.cumsum(self.copies) - self.copies
        # Twice the most that rounding can change a product.
        slack = 2 * self.units.shape[1] * np.finfo(np.float32).eps
        together = max(1, ROUGH_SCORES // len(self.leaf))
        for start in range(0, asked.num_rows, together):
            some = asked.slice(start, together)
            questions = _matrix(some["vector"])
            units, rough = unit_rows(questions).astype(np.float32), np.full((len(questions), len(self.leaf)), -np.inf, np.float32)
            visitor, visited = np.repeat(np.arange(len(questions)), some["visits"].value_lengths().to_numpy()), some["visits"].flatten().to_numpy()
            order = np.argsort(visited, kind="stable")
            visitor, visited = visitor[order], visited[order]
            for one in np.unique(visited):
                rows = visitor[slice(*np.searchsorted(visited, [one, one + 1]))]
                begin, end = np.searchsorted(self.leaf, [one, one + 1])
                rough[rows, begin:end] = units[rows] @ self.units[begin:end].T
            least = np.partition(rough, -keep, axis=1)[:, -keep] if len(self.leaf) > keep else np.full(len(questions), -np.inf)
            found = []
            for i, question in enumerate(questions):
                near = np.flatnonzero((rough[i] >= least[i] - slack) & (rough[i] > -np.inf))
                vectors = self.vectors[near].astype(np.float64)
                norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
                score = np.einsum("ij,ij->i", vectors, np.broadcast_to(question, vectors.shape)) / (norms * np.sqrt(question @ question))
                names = self.ids[_ranges(first_id[near], self.copies[near])]
                score, home = np.repeat(score, self.copies[near]), np.repeat(self.leaf[near], self.copies[near])
                best = np.lexsort((names, -score))[:keep]
                found.append((np.full(len(best), some["probe"][i].as_py()), home[best], names[best], score[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["probe", "leaf", "vec_id", "score"])


def best(found: DataFrame, key: str, keep: int) -> DataFrame:
    """The first ``keep`` rows of each ``key`` by score, ties to the smaller id, with their ``rank``."""
    order = Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def calibrated_visits(filed: DataFrame, probes: DataFrame, tree: Tree, neighbours: int, least_recall: float = LEAST_RECALL) -> int:
    """How many leaves a search must visit to find ``least_recall`` of the true neighbours.

    At most ``CALIBRATION_QUERIES`` probes are compared with all vectors. Visits then widen, leaf
    by leaf, until they hold enough of the neighbours found.
    """
    leaves = int((tree.width == 0).sum())
    some = saved(probes.orderBy(F.xxhash64("probe"), "probe").limit(CALIBRATION_QUERIES), "calibration-queries")
    true = best(search(filed, some, tree, leaves, neighbours + 1).where("vec_id <> probe"), "probe", neighbours)
    homes = true.select("probe", "leaf").toPandas().groupby("probe")["leaf"].apply(list)
    questions = some.toArrow()
    met_at = []
    for probe, unit in zip(questions["probe"].to_pylist(), unit_rows(_matrix(questions["vector"].combine_chunks()))):
        visit = {leaf: at for at, leaf in enumerate(tree.best_bins(unit))}
        met_at += [visit[leaf] for leaf in homes.get(probe, [])]
    visits = 1
    while visits < leaves and (np.array(met_at) < visits).mean() < least_recall:
        visits += 1
    return visits


def nearest_neighbours(vectors: DataFrame, queries: Column, neighbours: int = NEIGHBOURS, least_recall: float = LEAST_RECALL) -> DataFrame:
    """The ``neighbours`` nearest rows of each row that ``queries`` selects, itself left out.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id, rank, vec_id, score``.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), queries.alias("asks"))
    rows = rows.where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    twin = [F.xxhash64("vector").alias("twin1"), F.xxhash64(F.lit(1), "vector").alias("twin2")]
    asking = saved(rows.where("asks").select("vec_id", "vector", *twin).distinct(), "queries")
    # Queries with the same vector are answered together, by the name of the smallest id.
    groups = saved(asking.groupBy("twin1", "twin2").agg(F.min(F.struct("vec_id", "vector")).alias("one")).select("twin1", "twin2", "one.vector", F.col("one.vec_id").alias("probe")), "probes")
    # One id more than asked for, as a query may find itself.
    entries = saved(distinct_vectors(rows, neighbours + 1), "distinct-vectors")
    sample = entries.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(TREE_SAMPLE).toArrow()["vector"].combine_chunks()
    if not len(sample) or groups.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = fit_tree(unit_rows(_matrix(sample)))
    filed, probes = file_vectors(entries, tree), file_vectors(groups.select("probe", "vector"), tree)
    visits = calibrated_visits(filed, probes, tree, neighbours, least_recall)
    found = saved(best(search(filed, probes, tree, visits, neighbours + 1), "probe", neighbours + 1).drop("rank"), "neighbours")
    asked = asking.select(F.col("vec_id").alias("query_id"), "twin1", "twin2").join(groups.select("twin1", "twin2", "probe"), ["twin1", "twin2"])
    answers = asked.join(found, "probe").where("vec_id <> query_id")
    return best(answers, "query_id", neighbours).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which five vectors lie nearest to every fiftieth vector of ``embeddings``?"""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
