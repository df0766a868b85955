"""Gradient-boosted regression trees for squared error.

Features are binned and rows with equal bins become one cell with a row count and a sum of errors, which is all that
squared error needs. Cells stay cached in blocks of NumPy arrays. Every level of every tree is one short job that adds up a
small histogram over the blocks, so only sums, never rows, reach Spark's driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.operators.forests import LEAST_GAIN, MAX_BINS, bin_edges, descend, unpacked, with_code
from ridepulse.session import cut_lineage

# Trees after which the cells' errors are stored anew instead of being derived from older ones.
TREES_PER_STORE = 10
KEPT = StorageLevel.MEMORY_AND_DISK

Block = tuple[np.ndarray, np.ndarray, np.ndarray]  # bins, rows and summed error of every cell
Tree = dict[str, np.ndarray]


def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A partition's cells as one block."""
    cells = list(batches)
    if cells:
        cells = pd.concat(cells)
        block = unpacked(cells["code"]), cells["n"].to_numpy(), cells["error"].to_numpy()
        yield pd.DataFrame({"block": [pickle.dumps(block)]})


def as_tree(nodes: dict[int, list]) -> Tree:
    """``nodes`` has [feature, bin, value] by heap number; a leaf's feature is -1."""
    order = sorted(nodes)
    columns = list(zip(*[nodes[k] for k in order]))
    return {"node": np.array(order, np.int64), "feature": np.array(columns[0], np.int64),
            "bin": np.array(columns[1], np.int64), "value": np.array(columns[2], float)}


def after(block: Block, trees: Sequence[Tree]) -> Block:
    """The block with the errors that the trees leave."""
    bins, n, error = block
    for tree in trees:
        error = error - n * tree["value"][descend(tree, bins)]
    return bins, n, error


def histogram(block: Block, tree: Tree, nodes: Sequence[int], of: int) -> np.ndarray:
    """Rows and summed error by node, feature and bin."""
    bins, n, error = block
    slots = np.full(len(tree["node"]), -1)
    slots[np.searchsorted(tree["node"], nodes)] = range(len(nodes))
    slot = slots[descend(tree, bins)]
    if (slot < 0).any():
        here = slot >= 0
        slot, bins, n, error = slot[here], bins[here], n[here], error[here]
    size, base = len(nodes) * MAX_BINS, slot * MAX_BINS
    return np.array([[np.bincount(base + bins[:, f], v, size) for f in range(of)] for v in (n, error)]).reshape(2, of, len(nodes), MAX_BINS)


@dataclass
class BoostedModel:
    features: list[str]
    edges: list[np.ndarray]
    trees: list[Tree]

    def transform(self, rows: DataFrame) -> DataFrame:
        trees = self.trees

        @F.pandas_udf("double")
        def predict(codes: pd.Series) -> pd.Series:
            bins = unpacked(codes)
            return pd.Series(sum((t["value"][descend(t, bins)] for t in trees), np.zeros(len(bins))))

        return with_code(rows, self.features, self.edges, "_code").withColumn("prediction", predict("_code")).drop("_code")


@dataclass(frozen=True)
class Boosting:
    """``rounds`` trees of ``depth``: the first fits the label, each later one takes a step of ``rate`` along the gradient
    of the squared error, which is twice the remaining error."""
    rounds: int = 100
    depth: int = 3
    rate: float = 0.1
    label: str = "num_rides"
    bins: int = MAX_BINS

    def fit(self, train: DataFrame, features: Sequence[str]) -> BoostedModel:
        edges, of = bin_edges(train, features, self.bins), len(features)
        label = F.col(self.label).cast("double")
        cells = cut_lineage(with_code(train, features, edges, "code").groupBy("code")
                            .agg(F.count(label).cast("double").alias("n"), F.sum(label).alias("error")).where("n > 0"))
        blocks = cells.mapInPandas(packed, "block binary").rdd.map(lambda row: pickle.loads(row["block"])).persist(KEPT)
        trees, fresh = [], []
        for number in range(self.rounds):
            tree = self._tree(blocks, tuple(fresh), of, 2 * self.rate if number else 1.0)
            trees.append(tree)
            fresh.append(tree)
            if len(fresh) == TREES_PER_STORE:
                older, done, fresh = blocks, tuple(fresh), []
                blocks = older.map(lambda block, done=done: after(block, done)).persist(KEPT)
                blocks.count()
                older.unpersist()
        blocks.unpersist()
        return BoostedModel(list(features), edges, trees)

    def _tree(self, blocks: RDD, fresh: tuple[Tree, ...], of: int, step: float) -> Tree:
        """The next tree, its values times ``step``. ``fresh`` are the trees that the blocks' errors don't account for yet."""
        nodes, ends = {1: [-1, 0, 0.0]}, [1]
        for _ in range(self.depth):
            tree, asked = as_tree(nodes), tuple(ends)
            sums = blocks.map(lambda block: histogram(after(block, fresh), tree, asked, of)).fold(0.0, np.add)
            ends = []
            for k, node in enumerate(asked if np.ndim(sums) else ()):
                n, error = sums[:, :, k]
                (left, lost), weight, total = np.cumsum(sums[:, :, k], axis=2), n[0].sum(), error[0].sum()
                right, base = weight - left, total**2 / weight
                inner = (left > 0) & (right > 0)
                gain = np.where(inner, lost**2 / np.where(inner, left, 1) + (total - lost)**2 / np.where(inner, right, 1) - base, -1.0)
                f, b = np.unravel_index(gain.argmax(), gain.shape)
                nodes[node] = [-1, 0, step * total / weight]
                if gain[f, b] > LEAST_GAIN * (1 + base):
                    nodes[node][:2] = f, b
                    nodes[2 * node] = [-1, 0, step * lost[f, b] / left[f, b]]
                    nodes[2 * node + 1] = [-1, 0, step * (total - lost[f, b]) / right[f, b]]
                    ends += [2 * node, 2 * node + 1]
            if not ends:
                break
        return as_tree(nodes)
