"""Regression forests of any depth, grown in parts.

Features are binned, and a row's bins are packed into one long. Nodes with many rows are split
by histograms that Spark sums over all partitions, level by level. As soon as a node has at most
``PART_ROWS`` rows, its rows are shuffled together and the rest of its branch, a "part", is grown
in one task. No task holds a whole table, and deep levels cost no further pass over the data.
Rows travel between tasks in blocks, as arrays in binary columns: every tree needs most of them.
Nodes are numbered as in a heap: the root is 1, the children of i are 2i and 2i + 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridepulse.session import cut_lineage

# Most rows, repeats included, of a branch that is grown in one task.
PART_ROWS = 1_000_000
# Most histograms that one pass over the rows fills.
NODES_PER_PASS = 1_000
# Bins of one byte each are packed into a long.
MAX_FEATURES = 8
MAX_BINS = 256
# A split must reduce the squared error by more than rounding can.
LEAST_GAIN = 1e-9
NODE_SCHEMA = "part int, tree int, node long, feature int, bin int, value double, gain double"
TOP = -1


def bin_edges(rows: DataFrame, features: Sequence[str], bins: int) -> list[np.ndarray]:
    """Per feature the upper edges of its bins: between all values if these are few, else at quantiles."""
    pairs = F.array(*[F.struct(F.lit(i).alias("feature"), F.col(c).alias("value")) for i, c in enumerate(features)])
    values = rows.select(F.explode(pairs).alias("pair")).select("pair.*").where(~F.isnan("value")).distinct()
    rank = F.row_number().over(Window.partitionBy("feature").orderBy("value"))
    first = values.withColumn("rank", rank).where(F.col("rank") <= bins + 1).collect()
    few = [np.sort([r["value"] for r in first if r["feature"] == i]) for i in range(len(features))]
    many = [i for i, v in enumerate(few) if len(v) > bins]
    edges = [(v[1:] + v[:-1]) / 2 for v in few]
    shares = [k / bins for k in range(1, bins)]
    for i, cuts in zip(many, rows.approxQuantile([features[i] for i in many], shares, 0.1 / bins) if many else []):
        edges[i] = np.unique(cuts)
    return edges


def with_code(rows: DataFrame, features: Sequence[str], edges: list[np.ndarray], out: str) -> DataFrame:
    """Add ``out``: the bins of the features, one byte each. A value on an edge belongs to the bin below it."""
    cut = [(c, f"_bin{i}", [-np.inf, *np.nextafter(e, np.inf).tolist(), np.inf]) for i, (c, e) in enumerate(zip(features, edges)) if len(e)]
    code = F.lit(0).cast("long")
    if cut:
        columns, bins, splits = (list(x) for x in zip(*cut))
        rows = Bucketizer(inputCols=columns, outputCols=bins, splitsArray=splits, handleInvalid="keep").transform(rows)
        for name in bins:
            # NaN has a bucket of its own after the others.
            code = code.bitwiseOR(F.shiftleft(F.least(F.col(name).cast("long"), F.lit(MAX_BINS - 1)), 8 * int(name[4:])))
    return rows.withColumn(out, code).drop(*[b for _, b, _ in cut])


def unpacked(codes: pd.Series | np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(codes, np.int64).view(np.uint8).reshape(-1, MAX_FEATURES)


def mixed(x: np.ndarray, *salts: int) -> np.ndarray:
    """Pseudo-random unsigned longs that depend on x and the salts only."""
    x = x.astype(np.uint64)
    for salt in (*salts, 0):
        x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x = x ^ (x >> np.uint64(31))
    return x


POISSON = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 16)]))


def repeats(ids: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """How often the tree's bootstrap sample holds each row: Poisson with mean 1."""
    return np.searchsorted(POISSON[:-1], (mixed(ids, seed, tree) >> np.uint64(11)) / 2.0**53)


def open_features(nodes: np.ndarray, tree: int, seed: int, count: int, of: int) -> np.ndarray:
    """Which features each node may split by: ``count`` drawn at random for every node."""
    if count >= of:
        return np.ones((len(nodes), of), bool)
    draws = np.column_stack([mixed(nodes, seed, tree, f + 1) for f in range(of)])
    return draws.argsort(axis=1).argsort(axis=1) < count


def descend(tree: dict[str, np.ndarray], bins: np.ndarray, levels: int | None = None, start: np.ndarray | None = None) -> np.ndarray:
    """Position in ``tree`` (nodes in ascending order) that each row reaches from the root, or from ``start``."""
    at = np.zeros(len(bins), np.int64) if start is None else start.copy()
    left = np.searchsorted(tree["node"], 2 * tree["node"])
    live = np.arange(len(bins))
    while levels is None or levels > 0:
        live = live[tree["feature"][at[live]] >= 0]
        if not len(live):
            break
        here = at[live]
        at[live] = left[here] + (bins[live, tree["feature"][here]] > tree["bin"][here])
        levels = None if levels is None else levels - 1
    return at


def by_part(part: np.ndarray, *columns: np.ndarray):
    """Each part that occurs in ``part``, with its values of the columns."""
    order = np.argsort(part, kind="stable")
    starts = np.flatnonzero(np.diff(part[order], prepend=-2))
    for rows in np.split(order, starts[1:]) if len(order) else []:
        yield int(part[rows[0]]), *[c[rows] for c in columns]


def joined(blocks: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(blocks), kind)


def cells(code: np.ndarray, w: np.ndarray, wy: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows with equal bins summed up: no split can part them."""
    order = np.argsort(code)
    starts = np.flatnonzero(np.append(True, np.diff(code[order]) != 0))
    return code[order][starts], np.add.reduceat(w[order], starts), np.add.reduceat(wy[order], starts)


def cuts_by_histogram(slot, column, w, wy, weight, total, base) -> tuple[np.ndarray, np.ndarray]:
    """Per node the largest gain that a cut of this column brings, and the cut: for nodes with many rows."""
    m, width = len(weight), int(column.max()) + 1
    lw, ls = (np.bincount(slot * width + column, v, m * width).reshape(m, width).cumsum(axis=1) for v in (w, wy))
    rw, rs = weight[:, None] - lw, total[:, None] - ls
    ok = (lw > 0) & (rw > 0)
    lw[~ok] = rw[~ok] = 1
    won = np.where(ok, ls**2 / lw + rs**2 / rw - base[:, None], -1.0)
    cut = won.argmax(axis=1)
    return won[np.arange(m), cut], cut


def cuts_by_sorting(slot, column, w, wy, weight, total, base) -> tuple[np.ndarray, np.ndarray]:
    """As ``cuts_by_histogram``, for many nodes with few rows each."""
    shift = len(slot).bit_length()
    keys = np.sort(((slot << 8 | column) << shift) | np.arange(len(slot)))
    row, key = keys & ((1 << shift) - 1), keys >> shift
    last = np.flatnonzero(np.append(key[1:] != key[:-1], True))
    owner = key[last] >> 8
    ends = np.flatnonzero(np.append(owner[1:] != owner[:-1], True))
    sizes, inner = np.diff(ends, prepend=-1), np.ones(len(last), bool)
    inner[ends] = False
    sums = [np.cumsum(v[row])[last] for v in (w, wy)]
    lw, ls = ((s - np.repeat(np.append(0.0, s[ends[:-1]]), sizes))[inner] for s in sums)
    owner, at = owner[inner], key[last[inner]] & 255
    won = ls**2 / lw + (total[owner] - ls)**2 / (weight[owner] - lw) - base[owner]
    best, cut = np.full(len(weight), -1.0), np.zeros(len(weight), np.int64)
    np.maximum.at(best, owner, won)
    hit = np.flatnonzero(won == best[owner])[::-1]
    cut[owner[hit]] = at[hit]
    return best, cut


def grow(bins: np.ndarray, w: np.ndarray, wy: np.ndarray, root: int, depth: int, allowed) -> pd.DataFrame:
    """The branch below ``root``, all nodes of a level at once; ``allowed(nodes)`` tells their features."""
    columns = [np.ascontiguousarray(c) for c in bins.T]
    nodes, slot, levels = np.array([root], np.int64), np.zeros(len(w), np.int64), []
    while True:
        m = len(nodes)
        weight, total = np.bincount(slot, w, m), np.bincount(slot, wy, m)
        base = total**2 / weight
        gain, feature, cut = LEAST_GAIN * (1 + base), np.full(m, -1), np.zeros(m, np.int64)
        may = allowed(nodes)
        for f in range(may.shape[1] if depth > 0 else 0):
            rows = slot, columns[f], w, wy
            if not may[:, f].all():
                here = may[slot, f]
                rows = [c[here] for c in rows]
            if len(rows[0]):
                few = m * (int(rows[1].max()) + 1) <= len(rows[0])
                won, at = (cuts_by_histogram if few else cuts_by_sorting)(*rows, weight, total, base)
                better = may[:, f] & (won > gain)
                gain[better], feature[better], cut[better] = won[better], f, at[better]
        split = feature >= 0
        levels.append(pd.DataFrame({"node": nodes, "feature": feature, "bin": cut, "value": total / weight,
                                    "gain": np.where(split, gain, 0.0)}))
        if not split.any():
            return pd.concat(levels)
        by, above, right = feature[slot], cut[slot], np.zeros(len(w), bool)
        for f, column in enumerate(columns):
            right |= (by == f) & (column > above)
        keep = by >= 0
        slot = (2 * (np.cumsum(split) - 1)[slot] + right)[keep]
        w, wy, columns = w[keep], wy[keep], [c[keep] for c in columns]
        nodes = (2 * nodes[split][:, None] + [0, 1]).ravel()
        depth -= 1


@dataclass
class ForestModel:
    """A fitted forest. ``top`` holds the nodes above the parts, ``nodes`` those of the parts."""
    features: list[str]
    edges: list[np.ndarray]
    top: pd.DataFrame
    nodes: DataFrame

    def predictions(self, rows: DataFrame, settings: Sequence[tuple[int | None, int | None]]) -> DataFrame:
        """``rows`` with predictions p0, p1, ...: one for each (trees, depth), where None stands for all.

        The first trees of a forest, cut at a depth, are the forest that a fit with these settings gives.
        """
        tops, depths = top_trees(self.top), sorted({d for _, d in settings}, key=lambda d: (d is None, d))

        def deal(batches):
            for batch in batches:
                codes, bins = batch["code"].to_numpy(), unpacked(batch["code"])
                # Codes are distinct, so the first one names the block.
                yield pd.DataFrame([(part, codes[0], own.tobytes()) for top in tops.values()
                                    for part, own in by_part(top["leads_to"][descend(top, bins)], codes)], columns=["part", "block", "codes"])

        def walk(branch: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
            if not len(blocks):
                return pd.DataFrame({"block": [], "tree": [], "codes": [], "votes": []})
            branch = branch.sort_values("node")
            arrays = {c: branch[c].to_numpy() for c in ("node", "feature", "bin", "value")}
            tree, root = int(branch["tree"].iloc[0]), int(arrays["node"][0])
            above, codes, votes = root.bit_length() - 1, joined(blocks["codes"], np.int64), []
            bins, at, reached = unpacked(codes), None, above
            for depth in depths:  # ascending, so each goes on where the last one ended
                if depth is not None and depth < above:
                    votes.append(np.full(len(codes), tops[tree]["value"][np.searchsorted(tops[tree]["node"], root >> (above - depth))]))
                else:
                    at, reached = descend(arrays, bins, None if depth is None else depth - reached, at), depth
                    votes.append(arrays["value"][at])
            ends = np.cumsum(blocks["codes"].str.len() // 8)[:-1]
            return pd.DataFrame({"block": blocks["block"], "tree": tree, "codes": blocks["codes"],
                                 "votes": [v.tobytes() for v in np.split(np.column_stack(votes), ends)]})

        def mean(pieces: pd.DataFrame) -> pd.DataFrame:
            pieces = pieces.sort_values("tree", kind="stable")
            codes, at = np.unique(joined(pieces["codes"], np.int64), return_inverse=True)
            votes, tree = joined(pieces["votes"], float).reshape(-1, len(depths)), np.repeat(pieces["tree"], pieces["codes"].str.len() // 8)
            out = {"_code": codes}
            for i, (trees, depth) in enumerate(settings):
                count = len(tops) if trees is None else min(trees, len(tops))
                out[f"p{i}"] = np.bincount(at, np.where(tree < count, votes[:, depths.index(depth)], 0.0)) / count
            return pd.DataFrame(out)

        coded = with_code(rows, self.features, self.edges, "_code")
        asked = coded.select(F.col("_code").alias("code")).distinct().mapInPandas(deal, "part int, block long, codes binary")
        votes = self.nodes.groupBy("part").cogroup(asked.groupBy("part")).applyInPandas(walk, "block long, tree int, codes binary, votes binary")
        means = votes.groupBy("block").applyInPandas(mean, "_code long, " + ", ".join(f"p{i} double" for i in range(len(settings))))
        return coded.join(means, "_code").drop("_code")

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.predictions(rows, [(None, None)]).withColumnRenamed("p0", "prediction")

    def importances(self) -> dict[str, float]:
        """Each feature's share of the error that a tree's splits remove, averaged over the trees; the sum is 1."""
        spark = self.nodes.sparkSession
        gains = (self.nodes.unionByName(spark.createDataFrame(self.top, NODE_SCHEMA)).where("feature >= 0")
                 .groupBy("tree", "feature").agg(F.sum("gain").alias("gain")).toPandas())
        shares = gains["gain"] / gains.groupby("tree")["gain"].transform("sum")
        total = shares.groupby(gains["feature"]).sum() / max(shares.sum(), 1e-300)
        return {name: float(total.get(i, 0.0)) for i, name in enumerate(self.features)}

    def save(self, path: str) -> None:
        """Write the model as two tables, nodes and edges, over an earlier one."""
        spark = self.nodes.sparkSession
        self.nodes.unionByName(spark.createDataFrame(self.top, NODE_SCHEMA)).write.mode("overwrite").parquet(f"{path}/nodes")
        spark.createDataFrame([(i, c, e.tolist()) for i, (c, e) in enumerate(zip(self.features, self.edges))],
                              "position int, feature string, edges array<double>").write.mode("overwrite").parquet(f"{path}/edges")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForestModel:
        edges, nodes = spark.read.parquet(f"{path}/edges").orderBy("position").collect(), spark.read.parquet(f"{path}/nodes")
        return cls([r["feature"] for r in edges], [np.array(r["edges"], float) for r in edges],
                   nodes.where(F.col("part") == TOP).toPandas(), nodes.where(F.col("part") != TOP))


def top_trees(top: pd.DataFrame) -> dict[int, dict[str, np.ndarray]]:
    """The nodes above the parts by tree. A leaf among them leads to the part whose number its bin holds."""
    out = {}
    for tree, rows in top.sort_values(["tree", "node"]).groupby("tree"):
        out[int(tree)] = {c: rows[c].to_numpy() for c in ("node", "feature", "bin", "value")}
        out[int(tree)]["leads_to"] = np.where(rows["feature"] < 0, rows["bin"], TOP)
    return out


@dataclass(frozen=True)
class Forest:
    """Bootstrap-aggregated regression trees; ``subset`` features, or all, are open to each split."""
    trees: int
    depth: int
    subset: str = "all"
    seed: int = 17
    label: str = "num_rides"
    bins: int = MAX_BINS

    def fit(self, train: DataFrame, features: Sequence[str]) -> ForestModel:
        if len(features) > MAX_FEATURES:
            raise ValueError(f"a forest takes at most {MAX_FEATURES} features")
        edges = bin_edges(train, features, self.bins)
        rows = cut_lineage(with_code(train, features, edges, "code").select("code", F.col(self.label).cast("double").alias("y"))
                           .withColumn("id", F.monotonically_increasing_id()))
        top, whole = self._top(rows, len(features))
        return ForestModel(list(features), edges, top, cut_lineage(self._parts(rows, top, whole, len(features))))

    def _allowed(self, tree: int, of: int):
        count = of if self.subset == "all" else int(self.subset)
        return lambda nodes: open_features(nodes, tree, self.seed, count, of)

    def _top(self, rows: DataFrame, of: int) -> tuple[pd.DataFrame, list[int]]:
        """Split nodes until they fit into one task. Returns them and the parts that are whole as they are."""
        n, mean = rows.agg(F.count("y"), F.avg("y")).first()
        done = {(t, 1): [-1, 0, mean or 0.0, 0.0] for t in range(self.trees)}
        wide, whole = list(done) if n > PART_ROWS and self.depth > 0 else [], set()
        while wide:
            found = [r for i in range(0, len(wide), NODES_PER_PASS)
                     for r in self._best_splits(rows, done, wide[i:i + NODES_PER_PASS], of)]
            wide = []
            for r in found:
                key = (r["tree"], r["node"])
                done[key] = [r["feature"], r["bin"], r["value"], r["gain"]]
                if r["feature"] < 0:
                    whole.add(key)
                    continue
                for side, weight, value in ((0, r["lw"], r["lv"]), (1, r["rw"], r["rv"])):
                    child = (r["tree"], 2 * r["node"] + side)
                    done[child] = [-1, 0, value, 0.0]
                    if weight > PART_ROWS:
                        (wide.append if child[1].bit_length() <= self.depth else whole.add)(child)
        top = self._table(done)
        ends = top["feature"] < 0
        top.loc[ends, "bin"] = np.arange(ends.sum())
        return top, [int(b) for t, k, f, b in zip(top["tree"], top["node"], top["feature"], top["bin"]) if f < 0 and (t, k) in whole]

    @staticmethod
    def _table(done: dict) -> pd.DataFrame:
        return pd.DataFrame([(TOP, t, k, *v) for (t, k), v in done.items()],
                            columns=["part", "tree", "node", "feature", "bin", "value", "gain"])

    def _best_splits(self, rows: DataFrame, done: dict, wide: list[tuple[int, int]], of: int) -> list:
        tops, seed = top_trees(self._table(done)), self.seed
        slots = {t: np.full(len(tops[t]["node"]), -1) for t, _ in wide}
        for i, (t, k) in enumerate(wide):
            slots[t][np.searchsorted(tops[t]["node"], k)] = i

        def count(batches):
            sums = np.zeros((2, of, len(wide) * MAX_BINS))
            for batch in batches:
                bins, ids, y = unpacked(batch["code"]), batch["id"].to_numpy(), batch["y"].to_numpy()
                for t, slot_of in slots.items():
                    slot, w = slot_of[descend(tops[t], bins)], repeats(ids, seed, t)
                    here = np.flatnonzero((slot >= 0) & (w > 0))
                    for f in range(of):
                        at = slot[here] * MAX_BINS + bins[here, f]
                        sums[0, f] += np.bincount(at, w[here], sums.shape[2])
                        sums[1, f] += np.bincount(at, w[here] * y[here], sums.shape[2])
            by_node = sums.reshape(2, of, len(wide), MAX_BINS)
            yield pd.DataFrame({"slot": range(len(wide)), "sums": [by_node[:, :, i].tobytes() for i in range(len(wide))]})

        def choose(pieces: pd.DataFrame) -> pd.DataFrame:
            tree, node = wide[int(pieces["slot"].iloc[0])]
            sums = sum(np.frombuffer(b).reshape(2, of, MAX_BINS) for b in pieces["sums"])
            (weight, total), (lw, ls) = sums[:, 0].sum(axis=1), np.cumsum(sums, axis=2)
            rw, rs, base = weight - lw, total - ls, total**2 / weight
            ok = (lw > 0) & (rw > 0) & self._allowed(tree, of)(np.array([node]))[0][:, None]
            gain = np.where(ok, ls**2 / np.where(ok, lw, 1) + rs**2 / np.where(ok, rw, 1) - base, -1.0)
            f, b = np.unravel_index(gain.argmax(), gain.shape)
            if gain[f, b] <= LEAST_GAIN * (1 + base):
                return pd.DataFrame([(tree, node, -1, 0, total / weight, 0.0, 0.0, 0.0, 0.0, 0.0)])
            return pd.DataFrame([(tree, node, f, b, total / weight, gain[f, b], lw[f, b], ls[f, b] / lw[f, b], rw[f, b], rs[f, b] / rw[f, b])])

        return rows.mapInPandas(count, "slot int, sums binary").groupBy("slot").applyInPandas(
            choose, "tree int, node long, feature int, bin int, value double, gain double, lw double, lv double, rw double, rv double").collect()

    def _parts(self, rows: DataFrame, top: pd.DataFrame, whole: list[int], of: int) -> DataFrame:
        tops, seed, depth = top_trees(top), self.seed, self.depth
        ends = top[top["feature"] < 0].set_index("bin")
        roots = {int(p): (int(t), int(k)) for p, t, k in zip(ends.index, ends["tree"], ends["node"])}

        def deal(batches):
            for batch in batches:
                codes, ids, y = (batch[c].to_numpy() for c in ("code", "id", "y"))
                bins, out = unpacked(codes), []
                for t, tree in tops.items():
                    w = repeats(ids, seed, t).astype(np.uint8)
                    part = tree["leads_to"][descend(tree, bins)]
                    here = np.flatnonzero((w > 0) & ~np.isin(part, whole))
                    out += [(key, *[v.tobytes() for v in own]) for key, *own in by_part(part[here], codes[here], w[here], y[here])]
                yield pd.DataFrame(out, columns=["part", "codes", "w", "y"])

        def finish(blocks: pd.DataFrame) -> pd.DataFrame:
            part, w = int(blocks["part"].iloc[0]), joined(blocks["w"], np.uint8).astype(float)
            tree, root = roots[part]
            code, w, wy = cells(joined(blocks["codes"], np.int64), w, w * joined(blocks["y"], float))
            branch = grow(unpacked(code), w, wy, root, depth - root.bit_length() + 1, self._allowed(tree, of))
            return branch.assign(part=part, tree=tree)

        grown = rows.mapInPandas(deal, "part int, codes binary, w binary, y binary").groupBy("part").applyInPandas(finish, NODE_SCHEMA)
        if not whole:
            return grown
        leaves = ends.loc[whole].reset_index().assign(part=whole, bin=0)
        return grown.unionByName(rows.sparkSession.createDataFrame(leaves[[c.split()[0] for c in NODE_SCHEMA.split(", ")]], NODE_SCHEMA))
