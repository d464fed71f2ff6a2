"""Regression forests for any number of series, kept as a table with one row per tree.

Spark deals each series' training rows to several tasks, which grow a few trees each, so thousands
of forests are fitted in one job and nothing passes through the driver.  The trees are rows: they
are stored as any table and joined to the rows that they score.  A task holds the rows of one
series, whose number the calendar bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

#: A tree's nodes in breadth-first order: the feature that a node asks for (-1 in a leaf), the largest value
#: that goes to ``child`` (others go to the node behind it), and the mean label.  ``importance``: per feature.
TREE_SCHEMA = (
    "tree int, feature array<int>, threshold array<double>, child array<int>, value array<double>, importance array<double>"
)

#: Trees grown together: enough for long array operations, few enough for their sums to stay in the processor's cache.
TOGETHER = 5


def fit_forests(
    train: DataFrame,
    features: Sequence[str],
    label: str = "label",
    keys: Sequence[str] = ("node_id",),
    trees: int = 100,
    depth: int = 10,
    bins: int = 32,
    seed: int = 42,
    per_task: int = 25,
) -> DataFrame:
    """Fit a forest to the rows of each key; every split considers all features.

    Each tree sees as many rows as there are, drawn with replacement, and splits at up to ``bins``
    quantiles of each feature.  A forest depends on its key's rows alone, not on their order or on the
    cluster.  Rows without a label are ignored; a missing feature counts as the largest value.
    """
    batches = F.explode(F.sequence(F.lit(0), F.lit((trees - 1) // per_task)))
    dealt = train.where(F.col(label).isNotNull()).select(
        *keys, *[F.col(c).cast("double").alias(c) for c in features], F.col(label).cast("double").alias("_label"),
        batches.alias("_batch"),
    )
    # A fixed number of partitions: the rows are few for the work in them, and would be put together by size.
    tasks = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.repartition(tasks, *keys, "_batch")
    schema = StructType([train.schema[k] for k in keys] + StructType.fromDDL(TREE_SCHEMA).fields)

    arrow_schema = to_arrow_schema(schema)

    def fit(rows: pa.Table) -> pa.Table:
        x, y = _matrix(rows, features), rows["_label"].to_numpy()
        order = np.lexsort([*x, y])
        x, y = x[:, order], y[order]
        largest, binned = _binned(x, bins)
        first = rows["_batch"][0].as_py() * per_task
        rngs = [np.random.default_rng([seed, t]) for t in range(first, min(first + per_task, trees))]
        few = [rngs[i : i + TOGETHER] for i in range(0, len(rngs), TOGETHER)]
        grown = [tree for some in few for tree in _grow(largest, binned, y, depth, some)]
        columns = {k: [rows[k][0].as_py()] * len(grown) for k in keys}
        columns["tree"] = list(range(first, first + len(grown)))
        for i, name in enumerate(("feature", "threshold", "child", "value", "importance")):
            columns[name] = [tree[i] for tree in grown]
        return pa.Table.from_pydict(columns, schema=arrow_schema)

    return dealt.groupBy(*keys, "_batch").applyInArrow(fit, schema)


def _matrix(rows: pa.Table, features: Sequence[str]) -> np.ndarray:
    """Features by rows; missing values are infinite."""
    x = np.stack([rows[c].cast(pa.float64()).to_numpy() for c in features])
    return np.where(np.isnan(x), np.inf, x)


def _binned(x: np.ndarray, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest value of each feature's bins, infinite for the last, and the bin of every value."""
    edges = [np.unique(np.quantile(f, np.arange(1, bins) / bins, method="lower")) for f in x]
    largest = np.stack([np.append(e, np.full(bins - len(e), np.inf)) for e in edges])
    return largest, np.stack([np.searchsorted(e, f) for e, f in zip(edges, x, strict=True)])


def _grow(largest: np.ndarray, binned: np.ndarray, y: np.ndarray, depth: int, rngs: Sequence[np.random.Generator]) -> list[list]:
    """One tree for each random generator, all grown together, level by level, from sums of the labels in each node and bin."""
    trees, size, bins = len(rngs), len(y), largest.shape[1]
    weight = np.concatenate([np.bincount(rng.integers(size, size=size), minlength=size) for rng in rngs]).astype(float)
    drawn = np.flatnonzero(weight)
    tree, rows = np.arange(trees), drawn % size
    at, weight = drawn // size, weight[drawn]
    mean, lowest, highest = y.mean(), y.min(), y.max()
    sums = weight * (y[rows] - mean)
    importance, seen, levels = np.zeros((trees, len(binned))), np.zeros(trees, int), []
    for level in range(depth + 1):
        nodes = len(tree)
        count, total = np.bincount(at, weight, nodes), np.bincount(at, sums, nodes)
        best, asks, cut = np.full(nodes, 1e-9), np.full(nodes, -1), np.zeros(nodes, int)
        several = np.bincount(at, minlength=nodes) > 1  # a node of one row stays whole
        if level < depth and several.any():
            kept = several[at]
            at, rows, weight, sums = at[kept], rows[kept], weight[kept], sums[kept]
            best[several], asks[several], cut[several] = _best_splits(
                (np.cumsum(several) - 1)[at], binned, rows, weight, sums, count[several], total[several], bins
            )
        splits = asks >= 0
        np.add.at(importance, (tree[splits], asks[splits]), best[splits])
        seen += np.bincount(tree, minlength=trees)
        pairs, earlier = np.cumsum(splits) - 1, np.cumsum(np.bincount(tree, splits, trees).astype(int))
        children = np.where(splits, seen[tree] + 2 * (pairs - np.append(0, earlier)[tree]), -1)
        levels.append((tree, asks, np.where(splits, largest[asks, cut], 0.0), children, np.clip(mean + total / count, lowest, highest)))
        if not splits.any():
            break
        kept = splits[at]
        at, rows, weight, sums = at[kept], rows[kept], weight[kept], sums[kept]
        at = 2 * pairs[at] + (binned[asks[at], rows] > cut[at])
        tree = np.repeat(tree[splits], 2)
    tree, *columns = map(np.concatenate, zip(*levels, strict=True))
    shares = [i / i.sum() if i.any() else i for i in importance]
    return [[*(c[tree == t] for c in columns), shares[t]] for t in range(trees)]


def _best_splits(at, binned, rows, weight, sums, count, total, bins):
    """The largest gain of each node from a split, its feature (-1: none gains) and the last bin of its left side.

    Deep nodes are many and hold few rows, so gains are only computed for bins that hold rows of their node,
    and only gains above the node's best so far are looked at again.
    """
    nodes, whole = len(count), total * total / count
    best, asks, cut = np.full(nodes, 1e-9), np.full(nodes, -1), np.zeros(nodes, int)
    node_of, place = np.tile(np.arange(nodes), bins), np.empty(len(rows), int)
    for f, codes in enumerate(binned):
        shape = codes.max() + 1, nodes
        np.take(codes * nodes, rows, out=place, mode="clip")
        place += at
        left_n, left = np.bincount(place, weight, shape[0] * nodes), np.bincount(place, sums, shape[0] * nodes)
        filled = np.flatnonzero(left_n > 0)
        for running in left_n.reshape(shape), left.reshape(shape):
            for before, here in zip(running, running[1:], strict=False):
                here += before
        node, left_n, left = node_of[filled], left_n[filled], left[filled]
        right_n, right = count[node] - left_n, total[node] - left
        gain = left * left / left_n + right * right / np.maximum(right_n, 1) - whole[node]
        better = np.flatnonzero((gain > best[node]) & (right_n > 0))
        filled, node, gain = filled[better], node[better], gain[better]
        np.maximum.at(best, node, gain)
        # The first of equal bins counts: it is written last.
        most = np.flatnonzero(gain == best[node])[::-1]
        asks[node[most]], cut[node[most]] = f, filled[most] // nodes
    return best, asks, cut


def predict_forests(forests: DataFrame, rows: DataFrame, features: Sequence[str], keys: Sequence[str] = ("node_id",)) -> DataFrame:
    """Add the mean prediction of each row's forest as ``predicted``.  Rows of keys without a forest are left out."""
    schema = StructType(rows.drop("predicted").schema.fields).add("predicted", DoubleType())
    names = schema.names[:-1]

    def score(given: pa.Table, trees: pa.Table) -> pa.Table:
        if not len(given) or not len(trees):
            return given.select(names).slice(0, 0).append_column("predicted", pa.array([], pa.float64()))
        x, total, every = _matrix(given, features), np.zeros(len(given)), np.arange(len(given))
        lowest, highest = np.inf, -np.inf
        columns = trees.sort_by("tree").select(["feature", "threshold", "child", "value"]).combine_chunks().columns
        ends = np.cumsum(pc.list_value_length(columns[0]).to_numpy())
        columns = [pc.list_flatten(c).to_numpy() for c in columns]
        for first, end in zip([0, *ends[:-1]], ends, strict=True):
            feature, threshold, child, value = (c[first:end] for c in columns)
            at = np.zeros(len(given), int)
            while (inner := feature[at] >= 0).any():
                at = np.where(inner, child[at] + (x[feature[at], every] > threshold[at]), at)
            total += value[at]
            lowest, highest = min(lowest, value.min()), max(highest, value.max())
        return given.select(names).append_column("predicted", pa.array(np.clip(total / len(trees), lowest, highest)))

    return rows.groupBy(*keys).cogroup(forests.groupBy(*keys)).applyInArrow(score, schema)


def importance_table(forests: DataFrame, features: Sequence[str], keys: Sequence[str] = ("node_id",)) -> DataFrame:
    """Share of each feature in the error that a key's trees remove, ranked from 1 (largest), ties by name.

    Shares add up to 1; forests without any split give each feature the same.
    """
    names = F.array(*[F.lit(f) for f in features])
    each = forests.select(*keys, F.posexplode("importance").alias("i", "part")).groupBy(*keys, "i").agg(F.avg("part").alias("part"))
    share = F.coalesce(F.try_divide("part", F.sum("part").over(Window.partitionBy(*keys))), F.lit(1 / len(features)))
    found = each.select(*keys, F.get(names, F.col("i")).alias("feature"), share.alias("importance"))
    ranked = Window.partitionBy(*keys).orderBy(F.desc("importance"), "feature")
    return found.withColumn("rank", F.row_number().over(ranked).cast("int"))
