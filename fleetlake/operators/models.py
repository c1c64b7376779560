"""Anomaly and failure models trained and applied on Spark.

* Isolation forest (Liu et al., ICDM 2008) and random cut forest (Guha et al.,
  ICML 2016): each tree is grown from a bounded sample (``sample`` rows chosen
  by a hash of the row key and seed, so the choice does not depend on
  partitioning) with ``groupBy(tree).applyInPandas``; the forest is a small
  table of nodes, broadcast to ``mapInPandas`` scorers that stream the whole
  feature matrix in Arrow batches.
* Reconstruction error: MLlib ``PCA`` on standardised features; the residual
  norm is plain column arithmetic with the k components as constants.
* Equipment and failure classifiers: MLlib random forests and boosted trees.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.session import ship_package

NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()), T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()), T.StructField("split", T.DoubleType()),
    T.StructField("left", T.IntegerType()), T.StructField("right", T.IntegerType()),
    T.StructField("size", T.IntegerType())])


def average_path_length(n: float) -> float:
    """c(n): mean path length of an unsuccessful search in a binary search tree."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


def forest_sample(features: DataFrame, key: str, columns: list[str], trees: int, sample: int,
                  seed: int) -> DataFrame:
    """``sample`` rows per tree, chosen by the smallest hashes of (key, seed, tree).

    Every row may enter every tree.  Each partition keeps its own smallest hashes
    per tree in one pass, and the smallest of those make the tree's rows, so the
    result doesn't depend on how the rows are partitioned.
    """
    rows = features.select(key, *columns, F.xxhash64(F.col(key), F.lit(seed)).alias("_h"))

    def smallest(batches):
        pool = None
        for pdf in batches:
            pool = pdf if pool is None else pd.concat([pool, pdf], ignore_index=True)
            keep = np.unique(np.concatenate([at for at, _ in _per_tree(pool["_h"], trees, sample)]))
            pool = pool.iloc[keep].reset_index(drop=True)
        if pool is not None:
            for tree, (at, hashes) in enumerate(_per_tree(pool["_h"], trees, sample)):
                yield pool.iloc[at].assign(tree=tree, _h=hashes)

    schema = T.StructType([*rows.schema.fields, T.StructField("tree", T.IntegerType())])
    w = Window.partitionBy("tree").orderBy("_h", key)
    chosen = rows.mapInPandas(smallest, schema).withColumn("_rn", F.row_number().over(w))
    return chosen.filter(F.col("_rn") <= sample).drop("_rn", "_h")


def _per_tree(hashes: pd.Series, trees: int, sample: int):
    """For each tree the places of its ``sample`` smallest hashes, and those hashes."""
    base = hashes.to_numpy().astype("int64").view("uint64")
    for tree in range(trees):
        mixed = (base ^ np.uint64(tree + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)).view("int64")
        at = np.argpartition(mixed, sample - 1)[:sample] if len(mixed) > sample else np.arange(len(mixed))
        yield at, mixed[at]


def _grow_tree(x: np.ndarray, rng: np.random.Generator, height_limit: int, cut: str) -> list[tuple]:
    """Grow one tree; returns rows (node, feature, split, left, right, size)."""
    nodes: list[tuple] = []

    def build(idx: np.ndarray, depth: int) -> int:
        node = len(nodes)
        nodes.append(None)
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        span = hi - lo
        if depth >= height_limit or len(idx) <= 1 or not np.any(span > 0):
            nodes[node] = (node, -1, 0.0, -1, -1, len(idx))
            return node
        if cut == "range":
            f = int(rng.choice(len(span), p=span / span.sum()))
        else:
            f = int(rng.choice(np.flatnonzero(span > 0)))
        s = float(rng.uniform(lo[f], hi[f]))
        left_idx, right_idx = idx[sub[:, f] < s], idx[sub[:, f] >= s]
        if len(left_idx) == 0 or len(right_idx) == 0:
            nodes[node] = (node, -1, 0.0, -1, -1, len(idx))
            return node
        left = build(left_idx, depth + 1)
        right = build(right_idx, depth + 1)
        nodes[node] = (node, f, s, left, right, len(idx))
        return node

    build(np.arange(len(x)), 0)
    return nodes


def fit_forest(features: DataFrame, columns: list[str], key: str = "record_seq", trees: int = 100,
               sample: int = 256, seed: int = 42, cut: str = "uniform") -> DataFrame:
    """Train an isolation forest (``cut='uniform'``) or random cut forest (``cut='range'``).

    Returns the forest as a node table (tree, node, feature, split, left, right, size).
    """
    ship_package(features.sparkSession)
    height = int(math.ceil(math.log2(max(sample, 2))))
    rows = forest_sample(features, key, columns, trees, sample, seed)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(key)
        rng = np.random.default_rng([seed, tree])
        x = pdf[columns].to_numpy(dtype="float64")
        nodes = _grow_tree(x, rng, height, cut)
        out = pd.DataFrame(nodes, columns=["node", "feature", "split", "left", "right", "size"])
        out.insert(0, "tree", tree)
        return out

    return rows.groupBy("tree").applyInPandas(grow, NODE_SCHEMA)


def prepared_tree(tree: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """A tree as arrays by node: feature, split, both children, path length if a row ends there; and its height.

    The children of a leaf are the leaf itself, so all rows can take the same number of steps.
    """
    feature, left, right = (tree[c].to_numpy() for c in ("feature", "left", "right"))
    inner, own = feature >= 0, np.arange(len(tree))
    depth = np.zeros(len(tree))
    for node in np.flatnonzero(inner):  # parents come before their children
        depth[[left[node], right[node]]] = depth[node] + 1
    children = np.stack([np.where(inner, left, own), np.where(inner, right, own)], axis=1).ravel()
    length = depth + np.array([average_path_length(n) for n in tree["size"]])
    return np.where(inner, feature, 0), tree["split"].to_numpy(), children, length, int(depth.max())


def _path_lengths(x: np.ndarray, tree: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]) -> np.ndarray:
    feature, split, children, length, height = tree
    flat, row = x.ravel(), np.arange(len(x)) * x.shape[1]
    node = np.zeros(len(x), dtype=np.int64)
    for _ in range(height):
        node = children[2 * node + ~(flat[row + feature[node]] < split[node])]
    return length[node]


def score_forest(features: DataFrame, forest: DataFrame, columns: list[str], sample: int = 256,
                 keep: tuple = ("record_seq", "device_id"), out: str = "score") -> DataFrame:
    """Anomaly score 2^(-E(h)/c(sample)) per row, in (0, 1]; higher is more anomalous.

    The forest (trees x nodes, bounded by the sample size) is collected once
    and broadcast; rows stream through ``mapInPandas`` in Arrow batches.
    """
    spark = features.sparkSession
    ship_package(spark)
    nodes = forest.toPandas()
    trees = [prepared_tree(g.sort_values("node")) for _, g in nodes.groupby("tree")]
    bc = spark.sparkContext.broadcast(trees)
    c = average_path_length(sample)
    fields = [features.schema[k] for k in keep] + [T.StructField(out, T.DoubleType())]
    schema = T.StructType(fields)

    def score(batches):
        forest_trees = bc.value
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype="float64")
            total = np.zeros(len(pdf))
            for tree in forest_trees:
                total += _path_lengths(x, tree)
            mean = total / max(len(forest_trees), 1)
            res = pdf[list(keep)].copy()
            res[out] = np.power(2.0, -mean / c) if c > 0 else 1.0
            yield res

    return features.select(*keep, *columns).mapInPandas(score, schema)


def exact_percentile(df: DataFrame, column: str, q: float, accuracy: int | None = None) -> float | None:
    """Exact percentile with linear interpolation at position q*(n-1), computed distributedly.

    An approximate sketch brackets the two order statistics; only the rows
    inside the bracket are ranked exactly.  The bracket is widened until it is
    proven to hold them, so the answer is exact at any size.
    """
    vals = df.select(F.col(column).alias("v")).filter(F.col("v").isNotNull())
    n = vals.count()
    if n == 0:
        return None
    # Sketch accuracy grows with n so that the bracket stays a few ten thousand rows.
    accuracy = accuracy or int(min(max(10_000, n // 10_000), 1_000_000))
    pos = q * (n - 1)
    k_lo, k_hi = int(math.floor(pos)), int(math.ceil(pos))
    eps = 2.0 / accuracy
    while True:
        lo_q, hi_q = max(0.0, q - eps), min(1.0, q + eps)
        lo, hi = vals.agg(F.percentile_approx("v", [lo_q, hi_q], accuracy).alias("p")).first()["p"]
        below, inside = vals.agg(F.count_if(F.col("v") < lo), F.count_if(F.col("v").between(lo, hi))).first()
        if (below <= k_lo and below + inside > k_hi) or (lo_q == 0.0 and hi_q == 1.0):
            break
        eps *= 4
    # Equal values are counted first, so ties take one row however many there are.
    counted = vals.filter(F.col("v").between(lo, hi)).groupBy("v").count()
    upto = counted.withColumn("_end", F.sum("count").over(Window.orderBy("v")) + below)
    at = {k: upto.filter(F.col("_end") > k).agg(F.min("v")).first()[0] for k in {k_lo, k_hi}}
    return at[k_lo] + (at[k_hi] - at[k_lo]) * (pos - k_lo)


def reconstruction_scores(features: DataFrame, columns: list[str], k: int = 5,
                          keep: tuple = ("record_seq", "device_id")) -> DataFrame:
    """Norm of each standardised row minus its projection on the top-``k`` components."""
    from pyspark.ml.feature import PCA, VectorAssembler
    stats = features.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)],
                         *[F.stddev_samp(c).alias(f"s_{i}") for i, c in enumerate(columns)]).first()
    z = {}
    for i, c in enumerate(columns):
        m, s = stats[f"m_{i}"], stats[f"s_{i}"]
        z[f"_z{i}"] = (F.col(c) - F.lit(m)) / F.lit(s) if s else F.lit(0.0)
    zdf = features.select(*keep, *[v.alias(n) for n, v in z.items()])
    names = list(z)
    vec = VectorAssembler(inputCols=names, outputCol="_vec").transform(zdf)
    pcs = PCA(k=k, inputCol="_vec", outputCol="_pca").fit(vec).pc.toArray()  # shape (d, k)
    proj = [sum(F.col(n) * F.lit(float(pcs[i, j])) for i, n in enumerate(names)) for j in range(k)]
    total = sum(F.col(n) * F.col(n) for n in names)
    resid = total - sum(p * p for p in proj)
    return zdf.select(*keep, F.sqrt(F.greatest(resid, F.lit(0.0))).alias("score"))
