"""Exact near-duplicate vectors by dual traversal of cover trees."""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwright.llm.components import connected_components
from cellwright.llm.cover_tree import Level, build_tree, close_pairs
from cellwright.llm.tables import column, stored

BLOCK = 2048  # vectors in a tree
PIVOTS = 1024  # about how many cells a label's vectors are dealt into at most
PART = 16384  # vectors, or heads of trees, that one task compares with pivots or other heads
FOUND = "node long, links long, root long"


def _unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of length 1; scaled first, so that no square over- or underflows."""
    points = np.stack(vectors.to_numpy()).astype(float)
    points /= np.abs(points).max(1)[:, None]
    return points / np.linalg.norm(points, axis=1)[:, None]


def _nearest_pivot(frame: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
    nearest = (_unit(frame["embedding"]) @ _unit(pivots["vector"]).T).argmax(1)
    return frame.assign(cell=pivots["pivot"].to_numpy()[nearest])[["kind", "cell", "node", "copies", "embedding"]]


def _smallest_reached(nodes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    root, before = nodes.copy(), None
    while before is None or (before != root).any():
        before, least = root.copy(), np.minimum(root[i], root[j])
        np.minimum.at(root, i, least)
        np.minimum.at(root, j, least)
    return root


def _plant(frame: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """One row: the tree of a block, the ball around it, and the links inside it."""
    points = _unit(frame["embedding"])
    order, levels = build_tree(points)
    nodes, copies = frame["node"].to_numpy()[order], frame["copies"].to_numpy()[order]
    i, j, _ = close_pairs(levels, levels, threshold)
    i, j = i[i != j], j[i != j]
    middle = points.mean(0)
    middle /= np.linalg.norm(middle) or 1
    radius = np.sqrt(((points - middle) ** 2).sum(1).max())
    return pd.DataFrame({
        "kind": frame["kind"].iloc[:1], "tree_id": nodes.min(), "middle": [middle], "radius": radius,
        "tree": [pickle.dumps(([tuple(level) for level in levels], nodes, copies))],
        "nodes": [nodes], "links": [np.bincount(i, copies[j], len(nodes)).astype(np.int64)],
        "roots": [_smallest_reached(nodes, i, j)]})


def _near_trees(frame: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Pairs of trees whose balls come close enough for a link."""
    low = frame[frame["chunk"] == frame["low"]]
    high = frame[frame["chunk"] == frame["high"]]
    a, b = np.stack(low["middle"].to_numpy()), np.stack(high["middle"].to_numpy())
    apart = np.sqrt(np.maximum(0, (a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T))
    reach = low["radius"].to_numpy()[:, None] + high["radius"].to_numpy()
    i, j = np.nonzero(apart <= reach + np.sqrt(2 - 2 * threshold) + 1e-6)
    a, b = low["tree_id"].to_numpy()[i], high["tree_id"].to_numpy()[j]
    once = a < b if frame["low"].iloc[0] == frame["high"].iloc[0] else slice(None)
    return pd.DataFrame({"a": a[once], "b": b[once]})


def _links_between(frame: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Per vector of two trees: copies it links to in the other, and the smallest node it reaches."""
    (a, nodes, copies), (b, more, more_copies) = map(pickle.loads, frame["tree"])
    i, j, _ = close_pairs([Level(*level) for level in a], [Level(*level) for level in b], threshold)
    counts = np.r_[np.bincount(i, more_copies[j], len(nodes)), np.bincount(j, copies[i], len(more))]
    j, nodes = j + len(nodes), np.r_[nodes, more]
    found = pd.DataFrame({"node": nodes, "links": counts.astype(np.int64),
                          "root": _smallest_reached(nodes, i, j)})
    return found[found["links"] > 0]


def _blocks(table: DataFrame, threshold: float) -> DataFrame:
    """The trees of all vectors, close ones together: (kind, node, copies, embedding, vectors) rows in."""
    last = lambda parts: F.sequence(F.lit(0).cast("long"), parts - 1)
    large, parts = table.where(F.col("vectors") > BLOCK), F.ceil(F.col("vectors") / PART)
    stride = F.greatest(F.lit(BLOCK), F.ceil(F.col("vectors") / PIVOTS))
    pivots = (large.where((F.col("node") == F.col("kind")) | (F.pmod(F.xxhash64("node"), stride) == 0))
              .select("kind", F.explode(last(parts)).alias("part"), "node", "embedding")
              .toDF("kind", "part", "pivot", "vector"))
    dealt = large.select("kind", F.pmod(F.xxhash64("node", F.lit(1)), parts).alias("part"), "node", "copies", "embedding")
    columns = ["kind", "cell", "node", "copies", "embedding"]
    small = table.where(F.col("vectors") <= BLOCK).withColumn("cell", F.col("kind")).select(*columns)
    near = dealt.groupBy("kind", "part").cogroup(pivots.groupBy("kind", "part")).applyInPandas(
        _nearest_pivot, small.schema)
    cells = stored(small.unionByName(near), "cells")
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    return stored(cells.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("node", F.lit(2)), "blocks"))
                  .groupBy("cell", "block").applyInPandas(
                      lambda frame: _plant(frame, threshold),
                      "kind long, tree_id long, middle array<double>, radius double, tree binary, "
                      "nodes array<long>, links array<long>, roots array<long>"), "trees")


def _tree_pairs(trees: DataFrame, threshold: float) -> DataFrame:
    heads = trees.select("kind", "tree_id", "middle", "radius")
    chunks = heads.groupBy("kind").agg(F.count("*").alias("trees")).where("trees > 1").select(
        "kind", F.ceil(F.col("trees") / PART).alias("chunks"))
    dealt = (heads.join(chunks, "kind").withColumn("chunk", F.pmod(F.xxhash64("tree_id"), "chunks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
             .withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}))
    return dealt.groupBy("kind", "low", "high").applyInPandas(
        lambda frame: _near_trees(frame, threshold), "a long, b long")


def embedding_groups(vectors: DataFrame, threshold: float = 0.93, key: str = "vec_id",
                     embedding: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: its key, ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same label are linked when their cosine, in double precision,
    is ``threshold`` or more; ``component_id`` is the smallest key reachable and
    ``kept`` marks that vector. Vectors with a null key or label, that are null,
    empty or zero, or that hold null, NaN or infinite components link with nothing.
    Rows that repeat a key are vectors of their own. Only vectors of equal length are
    compared. An empty table gives no rows.

    Exact copies collapse to one weighted vector. The vectors of a label go to the
    nearest of its pivots; each cell becomes one or more trees of about 2,048 vectors,
    built once. Two trees meet in a task only if the balls around them come close enough.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    table = vectors.select(column(key).cast("long").alias("key"), column(label).alias("label"),
                           column(embedding).alias("embedding")).withColumn("usable", F.coalesce(
        F.col("key").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0),
        F.lit(False)))
    usable = table.where("usable")
    nodes = stored(usable.groupBy("label", "embedding").agg(
        F.min("key").alias("key"), F.count("*").alias("copies")).select(
        "*", F.size("embedding").alias("width"), F.monotonically_increasing_id().alias("node")), "vectors")
    kinds = nodes.groupBy("label", "width").agg(F.min("node").alias("kind"), F.count("*").alias("vectors"))
    trees = _blocks(nodes.join(kinds, ["label", "width"]).select("kind", "vectors", "node", "copies", "embedding"),
                    threshold)
    meeting = _tree_pairs(trees, threshold).select("a", "b", F.explode(F.array("a", "b")).alias("tree_id"))
    across = meeting.join(trees.select("tree_id", "tree"), "tree_id").groupBy("a", "b").applyInPandas(
        lambda frame: _links_between(frame, threshold), FOUND)
    inside = trees.select(F.inline(F.arrays_zip("nodes", "links", "roots"))).toDF("node", "links", "root")
    found = stored(inside.where("links > 0").unionByName(across), "found")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = connected_components(found.selectExpr("node a", "root b"))
    lowest = (joined.join(nodes.select("node", "key"), "node").groupBy("component").agg(F.min("key").alias("lowest")))
    groups = (nodes.join(counts, "node", "left").join(joined.join(lowest, "component"), "node", "left")
              .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("lowest", "key").alias("component")))
    return (usable.join(groups, ["label", "embedding"]).select("key", "n_links", "component")
            .unionByName(table.where("not usable").selectExpr("key", "0L n_links", "key component"))
            .select(F.col("key").alias(key), "n_links", F.col("component").alias("component_id"),
                    F.col("key").eqNullSafe(F.col("component")).alias("kept")))
