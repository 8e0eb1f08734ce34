"""Graph operators on edge DataFrames: connected components and reachability.

Both are iterative Spark jobs.  Every round writes its edge set through
``DataFrame.checkpoint()`` to the session's checkpoint folder, so lineage
stays short and a lost executor costs at most one round of recomputation.

* :func:`connected_components` - the alternating Large-Star / Small-Star
  algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond",
  SoCC 2014): O(log^2 n) rounds, each a grouped minimum and a join.
* :func:`transitive_closure` - semi-naive breadth-first expansion: each round
  joins only the pairs found in the previous round, so the hop count of a
  pair is its shortest path length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import checkpointed


def _checkpoint(df: DataFrame) -> DataFrame:
    return checkpointed(df)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        edges.select(F.col("v").alias("a"), F.col("u").alias("b"))
    )
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = both.join(smallest, "a").where(F.col("b") > F.col("a"))
    return linked.select(F.col("b").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # edges are oriented u > v: v is a smaller neighbour of u
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = edges.join(smallest, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    centre = smallest.select(F.col("u").alias("x"), F.col("m").alias("y"))
    linked = others.unionByName(centre).where(F.col("x") != F.col("y"))
    return linked.select(
        F.greatest("x", "y").alias("u"), F.least("x", "y").alias("v")
    ).distinct()


def connected_components(
    edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 200
) -> DataFrame:
    """Label each node appearing in ``edges`` with the smallest node of its component.

    ``edges`` are undirected pairs of comparable, non-NULL node ids; self
    loops and NULLs are ignored.  Returns columns ``node`` and ``component``.
    Nodes without any edge do not appear; callers add them as singletons.
    """
    current = _checkpoint(
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
    )
    for _ in range(max_rounds):
        nxt = _checkpoint(_small_star(_large_star(current)))
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected_components did not converge")
    # After convergence every component is a star around its smallest node.
    leaves = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = current.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return leaves.unionByName(centres).groupBy("node").agg(F.min("component").alias("component"))


def transitive_closure(
    edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 10_000
) -> DataFrame:
    """All pairs (src, dst) joined by a directed path, with the shortest hop count.

    Returns columns ``src``, ``dst`` and ``hops`` (int).  A node on a cycle
    reaches itself, so it appears paired with itself.  Rounds continue until
    a round finds no new pair; the number of rounds is the longest shortest
    path in the graph.
    """
    base = (
        edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )
    base = _checkpoint(base)
    closure = _checkpoint(base.withColumn("hops", F.lit(1)))
    frontier = closure
    hops = 1
    for _ in range(max_rounds):
        hops += 1
        step = frontier.select(F.col("src"), F.col("dst").alias("__mid")).join(
            base.select(F.col("src").alias("__mid"), F.col("dst")), "__mid"
        )
        fresh = (
            step.select("src", "dst")
            .distinct()
            .join(closure.select("src", "dst"), ["src", "dst"], "left_anti")
            .withColumn("hops", F.lit(hops))
        )
        fresh = _checkpoint(fresh)
        if fresh.isEmpty():
            return closure
        closure = _checkpoint(closure.unionByName(fresh))
        frontier = fresh
    raise RuntimeError("transitive_closure did not finish")
