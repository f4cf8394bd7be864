"""Graph algorithms on DataFrames of edges: connected components, core numbers and weighted PageRank.

All are iterated Spark jobs. The Python loop only decides when to stop, from one number per
round; every round is a few joins and aggregations. Results are checkpointed to the shared
checkpoint folder (every few rounds for PageRank, else every round), so lineage stays
short and a lost executor costs at most a few rounds of recomputation.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.session import cut_lineage


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge as (u, v), without self loops or repeats."""
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).filter(F.col("u") != F.col("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(pairs: DataFrame) -> DataFrame:
    both = _undirected(pairs)
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        both.filter(F.col("v") > F.col("u"))
        .join(smallest, "u")
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    down = _undirected(pairs).filter(F.col("v") < F.col("u"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    spokes = (
        down.join(smallest, "u")
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
    )
    return spokes.unionByName(smallest.select(F.col("u").alias("src"), F.col("m").alias("dst"))).distinct()


def _is_star_forest(pairs: DataFrame) -> bool:
    """True when every edge joins a node to its component's smallest node."""
    oriented = pairs.select(
        F.greatest("src", "dst").alias("leaf"), F.least("src", "dst").alias("center")
    ).distinct()
    leaves_with_two_centers = (
        oriented.groupBy("leaf").count().filter(F.col("count") > 1).select(F.col("leaf").alias("node"))
    )
    centers_that_are_leaves = oriented.select(F.col("center").alias("node")).join(
        oriented.select(F.col("leaf").alias("node")), "node", "left_semi"
    )
    # One job answers both questions.
    return leaves_with_two_centers.unionByName(centers_that_are_leaves).isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component of every vertex: ``(id, component_id)`` with the smallest id of the component.

    Alternates the large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) until the edges form stars around each component's minimum. Each
    step is a min-aggregation per node and a join, so a hub with many neighbours is aggregated
    map-side rather than gathered in one task; rounds grow with log(n), not with the diameter.
    """
    pairs = cut_lineage(
        edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull()
                                          & (F.col("src") != F.col("dst"))).distinct()
    )
    for _ in range(max_rounds):
        pairs = cut_lineage(_small_star(_large_star(pairs)))
        if _is_star_forest(pairs):
            break
    else:
        raise RuntimeError("connected components did not converge")
    leaf_of = pairs.select(
        F.greatest("src", "dst").alias("id"), F.least("src", "dst").alias("component_id")
    )
    return (
        vertices.select("id").distinct()
        .join(leaf_of, "id", "left")
        .select("id", F.coalesce("component_id", "id").alias("component_id"))
    )


def core_numbers(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``(id, neighbours, core)`` of every node with an edge; directions, repeats and loops don't count.

    A node's core number is the largest k for which it belongs to a group whose nodes all have k
    neighbours in the group. Every node starts with its number of neighbours and is lowered to the
    largest h such that h neighbours have h or more, until nothing changes (Lü et al., "The H-index of
    a network node and its relation to degree and coreness", 2016). Neighbours' values are counted per
    node first, and none above the node's own value is told apart, so a hub is a short histogram.
    ``RuntimeError`` if that takes more than ``max_rounds``.
    """
    links = cut_lineage(_undirected(edges.filter("src IS NOT NULL AND dst IS NOT NULL")), "links")
    cores = cut_lineage(
        links.groupBy("u").agg(F.count(F.lit(1)).alias("neighbours")).withColumn("core", F.col("neighbours")), "cores"
    )
    at_least = Window.partitionBy("u").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, 0)
    for _ in range(max_rounds):
        own = cores.select("u", F.col("core").alias("own"))
        others = cores.select(F.col("u").alias("v"), F.col("core").alias("other"))
        lowered = (
            links.join(others, "v").join(own, "u")
            .groupBy("u", F.least("own", "other").alias("value")).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("reach", F.least("value", F.sum("n").over(at_least)))
            .groupBy("u").agg(F.max("reach").alias("new"))
        )
        marked = cut_lineage(cores.join(lowered, "u"), "cores")
        changed = not marked.filter("new <> core").isEmpty()
        cores = marked.select("u", "neighbours", F.col("new").alias("core"))
        if not changed:
            return cores.withColumnRenamed("u", "id")
    raise RuntimeError("core numbers did not converge")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8, max_iterations: int = 1000,
    checkpoint_every: int = 10,
) -> DataFrame:
    """Weighted PageRank ``(id, rank)`` over ``edges(src, dst, weight)``; ranks sum to 1.

    rank(v) = (1 - d)/N + d * (sum over u->v of rank(u) * w(u,v) / W(u) + D/N), where W(u) is
    u's outgoing weight and D the rank held by nodes without outgoing edges. Power iteration
    until no rank changes by more than ``tolerance`` relative to itself; ``RuntimeError`` if that is
    not reached in ``max_iterations`` rounds. Each round is persisted
    (a lost executor recomputes at most ``checkpoint_every`` rounds) and every
    ``checkpoint_every`` rounds the ranks are checkpointed to the shared folder.
    """
    spark = edges.sparkSession
    edges = cut_lineage(edges.select("src", "dst", "weight"))
    nodes = cut_lineage(
        edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "id bigint, rank double")
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    share = cut_lineage(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("p"))
    )
    flagged = cut_lineage(
        nodes.join(out_weight.select(F.col("src").alias("id"), F.lit(False).alias("has_out")), "id", "left")
        .select("id", F.col("has_out").isNull().alias("dangling"))
    )
    ranks = flagged.withColumn("rank", F.lit(1.0 / n))
    dangling_mass = flagged.filter("dangling").count() / n
    for round_number in range(1, max_iterations + 1):
        incoming = (
            ranks.join(share, ranks["id"] == share["src"])
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("flow"))
        )
        new_ranks = flagged.join(incoming, flagged["id"] == incoming["dst"], "left").select(
            "id", "dangling",
            (
                F.lit((1.0 - damping) / n)
                + F.lit(damping) * (F.coalesce("flow", F.lit(0.0)) + F.lit(dangling_mass / n))
            ).alias("rank"),
        )
        if round_number % checkpoint_every == 0:
            new_ranks = cut_lineage(new_ranks)
        else:
            new_ranks = new_ranks.persist(StorageLevel.MEMORY_AND_DISK)
        # One job per round: the convergence test and the next round's dangling mass.
        change, dangling_mass = (
            new_ranks.join(ranks.select("id", F.col("rank").alias("old")), "id")
            .select(
                F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")),
                F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)),
            )
            .first()
        )
        ranks.unpersist()
        ranks = new_ranks
        if change < tolerance:
            break
    else:
        raise RuntimeError("PageRank did not converge")
    return ranks.select("id", "rank")
