"""Iterative graph algorithms on edge DataFrames: depth below roots, connected
components and PageRank.

Each round is a join of the current state with the edges followed by a grouped
aggregation (partial aggregation keeps a hub node from landing whole in one
task; adaptive execution splits skewed join partitions). Each round is written
as a table under the session's checkpoint folder and read back, so a lost
executor recomputes at most the rounds since the last one written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.operators.lookup import hot_keys, spread_lookup
from rewardlens.sources.versioned import new_run_folder, work_root

# Rounds between checkpoints of the reachability state.
CHECKPOINT_EVERY = 4


def cut_lineage(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and continue from the written copy.

    The files tell the planner the true size. A checkpoint would keep the estimate, which is the product of the
    sizes of all joined tables: over a few rounds of joins it becomes a number that fills the memory of the planner.
    Files are packed tightly, as ids are most of their content, and hold ``rows_per_file`` rows at most (0: any number).
    """
    spark = df.sparkSession
    folder = new_run_folder(work_root(spark), "rounds")
    df.write.options(compression="zstd", maxRecordsPerFile=rows_per_file).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def depths(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """The fewest edges from any root to each node that can be reached: (node, depth).

    ``edges`` has distinct rows of src, dst; ``roots`` has a column node.
    """
    hubs = cut_lineage(hot_keys(edges, "src", edges.count()))
    seen = cut_lineage(roots.select("node", F.lit(0).alias("depth")).distinct())
    frontier = seen
    depth = 0
    while True:
        depth += 1
        step = cut_lineage(
            spread_lookup(edges, "src", frontier, "node", "depth", "_from", hubs)
            .filter(F.col("_from").isNotNull())
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(seen.select("node"), "node", "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        if step.isEmpty():
            return seen
        seen = seen.unionByName(step)
        if depth % CHECKPOINT_EVERY == 0:
            seen = cut_lineage(seen)
        frontier = step


def reached_pairs(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Every pair (source, node) where a path leads from the source's first node to the node.

    ``sources`` has the columns source (of any type) and node, its first node. Pairs already found are never
    expanded again, so cycles end the search.
    """
    seen = cut_lineage(sources.select("source", "node").distinct())
    frontier = seen
    rounds = 0
    while True:
        rounds += 1
        step = cut_lineage(
            frontier.join(edges, frontier["node"] == edges["src"])
            .select("source", F.col("dst").alias("node"))
            .distinct()
            .join(seen, ["source", "node"], "left_anti")
        )
        if step.isEmpty():
            return seen
        seen = seen.unionByName(step)
        if rounds % CHECKPOINT_EVERY == 0:
            seen = cut_lineage(seen)
        frontier = step


def root_counts(edges: DataFrame, reached: DataFrame) -> DataFrame:
    """From how many roots each node can be reached: (node, roots).

    ``reached`` is the result of :func:`depths` for all nodes without incoming edges. A node with one parent is
    reached from the same roots as the parent, so it only points there, and pointers are followed by doubling
    until they end at a root or where branches meet. Pairs with roots are kept for such meeting points alone, and
    roots whose only way leads to the same meeting point count as one source with a weight.
    """
    total = edges.count()
    live = spread_lookup(edges, "src", reached, "node", "depth", "_from", hot_keys(edges, "src", total))
    live = cut_lineage(live.filter(F.col("_from").isNotNull()).select("src", "dst"))
    parents = live.groupBy("dst").agg(F.count(F.lit(1)).alias("_parents"), F.min("src").alias("_parent"))
    up = reached.join(parents, F.col("node") == F.col("dst"), "left")
    up = cut_lineage(up.select("node", F.when(F.col("_parents") == 1, F.col("_parent")).otherwise(F.col("node")).alias("head")))
    size = up.count()
    while True:
        hot = cut_lineage(hot_keys(up, "head", size))
        further = cut_lineage(spread_lookup(up, "head", up, "node", "head", "_next", hot))
        if further.filter(F.col("_next") != F.col("head")).isEmpty():
            break
        up = further.select("node", F.col("_next").alias("head"))

    ways = spread_lookup(live, "dst", up, "node", "head", "_to", hot_keys(live, "dst", total)).filter(F.col("_to") == F.col("dst"))
    ways = spread_lookup(ways.select("src", "dst"), "src", up, "node", "head", "_from", hot_keys(live, "src", total))
    ways = cut_lineage(ways.select(F.col("_from").alias("src"), "dst").filter(F.col("src") != F.col("dst")).distinct())

    roots = reached.filter(F.col("depth") == 0).select("node")
    starts = ways.join(roots, F.col("src") == F.col("node"), "left_semi").groupBy("src").agg(F.count(F.lit(1)).alias("_ways"), F.min("dst").alias("_to"))
    only = F.col("_ways") == 1
    bundles = starts.groupBy(F.when(only, F.col("_to")).alias("_to"), F.when(~only, F.col("src")).alias("_own")).agg(
        F.min("src").alias("node"), F.count(F.lit(1)).alias("weight")
    )
    pairs = reached_pairs(ways, bundles.select(F.struct("node", "weight").alias("source"), "node"))
    met = pairs.filter(F.col("source.node") != F.col("node")).groupBy("node").agg(F.sum("source.weight").alias("roots"))
    heads = cut_lineage(met.unionByName(roots.withColumn("roots", F.lit(1).cast("long"))))
    return spread_lookup(up, "head", heads, "node", "roots", "roots", hot).select("node", "roots")


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Smallest labelled node per connected component, by label propagation with shortcuts.

    ``edges`` has columns u, v (undirected); ``nodes`` has node and label, where
    label is the node's own id, or NULL for helper nodes that connect others but
    must never name a component. Each round a node takes the smallest label among
    itself and its neighbours, then jumps to the label of its label (pointer
    jumping), which halves remaining distances and ends in about log(diameter)
    rounds. Labels are always ids of the same component and only decrease.
    Returns (node, component) for every node.
    """
    both = cut_lineage(edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct())
    labels = cut_lineage(nodes.select("node", F.col("label").alias("component")))
    while True:
        offered = both.join(labels, both["u"] == labels["node"]).groupBy(F.col("v").alias("_n")).agg(F.min("component").alias("_offer"))
        moved = labels.join(offered, labels["node"] == offered["_n"], "left").select(
            "node", "component", F.least("component", "_offer").alias("_step")
        )
        hop = labels.select(F.col("node").alias("_via"), F.col("component").alias("_jump"))
        nxt = cut_lineage(
            moved.join(hop, moved["_step"] == hop["_via"], "left").select("node", "component", F.least("_step", "_jump").alias("_new"))
        )
        changed = F.coalesce(F.col("_new") < F.col("component"), F.col("component").isNull() & F.col("_new").isNotNull())
        labels = nxt.select("node", F.col("_new").alias("component"))
        if nxt.filter(changed).isEmpty():
            return labels


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-13, max_rounds: int = 1000) -> DataFrame:
    """PageRank over distinct directed edges (src, dst), ranks summing to 1.

    The fixed point of rank(v) = (1 - d)/N + d * (sum over u->v of rank(u)/outdeg(u)
    + dangling mass / N) is proportional to the solution of
    x(v) = 1 + d * sum over u->v of x(u)/outdeg(u): substituting rank = c * x
    leaves the constant c = ((1 - d) + d * dangling mass) / N, and the ranks
    sum to 1 when c = 1 / sum(x). Iterating x removes the global dangling term
    from every round, and on an acyclic graph it is exact after (longest path + 1)
    rounds; cycles converge geometrically. Rounds stop when the L1 change is at
    most ``tolerance`` times sum(x); ranks that have not settled after ``max_rounds`` are an error.
    """
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    out_deg = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("_out"))
    links = edges.join(out_deg.select(F.col("node").alias("src"), "_out"), "src").select("src", "dst", (F.lit(damping) / F.col("_out")).alias("_w"))
    links = cut_lineage(links)
    x = cut_lineage(nodes.select("node", F.lit(1.0).alias("x")))
    for _ in range(max_rounds):
        inflow = links.join(x.select(F.col("node").alias("src"), "x"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("_w") * F.col("x")).alias("_in")
        )
        nxt = cut_lineage(
            x.select("node", F.col("x").alias("_old"))
            .join(inflow, "node", "left")
            .select("node", "_old", (F.lit(1.0) + F.coalesce(F.col("_in"), F.lit(0.0))).alias("x"))
        )
        change, total = nxt.agg(F.sum(F.abs(F.col("x") - F.col("_old"))), F.sum("x")).first()
        x = nxt.select("node", "x")
        if not change or change <= tolerance * total:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_rounds} rounds")
    total = x.agg(F.sum("x").alias("_total")).withColumn("_one", F.lit(0))
    return x.withColumn("_one", F.lit(0)).join(F.broadcast(total), "_one").select("node", (F.col("x") / F.col("_total")).alias("rank"))
