"""The referral graph: chain depth from root referrers, connected referral rings and influence.

Nodes are member, referee and lead ids taken as they stand after cleaning.
Referral edges come from distinct (referrer_id, referee_id) pairs; a shared
phone number links ids through a helper node per phone rather than by listing
every pair of ids that share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.functions.phone import normalize_phone
from rewardlens.operators.graph import connected_components, cut_lineage, depths, pagerank, root_counts


def referral_edges(referrals: DataFrame) -> DataFrame:
    """Distinct directed edges referrer -> referee, both present and different."""
    return (
        referrals.filter(F.col("referrer_id").isNotNull() & F.col("referee_id").isNotNull() & (F.col("referrer_id") != F.col("referee_id")))
        .select(F.col("referrer_id").alias("src"), F.col("referee_id").alias("dst"))
        .distinct()
    )


def referral_chain_depth(referrals: DataFrame) -> DataFrame:
    """Per node reachable from a root referrer: the fewest referral steps from a root and how many roots reach it."""
    edges = cut_lineage(referral_edges(referrals))
    targets = edges.select(F.col("dst").alias("node")).distinct()
    roots = edges.select(F.col("src").alias("node")).distinct().join(targets, "node", "left_anti")
    reached = cut_lineage(depths(edges, roots))
    return reached.join(root_counts(edges, reached), "node").select(F.col("node").alias("node_id"), "depth", "roots")


def referral_network_components(referrals: DataFrame, users: DataFrame) -> DataFrame:
    """Connected groups of ids linked by referrals or by a shared normalized phone number."""
    ref_edges = cut_lineage(
        referrals.filter(F.col("referrer_id").isNotNull() & F.col("referee_id").isNotNull())
        .select(F.col("referrer_id").alias("u"), F.col("referee_id").alias("v"))
        .distinct()
    )
    phones = cut_lineage(
        referrals.select(F.col("referee_id").alias("id"), normalize_phone(F.col("referee_phone")).alias("phone"))
        .unionByName(users.select(F.col("user_id").alias("id"), normalize_phone(F.col("phone_number")).alias("phone")))
        .filter(F.col("id").isNotNull() & F.col("phone").isNotNull())
        .distinct()
    )
    shared = phones.groupBy("phone").agg(F.count(F.lit(1)).alias("_ids")).filter(F.col("_ids") >= 2).select("phone")
    phone_edges = phones.join(shared, "phone").select(F.col("id").alias("u"), F.concat(F.lit("\u0000phone:"), "phone").alias("v"))
    edges = ref_edges.unionByName(phone_edges).distinct()
    people = ref_edges.select(F.col("u").alias("node")).unionByName(ref_edges.select(F.col("v").alias("node")))
    people = cut_lineage(people.unionByName(phones.join(shared, "phone").select(F.col("id").alias("node"))).distinct())
    helpers = phone_edges.select(F.col("v").alias("node")).distinct()
    nodes = people.withColumn("label", F.col("node")).unionByName(helpers.withColumn("label", F.lit(None).cast("string")))
    labels = connected_components(edges, nodes)
    members = labels.join(people, "node")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "component").select(F.col("node").alias("node_id"), F.col("component").alias("component_id"), "size")


def referrer_influence_rank(referrals: DataFrame) -> DataFrame:
    """PageRank over referee -> referrer edges, with each node's number of distinct referees."""
    edges = cut_lineage(referral_edges(referrals).select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    ranks = pagerank(edges)
    referees = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("referees"))
    return ranks.join(referees, "node", "left").select(
        F.col("node").alias("node_id"), "rank", F.coalesce("referees", F.lit(0)).alias("referees")
    )
