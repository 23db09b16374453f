"""Graph walks over a bipartite membership table (member, group), as DataFrame iterations.

Students linked through shared sections form a graph whose edges are never
materialised: a section with n students would give n² pairs. Instead labels
flow through the membership table itself, member -> group -> member, with
grouped ``min`` aggregates that combine map-side, so a huge section costs
one partial aggregate, not a quadratic blow-up.

Each round's labels are checkpointed to the shared folder, which keeps the
plan short and makes every round restartable from the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deanery.session import shared_dir

def connected_components(members: DataFrame, member: str, group: str) -> DataFrame:
    """member, component (smallest member id of its component), size.

    Min-label propagation: every member starts with its own id; each round a
    group takes the smallest label of its members and every member the
    smallest label of its groups, then the label of its label. It stops when
    no label changes, which happens once every component carries its
    smallest member id; there is no round limit, so the answer is always exact.
    """
    spark = members.sparkSession
    shared_dir(spark)
    edges = (members.select(F.col(member).alias("m"), F.col(group).alias("g"))
             .where(F.col("m").isNotNull() & F.col("g").isNotNull()).distinct().checkpoint(eager=True))
    labels = edges.select("m").distinct().withColumn("label", F.col("m")).checkpoint(eager=True)
    while True:
        group_label = (edges.join(labels, "m").groupBy("g").agg(F.min("label").alias("glabel")))
        proposed = (edges.join(group_label, "g").groupBy("m").agg(F.min("glabel").alias("new")))
        step = labels.join(proposed, "m", "left").select(
            "m", F.col("label").alias("_old"), F.least("label", F.coalesce("new", "label")).alias("label"))
        # Pointer jumping: a label is itself a member of the same component, so taking that
        # member's label as well shortens long chains to a few rounds and keeps the result exact.
        targets = labels.select(F.col("m").alias("_t"), F.col("label").alias("_tl"))
        best = F.least("label", F.coalesce("_tl", "label"))
        updated = (step.join(targets, step["label"] == targets["_t"], "left")
                   .select("m", best.alias("label"), (best < F.col("_old")).alias("_changed"))
                   .checkpoint(eager=True))
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
            .select(F.col("m").alias(member), F.col("label").alias("component"), "size"))


def hops_from(members: DataFrame, member: str, group: str, source: DataFrame, max_hops: int) -> DataFrame:
    """member, hops: shortest link distance (1..max_hops) from the members in ``source``.

    ``source`` holds the start members in column ``member``. Each hop moves
    the frontier through its groups to their other members, dropping members
    already reached; start members themselves are not reported.
    """
    spark = members.sparkSession
    shared_dir(spark)
    edges = (members.select(F.col(member).alias("m"), F.col(group).alias("g"))
             .where(F.col("m").isNotNull() & F.col("g").isNotNull()).distinct())
    reached = source.select(F.col(member).alias("m")).distinct().withColumn("hops", F.lit(0))
    frontier = reached.select("m")
    for hop in range(1, max_hops + 1):
        groups = edges.join(frontier, "m", "left_semi").select("g").distinct()
        nxt = (edges.join(groups, "g", "left_semi").select("m").distinct()
               .join(reached.select("m"), "m", "left_anti"))
        nxt = nxt.checkpoint(eager=True)
        reached = reached.unionByName(nxt.withColumn("hops", F.lit(hop))).checkpoint(eager=True)
        frontier = nxt
    return reached.where(F.col("hops") > 0).select(F.col("m").alias(member), F.col("hops").cast("int"))
