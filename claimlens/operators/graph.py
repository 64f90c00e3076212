"""Connected components, and claims linked through shared references or quotes.

Components are found by contracting stars. In each round every node's larger
neighbours, then every node's smaller ones, are linked to the least node in
reach. The number of rounds grows with the logarithm of a component's size,
also for long chains, and the number of edges never grows. Each round is
checkpointed to the session's shared folder, so lineage stays short and a lost
executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.session import checkpoint_dir


def _link_to_least(edges: DataFrame) -> DataFrame:
    """Link each node's neighbours ``b`` to the least of them and the node ``a``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Each node of ``edges`` with its ``component``: the least node that can be reached.

    ``left`` and ``right`` hold the two ends (of one sortable type). Direction, repeated
    edges and loops make no difference; an edge with a null end is ignored.
    """
    checkpoint_dir(edges.sparkSession)
    given = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).filter("a IS NOT NULL AND b IS NOT NULL")
    nodes = given.select(F.explode(F.array("a", "b")).alias("node")).distinct().checkpoint()
    links = given.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _link_to_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        near = _link_to_least(links)
        links = (near.select(F.explode(F.array(F.struct("b", "least"), F.struct(F.col("a").alias("b"), "least"))).alias("e"))
                 .select(F.col("e.b").alias("a"), F.col("e.least").alias("b")).filter("a <> b").distinct().checkpoint())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (nodes.join(links.withColumnRenamed("a", "node"), "node", "left")
            .select("node", F.coalesce("b", "node").alias("component")))


def claim_links(claims: DataFrame) -> DataFrame:
    """Distinct pairs of a claim and the least claim with the same reference or quote id, where that is another one.

    Most references and quotes have one claim only. They link nothing and are left out here.
    """
    refs = claims.select("ClaimId", F.concat(F.lit("ref:"), F.col("ClaimReference")).alias("key"))
    quotes = claims.select("ClaimId", F.concat(F.lit("quote:"), F.col("QuoteId")).alias("key"))
    held = refs.union(quotes).filter(F.col("ClaimId").isNotNull() & F.col("key").isNotNull())
    shared = held.groupBy("key").agg(F.min("ClaimId").alias("least"), F.max("ClaimId").alias("last")).filter("least < last")
    return held.join(shared.select("key", "least"), "key").filter("ClaimId > least").select("ClaimId", "least").distinct()


def linked_claim_clusters(claims: DataFrame) -> DataFrame:
    """Claims in clusters of two or more, with the cluster's least claim id and size."""
    checkpoint_dir(claims.sparkSession)
    members = connected_components(claim_links(claims).checkpoint(), "ClaimId", "least")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return members.join(sizes, "component").select(
        F.col("node").alias("claim_id"), F.col("component").alias("cluster_id"), "cluster_size")
