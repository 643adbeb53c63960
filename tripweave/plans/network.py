"""Network views of the travel data: route reachability, airport importance and user identity.

The graphs come from the clean tables; the iterative work runs in
``tripweave.operators.graph`` as rounds of distributed joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.operators.graph import connected_components, pagerank, shortest_hops
from tripweave.plans import staging


def _routes(df: DataFrame) -> DataFrame:
    usable = (
        F.col("origin").isNotNull()
        & F.col("destination").isNotNull()
        & (F.col("origin") != "")
        & (F.col("destination") != "")
        & (F.col("origin") != F.col("destination"))
    )
    return df.where(usable).select(F.col("origin").alias("src"), F.col("destination").alias("dst"))


def route_reachability(search_clean: DataFrame) -> DataFrame:
    """Every airport reachable from each airport along searched routes, with the fewest legs."""
    return shortest_hops(_routes(search_clean).distinct()).select(
        F.col("src").alias("from_airport"), F.col("dst").alias("to_airport"), F.col("hops").alias("min_legs")
    )


def airport_rank(booking_clean: DataFrame) -> DataFrame:
    """PageRank of airports over the booked routes, weighted by booking counts."""
    edges = _routes(booking_clean).withColumn("weight", F.lit(1.0))
    return pagerank(edges).select(F.col("node").alias("airport_code"), "rank")


def user_identity_clusters(search_clean: DataFrame) -> DataFrame:
    """User ids linked through shared search sessions, labelled by the smallest id of each cluster."""
    memberships = search_clean.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("node"), F.col("session_id").alias("grp")
    )
    components = connected_components(memberships)
    sizes = components.groupBy(F.col("component").alias("_c")).agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, F.col("component") == F.col("_c")).select(
        F.col("node").alias("user_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def route_reachability_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reachable airport pairs and their fewest legs."""
    return route_reachability(staging.search_clean_query(spark, source_dir))


def airport_rank_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport importance in the booked route network."""
    return airport_rank(staging.booking_clean_query(spark, source_dir))


def user_identity_clusters_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identity clusters of users sharing search sessions."""
    return user_identity_clusters(staging.search_clean_query(spark, source_dir))
