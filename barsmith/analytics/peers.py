"""Peer search and clustering by return correlation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.components import connected_components
from barsmith.operators.joins import join_lookup
from barsmith.operators.neighbours import find_top_neighbours, pearson
from barsmith.operators.series import build_return_series
from barsmith.sources.tables import read_industries, read_returns
from barsmith.workspace import materialize

PEER_COUNT = 5
MIN_COMMON_DAYS = 60
MIN_LINK_CORRELATION = 0.4


def find_closest_peers(
    returns: DataFrame, industries: DataFrame, top_n: int = PEER_COUNT
) -> DataFrame:
    """Find each security's top industry peers by exact Pearson correlation over each pair's overlapping days."""
    non_constant_series = build_return_series(returns, MIN_COMMON_DAYS).filter(
        F.array_min("returns") < F.array_max("returns")
    )
    series = materialize(non_constant_series.join(industries, "ts_code"))
    peers = find_top_neighbours(
        series, "industry", partial(pearson, min_days=MIN_COMMON_DAYS), top_n
    )
    renamed = peers.withColumnsRenamed({"partner": "peer_code", "score": "correlation"})
    return renamed.select(
        "ts_code", "place", "peer_code", "industry", "day_count", "correlation"
    )


def cluster_mutual_peers(
    peers: DataFrame, min_correlation: float = MIN_LINK_CORRELATION
) -> DataFrame:
    """Cluster securities into connected components of mutual peers with a correlation of at least `min_correlation`.

    `peers` is the output of `find_closest_peers` and is read multiple times.
    """
    edge_key = [
        F.least("ts_code", "peer_code").alias("first"),
        F.greatest("ts_code", "peer_code").alias("second"),
    ]
    edge_counts = (
        peers.filter(F.col("correlation") >= min_correlation).groupBy(*edge_key).count()
    )
    mutual_edges = edge_counts.filter("count = 2").drop("count")
    degrees = (
        mutual_edges.select(F.explode(F.array("first", "second")).alias("ts_code"))
        .groupBy("ts_code")
        .count()
    )

    members = connected_components(mutual_edges).withColumnRenamed("node", "ts_code")
    clusters = members.groupBy("component").agg(
        F.min("ts_code").alias("least_code"), F.count("*").alias("size")
    )
    assignments = join_lookup(
        members, clusters, ["component"], spread_by="ts_code"
    ).join(degrees, "ts_code")
    return (
        peers.filter("place = 1")
        .join(assignments, "ts_code", "left")
        .select(
            "ts_code",
            "industry",
            F.coalesce("least_code", "ts_code").alias("cluster_code"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
            F.zeroifnull("count").cast("int").alias("link_count"),
        )
    )


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each security's top five industry peers by daily return correlation."""
    return find_closest_peers(
        read_returns(spark, data_dir), read_industries(spark, data_dir)
    )


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster correlated securities by linking mutual nearest neighbours."""
    return cluster_mutual_peers(materialize(correlated_peers(spark, data_dir)))
