"""Jobs over the friendship and follow graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylight.graph import friends, influence
from tallylight.sources.site import read_site


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all accounts into connected components of the accepted-friendship graph."""
    return friends.friend_components(read_site(spark, data_dir))


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect friend communities using ten iterations of label propagation."""
    return friends.friend_communities(read_site(spark, data_dir))


def friend_hops_to_streamer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's nearest live streamer by hop count in the friendship graph."""
    return friends.friend_hops_to_streamer(read_site(spark, data_dir))


def follow_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the follow graph, where influential followers carry more weight."""
    return influence.follow_influence(read_site(spark, data_dir))
