"""Friendship graph jobs over directed friend-list entries (``friend_edges``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators import graph
from linemill.plans.common import output_location
from linemill.sources.delimited import write_delimited_text
from linemill.sources.tables import read_table
from linemill.sources.text import scan_text_files


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "friend_edges")


def common_friends_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """For every pair of people with a friend in common, the sorted shared friends.

    Writes ``person_a<TAB>person_b<TAB>friends`` lines to ``output`` and returns
    the written rows.
    """
    output = output_location(spark, output, "common-friends")
    pairs = graph.common_friends(_edges(spark, tables_dir))
    write_delimited_text(pairs, output, ["person_a", "person_b", "friends"])
    f = F.split(F.col("line"), "\t", 3)
    return scan_text_files(spark, output, with_offset=False).select(
        f.getItem(0).alias("person_a"), f.getItem(1).alias("person_b"), f.getItem(2).alias("friends")
    )


def friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's distinct friends, sorted and space-joined, with their number."""
    return graph.friend_lists(_edges(spark, tables_dir))


def friend_recommendations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Up to k people each person does not list yet, ranked by shared friends."""
    return graph.recommendations(_edges(spark, tables_dir), k)


def friend_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id labelled with the smallest id of its connected group."""
    return graph.connected_components(_edges(spark, tables_dir))


def friend_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest links from the smallest id to every id reachable from it."""
    return graph.distances_from(_edges(spark, tables_dir))


def friend_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many friends each id lists and how many people list it."""
    return graph.degrees(_edges(spark, tables_dir))


def friend_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How influential each id is: being listed by influential people counts more."""
    return graph.influence(_edges(spark, tables_dir))


def friend_communities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circles of friends: each id with the community it has most of its links in."""
    return graph.communities(_edges(spark, tables_dir))


def mutual_friend_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of people who list each other."""
    return graph.mutual_pairs(_edges(spark, tables_dir))
