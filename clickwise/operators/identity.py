"""Connected households: user ids linked through shared client addresses.

The graph is kept bipartite (user id -- address).  User-to-user pairs are never
materialised, so an address shared by very many ids costs one partially aggregated
group, not a quadratic number of edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.operators.graph import connected_components
from clickwise.session import scratch_dir


def user_node() -> Column:
    """A user as a node.  Users sort before addresses, so that the smallest node of
    a component is its smallest user id."""
    return F.concat(F.lit("0"), "guid")


def address_node() -> Column:
    return F.concat(F.lit("1"), "ip")


def node_name(node: str) -> Column:
    """The user id or address behind a node."""
    return F.expr(f"substring({node}, 2)")


def guid_ip_edges(events: DataFrame) -> DataFrame:
    ok_guid = F.col("guid").isNotNull() & (F.col("guid") != "")
    ok_ip = F.col("ip").isNotNull() & (F.col("ip") != "")
    return events.where(ok_guid & ok_ip).select("guid", "ip").distinct()


def identity_components(events: DataFrame) -> DataFrame:
    """One row per user id: its component (smallest id in it) and size."""
    links = guid_ip_edges(events).select(user_node().alias("a"), address_node().alias("b"))
    found = connected_components(links, scratch_dir(events.sparkSession, "households"))
    users = found.where(F.col("node").startswith("0")).select(node_name("node").alias("guid"), node_name("component").alias("component"))
    nodes = events.where(F.col("guid").isNotNull() & (F.col("guid") != "")).select("guid").distinct()
    comp = nodes.join(users, "guid", "left").select("guid", F.coalesce("component", "guid").alias("component"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("guid", "component", "size")
