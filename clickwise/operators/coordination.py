"""User ids and client addresses so densely linked that they probably act together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.graph import connected_components, stored
from clickwise.operators.identity import address_node, guid_ip_edges, node_name, user_node
from clickwise.session import scratch_dir


def _strengths(links: DataFrame, side: str, others: DataFrame) -> DataFrame:
    """For each member of ``side`` the largest k of at least 2 for which it is linked
    to k members of ``others`` whose strength is k or more.

    Links are counted by strength first, so that a member with very many links
    is a few counts, not a long list.
    """
    (other,) = set(links.columns) - {side}
    counts = links.join(others, other).groupBy(side, "strength").count()
    stronger = Window.partitionBy(side).orderBy(F.desc("strength")).rowsBetween(Window.unboundedPreceding, 0)
    reached = counts.select(side, F.least("strength", F.sum("count").over(stronger)).alias("strength"))
    return reached.groupBy(side).agg(F.max("strength").alias("strength")).where("strength > 1")


def coordinated_traffic_groups(events: DataFrame) -> DataFrame:
    """Members of dense groups, with their strength, links and group.

    A member's ``strength`` is the largest k such that it belongs to a set in which
    everyone is linked to at least k others; weaker members than 2 are left out.
    Strengths start at the number of links and fall, users and addresses in turn, until
    they agree.  ``links`` counts the links inside the result, and ``group_id`` is the
    smallest user id that they connect.
    """
    folder = scratch_dir(events.sparkSession, "traffic-groups")
    links = stored(guid_ip_edges(events), f"{folder}/links")
    addresses = stored(links.groupBy("ip").agg(F.count("*").alias("strength")).where("strength > 1"), f"{folder}/addresses")
    mark, turn = None, 0
    while True:
        turn += 1
        users = stored(_strengths(links, "guid", addresses), f"{folder}/users-{turn}")
        addresses = stored(_strengths(links, "ip", users), f"{folder}/addresses-{turn}")
        # Strengths only ever fall, so an equal sum means that none has changed.
        before, mark = mark, addresses.agg(F.count("*"), F.sum("strength")).first()
        if mark == before:
            break
    dense = links.join(users.select("guid"), "guid").join(addresses.select("ip"), "ip")
    dense = stored(dense.select(user_node().alias("a"), address_node().alias("b")), f"{folder}/dense")
    groups = connected_components(dense, f"{folder}/groups")
    members = users.select(user_node().alias("node"), "strength").unionByName(addresses.select(address_node().alias("node"), "strength"))
    ends = dense.select(F.col("a").alias("node")).unionByName(dense.select(F.col("b").alias("node")))
    degrees = ends.groupBy("node").agg(F.count("*").alias("links"))
    named = members.join(degrees, "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return named.select(
        F.when(F.col("node").startswith("0"), "user").otherwise("address").alias("kind"), node_name("node").alias("member"),
        F.col("strength").cast("int").alias("strength"), "links", node_name("component").alias("group_id"),
    )
