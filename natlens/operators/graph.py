"""Groups of subscribers linked through shared private addresses.

Sessions link subscriber numbers to decoded private IPv4 addresses. Each
address ties its subscribers to the smallest of them, which keeps exactly the
same groups with one link per (subscriber, address) instead of one per pair of
subscribers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natlens.functions.ipaddr import ip_decode, ip_is_v4
from natlens.operators.components import connected_components


def subscriber_edges(sessions: DataFrame) -> DataFrame:
    """Distinct (msisdn, address) links whose decoded private address is a valid IPv4 quad.

    Raw (msisdn, private_ip) pairs are de-duplicated first (combined map-side)
    and checkpointed, so each distinct stored value is decoded once rather
    than once per session (without the checkpoint the optimizer would push the
    address filter, and with it the decoding, below the de-duplication).
    """
    raw_pairs = sessions.where(F.col("msisdn").isNotNull()).select("msisdn", "private_ip").distinct().checkpoint()
    decoded = raw_pairs.select("msisdn", ip_decode("private_ip").alias("address"))
    return decoded.where(ip_is_v4(F.col("address"))).distinct()


def subscriber_ip_components(sessions: DataFrame) -> DataFrame:
    """One row per msisdn: its component (smallest linked msisdn) and the component size."""
    edges = subscriber_edges(sessions).checkpoint()
    leads = edges.groupBy("address").agg(F.min("msisdn").alias("lead"))
    linked = connected_components(edges.join(leads, "address").select("msisdn", "lead"))
    nodes = sessions.where(F.col("msisdn").isNotNull()).select("msisdn").distinct()
    groups = (nodes.join(linked.withColumnRenamed("node", "msisdn"), "msisdn", "left")
              .select("msisdn", F.coalesce("component", "msisdn").alias("component")))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return groups.join(sizes, "component").select("msisdn", "component", "size")
