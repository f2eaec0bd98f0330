"""Connected components of a graph given as a table of links, by randomised contraction.

In each pass every node picks the node of its closed neighbourhood that ranks
lowest in a hash order drawn anew for the pass, and the picked nodes carry the
links of those that picked them. A fixed share of the nodes disappears per
pass whatever the shape of the graph, so long chains take a logarithmic number
of passes, and there is no limit on them. The picks are composed backwards
over the shrinking tables at the end.

All state lives in DataFrames; each pass is written to the session's
checkpoint folder, and the Spark driver only asks whether links are left.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link to another one; component is its smallest node.

    `links` has two columns of one orderable type. Repeated links, both
    directions of one link and links of a node to itself are allowed; links
    with a null end are ignored, and a node without other links has no row.
    """
    first, second = (F.col(f"`{name}`") for name in links.columns)
    pairs = links.select(first.alias("a"), second.alias("b")).where("a <> b")
    pairs = pairs.unionAll(pairs.select(F.col("b"), F.col("a"))).distinct().checkpoint()
    picks = []
    while not pairs.isEmpty():
        def ranked(node: str, turn: int = len(picks)):
            return F.struct(F.xxhash64(F.lit(turn), F.col(node)).alias("rank"), F.col(node).alias("node"))

        picked = (pairs.groupBy("a").agg(F.min(ranked("b")).alias("best"))
                  .select("a", F.least(ranked("a"), F.col("best"))["node"].alias("head")).checkpoint())
        picks.append(picked)
        heads = picked.select(F.col("a").alias("b"), F.col("head").alias("head_b"))
        pairs = (pairs.join(picked, "a").join(heads, "b").select(F.col("head").alias("a"), F.col("head_b").alias("b"))
                 .where("a <> b").distinct().checkpoint())
    if not picks:
        return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = picks.pop()
    while picks:
        later = labels.select(F.col("a").alias("head"), F.col("head").alias("last"))
        labels = picks.pop().join(later, "head", "left").select("a", F.coalesce("last", "head").alias("head"))
    labels = labels.checkpoint()
    smallest = labels.groupBy("head").agg(F.min("a").alias("component"))
    return labels.join(smallest, "head").select(F.col("a").alias("node"), "component")
