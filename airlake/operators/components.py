"""Connected components of a graph given as pairs of long node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.sources.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with the smallest
    node it can reach, as (``node``, ``root``).

    Every node hangs under its smaller neighbours. A round moves each node's
    links to the smallest of them and then one level up, which halves the
    depth of the tree, so a chain of n nodes takes about log n rounds. Each
    round is stored; joins read stored tables, so a hub's rows can be split
    over tasks. Pairs with a null, and loops, link nothing.
    """
    links = stored(
        edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("above"))
        .where("a is not null and b is not null and node > above")
        .distinct(),
        "links",
    )
    while True:
        lowest = stored(links.groupBy("node").agg(F.min("above").alias("low")), "lowest")
        jump = lowest.select(F.col("node").alias("low"), F.col("low").alias("top"))
        lifted = lowest.join(jump, "low", "left").select(
            "node", F.coalesce("top", "low").alias("above"), F.col("top").isNotNull().alias("moved")
        )
        hooked = (
            links.join(lowest, "node")
            .where("above > low")
            .select(F.col("above").alias("node"), F.col("low").alias("above"), F.lit(True).alias("moved"))
        )
        links = stored(
            lifted.union(hooked).groupBy("node", "above").agg(F.max("moved").alias("moved")), "links"
        )
        if links.where("moved").isEmpty():
            return links.select("node", F.col("above").alias("root"))
        links = links.select("node", "above")
