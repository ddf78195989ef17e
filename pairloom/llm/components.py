"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.llm.staging import written


#: A node with more than one in so many of all links is a hub.
HUB_SHARE = 1000


def with_least(links: DataFrame, total: int) -> DataFrame:
    """Add to each of about ``total`` links (``node``, ``root``) the least root of its node, ``to``.

    A join would gather all links of a hub in one task. There are at most as many hubs as
    ``HUB_SHARE``, twice that where links are listed from both ends, so theirs are broadcast.
    All others are merged: they can be as many as the links, however small their files are.
    """
    least = links.groupBy("node").agg(F.min("root").alias("to"), F.count("*").alias("links"))
    hub = F.col("links") * HUB_SHARE > total
    hubs = F.broadcast(least.where(hub).select("node", "to"))
    others = least.where(~hub).select("node", "to")
    return links.join(hubs, "node").unionAll(links.join(hubs, "node", "left_anti").join(others.hint("merge"), "node"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node it can reach.

    ``links`` has two columns of one orderable type, neither of them null; direction and
    repeats don't matter. Returns ``node, root``; no links give no rows.

    Each pass hooks the larger neighbours of a node, then its smaller ones, to the smallest
    neighbour. Chains halve, stars stay, and the passes end when every component is a star.
    The table never holds more rows than there were links plus nodes.
    """
    a, b = links.columns
    edges = written(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct(),
        "links",
    )
    total = edges.count()
    while True:
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        larger = with_least(both, total).where(F.col("root") > F.col("node"))
        larger = written(larger.select(F.col("root").alias("node"), F.least("node", "to").alias("root")), "hooks")
        hooked = with_least(larger, total)
        smaller = hooked.select("node", F.col("to").alias("root")).unionAll(
            hooked.where(F.col("root") != F.col("to")).select(F.col("root").alias("node"), F.col("to").alias("root"))
        )
        following = written(smaller.distinct(), "links")
        before, total = total, following.count()
        if before == total and following.join(edges.hint("merge"), ["node", "root"], "left_anti").isEmpty():
            roots = following.select(F.col("root").alias("node"), "root").distinct()
            return following.unionAll(roots)
        edges = following
