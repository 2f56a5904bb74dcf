"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import cut_lineage

LINKS_PER_TASK = 1 << 18


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest id it can reach, for each id in a link.

    ``links`` has two columns of ids. In turns, every node links its larger neighbours to its
    smallest one, then its smaller neighbours to that. Chains fold up to stars in a few rounds,
    each linear in the links, and no node ever gathers its neighbours in one row.
    """
    a, b = links.columns
    links = cut_lineage(links.where(f"{a} <> {b}")
                        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return (links.select("u", "v").union(links.select("v", "v")).distinct()
                    .toDF("node", "component"))
        before = state
        # Few links stay in few tasks: each task of a shuffle writes files, however little it has.
        tasks = 1 + state[0] // LINKS_PER_TASK
        both = links.union(links.select("v", "u")).coalesce(tasks)
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")).coalesce(tasks)
        links = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .coalesce(tasks).distinct().coalesce(tasks))
        least = links.groupBy("u").agg(F.min("v").alias("m")).coalesce(tasks)
        links = cut_lineage(links.join(least, "u").where("v <> m").select("v", "m").coalesce(tasks)
                            .union(least.select("u", "m")).toDF("u", "v").coalesce(tasks).distinct().coalesce(tasks))
