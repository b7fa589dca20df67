"""Connected components of a graph stored as a table of links.

Links are rewired towards the smallest node of each neighbourhood, alternately over
all neighbours and over the smaller ones, until every node hangs directly on the
smallest node of its component.  That takes a logarithmic number of rounds; each is
written to the shared checkpoint folder, so that a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rainmill.session import fresh_dir


def stored_once(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _rewired(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node."""
    ends = links if smaller_only else links.union(links.select("v", "u"))
    least = ends.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = ends.join(least, "u")
    if smaller_only:
        made = joined.select("v", "m").union(least.select("u", "m"))
    else:
        made = joined.where("v > u").select("v", "m").union(least.select("u", "m"))
    return made.toDF("u", "v").where("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (columns u and v, of one ordered
    type).  ``component`` is the smallest node that links reach; links from a node to
    itself and repeated links do not matter; null ends are ignored."""
    links = stored_once(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                        .where("u > v").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = stored_once(_rewired(_rewired(links, False), True), "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct())
