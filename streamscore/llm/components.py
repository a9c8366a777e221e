"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamscore.session import shared_folder


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (node, other) that is not the
    smallest of its component, root being that smallest node.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest one, then its smaller neighbours and itself to
    the smallest of them. Trees flatten in about log(nodes) turns. Each turn
    only groups and joins link rows by node, so a node with very many links is
    summed before the shuffle and its join can be split; the links given and
    those of each turn are checkpointed, as a turn reads them several times,
    and only a count and a checksum reach the driver.
    Links with a null end and links of a node to itself are left out.
    """
    shared_folder(links.sparkSession)
    links = (links.select(F.greatest("node", "other").alias("node"),
                          F.least("node", "other").alias("other"))
             .where("node is not null and other is not null and node != other").distinct()
             .checkpoint(eager=True))
    before = None
    while True:
        both = links.union(links.select("other", "node"))
        low = both.groupBy("node").agg(F.min("other").alias("low"))
        far = (both.join(low, "node").where("other > node")
               .select(F.col("other").alias("node"), F.least("low", "node").alias("other")))
        low = far.groupBy("node").agg(F.min("other").alias("low"))
        near = (far.join(low, "node").where("other != low")
                .select(F.col("other").alias("node"), F.col("low").alias("other")))
        links = near.union(low).distinct().checkpoint(eager=True)
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast(
            "decimal(38,0)"))).first()
        if now == before:
            return links.withColumnRenamed("other", "root")
        before = now
