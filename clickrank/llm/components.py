"""Connected components of a table of links, by repeated joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.sources.storage import TableStore


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    With ``larger`` the neighbours above the node move, else those below it and the node
    itself.  Both keep what is connected connected.
    """
    below = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    sides = below.unionByName(below.select(F.col("other").alias("node"), F.col("node").alias("other"))) if larger else below
    smallest = sides.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("smallest"))
    moved = sides.join(smallest, "node")
    if larger:
        moved = moved.where("other > node").select(F.col("other").alias("a"), F.col("smallest").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("smallest").alias("b")).unionByName(
            smallest.select(F.col("node").alias("a"), F.col("smallest").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame, store: TableStore, name: str) -> DataFrame:
    """Give each node of ``links`` (columns ``a``, ``b``) the smallest node it is connected with.

    Returns ``node, component`` for all nodes but the smallest of each component.  Every
    pass is a stored table, so a lost executor costs one pass at most.  No node's links are
    gathered: minima are summed up before the shuffle, and joins on a node with very many
    links may be split by Spark.
    """
    state, passes = None, 0
    links = store.put(f"{name}_0", links.where("a <> b").select("a", "b").distinct())
    while True:
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64(F.greatest("a", "b"), F.least("a", "b")).cast("decimal(38,0)"))).first()
        if tuple(found) == state or not found[0]:
            return links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        state, passes = tuple(found), passes + 1
        links = store.put(f"{name}_{passes}", _towards_smallest(_towards_smallest(links, larger=True), larger=False))
