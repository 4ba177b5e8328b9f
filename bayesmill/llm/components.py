"""Connected components of a graph of any size, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayesmill.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for every node that is linked to another one.

    ``links`` has the integer columns ``a`` and ``b``; direction, repeats, nulls and
    links of a node to itself don't matter.  ``component`` is the smallest node that
    can be reached.  In each round every node takes the name of its smallest
    neighbour, or keeps its own when that is smaller, and the links between equal
    names go.  At least half of the names with links go in a round.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "edges")
    names = None
    while names is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        smallest = stored(both.groupBy("a").agg(F.min("b").alias("b"))
                          .select(F.col("a").alias("old"), F.least("a", "b").alias("new")), "names")
        names = smallest.select(F.col("old").alias("node"), F.col("new").alias("component")) if names is None else (
            names.join(smallest, F.col("component") == F.col("old"), "left")
            .select("node", F.coalesce("new", "component").alias("component")))
        edges = stored(edges.join(smallest, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
                       .join(smallest, F.col("b") == F.col("old")).select("a", F.col("new").alias("b"))
                       .where("a <> b").distinct(), "edges")
    return names
