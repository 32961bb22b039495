"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_engine.llm.tables import dealt, looked_up, stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component_id`` (its smallest reachable id) for every linked id.

    ``links`` has the columns ``a`` and ``b``.  Every pass points each node at the smallest
    neighbour it knows and then at that neighbour's own target, until all links of a component meet in
    its smallest id; chains shrink by half or more per pass.  Links stay in distributed tables, and a
    hub with very many neighbours is only ever the lookup side of a join or a partial minimum.
    Links of a node to itself or to null change nothing.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    )
    rows = edges.count()
    edges, moved = dealt(edges, rows), True
    while moved:
        # Every node's smaller neighbours are tied to the smallest of them.
        low = looked_up(edges.groupBy("hi").agg(F.min("lo").alias("root")), rows)
        tied = dealt(edges.join(low, "hi"), rows).select(
            F.explode(
                F.array(F.struct("hi", F.col("root").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("root").alias("lo")))
            ).alias("e")
        )
        tied = dealt(tied.select("e.hi", "e.lo").where("hi > lo").distinct(), rows)
        # A target that has a smaller target itself is replaced by it.
        targets = looked_up(low.select(F.col("hi").alias("lo"), "root"), rows)
        nearer = dealt(tied.join(targets, "lo", "left"), rows).select("hi", F.coalesce("root", "lo").alias("lo"))
        edges = stored(dealt(nearer.distinct(), rows))
        # Done when every node has one target and no target has one itself.
        per_node = dealt(edges.groupBy("hi").agg(F.count("*").alias("n")), rows)
        state = per_node.agg(F.count("*").alias("nodes"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
        moved = state["n"] > state["nodes"] or not edges.join(
            looked_up(edges.select(F.col("hi").alias("lo")), state["n"]), "lo", "left_semi"
        ).isEmpty()
        rows = state["n"]
    found = edges.select(F.col("hi").alias("id"), F.col("lo").alias("component_id"))
    roots = edges.select(F.col("lo").alias("id"), F.col("lo").alias("component_id")).distinct()
    return found.unionByName(dealt(roots, rows))
