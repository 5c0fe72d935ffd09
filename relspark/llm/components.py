"""Connected components of graphs too large for one machine, and of fingerprints linked by distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relspark.llm.hamming import Masks, links_within
from relspark.session import checkpoint_root


def state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest node.

    ``links`` has two columns of one type. Alternates two steps until nothing changes: each
    node ties its larger neighbours to its smallest one, then its smaller neighbours and
    itself. Every step keeps the components, and the number of rounds grows with the
    logarithm of the graph. Each round is written to the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct().checkpoint()
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        edges = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        tied = edges.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = tied.union(least).distinct().checkpoint()
        before, now = now, state(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def grouped(documents: DataFrame, radius: int, masks: Masks) -> DataFrame:
    """Add to rows of doc_id and fingerprint the root fingerprint of their component, and component_id, its smallest doc_id."""
    roots = connected_components(links_within(documents, radius, masks)).withColumnsRenamed(
        {"node": "fingerprint", "component": "root"})
    least = documents.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(roots, "fingerprint", "left")
    least = least.withColumn("root", F.coalesce("root", "fingerprint"))
    whole = least.groupBy("root").agg(F.min("least").alias("component_id"))
    return documents.join(least.join(whole, "root").select("fingerprint", "root", "component_id"), "fingerprint")
