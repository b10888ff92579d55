"""Connected components of persons linked by shared phones or tax-id digits.

Links are built as stars, not pairs: every holder of a shared value is linked
to the smallest person id holding it, so a value shared by a million persons
gives a million edges, never a trillion.

Components are found by iterated minimum-label propagation with pointer
jumping. A node starts with the smallest among itself and its neighbours. Each
round it takes the smallest label among theirs, then jumps to its label's
label. The loop ends when a round changes no label; each round's labels are
stored in the shared folder, which cuts the lineage so a lost executor only
redoes the current round. Labels converge to the smallest person id of each
component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calllists.functions.documents import digits_key
from calllists.operators.phones import valid_phone_rows
from calllists.workspace import stored


def star_edges(memberships: DataFrame, node: str, value: str) -> DataFrame:
    """(src, dst) edges linking each holder of ``value`` to its smallest holder."""
    pairs = memberships.select(F.col(node).alias("src"), F.col(value).alias("v")).distinct()
    centre = pairs.groupBy("v").agg(F.min("src").alias("dst"))
    return pairs.join(centre, "v", "inner").where(F.col("src") != F.col("dst")).select("src", "dst")


def component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, cluster_id) with cluster_id the smallest node of its component.

    Holds all ``nodes`` and all ends of ``edges`` (src, dst).
    Labels only ever fall, so the rounds come to an end.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = stored(both.distinct(), "component-edges")
    start = nodes.select("node", F.col("node").alias("label")).union(both.select("src", F.least("src", "dst")))
    labels = stored(start.groupBy("node").agg(F.min("label").alias("label")), "component-labels")
    while True:
        heard = both.join(labels.withColumnRenamed("node", "dst"), "dst").select(F.col("src").alias("node"), "label")
        stepped = (
            labels.withColumn("old", F.col("label"))
            .unionByName(heard, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.max("old").alias("old"))
        )
        jumped = (
            stepped.alias("a")
            .join(stepped.alias("b"), F.col("a.label") == F.col("b.node"), "left")
            .select(
                F.col("a.node").alias("node"),
                F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"),
                F.col("a.old").alias("old"),
            )
        )
        jumped = stored(jumped.select("node", "label", (F.col("label") != F.col("old")).alias("moved")), "component-labels")
        labels = jumped.select("node", "label")
        if jumped.where("moved").isEmpty():
            return labels.withColumnRenamed("label", "cluster_id")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, cluster_id, size): the labels with the number of nodes that share them."""
    labels = component_labels(nodes, edges)
    return labels.join(labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size")), "cluster_id").select("node", "cluster_id", "size")


def phone_clusters(contacts: DataFrame) -> DataFrame:
    """Persons holding a valid phone, clustered by shared clean numbers."""
    rows = valid_phone_rows(contacts)
    nodes = rows.select(F.col("person_id").alias("node"))
    found = connected_components(nodes, star_edges(rows, "person_id", "clean_phone"))
    return found.select(F.col("node").alias("person_id"), "cluster_id", "size")


def person_identity_clusters(persons: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every person, clustered by shared tax-id digits or shared valid phones."""
    docs = persons.select("person_id", digits_key("document").alias("k")).where(
        F.col("k").isNotNull() & (F.col("k") != F.lit(""))
    )
    phones = valid_phone_rows(contacts).select("person_id", F.col("clean_phone").alias("k"))
    # Phone holders that are not persons are left out: every node is a persons row.
    phones = phones.join(persons.select("person_id"), "person_id", "left_semi")
    edges = star_edges(docs, "person_id", "k").unionByName(star_edges(phones, "person_id", "k"))
    nodes = persons.select(F.col("person_id").alias("node"))
    found = connected_components(nodes, edges)
    return found.select(F.col("node").alias("person_id"), "cluster_id", "size")
