"""Households: connected components of customers linked by a shared email or address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import ensure_checkpoint_dir


def link_edges(customers: DataFrame) -> DataFrame:
    """(customer_id, node) pairs: one node per distinct email and per normalised address.

    Linking through shared nodes keeps the edge count at two per customer; a junk email held
    by a million customers is one node, never a million squared customer pairs.
    """
    email = customers.filter(F.col("email").isNotNull()).select(
        "customer_id", F.concat(F.lit("e:"), F.col("email")).alias("node"))
    address = customers.filter(F.col("address").isNotNull()).select(
        "customer_id", F.concat(F.lit("a:"), F.lower(F.trim(F.col("address")))).alias("node"))
    return email.unionByName(address)


def connected_components(customers: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Label every customer with the smallest customer_id reachable through shared nodes.

    Each round does min-label propagation over the customer-node graph (a node takes the
    smallest label of its customers, each customer the smallest label of its nodes) and
    then pointer jumping (a customer takes the label of the customer its label names).
    Labels only shrink and never leave the component, so the loop ends with every customer
    labelled by its component's smallest id; jumping shortcuts long chains, so rounds grow
    with the logarithm of the longest path rather than the path itself. Each round's labels
    are checkpointed to the shared checkpoint folder, which cuts the lineage and lets a lost
    executor recompute only the current round. ``max_rounds`` optionally bounds the loop
    and raises if the labels have not settled by then.
    """
    ensure_checkpoint_dir(customers.sparkSession)
    keyed = customers.filter(F.col("customer_id").isNotNull())
    people = keyed.select("customer_id").distinct()
    edges = link_edges(keyed).checkpoint()
    labels = people.select("customer_id", F.col("customer_id").alias("label")).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        node_label = (edges.join(labels, "customer_id")
                      .groupBy("node").agg(F.min("label").alias("node_label")))
        offered = (edges.join(node_label, "node")
                   .groupBy("customer_id").agg(F.min("node_label").alias("offered")))
        spread = (labels.join(offered, "customer_id", "left")
                  .select("customer_id", "label",
                          F.least("label", F.coalesce("offered", "label")).alias("next")))
        heads = labels.select(F.col("customer_id").alias("next"), F.col("label").alias("jump"))
        updated = (spread.join(heads, "next", "left")
                   .select("customer_id",
                           F.least("next", F.coalesce("jump", "next")).alias("new_label"),
                           "label"))
        updated = updated.select("customer_id", F.col("new_label").alias("label"),
                                 (F.col("new_label") < F.col("label")).alias("moved")).checkpoint()
        moved = updated.filter(F.col("moved")).limit(1).count()
        labels = updated.select("customer_id", "label")
        if moved == 0:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"labels still changing after {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("household_size"))
    return (labels.join(sizes, "label")
            .select("customer_id", F.col("label").alias("household_id"), "household_size"))
