"""Connected components, and the billing accounts they link.

:func:`connected_components` contracts the graph towards stars. Each round first
points every larger neighbour of a node at the node's smallest neighbour, then
points every smaller neighbour there too, so that the distance to the smallest
node of a component shrinks by a factor rather than by one. Long chains settle in
a number of rounds that grows with the logarithm of their length, and there is no
limit on the rounds. Each round is one set of joins and aggregates whose result is
written to the shared checkpoint folder; only a row count and a checksum reach the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two columns, any sortable type).

    ``component`` is the smallest node that can be reached. Direction, repeated
    edges and self-loops do not matter; a node that only links to itself is its
    own component. Edges with a NULL end are ignored.
    """
    left, right = (F.col(name) for name in edges.columns)
    ends = edges.select(left.alias("a"), right.alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    links = stored(ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                   .distinct(), "components")
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        links = stored(_contract(links.where("node != low")).union(links.where("node = low"))
                       .distinct(), "components")
    roots = links.select(F.col("low").alias("node"), "low")
    return (links.union(roots).groupBy("node").agg(F.min("low").alias("component")))


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free checksum, to tell when a round changed nothing."""
    checksum = F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), checksum).first())


def _contract(links: DataFrame) -> DataFrame:
    """One round: hang larger, then smaller neighbours on the smallest neighbour."""
    both = links.union(links.select("low", "node")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    larger = (both.where("other > node").join(smallest, "node")
              .select(F.col("other").alias("node"), "low").distinct())
    target = larger.groupBy("node").agg(F.min("low").alias("target"))
    smaller = (larger.join(target, "node").where("low != target")
               .select(F.col("low").alias("node"), F.col("target").alias("low")))
    return smaller.union(target)


def account_edges(invoices: DataFrame) -> DataFrame:
    """Distinct ``customer_id, subscription_id`` pairs with both keys set."""
    return (invoices.where(F.col("customer_id").isNotNull() & F.col("subscription_id").isNotNull())
            .select("customer_id", "subscription_id").distinct())


def account_linkage_components(invoices: DataFrame) -> DataFrame:
    """``customer_id, component_id, component_size`` for every linked account.

    ``component_id`` is the smallest ``customer_id`` (binary order) of the
    component. Each account is linked to the smallest account of every
    subscription it pays for, so a subscription with many payers adds one edge
    per payer, not one per pair.
    """
    pairs = account_edges(invoices)
    first = pairs.groupBy("subscription_id").agg(F.min("customer_id").alias("first_customer"))
    labels = stored(connected_components(pairs.join(first, "subscription_id")
                                         .select("customer_id", "first_customer")), "linkage")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("customer_id"), F.col("component").alias("component_id"),
                    "component_size"))
