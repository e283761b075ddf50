"""Connected components of a bipartite graph (persons linked through shared
addresses), by iterative minimum-label propagation.

Each round is two grouped minimums and a pointer jump, all ordinary joins and
aggregates; a shared value linked to very many members is reduced by the partial
aggregate before the shuffle. Labels are checkpointed to the session's reliable
checkpoint folder every round, so the plan does not grow with the number of rounds and
a lost executor recomputes at most one round.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.session import checkpoint_dir

log = logging.getLogger(__name__)


def connected_components(nodes: DataFrame, links: DataFrame, node: str, via: str) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` holds one column ``node``; ``links`` holds ``node`` and ``via`` (for
    example person and address): two nodes are linked when they share a ``via`` value.
    Links of unknown nodes are ignored. Returns ``node`` and ``component``.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    ids = nodes.select(F.col(node).alias("n")).where(F.col("n").isNotNull()).distinct()
    edges = (
        links.select(F.col(node).alias("n"), F.col(via).alias("v"))
        .where(F.col("v").isNotNull())
        .join(ids, "n", "left_semi")
        .distinct()
    ).checkpoint()
    labels = ids.select("n", F.col("n").alias("label")).checkpoint()
    for round_no in count(1):  # ends: labels only fall
        via_min = edges.join(labels, "n").groupBy("v").agg(F.min("label").alias("vlabel"))
        reached = edges.join(via_min, "v").groupBy("n").agg(F.min("vlabel").alias("reached"))
        stepped = labels.join(reached, "n", "left").select(
            "n", F.least("label", F.coalesce("reached", "label")).alias("label")
        )
        jumped = (
            stepped.alias("a")
            .join(stepped.alias("b"), F.col("a.label") == F.col("b.n"), "left")
            .select(F.col("a.n").alias("n"), F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "n").where(F.col("label") != F.col("old")).count()
        labels = jumped
        log.info("components round %d: %d labels changed", round_no, changed)
        if changed == 0:
            return labels.select(F.col("n").alias(node), F.col("label").alias("component"))


def component_sizes(labels: DataFrame, node: str) -> DataFrame:
    """Add ``component_size``: the number of nodes sharing the component. A grouped
    count joined back, so a very large component is not gathered in one task."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(node, "component", "component_size")
