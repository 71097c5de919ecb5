"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge, in place, the trees that hold ``a[i]`` and ``b[i]``; ``root`` maps each node to its smallest node."""
    while len(a):
        one, two = root[a], root[b]
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
        while (root[root] != root).any():
            root[:] = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]


def label_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links(id, other)``.

    Each round every node takes the smallest label among its neighbours and
    then the label of that label, so labels travel twice as far each time.
    Rounds end when nothing changes. Every round is saved, and nothing but a
    count comes back to the driver.
    """
    both = saved(links.union(links.select("other", "id")).distinct(), "links")
    labels = saved(both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")), "labels")
    while True:
        seen = labels.withColumnRenamed("id", "other")
        near = both.join(seen, "other").groupBy("id").agg(F.min("component").alias("near"))
        nearer = labels.join(near, "id").select("id", F.col("component").alias("before"),
                                                F.least("component", "near").alias("component"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        after = saved(nearer.join(jump, "component").select(
            "id", "before", F.least("component", "further").alias("component")), "labels")
        labels = after.select("id", "component")
        if after.where("before <> component").isEmpty():
            return labels
