"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the member of its neighbourhood with the lowest hash, using a new seed each
time. The graph shrinks by a constant factor per iteration, so even a long chain needs only O(log n) iterations,
each consisting of an aggregation and two joins.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.sources.scratch import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by its smallest node, and the component's ``size``.

    ``edges`` has the columns ``a`` and ``b``, and is read more than once.
    """
    labels = nodes.select("node", F.col("node").alias("label"))
    for seed in count():
        if edges.isEmpty():
            break
        min_endpoint = F.least(
            *(
                F.struct(F.xxhash64(F.lit(seed), end), F.col(end).alias("leader"))
                for end in "ab"
            )
        )
        leaders = materialize(
            edges.select(
                F.explode(F.array("a", "b")).alias("member"),
                min_endpoint.alias("first_end"),
            )
            .groupBy("member")
            .agg(F.min("first_end")["leader"].alias("leader"))
        )
        labels = _relabel(labels, "label", leaders)
        contracted = _relabel(_relabel(edges, "a", leaders), "b", leaders).filter(
            F.col("a") != F.col("b")
        )
        edges = materialize(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return labels.join(components, "label").drop("label")


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    joined = df.join(leaders.withColumnRenamed("member", column), column, "left")
    return joined.withColumn(column, F.coalesce("leader", column)).drop("leader")
