"""Connected components algorithm that stays distributed regardless of component size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import Lookup
from clickloom.storage import LoopState


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Convert (``node``, ``parent``) edges, where ``parent < node``, to (``node``, ``root``) rows.

    The root is the smallest node in the component and has no row of its own. Each iteration links a
    node to the minimum parent of its minimum parent (pointer jumping), and links its other parents to
    its minimum parent. Paths shrink geometrically until every component is a star. Minima are aggregated
    before the shuffle and the lookups are salted, so high-degree nodes don't cause skew.
    """
    state = LoopState(edges.sparkSession)
    edges = state.store(
        edges.select("node", "parent", F.lit(True).alias("moved")).distinct()
    )
    while not edges.filter("moved").isEmpty():
        min_parents = Lookup(
            edges.groupBy(F.col("node").alias("child")).agg(
                F.min("parent").alias("best")
            ),
            ["child"],
        )
        parents_df = min_parents.join(
            edges.withColumn("child", F.col("node"))
        ).selectExpr("node", "parent", "best AS own")
        grandparents_df = min_parents.join(
            parents_df.withColumn("child", F.col("parent")),
            keys_like=edges.selectExpr("parent AS child"),
        )
        is_min_parent = F.col("parent") == F.col("own")
        endpoints = F.when(is_min_parent, F.col("node")).otherwise(
            F.col("own")
        ), F.coalesce("best", "parent")
        grouped_edges = grandparents_df.filter(endpoints[0] != endpoints[1]).groupBy(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
        )
        edges = state.store(
            grouped_edges.agg(
                F.bool_or(~is_min_parent | F.isnotnull("best")).alias("moved")
            )
        )
    return edges.select("node", F.col("parent").alias("root"))
