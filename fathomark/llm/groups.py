"""Group linked values into duplicate groups using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fathomark.operators.components import connected_components
from fathomark.operators.skew import spread_join
from fathomark.sources.workspace import materialize


def find_duplicate_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the nodes in groups of more than one row, with `first` set to the group minimum.

    Each row of `nodes` (node, n_rows, first, ...) is a distinct value representing `n_rows`
    identical rows. `links` (a, b) holds the edges between nodes. The result is materialized.
    """
    edges = links.select("a", "b", lit(None).cast("bigint").alias("block"))
    components = materialize(connected_components(nodes, edges))
    aggs = [F.min("first").alias("first"), F.sum("n_rows").alias("n")]
    groups = components.groupBy("label").agg(*aggs)
    groups = materialize(groups.filter("n > 1").drop("n"))
    return materialize(
        spread_join(components.drop("first"), groups, ["label"]).drop("label")
    )
