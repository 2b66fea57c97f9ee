"""Connected components via large-star/small-star (Kiveris et al., "Connected Components in MapReduce and Beyond")."""

from pyspark.sql import DataFrame

from vitalstream.functions.sql import named_columns
from vitalstream.llm.corpus import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each ``node`` to its ``root``, the smallest node in its component.

    Roots have no row of their own. The number of iterations grows logarithmically with component size.
    """
    links = settle(
        edges.where("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(links):
        large_star = links.join(
            _find_min_neighbours(links).toDF("root", "lowest"), "root", "left"
        )
        links = settle(large_star.selectExpr("node", "coalesce(lowest, root) AS root"))
        small_star = links.join(_find_min_neighbours(links), "node")
        links = settle(
            small_star.selectExpr(
                "if(root = lowest, node, root) AS node", "lowest AS root"
            ).distinct()
        )
    return links


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    """Find each node's smallest neighbour. Materialized before the join so that Spark can split skewed partitions."""
    return settle(links.groupBy("node").agg(*named_columns(lowest="min(root)")))


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node linking to a smaller node has no other links."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(*named_columns(tangled="any(is_leaf) AND count(*) > 1"))
        .where("tangled")
        .count()
        == 0
    )
