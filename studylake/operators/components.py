"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

No step increases the edge count, and a chain of n nodes converges in about log n steps. Both steps
spread the edges of hubs (high-degree nodes) across many tasks to limit skew. Each iteration writes
one scratch table and drops the previous one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from studylake.operators.skew import HOT_KEY_ROWS, select_hot_keys, look_up
from studylake.workspace import ScratchSpace, cached


def connected_components(links: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` and its ``root``, the smallest node in
    its component. Root nodes themselves are omitted."""
    src, dst = map(col, links.columns)
    oriented_df = links.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    with ScratchSpace(links.sparkSession) as scratch:
        edges_df = scratch.write(oriented_df.distinct())
        while True:
            with cached(_find_active_nodes(edges_df)) as nodes_df:
                num_unconverged, max_degree = nodes_df.agg(
                    count("parent"), F.max("edges")
                ).first()
                if not num_unconverged:
                    return scratch.keep(edges_df).toDF("node", "root")
                has_hubs = max_degree >= HOT_KEY_ROWS
                large_star_df = _large_star(edges_df, nodes_df, has_hubs)
                small_star_df = scratch.write(
                    _small_star(large_star_df, nodes_df, has_hubs)
                )
            scratch.drop(edges_df)
            edges_df = small_star_df


def _find_active_nodes(edges_df: DataFrame) -> DataFrame:
    """Return hubs, and nodes with a smaller ``parent`` and at least one other edge. If none of
    them has a parent, every component is a star centered on its smallest node."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, low, low, NULL) AS (node, smaller)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("smaller").alias("parent"),
        count("smaller").alias("parents"),
        count(lit(1)).alias("edges"),
    )
    return nodes_df.filter(
        f"(parent IS NOT NULL AND edges > 1) OR edges >= {HOT_KEY_ROWS}"
    )


def _large_star(edges_df: DataFrame, nodes_df: DataFrame, has_hubs: bool) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood."""
    parents_df = nodes_df.select(col("node").alias("low"), "parent", "edges")
    if has_hubs:
        joined_df = look_up(
            edges_df, parents_df, "low", weight="edges", spread_by="high"
        )
    else:
        joined_df = edges_df.join(parents_df, "low", "left")
    return joined_df.select("high", coalesce("parent", "low").alias("low"))


def _small_star(edges_df: DataFrame, nodes_df: DataFrame, has_hubs: bool) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them.

    A hub's neighbors are salted into separate buckets, so the hub keeps one edge per bucket.
    """
    partition_cols = ["high"]
    if has_hubs:
        hubs_df = select_hot_keys(nodes_df, "node", "parents").select(
            col("node").alias("high"), "parents"
        )
        edges_df = edges_df.join(hubs_df, "high", "left")
        partition_cols.append(
            pmod(xxhash64("low"), ceil(col("parents") / HOT_KEY_ROWS))
        )
    with_parent_df = edges_df.withColumn(
        "parent", F.min("low").over(Window.partitionBy(*partition_cols))
    )
    child = when(col("low") > col("parent"), col("low")).otherwise(col("high"))
    return with_parent_df.select(
        child.alias("high"), col("parent").alias("low")
    ).distinct()
