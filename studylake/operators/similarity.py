"""Exact Jaccard similarity between items, based on their shared members.

Pairing a member's n items is O(n^2), so the highest-degree (hot) members are handled separately.
Each item has a bitmask with one bit per hot member, and the bit count of the AND of two masks gives
the number of hot members that the items share.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    stack,
    struct,
    xxhash64,
)

from studylake.operators.ranking import RANKING, top_k, top_k_per_group
from studylake.operators.skew import join_in_blocks, look_up
from studylake.workspace import checkpoint

# Approximate number of items per self-join block. A member with more items is considered hot.
_BLOCK_SIZE = 128
_MASK_BITS = 64


def find_similar_items(memberships: DataFrame, best: int | None = None) -> DataFrame:
    """Return ``item``, ``other``, ``shared`` and ``similarity`` for every ordered pair of items
    that share at least two members. If ``best`` is set, return only that many top matches per
    item, with their ``ranking``; ties are broken by the smaller ``other``.

    ``memberships`` must have two non-null columns, member and item, and no duplicate rows. It is
    read several times, so pass a checkpointed DataFrame.

    Two items that share only hot members must each have at least two, so a single hot member
    generates no pairs. Among items with the same bitmask, those with the fewest members then score
    highest against any other item, so with ``best`` they are the only candidates for hot members.
    """
    links = memberships.toDF("member", "item")
    degrees_df = links.groupBy("member").agg(count(lit(1)).alias("load"))
    hot_df = top_k(
        degrees_df.filter(col("load") > _BLOCK_SIZE),
        [desc("load"), "member"],
        _MASK_BITS,
    )
    bits_df = hot_df.selectExpr("member", f"shiftleft(1L, {RANKING} - 1) AS bit")
    enriched_df = look_up(links, degrees_df, "member", weight="load", spread_by="item")
    enriched_df = checkpoint(
        enriched_df.join(broadcast(bits_df), "member", "left").fillna({"bit": 0})
    )

    items_df = enriched_df.groupBy("item").agg(
        expr("count(*) AS size"), bit_or("bit").alias("mask")
    )
    candidates_df = checkpoint(
        look_up(
            enriched_df.filter("load > 1"),
            items_df,
            "item",
            weight="size",
            spread_by="member",
        ).filter("size >= 2 AND (bit = 0 OR bit_count(mask) >= 2)")
    )
    partners = candidates_df
    if best is not None:
        order_by = ["size", "item"]
        smallest_df = top_k_per_group(
            candidates_df.filter("bit != 0"), ["member", "mask"], order_by, best + 1
        )
        partners = candidates_df.filter("bit = 0").unionByName(
            smallest_df.drop(RANKING)
        )

    pairs_df = _count_pairs(candidates_df, partners).filter("shared >= 2")
    symmetric_pairs = stack(lit(2), "item", "other", "other", "item").alias(
        "item", "other"
    )
    scores_df = pairs_df.select(
        symmetric_pairs, "shared", expr("shared / (sizes - shared) AS similarity")
    )
    if best is None:
        return scores_df
    return top_k_per_group(scores_df, ["item"], [desc("similarity"), "other"], best)


def _count_pairs(links: DataFrame, partners: DataFrame) -> DataFrame:
    """Return co-occurring item pairs, lower ID first, with summed ``sizes`` and ``shared`` count."""
    num_blocks = ceil(col("load") / _BLOCK_SIZE).alias("blocks")
    right_df = partners.select(
        "member", num_blocks, struct("item", "size", "mask").alias("other")
    )
    pairs_df = join_in_blocks(
        links.select("*", num_blocks), right_df, ["member"], "blocks", "item"
    )
    return (
        pairs_df.filter("item < other.item OR (item > other.item AND bit != 0)")
        .groupBy(
            least("item", "other.item").alias("item"),
            greatest("item", "other.item").alias("other"),
            expr("size + other.size AS sizes"),
        )
        .agg(expr("count_if(bit = 0) + max(bit_count(mask & other.mask)) AS shared"))
    )


def group_identical_items(
    memberships: DataFrame, candidates: DataFrame, listed: int
) -> DataFrame:
    """Group items with identical member sets. Each row has the group's lowest ID as ``item``, the
    counts of ``members`` and ``items``, and the ``listed`` lowest IDs as ``first_items``.

    Only items in the single-column DataFrame ``candidates`` are included. Member sets are compared
    by their size and a 128-bit hash.
    """
    hashes = (bit_xor(xxhash64(lit(seed), "member")) for seed in (0, 1))
    fingerprint = struct(count(lit(1)).alias("count"), *hashes).alias("members")
    items_df = memberships.toDF("member", "item").groupBy("item").agg(fingerprint)
    items_df = items_df.join(candidates.toDF("item"), "item", "left_semi")
    grouped_items = top_k_per_group(items_df, ["members"], ["item"], listed).groupBy(
        "members"
    )
    return (
        grouped_items.agg(sort_array(collect_list("item")).alias("first_items"))
        .join(items_df.groupBy("members").agg(count(lit(1)).alias("items")), "members")
        .selectExpr(
            "first_items[0] AS item", "members.count AS members", "items", "first_items"
        )
    )
