"""Data skew tests: a hot key with a third of all rows is spread over tasks without Spark tuning."""

from pyspark.sql.functions import count_distinct

from studylake.operators import components, sequences, similarity
from studylake.operators.membership import apply_bloom_filter
from studylake.operators.skew import join_in_blocks, look_up
from studylake.plans.traffic import journeys
from studylake.plans.traffic.visits import category_transitions
from tests.support import assert_same_rows, largest_task_share

MAX_TASK_SHARE = 0.15


def create_skewed_df(spark, *columns: str):
    """Create 9,000 rows with an ``id``, a third of which have ``key`` 0."""
    df = spark.range(9000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    return df.selectExpr(*columns) if columns else df


def spy_on_task_shares(monkeypatch, module, func_name: str) -> list[float]:
    """Patch a function and return a list that records the largest task share of each result."""
    shares = []
    original_func = getattr(module, func_name)

    def wrapper(*args, **kwargs):
        shares.append(largest_task_share(df := original_func(*args, **kwargs)))
        return df

    monkeypatch.setattr(module, func_name, wrapper)
    return shares


def test_lookup_matches_left_join_and_distributes_hot_and_null_keys(unaided):
    df = create_skewed_df(unaided, "id", "if(id % 3 = 1, NULL, key % 500) AS key")
    counts_df = df.groupBy("key").count().filter("key IS NULL OR key != 2")
    actual_df = look_up(df, counts_df, "key", weight="count", spread_by="id")
    baseline_df = df.join(counts_df, "key", "left")
    assert_same_rows(actual_df, baseline_df.select(actual_df.columns))
    assert (
        largest_task_share(actual_df)
        < MAX_TASK_SHARE
        < 1 / 3
        < largest_task_share(baseline_df)
    )


def test_join_in_blocks_matches_inner_join(unaided):
    left_df = create_skewed_df(unaided, "*", "if(key = 0, 100, 1) AS blocks")
    right_df = left_df.filter("id < 9 OR key > 0").withColumnRenamed("id", "other")
    joined_df = join_in_blocks(left_df, right_df, ["key"], "blocks", spread_by="id")
    assert_same_rows(joined_df, left_df.join(right_df, "key").select(joined_df.columns))
    assert largest_task_share(joined_df) < MAX_TASK_SHARE


def test_bloom_filter_has_no_false_negatives_even_when_saturated(unaided):
    df = create_skewed_df(unaided, "nullif(id, 0) AS id")
    keys_df = df.filter("id IS NULL OR id < 500")
    assert_same_rows(apply_bloom_filter(df, keys_df, ["id"]), keys_df)
    assert set(apply_bloom_filter(df, keys_df, ["id"], words=3).collect()) > set(
        keys_df.collect()
    )


def test_category_transitions_splits_hot_session_with_identical_timestamps(
    unaided, monkeypatch
):
    materialized_dfs = []
    original_materialize = sequences.materialize
    monkeypatch.setattr(
        sequences,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[0],
    )
    clicks_df = create_skewed_df(
        unaided,
        "string(key) AS session_uuid",
        "TIMESTAMP_NTZ '2024-01-01' AS event_at",
        "lpad(id, 4, '0') AS event_uuid",
        "if(id % 2 = 0, 'a', 'b') AS page_category",
    )
    assert_same_rows(
        category_transitions(clicks_df), [("a", "b", 1500, 1.0), ("b", "a", 1499, 1.0)]
    )
    assert (
        max(size for _, size in materialized_dfs[0].groupBy("slot").count().collect())
        < MAX_TASK_SHARE * 9000
    )


def test_link_accounts_avoids_skew_on_shared_device(unaided, monkeypatch):
    shares = spy_on_task_shares(monkeypatch, journeys, "look_up")
    clicks_df = create_skewed_df(
        unaided, "lpad(id, 4, '0') AS user_key", "string(key) AS install_uuid"
    )
    group_sizes_df = (
        journeys.link_accounts(clicks_df)
        .groupBy("group_size")
        .agg(count_distinct("group_id"))
    )
    assert_same_rows(group_sizes_df, [(1, 6000), (3000, 1)])
    assert len(shares) == 2 and max(shares) < MAX_TASK_SHARE


def test_connected_components_avoids_skew_on_hub_with_mid_range_id(
    unaided, monkeypatch
):
    shares_by_step = [
        spy_on_task_shares(monkeypatch, components, name)
        for name in ("_large_star", "_small_star")
    ]
    roots_df = components.connected_components(
        create_skewed_df(unaided, "id", "4500L AS hub")
    )
    assert_same_rows(roots_df.groupBy("root").count(), [(0, 8999)])
    assert max(map(max, shares_by_step)) < MAX_TASK_SHARE


def test_find_similar_items_limits_pairs_for_members_with_many_items(
    unaided, monkeypatch
):
    pair_dfs = []
    original_join = similarity.join_in_blocks
    monkeypatch.setattr(
        similarity,
        "join_in_blocks",
        lambda *args: pair_dfs.append(original_join(*args)) or pair_dfs[0],
    )
    shares = spy_on_task_shares(monkeypatch, similarity, "look_up")
    hot_members_df = unaided.range(3 * 1500).selectExpr(
        "-1 - id % 3 AS member", "1 + id div 3 AS item"
    )
    similar_df = similarity.find_similar_items(
        hot_members_df.union(create_skewed_df(unaided, "id", "key % 1500")), best=5
    )
    assert similar_df.count() == 5 * 1500
    assert pair_dfs[0].count() < 5 * (4500 + 9000) and max(shares) < MAX_TASK_SHARE
