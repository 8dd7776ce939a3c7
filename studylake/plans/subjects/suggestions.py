"""Recommend subjects using item-based collaborative filtering (Deshpande and Karypis, 2004).

A subject's score for a student is the sum of its similarities to the subjects the student follows,
plus its popularity (the fraction of all students who follow it). Popularity determines the ranking
when the similarity signal is weak.

Subjects with identical followers have identical scores, so each such group is represented by its
smallest subject ID and only expanded when the final recommendations are built.

Each student has a score for most of the catalog, which is far too much data to shuffle. Instead,
students are hashed into *blocks* and candidate subjects into *parts*. Each task processes one
*tile*, a (block, part) pair, sums its similarities and emits only each student's top subjects.
"""

import math
from collections.abc import Callable
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from studylake.functions.times import day_start
from studylake.operators.ranking import top_k_per_group
from studylake.operators.similarity import group_identical_items, find_similar_items
from studylake.operators.skew import count_and_look_up
from studylake.plans.subjects.follows import distinct_follows
from studylake.sources.reports import Reports
from studylake.workspace import materialize

# Sum similarities as fixed-point integers so that scores do not depend on summation order.
_VOTE_SCALE = 10**9

# Approximate size limits per tile. The number of tiles grows with the input.
_BLOCK_FOLLOWS = 500_000
_PART_ENTRIES = 4_000_000


def recommend_top_subjects(
    follows: DataFrame, subjects: DataFrame, cutoff: date, k: int = 10
) -> DataFrame:
    """Return the top ``k`` subjects that each student does not yet follow, with their ``score``.

    Only follows of catalog subjects dated before ``cutoff`` are used.
    """
    training_follows = distinct_follows(
        follows.filter(col("followed_at") < day_start(cutoff))
    )
    pairs = materialize(
        training_follows.selectExpr("student_id", "bigint(subject_id) AS item")
    )
    groups = materialize(
        group_identical_items(pairs, subjects.select("subject_id"), listed=k)
    )
    follower_counts = groups.select("item", "members")
    matched_pairs = count_and_look_up(
        pairs, follower_counts, "item", spread_by="student_id"
    ).dropna()
    interactions = materialize(matched_pairs.drop("members"))
    weight = (col("similarity") * _VOTE_SCALE).cast("bigint") * col("items")
    model = (
        find_similar_items(interactions)
        .join(groups, "item")
        .select("item", "other", weight.alias("vote"))
    )

    top_groups = _top_groups_per_partition(interactions, materialize(model), groups, k)
    candidates = top_groups.select(
        "student_id", explode("first_items").alias("subject_id"), "score"
    )
    return top_k_per_group(candidates, ["student_id"], [desc("score"), "subject_id"], k)


def _top_groups_per_partition(
    interactions: DataFrame, model: DataFrame, groups: DataFrame, k: int
) -> DataFrame:
    """Return ``first_items`` and ``score`` for each student's top ``k`` groups in each part."""
    num_follows, num_students = interactions.agg(
        count(lit(1)), count_distinct("student_id")
    ).first()
    parallelism = interactions.sparkSession.sparkContext.defaultParallelism
    num_parts = max(math.ceil((model.count() + groups.count()) / _PART_ENTRIES), 1)
    num_blocks = math.ceil(max(num_follows / _BLOCK_FOLLOWS, parallelism / num_parts))

    bucketed = interactions.withColumn("block", _hash_bucket("student_id", num_blocks))
    student_follows = bucketed.groupBy("block", "student_id").agg(
        collect_list("item").alias("followed")
    )
    neighbor_lists = (
        model.groupBy("item", _hash_bucket("other", num_parts).alias("part"))
        .agg(collect_list(struct("other", "vote")).alias("ballot"))
        .selectExpr("item", "part", "ballot.other AS others", "ballot.vote AS votes")
        .join(bucketed.groupBy("item").agg(collect_set("block").alias("block")), "item")
        .withColumn("block", explode("block"))
    )
    candidates = groups.withColumn("part", _hash_bucket("item", num_parts)).withColumn(
        "block", _explode_buckets(num_blocks)
    )

    def group_by_tile(df: DataFrame):
        tiled = df.withColumn("tile", col("block") * num_parts + col("part"))
        return (
            tiled.drop("block", "part")
            .repartitionById(num_blocks * num_parts, "tile")
            .groupBy("tile")
        )

    schema = interactions.select("student_id").schema.add(groups.schema["first_items"])
    return (
        group_by_tile(student_follows.withColumn("part", _explode_buckets(num_parts)))
        .cogroup(
            group_by_tile(
                candidates.unionByName(neighbor_lists, allowMissingColumns=True)
            )
        )
        .applyInArrow(_make_tile_scorer(num_students, k), schema.add("score", "double"))
    )


def _hash_bucket(key: str, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _make_tile_scorer(num_students: int, k: int) -> Callable:
    """Build the tile scoring UDF. It is pickled by value, so executors do not need this package."""

    def score_tile(student_follows: pa.Table, subjects: pa.Table) -> pa.Table:
        candidates = subjects.filter(subjects["members"].is_valid()).sort_by("item")
        items = candidates["item"].to_numpy()
        popularity = candidates["members"].to_numpy() / num_students
        item_to_idx = {item: idx for idx, item in enumerate(items.tolist())}
        neighbor_lists = {
            item.as_py(): (
                np.searchsorted(items, neighbors.values),
                weights.values.to_numpy(),
            )
            for item, neighbors, weights in zip(
                subjects["item"], subjects["others"], subjects["votes"]
            )
            if neighbors.is_valid
        }
        all_idx = np.arange(len(items))
        popular_idx = np.argsort(-popularity, kind="stable")
        weight_sums = np.zeros(len(items), np.int64)
        shape = (len(student_follows), min(k, len(items)))
        top_idx = np.zeros(shape, np.int64)
        top_scores = np.full(shape, -np.inf)

        for row, followed in enumerate(student_follows["followed"].to_pylist()):
            # Without a similarity weight, only the ``len(followed) + k`` most popular items can rank.
            index_arrays = [popular_idx[: len(followed) + k]]
            for neighbors, weights in filter(None, map(neighbor_lists.get, followed)):
                np.add.at(weight_sums, neighbors, weights)
                index_arrays.append(neighbors)
            is_dense = 16 * sum(map(len, index_arrays)) >= len(items)
            candidate_idx = (
                all_idx if is_dense else np.unique(np.concatenate(index_arrays))
            )
            followed_idx = [
                item_to_idx[item] for item in followed if item in item_to_idx
            ]
            weight_sums[followed_idx] = -1
            eligible_idx = candidate_idx[weight_sums[candidate_idx] >= 0]
            scores = weight_sums[eligible_idx] / _VOTE_SCALE + popularity[eligible_idx]
            weight_sums[candidate_idx] = weight_sums[followed_idx] = 0

            threshold = np.partition(scores, -k)[-k] if len(scores) > k else 0
            selected = np.flatnonzero(scores >= threshold)
            selected = selected[np.argsort(-scores[selected], kind="stable")[:k]]
            top_idx[row, : len(selected)], top_scores[row, : len(selected)] = (
                eligible_idx[selected],
                scores[selected],
            )

        valid_idx = np.nonzero(top_scores > -np.inf)
        return pa.table(
            {
                "student_id": student_follows["student_id"].take(valid_idx[0]),
                "first_items": candidates["first_items"].take(top_idx[valid_idx]),
                "score": top_scores[valid_idx],
            }
        )

    return score_tile


def report_hit_rate(
    recommendations: DataFrame, follows: DataFrame, cutoff: date, reports: Reports
) -> float | None:
    """Save and return the fraction of students who followed a recommendation on or after ``cutoff``."""
    holdout_follows = distinct_follows(
        follows.filter(col("followed_at") >= day_start(cutoff))
    )
    ground_truth = holdout_follows.withColumn("taker", col("student_id"))
    num_students, num_hits = (
        recommendations.join(ground_truth, ["student_id", "subject_id"], "left")
        .agg(count_if(col("ranking") == 1), count_distinct("taker"))
        .first()
    )
    hit_rate = num_hits / num_students if num_students else None
    reports.add(
        "suggestion_hits",
        cutoff=cutoff,
        students=num_students,
        hit=num_hits,
        share=hit_rate,
    )
    return hit_rate
