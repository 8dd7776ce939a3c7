"""Usage analysis job that runs after the nightly batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    get,
    lit,
    posexplode,
)

from studylake.operators.combine import create_literal_df
from studylake.operators.ranking import top_k
from studylake.plans.features.accesses import FEATURE_TABLE_NAME, TOTAL, select_features
from studylake.plans.loads.batch import Destination
from studylake.plans.loads.stored import read_for_reports
from studylake.plans.tiers.model import tier_names
from studylake.plans.tiers.reports import accesses_by_course
from studylake.plans.tiers.segmentation import Segmentation, segment
from studylake.session import run_concurrently
from studylake.sources.database import Database
from studylake.workspace import checkpoint

_PROFILE_SCHEMA = "prediction int, tier string, center array<double>, users bigint"


def analyze_usage(
    destination: Destination,
    table: str = FEATURE_TABLE_NAME,
    features: Sequence[str] = (TOTAL,),
    k: int = 3,
    seed: int = 1,
    center: str = "zero",
) -> Segmentation:
    """Fit ``k`` tiers on the given columns of the run date's feature snapshot and write all
    outputs from that single fit. Tiers are numbered in ascending order of total accesses.

    Writes the ``user_tiers``, ``outlier_users`` and ``tier_profile`` snapshots, and reports the
    centers and silhouette score. If total accesses is the only feature, the model is also saved
    for scoring as ``tiers.json`` in the ``tier_model`` snapshot directory. If a database is
    configured, also writes ``engagement_by_course``, its long-format version ``course_clusters``,
    and ``top_courses`` for the highest tier. These three are empty unless the fit yields ``k`` tiers.
    """
    spark = destination.spark
    run_date = destination.run_date
    labels = tier_names(k)
    required_columns = list(dict.fromkeys([*features, TOTAL]))
    users = select_features(
        destination.snapshots(table).read(run_date), required_columns
    )
    fitted = segment(users, features, k, seed, center=center)
    fitted.report(destination.reports())

    clustering = fitted.clustering
    profile_rows = [
        (index, labels[index], list(centroid), clustering.clusters[index].size)
        for index, centroid in enumerate(clustering.centers)
    ]
    predictions = fitted.split.kept.withColumn("prediction", clustering.nearest())
    outputs = {
        "user_tiers": predictions.withColumn(
            "tier", get(lit(list(labels)), "prediction")
        ),
        "outlier_users": fitted.split.outliers,
        "tier_profile": create_literal_df(spark, profile_rows, _PROFILE_SCHEMA),
    }
    if destination.database is not None:
        user_tiers = outputs["user_tiers"].filter(lit(len(profile_rows) == k))
        outputs |= _build_course_reports(
            user_tiers, outputs["tier_profile"], labels, destination.database
        )
    run_concurrently(
        spark,
        lambda name: destination.snapshots(name).write(outputs[name], run_date),
        outputs,
    )
    if clustering.features == (TOTAL,):
        fitted.tiers.save(
            spark, f"{destination.snapshots('tier_model').path(run_date)}/tiers.json"
        )
    return fitted


def _build_course_reports(
    user_tiers: DataFrame, profile: DataFrame, labels: Sequence[str], database: Database
) -> dict[str, DataFrame]:
    students, courses = (
        read_for_reports(database, table) for table in ("students", "courses")
    )
    wide_df = checkpoint(
        accesses_by_course(user_tiers, students, courses, labels).toDF("Name", *labels)
    )
    top_tier_counts = wide_df.select("Name", col(labels[-1]).alias("count")).filter(
        "count > 0"
    )
    long_df = wide_df.select(
        "Name", posexplode(array(*labels)).alias("prediction", "accesses")
    )
    return {
        "engagement_by_course": wide_df.orderBy("Name"),
        "top_courses": top_k(
            top_tier_counts, [desc("count"), asc_nulls_last("Name")], 10
        ),
        "course_clusters": long_df.join(broadcast(profile), "prediction").select(
            *long_df.columns, "center", col("users").alias("cluster_users")
        ),
    }
