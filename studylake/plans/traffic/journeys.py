"""Student journeys across clients and devices: funnels, attribution and account linking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from studylake.functions.columns import all_not_null, nulls_last_sort_key
from studylake.functions.keys import extract_student_id
from studylake.functions.times import DAY
from studylake.operators.components import connected_components
from studylake.operators.sequences import as_of_join, join_first_event_after
from studylake.operators.skew import look_up
from studylake.plans.features.accesses import FILE_PAGES, SUBJECT_PAGES
from studylake.workspace import checkpoint

_MARKETING_COLUMNS = ("marketing_source", "marketing_medium", "marketing_campaign")


def payment_funnel(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the timestamps of each student's first subject page view, next file page view and
    next payment after that, with the number of funnel steps reached."""
    clicks = _signed_in_student_events(events).filter(col("event_at").isNotNull())
    category = col("page_category")
    subjects = (
        clicks.filter(category == SUBJECT_PAGES)
        .groupBy("student_id")
        .agg(F.min("event_at").alias("subject_at"))
    )
    files = clicks.filter(category == FILE_PAGES).withColumnRenamed(
        "event_at", "file_at"
    )
    payments = subscriptions.withColumnRenamed("payment_date", "paid_at")

    funnel = join_first_event_after(
        checkpoint(subjects), files, "student_id", "subject_at", "file_at"
    )
    funnel = join_first_event_after(
        checkpoint(funnel), payments, "student_id", "file_at", "paid_at"
    )
    steps = (
        when(col("file_at").isNull(), 1).when(col("paid_at").isNull(), 2).otherwise(3)
    )
    return funnel.withColumn("steps_reached", steps)


def attribute_payments(
    subscriptions: DataFrame, events: DataFrame, lookback_seconds: int = 7 * DAY
) -> DataFrame:
    """Attribute each distinct payment to the student's last touchpoint in the lookback window."""
    payment_key = ["student_id", "payment_date"]
    payments = (
        subscriptions.filter(all_not_null(*payment_key)).select(*payment_key).distinct()
    )
    touchpoints = (
        _signed_in_student_events(events)
        .filter(all_not_null("event_at", "marketing_source"))
        .groupBy("student_id", col("event_at").alias("contact_at"))
        .agg(F.min(nulls_last_sort_key(*_MARKETING_COLUMNS)).alias("first"))
        .select(
            "student_id",
            "contact_at",
            *(f"first.{name}" for name in _MARKETING_COLUMNS),
        )
    )
    return as_of_join(
        payments, touchpoints, *payment_key, "contact_at", lookback_seconds
    )


def link_accounts(events: DataFrame) -> DataFrame:
    """Group students who share devices, directly or transitively, under their smallest ID."""
    student_events = _signed_in_student_events(events).filter(col("student_id") != "")
    student_devices = checkpoint(
        student_events.select("student_id", "install_uuid").distinct()
    )

    # Link each device's students to the smallest ID, which needs O(n) edges instead of O(n^2).
    with_device = student_devices.filter(col("install_uuid").isNotNull())
    shared_devices = (
        with_device.groupBy("install_uuid")
        .agg(
            F.min("student_id").alias("first_student"), count(lit(1)).alias("students")
        )
        .filter(col("students") > 1)
    )
    edges = look_up(
        with_device, shared_devices, "install_uuid", "students", spread_by="student_id"
    )
    members = connected_components(edges.select("student_id", "first_student"))

    sizes = members.groupBy("root").agg((count(lit(1)) + 1).alias("size"))
    members_with_size = look_up(members, sizes, "root", weight="size", spread_by="node")
    components = members_with_size.unionByName(sizes.withColumn("node", col("root")))
    students = student_devices.select("student_id").distinct()
    return students.join(components, col("student_id") == col("node"), "left").select(
        "student_id",
        coalesce("root", "student_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def _signed_in_student_events(events: DataFrame) -> DataFrame:
    signed_in = events.filter(col("user_key").isNotNull())
    return signed_in.withColumn("student_id", extract_student_id("user_key"))
