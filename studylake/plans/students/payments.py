"""Payment metrics over time: payers, active subscribers and signup cohort conversion."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    lit,
    map_from_arrays,
    struct,
    to_date,
    try_element_at,
)

from studylake.functions.columns import all_not_null, nulls_last_sort_key
from studylake.functions.keys import normalize_label
from studylake.functions.times import DAY, MICROS_PER_SECOND, epoch_micros, month_start
from studylake.operators.coverage import count_daily_coverage
from studylake.operators.profiling import exact_median
from studylake.operators.sequences import join_first_event_after
from studylake.workspace import checkpoint

# Number of calendar days covered by one payment, by plan.
PLAN_DAYS = {"monthly": 30, "semester": 182, "yearly": 365}


def count_by_month_and_plan(subscriptions: DataFrame) -> DataFrame:
    """Count deduplicated payments, payers and first-time payers by month and plan."""
    payer_stats = (
        subscriptions.filter(all_not_null("student_id", "payment_date"))
        .groupBy(
            "student_id",
            month_start("payment_date").alias("payment_month"),
            normalize_label("plan_type").alias("plan_type"),
        )
        .agg(
            count_distinct("payment_date").alias("payments"),
            F.min("payment_date").alias("earliest"),
        )
    )
    # After aggregation, each student has one row per month and plan, regardless of payment count.
    is_first = col("earliest") == F.min("earliest").over(
        Window.partitionBy("student_id")
    )
    return (
        payer_stats.withColumn("is_first", is_first)
        .groupBy("payment_month", "plan_type")
        .agg(
            F.sum("payments").alias("payments"),
            count(lit(1)).alias("payers"),
            count_if("is_first").alias("new_payers"),
        )
    )


def count_subscribers(
    subscriptions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count active, newly started and lapsed subscribers for each day in the date range.

    Overlapping subscription periods do not extend each other.
    """
    plan_durations = map_from_arrays(
        lit(list(PLAN_DAYS)), lit(list(PLAN_DAYS.values()))
    )
    payment_date = to_date("payment_date")
    coverage_periods = subscriptions.select(
        "student_id",
        payment_date.alias("start"),
        date_add(
            payment_date, try_element_at(plan_durations, normalize_label("plan_type"))
        ).alias("end"),
    )
    daily_counts = count_daily_coverage(
        coverage_periods, "student_id", first_day, last_day
    )
    return daily_counts.toDF("calendar_date", "subscribers", "started", "lapsed")


def cohort_conversion(students: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute paid conversions and the median days to convert by signup month and source.

    Conversion time runs from a student's earliest registration to their first payment at or
    after it.
    """
    signups = (
        students.filter(all_not_null("student_id", "registered_date"))
        .withColumn("signup_source", normalize_label("signup_source"))
        .groupBy("student_id")
        .agg(
            F.min(nulls_last_sort_key("registered_date", "signup_source")).alias(
                "first"
            )
        )
        .select("student_id", "first.registered_date", "first.signup_source")
    )
    time_columns = ("registered_date", "payment_date")
    first_payments = join_first_event_after(
        checkpoint(signups), subscriptions, "student_id", *time_columns, inclusive=True
    )
    elapsed_micros = epoch_micros(col("payment_date")) - epoch_micros(
        col("registered_date")
    )
    cohort = struct(
        month_start("registered_date").alias("signup_month"), "signup_source"
    )
    conversion_times = checkpoint(
        first_payments.select(
            cohort.alias("cohort"),
            (elapsed_micros / (DAY * MICROS_PER_SECOND)).alias("days"),
        )
    )
    counts = conversion_times.groupBy("cohort").agg(
        count(lit(1)).alias("students"),
        count("days").alias("converted"),
        count_if(col("days") <= 30).alias("converted_30d"),
    )
    medians = exact_median(conversion_times, ["cohort"], "days", step=1)
    return counts.join(medians, "cohort", "left").select(
        "cohort.*",
        "students",
        "converted",
        "converted_30d",
        col("median").alias("median_days"),
    )
