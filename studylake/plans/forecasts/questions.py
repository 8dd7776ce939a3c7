"""Prediction tasks. Counts and ages are log-transformed to limit the influence of heavy users."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    to_date,
)

from studylake.functions.keys import extract_student_id
from studylake.functions.times import day_start
from studylake.plans.features.accesses import FILE_PAGES, SUBJECT_PAGES
from studylake.plans.forecasts.learning import HORIZON
from studylake.plans.students.accounts import student_ids
from studylake.plans.students.activity import get_registration_dates

# The site's page category for paid subscription plans.
_PLAN_PAGES = "planos"


@dataclass(frozen=True)
class FirstPaymentTask:
    """Predict whether a registered student who has never paid does so within the horizon."""

    students: DataFrame
    subscriptions: DataFrame
    events: DataFrame

    def features(self, cutoff: date) -> DataFrame:
        registered_df = self.students.filter(col("registered_date") < day_start(cutoff))
        payers = student_ids(
            self.subscriptions.filter(col("payment_date") < day_start(cutoff))
        )
        account_age = log(_days_before(cutoff, "registered_date")).alias("account_age")
        non_payers = get_registration_dates(registered_df).join(
            payers, "student_id", "left_anti"
        )
        return _with_click_features(
            non_payers.select("student_id", account_age), self.events, cutoff
        )

    def with_outcome(self, students: DataFrame, cutoff: date) -> DataFrame:
        payments = self.subscriptions.filter(_in_horizon(cutoff, "payment_date"))
        return _with_label(students, payments, if_present=1.0)


@dataclass(frozen=True)
class InactivityTask:
    """Predict whether a student with a session in the previous horizon has none in the next."""

    sessions: DataFrame
    events: DataFrame

    def features(self, cutoff: date) -> DataFrame:
        active_df = _recent_activity_features(
            self.sessions, "started_at", cutoff, "sessions", {}
        )
        return _with_click_features(active_df, self.events, cutoff)

    def with_outcome(self, students: DataFrame, cutoff: date) -> DataFrame:
        sessions = self.sessions.filter(_in_horizon(cutoff, "started_at"))
        return _with_label(students, sessions, if_present=0.0)


def _with_click_features(
    students: DataFrame, events: DataFrame, cutoff: date
) -> DataFrame:
    category = col("page_category")
    conditions = {
        "subject_pages": category == SUBJECT_PAGES,
        "file_pages": category == FILE_PAGES,
        "plan_pages": category == _PLAN_PAGES,
        "downloads": col("event_name") == "download",
        "from_marketing": col("marketing_source").isNotNull(),
        "while_paying": col("user_type") == "paying",
    }
    clicks = events.withColumn("student_id", extract_student_id("user_key"))
    features_df = _recent_activity_features(
        clicks, "event_at", cutoff, "clicks", conditions
    )
    return students.join(features_df, "student_id", "left").fillna(0.0)


def _recent_activity_features(
    df: DataFrame,
    time_col: str,
    cutoff: date,
    prefix: str,
    conditions: dict[str, Column],
) -> DataFrame:
    """Compute each student's activity volume, frequency and recency over the horizon before the
    cutoff. Inactive students are omitted; 0 is the correct fill value for all their features.
    """
    age_days = _days_before(cutoff, time_col)
    # Count distinct days with a bitmask (one bit per day) to avoid a second shuffle.
    day_bit = call_function("shiftleft", lit(1).cast("bigint"), age_days)
    counts = {
        "all": F.count(lit(1)),
        "last_week": count_if(age_days <= 7),
        "days": bit_count(bit_or(day_bit)),
        **{name: count_if(condition) for name, condition in conditions.items()},
    }
    features = {name: log1p(count) for name, count in counts.items()}
    features["freshness"] = log((HORIZON.days + 1) / F.min(age_days))
    recent_df = df.filter(
        col("student_id").isNotNull() & _in_horizon(cutoff - HORIZON, time_col)
    )
    agg_exprs = (expr.alias(f"{prefix}_{name}") for name, expr in features.items())
    return recent_df.groupBy("student_id").agg(*agg_exprs)


def _with_label(
    students: DataFrame, outcomes_df: DataFrame, if_present: float
) -> DataFrame:
    labels_df = student_ids(outcomes_df).withColumn("label", lit(if_present))
    return students.join(labels_df, "student_id", "left").fillna(
        {"label": 1 - if_present}
    )


def _in_horizon(start: date, time_col: str) -> Column:
    return (col(time_col) >= day_start(start)) & (
        col(time_col) < day_start(start + HORIZON)
    )


def _days_before(cutoff: date, time_col: str) -> Column:
    return datediff(lit(cutoff), to_date(time_col))
