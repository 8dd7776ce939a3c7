"""Split out rows that exceed a standard-deviation-based upper limit in any feature."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal, localcontext
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, when, zeroifnull
from pyspark.sql.types import IntegralType

from studylake.functions.columns import column

CENTERS = ("zero", "mean")


@dataclass(frozen=True)
class OutlierSplit:
    """A DataFrame split into inliers and outliers by one upper limit per feature.

    With fewer than two rows the standard deviation is undefined, so the limits are None and both
    splits are empty.
    """

    rows: DataFrame
    limits: dict[str, float | None]

    @property
    def kept(self) -> DataFrame:
        return self.rows.filter(self._within())

    @property
    def outliers(self) -> DataFrame:
        return self.rows.filter(~self._within())

    def limit(self, feature: str) -> Column:
        return lit(self.limits[feature]).cast("double")

    def _within(self) -> Column:
        return reduce(
            and_, (column(feature) <= self.limit(feature) for feature in self.limits)
        )


def split_outliers(
    df: DataFrame,
    features: Sequence[str],
    factor: float = 2,
    center: str = "zero",
    weight_col: str | None = None,
) -> OutlierSplit:
    """Keep the rows in which no feature exceeds ``center + factor * sample standard deviation``.

    ``df`` is scanned once here and again by each split, so pass a stored or checkpointed table.

    Args:
        center: ``"zero"`` suits long-tailed counts. Use ``"mean"`` when values cluster far above
            zero, where ``"zero"`` would remove nearly every row.
        weight_col: A column of frequency weights: the number of rows each row represents.
    """
    if center not in CENTERS:
        raise ValueError(f"center must be one of {CENTERS}, not {center!r}")
    row_weight = lit(1) if weight_col is None else column(weight_col)
    moments = df.agg(
        *(_aggregate_moments(df, feature, row_weight) for feature in features)
    ).first()
    limits = {
        name: _compute_upper_limit(*sums, factor, center)
        for name, sums in zip(features, moments)
    }
    return OutlierSplit(df, limits)


def _aggregate_moments(df: DataFrame, feature: str, row_weight: Column) -> Column:
    """Aggregate a feature's weighted count, sum and sum of squares. Integers are summed exactly,
    so a value equal to the limit is kept regardless of partitioning."""
    is_integral = isinstance(df.schema[feature].dataType, IntegralType)
    value = column(feature).cast("decimal(19, 0)" if is_integral else "double")
    count = zeroifnull(F.sum(when(value.isNotNull(), row_weight)))
    return struct(count, F.sum(value * row_weight), F.sum(value * value * row_weight))


def _compute_upper_limit(
    count: int,
    total: Decimal | float,
    sum_squares: Decimal | float,
    factor: float,
    center: str,
) -> float | None:
    if count < 2:
        return None
    with localcontext(prec=80):
        total, sum_squares = Decimal(total), Decimal(sum_squares)
        variance = max(count * sum_squares - total * total, Decimal(0)) / (
            count * (count - 1)
        )
        center_value = total / count if center == "mean" else 0
        return float(center_value + Decimal(factor) * variance.sqrt())
