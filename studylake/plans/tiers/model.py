"""Tier model defined by cluster centers over access counts and an outlier cutoff."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, when

from studylake.operators.kmeans import Vector, nearest_center
from studylake.plans.features.accesses import TOTAL
from studylake.sources.files import Files

TIERS = ("Infrequent", "Moderated", "Frequent")
OUTLIER = "Outlier"
ABSENT = "Absent"


def tier_names(num_tiers: int) -> tuple[str, ...]:
    """Return tier names, lowest first. Uses numbered names if there are more than three tiers."""
    return (
        TIERS[:num_tiers]
        if num_tiers <= len(TIERS)
        else tuple(f"Tier {n}" for n in range(num_tiers))
    )


@dataclass(frozen=True)
class TierModel:
    """Assigns access counts to the nearest of the ascending ``centers``. Ties go to the lower one."""

    centers: tuple[float, ...]
    cutoff: float

    def __post_init__(self) -> None:
        if list(self.centers) != sorted(self.centers):
            raise ValueError(f"centers must rise, which {self.centers} do not")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TierModel":
        text = Files(spark).read_note(path)
        if not text:
            raise FileNotFoundError(f"there is no tier model at {path}")
        params = json.loads(text)
        return cls(tuple(params["centers"]), params["cutoff"])

    def save(self, spark: SparkSession, path: str) -> None:
        Files(spark).write_note(path, json.dumps(asdict(self)))

    @property
    def names(self) -> tuple[str, ...]:
        return tier_names(len(self.centers))

    @property
    def vectors(self) -> list[Vector]:
        return [(center,) for center in self.centers]

    def prediction(self, count_col: str = TOTAL) -> Column:
        """Return the index of the nearest center, or null above the cutoff."""
        return when(
            col(count_col) <= self.cutoff, nearest_center([count_col], self.vectors)
        )

    def center(self, count_col: str = TOTAL) -> Column:
        """Return the nearest center, or null above the cutoff."""
        return get(
            lit(list(self.centers)).cast("array<double>"), self.prediction(count_col)
        )

    def tier(self, count_col: str = TOTAL) -> Column:
        """Return the tier name, ``Absent`` for no accesses, or ``Outlier`` above the cutoff."""
        name = get(
            lit(list(self.names)).cast("array<string>"), self.prediction(count_col)
        )
        return when(col(count_col) > 0, coalesce(name, lit(OUTLIER))).otherwise(ABSENT)

    def score(self, users: DataFrame) -> DataFrame:
        """Add each user's ``prediction``, ``tier`` and ``distance`` from the tier's center."""
        distance = F.abs(col(TOTAL) - self.center())
        return users.withColumns(
            {"prediction": self.prediction(), "tier": self.tier(), "distance": distance}
        )

    def tiered(self, users: DataFrame) -> DataFrame:
        """Filter to users at or below the cutoff and add their ``tier``."""
        return users.filter(col(TOTAL) <= self.cutoff).withColumn("tier", self.tier())


# Production model. Its tiers cover 1 to 10, 11 to 27 and 28 to 53 accesses.
STORED_TIERS = TierModel(centers=(4.0, 16.0, 38.0), cutoff=53.530544)
