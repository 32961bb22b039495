"""Enrichment: numbers from text, derived metrics and cached coordinates.

The location join is an equi-join on ``City, State, Country`` where null
equals null (``eqNullSafe``), so a city with no state still finds its cached
coordinates.  Spark plans null-safe keys as ordinary hash keys.  The cache is
broadcast only when Spark's size estimate of it is under
``spark.sql.autoBroadcastJoinThreshold`` (or, with adaptive execution, when
its measured size is); beyond that the join shuffles both sides and adaptive
skew handling splits the partition of a hot city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_engine import KEYS, MEASURES
from holdings_engine.functions.numeric import coerce_measures, null_if_nan

LOCATION_COLUMNS = ("full_location", "lat", "lon")


def derive_metrics(df: DataFrame) -> DataFrame:
    """Add ``MarketcapBillions`` (Marketcap / 1e9) and ``WeightPercent`` (Weight * 100).

    Neither is rounded; null stays null and infinity stays infinity.
    """
    return df.withColumns(
        {
            "MarketcapBillions": F.col("Marketcap") / 1e9,
            "WeightPercent": F.col("Weight") * 100.0,
        }
    )


def coerce_and_derive(holdings: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """The six measures as numbers, plus the two derived metrics."""
    return derive_metrics(coerce_measures(holdings, measures))


def attach_locations(holdings: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join every cache row with equal ``City, State, Country`` (null = null).

    Every holding is kept; a holding matched by k cache rows appears k times.
    The cache's other columns are appended (NaN coordinates read as null).
    A non-key column present on both sides gets ``_x`` (holdings) and ``_y``
    (cache) suffixes instead of leaving two columns with one name.
    """
    left_cols = [c for c in holdings.columns]
    right_extra = [c for c in locations.columns if c not in KEYS]
    clashes = {c for c in right_extra if c in left_cols}

    right = locations.select(
        *[F.col(k).alias(f"__loc_{k}") for k in KEYS],
        *[
            (null_if_nan(F.col(c).cast("double")) if c in ("lat", "lon") else F.col(c)).alias(
                f"{c}_y" if c in clashes else c
            )
            for c in right_extra
        ],
    )
    left = holdings.select(*[F.col(c).alias(f"{c}_x") if c in clashes else F.col(c) for c in left_cols])
    condition = [left[k].eqNullSafe(right[f"__loc_{k}"]) for k in KEYS]
    joined = left.join(right, condition, "left")
    return joined.drop(*[f"__loc_{k}" for k in KEYS])


def enrich_holdings(holdings: DataFrame, locations: DataFrame) -> DataFrame:
    """Coerce measures, derive metrics and attach cached coordinates.

    Row count is at least the holdings count: repeated cache rows repeat
    the holding, unmatched holdings keep nulls in the location columns.
    """
    return attach_locations(coerce_and_derive(holdings), locations)
