"""Forecast monthly establishment openings."""

from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    element_at,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from registrum.datasets import START_DATE, STATE
from registrum.plans.reports.openings import FIRST_YEAR
from registrum.sources.register import Register
from registrum.workspace import store

# Exponential decay factor: each year's weight relative to the following year.
YEARLY_DISCOUNT = 0.85

# Fraction of the total weight trimmed from each tail when averaging over years, so that an
# outlier such as a bulk registration does not distort the forecast.
TRIM_FRACTION = 0.2

# Number of openings at which a state's seasonality has the same weight as the national prior.
SEASONALITY_PRIOR_WEIGHT = 5_000

_WHOLE_YEAR = 0


def forecast_monthly_openings(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    year: int = 2024,
) -> DataFrame:
    """Forecast a year of monthly openings for each state and return them with the actuals.

    The model is fitted only on actual counts from earlier years. Growth is estimated nationally.
    A state's level is the trimmed mean of its growth-adjusted yearly totals. Its seasonality is
    shrunk toward the national seasonality, more strongly for states with few openings.
    """
    establishments = (
        Register(spark, data_dir).opened_since(first_year).dropna(subset=[STATE])
    )
    date_parts = (F.year(START_DATE).alias("year"), F.month(START_DATE).alias("month"))
    counts = establishments.groupBy(STATE, *date_parts).count()
    monthly = store(counts.where(col("year") <= year), "monthly-openings").frame
    history = monthly.where(col("year") < year)
    growth = _estimate_yearly_growth(
        dict(history.groupBy("year").sum("count").collect())
    )

    baseline_count = col("typical")
    state_window = Window.partitionBy(STATE)
    baselines = _estimate_baseline_openings(history, year, growth)
    level = F.max(when(col("month") == _WHOLE_YEAR, baseline_count)).over(state_window)
    monthly_baselines = baselines.withColumn("level", level).where(
        col("month") != _WHOLE_YEAR
    )
    national_share = element_at(
        lit(_estimate_national_seasonality(history)), col("month")
    )
    seasonal_weight = (
        baseline_count * col("years") + SEASONALITY_PRIOR_WEIGHT * national_share
    )
    return monthly_baselines.join(
        monthly.where(col("year") == year), [STATE, "month"], "left"
    ).select(
        STATE,
        col("month").alias(f"month_of_{year}"),
        coalesce("count", lit(0)).alias("actual"),
        (
            col("level") * seasonal_weight / F.sum(seasonal_weight).over(state_window)
        ).alias("forecast"),
    )


def _estimate_yearly_growth(totals: dict[int, int]) -> float:
    """Return the weighted median annual growth factor over all pairs of years (Theil-Sen)."""
    year_pairs = list(combinations(sorted(totals), 2))
    if not year_pairs:
        return 1.0
    rates = [
        (totals[end] / totals[start]) ** (1 / (end - start))
        for start, end in year_pairs
    ]
    weights = [
        (end - start) * YEARLY_DISCOUNT ** (max(totals) - start)
        for start, end in year_pairs
    ]
    return float(np.quantile(rates, 0.5, weights=weights, method="inverted_cdf"))


def _estimate_national_seasonality(history: DataFrame) -> list[float]:
    """Return each month's median share of yearly openings, normalized to sum to 1."""
    counts_by_year = defaultdict(lambda: np.zeros(12))
    for year, month, openings in (
        history.groupBy("year", "month").sum("count").collect()
    ):
        counts_by_year[year][month - 1] = openings
    # Add-one smoothing prevents a sparse history from giving a month a zero share.
    counts = np.array([*counts_by_year.values()] or [np.zeros(12)]) + 1
    shares = np.median(counts / counts.sum(axis=1, keepdims=True), axis=0)
    return (shares / shares.sum()).tolist()


def _estimate_baseline_openings(
    history: DataFrame, year: int, growth: float
) -> DataFrame:
    """Estimate each state's monthly and annual ``typical`` count, growth-adjusted to ``year``.

    Uses a weighted trimmed mean of the ``years`` since its first opening; missing months are 0.
    """
    month_and_total = explode(array("month", lit(_WHOLE_YEAR)))
    counts = (
        history.withColumn("month", month_and_total)
        .groupBy(STATE, "year", "month")
        .sum("count")
    )
    date_spine = (
        history.groupBy(STATE)
        .agg(sequence(F.min("year"), lit(year - 1)).alias("year"))
        .withColumn("year", explode("year"))
        .withColumn("month", explode(sequence(lit(_WHOLE_YEAR), lit(12))))
    )
    age = year - col("year")
    adjusted_count = coalesce("sum(count)", lit(0)) * F.pow(lit(growth), age)
    weight = F.pow(lit(YEARLY_DISCOUNT / growth), age)
    window = Window.partitionBy(STATE, "month")
    weight_share = weight / F.sum(weight).over(window)
    cumulative_share = F.sum(weight).over(
        window.orderBy(adjusted_count, "year")
    ) / F.sum(weight).over(window)
    lower = lit(TRIM_FRACTION)
    upper = lit(1 - TRIM_FRACTION)
    retained_share = least(cumulative_share, upper) - greatest(
        cumulative_share - weight_share, lower
    )
    contribution = adjusted_count * greatest(retained_share, lit(0.0)) / (upper - lower)
    return (
        date_spine.join(counts, [STATE, "year", "month"], "left")
        .withColumn("part", contribution)
        .groupBy(STATE, "month")
        .agg(F.sum("part").alias("typical"), count("*").alias("years"))
    )
