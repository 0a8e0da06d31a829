"""Openings, closures and survival of establishments over time.

Reports that join to companies count an establishment once per matching company record and
exclude unmatched establishments.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    explode,
    grouping_id,
    lit,
    month,
    posexplode,
    when,
    year,
)

from registrum.datasets import SIZE_CLASS, START_DATE, STATE
from registrum.functions.conversions import in_or_after_year
from registrum.operators.combining import with_grand_total, with_placeholder_row
from registrum.plans.entities import (
    closing_date,
    count_joined_pairs,
    days_until_closing,
)
from registrum.sources.register import Register

# Default start year for the yearly reports.
FIRST_YEAR = 2010

OPENING_YEAR = "data_de_inicio"
OPENINGS = "frequencia"
SURVIVAL_HORIZONS = (1, 3, 5)
DAYS_PER_YEAR = 365


def opened_since(establishments: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Filter to valid opening dates in or after ``first_year``, including future dates."""
    return establishments.where(in_or_after_year(START_DATE, first_year))


def count_yearly_openings(
    establishments: DataFrame, companies: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Count openings per year from ``first_year`` onward."""
    recent_df = opened_since(establishments, first_year)
    pair_counts = count_joined_pairs(
        recent_df, companies, [year(START_DATE).alias(OPENING_YEAR)]
    )
    return pair_counts.groupBy(OPENING_YEAR).agg(F.sum("pairs").alias(OPENINGS))


def add_total_row(openings: DataFrame) -> DataFrame:
    """Append a grand total row to the yearly openings, casting the year to a string."""
    return with_grand_total(openings, OPENING_YEAR, OPENINGS)


def openings_per_year(
    spark: SparkSession, data_dir: str, *, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Count yearly openings since ``first_year`` for establishments with a matching company."""
    register = Register(spark, data_dir)
    openings = count_yearly_openings(
        register.opened_since(first_year), register.companies, first_year
    )
    return openings.orderBy(OPENING_YEAR)


def openings_with_total(
    spark: SparkSession, data_dir: str, *, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Report yearly openings since ``first_year`` with a total row."""
    register = Register(spark, data_dir)
    recent_df = register.opened_since(first_year)
    return add_total_row(
        count_yearly_openings(recent_df, register.companies, first_year)
    )


def openings_by_state_and_size_with_totals(
    spark: SparkSession, data_dir: str, *, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Roll up openings by year, state and size class, with subtotals and a grand total.

    ``level`` distinguishes subtotal rows from groups with a null key.
    """
    register = Register(spark, data_dir)
    recent_df = register.opened_since(first_year)
    start_year = year(START_DATE).alias("start_year")
    pair_counts = count_joined_pairs(
        recent_df, register.companies, [start_year, STATE], [SIZE_CLASS]
    )
    dimensions = ["start_year", STATE, SIZE_CLASS]
    opening_counts = pair_counts.groupBy(dimensions).agg(
        F.sum("pairs").alias("openings")
    )
    level = lit(["size", "state", "year", "total"])[bit_count(grouping_id())]
    return (
        with_placeholder_row(opening_counts)
        .rollup(dimensions)
        .agg(level.alias("level"), F.sum("openings").alias("openings"))
        .where(col("openings").isNotNull() | (col("level") == "total"))
        .select("level", *dimensions, "openings")
    )


def monthly_openings_closures_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report openings, closures and the running count of open establishments by state and month.

    Closures dated before the opening are ignored, so ``stock`` is never negative.
    """
    open_date = col(START_DATE)
    close_date = col("closed")
    event_date = col("day")
    event_dates = array(open_date, when(close_date >= open_date, close_date))
    events = (
        Register(spark, data_dir)
        .establishments.select(STATE, open_date, closing_date().alias("closed"))
        .select(STATE, posexplode(event_dates).alias("closes", "day"))
        .where(event_date.isNotNull())
    )
    monthly_counts = events.groupBy(
        STATE, (year(event_date) * 100 + month(event_date)).alias("year_month")
    ).agg(F.sum(1 - col("closes")).alias("openings"), F.sum("closes").alias("closures"))
    # Each window partition has only one row per month, so large states do not cause skew.
    cumulative_window = Window.partitionBy(STATE).orderBy("year_month")
    return monthly_counts.withColumn(
        "stock", F.sum(col("openings") - col("closures")).over(cumulative_window)
    )


def cohort_survival(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = 2024
) -> DataFrame:
    """Compute 1-, 3- and 5-year establishment survival rates by opening year and size class.

    A horizon is reported only if the whole cohort has reached it by the end of ``last_year``.
    """
    register = Register(spark, data_dir)
    recent_df = register.opened_since(first_year)
    years_to_closure = ceil(days_until_closing() / DAYS_PER_YEAR).alias("closing_year")
    establishment_dimensions = [year(START_DATE).alias("start_year"), years_to_closure]
    horizon = col("horizon_years")
    pair_count = col("pairs")
    return (
        count_joined_pairs(
            recent_df, register.companies, establishment_dimensions, [SIZE_CLASS]
        )
        .withColumn("horizon_years", explode(lit(list(SURVIVAL_HORIZONS))))
        .where(col("start_year") + horizon <= last_year)
        .groupBy("start_year", SIZE_CLASS, horizon)
        .agg(
            F.sum(pair_count).alias("cohort_size"),
            F.sum(when(col("closing_year") <= horizon, 0).otherwise(pair_count)).alias(
                "survivors"
            ),
        )
        .withColumn("survival_rate", col("survivors") / col("cohort_size"))
    )
