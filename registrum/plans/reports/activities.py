"""Reports on establishments' economic activities and their geographic distribution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    format_string,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    trim,
    when,
)

from registrum.datasets import (
    COMPANY_ID,
    COMPANY_NAME,
    MAIN_ACTIVITY,
    MUNICIPALITY,
    SECONDARY_ACTIVITIES,
)
from registrum.functions.identifiers import parse_activity_code
from registrum.functions.text import contains_word
from registrum.operators.joins import lookup_join
from registrum.plans.entities import is_active, filter_with_company_key
from registrum.plans.reports.companies import NAME_KEYWORD
from registrum.sources.register import Register
from registrum.workspace import store

# Matches a seven-digit code in a comma-separated list, with optional surrounding spaces.
_ACTIVITY_CODE_PATTERN = r"(?:\A|,) *+([0-9]{7}) *+(?=,|\z)"


def top_activities_per_municipality(
    spark: SparkSession, data_dir: str, *, top: int = 3
) -> DataFrame:
    """Return the most frequent main activities of each municipality's active establishments.

    ``local_share`` is relative to the municipality's active rows with a non-null activity. Ties
    go to the lower code. Codes missing from the lookup tables are kept with a null name.
    """
    register = Register(spark, data_dir)
    active = (
        register.establishments.where(is_active())
        .select(MUNICIPALITY, MAIN_ACTIVITY)
        .dropna()
    )
    row_count = col("active_rows")
    counts = active.groupBy(active.columns).agg(count("*").alias("active_rows"))
    totals = counts.groupBy(MUNICIPALITY).agg(F.sum(row_count).alias("total"))
    rank_window = Window.partitionBy(MUNICIPALITY).orderBy(
        row_count.desc(), MAIN_ACTIVITY
    )
    share = (row_count / col("total")).alias("local_share")
    return (
        counts.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top)
        .join(totals, MUNICIPALITY)
        .join(register.municipalities, MUNICIPALITY, "left")
        .join(register.activities, MAIN_ACTIVITY, "left")
        .select(
            MUNICIPALITY,
            "place",
            "nome_do_municipio",
            MAIN_ACTIVITY,
            "descricao",
            row_count,
            share,
        )
    )


def restaurants_by_municipality(
    spark: SparkSession, data_dir: str, *, word: str = NAME_KEYWORD
) -> DataFrame:
    """Count active restaurant establishments per municipality, matching company names on ``word``.

    ``local_share`` is their share of the municipality's active establishments, which makes
    municipalities of different sizes comparable.
    """
    register = Register(spark, data_dir)
    matches = filter_with_company_key(register.companies).where(
        contains_word(COMPANY_NAME, word)
    )
    restaurants = (
        matches.select(COMPANY_ID).distinct().withColumn("restaurant", col(COMPANY_ID))
    )
    active = register.establishments.where(is_active()).select(COMPANY_ID, MUNICIPALITY)
    counts = (
        lookup_join(active, store(restaurants, "restaurants"), [COMPANY_ID], "left")
        .groupBy(MUNICIPALITY)
        .agg(
            count("restaurant").alias("restaurant_rows"),
            count_distinct("restaurant").alias("companies"),
            (count("restaurant") / count("*")).alias("local_share"),
        )
        .where(col("restaurant_rows") > 0)
    )
    enriched = counts.join(register.municipalities, MUNICIPALITY, "left")
    return enriched.select(MUNICIPALITY, "nome_do_municipio", *counts.columns[1:])


def activity_pairs(
    spark: SparkSession, data_dir: str, *, min_together: int = 5
) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of activities.

    A ``lift`` of 1 indicates independence. Pairs are generated only within an establishment's
    code list, once per distinct list, and are partially aggregated before the shuffle.
    """
    establishments = Register(spark, data_dir).establishments
    row_count, codes = col("count"), col("codes")
    itemset_counts = establishments.groupBy(_activity_list().alias("codes")).count()
    itemsets = store(
        itemset_counts,
        "activity-lists",
        with_activity=F.sum(when(size(codes) > 0, row_count)),
    )

    exploded = itemsets.frame.select(
        row_count, codes, posexplode(codes).alias("index", "a")
    )
    support = exploded.groupBy("a").agg(F.sum(row_count).cast("double"))
    remaining_codes = F.slice(codes, col("index") + 2, size(codes))
    pairs = (
        exploded.select(row_count, "a", explode(remaining_codes).alias("b"))
        .groupBy("a", "b")
        .agg(F.sum(row_count).alias("together"))
        .where(col("together") >= min_together)
    )
    expected_count = (
        col("rows_a") * col("rows_b") / lit(itemsets.metrics["with_activity"])
    )
    return (
        pairs.join(support.toDF("a", "rows_a"), "a")
        .join(support.toDF("b", "rows_b"), "b")
        .select(
            format_string("%07d", "a").alias("cnae_a"),
            format_string("%07d", "b").alias("cnae_b"),
            "together",
            (col("together") / expected_count).alias("lift"),
        )
    )


def _activity_list() -> Column:
    """Return a row's distinct valid main and secondary codes as integers in ascending order."""
    codes_csv = concat_ws(
        ",", parse_activity_code(trim(MAIN_ACTIVITY)), SECONDARY_ACTIVITIES
    )
    codes = regexp_extract_all(codes_csv, lit(_ACTIVITY_CODE_PATTERN)).cast(
        "array<int>"
    )
    return sort_array(array_distinct(codes))
