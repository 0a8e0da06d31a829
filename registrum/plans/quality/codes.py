"""Validate establishment codes against the lookup tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, count, explode, split, trim

from registrum.datasets import MAIN_ACTIVITY, MUNICIPALITY, SECONDARY_ACTIVITIES
from registrum.operators.combining import union_with_labels
from registrum.sources.register import Register


def unlisted_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each municipality or activity code missing from the lookup tables.

    Directories and reports cannot resolve these codes to names.
    """
    register = Register(spark, data_dir)

    def count_unmatched_codes(code_column: Column, lookup_df: DataFrame) -> DataFrame:
        codes = register.establishments.select(code_column.alias("code")).where(
            col("code") != ""
        )
        counts = codes.groupBy("code").agg(count("*").alias("row_count"))
        return counts.join(lookup_df.toDF("code"), "code", "left_anti")

    municipalities = register.municipalities.select(MUNICIPALITY)
    activities = register.activities.select(MAIN_ACTIVITY)
    secondary_activity = explode(
        array_distinct(split(trim(SECONDARY_ACTIVITIES), " *, *"))
    )
    unmatched_by_column = {
        MUNICIPALITY: count_unmatched_codes(col(MUNICIPALITY), municipalities),
        MAIN_ACTIVITY: count_unmatched_codes(col(MAIN_ACTIVITY), activities),
        SECONDARY_ACTIVITIES: count_unmatched_codes(secondary_activity, activities),
    }
    return union_with_labels("column_name", unmatched_by_column)
