"""Column profiling for arbitrary tables. Each profile is computed in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    isnull,
    length,
    lit,
    octet_length,
    percentile_approx,
    posexplode,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField

from registrum.functions.text import null_unless_matches, is_blank, is_full_match
from registrum.operators.combining import (
    most_frequent_value,
    union_with_labels,
    stacked,
)
from registrum.operators.sketches import coalesce_for_sketches

# The relative rank error of a quartile is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 20_000

# Narrowest to widest: each type accepts all values of the preceding types.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Every numeric string sorts before this character, so most text is rejected without a regex.
_AFTER_NUMBERS = ":"

_COLUMN_INDEX = "column_index"


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row of per-column null counts. Empty strings count as null, as they do on load."""

    def is_missing(field: StructField) -> Column:
        value = col(field.name)
        return (
            value.isNull() | (value == "")
            if field.dataType == StringType()
            else value.isNull()
        )

    return df.select(
        [count_if(is_missing(field)).alias(field.name) for field in df.schema]
    )


def summarize_numeric_column(df: DataFrame, column: str) -> DataFrame:
    """Return count, mean, sample stddev, min, max and approximate quartiles as doubles."""
    quartiles = percentile_approx(column, [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    statistics = {
        "count": F.count(column),
        "mean": avg(column),
        "stddev": stddev_samp(column),
        "min": F.min(column),
        "25%": quartiles[0],
        "50%": quartiles[1],
        "75%": quartiles[2],
        "max": F.max(column),
    }
    stat_exprs = [
        value.cast("double").alias(name) for name, value in statistics.items()
    ]
    return (
        coalesce_for_sketches(df)
        .select(stat_exprs)
        .unpivot([], list(statistics), "summary", column)
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return null, blank and distinct counts, maximum length and mode for each string column."""
    value, count = col("value"), col("count")
    frequencies_df = _unpivot_columns(df).groupBy(_COLUMN_INDEX, value).count()

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, count)), lit(0))

    return _aggregate_by_column(
        frequencies_df,
        df.columns,
        count_rows_where(lit(True)).alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(is_blank(value)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent_value("value", "count").alias("top_value"),
        F.max(when(value.isNotNull(), count)).alias("top_count"),
    )


def inferred_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type of each string column and count its values with leading zeros."""
    value = col("value")
    is_digits = col("is_digits")
    widest_index = coalesce(
        F.max(_narrowest_type_index(value, is_digits)),
        lit(TYPE_WIDENING_ORDER.index("string")),
    )
    has_leading_zero = is_digits & value.startswith("0") & (value != "0")
    cells_df = _unpivot_columns(df).where(value != "")
    return _aggregate_by_column(
        cells_df.withColumn(
            "is_digits", (value < _AFTER_NUMBERS) & is_full_match(value, "[0-9]++")
        ),
        df.columns,
        lit(list(TYPE_WIDENING_ORDER))[widest_index].alias("inferred_type"),
        count_if(has_leading_zero).alias("leading_zero_values"),
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to its inferred type. Triggers a scan and drops leading zeros."""
    # Safe to collect: one row per column.
    column_types = inferred_types(df).select("column_name", "inferred_type").collect()
    return df.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in column_types}
    )


def count_column_changes(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Count the rows in which each string column was ``filled``, ``cleared`` or ``altered``.

    Both tables must be unique on ``key_cols``. ``compared`` counts the keys present in both.
    """
    value_cols = [name for name in old_df.columns if name not in key_cols]
    joined_df = old_df.select(*key_cols, array(value_cols).alias("old")).join(
        new_df.select(*key_cols, array(value_cols).alias("new")), list(key_cols)
    )
    old, new = col("cell.old"), col("cell.new")
    return _aggregate_by_column(
        joined_df.select(
            posexplode(arrays_zip("old", "new")).alias(_COLUMN_INDEX, "cell")
        ),
        value_cols,
        F.count("cell").alias("compared"),
        count_if(old.isNull() & new.isNotNull()).alias("filled"),
        count_if(old.isNotNull() & new.isNull()).alias("cleared"),
        count_if(old != new).alias("altered"),
    ).drop(_COLUMN_INDEX)


def compute_distribution_shifts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Measure the drift in each string column's value distribution, including nulls.

    ``shift`` is the total variation distance: the fraction of rows that would have to change for
    the distributions to match. It is null if either table is empty. ``new_values`` counts the
    distinct values that occur only in ``new_df``.
    """
    is_new = col("version") == "new"
    counts_df = (
        union_with_labels(
            "version",
            {
                "old": _unpivot_columns(old_df),
                "new": _unpivot_columns(new_df.select(old_df.columns)),
            },
        )
        .groupBy(_COLUMN_INDEX, "value")
        .agg(count_if(~is_new).alias("old"), count_if(is_new).alias("new"))
    )
    totals_df = (
        counts_df.groupBy(_COLUMN_INDEX)
        .sum("old", "new")
        .toDF(_COLUMN_INDEX, "all_old", "all_new")
    )
    frequency_diff = F.abs(try_divide("old", "all_old") - try_divide("new", "all_new"))
    return _aggregate_by_column(
        # Safe to broadcast: one row per column.
        counts_df.join(broadcast(totals_df), _COLUMN_INDEX),
        old_df.columns,
        (F.sum(frequency_diff) / 2).alias("shift"),
        count_if(col("old") == 0).alias("new_values"),
    ).drop(_COLUMN_INDEX)


def compute_fingerprint(df: DataFrame) -> tuple:
    """Return the row count and a checksum, both independent of row order and file layout."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return tuple(df.agg(F.count("*"), F.sum(row_hash.cast("decimal(28, 0)"))).first())


def _narrowest_type_index(value: Column, is_digits: Column) -> Column:
    """Return the index in ``TYPE_WIDENING_ORDER`` of the narrowest type that fits ``value``.

    The most common cases are checked first.
    """
    type_index = TYPE_WIDENING_ORDER.index
    integer_value = null_unless_matches(value, _INTEGER_PATTERN).try_cast("bigint")
    return (
        when(is_digits & (octet_length(value) <= 9), type_index("int"))
        .when((value >= _AFTER_NUMBERS) | value.contains(","), type_index("string"))
        .when(integer_value.between(-(2**31), 2**31 - 1), type_index("int"))
        .when(integer_value.isNotNull(), type_index("bigint"))
        .when(is_full_match(value, _NUMBER_PATTERN), type_index("double"))
        .when(value.isNotNull(), type_index("string"))
    )


def _unpivot_columns(df: DataFrame) -> DataFrame:
    return df.select(posexplode(array(*df.columns)).alias(_COLUMN_INDEX, "value"))


def _aggregate_by_column(
    cells_df: DataFrame, column_names: list[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by source column. Placeholder rows keep columns with no values in the result."""
    placeholders_df = cells_df.sparkSession.range(len(column_names), numPartitions=1)
    placeholders_df = placeholders_df.select(col("id").cast("int").alias(_COLUMN_INDEX))
    result_df = (
        stacked([cells_df, placeholders_df]).groupBy(_COLUMN_INDEX).agg(*agg_exprs)
    )
    column_name = lit(column_names)[col(_COLUMN_INDEX)].alias("column_name")
    return result_df.select(_COLUMN_INDEX, column_name, *result_df.columns[1:])
