"""Parse a delivery's physical lines into records, with strict validation or multiline support."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from registrum.datasets import Dataset
from registrum.functions.delimited import (
    field_count,
    has_fields,
    is_well_quoted,
    lacks_first_field,
    get_quote_effect,
)
from registrum.functions.text import is_blank
from registrum.operators.joins import find_hot_keys, lookup_join
from registrum.operators.ordering import OrderedGroups
from registrum.sources.delimited import parse_lines
from registrum.sources.lines import FILE, LINE_ID, TEXT, is_csv_line
from registrum.workspace import Stored, store


@dataclass(frozen=True)
class ValidationResult:
    """Raw rows parsed from valid lines, and rejected lines with a ``reason``. Both have line IDs."""

    accepted: DataFrame
    rejected: DataFrame


def validate(
    lines_df: DataFrame, dataset: Dataset, *, require_key: bool = False
) -> ValidationResult:
    """Accept lines that have valid quoting and exactly the dataset's number of fields.

    Every line of a ``*.csv`` file is accepted, rejected or, if blank, skipped.
    """
    lines_df = lines_df.where(is_csv_line() & ~is_blank(TEXT))
    expected_count = len(dataset.columns)
    is_valid = has_fields(TEXT, expected_count)
    if require_key:
        is_valid &= ~lacks_first_field(TEXT)

    actual_count = col("field_count")
    reason = (
        when(actual_count.isNull(), "quoting")
        .when(actual_count < expected_count, "too_few_fields")
        .when(actual_count > expected_count, "too_many_fields")
        .otherwise("missing_key")
    )
    rejected_df = lines_df.where(~is_valid).withColumn("field_count", field_count(TEXT))
    return ValidationResult(
        accepted=parse_lines(lines_df.where(is_valid), TEXT, dataset, LINE_ID),
        rejected=rejected_df.select(
            LINE_ID, FILE, reason.alias("reason"), actual_count, TEXT
        ),
    )


def parse_multiline_records(lines_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse a delivery into raw rows, allowing quoted fields to span multiple lines.

    Spark's ``multiLine`` option reads each file in one task and emits rows for all-space lines.
    This function processes files of any size in parallel and only groups lines that belong to the
    same multiline record. An unclosed quote runs to the end of its file.
    """
    single_line_df, multiline_df = _group_lines_by_record(lines_df)
    merged_df = multiline_df.select(array_join(col("lines")[TEXT], "\n").alias(TEXT))
    return parse_lines(single_line_df.select(TEXT).union(merged_df), TEXT, dataset)


def merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Return a line table with each correctly quoted multiline record merged into its first line.

    Lines that do not form such a record stay separate, so a stray quote invalidates no other line.
    """
    single_line_df, multiline_df = _group_lines_by_record(lines_df)
    text = array_join(col("lines")[TEXT], "\n")
    merged_line = array(col("lines")[0].withField(TEXT, text))
    merged_df = multiline_df.select(
        inline(when(is_well_quoted(text), merged_line).otherwise(col("lines")))
    )
    return single_line_df.unionByName(merged_df)


def _group_lines_by_record(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the single-line records and an ordered ``lines`` array for each multiline record."""
    lines_df = lines_df.where(is_csv_line())
    closes_quote, toggles_quote = get_quote_effect(TEXT)
    quote_effects = store(
        lines_df.select(
            FILE, LINE_ID, closes_quote.alias("closes"), toggles_quote.alias("toggles")
        ),
        "quote-effects",
        toggling=count_if("toggles"),
    )
    sorted_lines = sort_array(collect_list(struct(LINE_ID, FILE, TEXT))).alias("lines")
    if not quote_effects.metrics["toggling"]:
        return lines_df, lines_df.agg(sorted_lines).limit(0)
    fragments = store(_find_multiline_fragments(quote_effects), "record-pieces")
    multiline_df = (
        lookup_join(lines_df, fragments, [LINE_ID]).groupBy("record").agg(sorted_lines)
    )
    return lookup_join(lines_df, fragments, [LINE_ID], "left_anti"), multiline_df


def _find_multiline_fragments(quote_effects: Stored) -> DataFrame:
    """Find lines that start or end inside quotes; ``record`` is their record's first line ID.

    A line starts inside quotes if they were toggled an odd number of times since they last closed.
    """
    has_large_file = bool(find_hot_keys(quote_effects, [FILE]))
    lines_by_file = OrderedGroups.of(
        quote_effects.frame, [FILE], LINE_ID, split=has_large_file
    )
    toggles_quote = col("toggles")
    toggle_count = col("toggled")
    starts_in_quotes = (toggle_count - coalesce("toggled_at_close", lit(0))) % 2 == 1
    first_line_id = when(starts_in_quotes, col("last_start")).otherwise(col(LINE_ID))
    return (
        lines_by_file.sum_before("toggled", toggles_quote.cast("int"))
        .last_before("toggled_at_close", when(col("closes"), toggle_count))
        .where(starts_in_quotes | toggles_quote)
        .last_before("last_start", when(~starts_in_quotes, col(LINE_ID)))
        .rows.select(LINE_ID, first_line_id.alias("record"))
    )
