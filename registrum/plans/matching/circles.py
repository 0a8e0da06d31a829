"""Match companies on two attributes, such as location and name, without a cross-product explosion.

A company is normally matched on every combination of its two attributes' values. A high-fanout
company, which has many values of both, is instead matched on the second attribute within its own
block (``circle``): the companies that share a value of the first attribute with it.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from registrum.datasets import COMPANY_ID
from registrum.operators.joins import lookup_join, tiled_join
from registrum.workspace import Stored, store

# A company is high-fanout if it has more than this many values of each attribute.
SPRAWL = 32

CIRCLE = "circle"


def find_high_fanout_companies(left: Stored, right: Stored) -> Stored:
    """Return the companies with more than ``SPRAWL`` rows in both tables.

    The ``most_rows`` metric is an upper bound on any company's row count in either table.
    """

    def count_above_threshold(table: Stored, count_col: str) -> DataFrame:
        counts = table.frame.groupBy(COMPANY_ID).agg(count("*").alias(count_col))
        return counts.where(col(count_col) > SPRAWL)

    in_either = count_above_threshold(left, "first").join(
        count_above_threshold(right, "second"), COMPANY_ID, "outer"
    )
    in_both = col("first").isNotNull() & col("second").isNotNull()
    max_rows = greatest(F.max("first"), F.max("second"), lit(SPRAWL))
    candidates = store(
        in_either, "sprawling", in_both=count_if(in_both), most_rows=max_rows
    )
    return replace(
        candidates.where(in_both).select(COMPANY_ID),
        row_count=candidates.metrics["in_both"],
    )


def circles(anchors: Stored, attributes: Stored, join_key: str) -> Stored:
    """Build a block for each anchor company from the companies sharing a ``join_key`` value.

    ``circle`` holds the anchor's company ID. Each anchor belongs to its own block.
    """
    anchor_values = lookup_join(
        attributes, anchors, [COMPANY_ID], "left_semi"
    ).withColumnRenamed(COMPANY_ID, CIRCLE)
    return store(
        tiled_join(anchor_values, attributes, [join_key])
        .select(CIRCLE, COMPANY_ID)
        .distinct(),
        "circles",
    )
