"""Match closed companies to successors registered under a new CNPJ."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, unix_date

from registrum.concurrency import run_concurrently
from registrum.datasets import COMPANY_ID, START_DATE
from registrum.operators.joins import prefilter_groups, lookup_join, tiled_join
from registrum.plans.entities import (
    ADDRESS,
    filter_valid_addresses,
    closing_date,
    has_multiple_companies,
    is_head_office,
    seats,
)
from registrum.plans.matching.circles import CIRCLE, circles, find_high_fanout_companies
from registrum.sources.register import Register
from registrum.workspace import Stored, store

_PAIR_COLUMNS = ["closed_cnpj", "successor_cnpj"]


def successor_companies(
    spark: SparkSession, data_dir: str, *, max_gap_days: int = 365
) -> DataFrame:
    """Find closed companies that reopen under a new CNPJ at the same address.

    A successor shares an individual partner with the closed company and opens its head office at
    the same address within ``max_gap_days``. The join key includes address, person and time bucket,
    so a high-frequency address or partner alone does not match unrelated companies.
    """
    register = Register(spark, data_dir)
    head_offices = filter_valid_addresses(
        register.establishments.where(is_head_office())
    ).select(
        COMPANY_ID,
        *ADDRESS,
        unix_date(START_DATE).alias("opened"),
        unix_date(closing_date()).alias("closed"),
    )
    offices, people = run_concurrently(
        spark,
        lambda: _filter_shared_attributes(head_offices, ADDRESS),
        lambda: _filter_shared_attributes(seats(register.partners), ["person"]),
    )
    high_fanout = find_high_fanout_companies(offices, people)
    low_fanout_offices = lookup_join(offices, high_fanout, [COMPANY_ID], "left_anti")
    office_partners = store(
        tiled_join(low_fanout_offices, people, [COMPANY_ID]), "presence"
    ).frame
    matches = _find_reopenings(
        office_partners, office_partners, [*ADDRESS, "person"], max_gap_days
    )
    if high_fanout.row_count:
        members = tiled_join(
            offices, circles(high_fanout, people, "person"), [COMPANY_ID]
        )
        matches = matches.union(
            _find_reopenings_in_circles(store(members, "members").frame, max_gap_days)
        )
    return matches.groupBy(_PAIR_COLUMNS).agg(F.min("gap_days").alias("gap_days"))


def _filter_shared_attributes(df: DataFrame, columns: Sequence[str]) -> Stored:
    return store(
        prefilter_groups(df, columns, has_multiple_companies()).distinct(), "shared"
    )


def _find_reopenings_in_circles(members: DataFrame, max_gap_days: int) -> DataFrame:
    anchors = members.where(col(CIRCLE) == col(COMPANY_ID))
    join_keys = [CIRCLE, *ADDRESS]
    closed_anchor_matches = _find_reopenings(anchors, members, join_keys, max_gap_days)
    return closed_anchor_matches.union(
        _find_reopenings(members, anchors, join_keys, max_gap_days)
    )


def _find_reopenings(
    predecessors: DataFrame,
    successors: DataFrame,
    join_keys: Sequence[str],
    max_gap_days: int,
) -> DataFrame:
    """Match each closure to other companies' openings in the following ``max_gap_days``."""

    def time_bucket(day_column: str) -> Column:
        return floor(col(day_column) / (max_gap_days + 1))

    closures = predecessors.select(
        *join_keys, col(COMPANY_ID).alias("closed_cnpj"), "closed"
    ).dropna()
    openings = successors.select(
        *join_keys, col(COMPANY_ID).alias("successor_cnpj"), "opened"
    ).dropna()
    # An opening within max_gap_days falls in the closure's time bucket or the next one.
    candidates = tiled_join(
        closures.withColumn(
            "period", explode(array(time_bucket("closed"), time_bucket("closed") + 1))
        ),
        openings.withColumn("period", time_bucket("opened")),
        [*join_keys, "period"],
    )
    gap = col("opened") - col("closed")
    is_other_company = col("closed_cnpj") != col("successor_cnpj")
    return candidates.where(is_other_company & gap.between(0, max_gap_days)).select(
        *_PAIR_COLUMNS, gap.alias("gap_days")
    )
