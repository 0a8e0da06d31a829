"""Find companies linked by shared individual partners."""

from pyspark.sql import DataFrame, SparkSession

from registrum.datasets import COMPANY_ID
from registrum.operators.similar_sets import find_overlapping_sets
from registrum.plans.entities import seats
from registrum.sources.register import Register


def companies_sharing_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of companies that have two or more individual partners in common.

    ``overlap`` is the Jaccard similarity of the two companies' sets of individual partners.
    """
    pairs = find_overlapping_sets(
        seats(Register(spark, data_dir).partners), COMPANY_ID, "person"
    )
    return pairs.toDF("cnpj_a", "cnpj_b", "shared_partners", "overlap")
