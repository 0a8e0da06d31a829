"""Entity definitions shared across jobs: people, ownership links, addresses and company attributes.

Register keys are not guaranteed to be unique or non-null, so each definition specifies how
duplicate and conflicting rows are resolved.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    datediff,
    length,
    trim,
    upper,
    when,
)

from registrum.datasets import (
    ACTIVE,
    CLOSED,
    COMPANY_ID,
    COMPANY_NAME,
    CORPORATE_PARTNER,
    HEAD_OFFICE,
    INDIVIDUAL_PARTNER,
    ESTABLISHMENT_TYPE,
    PARTNER_DOCUMENT,
    PARTNER_TYPE,
    PARTNER_NAME,
    PERSON,
    POSTAL_CODE,
    START_DATE,
    STATUS,
    STATUS_DATE,
)
from registrum.functions.identifiers import company_of_number
from registrum.functions.text import normalize_postal_code

STREET_ADDRESS = ("logradouro", "numero")
ADDRESS = (POSTAL_CODE, *STREET_ADDRESS)


def is_active() -> Column:
    """Return whether an establishment is active."""
    return col(STATUS) == ACTIVE


def is_head_office() -> Column:
    """Return whether an establishment is its company's head office rather than a branch."""
    return col(ESTABLISHMENT_TYPE) == HEAD_OFFICE


def closing_date() -> Column:
    """Return an establishment's closing date, or null if it is not closed."""
    return when(col(STATUS) == CLOSED, col(STATUS_DATE))


def days_until_closing() -> Column:
    """Return the days from opening to closing, or null if not closed or closed before opening."""
    days = datediff(closing_date(), START_DATE)
    return when(days >= 0, days)


def has_multiple_companies() -> Column:
    """Return an aggregate that checks whether a group has more than one distinct company ID."""
    return F.min(COMPANY_ID) != F.max(COMPANY_ID)


def filter_with_company_key(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null company ID."""
    return df.where(col(COMPANY_ID).isNotNull())


def filter_valid_addresses(establishments: DataFrame) -> DataFrame:
    """Keep establishments with a company ID and complete ``ADDRESS``, and normalize the address."""
    return (
        filter_with_company_key(establishments)
        .dropna(subset=list(STREET_ADDRESS))
        .withColumns({name: upper(trim(name)) for name in STREET_ADDRESS})
        .withColumn(POSTAL_CODE, normalize_postal_code(POSTAL_CODE))
        .dropna(subset=[POSTAL_CODE])
    )


def get_company_names(companies: DataFrame) -> DataFrame:
    """Return one ``company_name`` per company, choosing the first in code point order."""
    return (
        filter_with_company_key(companies)
        .groupBy(COMPANY_ID)
        .agg(F.min(COMPANY_NAME).alias("company_name"))
    )


def filter_individual_partners(partners: DataFrame) -> DataFrame:
    """Keep individual partners with a non-null name and document."""
    return partners.where(col(PARTNER_TYPE) == INDIVIDUAL_PARTNER).dropna(
        subset=list(PERSON)
    )


def seats(partners: DataFrame) -> DataFrame:
    """Return the company ID and ``person`` key of each individual partner row, keeping duplicates.

    ``person`` concatenates name and document, with a length prefix to prevent key collisions.
    """
    person_key = concat_ws(":", length(PARTNER_NAME), *PERSON)
    return filter_with_company_key(filter_individual_partners(partners)).select(
        COMPANY_ID, person_key.alias("person")
    )


def get_ownership_links(partners: DataFrame) -> DataFrame:
    """Return the distinct (``owner``, ``owned``) company pairs."""
    corporate = filter_with_company_key(partners).where(
        col(PARTNER_TYPE) == CORPORATE_PARTNER
    )
    links = corporate.select(company_of_number(PARTNER_DOCUMENT), COMPANY_ID).toDF(
        "owner", "owned"
    )
    return links.dropna().distinct()


def count_joined_pairs(
    df: DataFrame,
    companies: DataFrame,
    group_cols: Sequence[Column | str],
    company_group_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Count the rows of ``df`` joined to ``companies`` as ``pairs``, per company and group.

    Both sides are pre-aggregated and their counts multiplied. A company with a million branches
    therefore joins as a few rows, and duplicate keys on both sides cause no fan-out.
    """
    left = (
        filter_with_company_key(df)
        .groupBy(COMPANY_ID, *group_cols)
        .agg(count("*").alias("left"))
    )
    right = (
        filter_with_company_key(companies)
        .groupBy(COMPANY_ID, *company_group_cols)
        .agg(count("*").alias("right"))
    )
    pairs = left.join(right, COMPANY_ID).withColumn("pairs", col("left") * col("right"))
    return pairs.drop("left", "right")
