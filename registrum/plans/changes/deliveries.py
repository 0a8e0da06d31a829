"""Merge or diff an incremental CSV delivery against the stored snapshot.

Only well-formed records with a company key are used. A merge writes rejected records to the
``rejected-<dataset>`` folder and publishes its result as a new version of the register table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, regexp_extract, when

from registrum.concurrency import run_concurrently
from registrum.datasets import (
    COMPANIES,
    COMPANY_ID,
    ESTABLISHMENT_KEY,
    ESTABLISHMENTS,
    PARTNER_ROLE,
    PARTNERS,
    PERSON,
    Dataset,
)
from registrum.operators.combining import union_with_labels
from registrum.operators.deduplication import deduplicate_by_key
from registrum.operators.joins import lookup_join, null_safe_join
from registrum.sinks.layouts import PARQUET
from registrum.sinks.register import publish_version
from registrum.sources.delivery import Delivery
from registrum.sources.lines import LINE_ID, TEXT
from registrum.sources.records import (
    ValidationResult,
    validate,
    merge_multiline_records,
)
from registrum.sources.register import Register
from registrum.workspace import resolve_output_folder, store


def upsert(snapshot: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``snapshot``, keeping the last delivered line for each key.

    ``origin`` marks each row as ``kept``, ``updated`` or ``inserted``. The merge is idempotent
    for all other columns.
    """
    latest = store(
        deduplicate_by_key(updates, key, [LINE_ID]).drop(LINE_ID), "delivered"
    )
    snapshot = snapshot.select(latest.frame.columns)
    unchanged = lookup_join(
        snapshot, latest.select(*key), key, "left_anti", nulls_match=True
    )
    existing_keys = (
        snapshot.select(*key).distinct().withColumn("origin", lit("updated"))
    )
    upserted = null_safe_join(latest.frame, existing_keys, key, "left").fillna(
        {"origin": "inserted"}
    )
    return unchanged.select(*snapshot.columns, lit("kept").alias("origin")).unionByName(
        upserted
    )


def replace_partner_lists(snapshot: DataFrame, updates: ValidationResult) -> DataFrame:
    """Replace the full partner list in ``snapshot`` for every company in ``updates``.

    ``origin`` marks each row as ``kept`` or ``delivered``. If a company has a rejected line, its
    new list may be incomplete, so existing partners missing from the accepted lines are retained
    as ``unconfirmed``.
    """
    first_field = regexp_extract(TEXT, '^"?([^";]*)', 1).alias(COMPANY_ID)
    accepted, rejected_ids = run_concurrently(
        snapshot.sparkSession,
        lambda: store(updates.accepted.select(*PARTNERS.columns), "delivered").frame,
        lambda: store(updates.rejected.select(first_field).distinct(), "doubtful"),
    )
    delivered_ids = store(
        accepted.select(COMPANY_ID).union(rejected_ids.frame).distinct(), "covered"
    )
    snapshot = snapshot.select(accepted.columns)
    partner_key = [COMPANY_ID, *PERSON]
    unchanged = lookup_join(snapshot, delivered_ids, [COMPANY_ID], "left_anti")

    confirmed = lookup_join(
        accepted.select(partner_key), rejected_ids, [COMPANY_ID], "left_semi"
    ).distinct()
    affected_partners = lookup_join(snapshot, rejected_ids, [COMPANY_ID], "left_semi")
    unconfirmed = lookup_join(
        affected_partners,
        store(confirmed, "confirmed"),
        partner_key,
        "left_anti",
        nulls_match=True,
    )
    rows_by_origin = {
        "kept": unchanged,
        "unconfirmed": unconfirmed,
        "delivered": accepted,
    }
    return union_with_labels("origin", rows_by_origin).select(
        *accepted.columns, "origin"
    )


def diff_partners(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Return partner changes, classified as ``joined``, ``left`` or ``new_role``.

    A delivery contains full partner lists, so only the companies present in it are compared.
    If a partner has several roles, the minimum is used.
    """
    partner_key = [COMPANY_ID, *PERSON]
    new = store(updates.select(*partner_key, PARTNER_ROLE), "delivered").frame
    delivered_ids = store(new.select(COMPANY_ID).distinct(), "covered")
    old = lookup_join(
        snapshot.select(new.columns), delivered_ids, [COMPANY_ID], "left_semi"
    )

    is_new = col("version") == "new"
    role = col(PARTNER_ROLE)
    old_role = F.min(when(~is_new, role))
    new_role = F.min(when(is_new, role))
    change_type = (
        when(bool_and(is_new), "joined")
        .when(~bool_or(is_new), "left")
        .when(~old_role.eqNullSafe(new_role), "new_role")
    )
    return (
        union_with_labels("version", {"old": old, "new": new})
        .groupBy(partner_key)
        .agg(
            change_type.alias("change_type"),
            old_role.alias("old_role"),
            new_role.alias("new_role"),
        )
        .dropna(subset=["change_type"])
    )


def companies_delivery_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert an incremental CSV delivery into the company table and publish the result.

    A company's last delivered line replaces all its existing rows. ``origin`` marks each row as
    ``kept``, ``updated`` or ``inserted``.
    """
    register = Register(spark, data_dir)
    validation = validate(
        Delivery(spark, data_dir, COMPANIES).lines(), COMPANIES, require_key=True
    )
    merged = upsert(register.raw(COMPANIES), validation.accepted, [COMPANY_ID])
    return _publish_merged_version(merged, validation, COMPANIES, register, output_dir)


def establishments_delivery_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert an incremental CSV delivery into the establishment table and publish the result.

    A delivery may include only some of a company's branches, so rows are replaced per branch.
    Records with line breaks in quoted fields are kept intact.
    """
    register = Register(spark, data_dir)
    validation = _validate_delivery(Delivery(spark, data_dir, ESTABLISHMENTS))
    merged = upsert(
        register.raw(ESTABLISHMENTS), validation.accepted, ESTABLISHMENT_KEY
    )
    return _publish_merged_version(
        merged, validation, ESTABLISHMENTS, register, output_dir
    )


def partners_delivery_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Replace the partner lists of the companies in an incremental delivery and publish the result.

    Malformed lines never drop a partner: that company's unmatched partners stay as ``unconfirmed``.
    """
    register = Register(spark, data_dir)
    validation = _validate_delivery(Delivery(spark, data_dir, PARTNERS))
    merged = replace_partner_lists(register.raw(PARTNERS), validation)
    return _publish_merged_version(merged, validation, PARTNERS, register, output_dir)


def partners_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partners who joined, left or changed role at the companies in an incremental delivery.

    Deliveries contain full partner lists with no change flags, so changes are derived by diffing.
    """
    validation = validate(
        Delivery(spark, data_dir, PARTNERS).lines(), PARTNERS, require_key=True
    )
    return diff_partners(Register(spark, data_dir).partners, validation.accepted)


def _validate_delivery(delivery: Delivery) -> ValidationResult:
    return validate(
        merge_multiline_records(delivery.lines()), delivery.dataset, require_key=True
    )


def _publish_merged_version(
    merged: DataFrame,
    validation: ValidationResult,
    dataset: Dataset,
    source: Register,
    output_dir: str | None,
) -> DataFrame:
    rejected_path = resolve_output_folder(
        source.spark, output_dir, f"rejected-{dataset.name}"
    )
    version, _ = run_concurrently(
        source.spark,
        lambda: publish_version(merged, dataset, source, output_dir),
        lambda: PARQUET.write(validation.rejected, rejected_path),
    )
    return version
