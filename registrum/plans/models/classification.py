"""Classifiers for early closure, missing size classes and economic division."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    lit,
    log10,
    regexp_extract_all,
    substring,
    try_element_at,
    upper,
    when,
)

from registrum.datasets import (
    BRANCH_ID,
    CAPITAL,
    COMPANY_ID,
    LEGAL_FORM,
    MAIN_ACTIVITY,
    SIZE_CLASS,
    START_DATE,
    TRADE_NAME,
)
from registrum.functions.conversions import in_or_after_year
from registrum.functions.identifiers import division
from registrum.operators.joins import tiled_join
from registrum.operators.learning import fit_categorical_classifier, fit_word_classifier
from registrum.plans.entities import (
    days_until_closing,
    is_head_office,
    filter_with_company_key,
)
from registrum.sources.register import Register

# Micro, small and other companies; any other code means that the class was not stated.
STATED_SIZE_CLASSES = ("01", "03", "05")

EARLY_CLOSURE_DAYS = 3 * 365


def is_held_out() -> Column:
    """Return whether a row is in the 20% holdout set, which is split by company."""
    return substring(COMPANY_ID, -1, 1).isin("0", "1")


def get_training_rows(
    df: DataFrame, columns: Sequence[str], count_repeats: bool
) -> DataFrame:
    """Return the distinct values of ``columns`` for each training company, with a ``weight``.

    The weight is the number of the company's rows with these values. If ``count_repeats`` is
    false it is 1, which prevents heavily duplicated rows from biasing the model.
    """
    weight = count("*") if count_repeats else lit(1)
    return (
        df.where(~is_held_out())
        .groupBy(COMPANY_ID, *columns)
        .agg(weight.alias("weight"))
    )


def predict_early_closure(
    spark: SparkSession,
    data_dir: str,
    *,
    opened_before: int = 2022,
    count_repeats: bool = True
) -> DataFrame:
    """Predict the probability that a new company closes within three years.

    Examples are head offices old enough for the label to be known. The features are those
    known at opening: legal form, size class, order of magnitude of the capital, and division.
    """
    register = Register(spark, data_dir)
    is_old_enough = ~in_or_after_year(START_DATE, opened_before)
    outcomes = register.establishments.where(is_head_office() & is_old_enough).select(
        COMPANY_ID,
        BRANCH_ID,
        division(MAIN_ACTIVITY).alias("division"),
        coalesce(days_until_closing() <= EARLY_CLOSURE_DAYS, lit(False)).alias(
            "closed_early"
        ),
    )
    band = _capital_band(1).alias("band")
    features = register.companies.select(COMPANY_ID, LEGAL_FORM, SIZE_CLASS, band)
    feature_columns = [*features.columns[1:], "division"]
    # Aggregate before joining: even a company with many rows has few distinct outcomes and features.
    train_outcomes = get_training_rows(
        outcomes, ["division", "closed_early"], count_repeats
    )
    train_features = get_training_rows(features, features.columns[1:], count_repeats)
    joined = train_outcomes.join(
        train_features.withColumnRenamed("weight", "records"), COMPANY_ID
    )
    train_df = joined.withColumn(
        "weight", col("weight").cast("double") * col("records")
    )
    model = fit_categorical_classifier(
        train_df, feature_columns, "closed_early", fallback=False
    )

    holdout_df = tiled_join(
        outcomes.where(is_held_out()), features.where(is_held_out()), [COMPANY_ID]
    )
    predictions = model.predict(holdout_df)
    probability = coalesce(try_element_at("chances", lit(True)), lit(0.0))
    return predictions.select(
        COMPANY_ID, BRANCH_ID, "closed_early", probability.alias("probability")
    )


def impute_size_class(
    spark: SparkSession, data_dir: str, *, count_repeats: bool = True
) -> DataFrame:
    """Impute missing size classes from legal form and share capital.

    Returns a prediction for each record without a class (subset ``missing``) and, for
    evaluation, for each labeled holdout record (subset ``held_out``).
    """
    features = {
        "form": col(LEGAL_FORM),
        "fine_band": _capital_band(4),
        "form_and_band": concat_ws("/", LEGAL_FORM, _capital_band(1)),
    }
    companies = filter_with_company_key(
        Register(spark, data_dir).companies
    ).withColumns(features)
    is_labeled = coalesce(col(SIZE_CLASS).isin(*STATED_SIZE_CLASSES), lit(False))
    train_df = get_training_rows(
        companies.where(is_labeled), [*features, SIZE_CLASS], count_repeats
    )
    model = fit_categorical_classifier(
        train_df, [*features], SIZE_CLASS, fallback=STATED_SIZE_CLASSES[0]
    )
    return model.predict(companies.where(~is_labeled | is_held_out())).select(
        COMPANY_ID,
        when(is_labeled, "held_out").otherwise("missing").alias("subset"),
        SIZE_CLASS,
        col("predicted").alias("predicted_class"),
    )


def classify_division_from_name(
    spark: SparkSession, data_dir: str, *, count_repeats: bool = True
) -> DataFrame:
    """Predict a head office's economic division from the words in its trade name."""
    examples = (
        Register(spark, data_dir)
        .establishments.where(is_head_office())
        .select(COMPANY_ID, TRADE_NAME, division(MAIN_ACTIVITY).alias("division"))
        .dropna()
        .withColumn(
            "words", regexp_extract_all(upper(TRADE_NAME), lit(r"([\p{L}\p{M}]++)"))
        )
    )
    train_df = get_training_rows(examples, ["words", "division"], count_repeats)
    model = fit_word_classifier(train_df, "words", "division", fallback="00")
    predictions = model.predict(examples.where(is_held_out()))
    predicted_division = col("predicted").alias("predicted_division")
    return predictions.select(COMPANY_ID, TRADE_NAME, "division", predicted_division)


def _capital_band(bands_per_decade: int) -> Column:
    """Bucket share capital on a log scale, with a separate band for zero and negative values."""
    capital = col(CAPITAL)
    band = floor(log10(capital) * bands_per_decade).cast("string")
    return when(capital <= 0, "none").otherwise(band)
