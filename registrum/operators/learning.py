"""Classifiers for large tables.

Each training example has a ``weight``, the number of rows it represents. Duplicate examples are
aggregated first, so training runs on far fewer rows than the table has.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    flatten,
    greatest,
    lit,
    log1p,
    map_from_arrays,
    sort_array,
    struct,
    when,
)

from registrum.operators.joins import lookup_join
from registrum.workspace import Stored, new_scratch_path, store

NUM_HASHED_FEATURES = 2**12
ITERATIONS = 20

# Pseudo-count added to each word, distributed across the labels in proportion to their priors.
SMOOTHING = 2.0
# Absolute discount on each (word, label) count, since a single occurrence is mostly noise.
DISCOUNT = 0.9


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier. With no model (e.g. only one label), it predicts the first label."""

    labels: Sequence
    model: Model | None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most likely label as ``predicted`` and a label-to-probability map, ``chances``."""
        labels = lit(list(self.labels))
        if self.model is None:
            scored_df = df
            label_index = lit(0)
            probabilities = lit([1.0])
        else:
            scored_df = self.model.transform(df)
            label_index = col("prediction").cast("int")
            probabilities = vector_to_array("probability")
        return scored_df.select(
            *df.columns,
            labels[label_index].alias("predicted"),
            map_from_arrays(labels, probabilities).alias("chances"),
        )


@dataclass(frozen=True)
class WordClassifier:
    """A naive Bayes classifier that scores rows by joining to a vocabulary table of any size."""

    words: str
    priors: dict
    evidence: Stored

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most likely label as ``predicted``, or the majority label if no word is known."""
        phrases = store(df.select(self.words).distinct(), "phrases")
        exploded_df = phrases.frame.withColumn("word", explode_outer(self.words))
        gains_df = (
            lookup_join(exploded_df, self.evidence, ["word"], "left")
            .groupBy(self.words)
            .agg(sort_array(flatten(collect_list("gains"))).alias("gains"))
        )
        return lookup_join(
            df, gains_df.select(self.words, self._likeliest()), [self.words]
        )

    def _likeliest(self) -> Column:
        """Return the top-scoring label in one pass over ``gains``, which is sorted by label."""
        log_priors = map_from_arrays(
            lit(list(self.priors)),
            lit([math.log(prior) for prior in self.priors.values()]),
        )

        def make_label_score(score: Column, label: Column) -> Column:
            return struct(score.alias("score"), label.alias("label"))

        def make_state(best: Column, current: Column) -> Column:
            return struct(best.alias("best"), current.alias("current"))

        def add_gain(acc: Column, entry: Column) -> Column:
            label, previous = entry["label"], acc["current"]
            base_score = when(previous["label"] == label, previous["score"]).otherwise(
                log_priors[label]
            )
            current = make_label_score(base_score + entry["gain"], label)
            return make_state(greatest(acc["best"], current), current)

        majority_label = lit(max(sorted(self.priors), key=self.priors.get))
        initial = make_label_score(log_priors[majority_label], majority_label)
        return aggregate("gains", make_state(initial, initial), add_gain)["best"][
            "label"
        ].alias("predicted")


def fit_categorical_classifier(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    *,
    fallback: object
) -> Classifier:
    """Fit a logistic regression on categorical string features, ignoring null feature values.

    The classifier predicts ``fallback`` if there are no training examples.
    """
    totals_df = train_df.groupBy(*feature_cols, label_col).agg(
        F.sum("weight").alias("weight")
    )
    examples = store(
        totals_df, "examples", labels=collect_set(label_col), examples=F.sum("weight")
    )
    labels = sorted(examples.metrics["labels"]) or [fallback]
    if len(labels) == 1:
        return Classifier(labels, None)

    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    # The L2 penalty is equivalent to about two examples, so it only shrinks rare categories.
    reg_param = 2 / examples.metrics["examples"]
    regression = LogisticRegression(
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        maxIter=ITERATIONS,
    )
    indexed_df = examples.frame.withColumn(
        "label", array_position(lit(labels), col(label_col)) - 1
    )
    # Save and reload the model to drop its training summary, which references the SparkSession
    # and so cannot always be serialized for executors.
    model_path = new_scratch_path(train_df.sparkSession, "model")
    regression.fit(hasher.transform(indexed_df)).save(model_path)
    return Classifier(
        labels, PipelineModel([hasher, LogisticRegressionModel.load(model_path)])
    )


def fit_word_classifier(
    train_df: DataFrame, words_col: str, label_col: str, *, fallback: object
) -> WordClassifier:
    """Fit a naive Bayes classifier on a column of word arrays, using the full vocabulary.

    Labels must have low cardinality. The classifier predicts ``fallback`` if there are no
    training examples.
    """
    total_weight = F.sum("weight").alias("weight")
    examples = store(
        train_df.groupBy(words_col, col(label_col).alias("label")).agg(total_weight),
        "examples",
    )
    label_counts = dict(
        examples.frame.groupBy("label").agg(total_weight).collect()
    ) or {fallback: 1}
    priors = {
        label: count / sum(label_counts.values())
        for label, count in label_counts.items()
    }

    prior = map_from_arrays(lit(list(priors)), lit(list(priors.values())))[col("label")]
    gain = log1p((col("weight") - DISCOUNT) / (SMOOTHING * prior))
    evidence_df = (
        examples.frame.withColumn("word", explode(words_col))
        .groupBy("word", "label")
        .agg(total_weight)
        .groupBy("word")
        .agg(collect_list(struct("label", gain.alias("gain"))).alias("gains"))
    )
    return WordClassifier(words_col, priors, store(evidence_df, "word-evidence"))
