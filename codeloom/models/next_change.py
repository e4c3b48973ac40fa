"""Predict which files will have changed by their next parse, to prioritize processing."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, min_by, when

from codeloom.operators.history import get_hashed_parses
from codeloom.operators.ordering import has_large_group, with_sequence_columns
from codeloom.schemas import FILE_KEY
from codeloom.workspace import checkpoint


def _build_examples(history: DataFrame) -> DataFrame:
    """Build one example per parse, with point-in-time `features` and a `label` for whether the next parse differed."""
    needs_split = has_large_group(history, FILE_KEY)
    content_hash = col("content_hash")
    labeled = with_sequence_columns(
        get_hashed_parses(history),
        FILE_KEY,
        "event_time",
        split=needs_split,
        carry=["content_hash"],
    ).select(
        *FILE_KEY,
        "event_time",
        content_hash,
        when(content_hash != col("previous.content_hash"), 1)
        .otherwise(0)
        .alias("just_changed"),
        (content_hash != col("following.content_hash")).cast("double").alias("label"),
    )
    num_parses = col("position")
    num_changes = col("changes")
    features = array(
        (num_changes + 1) / (num_parses + 1), 1 / num_parses, col("just_changed")
    )
    return with_sequence_columns(
        labeled,
        FILE_KEY,
        "event_time",
        split=needs_split,
        totals={"changes": col("just_changed")},
    ).select(
        *FILE_KEY,
        content_hash,
        num_parses.alias("history_parses"),
        "label",
        features.alias("features"),
    )


def _fit_logistic_regression(training: DataFrame) -> Column:
    """Fit a logistic regression of `label` on `features` and return its predicted probability as a column expression."""
    # The features have low cardinality, so train on distinct rows weighted by count, sorted for determinism.
    weighted_examples = checkpoint(
        training.groupBy("features", "label")
        .count()
        .sortWithinPartitions("features", "label")
    )
    label_counts = dict(weighted_examples.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return lit((label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2))
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=25, tol=1e-5
    )
    model = estimator.fit(
        weighted_examples.withColumn("features", array_to_vector(col("features")))
    )
    # Avoid `model.transform`: it serializes the session into tasks, which fails once the session has used an `Observation`.
    terms = [
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def forecast_changes(metadata_events: DataFrame, cutoff: Column) -> DataFrame:
    """For each file parsed before `cutoff`, predict the `probability` that its next parse differs.

    A logistic regression is trained on all consecutive parses before `cutoff`. Later events are used only
    to populate `changed`, the ground truth for evaluating the forecast.
    """
    examples = checkpoint(
        _build_examples(metadata_events.filter(col("event_time") < cutoff))
    )
    probability = _fit_logistic_regression(examples.filter(col("label").isNotNull()))
    scored = examples.filter(col("label").isNull()).withColumn(
        "probability", probability
    )

    holdout = get_hashed_parses(metadata_events.filter(col("event_time") >= cutoff))
    outcomes = holdout.groupBy(*FILE_KEY).agg(
        min_by("content_hash", "event_time").alias("next_hash")
    )
    changed = (col("next_hash") != col("content_hash")).alias("changed")
    return scored.join(outcomes, FILE_KEY, "left").select(
        *FILE_KEY, "history_parses", changed, "probability"
    )
