"""Predict which merge candidates curators will reject, so those pairs can be reviewed first.

Each pair is described by a few binary comparison features. Spark counts each feature combination
and the model is fitted with those counts as weights, so training scans the data only once.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from almoner.functions.text import email_domain, email_local_part
from almoner.operators.frames import materialize_with, summarize

REGULARIZATION = 0.01
MAX_ITERATIONS = 25


def _equals_sql(donor_expr: str, person_expr: str) -> str:
    return f"lower(trim({donor_expr})) = lower(trim({person_expr}))"


def _contains_sql(text: str, substring: str) -> str:
    return f"contains(lower({text}), nullif(lower(trim({substring})), ''))"


COMPARISONS = {
    "same_first_name": _equals_sql("first_name", "person_first_name"),
    "same_initial": _equals_sql(
        "left(trim(first_name), 1)", "left(trim(person_first_name), 1)"
    ),
    "first_name_within_other": (
        f"{_contains_sql('first_name', 'person_first_name')}"
        f" OR {_contains_sql('person_first_name', 'first_name')}"
    ),
    "first_name_missing": "first_name IS NULL OR person_first_name IS NULL",
    "same_last_name": _equals_sql("last_name", "person_last_name"),
    "last_name_missing": "last_name IS NULL OR person_last_name IS NULL",
    "same_local_part": _equals_sql(
        email_local_part("email"), email_local_part("person_email")
    ),
    "same_domain": _equals_sql(email_domain("email"), email_domain("person_email")),
    "donor_first_name_in_person_email": _contains_sql("person_email", "first_name"),
    "person_first_name_in_donor_email": _contains_sql("email", "person_first_name"),
    "donor_last_name_in_person_email": _contains_sql("person_email", "last_name"),
}
_FEATURES = {
    name: f"IF({condition}, 1D, 0D)" for name, condition in COMPARISONS.items()
}


@dataclass(frozen=True)
class SkipModel:
    """A logistic regression model over the ``COMPARISONS`` features."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, candidates: DataFrame) -> "SkipModel":
        """Train on candidates labeled with a boolean ``rejected`` column."""
        feature_exprs = (f"{expr} AS {name}" for name, expr in _FEATURES.items())
        pattern_counts, class_counts = _label_counts(candidates, *feature_exprs)
        if not class_counts["rejected"] or not class_counts["accepted"]:
            return cls(
                math.log(
                    (class_counts["rejected"] + 1) / (class_counts["accepted"] + 1)
                ),
                {},
            )
        # There are at most 2^12 patterns. A single sorted partition makes the fit deterministic.
        training_data = pattern_counts.coalesce(1).sortWithinPartitions(
            *_FEATURES, "label"
        )
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        estimator = LogisticRegression(
            weightCol="n", regParam=REGULARIZATION, maxIter=MAX_ITERATIONS
        )
        model = estimator.fit(assembler.transform(training_data))
        return cls(
            model.intercept, dict(zip(_FEATURES, model.coefficients.toArray().tolist()))
        )

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a candidate is rejected."""
        terms = [
            f"{weight!r}D * {_FEATURES[name]}" for name, weight in self.weights.items()
        ]
        log_odds = " + ".join([f"{self.intercept!r}D", *terms])
        return candidates.selectExpr("*", f"1 / (1 + exp(-({log_odds}))) AS score")


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of ``score`` against ``rejected``, or None if either class is absent."""
    score_counts, class_counts = _label_counts(predictions, "score")
    if not class_counts["rejected"] or not class_counts["accepted"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="n", numBins=0
    )
    return evaluator.evaluate(score_counts)


def _label_counts(
    candidates: DataFrame, *keys: str
) -> tuple[DataFrame, dict[str, int]]:
    counts = summarize(
        candidates, [*keys, "CAST(rejected AS DOUBLE) AS label"], n="count(1)"
    )
    return materialize_with(
        counts,
        rejected="coalesce(sum(IF(label = 1, n, 0)), 0)",
        accepted="coalesce(sum(IF(label = 0, n, 0)), 0)",
    )
