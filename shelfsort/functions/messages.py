"""Answer sentences shown to users of the classifier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfsort.schema import LOGISTIC_REGRESSION, NAIVE_BAYES


def number_text(value: Column) -> Column:
    """A double as the shortest decimal that reads back as the same value."""
    return value.cast("double").cast("string")


def prediction_message(group: Column, probability: Column, algorithm_name: Column) -> Column:
    """'The category predicted is G with a probability of P. The algorithm ...'."""
    return F.concat(
        F.lit("The category predicted is "),
        group,
        F.lit(" with a probability of "),
        number_text(probability),
        F.lit(". The algorithm use for preditions is "),
        algorithm_name,
        F.lit(". "),
    )


# Lead-in of the accuracy answer per algorithm id, worded as users know it.
ACCURACY_LEAD = {
    1: "Accuraccy Logistic Regression estimator: ",
    2: "Naives Bayes estimator: ",
}

# Algorithm id to display name.
ALGORITHM_NAMES = {1: LOGISTIC_REGRESSION, 2: NAIVE_BAYES}
