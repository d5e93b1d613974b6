"""Estimators by name: the plug-in point for further classifiers.

Each entry builds a fresh, unfitted Spark ML classifier that reads the
``features`` and ``label`` columns.  Its fitted model must give each row a
``prediction`` and a ``probability``.  Requests name the algorithm either by
number (1, 2) or by short name (lr, nb); other estimators don't answer requests.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.base import Estimator, Transformer
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
)
from pyspark.ml.feature import UnivariateFeatureSelector, VectorAssembler
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.functions.vectors import sparse_parts
from shelfsort.schema import LOGISTIC_REGRESSION, NAIVE_BAYES

_REGISTRY: dict[str, tuple[str, Callable[[], Estimator]]] = {}
_ALIASES: dict[str, str] = {}
_ANSWERING: set[str] = set()


def register_estimator(
    name: str, display_name: str, factory: Callable[[], Estimator], aliases=(), answers_requests: bool = False
) -> None:
    """Register ``factory`` under ``name`` (and optional aliases)."""
    key = name.strip().lower()
    _REGISTRY[key] = (display_name, factory)
    if answers_requests:
        _ANSWERING.add(key)
    for alias in (key, *aliases):
        _ALIASES[str(alias).strip().lower()] = key


def estimator_key(name: str | int | None) -> str:
    """The registry key for a name or alias; ``ValueError`` if unknown."""
    key = None if name is None else _ALIASES.get(str(name).strip().lower())
    if key is None:
        raise ValueError(f"unknown algorithm {name!r}; known: {sorted(_ALIASES)}")
    return key


def resolve(name: str | int | None) -> str:
    """The registry key of an algorithm that answers requests; ``ValueError`` for any other name."""
    key = estimator_key(name)
    if key not in _ANSWERING:
        raise ValueError(f"algorithm {name!r} answers no requests")
    return key


def build(name: str | int) -> Estimator:
    return _REGISTRY[estimator_key(name)][1]()


def display_name(name: str | int) -> str:
    return _REGISTRY[estimator_key(name)][0]


def names() -> list[str]:
    return sorted(_REGISTRY)


def route_aliases() -> dict[str, str]:
    """Alias to registry key, for routing requests inside Spark."""
    return {alias: key for alias, key in _ALIASES.items() if key in _ANSWERING}


#: Partitions of the rows that a model is fitted on, at most.  In each iteration every
#: partition hands on a sum as long as the list of weights, so their number must not grow with the rows.
FIT_PARTITIONS = 30

#: Rows are stacked into large blocks, as each block costs a pass over all weights.
BLOCK_MB = 64.0

#: The project's logistic regression: L2 penalty 0.3 on standardised features.
LR_PARAMS = dict(
    labelCol="label", maxIter=20, regParam=0.3, elasticNetParam=0.0, standardization=True,
    tol=1e-6, fitIntercept=True, family="multinomial", maxBlockSizeInMB=BLOCK_MB,
)


class SlotPicker(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Takes some slots of the vector ``features`` to ``used_features``.

    Each entry of a vector is looked up among the slots, so a row costs what it
    holds.  ``VectorSlicer`` goes through the whole list of slots for every row.
    """

    slots = Param(Params._dummy(), "slots", "slots to take, in ascending order", TypeConverters.toListInt)

    def __init__(self, slots: Sequence[int] = ()):
        super().__init__()
        self._set(slots=list(slots))

    def _transform(self, dataset):
        # The last entry is no slot, so that looking up a slot beyond all others finds something else.
        slots = np.array([*self.getOrDefault(self.slots), np.iinfo(np.int32).max], dtype=np.int32)
        shared = dataset.sparkSession.sparkContext.broadcast(slots)

        @F.udf(VectorUDT())
        def picked(vector):
            slots = shared.value
            indices = vector.indices if isinstance(vector, SparseVector) else np.arange(len(vector), dtype=np.int32)
            places = np.searchsorted(slots, indices)
            known = slots[places] == indices
            return SparseVector(len(slots) - 1, places[known], vector.values[known])

        return dataset.withColumn("used_features", picked("features"))


def used_slots(dataset: DataFrame) -> SlotPicker:
    """Takes the vector slots that ``dataset`` uses from ``features`` to ``used_features``."""
    slots = dataset.select(F.explode(sparse_parts(F.col("features"))["indices"]).alias("slot")).distinct()
    return SlotPicker(sorted(r.slot for r in slots.collect()))


def held_out_fifth() -> Column:
    """Whether a row is among the fifth that a hash of its features sets aside."""
    return F.pmod(F.xxhash64(F.unwrap_udt(F.col("features"))), F.lit(5)) == 0


class UsedSlotsLogisticRegression(Estimator):
    """Logistic regression fitted on the vector slots that training rows use.

    With standardised features, a slot that is zero in every training row has
    zero variance and keeps weight 0, so leaving it out gives the same optimum
    with cheaper iterations.  It pays where a fit takes very many of them; the
    list of used slots is at most the vector's length.  The fitted model is a
    ``PipelineModel`` of a ``SlotPicker`` and the logistic regression model.
    """

    def __init__(self, **params):
        super().__init__()
        self.lr_params = LR_PARAMS | params

    def _fit(self, dataset):
        picker = used_slots(dataset)
        lr = LogisticRegression(featuresCol="used_features", **self.lr_params)
        model = lr.fit(picker.transform(dataset))
        return PipelineModel(stages=[picker, model])


class BalancedLogisticRegression(LogisticRegression):
    """Logistic regression in which every class weighs the same, however few rows it has.

    Under a strong penalty the frequent classes would otherwise take rows from the rare ones.
    """

    def _fit(self, dataset):
        counts = {r["label"]: r["count"] for r in dataset.groupBy("label").count().collect()}
        share = sum(counts.values()) / max(len(counts), 1)
        weights = F.create_map(*(F.lit(x) for label, n in counts.items() for x in (label, share / n)))
        return super()._fit(dataset.withColumn(self.getWeightCol(), F.element_at(weights, F.col("label"))))


class CalibratedSupportVectors(Estimator):
    """Linear support vector machines, one per class against the rest, with probabilities.

    The machines learn from four fifths of the training rows.  A logistic regression
    on their margins over the other rows turns margins into probabilities that match
    how often the answers are right.
    """

    def __init__(self, max_iter: int = 30, penalty: float = 1e-3):
        super().__init__()
        self.max_iter, self.penalty = max_iter, penalty

    def _fit(self, dataset):
        classes = _classes(dataset)
        picker = used_slots(dataset)
        # Every machine reads these rows twice.
        rows = picker.transform(dataset.filter(~held_out_fifth())).persist()
        machines = []
        for k in range(classes):
            machine = LinearSVC(
                featuresCol="used_features", labelCol="is_class", predictionCol=f"is_class_{k}", rawPredictionCol=f"margin_{k}",
                maxIter=self.max_iter, regParam=self.penalty, maxBlockSizeInMB=BLOCK_MB,
            )
            is_class = (F.col("label") == k).cast("double")
            machines.append(machine.fit(rows.withColumn("is_class", is_class)))
        rows.unpersist()
        machines.append(VectorAssembler(inputCols=[f"margin_{k}" for k in range(classes)], outputCol="margins"))
        margins = PipelineModel(stages=[picker, *machines])
        # The number of classes is stated, as the rows held out may lack one.
        known = {"ml_attr": {"type": "nominal", "num_vals": classes}}
        rest = margins.transform(dataset.filter(held_out_fifth())).withMetadata("label", known)
        calibration = LogisticRegression(featuresCol="margins", family="multinomial", regParam=1e-3, maxIter=50)
        return PipelineModel(stages=[*margins.stages, calibration.fit(rest)])


class SelectedFeaturesNetwork(Estimator):
    """A neural network with one hidden layer on the features that tell most about the class.

    Features are chosen by a chi-square test of their counts; a network can't take
    half a million inputs.
    """

    def __init__(self, features: int = 500, hidden: int = 32, max_iter: int = 80):
        super().__init__()
        self.features, self.hidden, self.max_iter = features, hidden, max_iter

    def _fit(self, dataset):
        selector = UnivariateFeatureSelector(featuresCol="features", outputCol="selected_features", selectionMode="numTopFeatures")
        selector = selector.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(self.features)
        chosen = selector.fit(dataset)
        layers = [len(chosen.selectedFeatures), self.hidden, _classes(dataset)]
        network = MultilayerPerceptronClassifier(featuresCol="selected_features", layers=layers, maxIter=self.max_iter, seed=7)
        return PipelineModel(stages=[chosen, network.fit(chosen.transform(dataset))])


def _classes(dataset: DataFrame) -> int:
    return int(dataset.agg(F.max("label")).first()[0]) + 1


def _logistic_regression() -> Estimator:
    return BalancedLogisticRegression(weightCol="class_weight", **LR_PARAMS)


def _naive_bayes() -> Estimator:
    return NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial")


register_estimator("lr", LOGISTIC_REGRESSION, _logistic_regression, aliases=("1",), answers_requests=True)
register_estimator("nb", NAIVE_BAYES, _naive_bayes, aliases=("2",), answers_requests=True)
register_estimator("svm", "Support Vector Machine", CalibratedSupportVectors)
register_estimator("mlp", "Neural Network", SelectedFeaturesNetwork)
