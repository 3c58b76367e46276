"""A classifier bundled with the feature encoding and class names it was trained with."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import get

from axlewatch.functions.core import string_array_literal
from axlewatch.learning.calibration import fit_calibrated
from axlewatch.learning.classifiers import CLASSIFIER_TYPES, Classifier, classify
from axlewatch.learning.families import Settings, SvmSettings, TrainingSet, fit
from axlewatch.learning.preparation import Examples
from axlewatch.operators.encoding import Encoding
from axlewatch.sources import storage
from axlewatch.sources.workspace import Run

MODEL_FOLDER = "model"
# Written last, so its presence marks a completed save.
MODEL_FILE = f"{MODEL_FOLDER}/model.json"


@dataclass(frozen=True)
class Model:
    encoding: Encoding
    classes: Sequence[str]
    classifier: Classifier

    @classmethod
    def train(
        cls,
        settings: Settings,
        examples: Examples,
        training_set: TrainingSet | None = None,
    ) -> Model:
        """Fit a model on ``examples`` that outputs class probabilities. Models trained on the same examples
        can share a ``training_set``."""
        training_set = training_set or TrainingSet.of(examples)
        needs_calibration = (
            isinstance(settings, SvmSettings) and training_set.is_learnable
        )
        classifier = (
            fit_calibrated(settings, training_set)[0]
            if needs_calibration
            else fit(settings, training_set)
        )
        return cls(examples.encoding, examples.classes, classifier)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``class_scores`` and ``prediction`` to a DataFrame containing the model's input columns."""
        return self.predict_encoded(df.withColumn("features", self.encoding.features()))

    def predict_encoded(self, df: DataFrame) -> DataFrame:
        """Score encoded rows, replacing ``features`` with ``class_scores`` and ``prediction``."""
        return classify(df, self.classifier).drop("features")

    def class_name(self, class_index: Column) -> Column:
        return get(string_array_literal(self.classes), class_index)

    def save(self, spark: SparkSession, run: Run) -> None:
        metadata = {
            "encoding": asdict(self.encoding),
            "classes": self.classes,
            "kind": type(self.classifier).__name__,
            "state": self.classifier.save(spark, run.artifact(MODEL_FOLDER)),
        }
        storage.write_json(spark, run.artifact(MODEL_FILE), metadata)

    @classmethod
    def load(cls, spark: SparkSession, run: Run) -> Model:
        metadata = storage.read_json(spark, run.artifact(MODEL_FILE))
        classifier = CLASSIFIER_TYPES[metadata["kind"]].load(
            spark, run.artifact(MODEL_FOLDER), metadata["state"]
        )
        return cls(Encoding(**metadata["encoding"]), metadata["classes"], classifier)
