"""Flag likely misclassified detections from the shape, size and colour of their bounding boxes.

Gaussian naive Bayes needs a single aggregation and no iteration, so it can train on the full table.
Size features are log-transformed, which makes them roughly normal within a class.
"""

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.functions.validity import is_finite

_SIZES = ("width", "height", "bbox_area_ratio")
_CHANNELS = ("dom_r", "dom_g", "dom_b")


class Accuracy(NamedTuple):
    """Accuracy of the model and of a majority-class baseline, measured on ``rows`` rows."""

    rows: int
    model: float | None
    baseline: float | None


def train(detections: DataFrame) -> PipelineModel:
    """Train the classifier on rows with valid features. Persist it with its ``save`` method."""
    examples = _with_features(detections)
    if examples.isEmpty():
        raise ValueError("No row has the sizes and colour that the model learns from.")
    label_indexer = StringIndexer(inputCol="class_id", outputCol="label")
    return Pipeline(stages=[label_indexer, NaiveBayes(modelType="gaussian")]).fit(
        examples
    )


def score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_class_id`` to rows with valid features; flag mismatches as ``doubtful``."""
    class_ids = F.lit(_class_ids(model)).cast("array<bigint>")
    predicted = F.get(class_ids, F.col("prediction").cast("int"))
    predictions = model.stages[-1].transform(_with_features(df))
    return predictions.select(
        *df.columns,
        predicted.alias("predicted_class_id"),
        (predicted != F.col("class_id")).alias("doubtful"),
    )


def held_out_accuracy(
    scored: DataFrame, model: PipelineModel, train_df: DataFrame
) -> Accuracy:
    """Measure accuracy on files that are not in the training set.

    Boxes in the same file repeat the same objects, so a row-level split would overstate accuracy.
    """
    majority_class = _class_ids(model)[0]
    with_source = scored.dropna(subset="source_id")
    per_file = with_source.groupBy("source_id").agg(
        F.count("*").alias("boxes"),
        F.count_if(~F.col("doubtful")).alias("model"),
        F.count_if(F.col("class_id") == majority_class).alias("baseline"),
    )
    held_out = per_file.join(
        train_df.select("source_id").distinct(), "source_id", "left_anti"
    )
    accuracies = (F.sum(name) / F.sum("boxes") for name in ("model", "baseline"))
    return Accuracy(
        *held_out.agg(F.coalesce(F.sum("boxes"), F.lit(0)), *accuracies).first()
    )


def _class_ids(model: PipelineModel) -> list[int]:
    """Return the class id for each label index, most frequent first."""
    return [int(label) for label in model.stages[0].labelsArray[0]]


def _with_features(df: DataFrame) -> DataFrame:
    size_checks = (is_finite(F.col(name)) & (F.col(name) > 0) for name in _SIZES)
    valid_df = df.filter(reduce(and_, size_checks)).dropna(subset=list(_CHANNELS))
    features = F.array(
        F.log("width") - F.log("height"), F.log("bbox_area_ratio"), *_CHANNELS
    )
    return valid_df.withColumn("features", array_to_vector(features))
