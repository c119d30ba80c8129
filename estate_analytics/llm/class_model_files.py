"""Save and load a class model so later jobs can score new documents without retraining.

The vocabulary and class bigram counts are two partitions of one table. An interrupted save
therefore leaves the previous model intact, and readers never mix data from two models.
"""

from __future__ import annotations

import math
from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm.class_model import ClassModel
from estate_analytics.sinks.warehouse import Warehouse

_MODEL_TABLE = "class_model"
_WORDS, _PAIRS = "words", "pairs"


def save_model(model: ClassModel, path: str | PathLike) -> None:
    """Overwrite the model stored at ``path``. The vocabulary is written by the executors."""
    spark = model.vocabulary.sparkSession
    word_class, next_class = np.indices(model.pairs.shape, np.int32).reshape(2, -1)
    pair_counts = pa.table(
        {
            "word_class": word_class,
            "next_class": next_class,
            "count": model.pairs.ravel(),
        }
    )
    words_df = model.vocabulary.withColumn("part", F.lit(_WORDS))
    pairs_df = spark.createDataFrame(pair_counts).withColumn("part", F.lit(_PAIRS))
    model_df = words_df.unionByName(pairs_df, allowMissingColumns=True)
    Warehouse.at(spark, path).table(_MODEL_TABLE).replace(model_df, ["part"])


def load_model(spark: SparkSession, path: str | PathLike) -> ClassModel:
    """Load the latest model from ``path``, collecting only class and class-pair counts."""
    model_df = Warehouse.at(spark, path).table(_MODEL_TABLE).read()
    pair_counts = model_df.filter(F.col("part") == _PAIRS).toArrow()
    num_classes = math.isqrt(len(pair_counts))
    pairs = np.zeros((num_classes, num_classes), np.int64)
    class_sizes = np.zeros(num_classes, np.int64)
    pairs[
        pair_counts["word_class"].to_numpy(), pair_counts["next_class"].to_numpy()
    ] = pair_counts["count"]
    vocabulary = model_df.filter(F.col("part") == _WORDS).select(
        "word", "count", "word_class"
    )
    for word_class, count in vocabulary.groupBy("word_class").count().collect():
        class_sizes[word_class] = count
    return ClassModel(vocabulary, pairs, class_sizes)
