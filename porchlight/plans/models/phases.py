"""Outage phase classification from free-text notices."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col

_NUM_FEATURES = 2**16


def train_phase_model(training_data: DataFrame) -> PipelineModel:
    """Fit a naive Bayes classifier that predicts ``phase`` from the unigrams and bigrams of ``text``.

    Bigrams distinguish "power is off" from "called off". Binary term frequencies keep repeated boilerplate from
    dominating the informative sentence, and the few mislabelled rows are outweighed by correctly labelled ones.
    """
    label_indexer = StringIndexer(
        inputCol="phase", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training_data)
    stages = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern="[^a-z]+"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(
            statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"
        ),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.1),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_phase",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(training_data))


def predict_phases(training_data: DataFrame, notices: DataFrame) -> DataFrame:
    """Train a phase model and add ``predicted_phase`` and ``confidence`` to each notice based on its ``text``."""
    if training_data.isEmpty():
        return notices.selectExpr(
            "*", "string(NULL) AS predicted_phase", "double(NULL) AS confidence"
        )
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    return (
        train_phase_model(training_data)
        .transform(notices)
        .select(*notices.columns, "predicted_phase", confidence)
    )
