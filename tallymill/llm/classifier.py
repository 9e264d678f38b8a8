"""A logistic regression classifier that scores text quality from document-level statistics.

The features are byte and character class frequencies, which capture symbols, capitalisation and
writing systems, plus a few word length and repetition metrics. None requires a vocabulary.
"""

import math
import operator
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName
from tallymill.llm.corpus import null_to_empty
from tallymill.llm.workers import ship_library

_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
)
_CHAR_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHAR_CLASSES], float
)
_MAX_WORD_LENGTH = 16
_NEWTON_STEPS = 50
_EXAMPLE_BATCH_SIZE = 1_000
# Prevents standardisation from amplifying low-variance features on unseen texts.
_MIN_STDDEV = 0.02


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model whose score is the log-likelihood ratio of high to low quality.

    `base_rate` is the fraction of high-quality texts in the training data.
    """

    weights: tuple[float, ...]
    bias: float
    base_rate: float

    def evidence(self, spark: SparkSession, text: ColumnOrName) -> Column:
        """Return the text's contribution to the log odds of high quality. Null counts as empty."""
        ship_library(spark)
        weights, bias = np.array(self.weights), self.bias

        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            scores = [text_features(text.as_py()) @ weights + bias for text in texts]
            return pa.array(scores, pa.float64())

        return score_texts(null_to_empty(text).cast("binary"))


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    l2_penalty: float = 10.0,
) -> QualityClassifier:
    """Fit a classifier on at most `max_examples` labelled documents, sampled by a hash of the id.

    `labels` has `doc_id` and `quality` (1 for high, 0 for low); other values and null ids are
    ignored. Duplicate ids form one example, using the mean label and one of the texts. Unless both
    classes are present, every text scores 0. `l2_penalty` is the L2 regularisation strength.
    """
    ship_library(documents.sparkSession)

    @F.arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        vectors = [
            text_features(text.as_py()).astype(np.float32).tobytes() for text in texts
        ]
        return pa.array(vectors, pa.binary())

    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = sorted(
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "label",
            extract_features(null_to_empty("text").cast("binary")).alias("features"),
        )
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .collect()
    )
    targets = np.array([example.label for example in examples])
    base_rate = float((targets.sum() + 1) / (len(targets) + 2))
    if not 0 < targets.sum() < len(targets):
        return QualityClassifier((0.0,) * len(text_features(b"")), 0.0, base_rate)
    features = np.stack(
        [np.frombuffer(example.features, np.float32) for example in examples]
    )
    weights, bias = _fit_logistic_regression(features, targets, l2_penalty)
    return QualityClassifier(
        tuple(weights.tolist()), bias - log_odds(base_rate), base_rate
    )


def log_odds(probability: float) -> float:
    """Return the logit of a probability strictly between 0 and 1."""
    return math.log(probability / (1 - probability))


def text_features(text: bytes) -> np.ndarray:
    """Return the feature vector of a UTF-8 text, with values ranging from 0 to about 1."""
    words, lines = text.split(), text.splitlines()
    n_words = max(1, len(words))
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    length_counts = np.bincount(
        np.minimum(lengths, _MAX_WORD_LENGTH), minlength=_MAX_WORD_LENGTH + 1
    )
    repetition_features = [
        math.log(n_words) / 10,
        (len(words) - len(set(words))) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / max(1, len(lines)),
    ]
    byte_freqs = byte_counts / max(1, len(text))
    freq_features = [
        np.sqrt(byte_freqs),
        _CHAR_CLASS_MASKS @ byte_freqs,
        length_counts / n_words,
    ]
    return np.concatenate([*freq_features, repetition_features])


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised weights and a bias using Newton's method on standardised features."""
    mean = features.mean(axis=0, dtype=np.float64)
    n_batches = -(-len(features) // _EXAMPLE_BATCH_SIZE)
    batches = list(
        zip(np.array_split(features, n_batches), np.array_split(labels, n_batches))
    )
    variance = sum(np.square(batch - mean).sum(axis=0) for batch, _ in batches) / len(
        features
    )
    stddev = np.maximum(np.sqrt(variance), _MIN_STDDEV)
    penalties = np.append(np.full(len(mean), l2_penalty), 1e-6)
    coefficients = np.zeros(len(penalties))
    for _ in range(_NEWTON_STEPS):
        gradient = penalties * coefficients
        hessian = np.diag(penalties)
        for batch, targets in batches:
            inputs = np.column_stack([(batch - mean) / stddev, np.ones(len(batch))])
            predicted = (1 + np.tanh(inputs @ coefficients / 2)) / 2
            gradient += inputs.T @ (predicted - targets)
            hessian += (inputs.T * (predicted * (1 - predicted))) @ inputs
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step
        if np.abs(step).max() < 1e-6:
            break
    weights = coefficients[:-1] / stddev
    return weights, float(coefficients[-1] - weights @ mean)
