"""Text quality scoring using ordinal regression with a cumulative logit link.

All grades share one weight per hashed feature. The weighted sum is a latent score, which ordered
thresholds divide into grades: ``P(grade > g) = sigmoid(score - thresholds[g])``. This gives an
expected grade for ranking and a tail probability for filtering.

The features are words, word shapes, and whether each bigram is new or repeated within the text.
Each feature's value is the square root of its frequency relative to the text's word count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfline.llm import arrays
from shelfline.llm.arrays import sigmoid
from shelfline.llm.batches import Columns, add_columns, flat_map, sanitize_text
from shelfline.llm.examples import sample_labelled_examples
from shelfline.llm.lbfgs import minimize
from shelfline.llm.words import split_words
from shelfline.sources.scratch import Scratch

_EXAMPLES_PER_TASK = 2500
# Separate hash seeds keep word shape and repetition features distinct.
_SHAPE, _REPETITION = 1, 2
# Word shape class per byte: lowercase or non-ASCII, uppercase, digit, or else the byte itself.
_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class QualitySettings:
    """Training settings. A fit uses at most ``max_examples`` texts and ``max_passes`` gradient jobs."""

    buckets: int = 2**16
    penalty: float = 0.1
    max_examples: int = 30_000
    max_passes: int = 60
    tolerance: float = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model with per-bucket ``weights`` and ascending grade ``thresholds``."""

    weights: np.ndarray
    thresholds: np.ndarray

    def places(self, buckets: pa.ListArray, values: pa.ListArray) -> np.ndarray:
        """Return each text's latent quality score, the weighted sum of its features."""
        terms = self.weights[buckets.flatten().to_numpy()] * values.flatten().to_numpy()
        return np.bincount(pc.list_parent_indices(buckets), terms, len(buckets))

    def loss_and_gradient(
        self, grades: pa.Array, buckets: pa.ListArray, values: pa.ListArray
    ) -> np.ndarray:
        """Return the negative log-likelihood and its weight and threshold gradients as one array."""
        grades = grades.to_numpy()
        scores = self.places(buckets, values)
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        low = cutpoints[grades] - scores
        high = cutpoints[grades + 1] - scores
        # Numerically stable form: sigmoid(high) - sigmoid(low) = sigmoid(high) * sigmoid(-low) * width.
        width = -np.expm1(low - high)
        loss = np.logaddexp(0, -high) + np.logaddexp(0, low) - np.log(width)
        low_grad = sigmoid(low) + 1 / width - 1
        high_grad = 1 - 1 / width - sigmoid(-high)

        score_grad = (sigmoid(-high) - sigmoid(low))[pc.list_parent_indices(buckets)]
        weight_grad = np.bincount(
            buckets.flatten(), score_grad * values.flatten(), len(self.weights)
        )
        cutpoint_grad = np.bincount(
            np.append(grades, grades + 1),
            np.append(low_grad, high_grad),
            len(cutpoints),
        )
        return np.concatenate([[loss.sum()], weight_grad, cutpoint_grad[1:-1]])


def hash_features(texts: pa.Array, buckets: int) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each text's sparse feature vector as ascending bucket indices and their values."""
    words = split_words(texts)
    text_indices = words.owners
    hashes = arrays.hash_values(arrays.as_bytes(pc.utf8_lower(words.vocabulary)))[
        words.codes
    ]

    data, offsets = arrays.byte_view(words.vocabulary)
    first, last = offsets[:-1], offsets[1:] - 1
    start, middle, end = _BYTE_CLASSES[
        data[np.array([first, (first + last) // 2, last])]
    ]
    shapes = arrays.splitmix64(start << 16 | middle << 8 | end, _SHAPE)[words.codes]

    prev_hashes = np.where(
        np.diff(text_indices, prepend=-1) == 0, np.roll(hashes, 1), 0
    )
    bigrams = pa.array(
        arrays.splitmix64(prev_hashes + text_indices.view(np.uint64)) + hashes
    ).dictionary_encode()
    is_new = np.diff(np.maximum.accumulate(bigrams.indices.to_numpy()), prepend=-1)
    repetition = arrays.splitmix64(is_new.astype(np.uint64), _REPETITION)

    features = (np.array([hashes, shapes, repetition]) % buckets).view(np.int64)
    keys, counts = np.unique(text_indices * buckets + features, return_counts=True)
    rows, bucket_indices = np.divmod(keys, buckets)
    values = np.sqrt(counts / words.counts[rows]).astype(np.float32)
    group_by_text = partial(arrays.as_lists, owners=rows, count=len(texts))
    return group_by_text(bucket_indices.astype(np.int32)), group_by_text(values)


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int,
    settings: QualitySettings = QualitySettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
) -> QualityModel:
    """Fit a model on documents rated 0 to ``grades - 1``, sampled by ``sample_labelled_examples``.

    The examples stay on the executors, and each task returns one gradient per pass. One featureless
    pseudo-example is added per grade so that the thresholds stay well-defined and ordered even if
    a grade is missing from the training data.
    """
    if grades < 2:
        raise ValueError("there must be at least two grades")
    buckets = settings.buckets
    sample_size = settings.max_examples
    empty_features = hash_features(pa.array([""] * grades), buckets)

    with Scratch(docs.sparkSession) as scratch:
        sample = sample_labelled_examples(
            docs, ratings, grade_col, grades, sample_size, scratch, id_col, text_col
        )
        schema = "grade int, buckets array<int>, values array<float>"
        examples = scratch.keep(
            flat_map(sample, schema, partial(_featurize_examples, buckets=buckets))
        )
        examples = examples.coalesce(
            max(1, math.ceil(examples.count() / _EXAMPLES_PER_TASK))
        )

        def evaluate_objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = _params_to_model(params, buckets)
            partition_sums = examples.mapInArrow(
                partial(_compute_partition_gradient, model), "sums binary"
            ).collect()
            pseudo_example_sums = model.loss_and_gradient(
                pa.array(range(grades)), *empty_features
            )
            sums = sum(
                (np.frombuffer(row.sums) for row in partition_sums), pseudo_example_sums
            )
            (loss,), weight_grad, threshold_grad = np.split(sums, [1, 1 + buckets])
            gap_grad = threshold_grad[::-1].cumsum()[::-1] * np.append(
                1, sigmoid(params[buckets + 1 :])
            )
            l2_grad = settings.penalty * model.weights
            return loss + l2_grad @ model.weights / 2, np.append(
                weight_grad + l2_grad, gap_grad
            )

        initial_params = np.zeros(buckets + grades - 1)
        fitted_params = minimize(
            evaluate_objective, initial_params, settings.max_passes, settings.tolerance
        )
    return _params_to_model(fitted_params, buckets)


def _params_to_model(params: np.ndarray, buckets: int) -> QualityModel:
    """Unpack the weights, the first threshold and the threshold gaps (made positive by softplus)."""
    gaps = np.logaddexp(0, params[buckets + 1 :])
    return QualityModel(params[:buckets], np.append(params[buckets], gaps).cumsum())


def _featurize_examples(
    texts: pa.Array, grades: pa.Array, buckets: int
) -> Iterator[Columns]:
    yield grades, *hash_features(texts, buckets)


def _compute_partition_gradient(
    model: QualityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(1 + len(model.weights) + len(model.thresholds))
    for batch in batches:
        sums += model.loss_and_gradient(*batch.columns)
    yield pa.record_batch({"sums": [sums.tobytes()]})


def score_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, *, text_col: str = "text"
) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, the probability of ``min_grade`` or higher.

    Null texts and texts without words get the lowest grade with probability 1. Rows are scored
    independently, regardless of length or duplicates, and empty input gives empty output. Existing
    columns with these names are replaced.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(
            f"the wanted grade must lie between 1 and {len(model.thresholds)}"
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        buckets, values = hash_features(texts, len(broadcast_model.value.weights))
        tail_probs = sigmoid(
            broadcast_model.value.places(buckets, values)[:, None]
            - broadcast_model.value.thresholds
        )
        tail_probs[buckets.value_lengths().to_numpy() == 0] = 0
        return tail_probs.sum(axis=1), tail_probs[:, min_grade - 1]

    schema = "expected_grade double, tail_probability double"
    return add_columns(docs, schema, score_batch, sanitize_text(text_col))
