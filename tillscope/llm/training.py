"""Shared training utilities for the text classifiers: bounded sampling of labelled texts and an Adam optimiser."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tillscope.llm.words import text_fingerprint, sanitize_text
from tillscope.sources.scratch import materialize, scratch_scope

MAX_EXAMPLES = 5000
MAX_EXAMPLE_BYTES = 16 * 2**20

_CLASSES = (0, 1)


@dataclass(frozen=True)
class Examples:
    """Untruncated texts with 0/1 labels. Sample weights have mean 1 and restore the original class proportions."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> Examples:
    """Draw a stratified sample of at most ``max_examples`` texts and ``max_bytes``, with half of each limit per class.

    ``labels`` has ``doc_id`` and the column named by ``label_col``. Documents are sampled by a hash of their ID, so
    the sample is independent of partitioning. Labels that are null, not 0 or 1, or have no matching document are
    ignored. Texts are deduplicated within each class, so a text with both labels counts in both. Null text is
    treated as empty.
    """
    valid_df = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter(col("label").isin(*_CLASSES))
    class_counts = dict(valid_df.groupBy("label").count().collect())
    class_dfs = (valid_df.filter(col("label") == label) for label in _CLASSES)
    negatives_df, positives_df = (
        df.orderBy(xxhash64("doc_id")).limit(max_examples // 2) for df in class_dfs
    )
    # The broadcast side is bounded by max_examples IDs.
    sampled_df = docs.select("doc_id", "text").join(
        broadcast(negatives_df.union(positives_df)), "doc_id"
    )
    sampled_df = sampled_df.select(
        "label",
        sanitize_text().alias("text"),
        xxhash64("label", text_fingerprint()).alias("key"),
    )
    with scratch_scope():
        sampled_df = materialize(sampled_df.distinct(), "examples")
        sizes_df = (
            sampled_df.select("key", "label", octet_length("text"))
            .orderBy("key")
            .limit(max_examples)
        )
        remaining_bytes = dict.fromkeys(_CLASSES, max_bytes // 2)
        keys = []
        for key, label, size in sizes_df.collect():
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                keys.append(key)
        keys_df = docs.sparkSession.createDataFrame(
            pa.table({"key": pa.array(keys, pa.int64())}), "key bigint"
        )
        sample = sampled_df.join(broadcast(keys_df), "key").toArrow().sort_by("key")
    targets = sample["label"].to_numpy()
    weights = (
        np.array([class_counts.get(label, 0) for label in _CLASSES])[targets]
        / np.bincount(targets)[targets]
    )
    return Examples(
        sample["text"].combine_chunks(),
        targets,
        weights * len(targets) / max(weights.sum(), 1),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates parameters in place."""

    _MOMENTUM, _SMOOTHING, _EPSILON = 0.9, 0.99, 1e-8

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, n_steps: int
    ) -> None:
        """Initialize the optimiser. The learning rate decays linearly to zero over ``n_steps``."""
        self._state = [
            (parameter, np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        self._rate = learning_rate
        self._n_steps = n_steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient descent update to each parameter."""
        step_size = self._rate * (1 - self._taken / self._n_steps)
        self._taken += 1
        step_size *= (1 - self._SMOOTHING**self._taken) ** 0.5 / (
            1 - self._MOMENTUM**self._taken
        )
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - self._MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - self._SMOOTHING) * (gradient**2 - second_moment)
            parameter -= (
                step_size * first_moment / (np.sqrt(second_moment) + self._EPSILON)
            )
