"""A byte-level CNN quality classifier that is language-agnostic and needs no tokenizer.

Each text is split into overlapping chunks. A chunk's bytes are embedded and passed through a 1D convolution and
global max pooling. A small dense layer maps the pooled features to the chunk's logit, and the sigmoid of the mean
logit over all chunks is the probability for the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from tillscope.llm.arrays import (
    lengths_to_bounds,
    to_byte_buffers,
    parent_indices,
    ranges,
)
from tillscope.llm.tasks import make_text_udf
from tillscope.llm.training import Adam, Examples, sigmoid
from tillscope.llm.words import sanitize_text

# Chunks overlap by more than the filter width, so every filter-sized window lies entirely within some chunk.
CHUNK_BYTES = 128
CHUNK_STRIDE = 112
FILTER_BYTES = 8
TRAINING_STEPS = 600

_EMBEDDING_SIZE, _N_FILTERS, _N_HIDDEN = 8, 48, 32
_TEXTS_PER_STEP = 24
_CHUNKS_PER_TEXT = 4
_RATE = 0.01

# Padding id for texts shorter than one chunk.
_PADDING = 256

# Sized so that the working arrays fit in the CPU cache.
_CHUNKS_PER_BATCH = 32


class _Chunks:
    """Chunks of a batch of texts. Text ``i`` has chunks ``bounds[i]`` to ``bounds[i + 1]``, and always at least one."""

    def __init__(self, texts: pa.Array) -> None:
        data, text_bounds = to_byte_buffers(texts)
        last_starts = np.maximum(np.diff(text_bounds) - CHUNK_BYTES, 0)
        chunk_counts = -(-last_starts // CHUNK_STRIDE) + 1
        self.bounds = lengths_to_bounds(chunk_counts)
        text_indices = parent_indices(self.bounds)
        self._starts = text_bounds[text_indices] + np.minimum(
            ranges(0, chunk_counts) * CHUNK_STRIDE, last_starts[text_indices]
        )
        self._lengths = text_bounds[text_indices + 1] - self._starts
        self._runs = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)

    def symbols(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return one padded row of byte ids for each selected chunk."""
        byte_ids = self._runs[self._starts[indices]].astype(np.intp)
        byte_ids[np.arange(CHUNK_BYTES) >= self._lengths[indices, None]] = _PADDING
        return byte_ids


@dataclass(frozen=True)
class QualityModel:
    """The network's weights and biases, a few thousand parameters in total."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "QualityModel":
        """Create a model with random weights and a zeroed output layer, so that every text scores 0.5."""
        fan_in = FILTER_BYTES * _EMBEDDING_SIZE
        parameters = (
            rng.normal(0, 1, (_PADDING + 1, _EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, (fan_in, _N_FILTERS)),
            # Centre the pooled features: the maximum of a chunk's standard normal activations is about 2.5.
            np.full(_N_FILTERS, -2.5),
            rng.normal(0, _N_FILTERS**-0.5, (_N_FILTERS, _N_HIDDEN)),
            np.zeros(_N_HIDDEN),
            np.zeros(_N_HIDDEN),
            np.zeros(1),
        )
        return cls(*(parameter.astype(np.float32) for parameter in parameters))

    def _convolve(self, byte_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and the feature maps, both indexed by position and then by chunk."""
        embedded = self.embedding.take(byte_ids, axis=0).reshape(len(byte_ids), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING_SIZE
        ].swapaxes(0, 1)
        return windows, (windows.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *windows.shape[:2], -1
        )

    def _combine(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the dense layer's activations and the logit for each chunk."""
        activations = np.maximum(
            (pooled + self.filter_bias) @ self.hidden + self.hidden_bias, 0
        )
        return activations, activations @ self.output + self.output_bias

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the quality score of each text. Texts must be non-null."""
        chunks = _Chunks(texts)
        logits = np.empty(chunks.bounds[-1])
        for start in range(0, len(logits), _CHUNKS_PER_BATCH):
            batch_slice = slice(start, start + _CHUNKS_PER_BATCH)
            _, feature_maps = self._convolve(chunks.symbols(batch_slice))
            _, logits[batch_slice] = self._combine(
                feature_maps.max(axis=0).astype(np.float64)
            )
        return pa.array(
            sigmoid(
                np.add.reduceat(logits, chunks.bounds[:-1]) / np.diff(chunks.bounds)
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with the probability, from 0 to 1, that each text is of good quality.

        Only the text is read, so duplicate rows get the same score, and nulls and names of other columns do not
        matter. Long texts are not truncated. A null or empty text is scored as one chunk of padding.
        """
        return make_text_udf(self.probabilities, "double")(sanitize_text(text))

    def loss_and_gradients(
        self, byte_ids: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the weighted log loss and its gradients in parameter order. Texts must have equal chunk counts."""
        windows, feature_maps = self._convolve(byte_ids)
        chunk_indices = np.arange(len(byte_ids))[:, None]
        max_positions = feature_maps.argmax(axis=0)
        pooled = np.take_along_axis(feature_maps, max_positions[None], axis=0)[0]
        activations, logits = self._combine(pooled)
        mean_logits = logits.reshape(len(labels), -1).mean(axis=1)

        chunks_per_text = len(byte_ids) // len(labels)
        d_logits = np.repeat(
            weights * (sigmoid(mean_logits) - labels) / chunks_per_text, chunks_per_text
        ).astype(pooled.dtype)
        d_preactivations = np.outer(d_logits, self.output) * (activations > 0)
        d_pooled = d_preactivations @ self.hidden.T
        # Max pooling propagates each filter's gradient only through its argmax window.
        max_window_ids = byte_ids[
            chunk_indices[..., None], max_positions[..., None] + np.arange(FILTER_BYTES)
        ]
        taps = np.arange(_N_FILTERS * FILTER_BYTES).reshape(_N_FILTERS, FILTER_BYTES)
        grad_by_byte = np.bincount(
            (max_window_ids * taps.size + taps).ravel(),
            np.repeat(d_pooled, FILTER_BYTES),
            len(self.embedding) * taps.size,
        )
        return weights @ (np.logaddexp(0, mean_logits) - labels * mean_logits), [
            grad_by_byte.reshape(-1, taps.size)
            @ self.filters.T.reshape(taps.size, _EMBEDDING_SIZE),
            np.einsum("cfw,cf->wf", windows[max_positions, chunk_indices], d_pooled),
            d_pooled.sum(axis=0),
            (pooled + self.filter_bias).T @ d_preactivations,
            d_preactivations.sum(axis=0),
            activations.T @ d_logits,
            d_logits.sum(keepdims=True),
        ]


def fit_quality_model(
    examples: Examples, n_steps: int = TRAINING_STEPS, seed: int = 0
) -> QualityModel:
    """Train the network. Each step samples a mini-batch of texts and random chunks from each of them.

    Training is deterministic for the same examples and seed. With no examples every text scores 0.5, and with examples
    of only one class, that class is predicted for every text.
    """
    rng = np.random.default_rng(seed)
    model = QualityModel.untrained(rng)
    chunks = _Chunks(examples.texts)
    optimiser = Adam(list(vars(model).values()), _RATE, n_steps)
    chunk_counts = np.diff(chunks.bounds)
    for _ in range(n_steps if len(chunk_counts) else 0):
        text_indices = rng.integers(len(chunk_counts), size=_TEXTS_PER_STEP)
        chunk_offsets = rng.integers(
            chunk_counts[text_indices, None], size=(_TEXTS_PER_STEP, _CHUNKS_PER_TEXT)
        )
        byte_ids = chunks.symbols(
            (chunks.bounds[text_indices, None] + chunk_offsets).ravel()
        )
        optimiser.step(
            model.loss_and_gradients(
                byte_ids, examples.labels[text_indices], examples.weights[text_indices]
            )[1]
        )
    return model
