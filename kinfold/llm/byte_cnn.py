"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. Bytes are embedded, convolved with learned filters
and max-pooled within each chunk. The chunk features are then max- and mean-pooled per document
and passed to a single logistic unit.

Filters are too narrow to compare neighbouring words, so each byte also has a repetition feature
(weighted by ``echo``): the number of recent occurrences of the n-gram starting at that byte.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kinfold.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

CHUNK_BYTES = 256
OVERLAP_BYTES = 24
FILTER_BYTES = 8
NUM_FILTERS = 24
NUM_CHANNELS = 4

_REPEAT_BYTES = 8
_REPEAT_LOOKBACK = 32
_REPEAT_LEVELS = 4
_PADDING_SYMBOL = 256 * _REPEAT_LEVELS
_CHUNK_BATCH_SIZE = 32


def compute_chunk_bounds(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each chunk's text index, start and stop. An empty text has one empty chunk."""
    stride = CHUNK_BYTES - OVERLAP_BYTES
    chunk_counts = np.maximum(
        (np.diff(offsets) - OVERLAP_BYTES + stride - 1) // stride, 1
    )
    text_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = offsets[text_indices] + concat_ranges(0, chunk_counts) * stride
    return (
        text_indices,
        starts,
        np.minimum(starts + CHUNK_BYTES, offsets[text_indices + 1]),
    )


def encode_chunks(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Encode each chunk as a padded row of symbols combining byte value and repeat count."""
    valid_mask = np.arange(CHUNK_BYTES) < (stops - starts)[:, None]
    chunks = np.zeros(valid_mask.shape, dtype=np.uint8)
    chunks[valid_mask] = data[concat_ranges(starts, stops - starts)]
    ngrams = (
        sliding_window_view(chunks, _REPEAT_BYTES, axis=1)
        .view(np.uint64)[..., 0]
        .T.copy()
    )
    repeat_counts = np.zeros(valid_mask.shape[::-1], dtype=np.uint8)
    for lag in range(1, _REPEAT_LOOKBACK + 1):
        repeat_counts[lag : len(ngrams)] += (ngrams[lag:] == ngrams[:-lag]).view(
            np.uint8
        )
    repeat_levels = np.minimum(repeat_counts.T, _REPEAT_LEVELS - 1).astype(np.int16)
    return np.where(valid_mask, repeat_levels * 256 + chunks, _PADDING_SYMBOL)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ByteCnn:
    """A byte-level CNN and its trainable parameters."""

    embedding: np.ndarray
    echo: np.ndarray
    filters: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, bias: float = 0.0) -> "ByteCnn":
        """Initialize with random filters and zero output weights, so all texts score the same."""
        parameters = (
            rng.normal(0, 0.1, (256, NUM_CHANNELS)),
            np.eye(NUM_CHANNELS)[0],
            rng.normal(0, 0.1, (NUM_FILTERS, FILTER_BYTES * NUM_CHANNELS)),
            np.zeros(NUM_FILTERS),
            np.zeros((2, NUM_FILTERS)),
            np.array([bias]),
        )
        return cls(*(param.astype(np.float32) for param in parameters))

    def _responses(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the input windows and convolution outputs for each batch of chunks."""
        repeat_embeddings = (
            np.arange(_REPEAT_LEVELS, dtype=np.float32)[:, None, None] * self.echo
        )
        embedding_table = np.vstack(
            [
                *(self.embedding + repeat_embeddings),
                np.zeros((1, NUM_CHANNELS), dtype=np.float32),
            ]
        )
        for batch_start in range(0, len(symbols), _CHUNK_BATCH_SIZE):
            batch = symbols[batch_start : batch_start + _CHUNK_BATCH_SIZE]
            embeddings = embedding_table.take(batch, axis=0).reshape(len(batch), -1)
            windows = sliding_window_view(embeddings, self.filters.shape[1], axis=1)[
                :, ::NUM_CHANNELS
            ]
            windows = np.ascontiguousarray(windows)
            yield windows, self.filters @ windows.transpose(0, 2, 1)

    def _logits(self, maxima: np.ndarray, means: np.ndarray) -> np.ndarray:
        return (maxima * self.weights[0] + means * self.weights[1]).sum(
            axis=1
        ) + self.bias

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each full text at ``offsets`` in ``data``."""
        text_indices, starts, stops = compute_chunk_bounds(offsets)
        maxima, sums = np.zeros((2, len(offsets) - 1, NUM_FILTERS))
        for batch_start in range(0, len(text_indices), 8 * _CHUNK_BATCH_SIZE):
            batch = slice(batch_start, batch_start + 8 * _CHUNK_BATCH_SIZE)
            responses = self._responses(
                encode_chunks(data, starts[batch], stops[batch])
            )
            max_responses = np.vstack(
                [response.max(axis=2) for _, response in responses]
            )
            pooled = np.maximum(max_responses - self.thresholds, 0, dtype=np.float64)
            boundaries = np.flatnonzero(run_start_mask(text_indices[batch]))
            rows = text_indices[batch][boundaries]
            maxima[rows] = np.maximum(
                maxima[rows], np.maximum.reduceat(pooled, boundaries)
            )
            sums[rows] += np.add.reduceat(pooled, boundaries)
        return _sigmoid(self._logits(maxima, sums / np.bincount(text_indices)[:, None]))

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute the mean log loss gradient for each parameter, given texts as encoded chunks."""
        chunk_counts = np.array([len(chunks) for chunks in texts])
        symbols = np.vstack(texts)
        boundaries = lengths_to_offsets(chunk_counts)[:-1]
        text_indices = np.repeat(np.arange(len(texts)), chunk_counts)
        argmax_positions, argmax_windows = [], []
        for windows, response in self._responses(symbols):
            argmax_positions.append(response.argmax(axis=2))
            argmax_windows.append(
                windows[np.arange(len(windows))[:, None], argmax_positions[-1]]
            )
        argmax_positions = np.vstack(argmax_positions)
        argmax_windows = np.vstack(argmax_windows)
        pooled = np.maximum(
            (argmax_windows * self.filters).sum(axis=2) - self.thresholds, 0
        )
        maxima = np.maximum.reduceat(pooled, boundaries)
        means = np.add.reduceat(pooled, boundaries) / chunk_counts[:, None]
        grad_logits = (_sigmoid(self._logits(maxima, means)) - labels) / len(texts)

        max_pool_weights = (pooled == maxima[text_indices]).astype(np.float32)
        max_pool_weights /= np.add.reduceat(max_pool_weights, boundaries)[text_indices]
        chunk_weights = (
            max_pool_weights * self.weights[0]
            + self.weights[1] / chunk_counts[text_indices, None]
        )
        grad_pooled = (
            grad_logits[text_indices, None] * chunk_weights * (pooled > 0)
        ).astype(np.float32)
        grad_embeddings = (grad_pooled[:, :, None] * self.filters).reshape(
            -1, NUM_CHANNELS
        )
        chunk_indices = np.arange(len(symbols))[:, None, None]
        argmax_symbols = symbols[
            chunk_indices, argmax_positions[:, :, None] + np.arange(FILTER_BYTES)
        ].ravel()
        grad_table = np.column_stack(
            [
                np.bincount(argmax_symbols, channel, _PADDING_SYMBOL + 1)[
                    :_PADDING_SYMBOL
                ]
                for channel in grad_embeddings.T
            ]
        ).reshape(_REPEAT_LEVELS, 256, NUM_CHANNELS)
        return (
            grad_table.sum(axis=0),
            np.arange(_REPEAT_LEVELS) @ grad_table.sum(axis=1),
            np.einsum("cf,cfw->fw", grad_pooled, argmax_windows),
            -grad_pooled.sum(axis=0),
            np.stack([grad_logits @ maxima, grad_logits @ means]),
            grad_logits.sum(keepdims=True),
        )


def train(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch_size: int = 24,
    learning_rate: float = 0.03,
) -> ByteCnn:
    """Train the network with Adam on class-balanced batches.

    With no examples of label 0, every text scores 1. With only label 0, every text scores 0.
    """
    rng = np.random.default_rng(seed)
    rows_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, rows_by_class)):
        return ByteCnn.untrained(rng, bias=-np.inf if len(rows_by_class[0]) else np.inf)
    parameters = astuple(ByteCnn.untrained(rng))
    model = ByteCnn(*parameters)
    moments = [np.zeros((2, *param.shape)) for param in parameters]
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [rng.choice(rows, batch_size // 2) for rows in rows_by_class]
        )
        gradients = model.gradients([texts[row] for row in batch], labels[batch])
        current_lr = learning_rate * min(1, 2 * (1 - (step - 1) / steps))
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            parameters, gradients, moments, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-4)
            )
            param -= current_lr * (update + 0.02 * param)
    return model
