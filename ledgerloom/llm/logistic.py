"""Logistic regression on hashed features, trained by follow-the-regularised-leader (FTRL).

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). The examples are
hash-partitioned into shards of bounded size. Each shard runs online updates in its own task, and
the optimiser states are averaged across shards after every epoch.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from ledgerloom.llm import tasks
from ledgerloom.llm.ragged import as_binary, row_sums, find_runs

FEATURE_BITS = 20
SHARD_EXAMPLES = 4096
EXAMPLES_SCHEMA = "label int, features binary, values binary"

# The intercept is stored after the feature weights.
_INTERCEPT_INDEX = 1 << FEATURE_BITS


@dataclass(frozen=True)
class SparseRows:
    """L2-normalised sparse vectors: the square roots of each row's relative feature frequencies."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_hashes(
        cls, hashes: Iterable[tuple[np.ndarray, np.ndarray]], n_rows: int
    ) -> "SparseRows":
        """Build vectors from array pairs with each occurrence's row index and 64-bit hash."""
        keys = [
            (row << FEATURE_BITS) | (h.view(np.int64) & (_INTERCEPT_INDEX - 1))
            for row, h in hashes
        ]
        keys = np.sort(np.concatenate(keys))
        row_bounds = np.searchsorted(keys, np.arange(n_rows + 1) << FEATURE_BITS)
        starts, counts = find_runs(keys)
        offsets = np.searchsorted(starts, row_bounds)
        frequencies = counts / np.repeat(np.diff(row_bounds), np.diff(offsets))
        features = (keys[starts] & (_INTERCEPT_INDEX - 1)).astype(np.int32)
        return cls(features, np.sqrt(frequencies, dtype=np.float32), offsets)

    def as_examples(self, labels: pa.Array) -> tasks.Columns:
        """Return labelled training examples matching ``EXAMPLES_SCHEMA``."""
        return {
            "label": labels,
            "features": as_binary(self.features, self.offsets),
            "values": as_binary(self.values, self.offsets),
        }

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1, from its dot product with the weights."""
        dot_products = row_sums(weights[self.features] * self.values, self.offsets)
        return _sigmoid(dot_products + float(weights[_INTERCEPT_INDEX]))


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: learning rate terms ``alpha`` and ``beta``, and L1 and L2 penalties.

    In each epoch, a shard makes full passes over its examples until it reaches at least
    ``SHARD_EXAMPLES`` updates, so small datasets get as much training as large ones.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def fit(self, examples: DataFrame, n_examples: int) -> np.ndarray:
        """Fit weights to about ``n_examples`` rows of ``EXAMPLES_SCHEMA``, given in any order.

        Empty input gives zero weights. The examples are shuffled once and cached. If an executor
        is lost, its shards are recomputed.
        """
        n_shards = max(1, math.ceil(n_examples / SHARD_EXAMPLES))
        examples = examples.withColumn("lot", xxhash64(*examples.columns))
        examples = examples.repartitionById(
            n_shards, pmod("lot", lit(n_shards)).cast("int")
        )
        state = np.zeros(2 * (_INTERCEPT_INDEX + 1), np.float32)
        examples.persist()
        try:
            for _ in range(self.epochs):
                broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
                train = partial(self._train_shard, broadcast_state)
                state_chunks = tasks.map_batches(
                    examples, train, tasks.ARRAY_CHUNKS_SCHEMA
                )
                state = tasks.weighted_mean(state_chunks, state)
        finally:
            examples.unpersist()
        return self._weights(*np.split(state, 2))

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the regularised cumulative loss.

        As in the paper, ``z`` accumulates adjusted gradients and ``n`` squared gradients.
        """
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def _train_shard(
        self, broadcast_state: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tasks.Columns]:
        shard = [example for batch in batches for example in batch.to_pylist()]
        if not shard:
            return
        shard.sort(key=lambda example: example["lot"])
        state = broadcast_state.value.copy()
        z, n = np.split(state, 2)
        for example in shard * math.ceil(SHARD_EXAMPLES / len(shard)):
            features = np.append(
                np.frombuffer(example["features"], np.int32), _INTERCEPT_INDEX
            )
            values = np.append(
                np.frombuffer(example["values"], np.float32), np.float32(1)
            )
            z_old, n_old = z[features], n[features]
            weights = self._weights(z_old, n_old)
            gradient = (_sigmoid(weights @ values) - example["label"]) * values
            n[features] = n_new = n_old + gradient * gradient
            sigma = (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha
            z[features] = z_old + gradient - sigma * weights
        yield tasks.to_weighted_chunks(state, len(shard))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
