"""A log-bilinear language model over integer symbols, trained by noise-contrastive estimation.

The embeddings of the previous ``CONTEXT_SIZE`` symbols are multiplied by per-position matrices and
summed into a prediction vector. An output's score is the dot product of its embedding with that
vector (Mnih and Teh, 2012). A symbol is predicted by a two-level hierarchical softmax, with
``FAN_OUT`` outputs per decision: first its class, then the symbol within the class. Exact
normalisation therefore takes only two small matrix products.

Scores are added to the log of the outputs' frequencies, which are also the noise distribution. An
untrained model is therefore the unigram model, and training only has to learn what context adds.
"""

from itertools import pairwise

import numpy as np

from ledgerloom.llm.ragged import lengths_to_offsets, concat_ranges, row_numbers

CONTEXT_SIZE = 3
EMBEDDING_DIM = 16
FAN_OUT = 128
NUM_SYMBOLS = FAN_OUT * FAN_OUT

NOISE_SAMPLES = 8
LEARNING_RATE = 0.08

# Groups of same-class symbols share noise samples, so they can be scored with matrix products.
# Both decisions for a symbol use the same prediction vector, so its context is only encoded once.
_GROUP_SIZE = 32

# Batch sizes are chosen so that the working arrays fit in the CPU cache.
_GROUPS_PER_BATCH = 128
_SCORING_BATCH_SIZE = 512

# Input rows: the symbols, then the start-of-text symbol. Output rows: the symbols, then classes.
_START_SYMBOL = NUM_SYMBOLS
_PARAM_SHAPES = [
    (NUM_SYMBOLS + 1, EMBEDDING_DIM),
    (CONTEXT_SIZE * EMBEDDING_DIM, EMBEDDING_DIM),
    (NUM_SYMBOLS + FAN_OUT, EMBEDDING_DIM),
    (NUM_SYMBOLS + FAN_OUT,),
]
_PARAM_OFFSETS = lengths_to_offsets([np.prod(shape) for shape in _PARAM_SHAPES])

# Flat indices of the float pairs in each row of an embedding table (see ``_add_rows``).
_PAIR_INDICES = np.arange((NUM_SYMBOLS + FAN_OUT) * EMBEDDING_DIM // 2).reshape(
    NUM_SYMBOLS + FAN_OUT, -1
)


def initial_state(seed: int) -> np.ndarray:
    """Create the flat state vector: weights, accumulated squared gradients and decision count."""
    state = np.zeros(2 * _PARAM_OFFSETS[-1] + 1, np.float32)
    inputs, positions, _, _ = _tables(state)
    inputs[:] = np.random.default_rng(seed).normal(0, 0.1, inputs.shape)
    positions[:] = np.tile(np.eye(EMBEDDING_DIM), (CONTEXT_SIZE, 1)) / np.sqrt(
        CONTEXT_SIZE
    )
    return state


def build_contexts(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the ``CONTEXT_SIZE`` symbols preceding each symbol within its own text."""
    position = np.arange(len(symbols)) - offsets[row_numbers(offsets)]
    lagged = [
        np.where(position >= lag, np.roll(symbols, lag), _START_SYMBOL)
        for lag in range(1, CONTEXT_SIZE + 1)
    ]
    return np.stack(lagged, axis=1)


class LogBilinear:
    """Log-bilinear model backed by ``state``, which training updates in place.

    ``masses`` are the unnormalised frequencies of all ``NUM_SYMBOLS`` symbols, 0 for unused ones.
    """

    def __init__(self, state: np.ndarray, masses: np.ndarray):
        self.state = state
        self._inputs, self._positions, self._outputs, self._biases = _tables(state)
        by_class = masses.reshape(FAN_OUT, FAN_OUT) + 1e-12
        frequencies = np.vstack([by_class, by_class.sum(axis=1)])
        self._shares = frequencies / frequencies.sum(axis=1, keepdims=True)

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each symbol's probability, normalised over all symbols."""
        classes, members = np.divmod(symbols, FAN_OUT)
        order = np.argsort(classes.astype(np.uint8), kind="stable")
        outputs = self._outputs.reshape(-1, FAN_OUT, EMBEDDING_DIM)
        all_log_priors = (
            self._biases.reshape(-1, FAN_OUT) + np.log(self._shares)
        ).astype(np.float32)
        result = np.empty(len(symbols))
        for class_id, (start, end) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(classes)))
        ):
            vectors = outputs[[FAN_OUT, class_id]]
            log_priors = all_log_priors[[FAN_OUT, class_id]]
            for batch_start in range(start, end, _SCORING_BATCH_SIZE):
                rows = order[batch_start : min(batch_start + _SCORING_BATCH_SIZE, end)]
                prediction = self._embedded(contexts[rows]) @ self._positions
                target_vectors = vectors[0, class_id] + vectors[1].take(
                    members[rows], axis=0
                )
                logits = np.einsum("tw,tw->t", prediction, target_vectors)
                logits += log_priors[0, class_id] + log_priors[1, members[rows]]
                result[rows] = logits - _log_normalisers(
                    vectors, log_priors, prediction
                ).sum(axis=0)
        return result

    def train(
        self, contexts: np.ndarray, symbols: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one AdaGrad epoch over the symbols. Minibatches grow as training progresses."""
        groups = rng.permutation(_group_by_decision(symbols // FAN_OUT, rng))
        classes = symbols[groups[:, 0]] // FAN_OUT
        noise = (
            self._draw_noise(decisions, rng)
            for decisions in (classes, np.full_like(classes, FAN_OUT))
        )
        shared_ids = np.column_stack([NUM_SYMBOLS + classes, *noise])
        weights, sum_squared_grads = np.split(self.state[:-1], 2)
        gradient, scale = np.empty((2, len(weights)), np.float32)
        contexts = contexts.astype(np.min_scalar_type(_START_SYMBOL))
        examples = (
            contexts.take(groups, axis=0),
            symbols[groups],
            shared_ids,
            groups >= 0,
        )
        step_start = 0
        while step_start < len(groups):
            step_end = min(
                step_start
                + int(np.clip(self.state[-1] / (128 * _GROUP_SIZE), 16, 512)),
                len(groups),
            )
            gradient.fill(0)
            for start in range(step_start, step_end, _GROUPS_PER_BATCH):
                batch = slice(start, min(start + _GROUPS_PER_BATCH, step_end))
                self._add_gradient(gradient, *(array[batch] for array in examples))
            sum_squared_grads += np.square(gradient, out=scale)
            gradient *= LEARNING_RATE
            gradient /= np.sqrt(np.add(sum_squared_grads, 1, out=scale), out=scale)
            weights += gradient
            self.state[-1] += 2 * (step_end - step_start) * _GROUP_SIZE
            step_start = step_end

    def _embedded(self, contexts: np.ndarray) -> np.ndarray:
        return self._inputs.take(contexts, axis=0).reshape(
            -1, CONTEXT_SIZE * EMBEDDING_DIM
        )

    def _draw_noise(
        self, decisions: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample ``NOISE_SAMPLES`` outputs per decision, in proportion to their frequencies."""
        draws = decisions[:, None] + rng.random((len(decisions), NOISE_SAMPLES))
        return np.searchsorted(np.cumsum(self._shares)[:-1], draws)

    def _add_gradient(
        self,
        gradient: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        shared_ids: np.ndarray,
        valid_mask: np.ndarray,
    ) -> None:
        """Accumulate the gradient of the noise-contrastive log-likelihood for groups of targets.

        ``shared_ids`` holds each group's class output, then its noise samples for both decisions.
        ``valid_mask`` is false for padding.
        """
        embedded = self._embedded(contexts)
        prediction = (embedded @ self._positions).reshape(*targets.shape, EMBEDDING_DIM)
        target_vectors = self._outputs.take(targets, axis=0)
        shared_vectors = self._outputs.take(shared_ids, axis=0)
        target_scores = (
            np.einsum("btw,btw->bt", prediction, target_vectors) + self._biases[targets]
        )
        shared_scores = (
            shared_vectors @ prediction.mT + self._biases[shared_ids][:, :, None]
        )
        target_grad = (1 - _target_probability(target_scores)) * valid_mask
        shared_grad = -_target_probability(shared_scores) * valid_mask[:, None, :]
        shared_grad[:, 0] += valid_mask
        prediction_grad = (
            target_grad[:, :, None] * target_vectors + shared_grad.mT @ shared_vectors
        ).reshape(-1, EMBEDDING_DIM)

        input_grad, position_grad, output_grad, bias_grad = _tables(gradient)
        _add_rows(input_grad, contexts, prediction_grad @ self._positions.T)
        position_grad += embedded.T @ prediction_grad
        _add_rows(output_grad, targets, target_grad[:, :, None] * prediction)
        _add_rows(output_grad, shared_ids, shared_grad @ prediction)
        np.add.at(bias_grad, targets.ravel(), target_grad.ravel())
        np.add.at(bias_grad, shared_ids.ravel(), shared_grad.sum(axis=2).ravel())


def _log_normalisers(
    outputs: np.ndarray, log_priors: np.ndarray, prediction: np.ndarray
) -> np.ndarray:
    """Compute logsumexp(score + log prior) over the outputs for each decision and prediction.

    Uses one extra matrix product, falling back to ``logaddexp`` on overflow or underflow.
    """
    scores = outputs @ prediction.T
    with np.errstate(over="ignore", invalid="ignore"):
        sums = (np.exp(log_priors)[:, None] @ np.exp(scores, out=scores))[:, 0]
    if np.isfinite(sums).all() and sums.min() > 1e-20:
        return np.log(sums)
    return np.logaddexp.reduce(outputs @ prediction.T + log_priors[:, :, None], axis=1)


def _tables(vector: np.ndarray) -> list[np.ndarray]:
    """Return views of the input embeddings, position matrices, output embeddings and biases."""
    return [
        vector[a:b].reshape(shape)
        for (a, b), shape in zip(pairwise(_PARAM_OFFSETS), _PARAM_SHAPES)
    ]


def _group_by_decision(decisions: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Shuffle all indices into rows of ``_GROUP_SIZE`` that share a decision, padded with -1."""
    shuffled = rng.permutation(len(decisions))
    order = shuffled[np.argsort(decisions.astype(np.uint8)[shuffled], kind="stable")]
    counts = np.bincount(decisions)
    starts = lengths_to_offsets(-(-counts // _GROUP_SIZE) * _GROUP_SIZE)
    padded = np.full(starts[-1], -1)
    padded[concat_ranges(starts[:-1], counts)] = order
    return padded.reshape(-1, _GROUP_SIZE)


def _target_probability(scores: np.ndarray) -> np.ndarray:
    """Return the probability that each scored output is the target rather than a noise sample."""
    return 0.5 + 0.5 * np.tanh(0.5 * (scores - np.float32(np.log(NOISE_SAMPLES))))


def _add_rows(table: np.ndarray, rows: np.ndarray, vectors: np.ndarray) -> None:
    """Scatter-add ``vectors`` into ``table[rows]``, accumulating over duplicate indices.

    ``np.add.at`` is only fast on flat arrays, and its cost is per element. Viewing each float pair
    as one complex number halves the element count and gives the same result.
    """
    pairs = np.ascontiguousarray(vectors, np.float32).view(np.complex64)
    indices = _PAIR_INDICES.take(rows.ravel(), axis=0)
    np.add.at(table.reshape(-1).view(np.complex64), indices.ravel(), pairs.ravel())
