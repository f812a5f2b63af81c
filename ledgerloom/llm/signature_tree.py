"""Cluster the similar sets within a block, using a self-join on a signature tree.

Each leaf is one set. Each node holds the OR of the token bitmaps below it and the range of the set
sizes, which together bound the overlap, and so the Jaccard similarity, of any two sets under two
nodes. Node pairs are pruned if that bound is below the threshold, or if all their sets are already
connected. The second rule lets a block of near-duplicates finish in about one comparison per set.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FAN_OUT = 4
BITS_PER_TOKEN = 8

_BITMAP_BYTES_PER_BATCH = 1 << 20
_PAIRS_PER_BATCH = 4096


class _Nodes(NamedTuple):
    """One level of the tree. ``hidden`` counts the tokens a set loses to bitmap collisions."""

    bitmaps: np.ndarray
    hidden: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Nodes":
        offsets = np.arange(0, len(self.bitmaps), FAN_OUT)
        reducers = np.bitwise_or, np.maximum, np.minimum, np.maximum
        return _Nodes(
            *(
                reducer.reduceat(field, offsets)
                for reducer, field in zip(reducers, self)
            )
        )

    def may_link(
        self, left: np.ndarray, right: np.ndarray, similarity: Fraction
    ) -> np.ndarray:
        overlap = _popcount(self.bitmaps[left] & self.bitmaps[right])
        overlap += np.minimum(self.hidden[left], self.hidden[right])
        overlap = np.minimum(
            overlap, np.minimum(self.largest[left], self.largest[right])
        )
        size_sum = np.maximum(self.smallest[left], overlap) + np.maximum(
            self.smallest[right], overlap
        )
        return _meets_similarity_threshold(overlap, size_sum, similarity)


def find_connected_components(
    sets: Sequence[np.ndarray], labels: np.ndarray, similarity: Fraction
) -> np.ndarray:
    """Return the minimum label in each set's connected component.

    Sets must be non-empty arrays of distinct tokens. Sets with equal labels count as connected.
    """
    labels = labels.copy()
    for left, right, _ in find_similar_sets(sets, labels, similarity):
        min_label, max_label = sorted((labels[left], labels[right]))
        labels[labels == max_label] = min_label
    return labels


def find_similar_sets(
    sets: Sequence[np.ndarray], labels: np.ndarray, similarity: Fraction
) -> Iterator[tuple[int, int, float]]:
    """Yield the indices and Jaccard similarity of each pair of similar sets with different labels.

    The caller may merge labels in place between results, which prunes the rest of the traversal.
    """
    leaves, min_shared_token = _build_leaves(sets)
    _, label_indices, label_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    order = np.lexsort((leaves.smallest, min_shared_token, label_counts[label_indices]))
    levels = [_Nodes(*(field[order] for field in leaves))]
    while len(levels[-1].bitmaps) > 1:
        levels.append(levels[-1].parents())
    for left, right in _traverse(levels, order, labels, similarity):
        if labels[left] != labels[right]:
            overlap = _overlap(sets[left], sets[right])
            size_sum = len(sets[left]) + len(sets[right])
            if _meets_similarity_threshold(overlap, size_sum, similarity):
                yield left, right, overlap / (size_sum - overlap)


def _build_leaves(sets: Sequence[np.ndarray]) -> tuple[_Nodes, np.ndarray]:
    """Return the leaves and each set's minimum shared token, used to sort similar sets together.

    A token that occurs in only one set cannot contribute to an overlap, so it gets no bit.
    """
    sizes = np.array(list(map(len, sets)))
    _, tokens, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    shared_ids = np.cumsum(token_counts > 1)
    is_shared = token_counts[tokens] > 1
    set_ids = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    tokens = shared_ids[tokens[is_shared]]
    width = 64 * math.ceil(min(shared_ids[-1] + 1, BITS_PER_TOKEN * sizes.mean()) / 64)
    bits = np.zeros((len(sets), width), bool)
    bits[set_ids, tokens % width] = True
    bitmaps = np.packbits(bits, axis=1).view(np.uint64)
    collisions = np.bincount(set_ids, minlength=len(sets)) - _popcount(bitmaps)
    min_shared_token = np.full(len(sets), shared_ids[-1])
    np.minimum.at(min_shared_token, set_ids, tokens)
    return _Nodes(bitmaps, collisions, sizes, sizes), min_shared_token


def _traverse(
    levels: list[_Nodes], order: np.ndarray, labels: np.ndarray, similarity: Fraction
) -> Iterator[list[int]]:
    """Yield the candidate pairs that survive pruning, depth first so early matches prune more."""
    batch_size = int(
        np.clip(
            _BITMAP_BYTES_PER_BATCH // levels[0].bitmaps[0].nbytes, 1, _PAIRS_PER_BATCH
        )
    )
    stack = [(len(levels) - 1, np.zeros((2, 1), int))]
    while stack:
        height, pairs = stack.pop()
        leaf_labels = labels[order]
        offsets = np.arange(0, len(order), FAN_OUT**height)
        min_labels = np.minimum.reduceat(leaf_labels, offsets)
        max_labels = np.maximum.reduceat(leaf_labels, offsets)
        pairs = pairs[:, min_labels[pairs].min(axis=0) < max_labels[pairs].max(axis=0)]
        pairs = pairs[:, levels[height].may_link(*pairs, similarity)]
        if height:
            pairs = _child_pairs(pairs, len(levels[height - 1].bitmaps))
            starts = reversed(range(0, pairs.shape[1], batch_size))
            stack += [
                (height - 1, pairs[:, start : start + batch_size]) for start in starts
            ]
        else:
            yield from order[pairs].T.tolist()


def _child_pairs(pairs: np.ndarray, n_children: int) -> np.ndarray:
    children = (
        FAN_OUT * pairs[:, :, None] + np.indices((FAN_OUT, FAN_OUT)).reshape(2, 1, -1)
    ).reshape(2, -1)
    return children[:, (children[0] <= children[1]) & (children[1] < n_children)]


def _overlap(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))


def _meets_similarity_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, similarity: Fraction
) -> np.ndarray:
    return (
        overlap * similarity.denominator >= (size_sum - overlap) * similarity.numerator
    )


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
