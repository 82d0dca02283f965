"""Compute nearest-pivot signatures for vectors and generate candidate pairs from batches of posting lists.

Pivots are random directions that depend on the dimension, not the data. Each task can generate them
independently, a large group of duplicates cannot skew them, and the probability of retrieving a pair
depends only on its angle, so recall can be estimated before reading any data.

Pivots are grouped into sets. A vector's signature lists its nearest pivots in each set, in order. The
vector is added to one posting list per set, keyed by the first few of those pivots (based on Esuli's
permutation prefixes, 2012). Larger tables use longer keys to keep posting lists short, and more sets
to maintain recall.
"""

import math
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from courtform.llm.tasks import slice_by_size

# Pivots per set in a signature, unless the posting list key needs more.
SIGNATURE_PIVOTS_PER_SET = 4
# Number of leading sets used to count shared pivots. This part of a signature is stored in every posting list.
SUMMARY_SETS = 8
# Comparing an entry with about this many others costs as much as shuffling it.
TARGET_LIST_SIZE = 32
MIN_RECALL = 0.98

# A pivot id is one byte. A posting list key is the set index followed by up to six pivot ids.
_MAX_SET_SIZE, _MAX_DEPTH = 256, 6
_MIN_SET_SIZE, _MAX_SET_NUMBERS = 32, 1 << 18
# Keys are skewed toward pivots that are close together, so the key space must grow faster than the table.
_LIST_KEY_GROWTH = 1.1
# Fraction of pairs at the threshold that the shared-pivot filter may reject.
_COUNT_LOSS = 0.002
# Recall is independent of the dimension above _TRIAL_DIMENSION.
_TRIAL_DIMENSION, _TRIALS = 256, 2000
_WORK_CELLS = 1 << 19
_PAIR_BATCH_SIZE = 1 << 15

Pairs = tuple[np.ndarray, np.ndarray]


class IndexLayout(NamedTuple):
    """Index parameters: ``sets`` of ``set_size`` pivots, ``depth`` pivots per key, and ``min_shared`` per candidate pair."""

    dimension: int
    sets: int = 1
    set_size: int = 1
    depth: int = 1
    min_shared: int = 0


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two to avoid overflow and underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize each row to unit length."""
    vectors = rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_pivots(layout: IndexLayout) -> np.ndarray:
    """Generate the concatenated pivot sets deterministically. Adding sets does not change the earlier ones."""
    rng = np.random.default_rng([layout.dimension, layout.set_size])
    shape = (layout.set_size, layout.dimension)
    return np.concatenate(
        [
            l2_normalize(rng.standard_normal(shape)).astype(np.float32)
            for _ in range(layout.sets)
        ]
    )


def ranks(layout: IndexLayout) -> int:
    """Return the number of pivots per set in a signature."""
    return min(max(SIGNATURE_PIVOTS_PER_SET, layout.depth), layout.set_size)


def compute_signatures(
    vectors: np.ndarray, pivots: np.ndarray, layout: IndexLayout
) -> np.ndarray:
    """Return the ids of each unit vector's nearest pivots, with one column per set, nearest first."""
    batch_size = max(1, _WORK_CELLS // len(pivots))
    signatures = np.empty((len(vectors), ranks(layout), layout.sets), np.uint8)
    for start in range(0, len(vectors), batch_size):
        similarities = (
            vectors[start : start + batch_size].astype(np.float32) @ pivots.T
        ).reshape(-1, layout.set_size)
        for rank in range(ranks(layout)):
            nearest = similarities.argmax(axis=1)
            signatures[start : start + batch_size, rank] = nearest.reshape(
                -1, layout.sets
            )
            similarities[np.arange(len(nearest)), nearest] = -np.inf
    return signatures


def summary(signatures: np.ndarray) -> np.ndarray:
    """Truncate each signature to the leading sets used to count shared pivots."""
    return np.ascontiguousarray(signatures[:, :, :SUMMARY_SETS])


def posting_list_keys(signatures: np.ndarray, depth: int) -> np.ndarray:
    """Return each signature's posting list key per set. Pivot order is ignored, as it varies between similar vectors."""
    prefixes = np.sort(signatures[:, :depth], axis=1).astype(np.int64)
    return (
        sum(prefixes[:, rank] << 8 * rank for rank in range(depth))
        | np.arange(prefixes.shape[2]) << 8 * _MAX_DEPTH
    )


def count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by corresponding summaries in ``left`` and ``right``."""
    is_shared = left == right
    for shift in range(1, left.shape[1]):
        is_shared |= left == np.roll(right, shift, axis=1)
    return is_shared.sum(axis=(1, 2), dtype=np.uint8)


def sample_pairs_at_cosine(
    cosine: float, dimension: int, n_pairs: int, seed: int = 0
) -> Pairs:
    """Sample random pairs of unit vectors with exactly the given cosine similarity."""
    base, orthogonal = np.random.default_rng(seed).standard_normal(
        (2, n_pairs, dimension)
    )
    base = l2_normalize(base)
    orthogonal = l2_normalize(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def _calibrate_layout(max_layout: IndexLayout, cosine: float) -> IndexLayout | None:
    """Return the layout with the fewest sets that reaches ``MIN_RECALL`` at this cosine similarity, or None."""
    trial_layout = max_layout._replace(
        dimension=min(max_layout.dimension, _TRIAL_DIMENSION)
    )
    pivots = generate_pivots(trial_layout)
    left, right = (
        compute_signatures(vectors, pivots, trial_layout)
        for vectors in sample_pairs_at_cosine(cosine, trial_layout.dimension, _TRIALS)
    )
    shared_counts = count_shared_pivots(summary(left), summary(right))
    min_shared = int(np.quantile(shared_counts, _COUNT_LOSS))
    has_collision = np.logical_or.accumulate(
        posting_list_keys(left, trial_layout.depth)
        == posting_list_keys(right, trial_layout.depth),
        axis=1,
    )
    meets_recall = (has_collision & (shared_counts >= min_shared)[:, None]).mean(
        axis=0
    ) >= MIN_RECALL
    if not meets_recall.any():
        return None
    return max_layout._replace(
        sets=max(SUMMARY_SETS, int(meets_recall.argmax()) + 1), min_shared=min_shared
    )


def plan_layout(n_vectors: int, dimension: int, cosine: float) -> IndexLayout:
    """Choose a layout with posting lists near ``TARGET_LIST_SIZE``.

    The number of sets grows at most as the fourth root of the number of keys. With a low threshold or very
    few dimensions that is too few to reach the target recall, so the posting lists are enlarged until it is
    met. A large fraction of all pairs match in those cases anyway.
    """
    max_set_size = min(_MAX_SET_SIZE, max(_MIN_SET_SIZE, _MAX_SET_NUMBERS // dimension))
    shapes = list(product(range(1, _MAX_DEPTH + 1), range(1, max_set_size + 1)))
    n_keys = max(_MIN_SET_SIZE, int((n_vectors / TARGET_LIST_SIZE) ** _LIST_KEY_GROWTH))
    while dimension > 1 and n_keys > SUMMARY_SETS:
        depth, set_size = next(
            (
                (depth, set_size)
                for depth, set_size in shapes
                if math.comb(set_size, depth) >= n_keys
            ),
            shapes[-1],
        )
        if layout := _calibrate_layout(
            IndexLayout(
                dimension, SUMMARY_SETS + int(2 * n_keys**0.25), set_size, depth
            ),
            cosine,
        ):
            return layout
        n_keys //= 3
    return IndexLayout(dimension)


class PostingEntries(NamedTuple):
    """Entries from multiple posting ``lists``, each compared with the entries in its range ``[starts, ends)``.

    Entries in the same clique are already known to match; -1 means no clique.
    """

    lists: np.ndarray
    described: np.ndarray
    cliques: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def iter_candidate_pairs(
    entries: PostingEntries, layout: IndexLayout
) -> Iterator[Pairs]:
    """Yield bounded batches of pairs that share enough pivots and have no known key collision in an earlier set.

    With full signatures, each pair is emitted by only one posting list. With summaries, duplicates are possible.
    """
    keys = posting_list_keys(entries.described, layout.depth)
    summaries = summary(entries.described)
    earlier_keys = np.where(keys < entries.lists[:, None], keys, -1)
    counts = entries.ends - entries.starts
    cliques = entries.cliques
    for batch in slice_by_size(counts, _PAIR_BATCH_SIZE):
        left = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
        right = np.arange(len(left)) + np.repeat(
            entries.ends[batch] - np.cumsum(counts[batch]), counts[batch]
        )
        needs_check = (cliques[left] != cliques[right]) | (cliques[left] < 0)
        left = left[needs_check]
        right = right[needs_check]
        meets_min_shared = (
            count_shared_pivots(
                summaries.take(left, axis=0), summaries.take(right, axis=0)
            )
            >= layout.min_shared
        )
        left = left[meets_min_shared]
        right = right[meets_min_shared]
        is_first_collision = (
            earlier_keys.take(left, axis=0) != keys.take(right, axis=0)
        ).all(axis=1)
        yield left[is_first_collision], right[is_first_collision]


def verify_pairs(
    pairs: Iterator[Pairs], vectors: np.ndarray, threshold: float
) -> Iterator[Pairs]:
    """Yield the row pairs whose double-precision cosine similarity is at least ``threshold``."""
    vectors = rescale_rows(vectors)
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    batch_size = max(1, _WORK_CELLS // vectors.shape[1])
    for left_rows, right_rows in pairs:
        for start in range(0, len(left_rows), batch_size):
            left = left_rows[start : start + batch_size]
            right = right_rows[start : start + batch_size]
            dot_products = np.einsum(
                "ij,ij->i", vectors.take(left, axis=0), vectors.take(right, axis=0)
            )
            is_match = (
                dot_products / np.sqrt(squared_norms[left] * squared_norms[right])
                >= threshold
            )
            yield left[is_match], right[is_match]


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the given pairs and return each node's root: the smallest index in its connected component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
