"""Hamming-distance similarity join for 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions and give each a threshold of -1 or more. If the thresholds sum to
``radius - m + 1``, two fingerprints within the radius are within the threshold on some partition (Qin
et al., "GPH: Similarity Search in Hamming Space", 2018). Any such choice finds the same links, so the
partitions and thresholds are chosen from the data to minimise the search cost.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, from_json, lit

from courtform.operators.joins import join_lookup
from courtform.operators.sets import union_all
from courtform.storage.scratch import materialize

BITS = 64
MAX_RADIUS = 6

# Shuffling one probe or index row costs about as much as comparing this many candidates.
_ROW_COST = 20
_HISTOGRAM_BITS = 11


class Partition(NamedTuple):
    """A subset of fingerprint bits and the maximum Hamming distance a candidate may have on them."""

    bits: tuple[int, ...]
    threshold: int


def bit_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def ball_size(num_bits: int, radius: int) -> int:
    """Return the number of ``num_bits``-bit values in a Hamming ball of the given ``radius``."""
    return sum(math.comb(num_bits, num_flips) for num_flips in range(radius + 1))


def flip_masks(bits: Sequence[int], radius: int) -> Column:
    """Return a constant array column of all masks that flip up to ``radius`` of the given bits."""
    masks = [
        bit_mask(subset)
        for num_flips in range(radius + 1)
        for subset in combinations(bits, num_flips)
    ]
    return from_json(lit(str(masks)), "array<long>")


def group_correlated_bits(
    correlations: np.ndarray, num_partitions: int
) -> list[tuple[int, ...]]:
    """Greedily cluster the most strongly correlated bits into evenly sized groups.

    This concentrates the skew in a few partitions, which threshold allocation can then skip.
    """
    similarity = np.nan_to_num(np.abs(correlations), nan=1.0)
    unassigned = list(range(len(similarity)))
    groups = []
    for remaining in range(num_partitions, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining):
            group.append(
                unassigned.pop(
                    int(
                        similarity[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(tuple(group))
    return groups


def allocate_thresholds(
    costs: Sequence[Sequence[float]], radius: int
) -> tuple[float, list[int]]:
    """Return the total cost and thresholds of the cheapest allocation with no false negatives.

    ``costs[p][t]`` is the cost of threshold t on partition p. Threshold t covers t + 1 differing bits;
    -1 skips the partition at no cost. The dynamic programming table maps each number of covered bits
    to the best allocation for the partitions processed so far.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for partition_costs in costs:
        best = {
            covered: min(
                (
                    cost + [0.0, *partition_costs][covered - prev_covered],
                    [*thresholds, covered - prev_covered - 1],
                )
                for prev_covered, (cost, thresholds) in best.items()
                if prev_covered <= covered
            )
            for covered in range(radius + 2)
        }
    return best[radius + 1]


def _histogram_masks(bits: Sequence[int]) -> list[int]:
    return [
        bit_mask(bits[start : start + _HISTOGRAM_BITS])
        for start in range(0, len(bits), _HISTOGRAM_BITS)
    ]


def _distance_histograms(
    fingerprints: DataFrame, masks: list[int]
) -> dict[int, np.ndarray]:
    """Return, per mask, the fraction of fingerprint pairs at each Hamming distance on the masked bits."""
    masked = fingerprints.select(
        "fingerprint", explode(lit(masks).cast("array<long>")).alias("cell")
    )
    histograms = masked.groupBy("cell", expr("fingerprint & cell")).count().toArrow()
    row_masks, values, counts = (column.to_numpy() for column in histograms.columns)
    distributions = {}
    for mask in masks:
        masked_values = values[row_masks == mask].view(np.uint64)
        weights = counts[row_masks == mask] / counts[row_masks == mask].sum()
        distributions[mask] = np.bincount(
            np.bitwise_count(masked_values[:, None] ^ masked_values).ravel(),
            np.outer(weights, weights).ravel(),
        )
    return distributions


def choose_partitions(
    fingerprints: DataFrame, num_fingerprints: int, radius: int
) -> list[Partition]:
    """Choose the bit partitions to probe, using bit correlations and histograms over all fingerprints.

    Many narrow partitions need fewer probes; a few wide ones give fewer false positives and suit large tables.
    """
    bit_array = expr(
        f"array({', '.join(f'double(getbit(fingerprint, {bit}))' for bit in range(BITS))})"
    )
    correlations = (
        Correlation.corr(
            fingerprints.select(array_to_vector(bit_array).alias("bits")), "bits"
        )
        .head()[0]
        .toArray()
    )
    layouts = [
        group_correlated_bits(correlations, num_partitions)
        for num_partitions in range(radius // 2 + 1, radius + 2)
    ]
    histograms = _distance_histograms(
        fingerprints,
        sorted(
            {
                mask
                for groups in layouts
                for bits in groups
                for mask in _histogram_masks(bits)
            }
        ),
    )

    def estimate_costs(group: tuple[int, ...]) -> list[float]:
        distance_probs = reduce(
            np.convolve, (histograms[mask] for mask in _histogram_masks(group))
        )
        return [
            num_fingerprints * distance_probs[: threshold + 1].sum()
            + _ROW_COST * (1 + ball_size(len(group), threshold))
            for threshold in range(radius + 1)
        ]

    (_, thresholds), groups = min(
        (
            allocate_thresholds([estimate_costs(group) for group in groups], radius),
            groups,
        )
        for groups in layouts
    )
    return [
        Partition(group, threshold)
        for group, threshold in zip(groups, thresholds)
        if threshold >= 0
    ]


def _explode_probe_buckets(
    fingerprints: DataFrame, partitions: Sequence[Partition]
) -> DataFrame:
    """Explode each fingerprint into one row per partition and bucket within that partition's threshold."""
    return union_all(
        [
            fingerprints.withColumn(
                "flip", explode(flip_masks(bits, threshold))
            ).selectExpr(
                "id",
                "fingerprint",
                f"{partition_id} AS part",
                f"(fingerprint & {bit_mask(bits)}L) ^ flip AS bucket",
            )
            for partition_id, (bits, threshold) in enumerate(partitions)
        ]
    )


def _meet_in_the_middle_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return links with the same connected components as all pairs within the radius, at a fixed cost per fingerprint.

    Two fingerprints are within the radius if and only if their half-radius Hamming balls share a midpoint.
    All fingerprints around a midpoint are linked to the lowest ID near it instead of to each other.
    """
    inner_probes = _explode_probe_buckets(
        fingerprints, [Partition(tuple(range(BITS)), radius // 2)]
    )
    outer_probes = _explode_probe_buckets(
        fingerprints, [Partition(tuple(range(BITS)), radius - radius // 2)]
    )
    matches = join_lookup(
        outer_probes,
        inner_probes.groupBy("bucket").agg(F.min("id").alias("hub")),
        "bucket",
        "inner",
    )
    return matches.filter("id != hub").selectExpr(
        "greatest(id, hub) AS high", "least(id, hub) AS low"
    )


def links(
    fingerprints: DataFrame, radius: int, partitions: Sequence[Partition] | None = None
) -> DataFrame:
    """Return (``high``, ``low``) links connecting all distinct (``id``, ``fingerprint``) rows within ``radius`` bits.

    Every link is within the radius. Hot buckets, caused by large groups of near-duplicates, skip pairwise
    comparison: the fingerprints that probe them are connected by ``_meet_in_the_middle_links``.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must lie between 0 and {MAX_RADIUS}")
    num_fingerprints = fingerprints.count()
    if num_fingerprints < 2 or not radius:
        return fingerprints.selectExpr("id AS high", "id AS low").limit(0)
    partitions = partitions or choose_partitions(fingerprints, num_fingerprints, radius)
    bucket_key = ["part", "bucket"]
    probes = _explode_probe_buckets(fingerprints, partitions)
    index_rows = _explode_probe_buckets(
        fingerprints, [Partition(bits, 0) for bits, _ in partitions]
    )

    expected_bucket_size = num_fingerprints / 2 ** min(
        len(bits) for bits, _ in partitions
    )
    max_bucket_size = max(
        2 * ball_size(BITS, radius - radius // 2), 4 * expected_bucket_size
    )
    hot_buckets = materialize(
        index_rows.groupBy(bucket_key)
        .count()
        .filter(col("count") > max_bucket_size)
        .select(bucket_key)
    )
    candidates = join_lookup(index_rows, hot_buckets, bucket_key, "left_anti").toDF(
        *bucket_key, "low", "other"
    )
    is_match = expr(f"id > low AND bit_count(fingerprint ^ other) <= {radius}")
    pairwise_links = (
        join_lookup(probes, candidates, bucket_key, "inner")
        .filter(is_match)
        .selectExpr("id AS high", "low")
    )
    if hot_buckets.isEmpty():
        return pairwise_links
    hot_fingerprints = materialize(
        join_lookup(probes, hot_buckets, bucket_key, "left_semi")
        .select("id", "fingerprint")
        .distinct()
    )
    return pairwise_links.unionByName(
        _meet_in_the_middle_links(hot_fingerprints, radius)
    )
