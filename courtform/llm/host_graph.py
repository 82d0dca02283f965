"""Trust and distrust propagation over the host link graph (TrustRank and Anti-TrustRank).

Good sites seldom link to bad ones. Trust is therefore a personalised PageRank that restarts at trusted
hosts and follows links (Gyongyi et al., 2004). Distrust restarts at blocked hosts and follows links in
reverse, to the hosts that link to them (Krishnan and Raj, 2006). Both are updated in the same pass.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from courtform.operators.joins import join_lookup
from courtform.operators.sets import union_all
from courtform.storage.scratch import IterationCheckpoint, materialize

DAMPING = 0.85
# Converged when an iteration's total rank change is at most this fraction of the seed weight, in both directions.
TOLERANCE = 1e-4

_NODE_KEY = ["forwards", "host"]


def _bidirectional_edges(edges: DataFrame, damping: float) -> DataFrame:
    """Return each edge in both directions, with the ``share`` of the host's score that it propagates to ``next``."""
    distinct_edges = (
        edges.select("source", "target").filter("source != target").distinct()
    )
    directed_edges = distinct_edges.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (forwards, host, next)"
    )
    with_out_degree = join_lookup(
        directed_edges, directed_edges.groupBy(_NODE_KEY).count(), _NODE_KEY, "inner"
    )
    return materialize(
        with_out_degree.select(
            *_NODE_KEY, "next", (damping / col("count")).alias("share")
        )
    )


def _step(ranks: DataFrame, weighted_edges: DataFrame, damping: float) -> DataFrame:
    """Run one power iteration. Contributions to high in-degree hosts are aggregated map-side before the shuffle."""
    contributions = join_lookup(weighted_edges, ranks, _NODE_KEY, "inner").selectExpr(
        "forwards", "next AS host", "rank * share AS inflow"
    )
    restarts = ranks.select(
        *_NODE_KEY, "seed", "rank", ((1 - damping) * col("seed")).alias("inflow")
    )
    grouped = (
        union_all([contributions, restarts])
        .fillna(0.0, ["seed", "rank"])
        .groupBy(_NODE_KEY)
    )
    return grouped.agg(
        F.sum("seed").alias("seed"),
        F.sum("inflow").alias("rank"),
        F.abs(F.sum("inflow") - F.sum("rank")).alias("moved"),
    )


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` per ``host``, omitting hosts that neither score reaches.

    ``edges`` has columns ``source`` and ``target``; ``seeds`` has ``host`` and the boolean ``trusted``. Scores
    are PageRanks scaled so that each seed has a base score of 1, which keeps thresholds comparable as the
    graph grows. Duplicate rows count once. Rows containing nulls and self-loops are ignored.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "The damping must be from 0 to under 1, and the tolerance above 0"
        )
    weighted_edges = _bidirectional_edges(edges, damping)
    checkpoint = IterationCheckpoint(edges.sparkSession)
    seed_nodes = seeds.selectExpr("trusted AS forwards", "host").dropna().distinct()
    ranks = checkpoint.save(
        seed_nodes.withColumns({"seed": lit(1.0), "rank": lit(1.0)})
    )
    excess_delta = col("moved") - tolerance * col("seed")
    not_converged = (
        greatest(
            *(
                F.sum(when(col("forwards") == is_forward, excess_delta))
                for is_forward in (True, False)
            )
        )
        > 0
    )
    while True:
        observation = Observation()
        ranks = checkpoint.save(
            _step(ranks, weighted_edges, damping)
            .observe(observation, not_converged.alias("unsettled"))
            .drop("moved")
        )
        if not observation.get["unsettled"]:
            break
    return ranks.groupBy("host").agg(
        (expr("sum(IF(forwards, rank, 0))") / (1 - damping)).alias("trust"),
        (expr("sum(IF(forwards, 0, rank))") / (1 - damping)).alias("distrust"),
    )
