"""Weighted PageRank.

Dangling nodes distribute their rank uniformly, as teleportation does, so the ranks are proportional
to the solution of `score = 1 + damping * (incoming contributions)`. Iterating this needs no global
sum per step and gives an error bound: if another step would change no score by more than e, each
score has a relative error of at most e.

Every few steps, the scores are replaced by the combination of those iterates that minimizes the
residual (reduced rank extrapolation; Sidi, 2008). This avoids most of the shuffles of plain power
iteration.
"""

import functools
import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from cratebook.scaling.hot_keys import HotKeys, find_hot_keys
from cratebook.scaling.joins import join_with_hot_keys, salted_join
from cratebook.scaling.workspace import materialize

_STEPS_PER_PASS = 10


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return each `node` with its `rank`, within a relative error of `tolerance`. Ranks sum to 1.

    `nodes` must contain every node exactly once, and `edges` must have a positive `weight`.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"Damping must be at least 0 and below 1, got {damping}")
    transitions = materialize(_build_transitions(nodes, edges, damping))
    hot_keys = find_hot_keys(transitions, ["src"])
    scores = transitions.where("is_loop").select(
        col("src").alias("node"), lit(1.0).alias("score")
    )
    max_residual = float("inf")
    # Normalizing the scores to sum to 1 can double their error.
    while max_residual > tolerance / (2 + tolerance):
        steps = materialize(_run_power_iterations(transitions, scores, hot_keys))
        score, max_residual = _extrapolate_scores(steps)
        scores = steps.select("node", score.alias("score"))
    total = scores.agg(F.sum("score")).scalar()
    return scores.select("node", (col("score") / total).alias("rank"))


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Build damped `src` to `dst` transition weights, plus a zero-weight self-loop per node."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("given"))
    share = damping * col("weight") / col("given")
    transitions = salted_join(edges, out_weights, "src").select(
        "src", "dst", share, lit(False)
    )
    self_loops = nodes.select("node", "node", lit(0.0), lit(True))
    return transitions.union(self_loops).toDF("src", "dst", "share", "is_loop")


def _run_power_iterations(
    transitions: DataFrame, scores: DataFrame, hot_keys: HotKeys | None
) -> DataFrame:
    """Return each node's scores as `step_0` to `step_n`, joining only the latest to the edges."""
    steps = [scores]
    score = (1 + F.sum(col("share") * col("score"))).alias("score")
    for _ in range(_STEPS_PER_PASS):
        contributions = join_with_hot_keys(
            transitions, steps[-1].toDF("src", "score"), ["src"], hot_keys
        )
        steps.append(
            materialize(contributions.groupBy(col("dst").alias("node")).agg(score))
        )
    indexed_steps = [
        step.withColumn("step", lit(index)) for index, step in enumerate(steps)
    ]
    columns = [
        F.max(when(col("step") == index, col("score"))).alias(f"step_{index}")
        for index in range(len(steps))
    ]
    return (
        functools.reduce(DataFrame.union, indexed_steps).groupBy("node").agg(*columns)
    )


def _extrapolate_scores(steps: DataFrame) -> tuple[Column, float]:
    """Return the next score expression and its maximum absolute residual.

    The extrapolated scores are used only if their L1 residual is lower than the last step's. Power
    iteration always reduces that norm, so extrapolation cannot prevent convergence.
    """
    scores = [col(name) for name in steps.columns[1:]]
    residuals = [curr - prev for prev, curr in itertools.pairwise(scores)]
    weights = _least_residual_weights(steps, residuals)

    def weighted_sum(columns: list[Column]) -> Column:
        return sum(weight * column for weight, column in zip(weights, columns))

    candidates = [
        (scores[-1], F.abs(residuals[-1])),
        (weighted_sum(scores[1:]), F.abs(weighted_sum(residuals))),
    ]
    norms = steps.agg(
        *[struct(F.sum(residual), F.max(residual)) for _, residual in candidates]
    ).first()
    best = min(range(len(candidates)), key=lambda index: norms[index][0] or 0.0)
    return candidates[best][0], norms[best][1] or 0.0


def _least_residual_weights(steps: DataFrame, residuals: list[Column]) -> list[float]:
    """Solve for weights that sum to 1 and minimize the squared L2 norm of the combined residual."""
    pairs = list(itertools.combinations_with_replacement(range(len(residuals)), 2))
    products = steps.agg(
        *[F.sum(residuals[i] * residuals[j]) for i, j in pairs]
    ).first()
    gram = np.zeros((len(residuals), len(residuals)))
    for (i, j), product in zip(pairs, products):
        gram[i, j] = gram[j, i] = product or 0.0
    ridge = 1e-14 * (gram.trace() or 1.0) * np.eye(len(residuals))
    weights = np.linalg.solve(gram + ridge, np.ones(len(residuals)))
    return (weights / weights.sum()).tolist()
