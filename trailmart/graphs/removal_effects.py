"""Markov attribution: credit each source by the drop in conversion probability on its removal."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnull,
    lit,
    pmod,
    stack,
    substr,
    try_divide,
    when,
)

from trailmart.functions.aggregates import total
from trailmart.operators.graph import STEPS_PER_JOB, DirectedGraph
from trailmart.operators.groups import Groups, with_group_share
from trailmart.operators.measures import lead_value, row_position, running_sum
from trailmart.reports.attribution import session_touches
from trailmart.rules import SiteRules
from trailmart.runtime import materialize

# Markov chain states. Source states are prefixed so that they cannot collide with these names.
START, WON, LOST = "start", "won", "lost"
_SOURCE_PREFIX = "source:"

_EFFECT_TOLERANCE = 1e-9
_CONVERGENCE_TOLERANCE = 1e-10


def markov_attribution(
    events: DataFrame,
    rules: SiteRules,
    sources_per_batch: int = 256,
    max_steps: int = 4_000,
) -> DataFrame:
    """Return each source's `removal_effect` and `credit`, its proportional share of conversions.

    Journeys are first aggregated into transition counts. Removing a source drops the journeys that
    reach it and then convert. Both probabilities are computed iteratively on the cluster, one batch
    of sources at a time, so that there are only about `sources_per_batch` rows per state.

    Raises:
        ArithmeticError: if the probabilities have not converged after `max_steps` iterations.
    """
    # Drop self-loops: a repeated source lengthens a journey without changing its outcome.
    counts_df = journey_transitions(events, rules).filter("node != target")
    transitions_df = materialize(
        with_group_share(counts_df, ["node"], "moves", "share")
    )
    state_count, conversion_count = transitions_df.agg(
        count_distinct("node"), total(when(col("target") == WON, col("moves")))
    ).first()

    if conversion_count == 0:
        effects_df = transitions_df.select("node", lit(0.0).alias("effect")).distinct()
    else:
        effects_df = _compute_removal_effects(
            transitions_df, math.ceil(state_count / sources_per_batch), max_steps
        )

    effect = when(col("effect") >= _EFFECT_TOLERANCE, col("effect")).otherwise(0.0)
    sources_df = effects_df.filter(col("node") != START).select(
        substr("node", lit(len(_SOURCE_PREFIX) + 1)).alias("source"),
        effect.alias("removal_effect"),
    )
    share = try_divide(
        "removal_effect", sources_df.agg(F.sum("removal_effect")).scalar()
    )
    return sources_df.withColumn("credit", coalesce(share * conversion_count, lit(0.0)))


def journey_transitions(events: DataFrame, rules: SiteRules) -> DataFrame:
    """Count transitions (`moves`) from `node` to `target`, up to each client's first conversion."""
    touches_df = session_touches(events, rules).withColumn(
        "state", concat(lit(_SOURCE_PREFIX), "source")
    )
    converted = col("converted")
    journeys = Groups.of(materialize(touches_df), "client_id").with_sequence(
        ["session_id"],
        number=row_position(),
        conversions=running_sum(converted.cast("int")),
        next_state=lead_value("state"),
    )
    target = when(converted, WON).otherwise(coalesce("next_state", lit(LOST)))
    start_state = when(col("number") == 1, START)
    return (
        journeys.rows()
        .filter(col("conversions") == converted.cast("int"))
        .select(
            stack(lit(2), "state", target, start_state, "state").alias("node", "target")
        )
        .filter("node IS NOT NULL")
        .groupBy("node", "target")
        .agg(count("*").alias("moves"))
    )


def _compute_removal_effects(
    transitions_df: DataFrame, num_batches: int, max_steps: int
) -> DataFrame:
    edges_df = transitions_df.filter(col("target") != LOST)
    reversed_graph = DirectedGraph(
        edges_df.selectExpr("target AS node", "node AS target", "share")
    )
    # START has no incoming transitions, so WON replaces it in the set of goal states.
    goals_df = transitions_df.select("node").distinct().replace(START, WON)
    is_conversion_goal = col("goal") == WON
    is_start = col("node") == START

    def compute_batch(batch_id: int) -> DataFrame:
        batch_df = materialize(
            goals_df.filter(pmod(F.hash("node"), lit(num_batches)) == batch_id)
        )
        return _compute_hitting_probabilities(
            batch_df, reversed_graph, max_steps
        ).filter(is_conversion_goal | is_start)

    probs_df = reduce(DataFrame.union, map(compute_batch, range(num_batches)))
    conversion_probs_df = probs_df.filter(is_conversion_goal).select(
        "node", col("chance").alias("wins")
    )
    reach_probs_df = probs_df.filter(is_start & ~is_conversion_goal).selectExpr(
        "goal AS node", "chance AS reached"
    )
    baseline_prob = conversion_probs_df.filter(is_start).select("wins").scalar()
    effect = col("reached") * col("wins") / baseline_prob
    return reach_probs_df.join(conversion_probs_df, "node", "left").withColumn(
        "effect", effect
    )


def _compute_hitting_probabilities(
    goals_df: DataFrame, reversed_graph: DirectedGraph, max_steps: int
) -> DataFrame:
    """Return the probability (`chance`) of reaching each `goal` from each `node`, if non-zero."""
    boundary_df = goals_df.selectExpr("node AS goal", "node", "1D AS chance")
    probs_df = boundary_df
    for _ in range(0, max_steps, STEPS_PER_JOB):
        previous_df = probs_df.withColumnRenamed("chance", "before")
        for _ in range(STEPS_PER_JOB):
            propagated_df = reversed_graph.follow(probs_df).filter("node != goal")
            contributions_df = propagated_df.selectExpr(
                "goal", "node", "chance * share AS chance"
            ).union(boundary_df)
            probs_df = contributions_df.groupBy("goal", "node").agg(
                F.sum("chance").alias("chance")
            )
        probs_df = materialize(probs_df)
        has_increased = isnull("before") | (
            col("chance") > col("before") * (1 + _CONVERGENCE_TOLERANCE)
        )
        if (
            probs_df.join(previous_df, ["goal", "node"], "left")
            .filter(has_increased)
            .isEmpty()
        ):
            return probs_df
    raise ArithmeticError(f"the chain has not settled after {max_steps} steps")
