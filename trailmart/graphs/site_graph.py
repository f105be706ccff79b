"""Algorithms on the page transition graph. URLs contain ids, so the graph grows with traffic."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from trailmart.functions.aggregates import total
from trailmart.functions.urls import is_home_page
from trailmart.marts.page import PATH_SORT_COLUMNS
from trailmart.operators.graph import STEPS_PER_JOB, DirectedGraph
from trailmart.operators.groups import Groups, with_group_share
from trailmart.operators.measures import lead_value, running_sum
from trailmart.reports.navigation import build_page_transitions, group_views_by_session
from trailmart.rules import SiteRules
from trailmart.runtime import materialize


def build_page_edges(events: DataFrame) -> DataFrame:
    """Count the transitions (`moves`) from each page (`node`) to each other page (`target`).

    Every page also gets a zero-weight self-loop, which keeps it in the result of each iteration.
    """
    targets = array("page_path", nullif("next_path", "page_path"))
    return (
        build_page_transitions(events)
        .select(col("page_path").alias("node"), explode(targets).alias("target"))
        .filter("target IS NOT NULL")
        .groupBy("node", "target")
        .agg(count_if(col("node") != col("target")).alias("moves"))
    )


def page_importance(
    events: DataFrame, damping: float = 0.85, tolerance: float = 0.003
) -> DataFrame:
    """Compute each page's weighted PageRank and in-degree from the observed transitions.

    Iterates until the remaining relative error, which decays by `damping` per iteration, is at most
    `tolerance` for every page. The contribution of teleportation and dangling nodes is held fixed
    within a job and updated between jobs. This only rescales the solution and avoids a global
    aggregation in each iteration.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    graph = DirectedGraph(
        with_group_share(build_page_edges(events), ["node"], "moves", "share")
    )
    rank = col("rank")
    is_self_loop = col("moves") == 0
    incoming_rank = damping * total(rank * col("share"))
    node_stats = (
        F.max(when(is_self_loop, rank)).alias("former_rank"),
        bool_or(is_self_loop & isnull("share")).alias("is_dead_end"),
        count_if(~is_self_loop).alias("inlink_cnt"),
    )

    ranks_df = graph.rows.filter(is_self_loop).select("node", lit(1.0).alias("rank"))
    teleport = 1 - damping
    while True:
        new_rank = (teleport + incoming_rank).alias("rank")
        ranks_df = graph.walk(ranks_df, STEPS_PER_JOB - 1, new_rank)
        ranks_df = materialize(graph.walk(ranks_df, 1, new_rank, *node_stats))
        total_rank, teleport, max_change = ranks_df.agg(
            total(rank),
            avg(when(col("is_dead_end"), rank).otherwise((1 - damping) * rank)),
            F.max(F.abs(rank - col("former_rank")) / rank),
        ).first()
        if max_change is None or max_change / (1 - damping) <= tolerance:
            importance = (rank / total_rank).alias("importance")
            return ranks_df.select(
                col("node").alias("page_path"), importance, "inlink_cnt"
            )


def click_depth(events: DataFrame) -> DataFrame:
    """Return each page's shortest observed click distance from a home page, and its predecessor.

    Runs a breadth-first search that expands several levels per job. Each job prunes the edges into
    the pages it has visited, so the long tail of deep pages is searched in a small graph.
    """
    edges_df = materialize(build_page_edges(events)).withColumn("origin", col("node"))
    is_self_loop = col("moves") == 0
    pages_df = edges_df.filter(is_self_loop).select("node")
    initial_route = struct(
        lit(0).alias("click_depth"), lit(None).cast("string").alias("via_path")
    )
    extended_route = struct(
        (col("route.click_depth") + 1).alias("click_depth"),
        col("origin").alias("via_path"),
    )
    shortest_route = F.min(
        when(is_self_loop, col("route")).otherwise(extended_route)
    ).alias("route")

    visited_df = frontier_df = pages_df.filter(is_home_page("node")).withColumn(
        "route", initial_route
    )
    remaining_edges_df = edges_df.filter(~is_home_page("target"))
    for depth in count(STEPS_PER_JOB, STEPS_PER_JOB):
        graph = DirectedGraph(remaining_edges_df)
        reached_df = materialize(graph.walk(frontier_df, STEPS_PER_JOB, shortest_route))
        visited_df = visited_df.union(reached_df)
        frontier_df = reached_df.filter(col("route.click_depth") == depth)
        if frontier_df.isEmpty():
            break
        remaining_edges_df = graph.rows.join(
            reached_df.selectExpr("node AS target"), "target", "left_anti"
        )
    return pages_df.join(visited_df, "node", "left").select(
        col("node").alias("page_path"), "route.*"
    )


def page_signup_probability(
    events: DataFrame, rules: SiteRules, max_steps: int = 15
) -> DataFrame:
    """Return each page's probability of reaching a sign-up within `max_steps` more page views.

    Sessions, truncated at their first sign-up, define a Markov chain over the pages. Probabilities
    are propagated backwards through the chain, one transition per iteration.
    """
    counts_df = materialize(_count_transitions_before_signup(events, rules))
    page_groups = Groups.of(counts_df, "page_path").with_totals(
        move_cnt=F.sum("moves"), page_wins=F.sum("wins")
    )
    reversed_graph = DirectedGraph(
        page_groups.rows().select(
            col("next_path").alias("node"),
            col("page_path").alias("target"),
            (col("onward") / col("move_cnt")).alias("share"),
            (col("page_wins") / col("move_cnt")).alias("direct"),
            "move_cnt",
        )
    )
    signup_prob = (F.max("direct") + F.sum(col("share") * col("chance"))).alias(
        "chance"
    )
    pages_df = reversed_graph.rows.filter("node = target").select("node", "move_cnt")
    probs_df = pages_df.select("node", lit(0.0).alias("chance"))
    for step in range(0, max_steps, STEPS_PER_JOB):
        probs_df = materialize(
            reversed_graph.walk(
                probs_df, min(STEPS_PER_JOB, max_steps - step), signup_prob
            )
        )
    return pages_df.join(probs_df, "node").toDF(
        "page_path", "move_cnt", "signup_probability"
    )


def _count_transitions_before_signup(events: DataFrame, rules: SiteRules) -> DataFrame:
    """Count all (`moves`), non-terminal (`onward`) and sign-up (`wins`) transitions per page pair.

    Session exits and sign-ups are counted on the page's self-loop, which always exists.
    """
    is_signup = coalesce(rules.is_signup(), lit(False)).alias("is_signup")
    session_groups = group_views_by_session(
        events, "page_path", is_signup
    ).with_sequence(
        [*PATH_SORT_COLUMNS, "is_signup"],
        signups=running_sum(col("is_signup").cast("int")),
        after=lead_value(struct("page_path", "is_signup")),
    )
    edges_expr = """stack(
        2,
        if(NOT after.is_signup, after.page_path, page_path), true,
        page_path, false
    ) AS (next_path, is_move)"""
    is_transition = col("is_move")
    next_is_signup = col("after.is_signup")
    return (
        session_groups.rows()
        .filter("signups = 0")
        .selectExpr("page_path", "after", edges_expr)
        .groupBy("page_path", "next_path")
        .agg(
            count_if(is_transition).alias("moves"),
            count_if(is_transition & ~next_is_signup).alias("onward"),
            count_if(is_transition & next_is_signup).alias("wins"),
        )
    )
