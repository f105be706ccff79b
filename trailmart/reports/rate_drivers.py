"""Mix/rate decomposition of the change in sign-up rate between two periods."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, try_divide

from trailmart.functions.aggregates import earliest_value, any_true
from trailmart.functions.times import to_micros
from trailmart.operators.flatten import SESSION_KEYS, session_events
from trailmart.rules import SiteRules
from trailmart.runtime import materialize

# Maps each dimension to the attribute used to segment sessions.
DIMENSIONS = {
    "source": "session_source",
    "medium": "session_medium",
    "campaign_name": "session_campaign",
    "platform": "platform",
    "operating_system": "operating_system",
}


def signup_rate_drivers(
    events: DataFrame, rules: SiteRules, cutoff: datetime
) -> DataFrame:
    """Decompose the change in sign-up rate at `cutoff` across the segments of each dimension.

    A segment's `mix_effect` comes from the change in its share of sessions, and its `rate_effect`
    from the change in its own sign-up rate. Within a dimension, the effects sum to the total
    change. A segment that is absent from one period has only a mix effect; if an entire period is
    empty, the effects are null.
    """
    sessions = (
        session_events(events, *DIMENSIONS.values())
        .groupBy(*SESSION_KEYS)
        .agg(
            (F.min("event_timestamp") < to_micros(cutoff)).alias("is_before"),
            any_true(rules.is_signup()).alias("converted"),
            *(
                earliest_value(attribute).alias(name)
                for name, attribute in DIMENSIONS.items()
            ),
        )
    )
    periods = {"before": col("is_before"), "after": ~col("is_before")}
    segments = materialize(
        sessions.unpivot(
            ["is_before", "converted"], list(DIMENSIONS), "dimension", "segment"
        )
        .groupBy("dimension", "segment")
        .agg(
            *(
                count_if(in_period).alias(f"sessions_{name}")
                for name, in_period in periods.items()
            ),
            *(
                count_if(in_period & col("converted")).alias(f"converted_{name}")
                for name, in_period in periods.items()
            ),
        )
    )
    # One row per dimension, so the totals are small enough to broadcast.
    totals = segments.groupBy("dimension").agg(
        *(F.sum(f"sessions_{p}").alias(p) for p in periods)
    )
    share_before, share_after = (try_divide(f"sessions_{p}", p) for p in periods)
    segment_rates = [try_divide(f"converted_{p}", f"sessions_{p}") for p in periods]
    rate_before = coalesce(*segment_rates)
    rate_after = coalesce(*reversed(segment_rates))
    return segments.join(broadcast(totals), "dimension").select(
        *segments.columns,
        ((share_after - share_before) * (rate_before + rate_after) / 2).alias(
            "mix_effect"
        ),
        ((rate_after - rate_before) * (share_before + share_after) / 2).alias(
            "rate_effect"
        ),
    )
