"""Deterministic client sampling, for testing marts cheaply on a subset of the data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, pmod, xxhash64

_NUM_HASH_BUCKETS = 2**32


def sample_clients(events: DataFrame, rate: float, seed: int = 0) -> DataFrame:
    """Return all events for a fraction `rate` of the clients, without a shuffle.

    Selection depends only on a hash of the client ID and the seed. It is consistent across runs
    and tables, and a lower rate selects a subset of the clients selected by a higher rate.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must lie between 0 and 1, got {rate}")
    bucket = pmod(xxhash64(lit(seed), "user_pseudo_id"), lit(_NUM_HASH_BUCKETS))
    return events.filter(
        isnotnull("user_pseudo_id") & (bucket < int(rate * _NUM_HASH_BUCKETS))
    )
