from pyspark.sql.functions import array, lit, repeat, struct

from trailmart.operators.joins import BROADCAST_BYTES_SETTING, broadcast_if_small


def test_broadcast_depends_on_byte_size_not_row_count(spark, no_broadcasts):
    def is_broadcast(width):
        text = repeat(lit("x"), width)
        right_df = spark.range(10).select(
            "id", struct(text).alias("nested"), array(text)
        )
        joined = spark.range(100).join(broadcast_if_small(right_df), "id")
        assert joined.count() == 10
        return (
            "BroadcastHashJoin"
            in joined._jdf.queryExecution().executedPlan().toString()
        )

    spark.conf.set(BROADCAST_BYTES_SETTING, "2000")
    assert is_broadcast(width=10)
    assert not is_broadcast(width=100)
