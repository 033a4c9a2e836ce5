"""Size estimation for choosing between a cheap plan for small data and a scalable one for large data."""

from pyspark.sql import DataFrame


def is_broadcastable(df: DataFrame) -> bool:
    """Whether a frame is within ``spark.sql.autoBroadcastJoinThreshold``, without running it.

    Spark takes a join to be as large as the product of its sides. Lookups and aggregates never
    add rows, so for frames made of those, the total size of the inputs is a second bound and often
    the tighter one. An input of unknown size counts as unbounded.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    plan = df._jdf.queryExecution().optimizedPlan()
    if plan.stats().sizeInBytes() <= threshold:
        return True
    leaves = plan.collectLeaves()
    return (
        sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
        <= threshold
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
