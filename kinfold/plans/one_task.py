"""Single-task execution for plans whose inputs are known to be small, as in the last iterations of a loop.

Adaptive query execution re-plans such a query after every shuffle and broadcast, which takes far longer than the
query itself. Configuration is shared by all threads of a session, so these plans run in a dedicated session.
"""

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

_SINGLE_TASK_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxSinglePartitionBytes": str(2**63 - 1),
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
}

_sessions: dict[SparkContext, SparkSession] = {}


def to_single_task_session(df: DataFrame) -> DataFrame:
    """Rebind `df` to the application's single-task session, creating the session on first use."""
    context = df.sparkSession.sparkContext
    if context not in _sessions:
        session = df.sparkSession.newSession()
        for key, value in _SINGLE_TASK_SETTINGS.items():
            session.conf.set(key, value)
        _sessions[context] = session
    return rebind_to_session(df, _sessions[context])


def rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind `df` to another session of the same application, preserving resolved names, types and time zones."""
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.queryExecution().analyzed()),
        spark,
    )
