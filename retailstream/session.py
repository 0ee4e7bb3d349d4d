"""Spark session configuration that the jobs depend on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

KEYS_PER_SCAN = 512

DEFAULT_SPARK_CONF = {
    # Split skewed join partitions even if that adds a shuffle for a downstream aggregate or window.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows sharing a key compress so well that the default skew thresholds would leave tens of millions in one task.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Let AQE coalesce cached micro-batches; otherwise each would write one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM does not JIT-compile larger methods, which whole-stage codegen can produce for wide records.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Push down each lookup key so Parquet can skip pages whose min/max range contains none of the keys.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(KEYS_PER_SCAN),
    # Don't treat a message with duplicate JSON keys as malformed; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

DEDICATED_SESSION_CONF = {
    "spark.ui.enabled": "false",
    # Every micro-batch reruns the same plans. Share compiled code across streams and keep plan descriptions short.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``DEFAULT_SPARK_CONF`` to the session without overriding values that are already set."""
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def session_builder(app_name: str = "retailstream") -> SparkSession.Builder:
    """Return a builder for a dedicated session. Master, memory and parallelism are left to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=DEDICATED_SESSION_CONF)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@contextmanager
def settings_where_unset(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session without overriding values that are already set."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
