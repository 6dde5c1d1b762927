"""Session settings the jobs are tuned for.

``configure`` applies them to an existing session; ``local_session`` builds
a local one for development and tests.  On a cluster, set
``spark.sql.shuffle.partitions`` so that one shuffle partition of the
report's tx_id exchange holds roughly 128-256 MB, and name a shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed ones,
    # and turn sort-merge joins into broadcasts when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Send times carry no zone; keep every conversion zone-free and explicit.
    "spark.sql.session.timeZone": "UTC",
    # Division by zero and invalid casts raise instead of yielding NULL.
    "spark.sql.ansi.enabled": "true",
    # Streaming state covers every send day (no watermark), so keep it off the
    # JVM heap in RocksDB, checkpointed with the query's progress.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "mailroll") -> SparkSession:
    """A local session for development: no web UI, AQE on, modest shuffle width."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.catalogImplementation", "in-memory")
    )
    for k, v in SETTINGS.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
