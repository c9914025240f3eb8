"""Spark session configuration tuned for these jobs. None of the settings affect results."""

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Prevent long-running streams from accumulating checkpoints of completed micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches and iterations repeat the same plans, so cache generated code and reduce plan-building overhead.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied unless set in the cluster configuration. Per-ride state outgrows the heap; RocksDB keeps it on disk and
# uploads only the changes.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding the module defaults."""
    spark = (
        SparkSession.builder.appName("hailgrid")
        .config(map=STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark
