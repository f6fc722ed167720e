"""SparkSession setup with defaults tuned for the jobs. Results do not depend on these settings."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams run the same plans in every micro-batch. These settings enable codegen reuse and cut planning overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` under spark-submit, which sets it."""
    builder = SparkSession.builder.appName("deskbook").config(
        map=DEFAULT_SPARK_CONF | (settings or {})
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration as `spark` but none of its temporary views."""
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if new_session.conf.isModifiable(name) or name.startswith("spark.deskbook."):
            new_session.conf.set(name, value)
    return new_session
