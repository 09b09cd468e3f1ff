"""SparkSession setup for running jobs locally. On a cluster, supply your own session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local session for ``cores`` with the Spark UI off; ``settings`` take precedence."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site of every column expression slows planning severalfold.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("armlog")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()
