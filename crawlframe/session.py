"""Spark session setup with the settings that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on hosts and URLs rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A speculative copy of a fetch task would send every request twice.
    "spark.speculation": "false",
    # The default batch of 4096 rows can hold a gigabyte of page bodies per task.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Iterative jobs rebuild the same plans repeatedly, so cache their generated code and skip call site capture.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Plan descriptions are regenerated after every stage, only for listeners, and are long for HTML parsing plans.
    "spark.sql.ui.explainMode": "simple",
    # No job adds artifacts. With isolation, each stream would recompile its code and start new Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every sort and hash table first zeroes a full memory page, up to 64 MB by default. 4 MB allows 32 GB per task.
    "spark.buffer.pageSize": "4m",
}


def build_session(
    app_name: str = "crawlframe", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and `spark.checkpoint.dir` are left to the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
