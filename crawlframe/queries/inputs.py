"""Input loaders shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from crawlframe.operators.robots import USER_AGENT, build_host_policies
from crawlframe.plans.web import BucketedWeb, CapturedWeb
from crawlframe.sources.tables import read_table, read_tables


def policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-host crawl policies from the `robots_files` table."""
    return build_host_policies(read_table(spark, data_dir, "robots_files"))


def load_captured_web(
    spark: SparkSession, data_dir: str, user_agent: str = USER_AGENT
) -> CapturedWeb:
    """Create a replay backend from the `responses` and `robots_files` tables."""
    return CapturedWeb(
        *read_tables(spark, data_dir, "responses", "robots_files"), user_agent
    )


def load_bucketed_web(
    spark: SparkSession, data_dir: str, state_folder: str | None
) -> BucketedWeb:
    """Like `load_captured_web`, but for multi-batch jobs: responses are bucketed once and stored with the crawl state."""
    responses, robots_files = read_tables(spark, data_dir, "responses", "robots_files")
    return BucketedWeb(
        responses, robots_files, state_folder and f"{state_folder}/captures"
    )
