"""Text corpus table schemas. Tables are stored as `<name>.parquet` in one directory, and all columns are nullable."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # `source` is the host or collection that a document came from.
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Evaluation items that must be excluded from training data.
    "benchmark": "item_id bigint, text string",
    # One row per conversation turn.
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    # Raw web pages.
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
