"""DataFrame helpers for adding result columns to documents while preserving their other columns."""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

from crawlframe.operators.skew import skew_join

#: Composite key that orders documents by id, nulls last. Rows with the same id and text are the same document.
DOCUMENT_KEY = {
    "doc_rank": f"coalesce(bigint(doc_id), {2**63 - 1}L)",
    "text_hash": "xxhash64(text)",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns, `doc_id` and `text`."""
    return docs.selectExpr(
        *(f"{expr} AS {name}" for name, expr in DOCUMENT_KEY.items()), "doc_id", "text"
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it once regardless of downstream filters."""
    fields = inline(array(struct_col))
    return rows.select(
        *map(_quote_identifier, _other_columns(rows, rows.select(fields).columns)),
        fields,
    )


def join_on_expressions(
    rows: DataFrame, results: DataFrame, how: str = "left", /, **keys: str
) -> DataFrame:
    """Join `results` and add its non-key columns. `keys` maps its join keys to SQL expressions over `rows`."""
    packed = rows.select(
        struct("*").alias("row"),
        *(F.expr(expr).alias(name) for name, expr in keys.items()),
    )
    joined = skew_join(packed, results, list(keys), how)
    added_cols = [name for name in joined.columns if name not in packed.columns]
    return joined.select(
        *(col("row")[name].alias(name) for name in _other_columns(rows, added_cols)),
        *added_cols,
    )


def apply_to_columns(
    rows: DataFrame,
    columns: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` to filter rows or update `columns`. Columns it adds are dropped and overwrite nothing."""
    other_cols = _other_columns(rows, columns)
    result = transform(
        rows.select(
            *columns, struct(*map(_quote_identifier, other_cols)).alias("others")
        )
    )
    return result.select(
        *(
            col("others")[name].alias(name) if name in other_cols else name
            for name in rows.columns
        )
    )


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable eager cleanup of shuffle files after each table write within the context."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _other_columns(rows: DataFrame, excluded: Collection[str]) -> list[str]:
    return [name for name in rows.columns if name.lower() not in excluded]


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
