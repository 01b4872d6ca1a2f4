"""Helpers for composing Spark SQL expressions.

Large expressions in this package are written as SQL strings, which take a single JVM call, whereas building the
same expression tree from `Column` objects takes hundreds.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def quote(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def ascii_lower(text: str) -> str:
    """Build SQL that lowercases ASCII letters only."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns like `withColumns`, for expensive expressions used in downstream filters or joins.

    Catalyst inlines a projected expression into every filter that it pushes below the projection. Producing the
    columns with a generator blocks that predicate pushdown, so each expression is evaluated once per row.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns), inline(array(values))
    )
