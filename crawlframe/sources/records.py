"""Read and write the three crawl queues as JSON lines, the crawler services' interchange format."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from crawlframe.functions.sql import evaluate_once, let, quote
from crawlframe.functions.times import format_rfc3339
from crawlframe.sources.scratch import materialize
from crawlframe.sources.store import Store


class _QueueLayout(NamedTuple):
    """A queue's JSON schema and the mapping from output columns to JSON fields."""

    schema: str
    url: str
    depth: str
    store_key: str | None = None
    reason: str | None = None
    recorded_at: str | None = None


# The wire format of each queue. Field names match those used by the services.
_TARGET_SCHEMA = "ID string, URL string, Depth int"
_QUEUE_LAYOUTS = {
    "frontier": _QueueLayout(_TARGET_SCHEMA, url="URL", depth="Depth"),
    "parser_queue": _QueueLayout(
        "url string, s3_key string, depth int, saved_at string",
        url="url",
        depth="depth",
        store_key="s3_key",
        recorded_at="saved_at",
    ),
    "dlq": _QueueLayout(
        f"target struct<{_TARGET_SCHEMA}>, error string, time string",
        url="target.URL",
        depth="target.Depth",
        reason="error",
        recorded_at="time",
    ),
}

_VALUE_COLUMNS = ["url", "depth", "store_key", "reason", "recorded_at"]
_IMPORT_SCHEMAS = {
    "frontier": "line_id bigint, url string, depth int",
    "parser_queue": "line_id bigint, url string, depth int, store_key string, recorded_at timestamp",
    "dlq": "line_id bigint, url string, depth int, reason string, recorded_at timestamp",
    "quarantine": "line_id bigint, queue_name string, payload string",
}

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'bad')"
_RFC_3339 = quote(
    r"\A(\d{4}-\d\d-\d\d)[Tt]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:(?<=\.\d{6})\d*)?"
    r"(?:[Zz]|([+-](?:[01]\d|2[0-3]):[0-5]\d))\z"
)


def read_dump_files(
    spark: SparkSession, paths: Mapping[str, str | list[str]]
) -> DataFrame:
    """Read JSON-lines files, keyed by queue name, into a DataFrame of `(line_id, queue_name, payload)`.

    `line_id` is unique and increases with line order within each file.
    """
    queue_dfs = (
        spark.read.text(path).select(
            lit(queue).alias("queue_name"), col("value").alias("payload")
        )
        for queue, path in paths.items()
    )
    return reduce(DataFrame.union, queue_dfs).select(
        monotonically_increasing_id().alias("line_id"), "*"
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse rows of `(queue_name, payload)`, adding `is_bad` and the typed value columns.

    A valid line is a single strict JSON object from a known queue, with a string URL and an integer or missing
    depth. Optional fields of the wrong type and non-RFC 3339 timestamps become null without invalidating the line.
    """
    when_clauses = " ".join(
        f"WHEN '{queue}' THEN {_record(layout)}"
        for queue, layout in _QUEUE_LAYOUTS.items()
    )
    parsed = evaluate_once(lines, record=expr(f"CASE queue_name {when_clauses} END"))
    is_bad = "record.url IS NULL OR record.depth IS NULL"
    value_exprs = (
        f"if({is_bad}, NULL, record.{name}) AS {name}" for name in _VALUE_COLUMNS
    )
    return parsed.selectExpr(*lines.columns, f"{is_bad} AS is_bad", *value_exprs)


def parse_dead_letters(lines: DataFrame) -> DataFrame:
    """Return a dump's valid dead-letter records as `(letter_no, url, depth, reason, recorded_at)`."""
    dead_letters = parse_records(lines.where("queue_name = 'dlq'")).where("NOT is_bad")
    return dead_letters.selectExpr(
        "line_id AS letter_no", "url", "depth", "reason", "recorded_at"
    )


class ImportedRecords(Store):
    """A store with one typed table per queue and a `quarantine` table of invalid lines with their raw payloads."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder, _IMPORT_SCHEMAS)

    def load(self, lines: DataFrame) -> DataFrame:
        """Overwrite the tables with the contents of a dump and return all parsed lines, including invalid ones."""
        records = materialize(parse_records(lines))
        valid_by_queue = {
            queue: records.where(f"queue_name = '{queue}' AND NOT is_bad")
            for queue in _QUEUE_LAYOUTS
        }
        self.commit(replace={**valid_by_queue, "quarantine": records.where("is_bad")})
        return records.drop("payload")


class ExportedRecords(Store):
    """A store with one folder of JSON-lines files per queue. Each export replaces the previous one."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(
            spark,
            folder,
            {queue: layout.schema for queue, layout in _QUEUE_LAYOUTS.items()},
            "json",
        )

    def export(
        self, frontier: DataFrame, claim_checks: DataFrame, dead_letters: DataFrame
    ) -> None:
        target_exprs = ["url AS ID", "url AS URL", "depth AS Depth"]
        self.commit(
            replace={
                "frontier": frontier.selectExpr(*target_exprs),
                "parser_queue": claim_checks.selectExpr(
                    "url", "store_key AS s3_key", "depth", "'' AS saved_at"
                ),
                "dlq": dead_letters.selectExpr(
                    f"struct({', '.join(target_exprs)}) AS target",
                    "coalesce(reason, '') AS error",
                    f"coalesce({format_rfc3339('recorded_at')}, '') AS time",
                ),
            }
        )

    def lines(self) -> DataFrame:
        """Read the current export back as raw JSON lines."""
        return read_dump_files(
            self.spark, {queue: self.paths(queue) for queue in _QUEUE_LAYOUTS}
        )


def _record(layout: _QueueLayout) -> str:
    """Build SQL for a struct of `_VALUE_COLUMNS`. Missing or mistyped values are null, but a missing depth is 0."""
    depth_sql = f"_object.{layout.depth}"
    struct_sql = f"""struct(
        {_string_field_sql(layout.url)} AS url,
        CASE coalesce(schema_of_variant({depth_sql}), 'VOID')
            WHEN 'VOID' THEN 0 WHEN 'BIGINT' THEN try_cast({depth_sql} AS int) END AS depth,
        {_string_field_sql(layout.store_key)} AS store_key,
        {_string_field_sql(layout.reason)} AS reason,
        {let('_time', _string_field_sql(layout.recorded_at), _parse_timestamp_sql('_time'))} AS recorded_at)"""
    return let("_object", _parse_strict_json_sql(layout.schema), struct_sql)


def _parse_strict_json_sql(schema: str) -> str:
    """Build SQL that parses `payload` into variant fields, since typed fields would not distinguish `"3"` from `3`.

    Spark ignores trailing content after the first JSON value. To reject it, the line must parse both as the
    only element of an array and as the value of an object field.
    """
    variant_schema = schema.replace(" string", " variant").replace(" int", " variant")
    parse_sql = f"""from_json(concat('{{"value":', payload, '}}'), 'value struct<{variant_schema}>, bad string', {_STRICT_JSON_OPTIONS})"""
    is_single_value = (
        "_parsed.bad IS NULL AND json_array_length(concat('[', payload, ']')) = 1"
    )
    return let("_parsed", parse_sql, f"if({is_single_value}, _parsed.value, NULL)")


def _string_field_sql(field: str | None) -> str:
    if field is None:
        return "string(NULL)"
    return f"if(schema_of_variant(_object.{field}) = 'STRING', string(_object.{field}), NULL)"


def _parse_timestamp_sql(text_sql: str) -> str:
    """Build SQL that parses an RFC 3339 timestamp. The offset is applied manually, as Spark caps it at 18 hours."""
    date_sql, time_sql, offset_sql = (
        f"regexp_extract({text_sql}, {_RFC_3339}, {group})" for group in (1, 2, 3)
    )
    return f"""try_cast(concat({date_sql}, 'T', {time_sql}, 'Z') AS timestamp)
        - coalesce(try_cast({offset_sql} AS INTERVAL HOUR TO MINUTE), INTERVAL '0' MINUTE)"""
