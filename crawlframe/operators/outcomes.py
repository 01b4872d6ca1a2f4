"""Classify the fetch outcome of each queued URL and derive its pages, claim checks and dead letters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, when

from crawlframe.functions import urls
from crawlframe.operators.attempts import UNCAPTURED_STATUS, settle_attempts

# Dead-letter reasons defined by the queue's wire format.
BAD_STATUS_REASON = "non-200 status code: "
NIL_BODY_REASON = "Nil Body Response"
STORE_FAILED_REASON = "Storage Upload Failed"

OUTCOME_DETAILS = ("outcome", "status_code", "n_attempts", "reason", "store_key")

_IS_FAILURE = "outcome IN ('fetch_failed', 'read_error', 'nil_body', 'store_failed')"


def get_final_responses(responses: DataFrame, bodies: bool) -> DataFrame:
    """Return the final attempt per URL with `has_body`. If `bodies` is set, include `body` for successful responses."""
    attempts = responses.withColumns(
        {
            "has_body": col("body").isNotNull(),
            "body": expr("if(status_code = 200 AND error IS NULL, body, NULL)"),
        }
    )
    return settle_attempts(
        attempts, keep=["has_body", "body"] if bodies else ["has_body"]
    )


def classify_outcomes(checked_urls: DataFrame, responses: DataFrame) -> DataFrame:
    """Assign an `outcome` to each distinct URL from `apply_robots`, with its dead-letter `reason` or `store_key`."""
    masked_body = (
        {"body": expr("if(outcome = 'fetched', body, NULL)")}
        if "body" in responses.columns
        else {}
    )
    return (
        checked_urls.join(responses, "url", "left")
        .withColumns(
            {
                "outcome": expr("""CASE
                WHEN host IS NULL THEN 'invalid_url'
                WHEN NOT allowed THEN 'robots_blocked'
                WHEN NOT succeeded <=> true THEN 'fetch_failed'
                WHEN error IS NOT NULL THEN 'read_error'
                WHEN NOT has_body THEN 'nil_body'
                ELSE 'fetched' END"""),
                "status_code": expr(
                    f"if(allowed, if(succeeded IS NULL, {UNCAPTURED_STATUS}, status_code), NULL)"
                ),
                "n_attempts": expr("if(allowed, coalesce(n_attempts, 1), 0)"),
            }
        )
        .withColumns(
            {
                "reason": expr(f"""CASE outcome
                WHEN 'fetch_failed' THEN coalesce(concat('{BAD_STATUS_REASON}', string(status_code)), error)
                WHEN 'read_error' THEN error
                WHEN 'nil_body' THEN '{NIL_BODY_REASON}' END"""),
                "store_key": when(expr("outcome = 'fetched'"), urls.storage_key("url")),
                "finished_at": current_timestamp(),
                **masked_body,
            }
        )
        .drop("allowed", "rule_line", "delay_ms", "succeeded", "error", "has_body")
    )


def build_page_writes(fetch_results: DataFrame) -> DataFrame:
    """Build one archive write per fetched row, containing the unmodified body of the final response."""
    fetched = fetch_results.where("outcome = 'fetched'")
    return fetched.selectExpr(
        "response_id AS put_id", "store_key", "url", "finished_at AS saved_at", "body"
    )


def claim_checks(outcomes: DataFrame) -> DataFrame:
    """Build one storage reference per fetched row. The parser queue carries only these references, not bodies."""
    return outcomes.where("outcome = 'fetched'").selectExpr(
        "url", "store_key", "depth", "finished_at AS saved_at"
    )


def dead_letters(outcomes: DataFrame) -> DataFrame:
    """Build one dead letter per failed row. `letter_no` increases with each failure of the same URL."""
    return outcomes.where(_IS_FAILURE).selectExpr(
        "unix_micros(finished_at) AS letter_no",
        "url",
        "depth",
        "reason",
        "finished_at AS recorded_at",
    )


def compute_fetch_counters(outcomes: DataFrame) -> DataFrame:
    """Count fetched, failed, blocked and invalid URLs as `(counter, value, counted_at)` rows."""
    return outcomes.selectExpr(
        "count_if(outcome = 'fetched') AS fetched",
        f"count_if({_IS_FAILURE}) AS failed",
        "count_if(outcome = 'robots_blocked') AS blocked",
        "count_if(outcome = 'invalid_url') AS invalid",
        "current_timestamp() AS counted_at",
    ).unpivot("counted_at", None, "counter", "value")


def build_fetch_tables(
    fetch_results: DataFrame, outcomes: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the output tables of a fetch step, keyed by name, from materialized outcomes that include bodies.

    When several queue items share one fetch, `outcomes` has a row for each item.
    """
    outcomes = fetch_results if outcomes is None else outcomes
    return {
        "outcomes": outcomes,
        "pages": build_page_writes(fetch_results),
        "claim_checks": claim_checks(outcomes),
        "dead_letters": dead_letters(outcomes),
        "counts": compute_fetch_counters(outcomes),
    }
