"""Jobs that requeue failed and lost URLs on the persisted queues."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from crawlframe.operators import events, recovery
from crawlframe.operators.frontier import unseen
from crawlframe.operators.skew import skew_join
from crawlframe.plans.state import CrawlState, union_tables, with_push_events
from crawlframe.sources.scratch import materialize


def replay_dead_letters(
    state: CrawlState, archive: DataFrame | None = None
) -> DataFrame:
    """Move URLs whose failure looks transient from the dead-letter queue to the frontier, and return them.

    `archive` identifies URLs that were eventually fetched; it defaults to the state's `pages` table.
    """
    dead_letters_df = state.read("dead_letters")
    writes_df = state.read("pages") if archive is None else archive
    replayed_df = materialize(
        recovery.find_replayable_urls(dead_letters_df, state.queued(), writes_df)
    )
    pop_events = {
        "queue_events": events.build_pop_events(
            skew_join(dead_letters_df, replayed_df.select("url"), "url", "left_semi"),
            "dlq",
        )
    }
    state.commit(
        append=union_tables(
            with_push_events(
                {"frontier": replayed_df.withColumn("origin", lit("replay"))}
            ),
            pop_events,
        ),
        replace={
            "dead_letters": skew_join(
                dead_letters_df, replayed_df.select("url"), "url", "left_anti"
            )
        },
    )
    return replayed_df


def requeue_lost(
    unfetched_df: DataFrame, unparsed_df: DataFrame, state: CrawlState
) -> DataFrame:
    """Enqueue the results of `recovery.find_unfetched_urls` and `recovery.find_unparsed_pages`, unless already queued.

    Returns `(url, action, depth, store_key)`, where `action` is `refetch` or `reparse`.
    """
    lost_df = materialize(
        unfetched_df.withColumn("action", lit("refetch")).unionByName(
            unparsed_df.withColumn("action", lit("reparse")), allowMissingColumns=True
        )
    )
    refetch_df = unseen(lost_df.where("action = 'refetch'"), state.queued())
    reparse_df = unseen(
        lost_df.where("action = 'reparse'"),
        state.read("parser_queue").select("url").distinct(),
    )
    state.commit(
        with_push_events(
            {
                "frontier": refetch_df.withColumn("origin", lit("recovery")),
                "parser_queue": reparse_df,
            }
        )
    )
    return lost_df.select("url", "action", "depth", "store_key")
