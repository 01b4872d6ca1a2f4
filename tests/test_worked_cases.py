"""Edge cases with hand-computed results: ties, percentile ranks, gaps and late events."""

from crawlframe.operators.attempts import settle_attempts
from crawlframe.queries import streams
from crawlframe.reports import queues
from tests.helpers import assert_same_rows, at, make_df, write_tables


def test_final_attempt_uses_first_capture_of_first_successful_attempt(spark):
    captures = [
        # Attempt 0 has two captures. The one with the lower id takes precedence and records a failure.
        *[
            (2, "tie", 0, 200, 10),
            (1, "tie", 0, 503, 20),
            (3, "tie", 1, 200, 40),
            (4, "tie", 2, 200, 80),
        ],
        *[
            (5, "gap", 0, 204, 1),
            (6, "gap", 2, None, 2),
            (6, "gap", 2, None, 2),
            (7, "gap", 3, 200, 4),
        ],
        *[(8, "outside", 3, 200, 1), (9, "outside", -1, 200, 1)],
    ]
    rows = [
        (n, url, attempt, at(0), ms, status, None, None, None, None)
        for n, url, attempt, status, ms in captures
    ]
    expected = [("tie", 3, True, 200, None, 2, 60), ("gap", 6, False, None, None, 2, 3)]
    assert_same_rows(settle_attempts(make_df(spark, "responses", rows)), expected)


def test_wait_time_percentiles_use_nearest_rank(spark):
    queue_sizes = {"twenty": 20, "twenty-one": 21}
    rows = [
        (0, queue, n, 1)
        for queue, size in queue_sizes.items()
        for n in range(1, size + 1)
    ]
    rows += [(n + 0.0009, queue, n, -1) for _, queue, n, _ in rows]
    rows += [
        (3599, "stuck", 1, -1),
        (3600, "stuck", 1, 1),
        (7200, "stuck", 1, 1),
        (9000, "stuck", 2, -1),
    ]
    events = make_df(
        spark,
        "queue_events",
        [(n, at(second), *fields) for n, (second, *fields) in enumerate(rows)] * 2,
    )
    assert_same_rows(
        queues.queue_wait_times(events),
        [
            ("twenty", at(0), 20, 0, 10_000, 19_000, 20_000),
            ("twenty-one", at(0), 21, 0, 11_000, 20_000, 21_000),
            ("stuck", at(3600), 1, 1, None, None, None),
        ],
    )


def test_boundary_event_belongs_to_later_interval(spark):
    rows = [(1, 0, 1), (2, 4.999999, 1), (2, 4.999999, 1), (3, 5, -1), (4, 20, -1)]
    events = make_df(
        spark,
        "queue_events",
        [(n, at(second), "q", n, delta) for n, second, delta in rows],
    )
    assert_same_rows(
        queues.queue_depth(events),
        [("q", at(5), 2, 2), ("q", at(10), -1, 1), ("q", at(25), -1, 0)],
    )


def test_session_gap_and_allowed_lateness_are_inclusive(spark, tmp_path):
    # The event at second 90 would merge the two sessions, but it arrives a millisecond too late.
    fetches = [(0, 0, True), (60, 600, False), (90, 600.001, True), (120.001, 0, True)]
    log_rows = [
        (
            n,
            at(second),
            at(second + delay),
            "node",
            "a.test",
            None,
            "fetch",
            ok,
            200 if ok else 503,
            None,
            1,
            None,
        )
        for n, (second, delay, ok) in enumerate(fetches)
    ]
    data_dir = write_tables(tmp_path, crawl_log=log_rows * 2)
    expected_sessions = [
        ("a.test", at(0), at(60), 2, 1),
        ("a.test", at(120.001), at(120.001), 1, 0),
    ]
    assert_same_rows(streams.stream_host_sessions(spark, data_dir), expected_sessions)
    counters = streams.stream_metrics(spark, data_dir).select(
        "window_start", "pages_fetched", "fetch_errors"
    )
    assert_same_rows(counters, [(at(0), 1, 0), (at(60), 0, 1), (at(120), 1, 0)])
