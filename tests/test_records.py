"""Tests for importing and exporting queues as JSON Lines. The malformed lines are synthetic test data."""

import json

from crawlframe.sources import records
from tests.brute_force.records import record
from tests.helpers import assert_same_rows, at, make_df, collect_rows

VALID_PAYLOADS = [
    '{"URL":"u"}',
    ' {"URL":"","Depth":null,"x":[{}]} ',
    '{"URL":"a","URL":"b","Depth":-2147483648,"url":1}',
]
MALFORMED_PAYLOADS = [
    *[
        "",
        "null",
        "17",
        '"u"',
        "[]",
        "{}",
        '[{"URL":"u"}]',
        '{"url":"u"}',
        '{"URL":1}',
        '{"URL":{"a":"u"}}',
    ],
    *[
        "{'URL':'u'}",
        '{"URL":"u",}',
        '{"URL":"u","x":NaN}',
        '{"URL":"u","x":01}',
        '{"URL":"\t"}',
        '{"URL":"u"',
    ],
    *[
        '{"URL":"u"}}',
        '{"URL":"u"}]',
        '{"URL":"u"} x',
        '{"URL":"u"}{"URL":"v"}',
        '{"URL":"u"},"bad":null',
    ],
    *(
        f'{{"URL":"u","Depth":{depth}}}'
        for depth in ['"3"', "3.0", "3.5", "1e0", "true", "2147483648", "9" * 50]
    ),
]
TIMESTAMPS = [
    *[
        "2025-03-03T01:02:03Z",
        "2025-03-03T01:02:03.123456789-00:30",
        "2025-03-03T01:02:03.5+23:59",
    ],
    *[
        "2024-02-29T00:00:00Z",
        "2025-02-29T00:00:00Z",
        "2025-03-03T24:00:00Z",
        "2025-03-03T01:02:03+24:00",
    ],
    *[
        "2025-03-03T01:02:03",
        "2025-03-03 01:02:03Z",
        "2025-03-03T01:02:034Z",
        "2025-03-03T01:02:03Z\n",
        "yesterday",
        5,
    ],
]


def test_accepts_only_strict_json_objects_matching_schema(spark):
    lines = make_df(
        spark,
        "queue_dump",
        [
            (n, "frontier", line)
            for n, line in enumerate(VALID_PAYLOADS + MALFORMED_PAYLOADS)
        ],
    )
    parsed_df = records.parse_records(lines).select("payload", "is_bad")
    assert dict(collect_rows(parsed_df)) == dict.fromkeys(
        VALID_PAYLOADS, False
    ) | dict.fromkeys(MALFORMED_PAYLOADS, True)


def test_timestamps_must_be_valid_rfc_3339(spark):
    lines = [
        (n, "dlq", json.dumps({"target": {"URL": "u"}, "time": timestamp}))
        for n, timestamp in enumerate(TIMESTAMPS)
    ]
    expected = [(*line, *record(*line[1:])) for line in lines]
    assert sum(row[-1] is not None for row in expected) == 4
    assert_same_rows(
        records.parse_records(make_df(spark, "queue_dump", lines)), expected
    )


def test_files_are_imported_by_queue_and_malformed_lines_quarantined(spark, tmp_path):
    (tmp_path / "frontier.jsonl").write_text('{"URL":"u","Depth":2}\n(nil)\n')
    (tmp_path / "claims.jsonl").write_text(
        '{"url":"v","s3_key":"k","depth":1,"saved_at":""}\n'
    )
    paths = {
        "frontier": str(tmp_path / "frontier.jsonl"),
        "parser_queue": str(tmp_path / "claims.jsonl"),
    }
    imported = records.ImportedRecords(spark)
    imported.load(records.read_dump_files(spark, paths))
    tables = {
        name: collect_rows(imported.read(name).drop("line_id"))
        for name in (*paths, "dlq", "quarantine")
    }
    assert tables == {
        "frontier": [("u", 2)],
        "parser_queue": [("v", 1, "k", None)],
        "dlq": [],
        "quarantine": [("frontier", "(nil)")],
    }


def test_export_preserves_special_characters_and_overwrites_previous_export(spark):
    url = 'h\r\n"\\\0\u2028😀'
    schema = (
        "url string, depth int, store_key string, reason string, recorded_at timestamp"
    )
    df = make_df(spark, schema, [(url, 1, "k", None, at(1.9))])
    exported = records.ExportedRecords(spark)
    exported.export(df, df, df)
    exported.export(df, df.limit(0), df)
    round_trip_df = records.parse_records(exported.lines()).drop(
        "line_id", "payload", "is_bad"
    )
    assert_same_rows(
        round_trip_df,
        [("frontier", url, 1, None, None, None), ("dlq", url, 1, None, "", at(1))],
    )
