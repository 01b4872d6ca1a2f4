"""Validate every job on three datasets against its brute-force reference or property checks, and its SQL if any."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from crawlframe.operators.skew import CHUNK_ROWS_SETTING
from crawlframe.queries import catalog
from crawlframe.queries.sql import load_statements
from tests.brute_force.jobs import EXPECTED
from tests.brute_force.laws import PROPERTY_CHECKS
from tests.brute_force.reports import REPORTS
from tests.brute_force.tables import Tables
from tests.columns import OUTPUT_SCHEMAS
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    collect_rows,
    run_sql,
    write_tables,
)
from tests.odd_tables import write_edge_case_tables

JOBS, SQL = catalog(), load_statements()

# The edge-case dataset simulates a cluster with hot keys, in a time zone whose UTC offset is fractional and not constant.
SETTINGS = {
    "sample": {},
    "odd": {
        CHUNK_ROWS_SETTING: "15",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "3",
    },
    "empty": {"spark.sql.shuffle.partitions": "1"},
}


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(data_root / "sf0.01"),
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def tables(folders) -> dict[str, Tables]:
    return {dataset: Tables(folder) for dataset, folder in folders.items()}


@pytest.fixture(scope="module")
def results(spark, folders, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since query planning dominates the runtime on tables this small."""

    def run_job(data: str, name: str) -> pa.Table:
        session = spark.newSession()
        for key, value in SETTINGS[data].items():
            session.conf.set(key, value)
        return JOBS[name](session, folders[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job_result
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["data"], case["name"]): pool.submit(run_job, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


def describe_schema(table: pa.Table) -> list[str]:
    return [
        f"{field.name} {field.type}".replace(" not null", "") for field in table.schema
    ]


def test_every_job_has_one_check():
    assert (
        sorted([*SQL, *EXPECTED, *PROPERTY_CHECKS])
        == sorted(JOBS)
        == sorted(OUTPUT_SCHEMAS)
    )
    assert sorted(REPORTS) == sorted(SQL)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", SETTINGS)
def test_job_result(data, name, results, folders, tables):
    result = results[data, name].result()
    assert (result.num_rows == 0) == (data == "empty")
    assert describe_schema(result) == describe_schema(
        make_arrow_table(OUTPUT_SCHEMAS[name], [])
    )
    if name in SQL:
        expected = run_sql(SQL[name], folders[data])
        assert result.column_names == expected.column_names
        assert_same_rows(result, collect_rows(expected))
        assert_same_rows(result, REPORTS[name](tables[data]))
    elif name in EXPECTED:
        assert_same_rows(result, EXPECTED[name](tables[data]))
    else:
        PROPERTY_CHECKS[name](collect_rows(result), tables[data])
