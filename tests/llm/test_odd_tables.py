"""Tests for every operator and pipeline stage on empty tables, invalid UTF-8 and column name collisions."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from crawlframe.llm import (
    bpe,
    decontamination,
    language,
    line_dedup,
    main_text,
    periodic_runs,
    quality,
    simhash,
    substring_dedup,
    word_bpe,
)
from crawlframe.llm.tables import SCHEMAS, read_corpus_table
from tests.helpers import make_arrow_table
from tests.llm.brute_force import plain_encoding, generate_text

EXTRA_COLUMNS = [
    *"row others doc doc_rank text_hash _key_hash domain start shard place line count first label fingerprint".split(),
    *"N_Words kept removed_lines matches score token_ids".split(),
    "a.b",
    "tick`",
]
STORY = generate_text(0, 60)
LEAK = generate_text(1, 60)
ROWS = [(1, STORY, "en", "a", 1)] * 2 + [
    (1, LEAK, None, None, None),
    (None, generate_text(2, 20_000), "en", "a", 1),
]
ROWS += [(2, "", "en", "b", 0), (None, None, None, None, None)]

# Synthetic text with a Latin-1 byte and a truncated UTF-8 sequence, as left by casting raw payloads to strings.
INVALID_UTF8_BODIES = [
    b"<article>caf\xe9 %b\n%b \xf0\x9f"
    % (generate_text(3, 25).encode(), generate_text(4 + n, 60).encode())
    for n in range(2)
]


def read_benchmark(docs: DataFrame, folder: str) -> DataFrame:
    return read_corpus_table(docs.sparkSession, folder, "benchmark")


def extract(docs: DataFrame, folder: str) -> DataFrame:
    pages_df = docs.withColumnRenamed("text", "html")
    return main_text.extract_main_text(pages_df, main_text.train_on_landmarks(pages_df))


# Job name -> (job function, expected row count for `ROWS`, extra columns that the job overwrites or drops).
JOBS = {
    "quality": (
        lambda docs, _: quality.apply_quality_rules(docs),
        6,
        {"N_Words", "kept"},
    ),
    "groups": (
        lambda docs, _: simhash.find_near_duplicate_groups(docs),
        6,
        set(EXTRA_COLUMNS),
    ),
    "lines": (
        lambda docs, _: line_dedup.remove_repeated_lines(docs),
        6,
        {"removed_lines"},
    ),
    "passages": (
        lambda docs, _: substring_dedup.remove_repeated_passages(docs),
        6,
        {"N_Words"},
    ),
    "leaks": (
        lambda docs, folder: decontamination.flag_contaminated(
            docs, read_benchmark(docs, folder)
        ),
        6,
        {"matches"},
    ),
    "languages": (
        lambda docs, _: language.identify_languages(docs, language.train_filters(docs)),
        6,
        {"score"},
    ),
    "tokens": (
        lambda docs, _: bpe.encode(docs, bpe.Tokenizer.from_file()),
        6,
        {"token_ids"},
    ),
    "word_tokens": (
        lambda docs, _: word_bpe.encode(docs, word_bpe.WordTokenizer.from_file()),
        6,
        {"token_ids"},
    ),
    "runs": (lambda docs, _: periodic_runs.find_runs(docs), 6, {"N_Words"}),
    "main_text": (extract, 6, set()),
} | {
    name: (
        lambda docs, folder, stage=stage: stage(docs.sparkSession, docs, folder),
        n_rows,
        replaced_columns,
    )
    for (name, stage), n_rows, replaced_columns in zip(
        corpus_pipeline.STAGES, (4, 6, 4, 5, 6), [set()] * 4 + [{"token_ids"}]
    )
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> Iterator[dict[tuple[str, str], Future]]:
    folder = tmp_path_factory.mktemp("odd")
    edge_case_table = make_arrow_table(SCHEMAS["documents"], ROWS)
    for name in EXTRA_COLUMNS:
        edge_case_table = edge_case_table.append_column(
            name, pa.repeat("untouched", len(edge_case_table))
        )
    pq.write_table(edge_case_table, folder / "odd")
    pq.write_table(edge_case_table[:0], folder / "empty")
    pq.write_table(
        edge_case_table[:2].set_column(
            1, "text", pa.array(INVALID_UTF8_BODIES).view(pa.string())
        ),
        folder / "broken",
    )
    pq.write_table(
        make_arrow_table(SCHEMAS["benchmark"], [(1, LEAK)]),
        folder / "benchmark.parquet",
    )

    def run_job(name: str, dataset: str) -> pa.Table:
        return JOBS[name][0](
            spark.newSession().read.parquet(str(folder / dataset)), str(folder)
        ).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, dataset): pool.submit(run_job, name, dataset)
            for name in JOBS
            for dataset in ("odd", "empty", "broken")
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_extra_columns_pass_through(name, results):
    result, (_, n_rows, replaced_columns) = results[name, "odd"].result(), JOBS[name]
    assert len({column.lower() for column in result.column_names}) == result.num_columns
    preserved_columns = {
        column
        for column, values in result.to_pydict().items()
        if values == ["untouched"] * n_rows
    }
    assert (result.num_rows, preserved_columns) == (
        n_rows,
        set(EXTRA_COLUMNS) - replaced_columns,
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(name, results):
    result = results[name, "empty"].result()
    assert (result.num_rows, result.column_names) == (
        0,
        results[name, "odd"].result().column_names,
    )


@pytest.mark.parametrize("name", JOBS)
def test_invalid_utf8_does_not_fail_job(name, results):
    assert results[name, "broken"].result().num_rows == len(INVALID_UTF8_BODIES)


def test_invalid_utf8_is_encoded_as_replacement_characters(results):
    encoded = results["bpe_encoding", "broken"].result().to_pydict()
    encode = plain_encoding().encode_ordinary
    assert encoded["token_ids"] == [
        encode(body.decode(errors="replace")) for body in INVALID_UTF8_BODIES
    ]
    assert encoded["lossless"] == [False, False]
