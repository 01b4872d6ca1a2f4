"""Tests for passing results between pipeline stages, using stub stages and synthetic documents."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import make_arrow_table, broadcast_columns, collect_rows
from tests.llm.brute_force import DOCS_SCHEMA, generate_text, simhash


@pytest.fixture
def data_dir(tmp_path: Path) -> str:
    pq.write_table(
        make_arrow_table(DOCS_SCHEMA, [(1, "a")]), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def make_append_stage(suffix_expr: str, input_files: list):
    """Return a stage that appends the value of a SQL expression to each text and records its input files."""

    def stage(spark, docs, sf_dir):
        input_files.append(
            [Path(uri.removeprefix("file://")) for uri in docs.inputFiles()]
        )
        return docs.selectExpr("doc_id", f"concat(text, {suffix_expr}) AS text")

    return stage


def test_intermediate_output_is_deleted_after_next_stage(spark, data_dir, monkeypatch):
    input_files = []
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, make_append_stage(f"'{name}'", input_files)) for name in "bcd"],
    )
    assert collect_rows(corpus_pipeline.run(spark, data_dir)) == [(1, "abcd")]
    assert [{path.exists() for path in paths} for paths in input_files] == [
        {True},
        {False},
        {False},
    ]


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    input_files = []
    checkpoint_dir = tmp_path / "state"
    stages = [
        ("first", make_append_stage("'b'", input_files)),
        ("second", make_append_stage("string(raise_error('crash'))", [])),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="crash"):
        corpus_pipeline.run(spark, data_dir, str(checkpoint_dir))
    assert [path.name for path in checkpoint_dir.iterdir()] == ["1_first"]

    stages[1] = ("second", make_append_stage("'c'", input_files))
    for _ in range(2):
        assert collect_rows(
            corpus_pipeline.run(spark, data_dir, str(checkpoint_dir))
        ) == [(1, "abc")]
    assert len(input_files) == 2


def test_drops_duplicate_and_contaminated_docs_altered_by_line_dedup(spark, tmp_path):
    article = generate_text("story", 20_000)
    instruction = generate_text("instruction", 20)
    answer = generate_text("answer", 20)
    texts = {
        "original": f"{article}\n{generate_text(1, 60)}",
        "near copy": f"{article}\n{generate_text(1, 59)} altogether different",
        "only the instruction": f"{generate_text(2, 60)}\n{instruction}",
        "leak": f"{generate_text(3, 60)}\n{instruction}\n{answer}",
        "left short": f"{generate_text(2, 60)}\n{generate_text(4, 49)}",
        "left repetitive": f"{generate_text(2, 60)}\n{generate_text(5, 20)}{' over and' * 16}",
        "left long enough": f"{generate_text(2, 60)}\n{generate_text(6, 26)}{' over and' * 12}",
    }
    assert (simhash(texts["original"]) ^ simhash(texts["near copy"])).bit_count() <= 2
    pq.write_table(
        make_arrow_table(DOCS_SCHEMA, enumerate(texts.values())),
        tmp_path / "documents.parquet",
    )
    benchmark_table = make_arrow_table(
        "item_id bigint, text string", [(1, f"{instruction}\n{answer}")]
    )
    pq.write_table(benchmark_table, tmp_path / "benchmark.parquet")
    output_rows = sorted(
        collect_rows(corpus_pipeline.run(spark, str(tmp_path)).select("doc_id"))
    )
    assert [list(texts)[doc_id] for doc_id, in output_rows] == [
        "original",
        "only the instruction",
        "left long enough",
    ]


def test_document_dedup_does_not_broadcast_signatures(spark, tmp_path, steps):
    rows = [
        (1, generate_text(0, 80)),
        (2, generate_text(0, 80)),
        (3, generate_text(1, 80)),
    ]
    pq.write_table(make_arrow_table(DOCS_SCHEMA, rows), tmp_path / "documents.parquet")
    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(
        collect_rows(
            corpus_pipeline.deduplicate_documents(spark, docs_df, str(tmp_path))
        )
    ) == [rows[0], rows[2]]
    assert steps and not any("signature" in broadcast_columns(step) for step in steps)
