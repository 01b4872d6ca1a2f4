"""Tests for the corpus jobs and pipeline on the sample tables against SQL, brute force and held-out labels."""

import html
import re
import struct

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from crawlframe.llm import queries, sql
from crawlframe.llm.tables import read_corpus_table
from tests.helpers import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.brute_force import digest


def table(sample_dir: str, name: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{sample_dir}/{name}.parquet", columns=list(columns))
    )


def run_sql(statement: str, sample_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{sample_dir}/documents.parquet'"
        )
        return pa.table(conn.sql(statement))


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.host_quality, sql.HOST_QUALITY_SQL),
        (queries.deduplicated_passages, sql.DEDUPLICATED_PASSAGES_SQL),
    ],
    ids=["host_quality", "deduplicated_passages"],
)
def test_jobs_match_reference_sql(spark, sample_dir, job, statement):
    result = job(spark, sample_dir).toArrow()
    expected = run_sql(statement, sample_dir)
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(result, collect_rows(expected))


def test_simhash_groups(spark, sample_dir):
    groups = brute_force.simhash_groups(
        table(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)


def test_deduplicated_lines(spark, sample_dir):
    deduplicated = brute_force.deduplicate_lines(
        table(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        queries.deduplicated_lines(spark, sample_dir),
        [
            (doc_id, len(removed_lines), text)
            for doc_id, text, removed_lines in deduplicated
        ],
    )


def test_benchmark_contamination(spark, sample_dir):
    texts = dict(table(sample_dir, "documents", "doc_id", "text"))
    benchmark_items = dict(table(sample_dir, "benchmark", "item_id", "text"))
    report = queries.benchmark_contamination(spark, sample_dir).collect()
    flagged = {
        row.doc_id: benchmark_items[row.item_id] for row in report if row.contaminated
    }
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_items.values())
    }
    assert (
        len(report) == len(texts)
        and exact_match_ids
        and exact_match_ids <= set(flagged)
    )
    for doc_id, item in flagged.items():
        assert (
            brute_force.edit_distance(
                item.split(), texts[doc_id].split(), anywhere=True
            )
            <= len(item.split()) - 8
        )


def test_main_texts(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = table(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.main_texts(spark, sample_dir), expected)


def test_languages(spark, sample_dir):
    labels = dict(table(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and 0.2 < len(is_correct) / len(labels) < 0.3
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_token_round_trip(spark, sample_dir):
    docs = table(sample_dir, "documents", "doc_id", "text")
    encode = brute_force.plain_encoding().encode_ordinary
    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            digest(",".join(map(str, ids))),
            digest(text),
        )
        for doc_id, text in docs
    ]
    assert_same_rows(queries.token_round_trip(spark, sample_dir), expected)


def test_word_token_round_trip(spark, sample_dir):
    reference_tokenizer = brute_force.load_reference_tokenizer()
    expected = []
    for doc_id, text in table(sample_dir, "documents", "doc_id", "text"):
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), digest(packed), digest(decoded)))
    assert_same_rows(queries.word_token_round_trip(spark, sample_dir), expected)


def test_periodic_run_report(spark, sample_dir):
    docs = table(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, *brute_force.periodic_run_report(brute_force.split_words(text)))
        for doc_id, text in docs
    ]
    assert any(n_runs for _, n_runs, *_ in expected)
    assert_same_rows(
        queries.build_periodic_run_report(
            read_corpus_table(spark, sample_dir, "documents")
        ),
        expected,
    )


def test_trie_report(spark, sample_dir):
    conversations = {}
    for conv_id, _, role, text in sorted(
        table(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    ):
        conversations.setdefault(conv_id, []).append((role, text))
    report_df = queries.build_trie_report(
        read_corpus_table(spark, sample_dir, "conversations")
    )
    assert_same_rows(report_df, brute_force.trie_report(conversations))


def test_pipeline_applies_every_stage(spark, sample_dir):
    passing_ids = {
        row["doc_id"]
        for row in run_sql(sql.HOST_QUALITY_SQL, sample_dir).to_pylist()
        if row["kept"]
    }
    original_texts = dict(table(sample_dir, "documents", "doc_id", "text"))
    line_deduplicated = brute_force.deduplicate_lines(
        [row for row in original_texts.items() if row[0] in passing_ids]
    )
    docs_with_metrics = [
        (doc_id, text, brute_force.compute_quality_metrics(text))
        for doc_id, text, _ in line_deduplicated
    ]
    texts = {
        doc_id: text
        for doc_id, text, metrics in docs_with_metrics
        if metrics[0] >= max(50, 2 * metrics[4])
    }
    unique_ids = {
        doc_id
        for doc_id, _, group_id in brute_force.simhash_groups(list(texts.items()))
        if doc_id == group_id
    }
    groups = brute_force.simhash_groups(sorted(original_texts.items(), reverse=True))
    unique_ids &= set(
        {group_id: doc_id for doc_id, _, group_id in groups if doc_id in texts}.values()
    )
    benchmark_items = [item for item, in table(sample_dir, "benchmark", "text")]
    benchmark_lines = [
        line
        for item in benchmark_items
        for line in item.split("\n")
        if len(line.split()) >= 10
    ]
    contaminated_ids = {
        doc_id
        for doc_id in unique_ids
        if any(item in original_texts[doc_id] for item in benchmark_items)
    }
    clean_ids = {
        doc_id
        for doc_id in unique_ids
        if not any(
            passage in texts[doc_id]
            for passage in benchmark_items
            + benchmark_lines * (doc_id in contaminated_ids)
        )
    }

    encode = brute_force.plain_encoding().encode_ordinary
    result = corpus_pipeline.run(spark, sample_dir).collect()
    assert (
        len(clean_ids) < len(unique_ids)
        and {row.doc_id for row in result} <= clean_ids
        and len(result) >= 0.995 * len(clean_ids)
    )
    for row in result:
        assert (row.token_ids, row.n_chars, row.lossless) == (
            encode(texts[row.doc_id]),
            len(texts[row.doc_id]),
            True,
        )
