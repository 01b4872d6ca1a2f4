"""Corpus operators wrapped as `(spark, data_dir)` jobs over a directory of tables, or as reports on DataFrames.

They return one compact row per document or page, usually with digests in place of texts, for auditing and
comparing runs. Call the operators directly to get the texts, spans and tokens.
"""

from pyspark.sql import DataFrame, SparkSession

from crawlframe.llm import bpe, word_bpe
from crawlframe.llm.decontamination import flag_contaminated
from crawlframe.llm.language import identify_languages, train_filters
from crawlframe.llm.line_dedup import remove_repeated_lines
from crawlframe.llm.main_text import extract_main_text, train_on_landmarks
from crawlframe.llm.periodic_runs import find_runs
from crawlframe.llm.prefix_trie import build_trie
from crawlframe.llm.quality import apply_quality_rules
from crawlframe.llm.simhash import find_near_duplicate_groups
from crawlframe.llm.substring_dedup import remove_repeated_passages
from crawlframe.llm.tables import read_corpus_table
from crawlframe.sources.tables import repartition_small_scan

_IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest match."""
    flagged = flag_contaminated(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return flagged.selectExpr(
        *("doc_id", "contaminated", "bigint(size(matches)) AS n_items"),
        *("get(matches, 0).item_id AS item_id", "get(matches, 0).edits AS edits"),
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the quality rules."""
    return apply_quality_rules(
        _read_documents(spark, data_dir, "source"), texts=False
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "host_failure_rate"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    cleaned = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id", "bigint(size(removed_lines)) AS n_removed", "text"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and a digest of the remaining text."""
    cleaned = remove_repeated_passages(
        _read_documents(spark, data_dir), window_words=20
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights trained on pages that mark up their main content."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        repartition_small_scan(pages), train_on_landmarks(pages)
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of documents and holding out the rest to measure accuracy."""
    docs = _read_documents(spark, data_dir, "lang").selectExpr(
        "*", f"{_IS_HELD_OUT} AS held_out"
    )
    filters = train_filters(docs.where("NOT held_out"))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded bytes."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), bpe.Tokenizer.from_file(rank_file)
    ).selectExpr(
        *("doc_id", "n_tokens"),
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def word_token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's word-level BPE token count, with digests of the token ids and the decoded text."""
    tokenizer = word_bpe.WordTokenizer.from_file(tokenizer_file)
    return word_bpe.round_trip(_read_documents(spark, data_dir), tokenizer).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count and longest run, with digests of all runs and the collapsed text."""
    longest_run = "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1) AS longest"
    run_lines = r"transform(runs, _run -> concat(_run.start, ',', _run.length, ',', _run.period, '\n'))"
    return (
        find_runs(docs, min_words=12)
        .selectExpr("doc_id", "runs", "collapsed", longest_run)
        .selectExpr(
            *("doc_id", "bigint(size(runs)) AS n_runs", "longest.*"),
            "1000 * longest.length DIV longest.period AS exponent_milli",
            f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def build_trie_report(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return one row per prefix trie node, with a digest of the ids of the conversations that end at it."""
    trie = build_trie(turns, conv_ids)
    return trie.nodes.join(trie.end_digests(), "node", "left").selectExpr(
        *(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        ),
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "text", *extra_columns
        )
    )
