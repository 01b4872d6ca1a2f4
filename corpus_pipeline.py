"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--state FOLDER]

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. All but
the last preserve the input columns. Nulls, ties and duplicate rows are handled as documented by each stage's
operator, and empty input produces empty output.

Line deduplication runs early and fragments the text: a near duplicate retains only its differing lines, and a leaked
benchmark item only the lines unique to that document. The next two stages therefore also check the original text.
"""

import argparse
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length

from crawlframe.functions.sql import evaluate_once
from crawlframe.llm import bpe
from crawlframe.llm.decontamination import SearchConfig, flag_contaminated
from crawlframe.llm.frames import join_on_expressions, apply_to_columns
from crawlframe.llm.line_dedup import remove_repeated_lines
from crawlframe.llm.quality import QualityThresholds, apply_quality_rules
from crawlframe.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from crawlframe.llm.tables import read_corpus_table
from crawlframe.operators.skew import skew_join, prefilter_by_keys
from crawlframe.session import build_session
from crawlframe.sources.files import FileSystem
from crawlframe.sources.scratch import materialize, release, scratch_scope
from crawlframe.sources.tables import repartition_small_scan

_SIMHASH = {"shingle_words": 3, "max_distance": 2}
_LINE_HASHES = r"transform(split(text, '\n'), _line -> xxhash64(_line))"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and all documents from sources that fail the quality rules."""
    return apply_to_columns(
        docs, ["text", "source"], lambda df: apply_quality_rules(df).where("kept")
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and update `n_chars`. Drop documents that become too short or too repetitive."""
    fails_quality = f"if(size(removed_lines) > 0, {QualityThresholds().base_failed_by('text')}, false)"

    def deduplicate_and_filter(df: DataFrame) -> DataFrame:
        return evaluate_once(remove_repeated_lines(df), text=col("text")).where(
            f"NOT {fails_quality}"
        )

    return apply_to_columns(
        docs, ["doc_id", "text"], deduplicate_and_filter
    ).withColumn("n_chars", length("text").cast("bigint"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and drop duplicate rows.

    Documents also count as near duplicates if their lines are subsets of near-duplicate originals in `documents`.
    """
    deduplicated = drop_near_duplicates(docs, **_SIMHASH)
    originals = _read_source_documents(spark, sf_dir)
    groups = materialize(
        find_near_duplicate_groups(originals, **_SIMHASH).where("component_size > 1")
    )
    current_lines, original_lines = (
        prefilter_by_keys(df.select("doc_id", "text"), groups, "doc_id").selectExpr(
            "doc_id", f"{_LINE_HASHES} AS {alias}"
        )
        for alias, df in [("lines_now", docs), ("lines_before", originals)]
    )
    subset_docs = skew_join(current_lines, original_lines, "doc_id").where(
        "size(array_except(lines_now, lines_before)) = 0"
    )
    members = materialize(skew_join(subset_docs.select("doc_id"), groups, "doc_id"))
    min_ids = members.groupBy("component_id").agg(F.min("doc_id").alias("first"))
    duplicate_ids = (
        skew_join(members, min_ids, "component_id")
        .where("doc_id > first")
        .selectExpr("doc_id AS later_id")
    )
    return join_on_expressions(
        deduplicated, materialize(duplicate_ids), "left_anti", later_id="doc_id"
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept.

    A partial match on a ten-word line is sufficient if the original text in `documents` contained a full item.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")

    def drop_contaminated(df: DataFrame) -> DataFrame:
        flagged = flag_contaminated(df, benchmark, SearchConfig(min_line_words=10))
        without_full_matches = materialize(
            flagged.where("forall(matches, _match -> _match.partial)").drop("matches")
        )
        partial_matches = without_full_matches.where("contaminated")
        contaminated_originals = flag_contaminated(
            prefilter_by_keys(
                _read_source_documents(spark, sf_dir), partial_matches, "doc_id"
            ),
            benchmark,
        ).where("contaminated")
        false_positives = skew_join(
            partial_matches,
            contaminated_originals.select("doc_id"),
            "doc_id",
            "left_anti",
        )
        return without_full_matches.where("NOT contaminated").unionByName(
            false_positives
        )

    return apply_to_columns(docs, ["doc_id", "text"], drop_contaminated)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and a `lossless` round-trip flag. Null text is treated as empty."""
    encoded = bpe.round_trip(docs, bpe.Tokenizer.from_file())
    return encoded.withColumn(
        "lossless", expr("decoded = binary(coalesce(text, ''))")
    ).drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, state: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table.

    Each result is checkpointed as Parquet under `spark.checkpoint.dir`, so losing an executor only recomputes part
    of one stage. When a stage finishes, its scratch tables and the previous stage's result are deleted.

    If `state` is set, results are persisted there instead, as `1_quality_rules` and so on, and a later run resumes
    after the last completed stage. Use a new state directory when the input documents change.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        folder = state and f"{state}/{stage_number}_{name}"
        if folder and FileSystem(spark, folder).exists(folder):
            docs = spark.read.parquet(folder)
            continue
        with scratch_scope(spark):
            result = stage(spark, repartition_small_scan(docs), sf_dir)
            result = (
                _write_atomically(result, folder)
                if folder
                else materialize(result, lasting=True)
            )
        release(docs)
        docs = result
    return docs


def _read_source_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the original `(doc_id, text)` rows, or return an empty DataFrame if the `documents` table is missing."""
    try:
        return repartition_small_scan(
            read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")


def _write_atomically(rows: DataFrame, folder: str) -> DataFrame:
    """Write `rows` to `folder` atomically via a staging directory, and read them back."""
    fs = FileSystem(rows.sparkSession, folder)
    staging_dir = f"{folder}.staging-{uuid4().hex}"
    try:
        rows.write.parquet(staging_dir)
        fs.rename(staging_dir, folder)
    finally:
        fs.remove(staging_dir)
    return rows.sparkSession.read.parquet(folder)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into training tokens."
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result, as Parquet")
    parser.add_argument(
        "--state",
        help="folder that keeps each stage's result, so that a stopped run can go on",
    )
    options = parser.parse_args()
    run(build_session("corpus_pipeline"), options.data, options.state).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
