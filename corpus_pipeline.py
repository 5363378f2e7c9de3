"""Preprocessing pipeline that converts raw documents to token ids for a training set.

Each stage consumes the output of the previous stage. Its result is written as Parquet to the cluster's shared
directory and read back, so losing an executor only requires recomputing tasks of the current stage.

Every stage handles nulls in any column, duplicate rows and empty input, and passes extra columns through. Only the
last stage overwrites extra columns, and only those whose names match its output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from usagelake.llm.decontamination import drop_contaminated
from usagelake.llm.language_id import filter_by_language, train_language_model
from usagelake.llm.line_dedup import drop_shared_lines
from usagelake.llm.queries import with_token_digests
from usagelake.llm.rows import temp_column_name
from usagelake.llm.simhash import drop_near_duplicates
from usagelake.llm.tables import read_corpus
from usagelake.storage import materialize_measured


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents, then drop null, letterless and low-confidence texts."""
    return filter_by_language(docs, train_language_model(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in five or more documents from ``text`` and update ``n_chars``.

    All rows are kept, even if their text becomes empty. Rows with no lines removed (e.g. null text) are unchanged.
    """
    temp_names = {
        name: temp_column_name()
        for name in docs.columns
        if name not in ("doc_id", "text", "n_chars")
    }
    deduped_df = drop_shared_lines(docs.withColumnsRenamed(temp_names))
    updates = {
        name: when(col("n_dropped") > 0, value).otherwise(col(name))
        for name, value in (
            ("text", col("kept_text")),
            ("n_chars", length("kept_text")),
        )
    }
    return deduped_df.select(
        *(
            updates.get(name, col(temp_names.get(name, name))).alias(name)
            for name in docs.columns
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the token count, and digests of the ids and the decoded text."""
    return with_token_digests(docs).drop("text")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_measured(stage(spark, docs, sf_dir))
    return docs
