"""Queries that run each operator on a full input table with production settings and return per-row results.

Large outputs are returned as SHA-256 digests; call the operators directly for the full texts, ids and spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
)

from usagelake.llm.bpe import ByteBpe, encode_and_decode
from usagelake.llm.decontamination import flag_contaminated
from usagelake.llm.html_extraction import extract_main_text
from usagelake.llm.language_id import identify_languages, train_language_model
from usagelake.llm.lattice_lm import score_documents, train_lattice_model
from usagelake.llm.line_dedup import drop_shared_lines
from usagelake.llm.repetition import measure_repetition
from usagelake.llm.secret_scan import BASE_KINDS, find_secrets
from usagelake.llm.simhash import near_duplicate_groups
from usagelake.llm.tables import in_fold, read_corpus
from usagelake.llm.token_counts import count_tokens
from usagelake.llm.vocabularies import UnigramVocabulary, resolve_tokenizer_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SCORED_PIECES_FILE = "piece_bpe_32k.model"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage so they can be excluded from training."""
    return flag_contaminated(
        _read_document_texts(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    ).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of four folds (``held_out``) is excluded from training."""
    docs = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the subword tokens in each document, for sizing a training mix."""
    vocabulary = UnigramVocabulary(
        resolve_tokenizer_path(SCORED_PIECES_FILE, tokenizer_dir)
    )
    return count_tokens(_read_document_texts(spark, data_dir), vocabulary).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents and return line counts and a digest of the kept text."""
    kept_sha256 = sha2("kept_text", 256).alias("kept_sha256")
    return drop_shared_lines(_read_document_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", kept_sha256
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, plus digests of its token ids and decoded text."""
    return with_token_digests(
        _read_document_texts(spark, data_dir), tokenizer_dir
    ).drop("text", "token_ids")


def with_token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, ``ids_sha256`` (of the packed ids) and ``decoded_sha256`` to documents."""
    encoded = encode_and_decode(
        docs, ByteBpe(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    )
    digests = {
        "ids_sha256": sha2("packed_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded.withColumns(
        {"n_tokens": size("token_ids").cast("long"), **digests}
    ).drop("packed_ids", "decoded")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of known-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_document_texts(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and whether it passes the quality filters (``kept``)."""
    return measure_repetition(_read_document_texts(spark, data_dir)).drop("text")


def lattice_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability. One of five folds (``held_out``) is excluded from training."""
    docs = _read_document_texts(spark, data_dir)
    is_held_out = in_fold(1, 5)
    vocabulary = UnigramVocabulary(
        resolve_tokenizer_path(SCORED_PIECES_FILE, tokenizer_dir)
    )
    model = train_lattice_model(docs.filter(~is_held_out), vocabulary)
    count_columns = (
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
    )
    score_columns = ("base_score", "score", "vocabulary_score")
    return score_documents(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), *count_columns, *score_columns
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")
