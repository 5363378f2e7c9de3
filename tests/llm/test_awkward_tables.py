"""Tests that every operator handles nulls, duplicate rows, column name collisions and empty tables."""

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose
from usagelake.llm.bpe import ByteBpe, encode_and_decode
from usagelake.llm.decontamination import flag_contaminated
from usagelake.llm.html_extraction import extract_main_text
from usagelake.llm.language_id import identify_languages, train_language_model
from usagelake.llm.lattice_lm import score_documents, train_lattice_model
from usagelake.llm.line_dedup import drop_shared_lines
from usagelake.llm.queries import BYTE_BPE_FILE
from usagelake.llm.repetition import measure_repetition
from usagelake.llm.secret_scan import find_secrets
from usagelake.llm.simhash import near_duplicate_groups
from usagelake.llm.token_counts import count_tokens
from usagelake.llm.vocabularies import resolve_tokenizer_path

TEXT = "the.text"
OPERATORS = {
    "decontamination": lambda docs, _: flag_contaminated(
        docs,
        docs.selectExpr("doc_id AS item_id", f"left(`{TEXT}`, 200) AS text"),
        text_col=TEXT,
    ),
    "language_id": lambda docs, _: identify_languages(
        docs, train_language_model(docs, text_col=TEXT), TEXT
    ),
    "token_counts": lambda docs, vocabulary: count_tokens(docs, vocabulary, TEXT),
    "line_dedup": lambda docs, _: drop_shared_lines(
        docs, min_documents=2, text_col=TEXT
    ),
    "bpe": lambda docs, _: encode_and_decode(
        docs, ByteBpe(resolve_tokenizer_path(BYTE_BPE_FILE)), TEXT
    ),
    "secret_scan": lambda docs, _: find_secrets(docs, text_col=TEXT),
    "html_extraction": lambda docs, _: extract_main_text(
        docs, url_col="lang", html_col=TEXT
    ),
    "simhash": lambda docs, _: near_duplicate_groups(docs, text_col=TEXT),
    "repetition": lambda docs, _: measure_repetition(docs, text_col=TEXT),
    "lattice_lm": lambda docs, vocabulary: score_documents(
        docs, train_lattice_model(docs, vocabulary, text_col=TEXT), text_col=TEXT
    ),
}
INTERNAL_COLUMN_NAMES = "id text text_hash line position word n seed start host template html url root group key row".split()


@pytest.fixture(scope="module")
def awkward(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 60_000), "w" * 20_000, *[prose(2, 30)] * 4]
    docs = documents(spark, texts, [*range(len(texts) - 4), -1, -1, None, None])
    # Synthetic bytes that are not valid UTF-8.
    docs = docs.unionByName(
        spark.sql("SELECT 99L AS doc_id, string(X'61FF62C3') AS text")
    )
    return (
        docs.withColumn("lang", when(col("doc_id") > 5, "en"))
        .withColumnRenamed("text", TEXT)
        .coalesce(2)
    )


def normalize_rows(rows):
    return sorted(
        str([round(value, 4) if isinstance(value, float) else value for value in row])
        for row in rows
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_row_count_and_is_unaffected_by_extra_columns(
    awkward, vocabulary, name
):
    baseline_df = OPERATORS[name](awkward, vocabulary)
    expected = baseline_df.collect()
    assert len(expected) == awkward.count()

    extra_cols = {*INTERNAL_COLUMN_NAMES, *baseline_df.columns} - set(awkward.columns)
    result_df = OPERATORS[name](
        awkward.withColumns({column.upper(): lit("extra") for column in extra_cols}),
        vocabulary,
    )
    assert normalize_rows(
        result_df.select(*(f"`{column}`" for column in baseline_df.columns)).collect()
    ) == normalize_rows(expected)
    if TEXT in baseline_df.columns:
        passthrough_cols = [
            column.upper() for column in extra_cols - set(baseline_df.columns)
        ]
        assert set(result_df.select(*passthrough_cols).first()) == {"extra"}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(awkward, vocabulary, name):
    assert OPERATORS[name](awkward.limit(0), vocabulary).collect() == []
