import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import documents, prose
from usagelake.llm.queries import BYTE_BPE_FILE
from usagelake.llm.tables import CORPUS_COLUMNS
from usagelake.llm.vocabularies import resolve_tokenizer_path
from usagelake.storage import materialize_measured

FOOTER = prose("footer", 12)
ITEM = prose("item", 25)
LONG = prose("long", 40_000)
TEXTS = {
    **{n: f"{prose(n, 40)}\n{FOOTER}" for n in range(5)},
    5: LONG,
    6: f"{LONG} again",
    7: f"{prose(7, 40)} {ITEM}",
    8: None,
    9: "",
    10: "12345",
    None: prose("no id", 40),
}


def write_corpus(spark, data_dir, rows):
    spark.createDataFrame(rows, CORPUS_COLUMNS["documents"]).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    documents(spark, [ITEM, None]).toDF("item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rows = [
        (doc_id, text, "en" if doc_id else None, None, len(text) if text else None)
        for doc_id, text in TEXTS.items()
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[1]])


def test_each_stage_keeps_expected_rows_and_preserves_extra_columns(spark, corpus):
    extra_columns = "row key copy id score lang_pred kept_text n_dropped fingerprint contaminated".split()
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet").withColumns(
        {name: lit(name) for name in extra_columns}
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = materialize_measured(stage(spark, docs_df, corpus))
        ids_by_stage[name] = sorted(
            (row.doc_id for row in docs_df.select("doc_id").collect()), key=str
        )
        assert docs_df.dtypes == input_dtypes
    assert ids_by_stage == {
        "language_id": [0, 1, 1, 2, 3, 4, 5, 6, 7, None],
        "line_dedup": [0, 1, 1, 2, 3, 4, 5, 6, 7, None],
        "simhash_near_dedup": [0, 1, 2, 3, 4, 5, 7, None],
        "benchmark_decontamination": [0, 1, 2, 3, 4, 5, None],
    }
    assert (
        list(
            corpus_pipeline.encode_tokens(spark, docs_df, corpus)
            .select(*extra_columns)
            .first()
        )
        == extra_columns
    )


def test_token_ids_decode_to_cleaned_texts(spark, corpus):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    rows = corpus_pipeline.run(spark, corpus).collect()
    expected = {
        **{n: prose(n, 40) for n in range(4)},
        **{n: TEXTS[n] for n in (4, 5, None)},
    }
    assert {row.doc_id: tokenizer.decode(row.token_ids) for row in rows} == expected
    assert all(
        row.n_chars == len(expected[row.doc_id]) and row.n_tokens == len(row.token_ids)
        for row in rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
