import duckdb

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    make_random_texts,
    prose,
)
from usagelake.llm.line_dedup import drop_shared_lines
from usagelake.llm.queries import deduplicated_lines
from usagelake.plain_sql import get_job_sql

BANNER = "All rights reserved by the made-up authors of this page."


def assert_matches_reference_sql(spark, data_dir, file_glob):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/{file_glob}'")
        expected = connection.sql(get_job_sql(deduplicated_lines)).fetchall()
    assert sorted(
        map(tuple, deduplicated_lines(spark, str(data_dir)).collect())
    ) == sorted(expected)
    assert any(n_dropped for _, _, n_dropped, _ in expected)


def test_sample_corpus_matches_reference_sql(spark, medium_inputs):
    assert_matches_reference_sql(spark, medium_inputs, "documents.parquet")


def test_edge_case_lines_match_reference_sql(spark, tmp_path):
    lines = [
        BANNER,
        BANNER.upper(),
        "É" + BANNER,
        "é" + BANNER.upper(),
        "😀" * 39,
        "😀" * 40,
    ]
    lines += ["\n", "\n", "\r\n", " \x0b", "\xa0"]
    documents(
        spark, [*EDGE_CASE_TEXTS, *make_random_texts(lines, 150, 5)]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_reference_sql(spark, tmp_path, "documents.parquet/*.parquet")


def test_max_doc_id_keeps_all_occurrences_and_line_order_is_preserved(spark):
    texts = [f"first\n{BANNER}\n\nlast\n {BANNER.upper()}\r"] * 5
    rows = collect_sorted(drop_shared_lines(documents(spark, texts)))
    assert [tuple(row[2:]) for row in rows] == [("first\n\nlast", 5, 2)] * 4 + [
        (texts[0], 5, 0)
    ]


def test_counts_distinct_doc_ids_and_null_id_never_keeps_shared_line(spark):
    def get_ids_with_dropped_lines(ids):
        rows = drop_shared_lines(
            documents(spark, [BANNER] * len(ids), ids), min_documents=3
        ).collect()
        return {row.doc_id for row in rows if row.n_dropped}

    assert get_ids_with_dropped_lines([1, 1, 1, None, None]) == set()
    assert get_ids_with_dropped_lines([1, 2, 2, None]) == {1, None}


def test_drops_lines_per_row_when_doc_ids_are_duplicated(spark):
    docs_df = documents(spark, [f"{BANNER}\na", f"b\n{BANNER}", BANNER], [1, 1, 2])
    assert {
        row.kept_text for row in drop_shared_lines(docs_df, min_documents=2).collect()
    } == {"a", "b", BANNER}


def test_handles_document_with_many_lines(spark):
    unshared_lines = [prose(n, 1) for n in range(30_000)]
    docs_df = documents(spark, [f"\n{BANNER}\n".join(unshared_lines), BANNER])
    assert collect_sorted(drop_shared_lines(docs_df, min_documents=2))[
        0
    ].kept_text == "\n".join(unshared_lines)
