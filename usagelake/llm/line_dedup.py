"""Cross-document line deduplication to remove boilerplate such as licences, footers and banners."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from usagelake.llm.rows import (
    ROW_KEY,
    join_results,
    select_keyed_texts,
    temp_column_name,
    sanitize_text,
)
from usagelake.operators.joins import skew_join
from usagelake.storage import materialize_measured

_LINE_HASH_COLUMNS = ("hash_high", "hash_low")


def drop_shared_lines(
    docs: DataFrame,
    min_documents: int = 5,
    min_chars: int = 40,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate lines found in at least ``min_documents`` documents, keeping them in the one with the largest id.

    Text is split on line feeds. Lines are normalized by trimming ASCII whitespace and lowercasing A-Z, then compared
    by a 128-bit hash. Lines with fewer than ``min_chars`` code points after normalization are always kept.

    Adds ``kept_text``, ``n_lines`` (before deduplication; 1 for null or empty text) and ``n_dropped``. Rows with the
    same id count as one document. All rows with a null id also count as one document, which never has the largest id.
    Every row is preserved regardless of length, even if all its lines are dropped, and empty input gives empty output.
    Existing columns with the output names are overwritten.
    """
    lines = materialize_measured(
        _line_hashes(select_keyed_texts(docs, id_col, text_col), min_chars)
    )
    line_doc_pairs = lines.select(*_LINE_HASH_COLUMNS, "id").distinct()
    shared_lines = line_doc_pairs.groupBy(*_LINE_HASH_COLUMNS).agg(
        count("*").alias("n_documents"), F.max("id").alias("keeper")
    )
    shared_lines = materialize_measured(
        shared_lines.filter(col("n_documents") >= min_documents)
    )
    duplicate_lines = skew_join(
        lines, shared_lines, _LINE_HASH_COLUMNS, "inner"
    ).filter("NOT id <=> keeper")

    dropped_col = temp_column_name()
    lines_col = temp_column_name()
    dropped_positions = materialize_measured(
        duplicate_lines.groupBy(*ROW_KEY).agg(
            collect_set("position").alias(dropped_col)
        )
    )
    joined = join_results(docs, dropped_positions, id_col, text_col).withColumn(
        lines_col, split(sanitize_text(text_col), "\n")
    )
    kept_positions = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    deduplicated_text = array_join(
        transform(kept_positions, lambda position: get(lines_col, position)), "\n"
    )
    output_columns = {
        "kept_text": when(isnull(dropped_col), sanitize_text(text_col)).otherwise(
            deduplicated_text
        ),
        "n_lines": size(lines_col).cast("long"),
        "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("long"),
    }
    return joined.withColumns(output_columns).drop(dropped_col, lines_col)


def _line_hashes(texts: DataFrame, min_chars: int) -> DataFrame:
    lines = texts.select(
        *ROW_KEY, posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(string.whitespace))).filter(
        length("line") >= min_chars
    )
    normalized = trimmed.withColumn("line", _lower_ascii(col("line")))
    hash_columns = (
        xxhash64(lit(name), "line").alias(name) for name in _LINE_HASH_COLUMNS
    )
    return normalized.select(*ROW_KEY, "position", *hash_columns)


def _lower_ascii(line: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but is only equivalent for ASCII text."""
    translated = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(line) == length(line), lower(line)).otherwise(translated)
