"""Synthetic test texts and helpers for building DataFrames from them."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "x",
    "12345 !!!",
    "Ünïcode ÉCOLE İstanbul ǅ straße",
    "no break em　wide\u0085next\x1cfile line",
    "日本語のテキスト、そして emoji 😀👩‍👩‍👧 𝒳",
    "nul\x00inside and a � mark ▁ block",
    "  leading and trailing  \r\n",
    "same\nsame\n\nsame \nsame\n",
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    texts = pa.array(texts, pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))


def collect_sorted(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row[0])


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def prose(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def make_random_texts(
    fragments: Sequence[str], n_texts: int, max_fragments: int
) -> list[str]:
    rng = random.Random(n_texts)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(n_texts)
    ]


def make_texts_without_spaces(length: int) -> list[str]:
    """Return one random text without spaces per alphabet: Base64, lowercase letters and Chinese characters."""
    alphabets = (
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase,
        [*map(chr, range(0x4E00, 0x5E00))],
    )
    return [
        "".join(random.Random(length).choices(alphabet, k=length))
        for alphabet in alphabets
    ]
