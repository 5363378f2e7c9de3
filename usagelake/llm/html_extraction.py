"""Extract the main text of web pages using a template inferred from the pages of each host.

A token's occurrence vector has one count per page of its host. It is represented as a sum of (page, count) hashes,
which supports partial aggregation before the shuffle, so no task has to hold all the pages or tokens of a host. Tokens
are counted per host but collected only per layout, which is the set of roles in a page and is bounded by the page size.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    least,
    lit,
    lower,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from usagelake.llm.html_copies import (
    TextContext,
    Passage,
    count_copies,
    get_text_contexts,
)
from usagelake.llm.html_pages import Page
from usagelake.llm.html_templates import (
    TokenKind,
    Placement,
    Slot,
    Template,
    Token,
    hash_layout,
    main_text,
    nest_classes,
    tokenize_page,
)
from usagelake.llm.rows import temp_column_name, sanitize_text
from usagelake.llm.tasks import Columns, with_computed_columns
from usagelake.operators.joins import skew_join
from usagelake.storage import materialize_measured

_MIN_PAGES = 5

_TEXT_CONTEXT_TYPE = pa.struct(
    dict.fromkeys(TextContext._fields, pa.bool_()) | {"article": pa.int64()}
)
_TOKENS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(Token._fields, pa.int64()) | {"cue": _TEXT_CONTEXT_TYPE})
)
_PLACEMENTS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(Placement._fields, pa.int64()) | {"is_record": pa.bool_()})
)
_IS_TEXT = f"kind = {TokenKind.TEXT.value}"


def infer_templates(
    pages: DataFrame,
    min_pages: int = _MIN_PAGES,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Infer a template per ``host`` from all its pages, with one row per ``role`` found in at least two pages.

    ``slot`` describes the element's typical content, and is null if the element belongs to its enclosing slot.
    ``fixed_texts`` lists the element's static template texts. A text needs the support of ``min_pages`` pages to
    qualify, regardless of the host's total page count. Exact and near duplicates of an article count as one page.
    """
    tokenized_pages = _tokenize_pages(pages, url_col, html_col)
    return _build_templates(
        tokenized_pages, _get_layout_roles(tokenized_pages), min_pages
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add ``text``: each page's article, without menus, headers, footers, ads, forms, comments and markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    ``templates`` may come from an earlier ``infer_templates`` call; by default they are inferred from ``pages``. Pages
    with no host or no template, and any parts of a page missing from the template, fall back to single-page inference.
    Null, empty and malformed HTML yields any recoverable text, or an empty string. Long pages are not truncated.
    Ties between slots go to the first. Duplicate pages each keep their article, empty input produces empty output, and
    an existing ``text`` column is overwritten.
    """
    tokenized_pages = _tokenize_pages(pages, url_col, html_col)
    layouts = _get_layout_roles(tokenized_pages)
    if templates is None:
        templates = _build_templates(tokenized_pages, layouts, _MIN_PAGES)
    host_col, layout_col, packed_col, template_col = (
        temp_column_name() for _ in range(4)
    )
    grouped_roles = skew_join(layouts, templates, ["host", "role"], "inner").groupBy(
        "host", "layout"
    )
    layout_templates = grouped_roles.agg(
        to_json(collect_list(struct("role", "slot", "fixed_texts")))
    )

    # Recompute the layout from the HTML, because a page-to-layout lookup table would be too large to broadcast.
    # Carry the serialized page through the join to avoid parsing it again.
    with_host = pages.withColumn(host_col, _extract_host(url_col))
    schema = f"{layout_col} long, {packed_col} binary"
    parsed = with_computed_columns(
        with_host,
        sanitize_text(html_col),
        schema,
        partial(_parse, layout_col, packed_col),
    )
    joined = parsed.join(
        materialize_measured(layout_templates.toDF(host_col, layout_col, template_col)),
        [host_col, layout_col],
        "left",
    )
    extracted = with_computed_columns(
        joined, col(packed_col), "text string", _extract, along=[col(template_col)]
    )
    return extracted.drop(host_col, layout_col, packed_col, template_col)


def _extract_host(url_col: str) -> Column:
    return lower(
        regexp_extract(
            sanitize_text(url_col),
            r"^\s*(?:(?:[\w+.-]+:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)",
            1,
        )
    )


def _tokenize_pages(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """Return the ``layout`` and ``tokens`` of each distinct ``page`` that has a ``host``."""
    with_host = pages.select(
        _extract_host(url_col).alias("host"), sanitize_text(html_col).alias("html")
    ).where("host != ''")
    schema = f"layout long, tokens {from_arrow_type(_TOKENS_TYPE).simpleString()}"
    tokenized_pages = with_computed_columns(
        with_host.withColumn("page", xxhash64("html")), col("html"), schema, _tokenize
    ).drop("html")
    return materialize_measured(tokenized_pages.dropDuplicates(["host", "page"]))


def _get_layout_roles(tokenized_pages: DataFrame) -> DataFrame:
    """Return one row per distinct ``host``, ``layout`` and ``role``."""
    elements = tokenized_pages.select("host", "layout", inline("tokens")).where(
        f"NOT {_IS_TEXT}"
    )
    return materialize_measured(
        elements.select("host", "layout", col("token").alias("role")).distinct()
    )


def _build_templates(
    tokenized_pages: DataFrame, layouts: DataFrame, min_pages: int
) -> DataFrame:
    page_tokens = tokenized_pages.select("host", "page", inline("tokens"))
    totals = page_tokens.groupBy("host", "token", "parent", "depth", "kind").agg(
        xxhash64(F.sum(xxhash64("page", "occurrences").cast("decimal(20)"))).alias(
            "vector"
        ),
        F.sum("pages").alias("pages"),
        F.sum("occurrences").alias("occurrences"),
        F.max("prose").alias("prose"),
        F.sum("shown_prose").alias("shown_prose"),
    )
    tokens = materialize_measured(totals.withColumn("recurs", col("pages") > 1))
    placements, slots = _infer_structure(tokens, layouts)

    # Near-duplicate detection depends on the slots, so recompute them once the duplicates are known.
    duplicates = materialize_measured(
        _find_duplicate_pages(page_tokens, tokens, placements, slots)
    )
    if not duplicates.isEmpty():
        tokens = _downweight_duplicates(
            tokens, page_tokens.join(duplicates, ["host", "page"]), min_pages
        )
        placements, slots = _infer_structure(tokens, layouts)
    with_slots = placements.select("host", "role").join(slots, ["host", "role"], "left")
    return with_slots.join(
        _find_fixed_texts(tokens, placements, min_pages), ["host", "role"], "left"
    )


def _infer_structure(
    tokens: DataFrame, layouts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the placements and slots of roles that occur in multiple pages."""
    elements = materialize_measured(_aggregate_element_tokens(tokens).where("recurs"))
    placements = materialize_measured(_compute_placements(elements, layouts))
    return placements, _aggregate_slots(elements, placements)


def _find_duplicate_pages(
    page_tokens: DataFrame, tokens: DataFrame, placements: DataFrame, slots: DataFrame
) -> DataFrame:
    """Return each ``page`` whose article is duplicated, with the number of ``copies``."""
    texts = page_tokens.where("cue IS NOT NULL").selectExpr(
        "host", "page", "token", "parent AS role", "prose", "cue"
    )
    recurring = materialize_measured(
        tokens.where(f"{_IS_TEXT} AND recurs").select("host", "token", "pages")
    )
    slot_stats = slots.selectExpr("host", "role AS slot", "slot AS usually")
    roles = materialize_measured(
        skew_join(
            placements.select("host", "role", "slot"), slot_stats, ["host", "slot"]
        )
    )
    passages = skew_join(
        skew_join(texts, recurring, ["host", "token"]), roles, ["host", "role"]
    ).fillna(1, ["pages"])
    sorted_passages = sort_array(collect_list(struct(*Passage._fields))).alias(
        "passages"
    )
    by_page = (
        passages.groupBy("host", "page")
        .agg(sorted_passages)
        .where("array_max(passages.pages) > 1")
    )
    copy_counts = with_computed_columns(
        by_page, col("passages"), "copies long", _count_copies, 1 << 14
    )
    return copy_counts.where("copies > 1").drop("passages")


def _downweight_duplicates(
    tokens: DataFrame, duplicate_page_tokens: DataFrame, min_pages: int
) -> DataFrame:
    """Reweight token statistics so that each of n duplicates counts as 1 / n of a page.

    Text that varies between duplicates still contributes to main slot selection, but its weight is capped at that of
    ``min_pages`` duplicates.
    """
    count_cols = ["pages", "occurrences", "shown_prose"]
    # Use decimals so that sums do not depend on aggregation order.
    excess_weight = (1 - 1 / col("copies")).cast("decimal(16, 15)")
    excess_counts = duplicate_page_tokens.groupBy("host", "token").agg(
        struct(
            *(
                F.sum(excess_weight * col(name)).cast("double").alias(name)
                for name in count_cols
            )
        ).alias("surplus")
    )
    joined = tokens.join(materialize_measured(excess_counts), ["host", "token"], "left")
    adjusted = joined.withColumns(
        {
            name: col(name) - coalesce(col("surplus")[name], lit(0))
            for name in count_cols
        }
    )
    lengths = {
        "prose": col("prose") * least(lit(1), min_pages * col("pages")),
        "shown_prose": adjusted.shown_prose,
    }
    return adjusted.withColumns(
        {name: value.cast("decimal(24, 9)") for name, value in lengths.items()}
    ).drop("surplus")


def _aggregate_element_tokens(tokens: DataFrame) -> DataFrame:
    """Sum text lengths per element token. ``prose`` counts each distinct text once, which downweights recurring ads."""
    length_cols = ["prose", "shown_prose"]
    texts_by_element = tokens.where(_IS_TEXT).groupBy(
        "host", col("parent").alias("role")
    )
    prose_lengths = texts_by_element.agg(
        *(F.sum(name).alias(name) for name in length_cols)
    )
    elements = (
        tokens.where(f"NOT {_IS_TEXT}")
        .drop(*length_cols)
        .withColumn("role", col("token"))
    )
    return elements.join(prose_lengths, ["host", "role"], "left").fillna(0, length_cols)


def _compute_placements(elements: DataFrame, layouts: DataFrame) -> DataFrame:
    """Compute the ``Placement`` of each element."""
    by_layout = skew_join(layouts, elements, ["host", "role"], "inner").groupBy(
        "host", "layout"
    )
    layout_tokens = by_layout.agg(collect_list(struct(*Token._fields)).alias("tokens"))
    nested = with_computed_columns(
        layout_tokens,
        col("tokens"),
        f"places {from_arrow_type(_PLACEMENTS_TYPE).simpleString()}",
        _nest_layout_classes,
        1 << 14,
    )
    return nested.select("host", inline("places")).distinct()


def _aggregate_slots(elements: DataFrame, placements: DataFrame) -> DataFrame:
    """Aggregate ``Slot`` statistics for each slot ``role`` across all layouts of its ``host``."""
    by_slot = elements.join(placements, ["host", "role"]).groupBy("host", "slot")
    totals = by_slot.agg(
        F.max("pages").alias("pages"),
        F.sum("prose").alias("prose"),
        F.sum("shown_prose").alias("shown"),
        F.sum(when(col("is_record"), col("prose")).otherwise(0)).alias("in_records"),
    )

    def safe_divide(numerator_col: str, denominator_col: str, default: float) -> Column:
        return coalesce(
            try_divide(col(numerator_col).cast("double"), denominator_col), lit(default)
        )

    novelty = least(safe_divide("prose", "shown", 1), lit(1))
    stats = Slot(
        safe_divide("prose", "pages", 0), novelty, safe_divide("in_records", "prose", 0)
    )
    slot = struct(*(value.alias(name) for name, value in stats._asdict().items()))
    return totals.select("host", col("slot").alias("role"), slot.alias("slot"))


def _find_fixed_texts(
    tokens: DataFrame, placements: DataFrame, min_pages: int
) -> DataFrame:
    """Find static template texts: frequent texts whose vector matches their element's class or its parent class."""
    texts = tokens.where(_IS_TEXT).where(F.round("pages") >= min_pages)
    with_placements = skew_join(
        texts.selectExpr("host", "parent AS role", "token", "vector AS own"),
        placements,
        ["host", "role"],
    )
    fixed_texts = with_placements.where("own IN (vector, outer_vector)")
    return fixed_texts.groupBy("host", "role").agg(
        sort_array(collect_list("token")).alias("fixed_texts")
    )


def _tokenize(htmls: pa.StringArray) -> Columns:
    layouts, tokens = [], []
    for page in map(Page, htmls.to_pylist()):
        contexts = get_text_contexts(page)
        layouts.append(hash_layout(page))
        tokens.append(
            [(*token, contexts.get(token.token)) for token in tokenize_page(page)]
        )
    return {
        "layout": pa.array(layouts, pa.int64()),
        "tokens": pa.array(tokens, _TOKENS_TYPE),
    }


def _parse(layout_name: str, packed_name: str, htmls: pa.StringArray) -> Columns:
    layouts, packed = [], []
    for page in map(Page, htmls.to_pylist()):
        layouts.append(hash_layout(page))
        packed.append(page.packed())
    return {
        layout_name: pa.array(layouts, pa.int64()),
        packed_name: pa.array(packed, pa.binary()),
    }


def _to_named_tuples(structs: pa.StructArray, kind: type, **nested_types: type) -> list:
    """Convert structs to named tuples of type ``kind``, using ``nested_types`` for nested structs.

    Nulls become ``None``. Conversion is column-wise, which is several times faster than row-wise.
    """

    def convert_field(name: str) -> list:
        values = structs.field(name)
        if name in nested_types:
            return _to_named_tuples(values, nested_types[name])
        return (
            values.to_pylist()
            if values.null_count
            else values.to_numpy(zero_copy_only=False).tolist()
        )

    rows = zip(
        structs.is_valid().to_numpy(zero_copy_only=False).tolist(),
        zip(*map(convert_field, kind._fields)),
    )
    return [kind(*values) if is_valid else None for is_valid, values in rows]


def _to_named_tuple_lists(
    lists: pa.ListArray, kind: type, **nested_types: type
) -> Iterator[list]:
    tuples = iter(_to_named_tuples(lists.flatten(), kind, **nested_types))
    return (
        list(islice(tuples, length)) for length in lists.value_lengths().to_pylist()
    )


def _nest_layout_classes(layouts: pa.ListArray) -> Columns:
    placements = [
        nest_classes(tokens) for tokens in _to_named_tuple_lists(layouts, Token)
    ]
    return {"places": pa.array(placements, _PLACEMENTS_TYPE)}


def _count_copies(pages: pa.ListArray) -> Columns:
    counts = [
        count_copies(passages)
        for passages in _to_named_tuple_lists(
            pages, Passage, cue=TextContext, usually=Slot
        )
    ]
    return {"copies": pa.array(counts, pa.int64())}


@lru_cache(maxsize=1024)
def _parse_template(source: str | None) -> Template:
    entries = json.loads(source or "[]")
    slots = {
        entry["role"]: Slot(**entry["slot"]) if entry.get("slot") else None
        for entry in entries
    }
    return Template(
        slots,
        frozenset(text for entry in entries for text in entry.get("fixed_texts") or ()),
    )


def _extract(packed: pa.BinaryArray, templates: pa.StringArray) -> Columns:
    pages = zip(map(Page.unpacked, packed.to_pylist()), templates.to_pylist())
    return {
        "text": pa.array(
            [
                main_text(page, _parse_template(template_json))
                for page, template_json in pages
            ],
            pa.string(),
        )
    }
