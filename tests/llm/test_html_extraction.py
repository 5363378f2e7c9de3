import html
import re
import sys

import pytest
from pyspark.sql.functions import col, regexp_replace

from tests.llm.texts import collect_sorted, make_random_texts, prose
from tests.samples import executed_plan
from usagelake.llm.html_extraction import infer_templates, extract_main_text
from usagelake.llm.html_pages import Page
from usagelake.llm.html_templates import Template, main_text
from usagelake.llm.queries import page_articles
from usagelake.llm.tables import read_corpus

LAYOUTS = {
    "labelled": """<header><h1>Site</h1></header><nav>{menu}</nav><div class="cookie-notice">{legal}</div>
        <main><article><header><h1>{title}</h1></header>{body}<aside>{advert}</aside></article>
        <section id="comments">{comments}</section><form><p>Sign up</p></form></main><footer>{legal}</footer>""",
    "opaque": """<div class=a>{menu}</div><div class=b><p>{legal}</div><div class=c>{advert}</div><div class=d>
        <h1>{title}</h1><div class=e>Read on after the break</div>{body}<p>Follow us for more</p></div>
        <div class=f>{comments}</div>""",
    "nameless": "<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{advert}</div><div><p>{legal}</p></div>",
    "table": "<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}<tr><td>Contact</table></form>",
    "all_in_one": """<title>{title} | Site</title><div class=k><h2>{title}</h2><div class=l>{advert}</div>{body}
        <ul><li>{menu}</ul><div class=m>{comments}</div></div>""",
    "blog": """<div class=post><div class=post-header><h1>{title}</h1><p>{advert}</div>
        <div class=post-body>{body}</div></div><div class=w>{comments}</div>""",
    "headline_apart": """<div class="page has-sidebar"><div class=t><h1>{title}</h1></div><div class=u>{body}</div>
        <div class=v>{advert}</div></div>""",
}


def make_synthetic_page(layout, n):
    """Return the HTML of a synthetic page and its expected main text."""
    blocks = [prose((n, "title"), 5), *(prose((n, k), 30) for k in range(1 + n % 4))]
    comment_template = "<div class=g><div class=h>{}</div><p>{}</div>"
    comments = (
        comment_template.format(prose((n, k), 1), prose((k, n, 0), 45))
        for k in range(n % 5)
    )
    parts = {
        "title": blocks[0],
        "body": "".join(f"<p>{block}</p>" for block in blocks[1:]),
        "menu": "".join(
            f'<a href="/{word}">{word}</a> ' for word in prose("menu", 6).split()
        ),
        "legal": prose("legal", 600),
        "advert": prose(("advert", n % 3), 20),
        "comments": "".join(comments),
    }
    return LAYOUTS[layout].format(**parts), "\n".join(blocks)


def pages(spark, rows):
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "page_id long, url string, html string",
    )


def extract_from_single_host(spark, markups):
    return [
        row.text
        for row in collect_sorted(
            extract_main_text(
                pages(spark, [("a.example", markup) for markup in markups])
            )
        )
    ]


def extract_without_template(markup):
    return main_text(Page(markup), Template({}, frozenset()))


@pytest.mark.parametrize("host", ["{layout}.example.org", "one.example.org"])
def test_separates_articles_from_boilerplate_in_all_layouts(spark, host):
    cases = [
        (layout, *make_synthetic_page(layout, n))
        for layout in LAYOUTS
        for n in range(12)
    ]
    rows = [
        (f"https://{host.format(layout=layout)}/page", markup)
        for layout, markup, _ in cases
    ]
    for (layout, _, expected), row in zip(
        cases, collect_sorted(extract_main_text(pages(spark, rows)))
    ):
        assert row.text == expected, layout


def test_precomputed_template_removes_boilerplate_only_for_matching_host(spark):
    templates = infer_templates(
        pages(
            spark,
            [
                ("http://a.example/", make_synthetic_page("opaque", n)[0])
                for n in range(8)
            ],
        )
    )
    markup, expected = make_synthetic_page("opaque", 99)
    new_pages_df = pages(
        spark,
        [
            ("HTTPS://user@A.example:8080?x", markup),
            ("http://b.example/", markup),
            (None, markup),
        ],
    )
    assert [
        row.text == expected
        for row in collect_sorted(extract_main_text(new_pages_df, templates))
    ] == [True, False, False]


def test_infers_template_for_small_section_of_large_host(spark):
    cases = [
        make_synthetic_page(layout, n)
        for layout, size in (("opaque", 8), ("labelled", 400))
        for n in range(size)
    ]
    markups, expected = zip(*cases)
    assert extract_from_single_host(spark, markups) == list(expected)


def test_infers_templates_for_many_layouts_with_bounded_row_size(spark, many_tasks):
    cases = [make_synthetic_page("opaque", n) for n in range(31 * 8)]
    markups = [
        f"<div class=x{prose(n % 31, 1)}>{markup}</div>"
        for n, (markup, _) in enumerate(cases)
    ]
    assert extract_from_single_host(spark, markups) == [
        expected for _, expected in cases
    ]
    templates = infer_templates(
        pages(spark, [("a.example", markup) for markup in markups])
    )
    assert max(len(str(row)) for row in templates.collect()) < 500


def test_duplicate_pages_keep_article_text(spark):
    markup, expected = make_synthetic_page("labelled", 3)
    duplicates_df = pages(spark, [("http://a.example/", markup)] * 9)
    assert {row.text for row in extract_main_text(duplicates_df).collect()} == {
        expected
    }


def test_exact_and_near_duplicates_keep_shared_paragraphs(spark):
    shared = [prose(("shared", k), 30) for k in range(4)]
    body = "".join(f"<p>{block}</p>" for block in shared)
    legal = f"<div><p>{prose('legal', 600)}</div>"
    cases = []
    for size in (5, 200):
        for n in range(size):
            unique_text = prose(n, 30)
            line = prose((n, "line"), 5)
            variants = {
                "near": (
                    f"<article><h1>T</h1>{body}<p>{unique_text}</article>",
                    ["T", *shared, unique_text],
                ),
                "retitled": (
                    f"<article><h1>{line}</h1>{body}<p>{unique_text}</article>",
                    [line, *shared, unique_text],
                ),
                "short": (
                    f"<article><h1>T</h1><p>{shared[0]}<p>{line}</article>",
                    ["T", shared[0], line],
                ),
                "lead": (
                    f"<article><h1>T</h1><div id=a>{unique_text}</div><div id=b>{body}</article>",
                    ["T", unique_text, *shared],
                ),
                "dated": (
                    f"<div><h1>T</h1><div id=a>{line}</div>{body}</div>",
                    ["T", line, *shared],
                ),
                "legal": (
                    f"<div><h1>T</h1>{body}<p>{unique_text}</div>{legal}",
                    ["T", *shared, unique_text],
                ),
                "exact": (
                    f"<article><h1>T</h1>{body}<p>{shared[0]}</article>",
                    ["T", *shared, shared[0]],
                ),
            }
            cases += [
                (f"{name}{size}.example", *variant)
                for name, variant in variants.items()
            ]
    rows = collect_sorted(extract_main_text(pages(spark, [case[:2] for case in cases])))
    assert {
        host
        for (host, _, blocks), row in zip(cases, rows)
        if row.text != "\n".join(blocks)
    } == set()


def test_large_duplicate_group_keeps_content_and_drops_host_boilerplate(spark):
    extra_elements = "<h2>Subheading</h2><ul><li>one<li>two</ul><blockquote>Quote</blockquote><div class=z>Box</div>"
    notices = f"<p>{prose('disclaimer', 200)}<p>Follow"
    markup, text = make_synthetic_page("opaque", 103)
    cases = []
    for host, endings in (
        ("exact.example", ["The end"] * 200),
        ("near.example", [prose(n, 9) for n in range(200)]),
    ):
        cases += [(host, *make_synthetic_page("opaque", n)) for n in range(8)]
        for ending in endings:
            duplicate = markup.replace(
                "<p>Follow", f"{extra_elements}<p>{ending}<p>Follow"
            )
            cases.append(
                (host, duplicate, f"{text}\nSubheading\none\ntwo\nQuote\nBox\n{ending}")
            )
    pages_df = pages(
        spark, [(host, page.replace("<p>Follow", notices)) for host, page, _ in cases]
    )
    rows = collect_sorted(extract_main_text(pages_df))
    assert {
        host for (host, _, expected), row in zip(cases, rows) if row.text != expected
    } == set()


def test_applying_templates_parses_each_page_once(spark):
    rows = [("a.example", make_synthetic_page("opaque", n)[0]) for n in range(8)]
    plan = executed_plan(extract_main_text(pages(spark, rows)))
    assert (
        sum("EvalPython" in node and "html#" in node for node in plan.splitlines()) == 1
    )


def test_shuffle_join_preserves_parsed_pages(spark, many_tasks):
    # Synthetic malformed and deeply nested markup.
    tags = "<p> </p> <li> <td> <div> </div> <h1> </h1> <a> </a> <article> <nav> <form> text é😀 &amp; &#xD800; \x00"
    markups = ["", "<div>" * 5_000 + "deep", *make_random_texts(tags.split(), 300, 25)]
    markups += [make_synthetic_page(layout, 7)[0] for layout in LAYOUTS]
    rows = collect_sorted(
        extract_main_text(pages(spark, [(None, markup) for markup in markups]))
    )
    assert [row.text for row in rows] == [
        extract_without_template(markup) for markup in markups
    ]
    assert list(rows[0].asDict()) == ["page_id", "url", "html", "text"]


def test_collapses_unicode_whitespace_to_single_space():
    for space in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        assert (
            extract_without_template(f"<p>{space}a{space}b{space}<p>c{space * 2}d")
            == "a b\nc d"
        )


@pytest.mark.parametrize("padding", [0, 10_000])
@pytest.mark.parametrize(
    "mark", ["CLASS=ad", "Role=navigation", "id=menu", "style=display:none", "hidden"]
)
def test_respects_attributes_in_start_tags_of_any_length(mark, padding):
    assert (
        extract_without_template(
            f'<p>yes<span title="{"x" * padding}" {mark}>no</span>'
        )
        == "yes"
    )


@pytest.mark.parametrize(
    "markup, expected",
    [
        ("", ""),
        ("just  text < here", "just text < here"),
        ("<p>a&amp;b &lt;i&gt; &#233;&nbsp;&amp;amp;</p>", "a&b <i> é &amp;"),
        (
            "<P>one<b>two<BR>three<p> four\n\tfive </i></p><p> </p>",
            "onetwo\nthree\nfour five",
        ),
        (
            '<script>x="</p><p>no"</script><!-- <p>no --><p title="a>b">yes<style>p{}</style>',
            "yes",
        ),
        (
            '<p>a <span hidden>no</span><button>no</button>b</p><div style="display: none"><p>no</div>',
            "a b",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><th>d<td>e<tr><th>f<td>g</table>",
            "a\nb\nc\nd\ne\nf\ng",
        ),
        ("<article><p>twice<p>twice</article><footer>no", "twice\ntwice"),
        ("<nav>only a menu</nav><article></article>", ""),
        ("<p>cut <a href=", "cut"),
        ('<pre>x <span class="comment"># why</span></pre>', "x # why"),
        (
            "<div><h1>a</h1><p>long lead<div><div><h2>b</h2><p>c</div><div><h2>d</h2><p>e",
            "a\nlong lead\nb\nc\nd\ne",
        ),
    ],
)
def test_extracts_text_from_markup(markup, expected):
    assert extract_without_template(markup) == expected


def test_pathological_markup_parses_in_linear_time():
    for fragment in (
        "<div>",
        "<div><h1>x",
        "<a ",
        "<!--",
        "<script>",
        "</p>",
        "<b><p>",
        '<a b="',
        "&#9",
        "<",
    ):
        extract_without_template(fragment * 30_000)
    assert extract_without_template("&#" + "9" * 10_000) == "�"
    tags = "<p> </p> <li> <td> <tr> <div> </div> <h1> </h1> <b> </b> <a> <article> <nav> <form> text <!-- --> <svg/>"
    for markup in make_random_texts(tags.split(), 3000, 25):
        assert "<p>" not in extract_without_template(markup)


def test_extracts_exact_article_text_from_sample(spark, medium_inputs):
    html_by_id = {
        row.page_id: row.html
        for row in read_corpus(spark, medium_inputs, "pages").collect()
    }
    rows = page_articles(spark, medium_inputs).collect()
    assert len(rows) == len(html_by_id)
    for row in rows:
        parts = re.split(
            "<[^>]*>",
            re.search("(?s)<article>(.*)</article>", html_by_id[row.page_id])[1],
        )
        expected = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        assert (row.text, row.n_chars) == (expected, len(expected))


def test_templates_extract_sample_articles_without_semantic_markup(spark, large_inputs):
    obfuscated_html = col("html")
    semantic_tags = "(nav|article|footer)>"
    for pattern, replacement in (
        (f"<{semantic_tags}", "<div id=x$1>"),
        (f"</{semantic_tags}", "</div>"),
        ('"ad"', "w"),
        ("(</?)h1>", "$1p>"),
    ):
        obfuscated_html = regexp_replace(obfuscated_html, pattern, replacement)
    actual_df = extract_main_text(
        read_corpus(spark, large_inputs, "pages").withColumn("html", obfuscated_html)
    )
    expected_df = page_articles(spark, large_inputs).select("page_id", "text")
    assert expected_df.exceptAll(actual_df.select("page_id", "text")).isEmpty()
