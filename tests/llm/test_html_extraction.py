from random import Random

import pytest

from tests.llm.corpus import extra_columns_preserved, random_text, add_extra_columns
from tests.records import frame
from tillworks.llm.html_extraction import infer_templates, extract_main_text
from tillworks.llm.html_page import Page
from tillworks.llm.html_template import Template

SCHEMA = "page_id bigint, url string, html string"
BOILERPLATE_NOTICE = random_text(Random(0), 70)

# Synthetic site layouts. The last three have no semantic tags or descriptive class names.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article>{article}<aside>{advert}</aside>
        <section id="comments">{comments}</section></article></main><footer>{notice}</footer>""",
    "named": """<div class="page has-sidebar"><div id="topMenu">{menu}</div><div class="cookie-bar">{notice}</div>
        <div class="story">{article}<div class="ad-slot">{advert}</div></div><div class="comment-list">{comments}</div>
        <form><label>Name</label><button>Send</button></form></div>""",
    "opaque": """<div class="a">{menu}</div><div class="b"><p>{notice}</p></div><div class="c">{advert}</div>
        <div class="d">{article}<p>Thanks for reading.</p></div><div class="e">{comments}</div>""",
    "bare": "<div>{menu}</div><div>{notice}</div><div>{article}</div><div>{comments}</div>",
    "table": "<table><tr><td>{menu}<td>{article}<td><p>{advert}<p>More<tr><td>{notice}</table>",
}


def page(rng, layout):
    """Generate a random page and return its HTML and expected article text."""
    title = random_text(rng, 5)
    paragraphs = [
        random_text(rng, rng.randint(4, 60)) for _ in range(rng.randint(1, 7))
    ]
    parts = {
        "article": f"<h1>{title}</h1>"
        + "".join(f"<p>{text}</p>" for text in paragraphs),
        "menu": "<ul>"
        + "".join(f'<li><a href="/">{random_text(rng, 2)}</a>' for _ in range(6))
        + "</ul>",
        "comments": "".join(
            f'<div class="f"><h4>{random_text(rng, 1)}</h4><p>{random_text(rng, 20)}</p></div>'
            for _ in range(rng.randrange(4))
        ),
    }
    body = LAYOUTS[layout].format(
        **parts, notice=BOILERPLATE_NOTICE, advert=random_text(rng, 12)
    )
    return (
        f"<html><head><title>{title}</title></head><body>{body}</body></html>",
        "\n\n".join([title, *paragraphs]),
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("just  text", "just text"),
        ("<nav>Home</nav><footer>Bye</footer>", ""),
        ("<div>Around</div><article> </article>", ""),
        (
            "<p>a &amp; b&nbsp;&#233;&#x41; &lt;p&gt; &amp;lt;\n\t c</p>",
            "a & b éA <p> &lt; c",
        ),
        (
            "<P>un<b>bro</b>ken<br>line<br> <br>next<p>open",
            "unbroken line\n\nnext\n\nopen",
        ),
        (
            '<p title="a>b">1 < 2<script>"</p>"</script><!-- <p>no --> end<style>p{}</style>',
            "1 < 2 end",
        ),
        (
            "<p>shown<span hidden>not <span>this</span></span> too<button>Go</button><!-- never closed",
            "shown too",
        ),
        (
            "<p>twice</p><p>twice</p></div></p><ul><li>x<li>y</ul>",
            "twice\n\ntwice\n\nx\n\ny",
        ),
        (
            "<article><header><h1>T</h1>By me</header><p>Body<article>Reply</article></article>",
            "T\n\nBody",
        ),
        (
            "<article><header><p>News<h1>T</h1></header><p>Body<aside><h1>More</h1></aside></article>",
            "T\n\nBody",
        ),
        (
            "<article><aside><h1>Offer</h1></aside><h1>T</h1><p>Body</article>",
            "T\n\nBody",
        ),
        (
            '<div class="sidebar-wrap"><main><h2>T</h2><p>Body</main><div class="sidebar">Long side</div>',
            "T\n\nBody",
        ),
        (
            '<article><p><a href="/">All link</a></p><ul><li><a href="/">Next</a></ul></article>',
            "All link",
        ),
        (
            '<form><div class="sidebar">Side</div><div><h1>Title</h1><p>Some body</div></form>',
            "Title\n\nSome body",
        ),
        ('<div class="x">tie</div><div class="y">TIE</div>', "tie"),
        pytest.param(
            "<div>" * 20_000 + f"deep &#{'9' * 5000};", "deep \ufffd", id="deep"
        ),
    ],
)
def test_extracts_main_text_without_template(html, text):
    assert Template(None).main_text(Page(html)) == text


def test_token_classes_must_be_ordered_and_nested():
    template = Template(
        '{"classes": [{"tokens": [2, 4, 6], "pages": 9}, {"tokens": [10, 12], "pages": 9}]}'
    )
    assert sorted(template.valid_orders([2, 10, 1, 12, 10, 12, 4, 6])) == [
        [2, 4, 6],
        [10, 12],
    ]
    assert (
        template.valid_orders([2, 10, 4, 12, 6])
        == template.valid_orders([2, 10, 12, 12, 10, 4, 6])
        == [[2, 4, 6]]
    )
    slots = template.nest([2, 10, 1, 12, 10, 3, 12, 5, 4, 10, 7, 12, 6])[0]
    assert slots[2] == slots[5] and len({slots[2], slots[7], slots[10], None}) == 4


def test_interrupted_token_class_does_not_affect_later_slots():
    template = Template(
        '{"classes": [{"tokens": [2, 5], "pages": 9}, {"tokens": [10, 12], "pages": 9}]}'
    )
    assert template.nest([2, 10, 5, 12, 7])[0][-1] == template.nest([7])[0][-1]


def test_extracts_articles_from_every_layout(spark):
    rng = Random(1)
    cases = [
        (f"http://{layout}.example/{n}", *page(rng, layout))
        for layout in LAYOUTS
        for n in range(25)
    ]
    cases += [
        (f"http://alone-{n}.example/", *page(rng, ("semantic", "named")[n % 2]))
        for n in range(10)
    ]
    # Add a host with only duplicates, an article that makes up a third of its host's pages, and edge cases.
    cases += [("http://copies.example/", *page(rng, "semantic"))] * 6 + [cases[50]] * 12
    long_text = random_text(rng, 200_000)
    cases += [
        ("http://semantic.example/", f"<article><p>{long_text}", long_text),
        (None, *page(rng, "semantic")),
    ]
    cases += [("http://opaque.example/", None, ""), ("no scheme", "", "")]

    extra_columns = ("host", "template", "row", "page")
    pages = frame(
        spark,
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)],
        SCHEMA,
    )
    rows = sorted(
        extract_main_text(add_extra_columns(pages, "text", *extra_columns)).collect()
    )
    assert [
        (row.url, row.text)
        for row, case in zip(rows, cases, strict=True)
        if row.text != case[2]
    ] == []
    assert extra_columns_preserved(rows, *extra_columns)
    assert all(
        Template(None).main_text(Page(html)) != text for _, html, text in cases[50:75]
    ), "markup alone fails"


def find_extraction_mismatches(spark, cases, templates=None):
    """Extract `cases` as pages of a single host and return the indices whose text differs from the expected text."""
    pages = frame(
        spark,
        [(n, f"http://a.example/{n}", html) for n, (html, _) in enumerate(cases)],
        SCHEMA,
    )
    rows = sorted(extract_main_text(pages, templates).collect())
    return [
        row.page_id
        for row, (_, text) in zip(rows, cases, strict=True)
        if row.text != text
    ]


def test_infers_templates_for_rare_layouts_of_large_host(spark):
    rng = Random(4)
    counts = {"opaque": 25, "bare": 12, "table": 5, "semantic": 600}
    assert (
        find_extraction_mismatches(
            spark,
            [
                page(rng, layout)
                for layout, count in counts.items()
                for _ in range(count)
            ],
        )
        == []
    )


def test_detects_rare_layout_inside_shared_host_wrapper(spark):
    rng = Random(5)
    wrapper = '<div class="u">{}</div><div class="v">{}</div>'
    banner = f'<div class="w"><p>{random_text(rng, 300)}</p></div>'
    cases = [(banner, *page(rng, "opaque")) for _ in range(10)] + [
        ("", *page(rng, "semantic")) for _ in range(200)
    ]
    assert (
        find_extraction_mismatches(
            spark,
            [(wrapper.format(header, html), text) for header, html, text in cases],
        )
        == []
    )


def test_duplicate_rows_do_not_mask_rare_layout(spark):
    rng = Random(6)
    assert (
        find_extraction_mismatches(
            spark,
            [page(rng, "opaque") for _ in range(8)] + [page(rng, "semantic")] * 200,
        )
        == []
    )


@pytest.mark.parametrize(
    "copied",
    [
        "<h1>{}</h1><p>{}</p><blockquote>{}</blockquote>",
        "<blockquote>{}</blockquote><h1>{}</h1><p>{}</p>",
        "<blockquote>{}</blockquote><p>{}</p><p>{}</p>",
        '<div class="k"><h1>{}</h1><p>{}</p><p>{}</p></div>',
    ],
)
def test_duplicated_article_with_rare_tag_is_not_treated_as_template(spark, copied):
    rng = Random(7)
    layout = '<div class="c">{}</div><div class="d">{}</div>'
    articles = [(copied, [random_text(rng, 20) for _ in range(3)])] * 6
    articles += [
        ("<h1>{}</h1><p>{}</p><p>{}</p>", [random_text(rng, 20) for _ in range(3)])
        for _ in range(100)
    ]
    cases = [
        (layout.format(random_text(rng, 25), html.format(*texts)), "\n\n".join(texts))
        for html, texts in articles
    ]
    assert find_extraction_mismatches(spark, cases) == []


def test_template_applies_to_unseen_tag_set(spark):
    rng = Random(8)
    *training_pages, (html, text) = [page(rng, "semantic") for _ in range(100)] + [
        page(rng, "opaque") for _ in range(9)
    ]
    templates = infer_templates(
        frame(
            spark,
            [(None, "http://a.example/", html) for html, _ in training_pages],
            SCHEMA,
        )
    )
    assert (
        find_extraction_mismatches(
            spark, [(html + '<div class="new">Hello</div>', text)], templates
        )
        == []
    )


def test_template_applies_to_unseen_pages(spark):
    rng = Random(2)
    *training_pages, (html, text) = [page(rng, "opaque") for _ in range(9)]
    templates = infer_templates(
        frame(
            spark,
            [(None, "http://a.example/", html) for html, _ in training_pages],
            SCHEMA,
        )
    )
    assert (
        extract_main_text(
            frame(spark, [(1, "HTTP://A.example/new", html)], SCHEMA), templates
        )
        .first()
        .text
        == text
    )


def test_heading_shared_by_all_articles_is_kept_with_its_section(spark):
    rng = Random(3)
    layout = """<div class="d"><h1>{}</h1><p>{}</p><div class="x"><h3>Advertisement</h3></div><p>{}</p>
        <h2>Steps</h2><h3>First</h3><ol><li>{}</ol><h2>See also</h2><ul><li><a href="/">{}</a></ul></div>"""
    texts = [[random_text(rng, 30) for _ in range(5)] for _ in range(8)]
    pages = frame(
        spark,
        [
            (n, "http://a.example/", layout.format(*parts))
            for n, parts in enumerate(texts)
        ],
        SCHEMA,
    )
    actual = [
        row.text.split("\n\n") for row in sorted(extract_main_text(pages).collect())
    ]
    assert actual == [[*parts[:3], "Steps", "First", parts[3]] for parts in texts]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(frame(spark, [], SCHEMA)).collect() == []
