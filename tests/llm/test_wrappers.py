"""Test HTML parsing, tree matching and wrapper induction on synthetic sites."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import generate_text, read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, make_df, get_sample_dir
from tillhouse.llm.dom import parse_page
from tillhouse.llm.jobs import main_texts
from tillhouse.llm.trees import Shape, match_trees, outline
from tillhouse.llm.wrappers import extract_main_text, induce_wrappers

PAGES_SCHEMA = "page_id long, url string, html string"
BOILERPLATE_TEXT = generate_text("small print", 300)


def blocks(html):
    text_blocks = [block for slot in outline(parse_page(html))[1] for block in slot]
    return [block.text for block in sorted(text_blocks, key=lambda block: block.place)]


def make_shape(label, *children):
    return Shape(label, 1 + sum(child.size for child in children), children)


def make_article_blocks(number):
    return [
        f"Headline {number}",
        *(generate_text(f"{number} {i}", 40) for i in range(2 + number % 3)),
    ]


def unmarked_page(number):
    """Build a page with more boilerplate than article text and no semantic markup to tell them apart."""
    headline, *paragraphs = make_article_blocks(number)
    banner = "<ul><li>Open late today</li></ul>" if number == 2 else ""
    return f"""<body>{banner}<div class=a>The Daily Made-Up</div>
        <div class=b><a href=/{number}>Story {number + 1}</a></div>
        <div class=c><h1>{headline}</h1><div class=d>Print this page</div><p>{"<p>".join(paragraphs)}</div>
        <div class=e>Served in {number} ms</div><div class=f>{BOILERPLATE_TEXT}</div>"""


def make_site_df(spark, htmls, host="news.test"):
    return make_df(
        spark,
        [(i, f"http://{host}/{i}", html) for i, html in enumerate(htmls)],
        PAGES_SCHEMA,
    )


def collect_texts(extracted_df):
    return [row.text for row in extracted_df.orderBy("page_id").collect()]


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p> a\n <b>b</b>c &amp;lt; &eacute;&#x41;&nbsp;</p>d<br>e",
            ["a bc &lt; éA", "d", "e"],
        ),
        ("<p><b>one<br><p>two</b> three</p>", ["one", "two three"]),
        (
            '<title>t</title><script>"</p>"</SCRIPT ><style>p{}</style><!-- <p>c --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul><table><tr><td>e<td>f<tr><td>g</table>",
            list("abcdefg"),
        ),
        (
            "<nav>n</nav><header>h</header><aside>s</aside><form>f</form><p>a<footer>f</footer>",
            ["a"],
        ),
        (
            "<p>a<span class=ad>x<span>y</span>z</span>b</p><div id=userComments><article>c</article></div>",
            ["ab"],
        ),
        (
            '<p hidden>x<p style="display: none">y<div role=navigation>z</div><p class=download>a',
            ["a"],
        ),
        (
            "<article><header><h1><i>a</i></h1>by someone</header><p>b</article>",
            ["a", "b"],
        ),
        (
            "<form><div class=has-sidebar><h1>a</h1><p>b c d</p><div class=sidebar>x</div></div></form>",
            ["a", "b c d"],
        ),
        pytest.param(
            "<div>a" * 5000 + "<nav>x</nav>" + "</div>b" * 5000,
            ["a"] * 5000 + ["b"] * 5000,
            id="deep",
        ),
        pytest.param(
            "&#" + "9" * 5000 + ";<!-- open",
            ["\N{REPLACEMENT CHARACTER}"],
            id="huge number",
        ),
    ],
)
def test_parses_html_into_text_blocks(html, expected):
    assert blocks(html) == expected


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "/",
                "p",
                "li",
                "a ",
                "div",
                "nav",
                "script",
                "!--",
                "=",
                '"',
                "&",
                " ",
            ]
        )
    )
)
def test_parser_handles_arbitrary_input(fragments):
    assert all(block == block.strip() != "" for block in blocks("".join(fragments)))


def test_tree_matching_preserves_sibling_order_and_ancestry():
    a = make_shape(
        "r",
        make_shape("x", make_shape("u")),
        make_shape("y", make_shape("u"), make_shape("v")),
        make_shape("z"),
    )
    b = make_shape(
        "r",
        make_shape("y", make_shape("u"), make_shape("w"), make_shape("v")),
        make_shape("x", make_shape("u")),
        make_shape("w", make_shape("z")),
    )
    assert sorted(match_trees(a, b)) == [(0, 0), (3, 1), (4, 2), (5, 4)]
    assert match_trees(a, make_shape("other", *a.children)) == []


def test_constant_nodes_are_template_and_varying_slots_are_content(spark):
    pages_df = make_site_df(spark, map(unmarked_page, range(6)))
    assert collect_texts(extract_main_text(pages_df)) == [
        "\n".join(make_article_blocks(number)) for number in range(6)
    ]
    assert (
        BOILERPLATE_TEXT
        in collect_texts(extract_main_text(pages_df.filter("page_id = 0")))[0]
    )


def test_wrapper_applies_to_unseen_pages_of_same_host_only(spark):
    wrappers_df = induce_wrappers(make_site_df(spark, map(unmarked_page, range(6))))
    assert collect_texts(
        extract_main_text(make_site_df(spark, [unmarked_page(9)]), wrappers_df)
    ) == ["\n".join(make_article_blocks(9))]
    assert (
        BOILERPLATE_TEXT
        in collect_texts(
            extract_main_text(
                make_site_df(spark, [unmarked_page(9)], "other.test"), wrappers_df
            )
        )[0]
    )


def test_duplicate_page_content_is_not_treated_as_template(spark):
    numbers = [0] * 40 + [1, 3, 4]
    extracted_df = extract_main_text(make_site_df(spark, map(unmarked_page, numbers)))
    assert collect_texts(extracted_df) == [
        "\n".join(make_article_blocks(number)) for number in numbers
    ]


@pytest.mark.parametrize(
    "page, count",
    [
        ("<div>Welcome</div><div>{}</div><div>Goodbye</div>", 3),
        ("<article><p>{}<p>Please donate.</article>", 10),
    ],
)
def test_separates_template_from_content_among_siblings_with_same_structure(
    spark, page, count
):
    articles = [generate_text(i) for i in range(count)]
    assert (
        collect_texts(
            extract_main_text(make_site_df(spark, map(page.format, articles)))
        )
        == articles
    )


def test_removes_template_but_keeps_shared_headline_on_small_site(spark):
    template = "<article><h1>Diary</h1><div class=tools>Print</div><p>{}</p></article><article><p>Teaser {}</p></article>"
    extracted_df = extract_main_text(
        make_site_df(spark, [template.format(generate_text(i), i) for i in range(4)])
    )
    assert collect_texts(extracted_df) == [
        f"Diary\n{generate_text(i)}" for i in range(4)
    ]


def test_removes_unmarked_replies_and_ads_even_when_varying_and_longer_than_article(
    spark,
):
    def make_page(number):
        headline, *paragraphs = make_article_blocks(number)
        replies = (
            f"<div><div>Reader {number}{i}</div><p>{generate_text(f'reply {number}{i}', 30)}</div>"
            for i in range(9)
        )
        return f"""<div class=a>{generate_text(f"advert {number}", 40)}</div>
            <div class=b><h1>{headline}</h1><p>{"<p>".join(paragraphs)}</div>
            <div class=c><h2>Your say</h2>{"".join(replies)}</div>"""

    extracted_df = extract_main_text(make_site_df(spark, map(make_page, range(4))))
    assert collect_texts(extracted_df) == [
        "\n".join(make_article_blocks(number)) for number in range(4)
    ]


def test_extracts_full_article_split_across_elements(spark):
    first = generate_text(1)
    second = generate_text(2)
    continuation = generate_text(3, 60)
    htmls = [
        f"<div class=a><h1>Title</h1><p>{first}<p>{second}</div><div class=b><p>{continuation}</div>",
        f"<div class=a><h1>Title</h1><p>{first}<p>{second}</div><div><section><h2>Later</h2><p>{continuation}</div>",
        f"<div class=a><h1>Title</h1><p>{first}</div><div class=b><div><p>{continuation}</div></div>",
    ]
    assert collect_texts(extract_main_text(make_site_df(spark, htmls, host=""))) == [
        "\n".join(blocks(html)) for html in htmls
    ]


def test_handles_edge_case_pages(spark):
    lines = [f"line {i}" for i in range(30_000)]
    long_page = "".join(
        f"<p>{line}</p>" if i % 2 else f"<h2>{line}</h2>"
        for i, line in enumerate(lines)
    )
    cases = [
        (0, "http://a.test/", None, ""),
        (1, "http://a.test/", "", ""),
        (2, "http://a.test/", long_page, "\n".join(lines)),
        *(
            (
                4,
                "http://long.test/",
                f"{long_page}<{tag}>end",
                "\n".join([*lines, "end"]),
            )
            for tag in ("h3", "h4")
        ),
        *[(3, None, "just text", "just text")] * 2,
        (None, "no scheme", "<nav>menu</nav>", ""),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, [case[:3] for case in cases], PAGES_SCHEMA),
        "text host model slots id",
    )
    assert_same_rows(
        extract_main_text(pages_df),
        [(page_id, url, text) for page_id, url, _, text in cases],
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def expected_article_text(html):
    fragments = re.split(
        "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(unescape(fragment.replace("<b>", "")).split())
                for fragment in fragments
            ),
        )
    )


def test_extracts_sample_articles_without_semantic_tags_or_class_names(spark):
    def strip_semantic_markup(html):
        rewritten_html = re.sub(
            "<(nav|article|footer)>", lambda tag: f"<div class=x{tag[1][0]}>", html
        )
        return re.sub("</(nav|article|footer)>", "</div>", rewritten_html).replace(
            'class="ad"', "class=y"
        )

    rows = sorted(read_sample_rows("pages", ["page_id", "url", "html"]))
    texts = collect_texts(
        extract_main_text(
            make_df(
                spark,
                [(*row[:2], strip_semantic_markup(row[2])) for row in rows],
                PAGES_SCHEMA,
            )
        )
    )
    assert sum(
        text == expected_article_text(row[2]) for text, row in zip(texts, rows)
    ) >= 0.95 * len(rows)


def test_main_texts_job_extracts_every_sample_article(spark):
    pages = [
        (page_id, url, expected_article_text(html))
        for page_id, url, html in read_sample_rows("pages", ["page_id", "url", "html"])
    ]
    assert_same_rows(
        main_texts(spark, get_sample_dir("sf0.01")),
        [(*page, len(page[2])) for page in pages],
    )
