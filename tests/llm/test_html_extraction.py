"""Tests for main text extraction on synthetic (including malformed) and sample HTML pages."""

import html
import re

import pytest

from orderflow.llm import queries
from orderflow.llm.html_extraction import extract_article
from tests.llm.corpus import collect_column

FIRST_PARAGRAPH = (
    "The river rose overnight, and by morning, the lower fields were under water."
)
SECOND_PARAGRAPH = "Farmers, who had been warned, moved their animals to the ridge."
BOILERPLATE_TEXT = "Buy now, save more, and, while you are here, tell your friends, family, and neighbours."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = f'<p><a href="/a">{BOILERPLATE_TEXT}</a></p>' * 5


@pytest.mark.parametrize(
    "page",
    [
        BODY,
        f"<title>{BOILERPLATE_TEXT}</title><nav>{BOILERPLATE_TEXT}</nav><article>{BODY}</article><footer>{BOILERPLATE_TEXT}",
        f"<header><h1>Site</h1><p>{BOILERPLATE_TEXT}</p></header><main>{BODY}</main><aside>{BOILERPLATE_TEXT}</aside>",
        f"<div>{LINKS}</div><div>{BODY}</div><div>Imprint</div>",
        f"<div><div>{BODY}</div></div><div id='comments'>{f'<p>{BOILERPLATE_TEXT}</p>' * 9}</div>",
        f"<article>{BODY}<section class='commentList'><article>{BOILERPLATE_TEXT}</article></section>",
        f"<article><p>{FIRST_PARAGRAPH}</p><div class='ad'><p>{BOILERPLATE_TEXT}</div><form>{BOILERPLATE_TEXT}</form>{SECOND_PARAGRAPH}</article>",
        f"<div class='cookie-notice'>{BOILERPLATE_TEXT}</div><div hidden>{BOILERPLATE_TEXT}</div><div>{BODY}</div>",
        f"<form><div class='sidebar-left'><main>{BODY}</main><div id=sidebar>{BOILERPLATE_TEXT}</form>",
        f"<article class='tag-social'><section><p>{FIRST_PARAGRAPH}</section><section><p>{SECOND_PARAGRAPH}</article>",
        f"<body><div><div><p>{FIRST_PARAGRAPH}</p></div></div><div><div><p>{SECOND_PARAGRAPH}</p></div></div></body>",
        f"<div>{BODY}</div><div><h3>9 comments</h3>{f'<div><p>{BOILERPLATE_TEXT}</div>' * 9}</div>",
        f"<table><tr><td>{LINKS}<td>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}</table>",
        f"<script>var end = '</p>';</script><!-- <p>{BOILERPLATE_TEXT} --><style>p {{}}</style>{BODY}",
        f"<form id='page'><div class='a'>{BODY}</div><div class='b'>Imprint</div></form>",
        f"<header><h1>Site</h1></header><div id=side-left><div>{BODY}</div><div id=side>{BOILERPLATE_TEXT}",
        f"<article><p>{FIRST_PARAGRAPH}<ul>{'<li><a href=/>Next story</a>' * 3}</ul><p>{SECOND_PARAGRAPH}</article>",
        f"<div>{BODY}</div><div><div itemprop='comment'>{f'<p>{BOILERPLATE_TEXT}' * 9}</div></div>",
        f"<div class='hidden md:block'>{BODY}</div>",
        f"<p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH[:9]}</b>{SECOND_PARAGRAPH[9:]}</i></div><![odd]><a href='cut",
    ],
)
def test_extracts_only_article_text(page):
    assert extract_article(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "attribute",
    [
        "class='adslot'",
        "class='cookiebar'",
        "id='mainnav'",
        "class='sitefooter'",
        "class='box sr-only'",
        "aria-hidden='true'",
        "aria-label='Advertisement'",
    ],
)
def test_removes_boilerplate_inside_article_by_attribute(attribute):
    page = f"<article><p>{FIRST_PARAGRAPH}</p><div {attribute}>{BOILERPLATE_TEXT}</div><p>{SECOND_PARAGRAPH}</p></article>"
    assert extract_article(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_keeps_styled_inline_text_and_removes_inline_ads():
    page = """<p>It rose to <span class="share-price">12</span>, <span class="ad-text">Buy!</span>
        says <a class="related-link" href="/">the report</a>. <a class="share">Share</a>"""
    assert extract_article(page) == "It rose to 12, says the report."


def test_section_and_table_headers_are_not_treated_as_page_headers():
    page = f"""<article><h2 class="section-header">Levels</h2>
        <table><tr class="header"><th>Day<tr><td>Monday</table>{BODY}</article>"""
    assert extract_article(page).split("\n") == [
        "Levels",
        "Day",
        "Monday",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    "page",
    [
        "<body><p>Welcome, reader.</p>{}<p>Made by us, for you.</p>",
        f"<body><div><p>We use cookies. {BOILERPLATE_TEXT}</div>{{}}<div><p>&copy; Site. {BOILERPLATE_TEXT}</div>",
        f"<div>{{}}<div class='b'><h3>About us</h3><p>{BOILERPLATE_TEXT[:25]}</div></div>",
        f"{{}}<div>{f'<div><p>{BOILERPLATE_TEXT}</p><a href=#>Reply</a></div>' * 9}</div>",
    ],
)
def test_extracts_short_article_from_unmarked_boilerplate(page):
    article_html = (
        f"<div class='a'><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>&copy; The author</div>"
    )
    assert (
        extract_article(page.format(article_html))
        == f"Flood\n{FIRST_PARAGRAPH}\n© The author"
    )


def test_preserves_all_article_blocks_in_order():
    page = f"""<div class="story"><h1>Fish &amp; chips</h1><p> Caf&eacute;\n<em>cr&#232;me</em>, see
        <a href="/">this</a>.</p><ul><li>One<li>Two</ul>
        <blockquote>{BODY}</blockquote><p>End &amp"""
    expected = [
        "Fish & chips",
        "Café crème, see this.",
        "One",
        "Two",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "End &",
    ]
    assert extract_article(page).split("\n") == expected


@pytest.mark.parametrize(
    "start",
    [
        "<article><header><h1>Flood</h1></header>",
        "<main><h1>Flood</h1><article>",
        "<main><header><h1>Flood</h1></header><div>",
        "<article><div class='entry-header'><div><h1>Flood</h1></div>By us</div><div>",
        "<div class='post'><header><h1>Flood</h1></header><div class='body'>",
        "<div id='main'><header><h1>Site</h1></header><div class='post'><h1>Flood</h1>",
        "<div><div><h1>Flood</h1></div><div class='story'>",
        "<div class='page comments-open'><article><h1>Flood</h1>",
        "<article class='post share-enabled'><h1>Flood</h1>",
        "<div class='layout-sidebar'><div class='sidebar'>About</div><div><h1>Flood</h1>",
        "<form id='page'><div><a href='/'>Home</a></div><div><h1>Flood</h1>",
        "<body><h1>Site</h1><article><h2 id='related-floods'>Flood</h2>",
    ],
)
def test_keeps_article_heading(start):
    assert (
        extract_article(f"{start}<p>{FIRST_PARAGRAPH}") == f"Flood\n{FIRST_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "rest",
    [
        f"</article><section>{f'<article><p>{BOILERPLATE_TEXT * 9}</article>' * 4}</section>",
        f"<section>{f'<article><p>{BOILERPLATE_TEXT}</article>' * 2}</section></article>",
        f"<div><h3>See also</h3>{LINKS}</div></article>",
        f"<h3>3 Comments</h3><div><p>{BOILERPLATE_TEXT}</div><article>{BOILERPLATE_TEXT}</article></article>",
        f"</article><div class='modal'><h1>Privacy</h1><p>{BOILERPLATE_TEXT * 9}</div>",
    ],
)
def test_removes_comments_and_menus_without_identifying_attributes(rest):
    assert (
        extract_article(f"<main><article><h1>Flood</h1>{BODY}{rest}")
        == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "part",
    [
        "<section><p>{}</p></section>",
        "<section><div><p>{}</p></div></section>",
        "<div class='text-block'><p>{}</p></div>",
        "<div>{}</div>",
        "<div><div><p>{}</p></div></div>",
    ],
)
def test_keeps_short_section_next_to_long_section(part):
    texts = [" ".join([FIRST_PARAGRAPH] * 20), "Short.", SECOND_PARAGRAPH]
    page = f"<body><div>{''.join(map(part.format, texts))}</div><div>Imprint</div>"
    assert extract_article(page).split("\n") == texts


@pytest.mark.parametrize(
    "page",
    [
        *(
            "",
            " ",
            "<",
            "<html></html>",
            f"<nav>{BOILERPLATE_TEXT}</nav>",
            f"<form><p>{BOILERPLATE_TEXT}</form>",
        ),
        f"<div id='comments'>{f'<div><p>{BOILERPLATE_TEXT}</div>' * 3}</div>",
        f"<article></article><div id='sidebar'>{f'<div><p>{BOILERPLATE_TEXT}</div>' * 3}</div>",
    ],
)
def test_returns_empty_string_for_page_without_article(page):
    assert extract_article(page) == ""


def test_decodes_very_long_numeric_character_references():
    page = f"<p title='&#{'9' * 5_000};'>&#{'0' * 5_000}65;&#{'9' * 5_000};"
    assert extract_article(page) == "A\N{REPLACEMENT CHARACTER}"


def test_parses_long_and_deeply_nested_pages_without_truncation():
    assert extract_article(BODY * 20_000).count("\n") == 39_999
    assert (
        extract_article("<div><b>" * 20_000 + FIRST_PARAGRAPH + "</i>" * 20_000)
        == FIRST_PARAGRAPH
    )


def test_extracts_articles_from_sample_pages(spark, data_root):
    def extract_expected_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", page.split("<article>")[1].split("</article>")[0]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    data_dir = str(data_root / "sf0.01")
    pages_df = queries.read_table(spark, data_dir, "pages")
    expected = list(
        map(extract_expected_text, collect_column(pages_df, "html", "page_id"))
    )
    extracted_df = queries.page_texts(spark, data_dir)
    assert collect_column(extracted_df, "text", "page_id") == expected
    assert collect_column(extracted_df, "n_chars", "page_id") == list(
        map(len, expected)
    )
