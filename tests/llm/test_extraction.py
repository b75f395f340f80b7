import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerhound.llm import queries
from ledgerhound.llm.corpus import TABLE_SCHEMAS
from ledgerhound.llm.extraction import extract_main_text
from ledgerhound.llm.markup import Page
from tests.builders import make_df, read_rows
from tests.comparison import collect_sorted_rows
from tests.llm.builders import prose, with_clashing_columns

STORY, CHATTER = prose(40, 1), prose(200, 2)
MENU_HTML = "".join(f'<li><a href="/{n}">Link {n}</a>' for n in range(9))


def main_text(html: str) -> str:
    page = Page(html)
    return page.text(container) if (container := page.best_container()) else ""


@pytest.mark.parametrize(
    "html",
    [
        f"<header>Site</header><main><p>{STORY}</main><aside>{CHATTER}</aside><footer>©</footer>",
        f"<div id=menu><ul>{MENU_HTML}</ul></div><div class=x><p>{STORY}</div><div id=comments>{CHATTER}",
        f"<div class='wrap has-sidebar'><div><ul>{MENU_HTML}</ul><p>{STORY}</p></div></div>",
        f"<article>{STORY}<div class='adSlot'>Buy</div><form><p>Name</form><p hidden>x</article>",
        f"<form><div class=content>{STORY}</div><div role=dialog>Cookies?</div></form>",
        f"<table><tr><td class=l><ul>{MENU_HTML}</ul><td class=r>{STORY}</table>",
        f"<article>{STORY}</article><section class=comments><article>{CHATTER}</article></section>",
        f"<TITLE>t</TITLE><SCRIPT>a='</p>{CHATTER}'</SCRIPT><!-- <p>x --><P title='a>b'>{STORY}</i>",
        f"<head><noscript>x</noscript><body><svg><path d='1'/></svg>{STORY}<style>p{{}}",
        "<div>" * 5_000 + STORY,
    ],
    ids=range(10),
)
def test_removes_boilerplate(html):
    assert main_text(html) == STORY


def test_joins_blocks_with_one_space_and_inline_elements_without_spaces():
    html = "<article><h1> A&amp;B\n</h1><p>un<b>believ</b>able<br>1 < 2&nbsp;&amp;lt; <a>&#233;</a><li>z"
    assert main_text(html) == "A&B unbelievable 1 < 2 &lt; é z"
    assert main_text("<div class=ad>Buy now</div><article></article>") == ""


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" &x", "<p>", "</p>", "<td>", "<a ", "<!--", "<div id", "</div>"]
        )
    )
)
def test_container_path_round_trips_for_malformed_html(fragments):
    page = Page("".join(fragments))
    container = page.best_container()
    assert container is None or page.find(container.path) is container


def test_extracts_article_text_from_sample_pages(spark, dirty_dir):
    def extract_article(html: str | None) -> str:
        inner_html = re.sub(
            "</?b>", "", "".join(re.findall("(?s)<article>(.*)</article>", html or ""))
        )
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_rows(dirty_dir, "pages")
    ]
    actual = collect_sorted_rows(queries.main_texts(spark, dirty_dir).drop("path"))
    assert actual == sorted((*page, len(page[2])) for page in pages)


def test_host_majority_path_overrides_page_that_would_select_comments(spark):
    def make_page(number: int, article: str, comments: str) -> str:
        return f"<div class=text-{number}><p>{article}</div><div class=talk><p>{comments}</div><ul>{MENU_HTML}</ul>"

    long_text = prose(100_000, 3)
    comment_heavy_page = make_page(9, "Brief news.", CHATTER)
    rows = [
        (n, f"https://News.example:8/{n}", make_page(n, STORY, "Agreed."))
        for n in range(4)
    ]
    rows += [
        (4, "http://user@news.example?q", comment_heavy_page),
        (5, "http://other.example/", comment_heavy_page),
    ]
    rows += [
        (6, None, comment_heavy_page),
        (7, "http://news.example/", f"<main>{long_text}"),
        (8, "nonsense", ""),
    ]
    rows += [(None, "http://news.example/", None), rows[0]]
    result_df = extract_main_text(
        with_clashing_columns(make_df(spark, TABLE_SCHEMAS["pages"], rows))
    )
    expected = ["", *[STORY] * 5, "Brief news.", CHATTER, CHATTER, long_text, ""]
    assert [
        text for _, text in collect_sorted_rows(result_df, "page_id", "text")
    ] == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            extract_main_text(make_df(spark, TABLE_SCHEMAS["pages"], []))
        )
        == []
    )
