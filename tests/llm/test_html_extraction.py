"""Tests that extraction removes per-host boilerplate and preserves articles. All sites and pages are synthetic."""

import html
import os
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bookwright.llm import plans
from bookwright.llm.html_extraction import extract_main_text
from bookwright.llm.markup import Block, Role, block_text, page_blocks
from bookwright.llm.page_streams import TOKEN, Repeats, Streams, token_stream
from bookwright.llm.suffix_array import suffix_array
from tests.llm.corpora import (
    assert_same_rows,
    make_df,
    generate_prose,
    read_rows,
    with_clashing_columns,
    write_tables,
)


def _extract_article(page: str) -> str:
    """Extract a sample page's article text, assuming one article with tag-separated blocks and no inline tags."""
    blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
    return "\n\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def _texts(spark, rows: list[tuple], **options) -> dict:
    return {
        row.page_id: row.text
        for row in extract_main_text(make_df(spark, rows, "pages"), **options).collect()
    }


def _make_non_semantic_site(
    host: str, n_pages: int, first_id: int
) -> tuple[list[tuple], dict]:
    """Build pages without semantic markup and return them with their expected article texts.

    The site has a fixed menu and notice, rotating adverts and a frequently quoted paragraph.
    """
    rng, rows, articles = random.Random(host), [], {}
    for page_id in range(first_id, first_id + n_pages):
        quoted = [generate_prose(7, 30)] * (page_id % 4 == 0)
        title, *paragraphs = (
            generate_prose(page_id, 6),
            generate_prose(page_id + 10**4),
            *quoted,
            generate_prose(page_id + 2 * 10**4, 40),
        )
        item = generate_prose(page_id + 3 * 10**4, 9)
        menu = "".join(
            f"<div>{word}</div>"
            for word in generate_prose(first_id + 5 * 10**4, 6).split()
        )
        advert = f'<div class="c">{generate_prose(page_id % 6, 12)}</div>' * (
            n_pages > 12
        )
        body = (
            "".join(f"<p>{paragraph}" for paragraph in paragraphs)
            + f"<ul><li>{item}</ul>"
        )
        notice = f"Printed on day {rng.randrange(10**6)}. {generate_prose(first_id + 6 * 10**4, 27)}"
        page = f'<div class="a">{menu}</div><div class="b"><h1>{title}</h1>{advert}{body}</div><div>{notice}</div>'
        rows.append((page_id, f"https://{host}/{page_id}", page))
        articles[page_id] = "\n\n".join([title, *paragraphs, item])
    return rows, articles


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_matches_sorted_suffixes(symbols):
    starts, lcp = suffix_array(np.array(symbols, np.uint64))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in starts] == suffixes
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a.", "bbbb. a.", "a. c. a."]), max_size=5),
        max_size=6,
    ),
    st.integers(1, 30),
)
def test_support_matches_brute_force_substring_count(pages, min_chars):
    packed = [
        token_stream([Block(text, 5, Role.BODY) for text in page], host=-3)
        for page in pages
    ]
    streams = [np.frombuffer(stream, TOKEN).tolist() for stream in packed]
    spans, pages_by_substring = [], defaultdict(set)
    for page, tokens in enumerate(streams):
        for start in range(len(tokens)):
            for stop in range(start + 1, len(tokens) + 1):
                if sum(token[1] for token in tokens[start:stop]) >= min_chars:
                    spans.append((page, start, stop))
                    pages_by_substring[tuple(tokens[start:stop])].add(page)
    expected = [[1] * len(tokens) for tokens in streams]
    for page, start, stop in spans:
        n_pages = len(pages_by_substring[tuple(streams[page][start:stop])])
        expected[page][start:stop] = [
            max(n_pages, support) for support in expected[page][start:stop]
        ]
    repeats = Repeats(Streams(packed), min_chars)
    assert repeats.support(repeats.n_pages).tolist() == sum(expected, [])


def test_plan_extracts_articles_from_sample_pages(spark, sample_dir):
    articles = [
        (page_id, url, _extract_article(page))
        for page_id, url, page in read_rows(sample_dir, "pages")
    ]
    extracted = plans.main_texts(spark, sample_dir).select(
        "page_id", "url", "text", "n_chars"
    )
    assert_same_rows(extracted, [(*row, len(row[2])) for row in articles])


def test_repeat_detection_alone_removes_boilerplate_from_largest_sample_host(
    spark, data_root
):
    rows_by_host = defaultdict(list)
    for row in read_rows(f"{data_root}/sf0.1", "pages"):
        rows_by_host[row[1].split("/")[2]].append(row)
    rows = max(rows_by_host.values(), key=len)
    non_semantic_rows = [
        (
            *row[:2],
            re.sub(r"<(/?)(?:nav|article|footer|a|div)\b[^>]*>", r"<\1div>", row[2]),
        )
        for row in rows
    ]
    extracted = extract_main_text(make_df(spark, non_semantic_rows, "pages")).collect()
    articles = {page_id: _extract_article(page) for page_id, _, page in rows}
    assert not any(row.n_marked_chars for row in extracted)
    assert np.mean([row.text == articles[row.page_id] for row in extracted]) >= 0.9


@pytest.mark.parametrize("group_tokens", [10**6, 40])
def test_removes_templates_regardless_of_suffix_array_partitioning(spark, group_tokens):
    sites = [
        _make_non_semantic_site("a.test", 60, 100),
        _make_non_semantic_site("b.test", 3, 200),
        _make_non_semantic_site("c.test", 2, 301),
    ]
    rows = [row for site, _ in sites for row in site]
    articles = {k: v for _, site in sites for k, v in site.items()}
    assert _texts(spark, rows, group_tokens=group_tokens) == articles


def test_counts_repeats_only_across_distinct_pages_of_same_host(spark):
    def make_page(seed: int) -> str:
        return f"<p>{generate_prose(seed)}</p><div>{generate_prose(0, 18)}</div>"

    rows = [(n, "http://copies.test/", f"{make_page(1)}<!-- {n} -->") for n in range(9)]
    rows += [
        (10, "http://one.test", make_page(2)),
        (11, "http://two.test", make_page(3)),
        (12, None, make_page(4)),
        (13, "", make_page(5)),
    ]
    rows += [
        (20, "HTTP://me@Same.test:80/a", make_page(6)),
        (21, "//same.test?b", make_page(7)),
    ]
    ids_with_shared_text = {
        page_id
        for page_id, text in _texts(spark, rows).items()
        if generate_prose(0, 18) in text
    }
    assert ids_with_shared_text == {*range(9), 10, 11, 12, 13}


def test_removes_article_element_text_only_if_repeated_on_nearly_all_pages(spark):
    boilerplate = generate_prose(1, 18)
    licence = generate_prose(2, 18)
    texts = {
        n: [generate_prose(100 + n, 81), *[licence] * (n % 3 > 0)] for n in range(12)
    }
    rows = [
        (n, "http://a.test", f"<article><p>{boilerplate} {'<p>'.join(parts)}</article>")
        for n, parts in texts.items()
    ]
    rows += [
        (n, "http://b.test", f"<nav>{n}</nav><article><p>{generate_prose(3)}</article>")
        for n in range(20, 30)
    ]
    expected = {n: "\n\n".join(parts) for n, parts in texts.items()} | dict.fromkeys(
        range(20, 30), generate_prose(3)
    )
    assert _texts(spark, rows) == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("a <b>b</b>c<br>d &amp;lt; &#x1F600;&nbsp;\n e < f", ["a bc d &lt; 😀 e < f"]),
        (
            "<title>t</title><script>'</p><p>x'</SCRIPT ><p title='>'>a<!-- <p>b --><style>c",
            ["a"],
        ),
        (
            "<p><b>a<p>b<ul><li>c<li>d</ul>e</div></b><td>f<td>g<p",
            ["a", "b", "c", "d", "e", "f", "g"],
        ),
        (
            "<header><h1>s</h1></header><article><header><h1>a</h1></header>b<footer>f</footer></article>x",
            ["a", "b"],
        ),
        (
            "<h1>a</h1><article>body<aside>x</aside></article><p>y<div id=comments><article>z</article>",
            ["a", "body"],
        ),
        (
            '<p>a<span class="ad">x</span><button>y</button><p hidden>z<div class="cookieNotice">c</div>',
            ["a"],
        ),
        (
            '<body class="sidebar"><div class="has-sidebar"><p>a<div role="navigation">x</div>',
            ["a"],
        ),
        ("<form><label>x</label><main>a<form>y</form></main></form>", ["a"]),
        ('<div><a href="/">x</a> | <a>y</a></div><p>see <a>this</a>', ["see this"]),
        (
            '<h2 id="comments">a</h2><pre><span class="comment"># b</span></pre>',
            ["a", "# b"],
        ),
        (
            "<article>teaser</article><div>a text that is much longer</div>",
            ["teaser", "a text that is much longer"],
        ),
        (f"&#{'9' * 5000};", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(12),
)
def test_parses_content_blocks_from_single_page(page, expected):
    assert [
        block.text for block in page_blocks(page) if block.role != Role.FURNITURE
    ] == expected


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", '<a b="', "<!--", "<script>", "<div>", "<b>x", "</p>", "&", "<p><i>"],
)
def test_parses_malformed_markup_in_linear_time(piece):
    start = time.process_time()
    page_blocks(piece * 100_000)
    assert time.process_time() - start < 10


def test_extracts_text_for_each_edge_case_row(spark):
    long_paragraphs = [generate_prose(seed, 1500) for seed in range(100, 400)]
    rows = [
        (1, None, None),
        (2, "x", ""),
        (None, "http://a.test", "<p>a"),
        (None, "http://a.test", "<p>b"),
    ]
    rows += [
        (3, "http://a.test", f"<p>{generate_prose(1)}<div>{generate_prose(2, 20)}")
    ] * 3 + [(4, "http://a.test", "<p>".join(long_paragraphs))]
    extra_columns = {
        name: F.lit("mine") for name in ("text", "host", "group", "is_boilerplate")
    }
    extracted = extract_main_text(
        with_clashing_columns(make_df(spark, rows, "pages")).withColumns(extra_columns)
    )
    texts = [
        "",
        "",
        "a",
        "b",
        *[f"{generate_prose(1)}\n\n{generate_prose(2, 20)}"] * 3,
        "\n\n".join(long_paragraphs),
    ]
    assert_same_rows(
        extracted.select("page_id", "url", "text"),
        [(*row[:2], text) for row, text in zip(rows, texts)],
    )


def test_empty_pages_table_returns_no_rows(spark, tmp_path):
    assert plans.main_texts(spark, write_tables(tmp_path)).isEmpty()


STORY = ["Title", "The first paragraph of the story.", "The second one."]
STORY_HTML = "<h1>{}</h1><p>{}</p><p>{}</p>".format(*STORY)
TEASER_HTML = "<article><h1>Elsewhere</h1><p>A teaser.</p></article>"


def _extract_content(page: str) -> list[str]:
    return [block.text for block in page_blocks(page) if block.role != Role.FURNITURE]


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="layout sidebar-left"><article>{STORY_HTML}</article><div class="sidebar">Side</div></div>',
        f'<div id="content-sidebar-wrap"><div class="post">{STORY_HTML}</div><div id="sidebar">Side</div></div>',
        f'<article class="post comments-open">{STORY_HTML}<div class="comments"><p>Nice!</p></div></article>',
        f'<aside>{TEASER_HTML}</aside><div class="ads-enabled"><article>{STORY_HTML}</article></div>',
        f'<nav><a href="/">Home</a><article>{STORY_HTML}</article><footer>Imprint</footer>',
        f"<body><header>The site<article>{STORY_HTML}</article></body>",
    ],
)
def test_preserves_article_inside_misnamed_or_unclosed_wrapper(page):
    assert _extract_content(page) == STORY


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (f"<header><h1>The site</h1></header><aside>{TEASER_HTML}</aside>", []),
        (
            '<div class="banner"><div class="banner-content"><h1>The site</h1></div></div>',
            [],
        ),
        (
            f'<div class="related">{TEASER_HTML}</div><article>{STORY_HTML}</article>',
            STORY,
        ),
        (
            f'<div class="related">{TEASER_HTML}</div><article>{STORY_HTML.replace("h1", "h2")}</article>',
            STORY,
        ),
    ],
)
def test_boilerplate_with_headline_is_not_treated_as_article(page, expected):
    assert _extract_content(page) == expected


def test_drops_nested_comment_articles_but_preserves_nested_body():
    assert (
        _extract_content(
            f"<article>{STORY_HTML}<section><article><p>Nice!</p></article></section></article>"
        )
        == STORY
    )
    nested = "<article><h1>{}</h1><section><article><p>{}</p><p>{}</p></article></section></article>"
    assert _extract_content(nested.format(*STORY)) == STORY


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            '<p>As our <a class="related-link">last report</a> said.',
            ["As our last report said."],
        ),
        (
            '<p>They agree (<a id="comment-7">one reader</a>).',
            ["They agree (one reader)."],
        ),
        (
            '<p>The story ends. <a class="share">Share</a> <a class="share">Print</a>',
            ["The story ends."],
        ),
        (
            '<p><a class="related-link">Elsewhere</a><p>Text <a class="ad" hidden>x</a>',
            ["Text"],
        ),
    ],
)
def test_preserves_link_with_boilerplate_class_or_id_only_within_sentence(
    page, expected
):
    assert _extract_content(page) == expected


def test_cached_and_uncached_tags_parse_identically():
    def make_page(padding: str) -> str:
        tag = f'<span data-x="{padding}" CLASS="comment">'
        return f'<p data-x="{padding}">a{tag}x</span><pre>{tag}# b</span></pre><p>c{tag}y</span>'

    assert [block[:3] for block in page_blocks(make_page(""))] == [
        block[:3] for block in page_blocks(make_page("z" * 5000))
    ]
    assert _extract_content(make_page("")) == ["a", "# b", "c"]


HTML_FRAGMENTS = "<p>|</p>|<br>|<b>|</b>|<nav>|<a>|</a>|<button>|</button>|<!-- x -->|&am|p;|&#1;|&nbsp;|a. |😀|\n|<".split(
    "|"
)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_block_text_is_recoverable_from_bounds(page):
    assert all(
        block_text(page, block.bounds) == block.text for block in page_blocks(page)
    )


def test_removed_text_is_counted_as_repeated_or_as_marked(spark):
    notice = "This notice is the same on every page of the site. So is its second sentence, word for word."
    pages = [
        f"<p>{generate_prose(n)}<div>{notice}</div><nav>Page {n}. Back</nav>"
        for n in range(3)
    ]
    extracted = extract_main_text(
        make_df(
            spark, [(n, "http://a.test", page) for n, page in enumerate(pages)], "pages"
        )
    )
    assert_same_rows(
        extracted.drop("url"),
        [(n, generate_prose(n), len(notice), len("Page 0. Back")) for n in range(3)],
    )
