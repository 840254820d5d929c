"""Tests for HTML block parsing and per-host boilerplate removal. The pages are synthetic."""

import html
import random
import re
from collections import Counter
from itertools import product
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from neurotab.llm import queries
from neurotab.llm.html_outline import outline
from neurotab.llm.site_templates import TemplateThresholds, extract_main_text
from neurotab.llm.story import SiteTemplate, story_text
from neurotab.sources.tables import create_small_df
from tests.building import collect_tuples
from tests.llm.building import collect_by_id, make_sentence


def make_pages_df(spark, rows):
    return create_small_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)


def run_main_text_extraction(spark, url_html_pairs):
    rows = collect_by_id(
        extract_main_text(
            make_pages_df(spark, [(i, *page) for i, page in enumerate(url_html_pairs)])
        ),
        "page_id",
    )
    return [rows[i].text for i in range(len(url_html_pairs))]


def article_of(page):
    article = (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
    blocks = (
        " ".join(html.unescape(block).split()) for block in re.split("<[^>]*>", article)
    )
    return "\n".join(filter(None, blocks))


@pytest.fixture(scope="module")
def given_pages(data_dir):
    rows = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    return [page | {"host": urlsplit(page["url"] or "").hostname} for page in rows]


def test_extracts_articles_from_sample_pages(spark, data_dir, given_pages):
    rows = collect_by_id(queries.main_text(spark, data_dir), "page_id")
    assert len(rows) == len(given_pages)
    for page in given_pages:
        assert rows[page["page_id"]][1:4] == (
            page["url"],
            article_of(page),
            len(article_of(page)),
        )


def test_block_frequency_alone_extracts_sample_articles_on_larger_hosts(
    spark, given_pages
):
    page_counts = Counter(page["host"] for page in given_pages)
    large_host_pages = [
        page for page in given_pages if page["host"] and page_counts[page["host"]] >= 5
    ]
    generic_html = [
        re.sub(r"<(/?)(nav|footer|article|div)[^>]*>", r"<\1div>", page["html"] or "")
        for page in large_host_pages
    ]
    untitled_html = [body.replace("h1>", "p>") for body in generic_html]
    urls = [page["url"] for page in large_host_pages]
    articles = list(map(article_of, large_host_pages))
    untitled_urls = [f"//untitled.{page['host']}" for page in large_host_pages] + [
        None
    ] * len(large_host_pages)
    actual = run_main_text_extraction(
        spark,
        list(zip(urls + untitled_urls, generic_html + untitled_html * 2, strict=True)),
    )
    assert actual[: 2 * len(large_host_pages)] == articles * 2
    # Pages without a host have no block frequencies, and no other signal separates these articles from boilerplate.
    assert not set(actual[2 * len(large_host_pages) :]) & set(filter(None, articles))


def test_template_blocks_match_brute_force_count_per_host(spark):
    rng = random.Random(0)
    shared_blocks = [make_sentence(6, i) for i in range(8)]
    pages = [
        (host, [make_sentence(30, 100 * host + i)])
        for host in range(1, 12)
        for i in range(host)
    ]
    for _, blocks in pages:
        blocks += (
            block for rank, block in enumerate(shared_blocks) if rng.random() < rank / 7
        )
    block_counts = Counter((host, block) for host, blocks in pages for block in blocks)
    expected_blocks = [
        [block for block in blocks if block_counts[host, block] < max(3, host / 2)]
        for host, blocks in pages
    ]
    rows = [
        (i, f"//h{host}", f"<p>{content}<ul><li>{'<li>'.join(rest)}")
        for i, (host, (content, *rest)) in enumerate(pages)
    ]
    extracted_df = extract_main_text(
        make_pages_df(spark, rows), TemplateThresholds(min_rotating_percent=50)
    )
    assert collect_tuples(
        extracted_df.select("page_id", "text", "template_blocks")
    ) == [
        (i, "\n".join(blocks), len(pages[i][1]) - len(blocks))
        for i, blocks in enumerate(expected_blocks)
    ]


def test_block_frequency_finds_article_regardless_of_container_names(spark):
    article = "<h1>{title}</h1><p>{first}</p><p>{second}</p>"
    layouts = [
        f'<div class="content-sidebar-wrap"><article>{article}</article><aside>{{other}}</aside></div>',
        f"<form><article>{article}</article><footer>{{other}}</footer></form>",
        f'<article class="post comments-open">{article}</article>',
        '<article><h1>{title}</h1><p>{first}</p><section id="social-history">{second}</section></article>',
        '<article><h1>{title}</h1><p>{first}<div class="social-history">{second}</div><div class="ad">{other}</div>',
        "<main><header><h1>{title}</h1></header><p>{first}</p><p>{second}</p></main>",
        f"<div>{article}</div><article><p>{{other}}</p></article>",
        '<main><h1>{title}</h1><p>{first}</p><p><a href="/">{second}</a></p></main>',
        f'<div class="sidebar">{article}</div>',
        '<div class="top"><h1>{title}</h1></div><article><p>{first}</p><p>{second}</p></article>',
        f'<div>{article}</div><div id="comments">{"<p>{other} {other}" * 12}</div>',
        f"<div>{article}</div><div><p>{{other}}</p></div>",
    ]
    page_template = "<div>Welcome to our site.</div><header><h1>Our site</h1></header>{}<div>All about us.</div>"
    pages, expected = [], []
    for (host, layout), i in product(enumerate(layouts), range(20)):
        title, first, second, other = (
            make_sentence(length, 100 * i + length) for length in (5, 40, 20, 15)
        )
        body = layout.format(title=title, first=first, second=second, other=other)
        pages.append((f"http://host{host}.example/{i}", page_template.format(body)))
        expected.append(f"{title}\n{first}\n{second}")
    assert run_main_text_extraction(spark, pages) == expected


def assert_extracted_blocks(spark, cases, pages_per_host=20):
    """Assert that each layout yields its expected blocks, using one host per layout and different text on each page."""
    lengths = {
        "title": 4,
        "first": 40,
        "second": 20,
        "brief": 3,
        "one": 41,
        "two": 42,
        "three": 43,
    }
    page_template = (
        "<nav>Home</nav><header>Our site</header>{}<footer>All about us.</footer>"
    )
    pages, expected = [], []
    for (host, (layout, blocks)), i in product(enumerate(cases), range(pages_per_host)):
        texts = {
            name: make_sentence(length, 100 * i + length)
            for name, length in lengths.items()
        }
        pages.append(
            (
                f"http://host{host}.example/{i}",
                page_template.format(layout.format(**texts)),
            )
        )
        expected.append("\n".join(texts.get(block, block) for block in blocks.split()))
    assert run_main_text_extraction(spark, pages) == expected


@pytest.mark.parametrize("pages_per_host", [1, 20])
def test_removes_comments_and_sidebars_longer_than_article(spark, pages_per_host):
    article = "<h1>{title}</h1><p>{first}</p><p>{second}</p>"
    noise = "<p>{one}</p><p>{two}</p><p>{three}</p>"
    layouts = [
        f"<article>{article}</article><div>{noise}</div>",
        f"<div><main>{article}</main></div><div>{noise}</div>",
        f"<article>{article}</article><aside>{noise}<div>{noise}</div><ul><li>{noise}</ul></aside>",
        f'<div>{article}</div><div class="userComments">{noise}</div>',
        f'<main>{article}<div itemprop="comment">{noise}</div></main>',
        f"<app-story>{article}</app-story><app-comments>{noise}</app-comments>",
        f"<article>{article}<section><h3>3 Comments</h3>{noise}</section></article>",
    ]
    assert_extracted_blocks(
        spark, [(layout, "title first second") for layout in layouts], pages_per_host
    )


def make_comment_thread(comment_template, repeats=1):
    """Render comments from three fictional users with the given template, repeated `repeats` times."""
    comments = [("anna", "{one}"), ("Bo Li", "{two}"), ("cy_9", "{three}")] * repeats
    return "".join(
        comment_template.replace("NAME", author).replace("SAYING", text)
        for author, text in comments
    )


@pytest.mark.parametrize("pages_per_host", [1, 20])
def test_detects_unlabeled_comments_by_structure(spark, pages_per_host):
    article, reply_link = (
        "<h1>{title}</h1><p>{first}</p><p>{second}</p>",
        '<div><a href="#">Reply</a></div>',
    )
    dated_comment = "<div><div>NAME, 3 days ago</div><p>SAYING</p></div>"
    comment_with_reply_link = f"<div><b>NAME</b><p>SAYING{reply_link}</div>"
    layouts = [
        f"<div>{article}</div><div>{make_comment_thread(dated_comment)}</div>",
        f"<div>{article}</div><ol>{make_comment_thread('<li><div>NAME says:</div><p>SAYING</p></li>')}</ol>",
        f"<main><div>{article}</div>{make_comment_thread('<div><div><p>NAME<p>March 3, 2021</div><p>SAYING</div>')}</main>",
        f"<div>{article}</div><table>{make_comment_thread('<tr><td>SAYING<td>Posted by NAME on 2021-03-03')}</table>",
        f"<article>{article}{make_comment_thread(comment_with_reply_link)}</article>",
        f"<div>{article}<div><div>anna, an hour ago</div><p>{{one}}</p>{reply_link}</div></div>",
        f"<div>{article}<h3>3 Comments</h3>{make_comment_thread('<p>SAYING</p>')}</div>",
        f"<div>{article}</div><div><h3>Leave a reply</h3></div><div>{make_comment_thread('<p>SAYING</p>')}</div>",
        f"<div>{article}</div><div>{make_comment_thread(dated_comment, 60)}</div>",
        f'<div>{article}</div><div id="comments">{make_comment_thread("<p>SAYING</p>", 60)}</div>',
    ]
    assert_extracted_blocks(
        spark, [(layout, "title first second") for layout in layouts], pages_per_host
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<h1>{title}</h1><div>"
        + make_comment_thread("<div><div>NAME, 3 days ago</div><p>SAYING</p></div>")
        + "</div>",
        "<article><h1>{title}</h1><div><p>{first}<p>{second}</div>"
        + make_comment_thread("<div><p>2 hours ago<p>SAYING</div>"),
        "<div><h1>{title}</h1><p>{first}</div><div>"
        + make_comment_thread("<div><div>2021-03-03</div><p>SAYING</div>"),
        "<div><h1>{title}</h1><p>{first}</div><div>"
        + make_comment_thread("<div><h2>NAME, March 3, 2021</h2><p>SAYING</div>"),
        "<div><h1>{title}</h1><p>{first}</p>"
        + make_comment_thread("<section><p>NAME wrote:<blockquote>SAYING</section>"),
        "<div><h1>{title}</h1><h4>3 comments</h4><p>{first}</p>"
        + make_comment_thread("<p>SAYING"),
        '<div><h1>{title}</h1><p>{first}<h4><a href="#">3 comments</a></h4>'
        + make_comment_thread("<p>SAYING"),
        "<div><h1>{title}</h1><p>{first}</div><div><p>By Anna, March 3, 2021"
        + make_comment_thread("<p>SAYING"),
    ],
    ids=[
        "forum",
        "live report",
        "diary",
        "dated sections",
        "quotations",
        "counter",
        "link to comments",
        "byline",
    ],
)
def test_preserves_content_that_resembles_comments(layout):
    texts = {
        name: make_sentence(40, i)
        for i, name in enumerate(["title", "first", "second", "one", "two", "three"])
    }
    extracted_blocks = story_text(*outline(layout.format(**texts)), SiteTemplate())[
        0
    ].split("\n")
    assert all(
        text in extracted_blocks
        for name, text in texts.items()
        if f"{{{name}}}" in layout
    )


def test_article_with_byline_after_long_lead_is_not_treated_as_comment():
    texts = {
        name: make_sentence(40, i)
        for i, name in enumerate(["lead", "one", "two", "three"])
    }
    paragraphs = [make_sentence(40, i) for i in range(10, 14)]
    article = f"<div><h1>Title</h1><p>{{lead}}</div><div><p>By Anna, March 3, 2021<p>{'<p>'.join(paragraphs)}"
    comments = f"</div><div>{make_comment_thread('<div><p>NAME, 3 days ago<p>SAYING</div>')}</div>"
    for suffix in (comments, '<p><a href="#">Leave a reply</a></div>'):
        extracted_blocks = story_text(
            *outline((article + suffix).format(**texts)), SiteTemplate()
        )[0].split("\n")
        assert extracted_blocks == [
            "Title",
            texts["lead"],
            "By Anna, March 3, 2021",
            *paragraphs,
        ]


def test_ambiguous_comments_section_is_removed_only_when_heading_recurs(spark):
    layout = "<article><h1>{title}</h1><p>{first}</p><section><h2>Comments</h2><p>{one}</p></section></article>"
    assert_extracted_blocks(spark, [(layout, "title first")])
    assert_extracted_blocks(
        spark, [(layout, "title first Comments one")], pages_per_host=1
    )


def test_preserves_shared_subheadings_h2_titles_and_attributions(spark):
    recipe = "<h1>{title}</h1><h2>Ingredients</h2><ul><li>{second}</ul><h2>Method</h2><p>{first}<h3>Share</h3>"
    cases = [
        (
            f"<h2>Motto</h2><article>{recipe}</article>",
            "title Ingredients second Method first",
        ),
        (f"<h2>Motto</h2>{recipe}", "title Ingredients second Method first"),
        (
            '<div><h2><a href="/">{title}</a></h2><div><p>{first}<p>{second}</div></div>',
            "title first second",
        ),
        ("<div><h2>{brief}</h2></div><div><p>{first}<p>{second}</div>", "first second"),
        (
            "<main><h1>{title}</h1><blockquote>{first}<footer>{brief}</footer></blockquote></main>",
            "title first brief",
        ),
        (
            "<article><h1>{title}</h1>{brief}</article><div><p>{first}<p>{second}</div>",
            "title brief first second",
        ),
    ]
    assert_extracted_blocks(spark, cases)


def test_preserves_article_on_pages_differing_only_by_view_counter(spark):
    article = make_sentence(60, 1)
    view_counters = [
        ["9 views", "1,204 views", "77 views"],
        ["Seen once", "Seen twice", "Unseen"],
    ]
    pages = [
        (f"//h{host}", f"<div><p>{article}</div><div>{counter}</div>")
        for host in (0, 1)
        for counter in view_counters[host]
    ]
    assert run_main_text_extraction(spark, pages) == [
        f"{article}\n{counter}"
        for host_counters in view_counters
        for counter in host_counters
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("\ufeff plain \n text ", ["plain text"]),
        (
            "<p>a<b>b</b> &amp;lt; &#x1F600;&eacute;<br>c<p>d</i></div>",
            ["ab &lt; 😀é", "c", "d"],
        ),
        (
            "<title>t</title><script>if (a<b) '</p>'</script><style>p{}</style><!-- <p>x -->y",
            ["y"],
        ),
        (
            "<p>a<span hidden><span>b</span>c</span>d<svg><text>e</text></svg><button>f</button>",
            ["ad"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        ('<div title="a>b">1 < 2</div><![bogus]>z', ["1 < 2", "z"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("<p>R&D" + "<a " * 100_000, ["R&D"]),
    ],
    ids=[
        "text",
        "inline",
        "silent",
        "hidden",
        "implied ends",
        "stray brackets",
        "deep",
        "cut off",
    ],
)
def test_parses_blocks_from_malformed_html(page, blocks):
    assert [block[0] for block in outline(page)[0]] == blocks


@pytest.mark.parametrize(
    "page",
    [
        '<body style="display:none"><article><h1>Title</h1><p>{}',
        '<table><tr><td class="menu"><div><ul><li>Home<td><h1>Title</h1><p>{}</table>',
        '<table><tr><td class="menu"><table><tr><td>Home<td>News</table><td><h1>Title</h1><p>{}</table>',
        '<article><h1>Title</h1><ul><li class="ad"><div>Buy<ul><li>Now</ul><li>{}</ul>',
        "<article><h1>Title</h1><table><thead hidden><tr><th>Key<tbody><tr><td>{}</table>",
        "<article><h1>Title</h1><button>Print<button>Save</button><p>{}",
        '<article><h1>Title</h1><h2 class="share">Share</h3><p>{}',
        '<article><h1>Title</h1><section hidden="until-found">{}</section><p style="DISPLAY:\tNONE">Unseen',
        "<article><h1>Title</h1><video><source>Cannot play this.</video><audio>Nor this.</audio><p>{}",
    ],
)
def test_unclosed_and_hidden_elements_do_not_drop_article_text(page):
    article = make_sentence(30, 0)
    assert (
        story_text(*outline(page.format(article)), SiteTemplate())[0]
        == f"Title\n{article}"
    )


def test_block_frequency_alone_removes_unlabeled_template(spark, either_join):
    page_template = "<div><div>Welcome to us</div><div>{}</div><div><p>Our imprint<p>Page {}</div></div>"
    articles = [make_sentence(20, i) for i in range(6)]
    same_host_pages = [
        (f"https://user@One.example:{80 + i}/{i}", page_template.format(article, i))
        for i, article in enumerate(articles)
    ]
    other_pages = [
        (url, page_template.format("Story", 9))
        for url in ("https://two.example/", None, "no address")
    ]
    assert run_main_text_extraction(spark, same_host_pages + other_pages) == [
        *(f"{article}\nPage {i}" for i, article in enumerate(articles)),
        *["Welcome to us\nStory\nOur imprint\nPage 9"] * 3,
    ]


def test_removes_rotating_boilerplate_but_keeps_shared_article_sentences(spark):
    articles = [
        f"{make_sentence(40, i)}\n{'Said our reporter.' if i % 5 == 0 else make_sentence(5, -i)}"
        for i in range(60)
    ]
    page_template = '<div class="a">{}</div><div class="b"><p>{}</div>'
    bodies = [
        page_template.format(
            make_sentence(8, 100 + i % 12), article.replace("\n", "<p>")
        )
        for i, article in enumerate(articles)
    ]
    assert (
        run_main_text_extraction(
            spark, [("http://one.example/", body) for body in bodies]
        )
        == articles
    )


def test_keeps_duplicated_article_but_removes_block_common_to_all_articles(spark):
    articles = [make_sentence(20, i) for i in range(5)] + [make_sentence(20, 0)] * 60
    page_template = (
        "<div>Advert {}</div><article><p>{}</p><div>Tell a friend</div></article>"
    )
    pages = [
        ("http://one.example/", page_template.format(i, article))
        for i, article in enumerate(articles)
    ]
    assert run_main_text_extraction(spark, pages) == articles


def test_falls_back_to_markup_without_block_frequencies(spark):
    boilerplate = (
        '<header>Site</header><div role="navigation">Menu</div><aside>Side</aside><form>Search</form>'
        '<div id="cookie-notice">OK?</div><div class="box ad">Buy</div><footer>Legal</footer>'
        '<section class="comments"><article>First!</article></section>'
    )
    article = (
        '<header><h1>Title</h1></header><p>Text with <a href="/">a link</a> inside it.'
    )
    bodies = [
        f'<body class="sidebar">Loose {boilerplate}<div class="has-sidebar"><article>{article}<div class="share">Share',
        f'{boilerplate}<p><a href="/">Home</a> <a href="/">News</a><h1>Title</h1><p>Text with a link inside it.',
        f"<form><p>Loose</p><main><h1>Title</h1>Text with a link inside it.{boilerplate}</main></form>",
    ]
    assert (
        run_main_text_extraction(spark, [(None, body) for body in bodies])
        == ["Title\nText with a link inside it."] * 3
    )


def test_handles_edge_case_rows_and_large_page(spark):
    large_page_blocks = [f"Block {i}" for i in range(50_000)]
    rows = [
        (None, None, None),
        (1, "", ""),
        *[(2, "http://a.example", "<p>Same")] * 5,
        (3, None, "<p>".join(large_page_blocks)),
    ]
    extracted_df = extract_main_text(
        make_pages_df(spark, rows).selectExpr(
            "*", "1 AS text", "2 AS host", "3 AS blocks"
        )
    )
    expected = [
        (None, ""),
        (1, ""),
        *[(2, "Same")] * 5,
        (3, "\n".join(large_page_blocks)),
    ]
    assert collect_tuples(extracted_df.select("page_id", "text")) == expected
