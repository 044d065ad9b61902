import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rubricate.llm import html_blocks, jobs
from rubricate.llm.boilerplate import TemplateRules, extract_text
from rubricate.llm.html_blocks import PageReader, find_roles
from tests.llm.corpora import CONFLICTING_COLUMNS, sort_rows, generate_text

COOKIE_NOTICE = (
    "We use biscuits to make this site taste better for all of our visitors."
)
HTML_FRAGMENTS = [*"<>/=\"' a&\n", "<p>", "</p>", "<li", "<!--", "<nav>"]
SHARE_PROMPT = "If you liked this story, please tell a friend about it today."


def texts(spark, rows, **options) -> dict:
    pages_df = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    return {
        row.page_id: row.text for row in extract_text(pages_df, **options).collect()
    }


def extract_single_page_blocks(html: str) -> list[str]:
    """Return the text blocks retained without cross-page template detection."""
    page = PageReader().read(html)
    return [
        text
        for text, is_boilerplate in zip(page.texts, find_roles(page).marked)
        if not is_boilerplate
    ]


def make_non_semantic_page(paragraphs: list[str], header: str = "") -> str:
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    return f"<div>{header}</div><div>{''.join(f'<p>{text}</p>' for text in paragraphs)}</div>"


def make_article_paragraphs(seed: int) -> list[str]:
    return [generate_text(seed, 40), generate_text(-seed - 1, 30)]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p> a \n\t b&nbsp;&amp;lt; <b>c</b>d<br>e<p>1 < 2 &#233;",
            ["a b &lt; cd e", "1 < 2 é"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p>a',
            ["a"],
        ),
        ('<p title="a > b">x</p></div></span><P>y', ["x", "y"]),
        (
            "<header>h</header><nav>n</nav><p>a</p><form>f</form><aside>s</aside><footer>f",
            ["a"],
        ),
        ("<div>x</div><article><header><h1>T</h1></header><p>a</article>y", ["T", "a"]),
        (
            '<main><p>a<div id="comments"><article>reader</article></div><p>b</main>',
            ["a", "b"],
        ),
        (
            '<div class="has-sidebar"><p>a<p class="ad-slot">b<p hidden>c<p>d</div>',
            ["a", "d"],
        ),
        (
            "<div><a>Home</a> <a>Up</a></div><div><p>Some <a>linked</a> text",
            ["Some linked text"],
        ),
        pytest.param(f"a&#{'9' * 5000};", ["a\ufffd"], id="endless reference"),
        ("<p>a<script>never closed", ["a"]),
        ('<div class="ad">Buy now</div><article></article>', []),
        (
            "<div><h1>Site</h1></div><article><h2>Title</h2><p>Text</article>",
            ["Title", "Text"],
        ),
        (
            "<ul><li><a>Home</a></ul><p>See<ul><li><a>this</a></ul><p>too",
            ["See", "this", "too"],
        ),
        ("<div><p>equal</div><div><p>sizes</div>", ["equal", "sizes"]),
        (
            "<article><h1>T</h1><p>a<form><p>Sign up for more<p>now</form></article>",
            ["T", "a"],
        ),
        (
            '<p>Short.<div class="comment-list"><p>A far longer remark<p>And another',
            ["Short."],
        ),
    ],
)
def test_extracts_content_blocks(html, expected):
    assert extract_single_page_blocks(html) == expected


@pytest.mark.parametrize(
    "frame",
    [
        "<form><nav>Home</nav><article>{}</article></form>",
        "<form><nav>Home</nav><div>{}</div></form>",
        '<div class="content-sidebar-wrap"><article>{}</article><aside>More</aside></div>',
        '<div class="sidebar-wrap"><div>{}</div><div class="sidebar">More</div></div>',
        '<article class="post comments-open">{}</article>',
        '<article><section id="related-work">{}</section></article>',
        '<article><section id="social-impact">{}</section></article>',
        '<article><section id="cookies">{}</section></article>',
        "<main>{}</main><article>Read next: other</article>",
        "<main>{}</main><div><p>An unmarked box beside it</div>",
    ],
)
def test_preserves_article_despite_wrappers_and_teasers(frame):
    first, second = make_article_paragraphs(1)
    article = f'<p>{first}</p><pre><span class="hljs-comment">{second}</span></pre>'
    assert extract_single_page_blocks(frame.format(article)) == [first, second]
    if "section" in frame:
        frame_with_lead = frame.replace(
            "<article>", f"<article><p>{generate_text(5, 300)}"
        )
        assert extract_single_page_blocks(frame_with_lead.format(article)) == [
            generate_text(5, 300),
            first,
            second,
        ]


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_malformed_html_yields_normalized_non_empty_blocks(html):
    assert all(
        text == " ".join(text.split()) != ""
        for text in extract_single_page_blocks(html)
    )


def test_removes_host_template_without_semantic_markup(spark):
    rows = [
        (
            n,
            f"https://A.example:80/{n}",
            make_non_semantic_page(
                [*make_article_paragraphs(n), SHARE_PROMPT],
                f"{COOKIE_NOTICE} Visit {n}",
            ),
        )
        for n in range(6)
    ]
    rows.append(
        (
            6,
            "https://b.example/",
            make_non_semantic_page(make_article_paragraphs(6), COOKIE_NOTICE),
        )
    )
    expected = {n: "\n\n".join(make_article_paragraphs(n)) for n in range(6)}
    assert texts(spark, rows) == {
        **expected,
        6: "\n\n".join([COOKIE_NOTICE, *make_article_paragraphs(6)]),
    }


def test_preserves_text_of_duplicate_and_near_duplicate_articles(spark):
    articles = [
        [generate_text(1, 150), generate_text(n, 20)] for n in (2, 2, 2, 3, 4, 5, 6)
    ]
    rows = [
        (n, f"http://a.example/{n}", make_non_semantic_page(paragraphs))
        for n, paragraphs in enumerate(articles)
    ]
    assert texts(spark, rows) == {
        n: "\n\n".join(paragraphs) for n, paragraphs in enumerate(articles)
    }


def test_removes_long_disclaimer_but_preserves_short_near_duplicate_articles(spark):
    articles = [
        [generate_text(n, n_words)]
        for n, n_words in enumerate([300, 300, 200, 200, 100, 10])
    ]
    versions = [[generate_text(50, 80), generate_text(n, 10)] for n in range(5)]
    pages = [
        ("a", [*paragraphs, generate_text(60, 120), SHARE_PROMPT])
        for paragraphs in articles
    ]
    pages += [("b", paragraphs) for paragraphs in versions]
    rows = [
        (
            n,
            f"http://{host}.example/{n}",
            f"<article>{make_non_semantic_page(paragraphs)}</article>",
        )
        for n, (host, paragraphs) in enumerate(pages)
    ]
    assert texts(spark, rows) == {
        n: "\n\n".join(paragraphs) for n, paragraphs in enumerate(articles + versions)
    }


def test_preserves_title_and_lead_of_near_duplicates_on_small_host(spark):
    title_and_lead = ["Rain returns to the hills at last", generate_text(1, 25)]
    articles = [
        [*title_and_lead, generate_text(2, 90), generate_text(n, 5)] for n in (3, 4)
    ]
    pages = [
        f"<div>{blocks[0]}</div>{make_non_semantic_page(blocks[2:], blocks[1])}"
        for blocks in articles
    ]
    rows = [(n, f"http://a.example/{n}", html) for n, html in enumerate(pages)]
    assert texts(spark, rows) == {
        n: "\n\n".join(blocks) for n, blocks in enumerate(articles)
    }


def test_extracts_short_article_next_to_long_template(spark):
    rows = [
        (
            n,
            "http://a.example",
            make_non_semantic_page([generate_text(n, 20)], generate_text(9, 200)),
        )
        for n in range(5)
    ]
    assert texts(spark, rows) == {n: generate_text(n, 20) for n in range(5)}


@pytest.mark.parametrize("shard_bytes", [1000, 10**9])
def test_page_frequency_threshold_is_exact_regardless_of_sharding(spark, shard_bytes):
    bodies = [
        [COOKIE_NOTICE] * (n < 160)
        + make_article_paragraphs(n)
        + [SHARE_PROMPT] * (n > 40)
        for n in range(200)
    ]
    rows = [
        (n, "http://a.example", make_non_semantic_page(body))
        for n, body in enumerate(bodies)
    ]
    expected = {
        n: "\n\n".join(make_article_paragraphs(n) + [SHARE_PROMPT] * (n > 40))
        for n in range(200)
    }
    assert texts(spark, rows, shard_bytes=shard_bytes) == expected


def test_repeated_ngram_detection_matches_brute_force(spark):
    def get_ngrams(n: int) -> list[tuple]:
        tokens = [
            "<div>",
            *headers[n],
            "</div>",
            "<p>",
            *make_article_paragraphs(n)[0].split(),
        ]
        return [
            tuple(tokens[start : start + 6]) for start in range(len(headers[n]) + 1)
        ]

    def is_header_retained(n: int) -> bool:
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(n))
            if page_counts[ngram] >= 4
        ]
        covered = {start + offset for start in starts for offset in range(-1, 5)}
        return len(covered & set(range(len(headers[n])))) < 0.6 * len(headers[n])

    rng = random.Random(0)
    headers = [rng.choices("abc", k=rng.randint(3, 25)) for _ in range(150)]
    page_counts = Counter(ngram for n in range(150) for ngram in set(get_ngrams(n)))
    pages = [
        make_non_semantic_page(make_article_paragraphs(n), " ".join(words))
        for n, words in enumerate(headers)
    ]
    expected_blocks = [
        [" ".join(words)] * is_header_retained(n) + make_article_paragraphs(n)
        for n, words in enumerate(headers)
    ]
    assert 30 < sum(map(is_header_retained, range(150))) < 120
    page_indices = [*range(150), *[0] * 400]
    rows = [
        (n, "http://a.example", pages[page_index])
        for n, page_index in enumerate(page_indices)
    ]
    expected = {
        n: "\n\n".join(expected_blocks[page_index])
        for n, page_index in enumerate(page_indices)
    }
    assert texts(spark, rows, shard_bytes=20_000) == expected


def test_detects_template_with_varying_text_by_repetition_alone(spark):
    def make_page(n: int) -> str:
        menu = "".join(f"<li>{word}</li>" for word in generate_text(100 + n, 5).split())
        article = (
            f"<div><h1>Title {n}</h1><p>{'<p>'.join(make_article_paragraphs(n))}</div>"
        )
        advert = generate_text(200 + n, 8)
        return (
            f"<div><ul>{menu}</ul></div><div>{advert}</div>{article}<div>Foot {n}</div>"
        )

    rows = [(n, "http://a.example", make_page(n)) for n in range(2)]
    actual = texts(spark, rows, rules=TemplateRules(use_markup=False))
    assert actual == {
        n: "\n\n".join([f"Title {n}", *make_article_paragraphs(n)]) for n in range(2)
    }


def test_suffix_array_detects_boilerplate_in_sample_pages(
    spark, medium_dir, monkeypatch
):
    pages_df = jobs.read(spark, medium_dir, "pages")
    baseline = dict(extract_text(pages_df).select("page_id", "text").collect())
    for attr_name in ("_FURNITURE_NAMES", "_FURNITURE_TAGS"):
        monkeypatch.setattr(html_blocks, attr_name, frozenset())
    actual = extract_text(pages_df).collect()
    assert {row.page_id: row.text for row in actual} == baseline
    host_counts = Counter(row.url.split("/")[2].lower() for row in actual)
    multi_page_host_rows = [
        row for row in actual if host_counts[row.url.split("/")[2].lower()] > 1
    ]
    assert all(
        row.template_blocks >= 6 and row.marked_blocks == 0
        for row in multi_page_host_rows
    )


@pytest.mark.parametrize("shard_bytes", [1000, 10**9])
def test_removes_small_section_template_but_preserves_shared_paragraphs(
    spark, shard_bytes
):
    headers = [COOKIE_NOTICE] * 4 + [SHARE_PROMPT] * 3 + [""] * 193
    bodies = [
        make_article_paragraphs(n) + [COOKIE_NOTICE] * (n % 9 == 0) for n in range(200)
    ]
    rows = [
        (n, "http://a.example", make_non_semantic_page(bodies[n], headers[n]))
        for n in range(200)
    ]
    other_host_row = (
        200,
        "http://b.example",
        make_non_semantic_page(make_article_paragraphs(200), SHARE_PROMPT),
    )
    expected = {
        n: "\n\n".join([SHARE_PROMPT] * (headers[n] == SHARE_PROMPT) + bodies[n])
        for n in range(200)
    }
    expected[200] = "\n\n".join([SHARE_PROMPT, *make_article_paragraphs(200)])
    assert (
        texts(spark, [*rows, *rows[:7], other_host_row], shard_bytes=shard_bytes)
        == expected
    )


def test_sharded_and_unsharded_hosts_are_not_double_counted(spark):
    headers = {
        "large": [COOKIE_NOTICE] * 4 + [SHARE_PROMPT] * 3 + [""] * 93,
        "small": [SHARE_PROMPT] * 4 + [COOKIE_NOTICE] * 3,
    }
    pages = list(
        enumerate((host, header) for host in headers for header in headers[host])
    )
    rows = [
        (
            n,
            f"http://{host}.example",
            make_non_semantic_page(make_article_paragraphs(n), header),
        )
        for n, (host, header) in pages
    ]
    rare_headers = {"large": SHARE_PROMPT, "small": COOKIE_NOTICE}
    expected = {
        n: "\n\n".join(
            [header] * (header == rare_headers[host]) + make_article_paragraphs(n)
        )
        for n, (host, header) in pages
    }
    assert texts(spark, rows, shard_bytes=1000) == expected


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (3, "http://a.example/3", "<div>" * 20_000 + long_text, long_text),
        (4, None, "<p>a", "a"),
        (None, "no url", "<p>a", "a"),
        *[
            (
                5,
                "http://a.example/5",
                make_non_semantic_page([SHARE_PROMPT], "b"),
                f"b\n\n{SHARE_PROMPT}",
            )
        ]
        * 2,
    ]
    pages_df = spark.createDataFrame(
        cases, "page_id BIGINT, url STRING, html STRING, text STRING"
    )
    pages_df = pages_df.selectExpr(
        "*", *(f"1 AS `{name}`" for name in CONFLICTING_COLUMNS)
    )
    columns = ["page_id", "url", "text"]
    assert sort_rows(extract_text(pages_df).select(columns)) == sort_rows(
        pages_df.select(columns)
    )
