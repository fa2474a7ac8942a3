"""Test main text extraction on synthetic HTML pages."""

import html
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kinfold.llm import extraction, queries
from kinfold.llm.extraction import TemplateRule, extract_main_text
from kinfold.llm.html_blocks import extract_article_blocks
from kinfold.llm.page_runs import sketch, tokenize
from tests.llm.support import make_df, sort_null_safe, random_prose, collect_sorted_rows


def run_extraction(spark, rows, rule=None):
    pages_df = make_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    return collect_sorted_rows(extract_main_text(pages_df, rule), "page_id", "text")


def plain_page(*blocks):
    """Build an HTML page from text blocks, without semantic markup."""
    return "".join(f"<div>{block}</div>" for block in blocks)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &#233;&eacute; <p>d<br>e",
            ["a bc &lt; éé", "d", "e"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            "<header>h</header><nav><ul><li>n</nav>a<aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            '<p>out<article><header><h1>t</h1></header>a<div id="userComments">c</div>',
            ["t", "a"],
        ),
        (
            "<div class=has-sidebar><p class=lead>a<p class=top-ad>b<p hidden>c<p>d",
            ["a", "d"],
        ),
        (
            '<li class="ad"><b>x<li>a <a href="?a>b">b</a><li><a>menu</a> | <a>bar</a>',
            ["a b"],
        ),
        ("<p>out</p><main>1 < 2</span></main>", ["1 < 2"]),
        ("<form><nav>n</nav><article>a<aside>s</aside></article><p>f</form>", ["a"]),
        ("<div class=content-sidebar-wrap><main>a<div id=comments><article>c", ["a"]),
        pytest.param("<div>" * 50_000 + "deep" + "</i>" * 50_000, ["deep"], id="deep"),
    ],
)
def test_extracts_article_blocks_from_single_page(page, blocks):
    assert extract_article_blocks(page)[0] == blocks


def test_removes_unmarked_boilerplate_per_host(spark, monkeypatch):
    monkeypatch.setattr(extraction, "SHARD_PAGES", 40)
    footer = random_prose(-1, 25)
    quote = random_prose(-2, 30)
    articles = [
        [f"Title {n}", random_prose(n + 9, 40), *[quote] * (n < 3)] for n in range(150)
    ]
    rows = [
        (
            n,
            f"https://A.example:80/{n}",
            plain_page("Home", *blocks, f"{footer} page {n}"),
        )
        for n, blocks in enumerate(articles)
    ]
    rows += [
        (-1, "http://b.example", plain_page(footer, "b")),
        (-2, "http://b.example", "other"),
    ]
    expected = [
        *enumerate(map("\n".join, articles)),
        (-1, f"{footer}\nb"),
        (-2, "other"),
    ]
    assert run_extraction(spark, rows) == sort_null_safe(expected)


def test_removes_section_footer_regardless_of_host_size(spark, monkeypatch):
    monkeypatch.setattr(extraction, "SHARD_PAGES", 10)
    footer = random_prose(-1, 25)
    quote = random_prose(-2, 30)
    articles = [
        [
            random_prose(n + 9, 40),
            *["Short heading"] * (n < 40),
            *[quote, quote] * (n < 19),
        ]
        for n in range(300)
    ]
    rows = [
        (n, "//a.example", plain_page(*blocks, *[f"{footer} page {n}"] * (n < 20)))
        for n, blocks in enumerate(articles)
    ]
    expected = list(enumerate(map("\n".join, articles)))
    rows += [
        rows[0],
        (-1, "//a.example", f"<article>a<p>{footer}"),
        (-2, "//b.example", footer),
    ]
    expected += [expected[0], (-1, f"a\n{footer}"), (-2, footer)]
    assert run_extraction(spark, rows) == sort_null_safe(expected)


def test_marked_article_drops_boilerplate_but_keeps_near_duplicate_content(spark):
    notice = random_prose(-1, 12)
    body = random_prose(-2, 50)
    rows = [
        (n, "//a.example", f"<article><p>{random_prose(n + 9, 30)}<p>{notice}")
        for n in range(6)
    ]
    rows += [(n, "//b.example", f"<article><p>{body} {n}") for n in range(10, 16)]
    expected = [(n, random_prose(n + 9, 30)) for n in range(6)]
    expected += [(n, f"{body} {n}") for n in range(10, 16)]
    assert run_extraction(spark, rows) == sort_null_safe(expected)


def brute_force(pages, rule):
    """Yield the main text of one host's ``(blocks, is_marked)`` pages by counting all n-grams."""

    def get_ngrams(block):
        tokens = ["<", *block.split(), ">"]
        width = rule.run_tokens
        return [
            (*tokens[i : i + width],) for i in range(max(len(tokens) - width + 1, 1))
        ]

    def is_unique(block, threshold):
        frequent_ngrams = [
            (i, ngram)
            for i, ngram in enumerate(get_ngrams(block))
            if page_counts[ngram] >= threshold
        ]
        covered_positions = {
            i + j for i, ngram in frequent_ngrams for j in range(len(ngram))
        }
        return len(covered_positions) < rule.coverage * (len(block.split()) + 2)

    page_ngrams = [
        {ngram for block in blocks for ngram in get_ngrams(block)}
        for blocks, _ in set(pages)
    ]
    page_counts = Counter(ngram for ngrams in page_ngrams for ngram in ngrams)
    thresholds = {
        False: max(rule.pages, rule.share * len(page_ngrams)),
        True: max(rule.article_pages, rule.article_share * len(page_ngrams)),
    }
    for blocks, is_marked in pages:
        content_blocks = [
            block for block in blocks if is_unique(block, thresholds[is_marked])
        ]
        yield "\n".join(blocks if is_marked and not content_blocks else content_blocks)


def random_host(seed):
    """Generate one host's pages, including duplicates, from a three-word vocabulary.

    The resulting n-gram frequencies are close to the boilerplate thresholds.
    """
    rng = random.Random(seed)

    def generate_page():
        blocks = (" ".join(rng.choices("abc", k=rng.randint(1, 8))) for _ in range(12))
        return tuple(blocks), rng.random() < seed % 3 / 2

    pages = [generate_page() for _ in range(1 + 2 * seed)]
    return pages + rng.choices(pages, k=seed)


@pytest.mark.parametrize("shard_pages", [5, 128])
def test_suffix_array_extraction_matches_per_host_brute_force(
    spark, monkeypatch, shard_pages
):
    monkeypatch.setattr(extraction, "SHARD_PAGES", shard_pages)
    rule = TemplateRule(run_tokens=5, share=0.25, article_pages=3, article_share=0.5)
    rows, expected = [], []
    for seed in range(20):
        pages = random_host(seed)
        expected += brute_force(pages, rule)
        for blocks, is_marked in pages:
            page = "<article>" * is_marked + plain_page(*blocks)
            rows.append((len(rows), f"//{seed}.example", page))
    assert run_extraction(spark, rows, rule) == sort_null_safe(enumerate(expected))


def test_sketch_collisions_do_not_cause_false_matches(spark):
    words = [f"w{n}" for n in range(2_000)]
    sketches = sketch(tokenize(pa.array(words))[0])[1::3]
    colliding_words = list(compress(words, sketches == np.bincount(sketches).argmax()))
    rows = [
        (n, "//a.example", plain_page("Home", word))
        for n, word in enumerate(colliding_words)
    ]
    assert len(colliding_words) > 1
    assert run_extraction(spark, rows) == list(enumerate(colliding_words))


def test_handles_edge_case_rows(spark):
    body = random_prose(1, 30)
    long_text = random_prose(2, 150_000)
    rows = [
        (1, "//a.example", None),
        (2, "//a.example", ""),
        (3, "//a.example", long_text),
    ]
    rows += [(None, "//a.example", body)] * 2
    rows += [(4, None, f"{body}<p>a"), (5, "", f"{body}<p>b")]
    expected = [(1, ""), (2, ""), (3, long_text), (4, f"{body}\na"), (5, f"{body}\nb")]
    assert run_extraction(spark, rows) == [*expected, (None, body), (None, body)]
    assert run_extraction(spark, []) == []


def test_main_text_matches_article_elements_on_sample_pages(spark, medium_dir):
    expected = []
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = queries.main_texts(spark, medium_dir)
    assert collect_sorted_rows(result_df, *result_df.columns) == sort_null_safe(
        expected
    )
