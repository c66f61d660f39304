import html
import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from starcast.llm import jobs
from starcast.llm.dom import parse_page
from starcast.llm.pruning import prune_to_main_text
from starcast.llm.style_tree import (
    IMPORTANCE_THRESHOLD,
    extract_main_text,
    compute_node_importance,
    extract_page_features,
)
from tests.frames import bag, make_df
from tests.llm.samples import generate_words, with_conflicting_columns

LONG_PARAGRAPH = (
    "A paragraph that is clearly the longest thing on this page, by some margin."
)
FRAGMENTS = [
    *"<>/=\"' x&",
    "<a href>",
    *"<p> </p> <div </div> <li> <td> <!-- <script> &#x110000;".split(),
]
SINGLE_PAGE_CASES = {
    "markup and references": (
        "<title>T</title><script>'</p>'</script><style>p{}</style>"
        "<p>a &amp;lt; <b>b</b>c&#233;<br> d\n e<!-- <p>x --><p>1 < 2",
        ["a &lt; bcé d e", "1 < 2"],
    ),
    "headers and footers": (
        "<header><h1>Site</h1></header>"
        "<main><article><header><h1>T</h1></header><p>x<footer>f</footer></article><p>y</main>",
        ["T", "x"],
    ),
    "comments and adverts": (
        f"<article><p>x</p><section id=comments><article><p>{LONG_PARAGRAPH}</article></section><div class='ad-slot'>buy</div>",
        ["x"],
    ),
    "wrappers": (
        f"<form><div class='layout has-sidebar'><div><h1>T</h1><p>{LONG_PARAGRAPH}</div><div class=sideBar>s</div></div></form>",
        ["T", LONG_PARAGRAPH],
    ),
    "nameless divisions": (
        f"<div><a href=a>A</a> <a href=b>B</a></div><div><h1>T</h1><p>{LONG_PARAGRAPH}</div><div><div><p>First!</div></div>",
        ["T", LONG_PARAGRAPH],
    ),
    "table layout": (
        f"<table><tr><td><a href=a>A</a><br><a href=b>B</a><td><h1>T</h1><p>{LONG_PARAGRAPH}<tr><td>(c) us</table>",
        ["T", LONG_PARAGRAPH],
    ),
    "sections": (
        f"<h1>T</h1><div class=part><p>{LONG_PARAGRAPH}</div><div class=part><p>more</div><div class=x9><p>unrelated</div>",
        ["T", LONG_PARAGRAPH, "more"],
    ),
    "lists, tables and hidden parts": (
        "<article><ul><li>a<li><a href=b>b</a></ul><table><tr><th>c<td>d</table>"
        "<p hidden>e<p title='>'>f<button>g</button>",
        ["a", "b", "c", "d", "f"],
    ),
    "nameless comments that outweigh the story": (
        f"<div class=c1><h1>T</h1><p>{LONG_PARAGRAPH}<p>x</div><div class=c2><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</div>",
        ["T", LONG_PARAGRAPH, "x"],
    ),
    "comments marked as articles": (
        f"<main><div><h1>T</h1><p>{LONG_PARAGRAPH}</div><div><article><p>First!</article></div></main>",
        ["T", LONG_PARAGRAPH],
    ),
    "nested articles": (
        f"<h1>T</h1><article><p>{LONG_PARAGRAPH}</p><article><p>First!</article></article>",
        ["T", LONG_PARAGRAPH],
    ),
    "paragraphs by line breaks": (
        "<div>Home</div><div>a<br>b <br>\n<br/>the rest</div>",
        ["a b", "the rest"],
    ),
    "two equal articles": (
        "<article><p>one</article><article><p>two</article>",
        ["one"],
    ),
    "names of topics and of furniture": (
        "<article><h2 id=social>S</h2><section id=ad-hoc><p>a <b class=share>5%</b><i class=ad>buy</i></section>"
        "<div class=share-buttons>x</div><div class=acme-ads>y</div><h3 id=comments>z</h3></article>",
        ["S", "a 5%"],
    ),
    "no article": (
        "<nav>menu</nav><article></article><footer>small print</footer>",
        [],
    ),
}


def extract_single_page(source):
    page = parse_page(source)
    return prune_to_main_text(page, [(1.0, 1.0)] * len(page.tags), IMPORTANCE_THRESHOLD)


def run_extraction(spark, rows):
    return extract_main_text(
        with_conflicting_columns(
            make_df(spark, rows, "page_id bigint, url string, html string")
        )
    )


@pytest.mark.parametrize(
    ("source", "blocks"), SINGLE_PAGE_CASES.values(), ids=SINGLE_PAGE_CASES
)
def test_extracts_single_page_without_site_statistics(source, blocks):
    assert extract_single_page(source) == "\n\n".join(blocks)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_single_page("".join(fragments)).split("\n\n")
    )


@pytest.mark.usefixtures("no_broadcast")
def test_entropy_detects_boilerplate_without_semantic_markup(spark):
    rng = random.Random(16)
    legal_text = " ".join(generate_words(rng, 300))
    slogans = [" ".join(generate_words(rng, 12)) for _ in range(2)]
    rows, expected = [], []
    for page_id in range(12):
        blocks = [
            " ".join(generate_words(rng, 20)),
            "Background",
            *(" ".join(generate_words(rng, 20)) for _ in range(1 + page_id % 3)),
        ]
        article = (
            f"<h1>{blocks[0]}</h1><h2>{blocks[1]}</h2><div>{slogans[page_id % 2]}</div><p>"
            + "<p>".join(blocks[2:])
        )
        source = f"<div><p>{legal_text}<p>Visitor {page_id}</div><div>{article}</div>"
        rows.append((page_id, f"http://Site.example/{page_id}", source))
        expected.append("\n\n".join(blocks))
    assert legal_text in extract_single_page(rows[0][2]) and all(
        extract_single_page(row[2]) != text for row, text in zip(rows, expected)
    )

    nested_html = "<div>" * 20_000 + "deep " * 200_000
    edge_cases = {
        (20, None, None): "",
        (None, "http://site.example/empty", ""): "",
        (21, "no host", f"<div><p>{legal_text}</div>"): legal_text,
        (22, "http://other.example/", nested_html): ("deep " * 200_000).strip(),
    }
    rows, expected = rows + [rows[0]] * 50 + list(edge_cases), expected + [
        expected[0]
    ] * 50 + list(edge_cases.values())
    assert bag(run_extraction(spark, rows)) == Counter(
        (*row[:2], text) for row, text in zip(rows, expected)
    )


@pytest.mark.parametrize("n_pages", [2, 12])
def test_style_tree_overrides_class_and_id_hints_within_article(spark, n_pages):
    rng, rows, expected = random.Random(21), [], []
    legal_text = " ".join(generate_words(rng, 300))
    for page_id in range(2 * n_pages):
        title, lead, effects, heading, prefix = (
            " ".join(generate_words(rng, 15)) for _ in range(5)
        )
        tag = ("article", "div")[page_id % 2]
        sales = f"{rng.random():.4f}"
        source = f"""<div><p>{legal_text}</div><{tag}><h1>{title}</h1><p>{lead}</p>
            <section id="side-effects"><p>{effects}</section><h2 id="market-share">{heading}</h2>
            <p class="side-note">The same on every page.<p>{prefix} <span class="share-price">{page_id}</span> today</p>
            <table class=figures><tr><th class=name>Sales<td class=number>{sales}</table>
            <div class="ad">{" ".join(generate_words(rng, 9))}</div><div id="comments"><p>{" ".join(generate_words(rng, 40))}</div>"""
        rows.append((page_id, f"http://{tag}.example/{page_id}", source))
        expected.append(
            "\n\n".join(
                [
                    title,
                    lead,
                    effects,
                    heading,
                    f"{prefix} {page_id} today",
                    "Sales",
                    sales,
                ]
            )
        )
    assert [
        row.text for row in run_extraction(spark, rows).orderBy("page_id").collect()
    ] == expected


def test_node_importance_matches_reference_entropy(spark):
    rng, n_pages = random.Random(22), 30
    sizes_by_tag = {"h1": range(1000), "h2": range(3), "p": range(12), "pre": range(1)}
    pages = [
        {
            tag: {"w" * (1 + rng.choice(sizes)) for _ in range(rng.randint(1, 3))}
            for tag, sizes in sizes_by_tag.items()
        }
        for _ in range(n_pages)
    ]

    def entropy(counts):
        return -sum(
            count / sum(counts) * math.log(count / sum(counts), n_pages)
            for count in counts
        )

    layout_counts = Counter(tuple(map(len, page.values())) for page in pages)
    expected = [(entropy(layout_counts.values()), 1)]
    for tag in sizes_by_tag:
        weights_by_block = defaultdict(list)
        for block in (block for page in pages for block in page[tag]):
            weights_by_block[block].append(len(block))
        mean_entropy = sum(
            sum(weights) * entropy(weights) for weights in weights_by_block.values()
        ) / sum(map(sum, weights_by_block.values()))
        expected.append((0, 1 - mean_entropy))

    sources = (
        "".join(f"<{tag}>{block}</{tag}>" for tag in page for block in page[tag])
        for page in pages
    )
    pages_df = make_df(
        spark,
        [("http://site.example/", source) for source in sources] * 2,
        "url string, html string",
    )
    actual = (
        compute_node_importance(extract_page_features(pages_df)).drop("node").collect()
    )
    assert sum(sorted(actual), ()) == pytest.approx(sum(sorted(expected), ()), abs=1e-6)


@pytest.mark.usefixtures("no_broadcast")
def test_pruning_is_distributed_across_tasks_under_template_skew(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    rng = random.Random(23)
    rows = [
        (
            n,
            f"http://hot.example/{n}",
            f"<article><p>{' '.join(generate_words(rng, 5))}</article>",
        )
        for n in range(3000)
    ]
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in run_extraction(spark, rows)
        .select(spark_partition_id())
        .collect()
    )
    assert partition_sizes.total() == 3000 and max(partition_sizes.values()) < 1000


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []).count() == 0


def test_job_returns_exact_article_text(spark, medium_dir):
    expected = {}
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row.page_id: row[1:]
        for row in jobs.extract_main_text(spark, medium_dir).collect()
    } == expected
