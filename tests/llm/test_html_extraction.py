import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_df, sorted_tuples, generate_text, read_sample_rows
from tests.support import configured, require_data_folder
from wickline.llm import queries
from wickline.llm.html_extraction import longest_common_subsequence, extract_main_text
from wickline.llm.html_lines import extract_content_lines

PAGES_SCHEMA = "page_id long, url string, html string"


def make_templated_page(site, *paragraphs):
    """Build a page whose markup does not distinguish the article from the boilerplate."""
    blocks = [
        f"Welcome to {site}",
        "Best read since 1999",
        *paragraphs,
        f"All rights with {site}",
    ]
    return "".join(f"<div class=x{i}>{block}</div>" for i, block in enumerate(blocks))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=30), st.lists(st.integers(0, 5), max_size=30)
)
def test_alignment_is_longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for item in left:
        prev_row, row = row, [0]
        for j, candidate in enumerate(right):
            row.append(
                prev_row[j] + 1 if item == candidate else max(row[j], prev_row[j + 1])
            )
    positions = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == row[-1]
    assert all(left[pos] in right_iter for pos in positions)


@pytest.mark.parametrize(
    "page, lines",
    [
        (
            "<p>a &amp;amp; b&nbsp;&#x41;\n <b>c</b>d<br>e<p>1 < 2 &lt;p&gt;",
            ["a &amp; b A cd", "e", "1 < 2 <p>"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><!-- <p>c --><STYLE>p{}</STYLE>a<script>b",
            ["a"],
        ),
        (
            "<header>site</header><article><header><h1>h</h1></header><p>a<footer>f",
            ["h", "a"],
        ),
        (
            "<p>out<main class=has-sidebar><p>a<div class='adBox'><div>x</div>y</div><p>b</main>",
            ["a", "b"],
        ),
        (
            "<article><p>a</p><section id=comments><article><p>c</article></section></article>",
            ["a"],
        ),
        (
            "<ul><li><a href=/>Home</a><li class=promo>p<li>item</ul><p hidden>h<p title='a>b'>v",
            ["item", "v"],
        ),
        (
            "<p>the long article</p><form>Name <input><button>Go</button></form></span>",
            ["the long article"],
        ),
        (
            "<form><div>a whole page inside one form</div></form>",
            ["a whole page inside one form"],
        ),
    ],
)
def test_extracts_content_lines_from_markup(page, lines):
    assert [line.text for line in extract_content_lines(page)] == lines


def test_removes_boilerplate_shared_with_neighbouring_pages(spark):
    cases = [
        (
            f"https://A.test/{section}/{i}#top",
            make_templated_page(section, *article),
            "\n".join(article),
        )
        for section in ("news", "shop")
        for i in range(25)
        for article in [
            (generate_text(f"{section}{i}", 20), generate_text(f"{i}{section}", 30))
        ]
    ]
    long_article = [generate_text(i, 5) + str(i) for i in range(20_000)]
    cases += [
        ("http://a.test:80/news/3?print", cases[3][1], cases[3][2]),
        cases[5],
        (
            "http://a.test/news/long",
            make_templated_page("news", *long_article),
            "\n".join(long_article),
        ),
        *(
            (
                f"//b.test/{i}",
                f"<article><p>{i}<p>Copy me.<div>Print</div>",
                f"{i}\nCopy me.",
            )
            for i in "12"
        ),
        (
            "http://alone.test/",
            make_templated_page("us"),
            "Welcome to us\nBest read since 1999\nAll rights with us",
        ),
        *((url, "<p>text", "text") for url in (None, "", "no url")),
        *(("http://a.test/news/11b", page, "") for page in (None, "")),
    ]
    ids = [None if i % 9 == 0 else i % 40 for i in range(len(cases))]
    rows = [(page_id, *case) for page_id, case in zip(ids, cases)] + [(1, *cases[1])]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = extract_main_text(
            create_df(spark, [row[:3] for row in rows], PAGES_SCHEMA)
        )
        assert sorted_tuples(
            actual.select("page_id", "url", "html", "text").collect()
        ) == sorted_tuples(rows)


def test_query_on_sample_data(spark):
    expected = []
    for page in read_sample_rows("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]+>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted_tuples(
        queries.main_text(spark, require_data_folder("sf0.01")).collect()
    ) == sorted_tuples(expected)
