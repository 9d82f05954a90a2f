"""Tests for main text extraction. All pages are synthetic, some with deliberately malformed markup."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from matchlake.llm.html_lines import extract_text_lines
from matchlake.llm.main_text import aligned, extract_main_text
from tests.compare import collect_tuples


def extract_texts(spark, pages, **options):
    pages_df = spark.createDataFrame(
        [(n, *page) for n, page in enumerate(pages)],
        "page_id long, url string, html string",
    )
    return [
        row.text
        for row in extract_main_text(pages_df, **options).orderBy("page_id").collect()
    ]


def wrap_in_divs(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize(
    "page, lines",
    [
        ("<p>a <b>b</b>c\n d<p>e<br>f", ["a bc d", "e", "f"]),
        (
            "<title>t</title><SCRIPT>x='</p>'</SCRIPT ><style>p{}</style><!-- <p>c -->text",
            ["text"],
        ),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9;&nbsp;&copy; 1 < 2",
            ["<p> &amp; éé © 1 < 2"],
        ),
        ('<a title="a > b" href=x\'y>link</a></div></b> end', ["link end"]),
        ("<table><tr><td>a<td>b</table>c<script>never closed", ["a", "b", "c"]),
        (f"&#{'9' * 5000};", ["\ufffd"]),
        ("<div>" * 50_000 + "deep" + '<a b="' * 50_000, ["deep"]),
    ],
    ids=range(7),
)
def test_extracts_lines_from_edge_case_markup(page, lines):
    assert [line.text for line in extract_text_lines(page)] == lines


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 5), max_size=14)] * 2)
def test_aligned_lines_are_a_longest_common_subsequence(left, right):
    lcs_lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        lcs_lengths[i + 1, j + 1] = (
            lcs_lengths[i, j] + 1
            if left[i] == right[j]
            else max(lcs_lengths[i, j + 1], lcs_lengths[i + 1, j])
        )
    matched = np.array(left)[aligned(np.array(left), np.array(right))]
    right_iter = iter(right)
    assert len(matched) == lcs_lengths[-1, -1] and all(
        line in right_iter for line in matched
    )


@pytest.mark.parametrize("use_markup", [True, False])
def test_removes_unmarked_template_using_nearest_page_on_same_host(spark, use_markup):
    def make_page(host, section, number):
        return f"http://{host}/{section}/{number}", wrap_in_divs(
            "Home", f"All {section}", f"{section} {number}", "Imprint"
        )

    pages = [
        make_page("a.test", section, number)
        for number in (1, 2)
        for section in ("news", "shop")
    ]
    duplicate_page = ("http://A.test/news/1?again", pages[0][1])
    assert extract_texts(
        spark,
        [*pages, duplicate_page, pages[0], make_page("b.test", "news", 3)],
        use_markup=use_markup,
    ) == [
        *("news 1", "shop 1", "news 2", "shop 2", "news 1", "news 1"),
        "Home\nAll news\nnews 3\nImprint",
    ]


def test_removes_only_aligned_occurrences_of_a_line(spark):
    pages = [
        ("x://h/1", wrap_in_divs("Top", "Menu", "a", "Top", "End")),
        ("x://h/2", wrap_in_divs("Top", "Menu", "b", "End")),
    ]
    assert extract_texts(spark, pages) == ["a\nTop", "b"]


@pytest.mark.parametrize("use_markup", [True, False])
def test_removes_unmarked_template_slots_with_varying_text(spark, use_markup):
    def make_article_lines(n):
        return [
            f"Title {n}",
            f"Story {n} opens with a long paragraph.",
            f"Quote {n}",
            f"Story {n} ends with another.",
        ]

    def make_html(n):
        menu = "".join(f"<li><a>Link {n}.{entry}</a>" for entry in range(n + 2))
        body = "<h1>{}</h1><div class=q><p>{}<div>{}</div><p>{}</div>".format(
            *make_article_lines(n)
        )
        return f"<div class=p-{n}><ul>{menu}</ul><div class=x>Buy {n}</div>{body}<div class=z>Seen {n} times</div>"

    pages = [(f"x://h/{n}", make_html(n)) for n in range(4)]
    assert extract_texts(spark, pages, use_markup=use_markup) == [
        "\n".join(make_article_lines(n)) for n in range(4)
    ]


def test_keeps_slot_if_long_or_inside_article_or_missing_from_neighbour(spark):
    def make_lines(n):
        return [f"Lead{n}" * 100, f"Code {n}", f"Note {n}", f"Body{n}" * 500]

    template = "<div>Menu</div><div class=a>{}</div><article><div>{}</div></article><div class={own}>{}</div><div><p>{}"
    pages = [
        (f"x://h/{n}", template.format(*make_lines(n), own="bc"[n])) for n in range(2)
    ]
    assert extract_texts(spark, pages, use_markup=False) == [
        "\n".join(make_lines(n)) for n in range(2)
    ]


def test_markup_rules_remove_varying_boilerplate_and_keep_shared_article_paragraphs(
    spark,
):
    def make_html(n):
        return f"""<body class="has-sidebar"><header>Site {n}</header><nav><li>Menu {n}</nav>
            <div class="cookie-notice">Cookies {n}</div><div id=topAd>Buy {n}</div>
            <main><article class="post tag-social"><header><h1>Title {n}</h1></header>
            <p>Common <button>Like</button>saying.<div>Tell a friend</div><p class="promo">Offer {n}<p>Body {n}
            <aside>Aside {n}</aside><article>Reply {n}</article></article>
            <section id="comments"><article><p>Comment {n}</article></section></main>
            <form><label>Name {n}</label></form><div hidden>Secret {n}</div><footer>Footer {n}"""

    assert extract_texts(spark, [(f"x://h/{n}", make_html(n)) for n in range(3)]) == [
        f"Title {n}\nCommon saying.\nBody {n}" for n in range(3)
    ]


def test_finds_neighbours_across_partitions_for_large_host(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    pages = [
        (f"x://h/{n // 2:03}/{n}", wrap_in_divs(f"Section {n // 2}", n))
        for n in range(600)
    ]
    assert extract_texts(spark, pages) == list(map(str, range(600)))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    many_lines = [f"line {n}" for n in range(30_000)]
    pages = [
        (None, None),
        (None, "<p>a"),
        ("no host", "b"),
        ("x://h/", ""),
        ("x://h/1", wrap_in_divs("Menu", *many_lines)),
    ]
    assert extract_texts(spark, [*pages, ("x://h/2", wrap_in_divs("Menu", "c"))]) == [
        "",
        "a",
        "b",
        "",
        "\n".join(many_lines),
        "c",
    ]
    assert extract_texts(spark, []) == []
    pages_df = spark.sql("SELECT 'x://h' AS url, 'a' AS html").withColumns(
        {name: lit(1) for name in ("page", "row", "text")}
    )
    assert collect_tuples(extract_main_text(pages_df)) == [("x://h", 1, 1, "a")]
