"""Test main text extraction using per-host voting on content paths. All pages are synthetic."""

import html
import re

import pytest

from starmill.llm.corpus import read_table
from starmill.llm.extraction import extract_main_text, rank_content_paths
from starmill.llm.markup import Page
from starmill.llm.queries import extract_page_texts
from tests.llm.support import find_changed_columns, add_conflicting_columns
from tests.support import to_multiset, get_data_folder

PAGES_SCHEMA = "page_id long, url string, html string"
LAYOUTS = [
    "<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><main><article><header><h1>{0}</h1>by me</header>"
    "<p>{1}<div class='ad-slot'>Buy</div><p>{2}</p><form><p>Sign up</p></form><footer>Tags</footer></article>"
    "<section id=comments><article><p>{3}</p></article></section></main><aside>{3}</aside><footer>Imprint</footer>",
    "<div class='page has-sidebar'><div class=cookieNotice>{3}</div><div class='post post-17'><h1>{0}</h1>"
    "<div class=text><p>{1}</p><ul><li><a href=a>Next</a></ul><p>{2}<span hidden>x</span></div></div>"
    "<div class=sidebar><p>{3}</p></div></div>",
    "<form><div class=row><div class=col-4><p>About</p></div><main class=col-8><h1>{0}</h1><p>{1}<p>{2}</main></form>",
    "<div class=content-sidebar-wrap><div class=x3ad9><h1>{0}</h1><p>{1}<p>{2}</div><div id=comments><h1>Talk</h1>{3}",
    "<table><tr><td><a href=1>One</a> | <a href=2>Another</a><td><h2>{0}</h2><p>{1}<p>{2}</table>",
]


@pytest.mark.parametrize(
    ("source", "texts"),
    [
        ("<P>a &amp;lt; <b>b</b>c&#233;\n\t d<br>e<p>f", ["a &lt; bcé d e", "f"]),
        (
            "<title>t</title><script>x='</p><p>no'</script><style>p{}</style><!-- <p>no -->yes",
            ["yes"],
        ),
        (
            '<p title="a > b">1 < 2 and 3 > 2</i></p></div><p><a href=x>A link</a>',
            ["1 < 2 and 3 > 2", "A link"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><p class=ad>no<p>yes<svg/> too<p",
            ["a", "b", "c", "yes too"],
        ),
        ("<div>" * 20_000 + "deep&#" + "9" * 5_000 + "<a " * 20_000, ["deep\ufffd"]),
    ],
    ids=range(5),
)
def test_parses_text_blocks_from_malformed_html(source, texts):
    assert [block.text for block in Page(source).blocks] == texts


def test_removes_boilerplate_in_every_layout(frame):
    parts = [
        "Headline",
        "The first paragraph.",
        "The second one, which is longer.",
        "A reader's long remark. " * 30,
    ]
    rows = [
        (n, f"https://site{n}.test/a", layout.format(*parts))
        for n, layout in enumerate(LAYOUTS)
    ]
    extracted_df = extract_main_text(frame(rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    assert to_multiset(extracted_df) == to_multiset(
        (n, "\n\n".join(parts[:3])) for n in range(len(LAYOUTS))
    )


def test_host_voting_overrides_outlier_page_and_supports_two_templates(frame):
    def build_page(page_id, article, comments):
        return f"<div class='x x-{page_id}'><p>{article}</p></div><div class=y><p>{comments}</p></div>"

    rows = [
        (
            n,
            f"http://WWW.News.test/{n}",
            build_page(n, f"Story number {n} in full.", "Hm."),
        )
        for n in range(8)
    ]
    rows += [
        (n, "news.test/old", f"<div class=z>Old story {n}</div>") for n in range(8, 11)
    ]
    rows += [
        (n, url, build_page(n, "Brief.", "Endless talk. " * 9))
        for n, url in ((11, "//news.test:8080"), (12, None))
    ]
    pages_df = frame(rows + [rows[11]] * 20, PAGES_SCHEMA)
    assert to_multiset(rank_content_paths(pages_df)) == to_multiset(
        [("news.test", ["body>div.x.x-#", "body>div.z"])]
    )
    text_by_page_id = dict(
        extract_main_text(pages_df).select("page_id", "text").collect()
    )
    assert (text_by_page_id[9], text_by_page_id[11], text_by_page_id[12]) == (
        "Old story 9",
        "Brief.",
        ("Endless talk. " * 9).strip(),
    )


def test_handles_edge_case_rows(frame):
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "::", "<nav>Menu</nav>"),
        (3, "a.test", "<p>𝄞 word" * 50_000),
    ]
    extracted_df = extract_main_text(
        add_conflicting_columns(frame([*rows, rows[1]], PAGES_SCHEMA))
    )
    assert to_multiset(extracted_df.select("page_id", "n_chars")) == to_multiset(
        [(1, 0), (2, 0), (2, 0), (None, 0), (3, 8 * 50_000 - 2)]
    )
    assert find_changed_columns(extracted_df) == set()
    assert extract_main_text(frame([], PAGES_SCHEMA)).count() == 0


def test_extracts_article_text_from_supplied_pages(spark):
    def extract_article_text(source):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        return "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    folder = get_data_folder("sf0.01")
    expected = [
        (row.page_id, extract_article_text(row.html))
        for row in read_table(spark, folder, "pages").collect()
    ]
    assert to_multiset(
        extract_page_texts(spark, folder).select("page_id", "text")
    ) == to_multiset(expected)
