"""Tests for article extraction. All pages and hosts are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailtrail.llm import queries
from mailtrail.llm.containers import ScoredPage
from mailtrail.llm.extraction import extract_articles, learn_host_paths
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import physical_plan, rows_per_task, table_rows, collect_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
FIRST = prose(60, 1)
SECOND = prose(45, 2)
NOISE = prose(150, 3)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
MENU = "<ul>" + "<li><a href='/x'>Somewhere else</a></li>" * 5 + "</ul>"
READER_COMMENTS = f"<div class=k9><b>A reader, 3 May</b><p>{NOISE}</p></div>" * 3
TEASERS = f"<article><h2><a href=/x>Elsewhere</a></h2><p>{NOISE}</p></article>" * 3

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU}</header><main><article><header><h1>Title</h1>
        </header>{BODY}<footer>Filed under x</footer></article><aside>{NOISE}</aside></main>
        <footer>Imprint</footer>""",
    "long comments": f"""<div class="post post-17 tag-social"><h1>Title</h1>
        <div class="entry-content">{BODY}</div></div>
        <div id="comments"><article class="comment-body"><p>{NOISE}<p>{NOISE}</article></div>""",
    "clutter inside": f"""<article><h1>Title</h1><p>{FIRST}<span class="sr-only">skip</span></p>
        <div class="adSlot">{NOISE}</div><form><p>Join us</p><input><button>Go</button></form>
        <p hidden>unseen</p><p>{SECOND}</p>{MENU}<div role="dialog">Cookies?</div></article>""",
    "meaningless names": f"""<div class="k1">{MENU}</div><div class="k2"><div class="k3">
        <h1>Title</h1>{BODY}</div><div class="k4">{f"<div class=k5><p>{prose(30)}</p></div>" * 5}
        </div></div><div class="k6">Imprint</div>""",
    "wrapped in a form": f"""<form><div class="page sidebar-left"><div id="content"><h1>Title</h1>
        {BODY}</div><div class="sidebar">{NOISE}</div></div></form>""",
    "table": f"""<TABLE><TR><TD>{MENU}<TD><H1>Title</H1>{FIRST}<BR> <BR>{SECOND}
        <TR><TD>Imprint</TABLE>""",
    "lesser heading": f"""<title>Title | Site</title><div class="k1"><h2>Title</h2>{BODY}</div>
        <div class="k2"><h2>What readers say</h2><p>{NOISE}</p></div>""",
    "sections": f"""<h1>Title</h1><article><section><p>{FIRST}</p></section>
        <section><p>{SECOND}</p></section></article><site-footer>{NOISE}</site-footer>""",
    "unnamed comments": f"<div class=k1><h1>Title</h1>{BODY}</div><div class=k2>{READER_COMMENTS}</div>",
    "unnamed comments inside": f"<main><h1>Title</h1><div>{BODY}</div><div>{READER_COMMENTS}</div></main>",
    "comments under a heading": f"""<article><h1>Title</h1>{BODY}<section><h2>1 Comment</h2>
        <article><p>{NOISE}</p></article></section></article>""",
    "teasers": f"<article><h1>Title</h1>{BODY}</article>{TEASERS}",
    "wrapper named after its sidebar": f"""<title>Title</title><div class="page sidebar-right">
        <div class="k1"><h2>Title</h2>{BODY}</div><div class="sidebar">{NOISE}</div></div>""",
    "state in a class": f"<h1>Title</h1><article class='post comments-open'>{BODY}</article>",
    "inline adverts": f"""<article><h1>Title</h1><p>{FIRST}<span class="ad">Buy</span></p>
        <ins class="adsbygoogle">Buy</ins><p>{SECOND}</p></article>""",
}

# Pages where every block belongs to the article.
WHOLE_PAGES = {
    "short last section": f"""<div><h1>Title</h1></div><div><section><p>{NOISE}</p></section>
        <h2>Between</h2><section><p>The end.</p></section></div>""",
    "sections in rows": f"""<div class=k1><h1>Title</h1>
        <div class=row><div class=text>{NOISE}</div></div>
        <div class=row><h2>Between</h2><div class=text>{SECOND}</div></div></div>""",
    "unnamed sections in rows": f"""<div class=k1><h1>Title</h1><div><div><p>{NOISE}</div></div>
        <h2>Between</h2><div><div><p>The end.</div></div></div>""",
    "paragraphs as boxes": f"<div class=k1><div>{NOISE}</div><div>The end.</div></div>",
    "lead": f"<div><h1>Title</h1><p>In short.</p><div class=content><p>{NOISE}</p></div></div>",
    "sentence of links": f"<article>{BODY}<p>See {'<a href=x>another page</a> ' * 3}.</p>",
    "heading named like clutter": f"<article>{BODY}<h2 id=side-effects>Side effects</h2>{BODY}",
    "untitled in a form": f"<form><article>{BODY}</article></form>",
    "steps": f"<div><h1>Title</h1>{BODY}{READER_COMMENTS.replace('A reader, 3 May', 'Step')}</div>",
    "forum thread": f"<div><h1>Title</h1></div><div class=k2>{READER_COMMENTS}</div>",
}

PATHOLOGICAL_FRAGMENTS = [
    "<div>x",
    "<b>x</i>",
    "<p a='",
    "<article><div>x",
    "<!-",
    "<div><h1>x</h1></div>",
]


def make_templated_page(article, aside=prose(20), number=1):
    """Build a page where only text length distinguishes the article from the sidebar."""
    return f'<div class="b a post-{number}"><p>{article}</div><div class="c"><p>{aside}</div>'


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_common_layouts(layout):
    page = ScoredPage(LAYOUTS[layout])
    expected = f"Title\n\n{FIRST}\n\n{SECOND}"
    assert page.article() == (expected, None)
    best_path = page.ballot()[0].path
    assert page.article(["elsewhere", best_path]) == (expected, best_path)


@pytest.mark.parametrize("name", WHOLE_PAGES)
def test_preserves_all_article_text(name):
    page = ScoredPage(WHOLE_PAGES[name])
    for paths in ([], [page.ballot()[0].path]):
        assert (
            page.article(paths)[0].split()
            == re.sub("<[^>]*>", " ", WHOLE_PAGES[name]).split()
        )


@pytest.mark.parametrize(
    "source, expected",
    [
        ("<p>a &amp;lt; &#233;&#xe9; &copy &am</p>", "a &lt; éé © &am"),
        ("<p> a \n\t b<br>c</p><p>&nbsp;</p>un<b>bro</b>ken", "a b c\n\nunbroken"),
        ("<p><b>one<br><p>two</i></div></p>", "one\n\ntwo"),
        (
            '<script>x="</p><p>"</script><style>p{}</style><!-- <p>c</p> -->a < b',
            "a < b",
        ),
        ('<p title="1 > 0" class=x/>in <a href="?a>b">a link</a></p>', "in a link"),
        ("<title>t</title><svg><text>x</text></svg><div/>text<script>cut off", "text"),
        ("text<p class='cut off", "text"),
        ("&#" + "9" * 5000 + ";", "�"),
        ("<nav>only</nav><footer>clutter</footer>", ""),
    ],
    ids=range(9),
)
def test_html_parsing_matches_browser_behavior(source, expected):
    assert ScoredPage(source).article()[0] == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a href=x> </a> <b> </b> <li> <td> <tr> </body> <br> <nav> <h1> "
            '<article> </article> <header> <x-y> </x-y> <button> <!-- --> < > & " = text'.split()
        )
    )
)
def test_parser_handles_arbitrary_markup(fragments):
    page = ScoredPage(" ".join(fragments))
    text, _ = page.article([vote.path for vote in page.ballot()], ["body>div"])
    assert text == text.strip()


@pytest.mark.parametrize("unit", PATHOLOGICAL_FRAGMENTS)
def test_large_pages_are_processed_in_linear_time(unit):
    start = time.process_time()
    page = ScoredPage(unit * 30_000)
    page.article(["div>div"], [vote.path for vote in page.ballot()])
    assert time.process_time() - start < 10


def test_learned_host_paths_override_page_level_scores(spark):
    misleading_page = make_templated_page("Short note.", aside=NOISE, number=9)
    rows = [
        (n, f"https://www.one.test/{n}", make_templated_page(prose(80, n), number=n))
        for n in range(4)
    ]
    rows += [
        (4, "HTTP://user@One.Test:80?x", misleading_page),
        (5, "https://two.test/", misleading_page),
        (6, "https://one.test/empty", make_templated_page("")),
        (7, "https://one.test/other", "<main>Another template.</main>"),
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(2)
    path = "body>div.a.b.post-*"
    assert collect_tuples(learn_host_paths(pages)) == [
        ("one.test", [path, "body>div.c"], [])
    ]
    articles = extract_articles(pages, learn_host_paths(pages, min_share=0.3))
    assert collect_tuples(articles, "page_id", "text", "host_path")[4:] == [
        (4, "Short note.", path),
        (5, NOISE, None),
        (6, "", path),
        (7, "Another template.", None),
    ]


def test_removes_boilerplate_repeated_across_distinct_pages(spark):
    def make_page(text):
        return f'<article><p>{text}<div class="k1">Join us!</div><div class="k2">{text[:40]}'

    texts = [prose(80, n) for n in range(8)]
    rows = [(n, "//varied.test", make_page(text)) for n, text in enumerate(texts)]
    rows += [(8, "//copies.test", make_page(FIRST))] * 8
    articles = extract_articles(spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(2))
    assert dict(collect_tuples(articles, "page_id", "text")) == {
        **{n: f"{text}\n\n{text[:40].strip()}" for n, text in enumerate(texts)},
        8: f"{FIRST}\n\nJoin us!\n\n{FIRST[:40].strip()}",
    }


def test_removes_repeated_notice_but_keeps_repeated_heading(spark):
    prefix = '<article><p class="k1">Prices may vary.<h2 class="k2">Summary</h2><p class="k3">'
    rows = [(n, "//shop.test", prefix + prose(80, n)) for n in range(8)]
    articles = extract_articles(spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(2))
    expected = [(n, f"Summary\n\n{prose(80, n)}") for n in range(8)]
    assert collect_tuples(articles, "page_id", "text") == expected


@pytest.mark.parametrize("stub", ["Members only.", NOISE], ids=["stub", "repost"])
def test_keeps_bodies_when_most_host_pages_share_the_same_body(spark, stub):
    def make_page(title, lead, body):
        return f"""<article><h1>{title}</h1><p class=k1>{lead}</p>
            <div class=entry-content>{body}</div><div class=k2>Join us!</div></article>"""

    page_parts = [(f"A headline of its own, {n}", "In short.", stub) for n in range(36)]
    page_parts += [(f"Headline {n}", prose(5, n), prose(80, n)) for n in range(4)]
    rows = [
        (n, "//mixed.test", make_page(*parts)) for n, parts in enumerate(page_parts)
    ]
    articles = extract_articles(spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(2))
    assert dict(collect_tuples(articles, "page_id", "text")) == dict(
        enumerate(map("\n\n".join, page_parts))
    )


def test_removes_container_only_on_pages_where_its_text_is_boilerplate(
    spark, no_broadcast
):
    notes = [f"Offer {n % 6}." for n in range(59)] + ["A correction."]
    template = "<article><p>{}<div class=k1>{}"
    rows = [
        (n, "//notes.test", template.format(prose(80, n), note))
        for n, note in enumerate(notes)
    ]
    articles = extract_articles(
        spark.createDataFrame([*rows, rows[-1]], PAGE_SCHEMA).coalesce(2)
    )
    expected = {n: prose(80, n) for n in range(59)} | {
        59: f"{prose(80, 59)}\n\nA correction."
    }
    assert dict(collect_tuples(articles, "page_id", "text")) == expected


@pytest.mark.parametrize("count", [1, 5])
def test_keeps_nested_containers_holding_most_of_the_article(count):
    containers = "".join(f"<div class=k{n}>{prose(40, n)}</div>" for n in range(count))
    page = ScoredPage(f"<article><h1>Title</h1>{containers}</article>")
    assert page.article([], [vote.path for vote in page.ballot()[1:]]) == page.article()


def test_skewed_host_is_distributed_across_tasks(spark, no_broadcast, fixed_partitions):
    rows = [
        (n, f"http://h{n % 40 * (n % 2)}.test/", make_templated_page(prose(30, n)))
        for n in range(4000)
    ]
    articles = extract_articles(spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(2))
    counts = rows_per_task(articles.filter("n_chars > 0"))
    assert sum(counts) == len(rows) and max(counts) < 0.25 * len(rows)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "<p>é\U0001f381"),
        (2, "no url", None),
        (None, "//a.test", ""),
        (3, "", "x"),
    ]
    pages = spark.createDataFrame([*rows, rows[-1]], PAGE_SCHEMA).coalesce(1)
    pages = with_conflicting_columns(pages, "host", "paths", "text", "path")
    assert collect_tuples(
        extract_articles(pages), "page_id", "url", "text", "n_chars"
    ) == [
        (1, None, "é\U0001f381", 2),
        (2, "no url", "", 0),
        (3, "", "x", 1),
        (3, "", "x", 1),
        (None, "//a.test", "", 0),
    ]
    assert extract_articles(pages.filter("page_id = 0")).collect() == []


def test_extracts_articles_from_sample_pages(spark, large_sample_dir):
    def extract_expected_text(source):
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        blocks = (re.sub("<[^>]*>", " ", part) for part in re.split("<p>", inner_html))
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in blocks))
        )

    result = queries.page_articles(spark, large_sample_dir)
    assert "Exchange hashpartitioning" not in physical_plan(result)
    pages = table_rows(large_sample_dir, "pages")
    expected = {page["page_id"]: extract_expected_text(page["html"]) for page in pages}
    assert dict(collect_tuples(result, "page_id", "text")) == expected
