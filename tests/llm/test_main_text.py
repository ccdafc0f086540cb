import html
import re

from gradeloop.llm import jobs
from gradeloop.llm.main_text import extract_main_text
from tests.llm.texts import collect_sorted

LONG_TEXT = " ".join(
    ["The river rises in the hills and flows to the sea by way of the old town."] * 3
)
MEDIUM_TEXT = (
    "It is one of the longest in the land, and there is a bridge over it at the mill."
)
KEYWORD_TEXT = (
    "rivers hills bridges towns mills boats ferries locks weirs dams canals harbours"
)
RUSSIAN_TEXT = " ".join(
    ["Река берёт начало в холмах и течёт к морю через старый город."] * 4
)
CHINESE_TEXT = "这条河发源于山区，流经老城，最后注入大海。" * 5
NAV_LINKS_HTML = '<div><a href="/a">Home</a> <a href="/b">News</a></div>'

# Pairs of (synthetic HTML page, expected extracted text).
PAGE_CASES = [
    (None, ""),
    ("", ""),
    ("<html><body></body></html>", ""),
    (
        f"<p>{LONG_TEXT}</p><p>Short.</p><p>{LONG_TEXT}</p>",
        f"{LONG_TEXT} Short. {LONG_TEXT}",
    ),
    (
        f"{NAV_LINKS_HTML}<p>Sign in</p><p>{LONG_TEXT}</p><p>Print</p>{NAV_LINKS_HTML}",
        LONG_TEXT,
    ),
    (
        f"<p>{LONG_TEXT}</p><p>Short.</p><p>{MEDIUM_TEXT}</p>{NAV_LINKS_HTML}",
        f"{LONG_TEXT} Short. {MEDIUM_TEXT}",
    ),
    (
        f"<p>{LONG_TEXT}</p>{NAV_LINKS_HTML}<p>{MEDIUM_TEXT}</p>{NAV_LINKS_HTML}",
        LONG_TEXT,
    ),
    (f"<p>{LONG_TEXT}</p><p>{KEYWORD_TEXT}</p>", LONG_TEXT),
    (f"{NAV_LINKS_HTML}<h1>Rivers</h1><p>{LONG_TEXT}</p>", f"Rivers {LONG_TEXT}"),
    (f"{NAV_LINKS_HTML}<p>{MEDIUM_TEXT}</p>", MEDIUM_TEXT),
    (f'<p>{LONG_TEXT}</p><p><a href="/">{LONG_TEXT}</a></p>', LONG_TEXT),
    (
        f"<article><h1>Hi</h1><p>{KEYWORD_TEXT}<p>End</article><div>{LONG_TEXT}</div>",
        f"Hi {KEYWORD_TEXT} End",
    ),
    (
        f"<article><p>A</p>{NAV_LINKS_HTML}<div class='ad-slot'>{LONG_TEXT}</div><p>B</p></article>",
        "A B",
    ),
    (
        "<article><header><h1>Title</h1><p>By someone</p></header><p>Body</article>",
        "Title Body",
    ),
    (
        f"<header><h1>Site</h1></header><nav>{LONG_TEXT}</nav><div id='cookieNotice'>{LONG_TEXT}</div>"
        f"<div class='has-sidebar'><p>{LONG_TEXT}</p><aside>{LONG_TEXT}</aside></div><form>{LONG_TEXT}</form>"
        f"<section class='comments'><article>{LONG_TEXT}</article></section><footer>{LONG_TEXT}</footer>",
        LONG_TEXT,
    ),
    (
        f"{NAV_LINKS_HTML}<div><p>First.</p><p>{LONG_TEXT}</p><p>Last.</div>{NAV_LINKS_HTML}",
        f"First. {LONG_TEXT} Last.",
    ),
    (
        f"<div><p>{LONG_TEXT}</p><ul><li>One<li>Two</ul></div><div>Imprint</div>",
        f"{LONG_TEXT} One Two",
    ),
    (
        f"<div>{NAV_LINKS_HTML}<p>Sign in</p><p>{LONG_TEXT}</p><p>Print</p>{NAV_LINKS_HTML}</div>",
        LONG_TEXT,
    ),
    (
        f"<div class='sidebar-left'>{NAV_LINKS_HTML}<h1>Rivers</h1><p>{LONG_TEXT}</p></div>",
        f"Rivers {LONG_TEXT}",
    ),
    (
        f"<div class='masthead'><h1>Site</h1>{LONG_TEXT}</div><div id='comments'>{LONG_TEXT}</div>",
        "",
    ),
    (
        f"<div><p>{LONG_TEXT}</p><pre>{KEYWORD_TEXT}</pre></div><div>{KEYWORD_TEXT}</div>",
        f"{LONG_TEXT} {KEYWORD_TEXT}",
    ),
    (f"<div><p>{LONG_TEXT}</p>{NAV_LINKS_HTML}<p>{KEYWORD_TEXT}</p></div>", LONG_TEXT),
    (
        f"{NAV_LINKS_HTML}<h1>Реки</h1><p>{RUSSIAN_TEXT}</p>{NAV_LINKS_HTML}<footer>{LONG_TEXT}</footer>",
        f"Реки {RUSSIAN_TEXT}",
    ),
    (
        f"{NAV_LINKS_HTML}<p>登录</p>{NAV_LINKS_HTML}<p>{CHINESE_TEXT}</p><aside>{CHINESE_TEXT}</aside>",
        CHINESE_TEXT,
    ),
    (f"{NAV_LINKS_HTML}<p>Sign in</p><nav>{RUSSIAN_TEXT}</nav>", ""),
    ("<form><article>Inside a form</article></form>", "Inside a form"),
    (
        "<div class='content-sidebar-wrap'><div role='main'>Wrapped</div>Aside</div>",
        "Wrapped",
    ),
    (
        "<title>T</title><style>p{}</style><main><script>var t='</p>';</script><!-- <p>no</p> -->"
        "a<b>b</b>c<br>d &amp;lt; &#233;&#x1F642;&nbsp;\n e<i hidden>x</i></main>",
        "abc d &lt; é🙂 e",
    ),
    ("<main></div></span>1 < 2 <![odd]><ul><li>x<li>y</ul></main><p", "1 < 2 x y"),
    ("<main>" + "<div>" * 20_000 + "deep", "deep"),
    ("<main>" + f"<p>{LONG_TEXT}</p>" * 5000, " ".join([LONG_TEXT] * 5000)),
]


def test_classifies_blocks_by_content_then_by_context(spark):
    pages_df = spark.createDataFrame(
        [(n, p) for n, (p, _) in enumerate(PAGE_CASES)], "n long, html string"
    )
    for row, (_, expected) in zip(
        collect_sorted(extract_main_text(pages_df), "n"), PAGE_CASES
    ):
        assert row.text == expected, row.n


def test_extracts_only_article_text_from_sample_pages(spark, small_dir):
    pages = collect_sorted(jobs.read_table(spark, small_dir, "pages"), "page_id")
    actual = collect_sorted(jobs.page_texts(spark, small_dir), "page_id")
    assert len(actual) == len(pages)
    for page, row in zip(pages, actual):
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert tuple(row) == (page.page_id, page.url, text, len(text))
