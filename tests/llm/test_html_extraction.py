"""Test main-text extraction from HTML. The pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from garimpo.llm import queries
from garimpo.llm.html_extraction import extract_main_text
from garimpo.llm.page_outline import PageOutline
from tests.llm.brute_force import extract_article_text
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, table

PAGES_SCHEMA = "page_id long, url string, html string"
MENU_HTML = "<ul>" + '<li><a href="/x">Elsewhere</a></li>' * 5 + "</ul>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain  text", "plain text"),
        (
            "<p>a &amp; b&#33; &lt;i&gt;\n c<p>1 < 2 <B>bo</B>ld<br>on",
            "a & b! <i> c\n\n1 < 2 bold on",
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script><!-- <p>no --><p title='>'>yes",
            "yes",
        ),
        (
            "<article><h1>Head</h1><p><b>open<br><p>next</article><footer>legal",
            "Head\n\nopen\n\nnext",
        ),
        (
            "<article><header><h1>Head</h1>By us</header><p>text</p><aside>see</aside></article>",
            "Head\n\ntext",
        ),
        (
            f"<main><p>a <a href=/>link</a><div class=adSlot>buy</div>{MENU_HTML}<p hidden>x<p>two</main>",
            "a link\n\ntwo",
        ),
        (
            "<main><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>e<br><br>f</main>",
            "a\n\nb\n\nc\n\nd\n\ne\n\nf",
        ),
        (
            "<article>short</article><div id=comments><article>a much longer reply</article></div>",
            "short",
        ),
        (
            "<form><nav>menu</nav><div class=content>wrapped<button>go</button></div></form>",
            "wrapped",
        ),
        (
            "<nav>menu</nav><div class='cookie-notice'>accept</div><footer>legal</footer>",
            "",
        ),
        (
            "<div class='post tag-social'><div class=entry-header><h1>Head</h1>Today</div><p>text",
            "Head\n\ntext",
        ),
        (
            "<div><header><h1>Site</h1></header><div><p>A text of some length</div><div>(c) us",
            "A text of some length",
        ),
        ("</div></p>kept<script>never closed", "kept"),
        ("<nav>menu</nav><main class='layout with-sidebar'><p>text</main>", "text"),
        ("<article class='hentry category-social'><p>text</article>", "text"),
        (
            "<div class='page has-sidebar'><div><p>text</div><div class=sidebar-left>more than that</div></div>",
            "text",
        ),
        (
            "<div class=content-sidebar-wrap><main><p>Longer text</main><aside>see</aside></div>(c) us",
            "Longer text",
        ),
        (
            "<article><p>a<section id=social-impact>b</section><h2 id=advertising>c</h2></article>",
            "a\n\nb\n\nc",
        ),
        (
            "<article><h2 id=related-work>A</h2>Each <span class=share-price>$12</span> share.",
            "A\n\nEach $12 share.",
        ),
        (
            "<article><p>text<ol class=commentlist><li>one</ol><section class=responses>two</section></article>",
            "text",
        ),
        (
            "<article><p>text<div class=share-buttons>tell</div><p class='wp-block-comments x'>said</article>",
            "text",
        ),
        (
            "<article><p>text<div class=ad-leaderboard>buy</div><div class=commentCard__x9>said</div></article>",
            "text",
        ),
        ("<article class='card promo'><p>text</article>", "text"),
        (
            "<article><p>a<section id=cookie-recipe>b</section><section id=user-comments>said</section>",
            "a\n\nb",
        ),
        (
            "<div class=post><h2>A</h2><div><p>The longest part</div><div><p>b</div></div>",
            "A\n\nThe longest part\n\nb",
        ),
        (
            "<article><h2>A</h2><div><div><div><p>The only part</div></div></div></article>",
            "A\n\nThe only part",
        ),
        (
            "<article><p>a</p><iframe src=x /><video src='v'/><p>b</p><div class=ad /><p>c",
            "a\n\nb\n\nc",
        ),
        pytest.param(
            "a &#" + "9" * 5000 + "; &#" + "0" * 5000 + "66; &#x" + "f" * 5000,
            "a � B �",
            id="references",
        ),
        pytest.param(
            "<div>" * 20_000 + "deep" + "<a " * 20_000, "deep", id="pathological"
        ),
    ],
)
def test_extracts_main_text_from_single_page(page, text):
    assert PageOutline(page).main_text([]) == text


@pytest.mark.parametrize(
    "wrapper", ["div class=post", "div", "article", "main", "body"]
)
def test_article_is_not_truncated_to_longest_section(wrapper):
    long_text = prose(1, 400)
    page = f"<nav>menu</nav><{wrapper}><h2>Title</h2><p>Intro<section><p>{long_text}</section><section><p>Short</section>"
    assert PageOutline(page).main_text([]) == f"Title\n\nIntro\n\n{long_text}\n\nShort"


def test_keeps_only_prose_despite_boilerplate_class_but_prefers_article_to_comments_and_ads():
    long_text = prose(1, 400)
    assert (
        PageOutline(
            f"<div class=right-sidebar><div><p>{long_text}</div></div><p>(c) us"
        ).main_text([])
        == long_text
    )
    assert (
        PageOutline(
            f"<article>Short</article><div id=comments><article>{long_text}"
        ).main_text([])
        == "Short"
    )
    assert (
        PageOutline(
            f"<article><div class=promo-body><p>{long_text}</div></article>"
        ).main_text([])
        == long_text
    )
    assert (
        PageOutline(
            f"<div class=ad>{long_text}</div><article><h1></h1></article>"
        ).main_text([])
        == ""
    )


@pytest.mark.parametrize("depth", [7, 8, 300])
def test_excludes_replies_at_any_nesting_depth(depth):
    def make_nested_div(class_name: str, text: str) -> str:
        return f"<div class={class_name}>{'<div class=row>' * depth}<p>{text}{'</div>' * depth}</div>"

    assert PageOutline(
        make_nested_div("m", prose(1, 50)) + make_nested_div("r", "A reply")
    ).main_text([]) == prose(1, 50)


_HTML_FRAGMENTS = """< > </ /> <!-- --> <div <p <a <h1> <main <section <article <form <script <iframe <br> </div> </p> class=
    id= role= ' " = ad post has-ad &# &#x &amp; 1234567890 ; text""".split()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*_HTML_FRAGMENTS, " ", "\n"]) | st.characters(codec="utf-8"),
        max_size=60,
    )
)
def test_handles_arbitrary_markup(fragments):
    outline = PageOutline("".join(fragments))
    assert outline.ballot().keys() <= set(outline.paths())
    for text in (
        outline.main_text([]),
        outline.main_text(outline.paths()[::-1], outline.parts()[1]),
    ):
        assert text == text.strip()


def test_sample_pages_match_reference_article_extraction(spark, sample_dir):
    pages = collect_rows(
        queries.read_table(spark, sample_dir, "pages"), "page_id", "url", "html"
    )
    expected = [
        (page_id, url, text := extract_article_text(html), len(text))
        for page_id, url, html in pages
    ]
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)


def test_host_vote_removes_template_boilerplate_inside_articles(spark):
    def make_row(host: str, article_id: int, quote: str, is_boilerplate: bool) -> tuple:
        text = prose(article_id, 60)
        promo = "Join our club!"
        page = f"<article><h2 class=k>Facts</h2><p>{text}<p class=q>{quote}<div class=z><p>{promo}</div></article>"
        expected_paragraphs = (
            ["Facts", text, quote] if is_boilerplate else ["Facts", text, quote, promo]
        )
        return article_id, f"https://{host}/", page, "\n\n".join(expected_paragraphs)

    rows = [
        make_row("a.example", article_id, f"Quote {max(article_id, 2)}", True)
        for article_id in range(8)
    ]
    rows += [make_row("copies.example", 9, "Quote", False)] * 5
    result_df = extract_main_text(table(spark, PAGES_SCHEMA, [row[:3] for row in rows]))
    assert_same_rows(
        result_df.select("page_id", "text"), [(row[0], row[3]) for row in rows]
    )


def test_dom_paths_omit_page_specific_tokens():
    template = "<body class=home><div id=wrap><div class='post-{} tag-{}'><p>text"
    first, second = (
        PageOutline(template.format(*args)).ballot() for args in [(7, "a"), (1234, "b")]
    )
    assert first == second == {"": False, "div.wrap": False, "div.wrap/div.post": True}


def test_host_vote_corrects_misleading_page(spark):
    def make_page(article: str, replies: str) -> str:
        return f"<div class=k>{MENU_HTML}</div><div class=m><p>{article}</p></div><div class=r><p>{replies}</p></div>"

    misleading_page = make_page("A short note.", prose(9, 300))
    replies = prose(9, 300)
    typical_rows = [
        (
            n,
            f"https://News.example/{n}",
            make_page(prose(n, 200), "Thanks."),
            prose(n, 200),
        )
        for n in range(5)
    ]
    rows = [
        *typical_rows,
        typical_rows[0],
        (10, "http://news.example?x", misleading_page, "A short note."),
        (11, "https://other.example/", misleading_page, replies),
        (
            12,
            "https://news.example/about",
            "<main>Another template</main>",
            "Another template",
        ),
        (
            13,
            "https://news.example/long",
            make_page(prose(8, 200_000), ""),
            prose(8, 200_000),
        ),
        *[(20, "http://two.example/", "<div>Bare article</div>", "Bare article")] * 4,
        *[
            (
                21,
                "http://two.example/",
                "<div>Box</div><main>Marked article</main>",
                "Marked article",
            )
        ]
        * 3,
        (14, "https://news.example/", None, ""),
        (None, None, "<p>😀 é", "😀 é"),
        (15, "", "", ""),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [row[:3] for row in rows])
    )
    assert_same_rows(
        extract_main_text(pages_df),
        [(page_id, url, text, len(text)) for page_id, url, _, text in rows],
    )


def test_host_vote_applies_to_every_layout(spark, as_if_large):
    def make_page(layout: str, article: str, replies: str) -> str:
        return f"<div class={layout}><div class=m><p>{article}</p></div><div class=r><p>{replies}</p></div></div>"

    long_text = prose(1, 200)
    url = "https://many.example/"
    layouts = [
        "x" + first + second for first in "abcdefghij" for second in "abcdefghij"
    ]
    cases = [*[(long_text, "Thanks.")] * 3, ("A short note.", long_text)]
    # Every page_id is null, so pages can only be distinguished by host and content.
    rows = [
        (None, url, make_page(layout, article, replies), article)
        for layout in layouts
        for article, replies in cases
    ]
    rows += [
        (None, url, make_page("xjj", "A short note.", long_text), "A short note."),
        (
            None,
            "https://other.example/",
            make_page("xjj", "A short note.", long_text),
            long_text,
        ),
        (
            None,
            url,
            make_page("xjj", "<a href=/>Only a link</a>", "<a href=/>Reply</a>"),
            "Only a link",
        ),
    ]
    pages_df = table(spark, PAGES_SCHEMA, [row[:3] for row in rows])
    assert_same_rows(
        extract_main_text(pages_df),
        [(page_id, url, text, len(text)) for page_id, url, _, text in rows],
    )


def test_rare_layout_does_not_use_dom_path_of_common_layout(spark):
    common_layouts = [
        f"<div class={'x' * size}>Article</div>" for size in range(1, 41)
    ] + ["<div>Article</div>"]
    html_pages = common_layouts * 4 + ["<div>Box</div><main>Article</main>"] * 3
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(n, "http://two.example/", html) for n, html in enumerate(html_pages)],
    )
    assert_same_rows(
        extract_main_text(pages_df).select("text"), [("Article",)] * len(html_pages)
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).collect() == []
