import html
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import to_multiset, prose, table, with_conflicting_columns
from txnrisk.llm.extraction import Page, main_text, with_main_text
from txnrisk.llm.queries import page_texts, read_table

PAGES_SCHEMA = "page_id long, url string, html string"


def test_extracts_article_blocks_from_sample_pages(spark, larger_sample_dir):
    expected = []
    for page in read_table(spark, larger_sample_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", page.html)[1]),
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert to_multiset(
        page_texts(spark, larger_sample_dir).drop("path").collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; b&nbsp;\n c &#233; &lt;p&gt;</p>", "a &amp; b c é <p>"),
        ("<P>un<b>broken<p>next</b> one<br>line", "unbroken\nnext one\nline"),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>x -->1 < 2",
            "1 < 2",
        ),
        (
            "<p title='a > b' class=lead>kept<p class=ad>advert<p hidden>unseen<p>too",
            "kept\ntoo",
        ),
        (
            "<header><h1>Site</h1></header><ul><li><a>Home</a><li><a>News</a></ul><p>Story",
            "Story",
        ),
        (
            "<article><header><h1>Title</h1>by x</header><p>Body<aside>side</aside><form>mail</form></article>",
            "Title\nBody",
        ),
        (
            "<article><p>Body</p><div id=readerComments><article>Much longer remark</article></div></article>",
            "Body",
        ),
        (
            "<form><div class='page has-sidebar'><main><p>Wrapped</p></main></div></form>",
            "Wrapped",
        ),
        (
            "<div><h1>Title</h1><div class=text><p>A much longer body</p></div></div><p>x",
            "Title\nA much longer body",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table><ul><li><a>link</a></ul></article>",
            "a\nb\nc\nlink",
        ),
        ("<nav>only a menu</nav>", ""),
        ("text <a href='never closed", "text"),
    ],
)
def test_parses_html_like_a_browser(page, text):
    assert main_text(page)[0] == text


STORY, MORE = (prose(random.Random(seed), 60) for seed in (8, 9))
LAYOUTS = {
    "<div class='content-sidebar-wrap'><article><p>{0}</article><div class=sidebar><p>{1} {1}</div></div>": "{0}",
    "<div class='site right-sidebar'><article><p>{0}</article></div><div class=legal>All rights reserved</div>": "{0}",
    "<div class=right-sidebar><h1>Title</h1><p>{0}</div><div id=comments><p>{1} {1} {1}</div>": "Title\n{0}",
    "<article class='post comments-open'><p>{0}</article>": "{0}",
    "<form><div class=content><p>{0}</div><input><label>Search</label></form>": "{0}",
    "<article><p>{0}<section id=related-work><p>{1}</section><ul class=related><li>Other</ul></article>": "{0}\n{1}",
    "<article><p>It closed at <span class=share-price>12.50</span> today.<p>{0}": "It closed at 12.50 today.\n{0}",
    "<main><div class=intro>Hi {1:.9}.</div><div class=body>{0}</div><div class=outro>{1:.9}!</div></main>": (
        "Hi {1:.9}.\n{0}\n{1:.9}!"
    ),
    "<div class=one>{0}</div><div class=ad>Buy</div><div class=two>{1}</div><div class=x>Print</div>": "{0}\n{1}",
    "<article><header><h1>Title</h1><p class=byline>By us<p>{1}</header><p>{0}</article>": "Title\n{1}\n{0}",
    "<article><p>{0}<ins class=adsbygoogle>Buy</ins><ol class=commentlist><li>{1} {1}</ol></article>": "{0}",
    "<div class=cookie-notice>We use cookies</div><div class=ad>{0}</div>": "",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_boilerplate_like_class_names_do_not_remove_article(layout):
    assert main_text(layout.format(STORY, MORE))[0] == LAYOUTS[layout].format(
        STORY, MORE
    )


def reference_extract_texts(htmls):
    votes_by_path = defaultdict(list)
    for kind, path, *digests in (
        vote for page in htmls for vote in Page(page).ballots()
    ):
        votes_by_path[kind, path].append(digests)
    n_lead_votes = sum(
        len(votes) for (kind, _), votes in votes_by_path.items() if kind == "lead"
    )
    selected_paths = defaultdict(list)
    for (kind, path), votes in sorted(
        votes_by_path.items(), key=lambda entry: (-len(entry[1]), entry[0])
    ):
        n_titles, n_texts = (len(set(digests)) for digests in zip(*votes))
        if (
            len(votes) >= max(3, n_lead_votes / 4)
            and path != "body"
            and (kind != "furniture" or n_titles >= 3 * n_texts)
        ):
            selected_paths[kind].append(path)
    return [
        main_text(
            page,
            selected_paths["lead"],
            selected_paths["companion"],
            selected_paths["furniture"],
        )
        for page in htmls
    ]


def test_multi_layout_hosts_match_reference_voting(spark):
    rng = random.Random(1)

    def render_pages(layout, expected_template, n_pages):
        texts = [(prose(rng, 60), prose(rng, 50)) for _ in range(n_pages)]
        return [
            (layout.format(*pair), expected_template.format(*pair)) for pair in texts
        ]

    promo_layout = "<article><p>{0}<div class=k7>Support our work</div><div class=quote>{1:.30}.</div></article>"
    split_layout = "<div class=one>{0}</div><div class=two>{1}</div>"
    tied_layout = "<div class=b>{0}</div><div class=a>Few.</div>"
    pages_by_host = {
        "mixed": [
            page
            for layout, text in LAYOUTS.items()
            for page in render_pages(layout, text, 3)
        ],
        "boxed": render_pages(promo_layout, "{0}\n{1:.30}.", 4)
        + render_pages("<section>{0}</section>", "{0}", 4),
        "copies": render_pages(promo_layout, "{0}\nSupport our work\n{1:.30}.", 1) * 5,
        "halves": render_pages(split_layout, "{0}\n{1}", 4)
        + render_pages(split_layout.replace("{1}", "End."), "{0}\nEnd.", 1),
        "tied": render_pages("<div class=a>{0}", "{0}", 3)
        + render_pages("<div class=b>{0}", "{0}", 2)
        + render_pages(tied_layout, "Few.", 1),
    }
    rows = [
        (n, f"http://{host}.example", page)
        for host, pages in pages_by_host.items()
        for n, (page, _) in enumerate(pages)
    ]
    actual = {
        (row.url, row.page_id): row[-2:]
        for row in with_main_text(table(spark, rows, PAGES_SCHEMA)).collect()
    }
    for host, pages in pages_by_host.items():
        extracted = [actual[f"http://{host}.example", n] for n in range(len(pages))]
        assert extracted == reference_extract_texts([page for page, _ in pages])
        assert [text for text, _ in extracted] == [text for _, text in pages]


def test_parses_deeply_nested_and_unbalanced_html():
    assert (
        main_text("<i>" + "<div><b>" * 20_000 + "</i>" * 20_000 + "deep")[0] == "deep"
    )


def test_host_level_vote_overrides_wrong_page_level_path(spark, nothing_broadcast):
    rng = random.Random(0)
    stories = [prose(rng, 80) for _ in range(5)] + ["Short.", ""]
    comments = [prose(rng, 10)] * 5 + [prose(rng, 200)] * 2
    layout = "<div class='story story-{}'><p>{}</div><div class=talk><p>{}</div>"
    rows = [
        (n, f"https://www.Site.example/{n}", layout.format(n, *texts))
        for n, texts in enumerate(zip(stories, comments))
    ]
    rows += [
        (7, "http://site.example/other", "<section>Another layout</section>"),
        (8, None, rows[5][2]),
    ]
    rows += [(9, "https://site.example/", None), (None, "not an address", ""), rows[0]]
    expected = [*stories, "Another layout", comments[5], "", "", stories[0]]

    pages = with_conflicting_columns(
        table(spark, rows, PAGES_SCHEMA), "text", "host", "paths"
    )
    extracted = with_main_text(pages).collect()
    assert to_multiset(
        (page.page_id, page.text, page.host) for page in extracted
    ) == to_multiset((row[0], text, "host") for row, text in zip(rows, expected))
    assert {page.path for page in extracted if page.page_id == 5} == {
        "body div.story.story-#"
    }


def test_empty_input_returns_no_rows(spark):
    assert with_main_text(table(spark, [], PAGES_SCHEMA)).count() == 0
