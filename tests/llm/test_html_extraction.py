"""Tests for main text extraction: style tree only, markup only, and on the sample pages. All pages are synthetic."""

import html
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyfold.llm import jobs
from tallyfold.llm.html_extraction import extract_main_text, build_site_style_trees
from tallyfold.llm.html_outline import parse_outline
from tallyfold.llm.tables import PAGE_SCHEMA
from tests.llm.corpus import (
    collect_column_by_id,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import collect_sorted_rows


def site(spark, pages, host="example.com"):
    return table(
        spark,
        [(i, host and f"https://{host}/{i}", page) for i, page in enumerate(pages)],
        PAGE_SCHEMA,
    )


def extract_page_texts(pages_df):
    return collect_column_by_id(extract_main_text(pages_df), "text", "page_id")


def test_entropy_removes_boilerplate_without_markup_hints(spark, shuffled_joins):
    articles = [
        [generate_text(seed * 10 + n, 20) for n in range(2 + seed % 3)]
        for seed in (*range(20), *[0] * 10)
    ]
    pages = [
        f"<div>{generate_text(900, 27)}</div><div><div><h2>{title}</h2><p>{'<p>'.join(body)}<div>Tell your friends</div></div>"
        f"<div>Offer {i % 2}</div></div><div><div>{generate_text(901, 200)}</div><div>Visitor {i}</div></div>"
        for i, (title, *body) in enumerate(articles)
    ]
    assert extract_page_texts(site(spark, pages)) == [
        "\n\n".join(blocks) for blocks in articles
    ]
    assert "Tell your friends" in extract_page_texts(site(spark, pages[:1]))[0]


@pytest.mark.parametrize("joins", ["broadcast", "shuffled"])
def test_removes_boilerplate_from_minority_layout_of_large_host(spark, request, joins):
    if joins == "shuffled":
        request.getfixturevalue("shuffled_joins")
    articles = [generate_text(seed, 20) for seed in (*range(20), *[0] * 10)]
    minority_pages = [
        f"<div>{generate_text(900, 27)}</div><div><p>{text}</div><div>{generate_text(901, 200)}</div>"
        for text in articles
    ]
    majority_texts = [generate_text(seed, 20) for seed in range(1000, 2600)]
    pages_df = site(
        spark,
        minority_pages + [f"<section><p>{text}</section>" for text in majority_texts],
    )
    extracted_df = extract_main_text(pages_df)
    if joins == "shuffled":
        assert (
            extracted_df._jdf.queryExecution().optimizedPlan().toString().count("Join ")
            == 1
        )
    assert (
        collect_column_by_id(extracted_df, "text", "page_id")
        == articles + majority_texts
    )
    trees_df = build_site_style_trees(pages_df)
    assert max(len(tree.nodes) for tree in trees_df.collect()) == 3
    assert (
        collect_column_by_id(
            extract_main_text(site(spark, minority_pages[:2]), trees_df),
            "text",
            "page_id",
        )
        == articles[:2]
    )


def test_keeps_article_when_all_host_pages_are_duplicates(spark):
    page = "<nav>Home</nav><h1>Title</h1><div><p>One.</p><p>Two more.</p></div>"
    assert (
        extract_page_texts(site(spark, [page] * 5))
        == ["Title\n\nOne.\n\nTwo more."] * 5
    )


def test_importance_scores_match_hand_computed_values(spark):
    pages = ["<p><b>a</b></p>", "<p><b>a</b></p>", "<p><i>b</i></p>", "<p>c</p>"]
    [tree] = build_site_style_trees(site(spark, pages)).collect()
    scores_by_node = {node.node: node[1:] for node in tree.nodes}
    root, paragraph = parse_outline(pages[0])[0]
    assert scores_by_node[root.node] == pytest.approx((1, 0, 0.1))
    assert scores_by_node[paragraph.node] == pytest.approx(
        (1 - math.log(2, 4) / 3, 0.75, 1 - 0.9**3)
    )


def test_importance_scores_match_reference_on_random_site(spark):
    def generate_subtree(depth):
        tags = rng.sample(
            ["div", "section", "figure"], rng.randrange(3) if depth < 3 else 0
        )
        text = rng.choice(["", "same", "other", f"word{rng.randrange(30)}"])
        return text, {tag: generate_subtree(depth + 1) for tag in tags}

    def record_and_render(subtree, path=()):
        text, children = subtree
        styles[path].append(tuple(children))
        texts[path] += [text] * bool(text)
        return text + "".join(
            f"<{tag}>{record_and_render(child, (*path, tag))}</{tag}>"
            for tag, child in children.items()
        )

    def entropy(counts, base):
        return -sum(
            count / sum(counts) * math.log(count / sum(counts), base)
            for count in counts
        )

    rng = random.Random(0)
    styles = defaultdict(list)
    texts = defaultdict(list)
    expected = []
    [tree] = build_site_style_trees(
        site(spark, [record_and_render(generate_subtree(0)) for _ in range(40)])
    ).collect()
    for path, node_styles in styles.items():
        if len(node_styles) > 1:
            text_entropies = [
                entropy([1] * count, len(node_styles))
                for count in Counter(texts[path]).values()
            ] or [0]
            style_entropy = entropy(Counter(node_styles).values(), len(node_styles))
            expected.append(
                (
                    1 - sum(text_entropies) / len(text_entropies),
                    style_entropy,
                    1 - 0.9 ** len(set(node_styles)),
                )
            )
    actual = [node[1:] for node in tree.nodes]
    assert len(actual) > 15 and sorted(np.round(actual, 9).tolist()) == sorted(
        np.round(expected, 9).tolist()
    )


def test_keeps_entire_article_table_when_values_vary(spark):
    fragments = [
        f"<table><tr><th>Energy</th><td>{n} kcal</td></tr></table><div>Print this</div>"
        for n in range(5)
    ]
    pages = [
        f"<article><p>{generate_text(n, 20)}{fragment}</article>"
        for n, fragment in enumerate(fragments)
    ]
    assert extract_page_texts(site(spark, pages)) == [
        f"{generate_text(n, 20)}\n\nEnergy\n\n{n} kcal" for n in range(5)
    ]


def test_style_tree_overrides_boilerplate_markup_on_only_varying_text(spark):
    pages = [
        f"<div>{generate_text(900, 27)}</div><aside><p>{generate_text(n, 20)}</aside>"
        for n in range(5)
    ]
    assert extract_page_texts(site(spark, pages)) == [
        generate_text(n, 20) for n in range(5)
    ]
    assert extract_page_texts(site(spark, pages[:1])) == [generate_text(900, 27)]


HTML_CASES = {
    "<p>a&amp;b &lt;p&gt; &#233;&#x1F600;&nbsp;c &amp;lt;</p>": "a&b <p> é😀 c &lt;",
    "<P>one\n  <B>t</b>wo<br>three<p>1 < 2 <a href='>'>link</a> and more": "one two three\n\n1 < 2 link and more",
    '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>no --><p>yes<script>open': "yes",
    "<header>Site</header><main><article><header><h1>Title</h1></header><p>Body <button>Like</button>text"
    "<div class='ad-slot'>Buy</div><form>Name</form><ul><li>a<li>b</ul><footer>Tags</footer></article>"
    f"<section id=comments><article><p>{generate_text(1, 90)}</article></section></main><div>Teaser</div><aside>More</aside>": (
        "Title\n\nBody text\n\na\n\nb"
    ),
    "<body class='has-sidebar'><form><div class='sidebar-layout'><div><p>Wrapped.</div></div></form>": "Wrapped.",
    "<article class='tag-social'><h2 id=related-work>Related</h2><pre>a <i class=comment># b": "Related\n\na # b",
    "<div><a href=/>Home</a> | <a href=/x>About</a></div><div>Story<p hidden>x</div>": "Story",
    "<table><tr><td>a<td>b<tr><td>c</table></span></div>": "a\n\nb\n\nc",
    "<nav>Home</nav><div class=ad>Buy</div><article> </article><footer>End</footer>": "",
    "<article class='post comments-open'><h1>Title</h1><p>Body": "Title\n\nBody",
    "<div class='content sidebar-left'><h1>Title</h1><p>Body</div><div class=sidebar-left><p>More": "Title\n\nBody",
    "<article><p>Up to <span class='share-price'>12 euros</span> today.<section id='related-work'><p>Others": (
        "Up to 12 euros today.\n\nOthers"
    ),
    "<article><p>Body<div id='disqus_thread'><p>Nice</div><ol class='commentlist'><li>Thanks</ol>": "Body",
    "<article><h1>Title</h1><p>Body<div><h3>2 thoughts</h3><div><div>Kim says:</div><p>Well put, I think</div>"
    "<div><div><cite>Lee</cite></div><p>Not at all, if you ask me</div></div></article>": "Title\n\nBody",
    "<article><p>Before<ul><li><time>1990</time><p>One<li><time>1991</time><p>Two</ul><p>After</article>": (
        "Before\n\n1990\n\nOne\n\n1991\n\nTwo\n\nAfter"
    ),
    "&#" + "9" * 5000 + ";&#xD800;": "\ufffd\ufffd",
    "<div>" * 5000 + "deep": "deep",
    '<p>cut <a href="' + "<x " * 20_000: "cut",
}


def test_falls_back_to_markup_for_pages_without_host(spark):
    assert extract_page_texts(site(spark, list(HTML_CASES), host=None)) == list(
        HTML_CASES.values()
    )


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    expected = []
    for row in read_sample_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<.*?>", article)
                ),
            )
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert collect_sorted_rows(jobs.page_texts(spark, data_dir)) == expected
