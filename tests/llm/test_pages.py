"""Tests for HTML main text extraction and URL classification on synthetic pages."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from hazardloom.llm.boosting import fit_boosted_trees
from hazardloom.llm.dom import parse_pages
from hazardloom.llm.html_extraction import (
    decode,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
    starter_extractor,
)
from hazardloom.llm.page_examples import generate_training_pages
from hazardloom.llm.queries import URL_RULES
from hazardloom.llm.url_filters import UrlRule, classify_urls, label_by_content
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    prose,
    session_without_broadcast_joins,
)

PAGES = "page_id long, url string, html string"
URLS = "page_id long, url string, is_junk boolean"
TITLE = "The harbour reopens"
FIRST = prose(1, 60)
SECOND = prose(2, 35)
THIRD = prose(3, 80)
OTHER = prose(4, 45)
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
BODY = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Daily</a></h1><nav>{MENU}</nav></header><main>
        <article><header><h1>{TITLE}</h1></header>{BODY}</article>
        <section id=comments><h2>Replies</h2><article><p>{OTHER * 9}</article></section></main>
        <aside><p>{OTHER}</aside><footer><p>{OTHER}</footer>""",
    "named": f"""<div id=cookieBar><p>{OTHER}<button>OK</button></div><div class=topnav role=navigation>{MENU}</div>
        <div class='page has-sidebar'><div class=post><h1>{TITLE}</h1><div class=entry-content><p>{FIRST}
        <div class='ad-slot'>{OTHER}</div><p>{SECOND}<p>{THIRD}</div></div><ol class=commentlist><li><p>{OTHER}</ol>
        <div id=sidebar><p>{OTHER}</div></div><div id=footer>All rights reserved.</div>""",
    "unmarked": f"<div class=k1>{MENU}</div><div class=k2><h1>{TITLE}</h1>{BODY}</div><div class=k3>&copy; Daily</div>",
    "unknown names": f"""<div class=zz>{OTHER}</div><article><h1>{TITLE}</h1>{BODY}</article>
        <div class=ugc><div><b>Kim</b><p>{OTHER}</div><div><b>Sam</b><p>{OTHER}</div></div>""",
    "site title": f"<header><h1>Daily</h1></header><div role=main><h2>{TITLE}</h2>{BODY}</div>",
    "table": f"<table><tr><td>{MENU}<td><h1>{TITLE}</h1>{FIRST}<br><br>{SECOND}<br><br>{THIRD}<tr><td>Imprint</table>",
    "within a form": f"<form id=page><nav>{MENU}</nav><div><h1>{TITLE}</h1>{BODY}</div><footer>{OTHER}</footer></form>",
    "interrupted": f"""<article><h1>{TITLE}</h1><p>{FIRST}</p><aside>{OTHER}</aside><p>{SECOND}</p><form><p>{OTHER}</p>
        <input></form><p>{THIRD}</p><div class=share>{MENU}</div></article>""",
    **{
        f"section on {name}": f"""<nav>{MENU}</nav><article><h1>{TITLE}</h1><p>{FIRST}</p>
            <section id={name}><p>{SECOND}</p><p>{THIRD}</p></section></article>"""
        for name in ("discussion", "side-effects", "social-history")
    },
    "linked paragraph": f"<article><h1>{TITLE}</h1><p>{FIRST}<p><a href=/report>{SECOND}</a><p>{THIRD}</article>",
    "slash in a script": f"<article><h1>{TITLE}</h1><script src=https://cdn.x/>{OTHER}</script>{BODY}</article>",
    "foreign comments": f"<article><h1>{TITLE}</h1>{BODY}<div class=kommentare><p>{OTHER}<p>Danke!</div></article>",
    "foreign replies": f"""<article><h1>{TITLE}</h1>{BODY}<div class=reacties><h3>Reacties</h3>
        <div><b>Kim</b><p>{OTHER}</div><div><b>Sam</b><p>{OTHER}</div></div></article>""",
    "inline advert": f"""<article><h1>{TITLE}</h1>
        {BODY.replace(' ', ' <span class=advert>Buy now!</span> ', 1)}</article>""",
    "custom element": f"<article><h1>The <relative-time>harbour</relative-time> reopens</h1>{BODY}</article>",
}


@pytest.mark.parametrize(
    ("page", "runs"),
    [
        (
            "<p>a <b>bo</b>ld\n\t one<p>two<br>lines<br> <br>three",
            ["a bold one", "two lines", "three"],
        ),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute;&nbsp;x &#00000000065;",
            ["<p> &amp; ééé x A"],
        ),
        (
            '<title>t</title><script>"</p>x"</script><!-- <p>y --><a title="a>b">z</a> 1 < 2',
            ["z 1 < 2"],
        ),
        (
            "<div hidden><p>x</div><p style='display: none'>y<p>z<select><option>w</select>",
            ["z"],
        ),
        ("<b><p>one</b> more</p></div>rest<p class='", ["one more", "rest"]),
        pytest.param("&#" + "9" * 5000 + ";", ["\ufffd"], id="huge reference"),
    ],
)
def test_html_parsing_matches_browser_behavior(page, runs):
    assert [text for text in parse_pages([page]).texts if text] == runs


def test_decode_finds_best_labeling_under_parent_constraint():
    parents = [-1, 0, 1, 1, 0, 4, 5, -1, 7]
    valid_labelings = [
        keep_mask
        for keep_mask in product((False, True), repeat=9)
        if all(
            keep_mask[parent] or parent < 0 or not keep_mask[node]
            for node, parent in enumerate(parents)
        )
    ]
    for log_odds in np.random.default_rng(0).normal(size=(50, 9)):
        assert tuple(decode(parents, log_odds)) == max(
            valid_labelings, key=log_odds.dot
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3, 4000))
    labels = (features[0] > 0) != (features[1] > 0.5)
    model = fit_boosted_trees(features[:, :3000], labels[:3000], n_trees=40)
    assert np.mean((model.log_odds(features[:, 3000:]) > 0) == labels[3000:]) > 0.95


def test_extracts_article_from_handwritten_layouts():
    actual = dict(
        zip(
            LAYOUTS,
            predict_main_texts(list(LAYOUTS.values()), starter_extractor()),
            strict=True,
        )
    )
    assert actual == dict.fromkeys(LAYOUTS, "\n\n".join([TITLE, FIRST, SECOND, THIRD]))


def test_fitted_extractor_exact_match_rate_on_held_out_pages(spark):
    model = fit_extractor(
        documents(
            spark,
            [*generate_training_pages(400, seed=1), (None, "x")],
            "html string, text string",
        ),
        300,
    )
    pages, texts = zip(*generate_training_pages(200, seed=2), strict=True)
    assert (
        np.mean(
            [
                predicted == text
                for predicted, text in zip(
                    predict_main_texts(list(pages), model), texts, strict=True
                )
            ]
        )
        > 0.85
    )


def test_extraction_handles_empty_long_and_deeply_nested_pages(spark):
    paragraphs = [prose(seed, 30) for seed in range(3000)]
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>{OTHER}</footer>": "",
        FIRST: FIRST,
        "<article><p>" + "<p>".join(paragraphs): "\n\n".join(paragraphs),
        "<div>" * 20_000
        + f"<article><h1>{TITLE}</h1><p>{FIRST}": f"{TITLE}\n\n{FIRST}",
    }
    rows = [(page_id or None, None, page) for page_id, page in enumerate(expected)] * 2
    assert collect_row_counts(
        extract_main_text(documents(spark, rows, PAGES)), "*"
    ) == Counter((*row[:2], expected[row[2]]) for row in rows)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/1?x=/es/": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/#top": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "x://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http://a.org" + "/x" * 50_000: ("a.org", "/x" * 50_000, None, "allow"),
        **dict.fromkeys([None, "", "a.net/es/"], ("", "", None, "allow")),
    }
    rows = [(page_id or None, url, None) for page_id, url in enumerate(expected)] * 2
    classified_df = classify_urls(documents(spark, rows, URLS), URL_RULES)
    assert collect_row_counts(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == Counter((row[0], *expected[row[1]]) for row in rows)


def test_merges_similar_branches_and_blocks_only_junk_templates_with_enough_support(
    spark,
):
    labelled_urls = [
        (f"http://a.org/{language}/{section}/{number}", section == "tag")
        for language, section, number in product(
            ("de", "en", "it"), ("tag", "news"), range(12)
        )
    ]
    labelled_urls += [
        ("http://b.org/tag/1", True),
        *((f"http://c.com/p/{number}", True) for number in range(40)),
    ]
    labelled_urls += [(f"http://d.org/{number}", False) for number in range(100)]
    expected = {
        "http://a.org/pt/tag/999": ("/*/tag/{n}", "block"),
        "http://a.org/en/news/999": ("/*/news/{n}", "allow"),
        "http://a.org/en/about": ("/*/*", "allow"),
        "http://b.org/tag/2": ("/*/*", "allow"),
        "http://c.com/p/999": ("/p/{n}", "allow"),
    }
    rows = [
        *((page_id, url, None) for page_id, url in enumerate(expected)),
        *((None, *row) for row in labelled_urls),
    ]
    pages_df = documents(session_without_broadcast_joins(spark), rows, URLS)
    results = (
        classify_urls(pages_df, URL_RULES)
        .where("page_id IS NOT NULL")
        .orderBy("page_id")
        .collect()
    )
    assert [(row.template, row.verdict) for row in results] == list(expected.values())
    assert results[0].purity == pytest.approx((36 + 5 * 77 / 213) / (36 + 5))


def test_block_takes_precedence_among_equal_length_rules(spark):
    rules = [
        UrlRule("allow", "a.org", "/"),
        UrlRule("block", "org", "/x/"),
        UrlRule("allow", "org", "/x/"),
    ]
    result = classify_urls(
        documents(spark, [(1, "http://a.org/x/1", None)], URLS), rules
    ).first()
    assert (result.rule, result.verdict) == ("org/x/", "block")


def test_separates_junk_branch_from_clean_sibling_at_any_depth(spark):
    rows = [
        (
            None,
            f"http://h{depth}.org{'/a' * (depth - 1)}/{section}/{number}",
            section == "tag",
        )
        for depth in (3, 7, 20, 2000)
        for section, n_urls in (("tag", 200), ("news", 40))
        for number in range(n_urls)
    ]
    classified_df = classify_urls(documents(spark, rows, URLS)).selectExpr(
        "contains(path, 'tag')", "verdict"
    )
    assert collect_row_counts(classified_df, "*") == {
        (True, "block"): 800,
        (False, "allow"): 160,
    }


def reference_templates(pages, template=""):
    """Yield (page_id, template, label) for each (page_id, remaining segments, label), recursing on path segments."""
    yield from (
        (page_id, template, label) for page_id, segments, label in pages if not segments
    )
    deeper_pages = [page for page in pages if page[1]]
    children = defaultdict(list)
    labels = [label for *_, label in deeper_pages if label is not None]
    for segment in {segments[0] for _, segments, _ in deeper_pages}:
        branch_pages = [page for page in deeper_pages if page[1][0] == segment]
        branch_labels = [label for *_, label in branch_pages if label is not None]
        junk_rate = sum(labels) / max(len(labels), 1)
        variance = (
            len(branch_labels)
            * junk_rate
            * (1 - junk_rate)
            * (1 - len(branch_labels) / max(len(labels), 1))
        )
        is_significant = (
            variance > 0
            and (sum(branch_labels) - len(branch_labels) * junk_rate) ** 2 / variance
            >= 9
        )
        is_literal = len(branch_pages) >= 10 and (
            is_significant or len(branch_pages) == len(deeper_pages)
        )
        children[segment if is_literal else "*"] += [
            (page_id, segments[1:], label) for page_id, segments, label in branch_pages
        ]
    for segment, branch_pages in children.items():
        yield from reference_templates(branch_pages, f"{template}/{segment}")


def test_templates_and_verdicts_match_reference_implementation(spark):
    rng, pages = random.Random(0), []
    for page_id in range(1500):
        choices = (
            "abc",
            "x",
            ["tag", "news", "1"],
            "pq",
            "y",
            ["feed", "all", f"u{rng.choice('abcdefgh')}"],
            "z",
        )
        segments = [rng.choice(options) for options in choices][: rng.randint(0, 9)]
        junk_probability = 0.1 + 0.4 * ("tag" in segments) + 0.45 * ("feed" in segments)
        pages.append(
            (
                page_id,
                segments,
                rng.random() < junk_probability if page_id % 5 else None,
            )
        )
    normalized_pages = [
        (page_id, [re.sub("[0-9]+", "{n}", segment) for segment in segments], label)
        for page_id, segments, label in pages
    ]
    page_templates = list(reference_templates(normalized_pages))
    label_counts = Counter(
        template for _, template, label in page_templates if label is not None
    )
    junk_counts = Counter(template for _, template, label in page_templates if label)
    purity = {
        template: (
            junk_counts[template] + 5 * junk_counts.total() / label_counts.total()
        )
        / (label_counts[template] + 5)
        for template in label_counts
    }
    expected = Counter(
        (page_id, template, "block" if purity.get(template, 0) >= 0.7 else "allow")
        for page_id, template, _ in page_templates
    )

    rows = [
        (page_id, "/".join(["http://a.org", *segments]), label)
        for page_id, segments, label in pages
    ]
    assert (
        collect_row_counts(
            classify_urls(documents(spark, rows, URLS)),
            "page_id",
            "template",
            "verdict",
        )
        == expected
    )
    assert purity["/*/x/tag/*/y/feed/z"] > 0.7


def test_labels_pages_by_visible_text(spark):
    pages = [
        f"<script>{'a ' * 900}</script>{BODY}",
        "<p>" + "buy now " * 40,
        FIRST.replace(" ", "&amp;&amp; "),
        "<p>short",
        None,
    ]
    labelled_df = label_by_content(
        documents(
            spark, [(page_id, None, page) for page_id, page in enumerate(pages)], PAGES
        )
    )
    assert [row.is_junk for row in labelled_df.orderBy("page_id").collect()] == [
        False,
        True,
        True,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    pages_df = documents(spark, [], PAGES)
    assert (
        extract_main_text(pages_df).count()
        == classify_urls(label_by_content(pages_df)).count()
        == 0
    )
