"""Test wrapper induction and main-text extraction on synthetic pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.folders import materialize
from adtally.llm.corpus import read_table
from adtally.llm.html.content import main_text
from adtally.llm.html.extraction import (
    extract_main_text,
    learn_wrappers,
    extract_page_texts,
)
from adtally.llm.html.tokens import read_page
from adtally.llm.html.wrappers import Node, generalise, match_parts
from tests.llm.support import collect_by_id, pages, prose, add_dirty_data


def learn_test_wrapper(sources):
    wrapper, *other_roots = (read_page(source).root for source in sources)
    for root in other_roots:
        generalise(wrapper, root)
    return Node.from_json(wrapper.to_json())


def extract_main_texts(*sources):
    wrapper = learn_test_wrapper(sources)
    return [main_text(read_page(source), wrapper) for source in sources]


def story(seed):
    """Generate an article's text blocks, headline first. Every fourth seed produces a very short article."""
    return [
        prose(seed, 5),
        *(prose(100 * seed + n, 40 if seed % 4 else 2) for n in range(1, 2 + seed % 4)),
    ]


def make_menu_html(seed):
    return "".join(
        f"<li><a href='/{word}'>{word}</a>"
        for word in prose(seed, 5 + seed % 3).split()
    )


def marked_page(seed):
    headline, *paragraphs = story(seed)
    comments = "".join(
        f"<article class='comment'><p>{prose(-seed - n, 90)}</p></article>"
        for n in range(seed % 3)
    )
    return (
        f"<html><head><title>{headline}</title><style>p {{}}</style><script>'</p>'</script></head><body><form>"
        f"<header><h1>Site</h1><nav><ul>{make_menu_html(0)}</ul></nav></header><div id=cookieNotice>{prose(1, 30)}</div>"
        f"<div class='layout sidebar-right'><article class='post-{seed} tag-ads'><header><h1>{headline}</h1></header>"
        f"<div class='ad-slot'>{prose(-seed, 20)}</div>{''.join(f'<p>{text}' for text in paragraphs)}"
        f"<div>Thank you for reading.</div><section id='comments'>{comments}</section></article>"
        f"<aside><p>{prose(-seed, 60)}</aside></div><footer>&copy; {seed}</footer></form>"
    )


def unmarked_page(seed):
    headline, *paragraphs = story(seed)
    comments = "".join(
        f"<div class=r><div class=u>by {n}</div><p>{prose(-seed - n, 9)}</div>"
        for n in range(seed % 3)
    )
    return (
        f"<div class=a><ul>{make_menu_html(seed)}</ul></div><div class=b>{prose(-seed, 8)}</div><div class=w><div class=c>"
        f"<h1>{headline}</h1>{''.join(f'<p>{text}</p>' for text in paragraphs)}<div class=x>Print this page</div></div>"
        f"<div class=d>{comments}</div></div><div class=e><p>{prose(1, 300)}</p></div><div class=f>Page {seed}</div>"
    )


def table_page(seed):
    headline, *paragraphs = story(seed)
    return (
        f"<h1>{headline}</h1><table><tr><td class=l><ul>{make_menu_html(seed)}</ul><td class=m>{'<br><br>'.join(paragraphs)}"
        f"<td class=r>{prose(1, 200)}</table><center>{prose(2, 10)}</center>"
    )


def bare_page(seed):
    headline, *paragraphs = story(seed)
    comments = "".join(
        f"<div><h4>by {n}</h4><div>{prose(-seed - n, 100)}</div></div>"
        for n in range(seed % 4)
    )
    return (
        f"<div><a href=/>{prose(seed, 4)}</a></div><div>{prose(-seed, 12)}</div><div><h1>{headline}</h1>"
        f"{''.join(f'<div>{text}</div>' for text in paragraphs)}</div><div>{comments}</div><div>Page {seed}</div>"
    )


def numbered_page(seed):
    headline, *paragraphs = story(seed)
    return (
        f"<div class=c1><p>{prose(-seed, 9)}</div><div class=c2><h2>{headline}</h2><div class=c3><p>"
        f"{'<p>'.join(paragraphs)}<h3>{seed} Comments</h3><div>{prose(-seed, 30)}</div></div></div>"
    )


@pytest.mark.parametrize(
    "sources, expression",
    [
        (["<ul><li>a</ul>", "<ul><li>a<li>b<li>c</ul>"], "<ul><li>#text</li>+</ul>"),
        (
            ["<h1>a</h1><p>b", "<h1>a</h1><h2>x</h2><p>c"],
            "<h1>#text</h1><h2>#text</h2>?<p>#text</p>",
        ),
        (
            ["<dl><dt>a<dd>b</dl>", "<dl><dt>a<dd>b<dt>c<dd>d</dl>"],
            "<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>",
        ),
        (
            ["<div id=c><p>a<p>b</div><div id=c></div>", "<div id=c><p>a</div>"],
            "<div c><p>#text</p>*</div>+",
        ),
    ],
)
def test_mismatches_become_optional_and_repeated_nodes(sources, expression):
    for ordered_sources in (sources, sources[::-1]):
        assert str(learn_test_wrapper(ordered_sources)) == f"<html>{expression}</html>"
    for page in map(read_page, sources):
        matched_blocks = [
            index
            for _, slot in match_parts(learn_test_wrapper(sources), page.root)
            for index in slot.blocks
        ]
        assert sorted(matched_blocks) == list(range(len(page.blocks)))


@pytest.mark.parametrize("length", [50, 300])
def test_siblings_with_repeated_labels_align_at_any_length(length):
    siblings = "".join(
        f"<div class=k{index % 5}>{index}</div>" for index in range(length)
    )
    wrapper = learn_test_wrapper(
        [f"<h1>a</h1>{siblings}<h2>b</h2>", f"<h3>c</h3>{siblings}<h4>d</h4>"]
    )
    assert [
        child.parts[0].evidence.pages
        for child in wrapper.parts
        if child.label.tag == "div"
    ] == [2] * length


def test_variable_text_becomes_slot_and_constant_text_stays_fixed():
    fixed, slot = (
        node.evidence
        for node in learn_test_wrapper(["<h2>By</h2><p>a", "<h2>By</h2><p>b"]).walk()
        if node.evidence
    )
    assert fixed.text is not None and slot.text is None and slot.pages == 2


@pytest.mark.parametrize(
    "layout", [marked_page, unmarked_page, table_page, bare_page, numbered_page]
)
def test_extracts_only_article_text(layout):
    assert extract_main_texts(*map(layout, range(1, 13))) == [
        "\n".join(story(seed)) for seed in range(1, 13)
    ]


def test_supports_multiple_layouts_per_host():
    layouts = [marked_page, unmarked_page, table_page]
    sources = [layouts[seed % 3](seed) for seed in range(1, 40)]
    assert extract_main_texts(*sources) == [
        "\n".join(story(seed)) for seed in range(1, 40)
    ]


@pytest.mark.parametrize("copies", [1, 5])
def test_extracts_article_from_single_or_duplicated_page(copies):
    source = f"<nav>{make_menu_html(1)}</nav><article><h1>Head</h1><p>Body</article><footer>{prose(1, 50)}</footer>"
    assert extract_main_texts(*[source] * copies) == ["Head\nBody"] * copies


@pytest.mark.parametrize(
    "source, text",
    [
        ("plain  text", "plain text"),
        ("<p> a &amp;lt; &#233;&#xE9;&nbsp;\n\tb </p>", "a &lt; éé b"),
        (
            "<P title='a>b'>un<B>bro</B>ken <a href=x>link</a>, 1 < 2<br>next",
            "unbroken link, 1 < 2\nnext",
        ),
        (
            "<p>a<!-- <p>b --><button>c</button><span hidden>d</span><svg><title>e</title></svg>f",
            "af",
        ),
        ("<p>a</p><script>never closed <p>b", "a"),
        ("<article></article><footer>only this</footer>", ""),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 5000 + "deep<nav>menu</nav>", "deep"),
        ("<p>same</p>" * 20_000, "\n".join(["same"] * 20_000)),
    ],
    ids=range(9),
)
def test_handles_markup_entities_and_whitespace(source, text):
    assert extract_main_texts(source) == [text]


@pytest.mark.parametrize("depth", [1, 70, 20_000])
def test_extraction_respects_structure_at_any_nesting_depth(depth):
    main_html = "<main><nav>menu</nav><h1>Head</h1><p>Body</p><div class=ad>buy</div><div id=comments>so true</div></main>"
    article_html = (
        "<p>teaser</p><article><h1>Head</h1><p>Body</p></article><p>imprint</p>"
    )
    for source in (main_html, article_html):
        nested_html = "<div>" * depth + source
        assert extract_main_texts(nested_html, nested_html) == ["Head\nBody"] * 2
        assert str(read_page(nested_html).root).count("</div>") == nested_html.count(
            "<div"
        )


def test_preserves_paragraphs_in_unclosed_tags():
    paragraphs = [prose(seed, 20) for seed in range(200)]
    assert extract_main_texts("".join(f"<div>{text}" for text in paragraphs)) == [
        "\n".join(paragraphs)
    ]


HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<li>",
    "<h1>",
    "<a href='",
    "<nav>",
    "<article>",
    "<!--",
    ">",
    "a",
    "b &",
]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_extracted_text_is_subsequence_of_blocks_for_any_markup(sources):
    for source, text in zip(sources, extract_main_texts(*sources)):
        blocks = iter(read_page(source).blocks)
        assert all(line in blocks for line in text.splitlines())


def test_handles_multiple_hosts_dirty_data_and_materialized_wrappers(spark):
    rows = [(f"https://A.example/{seed}", unmarked_page(seed)) for seed in range(1, 13)]
    pages_df = pages(
        spark,
        [
            *rows,
            (None, "<p>no address"),
            ("https://b.example/", None),
            ("nonsense", ""),
        ],
    )
    expected = [
        *("\n".join(story(seed)) for seed in range(1, 13)),
        "no address",
        "",
        "",
    ]
    actual = extract_main_text(add_dirty_data(pages_df)).orderBy("page_id").collect()
    assert [row.text for row in actual] == [
        "",
        *(text for text in expected for _ in range(2)),
    ]
    assert all(row.n_chars == len(row.text) for row in actual)

    wrappers_df = materialize(learn_wrappers(pages_df), "wrappers")
    assert collect_by_id(wrappers_df) == collect_by_id(
        learn_wrappers(pages_df.repartition(5))
    )
    unseen_pages_df = pages(
        spark,
        [
            ("http://a.example/new", unmarked_page(20)),
            ("http://new.example/", "<p>alone"),
        ],
    )
    assert [
        row.text for row in extract_main_text(unseen_pages_df, wrappers_df).collect()
    ] == ["alone", "\n".join(story(20))]


def make_large_template_page(template_id, seed):
    """Build a page from a 1,200-node template that shares no nodes with other templates."""
    divs = "".join(
        f"<div class=k{index}>{prose(seed + index, 2)}</div>" for index in range(600)
    )
    return f"<div class=t{template_id}>{divs}</div>"


def test_preserves_statistics_for_every_template_of_large_host(spark, monkeypatch):
    monkeypatch.setattr(
        "adtally.llm.html.extraction._PAGES_PER_SHARE", 10, raising=False
    )
    sources = [unmarked_page(seed) for seed in range(1, 13)]
    sources += [
        make_large_template_page(template_id, seed)
        for template_id in range(30)
        for seed in (1, 2)
    ]
    rows = [
        (f"https://a.example/{index}", source) for index, source in enumerate(sources)
    ]
    pages_df = pages(
        spark, [*rows, ("https://a.example/", None), ("https://b.example/", "<p>small")]
    )
    expected = [
        *("\n".join(story(seed)) for seed in range(1, 13)),
        *extract_main_texts(*sources[12:]),
        "",
        "small",
    ]
    materialized_df = materialize(learn_wrappers(pages_df), "wrappers")
    for wrappers_df in (None, materialized_df):
        assert [
            row.text
            for row in sorted(extract_main_text(pages_df, wrappers_df).collect())
        ] == expected

    def count_chars(root):
        return sum(node.evidence.chars for node in root.walk() if node.evidence)

    wrapper = Node.from_json(collect_by_id(materialized_df)["a.example"].wrapper)
    assert count_chars(wrapper) == sum(
        count_chars(read_page(source).root) for source in sources
    )


def test_generated_element_ids_do_not_grow_wrapper_or_drop_text(spark):
    sources = [
        unmarked_page(seed).replace("<h1>", f"<h1 id=h{seed}>")
        for seed in range(1, 301)
    ]
    pages_df = pages(spark, [("https://a.example/", source) for source in sources * 2])
    actual = [row.text for row in sorted(extract_main_text(pages_df).collect())]
    assert actual == ["\n".join(story(seed)) for seed in range(1, 301)] * 2
    wrappers = collect_by_id(learn_wrappers(pages_df, for_other_pages=False))
    assert wrappers == collect_by_id(
        learn_wrappers(pages_df.repartition(5), for_other_pages=False)
    )
    assert len(list(Node.from_json(wrappers["a.example"].wrapper).walk())) < 50


def test_empty_input(spark):
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_sample_page_text_matches_article_element(spark, sample_dir):
    actual = collect_by_id(extract_page_texts(spark, sample_dir))
    for page in read_table(spark, sample_dir, "pages").collect():
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert actual.pop(page.page_id).text == "\n".join(filter(None, blocks))
    assert not actual
