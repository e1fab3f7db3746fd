"""Main text extraction tests using synthetic pages, some with deliberately malformed HTML."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rallyhouse.llm.main_text import extract_main_text, main_text
from tests.llm import corpus

ONE, TWO, OTHER = (corpus.generate_prose(seed, 60) for seed in range(3))
NAVIGATION_HTML = '<div><a href="/">Home</a> | <a href="/news">All the news</a></div>'
KEYWORDS = " ".join(f"keyword{number}" for number in range(30))


def test_heuristics_extract_text_without_semantic_markup():
    parts = [
        "Welcome",
        NAVIGATION_HTML,
        "<h2>The title</h2>",
        ONE,
        "In between",
        TWO,
        "The end.",
        NAVIGATION_HTML,
    ]
    parts += [
        "Between boilerplate.",
        KEYWORDS,
        "It is a notice that is in the way " * 3,
        "© Us",
    ]
    page = "".join(f"<div>{part}</div>" for part in parts)
    assert main_text(page) == f"The title\n{ONE}\nIn between\n{TWO}\nThe end."


@pytest.mark.parametrize(
    "sentence", ["Утром над рекой стоял туман.", "「朝の川は霧に包まれていた。」"]
)
def test_heuristics_keep_sentences_in_languages_without_stop_word_list(sentence):
    text = " ".join([sentence] * 6)
    page = f"{NAVIGATION_HTML}<h1>Title</h1><p>{text}<p>{sentence}{NAVIGATION_HTML}<p>{KEYWORDS}<p>© Us"
    assert main_text(page) == f"Title\n{text}\n{sentence}"
    assert main_text(f"<p>{ONE}<p>{text}") == ONE


def test_extracts_only_article_content_blocks():
    page = f"""<!DOCTYPE html><html><head><title>{OTHER}</title><style>p {{}}</style></head>
        <body class="sidebar"><header><h1>Site</h1></header><div>{OTHER}</div>
        <div class="has-sidebar"><article><header><h1>Title</h1><p>By someone</p></header>
        <p>{ONE}<script>var end = "</p>";</script><div class="ad-slot">{OTHER}</div>
        <p>Yes<p>{KEYWORDS}{NAVIGATION_HTML}<form><p>{OTHER}</form><!-- <p>{OTHER} -->
        <p hidden>{OTHER}<p>{TWO}<span class="shareButton">Share</span></p>
        <section id="comments"><article>{OTHER}</article></section></article></div>
        <aside>{OTHER}</aside><footer>{OTHER}"""
    assert main_text(page) == f"Title\n{ONE}\nYes\n{KEYWORDS}\n{TWO}"


def test_extracts_article_from_page_wrapped_in_form():
    assert main_text(f"<form>{OTHER}<article>{ONE}</article>{OTHER}</form>") == ONE


@pytest.mark.parametrize(
    "opening",
    [
        "<nav><ul><li><a href='/'>Home",
        "<div class='ad'>Buy",
        "<div id='sidebar-right'>",
    ],
)
def test_extracts_article_after_unclosed_boilerplate_tags(opening):
    article = f"<article><h1>Title</h1><p>{ONE}<div class='ad'>{OTHER}</div><p>{TWO}</article>"
    page = f"{opening}{article}<div id='comments'><article>{OTHER}</article></div>"
    assert main_text(page) == f"Title\n{ONE}\n{TWO}"


@pytest.mark.parametrize(
    "opening", ["<aside>", "<div hidden>", "<ol class='comment-list'>"]
)
def test_does_not_fall_back_to_secondary_content_when_article_is_missing(opening):
    assert main_text(f"{NAVIGATION_HTML}{opening}<div><article>{OTHER}</article>") == ""


def test_detects_article_by_role_attribute():
    page = f"<div>{OTHER}</div><div role='article'><p>Yes<p>{KEYWORDS}</div>"
    assert main_text(page) == f"Yes\n{KEYWORDS}"


@pytest.mark.parametrize(
    ("inner", "text"),
    [
        ("a&amp;b &lt;p&gt; &#233;&#x1F600; &amp;lt;", "a&b <p> é😀 &lt;"),
        (" one \n\t two&nbsp;three ", "one two three"),
        ("un<b>broken</b> and<br>one<br> <br>two", "unbroken and one\ntwo"),
        ('<P title="a > b">1 < 2 <i>is</P></i></u> so', "1 < 2 is\nso"),
        ('See <a href="/x">this</a> for the details', "See this for the details"),
        ("<ul><li>one<li>two</ul><table><td>3<td>4</table>", "one\ntwo\n3\n4"),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A�"),
        ("kept<script>never closed", "kept"),
    ],
    ids=range(8),
)
def test_strips_markup_and_decodes_character_references(inner, text):
    assert main_text(f"<head><article>{inner}") == text


@pytest.mark.parametrize(
    "unit", ["<", "<a b='", "<div>", "</x>", "<!--", "<script ", "<p>a", "&a"]
)
def test_pathological_pages_parse_in_linear_time(unit):
    start_time = time.process_time()
    main_text(unit * 50_000)
    assert time.process_time() - start_time < 10


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\"&#;! \n", "p", "a", "br", "article", "head", "--", ONE]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(parts):
    text = main_text("".join(parts))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_handles_edge_case_pages(spark):
    long_page = f"<main>{corpus.LONG_TEXT}😀</main>"
    rows = [(1, None), (None, ""), (3, NAVIGATION_HTML), (4, long_page), (4, long_page)]
    pages_df = corpus.table(spark, rows, "text long, html string")
    extracted_df = extract_main_text(corpus.with_conflicting_columns(pages_df)).select(
        "text", "n_chars"
    )
    expected_long_row = (f"{corpus.LONG_TEXT}😀", len(corpus.LONG_TEXT) + 1)
    assert extracted_df.collect() == [("", 0)] * 3 + [expected_long_row] * 2
    assert extract_main_text(pages_df.limit(0)).isEmpty()
