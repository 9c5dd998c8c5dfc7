"""Main text of pages that are made up for the tests."""

import re
import time

import pyarrow.parquet as pq
import pytest

from tidemark.llm.main_text import main_text, main_texts

LONG = "This is the first of the paragraphs that the reader of the page came for, and it goes on for a while."
OTHER = "And here is the second of them, with a word in <b>bold</b> and <a href='/x?a=1>2'>a link</a> in it, for the reader."
OTHER_TEXT = "And here is the second of them, with a word in bold and a link in it, for the reader."
MENU = "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News of the day</a></li></ul></nav>"


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("<html><body>" + MENU + "</body></html>", ""),
        (f"<head><title>T</title></head>{MENU}<div class='ad'>Buy</div><article><h1>Title &amp; more</h1><p>{LONG}<br><p>Yes.</p></article><footer>x</footer>", f"Title & more\n{LONG}\nYes."),
        (f"<article><h1>Short</h1><p>Only\n a&nbsp;&lt;few&gt;  words</p></article><div>{LONG}</div>", "Short\nOnly a <few> words"),
        (f"{MENU}<div><h2>Heading</h2><p>{LONG}</p><p>{OTHER}</p><p>Short.</p></div><div id='comments'><p>{LONG}</p></div>", f"Heading\n{LONG}\n{OTHER_TEXT}\nShort."),
        (f"<main><p>{LONG}</p><aside><p>{LONG}</p></aside><section class='user-comments'><article><p>{LONG}</p></article></section><form><p>Name</p></form><p>End</p></main>", f"{LONG}\nEnd"),
        (f"<header><p>{LONG}</p></header><article><header><h1>Head</h1></header><p>{LONG}</p><!-- <p>no</p> --><script>if (a<b) '</p>'</script></article>", f"Head\n{LONG}"),
        (f"<article><p>{LONG}</p><p>Cut off &am", f"{LONG}\nCut off &am"),
        (f"<article><p>{LONG}</p><p>Cut off <a hre", f"{LONG}\nCut off"),
        ("<article><p>3 < 4 and 5 > 4</p></article>", "3 < 4 and 5 > 4"),
        (f"<html><head><title>T</title><meta charset='utf-8'><body><p>{LONG}</p>", LONG),
        (f"<head><title>1 < 2 <b</title></head><p>{LONG}</p>", LONG),
        (f"<head><title>T<body><svg><p>{LONG}</p>", LONG),
        ("<div><p>" + "这是一个关于城市历史的长段落，" * 8 + "</p></div>", "这是一个关于城市历史的长段落，" * 8),
        ("<article><ul><li><a href='/a'>Link</a></li></ul><p>Short one</p><p>Short two</p></article>", "Short one\nShort two"),
        (f"<div class='content has-sidebar'><p>{LONG}</p></div>", LONG),
        (f"<article class='post category-social'><p>{LONG}</p></article>", LONG),
        (f"<main class='no-comments'><p>{LONG}</p></main>", LONG),
        (f"<div class='sidebar layout'><article><p>{LONG}</p></article></div>", LONG),
        (f"<div><p>{LONG}</p></div><div class='comments'><article><p>{OTHER}</p></article></div>", LONG),
        (f"<div class='header'><p>{LONG}</p></div><div id='masthead'>{LONG}</div><div><p>{OTHER}</p></div>", OTHER_TEXT),
        (f"<article><div class='header'><h1>Head</h1></div><p>{LONG}</p><p class='comment'>{LONG}</p><ul><li class='ad'>Buy</li></ul><p>End</p></article>", f"Head\n{LONG}\nEnd"),
        (f"<div><p>{LONG}</p></div><div><a href='/b'><h3>{LONG}</h3><p>{LONG}</p></a></div><div><p>{OTHER}</p></div>", f"{LONG}\n{OTHER_TEXT}"),
        (f"<div><p><a href='/b'>x</p><p>{LONG}</p></div>", LONG),
        ("<div><p>Only a few words.</p></div>", ""),
        (f"<div>{'<p>Only a few words.</p>' * 5}</div>", "\n".join(["Only a few words."] * 5)),
        (f"<div><p>{LONG}</p><p>{'Wexford Antrim Galway Limerick Kerry ' * 4}of</p><p>{LONG}</p></div>", f"{LONG}\n{'Wexford Antrim Galway Limerick Kerry ' * 4}of\n{LONG}"),
        (f"<p>{LONG}<select><option>One</select><svg><p>{OTHER}", f"{LONG}\n{OTHER_TEXT}"),
    ],
)
def test_pages(page, text):
    assert main_text(page) == text


def test_table_of_pages(spark):
    pages = spark.createDataFrame([(1, f"<p>{LONG}", "x"), (2, None, "y"), (None, "<p>é", None)], "page_id long, html string, text string")
    assert sorted(map(tuple, main_texts(pages).collect()), key=str) == [(1, LONG, len(LONG)), (2, "", 0), (None, "", 0)]
    assert main_texts(pages.limit(0)).collect() == []


@pytest.mark.parametrize("tag", ["select", "svg", "div", "p", "a", "script", "title"])
def test_time_grows_with_the_length_of_a_page_without_ends(tag):
    start = time.process_time()
    main_text(f"<{tag}>x " * 100_000)
    assert time.process_time() - start < 20


def test_landed_articles_do_not_need_their_tags(data_root):
    pages = pq.read_table(f"{data_root}/sf0.01/pages.parquet", columns=["html"])["html"].to_pylist()
    bare = [re.sub(r"<(/?)(?:article|main)\b", r"<\1div", page or "") for page in pages]
    same = sum(main_text(a) == main_text(b) for a, b in zip(pages, bare, strict=True))
    assert same >= 0.93 * len(pages)
