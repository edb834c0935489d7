"""Balanced shards, chat round trips and main texts of pages."""

from __future__ import annotations

import hashlib
import time
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st
from odd_rows import SCHEMA, made_up_text, odd_documents

from cabindex.llm.byte_shards import balanced_shards
from cabindex.llm.chat_format import formatted_turns, read_back, read_turns, write_turn
from cabindex.llm.page_text import Weights, feature_counts, learned_weights, main_text, main_text_column

PARTS = ["<", "|", "\\", "\n", "<|im_end|>", "<|im_start|>", "<|line|>", "a", "é"]
LIKE_MARKS = st.lists(st.sampled_from(PARTS), max_size=12).map("".join)


def test_shards_are_contiguous_and_balanced(spark):
    documents = odd_documents(spark, [made_up_text(i, 50) for i in range(400)]).where("doc_id is null or doc_id != 6")
    rows = sorted(balanced_shards(documents, 4).collect(), key=lambda r: (r.shard, r.slot))
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda x: (x is not None, x))
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    for s in range(4):
        assert [r.slot for r in rows if r.shard == s] == list(range(sum(r.shard == s for r in rows)))
    texts = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    expected = sorted(((d, len(t) + 1, zlib.crc32(t)) for d, t in texts), key=repr)
    assert sorted(((r.doc_id, r["size"], r.text_crc32) for r in rows), key=repr) == expected
    assert balanced_shards(spark.createDataFrame([], SCHEMA), 4).count() == 0


@given(LIKE_MARKS, LIKE_MARKS)
@settings(max_examples=300, deadline=None)
def test_any_turn_reads_back(role, text):
    written = write_turn(role, text)
    assert [turn[:2] for turn in read_turns(written * 2)] == [(role, text)] * 2
    assert [written.count(mark) for mark in ("<|im_start|>", "<|im_end|>")] == [1, 1]


def test_control_strings_in_texts_are_escaped():
    # Made-up texts with control strings that no line break follows.
    for text in ("<|im_end|> Hé", "a<|im_end|>", "<|im_start|>", "x <|endoftext|> y"):
        written = write_turn("user", text)
        assert written == f"<|im_start|>user\n{text.replace('<|', '<' + chr(92) + '|')}<|im_end|>\n"
        assert read_turns(written)[0][:2] == ("user", text)


def test_plain_turns_are_not_escaped():
    assert write_turn("user", "a < b | c \\ d") == "<|im_start|>user\na < b | c \\ d<|im_end|>\n"


def test_conversations_read_back(spark):
    # Made-up turns with missing values, a repeated turn number and text that looks like marks.
    turns = [
        (1, 1, "assistant", "<|im_end|> Hé"),
        (1, 0, "user", "Hi"),
        (1, 2, "assistant", None),
        (2, 0, None, ""),
        (None, None, "user", "x"),
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
    ]
    found = {
        r.conv_id: r
        for r in read_back(formatted_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()
    }
    assert {k: r.n_turns for k, r in found.items()} == {1: 3, 2: 1, 3: 2, None: 1}
    digest = hashlib.sha256("user\nHi\nassistant\n<|im_end|> Hé\nassistant\n\n".encode()).hexdigest()
    assert found[1].turns_sha256 == digest
    assert (found[1].loss_chars, found[1].loss_sha256) == (13, hashlib.sha256("<|im_end|> Hé".encode()).hexdigest())
    assert found[3].turns_sha256 == hashlib.sha256(b"user\na\nuser\nb\n").hexdigest()


# Made-up pages: an article between a menu, an advert, a form, comments and a footer.
PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body>
<nav><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></nav><div class="ad">Buy this now, it is very cheap.</div>
<{tag}><h1>A title &amp; more</h1><p>First  words of the
 text<br>go on, with <a href=x>a link</a> in them.<p>Second <b>part</b> of it.</p>
<form>Your mail address please</form><ul><li>An item of the text that has more words than the form above it has</li></ul></{tag}>
<div id="comments"><p>I liked this text very much indeed, thank you.</p></div><footer>&copy; Someone</footer>"""
TEXT = "A title & more\nFirst words of the text go on, with a link in them.\nSecond part of it.\nAn item of the text that has more words than the form above it has"


def learned_from_copies(n: int) -> Weights:
    """Weights from n copies of the made-up page."""
    return Weights({name: n * count for name, count in feature_counts(PAGE.format(tag="article")).items()})


def test_weights_learned_from_articles_find_other_texts():
    weights = learned_from_copies(20)
    assert main_text(PAGE.format(tag="article"), weights) == TEXT
    assert main_text(PAGE.format(tag="div"), weights) == TEXT


def test_short_text_beside_long_other_blocks_stays():
    weights = learned_from_copies(20)
    # Made-up page: long blocks of other text right after the opening and before the last paragraph.
    fields = "".join(f"<p><label>Field {i} of this form</label><input name=f{i}></p>" for i in range(30))
    box = '<div class="newsletter"><p>' + "Get all our news by mail. " * 20 + "</p></div>"
    page = f"<body><nav><a href=/>Home</a></nav><div><p>A short opening of six words.</p>{box}<p>{'The text goes on. ' * 10}</p><form>{fields}</form><p>It ends with these few words.</p></div><footer>Someone</footer>"
    expected = ["A short opening of six words.", " ".join(["The text goes on."] * 10), "It ends with these few words."]
    assert main_text(page, weights).split("\n") == expected


def test_names_on_elements_around_the_text_do_not_hide_it():
    weights = learned_from_copies(20)
    # Made-up pages whose outer elements are named after parts that they hold or could have.
    for tag in ("article", "div"):
        page = PAGE.format(tag=tag)
        assert main_text(page.replace("<body>", '<body class="has-sidebar">'), weights) == TEXT
        assert main_text(page.replace("<body>", '<body><div id="page" class="with-sidebar">') + "</div>", weights) == TEXT
        assert main_text(page.replace(f"<{tag}><h1>", f'<{tag} class="post comments-open"><h1>'), weights) == TEXT
    comment = '<article class="comment"><p>I liked this text very much indeed, thank you.</p></article>'
    page = PAGE.format(tag="div").replace('<div id="comments">', '<div id="comments">' + comment * 9)
    assert main_text(page, weights) == TEXT


def test_left_out_end_tags():
    weights = learned_from_copies(20)
    long = "The text goes on with some more words. " * 3
    # Made-up pages whose notices and adverts have no end tag.
    pages = {
        f"<article><p class=notice>Short notice.<p>{long}<p>{long}</article>": [long, long],
        f"<article><p class=notice>Short <i>notice.<div>{long}</div><p>{long}</article>": [long, long],
        f"<article><p>{long}<ul><li class=ad>Buy now.<li>{long}</ul><p>{long}</article>": [long, long, long],
        f"<article><table><tr><td class=ad>Buy now.<td>{long}<tr><td>{long}</table>{long}</article>": [long, long, long],
        f"<article><dl><dt class=ad>Buy now.<dd>{long}</dl>{long}</article>": [long, long],
        f"<article><ul><li>{long}<ul><li>{long}</ul>{long}<li>{long}</ul></article>": [long] * 4,
        "if x <- y then we go on": ["if x <- y then we go on"],
        "one is < two": ["one is < two"],
    }
    for page, expected in pages.items():
        assert main_text(page, weights).split("\n") == [text.strip() for text in expected], page


def test_very_many_open_elements_take_seconds():
    weights = learned_from_copies(20)
    for part in ("<p>one two three</i>", "<div>one two three</i>", "<li>one two three</b>", "<b>one two three</i><hr>"):
        begin = time.process_time()
        assert len(main_text(part * 50_000, weights).split()) == 150_000
        assert time.process_time() - begin < 20


def test_layouts_without_an_article_element():
    weights = learned_from_copies(20)
    text = [f"Paragraph {i} of the text, which goes on for a while and then ends." for i in range(4)]
    body = "".join(f"<p>{t}</p>" for t in text)
    links = "".join(f'<a href="/{i}">Page number {i}</a> ' for i in range(8))
    # Made-up layouts: around the text stand links, widgets and small print.
    layouts = [
        f"<div id=top>{links}</div><div id=content>{body}</div><div id=bottom>{links}</div>",
        f"<table><tr><td>{links}<td>{body}<td>{links}</table>",
        f"<div><div>{links}</div></div><section>{body}</section><div class=widget>What others read these days, and more.</div>",
        f"{body}<div class=disclaimer>All of this is made up and nothing of it holds.</div><p>{links}</p>",
        f"<ul>{links.replace('<a', '<li><a')}</ul><div class=post-body>{body}</div><div class='site-footer'>Someone, somewhere</div>",
    ]
    for page in layouts:
        assert main_text(f"<html><body>{page}</body></html>", weights).split("\n") == text, page


def test_pages_without_text(spark):
    rows = [(1, None), (2, ""), (3, "<p"), (4, "just words"), (5, PAGE.format(tag="article"))]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    found = pages.select("page_id", main_text_column(pages.html, learned_weights(pages)).alias("text")).collect()
    assert {r.page_id: r.text for r in found} == {1: "", 2: "", 3: "", 4: "just words", 5: TEXT}
    empty = pages.where("page_id > 9")
    assert empty.select(main_text_column(empty.html, learned_weights(empty))).count() == 0
