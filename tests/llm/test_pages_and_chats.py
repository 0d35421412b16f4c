"""URL rules, HTML extraction and chat formatting on rows with known results."""

import hashlib
import time

from cratedigger.llm import chat_format, html_text, url_filter
from cratedigger.llm.html_examples import example_page
from cratedigger.llm.html_text import parse_text
from cratedigger.llm.tokenizer import Tokenizer
from tests.oracle import assert_same


def test_page_verdicts_match_sql(spark, odd):
    assert_same(url_filter.page_verdicts(spark, odd), odd, url_filter.PAGE_VERDICTS_SQL)


def test_cascade_is_exact_with_many_rules(spark):
    rules = spark.range(0, 3000, 3).selectExpr("'block' AS verdict", "concat('h', id, '.org') AS host", "'/' AS path")
    pages = spark.range(3000).selectExpr("concat('http://www.h', id, '.org/x') AS url", "id", "'old' AS rule")
    found = url_filter.judge_urls(pages, rules)
    assert found.where("(verdict = 'block') != (id % 3 = 0)").count() == 0
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_main_text(spark):
    model = html_text.learn_blocks(spark)
    pages = [example_page(seed) for seed in range(50_000, 50_040)]
    # Made up: an unclosed paragraph, a comment of a reader and a script with markup in it.
    page = """<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One<br>two <b>three.<p>Four,   five and six.</article>
              <section id="comments"><div class="comment"><p>I like this article very much.</p></div></section><script>"<p>no</p>"</script>"""
    rows = [(i, "".join(parts)) for i, parts in enumerate(pages)] + [(100, page), (101, None), (102, ""), (103, "<p")]
    found = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, html string"), model).collect()}
    assert found[100].text == "A & B\n\nOne two three.\n\nFour, five and six." and found[100].n_chars == len(found[100].text)
    assert found[101].text == found[102].text == ""
    right = sum(found[i].text.split() == html_text.parse_text(main).split() for i, (_, main, _) in enumerate(pages))
    assert right >= 38


def test_only_raw_elements_hide_text():
    # Made up: icons, a formula and a button that close themselves or never close.
    article = "<article><p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn></math> hold.</p></article>"
    for before in ('<svg class="icon"/>', "<math/>", "<svg><title/><style/></svg>", "<svg><path>", "<svg><title>no</svg>", "<video src=x>", "<script>'<p>no'</script >",
                   "<title>no</title><textarea><p>no</textarea>"):
        assert parse_text(before + article + "<title>no</title><script>no<p>no") == "Let x=1 hold."
    assert parse_text("<button>Menu" + article) == "Menu\n\nLet x=1 hold."
    assert parse_text("<p>a<button>b</button><select><option>c<option>d</select>") == "a b c d"


def test_quotes_in_tags_hide_no_text():
    # Made up: quotes that end early, stand alone or hold a ">".
    assert parse_text("<p>One. <a title='Men's wear'>Coats</a> are warm.</p><p>It's cold.</p><p>Last.</p>") == "One. Coats are warm.\n\nIt's cold.\n\nLast."
    assert parse_text("""<p title="a > b">One</p><p data-x=5">Two</p><p title="x>Three</p><p>Four</p>""") == "One\n\nTwo\n\nThree\n\nFour"


def test_time_grows_with_faulty_pages_in_proportion():
    # Made up: tags that never end, elements that never close, and quotes without an end.
    for part in ("<b ", "<p>a", "<!", "<a title=\">x", "<svg><title>", "<p a='"):
        start = time.monotonic()
        parse_text(part * 100_000)
        assert time.monotonic() - start < 20


def test_long_runs_come_back():
    # Made up: runs on which a recursive splitter fails.
    tokenizer = Tokenizer.from_file()
    for text in (" " * 2_000_000, "a" * 2_000_000, "!" * 2_000_000, "x" + "\n" * 2_000_000 + " y"):
        assert tokenizer.decode(tokenizer.encode_text(text)) == text
    for run in (" " * 100_001, "\t" * 100_001, " \n" * 60_000):
        for end in ("", "y", "!"):
            assert tokenizer.encode_text("ab" + run + end) == tokenizer.encoding.encode_ordinary("ab" + run + end)


def test_chat_round_trip(spark):
    # Made up: turns that contain control strings and escapes.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|end|>\x10<\x10/s>"), (1, 2, "assistant", None),
             (None, None, None, "x"), (2, 0, "assistant", "é" * 9)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    tokenizer = Tokenizer.from_file()
    formatted = chat_format.format_conversations(table, tokenizer)
    found = {r.conv_id: r for r in chat_format.read_conversations(formatted, tokenizer).collect()}
    for name in (1, None, 2):
        own = [t for t in turns if t[0] == name]
        text = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learned = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert found[name].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (found[name].loss_chars, found[name].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert not any(c in chat_format.escape(t[3] or "") for t in turns for c in chat_format.CONTROL)
    assert chat_format.read_conversations(chat_format.format_conversations(table.limit(0), tokenizer), tokenizer).count() == 0
