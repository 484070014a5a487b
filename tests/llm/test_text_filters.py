"""Quality, language, benchmark leaks and main text, on texts made up for the tests."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest

from gridlake.llm import decontamination, language_id, quality
from gridlake.llm.main_text import extract

WORDS = {"en": "the and of with that from they have this would there their about which when",
         "es": "los las una para con que por pero como mucho donde cuando este tiene desde"}


def sentence(lang, n, rng):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n)) + "."


def test_quality_learns_junk_and_repeats_and_handles_odd_texts():
    rng = random.Random(1)
    good = [sentence("en", 60, rng) for _ in range(160)]
    bad = [sentence("en", 60, rng).replace(" ", "%%% ") if k % 2 else " ".join([rng.choice(good[0].split())] * 60)
           for k in range(160)]
    texts, labels = good + bad, np.repeat([1.0, 0.0], 160).astype(np.float32)
    train = np.arange(320) % 4 > 0
    net = quality.ConvNet().fit([[t.encode()[:512]] for t, k in zip(texts, train) if k], labels[train])
    scores = net.score(pa.array([t for t, k in zip(texts, train) if not k]))
    assert ((scores > 0.5) == (labels[~train] > 0)).mean() > 0.95
    odd = net.score(pa.array([None, "", "a", "é" * 70_000]))
    assert ((odd >= 0) & (odd <= 1)).all() and odd[0] == odd[1]


def test_a_long_text_scores_the_same_in_stretches():
    rng = random.Random(2)
    net, text = quality.ConvNet(), sentence("en", 16_000, rng)
    data = np.frombuffer(text.encode(), np.uint8)
    whole = net._probability(net._chunk_sum(*quality._inputs(data))[None] / -(-len(data) // quality.CHUNK))
    assert net.score(pa.array([text]))[0] == pytest.approx(whole[0], abs=1e-4)


def test_language_by_compression(spark):
    rng = random.Random(3)
    rows = [(i, lang, sentence(lang, 40, rng)) for i in range(60) for lang in WORDS]
    rows += [(900, None, "a text"), (901, "en", None)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert sorted(model.languages) == ["en", "es"]
    assert all(model.classify(sentence(lang, 20, rng))[0] == lang for lang in WORDS for _ in range(20))
    assert model.classify(None) == model.classify("12 !!") == ("und", 0.0, False)
    texts = spark.createDataFrame([("they have the",), (None,)], "text string")
    found = texts.select(language_id.language(texts["text"], model).alias("x")).select("x.lang").collect()
    assert [r.lang for r in found] == ["en", "und"]


def test_training_on_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert language_id.train(empty).classify("text")[0] == "und"
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert 0 <= quality.train(empty, labels).score(pa.array(["text"]))[0] <= 1


def plain_tiles(a, b, n):
    """Greedy string tiling by its definition."""
    used_a, used_b, out = set(), set(), []
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                k = 0
                while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k] and i + k not in used_a and j + k not in used_b:
                    k += 1
                if k > best[0]:
                    best = (k, i, j)
        if best[0] < n:
            return out
        used_a |= set(range(best[1], best[1] + best[0]))
        used_b |= set(range(best[2], best[2] + best[0]))
        out.append(best[0])


def test_tiles_match_their_definition():
    rng = random.Random(4)
    for _ in range(60):
        a, b = [rng.randrange(3) for _ in range(25)], [rng.randrange(3) for _ in range(15)]
        pairs = [(i, j) for i in range(23) for j in range(13) if a[i:i + 3] == b[j:j + 3]]
        left, right = np.array(pairs, int).reshape(-1, 2).T
        assert decontamination.tiles(left, right, 3) == plain_tiles(a, b, 3)


def test_leaks_survive_reordering_and_clean_documents_stay(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    swapped = "zeta eta theta iota kappa so alpha beta gamma delta epsilon"
    docs = spark.createDataFrame([(1, f"x {item.upper()} y", 0), (2, swapped, 0), (3, "alpha beta gamma", 0), (4, None, 0),
                                  (5, "", 0), (6, swapped, 0)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (None, item), (9, "ab")], "item_id long, text string")
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()) == [3, 4, 5]
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == 6


def test_main_text_leaves_out_what_is_not_the_article():
    page = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><nav><a href=1>Menu</a></nav>
      <div class="cookie-notice">We use cookies, fine?</div><article><h1>Head &amp; line</h1><p><b>One,&nbsp;two.<br><p>Three
      fo<i>ur</i>; five. A long sentence, to be sure.</p><p>Be.</p><form>Search<input></form></article>
      <section id="comments"><p>As a reader, I say a lot, and then some more, and more.</p></section><footer>&copy; x</footer>"""
    assert extract(page) == "Head & line\nOne, two.\nThree four; five. A long sentence, to be sure.\nBe."
    assert extract(None) == extract("") == extract("<p></p>") == ""
    assert extract("no markup") == "no markup"


@pytest.mark.parametrize("wrapper", [
    '<div class="content has-sidebar">', '<div id="page" class="site header-fixed">', '<div class="widget-text">',
    '<div class="post has-comments">'])
def test_main_text_stays_in_wrappers_that_mention_an_aside(wrapper):
    lines = ["A first line, long enough to count as text.", "A second one; it says more, and then ends."]
    article = "".join(f"<p>{line}</p>" for line in lines)
    page = f'<body>{wrapper}{article}<div class="sidebar"><p>Read this, too.</p></div></div></body>'
    assert extract(page) == "\n".join(lines)
    spread = "".join(f'<div class="widget"><p>{line}</p></div>' for line in lines)
    assert extract(f"<body>{spread}</body>") == "\n".join(lines)


def test_comments_longer_than_the_article_are_left_out():
    comments = "<p>As a reader, I say a lot, and then some more.</p>" * 9
    page = f'<body><div><p>The article, which is short, says this.</p></div><div id="comments">{comments}</div></body>'
    assert extract(page) == "The article, which is short, says this."


def test_an_advert_longer_than_the_article_is_left_out():
    page = '<body><div class="ad">Buy this, and that; and then some more of it.</div><article><h1>Short.</h1></article></body>'
    assert extract(page) == "Short."


def test_linked_parts_of_an_article_stay():
    page = """<body><nav><a href=1>Menu</a></nav><article><h2><a href=2>Linked heading</a></h2><p>Some text, long enough. It is.</p>
      <ul><li><a href=3>A source</a></li><li><a href=4>Another</a></li></ul><p><a href=5>Read the full report</a></p></article>"""
    assert extract(page) == "Linked heading\nSome text, long enough. It is.\nA source\nAnother\nRead the full report"


@pytest.mark.parametrize("page", ["a <b " * 200_000, "<font>x" * 50_000, "<p>x, y." * 50_000, "<i>x</i>" * 100_000])
def test_malformed_pages_take_seconds(page):
    begin = time.process_time()
    assert extract(page)
    assert time.process_time() - begin < 30


def test_short_items_leak_only_as_a_whole(spark):
    docs = spark.createDataFrame([(1, "so One  two it is"), (2, "two one"), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, "one two"), (6, "")], "item_id long, text string")
    found = decontamination.leaks(docs, benchmark).collect()
    assert [tuple(r)[1:] for r in found] == [(5, 1.0, 2, 2)]


def test_phrases_that_many_items_share_leak_only_with_their_item(spark):
    rng = random.Random(12)
    phrase = "which of the following is not true of"
    items = [f"{phrase} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for _ in range(60)]
    docs = [(k, f"intro {items[k]} end") for k in range(5)] + [(9, f"{phrase} anything else at all")]
    found = decontamination.leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r.item_id, r.coverage) for r in found.collect()) == [(k, 1.0) for k in range(5)]
