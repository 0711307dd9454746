"""Classifiers on held-out rows, and main texts of small pages. All texts are made up for the tests."""

import random
import time

import numpy as np

from rowtide.llm import boosting, pages, quality, toxicity


def corpus(spark, spoil):
    rng = random.Random(1)
    rows = [(None, None, None)]
    for k in range(400):
        words = [rng.choice("river stone light bread wind paper green music door salt".split()) for _ in range(60)]
        bad = int(k % 4 == 0)
        rows.append((k, " ".join(spoil(rng, words) if bad else words), bad))
    return spark.createDataFrame(rows, "doc_id long, text string, bad int")


def test_quality_on_held_out_documents(spark):
    docs = corpus(spark, lambda rng, words: [w.upper() + "!!" for w in words])
    labels = docs.where("doc_id % 3 != 1").selectExpr("doc_id", "1 - bad as quality")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, labels).collect()}
    assert len(scores) == 401
    assert all((scores[r.doc_id] >= 0.5) == (r.bad == 0) for r in docs.where("doc_id % 3 = 1").collect())
    assert quality.drop_poor(docs.where("doc_id is not null"), labels).count() == 300


def test_trees_without_two_classes_give_the_share():
    rows = np.ones((4, 2))
    assert (boosting.fit(rows, np.ones(4)).probability(rows) > 0.8).all()
    assert (boosting.fit(rows[:0], np.ones(0)).probability(rows) == 0.5).all()


def test_toxicity_sees_through_disguises(spark):
    docs = corpus(spark, lambda rng, words: [*words, "grobnik"])
    labels = docs.selectExpr("doc_id", "bad as toxic")
    more = ["wind gr0bn1k", "a g r o b n i k here", "grrrrobniiiik!", "g.r.o.b.n.i.k", "door 1990s 3rd", "", None, "bread wind"]
    odd = spark.createDataFrame([(1000 + k, t, None) for k, t in enumerate(more)], docs.schema)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs.union(odd), labels).collect()}
    assert [scores[1000 + k] >= 0.5 for k in range(8)] == [True] * 4 + [False] * 4
    assert all((scores[r.doc_id] >= 0.5) == bool(r.bad) for r in docs.where("doc_id is not null").collect())


def test_lightly_disguised_words_are_read(spark):
    def spoil(rng, words):
        return [*words, "groser"]  # a made-up word

    docs = corpus(spark, spoil)
    labels = docs.selectExpr("doc_id", "bad as toxic").union(spark.range(2000, 2003).selectExpr("id", "0"))
    plain = spark.createDataFrame([(2000 + k, f"{w} wind {k}", 0) for k, w in enumerate(["grooser", "gr-oser", "grooser"])], docs.schema)
    more = ["wind gro-ser", "ggrroosseerr", "door gross-er.", "grooser", "gr-oser, wind", "well-known book", "4.5.5 and 4 5 5"]
    odd = spark.createDataFrame([(1000 + k, t, None) for k, t in enumerate(more)], docs.schema)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs.union(plain).union(odd), labels).collect()}
    assert [scores[1000 + k] >= 0.5 for k in range(7)] == [True] * 3 + [False] * 4


def test_three_letters_set_apart_are_read():
    letters = {"  z": 9, " zu": 9, "zug": 9, "ug ": 9}
    scorer = toxicity.Scorer({"zug": 0.9, "ass": 0.9}, letters, base=0.01)
    assert all(scorer.score(t) > 0.5 for t in ("a z u g", "z u g", "so z.u.g", "z-u-g!", "Z u G b"))
    assert all(scorer.score(t) < 0.5 for t in ("4 5 5", "4.5.5", "z u", "b u g"))


def test_words_of_a_rarer_language_are_learnt(spark):
    rng, rows = random.Random(2), []
    for k in range(1600):
        words = rng.choices("river stone light bread wind paper green music door salt".split(), k=12)
        bad = int(k % 4 == 0)
        rows.append((k, " ".join(words + ["zlobrak" if k < 24 else "grobnik"] * bad), bad))  # made-up words: 6 and 394 documents
    rows += [(2000 + k, "one text copied often, with kopirak", 1) for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    terms = toxicity.learn_terms(docs, docs.select("doc_id", "toxic"))
    assert {"grobnik", "zlobrak"} <= set(terms) and "kopirak" not in terms
    few = toxicity.learn_terms(docs, docs.select("doc_id", "toxic"), training_rows=460)  # all toxic labels stay
    assert "zlobrak" in few
    assert toxicity.learn_terms(docs, docs.where("toxic = 1").select("doc_id", "toxic")) == {}


def test_main_text(spark):
    article = "<h1>A &amp; B</h1><p>One  two\nthree <b>four</b>.<p>Five&nbsp;six seven eight<br></p><aside>Buy now</aside><ul><li>nine ten</li></ul>"
    around = '<head><title>T</title></head><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy <p>this thing'
    rows = [
        (1, "u", f"<html>{around}</div><article>{article}</article><footer>&copy; us</footer>"),
        (2, None, f"<html>{around}<article>{article}"),
        (3, "u", None),
        (4, "u", ""),
        (5, "u", "<script>var a='<p>no</p>';</script><style>p{}"),
    ]
    found = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    text = "A & B\nOne two three four.\nFive six seven eight\nnine ten"
    assert found == {1: text, 2: text, 3: "", 4: "", 5: ""}


def test_broken_markup_loses_no_text():
    texts = lambda page: [b.text for b in pages.blocks(page) if not b.aside]
    assert texts("<p title=it's>Hello</p><p>I don't know</p>") == ["Hello", "I don't know"]
    assert texts('<article><p class="form-of-government">A</p><p class="site-footer">B</p><div class="ad">C</div></article>') == ["A"]
    assert texts("<p>one <button>two three</p><p>four <svg/>five</p> a < b </ x> c") == ["one two three", "four five", "a < b c"]
    assert texts("<p>one</p><script>two") == ["one"] and texts("<!--> a --> b") == ["a --> b"]


def test_a_long_page_of_open_tags_takes_linear_time():
    for part in ('<a b="', "<a b='", "<p ", "<button>x", "<!-", "<script", "</", "<a b=", "<svg><p>", "<nav>x<article>", "<div>x</p>"):
        began = time.process_time()
        list(pages.blocks(part * (1_000_000 // len(part))))
        assert time.process_time() - began < 20, part


def test_rare_elements_share_the_weight_of_their_kind(spark):
    rows = [(k, "u", f"<x-{k}>one two three four</x-{k}><article><p>five six seven</p></article><y-{k}>eight nine ten</y-{k}>") for k in range(30)]
    table = spark.createDataFrame(rows, "page_id int, url string, html string")
    weights = pages.learn_weights(table, most_classes=4)
    assert len(weights) == 6 and weights["word *"] < 0 and weights["*"] < 0
    assert {r.text for r in pages.extract_text(table, weights).collect()} == {"five six seven"}


def test_a_disguised_word_of_any_length_is_read_whole():
    letters = toxicity.Letters({"  g": 9, " gr": 9, "gro": 9, "rob": 9, "obn": 9, "bni": 9, "nik": 9, "ik ": 9})
    assert toxicity.restore("gr0-bn1k", letters) == "grobnik"
    assert toxicity.restore("gr0bn1k" * 20_000, letters) == "grobnik" * 20_000
    assert toxicity.restore("--", letters) == ""
