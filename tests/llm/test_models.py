"""Held-out accuracy of the trained models, and their answers to odd rows."""

import re
import tracemalloc
from html import unescape

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteoframe.llm import language, main_text, toxicity
from meteoframe.llm.html_blocks import page_blocks
from meteoframe.llm.sampling import held_out
from tests.llm.conftest import ODD_TEXTS


def test_languages_of_held_out_documents(table, documents):
    docs = table("documents", "sf0.1")
    models = language.learn_languages(docs)
    found = language.identify_languages(docs, models).join(docs.select("doc_id", "lang"), "doc_id").where(held_out())
    right, known, kept = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*"), F.count_if(~F.col("rejected"))).first()
    assert right / known > 0.99 and kept / known > 0.999
    odd = {r.doc_id: r for r in language.identify_languages(documents([*ODD_TEXTS, "xq zvkj wqxz qqj " * 20]), models).collect()}
    assert all(0 <= r.score <= 1 for r in odd.values())
    blank = [i for i, t in enumerate(ODD_TEXTS) if not any(c.isalpha() for c in t or "")]
    assert [i for i, r in odd.items() if r.lang_pred == "und"] == blank
    assert odd[len(ODD_TEXTS)].rejected and all(odd[i].rejected for i in blank)


# Made up for the test: letters in an order that no language has.
JUNK = "xq zvkj wqxz qqj " * 20


@pytest.mark.parametrize("size", [2, 12, 60])
def test_languages_with_few_texts_reject_junk(table, size):
    rows = table("documents").where("length(text) > 300").orderBy("doc_id").select("text", "lang").collect()
    texts = {g: [r.text for r in rows if r.lang == g] for g in ("de", "en", "es", "fr")}
    chosen = [(t, g) for g, own in texts.items() for t in own[:size]]
    models = language.fit_models([t for t, _ in chosen], [g for _, g in chosen])
    assert language.predict(models, [JUNK])[2].all()
    others = [t for own in texts.values() for t in own[size : size + 20]]
    assert language.predict(models, others)[2].mean() < 0.03


def test_one_mislabelled_text_leaves_rejection_on(table):
    rows = table("documents").where("lang = 'en' and length(text) > 300").orderBy("doc_id").limit(200).collect()
    texts = [r.text for r in rows]
    texts[99] = JUNK[::-1]
    assert language.predict(language.fit_models(texts, ["en"] * len(texts)), [JUNK])[2].all()


def test_languages_with_hardly_any_letters():
    assert language.fit_models(["", "12"], ["en", "de"]) is None
    models = language.fit_models(["a", "", "some words", "1 2", "b"], ["en", "en", "fr", "fr", "de"])
    assert len(language.predict(models, ["some", "", "a"])[0]) == 3


def test_language_without_training_texts(documents):
    docs = documents(["some text", None], langs=[None, None])
    models = language.learn_languages(docs)
    assert {r.lang_pred for r in language.identify_languages(docs, models).collect()} == {"und"}
    assert language.identify_languages(documents([]), models).count() == 0


def test_toxicity_of_held_out_documents(table, documents):
    docs, labels = table("documents", "sf0.1"), table("labels", "sf0.1")
    model = toxicity.learn_toxicity(docs, labels)
    found = toxicity.score_toxicity(docs, model).join(labels, "doc_id").where(held_out())
    right, known, false_alarms = found.agg(F.count_if(F.col("toxic") == F.col("predicted")), F.count("*"), F.count_if(F.expr("toxic = 0 and predicted = 1"))).first()
    assert right / known > 0.97 and false_alarms <= 3
    # Made up for the test: an insult that the labelled texts hold, hidden in several ways.
    hidden = ["the idiot of", "the i.d.i.o.t of", "the i d i o t of", "the IDIOOOT of", "the idiiot of", "the of and", "", None, "the id iot of"]
    scores = {r.doc_id: r for r in toxicity.score_toxicity(documents(hidden), model).collect()}
    assert [scores[i].predicted for i in range(9)] == [1, 1, 1, 1, 1, 0, 0, 0, 1]
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(documents(ODD_TEXTS), model).collect())


def test_toxic_phrase_of_harmless_words(table):
    rows = table("documents").where("length(text) between 300 and 1500").orderBy("doc_id").select("text").limit(400).collect()
    # Made up for the test: three words that count as toxic only one after the other.
    together = [f"{r.text} river window garden" for r in rows]
    apart = [f"river {r.text} garden {r.text[:50]} window" for r in rows]
    toxic = [i % 4 == 0 or i % 7 == 0 for i in range(300)]
    model = toxicity.fit_toxicity([a if y else b for a, b, y in zip(together, apart, toxic)], toxic)
    assert (model.probabilities(together[300:]) >= 0.5).mean() > 0.95
    assert (model.probabilities(apart[300:]) >= 0.5).mean() < 0.05


def test_few_toxic_labels_mark_no_clean_text(table):
    docs, labels = table("documents", "sf0.001"), table("labels", "sf0.001")
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).join(labels, "doc_id")
    assert scored.where("toxic = 0 and predicted = 1").count() <= 0.01 * labels.where("toxic = 0").count()
    model = toxicity.fit_toxicity(["one text", "another", "a third", "and more"], [True, False, False, False])
    assert model.probabilities(["anything", ""]).round(6).tolist() == [0.25, 0.25]


@pytest.mark.parametrize("label", [0, 1, None])
def test_toxicity_with_one_label_only(spark, documents, label):
    docs = documents(["some words", "other words", None])
    labels = spark.createDataFrame([(i, label) for i in range(3)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()
    assert len(scored) == 3 and all(0 <= r.score <= 1 for r in scored)


@pytest.fixture(scope="module")
def labeller(spark):
    from tests.llm.conftest import DATA_ROOT

    return main_text.learn_labeller(spark.read.parquet(str(DATA_ROOT / "sf0.01" / "pages.parquet")))


def article_text(html):
    inner = re.sub(r"</?b>", "", html[html.index("<article>") : html.index("</article>")])
    return "\n".join(t for t in (" ".join(unescape(p).split()) for p in re.split(r"<[^>]+>", inner)) if t)


def test_main_text_of_pages(table, labeller):
    pages = table("pages", "sf0.1")
    wanted = {r.page_id: article_text(r.html) for r in pages.collect()}
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages, labeller).collect()}
    assert sum(found[i] == t for i, t in wanted.items()) / len(wanted) > 0.995


def test_main_text_of_odd_pages(spark, labeller):
    body = "".join(f"<p>Sentence {i} of the story goes on for a while &amp; more.</p>" for i in range(6))
    # Made up for the test: pages with other layouts, broken markup and no text.
    pages = [
        f'<div class="cookie-notice">We use cookies</div><nav><a href="/">Home</a></nav><main>{body}</main><aside>More</aside>',
        f'<div class="content">{body}<div class="comments"><p>First!</p></div></div><footer>About</footer>',
        "", None, "<script>var a='<p>x</p>'</script>", "<p", "<!-- <p>no</p>",
    ]
    frame = spark.createDataFrame([(i, "u", h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(frame, labeller).collect()}
    story = "\n".join(f"Sentence {i} of the story goes on for a while & more." for i in range(6))
    assert [found[i] for i in range(5)] == [story, story, "", "", ""]
    assert len(found) == 7
    assert main_text.extract_main_text(frame.where("false"), labeller).count() == 0


def test_articles_in_tables_and_very_long_pages(labeller):
    story = [f"Paragraph {i} of an article that stands in a table." for i in range(8)]
    # Made up for the test: an old page whose layout is a table, and one with very many paragraphs.
    old = "<table><tr><td><ul><li><a href='/'>Home</a></li><li><a href='/b'>News</a></li></ul></td><td>" + "".join(f"<p>{s}</p>" for s in story) + "</td></tr></table>"
    assert main_text.main_texts(labeller, [old]) == ["\n".join(story)]
    long = "<article>" + "".join(f"<p>Line {i} here.</p>" for i in range(20_000)) + "</article>"
    tracemalloc.start()
    texts = main_text.main_texts(labeller, [old] * 63 + [long])
    assert tracemalloc.get_traced_memory()[1] < 500e6 and texts[-1].count("\n") == 19_999
    tracemalloc.stop()


def test_labels_equal_a_plain_network(labeller):
    """Every page labelled alone, block by block, with the textbook formulas."""
    pages = [page_blocks("<nav>Menu</nav><article>" + "<p>Some words stand here.</p>" * n + "</article><footer>End</footer>") for n in (1, 3, 9)]
    vectors, w, size = [main_text._vectors(b) for b in pages], labeller.weights, main_text.HIDDEN_SIZE
    sigmoid = lambda x: 1 / (1 + np.exp(-x))

    def run(page, name):
        output = cell = np.zeros(size)
        for block in page:
            gates = block @ w[name][:-1] + w[name][-1] + output @ w[f"{name}_state"]
            put, keep, show, new = np.split(gates, 4)
            cell = sigmoid(keep) * cell + sigmoid(put) * np.tanh(new)
            output = sigmoid(show) * np.tanh(cell)
            yield output

    for page, found in zip(vectors, labeller.label(vectors)):
        both = np.concatenate((list(run(page, "ahead")), list(run(page[::-1], "behind"))[::-1]), axis=1)
        assert np.allclose(found, sigmoid(both @ w["out"][:-1] + w["out"][-1]), atol=1e-4)


def test_blocks_follow_the_markup():
    blocks = page_blocks('<ul class="top-menu"><li>a <b>b</b>c&nbsp;<li><a href=x>link</a></ul>d<br>e<style>p{}</style><P>f &lt;g')
    assert [b.text for b in blocks] == ["a bc", "link", "d e", "f <g"]
    assert blocks[1].path == ("ul", "top", "menu", "li") and blocks[1].linked == 4
