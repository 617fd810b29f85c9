"""Scores, rules, page text, archives and personal data on small made-up rows."""

import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricelens.llm import html_text, language_model, personal_data, quality_classifier, quality_rules, warc
from pricelens.llm.words import WordIds, lower_words

ODD = [(None, None, "en"), (1, "", None), (2, " \n", "en"), (3, "Word", "xx"), (3, "Word", "xx"), (4, "ab " * 20_000, "en")]
SCHEMA = "doc_id long, text string, lang string, doc string, score int"


def documents(spark, rows):
    return spark.createDataFrame([(*r, "d", 1) for r in rows], SCHEMA)


def texts(count, seed=2):
    pick = random.Random(seed)
    words = ["".join(pick.choices("aeioulnrst", k=pick.randrange(2, 8))) for _ in range(200)]
    good = [(10 + i, " ".join(pick.choices(words, k=80)), "en") for i in range(count)]
    return good, [(9000 + i, " ".join(w.upper() + "!!" for w in pick.choices(words, k=80)), "en") for i in range(count // 4)]


def test_classifier_on_held_out_texts(spark):
    good, bad = texts(160)
    docs = documents(spark, good + bad + ODD)
    labels = spark.createDataFrame([(i, int(i < 9000)) for i, _, _ in good[::2] + bad[::2]] + [(None, 1), (5, None)], "doc_id long, quality int")
    scores = {r.doc.doc_id: r.score for r in quality_classifier.score(docs, quality_classifier.fit(docs, labels)).collect()}
    right = [(scores[i] >= 0.7) == (i < 9000) for i, _, _ in good[1::2] + bad[1::2]]
    assert np.mean(right) > 0.95 and all(0 <= s <= 1 for s in scores.values())
    assert quality_classifier.score(docs, quality_classifier.fit(docs, labels.limit(0))).filter("score = 0.5").count() == docs.count()


def test_language_model(spark):
    rows = texts(60)[0] + ODD
    model = quality_rules.read_vocabulary()
    found = language_model.score_texts(documents(spark, rows), F.expr("doc_id is null or doc_id not between 10 and 19"), model).collect()
    counts = Counter(w for _, t, _ in rows[10:] for w in lower_words((t or "").encode()) + ["end"])
    total, distinct = sum(counts.values()), len(counts)
    want = [(i, len(tokens), sum(w in counts for w in tokens), total, round(float(sum(
        np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)), 3))
        for i, t, _ in rows for tokens in [lower_words((t or "").encode()) + ["end"]]]
    got = [(r.doc.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str) and all(r.score < 0 for r in found)


def test_training_covers_whole_texts(monkeypatch):
    seen = []
    monkeypatch.setattr(language_model, "gradients", lambda w, inputs, targets: seen.append(targets) or {})
    vocabulary = language_model.Vocabulary(np.arange(60.0, 0, -1))
    texts = [np.arange(1000) % 60, np.array([59]), np.arange(77) % 50]
    language_model.train_part(language_model.first_weights(), vocabulary, texts, 0.1, 0)
    found = np.concatenate([t.ravel() for t in seen])
    assert sorted(found[found >= 0]) == sorted(np.concatenate(texts))


def test_tokenized_texts_are_small(spark):
    rows = [(i, " ".join(f"{i}x{j}" for j in range(500)), "en") for i in range(40)]
    found = language_model._tokenized(documents(spark, rows), F.lit(True), "text", quality_rules.read_vocabulary(), ["doc_id"])

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    pieces = quality_rules.Pieces(quality_rules.read_vocabulary())
    subwords = sum(len(pieces.of(own)) + 1 for own in pieces.numbers([text.encode().split() for _, text, _ in rows]))
    held = found.select("part").mapInArrow(sizes, "size long").agg(F.sum("size")).first()[0]
    assert 2 * subwords <= held < 2.1 * subwords


def test_language_model_takes_few_texts_at_once(spark, monkeypatch):
    name, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before, stored = spark.conf.get(name), language_model.stored
    monkeypatch.setattr(language_model, "stored", lambda df, to: seen.append(int(spark.conf.get(name))) or stored(df, to))
    language_model.score_texts(documents(spark, ODD), F.lit(True), quality_rules.read_vocabulary())
    assert len(seen) == 3 and max(seen) <= language_model.COUNTED_AT_ONCE and spark.conf.get(name) == before


def test_gradients_follow_the_loss():
    pick = np.random.default_rng(4)
    w = {k: v.astype(float) + pick.normal(0, 0.1, v.shape) for k, v in language_model.first_weights().items()}
    inputs, targets = pick.integers(0, 50, (3, language_model.CONTEXT)), pick.integers(-1, language_model.CLASSES, (3, language_model.STRIDE))

    def loss(w):
        scores = language_model.forward(w, inputs)[0]
        logs = scores - np.log(np.exp(scores).sum(-1, keepdims=True))
        return -np.take_along_axis(logs, targets[..., None], -1)[..., 0][targets >= 0].mean()

    for name, found in language_model.gradients(w, inputs, targets).items():
        way = pick.normal(size=found.shape)
        ahead, behind = (loss(w | {name: w[name] + step * way}) for step in (1e-4, -1e-4))
        assert (found * way).sum() == pytest.approx((ahead - behind) / 2e-4, rel=1e-3, abs=1e-5)


def test_subword_probabilities_sum_to_one():
    counts = np.random.default_rng(1).integers(0, 50, 5001)
    vocabulary, weights = language_model.Vocabulary(counts), language_model.first_weights()
    before = np.array([7, 8, 9])
    each = [np.append(before, i) for i in range(len(counts))] + [before]
    logs = language_model.text_log_probability(each, vocabulary, weights)
    assert (10 ** (logs[:-1] - logs[-1])).sum() == pytest.approx(1, abs=1e-3)


def test_rules(spark):
    assert quality_rules.plain_counts(*(lambda t: (t, WordIds().of(t.split())))("é a b c d e\nx | #\né a b c d e\n \n".encode())) == (15, 15, 2, 1, 12)
    good, pick = texts(200)[0], random.Random(6)
    # Noise made up for this test: characters that no vocabulary has.
    bad = [(9000 + i, " ".join(chr(pick.randrange(0x2A00, 0x2AFF)) * 2 for _ in range(80)), "en") for i in range(5)]
    judged = {r.doc.doc_id: r for r in quality_rules.judge(documents(spark, good + bad + ODD), quality_rules.read_vocabulary()).collect()}
    assert np.mean([judged[i].kept for i, _, _ in good]) > 0.98
    assert not any(judged[i].kept for i in (None, 1, 2, 3, 4, bad[0][0]))


def test_rules_reject_noise_of_any_length_and_language(spark):
    good, pick = texts(200)[0], random.Random(8)
    # Noise made up for this test: characters that no vocabulary has.
    noise = [(9000 + i, " ".join(chr(pick.randrange(0x2A00, 0x2AFF)) * 2 for _ in range(count)), lang)
             for i, (count, lang) in enumerate([(12, "en"), (80, "xx"), (3000, "en"), (80, None)])]
    docs = documents(spark, good + noise).selectExpr("*", "1 as _lang", "2 as length", "3 as n_words", "4 as usual")
    judged = {r.doc.doc_id: r for r in quality_rules.judge(docs, quality_rules.read_vocabulary()).collect()}
    assert not any(judged[i].kept for i, _, _ in noise) and not any(judged[i].base_failed for i, _, _ in noise)
    assert np.mean([judged[i].kept for i, _, _ in good]) > 0.98
    assert set(judged[9000].doc.asDict()) == set(docs.columns)


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class="ad">Buy now, it is cheap</div>
<article><h1>A &amp; B</h1><p>First <b>bo</b>ld
 text that goes on for a while<br>and more<p>Second paragraph, with <a href=x>a link</a>.<ul><li>One<li>Two</ul></article>
<div id="comments">Nice article, thank you for writing it, I liked it very much indeed</div><footer>(c)</footer><script>var a="</p>"</script></body></html>"""


ARTICLE = "<p>The first paragraph of the text, which is long enough.</p><p>The second one is a little shorter.</p><p>And a third.</p>"
ARTICLE_TEXT = "The first paragraph of the text, which is long enough. The second one is a little shorter. And a third."


@pytest.mark.parametrize("page, text", [
    *[(f'<body><nav>Home</nav><div class="{name}"><h1>Title</h1>{ARTICLE}</div><footer>(c)</footer></body>', "Title " + ARTICLE_TEXT)
      for name in ("page-with-sidebar", "container sidebar-right", "post-header", "market-share")],
    (f"<body><article><h1>Title</h1><section>{ARTICLE}{ARTICLE}</section><section><h2>More</h2><p>Short end.</p></section></article></body>",
     f"Title {ARTICLE_TEXT} {ARTICLE_TEXT} More Short end."),
    (f"<body><div><h1>Title</h1><div>{ARTICLE}{ARTICLE}</div><div><p>Short end.</p></div></div></body>", f"Title {ARTICLE_TEXT} {ARTICLE_TEXT} Short end."),
    (f"<body><p title=it's>Before it's over</p>{ARTICLE}</body>", "Before it's over " + ARTICLE_TEXT),
    (f'<body><form action="/"><h1>Title</h1>{ARTICLE}</form></body>', "Title " + ARTICLE_TEXT),
    (f"<body><article><p>A short text.</p></article><div class=comments>{ARTICLE}</div><div class=footer>Imprint</div></body>", "A short text."),
])
def test_articles_are_kept_whole(page, text):
    assert html_text.main_text(page) == text


def test_long_stretches_take_linear_time():
    start = time.monotonic()
    # Made-up text without white space, as some languages are written.
    text = "文" * 1_000_000 + " +62 812-3456-7890 " + "ab" * 500_000 + "1"
    graph = personal_data.Graph(text, personal_data.pattern_spans(text))
    assert graph.places[-1] == (len(text) - 1_000_001, len(text)) and graph.labels[:3] == [4, 4, 0]
    assert time.monotonic() - start < 10


def test_nested_pages_take_linear_time():
    start = time.monotonic()
    assert html_text.main_text("<div class=x>" * 40_000 + "deep</b></section>" * 40_000).startswith("deepdeep")
    assert time.monotonic() - start < 5


def test_page_text(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "plain &lt;text&gt;"), (5, "<p>" * 3000 + "deep")], "page_id long, html string")
    found = {r.doc.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert found == {1: "A & B First bold text that goes on for a while and more Second paragraph, with a link. One Two",
                     2: "", 3: "", 4: "plain <text>", 5: "deep"}


def test_archives_round_trip(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n" * 9000
    pages = [(1, "u 1", long), (2, None, long), (3, "u", None), (4, "u", ""), (5, "u", "x"), (5, "u", "x"), (None, "u", "y")]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = warc.read_archives(spark, path).collect()
    got = [(r.page_id, r.type, r.refers_to, r.payload_bytes, None if r.payload is None else bytes(r.payload).decode()) for r in found]
    size = len(long.encode())
    assert sorted(got, key=str) == sorted([("1", "revisit", "2", size, None), ("2", "response", None, size, long), ("3", "revisit", "4", 0, None),
                                           ("4", "response", None, 0, ""), *[("5", "response", None, 1, "x")] * 2,
                                           (None, "response", None, 1, "y")], key=str)
    assert {r.problem for r in found} == {None}


def test_broken_archives(spark, tmp_path):
    records = warc.page_records(1, "u", b"z" * 100, None, "n", segment_bytes=60)
    assert len(records) > 2
    (tmp_path / "a.warc").write_bytes(b"\r\n\r\n".join(records[:1] + records[2:]) + b"\r\n\r\n")
    assert [(r.page_id, r.payload, r.problem) for r in warc.read_archives(spark, str(tmp_path)).collect()] == [("1", None, "segments")]


def test_personal_data(spark):
    # Addresses and numbers made up for this test.
    text = "é ann.b@mail.example.org, 10.0.0.256 10.0.0.25 +1 (017) 555-7713 or 4111 1111 1111 1111. @x.y a@b"
    rows = [(i, text, "en") for i in range(50)] + [(60, text + "\nCall (017) 555-7713", "en"), *ODD]
    found = {r.doc.doc_id: r for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
    assert [(text[s["start"] : s["end"]], s["kind"]) for s in found[10].patterns] == [
        ("ann.b@mail.example.org", "email"), ("10.0.0.25", "ip"), ("+1 (017) 555-7713", "phone"), ("4111 1111 1111 1111", "card")]
    assert all(set(map(tuple, r.patterns)) <= set(map(tuple, r.spans)) for r in found.values())
    assert not any(found[i].spans for i in (None, 1, 2, 3, 4))


@pytest.mark.parametrize("others", [10, 5000])
def test_repeats_without_prefix_are_found_in_any_table(spark, others):
    # Numbers made up for this test.
    text = "Call +6281234567890 today. The number 081234567890 is the same one, 089900112233 is not"
    rows = [(i, f"Call +62812{i:08d} now, again +62812{i:08d}", "en") for i in range(30)]
    rows += [(100 + i, f"Order 0877{i:08d} was sent", "en") for i in range(others)] + [(9999, text, "en")]
    found = {r.doc.doc_id: r.spans for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
    assert [text[s["start"] : s["end"]] for s in found[9999]] == ["+6281234567890", "081234567890"]
    assert not any(found[100 + i] for i in range(others))
