"""Corpus operators against brute force, on small documents made up for these tests, odd rows among them."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from omoplift.llm import (fingerprints, line_dedup, near_duplicates, quality, secret_scan, source_mixing, subword_codec,
                          text_scoring, vector_forest)
from omoplift.llm.cuckoo import CuckooFilter
from omoplift.llm.example_pages import example_pages
from omoplift.llm.main_text import extract_main_text, train
from omoplift.llm.order_minhash import aligned_similarity, labelled_shingles
from omoplift.llm.page_blocks import page_blocks

SCHEMA = "doc_id long, text string, lang string, source string, k1 string, size int"


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(words))


ODD = [None, "", " ", "\n\n", "  two  spaces ▁ marks\t\r\nx ", "É A　b 😀\x00", "word " * 3000, "x" * 300_000]


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    copies = [re.sub(r"\b\w+\b", "changed", base, count=1), base + " and more", base]
    texts = ODD + [base, *copies] + [f"Shared Line \n{prose(i, 60)}" for i in range(10, 24)]
    rows = [(i, t, "en" if i % 3 else None, "big" if i % 2 else f"s{i % 5}", "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], (None, "no id", None, None, None, None)], SCHEMA)


def as_pairs(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_a_large_batch_is_encoded_in_parts_to_bound_memory():
    texts = pa.array(["", None, *(f"some words {i} " * 90 for i in range(6000))])
    parts = list(subword_codec._parts(texts))
    assert len(parts) >= 5 and max(part.nbytes for part in parts) < 2 * subword_codec.PART_BYTES
    assert pa.concat_arrays(parts).equals(texts)
    assert [len(part) for part in subword_codec._parts(texts[:0])] == [0]
    table = subword_codec.MarkedWordTable(subword_codec.read_model())
    assert pa.concat_arrays([table.encode(part) for part in parts]).equals(table.encode(texts))
    assert len(table.encode(texts[:0])) == 0


def test_subwords_equal_the_library(docs):
    model = subword_codec.read_model()
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    out = subword_codec.decode(subword_codec.encode(docs, model), model).collect()
    assert len(out) == docs.count()
    for row in out:
        assert row["token_ids"] == sp.encode(row["text"] or "")
        assert row["decoded"] == sp.decode(row["token_ids"])


def test_ids_and_decoded_texts_come_from_one_python_process(docs):
    model = subword_codec.read_model()
    once = subword_codec.encode(docs, model, decoded_col="decoded")
    twice = subword_codec.decode(subword_codec.encode(docs, model), model)
    columns = ("doc_id", F.array_join(F.col("token_ids").cast("array<string>"), ","), "decoded")
    assert as_pairs(once, *columns) == as_pairs(twice, *columns)
    used = once.select("doc_id", "token_ids", F.size("token_ids"), F.col("decoded") == F.col("text"))
    assert used._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_line_dedup_drops_lines_of_ten_documents_only(docs):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    rows = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    held = Counter(k for _, text in set(rows) for k in {key(x) for x in text.split("\n")} if k)
    want = Counter((i, "\n".join(x for x in t.split("\n") if not key(x) or held[key(x)] < 10)) for i, t in rows)
    out = line_dedup.drop_repeated_lines(docs)
    assert as_pairs(out, "doc_id", "text") == want
    assert set(docs.columns) <= set(out.columns)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_line_index_forgets_deleted_documents(docs):
    lines = line_dedup.keyed_lines(docs).checkpoint()
    later = line_dedup.keyed_lines(docs.filter("doc_id > 20")).checkpoint()
    earlier = line_dedup.keyed_lines(docs.filter("doc_id <= 20 or doc_id is null")).checkpoint()
    before = line_dedup.LineIndex.of(earlier)
    both = before.insert(later)
    assert before.repeated(lines).count() == 0 and both.repeated(lines).count() == 14
    after = both.delete(later)
    assert as_pairs(after.counts, "h1", "h2", "documents") == as_pairs(before.counts, "h1", "h2", "documents")
    assert after.repeated(lines).count() == 0


def test_cuckoo_filter_never_denies_members():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, (2, 5000))
    made = CuckooFilter.from_bytes(CuckooFilter.holding(*keys).to_bytes())
    assert made.may_hold(*keys).all()
    made.delete(*keys[:, :2500])
    assert made.may_hold(*keys[:, 2500:]).all() and made.may_hold(*keys[:, :2500]).mean() < 0.01


def test_near_duplicates_join_edited_copies_and_no_others(docs):
    out = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert {i for i, c in out.items() if c == 8} == {8, 9, 10, 11}
    assert all(out[i] == i for i in range(12, 26)) and out[0] == out[1] == 0
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(as_pairs(kept.filter("doc_id is not null"), "doc_id")) == [(i,) for i in sorted(set(out.values()) - {None})]
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_mixing_reaches_target_shares(spark):
    rows = [(i, "x" * 10, "en", "big" if i % 4 else "small", "", 0) for i in range(8000)]
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0)], "source string, weight double")
    mixed = source_mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), weights)
    share = dict(mixed.groupBy("source").count().collect())
    assert abs(share["small"] - 6000) < 300 and abs(share["big"] - 2000) < 200
    assert as_pairs(mixed, "doc_id", "copy") == as_pairs(source_mixing.mix_sources(
        spark.createDataFrame(rows, SCHEMA).repartition(3), weights), "doc_id", "copy")


def test_mixing_takes_odd_and_no_rows(docs):
    assert source_mixing.mix_sources(docs).columns == [*docs.columns, "copy"]
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


def test_secrets_are_found_in_place_and_blobs_scanned_once(spark):
    # Made-up credentials.
    text = "é token = abcdefgh1 and password=token:abcdefghi AKIA" + "A1" * 10 + " " + "0af" * 9 + " secret: abc"
    docs = spark.createDataFrame([(1, text), (2, text), (3, None)], "doc_id long, text string")
    ledger = secret_scan.scan(docs, secret_scan.empty_ledger(spark))
    assert ledger.scanned.count() == 2 * len(secret_scan.RULES)
    again = secret_scan.scan(docs, ledger)
    assert again.scanned.count() == ledger.scanned.count() and again.findings.count() == ledger.findings.count()
    found = {r["doc_id"]: [(s["kind"], text[s["start"]:s["end"]]) for s in r["secrets"]]
             for r in secret_scan.findings_by_document(docs, ledger).collect()}
    assert found[1] == found[2] == [("assign", "token = abcdefgh1"), ("access", "AKIA" + "A1" * 10), ("hex", "0af" * 9)]
    assert found[3] == []


def test_fingerprints_add_up_in_any_order():
    one, two = prose(1, 80), prose(2, 80)
    f = fingerprints.fingerprint
    assert np.array_equal(f(one + "\n" + two), f(two + "\n" + one))
    assert np.array_equal(fingerprints.add(f(one), f(two)), f(one + "\n" + two))
    assert np.array_equal(fingerprints.remove(f(one + "\n" + two), f(two)), f(one))
    assert fingerprints.likeness(f(one), f(one + "\n" + two)) > 0.3 > 0.15 > fingerprints.likeness(f(one), f(two))
    assert np.array_equal(f(None), f("")) and fingerprints.likeness(f(""), f("")) == 1.0
    assert fingerprints.likeness(f("word " * 32_000), f("word " * 33_000)) > 0.9


def words_of(text: str | None) -> list[str]:
    """Lower-case words and one end mark."""
    return re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


class PlainModel:
    """The smoothed n-gram model word by word, with Python's own counters."""

    def __init__(self, texts: list, order: int, backoff: float):
        self.order, self.backoff = order, backoff
        self.counts = Counter(gram[first:] for t in texts for gram in self.grams(t) for first in range(order))
        self.contexts = Counter(gram[first:-1] for t in texts for gram in self.grams(t) for first in range(order))
        self.words = [gram[0] for gram in self.counts if len(gram) == 1]

    def grams(self, text) -> list[tuple]:
        padded = ["<s>"] * (self.order - 1) + words_of(text)
        return [tuple(padded[i:i + self.order]) for i in range(len(padded) - self.order + 1)]

    def chance(self, gram: tuple) -> float:
        if len(gram) == 1:
            once, twice = (sum(self.counts[w,] == n for w in self.words) for n in (1, 2))
            discount = once / (once + 2 * twice) if once and twice else 0.5
            total = self.contexts[()]
            return (self.counts[gram] - discount) / total if self.counts[gram] else discount * len(self.words) / total
        return (self.counts[gram] + self.backoff * self.chance(gram[1:])) / (self.contexts[gram[:-1]] + self.backoff)

    def score(self, text) -> float:
        return sum(math.log10(self.chance(gram)) for gram in self.grams(text))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_plain_model_whose_chances_add_up_to_one(spark, order):
    texts = [None, "", "a b", "A c\ta b", "a c a", "b b b a", "c a b unseen", "a", "unseen words", "a c a"]
    trained = [t for i, t in enumerate(texts) if i % 4]
    model = PlainModel(trained, order, 2.0)
    for context in [("<s>",) * 2, ("a", "c"), ("unseen", "b")]:
        after = [context[len(context) - order + 1:] + (word,) for word in [*model.words, "never seen"]]
        assert sum(map(model.chance, after)) == pytest.approx(1)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r["doc_id"]: r for r in text_scoring.score_texts(table, F.col("doc_id") % 4 != 0, order, 2.0).collect()}
    seen = Counter(w for t in trained for w in words_of(t))
    base = seen.total() + 0.1 * (len(seen) + 1)
    for i, text in enumerate(texts):
        words = words_of(text)
        assert (out[i]["n_tokens"], out[i]["n_known"]) == (len(words), sum(seen[w] > 0 for w in words))
        assert out[i]["base_score"] == pytest.approx(sum(math.log10((seen[w] + 0.1) / base) for w in words))
        assert out[i]["score"] == pytest.approx(model.score(text))
        assert out[i]["held_out"] == (i % 4 == 0) and out[i]["train_tokens"] == seen.total()


def test_scores_count_exactly_on_odd_documents(docs):
    out = text_scoring.score_texts(docs, F.col("doc_id") > 5).collect()
    rows = docs.collect()
    seen = Counter(w for r in rows if (r["doc_id"] or 0) > 5 for w in words_of(r["text"]))
    want = Counter((r["doc_id"], len(words_of(r["text"])), sum(seen[w] > 0 for w in words_of(r["text"])), sum(seen.values()))
                   for r in rows)
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"]) for r in out) == want
    assert text_scoring.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_forest_finds_most_true_neighbours(spark):
    points = np.random.default_rng(5).standard_normal((1500, 16))
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (None, [1.0] * 16)]
    df = spark.createDataFrame([*((i, p.tolist()) for i, p in enumerate(points)), *odd], "vec_id long, embedding array<double>")
    out = vector_forest.nearest_vectors(df, F.col("vec_id") % 100 == 0).collect()
    found = Counter((r["query_id"], r["vec_id"]) for r in out)
    scores = points[::100] @ points.T
    scores[np.arange(15), np.arange(0, 1500, 100)] = -np.inf
    true = Counter((100 * q, int(v)) for q, row in enumerate(scores) for v in np.argsort(-row)[:20])
    assert len(out) == 300 and (found & true).total() >= 270
    assert vector_forest.nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_quality_learns_from_labels_and_keeps_every_row(spark, docs):
    good = [(i, prose(i, 80) + ".", "en", "s", "", 0) for i in range(200)]
    bad = [(i, prose(i, 80).upper().replace(" ", "!! "), "en", "s", "", 0) for i in range(200, 300)]
    table = spark.createDataFrame(good + bad, SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 300, 2)], "doc_id long, quality int")
    model = quality.fit_text_model(table, labels, F.col("quality") == 1)
    out = quality.classify(table, model).filter("doc_id % 2 = 1").collect()
    assert sum(r["accepted"] == (r["doc_id"] < 200) for r in out) >= 0.97 * len(out)
    assert quality.classify(docs, model).filter("accepted is not null").count() == docs.count()
    unlabelled = quality.fit_text_model(table, labels.limit(0), F.col("quality") == 1)
    assert quality.classify(table.limit(0), unlabelled).count() == 0


@pytest.mark.parametrize("labelled", [600, 1500, 3000])
def test_quality_finds_held_out_toxic_texts_of_each_language(spark, labelled):
    """Made-up texts: toxic ones hold one of ten words in one language, and words of one beginning in the others."""
    r = random.Random(labelled)
    spoken = {"a": "abcdefgh", "b": "ijklmnop", "c": "qrstuvwx"}
    ending = lambda letters: "".join(r.choices(letters, k=r.randint(3, 6)))

    def text(lang: str, toxic: bool) -> str:
        words = [ending(spoken[lang]) for _ in range(r.randint(60, 200))]
        for _ in range(len(words) // 30 if toxic else r.random() < 0.1 and lang != "a"):
            words[r.randrange(len(words))] = f"insult{r.randrange(10)}" if lang == "a" else f"{lang}zzzz{ending(spoken[lang])}"
        return " ".join(words)

    rows = [(i, text("aaabc"[i % 5], i % 7 == 0), i % 7 != 0) for i in range(labelled)]
    table = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    model = quality.fit_text_model(table.drop("good"), table.drop("text"), F.col("good"))
    for lang in spoken:
        assert np.mean(model.log_odds([text(lang, True) for _ in range(200)]) < 0) >= 0.85
        assert np.mean(model.log_odds([text(lang, False) for _ in range(200)]) > 0) >= 0.97


def test_a_fit_takes_little_more_memory_than_its_sample():
    r = np.random.default_rng(5)
    slots = [np.unique(r.integers(0, 100_000, 600)) for _ in range(6000)]
    values = [np.ones(len(s)) for s in slots]
    tracemalloc.start()
    quality.TextModel.fit(r.random((len(slots), 14)), slots, values, np.arange(len(slots)) % 3 > 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * sum(s.nbytes + v.nbytes for s, v in zip(slots, values, strict=True))


def test_main_text_of_held_out_and_broken_pages(spark):
    model = train(example_pages(300))
    pages = [page_blocks(p) for p in example_pages(80, seed=9)]
    blocks = [(b.main or False, label) for page in pages for b, label in zip(page, model.label(page), strict=True)]
    assert sum(a == b for a, b in blocks) >= 0.97 * len(blocks)
    page = ("<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three<p>Four<script>'</p>'</script>"
            "<div class=comments><p>Nice text, thank you.</p></div></article><footer>&copy; me")
    pages = spark.createDataFrame([(1, page), (2, None), (3, "<p"), (4, "<div class='>")], "page_id long, html string")
    out = {r["page_id"]: r["text"] for r in extract_main_text(pages, model).collect()}
    assert out[1] == "A & B One two three Four" and out[2] == ""


def test_no_link_is_lost_among_copies_near_the_threshold(spark):
    """Copies with one or two changed words each, around 0.8 similar: classes equal those of comparing all pairs."""
    r, base, texts = random.Random(4), prose(3, 64).split(), []
    for _ in range(150):
        words = list(base)
        for at in r.sample(range(5, 59), 2):
            words[at] = r.choice(["one", "two", "three"])
        texts.append(" ".join(words))
    shingles = [labelled_shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if label[i] != label[j] and aligned_similarity(shingles[i], shingles[j], 0.8):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {row["doc_id"]: row["class_id"] for row in near_duplicates.near_duplicate_classes(df).collect()}
    assert 1 < len(set(label)) < len(texts)
    assert out == dict(enumerate(label))


def test_linked_texts_leave_their_buckets(spark, monkeypatch):
    """A group of copies with one changed word each, and texts that have half of it in common with them."""
    base, written = prose(5, 200).split(), []
    texts = [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in range(10, 190, 6)]
    texts += [" ".join(base[:120]) + " " + prose(i, 80) for i in range(600, 610)]
    put = near_duplicates.WorkTables.put

    def noted(work, name, rows):
        written.append((name, out := put(work, name, rows)))
        if "popularity" in out.columns and any(n == "labels" for n, _ in written):
            linked = [t for n, t in written if n == "labels"][-1]
            assert out.join(linked, "node", "left_semi").isEmpty()
        return out

    monkeypatch.setattr(near_duplicates.WorkTables, "put", noted)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicates.near_duplicate_classes(df).select("class_id").distinct().count() == 11
    assert any(n == "labels" for n, _ in written)


def test_deeply_nested_pages_take_no_more_than_their_length():
    blocks = page_blocks("<div class=x>a</p>" * 100_000 + "<ul><li>b<li>c</ul>")
    assert len(blocks) == 100_002 and len(train(example_pages(50)).label(blocks)) == len(blocks)
    assert [b.around.tag for b in blocks[-2:]] == ["li", "li"] and blocks[-1].around.outer.tag == "ul"


# Made-up pages in layouts of their own, with their main text.
OTHER_LAYOUTS = [
    ("""<body><table><tr><td class="nav"><a href=1>Start</a><br><a href=2>Archive</a></td><td class="story-text">
    <h1>Bridge opens</h1><p>The new bridge over the river opened on Monday after two years of work.</p>
    <dl><dt>Length</dt><dd>It spans four hundred metres from bank to bank.</dd></dl></td></tr></table>
    <div id="footer">Copyright 2020</div></body>""",
     "Bridge opens The new bridge over the river opened on Monday after two years of work. Length It spans four hundred "
     "metres from bank to bank."),
    ("""<body><header><h2>The Daily</h2><form><input name=q></form></header><main><article>
    <h1>On keeping bees</h1><section><section><p>Bees need water, <em>shade</em> and quiet in summer.</p></section>
    <blockquote>Never open the hive in the rain.</blockquote></section></article></main>
    <aside><h3>Read next</h3><ul><li><a href=3>On keeping goats</a></ul></aside></body>""",
     "On keeping bees Bees need water, shade and quiet in summer. Never open the hive in the rain."),
]


def test_main_text_in_layouts_unlike_the_examples(spark):
    pages = spark.createDataFrame([(i, page) for i, (page, _) in enumerate(OTHER_LAYOUTS)], "page_id long, html string")
    out = {r["page_id"]: r["text"] for r in extract_main_text(pages, train(example_pages())).collect()}
    assert out == {i: text for i, (_, text) in enumerate(OTHER_LAYOUTS)}
