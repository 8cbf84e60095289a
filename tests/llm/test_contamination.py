"""Contamination against brute force, with benchmark items that repeat."""

import random
import re

from fleetlens.llm import decontamination


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_equals_brute_force(spark):
    # Made-up answers: short ones repeat, as in real benchmarks.
    rng = random.Random(12)
    vocabulary = ["yes", "no", "B", "the", "río", "x1", "long", "word", "Ends"]
    text = lambda low, high: rng.choice([" ", "-", "\n"]).join(rng.choice(vocabulary) for _ in range(rng.randint(low, high)))
    items = [(f"q{i}", rng.choice(["yes", "No!", "the long", text(14, 30), text(3, 12), None, "..."])) for i in range(120)] + [("q1", "x1 x1")]
    docs = [(i, " ".join([text(0, 60), *rng.choices([t or "" for _, t in items], k=rng.randint(0, 2)), text(0, 9)])) for i in range(80)]
    docs += [(900, None), (901, ""), (902, "yes")]
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontamination.contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")).collect()}
    windows = {}
    for item, t in items:
        words = _words(t)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(item)
    for i, t in docs:
        words = _words(t)
        hit, ids = set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                for item in windows.get(tuple(words[at : at + size]), ()):
                    ids.add(item)
                    hit |= set(range(at, at + size))
        assert found[i] == (len(words), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(words)), i


def test_many_equal_items_are_searched_once(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "'yes and more words' as text")
    items = spark.range(2000).selectExpr("cast(id as string) as item_id", "'Yes' as text")
    found = decontamination.contamination(docs, items)
    assert found.filter("n_hit = 1 and size(items) = 2000").count() == 3000
    assert decontamination.contamination(docs, items.limit(0)).filter("n_hit = 0 and not contaminated").count() == 3000
