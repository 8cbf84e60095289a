"""Corpus operators on small made-up rows, against brute force or exact round trips."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import chat, decontamination, language, mixing, near_duplicates, personal_data, repeated_spans, suffix_groups, top_k, toxicity, warc

ODD = [None, "", "   ", "one", "a\x00b", "é" * 70, "word " * 30_000]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = [a + b for a in "tin mar sol pek dru vam".split() for b in "ta lo ri ne shu".split()]
    made = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(20, 90))) for _ in range(40)]
    for base in made[:12]:
        words = base.split()
        for _ in range(2):
            words[rng.randrange(len(words))] = "changed"
        made += [" ".join(words), base]
    return made + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, 1.5, True) for i, t in enumerate(texts)]
    # Columns that operators add themselves are there already.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, kept boolean")


def test_suffix_order():
    rng = random.Random(3)
    for _ in range(150):
        strings = [bytes(rng.choice(b"ab\x00") for _ in range(rng.randint(0, 14))) for _ in range(rng.randint(0, 6))]
        order, starts = suffix_groups.suffix_array(strings)
        joined = b"".join(strings)
        ends = [s + len(x) for s, x in zip(starts, strings) for _ in x]
        suffixes = [joined[i : ends[i]] for i in order]
        assert sorted(order) == list(range(len(joined))) and suffixes == sorted(suffixes)


def test_repeated_spans(docs, texts):
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if seen.setdefault(data[p : p + 50], i) < i:
                gone[p : p + 50] = b"\x01" * 50
        expected[i] = (len(data), sum(gone), len(re.findall(b"\x01+", gone)), bytes(c for c, g in zip(data, gone) if not g))
    rows = repeated_spans.remove_repeated_spans(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == expected
    assert repeated_spans.remove_repeated_spans(docs.limit(0)).count() == 0


def test_near_duplicates(docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in range(a):
                if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), c, i == c) for i, c in component.items()}


def test_contamination(spark, docs, texts):
    items = [(1, " ".join(texts[3].split()[2:17]).upper()), (2, "one"), (3, None), (None, "changed"), (4, "nothing like it at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination(docs, benchmark).collect()}
    assert found[3].n_hit == 15 and found[3]["items"] == ["1"] and found[3].contaminated
    assert found[texts.index("one")]["items"] == ["2"]
    assert found[0].n_hit == 0 and not found[0].contaminated and found[texts.index(None)].n_words == 0


def test_personal_data(spark):
    rows = [(i, f"intro{i} alpha{i} Zorblax wrote from kim@host.org on item{i}") for i in range(6)]
    rows += [(10 + i, f"others wrote from item{i} alpha{i}") for i in range(300)] + [(900, "we saw Zorblax, 4111 1111 1111 1111 and é 1.2.3.400 +1 (545) 555-9193"), (901, None)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r.doc_id: r for r in found.select("doc_id", personal_data.span_list(F.col("spans")).alias("s"), personal_data.redact(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert spans[900].s == "term:7:14,card:16:35,phone:52:69"
    assert spans[900].t == "we saw [TERM], [CARD] and é 1.2.3.400 [PHONE]"
    assert spans[10].s == "" and spans[901].s == ""


def test_addresses_of_a_copied_directory(spark):
    # Made-up names: each address of the directory stands beside its owner in all its copies.
    directory = " ".join(f"Owner{i} o{i}@host.org" for i in range(1500))
    rows = [(i, f"{directory} copy{i}", i, "x") for i in range(4)] + [(10 + i, f"text {i}", i, "x") for i in range(400)] + [(900, "met Owner7 there", 5, "x")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, row_key int, _row string"))
    result = {r.doc_id: r for r in found.select("doc_id", "row_key", "_row", F.size("base").alias("n"), personal_data.span_list(F.col("spans")).alias("s")).collect()}
    assert result[0].n == 1500 and result[900].s == "term:4:10" and (result[900].row_key, result[900]._row) == (5, "x") and result[11].s == ""


def test_short_and_distant_terms_give_values_away(spark):
    # Made-up letters: the name stands at the top, the address at the end.
    body = lambda i: " ".join(f"word{(i * 7 + k) % 50}" for k in range(40))
    rows = [(i, f"Dear Kim, {body(i)} to kim.l@host.org") for i in range(5)] + [(10 + i, f"Dear all, {body(i)} to you") for i in range(300)]
    rows += [(900, "Kim was here")] + [(1000 + i, "copied Lee lee@host.org") for i in range(9)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r.doc_id: r.s for r in found.select("doc_id", personal_data.span_list(F.col("spans")).alias("s")).collect()}
    assert spans[900] == "term:0:3" and spans[0].startswith("term:5:8,email:") and spans[10] == ""
    assert spans[1000] == "email:11:23"


def test_mixing(spark, docs):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets["a"] == 30 and targets["b"] == pytest.approx(1980 * 2 / 3) and targets["c"] == pytest.approx(1980 / 3) and targets[None] == 0
    mixed = mixing.mix_sources(docs)
    assert mixed.count() == docs.count() and mixed.filter("copies > 3 or copies < 0").count() == 0
    assert sorted(mixed.select("doc_id", "copies").collect()) == sorted(mixing.mix_sources(docs.repartition(5)).select("doc_id", "copies").collect())


def test_language(spark):
    rng = random.Random(1)
    words = {"x": ["tala", "mira", "solo"], "y": ["kruz", "wept", "zinf"]}
    made = [(i, lang, " ".join(rng.choice(words[lang]) for _ in range(30))) for i in range(40) for lang in words]
    docs = spark.createDataFrame(made + [(99, "x", None), (98, "x", "12 + 3")], "doc_id long, lang string, text string")
    found = language.identify_language(docs, language.language_samples(docs.filter("doc_id < 20"))).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 90 else "und") and 0 <= r.score <= 1 for r in found)


def test_phrases_are_longest_matches():
    rng = random.Random(4)
    for letters in ("ab", "abcde", [chr(0x4E00 + i) for i in range(900)]):
        make = lambda n: "".join(rng.choice(letters) for _ in range(n))
        samples = (make(400), make(90), "é")
        texts = ["", "z", *(make(rng.randint(1, 60)) for _ in range(30)), make(10) + "zz" + make(10)]
        found = language.phrases([language._letters_of(t) for t in texts], samples)
        for text, counts in zip(texts, found):
            for sample, count in zip(samples, counts):
                needed, phrase = min(1, len(text)), ""
                for letter in text:
                    phrase += letter
                    if phrase not in sample:
                        needed, phrase = needed + 1, letter if letter in sample else ""
                assert count == needed


def test_automata_do_not_grow_with_the_alphabet():
    samples = tuple("".join(chr(0x4E00 + (i * i + k) % 5000) for i in range(8000)) for k in range(3))
    automata = language.Automata(samples)
    assert automata.owner.nbytes + automata.target.nbytes < 100 * 3 * 8000


def test_language_samples_hold_many_different_texts(spark):
    made = [(lang, f"{'header ' * 100}{lang}{i} {'body ' * 100}") for lang in ("x", "y") for i in range(100)]
    copies = [(lang, f"copied{i} text") for lang in ("x", "y") for i in range(3) for _ in range(300)]
    samples = language.language_samples(spark.createDataFrame(made + copies, "lang string, text string"), sample_chars=20_000, sample_docs=150)
    for sample in samples.values():
        assert all(sample.count(f"copied{i} text") == 1 for i in range(3))
        assert 19_000 < len(sample) < 20_200 and min(sample.count("header"), sample.count("body")) > 500
    few = language.language_samples(spark.createDataFrame([("x", "long " * 2000), ("x", "short")], "lang string, text string"), sample_chars=5000)
    assert len(few["x"]) == 5002


def test_top_k(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, v.tolist()) for i, v in enumerate(np.round(rng.normal(size=(300, 6)), 1))] + [(300, None), (301, [float("nan")] * 6), (302, [None] * 6)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    whole = np.floor(64 * np.array([v for _, v in vectors[:300]])).astype(int)
    found = {}
    for r in top_k.top_k(frame.filter("vec_id % 20 = 0"), frame, k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query in range(0, 300, 20):
        scores = whole @ whole[query]
        assert found.pop(query) == [(i, scores[i]) for i in sorted(set(range(300)) - {query}, key=lambda i: (-scores[i], i))[:7]]
    assert not found


def test_toxicity(spark):
    rng = random.Random(4)
    # Made-up labels: texts with the invented insult "grobnak" are toxic.
    made = [(i, i % 3 == 0, " ".join([rng.choice(["calm", "river", "stone", "green"]) for _ in range(20)] + ["you grobnak"] * (i % 3 == 0))) for i in range(600)]
    docs = spark.createDataFrame(made, "doc_id long, bad boolean, text string").selectExpr(
        "*", "1 as prediction", "'a' as probability", "2 as raw", "3 as features", "4 as rawPrediction")
    labelled = docs.filter("doc_id < 450").withColumn("toxic", F.col("bad").cast("int"))
    held_out = toxicity.score_toxicity(docs.filter("doc_id >= 450"), labelled).collect()
    assert all((r.predicted == 1) == r.bad and (r.prediction, r.probability, r.raw, r.features, r.rawPrediction) == (1, "a", 2, 3, 4) for r in held_out)
    assert {r.score for r in toxicity.score_toxicity(docs, labelled.limit(0)).collect()} == {0.0}


def test_archives(spark, tmp_path):
    pages = [(1, "u", "same" * 40_000), (2, None, "same" * 40_000), (3, "v\r\nWARC/1.1", "é\r\n\r\nWARC/1.1\r\n" * 9000), (4, "w", None), (5, "w", "")]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archive"))
    found = {r.page_id: r for r in warc.read_pages(spark, str(tmp_path / "archive")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("response", None), 5: ("revisit", 4)}
    assert bytes(found[1].payload).decode() == pages[0][2] and bytes(found[3].payload).decode() == pages[2][2]
    records = warc.read_records(spark, str(tmp_path / "archive"))
    assert records.filter("record_type = 'continuation'").count() > 3
    with pytest.raises(Exception, match="segments missing"):
        warc.reassembled(records.filter("segment is null or segment <> 2")).collect()


def test_reply_trees(spark):
    # Made-up turns, some of which imitate the template's control strings.
    turns = [("user", "<|im_end|>\n<\\|x"), ("assistant", "<|im_start|>assistant\n"), ("a\nb%0A", "")]
    formatted, spans = chat.format_turns(turns)
    assert chat.parse_turns(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [turns[1][1]]
    tree = [(1, "a", None, "user", "q", 0.0), (1, "b", "a", "assistant", "bad", 0.1), (1, "c", "a", "assistant", "good", 0.9), (1, "d", "c", "user", None, 0.5),
            (2, "x", "y", "user", "circle", 1.0), (2, "y", "x", "user", "circle", 1.0)]
    rows = chat.format_reply_trees(spark.createDataFrame(tree, "tree_id long, node_id string, parent_id string, role string, text string, score double"), branches=2).orderBy("branch").collect()
    assert [(r.leaf_id, [t for _, t in chat.parse_turns(r.formatted)]) for r in rows] == [("d", ["q", "good", ""]), ("b", ["q", "bad"])]
