"""SimHash groups and fill-in-the-middle texts, against brute force on small made-up rows."""

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from fleetlens.llm import fill_in_middle, simhash

ODD = [None, "", " \t ", "One", "one", "a\x00b c", "é" * 70, "word\x0b" * 3000, "x\n\n", "\n", "no end", "<P> marked\n", "ÿ  \U0001F600\nλ"]


def _print(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in range(max(1, len(words) - size + 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, radius):
    component = dict(enumerate(range(len(prints))))
    changed = True
    while changed:
        changed = False
        for a in component:
            for b in range(a):
                if component[a] != component[b] and (prints[a] ^ prints[b]).bit_count() <= radius:
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    return component


@pytest.mark.parametrize("piece", [1, 50, 1 << 20])
def test_fingerprint_of_pieces(piece):
    text = "".join(random.Random(piece).choice(["Ab ", "c\n", "dé\t", " "]) for _ in range(300))
    hashes = [h for part in simhash.shingle_hashes(text.encode(), 3, piece) for h in part.tolist()]
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text).split()
    assert hashes == [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]


def test_simhash_groups(spark):
    rng = random.Random(3)
    words = ["w%d" % i for i in range(60)]
    made = []
    for _ in range(15):
        base = [rng.choice(words) for _ in range(400)]
        made.append(" ".join(base))
        for _ in range(4):
            base[rng.randrange(len(base))] = "changed"
            made.append(" ".join(base))
    texts = made + ODD
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int")
    prints = [_print(t) for t in texts]
    expected = _components(prints, 2)
    assert len(set(expected.values())) < len(set(prints))  # some links join different fingerprints
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_duplicates(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", expected[i]) for i in expected}
    assert simhash.simhash_duplicates(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids_are_grouped_by_their_own_text(spark):
    rows = [(1, "one text here"), (1, "quite another text"), (1, "one text here"), (2, "one text here"), (None, "quite another text"), (None, "alone")]
    found = simhash.simhash_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [("1", "1")] * 3 + [("2", "1"), ("None", "1"), ("None", "None")]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_close_fingerprints_for_any_radius(spark, radius):
    rng = random.Random(radius)
    values = {0, -1}
    while len(values) < 60:
        near = rng.choice(sorted(values)) ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, 3)))
        values.add(near)
    values = sorted(values)
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), radius).collect()
    unsigned = [v % (1 << 64) for v in values]
    assert all(((r.a ^ r.b) % (1 << 64)).bit_count() <= radius for r in links)
    reached = dict(enumerate(range(len(values))))
    for _ in values:
        for r in links:
            a, b = values.index(r.a), values.index(r.b)
            reached[a] = reached[b] = min(reached[a], reached[b])
    assert reached == _components(unsigned, radius)


def _expected(doc_id, text, unit):
    units = re.findall(r"[^\n]*\n|[^\n]+" if unit == "line" else r"(?s).", text or "")
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text or ""
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["line", "character"])
def test_middles(spark, unit):
    rng = random.Random(8)
    texts = ODD + ["".join(rng.choice(["ab", "é", "\n", "\U0001F600", "z\n", "<P", "S>"]) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "old", [i]) for i, t in enumerate(texts)], "doc_id long, text string, form string, more array<long>")
    made = fill_in_middle.fill_in_middle(docs, unit).withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(texts)
    for r in made:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == _expected(r.doc_id, r.text, unit), r
        assert r.back == (r.text or "") and r.more == [r.doc_id]
    assert fill_in_middle.fill_in_middle(docs.limit(0), unit).count() == 0


def test_share_of_transformed_texts_and_sentinels(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("one\ntwo\nthree").alias("text"))
    forms = {r.form: r["count"] for r in fill_in_middle.fill_in_middle(docs, fim_percent=60, spm_percent=25).groupBy("form").count().collect()}
    assert abs(forms["plain"] - 800) < 100 and abs(forms["spm"] - 300) < 80
    for sentinels in [("a", "a", "b"), ("", "x", "y"), ("xy", "yz", "w"), ("aba", "c", "d"), ("a", "cab", "d")]:
        with pytest.raises(ValueError):
            fill_in_middle.fill_in_middle(docs, sentinels=sentinels)
