"""Toxicity by gradient-boosted trees over dense text features.

Labelled texts are split three ways by a hash. The first part gives a lexicon: words
and word beginnings that appear far more often in toxic texts, so inflected and
compound forms count too. The second part trains boosted trees on lexicon
densities, their closeness to second-person words, and rates of capitals,
punctuation and obfuscation. The third calibrates the trees' output to
probabilities by isotonic regression.

The model is fitted on a bounded number of labelled texts (`label_sample`). Scoring
reads whole texts of any number of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from fleetlens.llm import texts
from fleetlens.llm.language import in_fold
from fleetlens.sources.scratch import materialize

MOST_LABELLED = 20_000
MOST_TERMS = 5_000
PREFIX_BYTES = (4, 5, 6, 7)
#: Words within this many words of a second-person word are addressed to the reader.
NEAR_WORDS = 5
#: Second-person words in English, German, French and Spanish.
SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine deiner ihr euch euer "
                 "tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros")

_bytes = np.arange(256)
_CAPITAL = (_bytes >= 65) & (_bytes <= 90)
_LETTER = _CAPITAL | ((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128)
_EMPHASIS = np.isin(_bytes, list(b"!?"))
_MARK = np.isin(_bytes, list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
_DISGUISE = np.isin(_bytes, list(b"0123456789!#$%*@_.+-"))

FEATURES = ("strongest", "weight_per_word", "hits", "hits_per_word", "different_hits", "near_person", "near_person_per_word",
            "capitals", "emphasis", "marks", "disguised", "log_words")


def _terms(found: texts.Words) -> np.ndarray:
    """Lexicon keys of each word: the word, and its beginnings of several lengths."""
    sizes = found.ends - found.starts
    keys = [found.hashes] + [np.where(sizes >= n, texts.mix(found.prefixes(n) + np.uint64(n)), found.hashes) for n in PREFIX_BYTES]
    return np.stack(keys)


def _term_counts(batches):
    """Texts of each class that hold each term, added up per block."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for row, data, offsets in texts.blocks(batch.column("text")):
            found = texts.words(data, offsets, texts.ALPHANUMERIC)
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(found.first)).astype(np.uint64)
            keys = _terms(found)
            pairs = np.unique(np.stack([keys.ravel(), np.tile(owner, len(keys))], axis=1), axis=0) if keys.size else np.zeros((0, 2), np.uint64)
            terms, code = np.unique(pairs[:, 0], return_inverse=True)
            bad = np.bincount(code, weights=toxic[row + pairs[:, 1].astype(np.int64)], minlength=len(terms))
            yield pa.record_batch([terms.view(np.int64), np.bincount(code, minlength=len(terms)), bad.astype(np.int64)],
                                  names=["term", "n", "n_toxic"])


def learn_lexicon(labelled: DataFrame, most_terms: int = MOST_TERMS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted term hashes and their weights, the log odds of toxic texts. A term needs
    three toxic texts and a count over four deviations above chance."""
    total, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic or toxic == total:
        return np.zeros(0, np.uint64), np.zeros(0)
    expected = F.col("n") * (toxic / total)
    weight = F.log((F.col("n_toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("n") - F.col("n_toxic") + 0.5) / (total - toxic + 1.0))
    found = (labelled.select("text", F.col("toxic").cast("long").alias("toxic"))
             .mapInArrow(_term_counts, "term long, n long, n_toxic long")
             .groupBy("term").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
             .filter((F.col("n_toxic") >= 3) & (F.col("n_toxic") - expected > 4 * F.sqrt(expected)))
             .withColumn("weight", weight).filter("weight > 1")
             .orderBy(F.desc(F.col("weight") * F.sqrt("n_toxic")), "term").limit(most_terms).collect())
    terms = np.array([row.term for row in found], np.int64).view(np.uint64)
    order = np.argsort(terms)
    return terms[order], np.array([row.weight for row in found])[order]


def _features(lexicon: tuple[np.ndarray, np.ndarray]):
    terms, weights = lexicon
    data = np.frombuffer(SECOND_PERSON.encode(), np.uint8)
    persons = texts.words(data, np.array([0, len(data)]), texts.ALPHANUMERIC).hashes

    def of_block(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n = len(offsets) - 1
        found = texts.words(data, offsets, texts.ALPHANUMERIC)
        owner = np.repeat(np.arange(n), np.diff(found.first))
        weight, key = np.zeros(len(owner)), np.zeros(len(owner), np.uint64)
        for keys in _terms(found) if len(terms) else ():
            at = np.minimum(np.searchsorted(terms, keys), len(terms) - 1)
            own = np.where(terms[at] == keys, weights[at], 0.0)
            key = np.where(own > weight, keys, key)
            weight = np.maximum(weight, own)
        hit = weight > 0
        at = np.flatnonzero(np.isin(found.hashes, persons))
        near = np.zeros(len(owner), bool)
        for step in range(-NEAR_WORDS, NEAR_WORDS + 1):
            to = at + step
            inside = (to >= 0) & (to < len(owner))
            to, source = to[inside], at[inside]
            near[to[owner[to] == owner[source]]] = True
        per_doc = lambda values: np.bincount(owner, weights=values, minlength=n)
        strongest = np.zeros(n)
        np.maximum.at(strongest, owner[hit], weight[hit])
        pairs = np.unique(np.stack([owner[hit].astype(np.uint64), key[hit]], axis=1), axis=0)
        words = np.maximum(per_doc(None), 1)
        sums = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
        size = np.maximum(np.diff(offsets), 1)
        letter = _LETTER[data]
        disguised = np.zeros(len(data), bool)
        disguised[1:-1] = letter[:-2] & _DISGUISE[data[1:-1]] & letter[2:]
        return np.stack([
            strongest, per_doc(weight) / words, per_doc(hit), per_doc(hit) / words,
            np.bincount(pairs[:, 0].astype(np.int64), minlength=n), per_doc(hit & near), per_doc(hit & near) / words,
            sums(_CAPITAL[data]) / size, sums(_EMPHASIS[data]) / size, sums(_MARK[data]) / size, sums(disguised) / words,
            np.log1p(per_doc(None)),
        ], axis=1).astype(np.float64)

    def run(batches):
        for batch in batches:
            column = batch.column("text")
            parts = [of_block(data, offsets) for _, data, offsets in texts.blocks(column)]
            values = np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES)), pa.array(values.ravel()))
            others = [name for name in batch.schema.names if name != "text"]
            yield pa.record_batch([*(batch.column(name) for name in others), lists], names=[*others, "features"])

    return run


def text_features(docs: DataFrame, lexicon: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Replace `text` by the vector `features`; other columns are kept."""
    others = [c for c in docs.columns if c != "text"]
    schema = docs.select(*others).schema.add("features", ArrayType(DoubleType()))
    return (docs.select(*others, F.col("text").cast("string").alias("text")).mapInArrow(_features(lexicon), schema)
            .withColumn("features", array_to_vector("features")))


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add `score`, the probability that a text is toxic, and `predicted` (1 from 0.5).

    `labelled` has `text` and `toxic` (0 or 1; rows with another or no label are left
    out). Only `text` of `docs` is an input; its other columns are kept. Null and
    empty texts are scored like a text without words. Without labelled texts of both
    classes in each part, all scores are the share of toxic ones, or 0.
    """
    docs = docs.drop("score", "predicted")
    sample = materialize(
        labelled.filter("toxic in (0, 1)").select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), "toxic")
        .withColumn("part", F.pmod(F.xxhash64("text"), F.lit(20))), "labelled")
    parts = {"lexicon": "part < 9", "trees": "part >= 9 and part < 16", "calibration": "part >= 16"}
    classes = [sample.filter(part).select("toxic").distinct().count() for part in parts.values()]
    if min(classes) < 2:
        share = sample.agg(F.avg("toxic")).first()[0] or 0.0
        return docs.drop("text").withColumn("score", F.lit(float(share))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    lexicon = learn_lexicon(sample.filter(parts["lexicon"]))
    known = materialize(text_features(sample.filter(f"not ({parts['lexicon']})").withColumn("toxic", F.col("toxic").cast("double")), lexicon), "features")
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=4, stepSize=0.2, seed=1).fit(known.filter(parts["trees"]))
    raw = lambda df: trees.transform(df).withColumn("raw", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(raw(known.filter(parts["calibration"])))
    # The models add columns of their own, so those of the input are set aside.
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"), "text")
    scored = calibration.transform(raw(text_features(rows, lexicon))).select("_row", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("_score"))
    return scored.select("_row.*", F.col("_score").alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def label_sample(labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """At most `most` rows of `labels` with a usable label, picked by a hash of `doc_id`."""
    return (labels.filter("toxic in (0, 1)").select("doc_id", "toxic").withColumn("pick", F.xxhash64("doc_id"))
            .orderBy("pick", "doc_id", "toxic").limit(most).drop("pick"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of the whole documents table, learned from four of five parts of its labels."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").withColumn("held_out", in_fold(F.col("doc_id"), 5, 0))
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").filter(~in_fold(F.col("doc_id"), 5, 0))
    # The sample has a fixed number of narrow rows at most, so every executor can hold it.
    labelled = docs.join(F.broadcast(label_sample(labels)), "doc_id").select("text", "toxic")
    return score_toxicity(docs.select("doc_id", "held_out", "text"), labelled)
