"""From raw documents to a training mix.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with all
columns of `docs`. Its result is written before the next stage reads it.

1. language: drops texts in no known language.
2. near_duplicates: keeps one document of each group of near copies.
3. decontamination: drops documents that hold benchmark items.
4. personal_data: masks personal data and terms that give it away.
5. mixture: repeats and drops documents so that sources reach their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.decontamination import contamination
from fleetlens.llm.language import UNDETERMINED, identify_language, language_samples
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.near_duplicates import near_duplicates
from fleetlens.llm.personal_data import find_personal_data, redact
from fleetlens.sources.scratch import materialize

#: Texts that score less are in none of the learned languages. Prose scores about
#: 0.8, lists of names and numbers 0.6, and letters in no order under 0.4.
LEAST_LANGUAGE_SCORE = 0.4


def _with_row(docs: DataFrame, *inputs: str) -> DataFrame:
    """The columns an operator reads, and the whole row aside, so that the columns it adds
    cannot clash with those of `docs`."""
    return docs.select(F.struct(*docs.columns).alias("_row"), *inputs)


def _numbered(docs: DataFrame) -> DataFrame:
    """`_with_row` with a `doc_id` that no other row has, so that each row is decided on by itself.

    That is the document's own id where all differ. Otherwise the rows are numbered and
    written, as numbers given on the fly may change when a lost task runs again."""
    repeated = docs.groupBy("doc_id").count().filter("doc_id is null or count > 1")
    if repeated.isEmpty():
        return _with_row(docs, "doc_id", "text")
    return materialize(_with_row(docs, "text").withColumn("doc_id", F.monotonically_increasing_id()), "numbered")


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    return docs.join(materialize(dropped.select("doc_id"), name), "doc_id", "left_anti").select("_row.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no known language. The languages are learned from `docs` itself.

    Null texts and texts without letters go; rows with a null `lang` are judged, but not
    learned from. Without any labelled text no language is known, and nothing is kept."""
    found = identify_language(_with_row(docs, "text"), language_samples(docs))
    return found.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("_row.*")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest `doc_id`.

    Rows are compared by text alone: of repeated rows one stays, while different texts
    with one `doc_id`, or without any, all stay. Texts without words resemble nothing."""
    docs = _numbered(docs)
    return _without(docs, near_duplicates(docs.select("doc_id", "text")).filter("not kept"), "copies")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop each row whose text holds benchmark items. Other rows with its `doc_id` stay, and
    so do null and empty texts."""
    docs = _numbered(docs)
    found = contamination(docs.select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.filter("contaminated"), "contaminated")


def masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in `text` and set `n_chars`, if there is one, to the new length.

    All rows stay, also repeated ones and those without id or text."""
    found = find_personal_data(_with_row(docs, "doc_id", "text"))
    text = F.when(F.size("spans") > 0, redact(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    changed = {"text": F.col("_masked"), "n_chars": F.length("_masked").cast("bigint")}
    return found.select("_row", text.alias("_masked")).select(
        *[(changed[c] if c in changed else F.col("_row")[c]).alias(c) for c in docs.columns])


def weighted_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per copy taken, numbered from 1 in `copy`. If `docs` have a column of that name,
    it is kept instead.

    A null source is a source of its own. Texts without words have no size to count and
    are taken as often as others of their source."""
    mixed = mix_sources(_with_row(docs, "doc_id", "text", "source")).filter("copies > 0")
    taken = mixed.select("_row", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")).alias("_copy"))
    return taken.select("_row.*", *([] if "copy" in docs.columns else [F.col("_copy").alias("copy")]))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("decontamination", without_benchmarks),
    ("personal_data", masked),
    ("mixture", weighted_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
