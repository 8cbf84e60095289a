"""Personal data: patterns, and terms that give protected values away.

E-mail and IP addresses, card and phone numbers are found by pattern. Other words can
reveal them too: a word in texts that hold one address, and hardly anywhere else,
points to that address even where it has been masked. Over the whole corpus the
information that a term carries about a value is compared with the value's own:

    disclosure = log(p(value, term) / (p(value) p(term))) / -log(p(value))

It is 1 if the term never appears without the value and 0 if they are independent.
Terms from `disclosure` upwards are masked like the values, however short they are and
wherever they stand in the text. A term needs `contexts` different texts with a value,
so that copies of one text prove nothing.

All steps are DataFrame expressions. Offsets count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.scratch import materialize

DISCLOSURE = 0.9
CONTEXTS = 3
KINDS = ("email", "ip", "card", "phone", "term")
#: Words that can be terms: letters and digits.
TERM = r"[\p{L}\p{M}\p{N}]++"

# A match starts where a run of its first characters does, or where the last match
# ended. No other start can match, and long runs are read once. For the same reason
# repetitions never give back what they took.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _is_card(match: Column) -> Column:
    digits = F.reverse(_digits(match))
    # Every second digit from the right counts double, less 9 if that has two digits.
    values = F.transform(F.split(digits, ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d >= "5", 9).otherwise(0)))
    luhn = F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0
    return F.when(F.length(digits).between(14, 19), luhn).otherwise(False)


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(10, 15)


def _matches(text: Column, pattern: Column, kind: str, valid: Callable[[Column], Column]) -> Column:
    """Spans of the valid matches of a pattern. The text between the matches gives their offsets."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))).cast(_SPANS)
        found = F.when(part["match"].isNotNull() & valid(part["match"]), F.concat(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found")).cast(f"struct<at:int,found:{_SPANS}>")

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found")).cast(f"struct<at:int,found:{_SPANS}>")
    return F.aggregate(parts, start, step, lambda state: state["found"])


def pattern_spans(text: Column) -> Column:
    """Spans of addresses and numbers as (start, kind, end), in that order. `kind` is a place in `KINDS`."""
    none = F.array().cast(_SPANS)
    find = lambda hint, pattern, kind, valid: F.when(text.rlike(hint), _matches(text, F.lit(pattern), kind, valid)).otherwise(none)
    return F.array_sort(F.concat(
        find("@", _EMAIL, "email", lambda match: F.lit(True)), find(r"[0-9]\.[0-9]", _IP, "ip", _is_ip),
        find(r"[0-9][\x20-]?[0-9]", _CARD, "card", _is_card), find(r"\+[0-9]", _PHONE, "phone", _is_phone)))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def _co_occurrence(found: DataFrame, contexts: int) -> DataFrame:
    """Per value and term with enough different texts in common: texts that hold the value,
    texts that hold both, and texts that hold the term and any value."""
    held = F.array_distinct(F.transform("base", lambda s: F.lower(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]))))
    values = found.select("row_key", F.xxhash64("text").alias("content"), F.explode(held).alias("value"))
    # Values held by exactly the same texts, as in a directory and its copies, give the same
    # counts with every term. Sums of two hashes of the texts tell them; one value stands for all.
    same_texts = [F.sum(F.xxhash64("content", F.lit(salt)).cast("decimal(20,0)")).alias(f"sum_{salt}") for salt in (1, 2)]
    holding = (values.groupBy("value").agg(F.count("*").alias("n_value"), F.count_distinct("content").alias("different"), *same_texts)
               .filter(F.col("different") >= contexts).groupBy("n_value", "sum_1", "sum_2").agg(F.min("value").alias("value")).select("value", "n_value"))
    # Equal texts hold equal values: one of them is read, and counts for all.
    one_each = (values.join(holding, "value").groupBy("content", "value", "n_value").agg(F.min("row_key").alias("row_key"), F.count("*").alias("copies"))
                .groupBy("row_key", "copies").agg(F.collect_list(F.struct("value", "n_value")).alias("values")))
    outside = _replaced(F.col("text"), F.col("base"), [" "] * len(KINDS))
    terms = found.join(one_each, "row_key").select("copies", "values", F.explode(_terms(outside)).alias("term"))
    pairs = (terms.select("term", "copies", F.explode("values").alias("of")).groupBy("of.value", "of.n_value", "term")
             .agg(F.sum("copies").alias("n_both"), F.count("*").alias("different")).filter(F.col("different") >= contexts))
    beside_any = found.filter(F.size("base") > 0).select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_beside"))
    return pairs.join(beside_any, "term")


def _disclosure(n_texts: int, n_term: str) -> Column:
    """Share of a value's information that a term carries, if `n_term` texts hold the term."""
    n = F.lit(float(max(2, n_texts)))
    return F.log(n * F.col("n_both") / (F.col("n_value") * F.col(n_term))) / F.greatest(F.log(n / F.col("n_value")), F.lit(1e-9))


def find_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE, contexts: int = CONTEXTS) -> DataFrame:
    """Add `base`, the spans found by pattern, and `spans`, these and disclosing terms.

    Reads `doc_id` and `text`; all other columns are kept, except that `base` and
    `spans` are replaced. Null text counts as empty and has no spans. Repeated rows
    get equal spans. Terms that overlap a pattern's span are not listed again.
    """
    docs = docs.drop("base", "spans")
    keyed = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = materialize(keyed.select("row_key", "doc_id", text.alias("text")).withColumn("base", pattern_spans(F.col("text")))
                        .filter(F.size("base") > 0).dropDuplicates(["row_key"]), "values")
    n_texts = docs.count()
    # A term is in at least the texts that have it beside a value. If that many already
    # put it below the threshold, it need not be counted in the whole corpus.
    candidates = materialize(_co_occurrence(found, contexts).filter(_disclosure(n_texts, "n_beside") >= disclosure), "terms")
    words = keyed.select("row_key", F.explode(_terms(text)).alias("term"))
    holders = materialize(words.join(candidates.select("term").distinct(), "term"), "holders")
    seen = holders.groupBy("term").agg(F.count_distinct("row_key").alias("n_term"))
    revealing = candidates.join(seen, "term").filter(_disclosure(n_texts, "n_term") >= disclosure).select("term").distinct()
    per_row = materialize(holders.join(revealing, "term").groupBy(F.col("row_key").alias("_key")).agg(F.array_sort(F.collect_set("term")).alias("_terms")), "revealing")
    joined = (keyed.join(found.select(F.col("row_key").alias("_found"), "base"), F.col("row_key") == F.col("_found"), "left")
              .join(per_row, F.col("row_key") == F.col("_key"), "left"))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{M}\p{N}])(?:"), F.array_join("_terms", "|"), F.lit(r")(?![\p{L}\p{M}\p{N}])"))
    base = F.coalesce("base", F.array().cast(_SPANS))
    terms = F.when(F.col("_terms").isNotNull(), _matches(text, pattern, "term", lambda match: F.lit(True))).otherwise(F.array().cast(_SPANS))
    apart = lambda term: ~F.exists(base, lambda b: (b["start"] < term["end"]) & (term["start"] < b["end"]))
    return joined.select(*[F.col("_row")[c].alias(c) for c in docs.columns], base.alias("base"), F.array_sort(F.concat(base, F.filter(terms, apart))).alias("spans"))


def _replaced(text: Column, spans: Column, by_kind: list[str]) -> Column:
    labels = F.array(*map(F.lit, by_kind))

    def step(state: Column, span: Column) -> Column:
        more = F.concat(state["done"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.element_at(labels, span["kind"] + 1))
        done = F.when(span["start"] >= state["at"], more).otherwise(state["done"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), done.alias("done")).cast("struct<at:int,done:string>")

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("done")).cast("struct<at:int,done:string>"), step,
                       lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text))))


def redact(text: Column, spans: Column) -> Column:
    """`text` with each span replaced by its kind in brackets. Of overlapping spans the
    first names the kind, and all of their characters go."""
    return _replaced(text, spans, [f"[{kind.upper()}]" for kind in KINDS])


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans of personal data in each of the whole documents."""
    found = find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
