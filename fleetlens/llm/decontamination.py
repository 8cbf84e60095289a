"""Benchmark decontamination by winnowing.

Test items and documents are cut into words of letters and digits. Of the word
k-grams in each window of `span` words only the smallest hash is kept, so two
texts that share `span` consecutive words always keep a common fingerprint.
Fingerprints of documents and items are joined; each hit is then extended on the
whole texts to all words inside occurrences of the item's windows.

Items shorter than `span` words are one window of their own length and have
fingerprints of their own.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import texts
from fleetlens.sources.scratch import materialize

SPAN = 13
#: A document is contaminated if this share of its words, in percent, lies in test items.
LEAST_PERCENT = 5


def _window_starts(found: texts.Words, span: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the windows of `span` words, and their documents."""
    sizes = np.diff(found.first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.flatnonzero(np.arange(len(owner)) + span <= found.first[1:][owner])
    return starts, owner[starts]


def winnow(found: texts.Words, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes of the k-grams of each window, and their documents."""
    size = max(1, span // 2)
    starts, owner = _window_starts(found, span)
    least = texts.window_minimum(texts.grams(found.hashes, size), span - size + 1)[starts]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
    return texts.mix(least[new] + np.uint64(span)), owner[new]


def _fingerprints(spans: list[int]):
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_words", pa.int64()),
                        ("marks", pa.list_(pa.int64()))])

    def run(batches):
        for batch in batches:
            for row, data, offsets in texts.blocks(batch.column("text")):
                found = texts.words(data, offsets, texts.ALPHANUMERIC)
                n = len(offsets) - 1
                parts = [winnow(found, span) for span in spans]
                owner = np.concatenate([p[1] for p in parts])
                order = np.argsort(owner, kind="stable")
                marks = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner[order], np.arange(n + 1)).astype(np.int32)),
                    pa.array(np.concatenate([p[0] for p in parts])[order].view(np.int64)))
                yield pa.record_batch([batch.column("doc_id").slice(row, n), batch.column("text_key").slice(row, n),
                                       pa.array(np.diff(found.first)), marks], schema=schema)

    return run


def _item_words(span: int):
    schema = pa.schema([("item_id", pa.string()), ("words", pa.binary()), ("span", pa.int32()), ("marks", pa.list_(pa.int64()))])

    def run(batches):
        for batch in batches:
            rows = []
            for row, data, offsets in texts.blocks(batch.column("text")):
                found = texts.words(data, offsets, texts.ALPHANUMERIC)
                for i, (start, end) in enumerate(zip(found.first, found.first[1:])):
                    if end > start:
                        own = min(span, int(end - start))
                        item = texts.Words(found.hashes[start:end], found.starts[start:end], found.ends[start:end], np.array([0, end - start]), found.sums)
                        rows.append((batch.column("item_id")[row + i].as_py(), item.hashes.tobytes(), own,
                                     winnow(item, own)[0].view(np.int64)))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.record_batch([pa.array(c, t.type) for c, t in zip(columns, schema)], schema=schema)

    return run


def _extended(batches):
    """Words of each document inside windows of the wordings whose fingerprints it shares."""
    for batch in batches:
        rows = []
        hits = batch.column("hits")
        for row, data, offsets in texts.blocks(batch.column("text")):
            found = texts.words(data, offsets, texts.ALPHANUMERIC)
            for i, (start, end) in enumerate(zip(found.first, found.first[1:])):
                own, wordings = found.hashes[start:end], set()
                change = np.zeros(len(own) + 1, np.int64)
                windows = {}
                for hit in hits[row + i].as_py():
                    span = hit["span"]
                    if span not in windows:
                        windows[span] = texts.grams(own, span)
                    at = np.flatnonzero(np.isin(windows[span], texts.grams(np.frombuffer(hit["words"], np.uint64), span)))
                    if len(at):
                        wordings.add(hit["wording"])
                        change[at] += 1
                        change[at + span] -= 1
                rows.append((int((np.cumsum(change) > 0).sum()), sorted(wordings)))
        columns = list(zip(*rows)) or [(), ()]
        yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array(columns[0], pa.int64()),
                               pa.array(columns[1], pa.list_(pa.string()))], names=["doc_id", "text_key", "n_hit", "wordings"])


def contamination(docs: DataFrame, benchmark: DataFrame, span: int = SPAN,
                  least_percent: float = LEAST_PERCENT) -> DataFrame:
    """Count each document's words that lie inside windows of benchmark items.

    Reads `doc_id` (integer) and `text` of `docs`, `item_id` and `text` of
    `benchmark`; other columns are ignored. Returns one row per input row:
    `doc_id`, `n_words`, `n_hit`, `items` (ids as strings, sorted) and
    `contaminated`. Null or empty texts have no words and are clean. Items without
    id or words take no part. Repeated rows get equal results; an item id with
    several texts counts once.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    items = materialize(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
        .filter("item_id is not null")
        .mapInArrow(_item_words(span), "item_id string, words binary, span int, marks array<long>")
        # Benchmarks repeat short answers many times: each wording is searched for once.
        .groupBy("words", "span").agg(F.first("marks").alias("marks"), F.collect_set("item_id").alias("item_ids"))
        .withColumn("wording", F.md5("words")), "items")
    spans = sorted({span} | {row.span for row in items.select("span").distinct().collect()})
    marked = materialize(docs.mapInArrow(_fingerprints(spans), "doc_id long, text_key long, n_words long, marks array<long>"), "marks")
    hits = materialize(
        marked.select("doc_id", "text_key", F.explode("marks").alias("mark"))
        .join(items.select("wording", "words", "span", F.explode("marks").alias("mark")), "mark")
        .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("wording", "words", "span")).alias("hits")), "hits")
    same = lambda a, b: F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & F.col(f"{a}.text_key").eqNullSafe(F.col(f"{b}.text_key"))
    extended = materialize(
        docs.alias("d").join(hits.alias("h"), same("d", "h"))
        .select("d.doc_id", "d.text_key", "d.text", "h.hits")
        .mapInArrow(_extended, "doc_id long, text_key long, n_hit long, wordings array<string>")
        .groupBy("doc_id", "text_key").agg(F.max("n_hit").alias("n_hit"), F.max("wordings").alias("wordings")), "extended")
    # Documents with the same wordings have the same items, which are listed once.
    listed = (extended.select("wordings").distinct().select("wordings", F.explode("wordings").alias("wording"))
              .join(items.select("wording", "item_ids"), "wording").select("wordings", F.explode("item_ids").alias("item_id"))
              .groupBy("wordings").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    extended = extended.join(listed, "wordings", "left")
    n_hit = F.coalesce("e.n_hit", F.lit(0).cast("bigint"))
    return (marked.alias("m").join(extended.alias("e"), same("m", "e"), "left")
            .select("m.doc_id", "m.n_words", n_hit.alias("n_hit"),
                    F.coalesce("e.items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (100 * n_hit >= least_percent * F.col("m.n_words"))).alias("contaminated")))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contamination of the whole documents table by the benchmark table, with the
    items listed as a digest."""
    found = contamination(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
