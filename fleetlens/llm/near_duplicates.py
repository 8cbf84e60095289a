"""Near-duplicate documents by b-bit MinHash.

Each document becomes a set of word shingles. 128 hash minima of the set give 32
band keys of four minima each, and a packed signature with the low four bits of
every minimum. Documents that share a band key are compared by counting equal
four-bit fields, corrected for chance agreement. Estimates only pick which
documents are compared in full: links are confirmed on the whole sets.

No step lists the pairs of a group. Documents with equal sets are represented by
one of them. Comparisons run inside tasks and emit a spanning forest, at most one
link per document. Large groups are cut into slices and each two slices meet in
a task of their own, so a group of any size is compared completely.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import texts
from fleetlens.llm.groups import by_key
from fleetlens.operators.graph import link_components
from fleetlens.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
BANDS, ROWS, BITS = 32, 4, 4
#: An estimate may fall this far below the threshold before a pair is given up; over
#: four standard deviations of the estimate at the threshold.
MARGIN = 0.17
SLICE_DOCS = 2048
SLICE_SHINGLES = 1_000_000

_rng = np.random.default_rng(7)
_MULTIPLIERS = _rng.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW_FIELDS = np.uint64(0x1111111111111111)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, in order. Fewer than `size`
    words make one shingle; no words make an empty set."""
    for _, data, offsets in texts.blocks(column):
        found = texts.words(data, offsets, texts.NOT_SPACE)
        grams = texts.grams(found.hashes, size)
        for start, end in zip(found.first, found.first[1:]):
            if end - start >= size:
                yield np.unique(grams[start : end - size + 1])
            else:
                yield texts.grams(found.hashes[start:end], int(end - start)) if end > start else grams[:0]


def signature(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Band keys and packed low bits of the hash minima of a non-empty set."""
    minima = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        part = _MULTIPLIERS[:, None] * shingles[None, start : start + 2048]
        np.minimum(minima, part.min(axis=1), out=minima)
    minima = texts.mix(minima)
    keys = texts.mix(np.arange(BANDS, dtype=np.uint64))
    for row in minima.reshape(BANDS, ROWS).T:
        keys = texts.mix(keys ^ row)
    low = (minima & np.uint64(2**BITS - 1)).astype(np.uint8)
    return keys.view(np.int64), (low[::2] | low[1::2] << BITS).tobytes()


def similarity(packed: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of one packed signature with many."""
    x = others ^ packed
    x |= x >> np.uint64(2)
    x |= x >> np.uint64(1)
    differing = np.bitwise_count(x & _LOW_FIELDS).sum(axis=1, dtype=np.int64)
    chance = 2.0**-BITS
    return (1 - differing / (BANDS * ROWS) - chance) / (1 - chance)


def _sketch(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()),
                        ("bits", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def run(batches):
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column("text"), size):
                if len(shingles):
                    keys, bits = signature(shingles)
                    rows.append((len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), bits, keys))
                else:
                    rows.append((0, None, None, None))
            columns = list(zip(*rows)) or [(), (), (), ()]
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, t.type) for c, t in zip(columns, list(schema)[1:]))], schema=schema)

    return run


def _forest(n: int, neighbours) -> Iterator[tuple[int, int]]:
    """Links (parent, child) of a spanning forest; `neighbours(i, rest)` tells which
    of the items `rest` are linked with item `i`. Items already reached are not
    compared again."""
    rest = np.arange(n)
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            item = queue.pop()
            linked = neighbours(item, rest)
            for other in rest[linked]:
                yield item, other
            queue.extend(rest[linked])
            rest = rest[~linked]


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _links(ids: np.ndarray, forest: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(forest, np.int64).reshape(-1, 2)
    return pa.record_batch([ids[pairs[:, 0]], ids[pairs[:, 1]]], schema=_LINKS)


def _estimated_links(least: float):
    def run(batches):
        for group in by_key(batches, "cell"):
            ids = group["doc_id"].to_numpy()
            packed = np.frombuffer(b"".join(group["bits"].to_pylist()), np.uint64).reshape(len(ids), -1)
            forest = list(_forest(len(ids), lambda i, rest: similarity(packed[i], packed[rest]) >= least))
            if forest:
                yield _links(ids, forest)

    return run


def _confirmed_links(size: int, percent: int):
    def run(batches):
        for group in by_key(batches, "cell"):
            ids = group["doc_id"].to_numpy()
            sets = list(shingle_sets(group["text"], size))
            sizes = np.array([len(s) for s in sets])
            _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            owners = np.repeat(np.arange(len(sets)), sizes)
            shared = counts[codes] > 1  # others are in no intersection
            codes, owners = codes[shared], owners[shared]
            bounds = np.searchsorted(owners, np.arange(len(sets) + 1))
            mark = np.zeros(len(counts), bool)

            def linked(i, rest):
                own = codes[bounds[i] : bounds[i + 1]]
                mark[own] = True
                common = np.bincount(owners[mark[codes]], minlength=len(sets))[rest]
                mark[own] = False
                return 100 * common >= percent * (sizes[i] + sizes[rest] - common)

            forest = list(_forest(len(ids), linked))
            if forest:
                yield _links(ids, forest)

    return run


def _cells(key: Column, slices: Column, doc_id: Column) -> Column:
    """Tasks that compare a document of group `key`: its slice meets every slice."""
    own = F.pmod(F.xxhash64(doc_id), slices)
    return F.transform(F.sequence(F.lit(0).cast("bigint"), slices - 1),
                       lambda other: F.xxhash64(key, F.least(own, other), F.greatest(own, other)))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    threshold_percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least
    `threshold_percent`, directly or through others.

    Reads columns `doc_id` (integer) and `text`; others are ignored. Words are cut at
    white space, A-Z count as a-z. Returns `doc_id`, `n_shingles`, `component_id`
    (smallest id of the group) and `kept` (true for that document), one row per
    input row. Null or blank text has no shingles and is linked with nothing.
    Rows that repeat a doc_id are grouped by their own text. A null doc_id keeps its row, with a
    null `component_id` and `kept` true.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = materialize(docs.mapInArrow(
        _sketch(shingle_words), "doc_id long, n_shingles long, set_id binary, bits binary, bands array<long>"), "sketches")
    firsts = materialize(sketches.filter("n_shingles > 0 and doc_id is not null").groupBy("set_id")
                         .agg(F.min(F.struct("doc_id", "n_shingles", "bits", "bands")).alias("first"))
                         .select("set_id", "first.*"), "sets")

    keys = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    cells = (keys.join(shared, "band")
             .select("doc_id", F.explode(_cells(F.col("band"), F.ceil(F.col("n") / SLICE_DOCS), F.col("doc_id"))).alias("cell"))
             .join(firsts.select("doc_id", "bits"), "doc_id").select("cell", "doc_id", "bits"))
    candidates = (cells.repartition("cell").sortWithinPartitions("cell")
                  .mapInArrow(_estimated_links(threshold_percent / 100 - MARGIN), "a long, b long"))

    families = link_components(candidates, "a", "b")
    members = materialize(families.join(firsts.select(F.col("doc_id").alias("node"), "n_shingles"), "node"), "families")
    # Members grow with the corpus: they are never broadcast to find their texts.
    slices = members.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / SLICE_DOCS), F.ceil(F.sum("n_shingles") / SLICE_SHINGLES)).alias("slices"))
    compared = (members.join(slices, "component")
                .select(F.col("node").alias("doc_id"), F.explode(_cells(F.col("component"), F.col("slices"), F.col("node"))).alias("cell"))
                .join(docs.hint("merge"), "doc_id").select("cell", "doc_id", "text"))
    links = (compared.repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(_confirmed_links(shingle_words, threshold_percent), "a long, b long"))
    components = link_components(links, "a", "b")

    groups = (firsts.select("set_id", F.col("doc_id").alias("node")).join(components, "node", "left")
              .select("set_id", F.coalesce("component", "node").alias("component")))
    return (sketches.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component")), "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
