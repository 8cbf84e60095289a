"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Each document's word shingles vote on the 64 bits of its fingerprint. To find the
fingerprints within a radius of each other, every different fingerprint is sent to all
values within half the radius of it: two of them are close exactly if they meet at such a
value. A value has few neighbours, so no group is large, however many copies the corpus
holds; copies share one fingerprint and are counted in only at the end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.graph import link_components
from fleetlens.sources.scratch import materialize

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
#: Texts are hashed in pieces of about this size, so that a long one needs little memory.
PIECE_BYTES = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def shingle_hashes(text: bytes, size: int = SHINGLE_WORDS, piece_bytes: int = PIECE_BYTES) -> Iterator[np.ndarray]:
    """Hashes of all runs of `size` words, joined by a space, repeats included. A text of
    fewer words gives one hash of them all, one without words none."""
    carried, position, hashed = [], 0, False
    while position < len(text):
        cut = _SPACE.search(text, position + piece_bytes)
        end = cut.start() if cut else len(text)
        # bytes.lower and bytes.split treat only ASCII letters and white space.
        words = carried + text[position:end].lower().split()
        position = end
        if len(words) >= size:
            joined = b" ".join(words)
            ends = np.cumsum([len(word) + 1 for word in words])
            starts = [0, *ends[:-size].tolist()]
            yield np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())], np.uint64)
            hashed = True
        carried = words[max(0, len(words) - size + 1):]
    if carried and not hashed:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(carried), SEED)], np.uint64)


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The 64 bits that over half of the text's shingle hashes have; 0 without words."""
    votes, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, size):
        for start in range(0, len(hashes), 1 << 14):
            part = hashes[start : start + (1 << 14)].astype("<u8")
            votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def _fingerprints(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def run(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            found = np.array([fingerprint(t.as_py() or b"", size) for t in texts], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], schema=schema)

    return run


def _masks(most_bits: int) -> list[tuple[int, int]]:
    """All 64-bit values, as signed numbers, with at most `most_bits` bits set, and their number of bits."""
    values = [(sum(1 << b for b in chosen), n) for n in range(most_bits + 1) for chosen in combinations(range(64), n)]
    return [(v - (1 << 64) if v >> 63 else v, n) for v, n in values]


def close_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links `a`, `b` that connect all values of the column `fingerprint` (different
    integers) that differ in at most `radius` bits, directly or through others.

    Values that meet are linked with one of them, not with each other. For an odd
    radius one side of a pair goes a bit further than the other, and the value they are
    linked with is one that went the shorter way, so every link stays within the radius.
    """
    near, far = radius // 2, radius - radius // 2
    masks = F.array(*[F.struct(F.lit(mask).alias("mask"), F.lit(bits <= near).alias("near")) for mask, bits in _masks(far)])
    sent = (fingerprints.select("fingerprint", F.explode(masks).alias("m"))
            .select("fingerprint", "m.near", F.col("fingerprint").bitwiseXOR(F.col("m.mask")).alias("variant")))
    centre = F.min(F.when(F.col("near"), F.col("fingerprint"))).over(Window.partitionBy("variant"))
    met = sent.select(F.col("fingerprint").alias("a"), centre.alias("b")).filter("a != b").distinct()
    return met.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)


def simhash_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints differ in at most `radius` bits, directly or
    through others.

    Reads `doc_id` (integer) and `text`; others are ignored. Returns `doc_id`,
    `fingerprint` (16 hexadecimal digits) and `component_id` (smallest id of the group),
    one row per input row. Null, empty and blank texts have the fingerprint zero and are
    grouped like any other. Rows that repeat a doc_id are grouped by their own text. Rows
    without a doc_id are grouped too, but never give a group its name; a group of nothing
    else has a null `component_id`.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = materialize(docs.mapInArrow(_fingerprints(shingle_words), "doc_id long, fingerprint long"), "fingerprints")
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "different")
    groups = link_components(close_fingerprints(firsts.select("fingerprint"), radius), "a", "b").withColumnRenamed("node", "fingerprint")
    grouped = firsts.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    # A fingerprint of very many copies is a skewed join key of small rows, which adaptive execution splits.
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def document_simhash(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash groups of the whole documents table."""
    return simhash_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
