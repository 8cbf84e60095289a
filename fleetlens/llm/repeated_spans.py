"""Removing passages that an earlier document already has, by suffix arrays.

A passage of `span` bytes goes if it also starts in a document with a smaller id. To
bring equal passages together, each one is keyed by the smallest hash of the short
byte strings in it; passages in a row with the same key travel as one stretch. Only
stretches whose key two documents share are compared. Each task lays the different
stretches of its keys end to end and builds their suffix array by grouping. Equal
passages stand side by side in it, and the smallest id among them decides.

Documents that copy an earlier one whole are known by their digest and take no further
part. Equal stretches are kept once, so a passage that very many documents share takes no
more room in a task than one copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import texts
from fleetlens.llm.suffix_groups import suffix_array
from fleetlens.sources.scratch import materialize

SPAN = 50
GRAM_BYTES = 20
#: Bytes of different stretches per suffix array.
ARRAY_BYTES = 1 << 18
#: Bytes of text hashed at a time, few enough for the processor's cache.
HASH_BYTES = 1 << 17
#: Places of the key in a passage that share one comparison of the bytes around it.
PLACES = 4

_GRAM_CODES = np.random.default_rng(50).integers(0, 2**63, 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _grams(data: np.ndarray) -> np.ndarray:
    """Hash of the `GRAM_BYTES` bytes from each place on."""
    two = data[:-1].astype(np.uint64) | data[1:].astype(np.uint64) << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    eight = four[:-4] | four[4:] << np.uint64(32)
    return texts.mix(eight[:-12] * _GRAM_CODES[0] + eight[8:-4] * _GRAM_CODES[1] + eight[12:] * _GRAM_CODES[2])


def _stretches(data: np.ndarray, offsets: np.ndarray, span: int):
    """Key, first byte, number of passages and document of each stretch."""
    n = len(data) - span + 1
    if n <= 0:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3)
    least = texts.window_minimum(_grams(data), span - GRAM_BYTES + 1)[:n]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    starts = np.flatnonzero(np.arange(n) + span <= offsets[1:][owner])
    least, owner = least[starts], owner[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
    # Repetitive text can keep one key for long: cut it evenly.
    run = np.flatnonzero(new)
    place = np.arange(len(starts)) - np.repeat(run, np.diff(np.append(run, len(starts))))
    first = np.flatnonzero(place % (span - GRAM_BYTES + 1) == 0)
    return least[first], starts[first], np.diff(np.append(first, len(starts))), owner[first]


def _keys(span: int):
    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, data, offsets in texts.blocks(batch.column("text"), HASH_BYTES):
                keys, _, _, owner = _stretches(data, offsets, span)
                order = np.lexsort((owner, keys))
                keys, owner = keys[order], owner[order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
                yield pa.record_batch([keys[new].view(np.int64), ids[row + owner[new]]], names=["key", "doc_id"])

    return run


def _shared(batches):
    """Rows whose key several documents have, from rows sorted by key and document."""
    last_key, last_id, last_mixed = None, None, False
    for batch in batches:
        keys, ids = batch.column("key").to_numpy(), batch.column("doc_id").to_numpy()
        if not len(keys):
            continue
        cuts = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
        ends = np.append(cuts[1:], len(keys))
        mixed = ids[cuts] != ids[ends - 1]
        if keys[0] == last_key:
            joined = last_mixed or bool(ids[ends[0] - 1] != last_id)
            if joined and not last_mixed:
                yield pa.record_batch([pa.array([last_key]), pa.array([last_id])], names=["key", "doc_id"])
            mixed[0] = joined
        keep = np.repeat(mixed, ends - cuts)
        yield pa.record_batch([keys[keep], ids[keep]], names=["key", "doc_id"])
        last_key, last_id, last_mixed = keys[-1], ids[-1], bool(mixed[-1])


def _texts_of_keys(span: int):
    names = ["key", "doc_id", "row_key", "start", "n", "bytes"]

    def run(batches):
        for batch in batches:
            batch = batch.filter(pc.and_(pc.is_valid(batch.column("keys")), pc.is_null(batch.column("copy"))))
            ids, rows, shared = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "row_key", "keys"))
            for row, data, offsets in texts.blocks(batch.column("text"), HASH_BYTES):
                keys, starts, counts, owner = _stretches(data, offsets, span)
                bounds = np.searchsorted(owner, np.arange(len(offsets)))
                keep = np.concatenate([np.isin(keys[a:b].view(np.int64), shared[row + i]) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))])
                keys, starts, counts, owner = keys[keep], starts[keep], counts[keep], owner[keep]
                raw = data.tobytes()
                yield pa.record_batch([keys.view(np.int64), ids[row + owner], rows[row + owner], starts - offsets[owner], counts,
                                       pa.array([raw[a : a + n + span - 1] for a, n in zip(starts.tolist(), counts.tolist())], pa.binary())], names=names)

    return run


def _comparable(strings: list[bytes], keys: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of each string, as first and last + 1 byte, that can hold passages of
    another string of its key: there both agree on most bytes around the key."""
    data = np.frombuffer(b"".join(strings), np.uint8)
    sizes = np.array([len(s) for s in strings])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    owner = np.repeat(np.arange(len(strings)), sizes)
    grams = _grams(data)
    found = np.flatnonzero(grams == keys[owner[: len(grams)]])
    low, high = ends.copy(), starts.copy()
    # A passage has its key after 0 to `around` bytes. Each turn covers a few such places.
    around = span - GRAM_BYTES
    codes = np.random.default_rng(span).integers(0, 2**64, span, dtype=np.uint64)
    for left in range(0, around + 1, PLACES):
        size = left + GRAM_BYTES + max(0, around - left - PLACES + 1)
        own = owner[found]
        inside = (found - left >= starts[own]) & (found - left + size <= ends[own])
        start, own = found[inside] - left, own[inside]
        around_key = np.lib.stride_tricks.sliding_window_view(data, size)[start].astype(np.uint64)
        token = around_key @ codes[:size] + keys[own]
        _, group, times = np.unique(token, return_inverse=True, return_counts=True)
        start, own = start[times[group] > 1], own[times[group] > 1]
        np.minimum.at(low, own, start - PLACES + 1)
        np.maximum.at(high, own, start + span)
    return np.maximum(low, starts) - starts, np.minimum(high, ends) - starts


def _first_documents(strings: list[bytes], ids: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """For each passage of the strings the smallest id of those that hold it, by place in
    the strings laid end to end, and the strings' starts."""
    order, starts = suffix_array(strings)
    sizes = np.array([len(s) for s in strings])
    owner = np.repeat(np.arange(len(strings)), sizes)
    whole = order[order + span <= (starts + sizes)[owner[order]]]
    data = np.frombuffer(b"".join(strings), np.uint8)
    differs = np.ones(len(whole), bool)
    differs[1:] = False
    for at in range(0, span, 8):
        at = min(at, span - 8)
        eight = np.lib.stride_tricks.sliding_window_view(data, 8)[whole + at].copy().view(np.uint64).ravel()
        differs[1:] |= eight[1:] != eight[:-1]
    least = np.full(len(data), np.iinfo(np.int64).max)
    if len(whole):
        cuts = np.flatnonzero(differs)
        found = np.minimum.reduceat(ids[owner[whole]], cuts)
        least[whole] = np.repeat(found, np.diff(np.append(cuts, len(whole))))
    return least, starts


def _repeats(span: int):
    """Passages to remove as (doc_id, row_key, first, last + 1), from stretches sorted by key and document."""
    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "row_key", "first", "last")])

    def solve(strings, keys, first_ids, held, rows):
        if not held:
            return
        low, high = _comparable(strings, np.array(keys, np.int64).view(np.uint64), span)
        chosen = np.flatnonzero(high - low >= span)
        if not len(chosen):
            return
        parts = [strings[i][a:b] for i, a, b in zip(chosen.tolist(), low[chosen].tolist(), high[chosen].tolist())]
        least, found = _first_documents(parts, np.array(first_ids)[chosen], span)
        starts = np.full(len(strings), -1)
        starts[chosen] = found
        starts, low, passages = starts.tolist(), low.tolist(), (high - low - span + 1).tolist()
        for string, doc_id, row_key, start, _ in held:
            at = starts[string]
            if at < 0:
                continue
            start += low[string]
            flags = np.zeros(passages[string] + 2, bool)
            np.less(least[at : at + passages[string]], doc_id, out=flags[1:-1])
            edges = np.flatnonzero(flags[1:] != flags[:-1])
            rows.extend((doc_id, row_key, start + a, start + b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()))

    def run(batches):
        key, known = None, {}
        strings, keys, first_ids, held, size = [], [], [], [], 0
        group: list[tuple] = []
        rows: list[tuple] = []

        def close():
            """A stretch that is alone under its key has nothing to be compared with."""
            nonlocal size
            if len(known) > 1:
                base = len(strings)
                strings.extend(known)
                keys.extend([key] * len(known))
                first_ids.extend(doc_id for _, doc_id in known.values())
                held.extend((base + string, *rest) for string, *rest in group)
                size += sum(map(len, known))

        for batch in batches:
            for new, doc_id, row_key, start, n, text in zip(*(column.to_pylist() for column in batch.columns)):
                if new != key:
                    close()
                    key, known, group = new, {}, []
                    if size > ARRAY_BYTES:
                        solve(strings, keys, first_ids, held, rows)
                        strings, keys, first_ids, held, size = [], [], [], [], 0
                string, first = known.setdefault(text, (len(known), doc_id))
                if doc_id > first:
                    rows.append((doc_id, row_key, start, start + n))
                else:
                    group.append((string, doc_id, row_key, start, n))
            if rows:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)
                rows.clear()
        close()
        solve(strings, keys, first_ids, held, rows)
        if rows:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)

    return run


def _cut(span: int):
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, row_key, copy, text, repeats in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row_key", "copy", "text", "repeats"))):
                data = (text or "").encode("utf-8", "surrogatepass")
                if not repeats and not copy:
                    rows.append((doc_id, len(data), 0, 0, data))
                    continue
                change = np.zeros(len(data) + 1, np.int32)
                for repeat in repeats or ():
                    if repeat["row_key"] == row_key:
                        change[repeat["first"]] += 1
                        change[repeat["last"] + span - 1] -= 1
                if copy and len(data) >= span:
                    change[0] += 1
                gone = np.cumsum(change)[:-1] > 0
                edges = np.diff(np.concatenate([[False], gone]).astype(np.int8))
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if gone.any() else data
                rows.append((doc_id, len(data), int(gone.sum()), int((edges > 0).sum()), kept))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())], names=names)

    return run


def remove_repeated_spans(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """Remove each byte of a passage of `span` bytes that also starts in a document with
    a smaller id. Passages are judged on the input and never cross documents.

    Reads `doc_id` (integer) and `text`, others are ignored. Returns one row per input
    row: `doc_id`, `n_bytes`, `n_removed`, `n_spans` (unbroken removed runs) and `kept`, the
    other bytes in order. Null text is empty. Rows that share a doc_id do not count as
    earlier for each other. Rows without a doc_id are kept whole.
    """
    if span < GRAM_BYTES:
        raise ValueError(f"span must be at least {GRAM_BYTES}")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_key"), F.col("text").cast("string").alias("text"))
    whole = docs.filter("doc_id is not null and text is not null").select("doc_id", "row_key", F.sha2("text", 256).alias("same"))
    copies = materialize(whole.join(whole.groupBy("same").agg(F.min("doc_id").alias("first")), "same")
                         .filter("doc_id > first").select("row_key").distinct().withColumn("copy", F.lit(True)), "copies")
    docs = docs.join(copies, "row_key", "left")
    # Equal keys meet sorted, so a task reads them as a stream whatever their number.
    shared = (docs.filter("copy is null and doc_id is not null").select("doc_id", "text").mapInArrow(_keys(span), "key long, doc_id long")
              .repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(_shared, "key long, doc_id long")
              .groupBy("doc_id").agg(F.collect_set("key").alias("keys")))
    # Both joins of the texts are by document and read one shuffle of them.
    docs = docs.hint("merge")
    repeats = (docs.join(shared, "doc_id", "left").select("doc_id", "row_key", "keys", "copy", "text")
               .mapInArrow(_texts_of_keys(span), "key long, doc_id long, row_key long, start long, n long, bytes binary")
               .repartition("key").sortWithinPartitions("key", "doc_id")
               .mapInArrow(_repeats(span), "doc_id long, row_key long, first long, last long")
               .groupBy("doc_id").agg(F.collect_list(F.struct("row_key", "first", "last")).alias("repeats")))
    return (docs.join(repeats, "doc_id", "left").select("doc_id", "row_key", "copy", "text", "repeats")
            .mapInArrow(_cut(span), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def document_repeated_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated passages of the whole documents table, with the remaining bytes as a digest."""
    found = remove_repeated_spans(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
