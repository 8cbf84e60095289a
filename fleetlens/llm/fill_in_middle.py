"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A model learns to fill gaps from texts whose middle comes after the parts around it. Texts
are cut only between units, which are lines or characters. To find the end of the k-th
unit without scanning, the UTF-8 bytes are viewed as 64-bit words: arithmetic on a whole
word marks the bytes that end a unit, counting the marks per word gives running totals,
a binary search in the totals finds the word, and the marks inside it the byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetlens.llm import texts

#: Marks of the prefix, the suffix and the middle in the output.
SENTINELS = ("<P>", "<S>", "<M>")
SEED = 7
FIM_PERCENT = 100
SPM_PERCENT = 50

_LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
_HIGH = np.uint64(0x8080808080808080)
_NEWLINES = np.uint64(0x0A0A0A0A0A0A0A0A)
_ONE, _THREE, _SEVEN = np.uint64(1), np.uint64(3), np.uint64(7)


def line_ends(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a line feed."""
    x = words ^ _NEWLINES
    return ~(((x & _LOW) + _LOW) | x) & _HIGH


def character_starts(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that starts a character: all but 10xxxxxx."""
    return ~(words & ~(words << _ONE)) & _HIGH


class Marks:
    """Marked bytes of a text, which can be counted before a byte and found by number."""

    def __init__(self, words: np.ndarray, mark):
        self.marks = mark(words)
        self.totals = np.concatenate([[0], np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)])

    def count(self, position: np.ndarray) -> np.ndarray:
        """Marked bytes before each byte position."""
        word, inside = position >> 3, (position & 7).astype(np.uint64)
        before = self.marks[np.minimum(word, len(self.marks) - 1)] & ((_ONE << (inside << _THREE)) - _ONE)
        return self.totals[word] + np.bitwise_count(before)

    def find(self, number: np.ndarray) -> np.ndarray:
        """Byte position of each marked byte by its number, from 0."""
        word = np.minimum(np.searchsorted(self.totals, number, "right") - 1, len(self.marks) - 1)
        left, marks = number - self.totals[word], self.marks[word]
        for step in range(7):  # drop the lowest mark until the wanted one is lowest
            marks = np.where(left > step, marks & (marks - _ONE), marks)
        lowest = marks & (~marks + _ONE)
        return (word << 3) + (np.bitwise_count(lowest - _ONE) >> 3)


def _words(data: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(data) // 8 + 1) * 8, np.uint8)
    padded[: len(data)] = data
    return padded.view("<u8")


def _cut(unit: str, words: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Number of units of each text, and a function from a number of units to its end."""
    characters = Marks(words, character_starts)
    if unit == "character":
        first = characters.count(starts)
        n = characters.count(ends) - first
        # A character ends where the next one starts.
        wanted = lambda units: np.where(units < n, characters.find(np.minimum(first + units, max(characters.totals[-1] - 1, 0))), ends)
        return characters, n, wanted
    lines = Marks(words, line_ends)
    first = lines.count(starts)
    full = lines.count(ends) - first
    n = full + ((ends > starts) & (data[np.maximum(ends, 1) - 1] != 10) if len(data) else 0)

    def wanted(units):
        found = lines.find(np.clip(first + units - 1, 0, max(lines.totals[-1] - 1, 0))) + 1
        return np.where(units == 0, starts, np.where(units > full, ends, found))

    return characters, n, wanted


def _draws(doc_ids: pa.Array, seed: int) -> np.ndarray:
    """Four numbers per document that depend only on its id and the seed."""
    digests = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in doc_ids.to_pylist())
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


ADDED = [StructField("n_units", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
         StructField("middle_chars", LongType()), StructField("output", StringType())]


def _transform(names: list[str], unit: str, seed: int, fim_percent: int, spm_percent: int, sentinels: tuple[str, ...]):
    marks = [s.encode() for s in sentinels]
    p, s, m = marks

    def block(batch: pa.RecordBatch, row: int, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        rows = batch.slice(row, len(offsets) - 1)
        draws = _draws(rows.column("doc_id"), seed)
        starts, ends = offsets[:-1], offsets[1:]
        characters, n, unit_end = _cut(unit, _words(data), data, starts, ends)
        a, b = draws[:, 0] % (n + 1), draws[:, 1] % (n + 1)
        first, second = unit_end(np.minimum(a, b)), unit_end(np.maximum(a, b))
        at = characters.count(np.stack([starts, first, second]))
        raw, forms, outputs = data.tobytes(), [], []
        for i, (start, x, y, end) in enumerate(zip(starts.tolist(), first.tolist(), second.tolist(), ends.tolist())):
            if start == end or draws[i, 2] % 100 >= fim_percent or any(raw.find(mark, start, end) >= 0 for mark in marks):
                forms.append("plain")
                outputs.append(raw[start:end])
            elif draws[i, 3] % 100 < spm_percent:
                forms.append("spm")
                outputs.append(b"".join((s, raw[y:end], p, raw[start:x], m, raw[x:y])))
            else:
                forms.append("psm")
                outputs.append(b"".join((p, raw[start:x], s, raw[y:end], m, raw[x:y])))
        plain = np.array([form == "plain" for form in forms])
        added = [pa.array(n), pa.array(forms), pa.array(at[1] - at[0], mask=plain), pa.array(at[2] - at[1], mask=plain),
                 pa.array(outputs, pa.binary()).cast(pa.string())]
        return pa.record_batch([*(rows.column(c) for c in names[: -len(added)]), *added], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in texts.blocks(batch.column("text")):
                yield block(batch, *found)

    return run


def _check_sentinels(sentinels: tuple[str, ...]) -> None:
    """Marks must be found again where they were set, whatever text is around them."""
    overlap = any(a[-k:] == b[:k] for a in sentinels for b in sentinels for k in range(1, min(len(a), len(b)) + (a != b)))
    if len(set(sentinels)) != 3 or not all(sentinels) or overlap or any(a in b for a in sentinels for b in sentinels if a != b):
        raise ValueError(f"sentinels {sentinels} must be three texts that cannot overlap")


def fill_in_middle(docs: DataFrame, unit: str = "line", seed: int = SEED, fim_percent: int = FIM_PERCENT,
                   spm_percent: int = SPM_PERCENT, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """Cut each text between units and move its middle to the end.

    Reads `doc_id` and `text`. All columns are kept; those with the added names are
    replaced: `n_units` (lines, with their line feed, or characters), `form`,
    `prefix_chars` and `middle_chars` (characters) and `output`. The form is `psm`
    (prefix, suffix, middle), `spm` (suffix, prefix, middle) in `spm_percent` of 100
    cases, or `plain`, the text as it is. Plain are 100 - `fim_percent` of 100 texts, and
    all that are null, empty or hold a sentinel. Cuts and forms depend on doc_id and seed
    only, so repeated rows get the same ones. Null text
    counts as empty text, a null doc_id as an empty one.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unit must be 'line' or 'character', not {unit!r}")
    _check_sentinels(sentinels)
    docs = docs.drop(*(field.name for field in ADDED)).withColumn("text", F.col("text").cast("string"))
    schema = StructType([*docs.schema.fields, *ADDED])
    return docs.mapInArrow(_transform(schema.names, unit, seed, fim_percent, spm_percent, sentinels), schema)


def restored(output: Column, form: Column, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The text that an output was made of."""
    parts = F.split(output, "|".join(f"\\Q{s}\\E" for s in sentinels))
    part = lambda *order: F.concat(*[F.element_at(parts, i) for i in order])
    return F.when(form == "psm", part(2, 4, 3)).when(form == "spm", part(3, 4, 2)).otherwise(output)


def document_fill_in_middle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forms, sizes and digests of the transformed texts of the whole documents table."""
    made = fill_in_middle(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       digest(F.col("output")).alias("output_sha256"),
                       digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
