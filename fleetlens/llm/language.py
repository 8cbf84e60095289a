"""Language identification by cross-parsing entropy.

A suffix automaton of labelled text per language knows every substring of it. A
text is cut into phrases, each the longest match with that language's sample from
where the last one ended. The better a sample predicts a text, the fewer phrases
the text needs; the language with the fewest phrases per letter wins.

Automata are fitted on a bounded sample per language (`sample_chars`), so they fit
any executor. Whole texts are parsed, many at once, one character a step.
"""

from __future__ import annotations

import random
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNDETERMINED = "und"
SAMPLE_CHARS = 30_000
SAMPLE_DOCS = 200
#: Texts are parsed in pieces of this many characters; each piece starts a phrase.
PIECE = 1024
PIECES_AT_ONCE = 16_384


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, a space for anything else."""
    table = np.full(0x110000, 32, np.int32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _letters_of(text: str) -> np.ndarray:
    """Lower-case letters of a text, each run of other characters as one space."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = codes != 32
    keep[1:] |= codes[:-1] != 32
    return codes[keep]


def suffix_automaton(symbols: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the minimal automaton of all substrings of `symbols`, per state."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols.tolist():
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in step[state]:
            step[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = step[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(step)
                step.append(step[target].copy())
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and step[state].get(symbol) == target:
                    step[state][symbol] = copy
                    state = link[state]
        last = new
    return step


class Automata:
    """One automaton per sample, in tables that grow with the samples' characters and not
    with the number of different ones.

    A state's transitions lie at its `base` plus their symbols, between those of other
    states: a place of `target` counts only for the state that `owner` names there."""

    def __init__(self, samples: tuple[str, ...]):
        texts = [_letters_of(sample) for sample in samples]
        alphabet = np.unique(np.concatenate(texts))
        #: The symbol of each code point; 0 is in no sample.
        self.symbol = np.zeros(0x110000, np.min_scalar_type(len(alphabet)))
        self.symbol[alphabet] = np.arange(1, len(alphabet) + 1)
        states: list[dict[int, int]] = []
        starts = []
        for text in texts:
            first = len(states)
            starts.append(first)
            states += [{symbol: first + to for symbol, to in step.items()} for step in suffix_automaton(self.symbol[text])]
        self.starts = np.array(starts, np.int32)
        #: The state after the first character of a phrase; the start again if no phrase begins so.
        self.entry = np.repeat(self.starts[:, None], len(alphabet) + 1, axis=1)
        for row, first in zip(self.entry, starts):
            row[list(states[first])] = list(states[first].values())
        self._place(states, len(alphabet) + 1)

    def _place(self, states: list[dict[int, int]], width: int) -> None:
        """Find a free place for each state by trial, those with most transitions first."""
        room = 4 * sum(map(len, states)) + 1
        owner, target, base = array("i", [-1]) * (room + width), array("i", [-1]) * (room + width), array("i", [0]) * len(states)
        draw = random.Random(0).random
        for state in sorted(range(len(states)), key=lambda state: -len(states[state])):
            at = int(draw() * room)
            while any(owner[at + symbol] >= 0 for symbol in states[state]):
                at = int(draw() * room)
            base[state] = at
            for symbol, to in states[state].items():
                owner[at + symbol], target[at + symbol] = state, to
        self.owner, self.target, self.base = (np.array(table, np.int32) for table in (owner, target, base))

    def follow(self, state: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states of each automaton (rows), and where a new phrase had to begin."""
        place = self.base[state] + symbols
        ended = self.owner[place] != state
        return np.where(ended, self.entry[:, symbols], self.target[place]), ended


@lru_cache(maxsize=2)
def _automata(samples: tuple[str, ...]) -> Automata:
    return Automata(samples)


def phrases(texts: list[np.ndarray], samples: tuple[str, ...]) -> np.ndarray:
    """Number of phrases that each text needs with each sample."""
    automata = _automata(samples)
    out = np.zeros((len(texts), len(samples)), np.int64)
    pieces = [(i, at) for i, text in enumerate(texts) for at in range(0, len(text), PIECE)]
    for first in range(0, len(pieces), PIECES_AT_ONCE):
        part = pieces[first : first + PIECES_AT_ONCE]
        sizes = np.array([min(PIECE, len(texts[i]) - at) for i, at in part])
        order = np.argsort(-sizes, kind="stable")
        grid = np.zeros((sizes.max(), len(part)), automata.symbol.dtype)
        for column, k in enumerate(order):
            i, at = part[k]
            grid[: sizes[k], column] = automata.symbol[texts[i][at : at + PIECE]]
        active = np.searchsorted(-sizes[order], -np.arange(len(grid)), "left")
        state = np.repeat(automata.starts[:, None], len(part), axis=1)
        count = np.ones((len(samples), len(part)), np.int64)
        for symbols, n in zip(grid, active):
            # A letter outside the sample ends a phrase, and the next one begins after it.
            state[:, :n], ended = automata.follow(state[:, :n], symbols[:n])
            count[:, :n] += ended
        np.add.at(out, np.array([i for i, _ in part])[order], count.T)
    return out


def _identify(samples: dict[str, str]):
    names, texts = list(samples), tuple(samples.values())

    def run(batches):
        for batch in batches:
            column = batch.column("text")
            langs, scores = [], []
            for start in range(0, len(column), 1024):
                own = [_letters_of(text or "") for text in column.slice(start, 1024).to_pylist()]
                counts = phrases(own, texts) if names else np.zeros((len(own), 0))
                for letters, needed in zip(own, counts):
                    if not names or not (letters != 32).any():
                        langs.append(UNDETERMINED)
                        scores.append(0.0)
                    else:
                        best = int(needed.argmin())
                        langs.append(names[best])
                        scores.append(1 - needed[best] / (len(letters) + 1))
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.record_batch([*(batch.column(name) for name in kept), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                  names=[*kept, "lang_pred", "score"])

    return run


def _equal_part(sizes: list[int], total: int) -> int:
    """Characters to take at most from each text so that together they have up to `total`."""
    for taken, size in enumerate(sorted(sizes)):
        share = total // (len(sizes) - taken)
        if size > share:
            return share
        total -= size
    return max(sizes)


def language_samples(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS, sample_docs: int = SAMPLE_DOCS) -> dict[str, str]:
    """Up to `sample_chars` characters of text per language, in equal parts from up to
    `sample_docs` different texts. A hash of the text picks it and the place of its part,
    so copies count once and a common header does not stand for the texts below it."""
    texts = (labelled.filter("lang is not null and length(trim(text)) > 0")
             .select("lang", F.xxhash64("text").alias("pick"), F.length("text").alias("size"), "text"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("pick", "size"))
    picked: dict[str, list] = {}
    for row in texts.select("lang", "pick", "size").distinct().withColumn("turn", turn).filter(F.col("turn") <= sample_docs).collect():
        picked.setdefault(row.lang, []).append(row)
    parts = [(row.lang, row.pick, _equal_part([r.size for r in rows], sample_chars)) for rows in picked.values() for row in rows]
    chosen = labelled.sparkSession.createDataFrame(parts, "lang string, pick long, part int")
    start = F.pmod("pick", F.greatest(F.col("size") - F.col("part"), F.lit(0)) + 1).cast("int") + 1
    found = texts.join(F.broadcast(chosen), ["lang", "pick"]).select("lang", "pick", F.substring("text", start, F.col("part")).alias("part")).distinct()
    samples: dict[str, str] = {}
    for row in sorted(found.collect()):
        samples[row.lang] = samples.get(row.lang, "") + " " + row.part
    return samples


def identify_language(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """Add `lang_pred` and `score` to the rows of `docs`, whose other columns are kept.

    Reads `text` alone. `score` is 1 minus the phrases per letter: near 1 for text
    like the language's sample, near 0 for text like none. Null text and text
    without a letter give `und` and 0, as does an empty `samples`. Ties go to the
    first language in code point order.
    """
    docs = docs.drop("lang_pred", "score").withColumn("text", F.col("text").cast("string"))
    kept = docs.drop("text")
    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(_identify(dict(sorted(samples.items()))), schema)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the checksum of an id, as text, falls in one of `folds` parts."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of each of the whole documents, learned from three of four parts."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").withColumn("held_out", in_fold(F.col("doc_id"), 4, 2))
    samples = language_samples(docs.filter("not held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), samples)
