"""Chat formatting of reply trees.

Messages name the message they answer. Iterative self-joins follow these links, twice
as far each round, until every message knows its way to the root: the number of
joins grows with the logarithm of the longest conversation. Leaves are ranked by
the score of their path, and each chosen path becomes one conversation text with a
loss mask over the assistant's words.

Template: `<|im_start|>role`, a line feed, the text, `<|im_end|>` and a line feed per
turn. Inside texts a `<|`, also one with backslashes between its characters, gets
one more backslash, so no text can forge a control string and reading a formatted
conversation gives back exactly what went in.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.sources.scratch import materialize

START, END = "<|im_start|>", "<|im_end|>\n"
_PLAIN, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<(\\*)\\\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return _PLAIN.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def _unescape_role(role: str) -> str:
    return unescape(role.replace("%0A", "\n").replace("%25", "%"))


def format_turns(turns: Sequence[tuple[str, str]], learned_role: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """Formatted text of (role, text) turns, and the character ranges to learn."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{_escape_role(role)}\n", escape(text)
        if role == learned_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _paths(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Jump tables (node, up) over 1, 2, 4, ... links, and (node, steps, total) to the root."""
    known = messages.select(F.col("node_id").alias("known"))
    current = materialize(
        messages.join(known, F.col("parent_id") == F.col("known"), "left")
        .select(F.col("node_id").alias("node"), F.col("known").alias("up"), F.lit(1).cast("bigint").alias("steps"), F.col("score").alias("total")), "jumps")
    limit = current.count()
    jumps, arrived = [], current.filter("up is null")
    current = current.filter("up is not null")
    while current.limit(1).count() and 2 ** len(jumps) <= limit:
        jumps.append(current.select("node", "up"))
        # Only messages still on their way move; those that have arrived end a jump.
        ahead = current.unionByName(arrived).select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("steps").alias("_steps"), F.col("total").alias("_total"))
        moved = materialize(current.join(ahead, "up").select("node", F.col("_up").alias("up"), (F.col("steps") + F.col("_steps")).alias("steps"),
                                                             (F.col("total") + F.col("_total")).alias("total")), "jumps")
        arrived = arrived.unionByName(moved.filter("up is null"))
        current = moved.filter("up is not null")
    return jumps, arrived.drop("up")


def _format(batches: Iterator[pd.DataFrame], learned_role: str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        made = [format_turns([(t["role"], t["text"]) for t in turns], learned_role) for turns in batch["turns"]]
        yield batch.drop(columns="turns").assign(formatted=[m[0] for m in made], loss_spans=[[{"start": a, "end": b} for a, b in m[1]] for m in made])


def format_reply_trees(messages: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """The `branches` best root-to-leaf paths of each tree as formatted conversations.

    Reads `tree_id`, `node_id` (unique string), `parent_id`, `role`, `text` and `score`.
    A path's rank is its mean score, then its length, then the smaller leaf id. Null
    text, role and score count as empty, empty and 0. A parent that does not exist
    makes a root; messages whose links run in a circle reach no root and are left
    out. Returns `tree_id`, `leaf_id`, `branch` from 1, `path_score`, `formatted` and
    `loss_spans` (character ranges `start` to `end`, end exclusive).
    """
    messages = materialize(messages.select(
        "tree_id", "node_id", "parent_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")), "messages")
    jumps, depths = _paths(messages)
    leaves = (messages.join(messages.select(F.col("parent_id").alias("node_id")), "node_id", "left_anti").select("tree_id", "node_id")
              .join(depths.withColumnRenamed("node", "node_id"), "node_id"))
    order = Window.partitionBy("tree_id").orderBy(F.desc("path_score"), F.desc("steps"), "leaf_id")
    chosen = materialize(
        leaves.select("tree_id", F.col("node_id").alias("leaf_id"), "steps", (F.col("total") / F.col("steps")).alias("path_score"))
        .withColumn("branch", F.row_number().over(order)).filter(F.col("branch") <= branches), "leaves")
    path = chosen.select("leaf_id", F.col("leaf_id").alias("node"))
    for jump in reversed(jumps):
        path = materialize(path.unionByName(path.join(jump, "node").select("leaf_id", F.col("up").alias("node"))), "path")
    turns = (path.join(depths.select("node", "steps"), "node").join(messages.select(F.col("node_id").alias("node"), "role", "text"), "node")
             .groupBy("leaf_id").agg(F.sort_array(F.collect_list(F.struct("steps", "role", "text"))).alias("turns")))
    return (chosen.join(turns, "leaf_id").select("tree_id", "leaf_id", "branch", "path_score", "turns")
            .mapInPandas(lambda batches: _format(batches, learned_role), chosen.select("tree_id", "leaf_id", "branch", "path_score").schema.simpleString()[7:-1]
                         .replace(":", " ") + ", formatted string, loss_spans array<struct<start: bigint, end: bigint>>"))


def chained_messages(conversations: DataFrame) -> DataFrame:
    """Conversation rows (`conv_id`, `turn`, `role`, `text`) as reply trees: each row answers
    the one before it by turn, then role and text. Null turns come first; rows with a
    null `conv_id` are one conversation."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = lambda place: F.concat_ws("/", F.coalesce(F.col("conv_id").cast("string"), F.lit("none")), place.cast("string"))
    return (conversations.select("conv_id", "turn", "role", "text").withColumn("place", F.row_number().over(order))
            .select(F.col("conv_id").alias("tree_id"), node(F.col("place")).alias("node_id"),
                    F.when(F.col("place") > 1, node(F.col("place") - 1)).alias("parent_id"), "role", "text", F.lit(0.0).alias("score")))


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sha = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
    for batch in batches:
        rows = []
        for conv_id, formatted, spans in zip(batch["tree_id"], batch["formatted"], batch["loss_spans"]):
            turns = parse_turns(formatted)
            loss = "".join(unescape(formatted[s["start"] : s["end"]]) for s in spans)
            rows.append((conv_id, len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(loss), sha(loss), len(formatted)))
        yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]).astype({"conv_id": "Int64"})


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations, read them back and return sizes and digests of the
    turns and of the text under the loss mask."""
    return (format_reply_trees(chained_messages(conversations)).select("tree_id", "formatted", "loss_spans")
            .mapInPandas(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
