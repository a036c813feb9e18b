"""Conversations out of reply trees, in a chat template.

Messages point to the message they reply to.  Iterative self-joins follow the
replies by doubling steps, so a thread of n messages takes log2(n) joins; every
path from a root to a leaf is a branch, ranked by its messages' total score,
and each chosen branch is written as one conversation.

A turn is written ``<|im_start|>role\\ntext<|im_end|>\\n``.  Inside texts and
roles a backslash is doubled and ``<|`` becomes ``<\\|``, so no text can look
like a turn's mark, and reading undoes it exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.workspace import work_root

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.S)


def format_turns(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and where (in code points) the texts to
    learn from lie: those of the role `learn`."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role).replace(chr(10), chr(92) + 'n')}\n", escape(text)
        if role == learn:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += (head, body, f"{END}\n")
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that `format_turns` wrote."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, text = part.removesuffix(f"{END}\n").split("\n", 1)
        turns.append((unescape(role), unescape(text)))
    return turns


def branches(messages: DataFrame, best: int | None = None) -> DataFrame:
    """The root-to-leaf paths of reply trees, best first.

    ``messages`` has ``tree``, ``message`` (unique in its tree), ``parent``
    (null for a root) and ``score``.  Returns ``tree``, ``branch`` (from 1, by
    total score, ties to the smaller leaf), ``message`` and ``depth`` (from 0).
    With `best`, only so many branches of each tree are kept.

    A message whose parent isn't there counts as a root, and a null score as 0.
    Messages that reply to each other in a ring have no root and no branch.
    """
    work_root(messages.sparkSession)
    nodes = messages.select("tree", "message", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    known = nodes.select("tree", F.col("message").alias("parent"), F.lit(True).alias("known"))
    # Each message's ancestor 2^k replies up, and the score on the way there.
    jumps = [nodes.join(known, ["tree", "parent"], "left").select("tree", "message", F.when(F.col("known"), F.col("parent")).alias("up"), "score").checkpoint()]
    total = jumps[0].select("tree", "message", "up", "score", F.lit(1).alias("length"))
    limit = nodes.count()
    while not jumps[-1].where("up is not null").isEmpty() and 1 << (len(jumps) - 1) <= limit:
        above = total.select("tree", F.col("message").alias("up"), F.col("up").alias("further"), F.col("score").alias("more"), F.col("length").alias("longer"))
        # Messages that have reached their root aren't joined again.
        climbed = total.where("up is not null").join(above, ["tree", "up"]).select(
            "tree", "message", F.col("further").alias("up"), (F.col("score") + F.col("more")).alias("score"), (F.col("length") + F.col("longer")).alias("length"))
        total = climbed.unionByName(total.where("up is null")).checkpoint()
        jumps.append(total.select("tree", "message", "up"))
    inner = nodes.where("parent is not null").select("tree", F.col("parent").alias("message")).distinct()
    leaves = total.where("up is null").join(inner, ["tree", "message"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "message"))
    leaves = leaves.select("tree", "message", "length", rank.alias("branch"))
    path = (leaves.where(F.col("branch") <= best) if best else leaves).select("tree", "branch", "message", (F.col("length") - 1).alias("depth"))
    for k in reversed(range(len(jumps))):
        up = jumps[k].where("up is not null").select("tree", "message", "up")
        path = path.unionByName(path.join(up, ["tree", "message"]).select("tree", "branch", F.col("up").alias("message"), (F.col("depth") - (1 << k)).alias("depth"))).checkpoint()
    return path


def format_branches(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One conversation for each branch: ``tree``, ``branch``, ``formatted`` and
    ``learn``, the spans (start, end) of the assistant's texts in it.

    ``messages`` has ``role`` and ``text`` besides the columns of `branches`;
    null ones count as empty.  A conversation is one row, so its own length is
    all that a task has to hold.
    """
    said = messages.select("tree", "message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = branches(messages, best).join(said, ["tree", "message"]).groupBy("tree", "branch").agg(F.sort_array(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))
    schema = "tree bigint, branch int, formatted string, learn array<struct<start:int,end:int>>"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            done = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in rows["turns"]]
            yield pd.DataFrame({"tree": rows["tree"], "branch": rows["branch"], "formatted": [f for f, _ in done], "learn": [[{"start": a, "end": b} for a, b in spans] for _, spans in done]})

    return turns.mapInPandas(write, schema)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What each conversation of `format_branches` says when it is read back:
    ``tree``, ``branch``, ``n_turns``, the SHA-256 of its turns (role, newline,
    text, newline), and the length and SHA-256 of the text to learn from."""
    schema = "tree bigint, branch int, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for tree, branch, text, spans in rows[["tree", "branch", "formatted", "learn"]].itertuples(index=False):
                turns = read_turns(text)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                out.append((tree, branch, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(out, columns=["tree", "branch", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInPandas(read, schema)
