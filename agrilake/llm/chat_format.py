"""Chat formatting by prefix-target expansion: every assistant turn becomes an example of its own.

An example is the text of the conversation up to and including one reply, and only that reply is trained
on. So a conversation's first turns are written again for each of its replies, as a model sees them.

A turn is written as `### role: text</turn>` and a line break. A backslash goes before each backslash,
`###` and `</turn>` inside a text, and before colons in a role, so any text can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTROL = r"(\\|###|</turn>)"
CONTROL_IN_ROLE = r"(\\|###|</turn>|:)"
END = "</turn>\n"
TURN = re.compile(r"### ((?:[^\\:]|\\.)*+): ((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escaped(text: Column, control: str = CONTROL) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), control, r"\\$1")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def examples(conversations: DataFrame) -> DataFrame:
    """One row for each reply: the conversation's text up to its end, and where the reply lies in that text.

    conversations: conv_id, turn, role and text; other columns are not read. Turns go by their number, then
    role, then text; repeated rows are turns of their own. Null roles and texts are empty. `example` numbers a
    conversation's rows from 0. `loss_start` and `loss_end` bound the reply. Where the last turn is no reply, one more
    row holds the whole conversation and has no bounds, so that no turn is lost.
    """
    head = F.concat(F.lit("### "), escaped(F.col("role"), CONTROL_IN_ROLE), F.lit(": "))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = conversations.select("conv_id", "turn", "role", "text", head.alias("head"), escaped(F.col("text")).alias("body"))
    turns = turns.withColumn("written", F.concat("head", "body", F.lit(END))).withColumn("reply", F.coalesce(F.col("role") == "assistant", F.lit(False)))
    rows = turns.select(
        "conv_id",
        "reply",
        F.length("body").alias("chars"),
        F.collect_list("written").over(so_far).alias("turns"),
        (F.count(F.when(F.col("reply"), 1)).over(so_far) - F.col("reply").cast("int")).alias("example"),
        F.lead(F.lit(False), 1, True).over(order).alias("last"),
    )
    rows = rows.filter("reply or last").withColumn("text", F.array_join("turns", ""))
    end = F.when(F.col("reply"), F.length("text") - len(END))
    return rows.select("conv_id", "example", "text", (end - F.col("chars")).alias("loss_start"), end.alias("loss_end"))


def example_texts(rows: DataFrame) -> DataFrame:
    """The rows of `examples` to train on: those that end in a reply."""
    return rows.filter("loss_end is not null")


class Reader:
    """Digests of one conversation, read back from its examples. The last one holds all turns."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.chars, self.loss_chars, self.loss, self.text = conv_id, 0, 0, hashlib.sha256(), ""

    def add(self, text: str, start: int | None, end: int | None) -> None:
        self.text = text
        self.chars += len(text)
        if start is not None:
            trained = unescape(text[start:end])
            self.loss_chars += len(trained)
            self.loss.update(trained.encode())

    def row(self) -> tuple:
        turns, digest = 0, hashlib.sha256()
        for turns, turn in enumerate(TURN.finditer(self.text), 1):
            role, text = map(unescape, turn.groups())
            digest.update(f"{role}\n{text}\n".encode())
        return self.conv_id, turns, digest.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(rows: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, from rows of `examples`. `formatted_chars` counts all its examples."""
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = rows.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for conv_id, *example in zip(*(batch[x] for x in ("conv_id", "text", "loss_start", "loss_end"))):
                conv_id = conv_id.as_py()
                if now is None or now.conv_id != conv_id:
                    done += [now.row()] if now else []
                    now = Reader(conv_id)
                now.add(*(x.as_py() for x in example))
            if done:
                yield table(done, id_type)
                done = []
        if now:
            yield table([now.row()], id_type)

    def table(found: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        ids, *rest = zip(*found)
        return pa.RecordBatch.from_arrays([pa.array(ids, id_type), *map(pa.array, rest)], columns)

    # The window has dealt conversations to partitions and put their turns in order.
    return rows.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations and return what can be read back from the result, one row for each."""
    return read_back(examples(conversations))
