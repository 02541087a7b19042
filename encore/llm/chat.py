"""Chat formatting: conversations of typed content parts as one training text.

A turn's content is a list of parts: text, or an image, a sound or a document.  A
visitor flattens them in order.  Text is escaped so that it can never be read
as markup; every other part becomes a placeholder with its number, and its reference
and the number of tokens it expands to are recorded beside the text.

Markup is ``<|turn|>role<|says|>content<|end|>``.  In roles and texts a backslash stands
before every ``<`` and every backslash, so markup's ``<`` is the only one without.
"""

from __future__ import annotations

import hashlib
import math
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
MARKED_TURN = re.compile(r"<\|turn\|>((?:[^<\\]|\\.)*+)<\|says\|>((?:[^<\\]|\\.|<\|(?:image|audio|document):\d+\|>)*+)<\|end\|>", re.S)
ESCAPED = re.compile(r"\\(.)", re.S)
PARTS = "array<struct<type:string, text:string, uri:string, width:int, height:int, seconds:double, pages:int>>"
FORMATTED = ("conv_id long, formatted string, loss array<struct<start:int, end:int>>, "
             "attachments array<struct<type:string, uri:string, tokens:int>>")


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<", "\\<")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


class Attachment(NamedTuple):
    type: str
    uri: str | None
    tokens: int


class PartVisitor:
    """Flattens content parts and collects the attachments it meets.

    An image expands to a token for every ``tile`` by ``tile`` pixels, a sound to
    ``per_second`` tokens a second, a document to ``per_page`` tokens a page.  Missing
    sizes count as the smallest attachment of the type.  Parts of another type,
    or of none, are read as text.
    """

    def __init__(self, tile: int = 28, per_second: float = 25.0, per_page: int = 512):
        self.tile, self.per_second, self.per_page = tile, per_second, per_page
        self.attachments: list[Attachment] = []

    def visit(self, part: dict) -> str:
        return getattr(self, f"visit_{part.get('type')}", self.visit_text)(part)

    def visit_text(self, part: dict) -> str:
        return escape(part.get("text") or "")

    def visit_image(self, part: dict) -> str:
        across, down = (math.ceil((part.get(side) or 1) / self.tile) for side in ("width", "height"))
        return self._attach("image", part, across * down)

    def visit_audio(self, part: dict) -> str:
        return self._attach("audio", part, max(1, math.ceil((part.get("seconds") or 0) * self.per_second)))

    def visit_document(self, part: dict) -> str:
        return self._attach("document", part, (part.get("pages") or 1) * self.per_page)

    def _attach(self, kind: str, part: dict, tokens: int) -> str:
        self.attachments.append(Attachment(kind, part.get("uri"), tokens))
        return f"<|{kind}:{len(self.attachments)}|>"


def format_turns(turns: list[dict]) -> tuple[str, list[tuple[int, int]], list[Attachment]]:
    """The formatted text, the ranges a model is trained to write, and the attachments."""
    visitor, pieces, loss, at = PartVisitor(), [], [], 0
    for turn in turns:
        role = turn["role"] or ""
        head = f"{TURN}{escape(role)}{SAYS}"
        content = "".join(map(visitor.visit, turn["content"] or []))
        at += len(head)
        if role == "assistant":
            loss.append((at, at + len(content)))
        at += len(content) + len(END)
        pieces += [head, content, END]
    return "".join(pieces), loss, visitor.attachments


def format_conversations(rows: DataFrame) -> DataFrame:
    """One formatted text per conversation.

    ``rows`` has ``conv_id, turn, role`` and either ``content``, an array of typed parts,
    or ``text``, read as one text part; other columns are ignored.  Turns stand in order of
    ``turn``, null first; ties stand in order of role and content, and repeated rows are repeated
    turns.  A null role or text is empty.  Returns ``conv_id, formatted, loss,
    attachments``; ``loss`` has the ranges of assistant content, in code points.
    A conversation is one training text, so one task holds all of it.
    """
    content = F.col("content").cast(PARTS) if "content" in rows.columns else F.array(F.struct(
        F.lit("text").alias("type"), F.coalesce("text", F.lit("")).alias("text"),
        *[F.lit(None).cast(t).alias(n) for n, t in
          (("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]))
    turns = rows.select(F.col("conv_id").cast("long").alias("conv_id"),
                        F.struct("turn", "role", content.alias("content")).alias("entry"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("turns"))

    def per_batch(batches):
        for batch in batches:
            done = [format_turns(turns) for turns in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([d[0] for d in done], pa.string()),
                pa.array([[{"start": a, "end": b} for a, b in d[1]] for d in done],
                         pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                pa.array([[a._asdict() for a in d[2]] for d in done],
                         pa.list_(pa.struct([("type", pa.string()), ("uri", pa.string()), ("tokens", pa.int32())])))],
                ["conv_id", "formatted", "loss", "attachments"])

    return whole.mapInArrow(per_batch, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation; placeholders stay as they are."""
    turns, at = [], 0
    while at < len(formatted):
        found = MARKED_TURN.match(formatted, at)
        if found is None:
            raise ValueError(f"no turn begins at character {at}")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say, read back from their text.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``.  The first digest covers role, line feed, text, line feed
    of each turn; the second all text in the loss ranges.
    """
    def per_batch(batches):
        for batch in batches:
            rows = []
            for name, text, loss in zip(*(batch.column(i).to_pylist() for i in range(3))):
                turns = read_turns(text)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                learned = "".join(unescape(text[r["start"]:r["end"]]) for r in loss)
                rows.append((name, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [
                "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        per_batch, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                   "formatted_chars long")
