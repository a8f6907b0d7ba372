"""Chat turns as one marked-up training text, and back.

A turn reads ``<|role|>content<|end|>`` and a line feed. Inside roles and texts a backslash stands before
every backslash, ``<`` and ``|``, so no text can imitate a mark and every text can be restored. A part
that is not text leaves a numbered placeholder such as ``<|image:0|>``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens that a placeholder stands for, per unit of the part's size: image tiles, seconds, pages.
EXPANDED_TOKENS = {"image": 256, "audio": 25, "document": 1024}
LOSS_ROLE = "assistant"

_TURN = re.compile(r"<\|((?:[^\\|]|\\.)*)\|>(.*?)<\|end\|>\n", re.S)
_PLACEHOLDER = re.compile(r"<\|\w+:\d+\|>")
_ESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([\\<|])", r"\\$1")


def text_part(text: Column) -> Column:
    """A plain text as the list of parts that ``format_turns`` takes."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("size")))


def _visit(part: Column, number: Column) -> Column:
    """What one part leaves in the text."""
    mark = F.concat(F.lit("<|"), part["kind"], F.lit(":"), number.cast("string"), F.lit("|>"))
    return F.when(part["kind"] == "text", escape(part["text"])).when(part["kind"].isin(*EXPANDED_TOKENS), mark).otherwise("")


def _expanded(part: Column) -> Column:
    rate = F.lit(0)
    for kind, tokens in EXPANDED_TOKENS.items():
        rate = F.when(part["kind"] == kind, F.lit(tokens)).otherwise(rate)
    return F.ceil(F.greatest(F.coalesce(part["size"], F.lit(1.0)), F.lit(0.0)) * rate)


def format_turns(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, parts), each on its own, so a long conversation needs no single row.

    ``parts`` is an array of (kind, text, ref, size), kind being text, image, audio or document. Returns
    conv_id, turn, role, formatted, loss_begin and loss_end (the code points of ``formatted`` to learn
    from; equal when there are none) and attachments: placeholder number, kind, ref and the tokens it
    expands to. The texts of a conversation in turn order, joined, are its training text. Null roles, texts and
    parts count as empty; parts of other kinds leave nothing. Other columns are ignored.
    """
    parts = F.coalesce(F.col("parts"), F.expr("array()"))
    content = F.array_join(F.transform(parts, _visit), "")
    header = F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>"))
    attached = F.filter(
        F.transform(parts, lambda p, i: F.struct(i.alias("number"), p["kind"].alias("kind"), p["ref"].alias("ref"),
                                                 _expanded(p).alias("tokens"))),
        lambda a: a["kind"].isin(*EXPANDED_TOKENS))
    learned = F.col("role").eqNullSafe(LOSS_ROLE)
    return (turns.select("conv_id", "turn", "role", header.alias("header"), content.alias("content"), attached.alias("attachments"))
            .select("conv_id", "turn", "role", F.concat("header", "content", F.lit("<|end|>\n")).alias("formatted"),
                    F.length("header").alias("loss_begin"),
                    (F.length("header") + F.when(learned, F.length("content")).otherwise(0)).alias("loss_end"),
                    "attachments"))


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted text, placeholders left out."""
    plain = lambda x: _ESCAPED.sub(r"\1", x)
    return [(plain(role), plain(_PLACEHOLDER.sub("", content))) for role, content in _TURN.findall(formatted)]


class _Digest:
    """Running totals of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, begin: int, end: int) -> None:
        for role, text in parse(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
        learned = _ESCAPED.sub(r"\1", _PLACEHOLDER.sub("", formatted[begin:end]))
        self.loss_chars += len(learned)
        self.loss.update(learned.encode("utf-8", "surrogatepass"))
        self.formatted_chars += len(formatted)

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.formatted_chars}


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now: _Digest | None = None
    for batch in batches:
        done = []
        for conv_id, formatted, begin, end in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or now.conv_id != conv_id:
                done += [now.row()] if now else []
                now = _Digest(conv_id)
            now.add(formatted, begin, end)
        yield pa.RecordBatch.from_pylist(done, _DIGESTS)
    if now:
        yield pa.RecordBatch.from_pylist([now.row()], _DIGESTS)


def read_back(formatted: DataFrame) -> DataFrame:
    """Restore the turns of every conversation from its formatted text and sum them up.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed per turn), loss_chars and
    loss_sha256 (the restored text to learn from) and formatted_chars. Turns are read in order of turn
    number, then text, one at a time, so a conversation of any length passes in bounded memory.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "formatted")
    return (ordered.select(F.col("conv_id").cast("long"), "formatted", "loss_begin", "loss_end")
            .mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long"))
