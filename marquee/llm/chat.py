"""Writing conversations as training text, and reading them back.

A turn's content is a list of typed parts. A visitor writes each part: text
goes in as it is, with control strings escaped, and an image, a recording or
a document becomes a numbered placeholder, its reference and expanded token
count being kept aside. Every turn becomes one piece of formatted text, so a
conversation of any length streams through a task turn by turn; the pieces of
a conversation in order are its training text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BEGIN, MIDDLE, END = "<|turn|>", "<|text|>", "<|end|>"
PLACEHOLDER = "<|{kind}:{number}|>"
# Strings that steer this template or other common ones.
CONTROL = (
    "<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<start_of_turn>", "<end_of_turn>",
)
# A control string is broken by backslashes after its first character. One more
# is added to however many are there, so that taking one away restores the text.
_BREAK = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROL))
_MEND = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL))

PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1024

TRAINED_ROLES = ("assistant",)


def escape(text: str) -> str:
    """``text`` without control strings; others stay as they are."""
    return _BREAK.sub(lambda _: "\\", text)


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return _MEND.sub("", text)


class PartWriter:
    """Visitor that writes parts and numbers the attachments of one turn."""

    def __init__(self):
        # Texts as strings; placeholders as one-element tuples, which are not escaped.
        self.out: list[str | tuple[str]] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        """Write one part by its ``type``; null counts as text, an unknown type raises ValueError."""
        kind = part.get("type") or "text"
        write = getattr(self, f"visit_{kind}", None)
        if write is None:
            raise ValueError(f"unknown content part type {kind!r}")
        write(part)

    def visit_text(self, part: dict) -> None:
        self.out.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        tiles = [math.ceil((part.get(side) or PATCH_PIXELS) / PATCH_PIXELS) for side in ("width", "height")]
        self._attach("image", part, tiles[0] * tiles[1])

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, math.ceil((part.get("seconds") or 0) * AUDIO_TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, (part.get("pages") or 1) * TOKENS_PER_PAGE)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": kind, "ref": part.get("ref"), "tokens": tokens})
        self.out.append((PLACEHOLDER.format(kind=kind, number=len(self.attachments)),))

    def text(self) -> str:
        """The parts in order; neighbouring texts are escaped together, as a control string may span them."""
        done, plain = [], []
        for piece in [*self.out, ("",)]:
            if isinstance(piece, str):
                plain.append(piece)
            else:
                done += [escape("".join(plain)), piece[0]]
                plain = []
        return "".join(done)


def format_turn(role: str | None, parts: list[dict] | None) -> dict:
    """One turn as training text, with the span that counts in the loss and its attachments."""
    writer = PartWriter()
    for part in parts if parts is not None else ():
        writer.visit(part)
    head = f"{BEGIN}{escape(role or '')}{MIDDLE}"
    body = writer.text()
    trained = role in TRAINED_ROLES
    return {
        "formatted": f"{head}{body}{END}",
        "loss_start": len(head) if trained else None,
        "loss_end": len(head) + len(body) if trained else None,
        "attachments": writer.attachments,
    }


_FORMATTED = T.StructType(
    [
        T.StructField("formatted", T.StringType()),
        T.StructField("loss_start", T.IntegerType()),
        T.StructField("loss_end", T.IntegerType()),
        T.StructField(
            "attachments",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("kind", T.StringType()),
                        T.StructField("ref", T.StringType()),
                        T.StructField("tokens", T.IntegerType()),
                    ]
                )
            ),
        ),
    ]
)


@F.pandas_udf(_FORMATTED)
def _format(roles: pd.Series, parts: pd.Series) -> pd.DataFrame:
    rows = [format_turn(r, p) for r, p in zip(roles, parts)]
    return pd.DataFrame(rows, columns=_FORMATTED.names).astype(
        {"loss_start": "Int32", "loss_end": "Int32"}
    )


def text_part(text: Column | str) -> Column:
    """A turn's content that is one text; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    nulls = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(
        F.struct(F.lit("text").alias("type"), text.alias("text"), *[F.lit(None).cast(t).alias(c) for c, t in nulls.items()])
    )


def format_conversations(turns: DataFrame, parts: Column | None = None) -> DataFrame:
    """Each turn of (conv_id, turn, role, text) as a piece of training text.

    Returns conv_id, turn, formatted, loss_start, loss_end (code points in
    ``formatted``; null unless the role is trained) and attachments (kind,
    ref, tokens). ``parts`` may give typed content instead of ``text``. Null
    texts and roles are empty; repeated turns and other columns do no harm.
    """
    content = text_part("text") if parts is None else parts
    return turns.select("conv_id", "turn", _format(F.col("role"), content).alias("made")).select("conv_id", "turn", "made.*")


_READ = re.compile(
    f"{re.escape(BEGIN)}(?P<role>.*?){re.escape(MIDDLE)}(?P<text>.*){re.escape(END)}", re.DOTALL
)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; placeholders of attachments stay in the text."""
    found = _READ.fullmatch(formatted)
    if found is None:
        raise ValueError("not a formatted turn")
    return unescape(found["role"]), unescape(found["text"])


_SUMMARY = (
    "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Totals and running digests of each conversation; its turns arrive together and in order."""
    now, row, turns, loss = object(), None, None, None

    def finished() -> list:
        return [] if row is None else [[row[0], row[1], turns.hexdigest(), row[2], loss.hexdigest(), row[3]]]

    for batch in batches:
        done = []
        for conv, piece, start, end in zip(batch.conv_id, batch.formatted, batch.loss_start, batch.loss_end):
            conv = None if pd.isna(conv) else conv
            if conv != now:
                done += finished()
                now, row, turns, loss = conv, [conv, 0, 0, 0], hashlib.sha256(), hashlib.sha256()
            role, text = read_turn(piece)
            turns.update(f"{role}\n{text}\n".encode("utf-8", "replace"))
            row[1] += 1
            row[3] += len(piece)
            if not pd.isna(start):
                trained = unescape(piece[int(start) : int(end)])
                loss.update(trained.encode("utf-8", "replace"))
                row[2] += len(trained)
        yield pd.DataFrame(done, columns=_COLUMNS)
    yield pd.DataFrame(finished(), columns=_COLUMNS)


_COLUMNS = [x.split()[0] for x in _SUMMARY.split(", ")]


def summarise_formatted(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from its formatted turns.

    Holds the number of turns, a digest of all roles and texts, the length
    and digest of what counts in the loss, and the formatted length. Turns of
    one number are taken in order of their formatted text. Rows stream by, so
    a very long conversation needs no more memory than a short one.
    """
    return (
        formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "formatted")
        # Ids go through pandas as text, which also holds large ones next to nulls.
        .withColumn("conv_id", F.col("conv_id").cast("string"))
        .mapInPandas(_summaries, _SUMMARY)
        .withColumn("conv_id", F.col("conv_id").cast("long"))
    )
