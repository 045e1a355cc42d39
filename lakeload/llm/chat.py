"""Formats conversations as training text with a loss mask.

A finite-state machine over roles checks the order of turns, and a declarative template
turns every message into text segments: a header, the message, an end mark. Each segment
says whether it counts for the loss. The marks can't occur inside a formatted message,
because messages are escaped, and :func:`read_back` undoes the escaping exactly.

Rows are dealt out by conversation, sorted by turn and handled one after the other, so a
conversation of any length needs the memory of one batch.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks of a turn, names of the roles, and which role may follow which.

    ``follows`` maps the role of the last accepted turn ("" at the start) to the roles
    that may come next. Text of ``loss_roles`` is what a model is trained to write.
    """

    start: str = "### "
    named: str = ": "
    end: str = "</turn>\n"
    titles: dict[str, str] = field(
        default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"}
    )
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def title(self, role: str) -> str:
        """Name in the header; roles without a title are spelt out."""
        return self.titles.get(role) or "role=" + escape(role)

    def role(self, title: str) -> str:
        known = {name: role for role, name in self.titles.items()}
        return known[title] if title in known else unescape(title.removeprefix("role="))


def escape(text: str) -> str:
    """Breaks up whatever could be read as a mark: ``##``, ``</`` and ``:`` get a
    backslash inside or before them, and backslashes are doubled."""
    return text.replace("\\", "\\\\").replace("##", "#\\#").replace("</", "<\\/").replace(":", "\\:")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


TURNS = "conv_id long, turn long, role string, text string"
FORMATTED = "conv_id long, position long, in_order boolean, segments array<struct<text:string,loss:boolean>>"


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per turn with its text segments, sorted by conversation within partitions.

    ``turns`` has conv_id, turn, role and text; other columns are left out. Turns are
    ordered by ``turn`` (null first), repeated turn numbers by role and text, and all of
    them are kept. ``in_order`` is false for a turn whose role may not follow the last
    accepted one. Null roles and texts count as empty. Rows without conversation id form
    one conversation.
    """
    template = template or ChatTemplate()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, position, state = object(), 0, ""
        for batch in batches:
            rows = []
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                conv, role, text = None if pd.isna(conv) else int(conv), role or "", text or ""
                if conv != current:
                    current, position, state = conv, 0, ""
                fits = role in template.follows.get(state, ())
                state = role if fits else state
                segments = [
                    {"text": template.start + template.title(role) + template.named, "loss": False},
                    {"text": escape(text), "loss": role in template.loss_roles},
                    {"text": template.end, "loss": False},
                ]
                rows.append((conv, position, fits, segments))
                position += 1
            out = pd.DataFrame(rows, columns=["conv_id", "position", "in_order", "segments"])
            yield out.astype({"conv_id": "Int64"})

    columns = [F.col(c).cast(t).alias(c) for c, t in (x.split() for x in TURNS.split(", "))]
    ordered = turns.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInPandas(run, FORMATTED)


SUMMARY = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, in_order boolean"
)


def read_back(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Parses formatted conversations and sums each up in one row.

    Takes the rows of :func:`format_chats` as they lie. Roles and messages are recovered
    from the formatted text alone, what is under the loss mask from the flags. The digests
    run along with the rows, so nothing is held per conversation.
    """
    template = template or ChatTemplate()
    mark = re.compile(
        re.escape(template.start) + r"((?:[^:\\]|\\.)*)" + re.escape(template.named) + "(.*?)" + re.escape(template.end),
        re.S,
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_, conv = None, None

        def close():
            turns, digest, chars, loss, length, fits = open_
            return (conv, turns, digest.hexdigest(), chars, loss.hexdigest(), length, fits)

        for batch in batches:
            done = []
            for key, fits, segments in zip(batch["conv_id"], batch["in_order"], batch["segments"]):
                key = None if pd.isna(key) else int(key)
                if open_ is None or key != conv:
                    if open_ is not None:
                        done.append(close())
                    conv, open_ = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                text = "".join(s["text"] for s in segments)
                for title, message in mark.findall(text):
                    open_[0] += 1
                    open_[1].update(f"{template.role(title)}\n{unescape(message)}\n".encode())
                learnt = unescape("".join(s["text"] for s in segments if s["loss"]))
                open_[2] += len(learnt)
                open_[3].update(learnt.encode())
                open_[4] += len(text)
                open_[5] &= bool(fits)
            yield _summary(done)
        if open_ is not None:
            yield _summary([close()])

    return formatted.mapInPandas(run, SUMMARY)


def _summary(rows: list[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in SUMMARY.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})
