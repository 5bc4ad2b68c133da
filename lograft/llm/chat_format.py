"""Chat transcripts in a training template that can be read back exactly.

A turn is rendered as ``<|im_start|>role``, a line break, its text and
``<|im_end|>`` with a line break.  A text or role may itself contain these
marks, by accident or to smuggle in a turn, or another control string that a
tokenizer would turn into a token of its own.  So every rendered turn is parsed
again, by a parser that reads such strings as a tokenizer does; when it does not
recover the very role and text, the conflicting content is escaped and the turn
rendered anew.  Ordinary turns stay as they are."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.llm.texts import record_batches, schema_text

TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>", re.DOTALL)
CONTROL = re.compile(r"<\|\w+\|>")
TRAINED_ROLE = "assistant"
PART_FIELDS = {"conv_id": "long", "part": "long", "formatted": "string", "loss_spans": "array<int>"}


def escape(text: str) -> str:
    """Puts a backslash into every ``<|``, and one more where there are some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n").replace("<|", "<\\|")


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of the turns in ``formatted``, which must hold nothing
    else, and no control strings but one start and one end for each turn."""
    turns, at = [], 0
    while at < len(formatted):
        m = TURN.match(formatted, at)
        if not m or not formatted.startswith("\n", m.end()) or CONTROL.search(m[1]) or CONTROL.search(m[2]):
            raise ValueError(f"not a turn at character {at}")
        turns.append((unescape_role(m[1]), unescape(m[2])))
        at = m.end() + 1
    return turns


def recovers(formatted: str, role: str, text: str) -> bool:
    try:
        return parse(formatted) == [(role, text)]
    except ValueError:
        return False


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn in template form, and where its text stands in it."""
    for shown_role, shown in ((role, text), (role, escape(text)), (escape_role(role), escape(text))):
        head = f"<|im_start|>{shown_role}\n"
        formatted = f"{head}{shown}<|im_end|>\n"
        if recovers(formatted, role, text):
            return formatted, len(head), len(head) + len(shown)
    raise ValueError(f"a turn of role {role!r} can't be rendered so that it reads back")


def format_conversations(df: DataFrame, part_chars: int = 4_000_000) -> DataFrame:
    """Conversations (``conv_id, turn, role, text``) in template form:
    ``conv_id``, ``part``, ``formatted`` and ``loss_spans``, the start and end
    positions, in turn, of the assistant texts to train on.

    A conversation is one row, unless it is longer than ``part_chars``
    characters; then whole turns fill further parts.  The rows of a
    conversation stand together and in order.  Turns are ordered by ``turn``,
    NULL first, and where that ties, by role and text; repeated rows are
    repeated turns; NULL roles and texts are empty; rows without ``conv_id``
    are one conversation.  Turns stream through, so a task never holds more
    than a part of the longest conversation."""
    keyed = df.select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            current, part, held, size, spans = None, 0, [], 0, []
            for batch in batches:
                for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                    formatted, start, end = render_turn(role, text)
                    if held and (conv_id != current or size + len(formatted) > part_chars):
                        yield current, part, "".join(held), spans
                        part, held, size, spans = part + 1, [], 0, []
                    if conv_id != current:
                        current, part = conv_id, 0
                    if role == TRAINED_ROLE:
                        spans += [size + start, size + end]
                    held.append(formatted)
                    size += len(formatted)
            if held:
                yield current, part, "".join(held), spans

        yield from record_batches(parts(), PART_FIELDS, batch_rows=200)

    ordered = keyed.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(pack, schema_text(PART_FIELDS))


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader recovers from the rows of ``format_conversations``, per
    conversation: ``n_turns``, ``turns_sha256`` (of role, line break, text and
    line break of each turn), ``loss_chars`` and ``loss_sha256`` of the texts
    to train on, and ``formatted_chars``.

    Digests are taken in the order of the turns, part after part."""
    fields = {"conv_id": "long", "n_turns": "long", "turns_sha256": "string"}
    fields |= {"loss_chars": "long", "loss_sha256": "string", "formatted_chars": "long"}

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations():
            open_id, counts, turns, loss = None, None, None, None
            for batch in batches:
                for conv_id, part, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                    if part == 0:
                        if counts:
                            yield open_id, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]
                        open_id, counts, turns, loss = conv_id, [0, 0, 0], hashlib.sha256(), hashlib.sha256()
                    for role, said in parse(text):
                        turns.update(f"{role}\n{said}\n".encode())
                        counts[0] += 1
                    for start, end in zip(spans[::2], spans[1::2]):
                        trained = unescape(text[start:end])
                        loss.update(trained.encode())
                        counts[1] += len(trained)
                    counts[2] += len(text)
            if counts:
                yield open_id, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]

        yield from record_batches(conversations(), fields)

    return formatted.mapInArrow(digest, schema_text(fields))
