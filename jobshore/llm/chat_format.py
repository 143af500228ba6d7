"""Training texts from conversations, by a chat template.

The template (see ``template``) says how turns are marked and which passages a
model is to learn; each task compiles it once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from jobshore.llm.template import Mark, Messages, compiled, unescaped
from jobshore.llm.turns import batched, grouped, in_order, together
from jobshore.session import ship_package

# Every turn stands between control strings, which texts and roles can't
# imitate; what assistants say is to be learned.
CHAT = """
{%- for message in messages -%}
<|im_start|>{{ message.role | escaped }}<|im_sep|>
{%- if message.role == 'assistant' -%}
{% generation %}{{ message.text | escaped }}{% endgeneration %}
{%- else -%}
{{ message.text | escaped }}
{%- endif -%}
<|im_end|>
{%- endfor -%}
"""
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.S)

# A conversation longer than this goes on in further rows.
PIECE_CHARS = 4 << 20

_SPAN = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _render(template: str, piece_chars: int, id_type: pa.DataType):
    def pieces(conversation, rows, render) -> Iterator[tuple]:
        messages = ({"role": role, "text": text, "turn": turn} for _, turn, role, text in rows)
        parts: list[str] = []
        spans: list[dict] = []
        piece = size = opened = depth = 0
        for part in render({"messages": Messages(messages)}):
            if part is Mark.OPEN:
                opened, depth = (opened, depth + 1) if depth else (size, 1)
            elif part is Mark.CLOSE:
                depth -= 1
                if not depth:
                    spans.append({"start": opened, "end": size})
            else:
                if size >= piece_chars and not depth:
                    yield conversation, piece, "".join(parts), spans
                    parts, spans, piece, size = [], [], piece + 1, 0
                parts.append(part)
                size += len(part)
        yield conversation, piece, "".join(parts), spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compiled(template)
        schema = pa.schema([("id", id_type), ("piece", pa.int32()), ("text", pa.string()), ("learned", _SPAN)])
        return batched((piece for conversation, rows in grouped(batches)
                        for piece in pieces(conversation, rows, render)), schema)
    return run


def format_conversations(turns: DataFrame, template: str = CHAT, id_col: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text", piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Each conversation as one text: ``id``, ``piece``, ``text`` and ``learned``,
    the spans of the text (code points, end exclusive) that a model is to learn.

    The template sees ``messages`` with ``role``, ``text`` and ``turn``, by turn: null turns first, ties by role and text, a
    null role or text is empty, and rows without an id are left out.  Repeated
    rows are repeated turns.  A text beyond ``piece_chars`` goes on in rows with
    ``piece`` 1, 2 and so on; no span is cut.  The rows of a conversation follow each other.
    """
    compiled(template)  # a wrong template fails here, not in a task
    ship_package(turns.sparkSession)
    rows = in_order(together(turns, id_col=id_col, turn=turn, role=role, text=text)).drop("present")
    kind = rows.schema["id"].dataType
    return rows.mapInArrow(_render(template, piece_chars, to_arrow_type(kind)),
                           f"id {kind.simpleString()}, piece int, text string, learned array<struct<start:int,end:int>>")


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summary(conversation, pieces) -> tuple:
        turns, learned = sha256(), sha256()
        n_turns = n_learned = n_chars = 0
        rest = ""
        for _, _, text, spans in pieces:
            for span in spans:
                passage = unescaped(text[span["start"]:span["end"]])
                learned.update(passage.encode())
                n_learned += len(passage)
            n_chars += len(text)
            rest += text
            end = 0
            for found in TURN.finditer(rest):
                turns.update("".join(unescaped(part) + "\n" for part in found.groups()).encode())
                n_turns, end = n_turns + 1, found.end()
            rest = rest[end:]  # a turn that goes on in the next piece
        return conversation, n_turns, turns.hexdigest(), n_learned, learned.hexdigest(), n_chars

    schema = pa.schema([("id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return batched((summary(c, pieces) for c, pieces in grouped(batches)), schema)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Reads texts of the ``CHAT`` template back, one row for each conversation:
    its number of turns and their digest (role and text, a line break after each),
    characters and digest of the learned passages, and the text's length.

    Expects the rows as ``format_conversations`` returns them: a conversation's
    pieces in order, in one partition."""
    ship_package(formatted.sparkSession)
    return formatted.mapInArrow(_summarize, "id long, n_turns long, turns_sha256 string, loss_chars long, "
                                            "loss_sha256 string, formatted_chars long")
