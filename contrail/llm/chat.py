"""Conversations formatted for training, and read back."""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.templates import compile_template

#: Each turn is <s>role[INST]text[/INST]</s>; only assistant texts are to be learned.
CHAT_TEMPLATE = (
    "{% for turn in turns %}<s>{{ turn.role | escape }}[INST]"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}[/INST]</s>{% endfor %}"
)
_CONTROL = r"(?<=[<\[])({})(?=/?s>|/?INST\])"
_ESCAPED, _ANY = re.compile(_CONTROL.format(r"\\+")), re.compile(_CONTROL.format(r"\\*"))
_TURN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.DOTALL)


def escape(text: str | None) -> str:
    """The text with one more backslash inside each control string, so that
    none is left and the text can be told back exactly."""
    return _ANY.sub(lambda m: m[1] + "\\", text or "")


def unescape(text: str) -> str:
    """Undoes escape()."""
    return _ESCAPED.sub(lambda m: m[1][1:], text)


@cache
def _compiled(template: str):
    return compile_template(template, {"escape": escape})


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a conversation that CHAT_TEMPLATE formatted."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(rows: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """conv_id, formatted and generated for each conversation of rows
    (conv_id, turn, role, text): the rendered text and the character spans a
    model is to learn. Rows are ordered by turn, equal turns by role and text,
    null ones first; repeated rows stay. Null roles and texts are empty.
    Rows without conv_id form one conversation. Other columns are ignored."""
    turns = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                                 F.coalesce("text", F.lit("")).alias("text"))))
    grouped = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns.alias("turns"))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def formatted(batches):
        render = _compiled(template)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                out = [render(turns=turns) for turns in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "conv_id": part.column(0), "formatted": pa.array([x.text for x in out], pa.string()),
                    "generated": pa.array([[{"start": a, "end": b} for a, b in x.generated] for x in out], spans)})

    return grouped.mapInArrow(formatted, "conv_id long, formatted string, generated array<struct<start:long,end:long>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from format_conversations' output: turns and text
    to learn, as digests."""
    import hashlib

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def digests(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text, turns = row["formatted"], read_turns(row["formatted"])
                learned = "".join(unescape(text[x["start"] : x["end"]]) for x in row["generated"])
                rows.append({"conv_id": row["conv_id"], "n_turns": len(turns),
                             "turns_sha256": digest("".join(f"{role}\n{said}\n" for role, said in turns)),
                             "loss_chars": len(learned), "loss_sha256": digest(learned), "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return formatted.mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long")
