"""Format conversations with a compiled chat template and compute their loss masks.

A conversation is rendered in parts of ``TURNS_PER_PART`` turn numbers, so that a very long one is
distributed over many tasks and rows. Most conversations fit in a single part.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, floor, isnull, lit

from apronlog.llm import templates
from apronlog.llm.tasks import rows_to_columns, batches_to_rows, map_partitions
from apronlog.llm.templates import Loop, Output, TemplateError, Turn

TURNS_PER_PART = 128
# Soft limit: a row is flushed after the first turn that exceeds it, even if many turns share a turn number.
ROW_CHARS = 1 << 20

TAGGED_TURNS_TEMPLATE = """
{%- for message in messages -%}
    {{ '<turn>' + message.role + '<text>' }}
    {%- if message.role == learner -%}
        {% generation %}{{ message.text }}{% endgeneration %}
    {%- else -%}
        {{ message.text }}
    {%- endif -%}
    {{ '</turn>' + '\\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ '<turn>' + learner + '<text>' }}{% endif -%}
"""
TURN_TAGS = "<turn>", "<text>", "</turn>"

_TAGGED_TURN_PATTERN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_PART_SCHEMA = "first_turn BIGINT, is_last BOOLEAN, text STRING, loss_spans ARRAY<STRUCT<start: INT, end: INT>>"


class ChatTemplate:
    """A compiled chat template; see ``templates`` for the syntax.

    ``control_strings`` are the delimiters that the template emits. Any that occur in a message are escaped
    with a backslash after their first character, and literal backslashes are doubled. This prevents a
    message from injecting a delimiter, even at the tokenizer level. ``unescape`` restores the original text.
    """

    def __init__(
        self,
        source: str,
        control_strings: Sequence[str],
        parameters: Mapping[str, Any] | None = None,
    ):
        if any(len(control) < 2 or "\\" in control for control in control_strings):
            raise TemplateError(
                "a control string needs two characters, and no backslash"
            )
        control_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in control_strings
        ]
        self.escape = partial(
            re.compile("|".join([r"\\", *control_patterns])).sub, r"\g<0>\\"
        )
        self.tree = templates.fold_constants(templates.parse(source), parameters or {})
        loop_indices = [
            i for i, statement in enumerate(self.tree) if isinstance(statement, Loop)
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "a template needs one loop over the messages, at its top level"
            )
        sections = (
            self.tree[: loop_indices[0]],
            self.tree[loop_indices[0]].body,
            self.tree[loop_indices[0] + 1 :],
        )
        self._opening, self._each_turn, self._closing = (
            templates.compile_renderer(section, self.escape) for section in sections
        )

    @classmethod
    def tagged(
        cls, target_role: str = "assistant", add_generation_prompt: bool = False
    ) -> "ChatTemplate":
        """Build a template of ``<turn>role<text>text</turn>`` plus a newline per turn, with loss on ``target_role`` text."""
        return cls(
            TAGGED_TURNS_TEMPLATE,
            TURN_TAGS,
            {"learner": target_role, "add_generation_prompt": add_generation_prompt},
        )

    def render(self, turn: Turn, output: Output) -> None:
        """Render a turn, adding the template's prefix before the first turn and its suffix after the last."""
        if turn.position == 0:
            self._opening(None, output)
        self._each_turn(turn, output)
        if turn.position == turn.n_turns - 1:
            self._closing(None, output)


def unescape(text: str) -> str:
    """Restore the original text of a message escaped by a template."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def parse_tagged_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse text rendered with ``ChatTemplate.tagged`` back into ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TAGGED_TURN_PATTERN.findall(formatted)
    ]


def format_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The result has ``conv_id``, ``text`` and ``loss_spans``; each span is a ``start`` and an exclusive ``end``
    in code points of that text. A long conversation produces several rows, to be concatenated in order of
    ``first_turn``, the number of preceding turns; ``is_last`` marks the final row.

    Every input row is a turn, including duplicates. Turns are ordered by ``turn`` (nulls last), then role and
    text. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """
    part_col = coalesce(floor(col("turn") / TURNS_PER_PART), lit(2**63 - 1)).alias(
        "part"
    )
    turn_rows = turns.select("conv_id", part_col, "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    # A header row gives each part its position. Only counts are shuffled by conversation, not text.
    conversation_window = Window.partitionBy("conv_id")
    headers = (
        turn_rows.groupBy("conv_id", "part")
        .count()
        .withColumn(
            "first_turn",
            F.sum("count").over(conversation_window.orderBy("part")) - col("count"),
        )
        .withColumn("n_turns", F.sum("count").over(conversation_window))
    )
    parts = turn_rows.unionByName(headers, allowMissingColumns=True).repartition(
        "conv_id", "part"
    )
    sort_keys = (
        "conv_id",
        "part",
        isnull("n_turns"),
        asc_nulls_last("turn"),
        "role",
        "text",
    )
    sorted_parts = parts.sortWithinPartitions(*sort_keys).select(
        "conv_id", "part", "first_turn", "n_turns", "role", "text"
    )
    output_schema = (
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {_PART_SCHEMA}"
    )
    return map_partitions(
        sorted_parts,
        lambda batches: rows_to_columns(_render_parts(batches, template)),
        output_schema,
    )


def _render_parts(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[dict]:
    for (conv_id, _), rows in groupby(
        batches_to_rows(batches), itemgetter("conv_id", "part")
    ):
        header, output = next(rows), Output()
        first_turn = position = header["first_turn"]
        row = next(rows)
        while row:
            template.render(
                Turn(row["role"], row["text"], position, header["n_turns"]), output
            )
            position, row = position + 1, next(rows, None)
            if not row or output.length > ROW_CHARS:
                yield {
                    "conv_id": conv_id,
                    "first_turn": first_turn,
                    "is_last": position == header["n_turns"],
                    "text": "".join(output.parts),
                    "loss_spans": output.loss_spans,
                }
                first_turn, output = position, Output()
