"""Parse formatted conversations to verify that formatting is lossless and the loss mask is correct."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from apronlog.llm.chat import parse_tagged_turns, unescape
from apronlog.llm.tasks import rows_to_columns, batches_to_rows, map_partitions

_SUMMARY_SCHEMA = """summary STRUCT<n_turns: BIGINT, turns_sha256: STRING, loss_chars: BIGINT, loss_sha256: STRING,
    formatted_chars: BIGINT>"""


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Return one summary row per ``conv_id``, computed solely from output in the tagged format.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each field followed by a newline.
    ``loss_chars`` and ``loss_sha256`` are the length and hash of the unescaped text in the loss spans.
    ``formatted_chars`` is the length of the formatted output.

    Single-row conversations are summarized map-side. A digest cannot be merged from partial results, so
    the rows of a longer conversation are sorted and streamed through a single task one at a time.
    """
    column_ddl = {
        field.name: f"{field.name} {field.dataType.simpleString()}"
        for field in formatted.schema
    }
    passthrough_schema = ", ".join(
        column_ddl[name] for name in ("conv_id", "first_turn", "text", "loss_spans")
    )
    preaggregated = map_partitions(
        formatted,
        lambda batches: rows_to_columns(_summarize_single_part(batches)),
        f"{passthrough_schema}, {_SUMMARY_SCHEMA}",
    )
    sorted_parts = preaggregated.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    summaries = map_partitions(
        sorted_parts,
        lambda batches: rows_to_columns(_summarize_multipart(batches)),
        f"{column_ddl['conv_id']}, {_SUMMARY_SCHEMA}",
    )
    return summaries.select("conv_id", "summary.*")


def _summarize_single_part(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for row in batches_to_rows(batches):
        if row["first_turn"] == 0 and row["is_last"]:
            yield {**row, "text": None, "loss_spans": None, "summary": _summary([row])}
        else:
            yield {**row, "summary": None}


def _summarize_multipart(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for conv_id, rows in groupby(batches_to_rows(batches), itemgetter("conv_id")):
        first_row = next(rows)
        yield {
            "conv_id": conv_id,
            "summary": first_row["summary"] or _summary(chain([first_row], rows)),
        }


def _summary(rows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for row in rows:
        formatted_chars += len(row["text"])
        for role, text in parse_tagged_turns(row["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in row["loss_spans"]:
            loss_text = unescape(row["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
