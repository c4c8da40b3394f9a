"""Format conversations as training text with loss masks, and parse that text back into turns."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from gridlake.llm.columns import text_or_empty
from gridlake.llm.templates import ChatTemplate, unescape

INSTRUCT_TEMPLATE_SOURCE = """
{{- bos_token -}}
{%- for message in messages -%}
    {%- if message.role == 'user' -%}
        [INST]{{ message.content }}[/INST]
    {%- elif message.role == 'assistant' -%}
        [REPLY]{% generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
    {%- else -%}
        [ROLE]{{ message.role }}[SAYS]{{ message.content }}[/ROLE]
    {%- endif -%}
{%- endfor -%}
{%- if add_generation_prompt %}[REPLY]{% endif -%}
"""
INSTRUCT_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[SAYS]",
    "[/ROLE]",
)
_INSTRUCT_TURN_PATTERN = re.compile(
    r"\[INST](?P<user>.*?)\[/INST]|\[REPLY](?P<assistant>.*?)</s>"
    r"|\[ROLE](?P<role>.*?)\[SAYS](?P<other>.*?)\[/ROLE]",
    re.DOTALL,
)

_RENDERED_SCHEMA = "text string, loss_spans array<struct<start: long, end: long>>"
_DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""


def build_instruct_template(add_generation_prompt: bool = False) -> ChatTemplate:
    """Build a chat template that delimits every turn and marks assistant text as loss spans."""
    return ChatTemplate(
        INSTRUCT_TEMPLATE_SOURCE,
        INSTRUCT_CONTROL_TOKENS,
        bos_token="<s>",
        eos_token="</s>",
        add_generation_prompt=add_generation_prompt,
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_chunk: int = 1_024
) -> DataFrame:
    """Apply a chat template to rows of `conv_id`, `turn`, `role` and `text`.

    The result has `conv_id`, `first_turn`, `n_turns`, `total_turns`, `text` and `loss_spans` (the
    code point ranges of generated text). Conversations are split into chunks wherever `turn`
    crosses a multiple of `turns_per_chunk`, with at most that many rows each, so a very long one
    is distributed across tasks. Concatenating its chunks by `first_turn` gives the full text.

    Rows are ordered by turn, nulls last, then by role and text; duplicates are kept. A null role
    or text is treated as empty, and null ids form a single conversation. Other columns are
    ignored, and empty input produces no rows.
    """
    block_key = F.struct(
        "conv_id", F.floor(F.col("turn") / turns_per_chunk).alias("number")
    )
    role = F.coalesce("role", F.lit("")).cast("binary")
    df = turns.select(block_key, "turn", role, text_or_empty().cast("binary"))
    df = df.toDF("block", "turn", "role", "text")

    block_window = Window.partitionBy("block").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    chunks = (
        df.withColumn("place", F.row_number().over(block_window) - 1)
        .groupBy(
            "block", (F.col("place") - F.col("place") % turns_per_chunk).alias("offset")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias(
                "messages"
            )
        )
        .join(_compute_block_offsets(df), "block")
        .withColumn("first_turn", F.col("turns_before") + F.col("offset"))
    )

    rendered_type = DataType.fromDDL(_RENDERED_SCHEMA)
    arrow_type = to_arrow_type(rendered_type)

    @F.arrow_udf(rendered_type)
    def render(
        messages: pa.Array, first_turns: pa.Array, total_turns: pa.Array
    ) -> pa.Array:
        decoded = (list(map(_decode_message, chunk.as_py())) for chunk in messages)
        rendered = map(
            template.render, decoded, first_turns.to_pylist(), total_turns.to_pylist()
        )
        return pa.array(list(rendered), arrow_type)

    return chunks.withColumn(
        "rendered", render("messages", "first_turn", "total_turns")
    ).select(
        "block.conv_id",
        "first_turn",
        F.size("messages").cast("long").alias("n_turns"),
        "total_turns",
        "rendered.*",
    )


def parse_instruct_turns(text: str) -> Iterator[tuple[str, str]]:
    """Parse text rendered with `build_instruct_template` back into `(role, text)` pairs."""
    for match in _INSTRUCT_TURN_PATTERN.finditer(text):
        role = match.lastgroup if match["role"] is None else unescape(match["role"])
        yield role, unescape(match[match.lastgroup])


def digest_conversations(chunks: DataFrame) -> DataFrame:
    """Parse and hash instruct-formatted conversations to verify that formatting is lossless.

    Each gets `n_turns`, `turns_sha256` (over every turn's role and text, each newline-terminated),
    `loss_chars` and `loss_sha256` (over the unescaped text in the loss spans) and
    `formatted_chars`. Hashing is sequential, so a multi-chunk conversation is streamed through a
    single task without collecting its chunks in memory.
    """
    schema = DataType.fromDDL(_DIGEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        digests = (
            _digest_conversation(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        while output_batch := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(output_batch, arrow_schema)

    # Use inequalities: Spark would add an equality to the upstream join keys and reshuffle the text.
    single_chunk = chunks.where("n_turns >= total_turns")
    multi_chunk = chunks.where("n_turns < total_turns")
    sorted_chunks = multi_chunk.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return single_chunk.mapInArrow(digest_partition, schema).union(
        sorted_chunks.mapInArrow(digest_partition, schema)
    )


def _compute_block_offsets(df: DataFrame) -> DataFrame:
    conv_window = Window.partitionBy("block.conv_id")
    running_total = F.sum("count").over(
        conv_window.orderBy(F.asc_nulls_last("block.number"))
    )
    return (
        df.groupBy("block")
        .count()
        .select(
            "block",
            (running_total - F.col("count")).alias("turns_before"),
            F.sum("count").over(conv_window).alias("total_turns"),
        )
    )


def _decode_message(message: dict) -> tuple[str, str]:
    return message["role"].decode(errors="replace"), message["text"].decode(
        errors="replace"
    )


def _digest_conversation(conv_id: int | None, chunks: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for chunk in chunks:
        formatted_chars += len(chunk["text"])
        for role, text in parse_instruct_turns(chunk["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in chunk["loss_spans"]:
            loss_text = unescape(chunk["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
