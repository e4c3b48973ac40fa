"""Reconstruct conversations in reply order from quotations in message threads, and strip the quoted text.

A line's quote depth is its number of leading `>` markers, except inside fenced code blocks. The lines and
sentences of each paragraph are normalised and hashed, so a quotation still matches after being shortened,
rewrapped or changed in case. Quoted hashes are joined to the first message in the same conversation that
contains them as unquoted text.
"""

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    inline,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from codeloom.llm.batches import with_kernel_columns, make_row_kernel, sanitize_text
from codeloom.llm.numbering import add_row_numbers
from codeloom.llm.reply_trees import reply_order
from codeloom.operators.relational import skew_join
from codeloom.schemas import INT, LONG, STRING, struct
from codeloom.workspace import materialize

_QUOTE_PREFIX = re.compile(r"(?: {0,3}>)++ ?")
# Verbs in attribution lines such as "On Monday, Kim wrote:" in English, German, French and Spanish.
_ATTRIBUTION = re.compile(r"\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b")
_SENTENCE_GAP = re.compile(r" (?<=[.!?] )")
_PASSAGES = ArrayType(struct(paragraph=INT, depth=INT, key=LONG, length=INT))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Link `messages` (`conv_id`, `turn`, `role`, `text`) into reply trees, returning one row per message with:

    - `conv_id`, `turn`, `role`, and `text` with quoted lines and their attribution lines removed;
    - `index`: its zero-based index in the conversation, ordered by turn;
    - `n_quotes`, the number of quoted paragraphs, and `quoted`, the indices of the earlier messages they quote;
    - `parent`: the index of the message it replies to, which is the source of its shallowest matched quote. Ties
      are broken by longest total match, then latest message. Defaults to the previous message if no quote matches;
    - `position` in depth-first reply order, and `depth` in the reply tree.

    Null turns sort last, and ties are broken by role and a hash of the text. Duplicate rows are treated as
    separate messages. Rows with a null `conv_id` form one conversation. Texts are never truncated, and those
    without quotes, including null and empty texts, are unchanged. Other columns are ignored. Empty input
    produces empty output.
    """
    order = ["conv_id", asc_nulls_last("turn"), "role", xxhash64("text")]
    numbered, _ = add_row_numbers(
        messages.select("conv_id", "turn", "role", "text"), order, "message"
    )
    # Wrap `conv_id` in a struct to make the join key null-safe.
    threads = numbered.select(F.struct("conv_id").alias("thread"), "message", "text")
    thread_stats = threads.groupBy("thread").agg(
        F.min("message").alias("root"), count("*").alias("size")
    )
    nodes = skew_join(threads.drop("text"), thread_stats, ["thread"]).join(
        _find_quote_links(threads), "message", "left"
    )
    previous_message = when(col("message") > col("root"), col("message") - 1)
    nodes = materialize(
        nodes.drop("thread").withColumn("parent", coalesce("parent", previous_message)),
        "replies",
    )

    cleaned = with_kernel_columns(
        numbered,
        make_row_kernel(_strip_quotes),
        [sanitize_text("text")],
        struct(own=STRING, n_quotes=INT),
    )
    cleaned = cleaned.withColumn("text", coalesce("own", col("text").cast("string")))
    quoted_indices = transform(
        coalesce("quoted", array()), lambda message_id: message_id - col("root")
    )
    return cleaned.join(nodes.join(reply_order(nodes), "message"), "message").select(
        "conv_id",
        "turn",
        "role",
        "text",
        (col("message") - col("root")).alias("index"),
        "n_quotes",
        quoted_indices.alias("quoted"),
        (col("parent") - col("root")).alias("parent"),
        "position",
        "depth",
    )


def group_conversations(
    linked_messages: DataFrame, part_messages: int = 256
) -> DataFrame:
    """Aggregate the output of `link_quotations` into `messages` arrays in reply order, with total `n_quotes`.

    Conversations longer than `part_messages` are split across multiple rows, numbered by `part`.
    """
    message_struct = F.struct(
        "position", "index", "parent", "quoted", "role", col("text").alias("content")
    )
    parts = linked_messages.groupBy(
        "conv_id", floor(col("position") / part_messages).alias("part")
    )
    return parts.agg(
        sort_array(collect_list(message_struct)).alias("messages"),
        F.sum("n_quotes").alias("n_quotes"),
    )


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's quote depth and content, dropping attribution lines that introduce a deeper quote."""
    lines = []
    in_code_block = False
    last_nonblank = None
    for line in text.split("\n"):
        prefix = None if in_code_block else _QUOTE_PREFIX.match(line)
        depth, content = (
            (prefix[0].count(">"), line[prefix.end() :]) if prefix else (0, line)
        )
        in_code_block ^= line.lstrip().startswith("```") and line.count("```") == 1
        if content.strip():
            if (
                last_nonblank is not None
                and lines[last_nonblank][0] < depth
                and _is_attribution(lines[last_nonblank][1])
            ):
                del lines[last_nonblank]
            last_nonblank = len(lines)
        lines.append((depth, content))
    return lines


def _is_attribution(line: str) -> bool:
    return line.rstrip().endswith(":") and _ATTRIBUTION.search(line) is not None


def _split_paragraphs(lines: list[tuple[int, str]]) -> Iterator[tuple[int, list[str]]]:
    for (depth, has_content), group in groupby(
        lines, lambda line: (line[0], bool(line[1].strip()))
    ):
        if has_content:
            yield depth, [content for _, content in group]


def _extract_passages(text: str) -> tuple[list[tuple]]:
    passages = []
    for paragraph_index, (depth, lines) in enumerate(
        _split_paragraphs(parse_quote_levels(text))
    ):
        lines = [
            " ".join(unicodedata.normalize("NFKC", line).casefold().split())
            for line in lines
        ]
        for passage in dict.fromkeys(lines + _SENTENCE_GAP.split(" ".join(lines))):
            passages.append(
                (
                    paragraph_index,
                    depth,
                    xxhash.xxh3_64_intdigest(passage.encode()) >> 1,
                    len(passage),
                )
            )
    return (passages,)


def _strip_quotes(text: str) -> tuple[str | None, int]:
    """Return the text with quotes removed (None if it has no quotes) and the number of quoted paragraphs."""
    lines = parse_quote_levels(text) if ">" in text else []
    if not any(depth for depth, _ in lines):
        return None, 0
    unquoted_groups = (
        group
        for is_quoted, group in groupby(lines, lambda line: line[0] > 0)
        if not is_quoted
    )
    unquoted_texts = (
        "\n".join(content for _, content in group).lstrip("\r\n").rstrip()
        for group in unquoted_groups
    )
    return "\n\n".join(filter(None, unquoted_texts)), sum(
        depth > 0 for depth, _ in _split_paragraphs(lines)
    )


def _find_quote_links(threads: DataFrame) -> DataFrame:
    """Return the `quoted` messages and the `parent` for each `message` with a matched quote.

    Each passage maps to a single original, so the join cannot fan out, even for very common passages.
    """
    hashed = with_kernel_columns(
        threads,
        make_row_kernel(_extract_passages),
        [sanitize_text("text")],
        struct(passages=_PASSAGES),
    )
    hashed = hashed.select("thread", "message", inline("passages"))
    passages = materialize(
        hashed.withColumn("key", xxhash64("thread", "key")).drop("thread"), "passages"
    )
    originals = (
        passages.filter(col("depth") == 0)
        .groupBy("key")
        .agg(F.min("message").alias("original"))
    )
    matches = skew_join(passages.filter(col("depth") > 0), originals, ["key"]).filter(
        "original < message"
    )
    match_lengths = matches.groupBy("message", "paragraph", "depth", "original").agg(
        F.sum("length").alias("length")
    )
    ranking_key = F.struct((-col("depth")).alias("nearness"), "length", "original")
    best_matches = match_lengths.groupBy("message", "paragraph").agg(
        F.max(ranking_key).alias("claim")
    )
    quoted_ids = sort_array(collect_set("claim.original"))
    return best_matches.groupBy("message").agg(
        quoted_ids.alias("quoted"), F.max("claim")["original"].alias("parent")
    )
