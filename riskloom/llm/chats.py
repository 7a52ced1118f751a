"""Build chat transcripts from threads with quoted replies, using only built-in functions.

Quoted passages are hashed and joined to their earliest unquoted occurrence in the same
conversation, which identifies each message's parent. Conversations are then sorted in reply order,
with every reply after its parent, and the now redundant quotes are removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    format_string,
    isnull,
    lit,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.frames import join_lookup
from riskloom.llm.quotes import extract_passages, strip_quotes
from riskloom.llm.tree_order import depth_first_order
from riskloom.operators.ranking import with_row_index
from riskloom.sources.scratch import materialise

TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"


def thread_messages(messages_df: DataFrame) -> DataFrame:
    """Strip quotes from messages (`conv_id`, `turn`, `role`, `text`) and add their reply order.

    A message's parent is the earlier message that it quotes at the lowest `quote_level`, with ties
    broken by longest passage and then latest message. If no quote matches an earlier message,
    `quote_level` is null and the parent is the previous message. `reply_to` is the parent's `turn`.
    `position` is the 0-based depth-first index within the conversation, earlier replies first, and
    `depth` is the distance from the root message.

    Rows are deduplicated on the four input columns, and other columns are ignored. Null ids form
    one conversation, null turns sort last, and equal turns are ordered by a hash of role and text.
    Null text becomes empty. No step collects a long conversation in one place, so conversation
    sizes may be arbitrarily skewed.
    """
    keyed_df = messages_df.select(_message_key().alias("message"), "role", "text")
    parsed_df = keyed_df.select(
        "message", extract_passages(col("text")).alias("passages")
    )
    indexed_df, _ = with_row_index(
        parsed_df.dropDuplicates(["message"]), ["message"], "node"
    )
    stripped_df = keyed_df.withColumn("text", strip_quotes(col("text"))).dropDuplicates(
        ["message"]
    )
    return stripped_df.join(_compute_reply_order(indexed_df), "message").select(
        "message.conv_id",
        "position",
        "depth",
        "message.turn",
        "reply_to",
        "quote_level",
        "role",
        "text",
    )


def format_conversations(
    threaded_df: DataFrame, part_messages: int = 256, template: str = TURN_TEMPLATE
) -> DataFrame:
    """Render `thread_messages` output as transcripts (`conv_id`, `part`, `messages`, `text`).

    Conversations are split into parts of at most `part_messages` messages to limit row size.
    `messages` holds each turn's metadata in order, and `template` is formatted with each role and
    text. A null role becomes 'unknown'. Messages that are blank after quote removal appear in
    `messages` but not in `text`. Any '<|' is escaped as '< |' so a message cannot inject a turn.
    """
    if part_messages < 1:
        raise ValueError("part_messages must be positive")
    role, text = (
        replace(value, lit("<|"), lit("< |"))
        for value in (coalesce("role", lit("unknown")), col("text"))
    )
    metadata = struct("position", "depth", "turn", "reply_to", "quote_level", "role")
    rendered = when(col("text").rlike(r"\S"), format_string(template, role, text))
    turn = struct(metadata.alias("about"), rendered.alias("rendered"))
    return (
        threaded_df.groupBy(
            "conv_id", expr(f"position DIV {part_messages}").alias("part")
        )
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .selectExpr(
            "conv_id",
            "part",
            "turns.about AS messages",
            "array_join(turns.rendered, '') AS text",
        )
    )


def _message_key() -> Column:
    """Build a message key that sorts by conversation and turn."""
    # xxhash64 skips nulls, so without the null flag (null, x) and (x, null) would collide.
    content_hash = xxhash64("role", isnull("role"), "text")
    return struct(
        "conv_id",
        isnull("turn").alias("untimed"),
        "turn",
        content_hash.alias("content"),
    )


def _resolve_quoted_messages(indexed_df: DataFrame) -> DataFrame:
    """Return the parent (`original`) and `quote_level` of each `node` with a matched quote."""
    passages_df = indexed_df.selectExpr("node", "message.conv_id", "inline(passages)")
    originals_df = (
        passages_df.filter("level = 0")
        .groupBy("conv_id", "passage")
        .agg(F.min("node").alias("original"))
    )
    join_keys = {"conv_id": col("conv_id"), "passage": col("passage")}
    matches_df = join_lookup(
        passages_df.filter("level > 0"), originals_df, join_keys, "inner"
    )
    return (
        matches_df.filter("original < node")
        .groupBy("node")
        .agg(expr("max(struct(-level AS nearness, chars, original)) AS best"))
        .selectExpr("node", "best.original", "-best.nearness AS quote_level")
    )


def _compute_reply_order(indexed_df: DataFrame) -> DataFrame:
    """Compute each message's position in reply order. Only branching threads need a traversal."""
    linked_df = indexed_df.select("node", "message").join(
        _resolve_quoted_messages(indexed_df), "node", "left"
    )
    linked_df = materialise(linked_df.withColumn("conv_id", col("message.conv_id")))
    conversations_df = linked_df.groupBy("conv_id").agg(
        F.min("node").alias("root"),
        count("*").alias("tree_size"),
        expr("bool_or(original < node - 1) AS branches"),
    )
    parent = expr("if(node = root, NULL, ifnull(original, node - 1))")
    replies_df = materialise(
        join_lookup(linked_df, conversations_df, "conv_id").withColumn("parent", parent)
    )
    traversed_df = replies_df.join(
        depth_first_order(replies_df.filter("branches")), "node", "left"
    )
    parent_turns_df = replies_df.selectExpr(
        "node AS parent", "message.turn AS reply_to"
    )
    return join_lookup(traversed_df, parent_turns_df, "parent").selectExpr(
        "message",
        "ifnull(position, node - root) AS position",
        "ifnull(depth, node - root) AS depth",
        "reply_to",
        "quote_level",
    )
