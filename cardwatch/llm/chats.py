"""Convert threads with quoted replies into chats in which each reply follows its parent message.

Outside fenced code, lines starting with ``>`` are quotes, nested one level per marker. The lines and sentences of each
passage are normalised and hashed, so a quote still matches after it is shortened or rewrapped. The hashes are joined
to the first message in the conversation that contains them unquoted. A message's parent is the source of its
shallowest quote, falling back to the parent implied by a nested quote, and then to the previous message.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text``, and are deduplicated. A null ``conv_id`` is a regular key,
null turns sort last, and ties on ``turn`` are broken by hash. Null text is treated as empty, and quote-only messages
are kept with empty text. Texts are never truncated, and a conversation does not need to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    format_string,
    get,
    lag,
    lit,
    lower,
    md5,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from cardwatch.llm.corpus import broadcast_if_small, text_or_empty
from cardwatch.llm.totals import with_exclusive_prefix_sums
from cardwatch.llm.trees import depth_first_positions
from cardwatch.operators.joins import skew_join
from cardwatch.session import materialize

QUOTE_MARKS = r"^[ \t]*+>[> \t]*+"
# The line that introduces a quote, in English, German, French and Spanish.
ATTRIBUTION = r"\b(wrote|schrieb[^:]{0,80}|a écrit ?|escribió):\s*$"
TURN_TEMPLATE = "<|%s|>\n%s<|end|>\n"
UNKNOWN_ROLE = "unknown"


def thread_messages(messages: DataFrame) -> DataFrame:
    """Strip quotes from each message's ``text`` and add its zero-based ``position`` in reply order.

    ``place`` is its position in turn order and ``reply_to`` is its parent's ``place``. ``linked_by`` records how the
    parent was found: ``quote``, ``nested quote`` or ``order``. A first message has null ``reply_to`` and ``linked_by``.
    """
    parsed = _with_parsed_lines(messages)
    turns = parsed.select("conv_id", "turn", "key").distinct()
    numbered = with_exclusive_prefix_sums(
        turns, ["conv_id"], ["turn", "key"], {"place": "1"}
    )
    nodes = materialize(
        numbered.selectExpr("key", "struct(conv_id, place) AS node"), "messages"
    )
    quote_links = materialize(_find_quote_links(parsed, nodes), "quote-links")

    previous_node = (
        "if(node.place > 0, struct(node.conv_id, node.place - 1 AS place), NULL)"
    )
    parent_links = nodes.join(quote_links, "node", "left").withColumn(
        "parent", expr(f"coalesce(original, {previous_node})")
    )
    positions = _with_reply_position(
        parent_links, quote_links.where("original.place < node.place - 1")
    )
    unquoted = parsed.select(
        "conv_id", "turn", "role", "key", _strip_quotes().alias("text")
    ).dropDuplicates(["key"])
    return unquoted.join(positions, "key").selectExpr(
        "conv_id",
        "position",
        "turn",
        "role",
        "text",
        "node.place",
        "parent.place AS reply_to",
        "CASE WHEN direct THEN 'quote' WHEN NOT direct THEN 'nested quote' WHEN node.place > 0 THEN 'order' END"
        " AS linked_by",
    )


def format_chats(
    threaded: DataFrame, messages_per_part: int = 256, template: str = TURN_TEMPLATE
) -> DataFrame:
    """Render the output of :func:`thread_messages` as one ``text`` per conversation, or per ``part`` of a long one.

    ``turns`` lists the turns in rendered order, and ``n_quote_links`` counts the messages linked by a quote.
    """
    formatted = format_string(
        template, coalesce("role", lit(UNKNOWN_ROLE)), "text"
    ).alias("text")
    parts = threaded.groupBy(
        "conv_id", expr(f"position DIV {messages_per_part}").alias("part")
    ).agg(
        sort_array(collect_list(struct("position", "turn", formatted))).alias(
            "messages"
        ),
        count_if(col("linked_by") != "order").alias("n_quote_links"),
    )
    return parts.selectExpr(
        "conv_id",
        "part",
        "messages.turn AS turns",
        "n_quote_links",
        "array_join(messages.text, '') AS text",
    )


def _with_parsed_lines(messages: DataFrame) -> DataFrame:
    """Add a row hash ``key`` and a ``lines`` array with each line's ``content`` and quote ``depth``."""

    def parse_section(section: Column, index: Column) -> Column:
        def parse_line(content: Column) -> Column:
            depth = regexp_count(regexp_extract(content, QUOTE_MARKS, 0), lit(">"))
            return struct(
                content.alias("content"),
                when(index % 2 == 0, depth).otherwise(0).alias("depth"),
            )

        return transform(split(section, "\n"), parse_line)

    fields = ["conv_id", "turn", "role", "text"]
    # Odd-indexed sections are fenced code. Prepending a newline ensures that the first section never is.
    sections = split(concat(lit("\n"), text_or_empty()), "\n(?=```)")
    key = unhex(md5(to_json(struct(*fields))))
    return messages.select(
        *fields,
        key.alias("key"),
        flatten(transform(sections, parse_section)).alias("lines"),
    )


def _strip_quotes() -> Column:
    def is_body_line(line: Column, index: Column) -> Column:
        is_attribution = (zeroifnull(get("lines", index + 1)["depth"]) > 0) & line[
            "content"
        ].rlike(ATTRIBUTION)
        return (line["depth"] == 0) & ~is_attribution

    unquoted = btrim(
        array_join(F.filter("lines", is_body_line)["content"], "\n"), lit("\r\n")
    )
    return when(expr("exists(lines, line -> line.depth > 0)"), unquoted).otherwise(
        text_or_empty()
    )


def _extract_fragments(parsed: DataFrame) -> DataFrame:
    """Return ``key``, ``depth``, ``hash`` and ``length`` for the normalised lines and sentences of each passage."""
    starts_sql = "filter(sequence(0, size(lines)), i -> NOT (get(lines, i).depth <=> get(lines, i - 1).depth))"
    passages_sql = """inline(transform(slice(starts, 2, size(starts)), (stop, i) ->
        struct(lines[starts[i]].depth, slice(lines, starts[i] + 1, stop - starts[i]).content AS contents)))"""
    passages = parsed.withColumn("starts", expr(starts_sql)).selectExpr(
        "conv_id", "key", passages_sql
    )

    def normalise(fragment: Column) -> Column:
        return trim(regexp_replace(lower(fragment), r"[^\p{L}\p{N}]+", " "))

    sentences = split(array_join("contents", " "), r"(?<=[.!?])\s")
    fragments = array_distinct(transform(concat("contents", sentences), normalise))
    exploded = passages.select(
        "conv_id", "key", "depth", explode(fragments).alias("fragment")
    ).where("fragment <> ''")
    return exploded.selectExpr(
        "key",
        "depth",
        "xxhash64(conv_id, fragment) AS hash",
        "length(fragment) AS length",
    )


def _find_quote_links(parsed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each ``node`` whose parent (``original``) is known from a quote; ``direct`` marks the node's own quote."""
    quoting_conversations = (
        parsed.where(col("text").contains(">"))
        .selectExpr("xxhash64(conv_id) AS conversation")
        .distinct()
    )
    join_keys = broadcast_if_small(materialize(quoting_conversations, "quoting"))
    candidates = skew_join(
        parsed.withColumn("conversation", xxhash64("conv_id")),
        join_keys,
        "conversation",
        "left_semi",
    )
    fragments = materialize(
        _extract_fragments(candidates).join(nodes, "key").drop("key"), "fragments"
    )

    originals = (
        fragments.where("depth = 0")
        .groupBy("hash")
        .agg(F.min("node").alias("original"))
    )
    matches = skew_join(fragments.where("depth > 0"), originals, "hash", "inner")
    is_earlier = "original.conv_id <=> node.conv_id AND original.place < node.place"
    scores = (
        matches.where(is_earlier)
        .groupBy("node", "depth", "original")
        .agg(F.sum("length").alias("length"))
    )
    best_per_depth = scores.groupBy("node", "depth").agg(
        expr("max_by(original, (length, original)) AS original")
    )

    # In a nested quote, the message quoted at each depth is the parent of the one quoted a level shallower.
    child = lag("original").over(Window.partitionBy("node").orderBy("depth"))
    links = best_per_depth.select(
        coalesce(child, "node").alias("node"),
        child.isNull().alias("direct"),
        "original",
    )
    best_links = (
        links.where(is_earlier)
        .groupBy("node")
        .agg(F.max(struct("direct", "original")).alias("best"))
    )
    return best_links.select("node", "best.*")


def _with_reply_position(parent_links: DataFrame, branch_links: DataFrame) -> DataFrame:
    """Add the depth-first ``position``. It equals ``place`` if every message replies to the previous one."""
    if branch_links.isEmpty():
        return parent_links.withColumn("position", col("node.place"))
    conversation = struct("node.conv_id").alias("conversation")
    branched_conversations = branch_links.select(conversation).distinct()
    trees = skew_join(
        parent_links.select("*", conversation),
        branched_conversations,
        "conversation",
        "left_semi",
    )
    positions = depth_first_positions(trees)
    return parent_links.join(positions, "node", "left").withColumn(
        "position", coalesce("position", "node.place")
    )
