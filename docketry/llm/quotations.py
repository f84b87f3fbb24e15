"""Chat formatting by quotation linking, using only the DataFrame API.

Email and forum messages quote the message they reply to, with one `>` per nesting level. Quoted
passages are normalised, hashed and joined to their source message to reconstruct the reply tree.
The conversation is then formatted in reply order with the quotes removed.

Every step's key includes the conversation, so short conversations are shuffled once and all later
steps run in the same task. Long conversations are repartitioned by the full key of each step, and
their texts are joined back only after the order is computed.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    format_string,
    get,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from docketry.functions.evaluation import with_columns_evaluated_once
from docketry.llm.reply_order import (
    MAX_COLLECTED_MESSAGES,
    order_long_conversations,
    order_short_conversations,
)
from docketry.operators.lookups import Lookup
from docketry.operators.ordering import split_hot_groups
from docketry.operators.workspace import Workspace
from docketry.session import get_shuffle_partitions
from docketry.storage.scratch import materialize

# Passages with fewer alphanumeric characters are too common to attribute to their first occurrence.
MIN_PASSAGE_LENGTH = 8
MESSAGES_PER_PART = 1_000
MESSAGE_TEMPLATE = "<|%s|>\n%s<|end|>\n"

# Matches a quoted line, capturing its quote markers and its content.
_QUOTED_LINE_PATTERN = r"(?md)^([ \t]*+>[ \t>]*+)(.*)"
# Matches a quoted line, its line break and any preceding attribution line such as "Ada wrote:".
_QUOTE_PATTERN = r"(?md)^(?:.* wrote:[ \t\r]*+\n)?[ \t]*+>.*\n?"
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+"
_SPLIT_UNITS = ("sentences", "lines")


def link_replies(
    messages: DataFrame,
    min_length: int = MIN_PASSAGE_LENGTH,
    max_gathered: int = MAX_COLLECTED_MESSAGES,
) -> DataFrame:
    """Compute the reply order of `messages` (`conv_id`, `turn`, `role`, `text`) and strip quotes.

    Returns `conv_id`, `position` and `depth` (zero-based), `turn`, `role`, `reply_to` (a turn),
    `linked` (whether `reply_to` was inferred from a quote) and `text`. Each message is followed by
    its replies, in turn order. Conversations with more than `max_gathered` messages are linked and
    ordered across multiple tasks, with the same result.

    A quote level is attributed to an earlier message in the conversation if that is the only one
    containing it as a full sentence, line or text. Otherwise, its passages of at least `min_length`
    alphanumeric characters vote by length for the message they first appeared in, with ties going
    to the later message. If none of those passages match, it is attributed to the only earlier
    message containing all of its sentences or lines, regardless of length. Matching ignores case,
    line wrapping and punctuation, unless a passage consists only of symbols.

    A message's parent is the source of its outermost quote level. Failing that, the parent is
    inferred from nested quotes in later messages, or else defaults to the previous message.

    A null `conv_id` is treated as a regular conversation, null turns sort first, and null text is
    treated as empty. Exact duplicate rows are deduplicated. Distinct messages with the same turn
    are kept in a deterministic order. Other columns are ignored.
    """
    messages = messages.selectExpr(
        "conv_id", "turn", "string(role) AS role", "coalesce(string(text), '') AS text"
    )
    short_convs, long_convs = split_hot_groups(messages, ["conv_id"], max_gathered)
    replies = _link_short_conversations(short_convs, min_length, max_gathered)
    if long_convs is not None:
        replies = replies.unionByName(_link_long_conversations(long_convs, min_length))
    reply_to = col("parent.turn").alias("reply_to")
    return replies.select(
        "conv_id", "position", "depth", "id.turn", "role", reply_to, "linked", "text"
    )


def format_conversations(
    replies: DataFrame,
    template: str = MESSAGE_TEMPLATE,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Format the output of `link_replies` using `template`, which takes a role and a text.

    Returns `conv_id`, `part`, `n_messages`, `n_linked`, the `turns` and their `reply_to` in reply
    order, and the `text`. Long conversations are split into multiple parts to bound the row size.
    A null role is rendered as `unknown`.
    """
    formatted = format_string(template, coalesce("role", lit("unknown")), "text").alias(
        "shown"
    )
    parts = replies.groupBy(
        "conv_id", expr(f"position DIV {messages_per_part}").alias("part")
    )
    parts = parts.agg(
        count("*").alias("n_messages"),
        count_if("linked").alias("n_linked"),
        sort_array(
            collect_list(struct("position", "turn", "reply_to", formatted))
        ).alias("all"),
    )
    return parts.selectExpr(
        "* EXCEPT (`all`)",
        "`all`.turn AS turns",
        "`all`.reply_to AS reply_to",
        "array_join(`all`.shown, '') AS text",
    )


def strip_quotes(text: Column) -> Column:
    """Remove quoted lines, their attribution lines, and leading and trailing blank lines."""
    return btrim(regexp_replace(text, _QUOTE_PATTERN, ""), lit("\r\n"))


def _message_id() -> Column:
    digest = xxhash64(isnull("role"), "role", "text").alias("digest")
    return struct("conv_id", "turn", digest).alias("id")


def _is_original() -> Column:
    return (col("level") == 0) & col("hash").isNotNull()


def _link_short_conversations(
    messages: DataFrame, min_length: int, max_gathered: int
) -> DataFrame:
    """Link quotes to originals with a window over the hash, a merge join with no extra shuffle."""
    passages = _extract_passages(messages.repartition("conv_id"), min_length)
    source_ids = collect_set(when(_is_original(), col("id")))
    passages = passages.withColumn(
        "said_by", source_ids.over(Window.partitionBy("conv_id", "hash"))
    )
    max_sources = when(col("is_scrap"), size("said_by")).otherwise(2)
    sources = F.slice(sort_array("said_by"), 1, max_sources)
    candidates = _explode_sources(passages.where(~_is_original()), sources)
    nodes = _with_parents(candidates, min_length, "role", "text")
    return order_short_conversations(nodes, max_gathered)


def _link_long_conversations(messages: DataFrame, min_length: int) -> DataFrame:
    """Link quotes by joining to a lookup of originals, which salts frequently quoted passages."""
    with Workspace() as workspace:
        passages = workspace.table(
            _extract_passages(messages, min_length).drop("role", "text")
        )
        quotes = passages.where("level > 0")
        originals = passages.where(_is_original()).selectExpr(
            "conv_id", "hash", "id AS source"
        )
        matched = _first_two_sources(originals, workspace).extend(
            quotes.where("NOT is_scrap")
        )
        matched = workspace.table(
            _explode_sources(matched, col("sources")).where("source < id")
        )
        fragments = quotes.where("is_scrap").join(matched, ["id", "level"], "left_anti")
        candidates = passages.where("hash IS NULL")
        for df in (matched, _join_fragment_sources(fragments, passages, min_length)):
            candidates = candidates.unionByName(df, allowMissingColumns=True)
        positions = materialize(
            order_long_conversations(
                workspace.table(_with_parents(candidates, min_length)), workspace
            )
        )
    bodies = messages.select(
        _message_id(), "role", strip_quotes(col("text")).alias("text")
    )
    return positions.join(bodies.dropDuplicates(["id"]), "id")


def _first_two_sources(originals: DataFrame, workspace: Workspace) -> Lookup:
    """Build a lookup of each passage's first two `sources`, enough to check for a unique match."""
    key = ("conv_id", "hash")
    first_sources = workspace.lookup(
        originals.groupBy(*key).agg(F.min("source").alias("first")), *key
    )
    second_source = F.min(when(col("source") > col("first"), col("source")))
    sources = array_compact(array(F.min("source"), second_source)).alias("sources")
    return workspace.lookup(
        first_sources.extend(originals).groupBy(*key).agg(sources), *key
    )


def _explode_sources(passages: DataFrame, sources: Column) -> DataFrame:
    """Explode `sources` into `source` and zero-based `rank`, keeping passages with no source."""
    return passages.select("*", posexplode_outer(sources).alias("rank", "source"))


def _join_fragment_sources(
    fragments: DataFrame, passages: DataFrame, min_length: int
) -> DataFrame:
    """Join each fragment to every `source` containing it, salting the join key to avoid skew."""
    num_salts = get_shuffle_partitions(fragments.sparkSession)
    join_key = struct("conv_id", "hash", "salt").alias("key")
    originals = passages.where(_is_original() & (col("length") < min_length))
    originals = originals.withColumn("salt", pmod(F.hash("id"), lit(num_salts)))
    originals = originals.select(join_key, col("id").alias("source")).distinct()
    fragments = fragments.withColumn(
        "salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return fragments.select("*", join_key).join(originals, "key").drop("key", "salt")


def _extract_passages(messages: DataFrame, min_length: int) -> DataFrame:
    """Split messages into passages (`conv_id`, `id`, `level`, `hash`, `length`).

    Level 0 is the unquoted text and level 1 is the outermost quote. `is_whole` marks a passage that
    spans its entire level, and `is_scrap` marks any other passage shorter than `min_length` (a
    fragment). Sentences carry their level's sentence count in `sentences`, and single-line segments
    carry its line count in `lines`.

    An extra row represents each message itself, with a null hash, the `role` and unquoted `text`.
    """
    markers, lines = (
        regexp_extract_all("text", lit(_QUOTED_LINE_PATTERN), group) for group in (1, 2)
    )
    depths = transform(markers, lambda marker: length(translate(marker, " \t", "")))
    messages = with_columns_evaluated_once(
        messages, id=_message_id(), depths=depths, lines=lines
    )

    def get_quoted_text(depth: Column) -> Column:
        return array_join(
            F.filter("lines", lambda _, i: get("depths", i) == depth), "\n"
        )

    quoted_texts = transform(array_sort(array_distinct("depths")), get_quoted_text)
    bodies = array_prepend(quoted_texts, strip_quotes(col("text")))
    levels = messages.select(
        "conv_id", "id", "role", posexplode(bodies).alias("level", "body")
    )

    # Sentences still match after rewrapping, while single lines handle lists and code.
    body = btrim("body", lit(string.whitespace))
    sentences, lines = (
        array_distinct(split(body, pattern))
        for pattern in (_SENTENCE_END_PATTERN, rf"{_SENTENCE_END_PATTERN}|\n\s*")
    )
    levels = with_columns_evaluated_once(levels, sentences=sentences, lines=lines)
    quotable = when(col("level") == 0, array_append(split(body, "\n"), body))
    splits = array_distinct(concat("sentences", "lines", quotable.otherwise(array())))
    levels = levels.withColumn("cuts", array_prepend(splits, col("body")))
    levels = levels.withColumns({name: size(name) for name in _SPLIT_UNITS})
    segments = posexplode("cuts").alias("at", "piece")
    segments = levels.select("conv_id", "id", "role", "level", *_SPLIT_UNITS, segments)

    is_whole = col("at") == 0
    is_message = is_whole & (col("level") == 0)
    normalised = lower(regexp_replace("piece", r"[^\p{L}\p{N}]+", ""))
    segments = with_columns_evaluated_once(
        segments, plain=when(~is_message, normalised)
    )
    symbols = regexp_replace("piece", r"(?U)\s+", "")
    content = when(col("plain") == "", symbols).otherwise(col("plain"))
    return segments.where(is_message | (content != "")).select(
        "conv_id",
        "id",
        "level",
        when(~is_message, xxhash64(content)).alias("hash"),
        length("plain").alias("length"),
        is_whole.alias("is_whole"),
        (~is_whole & (length("plain") < min_length)).alias("is_scrap"),
        when(col("at").between(1, col("sentences")), col("sentences")).alias(
            "sentences"
        ),
        when(~is_whole & ~col("piece").contains("\n"), col("lines")).alias("lines"),
        when(is_message, col("role")).alias("role"),
        when(is_message, col("piece")).alias("text"),
    )


def _with_parents(passages: DataFrame, min_length: int, *extra_cols: str) -> DataFrame:
    """Infer (`conv_id`, `id`, `parent`) for each message from the `source` of its passages.

    The parent is null unless a quote identifies it. `extra_cols` are taken from the message's row.
    """
    extra_aggs = [F.max(name).alias(name) for name in extra_cols]
    matches = passages.where("hash IS NULL OR (level > 0 AND source < id)")
    matches = matches.withColumn("source", expr("if(level = 0, id, source)"))
    votes = matches.groupBy("conv_id", "id", "level", "source")
    is_attributable = (col("rank") == 0) & (col("length") >= min_length)
    has_all_sentences, has_all_lines = (
        count(name) == F.max(name) for name in _SPLIT_UNITS
    )
    votes = votes.agg(
        F.sum(when(is_attributable, col("length"))).alias("length"),
        F.max("is_whole").alias("said_whole"),
        (has_all_sentences | has_all_lines).alias("said_all"),
        *extra_aggs,
    )

    def get_unique_source(flag_col: str) -> Column:
        return when(count_if(flag_col) == 1, F.max(when(col(flag_col), col("source"))))

    best_source = coalesce(
        get_unique_source("said_whole"),
        F.max(when(isnotnull("length"), struct("length", "source")))["source"],
        when(~F.max("said_whole"), get_unique_source("said_all")),
    )
    sources = votes.groupBy("conv_id", "id", "level").agg(
        best_source.alias("source"), *extra_aggs
    )

    # Each level's source is a reply to the next level's source. Level 0 is the message itself.
    level_window = Window.partitionBy("conv_id", "id").orderBy("level")
    sources = sources.withColumn(
        "next", lead(struct("level", "source")).over(level_window)
    )
    candidate = when(
        expr("next.level = level + 1 AND next.source < source"),
        struct((-col("level")).alias("nearness"), "next.source"),
    )
    candidates = sources.select(
        "conv_id", col("source").alias("id"), candidate.alias("claim"), *extra_cols
    )
    return candidates.groupBy("conv_id", "id").agg(
        F.max("claim")["source"].alias("parent"), *extra_aggs
    )
