"""Chat formatting from reply trees.

Messages point to the message they answer. Self-joins that double their reach
each time give every last message the length and score of its path from the
first; the paths of a tree are ranked by them. The same links lead back along
each chosen path, which becomes a single conversation in which every turn is
marked and the assistant's texts are known by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import corpus_table, keep

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that steer a model: this template's own marks and those of common chat formats. A backslash
# after their first character disarms them; strings that already have backslashes there get one more.
CONTROL = [(r"<(\\*)(\||/?s>)", r"<(\\*)\\(\||/?s>)", "<"), (r"\[(\\*)(/?INST\])", r"\[(\\*)\\(/?INST\])", "[")]
LEARNT_ROLE = "assistant"


def escaped(text: Column) -> Column:
    for plain, _, first in CONTROL:
        text = F.regexp_replace(text, F.lit(plain), F.lit(first + r"$1\\$2"))
    return text


def unescaped(text: Column) -> Column:
    for _, disarmed, first in CONTROL:
        text = F.regexp_replace(text, F.lit(disarmed), F.lit(first + "$1$2"))
    return text


def reply_branches(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """(tree_id, message_id, parent_id, score) to one row per last message, and the links to walk back from it.

    A row holds tree_id, message_id, depth (messages from the first to this
    one) and path_score (their mean score). The k-th table of links leads from
    a message to the one 2**k replies before it. Each round joins the links to
    themselves, so a chain of n messages takes log2(n) rounds, and no message
    stores its path. A message whose parent is missing starts its own path.
    Messages in a circle, or below one, have no start and give no row.
    """
    nodes = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = nodes.select(F.col("message_id").alias("parent_id"), F.lit(True).alias("known")).distinct()
    up = F.when(F.col("known"), F.col("parent_id")).alias("up")
    state = keep(nodes.join(parents, "parent_id", "left").select("tree_id", "message_id", up, F.lit(1).cast("long").alias("depth"), F.col("score").alias("total")), "links")
    answered = state.where("up is not null").select(F.col("up").alias("message_id")).distinct()
    finished, links, unfinished = state.where("up is null"), [], None
    # Every round ends the shortest unfinished chains and leaves the finished ones alone; once none
    # ends, only circles and what hangs on them are left.
    while (left := state.where("up is not null").count()) not in (0, unfinished):
        unfinished = left
        open_ends = state.where("up is not null")
        links.append(open_ends.select("message_id", "up"))
        above = finished.union(open_ends).select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("total").alias("more_total"))
        longer = open_ends.join(above, "up")
        state = keep(longer.select("tree_id", "message_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("total") + F.col("more_total")).alias("total")), "links")
        finished = finished.union(state.where("up is null"))
    last = finished.join(answered, "message_id", "left_anti")
    return last.select("tree_id", "message_id", "depth", (F.col("total") / F.col("depth")).alias("path_score")), links


def messages_on_paths(last: DataFrame, links: list[DataFrame]) -> DataFrame:
    """(tree_id, path_rank, message_id, place) of every message from the first to each given last one.

    The longest links go first, and each shorter one doubles the messages
    found. A path joins in at the longest link that fits it."""
    found = last.limit(0)
    for k in reversed(range(len(links))):
        here = F.struct("message_id", "place")
        before = F.struct(F.col("up").alias("message_id"), (F.col("place") - (1 << k)).alias("place"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, before))
        found = found.union(last.where(F.col("place").between(1 << k, (2 << k) - 1)))
        found = found.join(links[k], "message_id", "left").select("tree_id", "path_rank", F.inline(both))
    return found.union(last.where("place = 0").select("tree_id", "path_rank", "message_id", "place"))


def format_conversations(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """(tree_id, message_id, parent_id, role, text, score) to (tree_id, path_rank, formatted, loss_spans).

    The best ``paths_per_tree`` paths of each tree are formatted, by mean
    score, then length, then the id of the last message. ``loss_spans`` holds
    start and length, in characters of ``formatted``, of each assistant text.
    message_id is a string, unique in the table. Null texts and roles count as
    empty; other columns are ignored; an empty table gives no rows.
    """
    branches, links = reply_branches(messages)
    best = Window.partitionBy("tree_id").orderBy(F.desc("path_score"), F.desc("depth"), "message_id")
    chosen = branches.withColumn("path_rank", F.row_number().over(best)).where(F.col("path_rank") <= paths_per_tree)
    last = keep(chosen.select("tree_id", "path_rank", "message_id", (F.col("depth") - 1).alias("place")), "chosen")
    places = messages_on_paths(last, links)
    said = messages.select("message_id", escaped(F.coalesce("role", F.lit(""))).alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text"))
    marked = F.concat(F.lit(TURN), "role", F.lit(TEXT), "text", F.lit(END))
    turns = places.join(said, "message_id").select("tree_id", "path_rank", "place", "role", marked.alias("marked"), F.length("text").alias("length"))
    upto = Window.partitionBy("tree_id", "path_rank").orderBy("place")
    start = F.sum(F.length("marked")).over(upto).cast("int") - F.col("length") - len(END)
    turn = F.struct("place", "marked", (F.col("role") == LEARNT_ROLE).alias("learnt"), "start", "length")
    whole = turns.withColumn("start", start).groupBy("tree_id", "path_rank").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["learnt"]), lambda t: F.named_struct(F.lit("start"), t["start"], F.lit("length"), t["length"]))
    return whole.select("tree_id", "path_rank", F.array_join(F.transform("turns", lambda t: t["marked"]), "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation, as they were before escaping."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>", -1), lambda t: t != "")
    parts = lambda t: F.split(F.substr(t, F.lit(1), F.length(t) - len(END)), r"<\|text\|>", -1)
    return F.transform(turns, lambda t: F.struct(unescaped(F.get(parts(t), F.lit(0))).alias("role"), unescaped(F.get(parts(t), F.lit(1))).alias("text")))


def as_replies(turns: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as reply trees: each turn answers the one before."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "turn", "role", "text").withColumn("nth", F.row_number().over(order))
    name = lambda nth: F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("null")), nth)
    return numbered.select(
        F.col("conv_id").alias("tree_id"), name(F.col("nth")).alias("message_id"),
        F.when(F.col("nth") > 1, name(F.col("nth") - 1)).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe, per conversation, what can be read back from the result."""
    said = F.transform("loss_spans", lambda s: unescaped(F.substr("formatted", s["start"] + 1, s["length"])))
    read = format_conversations(keep(as_replies(turns), "replies")).select(
        F.col("tree_id").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(said, "").alias("learnt")
    )
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(lines).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), digest(F.col("learnt")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
