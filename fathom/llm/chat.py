"""Conversations from reply trees, formatted for training.

Messages form trees by reply.  Repeated self-joins double the distance that each message can look
back, so paths of any length are found in a logarithmic number of joins.  Branches, the paths from
a root to a leaf, are ranked by the mean score of their messages, and each chosen branch becomes
one text.

A turn is written ``### role: text</turn>`` and a line feed.  Where a text holds ``###`` or
``</turn>`` itself, the first character is escaped, and so is every backslash, so that a formatted
text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.session import materialize

_START, _END = "### ", "</turn>\n"


def escape(text: Column) -> Column:
    """``text`` without control strings; see :func:`unescape`."""
    marked = F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\b")), "#(?=##)", r"\\h")
    return F.regexp_replace(marked, "<(?=/turn>)", r"\\l")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    for code, char in (("\\h", "#"), ("\\l", "<"), ("\\c", ":"), ("\\b", "\\")):  # the backslash last
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def turns_as_replies(conversations: DataFrame) -> DataFrame:
    """Messages (conv_id, message, parent, role, text, score) in which each turn answers the one before.

    Turns are ordered by turn, then role and text, NULLs first; repeated turns are all kept.
    """
    order = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select("conv_id", order.cast("long").alias("message"), "role", "text").select(
        "conv_id", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))


def _look_back(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables (conv_id, message, up) of the ancestors 1, 2, 4, ... replies above, and the endless messages.

    A table holds only messages that have such an ancestor, so long conversations do not make the
    short ones costly.  Messages whose parent is missing are roots.  Above a message that leads
    into a loop of replies there is always one more, even beyond the number of messages.
    """
    known = messages.select("conv_id", F.col("message").alias("up"))
    links = messages.select("conv_id", "message", F.col("parent").alias("up")).join(known, ["conv_id", "up"], "left_semi")
    jumps = [materialize(links.select("conv_id", "message", "up"), "reply-links")]
    n = jumps[0].count()
    while jumps[-1].limit(1).count() and 1 << (len(jumps) - 1) <= n:
        above = jumps[-1].select("conv_id", F.col("message").alias("up"), F.col("up").alias("next"))
        jumps.append(materialize(jumps[-1].join(above, ["conv_id", "up"]).select(
            "conv_id", "message", F.col("next").alias("up")), "reply-links"))
    return jumps[:-1], jumps[-1]


def branches(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """(conv_id, leaf, message, above) of the messages on the chosen branches of each conversation.

    ``above`` counts the replies between the message and the leaf.  The ``best`` branches with the
    highest mean score are chosen (ties: the smallest leaf), or all with None.  Messages that only
    lead into a loop of replies are on no branch.
    """
    jumps, endless = _look_back(messages)
    answered = messages.select("conv_id", F.col("parent").alias("message"))
    leaves = (messages.select("conv_id", "message").join(answered, ["conv_id", "message"], "left_anti")
              .join(endless, ["conv_id", "message"], "left_anti"))
    path = leaves.select("conv_id", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("above"))
    for k in reversed(range(len(jumps))):  # every distance is a sum of different powers of two
        here = F.struct("message", "above")
        there = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("message"), (F.col("above") + (1 << k)).alias("above")))
        path = path.join(jumps[k], ["conv_id", "message"], "left").select(
            "conv_id", "leaf", F.inline(F.array_compact(F.array(here, there))))
    if best is None:
        return path
    path = materialize(path, "reply-paths")
    score = F.avg(F.coalesce("score", F.lit(0.0)))
    ranked = (path.join(messages.select("conv_id", "message", "score"), ["conv_id", "message"])
              .groupBy("conv_id", "leaf").agg(score.alias("score"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf"))))
    return path.join(ranked.filter(F.col("rank") <= best).select("conv_id", "leaf"), ["conv_id", "leaf"], "left_semi")


def format_branches(messages: DataFrame, best: int | None = 1, learn_role: str = "assistant") -> DataFrame:
    """One row per chosen branch: conv_id, leaf, formatted text and loss_spans.

    ``messages`` has conv_id, message (unique in its conversation), parent, role, text and score.
    ``loss_spans`` are the (start, length) in characters of the escaped texts of ``learn_role``.
    NULL roles and texts count as empty, and messages with a NULL conv_id are one conversation.
    Other columns are ignored; an empty table gives none.
    """
    messages = messages.withColumn("conv_id", F.struct("conv_id"))  # joins match a NULL inside a struct
    text = escape(F.coalesce("text", F.lit("")))
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit(":"), F.lit("\\c"))
    head = F.concat(F.lit(_START), role, F.lit(": "))
    turns = (branches(messages, best).join(messages.select("conv_id", "message", "role", text.alias("body"), head.alias("head")),
                                           ["conv_id", "message"])
             .withColumn("turn", F.concat("head", "body", F.lit(_END))))
    order = Window.partitionBy("conv_id", "leaf").orderBy(F.desc("above"))
    start = F.sum(F.char_length("turn")).over(order) - F.char_length("turn") + F.char_length("head")
    span = F.when(F.col("role") == learn_role, F.struct(start.alias("start"), F.char_length("body").alias("length")))
    listed = (turns.withColumn("span", span).groupBy("conv_id", "leaf")
              .agg(F.array_sort(F.collect_list(F.struct((-F.col("above")).alias("at"), "turn", "span"))).alias("turns")))
    return listed.select("conv_id.conv_id", "leaf", F.array_join("turns.turn", "").alias("formatted"),
                         F.array_compact("turns.span").alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn of a formatted text."""
    turns = F.split(formatted, _END)
    body = lambda t: F.substring(t, F.lit(len(_START) + 1), F.char_length(t))
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), lambda t: F.struct(
        unescape(F.substring_index(body(t), ": ", 1)).alias("role"),
        unescape(F.substring(t, F.instr(t, ": ") + 2, F.char_length(t))).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """The original text under the loss mask, without anything between the turns."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"]))), "")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation (conv_id, turn, role, text) with what its formatted text says.

    Columns: conv_id, n_turns, turns_sha256 over role, text and line feeds, loss_chars and
    loss_sha256 of the text to learn, and formatted_chars; all are read back from the output.
    """
    done = format_branches(materialize(turns_as_replies(conversations), "chat-messages")).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
