"""Chat formatting: root-to-leaf paths of reply trees as training conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from holdings_engine.llm.tables import stored

# The template's control strings.
START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    r"""Text in which no control string can occur: ``\`` becomes ``\\`` and ``<|`` becomes ``<\|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_chains(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id, turn, role, text``), each replying to the one before.

    Rows are ordered by turn, then role and text, nulls first; every row is a message, repeated ones too.
    """
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("long")
    return turns.select("conv_id", "turn", "role", "text").select(
        F.col("conv_id").alias("tree_id"),
        number.alias("message_id"),
        F.when(number > 1, number - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def branches(messages: DataFrame, per_tree: int | None = None) -> DataFrame:
    """Root-to-leaf paths: ``tree_id, leaf_id, message_id, above`` (replies between it and the leaf).

    ``messages`` has ``tree_id, message_id, parent_id, score``.  Self-joins double the distance each
    message can look up, so a tree of depth d takes log2(d) of them; from each leaf the
    looked-up distances then list every ancestor exactly once.  Paths are ranked by their mean score,
    best first, then by leaf; ``per_tree`` keeps that many of each tree, and None keeps all.  A
    message whose parent is missing is a root.  Messages that reply to each other in a circle have no
    root and are on no path, nor are messages without a ``tree_id``.
    """
    nodes = stored(messages.select("tree_id", "message_id", "parent_id", "score"))
    present = nodes.select("tree_id", F.col("message_id").alias("up")).distinct()
    step = stored(
        nodes.select("tree_id", "message_id", F.col("parent_id").alias("up")).join(present, ["tree_id", "up"], "left_semi")
    )
    parents = step.select("tree_id", F.col("up").alias("message_id")).distinct()
    leaves = nodes.join(parents, ["tree_id", "message_id"], "left_anti")
    steps, most = [], nodes.count()
    while not step.isEmpty() and 2 ** len(steps) <= most:
        steps.append(step)
        further = step.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"))
        step = stored(
            step.join(further, ["tree_id", "up"]).select("tree_id", "message_id", F.col("next").alias("up"))
        )
    endless = step.select("tree_id", "message_id").distinct()
    paths = leaves.join(endless, ["tree_id", "message_id"], "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("above")
    )
    for k in reversed(range(len(steps))):
        higher = paths.join(steps[k], ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("up").alias("message_id"), (F.col("above") + 2**k).alias("above")
        )
        # Each round reads the paths twice, so they are stored, or the plan would double with every round.
        paths = stored(paths.unionByName(higher))
    if per_tree is None:
        return paths
    scored = paths.join(nodes, ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("mean"))
    best = W.partitionBy("tree_id").orderBy(F.desc_nulls_last("mean"), "leaf_id")
    chosen = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_tree)
    return paths.join(chosen.select("tree_id", "leaf_id"), ["tree_id", "leaf_id"], "left_semi")


def format_branches(messages: DataFrame, per_tree: int | None = None, learn_from: str = "assistant") -> DataFrame:
    """Each chosen path as one conversation: ``tree_id, leaf_id, formatted, loss_spans``.

    ``loss_spans`` lists the code point ranges ``start`` (from 0) to ``end`` of ``formatted`` that count for
    the training loss: the texts of role ``learn_from``.  A null text or role is written as an empty one.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), F.replace(escaped(role), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    turns = messages.select(
        "tree_id", "message_id", head.alias("head"), escaped(text).alias("body"), (role == learn_from).alias("learned")
    )
    rows = branches(messages, per_tree).join(turns, ["tree_id", "message_id"])
    path = W.partitionBy("tree_id", "leaf_id").orderBy(F.desc("above"))
    size = F.char_length("head") + F.char_length("body") + len(END) + 1
    before = F.sum(size.cast("long")).over(path) - F.char_length("body") - len(END) - 1
    placed = rows.select(
        "tree_id", "leaf_id", (-F.col("above")).alias("at"), "head", "body", "learned", before.alias("start")
    )
    in_order = F.array_sort(F.collect_list(F.struct("at", "start", "learned", "head", "body")))
    return placed.groupBy("tree_id", "leaf_id").agg(in_order.alias("turns")).select(
        "tree_id",
        "leaf_id",
        F.concat_ws("", F.transform("turns", lambda t: F.concat(t.head, t.body, F.lit(END + "\n")))).alias("formatted"),
        F.transform(
            F.filter("turns", lambda t: t.learned),
            lambda t: F.struct(t.start.alias("start"), (t.start + F.char_length(t.body)).alias("end")),
        ).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    parts = F.slice(F.split(formatted, r"<\|im_end\|>\n"), 1, F.size(F.split(formatted, r"<\|im_end\|>\n")) - 1)
    whole = r"(?s)^<\|im_start\|>([^\\\n]*+(?:\\.[^\\\n]*+)*+)\n(.*)$"
    return F.transform(
        parts,
        lambda p: F.struct(
            unescaped(F.regexp_extract(p, whole, 1)).alias("role"), unescaped(F.regexp_extract(p, whole, 2)).alias("text")
        ),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turns, text under the loss mask and sizes."""
    learned = F.transform("loss_spans", lambda s: F.substr("formatted", (s.start + 1).cast("int"), (s.end - s.start).cast("int")))
    loss = unescaped(F.concat_ws("", learned))
    return formatted.select("tree_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss")).select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))), 256).alias(
            "turns_sha256"
        ),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
