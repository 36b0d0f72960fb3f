"""Format reply trees of chat messages as training conversations.

A message names the message that it replies to. Every path from a first message to
one without replies is a branch. Branches are found by joining the message table
with itself: each round doubles the part of its ancestry that a message knows, so
the rounds grow with the logarithm of the longest branch. The branches of a tree
are ranked by score, and each chosen one becomes one conversation.

A conversation is text in which control strings mark role and text of each turn.
Strings in a message that look like control strings, of this template or of other
common ones, are escaped by a backslash after their first character, and those
that have backslashes there already get one more, so that nothing is lost. The
assistant's texts are what a model learns to write; their places in the formatted
text are given as the loss mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.tables import checkpointed

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"
# What may follow the first character of a control string: <| <s> </s> <<SYS>> <</SYS>> [INST] [/INST]
CONTROL_TAIL = r"(\||/?s>|</?SYS>>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL_TAIL}", r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\{CONTROL_TAIL}", "$1$2$3")


def branches(messages: DataFrame) -> DataFrame:
    """(tree_id, leaf_id, path) for every branch; ``path`` lists message ids from the first message on.

    ``messages`` has unique (tree_id, message_id), and parent_id. A message whose
    parent is null or missing starts a tree. Messages that reply to each other in
    a circle have no first message and are on no branch.
    """
    links = checkpointed(messages.select("tree_id", "message_id", "parent_id"))
    parents = links.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = links.join(parents, ["tree_id", "message_id"], "left_anti").select("tree_id", "message_id")
    known = links.select("tree_id", "message_id", F.col("parent_id").alias("above"), F.array("message_id").alias("path"))
    largest = links.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    for _ in range(largest.bit_length()):
        rising = known.where("above IS NOT NULL")
        if rising.isEmpty():
            break
        upper = known.select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("next"),
                             F.col("path").alias("upper_path"))
        risen = rising.join(upper, ["tree_id", "above"], "left").select(
            "tree_id", "message_id", F.col("next").alias("above"),
            F.when(F.col("upper_path").isNull(), F.col("path")).otherwise(F.concat("upper_path", "path")).alias("path"),
        )
        known = checkpointed(known.where("above IS NULL").unionByName(risen))
    return (
        known.where("above IS NULL").join(leaves, ["tree_id", "message_id"], "left_semi")
        .select("tree_id", F.col("message_id").alias("leaf_id"), "path")
    )


def format_reply_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One row per chosen branch: tree_id, leaf_id, branch_rank, branch_score, formatted, loss_mask.

    ``messages`` has tree_id, message_id, parent_id, role, text and score. A
    branch's score is the mean of its messages' scores (null: 0); ties go to the
    smaller leaf_id. ``best`` keeps that many branches of each tree, None all.
    Null roles and texts are empty. Of messages with the same ids the smallest
    (parent_id, role, text, score) counts. Rows without tree_id or message_id
    belong to no tree and are left out. ``loss_mask`` holds start (from 0) and length, in code points,
    of the assistant's texts as they stand in ``formatted``.
    """
    unique = (
        messages.where("tree_id IS NOT NULL AND message_id IS NOT NULL")
        .groupBy("tree_id", "message_id")
        .agg(F.min(F.struct("parent_id", "role", "text", "score")).alias("m"))
        .select("tree_id", "message_id", "m.*")
    )
    steps = branches(unique).select("tree_id", "leaf_id", F.posexplode("path").alias("place", "message_id"))
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    branch = ["tree_id", "leaf_id"]
    so_far = Window.partitionBy(*branch).orderBy("place")
    turns = (
        steps.join(unique, ["tree_id", "message_id"])
        .select(*branch, "place", F.coalesce("score", F.lit(0)).alias("score"), role.alias("role"),
                F.concat(F.lit(TURN), escaped(role), F.lit(TEXT)).alias("head"), escaped(text).alias("body"))
        .withColumn("turn", F.concat("head", "body", F.lit(END)))
        .withColumn("end", F.sum(F.length("turn")).over(so_far))
        .withColumn("start", F.col("end") - F.length("turn") + F.length("head"))
    )
    formatted = turns.groupBy(*branch).agg(
        F.avg("score").alias("branch_score"),
        F.sort_array(F.collect_list(F.struct("place", "turn"))).alias("turns"),
        F.sort_array(
            F.collect_list(F.when(F.col("role") == TRAINED_ROLE, F.struct("start", F.length("body").alias("length"))))
        ).alias("loss_mask"),
    )
    ranked = formatted.withColumn(
        "branch_rank",
        F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("branch_score"), "leaf_id")),
    )
    chosen = ranked if best is None else ranked.where(F.col("branch_rank") <= best)
    return chosen.select(*branch, "branch_rank", "branch_score", F.array_join("turns.turn", "").alias("formatted"), "loss_mask")


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs that a formatted conversation was made of."""
    turns = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda t: t != "")
    return F.transform(
        turns,
        lambda t: F.struct(
            unescaped(F.substring_index(F.substring(t, len(TURN) + 1, 1 << 30), TEXT, 1)).alias("role"),
            unescaped(F.substring_index(t, TEXT, -1)).alias("text"),
        ),
    )


def read_loss_texts(formatted: Column, loss_mask: Column) -> Column:
    """The texts under a loss mask, one after another."""
    texts = F.transform(loss_mask, lambda m: unescaped(F.substring(formatted, m["start"] + 1, m["length"])))
    return F.array_join(texts, "")


def messages_of(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as reply trees: each turn replies to the one before.

    Turns without a number come first; ties follow role and text. Repeated rows
    are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    return conversations.select("conv_id", "turn", "role", "text").select(
        F.col("conv_id").alias("tree_id"), place.alias("message_id"), F.when(place > 1, place - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` and report, per conversation, what is read back from the formatted text."""
    turns = read_turns(F.col("formatted"))
    return (
        format_reply_trees(messages_of(conversations))
        .withColumn("turns", turns)
        .withColumn("loss", read_loss_texts(F.col("formatted"), F.col("loss_mask")))
        .select(
            F.col("tree_id").alias("conv_id"),
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(
                F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256
            ).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
