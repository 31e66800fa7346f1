"""Reply trees as training conversations: one conversation per branch, best branches first.

A tree is a set of messages that answer each other. Self-joins that double their reach give every
message its ancestors at distances 1, 2, 4, ... and the score of the path above it. Leaves are
ranked by the mean score of their paths, and the chosen paths are read off these tables.

In a formatted conversation every turn stands between marks that begin with ``<|``. Inside texts
and roles a backslash follows each such ``<`` and backslashes are doubled, so marks can't be
forged and every text can be read back exactly. ``loss`` holds the parts a model learns from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.staging import Stage

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def _tree() -> Column:
    """``conv_id`` as a key that joins also where it is null: structs with equal fields are equal."""
    return F.struct("conv_id").alias("conv_id")


def linear_replies(turns: DataFrame) -> DataFrame:
    """Turn tables (conv_id, turn, role, text) as trees with one branch.

    Every row answers the one before it. Rows that share a turn number follow each other by role
    and text, rows without one come first; no row is dropped. Rows without a ``conv_id`` are one
    conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (turns.withColumn("message", F.row_number().over(order))
            .select("conv_id", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")))


def branch_paths(messages: DataFrame, stage: Stage, branches: int | None = None) -> DataFrame:
    """(conv_id, rank, place, message): the messages on each chosen root-to-leaf path, root first.

    Branches rank by the mean score of their messages, then by the number of their leaf. A parent
    that is missing, or not older (of a smaller number) than its reply, makes the reply a root,
    so no path can be endless. A null score counts as 0. Messages without a ``conv_id`` are one tree.
    """
    nodes = messages.select(_tree(), "message", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = nodes.select("conv_id", F.col("message").alias("parent"), F.lit(True).alias("known")).distinct()
    # A message leaves the search as soon as its path has reached a root, so a step costs as
    # much as there are longer paths.
    reach = stage.write(
        nodes.join(known, ["conv_id", "parent"], "left")
        .select("conv_id", "message", F.when(F.col("known") & (F.col("parent") < F.col("message")), F.col("parent")).alias("up"),
                "score", F.lit(1).alias("length")), "reach-0")
    linked, rooted, jumps = reach, reach.where("up is null"), []
    while not reach.where("up is not null").isEmpty():
        jumps.append(reach.where("up is not null"))
        above = rooted.unionByName(jumps[-1]).select(
            "conv_id", F.col("message").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("length").alias("longer"))
        reach = stage.write(
            jumps[-1].join(above, ["conv_id", "up"])
            .select("conv_id", "message", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"),
                    (F.col("length") + F.col("longer")).alias("length")), f"reach-{len(jumps)}")
        rooted = rooted.unionByName(reach.where("up is null"))
    answered = linked.where("up is not null").select("conv_id", F.col("up").alias("message")).distinct()
    leaves = rooted.join(answered, ["conv_id", "message"], "left_anti")
    best = Window.partitionBy("conv_id").orderBy((F.col("score") / F.col("length")).desc(), "message")
    ranked = leaves.withColumn("rank", F.row_number().over(best))
    if branches is not None:
        ranked = ranked.where(F.col("rank") <= branches)
    paths = stage.write(ranked.select("conv_id", "rank", "message", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1)).alias("above")), "paths")
    found = paths.where("above = 0")
    for step, table in enumerate(jumps):
        there = table.select("conv_id", "message", F.col("up").alias("ancestor"))
        far = F.col("above").bitwiseAND(1 << step) != 0
        paths = stage.write(
            paths.where(F.col("above") >= 1 << step).join(there, ["conv_id", "message"])
            .withColumn("message", F.when(far, F.col("ancestor")).otherwise(F.col("message"))).drop("ancestor"), f"paths-{step}")
        found = found.unionByName(paths.where(F.col("above") < 2 << step))
    return found.select("conv_id.conv_id", "rank", (F.col("length") - F.col("above")).alias("place"), "message")


def format_branches(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """(conv_id, rank, formatted, loss) per chosen branch of ``messages(conv_id, message, parent, role, text, score)``.

    ``message`` numbers the messages of a tree in order of time. ``loss`` lists the [start, stop)
    code points of the assistant's texts. Null texts and roles count as empty; messages without a
    ``conv_id`` are a tree of their own; an empty table gives no conversations. A branch is one row of
    the result, so its text has to fit in 2 GB.
    """
    paths = branch_paths(messages, Stage(messages.sparkSession, "reply-trees"), branches).withColumn("conv_id", _tree())
    texts = messages.select(_tree(), "message", escaped(F.col("role")).alias("role"), escaped(F.col("text")).alias("text"))
    head = lambda x: F.concat(F.lit(TURN), x["role"], F.lit(TEXT))
    # Where a text ends is summed up over rows: a list that grows turn by turn would be copied at each turn.
    upto = Window.partitionBy("conv_id", "rank").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    size = F.length(head({"role": F.col("role")})) + F.length("text") + len(END)
    placed = paths.join(texts, ["conv_id", "message"]).withColumn("stop", (F.sum(size).over(upto) - len(END)).cast("int"))
    turns = placed.groupBy("conv_id", "rank").agg(F.sort_array(F.collect_list(F.struct("place", "role", "text", "stop"))).alias("turns"))
    formatted = F.array_join(F.transform("turns", lambda x: F.concat(head(x), x["text"], F.lit(END))), "")
    loss = F.transform(F.filter("turns", lambda x: x["role"] == LEARNED_ROLE),
                       lambda x: F.struct((x["stop"] - F.length(x["text"])).alias("start"), x["stop"].alias("stop")))
    return turns.select("conv_id.conv_id", "rank", formatted.alias("formatted"), loss.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text)."""
    turns = F.filter(F.split(formatted, r"<\|end\|>\n", -1), lambda x: x != "")
    parts = F.transform(turns, lambda x: F.split(F.substring(x, len(TURN) + 1, 1 << 30), r"<\|text\|>", -1))
    return F.transform(parts, lambda x: F.struct(unescaped(x[0]).alias("role"), unescaped(x[1]).alias("text")))


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as the speaker wrote it.

    It is cut from an encoding with four bytes for each code point, where a place is found without
    counting from the start. The struct holds that encoding, so it is made once and not for each text.
    """
    whole = F.struct(F.encode(formatted, "UTF-32").alias("wide"), loss.alias("loss"))
    cut = lambda wide, x: F.decode(F.substring(wide, x["start"] * 4 + 1, (x["stop"] - x["start"]) * 4), "UTF-32")
    return F.transform(F.array(whole), lambda row: F.array_join(F.transform(row["loss"], lambda x: unescaped(cut(row["wide"], x))), ""))[0]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format turn tables, write the conversations and describe what reads back from them."""
    written = Stage(turns.sparkSession, "conversations").write(format_branches(linear_replies(turns)), "formatted")
    read = written.withColumns({"turns": read_turns(F.col("formatted")), "learned": learned_text(F.col("formatted"), F.col("loss"))})
    whole = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), digest(whole).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
