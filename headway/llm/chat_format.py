"""Chat training examples: every assistant reply with all that came before it.

`format_chats` writes one example per reply: the conversation up to and with that reply in
a chat template, and the place of the reply in it, which is all that is trained on. Earlier
replies are there again as context, so a conversation takes space by its length times its
number of replies. `read_chats` gets turns and replies back from the examples.

In the template a turn is `<|im_start|>role`, a line break, the text and `<|im_end|>`. The
same strings inside a role or text are escaped by a backslash, as are backslashes, so no
text can end its turn or start another one, and nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|line|>"


def escaped(text: Column) -> Column:
    """`text` without any control string; null becomes empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(text, F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    conversations: DataFrame,
    conv: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per reply of `trained_role`: the `formatted` turns up to and with it, and its `loss` mask.

    The mask is the `start` and `end` of the reply in the formatted text, in characters from 0;
    everything else is context. `example` numbers a conversation's rows from 0 and `examples`
    counts them. Turns after the last reply are in a last row with all turns and no mask. Turns
    are in order of turn number, missing numbers first, equal ones by role and text; a turn
    given twice is there twice. Missing roles and texts are empty, a missing conversation id is
    an id of its own. Other columns are ignored.
    """
    name = F.replace(escaped(F.col(role)), F.lit("\n"), F.lit(BREAK))
    turns = conversations.select(
        F.col(conv).alias("conv"),
        F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")).alias("place"),
        F.concat(F.lit(START), name, F.lit("\n")).alias("head"),
        escaped(F.col(text)).alias("body"),
        F.coalesce(F.col(role) == trained_role, F.lit(False)).alias("trained"),
    ).withColumn("whole", F.concat("head", "body", F.lit(END + "\n")))
    so_far = Window.partitionBy("conv").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.sum(F.length("whole")).over(so_far)
    reply_end = F.col("until") - len(END) - 1
    reply = F.when(F.col("trained"), F.struct((reply_end - F.length("body")).alias("start"), reply_end.alias("end")))
    chats = (
        turns.withColumn("until", until)
        .groupBy("conv")
        .agg(F.sort_array(F.collect_list(F.struct("until", "whole"))).alias("parts"), F.sort_array(F.collect_list(reply)).alias("replies"))
        .select("conv", F.array_join("parts.whole", "").alias("chat"), "replies")
    )
    turn_end = F.col("loss.end") + len(END) + 1
    answered = F.coalesce(F.get("replies", F.size("replies") - 1)["end"] + len(END) + 1 == F.length("chat"), F.lit(False))
    masks = F.when(answered, F.col("replies")).otherwise(F.concat("replies", F.array(F.lit(None))))
    return chats.select("conv", "chat", masks.alias("masks")).select("conv", "chat", F.size("masks").alias("examples"), F.posexplode("masks").alias("example", "loss")).select(
        F.col("conv").alias(conv),
        "example",
        "examples",
        F.substring("chat", F.lit(1), F.coalesce(turn_end, F.length("chat")).cast("int")).alias("formatted"),
        "loss",
    )


def slice_of(text: Column, span: Column) -> Column:
    return F.substring(text, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int"))


def training_examples(chats: DataFrame, conv: str = "conv_id") -> DataFrame:
    """One row per reply: its number, the `context` before it and the `reply` to learn, ending in the end mark."""
    formatted, loss = F.col("formatted"), F.col("loss")
    return chats.where("loss is not null").select(
        conv,
        "example",
        F.substring(formatted, F.lit(1), loss["start"].cast("int")).alias("context"),
        F.concat(slice_of(formatted, loss), F.lit(END)).alias("reply"),
    )


def read_chats(chats: DataFrame, conv: str = "conv_id") -> DataFrame:
    """One row per conversation of `format_chats`: its `turns` (role, text) and `replies` as they were given.

    Each reply is read from the example that trains it, the turns from the last example, which has all of them.
    """

    def parsed(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        name = F.replace(F.substring(head, len(START) + 1, 1 << 30), F.lit(BREAK), F.lit("\n"))
        body = F.substring(part, F.length(head) + 2, F.length(part))
        return F.struct(unescaped(name).alias("role"), unescaped(body).alias("text"))

    parts = F.split("formatted", r"<\|im_end\|>\n")
    is_last = F.col("example") == F.col("examples") - 1
    turns = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), parsed)
    reply = F.struct("example", unescaped(slice_of(F.col("formatted"), F.col("loss"))).alias("text"))
    return (
        chats.select(
            conv,
            F.when(F.col("loss").isNotNull(), reply).alias("reply"),
            F.when(is_last, F.struct(turns.alias("turns"), F.length("formatted").cast("long").alias("chars"))).alias("whole"),
        )
        .groupBy(conv)
        .agg(F.sort_array(F.collect_list("reply")).alias("replies"), F.first("whole", ignorenulls=True).alias("whole"))
        .select(conv, "whole.turns", F.col("replies.text").alias("replies"), F.col("whole.chars").alias("formatted_chars"))
    )
