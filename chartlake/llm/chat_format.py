"""Training examples from conversations: one for each assistant turn, with all
turns before it as context and only that reply trainable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"


def escape(text: Column) -> Column:
    """Text in which no control string can begin: ``<|`` gets a backslash, and
    so does what already looks escaped."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def expand_replies(turns: DataFrame) -> DataFrame:
    """Format every conversation as training examples.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not read.  A turn is written ``<|role|>``, newline, text, ``<|end|>``, newline.

    Returns ``conv_id``, ``example`` (the index of its last turn, from 0),
    ``formatted``, the characters under the loss mask as ``loss_start`` and
    ``loss_chars``, and ``last``, true for the example that holds the whole
    conversation.  A conversation that does not end with an assistant turn has
    one more example, where nothing is trainable.

    Turns follow each other by ``turn``, equal ones by role and text; repeated
    rows are turns of their own.  A null text or role is empty, a null ``turn``
    comes first.  Rows without ``conv_id`` form one conversation.
    """
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce("turn", F.lit(-(1 << 63))).alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    head = lambda x: F.concat(F.lit("<|"), escape(x["role"]), F.lit("|>\n"))
    written = whole.select(
        "conv_id", F.size("turns").alias("n"), F.transform("turns", lambda x: x["role"] == "assistant").alias("replies"),
        F.transform("turns", lambda x: F.length(head(x))).alias("heads"),
        F.transform("turns", lambda x: F.concat(head(x), escape(x["text"]), F.lit(END))).alias("parts"))
    each = written.select("*", F.posexplode("replies").alias("example", "reply")).where("reply OR example = n - 1")
    chars = F.length(F.col("parts")[F.col("example")])
    return (each.withColumn("formatted", F.array_join(F.slice("parts", 1, F.col("example") + 1), ""))
            .withColumn("loss_start", F.length("formatted") - chars + F.col("heads")[F.col("example")])
            .withColumn("loss_chars", F.when(F.col("reply"), F.length("formatted") - F.col("loss_start") - len(END)).otherwise(0))
            .select("conv_id", "example", "formatted", "loss_start", "loss_chars", (F.col("example") == F.col("n") - 1).alias("last")))


def trainable_text(examples: DataFrame) -> Column:
    """The text under an example's loss mask, as it stood in the conversation."""
    return unescape(F.substring(examples["formatted"], examples["loss_start"] + 1, examples["loss_chars"]))


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted text: an array of role and text."""
    parts = F.split(formatted, r"<\|end\|>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda x: F.struct(
        unescape(F.regexp_extract(x, r"(?s)^<\|(.*?)\|>\n", 1)).alias("role"),
        unescape(F.regexp_replace(x, r"(?s)^<\|.*?\|>\n", "")).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples: counts and digests of all
    turns and of all trainable text, and the characters of all examples."""
    read = examples.select(
        "conv_id", "example", F.length("formatted").alias("chars"), "loss_chars",
        F.when(F.col("loss_chars") > 0, trainable_text(examples)).alias("reply"),
        F.when(F.col("last"), read_turns(F.col("formatted"))).alias("turns"))
    both = read.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("example", F.coalesce("reply", F.lit("")).alias("reply")))).alias("replies"),
        F.flatten(F.collect_list("turns")).alias("turns"), F.sum("chars").alias("formatted_chars"))
    loss = F.array_join(F.transform("replies", lambda x: x["reply"]), "")
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return both.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
