"""Chat formatting: conversations as one training text each, with a loss mask.

Every turn is marked by control strings; adjacent turns of one role share a block.  Control
strings inside texts are escaped, so the turns can be read back from the formatted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BETWEEN, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"
#: Control strings all begin with OPEN and a letter; in texts OPEN is followed by one more bar.
OPEN, ESCAPED = "<|", "<||"
#: Stands for a line feed in a role, as the first line feed of a block ends its role.
ROLE_LINE = "<|line|>"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit(OPEN), F.lit(ESCAPED))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit(ESCAPED), F.lit(OPEN))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments``, ``formatted``.

    turns: ``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored.  Turns are
    ordered by ``turn``, then role and text; repeated rows stay repeated turns.  A null text
    or role is empty; null turns come first; rows without conv_id form one conversation.
    ``segments`` holds the formatted text in pieces, each with ``trained``: whether the loss
    counts there, which it does for the texts of ``trained_role`` only.  No rows give no rows.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    # places from 1 where a block of one role begins, then one past the end
    begins = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (i == 1) | (
        F.col("turns")[i - 1]["role"] != F.col("turns")[F.greatest(i - 2, F.lit(0))]["role"]))
    bounds = sorted_turns.withColumn("bounds", F.concat(begins, F.array(F.size("turns") + 1)))

    def block(begin: Column, k: Column) -> Column:
        own = F.slice("turns", begin, F.col("bounds")[k + 1] - begin)
        return F.struct(F.col("turns")[begin - 1]["role"].alias("role"), own["text"].alias("texts"))

    blocks = bounds.withColumn("blocks", F.transform(F.slice("bounds", F.lit(1), F.size("bounds") - 1), block))

    def pieces(b: Column) -> Column:
        piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
        head = F.concat(F.lit(START), F.replace(escape(b["role"]), F.lit("\n"), F.lit(ROLE_LINE)), F.lit("\n"))
        texts = F.transform(b["texts"], lambda t, i: F.array(
            piece(F.when(i == 0, "").otherwise(BETWEEN), F.lit(False)),
            piece(escape(t), b["role"] == trained_role)))
        return F.concat(F.array(piece(head, F.lit(False))), F.flatten(texts), F.array(piece(F.lit(END), F.lit(False))))

    out = blocks.select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("segments"))
    return out.withColumn("formatted", F.array_join("segments.text", ""))


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) in a formatted text, in order: the inverse of the formatting."""
    literal = lambda s: "\\Q" + s + "\\E"
    blocks = F.split(formatted, literal(END))
    blocks = F.slice(blocks, F.lit(1), F.size(blocks) - 1)

    def turns(b: Column) -> Column:
        head = F.substring_index(b, "\n", 1)
        role = unescape(F.replace(F.substr(head, F.lit(len(START) + 1)), F.lit(ROLE_LINE), F.lit("\n")))
        texts = F.split(F.substr(b, F.length(head) + 2), literal(BETWEEN))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the pieces."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests per conversation, all read back from its formatted text and mask."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (format_conversations(turns)
            .select("conv_id", parse_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("loss"),
                    F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    "formatted_chars"))
