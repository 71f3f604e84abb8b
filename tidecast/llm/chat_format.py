"""Write conversations as training text, and read them back.

A conversation becomes ``<s>`` and one block for each run of turns by the same
role::

    <|turn|>assistant<|text|>first answer<|text|>its second part</s>

The output is a list of segments with a loss flag each.  Joined, they are the
formatted text; the flagged ones hold what an assistant said and nothing else.
Control strings inside a role or a text get a backslash after their first
character (``</s>`` becomes ``<\\/s>``, and ``<\\/s>`` becomes ``<\\\\/s>``), which
reading takes away again.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TURN, TEXT, END = "<s>", "<|turn|>", "<|text|>", "</s>"
#: What follows the first character of a control string, of this template or another one's.
CONTROL = r"(?<=<)%s(?=\\*(?:\||/?s>))|(?<=\[)%s(?=\\*/?INST\])"


def escaped(text: Column) -> Column:
    """``text`` in which no control string is left."""
    return F.regexp_replace(text, CONTROL % ("", ""), r"\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL % (r"\\", r"\\"), "")


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """conv_id and ``segments`` (text, loss) of every conversation.

    Takes conv_id, turn, role and text; other columns are not read.  Turns are
    sorted by number, equal numbers by role and text, null numbers first.  A
    null role or text is an empty one, and repeated rows are turns of their own.
    Rows with a null conv_id form one conversation.  A conversation is one row
    of the result, so it has to fit into one.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    role_at = lambda i: F.get("turns", i)["role"]
    places = F.sequence(F.lit(0), F.size("turns") - 1)
    # Where a run of turns by one role starts, and the end of the last run.
    with_runs = sorted_turns.withColumn("starts", F.concat(
        F.filter(places, lambda i: (i == 0) | (role_at(i) != role_at(i - 1))), F.array(F.size("turns"))))
    merged = with_runs.select("conv_id", F.transform(
        F.slice("starts", 1, F.size("starts") - 1),
        lambda start, k: F.struct(role_at(start).alias("role"), F.transform(
            F.slice("turns", start + 1, F.get("starts", k + 1) - start), lambda t: t["text"]).alias("texts"))).alias("runs"))

    def block(run: Column) -> Column:
        said = F.flatten(F.transform(run["texts"], lambda text: F.array(
            _segment(F.lit(TEXT), F.lit(False)), _segment(escaped(text), run["role"] == learned_role))))
        return F.concat(F.array(_segment(F.concat(F.lit(TURN), escaped(run["role"])), F.lit(False))), said,
                        F.array(_segment(F.lit(END), F.lit(False))))

    start = F.array(_segment(F.lit(START), F.lit(False)))
    return merged.select("conv_id", F.concat(start, F.flatten(F.transform("runs", block))).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The whole text of a conversation, as a model reads it."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """What a model learns to say, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def parsed_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text holds, in order."""
    def turns(block: Column) -> Column:
        parts = F.split(F.substring(block, F.lit(1), F.length(block) - len(END)), r"<\|text\|>", -1)
        return F.transform(F.slice(parts, 2, F.size(parts) - 1),
                           lambda text: F.struct(unescaped(F.get(parts, F.lit(0))).alias("role"), unescaped(text).alias("text")))

    blocks = F.split(formatted, r"<\|turn\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks) - 1), turns))


def formatting_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of what its formatted text gives back."""
    read_back = format_conversations(turns).select(
        "conv_id", formatted_text(F.col("segments")).alias("formatted"), loss_text(F.col("segments")).alias("loss"))
    parsed = read_back.withColumn("turns", parsed_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
