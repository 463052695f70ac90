"""Chat transcripts as one text each, which can be read back exactly, with a loss mask.

The template writes a turn as ``### role: text</turn>`` and a line break. Every turn is tried: it is
written as it is and parsed again. If role or text come back different, or hold what a reader could
take for the start or the end of a turn, their control strings are escaped. So the marks of a turn
stand nowhere in the result but around turns. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAD, MIDDLE, END = "### ", ": ", "</turn>\n"
MARKS = r"</turn>|(^|[\n\r])### "  # what looks like the border of a turn inside one
# The parser turns each right side back into the left one; the backslash itself is doubled.
ESCAPES = {"</turn>": "<\\/turn>", "### ": "#\\## ", ":": "\\;"}


def _escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control, shown in ESCAPES.items():
        text = F.replace(text, F.lit(control), F.lit(shown))
    return text


def unescape(text: Column) -> Column:
    """Undo the escapes: between doubled backslashes, single ones start an escape."""
    def read(part: Column) -> Column:
        for control, shown in ESCAPES.items():
            part = F.replace(part, F.lit(shown), F.lit(control))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\", -1), read), "\\")


def _write(role: Column, text: Column) -> Column:
    return F.concat(F.lit(HEAD), role, F.lit(MIDDLE), text, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``(role, text)``."""

    def read(turn: Column) -> Column:
        body = F.substring(turn, len(HEAD) + 1, 1 << 30)
        role = F.substring_index(body, MIDDLE, 1)
        text = F.substring(body, F.length(role) + len(MIDDLE) + 1, F.lit(1 << 30))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    turns = F.split(formatted, END, -1)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), read)


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """``(conv_id, n_turns, formatted, loss_mask)`` from ``turns(conv_id, turn, role, text, ...)``.

    ``loss_mask`` lists the spans ``(start, length)``, in characters from 0, of the texts whose
    role is ``learn_from``. Parsing ``formatted`` gives back every role and text; the job fails
    if it ever did not.

    * Turns are in order of ``turn``, NULL first, and equal ones by role and text; rows that are
      repeated are repeated turns. NULL roles and texts count as empty.
    * Rows without ``conv_id`` form one conversation. Other columns are not looked at, and an
      empty table gives no rows.

    A conversation is one value of the result, so its rows meet in one task; only its rendered
    turns do, since everything else is done row by row before.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain, same = _write(F.col("role"), F.col("text")), F.array(F.struct("role", "text"))
    safe_role, safe_text = _escape(F.col("role")), _escape(F.col("text"))
    fits = (parse_turns(plain) == same) & ~F.col("role").rlike(MARKS) & ~F.col("text").rlike(MARKS)
    written = rows.select("conv_id", "turn", "role", "text", F.when(fits, F.col("role")).otherwise(safe_role).alias("shown_role"),
                          F.when(fits, F.col("text")).otherwise(safe_text).alias("shown_text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    written = written.withColumn("line", _write(F.col("shown_role"), F.col("shown_text")))
    start = (F.coalesce(F.sum(F.length("line")).over(order), F.lit(0)) + len(HEAD) + F.length("shown_role") + len(MIDDLE))
    placed = written.withColumn("start", start)
    span = F.when(F.col("role") == learn_from, F.struct("start", F.length("shown_text").cast("long").alias("length")))
    whole = (placed.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("start", "line", "role", "text"))).alias("turns"),
        F.sort_array(F.collect_list(span)).alias("loss_mask"))
        .withColumn("formatted", F.array_join("turns.line", "")))
    source = F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    lost = F.raise_error(F.lit("a conversation did not come back from its formatted text"))
    return whole.select("conv_id", "n_turns",
                        F.when(parse_turns(F.col("formatted")) == source, F.col("formatted")).otherwise(lost.cast("string"))
                        .alias("formatted"), "loss_mask")


def digest_chats(chats: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what formatted chats hold, all read back from their text."""
    turns = parse_turns(F.col("formatted"))
    told = F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = F.array_join(F.transform("loss_mask", lambda s: unescape(
        F.substring(F.col("formatted"), (s.start + 1).cast("int"), s.length.cast("int")))), "")
    return chats.select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
