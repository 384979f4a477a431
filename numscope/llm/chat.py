"""Chat training text in budgeted windows.

A conversation is cut into windows of whole turns.  Prefix sums of turn tokens
choose the cuts.  Every window starts with the conversation's system turn and
a little history, repeated for context and masked; the loss covers each
assistant turn once, in the window where it is new.

The template writes a turn as ``<turn role>`` + newline + text + ``</turn>`` +
newline.  A text that holds such marks itself gets a backslash after the ``<``
(and one more where there are some already), which ``unescape`` takes away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", "<$1$2")


def estimated_tokens(text: Column) -> Column:
    """About four bytes to a token, and a few tokens for the turn's marks."""
    return F.ceil(F.octet_length(text) / 4) + 4


def format_windows(turns: DataFrame, *, budget: int = 1024, history_turns: int = 2,
                   history_tokens: int = 256) -> DataFrame:
    """Format conversations (``conv_id, turn, role, text``) into windows.

    Returns one row per window: ``conv_id``, ``window`` (increasing from 0,
    with gaps), ``text``, ``turns`` (all turns in it, with ``new``: whether
    this is the window that the turn belongs to) and ``loss``: the spans
    (start from 1, length in code points) of new assistant texts.

    A window has at most ``budget`` tokens: its new turns, the system turn, and
    up to ``history_turns`` earlier turns with ``history_tokens`` at most, or a
    quarter of the budget if that is less.  Only a turn that alone is longer than
    the room for new ones, or a system turn of more than half the budget, makes a
    window longer; new turns always get a quarter of the budget.  Null texts and roles count as
    empty.  Turns with equal numbers are ordered by role and text, null turn
    numbers come first, repeated rows stay repeated, and rows without a
    conv_id form one conversation.  Other columns are ignored.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    talk = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = talk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (rows.withColumn("tokens", estimated_tokens(F.col("text")))
            .withColumn("at", F.row_number().over(talk))
            .withColumn("end", F.sum("tokens").over(so_far))
            .withColumn("begin", F.col("end") - F.col("tokens")))
    history_tokens = min(history_tokens, budget // 4) if history_turns else 0
    system = F.coalesce(F.max(F.when(F.col("role") == "system", F.col("tokens"))).over(Window.partitionBy("conv_id")), F.lit(0))
    rows = rows.withColumn("room", F.greatest(F.lit(budget - history_tokens) - system, F.lit(max(1, budget // 4))))
    # The grid of equal rooms cuts the prefix sums.  A turn across a grid line joins
    # the turns before it if they fit together; else it is a window of its own.
    cell = F.floor(F.col("begin") / F.col("room"))
    across = F.floor((F.col("end") - 1) / F.col("room")) > cell
    first = F.min("begin").over(Window.partitionBy("conv_id", "cell"))
    rows = (rows.withColumn("cell", cell)
            .withColumn("window", 2 * F.col("cell") + F.when(across & (F.col("end") - first > F.col("room")), 1).otherwise(0)))

    # A turn is repeated in the windows of the next few turns, once in each.
    later = [F.struct(F.lead("window", i).over(talk).alias("window"), F.lead("begin", i).over(talk).alias("begin"))
             for i in range(1, history_turns + 1)]
    rows = rows.withColumn("later", F.array(F.struct("window", "begin"), *later))
    history = F.transform(
        F.filter(F.sequence(F.lit(1), F.lit(history_turns)), lambda i: (
            F.get("later", i)["window"] != F.get("later", i - 1)["window"])
            & (F.get("later", i)["begin"] - F.col("begin") <= history_tokens)),
        lambda i: F.get("later", i)["window"]) if history_turns else F.array().cast("array<long>")
    turn = F.struct("at", "role", "text")
    opening = F.first(F.when(F.col("role") == "system", turn), ignorenulls=True).over(so_far)
    follows = F.coalesce(F.lag("window").over(talk) != F.col("window"), F.lit(False))  # opens a later window

    def copy(window: Column, what: Column, new: bool) -> Column:
        return F.struct(window.alias("window"), what.alias("turn"), F.lit(new).alias("new"))

    copies = F.concat(
        F.array(copy(F.col("window"), turn, True)),
        F.transform(history, lambda w: copy(w, turn, False)),
        F.when(F.col("follows") & F.col("opening").isNotNull(),
               F.array(copy(F.col("window"), F.col("opening"), False))).otherwise(F.array()))
    copied = (rows.withColumn("opening", opening).withColumn("follows", follows)
              .select("conv_id", F.explode(copies).alias("c"))
              .select("conv_id", "c.window", "c.turn.*", "c.new"))

    # the system turn may also be history: one copy is enough
    placed = Window.partitionBy("conv_id", "window").orderBy("at", F.desc("new"))
    copied = (copied.withColumn("repeat", F.coalesce(F.lag("at").over(placed) == F.col("at"), F.lit(False)))
              .where(~F.col("repeat"))
              .withColumn("head", F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">\n")))
              .withColumn("body", escape(F.col("text")))
              .withColumn("written", F.concat("head", "body", F.lit(END))))
    before = F.coalesce(F.sum(F.length("written")).over(
        placed.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    piece = F.struct("at", "written", "new", "role", (before + F.length("head") + 1).alias("start"),
                     F.length("body").alias("length"))
    return (copied.withColumn("piece", piece).groupBy("conv_id", "window")
            .agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
            .select("conv_id", "window",
                    F.array_join("pieces.written", "").alias("text"),
                    F.transform("pieces", lambda p: F.struct(p["at"].alias("at"), p["new"].alias("new"))).alias("turns"),
                    F.transform(F.filter("pieces", lambda p: p["new"] & (p["role"] == "assistant")),
                                lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"))
                                ).alias("loss")))


def read_turns(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: one row per conversation with its ``turns``
    (role and text, each once, in order), ``loss_text`` and the total length."""
    written = F.slice(F.split("text", F.lit(END), -1), 1, F.size("turns"))
    parsed = F.filter(F.arrays_zip(written.alias("written"), F.col("turns")), lambda t: t["turns"]["new"])
    new = F.transform(parsed, lambda t: F.struct(
        F.url_decode(F.regexp_extract(t["written"], r"\A<turn ([^>]*)>\n", 1)).alias("role"),
        unescape(F.regexp_replace(t["written"], r"\A<turn [^>]*>\n", "")).alias("text")))
    loss = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"], s["length"])))
    part = F.struct("window", new.alias("turns"), F.array_join(loss, "").alias("loss"))
    return (windows.select("conv_id", part.alias("part"), F.length("text").alias("length"))
            .groupBy("conv_id")
            .agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("length").alias("formatted_chars"))
            .select("conv_id", F.flatten("parts.turns").alias("turns"),
                    F.array_join("parts.loss", "").alias("loss_text"), "formatted_chars"))
