"""Formatting conversations into training windows of a bounded token budget.

A running total of turn tokens places every turn: a conversation is cut into
stretches of equal token share, and a turn that crosses a cut gets a window of
its own. Every window starts with the conversation's system turn and repeats
the last few turns before it as context; the loss mask covers only assistant
texts that are new in the window, so each is a target exactly once.

Turns are marked with control strings. Where a text contains one, a tilde is
put after its first character, which keeps the string from being read as
control and can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Ends of control strings, of this template and of others in use, as a pattern.
_CONTROL = r"(\|(?:turn|text|end|im_start|im_end|endoftext)\|>|/?s>|/?INST\]|/?SYS>)"
TURN_OVERHEAD = 4  # tokens of the marks around a turn
TURNS_PER_BLOCK = 512


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(~*)" + _CONTROL, "$1~$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])~(~*)" + _CONTROL, "$1$2$3")


def estimated_tokens(text: Column) -> Column:
    """Words in pieces of up to four letters, and single signs."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|[^\s\p{L}\p{N}]"))


def _placed(turns: DataFrame) -> DataFrame:
    """Adds ``start``, the tokens of all earlier turns of the conversation.

    Turns are summed in blocks of turn numbers first, so that a conversation
    with very many turns is no single window.
    """
    blocked = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(1 << 60)))
    before = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocked.groupBy("conv", "block").agg(F.sum("tokens").alias("sum"))
               .select(F.col("conv").alias("_conv"), F.col("block").alias("_block"),
                       F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("_offset")))
    inside = (Window.partitionBy("conv", "block").orderBy("turn", "role", "text")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (blocked.withColumn("_inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
            .join(offsets, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block")))
            .withColumn("start", F.col("_offset") + F.col("_inside"))
            .select("conv", "role", "text", "tokens", "start"))


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 256,
                         tokens: str | None = None) -> DataFrame:
    """One row per window: ``conv_id``, ``window`` (ascending along the
    conversation), ``text``, ``loss`` (start and length of each target, in code
    points), ``n_turns``, and ``n_context``, how many of them come first as
    context.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows go by
    ``turn`` (NULL last), then role and text; repeated rows are turns of their
    own. A null text or role counts as empty. ``tokens`` names a column with
    token counts; without it they are estimated. A window exceeds the budget only
    if the system turn does, or leaves too little for one whole turn. Other
    columns are not read.
    """
    count = F.col(tokens) if tokens else estimated_tokens(F.coalesce("text", F.lit("")))
    rows = _placed(turns.select(
        F.col("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        (F.coalesce(count, F.lit(0)) + TURN_OVERHEAD).cast("long").alias("tokens")))
    system = (rows.filter("role = 'system'").groupBy(F.col("conv").alias("_conv"))
              .agg(F.min_by(F.struct("start", "tokens", "text"), "start").alias("system")))
    same = F.col("conv").eqNullSafe(F.col("_conv"))
    # A long system turn first takes the room of repeated turns, down to a quarter
    # of the budget for new ones, then theirs. One that fills the budget by
    # itself is repeated no more often than that quarter asks for.
    room = budget - F.coalesce(F.col("_tokens"), F.lit(0))
    least = F.lit(budget // 4)
    fits = room > 0
    rows = (rows.join(system.select("_conv", F.col("system.start").alias("_system"), F.col("system.tokens").alias("_tokens")), same, "left")
            .withColumn("history", F.when(fits, F.greatest(F.lit(0), F.least(F.lit(history), room - least))).otherwise(0))
            .withColumn("share", F.when(fits, room - F.col("history")).otherwise(least)).drop("_conv", "_tokens")
            .withColumn("part", F.floor(F.col("start") / F.col("share")))
            .withColumn("end", F.col("start") + F.col("tokens"))
            .withColumn("crosses", F.floor((F.col("end") - 1) / F.col("share")) > F.col("part")))

    # At most one turn of a part crosses its end. Its window comes after the
    # part's own, and before that of the part in which it ends.
    near = Window.partitionBy("conv", "part")
    rows = (rows.withColumn("cross_start", F.max(F.when(F.col("crosses"), F.col("start"))).over(near))
            .withColumn("next_start", F.coalesce(F.max(F.when(F.col("crosses"), F.col("end"))).over(near),
                                                 (F.col("part") + 1) * F.col("share"))))
    may_repeat = ~F.col("start").eqNullSafe(F.col("_system"))
    place = lambda window, new: F.struct(window.cast("long").alias("window"), F.lit(new).alias("new"))
    places = F.array_compact(F.array(
        place(2 * F.col("part") + F.col("crosses").cast("long"), True),
        F.when(may_repeat & ~F.col("crosses") & (F.col("cross_start") - F.col("start") <= F.col("history")),
               place(2 * F.col("part") + 1, False)),
        F.when(may_repeat & (F.col("next_start") - F.col("start") <= F.col("history")),
               place(2 * F.floor(F.col("next_start") / F.col("share")), False))))
    windows = (rows.select("conv", "start", escaped(F.col("role")).alias("role"), escaped(F.col("text")).alias("text"),
                           F.explode(places).alias("place"))
               .groupBy("conv", "place.window")
               .agg(F.array_sort(F.collect_list(F.struct("start", "place.new", "role", "text"))).alias("turns"))
               .filter(F.exists("turns", lambda t: t["new"])))
    lead = F.struct(F.col("system.start").alias("start"), F.lit(False).alias("new"), F.lit("system").alias("role"),
                    escaped(F.col("system.text")).alias("text"))
    missing = F.col("system").isNotNull() & ~F.exists("turns", lambda t: t["start"] == F.col("system.start"))
    windows = (windows.join(system, same, "left")
               .withColumn("turns", F.when(missing, F.concat(F.array(lead), F.col("turns"))).otherwise(F.col("turns"))))

    def step(state: Column, turn: Column) -> Column:
        text_at = state["at"] + len(START + TEXT) + F.length(turn["role"])
        target = F.struct(text_at.alias("start"), F.length(turn["text"]).alias("length"))
        return F.struct((text_at + F.length(turn["text"]) + len(END)).alias("at"),
                        F.when(turn["new"] & (turn["role"] == "assistant"), F.array_append(state["loss"], target))
                        .otherwise(state["loss"]).alias("loss"))

    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("loss"))
    return windows.select(
        F.col("conv").alias("conv_id"), "window",
        F.array_join(F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit(TEXT), t["text"], F.lit(END))), "")
        .alias("text"),
        F.aggregate("turns", empty, step, lambda s: s["loss"]).alias("loss"),
        F.size("turns").alias("n_turns"), F.size(F.filter("turns", lambda t: ~t["new"])).alias("n_context"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Reads the conversations back from their windows: number and digest of
    the turns, length and digest of the text under the loss mask, and the
    length of the formatted text.

    A digest covers a whole conversation, so its text meets in one task.
    """
    turns = F.slice(F.split("text", r"<\|end\|>"), F.col("n_context") + 1, F.col("n_turns") - F.col("n_context"))
    read = F.transform(turns, lambda t: F.concat(
        unescaped(F.substring_index(F.substr(t, F.lit(len(START) + 1)), TEXT, 1)), F.lit("\n"),
        unescaped(F.substring_index(t, TEXT, -1)), F.lit("\n")))
    loss = F.transform("loss", lambda s: unescaped(F.substr("text", s["start"] + 1, s["length"])))
    parts = windows.select("conv_id", F.struct(
        "window", (F.col("n_turns") - F.col("n_context")).alias("n"), F.array_join(read, "").alias("turns"),
        F.array_join(loss, "").alias("loss"), F.length("text").alias("chars")).alias("part"))
    gathered = parts.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("part")).alias("parts"), F.sum("part.n").alias("n_turns"),
        F.sum("part.chars").alias("formatted_chars"))
    joined = lambda name: F.array_join(F.col("parts")[name], "")
    return gathered.select(
        "conv_id", "n_turns", F.sha2(joined("turns"), 256).alias("turns_sha256"),
        F.length(joined("loss")).cast("long").alias("loss_chars"), F.sha2(joined("loss"), 256).alias("loss_sha256"),
        "formatted_chars")
