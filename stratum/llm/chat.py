r"""Chat transcripts as budgeted training windows.

Turns are written with a template that marks where each begins and ends. Control
strings inside a text get a backslash, which reading back removes, so a text can
never open or close a turn.

Long conversations are cut into windows of whole turns. Prefix sums of turn tokens
say where a window is full; each window repeats the leading system turn and a
limited piece of history. The loss mask covers assistant texts, each in one window
only: where a target is repeated as history it is masked out.

Everything is DataFrame expressions: nothing leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Strings that chat templates treat as control tokens, after their first character.
_CONTROL = r"(/?s>|/?INST\]|/?SYS>>|\|)"


@dataclass(frozen=True)
class WindowBudget:
    """Tokens per window, and how much of the preceding turns a window may repeat."""

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 2


def escape(text: Column) -> Column:
    r"""Add a backslash inside control strings: ``</s>`` becomes ``<\/s>``."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape` exactly."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def estimated_tokens(text: Column) -> Column:
    """Tokens of a turn at four bytes each, plus its markers."""
    return F.ceil(F.octet_length(text) / 4).cast("long") + 6


def format_conversations(turns: DataFrame, budget: WindowBudget = WindowBudget()) -> DataFrame:
    """Training windows of all conversations.

    ``turns`` has conv_id, turn, role, text; null roles and texts count as empty, ties
    in ``turn`` are ordered by role and text, repeated rows are kept as turns of their
    own, and rows without a conv_id form one conversation. Returns one row per window:
    conv_id, window, text, and ``turns``, an array of structs with the place of each
    turn's role and content in ``text``, whether it is a loss target and whether it
    repeats an earlier window. A turn above the budget gets a window of its own size.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    role, text = F.col("role"), F.col("text")
    rows = turns.select(
        "conv_id", "turn", F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    rows = rows.select(
        "*",
        (F.row_number().over(by_turn) - 1).alias("i"),
        escape(F.col("role")).alias("head"),
        escape(F.col("text")).alias("body"),
    )
    rows = rows.withColumn("lead", (F.col("i") == 0) & (F.col("role") == "system"))
    marked = F.concat(F.lit("<s>"), F.col("head"), F.lit("\n"), F.col("body"), F.lit("</s>"))
    rows = rows.select(
        "*",
        marked.alias("marked"),
        F.when(F.col("lead"), F.lit(0)).otherwise(estimated_tokens(F.col("text"))).alias("tokens"),
        F.when(F.col("lead"), estimated_tokens(F.col("text"))).otherwise(F.lit(0)).alias("lead_tokens"),
    )
    rows = rows.withColumn("tokens_after", F.sum("tokens").over(so_far))
    before = F.col("tokens_after") - F.col("tokens")
    repeats = F.lit(0)
    for k in range(1, budget.history_turns + 1):
        back = F.lag(before, k).over(by_turn)
        fits = (before - back <= budget.history_tokens) & (~F.lag("lead", k).over(by_turn))
        repeats = F.when(fits, F.lit(k)).otherwise(repeats)
    rows = rows.withColumn("repeats", repeats)
    opening = before
    for k in range(1, budget.history_turns + 1):
        opening = F.when(F.col("repeats") == k, F.lag(before, k).over(by_turn)).otherwise(opening)
    rows = rows.withColumn("opening", opening)

    turn = F.struct("i", "role", "head", "body", "marked", "lead", "tokens_after", "repeats", "opening")
    whole = rows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(turn)).alias("all"), F.sum("lead_tokens").alias("lead_tokens")
    )

    # One fold over the prefix sums: a turn that would end beyond the room left opens a window.
    room = F.lit(budget.tokens) - F.col("lead_tokens")
    empty = F.struct(F.array().cast("array<int>").alias("firsts"), F.lit(0).cast("long").alias("opening"))

    def step(acc: Column, t: Column) -> Column:
        opens = (F.size(acc["firsts"]) == 0) | (t["tokens_after"] - acc["opening"] > room)
        opens = opens & ~((F.size(acc["firsts"]) == 1) & (t["i"] == 1) & F.col("all")[0]["lead"])
        return F.when(
            opens,
            F.struct(F.concat(acc["firsts"], F.array(t["i"])).alias("firsts"), t["opening"].alias("opening")),
        ).otherwise(acc)

    cut = whole.withColumn("firsts", F.aggregate("all", empty, step, lambda a: a["firsts"]))
    windows = cut.select("conv_id", "all", F.posexplode("firsts").alias("window", "first"), "firsts")
    last = F.coalesce(F.get("firsts", F.col("window") + 1), F.size("all"))
    start = F.col("first") - F.get("all", F.col("first"))["repeats"]
    leading = F.when((start > 0) & F.col("all")[0]["lead"], F.slice("all", 1, 1)).otherwise(F.slice("all", 1, 0))
    shown = F.concat(leading, F.slice("all", start + 1, last - start))
    windows = windows.select("conv_id", "window", "first", shown.alias("shown"))

    def place(acc: Column, t: Column) -> Column:
        at = acc["at"]
        spot = F.struct(
            t["i"].alias("turn_index"),
            (at + 3).alias("role_start"),
            F.length(t["head"]).alias("role_length"),
            (at + 4 + F.length(t["head"])).alias("start"),
            F.length(t["body"]).alias("length"),
            ((t["role"] == "assistant") & (t["i"] >= F.col("first"))).alias("target"),
            (t["i"] < F.col("first")).alias("repeated"),
        )
        return F.struct(
            F.concat(acc["spots"], F.array(spot)).alias("spots"), (at + F.length(t["marked"])).alias("at")
        )

    spots = (
        "array<struct<turn_index:int,role_start:int,role_length:int,start:int,length:int,"
        "target:boolean,repeated:boolean>>"
    )
    nothing = F.struct(F.array().cast(spots).alias("spots"), F.lit(0).alias("at"))
    return windows.select(
        "conv_id",
        "window",
        F.array_join(F.transform("shown", lambda t: t["marked"]), "").alias("text"),
        F.aggregate("shown", nothing, place, lambda a: a["spots"]).alias("turns"),
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """Windows with ``said``: role, text, target and repeated of each turn, cut out and unescaped."""

    def cut(start: Column, length: Column) -> Column:
        return unescape(F.substring("text", start + 1, length))

    return windows.withColumn(
        "said",
        F.transform(
            "turns",
            lambda t: F.struct(
                cut(t["role_start"], t["role_length"]).alias("role"),
                cut(t["start"], t["length"]).alias("text"),
                t["target"].alias("target"),
                t["repeated"].alias("repeated"),
            ),
        ),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold: turn count and digests of turns and targets.

    Returns conv_id, n_turns, turns_sha256 (role and text of every turn, each followed
    by a newline), loss_chars and loss_sha256 (all text under the loss mask, in order)
    and formatted_chars (length of all windows).
    """
    fresh = F.filter("said", lambda t: ~t["repeated"])
    read = read_turns(windows).select(
        "conv_id",
        F.struct(
            "window",
            F.size(fresh).alias("n"),
            F.array_join(F.transform(fresh, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
            F.array_join(F.transform(F.filter("said", lambda t: t["target"]), lambda t: t["text"]), "").alias("loss"),
            F.length("text").alias("chars"),
        ).alias("part"),
    )
    parts = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))

    def total(field: str) -> Column:
        return F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p[field])

    def joined(field: str) -> Column:
        return F.array_join(F.transform("parts", lambda p: p[field]), "")

    return parts.select(
        "conv_id",
        total("n").alias("n_turns"),
        F.sha2(joined("turns").cast("binary"), 256).alias("turns_sha256"),
        F.length(joined("loss")).cast("long").alias("loss_chars"),
        F.sha2(joined("loss").cast("binary"), 256).alias("loss_sha256"),
        total("chars").alias("formatted_chars"),
    )
