"""Conversations as training text with a loss mask, written with Spark expressions only.

A run of turns by one role is written as ``<|role|>text<|/|>`` and a line end; texts that follow
each other within a run are parted by ``<|&|>``. Roles are URL-encoded, so no role can look like
a marker. Control strings inside a text (``<|``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) get
one backslash after their first character, and those that already hold backslashes there get one
more, so that reading takes exactly one away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEXT, END = "<|&|>", "<|/|>\n"
_CONTROL = r"(\||/?s>|/?INST\])"
_RUNS = "array<struct<role:string,texts:array<string>>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _merge(runs: Column, turn: Column) -> Column:
    last = F.element_at(runs, -1)
    longer = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
    new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
    same = (F.size(runs) > 0) & (F.try_element_at(runs, F.lit(-1))["role"] == turn["role"])
    return F.when(same, F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(longer))).otherwise(F.concat(runs, F.array(new)))


def _segments(run: Column, learned: str) -> Column:
    """Marker and text segments of one run; only texts of the learned role count in the loss."""
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    head = F.concat(F.lit("<|"), F.url_encode(run["role"]), F.lit("|>"))
    texts = F.transform(run["texts"], lambda text, i: F.array(
        segment(F.when(i == 0, head).otherwise(F.lit(NEXT)), F.lit(False)),
        segment(escape(text), run["role"] == learned),
    ))
    return F.concat(F.flatten(texts), F.array(segment(F.lit(END), F.lit(False))))


def format_chats(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``text`` and ``segments``.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored. ``segments`` cuts
    ``text`` wherever the loss mask may change: an array of (text, loss). Turns are ordered by
    number, then role and text where numbers repeat; null numbers come first, null roles and
    texts count as empty, and null ids form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # sort_array puts nulls first, array_sort would put them last.
    runs = F.aggregate(F.sort_array("turns"), F.array().cast(_RUNS), _merge)
    return (
        turns.groupBy("conv_id").agg(F.collect_list(turn).alias("turns"))
        .select("conv_id", runs.alias("runs"))
        .select("conv_id", F.flatten(F.transform("runs", lambda run: _segments(run, learned))).alias("segments"))
        .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("text"), "segments")
    )


def read_turns(text: Column) -> Column:
    """The turns (role, text) that ``text`` was written from, in order."""
    def turns(run: Column) -> Column:
        role = F.url_decode(F.regexp_extract(run, r"^<\|([^|]*)\|>", 1))
        body = F.regexp_replace(run, r"^<\|[^|]*\|>", "")
        return F.transform(F.split(body, r"<\|&\|>", -1), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    runs = F.split(text, r"<\|/\|>\n", -1)
    return F.flatten(F.transform(F.slice(runs, 1, F.size(runs) - 1), turns))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it stood in the turns."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of what can be read back from its text."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        chats.select("conv_id", "text", read_turns(F.col("text")).alias("turns"), learned_text(F.col("segments")).alias("learned"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("text").cast("long").alias("formatted_chars"),
        )
    )
