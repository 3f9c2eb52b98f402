"""Conversations as training texts of limited length, with a loss mask.

Prefix sums of turn tokens cut a conversation into spans of whole turns.  Each
span becomes one text: the system turn, the turns just before the span as
history, and its own turns.  A very long turn is a span of its own; the other
cuts and their history are as if it were not there.  Only the assistant's own turns of the span are under
the loss mask, so every answer is learnt once however often it is repeated.

A turn is written ``<|start|>role<|text|>content<|end|>``.  In roles and contents
every ``<|`` gets a second bar, so they cannot contain a mark, and reading back
takes it away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

BUDGET_TOKENS, HISTORY_TOKENS = 2048, 256
MARK_TOKENS = 4
#: A turn of more than this share of the room for new turns is a span of its own.
LONG_TURN = 0.25
#: About what byte-level vocabularies make one token of: five letters of a word, an ideograph, three digits, a sign.
TOKEN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}]|[\p{IsLatin}]{1,5}|\p{L}{1,3}|\p{N}{1,3}|[^\s\p{L}\p{N}]|\s{2,}"
START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(turns: DataFrame, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Training texts of all conversations in ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``part`` (from 0), ``text``, ``n_repeated`` (leading
    turns that an earlier part has too) and ``loss_spans`` (start and end of each learnt
    content in code points, end exclusive).  Tokens are taken from a column ``n_tokens`` if
    there is one, and else estimated from the text.  Texts keep to ``budget`` unless one
    turn alone is longer.  Null texts and roles are empty; turns with equal numbers are
    ordered by role and text; repeated rows are repeated turns.
    """
    conversation = Window.partitionBy("conv_id")
    by_turn = conversation.orderBy("turn", "role", "text")
    counted = F.col("n_tokens") if "n_tokens" in turns.columns else F.regexp_count("text", F.lit(TOKEN))
    numbered = (turns.withColumns({"role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit(""))})
                .select("conv_id", "turn", "role", "text", (F.coalesce(counted, F.lit(0)) + MARK_TOKENS).alias("tokens"))
                .withColumn("number", F.row_number().over(by_turn))
                .withColumn("system", (F.col("number") == 1) & (F.col("role") == "system"))
                .withColumn("body", F.when(F.col("system"), 0).otherwise(F.col("tokens")).cast("long")))
    room = F.greatest(F.lit(8), budget - history - F.max(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(conversation))
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, 0)
    # a span ends where the sum of its turns passes a multiple of the step; the last one exceeds it by a short turn at most
    placed = (numbered.withColumn("room", room).withColumn("long", F.col("body") > LONG_TURN * F.col("room"))
              .withColumn("short", F.when(F.col("long"), 0).otherwise(F.col("body")))
              .withColumn("until", F.sum("short").over(so_far)).withColumn("begin", F.col("until") - F.col("short"))
              .withColumn("part", F.struct(
                  F.sum(F.col("long").cast("int")).over(so_far).alias("after_long"), (~F.col("long")).alias("own"),
                  F.when(F.col("long"), 0).otherwise(F.floor(F.greatest(F.col("until") - 1, F.lit(0)) / (
                      (1 - LONG_TURN) * F.col("room")))).alias("span"))))
    turn = F.struct("number", "role", "text", "system")
    # every short turn has tokens, so this list is bounded by the history's budget; long turns fit into no history
    earlier = F.collect_list(F.when(~F.col("system") & ~F.col("long"), turn)).over(conversation.orderBy("begin").rangeBetween(-history, -1))
    spans = (placed.withColumn("earlier", earlier).groupBy("conv_id", "part")
             .agg(F.array_sort(F.collect_list(turn)).alias("own"), F.min_by("earlier", "number").alias("earlier")))
    in_order = conversation.orderBy("part")
    parts = (spans.withColumn("first", F.first("own").over(in_order)).withColumn("place", F.row_number().over(in_order) - 1)
             .withColumn("repeated", F.concat(
                 F.when(F.col("place") > 0, F.filter("first", lambda turn: turn["system"])).otherwise(F.slice("own", 1, 0)),
                 F.array_sort("earlier"))))
    written = (parts.withColumn("n_repeated", F.size("repeated"))
               .withColumn("turns", F.transform(F.concat("repeated", "own"), lambda turn, at: F.struct(
                   F.concat(F.lit(START), escape(turn["role"]), F.lit(TEXT)).alias("head"),
                   escape(turn["text"]).alias("content"),
                   ((turn["role"] == "assistant") & (at >= F.col("n_repeated"))).alias("learnt")))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,learnt:boolean>>").alias("spans"))

    def advance(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(turn["head"])
        end = begin + F.length(turn["content"])
        span = F.struct(begin.alias("start"), end.alias("end"), turn["learnt"].alias("learnt"))
        return F.struct((end + len(END)).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    marked = F.filter(F.aggregate("turns", start, advance)["spans"], lambda span: span["learnt"])
    return written.select(
        "conv_id", F.col("place").alias("part"),
        F.array_join(F.transform("turns", lambda turn: F.concat(turn["head"], turn["content"], F.lit(END))), "").alias("text"),
        "n_repeated", F.transform(marked, lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end")))
        .alias("loss_spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Conversations read back from their training texts.

    Returns ``conv_id``, ``turns`` (role and text of each turn once, in order), ``learnt``
    (the contents under the loss mask) and ``formatted_chars``.
    """
    written = F.slice(F.split("text", r"<\|end\|>"), F.col("n_repeated") + 1,
                      F.size(F.split("text", r"<\|end\|>")) - 1 - F.col("n_repeated"))
    turns = F.transform(written, lambda turn: F.struct(
        unescape(F.substr(F.split(turn, r"<\|text\|>")[0], F.lit(len(START) + 1))).alias("role"),
        unescape(F.split(turn, r"<\|text\|>")[1]).alias("text")))
    learnt = F.transform("loss_spans", lambda span: unescape(
        F.substr("text", span["start"] + 1, span["end"] - span["start"])))
    parts = formatted.select("conv_id", "part", turns.alias("turns"), learnt.alias("learnt"), F.length("text").alias("chars"))
    ordered = F.array_sort(F.collect_list(F.struct("part", "turns", "learnt")))
    return (parts.groupBy("conv_id").agg(ordered.alias("parts"), F.sum("chars").alias("formatted_chars"))
            .select("conv_id", F.flatten(F.col("parts.turns")).alias("turns"),
                    F.flatten(F.col("parts.learnt")).alias("learnt"), "formatted_chars"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Size and digest of each conversation and of its learnt text, read back from its training texts."""
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read_conversations(formatted).withColumn("loss", F.array_join("learnt", "")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
