"""Chat formatting: one training text for each conversation, by Spark expressions alone.

Template: adjacent turns of one role share a block::

    <|role|>user<|text|>first message<|next|>second message<|end|>

Control strings inside roles and texts, those of this template and of other
common ones, get a backslash after their first character; one more is added where
backslashes stand there already, so the original text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"
# What follows the first character of a control string: <|...|>, <s>, </s>, <<SYS>>, [INST] and their ends.
CONTROL = r"(?=\||/?s>|</?SYS>>|/?INST\])"
RUN = 256  # pieces of a conversation whose places are worked out together


def escape(text: Column) -> Column:
    """Break every control string in ``text`` so that none can be read as markup."""
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1$2\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])(\\*)\\{CONTROL}", "$1$2")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row for each conversation: conv_id, formatted text and loss_spans.

    ``loss_spans`` lists (start, length) in code points, from 1, of the escaped texts of
    ``trained_role`` in ``formatted``: the places a trainer computes its loss on. Turns are
    ordered by turn number (null first), then role and text, so ties have one order;
    repeated rows are turns of their own. A null role or text is empty. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    clean = turns.select("conv_id", F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
    listed = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    # Positions at which the role changes, and the turns from each of them to the next.
    role_at = lambda at: F.get("turns", at)["role"]
    starts = F.filter(F.transform("turns", lambda turn, at: F.when(
        (at == 0) | (turn["role"] != role_at(at - 1)), at)), lambda at: at.isNotNull())
    placed = listed.select("conv_id", "turns", starts.alias("starts"))
    merged = placed.select("conv_id", F.transform("starts", lambda at, n: F.struct(
        role_at(at).alias("role"),
        F.transform(F.slice("turns", at + 1, F.coalesce(F.get("starts", n + 1), F.size("turns")) - at),
                    lambda turn: escape(turn["text"])).alias("texts"))).alias("blocks"))
    # Pieces of the output in order, each marked with whether the loss counts it.
    piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    markup = lambda text: piece(text, F.lit(False))
    pieces = F.flatten(F.transform("blocks", lambda b: F.concat(
        F.array(markup(F.concat(F.lit(ROLE), escape(b["role"]), F.lit(TEXT)))),
        F.flatten(F.transform(b["texts"], lambda text, i: F.array(
            markup(F.when(i > 0, F.lit(NEXT)).otherwise(F.lit(""))),
            piece(text, b["role"] == trained_role)))),
        F.array(markup(F.lit(END))))))
    # Spans are placed within runs of pieces first and then moved to where their run begins, since
    # an array that grows by one is copied each time.
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size("pieces") - 1) / RUN).cast("int")),
                       lambda n: F.slice("pieces", n * RUN + 1, RUN))
    placed_runs = F.transform(runs, lambda run: F.aggregate(
        run, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.char_length(p["text"])).alias("at"),
            F.when(p["trained"], F.concat(done["spans"], F.array(F.struct(
                done["at"].alias("start"), F.char_length(p["text"]).alias("length")))))
            .otherwise(done["spans"]).alias("spans"))))
    begins = F.aggregate("runs", F.array(F.lit(1)), lambda done, run: F.concat(
        done, F.array(F.element_at(done, -1) + run["at"])), lambda done: F.slice(done, 1, F.size(done) - 1))
    spans = F.flatten(F.zip_with("runs", begins, lambda run, begin: F.transform(run["spans"], lambda s: F.struct(
        (s["start"] + begin).alias("start"), s["length"].alias("length")))))
    return (merged.select("conv_id", pieces.alias("pieces"))
            .select("conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
                    placed_runs.alias("runs"))
            .select("conv_id", "formatted", spans.alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, unescaped and no longer merged."""
    blocks = F.filter(F.split(formatted, r"<\|role\|>"), lambda b: b != "")

    def turns(part: Column) -> Column:
        halves = F.split(F.regexp_replace(part, r"<\|end\|>$", ""), r"<\|text\|>", 2)
        return F.transform(F.split(halves[1], r"<\|next\|>"), lambda text: F.struct(
            unescape(halves[0]).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"], s["length"]))), "")
