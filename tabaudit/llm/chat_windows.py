r"""Chat conversations as training texts of bounded length.

A conversation is cut between turns.  Prefix sums of the turns' tokens tell
the window of each turn, so no conversation is walked through as a whole.  A
window begins with the system turn, repeats the last turns of the window
before as far as a history budget allows, and goes on with its own turns.
Only the assistant texts among its own turns are under the loss mask, so each
is learned once.

In the formatted text a turn reads ``<s>role[text]text</s>``.  A backslash is
put after every ``<``, ``[`` and ``\`` of roles and texts, so that no control
string (``</s>``, ``[INST]`` ...) of a text survives in the output; taking
these backslashes away restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, TEXT, END = "<s>", "[text]", "</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def token_estimate(text: Column) -> Column:
    """A text's tokens, at least 1: every eight letters or digits of a word, every mark, and every
    character of the scripts that put no spaces between words."""
    unspaced = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
    pattern = rf"[{unspaced}]|[\p{{L}}\p{{N}}&&[^{unspaced}]]{{1,8}}|[^\p{{L}}\p{{N}}\s]"
    return F.greatest(F.regexp_count(text, F.lit(pattern)), F.lit(1)).cast("long")


def format_windows(turns: DataFrame, budget: int = 1024, history: int = 128) -> DataFrame:
    """One row for each window: ``conv_id, window, n_context, n_turns, text, loss``.

    ``turns`` has the columns ``conv_id, turn, role, text``; others are left
    out.  Turns go by ``turn``, and equal ones by role and text; repeated rows
    are turns of their own.  Null roles and texts count as empty, rows without
    ``conv_id`` as one conversation.  ``n_context`` turns at the start of a
    window repeat earlier ones and ``n_turns`` are its own.  ``loss`` lists
    start (from 0) and length, in characters of the formatted text.

    What the system turn and the history leave of ``budget`` is the room for
    own turns.  A window keeps within it unless one turn is longer than half of
    the room.  A system turn that leaves less than a quarter of the budget gets
    that quarter added, so that it isn't repeated for every few words.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    later = Window.partitionBy("conv_id").orderBy(F.desc("window")).rangeBetween(Window.unboundedPreceding, -1)
    is_system = F.col("system.role") == "system"
    system_tokens = F.when(is_system, F.col("system.tokens")).otherwise(0)
    is_head = is_system & (F.col("n") == 1)
    room = F.greatest(F.lit(budget / 4), budget - history - system_tokens)
    # Own turns begin within a stride, and the last of them may end beyond it.
    stride = F.greatest(room / 2, room - F.col("longest"), F.lit(1))
    turn = lambda window, kind, n, role, text: F.struct(
        window.alias("window"), F.lit(kind).alias("kind"), n.alias("n"), role.alias("role"), text.alias("text")
    )
    own, context, system = 2, 1, 0
    numbered = (
        turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
        .withColumn("tokens", token_estimate(F.col("text")))
        .withColumn("n", F.row_number().over(in_order))
        .withColumn("before", F.sum("tokens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"))
        .withColumn("system", F.first(F.struct("role", "text", "tokens")).over(in_order))
        .withColumn("before", F.when(is_head, 0).otherwise(F.col("before") - system_tokens))
        .withColumn("longest", F.coalesce(F.max(F.when(~is_head, F.col("tokens"))).over(Window.partitionBy("conv_id")), F.lit(0)))
        .withColumn("window", F.floor(F.col("before") / stride))
        .withColumn("opens", F.lag("window").over(in_order) != F.col("window"))
        .withColumn("next", F.min(F.struct("window", "before")).over(later))
    )
    repeats = (F.col("next.before") - F.col("before") <= history) & ~is_head
    placed = numbered.select(
        "conv_id",
        F.inline(
            F.array_compact(
                F.array(
                    turn(F.col("window"), own, F.col("n"), F.col("role"), F.col("text")),
                    F.when(repeats, turn(F.col("next.window"), context, F.col("n"), F.col("role"), F.col("text"))),
                    F.when(is_system & F.col("opens"), turn(F.col("window"), system, F.lit(1), F.col("system.role"), F.col("system.text"))),
                )
            )
        ),
    )
    in_window = Window.partitionBy("conv_id", "window").orderBy("kind", "n").rowsBetween(Window.unboundedPreceding, 0)
    head = F.concat(F.lit(BEGIN), escape(F.col("role")), F.lit(TEXT))
    pieces = (
        placed.withColumn("head", head)
        .withColumn("body", escape(F.col("text")))
        .withColumn("piece", F.concat("head", "body", F.lit(END)))
        .withColumn("start", F.sum(F.length("piece")).over(in_window) - F.length("piece") + F.length("head"))
        .withColumn("learned", (F.col("kind") == own) & (F.col("role") == "assistant"))
    )
    span = F.struct(F.col("start").cast("int").alias("start"), F.length("body").alias("length"))
    return pieces.groupBy("conv_id", "window").agg(
        F.count_if(F.col("kind") != own).cast("int").alias("n_context"),
        F.count_if(F.col("kind") == own).cast("int").alias("n_turns"),
        F.array_join(F.array_sort(F.collect_list(F.struct("kind", "n", "piece")))["piece"], "").alias("text"),
        F.array_sort(F.collect_list(F.when(F.col("learned"), span))).alias("loss"),
    )


def read_turns(formatted: Column, n_context: Column) -> Column:
    """The turns of a formatted window, without the repeated ones, as ``role`` and ``text``."""
    pieces = F.split(formatted, END, -1)
    own = F.slice(pieces, n_context + 1, F.size(pieces) - 1 - n_context)
    return F.transform(
        own,
        lambda piece: F.struct(
            unescape(F.substring_index(F.substring(piece, F.lit(len(BEGIN) + 1), F.length(piece)), TEXT, 1)).alias("role"),
            unescape(F.substring(piece, F.locate(TEXT, piece) + len(TEXT), F.length(piece))).alias("text"),
        ),
    )


def read_learned(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask of a formatted window, in order."""
    return F.transform(loss, lambda span: unescape(F.substring(formatted, span["start"] + 1, span["length"])))
