"""Render conversations as training text that reads back to exactly the same turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# A turn is "<s>role<t>text</s>".  Inside roles and texts, a backslash after "<" tells a
# marker that someone wrote from one of the template; one more backslash each time keeps it reversible.
OPEN, MIDDLE, CLOSE = "<s>", "<t>", "</s>"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?[st]>)", r"<\\$1$2")


def plain_text(text: Column) -> Column:
    """Undo the escaping of a piece of formatted text."""
    return F.regexp_replace(text, r"<\\(\\*)(/?[st]>)", r"<$1$2")


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(MIDDLE), text, F.lit(CLOSE))


def parse_turns(formatted: Column) -> Column:
    """Read formatted text back as an array of ``role, text``.

    A turn ends at the next close marker and its role at the first middle marker.
    """

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, MIDDLE, 1)
        return F.struct(
            plain_text(head.substr(F.lit(len(OPEN) + 1), F.length(head))).alias("role"),
            plain_text(piece.substr(F.length(head) + len(MIDDLE) + 1, F.length(piece))).alias("text"),
        )

    pieces = F.split(formatted, CLOSE, -1)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One training text per conversation of ``turns(conv_id, turn, role, text)``.

    Each turn is rendered as it is and parsed again.  Where the parser does not
    give back the same role and text, because they hold markers or what looks like
    an escaped one, the turn is rendered with its markers escaped.  Turns are
    checked row by row, before a conversation is put together.

    ``loss_spans`` lists, in order, where the text of each turn of
    ``learned_role`` lies in ``formatted``: start and length in characters.

    Turns come in order of ``turn``, then role and text; null texts and roles are
    empty, and rows with a null ``conv_id`` make one conversation.  Repeated rows
    are repeated turns.  Other columns are ignored.
    Returns ``conv_id, n_turns, formatted, loss_spans``.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    raw = _rendered(F.col("role"), F.col("text"))
    same = parse_turns(raw) == F.array(F.struct("role", "text"))
    safe = [F.when(F.col("same"), F.col(c)).otherwise(_escaped(F.col(c))).alias(c) for c in ("role", "text")]
    rows = rows.withColumn("same", same).select("conv_id", "turn", F.col("role").alias("who"), *safe)
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    piece = _rendered(F.col("role"), F.col("text"))
    before = F.coalesce(F.sum(F.length(piece)).over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    start = (before + F.length("role") + len(OPEN) + len(MIDDLE)).cast("long")
    placed = rows.select(
        "conv_id", F.row_number().over(order).alias("place"), piece.alias("piece"),
        F.when(F.col("who") == learned_role, F.struct(start.alias("start"), F.length("text").alias("length"))).alias("span"),
    )
    pieces = F.array_sort(F.collect_list(F.struct("place", "piece", "span")))
    return (
        placed.groupBy("conv_id").agg(pieces.alias("pieces"))
        .select(
            "conv_id", F.size("pieces").cast("long").alias("n_turns"),
            F.array_join("pieces.piece", "").alias("formatted"),
            F.filter("pieces.span", lambda s: s.isNotNull()).alias("loss_spans"),
        )
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and report per conversation what reads back from the formatted text.

    The digests cover the turns that the parser finds, and the text under the loss
    mask, so that a run can be held against its source.
    """
    said = F.transform(
        parse_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    learned = F.transform(
        "loss_spans", lambda s: plain_text(F.col("formatted").substr((s["start"] + 1).cast("int"), s["length"]))
    )
    return (
        format_conversations(turns)
        .withColumn("learned", F.array_join(learned, ""))
        .select(
            "conv_id", F.size(parse_turns(F.col("formatted"))).cast("long").alias("n_turns"),
            F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
