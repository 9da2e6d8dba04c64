r"""Chat transcripts rendered in a template that reads back exactly.

A conversation is rendered turn by turn as::

    ### assistant
    the text
    </turn>

Grammar: a turn is a header line ``### <role>``, the text, and a line
``</turn>``.  Inside a text the control strings ``### `` and ``</turn>`` are
only ever preceded by a backslash, so the first bare ``</turn>`` line ends the
turn and a parser never has to guess.  Escaping puts one more backslash in front of
a control string (and of the backslashes already before it), unescaping takes
one away; the two are exact inverses for every text.

Only texts that would not read back unchanged are escaped: each text is first
rendered as it is, parsed, compared with its source, and escaped when it differs.

Defined results for odd input: a null text or role is the empty string; turns
are ordered by turn, then role, then text, nulls first, and repeated rows stay
repeated turns; an empty table gives an empty result; columns other than
conv_id, turn, role and text are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "### "
CLOSE = "</turn>"
END = f"\n{CLOSE}\n"
CONTROL = f"({HEADER}|{CLOSE})"


def escape(text: Column) -> Column:
    """One more backslash before every control string."""
    return F.regexp_replace(text, rf"(?<!\\)(\\*){CONTROL}", r"\\$1$2")


def unescape(text: Column) -> Column:
    """One backslash fewer before every control string that has one."""
    return F.regexp_replace(text, rf"(?<!\\)\\(\\*){CONTROL}", "$1$2")


def render_turn(role: Column, body: Column) -> Column:
    return F.concat(F.lit(HEADER), F.url_encode(role), F.lit("\n"), body, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns of a rendered text: an array of (role, text)."""
    pieces = F.split(formatted, END)
    turns = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))
    return F.transform(turns, lambda t: F.struct(
        F.url_decode(F.substr(F.substring_index(t, "\n", 1), F.lit(len(HEADER) + 1))).alias("role"),
        unescape(F.substr(t, F.locate("\n", t) + 1)).alias("text")))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: the rendered text, its source turns and its loss spans.

    ``loss_spans`` lists (start, length) in code points, counted from 0, of each
    assistant text inside ``formatted``; a trainer computes the loss there only.
    """
    source = F.struct(F.col("role"), F.col("text"))
    turns = rows.select(
        "conv_id", "turn",
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"))
    plain = parse(render_turn(F.col("role"), F.col("text")))
    turns = turns.withColumn(
        "body", F.when(plain == F.array(source), F.col("text")).otherwise(escape(F.col("text"))))
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "body")))
    rendered = F.transform("turns", lambda t: render_turn(t["role"], t["body"]))
    before = F.lit(len(HEADER) + 1)
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,length:long>>").alias("spans")),
        lambda acc, t: F.struct(
            (acc["at"] + F.length(render_turn(t["role"], t["body"]))).alias("at"),
            F.when(t["role"] == "assistant", F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + before + F.length(F.url_encode(t["role"]))).cast("long").alias("start"),
                F.length(t["body"]).cast("long").alias("length"))))).otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return (turns.groupBy("conv_id").agg(ordered.alias("turns"))
            .select("conv_id",
                    F.array_join(rendered, "").alias("formatted"),
                    F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
                    .alias("source_turns"),
                    spans.alias("loss_spans")))


def read_back(conversations: DataFrame) -> DataFrame:
    """Digests of what a reader recovers from ``formatted``.

    The loss text is what ``loss_spans`` cuts out, as a trainer would.
    ``identical`` says whether the recovered turns equal the source.
    """
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substr("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    said = F.array_join(F.transform("parsed", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (conversations.withColumn("parsed", parse(F.col("formatted")))
            .withColumns({"said": said, "loss": loss})
            .select("conv_id",
                    F.size("parsed").cast("long").alias("n_turns"),
                    F.sha2(F.col("said").cast("binary"), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"),
                    (F.col("parsed") == F.col("source_turns")).alias("identical")))
