"""Conversations as one training text each, with typed content parts.

A turn is written as ``<|im_start|>role``, a line break, its parts and ``<|im_end|>``.  Text
parts are written as they are, except that a backslash goes into every ``<|`` that they hold or
that neighbouring ones form, so no text can look like a marker and all can be read back.  Other parts (image, audio, document)
leave the placeholder ``<|type|>`` and an entry in the list of attachments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.llm.expressions import let

START, END = "<|im_start|>", "<|im_end|>\n"

#: A line break in a role, which ends with the first line.
BREAK = "<|br|>"

PARTS = "array<struct<type:string,text:string,ref:string,tokens:int>>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_part(text: Column) -> Column:
    """The content of a turn that is text only."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).alias("ref"), F.lit(0).alias("tokens"))).cast(PARTS)


def _written(parts: Column) -> Column:
    """All parts in a row; texts that stand next to each other are escaped as one."""
    empty = F.lit("")

    def step(state: Column, part: Column) -> Column:
        name = F.regexp_replace(F.coalesce(part["type"], F.lit("unknown")), r"[^A-Za-z0-9_]", "_")
        placeholder = F.concat(state["done"], escaped(state["text"]), F.lit("<|"), name, F.lit("|>"))
        return F.when(
            part["type"] == "text", F.struct(state["done"].alias("done"), F.concat(state["text"], F.coalesce(part["text"], empty)).alias("text"))
        ).otherwise(F.struct(placeholder.alias("done"), empty.alias("text")))

    start = F.struct(empty.alias("done"), empty.alias("text"))
    return F.aggregate(parts, start, step, lambda state: F.concat(state["done"], escaped(state["text"])))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Return one row per ``conv_id`` with ``formatted, loss_mask, attachments, attachment_tokens``.

    ``turns`` has ``conv_id, turn, role, parts``; turns stand in order of ``turn``, nulls first,
    ties in order of role and text.  ``loss_mask`` lists the stretches to train on, the contents of
    the trained role's turns: the number of the turn, and start and length in characters from the
    end of its start marker.  ``attachments`` lists type, reference and expanded tokens of the
    parts that aren't text, in the order of their placeholders.

    Null roles, texts and parts are empty.  Repeated turns are all written.  Other columns are
    ignored.
    """
    role = F.replace(escaped(F.coalesce(F.col("role"), F.lit(""))), F.lit("\n"), F.lit(BREAK))
    parts = F.coalesce(F.col("parts").cast(PARTS), F.array().cast(PARTS))
    written = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        _written(parts).alias("body"),
        F.filter(parts, lambda p: ~p["type"].eqNullSafe("text")).alias("attached"),
    )
    together = written.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "body", "attached"))).alias("turns"))
    masked = F.filter(
        F.transform("turns", lambda t, i: F.struct(i.alias("turn"), (F.length(t["role"]) + 1).alias("start"), F.length(t["body"]).alias("length"), t["role"].alias("role"))),
        lambda m: m["role"] == trained_role,
    )
    attached = F.transform(
        F.flatten(F.transform("turns", lambda t: t["attached"])),
        lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), F.coalesce(p["tokens"], F.lit(0)).alias("tokens")),
    )
    return together.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["body"], F.lit(END))), "").alias("formatted"),
        F.transform(masked, lambda m: F.struct(m["turn"].alias("turn"), m["start"].alias("start"), m["length"].alias("length"))).alias("loss_mask"),
        attached.alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, p: n + p["tokens"]))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read ``turns`` (role and text) and ``loss_text`` back from ``formatted`` and ``loss_mask``."""
    blocks = F.filter(F.split("formatted", r"<\|im_start\|>"), lambda block, i: i > 0)

    def turn(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END))
        return F.struct(unescaped(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), unescaped(body).alias("text"))

    def loss(blocks: Column) -> Column:
        texts = F.transform("loss_mask", lambda m: unescaped(F.substring(F.get(blocks, m["turn"]), m["start"] + 1, m["length"])))
        return F.array_join(texts, "")

    return formatted.withColumn("turns", F.transform(blocks, turn)).withColumn("loss_text", let(blocks, loss))
