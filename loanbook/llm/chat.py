r"""Chat turns as training text, with typed content parts and a loss mask.

A turn's content is a list of typed parts.  A visitor flattens them in order:
text is escaped, and an image, audio clip or document becomes a placeholder,
while its reference and the tokens it will expand to are recorded beside it.

Every turn reads ``<|turn|>role<|text|>content<|end|>`` and a line break.  All
control strings begin with ``<|``.  In texts and roles a backslash is doubled
and ``<|`` becomes ``<\|``, so no content can imitate a control string and the
original is restored exactly.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
PART_TYPE = "struct<type:string,text:string,ref:string,units:double>"
# Tokens that one unit of an attachment expands to: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """A content list that holds one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units")))


def visit(part: Column) -> Column:
    """What a part leaves in the text; parts of an unknown type leave nothing."""
    placeholder = F.when(part["type"] == "text", F.coalesce(escape(part["text"]), F.lit("")))
    for kind in TOKENS_PER_UNIT:
        placeholder = placeholder.when(part["type"] == kind, F.lit(f"<|{kind}|>"))
    return placeholder.otherwise(F.lit(""))


def attachments(parts: Column) -> Column:
    """References and expanded token counts of all placeholders, in the order of the text."""

    def record(part: Column) -> Column:
        each = F.coalesce(*[F.when(part["type"] == kind, F.lit(n)) for kind, n in TOKENS_PER_UNIT.items()])
        return F.struct(part["type"].alias("type"), part["ref"].alias("ref"), F.ceil(F.coalesce(part["units"], F.lit(1.0)) * each).cast("long").alias("tokens"))

    return F.transform(F.filter(parts, lambda part: part["type"].isin(*TOKENS_PER_UNIT)), record)


def format_turns(turns: DataFrame) -> DataFrame:
    """Format every turn (conv_id, turn, role, parts) by itself, without a shuffle.

    Returns conv_id, turn, formatted, loss_start and loss_chars (code points of
    the formatted turn that are trained on; none but for the assistant),
    attachments.  Null roles, contents and texts are empty.
    """
    role = F.coalesce(escape(F.col("role")), F.lit(""))
    parts = F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>"))
    ready = turns.select("conv_id", "turn", role.alias("role"), F.array_join(F.transform(parts, visit), "").alias("body"), attachments(parts).alias("attachments"))
    trained = F.col("role") == TRAINED_ROLE
    return ready.select(
        "conv_id", "turn", F.concat(F.lit(TURN), "role", F.lit(TEXT), "body", F.lit(END)).alias("formatted"),
        F.when(trained, F.length("role") + len(TURN) + len(TEXT)).otherwise(0).alias("loss_start"),
        F.when(trained, F.length("body")).otherwise(0).alias("loss_chars"), "attachments")


def conversations(formatted: DataFrame) -> DataFrame:
    """Join formatted turns into one text per conversation: conv_id, formatted, loss (a span per turn) and attachments.

    Turns are ordered by number; turns with equal numbers by their formatted
    text.  Spans count from the start of their turn, so that reading them
    takes one pass however long the conversation is.
    """
    rows = F.array_sort(F.collect_list(F.struct("turn", "formatted", "loss_start", "loss_chars", "attachments")))
    return formatted.groupBy("conv_id").agg(rows.alias("rows")).select(
        "conv_id", F.array_join("rows.formatted", "").alias("formatted"),
        F.transform("rows", lambda r: F.struct(r["loss_start"].alias("start"), r["loss_chars"].alias("chars"))).alias("loss"),
        F.flatten("rows.attachments").alias("attachments"))


def read_back(texts: DataFrame) -> DataFrame:
    """Parse formatted conversations again.

    Returns the other columns as they are, turns (role and text, unescaped) and trained (the texts under the loss mask).
    """
    others = [c for c in texts.columns if c not in ("formatted", "loss", "attachments")]
    cut = texts.select(*others, "loss", F.split("formatted", r"(?<=<\|end\|>\n)").alias("cut"))
    cut = cut.select(*others, F.arrays_zip(F.filter("cut", lambda t: t != "").alias("text"), F.col("loss").alias("span")).alias("cut"))

    def turn(part: Column) -> Column:
        inner = F.substring(part["text"], len(TURN) + 1, F.length(part["text"]) - len(TURN) - len(END))
        return F.struct(unescape(F.substring_index(inner, TEXT, 1)).alias("role"), unescape(F.substring_index(inner, TEXT, -1)).alias("text"))

    return cut.select(*others, F.transform("cut", turn).alias("turns"), F.transform(
        F.filter("cut", lambda p: p["span"]["chars"] > 0),
        lambda p: unescape(F.substring(p["text"], p["span"]["start"] + 1, p["span"]["chars"]))).alias("trained"))
