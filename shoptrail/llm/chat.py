"""Formatting conversations of typed content parts for training, with built-in functions alone.

A turn becomes ``<|start|>role<|message|>content<|end|>``. In the content, text parts stand escaped,
and every image, audio clip or document as a placeholder such as ``<|image|>``. The k-th placeholder
belongs to the k-th attachment, which records its address and the tokens that it expands to.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName, as_column, or_zero
from shoptrail.llm.expressions import let, or_empty, span

# A part's ``kind`` is text, image, audio or document; it fills the fields that apply to that.
PART_FIELDS = {
    "kind": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
START = "<|start|>"
MESSAGE = "<|message|>"
END = "<|end|>"
SECTION_TURNS = 4096

# What no text may spell: the opening of this template's markers, and other common templates' own.
_CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
# What stands for the first character of such a string, or of one of these stand-ins.
_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}


def escape(text: ColumnOrName) -> Column:
    """Defuse control strings, also half-written ones at the end that the next part could finish."""
    escaped = or_empty(text)
    for opener, entity in _ENTITIES.items():
        rests = [
            own[1:]
            for own in (*_CONTROL_STRINGS, *_ENTITIES.values())
            if own[0] == opener
        ]
        halves = sorted({rest[:size] for rest in rests for size in range(len(rest))})
        ahead = [*map(re.escape, rests), *(rf"{re.escape(half)}\z" for half in halves)]
        escaped = F.regexp_replace(
            escaped, f"{re.escape(opener)}(?={'|'.join(ahead)})", entity
        )
    return escaped


def unescape(text: Column) -> Column:
    for opener, entity in reversed(_ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(opener))
    return text


def part(kind: str, **fields: ColumnOrName) -> Column:
    """A content part from columns, such as ``part("text", text="body")``."""
    given = {"kind": F.lit(kind)} | fields
    return F.struct(
        *(
            as_column(given.get(name, F.lit(None))).cast(own_type).alias(name)
            for name, own_type in PART_FIELDS.items()
        )
    )


def _segment(
    kind: str, content: Column, uri: Column | None = None, tokens: Column | None = None
):
    """A stretch of the output. Only attachments have a number of tokens."""
    return F.struct(
        content.alias("content"),
        F.lit(kind).alias("kind"),
        F.lit(uri).cast("string").alias("uri"),
        F.lit(tokens).cast("long").alias("n_tokens"),
    )


@dataclass(frozen=True)
class PartVisitor:
    """Renders each kind of part. Subclass it for an encoder that counts tokens in another way.

    A size that is null, not positive or absurd counts as one tile, second or page. A part of null
    or unknown kind is read as text.
    """

    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 1024

    def visit(self, one: Column) -> Column:
        return (
            F.when(one["kind"] == "image", self.image(one))
            .when(one["kind"] == "audio", self.audio(one))
            .when(one["kind"] == "document", self.document(one))
            .otherwise(self.text(one))
        )

    def text(self, one: Column) -> Column:
        return _segment("text", escape(one["text"]))

    def image(self, one: Column) -> Column:
        tiles = _size_to_units(one["width"] / self.tile_pixels) * _size_to_units(
            one["height"] / self.tile_pixels
        )
        return self.attachment("image", one, tiles * self.tokens_per_tile)

    def audio(self, one: Column) -> Column:
        return self.attachment(
            "audio", one, _size_to_units(one["seconds"]) * self.tokens_per_second
        )

    def document(self, one: Column) -> Column:
        return self.attachment(
            "document", one, _size_to_units(one["pages"]) * self.tokens_per_page
        )

    def attachment(self, kind: str, one: Column, tokens: Column) -> Column:
        return _segment(kind, F.lit(f"<|{kind}|>"), one["uri"], tokens)


def _size_to_units(size: Column) -> Column:
    return F.when((size > 0) & (size < 2**31), F.ceil(size)).otherwise(1)


def section_index(
    turn: ColumnOrName, section_turns: int | None = SECTION_TURNS
) -> Column:
    """The section in which ``format_conversations`` puts a turn."""
    return (
        F.floor(as_column(turn) / section_turns)
        if section_turns
        else F.lit(0).cast("long")
    )


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    section_turns: int | None = SECTION_TURNS,
) -> DataFrame:
    """Format messages with ``conv_id, turn, role, parts``; other columns are left out.

    A row has ``conv_id, section, formatted, n_turns, loss_spans, attachments, attachment_tokens``.
    The loss spans cover the text parts of the trained role. They and the attachments' ``start``
    count the bytes of ``formatted`` in UTF-8.

    Each range of ``section_turns`` turn numbers is a section of its own, so that an endless
    conversation spreads over tasks; its sections, end to end, are the whole. With None, a
    conversation is one row however long it is.

    Null turns come last, and equal ones in order of role and content; a repeated row is a turn
    again. Null roles, texts and lists of parts are empty. Null ids form one conversation.
    """
    keys = ["conv_id", "section"]
    own = Window.partitionBy(*keys)
    by_turn = own.orderBy(F.asc_nulls_last("turn"), "role", "body")
    body = F.transform("parts", lambda one: visitor.visit(one))
    turns = messages.select(
        "conv_id",
        section_index("turn", section_turns).alias("section"),
        "turn",
        or_empty("role").alias("role"),
        F.coalesce(body, F.array()).alias("body"),
    ).withColumn("number", F.row_number().over(by_turn))

    opening = _segment(
        "opening", F.concat(F.lit(START), escape("role"), F.lit(MESSAGE))
    )
    framed = F.concat(
        F.array(opening), "body", F.array(_segment("closing", F.lit(END)))
    )
    so_far = own.orderBy("number", "place").rowsBetween(Window.unboundedPreceding, 0)
    segments = (
        turns.select(
            *keys, "number", "role", F.posexplode(framed).alias("place", "segment")
        )
        .select(*keys, "number", "role", "place", "segment.*")
        .withColumn("stop", F.sum(F.octet_length("content")).over(so_far))
        .withColumn("start", F.col("stop") - F.octet_length("content"))
    )

    def in_order(value: Column) -> Column:
        return F.sort_array(F.collect_list(value))

    is_trained = (F.col("role") == trained_role) & (F.col("kind") == "text")
    trained = F.when(
        is_trained & (F.col("content") != ""), span(F.col("start"), F.col("stop"))
    )
    attached = F.when(
        F.col("n_tokens").isNotNull(), F.struct("start", "kind", "uri", "n_tokens")
    )
    return segments.groupBy(*keys).agg(
        F.array_join(in_order(F.struct("start", "content"))["content"], "").alias(
            "formatted"
        ),
        F.count_if(F.col("kind") == "opening").alias("n_turns"),
        in_order(trained).alias("loss_spans"),
        in_order(attached).alias("attachments"),
        or_zero(F.sum("n_tokens")).alias("attachment_tokens"),
    )


def parse_turns(formatted: ColumnOrName) -> Column:
    """The ``role`` and ``text`` of each turn, unescaped, with placeholders left standing."""

    def turn(own: Column) -> Column:
        role = F.substring_index(F.substring_index(own, MESSAGE, 1), START, -1)
        text = F.substring_index(own, MESSAGE, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, re.escape(END)), ""), turn)


def extract_loss_text(formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """All text under the loss mask, unescaped and end to end."""

    def under_mask(data: Column) -> Column:
        def text(one: Column) -> Column:
            own = F.substring(data, one["start"] + 1, one["stop"] - one["start"])
            return unescape(own.cast("string"))

        return F.array_join(F.transform(loss_spans, text), "")

    return let(as_column(formatted).cast("binary"), under_mask)
