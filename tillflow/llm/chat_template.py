"""Writing turns as one training text with a loss mask, and reading them back, with built-in functions only."""

from __future__ import annotations

import codecs
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    length,
    lit,
    log2,
    nvl,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from tillflow.llm.chat_layouts import TURNS_SCHEMA, conversations, with_turns
from tillflow.llm.columns import let, with_struct_fields

_ESCAPE = "&#"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    Where one of these or of the ``reserved`` control strings stands in a role or text, its first character is
    written as a numeric reference: ``</s>`` becomes ``&#60;/s>``, and ``&#`` itself becomes ``&#38;#``. So no
    speaker can forge a turn, and all other text stays as it is.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        firsts = {control[:1] for control in self.controls}
        inner = {
            "",
            *"&#;0123456789",
            *"".join(control[1:] for control in self.controls),
        }
        nested = sum(
            one.startswith(other) for one in self.controls for other in self.controls
        ) > len(self.controls)
        if firsts & inner or nested or "&" in "".join(self.controls):
            raise ValueError(
                "Control strings must not be able to overlap each other or an escape"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        for plain, escaped in self._escapes():
            text = replace(text, lit(plain), lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        for plain, escaped in reversed(self._escapes()):
            text = replace(text, lit(escaped), lit(plain))
        return text

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            (plain, f"{_ESCAPE}{ord(plain[0])};{plain[1:]}")
            for plain in (_ESCAPE, *self.controls)
        ]


def with_formatted_text(
    chats: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Add the ``formatted`` text of ``turns``, and its ``loss_mask``, in place of columns of those names.

    The mask has the ``start`` and exclusive ``end``, in code points from 0, of each text of the ``trained_roles``.
    A null role or text is empty. Null or no turns give an empty text and mask. All rows stay.
    """

    def written(turn: Column) -> Column:
        role, text = (
            template.escape(coalesce(turn[name], lit(""))) for name in ("role", "text")
        )
        head = concat(lit(template.turn_start), role, lit(template.text_start))
        return struct(
            head.alias("head"),
            text.alias("text"),
            turn["role"].isin(*trained_roles).alias("trained"),
        )

    def mask(parts: Column, ends: Column) -> Column:
        def span(part: Column, end_of_turn: Column) -> Column:
            end = end_of_turn - len(template.turn_end)
            return when(
                part["trained"],
                struct((end - length(part["text"])).alias("start"), end.alias("end")),
            )

        return array_compact(zip_with(parts, ends, span))

    def outputs(parts: Column) -> Column:
        whole = transform(
            parts,
            lambda part: concat(part["head"], part["text"], lit(template.turn_end)),
        )
        ends = _prefix_sums(transform(whole, lambda turn: length(turn)))
        return struct(
            array_join(whole, "").alias("formatted"),
            mask(parts, ends).alias("loss_mask"),
        )

    return with_struct_fields(
        chats,
        let(transform(nvl("turns", array().cast(TURNS_SCHEMA)), written), outputs),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) that a formatted text was made from."""

    def turn(fields: Column) -> Column:
        role = substr(fields[0], lit(len(template.turn_start) + 1))
        return struct(
            template.unescape(role).alias("role"),
            template.unescape(get(fields, 1)).alias("text"),
        )

    written = array_remove(_split_on_literal(formatted, template.turn_end), "")
    return transform(
        written, lambda text: let(_split_on_literal(text, template.text_start), turn)
    )


def extract_masked_texts(
    formatted: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """The unescaped text under each span of a loss mask.

    Spans are cut from UTF-32, where a position is found without a scan. Each gets a byte order mark for the
    decoder to consume, so that a text which begins with that character keeps it.
    """

    def cut(wide: Column, span: Column) -> Column:
        points = substring(
            wide, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return template.unescape(
            decode(concat(lit(codecs.BOM_UTF32_BE), points), "UTF-32")
        )

    return let(
        encode(formatted, "UTF-32"),
        lambda wide: transform(loss_mask, lambda span: cut(wide, span)),
    )


def format_chats(
    records: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Turn JSON ``record``s, grouped by ``conv_id`` and ordered by ``turn``, into one training text each.

    Returns ``conv_id``, ``unread_records``, ``formatted`` and ``loss_mask``; no rows give no rows. See
    ``with_turns``, ``conversations`` and ``with_formatted`` for nulls, ties and repeats.
    """
    return with_formatted_text(conversations(with_turns(records)), template).drop(
        "turns"
    )


def compute_round_trip_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Summarise what a reader of ``format_chats``' output recovers, to compare with the source without its texts."""
    turns = parse_turns(col("formatted"), template)
    trained = array_join(
        extract_masked_texts(col("formatted"), col("loss_mask"), template), ""
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return with_struct_fields(
        chats, struct(turns.alias("turns"), trained.alias("trained"))
    ).select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
        "unread_records",
    )


def _split_on_literal(text: Column, marker: str) -> Column:
    return split(text, "".join(f"\\x{{{ord(character):x}}}" for character in marker))


def _prefix_sums(numbers: Column) -> Column:
    """The sum up to each element, by doubling strides. Appending sum after sum would copy the array each time."""

    def widen(sums: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(
            sums, lambda own, index: own + coalesce(get(sums, index - stride), lit(0))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, widen
        )

    return let(numbers, scan)
