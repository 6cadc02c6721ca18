"""Render conversations as training text that is guaranteed to parse back to the original turns.

    conversation = { turn }
    turn         = open, field, separator, field, close      (the fields are the role and the text)
    field        = any text without a marker

A message containing markers could inject fake turns. To prevent this, each turn is rendered, parsed and compared
with its source, using progressively stronger escaping until it round-trips. Safe text is never modified.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchledger.llm.text import bind_once, null_to_empty

REFERENCE_CHARACTERS = "&#;0123456789"


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _replace_all(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


@dataclass(frozen=True)
class ChatTemplate:
    """The three markers that delimit a turn. Escaping uses numeric character references, such as `&#60;` for `<`."""

    open: str = "[INST]"
    separator: str = "[/INST]"
    close: str = "</s>"

    def __post_init__(self) -> None:
        if len(set(astuple(self))) < 3 or any(
            marker[:1] in REFERENCE_CHARACTERS for marker in astuple(self)
        ):
            raise ValueError(
                f"Markers must differ, and start with a character other than {REFERENCE_CHARACTERS}"
            )

    @property
    def _escapable(self) -> list[str]:
        return ["&", *dict.fromkeys(marker[0] for marker in astuple(self))]

    def escape_markers(self, field: Column) -> Column:
        """Escape the first character of each complete marker. Sufficient unless the field already looks escaped."""
        return _replace_all(
            field,
            [
                (marker, _to_char_reference(marker[0]) + marker[1:])
                for marker in astuple(self)
            ],
        )

    def escape_fully(self, field: Column) -> Column:
        """Escape every character that could start a marker or an escape sequence."""
        return _replace_all(
            field,
            [
                (character, _to_char_reference(character))
                for character in self._escapable
            ],
        )

    def unescape(self, field: Column) -> Column:
        """Reverse `escape_markers` or `escape_fully`."""
        return _replace_all(
            field,
            [
                (_to_char_reference(character), character)
                for character in reversed(self._escapable)
            ],
        )

    def render(self, role: Column, text: Column) -> Column:
        """Render a single turn from already escaped fields."""
        return F.concat(
            F.lit(self.open), role, F.lit(self.separator), text, F.lit(self.close)
        )

    def _parse_turn(self, unclosed_turn: Column) -> Column:
        def parse_fields(fields: Column) -> Column:
            role, text = F.get(fields, 1), F.get(fields, 2)
            well_formed = self.render(role, text) == F.concat(
                unclosed_turn, F.lit(self.close)
            )
            return F.when(
                well_formed,
                F.struct(
                    self.unescape(role).alias("role"), self.unescape(text).alias("text")
                ),
            )

        return bind_once(
            F.split(
                unclosed_turn, f"{re.escape(self.open)}|{re.escape(self.separator)}"
            ),
            parse_fields,
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns (`role`, `text`), or null if it is malformed."""

        def parse_turns(parts: Column) -> Column:
            turns = F.transform(F.slice(parts, 1, F.size(parts) - 1), self._parse_turn)
            is_closed = F.element_at(parts, -1) == ""
            return bind_once(
                turns,
                lambda parsed: F.when(
                    is_closed & F.forall(parsed, F.isnotnull), parsed
                ),
            )

        return bind_once(F.split(formatted, re.escape(self.close)), parse_turns)


def render_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each row (`conv_id`, `turn`, `role`, `text`) with the minimal escaping that round-trips.

    Returns `conv_id`, `turn`, `role`, and the rendered turn split into `head`, `body` (the escaped text) and `tail`.
    A null role or text is treated as empty. Rows are not grouped, so conversations can be arbitrarily large.
    """
    role = null_to_empty("role")
    text = null_to_empty("text")
    expected = F.array(F.struct(role.alias("role"), text.alias("text")))

    def try_escape(escape_fn: Callable[[Column], Column]) -> Column:
        return bind_once(
            F.array(escape_fn(role), escape_fn(text)),
            lambda fields: F.when(
                template.parse(template.render(fields[0], fields[1])) == expected,
                fields,
            ),
        )

    fields = F.coalesce(
        try_escape(lambda field: field),
        try_escape(template.escape_markers),
        try_escape(template.escape_fully),
        F.raise_error(
            "The markers of this chat template overlap, so its text cannot be read back."
        ),
    )
    return turns.select(
        "conv_id", "turn", role.alias("role"), fields.alias("fields")
    ).select(
        "conv_id",
        "turn",
        "role",
        F.concat(
            F.lit(template.open), F.col("fields")[0], F.lit(template.separator)
        ).alias("head"),
        F.col("fields")[1].alias("body"),
        F.lit(template.close).alias("tail"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Build one training example per `conv_id`, with its `formatted` text and `loss_spans`.

    Each span covers the text of one turn whose role is in `trained_roles`. It has a zero-based `start` and `length`
    in code points, and `byte_start` and `byte_length` in UTF-8 bytes. Turns are ordered by `turn` (nulls last), then
    by role and text. Duplicate rows are kept as separate turns, a null role or text is treated as empty, and rows
    with a null `conv_id` form one conversation. Extra columns are ignored, and empty input produces empty output.

    Each example is a single string and must fit in task memory; use `render_turns` for larger conversations.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", template.unescape(F.col("body"))
    )
    rendered = F.concat("head", "body", "tail")

    def body_offset(length_fn: Callable[[Column], Column]) -> Column:
        turn_end = F.sum(length_fn(rendered)).over(
            turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return turn_end - length_fn(F.concat("body", "tail"))

    span = F.struct(
        body_offset(F.length).alias("start"),
        F.length("body").alias("length"),
        body_offset(F.octet_length).alias("byte_start"),
        F.octet_length("body").alias("byte_length"),
    )
    turns_with_spans = render_turns(turns, template).select(
        "conv_id",
        span.alias("span"),
        rendered.alias("rendered"),
        F.col("role").isin(*trained_roles).alias("trained"),
    )
    return turns_with_spans.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("span", "rendered")))["rendered"], ""
        ).alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("trained"), F.col("span")))).alias(
            "loss_spans"
        ),
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract the training target: the unescaped, concatenated text of all loss spans."""

    def extract_spans(encoded: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: template.unescape(
                F.substring(encoded, span["byte_start"] + 1, span["byte_length"]).cast(
                    "string"
                )
            ),
        )

    return F.array_join(bind_once(formatted.cast("binary"), extract_spans), "")
