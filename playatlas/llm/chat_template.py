"""Declarative chat templates that define turn order, turn delimiters and loss masking."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

from playatlas.llm.markers import require_unambiguous

ROLE_PLACEHOLDER = "{role}"


@dataclass(frozen=True)
class TurnOrder:
    """A finite-state machine over roles. After the first turn, the state is the role of the previous turn.

    A turn with no valid transition is out of order. Validation resumes from that turn's role, so errors don't
    cascade, and any range of turns can be validated given only the preceding turn.
    """

    first: Sequence[str]
    transitions: Mapping[str, Sequence[str]]
    accepting: Sequence[str]

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether ``role`` is a valid transition from ``state``, which is null for the first turn."""
        allowed = when(state.isNull(), role.isin(*self.first))
        for previous_role, next_roles in self.transitions.items():
            allowed = allowed.when(state == previous_role, role.isin(*next_roles))
        return allowed.otherwise(False)


@dataclass(frozen=True)
class RoleStyle:
    """A role's opening and closing delimiters, and whether the loss includes its text and closing delimiter."""

    opening: str
    closing: str
    text_loss: bool = False
    closing_loss: bool = False

    @property
    def pattern(self) -> str:
        """Regex for one turn, capturing the role (empty if the opening has no placeholder) and the text."""
        prefix, placeholder, suffix = map(
            re.escape, self.opening.partition(ROLE_PLACEHOLDER)
        )
        return f"{prefix}({'.*?' if placeholder else ''}){suffix}(.*?){re.escape(self.closing)}"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Per-role styles, a fallback style (``other``) whose opening includes the role name, and the turn order.

    Any of the ``controls`` in a text is escaped by inserting a backslash after its first character: ``</s>`` becomes
    ``<\/s>``. Already escaped sequences get another backslash, so escaping is reversible. Other text is unchanged.
    """

    controls: Sequence[str]
    styles: Mapping[str, RoleStyle]
    other: RoleStyle
    order: TurnOrder

    def __post_init__(self) -> None:
        require_unambiguous(self.controls)
        if any(
            len(control) < 2 or re.search(r"[\s\\]", control)
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, none of them white space or a backslash"
            )
        styles = [*self.styles.values(), self.other]
        delimiters = [
            delim
            for style in styles
            for delim in (*style.opening.split(ROLE_PLACEHOLDER), style.closing)
        ]
        openings = {
            style.opening.partition(ROLE_PLACEHOLDER)[0].strip() for style in styles
        }
        if any(delim.strip() not in self.controls for delim in delimiters):
            raise ValueError(
                "every opening and closing must be a control string, with or without white space"
            )
        if len(openings) < len(styles) or ROLE_PLACEHOLDER not in self.other.opening:
            raise ValueError(
                f"every style needs an opening of its own, and that of other roles must hold {ROLE_PLACEHOLDER}"
            )

    def _after_first_character(self, pattern: str) -> str:
        parts = (
            (re.escape(control[0]), re.escape(control[1:])) for control in self.controls
        )
        return "|".join(rf"(?<={first}){pattern}(?=\\*{rest})" for first, rest in parts)

    def _replaced(self, text: Column, pattern: str, replacement: str) -> Column:
        """Replace matches, skipping the regex in the common case that no control string's first character occurs."""
        first_chars = lit(sorted({control[0] for control in self.controls}))
        may_match = exists(first_chars, lambda char: text.contains(char))
        return when(may_match, regexp_replace(text, pattern, replacement)).otherwise(
            text
        )

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        return self._replaced(text, self._after_first_character(""), r"\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return self._replaced(text, self._after_first_character(r"\\"), "")

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of ``(text, loss)``: opening delimiter, escaped text and closing delimiter."""

        def render_turn(style: RoleStyle) -> Column:
            prefix, placeholder, suffix = style.opening.partition(ROLE_PLACEHOLDER)
            opening = (
                concat(lit(prefix), self.escape(role), lit(suffix))
                if placeholder
                else lit(prefix)
            )
            parts = (
                (opening, False),
                (self.escape(text), style.text_loss),
                (lit(style.closing), style.closing_loss),
            )
            return array(
                *(
                    struct(part.alias("text"), lit(loss).alias("loss"))
                    for part, loss in parts
                )
            )

        role_cases = (
            when(role == name, render_turn(style))
            for name, style in self.styles.items()
        )
        return coalesce(*role_cases, render_turn(self.other))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into ``(role, text)`` turns using only its delimiters."""

        def parse_turn(turn: Column, role_name: str | None, style: RoleStyle) -> Column:
            role, text = (
                regexp_extract(turn, rf"(?s)\A{style.pattern}\z", group)
                for group in (1, 2)
            )
            parsed = struct(
                (role if role_name is None else lit(role_name)).alias("role"),
                text.alias("text"),
            )
            return when(
                turn.startswith(style.opening.partition(ROLE_PLACEHOLDER)[0]), parsed
            )

        styles = [*self.styles.items(), (None, self.other)]
        matches = regexp_extract_all(
            formatted, lit("(?s)" + "|".join(style.pattern for _, style in styles)), 0
        )
        turns = transform(
            matches,
            lambda turn: coalesce(*(parse_turn(turn, *style) for style in styles)),
        )
        return transform(
            turns,
            lambda turn: struct(
                *(self.unescape(turn[f]).alias(f) for f in ("role", "text"))
            ),
        )


ALTERNATING_TURN_ORDER = TurnOrder(
    first=("system", "user"),
    transitions={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    accepting=("assistant",),
)

INSTRUCT_TEMPLATE = ChatTemplate(
    controls=(
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "[ROLE]",
        "[/ROLE]",
        "[END]",
        "<s>",
        "</s>",
    ),
    styles={
        "system": RoleStyle("[SYS] ", " [/SYS]\n"),
        "user": RoleStyle("[INST] ", " [/INST]\n"),
        "assistant": RoleStyle("<s>", "</s>\n", text_loss=True),
    },
    other=RoleStyle("[ROLE]{role}[/ROLE] ", " [END]\n"),
    order=ALTERNATING_TURN_ORDER,
)
