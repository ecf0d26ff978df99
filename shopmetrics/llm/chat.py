"""Format conversations as training text that is guaranteed to parse back into the same turns.

The grammar is ``(role_start role role_end text turn_end)*``, where a role or text contains no control string.
Each turn is rendered, parsed and compared with its source; if this round trip fails, the escape level is raised
until it succeeds. Rendering, parsing and escaping are all Spark expressions.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.llm.tables import text_or_empty
from shopmetrics.operators.ordering import with_running_totals

# Escapes are numeric character references such as ``&#91;``, so these characters cannot be part of a marker.
_ESCAPE_ALPHABET = "&#0123456789;"
VERBATIM, CONTROL_STRINGS, EVERYTHING = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers, plus additional ``reserved`` strings that must never appear unescaped in content."""

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>",)

    def __post_init__(self) -> None:
        if not all(self.controls) or set("".join(self.controls)) & set(
            _ESCAPE_ALPHABET
        ):
            raise ValueError(
                f"Control strings must not be empty or hold any of {_ESCAPE_ALPHABET}"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.role_start, self.role_end, self.turn_end, *self.reserved

    @property
    def _initials(self) -> list[str]:
        return sorted({control[0] for control in self.controls})

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn from an already escaped role and text."""
        return F.concat(
            F.lit(self.role_start),
            role,
            F.lit(self.role_end),
            text,
            F.lit(self.turn_end),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse text into an array of unescaped ``role`` and ``text`` structs, stopping at the first syntax error.

        Possessive quantifiers prevent backtracking, so parsing is unambiguous and takes linear time.
        """
        content_pattern = f"((?:[^{_escape_regex(self._initials)}]++|(?!{_regex_alternation(self.controls)}).)*+)"
        markers = map(_escape_regex, (self.role_start, self.role_end, self.turn_end))
        turn_pattern = F.lit(r"(?s)\G" + content_pattern.join(markers))
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def escape(self, content: Column, level: int) -> Column:
        """Escape nothing, the first character of each control string, or all special characters, per ``level``."""
        if level == CONTROL_STRINGS:
            for first_char in self._initials:
                control_start = f"(?={_regex_alternation(self.controls)}){_escape_regex(first_char)}"
                content = F.regexp_replace(
                    content, control_start, _to_char_reference(first_char)
                )
        elif level == EVERYTHING:
            for character in ("&", *self._initials):
                content = F.replace(
                    content, F.lit(character), F.lit(_to_char_reference(character))
                )
        return content

    def unescape(self, content: Column) -> Column:
        """Reverse :meth:`escape`, regardless of the escape level used."""
        for character in (*self._initials, "&"):
            content = F.replace(
                content, F.lit(_to_char_reference(character)), F.lit(character)
            )
        return content


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return each turn with ``safe_role`` and ``safe_text`` at the lowest escape ``level`` that round-trips."""
    source = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )

    def try_escape(level: int) -> Column:
        role = template.escape(F.col("role"), level)
        text = template.escape(F.col("text"), level)
        round_trips = template.parse(template.render(role, text)) == F.array(
            F.struct("role", "text")
        )
        return F.when(
            round_trips,
            F.struct(
                role.alias("safe_role"),
                text.alias("safe_text"),
                F.lit(level).alias("level"),
            ),
        )

    escaped_turn = F.coalesce(
        *map(try_escape, (VERBATIM, CONTROL_STRINGS, EVERYTHING)),
        _ambiguous_template_error(),
    )
    return source.select("*", F.inline(F.array(escaped_turn)))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Build one training text per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``formatted``, ``loss_mask`` and the number of ``escaped_turns``. The mask lists the
    text spans of ``trained_role``, excluding markers, as ``start`` and ``end`` in code points and as
    ``byte_start`` and ``byte_end`` in UTF-8 bytes; ends are exclusive. Each full text is validated by parsing it
    again, and the job fails if the result differs from the source turns.

    A null role or text is treated as empty. Null turn numbers sort last, ties are ordered by role and text, and
    duplicate rows become repeated turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input gives empty output. Turns are escaped before the shuffle; each conversation is
    aggregated into one value, so it must fit in one task. :func:`format_segments` has no such limit.
    """
    return _concat_turns(
        format_turns(turns, template), ["conv_id"], template, trained_role
    )


def format_segments(
    turns: DataFrame,
    segment_chars: int,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Like :func:`format_conversations`, but split at turn boundaries into rows of about ``segment_chars``.

    A turn belongs to the ``segment`` in which it starts, so a row exceeds that size by at most one turn, and a very
    long turn leaves a gap in the numbering. Mask offsets are relative to their row. Concatenating the segments in
    order gives the full text. Each task processes only a range of turns, so a conversation may be of any size.
    """
    if segment_chars < 1:
        raise ValueError(
            f"A segment must hold at least one character, got {segment_chars}."
        )
    # The source partition id breaks ties, so a heavily duplicated turn can span several range partitions.
    escaped = format_turns(turns, template).withColumn("origin", F.spark_partition_id())
    turn_length = F.length(template.render(F.col("safe_role"), F.col("safe_text")))
    with_offsets = with_running_totals(
        escaped, [*_turn_order(), "origin"], {"chars": turn_length}, by=["conv_id"]
    )
    segmented = with_offsets.withColumn(
        "segment", F.floor(F.col("chars_before") / segment_chars)
    )
    return _concat_turns(segmented, ["conv_id", "segment"], template, trained_role)


def masked_text(
    formatted: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract the spans covered by a loss mask, unescape them and concatenate them without a separator."""

    def concat_spans(utf8: Column) -> Column:
        def extract_span(span: Column) -> Column:
            raw = utf8.substr(
                (span["byte_start"] + 1).cast("int"),
                (span["byte_end"] - span["byte_start"]).cast("int"),
            )
            return template.unescape(raw.cast("string"))

        return F.array_join(F.transform(loss_mask, extract_span), "")

    # Slicing bytes avoids scanning from the start. The one-element array ensures the text is encoded only once.
    return F.transform(F.array(formatted.cast("binary")), concat_spans)[0]


def _concat_turns(
    escaped: DataFrame, keys: Sequence[str], template: ChatTemplate, trained_role: str
) -> DataFrame:
    """Concatenate each group's escaped turns, validate the round trip and build the loss mask."""
    role = F.col("safe_role")
    text = F.col("safe_text")
    rendered = template.render(role, text)
    turn_window = Window.partitionBy(*keys).orderBy(*_turn_order())
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = escaped.withColumns(
        {
            "place": F.row_number().over(turn_window),
            "end": F.sum(F.length(rendered)).over(cumulative_window)
            - len(template.turn_end),
            "byte_end": F.sum(F.octet_length(rendered)).over(cumulative_window)
            - len(template.turn_end.encode()),
        }
    )
    span = F.struct(
        (F.col("end") - F.length(text)).alias("start"),
        "end",
        (F.col("byte_end") - F.octet_length(text)).alias("byte_start"),
        "byte_end",
    )
    turn_struct = F.struct(
        "place", rendered.alias("rendered"), F.struct("role", "text").alias("source")
    )
    aggregated = with_offsets.groupBy(*keys).agg(
        F.sort_array(F.collect_list(turn_struct)).alias("pieces"),
        F.sort_array(F.collect_list(F.when(F.col("role") == trained_role, span))).alias(
            "loss_mask"
        ),
        F.count_if(F.col("level") != VERBATIM).alias("escaped_turns"),
    )
    formatted = F.array_join("pieces.rendered", "")
    validated = F.when(
        template.parse(formatted) == F.col("pieces.source"), formatted
    ).otherwise(_ambiguous_template_error())
    return aggregated.select(
        *keys, validated.alias("formatted"), "loss_mask", "escaped_turns"
    )


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("text")]


def _ambiguous_template_error() -> Column:
    return F.raise_error(
        F.format_string(
            "The template cannot render conversation %s reversibly.", "conv_id"
        )
    )


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _escape_regex(characters: Iterable[str]) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in characters)


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(_escape_regex, strings))
