"""Regex matching for PII: base spans, which are always reported, and broader candidate spans.

All patterns run in linear time on any input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "secret", "address", "name")

# Access key prefixes of some widely used services.
ACCESS_KEY_PREFIXES = ("AKIA", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind prevents a failed match from being retried at every later digit in the same run.
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_RUN_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CAPITALISED_WORD_PATTERN = "[A-ZÀ-Þ][a-zß-ÿ]{1,24}"
# A secret is either an assigned value or a long standalone token with an access key prefix and a digit.
_ASSIGNMENT_PATTERN = r"""[=:] ?["']?"""
_BARE_KEY_PATTERN = (
    rf"\b(?=(?:{'|'.join(ACCESS_KEY_PREFIXES)})[\w-]{{16}})(?=[\w-]{{0,64}}[0-9])"
)
# High-recall patterns by kind. If a pattern has a capture group, that group defines the span.
_CANDIDATE_PATTERNS = {
    "email": r"\b[\w.+-]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,63}+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}+)+",
    "ip": r"\b[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b",
    "phone": r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}\b",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "national_id": r"\b[0-9]{3}-?[0-9]{2}-?[0-9]{4}\b",
    "secret": rf"(?:{_ASSIGNMENT_PATTERN}|{_BARE_KEY_PATTERN})([\w!@#$%^&*+][\w!@#$%^&*+/-]{{5,}}+)",
    "address": rf"\b[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}\b",
    "name": rf"\b(?=({_CAPITALISED_WORD_PATTERN} {_CAPITALISED_WORD_PATTERN})\b)",
}
# Each candidate pattern runs only on lines that match its much cheaper prefilter.
_PREFILTER_PATTERNS = {
    "email": r"at[\])]",
    "ip": r":[0-9A-Fa-f]",
    "phone": r"[0-9][0-9]",
    "iban": r"[0-9][0-9]",
    "national_id": r"[0-9][0-9]",
    "secret": "|".join(("=", ":", *ACCESS_KEY_PREFIXES)),
    "address": r"[0-9] [A-ZÀ-Þ]",
    "name": rf"{_CAPITALISED_WORD_PATTERN} [A-ZÀ-Þ]",
}
_CANDIDATE_MATCHERS = [
    (kind, re.compile(_PREFILTER_PATTERNS[kind]), re.compile(pattern))
    for kind, pattern in _CANDIDATE_PATTERNS.items()
]


class Span(NamedTuple):
    """A text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    is_base: bool


def find_spans(text: str) -> list[Span]:
    """Return the base spans and the candidates that do not overlap them, sorted by kind and then start.

    Base spans are the leftmost non-overlapping matches of each base pattern that pass validation. A long number
    that fails validation is not rescanned for shorter matches, but becomes a candidate itself.
    """
    spans = [
        *_find_email_spans(text),
        *_find_numeric_spans(text),
        *_find_candidate_spans(text),
    ]
    base_mask = bytearray(len(text))
    for span in spans:
        if span.is_base:
            base_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    filtered_spans = [
        span
        for span in spans
        if span.is_base or base_mask.find(1, span.start, span.end) < 0
    ]
    return sorted(
        filtered_spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in ``value``."""
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by payment cards."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _find_email_spans(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from each ``@``; a left-to-right search is quadratic on long words."""
    last_email_end = last_match_start = 0
    for match in _AT_DOMAIN_RE.finditer(text):
        min_start = max(last_email_end, last_match_start)
        last_match_start = match.start()
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < match.start():
            last_email_end = match.end()
            yield Span("email", start, match.end(), True)


def _find_numeric_spans(text: str) -> Iterator[Span]:
    for match in _IP_RE.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield Span("ip", *match.span(), True)
    for match in _DIGIT_RUN_RE.finditer(text):
        if 13 <= len(digits := extract_digits(match[0])) <= 19:
            yield Span("card", *match.span(), len(digits) >= 16 and passes_luhn(digits))
    for match in _INTERNATIONAL_PHONE_RE.finditer(text):
        if 8 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span(), True)


def _find_candidate_spans(text: str) -> Iterator[Span]:
    for kind, prefilter, pattern in _CANDIDATE_MATCHERS:
        line_end = 0
        while hit := prefilter.search(text, line_end):
            line_start = text.rfind("\n", 0, hit.start()) + 1
            line_end = text.find("\n", hit.end()) + 1 or len(text)
            for match in pattern.finditer(text, line_start, line_end):
                yield Span(kind, *match.span(pattern.groups), False)
