"""Noisy labelers that vote on candidate spans, and feature extraction for the span classifier."""

import re
from collections.abc import Callable
from typing import NamedTuple

from shopmetrics.llm.pii_patterns import (
    ACCESS_KEY_PREFIXES,
    KINDS,
    Span,
    extract_digits,
    passes_luhn,
)

YES, ABSTAIN, NO = 1, 0, -1
_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 3


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Strict formats by PII kind, followed by non-PII formats: dates, year ranges, times and amounts.
_STRICT_FORMATS = {
    "email": re.compile(r".*[.\]) ][A-Za-z]{2,}"),
    "ip": re.compile(
        r"[0-9]{1,3}(\.[0-9]{1,3}){3}|(\w{1,4}:){7}\w{1,4}|[\w:]+::[\w:]+"
    ),
    "card": re.compile(
        r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5}"
    ),
    "phone": re.compile(
        r"\+.*|(\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[0-9]([ .][0-9]{2}){4}"
    ),
    "national_id": re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    "secret": re.compile(r"(?=.*[0-9])(?=.*[A-Za-z]).{16,}"),
}
_NON_PII_FORMATS = re.compile(
    r"(19|20)[0-9]{2}([ ./-][0-9]{2,4}){1,3}|[0-9]{2}[./-][0-9]{2}[./-](19|20)[0-9]{2}"
    r"|[0-9]{1,2}(:[0-9]{2}){2}|[0-9]+\.[0-9]+"
)

# Gazetteers: common given names, street types, top-level domains, and card issuer and access key prefixes.
_GIVEN_NAMES = _word_set(
    "ahmed alice ana andrea andreas anna antonio barbara bob carlos carmen charles claire daniel david elena "
    "elizabeth emily emma fatima françois hans isabel isabelle jacques james jane javier jean jennifer john josé "
    "joseph juan julia jürgen karen klaus laura linda lucía luis manuel maria maría marie mark mary michael michel "
    "mohammed monika nathalie olivia patricia paul peter petra pierre priya richard robert sabine sarah sophie "
    "stefan susan thomas ursula wei william wolfgang"
)
_STREET_TYPES = _word_set(
    "avenida avenue boulevard calle court drive lane place road rue square street terrace way"
)
_TOP_LEVEL_DOMAINS = _word_set("ca ch com de edu es eu fr gov io it net nl org uk us")
_KNOWN_PREFIXES = {
    "card": ("34", "36", "37", "4", "51", "52", "53", "54", "55", "6011", "65"),
    "secret": ACCESS_KEY_PREFIXES,
}
# Words that indicate a placeholder, or a capitalised phrase that is not a person's name.
_NON_PII_WORDS = _word_set(
    "changeme false none null placeholder redacted required your_password xxxxxx "
    "all bank city college company corporation county foundation hospital hotel inc institute license limited "
    "ltd museum new public reserved rights saint san school software the university"
)

# Keywords that typically precede each PII kind, followed by those that precede non-PII numbers.
_CONTEXT_KEYWORDS = {
    "email": _word_set("contact correo courriel email mail write"),
    "ip": _word_set("address client host ip ipv6 server"),
    "card": _word_set("amex card carte kreditkarte mastercard tarjeta visa"),
    "phone": _word_set(
        "call cell fax mobile móvil phone tel telefon telephone teléfono téléphone"
    ),
    "iban": _word_set("account compte cuenta iban konto transfer"),
    "national_id": _word_set("security ssn taxpayer"),
    "secret": _word_set(
        "apikey contraseña key passe passwd password passwort pwd secret token"
    ),
    "address": _word_set("address adresse deliver dirección lives resides ship"),
    "name": _word_set(
        "dear dr frau herr madame monsieur mr mrs ms name prof señor señora signed"
    ),
}
_NON_PII_CONTEXT_KEYWORDS = _word_set(
    "build checksum commit copyright invoice isbn md5 order page serial sha1 sha256 sku version"
)


class Mention(NamedTuple):
    """Labeler input: a span's kind, value, lowercased words and surrounding context."""

    kind: str
    value: str
    words: list[str]
    words_before: list[str]
    before: str
    after: str

    @classmethod
    def of(cls, text: str, span: Span) -> "Mention":
        value = text[span.start : span.end]
        before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
        words_before = re.findall(r"[^\W_]+", before.lower())[-_CONTEXT_WORDS:]
        words = re.findall(r"\w+", value.lower()) or [""]
        return cls(
            span.kind,
            value,
            words,
            words_before,
            before,
            text[span.end : span.end + _CONTEXT_CHARS],
        )

    @property
    def is_assigned(self) -> bool:
        return self.before.rstrip(" \"'").endswith((":", "="))


def written_form(mention: Mention) -> int:
    """Regex labeler: vote YES if the value matches its kind's strict format, or NO for a date, time or amount."""
    if mention.kind in _STRICT_FORMATS and _STRICT_FORMATS[mention.kind].fullmatch(
        mention.value
    ):
        return YES
    return NO if _NON_PII_FORMATS.fullmatch(mention.value) else ABSTAIN


def validity(mention: Mention) -> int:
    """Validation labeler: vote YES for a valid checksum, or NO for a failed checksum or an invalid value."""
    digits = extract_digits(mention.value)
    match mention.kind:
        case "card":
            return YES if passes_luhn(digits) else NO
        case "iban":
            iban = mention.value.replace(" ", "")
            return (
                YES
                if int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
                else NO
            )
        case "phone":
            return ABSTAIN if 7 <= len(digits) <= 15 else NO
        case "national_id":
            return NO if re.match("000|666|9|...00|.....0000", digits) else ABSTAIN
        case "secret":
            return NO if re.fullmatch(r"[^\W0-9]+", mention.value) else ABSTAIN
    return ABSTAIN


def known_value(mention: Mention) -> int:
    """Gazetteer labeler: check for a known given name, street type, top-level domain or prefix."""
    match mention.kind:
        case "name":
            is_known = mention.words[0] in _GIVEN_NAMES
        case "address":
            return YES if _STREET_TYPES.intersection(mention.words) else NO
        case "email":
            is_known = mention.words[-1] in _TOP_LEVEL_DOMAINS
        case _:
            is_known = mention.value.startswith(_KNOWN_PREFIXES.get(mention.kind, ()))
    return YES if is_known else NO if mention.kind == "card" else ABSTAIN


def harmless_word(mention: Mention) -> int:
    """Gazetteer labeler: vote NO for placeholders and words that indicate an organisation, place or title."""
    has_non_name_word = mention.kind == "name" and (
        _STREET_TYPES | _CONTEXT_KEYWORDS["name"]
    ).intersection(mention.words)
    return (
        NO
        if has_non_name_word or _NON_PII_WORDS.intersection(mention.words)
        else ABSTAIN
    )


def preceding_cue(mention: Mention) -> int:
    """Context labeler: vote by the nearest preceding keyword; without one, vote NO for an assigned secret."""
    for word in reversed(mention.words_before):
        if word in _CONTEXT_KEYWORDS[mention.kind] or word in _NON_PII_CONTEXT_KEYWORDS:
            return NO if word in _NON_PII_CONTEXT_KEYWORDS else YES
    return NO if mention.kind == "secret" and mention.is_assigned else ABSTAIN


def surroundings(mention: Mention) -> int:
    """Context labeler: vote NO if the span is part of a path or an amount, or is followed by a unit."""
    has_unit = re.match(r" ?(?:[%€$£]|(?:EUR|USD|kg|km|ms|[kMG]B)\b)", mention.after)
    return (
        NO
        if has_unit or mention.before.endswith(("/", "#", "$", "€", "£"))
        else ABSTAIN
    )


LABELERS: tuple[Callable[[Mention], int], ...] = (
    written_form,
    validity,
    known_value,
    harmless_word,
    preceding_cue,
    surroundings,
)

# Features beyond the labeler votes. They help the classifier resolve cases where the votes conflict.
_FEATURE_PREDICATES: dict[str, Callable[[Mention], bool]] = {
    "short": lambda mention: len(mention.value) < 9,
    "long": lambda mention: len(mention.value) > 20,
    "has_digit": lambda mention: any(map(str.isdigit, mention.value)),
    "has_capital": lambda mention: mention.value != mention.value.lower(),
    "many_parts": lambda mention: len(mention.words) > 2,
    "repetitive": lambda mention: len(set(mention.value)) < 5,
    "after_colon": lambda mention: mention.is_assigned,
    "starts_sentence": lambda mention: mention.before.rstrip(" ")[-1:] in ".!?\n",
}

FEATURES = (
    *(f"kind={kind}" for kind in KINDS),
    *(f"{labeler.__name__}={vote:+}" for labeler in LABELERS for vote in (YES, NO)),
    "no_support",
    *_FEATURE_PREDICATES,
)


def votes_and_features(text: str, span: Span) -> tuple[list[int], int]:
    """Return each labeler's vote on a span, and the span's :data:`FEATURES` as an integer bitmask."""
    mention = Mention.of(text, span)
    votes = [labeler(mention) for labeler in LABELERS]
    feature_flags = [
        *(kind == span.kind for kind in KINDS),
        *(vote == label for vote in votes for label in (YES, NO)),
        YES not in votes,
        *(predicate(mention) for predicate in _FEATURE_PREDICATES.values()),
    ]
    return votes, sum(flag << bit for bit, flag in enumerate(feature_flags))
