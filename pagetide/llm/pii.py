"""Detection and redaction of personally identifiable information (PII) and credentials.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context words raise or
lower their scores. Every pattern runs in time linear in the text length, even on long runs of digits or letters.
"""

from __future__ import annotations

import ipaddress
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.frames import temp_column_name, with_arrow_columns

MIN_SCORE = 0.5

_CONTEXT_CHARS = 48
_CONTEXT_SCORE_ADJUSTMENT = 0.3
_CONTEXT_WORD_PATTERN = regex.compile(r"\p{L}+")
_NON_DIGIT_PATTERN = regex.compile(r"[^0-9]+")
_PHONE_DIGITS = range(9, 16)
_MAX_PHONE_CHARS = 48

# Context words suggesting that a nearby number is a non-personal identifier.
_NON_PII_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)


def passes_luhn(digits: str) -> bool:
    """Validate a card's Luhn checksum: with every second digit from the right doubled, the digits sum to 0 mod 10."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def passes_mod_97(iban: str) -> bool:
    """Validate an IBAN checksum: with the first four characters moved to the end, the numeric value is 1 mod 97."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _full_match_validator(is_valid: Callable[[str], bool]) -> Callable[[str], int]:
    return lambda match: len(match) if is_valid(match) else 0


def _extract_digits(match: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", match)


def _is_ipv4(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return False
    return sum(map(bool, match.split(":"))) >= 3


def _is_card(match: str) -> bool:
    return 13 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)


def _is_routing_number(match: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(match, (3, 7, 1) * 3)) % 10
        == 0
    )


def _is_social_security_number(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_like_secret(match: str) -> bool:
    return len(set(match)) >= 5 and not match.isalpha()


def _leading_phone_length(match: str) -> int:
    """For a match with too many digits, return the length of its longest space-delimited phone number prefix, or 0."""
    if len(_extract_digits(match)) not in _PHONE_DIGITS:
        while match := match[:_MAX_PHONE_CHARS].rpartition(" ")[0].rstrip(" ().-"):
            if len(_extract_digits(match)) in _PHONE_DIGITS:
                return len(match)
    return 0


def _iban_length(match: str) -> int:
    """Return the length of the longest valid IBAN prefix, or 0.

    An uppercase word or a number after a space-separated IBAN looks like another group, so shorter prefixes are tried.
    """
    while len(iban := match.replace(" ", "")) >= 15:
        if len(iban) <= 34 and passes_mod_97(iban):
            return len(match)
        match = match.rpartition(" ")[0]
    return 0


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one ``kind`` of sensitive data.

    Texts are prefiltered with ``hint``, a cheap RE2 pattern, and ``pattern`` then finds leftmost, non-overlapping
    matches. ``confirm`` returns the length of a match's valid prefix, or 0 to reject it. ``score`` is boosted if a
    context word from ``cues`` appears nearby. If ``certain`` is set, matches are reported regardless of score.

    ``backs_up`` makes this a fallback for an earlier kind, recovering values that were missed because the earlier match
    extended into an adjacent number. Fallback matches may overlap, and those contained in a span of the earlier kind
    are skipped.
    """

    kind: str
    hint: str
    pattern: str
    score: float
    cues: str
    confirm: Callable[[str], int] = len
    certain: bool = False
    backs_up: str | None = None

    def scan(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Yield ``(start, end, score)`` for each validated span."""
        for match in regex.finditer(self.pattern, text, overlapped=bool(self.backs_up)):
            if length := self.confirm(match[0]):
                start, end = match.start(), match.start() + length
                context = f"{text[max(start - _CONTEXT_CHARS, 0) : start]} {text[end : end + _CONTEXT_CHARS]}"
                words = set(_CONTEXT_WORD_PATTERN.findall(context.lower()))
                evidence = bool(words.intersection(self.cues.split())) - bool(
                    words & _NON_PII_CONTEXT_WORDS
                )
                yield start, end, round(
                    min(
                        max(self.score + _CONTEXT_SCORE_ADJUSTMENT * evidence, 0.0), 1.0
                    ),
                    6,
                )


_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
_CARD_HINT = r"[0-9](?:[ -]?[0-9]){12}"
_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit kreditkarte mastercard payment tarjeta visa"
)
_PHONE_CONTEXT_WORDS = "call cell fax mobile phone tel telefon teléfono téléphone"
_IP_CONTEXT_WORDS = "address client host ip ipv server"

RECOGNIZERS = (
    # The local part can only start at the end of the previous match or at the start of a run of local-part characters.
    Recognizer(
        kind="email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        score=0.85,
        cues="contact correo courriel email mail mailto write",
        certain=True,
    ),
    Recognizer(
        kind="ip",
        hint=r"\.[0-9]+\.[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.6,
        cues=_IP_CONTEXT_WORDS,
        confirm=_full_match_validator(_is_ipv4),
        certain=True,
    ),
    Recognizer(
        kind="card",
        hint=_CARD_HINT,
        pattern=r"[0-9](?:[ -]?[0-9]++)++",
        score=0.7,
        cues=_CARD_CONTEXT_WORDS,
        confirm=_full_match_validator(_is_card),
        certain=True,
    ),
    Recognizer(
        kind="phone",
        hint=r"\+[0-9]",
        pattern=_PHONE_PATTERN,
        score=0.65,
        cues=_PHONE_CONTEXT_WORDS,
        confirm=_full_match_validator(
            lambda match: len(_extract_digits(match)) in _PHONE_DIGITS
        ),
        certain=True,
    ),
    # One in ten numbers passes the Luhn check, so embedded cards also need a valid issuer prefix and digit grouping.
    Recognizer(
        kind="embedded_card",
        hint=_CARD_HINT,
        pattern=r"(?<![0-9])(?=2[2-7]|[3-6])[0-9]{4}"
        r"(?:[0-9]{9,15}|([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5}))(?![0-9])",
        score=0.55,
        cues=_CARD_CONTEXT_WORDS,
        confirm=_full_match_validator(_is_card),
        backs_up="card",
    ),
    Recognizer(
        kind="embedded_phone",
        hint=r"\+[0-9]",
        pattern=_PHONE_PATTERN,
        score=0.55,
        cues=_PHONE_CONTEXT_WORDS,
        confirm=_leading_phone_length,
        backs_up="phone",
    ),
    Recognizer(
        kind="iban",
        hint=r"[A-Z]{2}[0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        score=0.8,
        cues="account bank compte cuenta iban konto transfer",
        confirm=_iban_length,
    ),
    Recognizer(
        kind="routing_number",
        hint=r"[0-9]{9}",
        pattern=r"\b[0-9]{9}\b",
        score=0.3,
        cues="aba bank routing",
        confirm=_full_match_validator(_is_routing_number),
    ),
    Recognizer(
        kind="ssn",
        hint=r"-[0-9]{2}-[0-9]{4}",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.5,
        cues="security social ssn taxpayer",
        confirm=_full_match_validator(_is_social_security_number),
    ),
    Recognizer(
        kind="local_phone",
        hint=r"[ .-][0-9]{3}[ .-][0-9]{4}",
        pattern=r"(?<![\w(+.-]|[0-9] )(?:\([2-9][0-9]{2}\)|[2-9][0-9]{2})[ .-][0-9]{3}[ .-][0-9]{4}\b",
        score=0.4,
        cues=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="ipv6",
        hint=r":[0-9A-Fa-f]*:",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        score=0.6,
        cues=_IP_CONTEXT_WORDS,
        confirm=_full_match_validator(_is_ipv6),
    ),
    Recognizer(
        kind="access_key",
        hint=r"A[KS]IA",
        pattern=r"\bA[KS]IA[A-Z0-9]{16}\b",
        score=0.85,
        cues="access credentials key",
    ),
    Recognizer(
        kind="secret",
        hint=r"[=:]",
        pattern=r"""(?i)(?:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?\K[^\s"',;]{8,}""",
        score=0.5,
        cues="key passwd password secret token",
        confirm=_full_match_validator(_looks_like_secret),
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``, an array of ``(kind, start, end, score)`` ordered by recognizer and then by start offset.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans of different kinds may overlap. Null
    and empty texts get an empty array, and long texts are scanned in full. Every row gets a result, including
    duplicates. An existing ``spans`` column is overwritten; other columns are preserved.
    """
    schema = "spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT, score: DOUBLE>>"
    return with_arrow_columns(
        docs, lambda texts: [_find_pii_spans(recognizers, min_score, texts)], schema
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, and update ``n_chars`` if present.

    Overlapping spans are merged into one placeholder named after the leftmost span, or the longest on a tie. All other
    characters and null texts are unchanged.
    """
    redacted_col = temp_column_name()
    redacted_df = with_arrow_columns(
        docs, partial(_redact, recognizers, min_score), f"{redacted_col} STRING"
    )
    if "n_chars" in docs.columns:
        redacted_df = redacted_df.withColumn(
            "n_chars", F.coalesce(F.length(redacted_col), "n_chars")
        )
    return redacted_df.withColumn("text", F.coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def _find_pii_spans(
    recognizers: Sequence[Recognizer], min_score: float, texts: pa.Array
) -> list[list[tuple]]:
    spans = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        matches_hint = pc.match_substring_regex(texts, recognizer.hint).to_numpy(
            zero_copy_only=False
        )
        for index in np.flatnonzero(matches_hint).tolist():
            primary_spans = [
                (start, end)
                for kind, start, end, _ in spans[index]
                if kind == recognizer.backs_up
            ]
            for start, end, score in recognizer.scan(texts[index].as_py()):
                if (recognizer.certain or score >= min_score) and not _is_within_span(
                    primary_spans, start, end
                ):
                    spans[index].append((recognizer.kind, start, end, score))
    return spans


def _is_within_span(sorted_spans: list[tuple[int, int]], start: int, end: int) -> bool:
    next_index = bisect_left(sorted_spans, (start + 1,))
    return next_index > 0 and end <= sorted_spans[next_index - 1][1]


def _redact(
    recognizers: Sequence[Recognizer], min_score: float, texts: pa.Array
) -> list[list[str | None]]:
    spans_per_text = _find_pii_spans(recognizers, min_score, texts)
    return [
        [
            _redact_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, spans_per_text)
        ]
    ]


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
