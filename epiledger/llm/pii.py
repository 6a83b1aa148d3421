"""PII detection and masking using anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, plus signs, digits, URL schemes
and keywords. A small parser for each PII kind then expands from its anchor to the boundaries of the
candidate and validates it. Text without anchors is never parsed, and no shuffle is needed.

Card and phone numbers are often adjacent to other digits, such as an expiry date or the next table
cell. The full digit sequence then fails validation and is searched again at its group boundaries.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from epiledger.llm.corpus import text_or_empty

Span = tuple[str, int, int]


class PiiParser(NamedTuple):
    """Rules for parsing one kind of PII around an anchor.

    The parser scans left from the anchor over characters in ``left`` and matches the regex
    ``shape`` there. The candidate is the match, or its ``item`` group if it has one, and is checked
    with ``valid``. If that fails, ``embedded`` finds spans within it, labelled ``embedded_<kind>``.
    """

    kind: str
    anchors: Iterable[str]
    shape: re.Pattern
    left: str = ""
    valid: Callable[[str], bool] = bool
    embedded: Callable[[str], Iterable[tuple[int, int]]] = lambda item: ()


# Card number formats: no separators, four groups of four, or 15 digits grouped 4-6-5.
# Grouped formats require a payment network prefix, or sequences of years would match as cards.
_CARD_PATTERN = re.compile(
    r"\b(?=([0-9]{16,19}"
    r"|[3-6][0-9]{3}([\x20-])[0-9]{4}\2[0-9]{4}\2[0-9]{4}"
    r"|3[47][0-9]{2}([\x20-]?)[0-9]{6}\3[0-9]{5})\b)"
)
_PHONE_DIGIT_COUNTS = range(8, 16)


def _extract_digits(item: str) -> str:
    return re.sub("[^0-9]", "", item)


def _is_ipv4(item: str) -> bool:
    octets = [octet.lstrip("0") for octet in item.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _is_card(item: str) -> bool:
    digits = _extract_digits(item)
    return 16 <= len(digits) <= 19 and _passes_luhn(digits)


def _find_card_spans(run: str) -> Iterator[tuple[int, int]]:
    """Yield spans of whole digit groups that match a card format and pass the Luhn check."""
    end = 0
    for match in _CARD_PATTERN.finditer(run):
        if match.start() >= end and _passes_luhn(_extract_digits(match[1])):
            end = match.end(1)
            yield match.span(1)


def _match_leading_phone(item: str) -> bool:
    return len(_extract_digits(item)) in _PHONE_DIGIT_COUNTS


def _phone_at_start(run: str) -> list[tuple[int, int]]:
    """Find the longest prefix of ``run`` that is a phone number and ends a word or sentence."""
    ends = [
        digit.end()
        for count, digit in zip(
            range(1, _PHONE_DIGIT_COUNTS.stop), re.finditer("[0-9]", run)
        )
        if count in _PHONE_DIGIT_COUNTS and run.startswith((" ", ". "), digit.end())
    ]
    return [(0, end) for end in ends[-1:]]


def _is_ipv6(item: str) -> bool:
    try:
        ipaddress.IPv6Address(item)
    except ValueError:
        return False
    # Shorter matches are common false positives in source code, e.g. "a::b" or the slice "1::2".
    return len(item) >= 7 and bool(_extract_digits(item))


def _is_iban(item: str) -> bool:
    compact = item.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _build_keyword_parser(
    kind: str, keywords: list[str], item: str, validator: Callable[[str], bool] = bool
) -> PiiParser:
    """Build a parser for a value that follows a keyword, as in ``Account no.: 12345678``."""
    anchors = [
        variant
        for keyword in keywords
        for variant in (keyword, keyword.upper(), keyword.title())
    ]
    separator = r"(?i:\x20(?:number|no|is)\b){0,2}[\x20.:#=]{1,4}"
    pattern = rf"\b(?i:{'|'.join(keywords)}){separator}(?P<item>{item})\b"
    return PiiParser(
        kind,
        [*anchors, *map(str.capitalize, keywords)],
        re.compile(pattern),
        valid=validator,
    )


# Spans are returned in this order of kinds, followed by embedded spans in the same order.
PARSERS = (
    PiiParser(
        "email",
        ["@"],
        re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        left=string.ascii_letters + string.digits + "._%+-",
    ),
    PiiParser(
        "ip",
        [f"{digit}." for digit in string.digits],
        re.compile(r"[0-9]+(?:\.[0-9]+){3}"),
        left=string.digits,
        valid=_is_ipv4,
    ),
    PiiParser(
        "card",
        string.digits,
        re.compile(r"[0-9]+(?:[\x20-][0-9]+)*"),
        valid=_is_card,
        embedded=_find_card_spans,
    ),
    PiiParser(
        "phone",
        ["+"],
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        valid=_match_leading_phone,
        embedded=_phone_at_start,
    ),
    PiiParser(
        "ipv6",
        ["::", *(f"{digit}:" for digit in string.digits)],
        re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])"),
        left=string.hexdigits + ":",
        valid=_is_ipv6,
    ),
    PiiParser(
        "url_login",
        [
            f"{scheme}://"
            for scheme in ("http", "https", "ftp", "ssh", "postgresql", "mysql")
        ],
        re.compile(r"[a-z]+://(?P<item>[^\s/@?#]+)@"),
    ),
    _build_keyword_parser(
        "iban", ["iban"], r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}", _is_iban
    ),
    _build_keyword_parser(
        "ssn", ["ssn", "social security"], r"(?!000|666|9)[0-9]{3}-[0-9]{2}-[0-9]{4}"
    ),
    _build_keyword_parser(
        "account", ["account", "acct"], r"[0-9](?:[\x20-]?[0-9]){7,19}"
    ),
    _build_keyword_parser(
        "local_phone",
        ["tel", "phone", "mobile"],
        r"\(?[0-9][ ().0-9-]{6,20}[0-9]",
        _match_leading_phone,
    ),
)


class PiiScanner:
    """Scans one text at a time for PII, in time linear in the text length."""

    def __init__(self) -> None:
        parser_ids_by_anchor = defaultdict(set)
        for parser_id, parser in enumerate(PARSERS):
            for anchor in parser.anchors:
                parser_ids_by_anchor[anchor].add(parser_id)
        self._anchors = ahocorasick.Automaton()
        for anchor, parser_ids in parser_ids_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), parser_ids))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return ``(kind, start, end)`` per match. Parsers never restart inside an invalid match."""
        valid_spans, embedded_spans, cursors = [], [], [0] * len(PARSERS)
        for last_index, (length, parser_ids) in self._anchors.iter(text):
            anchor_start = last_index - length + 1
            for parser_id in parser_ids:
                if anchor_start < cursors[parser_id]:
                    continue
                parser, start = PARSERS[parser_id], anchor_start
                while start > cursors[parser_id] and text[start - 1] in parser.left:
                    start -= 1
                match = parser.shape.match(text, start)
                cursors[parser_id] = match.end() if match else anchor_start + 1
                if not match:
                    continue
                start, end = match.span(match.lastgroup or 0)
                if parser.valid(item := text[start:end]):
                    valid_spans.append((parser_id, start, end))
                else:
                    embedded_spans += [
                        (parser_id, start + a, start + b)
                        for a, b in parser.embedded(item)
                    ]
        return [
            (prefix + PARSERS[parser_id].kind, start, end)
            for prefix, spans in (("", valid_spans), ("embedded_", embedded_spans))
            for parser_id, start, end in sorted(spans)
        ]


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with ``<KIND>``. Overlapping spans are merged under the first one's mask."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_pii(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the ``(kind, start, end)`` of each PII match in the full ``text``.

    Offsets are zero-based code points with exclusive ends. Spans are ordered by kind, as in
    ``PARSERS``, then by start; spans of the same kind never overlap. Null and empty texts have no
    spans. Rows are processed independently, and an existing ``spans`` column is replaced.
    """
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find_pii_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner()
        for texts in batches:
            yield pa.array(
                [scanner.spans(text.as_py()) for text in texts], pa.list_(span_type)
            )

    return docs.withColumn("spans", find_pii_spans(text_or_empty(docs["text"])))


def mask_pii(docs: DataFrame) -> DataFrame:
    """Mask the PII that ``find_pii`` detects in the ``text`` column.

    If an ``n_chars`` column exists, it is recomputed for masked rows. All other rows, including
    those with null text, and all other columns are unchanged.
    """

    @arrow_udf("string")
    def mask_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner()

        def mask_or_none(text: str) -> str | None:
            spans = scanner.spans(text)
            return mask_spans(text, spans) if spans else None

        for texts in batches:
            yield pa.array([mask_or_none(text.as_py()) for text in texts], pa.string())

    masked_text = mask_batches(text_or_empty(docs["text"]))
    updates = {"text": masked_text, "n_chars": F.length(masked_text)}
    return docs.withColumns(
        {
            name: coalesce(value, docs[name])
            for name, value in updates.items()
            if name in docs.columns
        }
    )
