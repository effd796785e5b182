"""PII detection and redaction.

Candidate spans are matched by regex, validated with a checksum or format check, and scored using
nearby context words. Runs in a single pass over the texts, with no shuffle.
"""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from framelake.llm import checksums, columns

CONTEXT_CHARS = 48
CONTEXT_WEIGHT = 0.35

_RESULT_SCHEMA = """struct<
    spans array<struct<kind string, start int, end int, score double>>, redacted string>"""
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)

Span = tuple[str, int, int, float]


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII. ``score`` is a validated span's score before context adjustment.

    Set ``overreaches`` if the pattern can over-match, treating the words after a space-separated
    number as extra groups. Trailing groups are then trimmed until the match validates.
    """

    kind: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    supporting: str
    opposing: str = "order invoice serial sku isbn tracking"
    overreaches: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches, skipping those that fail validation."""
        for match in regex.finditer(self.pattern, text):
            if validated := self._confirmed(match[0]):
                start = match.start()
                end = match.start() + len(validated)
                yield self.kind, start, end, self._score(text, start, end)

    def _confirmed(self, candidate: str) -> str:
        while candidate and not self.confirms(candidate):
            candidate = candidate.rpartition(" ")[0] if self.overreaches else ""
        return candidate

    def _score(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(regex.findall(r"\p{L}+", context.lower()))
        has_supporting = not words.isdisjoint(self.supporting.split())
        has_opposing = not words.isdisjoint(self.opposing.split())
        return min(
            1.0, max(0.0, self.score + CONTEXT_WEIGHT * (has_supporting - has_opposing))
        )


_PHONE_WORDS = "phone tel mobile call fax telefon téléphone teléfono"
_NETWORK_WORDS = "ip ipv address host server client"

# After a failed match, (*SKIP) resumes past the consumed run instead of retrying at each of its
# characters. The matches are the same, but very long runs take linear time.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.85,
        "email mail contact courriel correo",
        "",
    ),
    Recognizer(
        "ip",
        r"[0-9]++(*SKIP)\.[0-9]++\.[0-9]++\.[0-9]++",
        checksums.is_ipv4_address,
        0.6,
        _NETWORK_WORDS,
        "version release build section",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]++)++",
        checksums.is_card_number,
        0.7,
        "card credit debit visa mastercard amex karte carte tarjeta",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        checksums.is_phone_number,
        0.7,
        _PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        checksums.is_iban,
        0.85,
        "iban account bank konto compte cuenta",
        overreaches=True,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        checksums.is_social_security_number,
        0.5,
        "ssn social security taxpayer",
    ),
    Recognizer(
        "routing_number",
        r"(?<![\w-])[0-9]{9}(?![\w-])",
        checksums.is_routing_number,
        0.2,
        "routing aba bank wire",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        checksums.is_phone_number,
        0.35,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        checksums.is_ipv6_address,
        0.6,
        _NETWORK_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        checksums.looks_random,
        0.3,
        "token secret password key apikey bearer",
        "commit checksum sha digest",
    ),
)

# Every recognizer requires a digit or "@", so texts with neither are skipped.
_PREFILTER_PATTERN = "[0-9@]"


def find_personal_data(
    docs: DataFrame, min_score: float = 0.5, always: Collection[str] = ()
) -> DataFrame:
    """Add the PII ``spans`` that score at least ``min_score``, and the ``redacted`` text.

    Validated spans whose kind is in ``always`` are reported regardless of score. Each span has a
    kind, start and exclusive end offsets in code points, and a score. Spans are sorted by start,
    with ties broken by ``RECOGNIZERS`` order; spans of different kinds may overlap. Redaction
    replaces each group of overlapping spans with one tag, such as ``<EMAIL>``. Null text yields no
    spans and an empty redacted string. Rows are processed independently and keep their other
    columns.
    """
    detector = partial(_detect_and_redact, min_score, frozenset(always))
    result = columns.map_texts(docs.sparkSession, detector, _RESULT_SCHEMA, "row.text")
    return columns.unpack_with_fields(columns.packed(docs), result)


def _detect_and_redact(
    min_score: float, always: frozenset[str], texts: pa.Array
) -> pa.Array:
    redacted = texts.to_pylist()
    spans: list[list[Span]] = [[] for _ in redacted]
    for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
        detected = (
            span
            for recognizer in RECOGNIZERS
            for span in recognizer.spans(redacted[row])
        )
        reported = (
            span for span in detected if span[3] >= min_score or span[0] in always
        )
        spans[row] = sorted(reported, key=lambda span: span[1])
        redacted[row] = _redact(redacted[row], spans[row])
    fields = [
        pa.array(spans, pa.list_(_SPAN_ARROW_TYPE)),
        pa.array(redacted, pa.string()),
    ]
    return pa.StructArray.from_arrays(fields, ["spans", "redacted"])


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
