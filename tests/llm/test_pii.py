import hashlib
import re

from framelake.llm import pii, queries
from tests.llm.corpus import collect_by_id, documents

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Synthetic values or examples from the standards: none of these is real personal data.
REDACTIONS = {
    "Pay to GB82 WEST 1234 5698 7654 32 today": "Pay to <IBAN> today",
    "Pay to GB83WEST12345698765433 today": None,
    "card 4111 1111 1111 1111": "card <CARD>",
    "tracking 4111 1111 1111 1111": None,
    "😀 host 10.0.0.1": "😀 host <IP>",
    "version 10.0.0.1": None,
    "routing 123456780": "routing <ROUTING_NUMBER>",
    "routing 123456781": None,
    "about 123456780": None,
    "call (555) 555-0100": "call <LOCAL_PHONE>",
    "call +1 (555) 555-0100": "call <PHONE>",
    "ssn 123-45-6789, not 000-45-6789": "ssn <SSN>, not 000-45-6789",
    "at 2001:db8::1 since 10:15:30": "at <IPV6> since 10:15:30",
    'token = "0123456789abcdef01234567"': 'token = "<SECRET>"',
    "commit 0123456789abcdef01234567": None,
    "me@10.0.0.1": "<EMAIL>",
}


def is_valid(kind, matched_text):
    digits = [int(digit) for digit in matched_text if digit.isdigit()][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return {
        "email": True,
        "ip": kind == "ip"
        and all(float(octet) <= 255 for octet in matched_text.split(".")),
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def test_base_spans_match_reference_patterns(spark, tables, texts):
    rows = collect_by_id(queries.personal_data(spark, tables))
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = [
            (kind, *match.span())
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text if re.search("[.0-9]", text) else "")
            if is_valid(kind, match[0])
        ]
        expected = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        row = rows[doc_id]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert set(expected) <= set(row.spans.split(","))
        for kind in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_redaction_uses_checksums_and_context(spark):
    rows = pii.find_personal_data(documents(spark, list(REDACTIONS))).collect()
    expected = {text: redacted or text for text, redacted in REDACTIONS.items()}
    assert {row.text: row.redacted for row in rows} == expected


def test_spaced_iban_match_excludes_trailing_word(spark):
    # Example IBAN from the standard, not a real account.
    texts = [f"Pay BE68 5390 0754 7034 {word}" for word in ("EUR", "2024 BIC", "now")]
    rows = pii.find_personal_data(
        documents(spark, [*texts, "BE68 5390 0754 7035 EUR"])
    ).collect()
    expected = ["Pay <IBAN> EUR", "Pay <IBAN> 2024 BIC", "Pay <IBAN> now"]
    assert [row.redacted for row in rows[:3]] == expected
    assert "iban" not in [span.kind for span in rows[3].spans]
