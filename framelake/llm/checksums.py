"""Checksum and format validators that filter out false-positive identifier matches."""

import ipaddress
import re
from itertools import cycle


def extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def is_card_number(text: str) -> bool:
    """Check for 14 to 19 digits with a valid Luhn checksum."""
    digits = extract_digits(text)
    if not 14 <= len(digits) <= 19:
        return False
    weighted = (
        int(digit) * weight for digit, weight in zip(reversed(digits), cycle((1, 2)))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def is_iban(text: str) -> bool:
    """Validate the length and the ISO 13616 mod-97 checksum."""
    iban = text.replace(" ", "")
    if not 15 <= len(iban) <= 34:
        return False
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def is_routing_number(text: str) -> bool:
    """Validate the weighted checksum of a US bank routing number."""
    return (
        sum(int(digit) * weight for digit, weight in zip(text, cycle((3, 7, 1)))) % 10
        == 0
    )


def is_social_security_number(text: str) -> bool:
    """Reject area, group and serial numbers that are never issued."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_phone_number(text: str) -> bool:
    return 10 <= len(extract_digits(text)) <= 15


def is_ipv4_address(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6_address(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return bool(extract_digits(text))


def looks_random(text: str) -> bool:
    """Heuristically distinguish a generated key from a long word or number."""
    return len(set(text)) >= 10 and 2 <= len(extract_digits(text)) <= len(text) - 2
