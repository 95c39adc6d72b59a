"""Personal data that patterns find: e-mail addresses, IP addresses, card and phone numbers."""

from __future__ import annotations

import re

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A number can only start at the first digit of a run, so each run is read once.
PATTERNS = {"ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
            "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")}
_NOT_DIGITS = re.compile("[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """The check that the last digit of a card number has to meet."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def is_plausible(kind: str, found: str) -> bool:
    """Whether a match of the kind's pattern has numbers that can be right."""
    if kind == "ip":
        return all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in found.split("."))
    digits = _NOT_DIGITS.sub("", found)
    return {"email": True, "phone": 8 <= len(digits) <= 15,
            "card": 16 <= len(digits) <= 19 and passes_luhn(digits)}[kind]


def find_emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses that don't overlap, found from their @ signs."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            out.append((start, free))
        at = text.find("@", max(free, at + 1))
    return out


def find_patterns(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all plausible matches, by kind and start. A match that isn't plausible is dropped whole."""
    out = [("email", *span) for span in find_emails(text)] if "@" in text else []
    for kind, pattern in PATTERNS.items():
        out += [(kind, *m.span()) for m in pattern.finditer(text) if is_plausible(kind, m.group())]
    return out
