"""Expressions on client addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED_QUAD = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})\z"


def ipv4_number(addr: Column | str) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a dotted IPv4 address a.b.c.d (each 0..255).

    IPv6, host names and malformed addresses give null.  Octets with leading
    zeros such as '010' are read as decimal.
    """
    a = F.col(addr) if isinstance(addr, str) else addr
    parts = [F.regexp_extract(a, _DOTTED_QUAD, i).cast("bigint") for i in range(1, 5)]
    ok = a.rlike(_DOTTED_QUAD)
    for p in parts:
        ok = ok & (p <= 255)
    number = parts[0] * (1 << 24) + parts[1] * (1 << 16) + parts[2] * (1 << 8) + parts[3]
    return F.when(ok, number)
