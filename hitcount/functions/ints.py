"""Integer helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def wrap_int32(total: Column | str) -> Column:
    """Wrap an integral value into a signed 32-bit integer as a 32-bit accumulator would.

    Computes ((s + 2^31) mod 2^32) - 2^31 with a non-negative modulus.  The
    modulus is taken first, so no intermediate value can overflow.
    """
    t = F.col(total) if isinstance(total, str) else total
    m = F.pmod(t, F.lit(_TWO_32)).cast("bigint")
    return F.when(m >= _TWO_31, m - F.lit(_TWO_32)).otherwise(m).cast("int")
