"""Stable document keys and seeded hashes.

A document key is the lower-case hex MD5 of ``type:id``, so the same
document always gets the same key.  The seeded hash draws repeatable
pseudo-random integers from ``seed:field:id`` and does not depend on how the
data is partitioned, unlike ``rand(seed)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key(doc_type, doc_id) -> Column:
    t = F.lit(doc_type) if isinstance(doc_type, str) else doc_type
    i = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.md5(F.concat(t, F.lit(":"), i.cast("string")))


def seeded_hash(seed, field, row_id) -> Column:
    """Unsigned 32-bit integer from the first 8 hex digits of md5('seed:field:id')."""
    s = F.lit(str(seed)) if not isinstance(seed, Column) else seed.cast("string")
    f = F.lit(field) if isinstance(field, str) else field
    i = F.col(row_id) if isinstance(row_id, str) else row_id
    digest = F.md5(F.concat_ws(":", s, f, i.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def draw_int(seed, field, row_id, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi] from the seeded hash."""
    return (F.lit(lo) + seeded_hash(seed, field, row_id) % F.lit(hi - lo + 1)).cast("long")
