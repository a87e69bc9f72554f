"""Seeded, partition-independent pseudo-random values from MD5 digests.

A row's value depends only on the seed and the row's own key, never on the
partition it sits in or on the order of rows, so results repeat exactly on
any cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**52: the first 13 hex digits of a digest read as an integer lie in [0, 2**52).
TWO_POW_52 = float(2**52)
# 2**60: the first 15 hex digits of a digest read as an integer lie in [0, 2**60).
TWO_POW_60 = 2**60


def md5_priority(seed: Column, key: Column) -> Column:
    """Lower-case hex MD5 of the text ``'<seed>:<key>'``; compared as text it orders the sample."""
    return F.md5(F.concat_ws(":", seed.cast("string"), key.cast("string")))


def priority_prefix(priority: Column) -> Column:
    """The first 60 bits of a hex priority as a BIGINT; it orders like the full text up to ties."""
    return F.conv(F.substring(priority, 1, 15), 16, 10).cast("bigint")


def uniform(*parts: Column) -> Column:
    """A double uniform on [0, 1) from the MD5 of the parts joined with ':'."""
    digest = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint").cast("double") / F.lit(TWO_POW_52)
