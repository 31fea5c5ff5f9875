"""Value-level expressions: finiteness, seeded randomness, sentinels, flag encodings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_53 = float(2 ** 53)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """Non-NULL, not NaN and not infinite."""
    x = col_of(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or_null(c: Column | str) -> Column:
    x = col_of(c).cast("double")
    return F.when(is_finite(x), x)


def seeded_uniform(key: Column | str, seed: int) -> Column:
    """A reproducible number in [0, 1) per key: the same seed and key give the same number.

    It is a hash of the seed and the key, not a random draw, so a recomputed
    task (after a lost executor) gets exactly the same values.
    """
    h = F.xxhash64(F.lit(int(seed)), col_of(key))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_53)


def replace_sentinel(c: Column | str, old, new=None) -> Column:
    """Replace a whole-cell marker value by ``new`` (NULL by default)."""
    x = col_of(c)
    return F.when(x == F.lit(old), F.lit(new)).otherwise(x)


def map_values(c: Column | str, mapping: dict, default=None) -> Column:
    """Look a value up in a literal map; anything else gives ``default``."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    out = F.try_element_at(m, col_of(c))
    return out if default is None else F.coalesce(out, F.lit(default))


def parse_vector(c: Column | str) -> Column:
    """Text like '[0.1, 0.2]' to an array of doubles."""
    return F.from_json(col_of(c), "array<double>")
