"""Hash-based expressions for deterministic sampling and row fingerprints."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    concat_ws,
    conv,
    count,
    expr,
    lit,
    md5,
    substring,
    xxhash64,
)


def seeded_hash(keys: Sequence[str], salt: str, seed: int) -> Column:
    """Hash the keys to 32 hex digits for pseudorandom ordering. ``uniform_draw`` uses the first eight."""
    return md5(concat_ws(":", lit(f"{salt}:{seed}"), *keys))


def uniform_draw(keys: Sequence[str], salt: str, seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by the keys, salt and seed.

    Unlike ``rand``, it is stable across repartitioning and task retries, and MD5 makes it reproducible
    in any SQL engine. Different salts give independent draws.
    """
    return conv(substring(seeded_hash(keys, salt, seed), 1, 8), 16, 10).cast(
        "long"
    ) / float(2**32)


def draw_is_below(keys: Sequence[str], salt: str, seed: int, fraction: float) -> Column:
    """Check whether ``uniform_draw`` is below ``fraction``, comparing hex strings to avoid a numeric conversion."""
    threshold = max(math.ceil(fraction * 2**32), 0)
    return (
        seeded_hash(keys, salt, seed) < f"{threshold:08x}"
        if threshold < 2**32
        else lit(True)
    )


def random_bit(keys: Sequence[str], salt: str, seed: int) -> Column:
    """Return a deterministic 0 or 1 with equal probability."""
    return (~draw_is_below(keys, salt, seed, 0.5)).cast("int")


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 128-bit digest of the columns, so wide rows can be compared without shuffling them.

    ``xxhash64`` skips nulls, so a null flag is hashed along with each column's value.
    """
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return expr(
        f"named_struct('high', xxhash64(1, {hash_args}), 'low', xxhash64(2, {hash_args}))"
    )


def set_digest(columns: Sequence[str]) -> Column:
    """Aggregate a set of distinct rows into a short, order-independent checksum string."""
    return concat_ws("-", count("*"), F.hex(bit_xor(xxhash64(*columns))))
