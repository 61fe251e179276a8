"""Column expressions for rating records: validity, 32-bit ids and the keyed split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0
INT32_MAX = 2**31 - 1

# Default split: 80 % train, 10 % validation, 10 % test, seeded with 42.
DEFAULT_WEIGHTS = (0.8, 0.1, 0.1)
DEFAULT_SEED = 42
SPLIT_NAMES = ("train", "validation", "test")


def usable_rating(col: str | Column = "rating") -> Column:
    """True for a rating that is present, not NaN and between 0.5 and 5 stars."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & c.between(MIN_RATING, MAX_RATING)


def int_id(col: str, table: str = "ratings") -> Column:
    """Cast an id to a 32-bit integer, failing loudly on a null or an id that does not fit.

    ALS keys users and items by ``int``; a silent truncation would merge users.
    """
    c = F.col(col)
    return (
        F.when(c.isNull(), F.raise_error(F.lit(f"{table}.{col} is null")))
        .when(~c.between(-(2**31), INT32_MAX),
              F.raise_error(F.concat(F.lit(f"{table}.{col} does not fit 32 bits: "), c.cast("string"))))
        .otherwise(c.cast("int"))
        .alias(col)
    )


def split_bounds(weights: Sequence[float] = DEFAULT_WEIGHTS) -> list[str]:
    """Upper hash bounds (8 hex digits) for every split but the last.

    A row falls in split i when its hash is below bound i and not below bound i-1;
    the cumulative weight times 2^32 is rounded to the nearest integer.
    """
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(format(min(round(acc * 2**32), 2**32 - 1), "08x"))
    return bounds


def split_hash(seed: int = DEFAULT_SEED, user: str = "user_id", movie: str = "movie_id") -> Column:
    """First 8 hex digits of MD5('<seed>:<user>:<movie>'): a stable per-pair hash.

    It depends only on the key, so every copy of a pair lands in the same split
    whatever the partitioning or row order.
    """
    return F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(user).cast("string"),
                                         F.col(movie).cast("string"))), 1, 8)


def split_label(seed: int = DEFAULT_SEED, weights: Sequence[float] = DEFAULT_WEIGHTS,
                names: Sequence[str] = SPLIT_NAMES) -> Column:
    """The split name of each row, from its keyed hash."""
    h = split_hash(seed)
    bounds = split_bounds(weights)
    expr = None
    for name, bound in zip(names[:-1], bounds):
        expr = F.when(h < bound, name) if expr is None else expr.when(h < bound, name)
    return expr.otherwise(names[-1]) if expr is not None else F.lit(names[-1])
