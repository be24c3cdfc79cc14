"""Join helpers for skewed keys.

Adaptive query execution cannot split a skewed join if one side is an aggregate on the join key,
and a window over the key is equally skewed. These helpers salt the key instead. The per-key side
is replicated only to the salt values that occur for each key, so rare keys add no overhead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.session import get_shuffle_partitions

_SALT = "_salt"
_SALTS_PER_PARTITION = 4

MAX_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_VALUE = 16


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, like a window over `keys` but without skew.

    `spread_by` must vary within a large group. Groups that do not satisfy `having` or that
    have a null key are dropped.
    """
    salted = _with_salt(df, spread_by)
    groups = salted.groupBy(*keys).agg(*aggregates, F.collect_set(_SALT).alias(_SALT))
    if having is not None:
        groups = groups.filter(having)
    return salted.join(groups.withColumn(_SALT, F.explode(_SALT)), [*keys, _SALT]).drop(
        _SALT
    )


def join_broadcast_or_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner join with a lookup table that has one row per key.

    The lookup's size is estimated first. It is broadcast if small; otherwise the join is salted.
    """
    if _estimate_size_bytes(lookup) <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup), list(keys))
    return join_salted(df, lookup, keys, spread_by)


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join on salted keys with a lookup (one row per key) that is too large to broadcast."""
    salted = _with_salt(df, spread_by)
    salted_lookup = salted.select(*keys, _SALT).distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, _SALT]).drop(_SALT)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Conservatively estimate the in-memory size of `df` as string bytes plus per-value overhead."""
    row_text = F.concat_ws("", *[F.col(column).cast("string") for column in df.columns])
    row_bytes = F.octet_length(row_text) + _BYTES_PER_VALUE * len(df.columns)
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add a salt column, hashed rather than random so that task retries are deterministic."""
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salt = F.pmod(F.xxhash64(spread_by), F.lit(num_salts)).cast("int")
    # A nullable salt would make Spark add a not-null filter to one side of the join. The two
    # subplans would then differ and could no longer reuse the shuffle exchanges upstream of `df`.
    return df.withColumn(_SALT, F.coalesce(salt, F.lit(0)))
