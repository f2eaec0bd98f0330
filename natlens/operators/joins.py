"""Join building blocks that stay safe at scale.

* :func:`broadcast_if_small` broadcasts a side only after counting it; beyond
  the limit the planner's shuffle join is used instead.
* :func:`explode_buckets` turns an interval ``[lo, hi]`` into the fixed-width
  buckets it covers, so interval-overlap and point-in-interval joins become
  equi-joins on ``(key, bucket)`` followed by an exact range filter: only rows
  that share a bucket meet, never all pairs of a group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark `df` for broadcast when it has at most `max_rows` rows (checked by a count).

    Larger inputs are returned unchanged and joined by a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def bucket_of(value: Column, width: int) -> Column:
    return F.floor(value / F.lit(width)).cast("bigint")


def explode_buckets(lo: Column, hi: Column, width: int) -> Column:
    """Array of bucket numbers covered by [lo, hi] (integer-valued columns, lo <= hi)."""
    return F.sequence(bucket_of(lo, width), bucket_of(hi, width))


def epoch_units(ts: Column, unit: str = "SECOND") -> Column:
    """Whole `unit`s (SECOND, MINUTE, HOUR, DAY) since 1970-01-01 00:00:00 of a timestamp_ntz column."""
    return F.timestamp_diff(unit, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def dyadic_cover(lo: Column, hi: Column) -> Column:
    """Canonical cover of the integer interval [lo, hi] by aligned power-of-two buckets.

    Returns an array of struct(level, bucket): bucket j at level k is the
    range [j * 2^k, (j + 1) * 2^k - 1]. The buckets are the maximal aligned
    ranges inside [lo, hi]; there are at most two per level. A point t lies
    in [lo, hi] exactly when (k, t >> k) is one of them for some k, and then
    for exactly one k. Joining points exploded over levels with this cover is
    therefore an exact, output-sensitive interval join: no candidate pairs
    beyond the true matches, however many intervals share a key.
    """
    def shl(x, n):
        return F.call_function("shiftleft", x, n)

    def shr(x, n):
        return F.call_function("shiftright", x, n)

    def at_level(k):
        k1 = k + 1
        j_lo = shr(lo + shl(F.lit(1).cast("bigint"), k) - 1, k)
        j_hi = shr(hi + 1, k) - 1

        def parent_inside(j):
            p = shr(j, F.lit(1))
            return (shl(p, k1) >= lo) & (shl(p + 1, k1) - 1 <= hi)

        first = F.when((j_lo <= j_hi) & ~parent_inside(j_lo), F.struct(k.alias("level"), j_lo.alias("bucket")))
        last = F.when((j_hi > j_lo) & ~parent_inside(j_hi), F.struct(k.alias("level"), j_hi.alias("bucket")))
        return F.array(first, last)

    levels = F.sequence(F.lit(0), dyadic_depth(lo, hi))
    return F.filter(F.flatten(F.transform(levels, at_level)), lambda x: x.isNotNull())


def dyadic_points(t: Column, max_level) -> Column:
    """Array of struct(level, bucket) holding point t at every level 0..max_level."""
    levels = F.sequence(F.lit(0), max_level if isinstance(max_level, Column) else F.lit(max_level))
    return F.transform(levels, lambda k: F.struct(k.alias("level"),
                                                  F.call_function("shiftright", t, k).alias("bucket")))


def dyadic_depth(lo: Column, hi: Column) -> Column:
    """Highest level a cover of [lo, hi] can use: the binary digits of hi - lo + 1, less one."""
    return F.length(F.bin(F.greatest(hi - lo + 1, F.lit(1)))) - 1
