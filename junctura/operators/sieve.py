"""Bloom filter joins between a large table and one with few of its keys, avoiding a shuffle of unmatched rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctura.functions.sql import exprs
from junctura.operators.skew import join_spread

# Up to this many keys are broadcast directly. Larger key sets use a Bloom filter with one row per 64-bit word.
MAX_LISTED = 20_000
KEYS_PER_WORD = 6
# Caps the broadcast size. Beyond this capacity, additional keys raise the false positive rate.
MAX_WORDS = 2_000_000
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))" for offset in (46, 52, 58)
)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches on the columns of ``keys``.

    ``keys`` is evaluated more than once, so it should be materialized or cheap to compute.
    """
    dtypes, n_keys = dict(df.dtypes), keys.count()
    if n_keys <= MAX_LISTED:
        return tuple(
            df.join(F.broadcast(keys), keys.columns, how).select(df.columns)
            for how in ("semi", "anti")
        )
    # Cast the keys to matching types, since equal numbers of different types hash differently.
    key_exprs = (
        name if dtype == dtypes[name] else f"try_cast({name} AS {dtypes[name]})"
        for name, dtype in keys.dtypes
    )
    word_index = f"pmod(_hash, {min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)})"
    bloom_filter = (
        keys.selectExpr(f"xxhash64({', '.join(key_exprs)}) AS _hash")
        .groupBy(*exprs(f"{word_index} AS _word"))
        .agg(*exprs(f"bit_or({_BIT_MASK_SQL}) AS _bits"))
    )
    hashed = df.selectExpr("*", f"xxhash64({', '.join(keys.columns)}) AS _hash")
    might_match = F.expr(f"{word_index} = _word AND (({_BIT_MASK_SQL}) & ~_bits) = 0")
    return tuple(
        hashed.join(F.broadcast(bloom_filter), might_match, how).drop("_hash")
        for how in ("semi", "anti")
    )


def candidates(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match ``keys`` on its columns, plus any false positives for an exact join to remove."""
    return split_by_bloom_filter(df, keys)[0]


def bloom_filter_join(
    df: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Prefilter ``df``, then apply ``join_spread`` with a materialized table that matches few of its rows.

    ``how`` is inner, left, left_semi or left_anti.
    """
    key = [key] if isinstance(key, str) else list(key)
    possible_matches, unmatched = split_by_bloom_filter(df, lookup.select(*key))
    joined = join_spread(
        possible_matches,
        lookup.select(*key) if how in ("left_semi", "left_anti") else lookup,
        key,
        how,
    )
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )
