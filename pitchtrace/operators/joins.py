"""Join a large fact table to a lookup table when the join key may be skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup rows hold a few ids or short names, so this limit corresponds to tens of megabytes.
BROADCAST_ROWS = 500_000
ROW_BYTES = 64
SALTS = 16
# Bloom filter size: the maximum number of 64-bit words, and the bits each key sets in one word.
SIEVE_WORDS = 1 << 20
SIEVE_BITS = 5


def is_broadcastable(lookup: DataFrame, long_text: str | None = None) -> bool:
    """Return whether a narrow table is small enough to broadcast. Triggers a row count.

    If ``long_text`` names a column, every ``ROW_BYTES`` bytes of its text count as an extra row.
    """
    if long_text is None:
        return lookup.count() <= BROADCAST_ROWS
    num_rows, text_bytes = lookup.agg(
        F.count("*"), F.sum(F.octet_length(long_text))
    ).first()
    return num_rows + (text_bytes or 0) / ROW_BYTES <= BROADCAST_ROWS


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str = "frame",
    no_larger_than: DataFrame | None = None,
    long_text: str | None = None,
) -> DataFrame:
    """Join ``facts`` to a narrow ``lookup`` using an inner, left, semi or anti join.

    The lookup is counted first and broadcast if small. Pass a stored table as ``no_larger_than`` to
    count that as an upper bound instead. Large lookups use a join salted by ``spread_by``. Salting
    also makes both sides end in a plain shuffle, so AQE can split any remaining skewed partitions.
    """
    if is_broadcastable(
        lookup if no_larger_than is None else no_larger_than, long_text
    ):
        return facts.join(F.broadcast(lookup), list(on), how)
    salted_facts = facts.withColumn("salt", F.pmod(F.hash(spread_by), F.lit(SALTS)))
    replicated_lookup = lookup.withColumn("salt", F.explode(F.lit(list(range(SALTS)))))
    return salted_facts.join(replicated_lookup.hint("merge"), [*on, "salt"], how).drop(
        "salt"
    )


def sifted(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter ``facts`` to the rows that may match ``keys``, without shuffling ``facts``.

    The keys are broadcast as a Bloom filter of bounded size, so an exact join must follow to remove
    false positives. The key columns must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6 * SIEVE_BITS), F.lit(SIEVE_WORDS))
    offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(SIEVE_BITS)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    joined = facts.withColumn("word", word_index).join(
        F.broadcast(bloom_filter), "word"
    )
    return joined.filter(F.col("bits").bitwiseAND(mask) == mask).select(*facts.columns)


def join_lookup_null_safe(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], spread_by: str = "frame"
) -> DataFrame:
    """Run a null-safe inner ``join_lookup``, wrapping the join keys in a struct so nulls match."""
    key = F.struct(*on)
    keyed_facts = facts.withColumn("key", key)
    keyed_lookup = lookup.withColumn("key", key)
    return join_lookup(
        keyed_facts, keyed_lookup.drop(*on), ["key"], spread_by=spread_by
    ).drop("key")
