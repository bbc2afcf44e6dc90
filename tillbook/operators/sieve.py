"""Bloom filter pre-filtering, to avoid shuffling rows that have no join match or duplicate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import row_hash
from tillbook.operators import skew
from tillbook.sources.scratch import materialize

# Maximum number of 192-bit words in a Bloom filter, which take 64 MiB in a join's hash table.
WORDS = 2**20

# Each key sets one bit in each of a word's three 64-bit columns. Shift distances are modulo 64.
_BITS = {
    f"_bits_{offset}": f"shiftleft(1L, int(shiftright(_hash, {offset})))"
    for offset in (40, 48, 56)
}


class BloomFilter:
    """A Bloom filter that stays small enough to broadcast regardless of the number of keys.

    It only determines which rows are compared and never affects results. The false positive rate
    grows with the number of keys, reaching about 1% at 15 million keys.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], only_repeated: bool = False
    ) -> None:
        """Build the filter from all keys in `rows`, or just duplicate keys if `only_repeated`."""
        self._keys = keys
        hashes = rows.select(row_hash(keys).alias("_hash"))
        if only_repeated:
            hashes = _duplicate_hashes(hashes)
        hashes_by_word = hashes.groupBy(F.pmod("_hash", WORDS).alias("_word"))
        bit_aggs = (
            F.expr(f"bit_or({mask}) AS {bits_col}") for bits_col, mask in _BITS.items()
        )
        self._words = materialize(hashes_by_word.agg(*bit_aggs))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into definite non-matches and possible matches, without a shuffle.

        Matching is null-safe. The key columns must have the types the filter was built with.
        """
        return self._join(df, "left_anti"), self._join(df, "left_semi")

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Classify rows like `split` in one scan, with `flag_col` true for possible matches."""
        return (
            self._join(df, "left")
            .withColumn(flag_col, F.isnotnull("_word"))
            .drop("_word", *_BITS)
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        hashed = df.withColumn("_hash", row_hash(self._keys))
        unset_bits = " | ".join(
            f"({mask} & ~{bits_col})" for bits_col, mask in _BITS.items()
        )
        might_contain = F.expr(f"pmod(_hash, {WORDS}) = _word AND ({unset_bits}) = 0")
        return hashed.join(F.broadcast(self._words), might_contain, how).drop("_hash")


class SparseLookup:
    """A `join_lookup` for low match rates.

    Almost all unmatched fact rows skip the shuffle, regardless of the lookup's size.
    """

    def __init__(
        self, lookup: DataFrame, on: Sequence[str], lookup_bytes: int | None = None
    ) -> None:
        """Deduplicate the lookup. Both the lookup and the facts are scanned more than once."""
        self._lookup, self._on = lookup.distinct(), on
        self._bytes = (
            skew.size_in_bytes(lookup) if lookup_bytes is None else lookup_bytes
        )
        self._sieve = (
            BloomFilter(lookup, on) if self._bytes > skew.BROADCAST_BYTES else None
        )

    def join(
        self, facts: DataFrame, how: str = "inner", together: str | None = None
    ) -> DataFrame:
        """Run an inner, left, semi or anti join, preserving clustering by the `together` column."""
        if self._sieve is None:
            return skew.join_lookup(
                facts, self._lookup, self._on, how, lookup_bytes=self._bytes
            )
        unmatched, candidates = self._sieve.split(facts)
        joined = skew.join_lookup(
            candidates, self._lookup, self._on, how, lookup_bytes=self._bytes
        )
        joined = joined.hint("rebalance", together) if together else joined
        if how in ("inner", "left_semi"):
            return joined
        return joined.unionByName(unmatched, allowMissingColumns=True)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows by null-safe equality on all columns, counting occurrences in `copies`.

    Apart from false positives, only the hashes of unique rows are shuffled. The input is scanned
    more than once.
    """
    unique_rows, candidates = BloomFilter(df, df.columns, only_repeated=True).split(df)
    quoted_cols = [f"`{name}`" for name in df.columns]
    candidate_counts = materialize(
        candidates.groupBy(*quoted_cols).agg(F.count("*").alias("copies"))
    )
    return unique_rows.withColumn("copies", F.expr("1L")).unionByName(candidate_counts)


def _duplicate_hashes(hashes: DataFrame) -> DataFrame:
    """Return the hashes that occur more than once, counting them in tasks of bounded size."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy("_hash").count().filter("count > 1")

    if hashes.count() <= skew.ROWS_PER_TASK:
        return find_duplicates(hashes)
    # Most hashes are unique, so map-side aggregation would hold a whole input split in memory.
    return skew.group_within_keys(materialize(hashes), ["_hash"], find_duplicates)
