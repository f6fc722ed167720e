"""Filter a large table by a set of keys without shuffling the whole table.

A key set can be too large to broadcast yet match few rows. A size-bounded Bloom filter is broadcast instead, and only
rows that pass it reach the exact join. A larger key set only increases the false positive rate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from deskbook.functions.columns import named_columns
from deskbook.operators.joins import null_safe_semi_join, null_safe_anti_join
from deskbook.storage.scratch import materialize

# Key sets up to this size are joined directly, without a Bloom filter.
FEW_KEYS = 2000
# Maximum filter size in 64-bit words (a 4 MB bit array).
MAX_WORDS = 1 << 19

_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4


class BloomFilter:
    """Null-safe Bloom filter over a materialized key set. Input rows are scanned once for each output branch used."""

    def __init__(self, listed: DataFrame, keys: Sequence[str]):
        self._listed = listed.select(*keys)
        self._keys = list(keys)
        self._words = None
        key_count = self._listed.count()
        hash_expr = f"xxhash64({', '.join(keys)})"
        bit_exprs = [
            f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
            for i in range(_BITS_PER_KEY)
        ]
        self._mask = f"({' | '.join(bit_exprs)})"
        num_words = min(key_count // _KEYS_PER_WORD + 1, MAX_WORDS)
        self._word = (
            f"shiftrightunsigned({hash_expr}, {6 * _BITS_PER_KEY}) % {num_words}"
        )
        if key_count > FEW_KEYS:
            words_df = self._listed.groupBy(*named_columns(sieve_word=self._word)).agg(
                *named_columns(sieve_bits=f"bit_or({self._mask})")
            )
            self._words = materialize(words_df, "sieve")

    def sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches."""
        # Bypass the filter if key types differ, since equal values of different types hash differently.
        if self._words is None or df.select(*self._keys).dtypes != self._listed.dtypes:
            return df, df.limit(0)
        probed_df = df.join(
            broadcast(self._words), expr(f"{self._word} = sieve_word"), "left"
        )
        might_contain = f"({self._mask} & ~coalesce(sieve_bits, 0L)) = 0"
        return probed_df.filter(might_contain).select(*df.columns), probed_df.filter(
            f"NOT ({might_contain})"
        ).select(*df.columns)

    def listed(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the key set, with no false positives."""
        return null_safe_semi_join(self.sift(df)[0], self._listed, self._keys)

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is not in the key set."""
        candidates_df, unmatched_df = self.sift(df)
        return null_safe_anti_join(candidates_df, self._listed, self._keys).union(
            unmatched_df
        )
