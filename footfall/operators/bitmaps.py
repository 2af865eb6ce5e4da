"""Bitmaps and Bloom filters stored as rows of 64-bit words.

Words are merged with `bit_or`, which supports partial aggregation before the shuffle. Empty words
are not stored, and no task ever holds an entire bitmap.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import log1p
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WORD_SHIFT = 6
_BLOCK_WORDS = ("word0", "word1", "word2", "word3")
_BLOCK_BITS = len(_BLOCK_WORDS) << _WORD_SHIFT
_BITS_PER_MEMBER = 24


def bit_address(offset: Column) -> dict[str, Column]:
    """Return the `word` index and `mask` columns for the bit at `offset`."""
    return {"word": F.shiftright(offset, _WORD_SHIFT), "mask": _bit_mask(offset)}


def count_set_bits(words: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the set bits per bitmap as `(*group_cols, cnt)`. Expects one `mask` per word."""
    return words.groupBy(*group_cols).agg(F.sum(F.bit_count("mask")).alias("cnt"))


def _bit_mask(offset: Column) -> Column:
    position = offset.bitwiseAND((1 << _WORD_SHIFT) - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


@dataclass(frozen=True)
class BloomFilter:
    """The layout of a blocked Bloom filter (Putze, Sanders and Singler, 2007) that grows in layers.

    Each member sets eight bits in one four-word block, so a membership test reads one row per
    layer. `layers` holds each layer's block count. The counts are strictly increasing, so they also
    serve as layer IDs. New members are inserted into the last layer.
    """

    layers: tuple[int, ...] = ()

    SCHEMA = "layer bigint, block bigint, " + ", ".join(
        f"{word} bigint" for word in _BLOCK_WORDS
    )

    @property
    def capacity(self) -> int:
        """The number of members the last layer can hold at a false positive rate of about 0.02%."""
        return self.layers[-1] * _BLOCK_BITS // _BITS_PER_MEMBER if self.layers else 0

    def with_layer(self, min_capacity: int) -> "BloomFilter":
        """Add a layer sized for the greater of `min_capacity` and twice the last layer's capacity."""
        num_blocks = (
            max(min_capacity, 2 * self.capacity) * _BITS_PER_MEMBER // _BLOCK_BITS + 1
        )
        return BloomFilter((*self.layers, num_blocks))

    def members(self, words: DataFrame) -> float:
        """Estimate the last layer's cardinality from its fraction of set bits."""
        last_layer = self.merged(words.where(F.col("layer") == self.layers[-1]))
        set_bits = (
            last_layer.agg(
                F.sum(sum(F.bit_count(word) for word in _BLOCK_WORDS))
            ).first()[0]
            or 0
        )
        total_bits = self.layers[-1] * _BLOCK_BITS
        return (
            -total_bits / (2 * len(_BLOCK_WORDS)) * log1p(-set_bits / (total_bits + 1))
        )

    def words(self, df: DataFrame, member_col: str) -> DataFrame:
        """Explode rows by layer, adding the block, bit masks and a `sets` flag for the last layer."""
        layered = df.withColumn(
            "layer", F.explode(F.lit([*self.layers]).cast("array<bigint>"))
        )
        hashed = F.xxhash64(member_col, F.lit("bits"))
        layer = F.col("layer")
        bits = [
            _bit_mask(F.shiftright(hashed, _WORD_SHIFT * n))
            for n in range(2 * len(_BLOCK_WORDS))
        ]
        masks = {word: bits.pop().bitwiseOR(bits.pop()) for word in _BLOCK_WORDS}
        block_cols = {
            "block": F.pmod(F.xxhash64(member_col), layer),
            "sets": layer == self.layers[-1],
        }
        return layered.withColumns(block_cols | masks)

    def merged(self, words: DataFrame, *group_cols: Column) -> DataFrame:
        """Merge words with bitwise OR, grouping by layer, block and any extra `group_cols`."""
        blocks = words.groupBy("layer", "block", *group_cols)
        return blocks.agg(*[F.bit_or(word).alias(word) for word in _BLOCK_WORDS])

    def with_seen(self, words: DataFrame, period_col: str) -> DataFrame:
        """Add `seen`, true if rows with a smaller integer `period_col` set all of a row's bits."""
        preceding = Window.partitionBy("layer", "block").orderBy(period_col)
        preceding = preceding.rangeBetween(Window.unboundedPreceding, -1)
        word_matches = [
            F.bit_or(F.when(F.col("sets"), word)).over(preceding).bitwiseAND(word)
            == word
            for word in map(F.col, _BLOCK_WORDS)
        ]
        return words.withColumn(
            "seen", F.coalesce(reduce(and_, word_matches), F.lit(False))
        )
