"""Hashing of user IDs to offsets in the hourly visitor bitmap."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default visitor bitmap size in bits, and the hash multiplier.
BITMAP_BITS = 1 << 29
HASH_MULTIPLIER = 61

_MAX_BITS = 1 << 48
_MAX_DIGITS = len(str(2**63))


def bitmap_offset(user_id: Column, bits: int = BITMAP_BITS) -> Column:
    """Hash the decimal string of a 64-bit ID to an offset in `0 .. bits - 1`.

    This is a base-61 polynomial hash of the character codes, modulo `bits`. Because it is linear,
    it equals the hash of an all-zero ID with the same sign and length, plus each digit times its
    weight. That needs only integer arithmetic and is much faster than iterating over the string.
    """
    if not 1 <= bits <= _MAX_BITS:
        raise ValueError(f"a bitmap has 1 to {_MAX_BITS} bits, not {bits}")
    weights = [
        pow(HASH_MULTIPLIER, position, bits) for position in range(_MAX_DIGITS + 1)
    ]

    def hash_zeros(first_character: str) -> Column:
        hashes_by_length = [
            ord(first_character) * weight + ord("0") * sum(weights[:position])
            for position, weight in enumerate(weights)
        ]
        return F.element_at(F.lit(hashes_by_length), F.length(user_id.cast("string")))

    hash_value = F.when(user_id < 0, hash_zeros("-")).otherwise(hash_zeros("0"))
    for position in range(_MAX_DIGITS):
        digit = F.abs(F.call_function("div", user_id, F.lit(10**position)) % 10)
        hash_value += digit * weights[position]
    return hash_value % bits
