"""Kafka's default key partitioner, implemented with built-in expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32-bit MurmurHash2 multiplier and the seed used by Kafka's default partitioner.
_MULTIPLIER = 0x5BD1E995
_SEED = 0x9747B28C


def partition_for_key(key: Column, num_partitions: int) -> Column:
    """Return the partition a Kafka producer assigns to ``key``, or null for a null key."""
    return murmur2(key.cast("binary")).bitwiseAND(2**31 - 1) % num_partitions


def murmur2(data: Column) -> Column:
    """Compute the unsigned MurmurHash2 of a binary column. Slow, so apply it to distinct values."""
    size = F.length(data).cast("bigint")

    def mix_block(state: Column, start: Column) -> Column:
        word = _little_endian_word(data, start)
        mixed_word = _multiply_uint32(_xor_shift_right(_multiply_uint32(word), 24))
        return (
            F.when(start + 4 <= size, _multiply_uint32(state).bitwiseXOR(mixed_word))
            .when(start < size, _multiply_uint32(state.bitwiseXOR(word)))
            .otherwise(state)
        )

    return F.aggregate(
        F.sequence(F.lit(0), size, F.lit(4)),
        size.bitwiseXOR(_SEED),
        mix_block,
        lambda state: _xor_shift_right(
            _multiply_uint32(_xor_shift_right(state, 13)), 15
        ),
    )


def _little_endian_word(data: Column, start: Column) -> Column:
    """Read up to four bytes at zero-based offset ``start`` as a little-endian integer."""
    big_endian = F.concat(
        *(F.substring(data, start + offset, 1) for offset in (4, 3, 2, 1))
    )
    return F.conv(F.hex(big_endian), 16, 10).cast("bigint")


def _multiply_uint32(value: Column) -> Column:
    """Multiply by ``_MULTIPLIER`` modulo 2**32. It has 31 bits, so the product fits in a bigint."""
    return (value * _MULTIPLIER).bitwiseAND(2**32 - 1)


def _xor_shift_right(value: Column, bits: int) -> Column:
    return value.bitwiseXOR(F.shiftright(value, bits))
