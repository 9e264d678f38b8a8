"""Fuzzy hashing with the binary Golay code: similar 23-bit words share a hash key.

The code is perfect: every word is within Hamming distance 3 of exactly one of its 4,096 codewords.
A word's keys are the indices of all codewords within distance 4, of which there are one or six.
For two words at distance 2 or less, there is an intermediate word within distance 1 of each. Its
nearest codeword is within distance 4 of both, so they share that codeword's index.
"""

import functools
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 23
INDEX_BITS = 12
TOLERATED_ERRORS = 2

_CHECK_BITS = WORD_BITS - INDEX_BITS
_RADIUS = 4
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b1100_0111_0101


def with_nearby_codewords(df: DataFrame, word: Column, output_col: str) -> DataFrame:
    """Expand each row to one row per codeword near `word`, with its index in `output_col`.

    Decodes by joining on the word's syndrome against the 10,903 error patterns of up to four bits.
    """
    patterns = F.broadcast(df.sparkSession.createDataFrame(_error_patterns()))
    syndrome = word.bitwiseAND(2**_CHECK_BITS - 1)
    for bit in range(_CHECK_BITS, WORD_BITS):
        syndrome = syndrome.bitwiseXOR(
            F.shiftright(word, bit).bitwiseAND(1) * _syndrome(1 << bit)
        )
    codeword_index = F.shiftright(word.bitwiseXOR(F.col("_pattern")), _CHECK_BITS)
    decoded = df.withColumn("_syndrome", syndrome).join(patterns, "_syndrome")
    return decoded.withColumn(output_col, codeword_index).drop("_syndrome", "_pattern")


@functools.cache
def _error_patterns() -> pa.Table:
    masks = [1 << bit for bit in range(WORD_BITS)]
    patterns = [
        sum(bits)
        for weight in range(_RADIUS + 1)
        for bits in combinations(masks, weight)
    ]
    return pa.table({"_syndrome": list(map(_syndrome, patterns)), "_pattern": patterns})


def _syndrome(word: int) -> int:
    """Return the word modulo the generator polynomial, which is 0 for codewords."""
    while word >> _CHECK_BITS:
        word ^= _GENERATOR << (word.bit_length() - _GENERATOR.bit_length())
    return word
