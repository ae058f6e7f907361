"""Column expressions for strings and arrays."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    transform,
    translate,
    when,
    xxhash64,
)

# Java matches an enumerated character class with one table lookup, whereas ranges need a chain of calls.
_WORD = rf"[{string.digits}{string.ascii_lowercase}\x{{80}}-\x{{10FFFF}}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark otherwise re-evaluates it per use in an array function."""
    return transform(array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def alphanumeric_words(text: Column) -> Column:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters, lowercasing ASCII letters."""
    return regexp_extract_all(ascii_lower(text), lit(_WORD), 0)


def shingle_hashes(text: Column, size: int) -> Column:
    """Return the XXH64 hash of each space-joined shingle of ``size`` words, or of all words if there are fewer.

    The text is tokenized on ASCII whitespace, with ASCII letters lowercased.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_at(start: Column) -> Column:
            return xxhash64(
                concat_ws(" ", *(get(words, start + index) for index in range(size)))
            )

        starts = sequence(lit(0), greatest(F.size(words) - size, lit(0)))
        return when(F.size(words) > 0, transform(starts, hash_at)).otherwise(array())

    return let(regexp_extract_all(ascii_lower(text), lit(r"\S+"), 0), hash_shingles)


def power_of_two(exponent: Column) -> Column:
    """Return ``1 << exponent`` as a long. Only the lowest six bits of the exponent are used."""
    return call_function("shiftleft", lit(1).cast("long"), exponent)


def highest_bit(number: Column) -> Column:
    """Return the zero-based index of the most significant set bit, or 0 if ``number`` is zero."""
    return length(F.bin(number)) - 1


def running_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an int array in log n passes, doubling the stride on each pass."""

    def scan_step(sums: Column, bit: Column) -> Column:
        stride = power_of_two(bit).cast("int")
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - stride), lit(0)),
        )

    def compute_prefix_sums(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), highest_bit(F.size(values))), values, scan_step
        )

    return let(numbers, compute_prefix_sums)
