"""Column expressions shared across corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only word delimiters. These are the characters matched by \s in Spark regexes.
WHITE_SPACE = " \t\n\x0b\x0c\r"
_PREFIX_SUM_CHUNK_SIZE = 256
# Default value of spark.sql.debug.maxToStringFields.
_MAX_PLAN_STRING_FIELDS = 25


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def hide_from_plan(literal: Column) -> Column:
    """Wrap a large literal to omit it from query plan strings. Bind the result with ``let``.

    Spark regenerates the plan string after every stage and retains those of past queries in memory.
    Plan strings include literals in full but truncate long function argument lists.
    """
    non_foldable_null = let(F.lit(None), lambda x: x)
    return F.element_at(
        F.array(non_foldable_null, *[F.lit(None)] * _MAX_PLAN_STRING_FIELDS, literal),
        -1,
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on whitespace. Null input returns an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(r"\S+"), 0)


def words_with_whitespace(text: Column | str) -> Column:
    """Split text like ``words``, keeping whitespace so that concatenation restores the text."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(r"(?:^\s+)?\S+\s*"), 0)


def prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums: element i is the sum of the first i numbers, and the last is the total.

    Appending to an array copies it, so long arrays are processed in chunks.
    """

    def running_sums(initial: Column, chunk: Column) -> Column:
        return F.aggregate(
            chunk,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def sum_in_chunks(numbers: Column) -> Column:
        def append_chunk(acc: Column, offset: Column) -> Column:
            chunk = F.slice(numbers, offset + 1, _PREFIX_SUM_CHUNK_SIZE)
            return F.concat(F.slice(acc, 1, offset), running_sums(acc[offset], chunk))

        offsets = F.sequence(F.lit(0), F.size(numbers), F.lit(_PREFIX_SUM_CHUNK_SIZE))
        return F.aggregate(offsets, F.array(F.lit(0)), append_chunk)

    return let(numbers, sum_in_chunks)
