"""Column expressions for raw diagnosis codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PREFIX_LENGTH = 3
MAX_PREFIX_LENGTH = 5
PREFIX_LENGTHS = range(MIN_PREFIX_LENGTH, MAX_PREFIX_LENGTH + 1)
# A stem is shorter than three characters when the code has a dot in its first three positions.
STEM_LENGTHS = range(MIN_PREFIX_LENGTH + 1)


def remove_dots(code: Column | str) -> Column:
    """Remove all dots from the code, leaving other characters unchanged."""
    return F.replace(code, F.lit("."), F.lit(""))


def cleaned(code: Column | str) -> Column:
    """Normalize the code by keeping only ASCII letters and digits and converting to uppercase."""
    return F.upper(F.regexp_replace(code, "[^A-Za-z0-9]+", ""))


def is_clean_code(code: Column) -> Column:
    """Return whether cleaning would at most remove dots after the third character, which cannot affect matching."""
    return code.rlike(r"\A[A-Z0-9]{3}[A-Z0-9.]*\z")


def stem_key(code: Column | str) -> Column:
    """Return the join key between a code and its candidate prefixes, or null if the code is too short to match.

    A code's *stem* is its first three characters, truncated at the first dot. Every prefix the code can match starts
    with its stem. The key is a hash of the stem because Spark probes integer join keys about twice as fast.
    """
    stem = F.substring_index(F.substring(code, 1, MIN_PREFIX_LENGTH), ".", 1)
    return F.when(F.octet_length(code) >= MIN_PREFIX_LENGTH, F.xxhash64(stem))


def extract_prefixes(text: Column, lengths: range) -> Column:
    """Return the distinct prefixes of `text` at the given lengths. A length past the end yields the whole string."""
    return F.array_distinct(
        F.array(*[F.substring(text, 1, length) for length in lengths])
    )


def has_matchable_length(prefix: Column | str) -> Column:
    """Return whether a code set prefix is 3 to 5 characters long, or false if it is null."""
    return F.coalesce(
        F.length(prefix).between(MIN_PREFIX_LENGTH, MAX_PREFIX_LENGTH), F.lit(False)
    )
