"""Order MinHash fingerprints (Marcais et al. 2019), as native column expressions with no Python UDFs.

Each k-mer in a text is tagged with its occurrence number, so repeats count. For each signature component, a random
permutation of the tagged k-mers selects the smallest few, which are restored to text order and hashed as a tuple. Two
texts match on a component only if they contain those k-mers in the same order, so similarity tracks edit distance.
Plain MinHash, by contrast, cannot distinguish a text from a reordering of its passages.

All permutations share a single sort. Each tagged k-mer is hash-bucketed to one component, whose permutation ranks its
own bucket first and all other k-mers afterwards, by a component-specific hash. Each permutation is still uniformly
random, and the other k-mers are evaluated only when a component's bucket has too few.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morbiscope.errors import InputError, require_columns

UNIT_SEPARATORS = {"word": r"[\x20\x09-\x0D]+", "character": ""}
# An entry is packed into one non-negative long: a hash in the high bits, the k-mer's text position in the low bits.
POSITION_BITS = 28
HASH_BITS = 63 - POSITION_BITS
POSITION_MASK = (1 << POSITION_BITS) - 1
HASH_MASK = ((1 << HASH_BITS) - 1) << POSITION_BITS


def signature(
    text: Column,
    *,
    k: int = 2,
    tuple_size: int = 2,
    components: int = 32,
    unit: str = "word",
) -> Column:
    """Compute the signature of the full text as an array of `components` integers.

    A k-mer is `k` consecutive tokens, either words or characters depending on `unit`; use characters for scripts
    without spaces. K-mers may extend past either end of the text, so a single token is enough to produce them. A text
    with fewer than `tuple_size` k-mers uses all of them. Null texts and texts without tokens share one signature.
    """
    if unit not in UNIT_SEPARATORS or min(k, tuple_size, components) < 1:
        raise InputError(
            f"k, tuple_size and components must be positive, and unit one of {list(UNIT_SEPARATORS)}"
        )
    tokens = F.array_remove(
        F.split(F.coalesce(text, F.lit("")), UNIT_SEPARATORS[unit]), ""
    )
    kmers = _evaluate_once(tokens, lambda bound_tokens: _sorted_kmers(bound_tokens, k))
    occurrences = _evaluate_once(kmers, _hash_kmer_occurrences)
    return _evaluate_once(
        occurrences, lambda entries: _hash_tuples(entries, tuple_size, components)
    )


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of components that match between two signatures, from 0 to 1."""
    return F.size(
        F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False)
    ) / F.size(left)


def to_hex(components: Column) -> Column:
    """Encode a signature as a hex string with eight digits per component."""
    digits = F.transform(
        components,
        lambda value: F.lpad(F.hex(value.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"),
    )
    return F.lower(F.array_join(digits, ""))


def fingerprint(documents: DataFrame, **options: int | str) -> DataFrame:
    """Add or replace the `signature` column, computed from `text`. `options` are passed to `signature`.

    Requires no shuffle. Duplicate rows are preserved and get identical signatures, and other columns pass through.
    """
    require_columns(documents, "documents", ["text"])
    return documents.withColumn("signature", signature(F.col("text"), **options))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` with `value` bound to a lambda variable, so Spark does not recompute it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _pack_entry(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(HASH_MASK).bitwiseOR(position)


def _unpack_hash(entry: Column) -> Column:
    return F.shiftright(entry, POSITION_BITS)


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND(POSITION_MASK)


def _sorted_kmers(tokens: Column, k: int) -> Column:
    """Return one packed entry per k-mer, sorted so that identical k-mers are adjacent and in text order."""

    def pack_kmer(end: Column) -> Column:
        return _pack_entry(
            F.xxhash64(*(F.get(tokens, end - offset) for offset in range(k))), end
        )

    return F.sort_array(
        F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(tokens) + (k - 2), F.lit(0))),
            pack_kmer,
        )
    )


def _hash_kmer_occurrences(kmers: Column) -> Column:
    """Hash each k-mer together with its occurrence number, and sort by that hash."""
    run_boundaries = F.filter(
        F.sequence(F.lit(0), F.size(kmers)),
        lambda i: ~_unpack_hash(F.get(kmers, i)).eqNullSafe(
            _unpack_hash(F.get(kmers, i - 1))
        ),
    )

    def number_occurrences(starts: Column) -> Column:
        ends = F.slice(starts, 2, F.size(starts))
        return F.flatten(
            F.transform(
                ends, lambda end, run: F.sequence(F.lit(1), end - starts[run], F.lit(1))
            )
        )

    def hash_occurrence(kmer: Column, occurrence: Column) -> Column:
        return _pack_entry(
            F.xxhash64(_unpack_hash(kmer), occurrence), _unpack_position(kmer)
        )

    return F.sort_array(
        F.zip_with(
            kmers, _evaluate_once(run_boundaries, number_occurrences), hash_occurrence
        )
    )


def _hash_tuples(entries: Column, tuple_size: int, components: int) -> Column:
    """Hash each component's smallest entries in text order. The sorted `entries` are already grouped by component."""

    def get_component(entry: Column) -> Column:
        return F.shiftright(_unpack_hash(entry) * components, HASH_BITS)

    def fill_bucket(bucket: Column, component: Column) -> Column:
        ranked = F.sort_array(
            F.transform(
                entries,
                lambda entry, i: _pack_entry(
                    F.xxhash64(_unpack_hash(entry), component), i
                ),
            )
        )
        fallback = F.transform(
            F.slice(ranked, 1, tuple_size),
            lambda rank: entries[_unpack_position(rank).cast("int")],
        )
        return F.when(F.size(bucket) == tuple_size, bucket).otherwise(
            F.slice(F.array_union(bucket, fallback), 1, tuple_size)
        )

    def hash_tuple(candidates: Column, component: Column) -> Column:
        assigned = F.filter(candidates, lambda entry: get_component(entry) == component)
        selected = _evaluate_once(
            assigned, lambda bucket: fill_bucket(bucket, component)
        )
        unpacked = F.transform(
            selected,
            lambda entry: F.struct(
                _unpack_position(entry), _unpack_hash(entry).alias("kmer")
            ),
        )
        return F.hash(component, F.sort_array(unpacked)["kmer"])

    smallest = F.filter(
        entries,
        lambda entry, i: ~get_component(entry).eqNullSafe(
            get_component(F.get(entries, i - tuple_size))
        ),
    )
    component_ids = F.sequence(F.lit(0), F.lit(components - 1))
    return _evaluate_once(
        smallest,
        lambda candidates: F.transform(
            component_ids, lambda component: hash_tuple(candidates, component)
        ),
    )
