"""Category vectors: arrays with one element per category, in the order of the code set's ids.

Vectors are built with a single fixed-width aggregation, and expressions on them are unrolled per element. Both support
whole-stage codegen, unlike `collect_list` and higher-order functions. Columns are passed as SQL strings because parsing
one expression is much faster than building a tree of Column objects. Vectors too wide for codegen fall back to
equivalent higher-order functions, so that query plans do not grow with the code set.
"""

from collections.abc import Collection, Iterable, Sized

from pyspark.sql import Column
from pyspark.sql import functions as F

from morbiscope.functions.literals import literal_array
from morbiscope.functions.scores import Weights

MAX_SPELLED_OUT = 64


def is_wide(elements: Sized) -> bool:
    return len(elements) > MAX_SPELLED_OUT


def _build_vector(elements: Iterable[str], element_type: str) -> Column:
    return F.expr(f"CAST(array({', '.join(elements)}) AS array<{element_type}>)")


def earliest_by_category(
    time: str, time_type: str, category_ids: Iterable[int]
) -> Column:
    """Aggregate a group into a vector of the earliest `time` per category, with null for categories with no rows."""
    return _build_vector(
        (
            f"min(IF(category_id = {category:d}, {time}, NULL))"
            for category in category_ids
        ),
        time_type,
    )


def latest_by_category(
    time: str, time_type: str, category_ids: Iterable[int]
) -> Column:
    """Aggregate a group into a vector of the latest `time` per category, with null for categories with no rows."""
    return _build_vector(
        (
            f"max(IF(category_id = {category:d}, {time}, NULL))"
            for category in category_ids
        ),
        time_type,
    )


def map_to_vector(map_col: str, category_ids: Iterable[int]) -> Column:
    """Convert a map keyed by category id to a vector, with null for missing categories."""
    return F.transform(
        literal_array(category_ids, "bigint"),
        lambda category: F.try_element_at(map_col, category),
    )


def zero_flags(category_ids: Sized) -> Column:
    return F.array_repeat(F.lit(0), len(category_ids))


def flags_before(times: str, cutoff: str, category_ids: Sized) -> Column:
    """Return a 0/1 vector flagging the elements of `times` before `cutoff`, or all zeros if `times` is null."""
    return _build_flags(times, f"< {cutoff}", category_ids)


def flags_since(times: str, cutoff: str, category_ids: Sized) -> Column:
    """Return a 0/1 vector flagging the elements of `times` at or after `cutoff`, or all zeros if `times` is null."""
    return _build_flags(times, f">= {cutoff}", category_ids)


def _build_flags(times: str, comparison: str, category_ids: Sized) -> Column:
    if is_wide(category_ids):
        return F.coalesce(
            F.expr(f"transform({times}, _time -> IF(_time {comparison}, 1, 0))"),
            zero_flags(category_ids),
        )
    return _build_vector(
        (
            f"IF({times}[{index}] {comparison}, 1, 0)"
            for index in range(len(category_ids))
        ),
        "int",
    )


def score_flags(flags: str, weights: Weights) -> Column:
    """Sum the weights of the flagged categories."""
    if is_wide(weights):
        return _dot_with_aggregate(flags, weights.values(), "bigint")
    terms = [
        f"{flags}[{index}] * {weight:d}L"
        for index, weight in enumerate(weights.values())
    ]
    return F.expr(" + ".join(terms) or "0L")


def dot(vector: str, coefficients: Collection[float]) -> Column:
    """Return the dot product of `vector` and `coefficients`, which must be finite and match the vector's length."""
    if is_wide(coefficients):
        return _dot_with_aggregate(vector, map(float, coefficients), "double")
    terms = [
        f"{vector}[{index}] * {float(coefficient)!r}D"
        for index, coefficient in enumerate(coefficients)
    ]
    return F.expr(" + ".join(terms) or "0D")


def _dot_with_aggregate(
    vector: str, coefficients: Iterable[float], numeric_type: str
) -> Column:
    products = F.zip_with(
        vector,
        literal_array(coefficients, numeric_type),
        lambda x, coefficient: x * coefficient,
    )
    return F.aggregate(
        products, F.lit(0).cast(numeric_type), lambda acc, product: acc + product
    )


def explode_vector(
    vector: Column | str, category_ids: Iterable[int], name: str
) -> Column:
    """Explode a vector into one (`category_id`, `name`) row per category. Values are null if the vector is null."""
    pairs = F.arrays_zip(
        literal_array(category_ids, "bigint"), F.coalesce(vector, F.array())
    )
    return F.inline(pairs).alias("category_id", name)
