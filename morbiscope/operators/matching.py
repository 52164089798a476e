"""Match diagnosis codes to the prefixes of a code set.

Inputs need a `code` column, plus a `vocabulary` column where the vocabulary guard applies. Each match is a single
join on the code's stem, followed by a rule check on the few prefixes that share that stem. No shuffle is needed
unless the code set is too large to broadcast, in which case skewed stems are salted.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morbiscope.codesets import MAIN_RULES, CodeSet, Rules
from morbiscope.functions.codes import PREFIX_LENGTHS, remove_dots, stem_key
from morbiscope.functions.literals import map_lookup
from morbiscope.operators.skew import KeySalter, join_lookup


def _join_by_stem(
    df: DataFrame, code_set: CodeSet, lookup: DataFrame, condition: Column, how: str
) -> DataFrame:
    if code_set.fits_broadcast:
        return df.join(
            F.broadcast(lookup),
            (stem_key("code") == F.xxhash64("stem")) & condition,
            how,
        )
    keyed = df.withColumn("_stem", stem_key("code"))
    salter = KeySalter(keyed, "_stem")
    renames = {"_stem": "_listed_stem", "_salt": "_listed_salt"}
    salted_lookup = salter.replicate(
        lookup.withColumn("_stem", F.xxhash64("stem"))
    ).withColumnsRenamed(renames)
    keys_match = F.expr("_stem = _listed_stem AND _salt = _listed_salt")
    return (
        salter.scatter(keyed, ["code"])
        .join(salted_lookup, keys_match & condition, how)
        .drop(*renames, *renames.values())
    )


def _join_by_prefix(
    df: DataFrame, code_set: CodeSet, lookup: DataFrame, key: str
) -> DataFrame:
    return (
        df.join(F.broadcast(lookup), key)
        if code_set.fits_broadcast
        else join_lookup(df, lookup, key)
    )


def _join_listed_prefixes(
    df: DataFrame, code_set: CodeSet, rules: Rules, how: str
) -> DataFrame:
    is_match = rules.matches(F.col("code"), F.col("listed"))
    return _join_by_stem(
        df, code_set, code_set.hit_lookup(df.sparkSession), is_match, how
    )


def passes_guard(rules: Rules = MAIN_RULES) -> Column:
    return rules.keeps(F.col("code"), F.col("prefix"), F.col("vocabulary"))


def guarded_category_id() -> Column:
    """Return `category_id` if the match passes the vocabulary guard under the main rules, otherwise null."""
    return F.when(passes_guard(), F.col("category_id"))


def normalize_codes(df: DataFrame) -> DataFrame:
    """Add `dotless_code`, the code with its dots removed."""
    return df.withColumn("dotless_code", remove_dots("code"))


def filter_listed_codes(
    df: DataFrame, code_set: CodeSet, rules: Rules = MAIN_RULES
) -> DataFrame:
    """Keep rows whose code matches a prefix, without applying the vocabulary guard."""
    return _join_listed_prefixes(df, code_set, rules, "left_semi")


def filter_unlisted_codes(
    df: DataFrame, code_set: CodeSet, rules: Rules = MAIN_RULES
) -> DataFrame:
    """Keep rows whose code is non-null and matches no prefix."""
    return _join_listed_prefixes(
        df.filter(F.col("code").isNotNull()), code_set, rules, "left_anti"
    )


def match_prefix(df: DataFrame, code_set: CodeSet, how: str = "inner") -> DataFrame:
    """Add the longest matching `prefix` under the main rules; `how="left"` keeps unmatched rows."""
    is_longest_match = MAIN_RULES.matches(F.col("code"), F.col("prefix"))
    for length in PREFIX_LENGTHS[1:]:
        is_longest_match &= ~F.array_contains(
            "longer", F.substring(remove_dots("code"), 1, length)
        )
    return _join_by_stem(
        df, code_set, code_set.prefix_lookup(df.sparkSession), is_longest_match, how
    ).drop("stem", "longer")


def match_categories(
    df: DataFrame, code_set: CodeSet, rules: Rules = MAIN_RULES, how: str = "inner"
) -> DataFrame:
    """Join each row to every matching (`prefix`, `category_id`) pair, without applying the vocabulary guard.

    A matched prefix also expands to its listed parent prefixes (e.g. 4373 to 437), so pairs may be duplicated.
    """
    return _join_listed_prefixes(df, code_set, rules, how).drop("stem", "listed")


def match_rule_sets(df: DataFrame, code_set: CodeSet, *rule_sets: Rules) -> DataFrame:
    """Match several rule sets in one pass, applying their guards and adding a boolean column named after each."""
    candidates = _join_by_stem(
        df, code_set, code_set.hit_lookup(df.sparkSession), F.lit(True), "inner"
    )
    match_flags = {
        rules.name: rules.matches(F.col("code"), F.col("listed")) & passes_guard(rules)
        for rules in rule_sets
    }
    return (
        candidates.withColumns(match_flags)
        .filter(reduce(or_, map(F.col, match_flags)))
        .drop("stem", "listed")
    )


def drop_ambiguous_v_codes(matched: DataFrame, rules: Rules = MAIN_RULES) -> DataFrame:
    """Apply the vocabulary guard: drop rows where an ICD-10 code matched an ICD-9 V prefix."""
    return matched.filter(passes_guard(rules))


def match_categories_with_guard(
    df: DataFrame, code_set: CodeSet, rules: Rules = MAIN_RULES
) -> DataFrame:
    """Run `match_categories`, then apply the vocabulary guard."""
    return drop_ambiguous_v_codes(match_categories(df, code_set, rules), rules)


def append_parent_prefixes(matched: DataFrame, code_set: CodeSet) -> DataFrame:
    """Add a copy of each row for every shorter listed prefix that its `prefix` starts with.

    Duplicates are kept. `is_direct` is false on the added rows.
    """
    listed = matched.withColumnRenamed("prefix", "listed")
    parents = _join_by_prefix(
        listed, code_set, code_set.parent_lookup(matched.sparkSession), "listed"
    )
    return parents.select(
        *matched.columns, (F.col("listed") == F.col("prefix")).alias("is_direct")
    )


def union_parent_prefixes(matched: DataFrame, code_set: CodeSet) -> DataFrame:
    """Run `append_parent_prefixes` and deduplicate, recording each row's occurrence count in `copies`."""
    appended = append_parent_prefixes(matched, code_set)
    return appended.groupBy(*matched.columns).agg(
        F.max("is_direct").alias("is_direct"), F.count("*").alias("copies")
    )


def attach_category_ids(matched: DataFrame, code_set: CodeSet) -> DataFrame:
    """Add `category_ids`, the categories that list the row's exact `prefix`."""
    return _join_by_prefix(
        matched, code_set, code_set.category_lookup(matched.sparkSession), "prefix"
    )


def lookup_categories(matched: DataFrame, code_set: CodeSet) -> DataFrame:
    """Explode each row into one per category that lists its exact `prefix`, adding `category_id` and `category`."""
    category_names = {
        category.category_id: category.name for category in code_set.categories
    }
    with_categories = attach_category_ids(matched, code_set)
    exploded = with_categories.select(
        *matched.columns, F.explode("category_ids").alias("category_id")
    )
    return exploded.withColumn(
        "category", map_lookup("category_id", category_names, "string")
    )
