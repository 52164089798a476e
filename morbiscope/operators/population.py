"""Population-level reports. `categories` is the output of `person_categories`."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from morbiscope.codesets import CodeSet
from morbiscope.functions.dates import decade
from morbiscope.functions.literals import literal_array
from morbiscope.operators.hits import collect_category_ids
from morbiscope.operators.skew import get_top_n_per_group
from morbiscope.sources.workspace import materialize

# OMOP gender concept IDs.
FEMALE = 8532
MALE = 8507

# A sketch of 2^14 buckets takes at most 16 KB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def get_person_attributes(persons: DataFrame, *columns: str) -> DataFrame:
    """Return one row per person with the given columns, partitioned for a join on `person_id`."""
    return persons.groupBy("person_id").agg(
        *[F.min(column).alias(column) for column in columns]
    )


def prevalence(
    categories: DataFrame, persons: DataFrame, code_set: CodeSet
) -> DataFrame:
    """Compute category prevalence by gender and birth decade; subtotal rows show `all` in rolled-up columns."""
    gender = F.col("gender_concept_id")
    demographics = get_person_attributes(
        persons, "gender_concept_id", "year_of_birth"
    ).select(
        "person_id",
        F.when(gender == FEMALE, "female")
        .when(gender == MALE, "male")
        .otherwise("unknown")
        .alias("gender"),
        decade(F.col("year_of_birth")).cast("string").alias("birth_decade"),
    )
    profile_counts = (
        demographics.join(collect_category_ids(categories), "person_id", "left")
        .groupBy("gender", "birth_decade", "category_ids")
        .count()
    )
    stratum_counts = (
        profile_counts.withColumn(
            "category_id", F.explode(literal_array(code_set.category_ids, "bigint"))
        )
        .withColumn(
            "cases", F.expr("IF(array_contains(category_ids, category_id), count, 0)")
        )
        .groupBy("gender", "birth_decade", "category_id")
        .agg(F.sum("count").alias("persons"), F.sum("cases").alias("cases"))
    )
    grouping_sets = [["gender", "birth_decade"], ["gender"], ["birth_decade"], []]
    totals = stratum_counts.groupingSets(
        [[*grouping_set, "category_id"] for grouping_set in grouping_sets],
        "gender",
        "birth_decade",
        "category_id",
    ).agg(F.sum("persons").alias("person_count"), F.sum("cases").alias("case_count"))
    labelled = totals.fillna("all", ["gender", "birth_decade"])
    return labelled.withColumn(
        "prevalence", F.col("case_count") / F.col("person_count")
    )


def compute_score_histogram(scores: DataFrame, persons: DataFrame) -> DataFrame:
    """Compute the count, share and cumulative share of all persons at each score, treating missing scores as 0."""
    all_persons = (
        persons.select("person_id").distinct().join(scores, "person_id", "left")
    )
    histogram = all_persons.groupBy(
        F.zeroifnull("comorbidity_score").alias("comorbidity_score")
    ).count()
    # These unpartitioned windows process only one row per distinct score.
    cumulative_window = Window.orderBy("comorbidity_score")
    total = F.sum("count").over(
        cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return histogram.select(
        "comorbidity_score",
        F.col("count").alias("person_count"),
        (F.col("count") / total).alias("share"),
        (F.sum("count").over(cumulative_window) / total).alias("cumulative_share"),
    )


def get_top_scores_per_site(
    scores: DataFrame, persons: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` highest-scoring persons per home care site, breaking ties by lowest `person_id`."""
    sites = get_person_attributes(persons, "care_site_id").filter(
        F.col("care_site_id").isNotNull()
    )
    order_by = [F.desc("comorbidity_score"), "person_id"]
    top_scores = get_top_n_per_group(
        scores.join(sites, "person_id"), "care_site_id", order_by, top_n, "site_rank"
    )
    return top_scores.select(
        "care_site_id", "site_rank", "person_id", "comorbidity_score"
    )


def compute_cooccurrence(categories: DataFrame, persons: DataFrame) -> DataFrame:
    """Compute person counts and lift for each pair of co-occurring categories.

    Persons are pre-aggregated by category list, so pairs are generated once per distinct list, and the number of
    lists is bounded by the code set. Self-pairs provide each category's marginal count.
    """
    profile_counts = collect_category_ids(categories).groupBy("category_ids").count()
    pairs = (
        profile_counts.withColumn("category_a", F.explode("category_ids"))
        .withColumn("category_b", F.explode("category_ids"))
        .filter(F.col("category_a") <= F.col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.sum("count").alias("both_count"))
    )
    with_marginals = pairs.withColumns(
        {
            f"{side}_count": F.max("both_count").over(
                Window.partitionBy(f"category_{side}")
            )
            for side in "ab"
        }
    )
    population_size = persons.agg(F.count_distinct("person_id")).scalar()
    lift = (F.col("both_count") / F.col("a_count")) * (
        population_size / F.col("b_count")
    )
    return with_marginals.filter(F.col("category_a") < F.col("category_b")).withColumn(
        "lift", lift
    )


def find_frequent_itemsets(
    categories: DataFrame, min_percent: int = 1, min_persons: int = 2
) -> DataFrame:
    """Find sets of two or more categories shared by at least `min_persons` and `min_percent` of persons with a hit."""
    baskets = materialize(collect_category_ids(categories).select("category_ids"))
    basket_count = baskets.count()
    min_count = max(min_persons, -(-basket_count * min_percent // 100))
    # FP-growth uses ceil(min_support * basket_count); subtract 0.5 so floating-point error cannot raise that threshold.
    min_support = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    itemsets = (
        FPGrowth(itemsCol="category_ids", minSupport=min_support)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(
        (F.size("items") >= 2) & (F.col("freq") >= min_count)
    ).select(
        F.sort_array("items").alias("category_ids"),
        F.col("freq").alias("person_count"),
        F.try_divide("freq", F.lit(basket_count)).alias("support"),
    )


def person_sketches(yearly_categories: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of person IDs per `category_id` and `year`."""
    sketch = F.hll_sketch_agg("person_id", HLL_LG_CONFIG_K)
    return yearly_categories.groupBy("category_id", "year").agg(sketch.alias("sketch"))


def estimate_distinct_persons(sketches: DataFrame) -> DataFrame:
    """Estimate distinct persons per category and year, merging the yearly sketches for period `all`."""
    periods = sketches.withColumn(
        "period", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return periods.groupBy("category_id", "period").agg(
        estimate.alias("person_estimate")
    )
