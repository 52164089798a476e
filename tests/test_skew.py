import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from morbiscope.operators import skew
from tests.support import to_sorted_rows, session_settings

pytestmark = pytest.mark.usefixtures("without_broadcasts", "without_coalescing")


@pytest.fixture
def without_coalescing(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: half the keys are 5, a sixth are null, and the rest span many values."""
    key = F.when(F.col("id") % 2 == 0, 5).when(F.col("id") % 6 != 1, F.col("id") % 997)
    return spark.range(0, 12_000, numPartitions=40).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(900).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )


def get_max_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_detects_hot_keys(rows):
    assert skew.find_hot_keys(rows, "key") == [5, None]
    assert skew.find_hot_keys(rows, "id") == []
    assert skew.find_hot_keys(rows.filter("id < 0"), "key") == []


def test_detects_hot_keys_from_sampled_files(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "PROFILE_FILES", 20)
    rows.write.parquet(str(tmp_path / "rows"))
    stored_df = spark.read.parquet(str(tmp_path / "rows"))
    assert 0 < skew._sample_keys(stored_df, "key").count() < stored_df.count()
    for df in (
        stored_df,
        stored_df.filter("id > 0").select("key"),
        stored_df.distinct(),
        stored_df.union(stored_df),
    ):
        assert skew.find_hot_keys(df, "key") == [5, None]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, how):
    assert to_sorted_rows(skew.join_lookup(rows, lookup, "key", how)) == to_sorted_rows(
        rows.join(lookup, "key", how)
    )


def test_misidentified_hot_keys_do_not_change_join_result(rows, lookup):
    wrong_keys_df = rows.withColumn("key", F.lit(11))
    assert to_sorted_rows(
        skew.join_lookup(rows, lookup, "key", keys_from=wrong_keys_df)
    ) == to_sorted_rows(rows.join(lookup, "key"))


def test_salting_distributes_duplicate_rows(rows, lookup):
    duplicates_df = rows.select("key")
    assert get_max_partition_share(duplicates_df.join(lookup, "key", "left")) > 0.5
    assert (
        get_max_partition_share(skew.join_lookup(duplicates_df, lookup, "key", "left"))
        < 0.3
    )


def test_salting_distributes_rows_from_single_input_partition(rows, lookup):
    single_partition_df = rows.repartition(8, F.lit(0))
    assert (
        get_max_partition_share(
            skew.join_lookup(
                single_partition_df, lookup, "key", "left", spread_by=["id"]
            )
        )
        < 0.3
    )


def test_salt_is_independent_of_row_order_within_partition(rows):
    salter = skew.KeySalter(rows, "key")
    assert to_sorted_rows(salter.scatter(rows)) == to_sorted_rows(
        salter.scatter(rows.sortWithinPartitions(F.desc("id")))
    )


def test_range_partitioned_row_number_matches_window_function(rows):
    df = rows.withColumn("order", (F.col("id") * 31) % 17)
    expected = df.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy("order", "id"))
    )
    assert to_sorted_rows(
        skew.add_row_number(df, ["key"], ["order", "id"], "place")
    ) == to_sorted_rows(expected)


@pytest.mark.parametrize("together", ["id", "same"])
def test_join_for_grouping_distributes_hot_keys_and_frequent_duplicates(
    rows, lookup, together
):
    df = rows.withColumn("same", F.col("key"))
    joined_df = skew.join_for_grouping(df, lookup, "key", [together])
    assert get_max_partition_share(joined_df) < 0.3
    counts_df = joined_df.groupBy("key", "_salt", together).count().drop("_salt")
    assert to_sorted_rows(counts_df) == to_sorted_rows(
        df.groupBy("key", together).count()
    )


def test_large_top_n_uses_two_stage_ranking(spark, capsys):
    df = spark.range(100_000).withColumn(
        "key", F.lit(1) + (F.col("id") < 3).cast("int")
    )
    top_n_df = skew.get_top_n_per_group(df, "key", [F.desc("id")], 5_000, "place")
    top_n_df.explain()
    assert capsys.readouterr().out.count("Window [") == 2
    assert to_sorted_rows(top_n_df) == [(n, 2, 3 - n) for n in range(3)] + [
        (n, 1, 100_000 - n) for n in range(95_000, 100_000)
    ]
