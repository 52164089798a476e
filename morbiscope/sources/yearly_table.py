"""Scores partitioned by calendar year, with a ledger of completed years."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morbiscope.functions.literals import literal_array
from morbiscope.sources.exports import replacing, write_parquet
from morbiscope.sources.schemas import SCORE_COLUMNS, to_ddl, create_empty_table
from morbiscope.sources.upsert_table import UpsertTable

COLUMNS = {"person_id": "bigint", "score_year": "int", "comorbidity_score": "bigint"}


class YearlyScoreTable:
    """A Parquet table partitioned by `score_year`. Reads return only the years marked complete."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder}/yearly_scores"
        self.ledger = UpsertTable(
            spark, f"{folder}/complete_years", {"score_year": "int"}, ["score_year"]
        )

    def complete_years(self) -> list[int]:
        return sorted(row.score_year for row in self.ledger.read().collect())

    def reopen(self, years: Collection[int]) -> None:
        """Mark `years` incomplete and truncate their partitions, since a rerun may produce no scores for a year."""
        self.ledger.merge(self._as_rows(years), delete_when=F.lit(True))
        for year in years:
            write_parquet(
                create_empty_table(self.spark, SCORE_COLUMNS),
                f"{self.path}/score_year={year:d}",
            )

    def write_years(self, scores: DataFrame, years: Collection[int]) -> None:
        """Overwrite the partitions for `years` with the matching rows of `scores`, then mark them complete."""
        # Rebalancing coalesces small years into few files and splits a large year across many tasks.
        rebalanced_df = scores.filter(F.col("score_year").isin(*years)).hint(
            "rebalance", "score_year"
        )
        writer = replacing(rebalanced_df, self.path).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("score_year").parquet(self.path)
        self.ledger.merge(self._as_rows(years))

    def read(self) -> DataFrame:
        years = self.complete_years()
        if not years:
            return create_empty_table(self.spark, COLUMNS)
        scores = self.spark.read.schema(to_ddl(COLUMNS)).parquet(self.path)
        return scores.filter(F.col("score_year").isin(years)).select(*COLUMNS)

    def _as_rows(self, years: Collection[int]) -> DataFrame:
        return self.spark.tvf.explode(literal_array(sorted(set(years)), "int")).toDF(
            "score_year"
        )
