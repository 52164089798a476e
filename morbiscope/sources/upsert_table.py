"""A keyed Parquet table that supports upserts and deletes, for jobs that update results incrementally.

Plain Parquet cannot be updated in place, and overwriting a table while reading it loses rows if the job fails. Each
write therefore goes to a new versioned folder, which is visible only once Spark has marked it complete. A *full*
commit is a snapshot of the table and a *delta* holds only the changed rows, so the cost of an update is proportional
to the size of the change. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from morbiscope.sources import files, workspace
from morbiscope.sources.schemas import to_ddl, create_empty_table

COMMIT_NAME_PATTERN = re.compile(
    r"(?P<version>[0-9]{12})-(?P<kind>delta|full|partial)-[0-9a-f]+"
)
DELTA_COLUMNS = {"_version": "bigint", "_deleted": "boolean"}


class Commit(NamedTuple):
    version: int
    kind: str
    folder: str


class UpsertTable:
    """A versioned table at `path` with primary key `keys`. Key columns must not be null.

    After `max_deltas` merges the table is compacted into a full snapshot, which bounds read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        max_deltas: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.columns = dict(columns)
        self.keys = list(keys)
        self.max_deltas = max_deltas

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return next(
            (
                commit.version
                for commit in reversed(self._commits())
                if self._is_complete(commit)
            ),
            -1,
        )

    def exists(self) -> bool:
        return self.version() >= 0

    def read(
        self,
        version: int | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the table as of `version`, or the latest version by default.

        `only` is a row filter, such as a semi-join. It is applied before the snapshot is reconciled with later
        deltas, so the snapshot rows it excludes are never shuffled.
        """
        return self._combine(self._needed_commits(version), only)

    def _combine(
        self, commits: Sequence[Commit], only: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        base_df = only(
            self._scan(
                [commit for commit in commits if commit.kind != "delta"], self.columns
            )
        )
        deltas = [commit for commit in commits if commit.kind == "delta"]
        if not deltas:
            return base_df
        changes_df = self._scan(deltas, self.columns | DELTA_COLUMNS)
        unchanged_df = base_df.join(
            changes_df.select(self.keys), self.keys, "left_anti"
        )
        if len(deltas) > 1:
            version_window = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
            changes_df = changes_df.withColumn(
                "_age", F.row_number().over(version_window)
            ).filter("_age = 1")
        return only(
            changes_df.filter(~F.col("_deleted")).select(*self.columns)
        ).unionByName(unchanged_df)

    def upserted_at(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by the merge at `version`."""
        candidates = [
            commit for commit in self._commits() if commit[:2] == (version, "delta")
        ]
        changes_df = self._scan(
            list(filter(self._is_complete, candidates)), self.columns | DELTA_COLUMNS
        )
        return changes_df.filter(~F.col("_deleted")).select(*self.columns)

    def replace(self, rows: DataFrame) -> None:
        """Replace the contents of the table with `rows`."""
        self._write(rows.select(self._typed_columns()), self.version() + 1, "full")

    def merge(
        self,
        rows: DataFrame,
        *,
        delete_when: Column | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert `rows`, treating those that match `delete_when` as deletes. `rows` must be unique by key.

        Passing `version` makes the merge idempotent: it is skipped if the table is already at or past that version.
        """
        current_version = self.version()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        is_deleted = (
            F.lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        )
        metadata_columns = F.lit(version).cast("bigint").alias(
            "_version"
        ), is_deleted.alias("_deleted")
        self._write(
            rows.select(*self._typed_columns(), *metadata_columns), version, "delta"
        )
        self._compact(version)

    def expired_folders(self) -> list[str]:
        """List folders older than every active commit. A retention job may delete them once they have no readers."""
        min_active_version = min(
            (commit.version for commit in self._needed_commits()), default=0
        )
        return [
            commit.folder
            for commit in self._commits()
            if commit.version < min_active_version
        ]

    def _compact(self, version: int) -> None:
        if _count_deltas(self._needed_commits()) >= self.max_deltas:
            self._write(self.read(), version, "full")

    def _typed_columns(self) -> list[Column]:
        return [F.col(name).cast(data_type) for name, data_type in self.columns.items()]

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        files.write_with_marker(
            rows,
            workspace.new_folder_path(self.spark, f"{version:012d}-{kind}", self.path),
        )

    def _scan(self, commits: Sequence[Commit], columns: Mapping[str, str]) -> DataFrame:
        if not commits:
            return create_empty_table(self.spark, columns)
        return (
            self.spark.read.schema(to_ddl(columns))
            .parquet(*[commit.folder for commit in commits])
            .select(*columns)
        )

    def _commits(self) -> list[Commit]:
        """List all commits, including incomplete ones, oldest first."""
        matches = filter(
            None,
            map(COMMIT_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.path)),
        )
        return [
            Commit(int(match["version"]), match["kind"], f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _is_complete(self, commit: Commit) -> bool:
        return files.is_complete(self.spark, commit.folder)

    def _needed_commits(self, version: int | None = None) -> list[Commit]:
        """List the complete commits from `version` back to the most recent full snapshot."""
        required_commits = []
        for commit in reversed(self._commits()):
            is_candidate = commit.kind != "partial" and (
                version is None or commit.version <= version
            )
            if is_candidate and self._is_complete(commit):
                required_commits.append(commit)
                if commit.kind == "full":
                    break
        return required_commits


class BucketedTable(UpsertTable):
    """An `UpsertTable` that is hash-partitioned on the first key column into a fixed number of `buckets`.

    A lookup scans only the buckets that contain its keys. Each bucket is compacted into a *partial* commit after
    `max_deltas` merges have modified it. A plain `UpsertTable` can also read the table until folders are expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        buckets: int,
        max_deltas: int = 16,
    ):
        super().__init__(spark, path, columns, keys, max_deltas)
        self.buckets = buckets

    def read_keys(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows that match `rows` on the first key column."""
        lookup_keys_df = rows.select(self.keys[0]).distinct()
        buckets = [
            bucket for (bucket,) in rows.select(self._bucket()).distinct().collect()
        ]
        commits = [commit for history in self._histories(buckets) for commit in history]
        return self._combine(
            commits, lambda df: df.join(lookup_keys_df, self.keys[0], "left_semi")
        )

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.keys[0]).cast(self.columns[self.keys[0]])),
            F.lit(self.buckets),
        )

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        folder = workspace.new_folder_path(
            self.spark, f"{version:012d}-{kind}", self.path
        )
        files.write_with_marker(
            rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket"),
            folder,
            "bucket",
        )

    def _compact(self, version: int) -> None:
        if version < self.max_deltas - 1:
            return
        candidates = [
            hist
            for hist in self._histories(range(self.buckets))
            if _count_deltas(hist) >= self.max_deltas
        ]
        if commits := [
            commit
            for hist in candidates
            if hist[0].version == version
            for commit in hist
        ]:
            self._write(self._combine(commits, lambda rows: rows), version, "partial")

    def _needed_commits(self, version: int | None = None) -> list[Commit]:
        return [
            commit
            for history in self._histories(range(self.buckets), version)
            for commit in history
        ]

    def _histories(
        self, buckets: Iterable[int], version: int | None = None
    ) -> list[list[Commit]]:
        """List each bucket's commits from `version` back to its most recent snapshot."""
        histories = {f"bucket={bucket}": [] for bucket in buckets}
        pending_buckets = set(histories)
        for commit in reversed(self._commits()):
            if (
                pending_buckets
                and (version is None or commit.version <= version)
                and self._is_complete(commit)
            ):
                commit_buckets = pending_buckets.intersection(
                    files.list_names(self.spark, commit.folder)
                )
                for name in commit_buckets:
                    histories[name].append(
                        commit._replace(folder=f"{commit.folder}/{name}")
                    )
                pending_buckets -= {
                    "delta": set(),
                    "partial": commit_buckets,
                    "full": set(histories),
                }[commit.kind]
        return list(histories.values())


def _count_deltas(commits: Iterable[Commit]) -> int:
    return sum(commit.kind == "delta" for commit in commits)
