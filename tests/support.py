"""Helpers for building small input tables and comparing results. All patient records in the tests are synthetic."""

import datetime
import itertools
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from morbiscope import published_code_set
from morbiscope.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
PARSERS = {
    "date": datetime.date.fromisoformat,
    "timestamp_ntz": datetime.datetime.fromisoformat,
}

_ids = itertools.count(1_000_000)


def make_person(person_id, birth_date="1960-01-01", **overrides):
    return {
        "person_id": person_id,
        "birth_datetime": birth_date,
        "year_of_birth": int((birth_date or "1960")[:4]),
        **overrides,
    }


def make_diagnosis(
    person_id, code, start="2015-06-01", vocabulary="ICD10CM", **overrides
):
    """Build a problem-list diagnosis record with a unique ID."""
    return {
        "condition_occurrence_id": next(_ids),
        "person_id": person_id,
        "condition_type_concept_id": 32840,
        "condition_start_date": start,
        "condition_source_value": code,
        "condition_source_concept_vocabulary_id": vocabulary,
        **overrides,
    }


def change(change_id, changed_at, operation, diagnosis_id, person_id=None, code=None):
    diagnosis = {} if person_id is None else make_diagnosis(person_id, code)
    return {
        **diagnosis,
        "change_id": change_id,
        "changed_at": changed_at,
        "operation": operation,
        "condition_occurrence_id": diagnosis_id,
    }


def make_visit(visit_id, person_id, start, end=None, kind=9202, **overrides):
    dates = {"visit_start_date": start, "visit_end_date": end}
    return {
        "visit_occurrence_id": visit_id,
        "person_id": person_id,
        "visit_concept_id": kind,
        **dates,
        **overrides,
    }


def make_cohort_entry(
    entry_id, person_id, index_date, cohort="treated", end="2030-01-01"
):
    dates = {"index_date": index_date, "follow_up_end_date": end}
    return {
        "entry_id": entry_id,
        "cohort_name": cohort,
        "person_id": person_id,
        **dates,
    }


def make_arrow_table(schema, rows):
    """Build an Arrow table with the given schema from dicts. Missing values are null; dates may be ISO strings."""

    def parse_value(row, name):
        value = row.get(name)
        return (
            PARSERS[schema[name]](value)
            if isinstance(value, str) and schema[name] in PARSERS
            else value
        )

    arrays = {
        name: pa.array([parse_value(row, name) for row in rows], ARROW_TYPES[dtype])
        for name, dtype in schema.items()
    }
    return pa.table(arrays)


def make_input_df(spark, table_name, rows):
    """Build a DataFrame from `rows` using the schema of the input table `table_name`."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS[table_name], rows))


def make_df_from_tuples(spark, rows, **schema):
    return spark.createDataFrame(
        make_arrow_table(schema, [dict(zip(schema, row, strict=True)) for row in rows])
    )


def write_tables(folder, appendable_tables=(), **tables):
    """Write all input tables to `folder`. The code set defaults to the published one; other tables default to empty.

    Tables in `appendable_tables` are written as directories so that `append_file` can add files to them.
    """
    published_rows = [
        {
            "category_id": c.category_id,
            "category": c.name,
            "prefixes": c.prefixes,
            "superseded_by": c.superseded_by,
        }
        | dict(c.weights)
        for c in published_code_set().categories
    ]
    Path(folder).mkdir(exist_ok=True)
    for table_name, schema in SCHEMAS.items():
        rows = tables.get(
            table_name, published_rows if table_name == "code_set" else []
        )
        if table_name in appendable_tables:
            append_file(folder, table_name, rows)
        else:
            pq.write_table(
                make_arrow_table(schema, rows), Path(folder) / f"{table_name}.parquet"
            )
    return str(folder)


def append_file(folder, table_name, rows):
    """Atomically add a Parquet file to a table directory and return its path."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    file_path = table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], rows), table_dir / "_incomplete"
    )
    return (table_dir / "_incomplete").rename(file_path)


def run_sql(data_dir, sql):
    """Return a DuckDB relation for `sql` over the tables in `data_dir`."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection.sql(sql)


def to_sorted_rows(result):
    """Return DataFrame or list rows as tuples, sorted on non-float values so rounding cannot affect the order."""
    rows = result if isinstance(result, list) else result.collect()
    return sorted(
        map(tuple, rows),
        key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)],
    )


def as_dict(df):
    """Collect a two-column DataFrame into a dict, asserting that its keys are unique."""
    rows = df.collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def assert_same_rows(actual, expected):
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stop(Exception):
    """Raised to simulate a job being killed."""


def inject_failure_once(
    monkeypatch, target, name, when=lambda *args, **kwargs: True, after=False
):
    """Patch `target.name` to raise `Stop` on the first call matching `when`, before or after running the original."""
    original = getattr(target, name)

    def fail_once(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        monkeypatch.setattr(target, name, original)
        if after:
            original(*args, **kwargs)
        raise Stop

    monkeypatch.setattr(target, name, fail_once)
