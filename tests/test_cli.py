from pathlib import Path

import pytest

from morbiscope import cli
from morbiscope.plans.catalog import JOBS
from morbiscope.sources import files, workspace
from tests.support import as_dict, make_diagnosis, make_person, write_tables


@pytest.fixture
def data(spark, tmp_path):
    diagnoses = [
        make_diagnosis(1, "42.8"),
        make_diagnosis(1, "B20", "2010-01-01"),
        make_diagnosis(2, "N18"),
    ]
    return write_tables(
        tmp_path / "data", diagnoses=diagnoses, persons=[make_person(1), make_person(2)]
    )


def test_every_job_has_help(capsys):
    for args in ([], *([name] for name in JOBS)):
        with pytest.raises(SystemExit) as exc_info:
            cli.main([*args, "--help"])
        assert exc_info.value.code == 0
    assert "--weight-column" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, data, tmp_path):
    output_path = str(tmp_path / "scores")
    options = [
        "--since",
        "2015-01-01",
        "--rules",
        "database",
        "--weight-column",
        "revised_weight",
    ]
    assert (
        cli.main(["score_lifetime", data, *options, "--to-parquet", output_path]) == 0
    )
    assert as_dict(spark.read.parquet(output_path)) == {1: 2, 2: 1}


def test_results_are_printed_or_exported(data, tmp_path, capsys):
    assert cli.main(["score_lifetime", data]) == 0
    assert "comorbidity_score" in capsys.readouterr().out
    assert cli.main(["score_lifetime", data, "--to-csv", str(tmp_path / "csv")]) == 0
    assert [file.read_text() for file in tmp_path.glob("csv/*.csv")] == [
        "person_id,comorbidity_score\n1,6\n2,2\n"
    ]


def test_existing_output_is_overwritten_only_with_replace_flag(spark, data, tmp_path):
    output_path = str(tmp_path / "scores")
    spark.range(1).write.parquet(output_path)
    assert cli.main(["score_lifetime", data, "--to-parquet", output_path]) == 1
    assert spark.read.parquet(output_path).columns == ["id"]
    assert (
        cli.main(["score_lifetime", data, "--to-parquet", output_path, "--replace"])
        == 0
    )
    assert as_dict(spark.read.parquet(output_path)) == {1: 6, 2: 2}


def test_run_cleans_up_intermediate_tables_and_restores_spark_conf(
    spark, data, tmp_path
):
    (Path(data) / "code_set.parquet").unlink()
    shared_dir = workspace.get_shared_folder(spark)
    output_path = str(tmp_path / "scores")
    initial_state = files.list_names(spark, shared_dir), spark.conf.getAll
    assert (
        cli.main(
            [
                "score_with_codes",
                data,
                "--published-code-set",
                "--check-every-file",
                "--to-parquet",
                output_path,
            ]
        )
        == 0
    )
    assert (files.list_names(spark, shared_dir), spark.conf.getAll) == initial_state
    assert as_dict(spark.read.parquet(output_path).drop("codes")) == {1: 6, 2: 2}


def test_invalid_input_prints_error_and_returns_nonzero_exit_code(data, capsys):
    assert cli.main(["score_date_window", data, "--since", "yesterday"]) == 1
    assert "since must be a date written YYYY-MM-DD" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []
