"""CLI: `python -m morbiscope JOB DATA_DIR [options]`. Each job's keyword-only parameters are exposed as options."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame

from morbiscope.codesets import RULES, Rules
from morbiscope.errors import DatabaseError, InputError
from morbiscope.plans.catalog import JOBS
from morbiscope.session import build_session
from morbiscope.sources import exports, files
from morbiscope.sources.database import Database
from morbiscope.sources.tables import CHECK_EVERY_FILE, USE_PUBLISHED_CODE_SET
from morbiscope.sources.workspace import has_shared_folder, scoped_workspace

# Credentials come from the environment, which keeps them out of process listings and shell histories.
USER_ENV_VAR = "MORBISCOPE_DATABASE_USER"
PASSWORD_ENV_VAR = "MORBISCOPE_DATABASE_PASSWORD"


def _get_rules(name: str) -> Rules:
    if name not in RULES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(RULES)}")
    return RULES[name]


def _database_from_url(url: str) -> Database:
    return Database(url, os.environ.get(USER_ENV_VAR), os.environ.get(PASSWORD_ENV_VAR))


# `add_argument` kwargs for each parameter type annotation. Other types are parsed as strings.
ARGUMENT_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Rules: {"type": _get_rules, "metavar": "|".join(RULES)},
    Database
    | None: {
        "type": _database_from_url,
        "metavar": "JDBC_URL",
        "help": f"credentials come from ${USER_ENV_VAR} and ${PASSWORD_ENV_VAR}",
    },
}
SETTING_FLAGS = {
    "--published-code-set": (
        USE_PUBLISHED_CODE_SET,
        "use the built-in code set in place of the table code_set",
    ),
    "--check-every-file": (
        CHECK_EVERY_FILE,
        "check the columns of every input file, not only of one per table",
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="morbiscope", description="Comorbidity scoring and cohort analytics."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    return parser


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument(
        "data_dir",
        help="the folder that holds the input tables as <name>.parquet, or catalog:SCHEMA",
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            kwargs = {
                "help": "default: %(default)s",
                **ARGUMENT_KWARGS_BY_TYPE.get(parameter.annotation, {}),
            }
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                **kwargs,
            )
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--to-parquet",
        metavar="FOLDER",
        help="write the result instead of showing a few rows",
    )
    output_group.add_argument(
        "--to-csv",
        metavar="FOLDER",
        help="the same as CSV, ordered by the first column",
    )
    parser.add_argument(
        "--replace", action="store_true", help="let those two replace an earlier result"
    )
    for flag, (config_key, help_text) in SETTING_FLAGS.items():
        parser.add_argument(
            flag,
            dest="settings",
            action="append_const",
            const=config_key,
            default=[],
            help=help_text,
        )


def _run_job(
    job: str,
    to_parquet: str | None,
    to_csv: str | None,
    replace: bool,
    settings: list[str],
    **options: object,
) -> None:
    spark = build_session()
    output_dir = to_parquet or to_csv
    if output_dir and not replace and files.list_names(spark, output_dir):
        raise InputError(
            f"{output_dir} is not empty; pass --replace to replace an earlier result"
        )
    with ExitStack() as stack:
        for config_key in settings:
            spark.conf.set(config_key, "true")
            stack.callback(spark.conf.unset, config_key)
        if has_shared_folder(spark):
            stack.enter_context(scoped_workspace(spark))
        result = JOBS[job](spark, **options)
        if to_parquet:
            exports.write_parquet(result, to_parquet)
        elif to_csv:
            exports.write_csv(result, to_csv, order_by=result.columns[0])
        else:
            result.show(truncate=80)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("morbiscope").setLevel(logging.INFO)
    try:
        _run_job(**options)
    except (InputError, DatabaseError) as error:
        print(f"morbiscope: {error}", file=sys.stderr)
        return 1
    return 0
