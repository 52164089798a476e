"""Comorbidity scoring and cohort analytics on Apache Spark."""

from morbiscope.codesets import (
    DATABASE_RULES,
    MAIN_RULES,
    Category,
    CodeSet,
    published_code_set,
)
from morbiscope.errors import DatabaseError, InputError
from morbiscope.operators.scoring import score
from morbiscope.session import build_session
from morbiscope.sources.tables import Tables

__all__ = [
    "DATABASE_RULES",
    "MAIN_RULES",
    "Category",
    "CodeSet",
    "DatabaseError",
    "InputError",
    "Tables",
    "build_session",
    "published_code_set",
    "score",
]
