"""Code sets that map diagnosis codes to disease categories, and the rules for matching codes against them."""

from morbiscope.codesets.model import Category, CodeSet
from morbiscope.codesets.published import published_code_set
from morbiscope.codesets.rules import DATABASE_RULES, MAIN_RULES, RULES, Rules

__all__ = [
    "DATABASE_RULES",
    "MAIN_RULES",
    "RULES",
    "Category",
    "CodeSet",
    "Rules",
    "published_code_set",
]
