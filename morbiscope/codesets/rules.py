"""The two rule sets for matching diagnosis codes against code set prefixes.

The main rules are the default. The database rules reproduce score tables built by in-database scripts, so that
such tables can be replaced or reconciled. The rule sets differ in four cases:

    code                          main rules    database rules
    V42.7XXA under ICD10CM        dropped       kept
    V43.4 without a vocabulary    kept          dropped
    362.341                       36234         no match
    42.8                          no match      428
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column
from pyspark.sql import functions as F

from morbiscope.functions.codes import MIN_PREFIX_LENGTH, remove_dots

ICD9 = "ICD9CM"
ICD10 = "ICD10CM"

# ICD-9 prefixes for transplants, grafts and dialysis that mean transport accidents in ICD-10.
AMBIGUOUS_PREFIXES = ("V420", "V427", "V434", "V451", "V56")
# The equivalent list for the database rules, which check it against the start of the code itself.
DATABASE_AMBIGUOUS_CODES = ("V420", "V4276", "V434", "V451", "V56")
# Prefixes that require an exact match under the database rules.
DATABASE_EXACT_MATCH_CODES = ("36234",)


class Rules(ABC):
    """Base class for matching codes and filtering the matches. Matching is always case- and whitespace-sensitive."""

    name: str

    @abstractmethod
    def matches(self, code: Column, prefix: Column) -> Column:
        """Return whether the raw `code` matches a code set prefix of 3 to 5 characters."""

    @abstractmethod
    def keeps(self, code: Column, prefix: Column, vocabulary: Column) -> Column:
        """Return whether a match passes the filter for codes that are ambiguous between ICD-9 and ICD-10."""

    def __repr__(self) -> str:
        return self.name


class MainRules(Rules):
    """Matches three-character prefixes against the raw code and longer ones against the code with dots removed."""

    name = "main"

    def matches(self, code: Column, prefix: Column) -> Column:
        return (
            F.when(F.length(prefix) == MIN_PREFIX_LENGTH, code)
            .otherwise(remove_dots(code))
            .startswith(prefix)
        )

    def keeps(self, code: Column, prefix: Column, vocabulary: Column) -> Column:
        return ~(prefix.isin(*AMBIGUOUS_PREFIXES) & vocabulary.eqNullSafe(ICD10))


class DatabaseRules(Rules):
    """Matches all prefixes against the code with dots removed and treats a null vocabulary as ICD-10."""

    name = "database"

    def matches(self, code: Column, prefix: Column) -> Column:
        undotted = remove_dots(code)
        return F.when(
            prefix.isin(*DATABASE_EXACT_MATCH_CODES), undotted == prefix
        ).otherwise(undotted.startswith(prefix))

    def keeps(self, code: Column, prefix: Column, vocabulary: Column) -> Column:
        # Check the prefix first so that the regex only runs on the few codes that start with V.
        is_ambiguous = prefix.startswith("V") & remove_dots(code).rlike(
            f"^({'|'.join(DATABASE_AMBIGUOUS_CODES)})"
        )
        return ~(is_ambiguous & (vocabulary.isNull() | (vocabulary == ICD10)))


MAIN_RULES = MainRules()
DATABASE_RULES = DatabaseRules()
RULES = {rules.name: rules for rules in (MAIN_RULES, DATABASE_RULES)}
