"""The built-in code set: 17 disease categories in ICD-9-CM and ICD-10."""

from functools import cache
from typing import NamedTuple

from morbiscope.codesets.model import Category, CodeSet
from morbiscope.errors import InputError


class Definition(NamedTuple):
    name: str
    weight: int
    revised_weight: int
    icd9: str
    icd10: str
    superseded_by: int | None = None


# Categories and code ranges are from Quan et al. 2005 (Medical Care 43(11), table 1), with dots removed. `weight` is
# the original 1987 weight (Journal of Chronic Diseases 40(5)) and `revised_weight` is from Quan et al. 2011 (American
# Journal of Epidemiology 173(6)).
DEFINITIONS = {
    1: Definition("Myocardial infarction", 1, 0, "410 412", "I21-I22 I252"),
    2: Definition(
        "Congestive heart failure",
        weight=1,
        revised_weight=2,
        icd9="39891 40201 40211 40291 40401 40403 40411 40413 40491 40493 4254-4259 428",
        icd10="I099 I110 I130 I132 I255 I420 I425-I429 I43 I50 P290",
    ),
    3: Definition(
        "Peripheral vascular disease",
        weight=1,
        revised_weight=0,
        icd9="0930 4373 440-441 4431-4439 4471 5571 5579 V434",
        icd10="I70-I71 I731 I738-I739 I771 I790 I792 K551 K558-K559 Z958-Z959",
    ),
    4: Definition(
        "Cerebrovascular disease", 1, 0, "36234 430-438", "G45-G46 H340 I60-I69"
    ),
    5: Definition("Dementia", 1, 2, "290 29410-29411 3312", "F00-F03 F051 G30 G311"),
    6: Definition(
        "Chronic pulmonary disease",
        weight=1,
        revised_weight=1,
        icd9="4168-4169 490-496 500-505 5064 5081 5088",
        icd10="I278-I279 J40-J47 J60-J67 J684 J701 J703",
    ),
    7: Definition(
        "Connective tissue disease",
        weight=1,
        revised_weight=1,
        icd9="4465 7100-7104 7140-7142 7148 725",
        icd10="M05-M06 M315 M32-M34 M351 M353 M360",
    ),
    8: Definition("Peptic ulcer disease", 1, 0, "531-534", "K25-K28"),
    9: Definition(
        "Mild liver disease",
        weight=1,
        revised_weight=2,
        icd9="07022-07023 07032-07033 07044 07054 0706 0709 570-571 5733-5734 5738-5739 V427",
        icd10="B18 K700-K703 K709 K713-K715 K717 K73-K74 K760 K762-K764 K768-K769 Z944",
        superseded_by=15,
    ),
    10: Definition(
        "Diabetes without complications",
        weight=1,
        revised_weight=0,
        icd9="2500-2503 2508-2509",
        icd10="E100-E101 E106 E108-E111 E116 E118-E121 E126 E128-E131 E136 E138-E141 E146 E148-E149",
        superseded_by=11,
    ),
    11: Definition(
        "Diabetes with complications",
        weight=2,
        revised_weight=1,
        icd9="2504-2507",
        icd10="E102-E105 E107 E112-E115 E117 E122-E125 E127 E132-E135 E137 E142-E145 E147",
    ),
    12: Definition(
        "Hemiplegia or paraplegia",
        weight=2,
        revised_weight=2,
        icd9="3341 342-343 3440-3446 3449",
        icd10="G041 G114 G801-G802 G81-G82 G830-G834 G839",
    ),
    13: Definition(
        "Renal disease",
        weight=2,
        revised_weight=1,
        icd9="40301 40311 40391 40402-40403 40412-40413 40492-40493 582 5830-5832 5834 5836-5837 585-586 5880 "
        "V420 V451 V56",
        icd10="I120 I131 N032-N037 N052-N057 N18-N19 N250 Z490-Z492 Z940 Z992",
    ),
    14: Definition(
        "Cancer (including leukemia and lymphoma)",
        weight=2,
        revised_weight=2,
        icd9="140-165 170-172 174-176 179-195 200-208 2386",
        icd10="C00-C26 C30-C34 C37-C41 C43 C45-C58 C60-C76 C81-C85 C88 C90-C97",
        superseded_by=16,
    ),
    15: Definition(
        "Moderate or severe liver disease",
        weight=3,
        revised_weight=4,
        icd9="4560-4562 5722-5724 5728",
        icd10="I850 I859 I864 I982 K704 K711 K721 K729 K765-K767",
    ),
    16: Definition("Metastatic cancer", 6, 6, "196-199", "C77-C80"),
    17: Definition("AIDS", 6, 4, "042-044", "B20-B22 B24"),
}
WEIGHT_COLUMNS = ("weight", "revised_weight")


def expand_ranges(ranges: str) -> list[str]:
    """Expand prefixes and inclusive ranges into a list, e.g. "042-044 B24" becomes 042, 043, 044 and B24."""
    prefixes = []
    for item in ranges.split():
        start, _, end = item.partition("-")
        if not end:
            prefixes.append(item)
            continue
        letters = start.rstrip("0123456789")
        low, high = start[len(letters) :], end.removeprefix(letters)
        if not (
            len(end) == len(start)
            and len(high) == len(low)
            and high.isdecimal()
            and low <= high
        ):
            raise InputError(
                f"{item!r} is not an ascending range of prefixes that differ only in their final digits"
            )
        prefixes.extend(
            f"{letters}{number:0{len(low)}d}"
            for number in range(int(low), int(high) + 1)
        )
    return prefixes


@cache
def published_code_set() -> CodeSet:
    """Return the default code set. Use `to_table` to convert it to a DataFrame."""
    categories = [
        Category(
            category_id=category_id,
            name=definition.name,
            prefixes=tuple(expand_ranges(f"{definition.icd9} {definition.icd10}")),
            weights={column: getattr(definition, column) for column in WEIGHT_COLUMNS},
            superseded_by=definition.superseded_by,
        )
        for category_id, definition in DEFINITIONS.items()
    ]
    return CodeSet(categories, WEIGHT_COLUMNS)
