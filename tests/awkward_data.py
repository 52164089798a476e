"""Generate a small dataset that is dense in edge cases. All records and corrupt values are synthetic.

The data is skewed so that one person has a third of the rows, and dates cluster around the jobs' window boundaries.
The code set has nested, duplicate and malformed prefixes, as well as negative weights.
"""

import datetime
import random

PERSON_IDS = range(-2, 60)
HOT_PERSON = 7

PREFIXES = [
    "437",
    "4373",
    "43731",
    "428",
    "4281",
    "42.",
    "362",
    "36234",
    "042",
    "V42",
    "V420",
    "V427",
    "V434",
    "V451",
]
PREFIXES += [
    "V56",
    "V561",
    "I21",
    "E119",
    "é𝟙3",
    "A B",
    "a12",
    "K7",
    "K70401",
    "437.3",
    "",
    None,
]
CODES = [
    "437.3",
    "437.31",
    "43.73",
    "43.70",
    "437.0",
    "428.1",
    "42.81",
    "42.8",
    ".4281",
    "4.2.8.1",
    "...",
    ".",
    "",
]
CODES += [
    "362.34",
    "362.341",
    "042",
    "42",
    "V42.0",
    "V42.7XXA",
    "V42.76",
    "V4.34",
    "V43.4",
    "V45.11",
    "V56.1",
    "V5.6",
]
CODES += [
    "I21.4",
    "i21.4",
    " I21",
    "I21 ",
    "Ｉ21",
    "E11.9",
    "E-11.9",
    "é𝟙3.1",
    "A B",
    "a12.0",
    "K70.401",
    "R51",
    None,
]
CODES += ["E11" + "." * 3000 + "9", "see note " * 300]
VOCABULARIES = [
    "ICD9CM",
    "ICD9CM",
    "ICD10CM",
    "ICD10CM",
    "ICD10CM ",
    "icd10cm",
    "",
    None,
]
DAY_OFFSETS = [
    0,
    1,
    2,
    29,
    30,
    31,
    32,
    60,
    61,
    62,
    364,
    365,
    366,
    367,
    395,
    396,
    730,
    731,
    732,
    1500,
]


class _RandomValueGenerator(random.Random):
    def maybe(self, value, probability=0.9):
        return value if self.random() < probability else None

    def person_id(self):
        return HOT_PERSON if self.random() < 1 / 3 else self.choice(PERSON_IDS)

    def day(self):
        if self.random() < 0.04:
            return self.choice(
                [
                    datetime.date(1900, 1, 1),
                    datetime.date(2016, 2, 29),
                    datetime.date(2099, 12, 31),
                ]
            )
        return datetime.date(2015, 1, 2) + datetime.timedelta(self.choice(DAY_OFFSETS))

    def moment(self):
        return datetime.datetime.combine(
            self.day(), self.choice([datetime.time.min, datetime.time.max])
        )

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def diagnosis_values(self):
        return {
            "person_id": self.person_id(),
            "condition_type_concept_id": self.choice(
                [32840, 32840, 32840, 32840, 32827, 0, None]
            ),
            "condition_start_date": self.maybe(self.day()),
            "condition_end_date": self.maybe(self.day(), 0.3),
            "condition_source_value": self.choice(CODES),
            "condition_source_concept_vocabulary_id": self.choice(VOCABULARIES),
        }


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomValueGenerator(seed)
    visits = _generate_visits(rng)
    return {
        "code_set": _generate_code_set(rng),
        "study_code_sets": rng.with_repeats(_generate_study_code_sets(rng)),
        "persons": rng.with_repeats(_generate_persons(rng)),
        "visits": rng.with_repeats(visits),
        "diagnoses": rng.with_repeats(_generate_diagnoses(rng, visits)),
        "diagnosis_changes": rng.with_repeats(_generate_diagnosis_changes(rng)),
        "diagnosis_lines": _generate_extract_lines(rng),
        "cohort_entries": _generate_cohort_entries(rng),
        "deaths": [
            {"person_id": rng.choice(PERSON_IDS), "death_date": rng.maybe(rng.day())}
            for _ in range(40)
        ],
        "person_links": [
            {
                "person_id": rng.person_id(),
                "other_person_id": rng.maybe(rng.randrange(-9, 70)),
            }
            for _ in range(35)
        ],
        "concepts": [
            {
                "concept_id": concept_id,
                "vocabulary_id": rng.choice(VOCABULARIES[:5]),
                "concept_code": code or "0",
            }
            for concept_id, code in enumerate(rng.choices(CODES, k=40))
        ],
        "concept_links": rng.with_repeats(_generate_concept_relationships(rng)),
        "person_changes": rng.with_repeats(_generate_person_changes(rng)),
    }


def _generate_code_set(rng):
    category_ids = [-4, 0, 1, 2, 3, 63, 64, 2**40]
    return [
        {
            "category_id": category_id,
            "category": f"Disease {rng.randrange(6)}",
            "prefixes": rng.choices(PREFIXES, k=0 if category_id == 2 else 6),
            "weight": rng.choice([-2, 0, 1, 2, 3, 6]),
            "revised_weight": rng.choice([0, 0, 4]),
            "superseded_by": rng.choice([*category_ids, 99, None]),
        }
        for category_id in rng.sample(category_ids, len(category_ids))
    ]


def _generate_study_code_sets(rng):
    sizes = {"revision": (20, 7), "wide": (150, 90), "Wide": (5, 2)}
    return [
        {
            "code_set_name": name,
            "category": f"Disease {rng.randrange(num_categories)}",
            "prefix": rng.choice(PREFIXES),
            "weight": rng.choice([-3, 0, 1, 2, None]),
        }
        for name, (num_rows, num_categories) in sizes.items()
        for _ in range(num_rows)
    ]


def _generate_persons(rng):
    birth_dates = ["1899-05-05", "1936-02-29 23:59", "1965-01-03"] * 2
    return [
        {
            "person_id": person_id,
            "birth_datetime": (
                birth_dates[0]
                if person_id == HOT_PERSON
                else rng.choice([*birth_dates, None, rng.moment()])
            ),
            "year_of_birth": rng.choice([1939, 1940, 1949]),
            "gender_concept_id": rng.choice([8532, 8507, 0, None, None]),
            "care_site_id": rng.choice([1, 1, 1, 1, 2, None]),
        }
        for person_id in PERSON_IDS[:-4]
    ]


def _generate_visits(rng):
    return [
        {
            "visit_occurrence_id": visit_id,
            "person_id": rng.person_id(),
            "visit_concept_id": rng.choice([9201, 9201, 9202]),
            "visit_start_date": rng.day(),
            "visit_end_date": rng.maybe(rng.day()),
            "care_site_id": rng.choice([1, 2, None]),
            "claim_codes": rng.maybe(rng.choices(CODES, k=rng.randrange(5))),
            "claim_vocabulary_id": rng.choice(VOCABULARIES),
        }
        for visit_id in range(250)
    ]


def _generate_diagnoses(rng, visits):
    rows = []
    for diagnosis_id in range(900):
        visit = rng.choice(visits)
        person_override = (
            {"person_id": visit["person_id"]} if rng.random() < 0.7 else {}
        )
        extra_fields = {
            "condition_occurrence_id": diagnosis_id,
            "condition_source_concept_id": rng.maybe(rng.randrange(45)),
            "condition_concept_id": rng.maybe(rng.randrange(45)),
            "visit_occurrence_id": rng.maybe(visit["visit_occurrence_id"]),
            "recorded_at": rng.maybe(rng.moment()),
        }
        rows.append(rng.diagnosis_values() | person_override | extra_fields)
    return rows


def _generate_diagnosis_changes(rng):
    rows = []
    for change_id in range(400):
        operation = rng.choice("IUUDDd")
        header = {
            "change_id": change_id,
            "changed_at": datetime.datetime(2022, 1, rng.randint(1, 3)),
            "operation": operation,
            "condition_occurrence_id": rng.randrange(600, 950),
        }
        rows.append(
            header
            if operation == "D" or rng.random() < 0.05
            else header | rng.diagnosis_values()
        )
    return rows


def _generate_person_changes(rng):
    return [
        {
            "change_id": change_id,
            "changed_at": datetime.datetime(2022, 1, rng.randint(1, 3)),
            "operation": rng.choice("BBMMMm"),
            "person_id": rng.choice(PERSON_IDS),
            "birth_datetime": rng.maybe(rng.moment()),
            "merged_into_id": rng.maybe(rng.randrange(-5, 63)),
        }
        for change_id in range(130)
    ]


def _generate_extract_lines(rng):
    bad_values = [
        "",
        " 7",
        "7 ",
        "٧",
        "1" * 19,
        "1" * 10,
        "2015-02-30",
        "0000-01-01",
        "0001-01-01",
        "2015-1-1",
        "a|b",
        '"',
    ]
    bad_values += ["person_id", "1582-10-10", "437\r3", "437\n3", "\ufeff7"]
    rows = []
    for line_id in range(400):
        fields = [
            "" if value is None else str(value)
            for value in rng.diagnosis_values().values()
        ]
        if rng.random() < 0.4:
            fields[rng.randrange(len(fields))] = rng.choice(bad_values)
        text = rng.choice(["", None]) if rng.random() < 0.03 else "|".join(fields)
        rows.append(
            {
                "line_id": line_id,
                "file_name": rng.choice(["a.txt", "../b c.txt"]),
                "line_text": text,
            }
        )
    return rows


def _generate_cohort_entries(rng):
    return [
        {
            "entry_id": entry_id,
            "cohort_name": rng.choice(
                ["treated", "treated", "comparator", "comparator", "Treated"]
            ),
            "person_id": rng.person_id(),
            "index_date": rng.day(),
            "follow_up_end_date": max(rng.day(), rng.day()),
        }
        for entry_id in rng.sample(range(1000), 300)
    ]


def _generate_concept_relationships(rng):
    return [
        {
            "concept_id_1": rng.randrange(45),
            "concept_id_2": rng.randrange(45),
            "relationship_id": rng.choice(
                ["Is a", "Is a", "Is a", "Maps to", "Maps to", "is a"]
            ),
            "invalid_reason": rng.maybe("D", 0.1),
        }
        for _ in range(110)
    ]
