from datetime import date

import pytest
from morbiscope.sources import extracts
from tests.support import as_dict, to_sorted_rows, session_settings, make_df_from_tuples

# All lines, including the malformed ones, are synthetic test data.
EXPECTED_STATUS_BY_LINE = {
    None: "blank",
    "": "blank",
    " ": "field_count",
    "person_id": "header",
    "person_id|a|b|c|d|e": "header",
    '1|32840|2015-01-01||"a|b"|ICD9CM': "field_count",
    "|32840|2015-01-01||042|ICD9CM": "bad_person",
    "-1|x|x||042|ICD9CM": "bad_person",
    "1\n|32840|||042|ICD9CM": "bad_person",
    "1234567890123456789|||||": "bad_person",
    "1|1234567890|x|||": "bad_type",
    "1|３２|||042|": "bad_type",
    "1||2015-02-29|||": "bad_date",
    "1||0000-01-01|||": "bad_date",
    "1|||2015-01-01 00:00||": "bad_date",
    "007|||||": "valid",
    '1|032840|0001-01-01|9999-12-31| "042|ICD9CM ': "valid",
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_lines_assigns_first_matching_status(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_df = extracts.parse_lines(
            make_df_from_tuples(
                spark, [(line,) for line in EXPECTED_STATUS_BY_LINE], line_text="string"
            )
        )
        assert (
            as_dict(parsed_df.select("line_text", "status")) == EXPECTED_STATUS_BY_LINE
        )
        assert set(
            to_sorted_rows(
                extracts.filter_rejected_lines(parsed_df).drop("line_text", "status")
            )
        ) == {(None,) * 6}
        assert to_sorted_rows(
            extracts.filter_valid_lines(parsed_df).drop("line_text", "status")
        ) == [
            (1, 32840, date.min, date.max, ' "042', "ICD9CM "),
            (7, None, None, None, None, None),
        ]
