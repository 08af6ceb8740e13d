"""Tests for text and key cleaning, numeric parsing, value labels and column-level survey rules."""

import math
import re

import pytest
from pyspark.sql import functions as F

from tallario import study
from tallario.errors import MissingColumnsError
from tallario.functions import cells, records
from tallario.functions.sqltext import literal
from tallario.operators import cleaning
from tallario.workspace import literal_table
from tests.support import physical_plan


def make_df(spark, values, schema="cell string"):
    return literal_table(
        spark,
        [value if isinstance(value, tuple) else (value,) for value in values],
        schema,
    )


def collect_column(df, column="cell"):
    return [row[0] for row in df.select(column).collect()]


def test_whitespace_pattern_matches_exactly_unicode_whitespace(spark):
    chars_df = spark.range(0x3100).selectExpr(
        "decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE') AS cell"
    )
    assert sorted(
        collect_column(chars_df.filter(F.col("cell").rlike(cells.WHITESPACE_PATTERN)))
    ) == sorted(cells.WHITESPACE)


def test_sql_literal_round_trips_special_characters(spark):
    texts = ["it's", "back\\slash\\", "${system:user.name}", "100% _\n--", "\\u0041"]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_clean_text_trims_whitespace_and_converts_blanks_to_null(spark):
    expected = {
        " ": None,
        "\t": None,
        None: None,
        " NA\u00a0": None,
        "N/A": None,
        "nan": None,
        "NULL": None,
    }
    expected |= {
        " 13": "13",
        "013": "013",
        "na": "na",
        "NA,N/A": "NA,N/A",
        ",": ",",
        "\u2003a  b\n": "a  b",
    }
    cleaned_df = cleaning.clean_text(make_df(spark, expected))
    assert (
        collect_column(cleaned_df)
        == collect_column(cleaning.clean_text(cleaned_df))
        == list(expected.values())
    )


def test_key_cleaning_removes_bom_and_collapses_whitespace(spark):
    expected = {
        "      300000001  2": "300000001 2",
        "\ufeff 1\t\ufeff\u00a02 ": "1 2",
        "01": "01",
    }
    expected |= {"\ufeff": None, " n\ufeffan ": None, "N A": "N A", None: None}
    assert collect_column(
        cleaning.clean_text(make_df(spark, expected), keys=["cell"])
    ) == list(expected.values())


@pytest.mark.parametrize(
    ("reading", "expected"),
    [
        (cleaning.KEEP_MISSING_CODES, [9998, 96, 96, 96, 999, 99.97, -98]),
        (cleaning.MATCH_BY_VALUE, [None, None, None, None, None, None, -98]),
        (cleaning.MATCH_BY_STRING, [None, None, None, 96, None, None, -98]),
        (
            cleaning.MissingCodePolicy(study.SHORT_MISSING_CODES, by_spelling=True),
            [None, None, None, 96, 999, 99.97, -98],
        ),
    ],
)
def test_missing_codes_match_by_value_or_by_string(spark, reading, expected):
    raw_df = make_df(spark, ["9998", "96", "96.0", "096", "999", "99.97", "-98"])
    assert (
        collect_column(cleaning.parse_numeric_columns(raw_df, ["cell"], reading))
        == expected
    )


def test_number_parses_only_finite_decimals(spark):
    expected = {"-.5": -0.5, "2.": 2.0, "+1E2": 100.0, "007": 7.0}
    expected |= dict.fromkeys(
        [
            "1,5",
            "12d",
            "1f",
            "inf",
            "NaN",
            "1e999",
            "0x1p3",
            ".",
            "--",
            "1 2",
            "٣",
            "1\n",
        ]
    )
    assert collect_column(make_df(spark, expected), cells.number("cell")) == list(
        expected.values()
    )


def test_normalize_module_prefixes_columns_except_join_keys(spark):
    schema = "src_row bigint, id1 string, qhcluster string, caseid string, hwidx string, `a.b` string, hhid string"
    df = cleaning.normalize_module(
        make_df(spark, [(1, "2024", "7", " 1  2", "1", " x ", " 1")], schema),
        study.REC44,
    )
    assert df.first().asDict() == {
        "src_row": 1,
        "caseid": "1 2",
        "ninio_idx": "1",
        "c44_a.b": "x",
        "c44_hhid": "1",
    }


def test_variables_are_scaled_labelled_or_skipped(spark):
    coded_df = make_df(
        spark,
        [("-201", "11.0"), ("98", "96"), (None, "14")],
        "hw70 string, hv201 string",
    )
    derived_df = cleaning.derive_variables(coded_df, study.VARIABLES)
    assert derived_df.columns == ["hw70", "hv201", "haz_score", "agua"]
    assert collect_column(derived_df, "haz_score") == [-2.01, None, None]
    assert collect_column(derived_df, "agua") == [
        "Agua por red pública (dentro)",
        None,
        None,
    ]


def test_select_required_reports_all_missing_columns(spark):
    with pytest.raises(
        MissingColumnsError, match="rec44 lacks required columns: hw1, hw70"
    ):
        cleaning.select_required(make_df(spark, []), ["hw1", "cell", "hw70"], "rec44")


def test_complete_cases_ignores_missing_columns(spark):
    df = make_df(spark, [(1, None), (None, 2)], "a int, b int")
    assert collect_column(cleaning.complete_cases(df, ["a", "absent"]), "a") == [1]
    assert cleaning.complete_cases(df).isEmpty()


def test_reorder_columns_puts_leading_first_and_sorts_rest_by_code_point(spark):
    df = make_df(spark, [], "b int, Z int, hhid int, a int, caseid int")
    assert cleaning.reorder_columns(df, ["caseid", "absent", "hhid"]).columns == [
        "caseid",
        "hhid",
        "Z",
        "a",
        "b",
    ]


def test_haz_of_exactly_minus_two_is_not_stunted(spark):
    scores_df = make_df(spark, [-2.01, -2.0, None], "haz_score double")
    assert collect_column(scores_df, records.stunting_flag()) == [1, 0, None]
    assert collect_column(scores_df, records.stunting_flag(unmeasured=0)) == [1, 0, 0]


def test_child_key_and_record_level_depend_on_non_null_keys(spark):
    keys = [("30 01", "30 01 2", "1"), ("3001", "3001 2", None), ("3001", None, None)]
    df = make_df(spark, keys, "hhid string, caseid string, ninio_idx string")
    assert collect_column(df, records.child_key()) == ["3001-2-1", None, None]
    assert collect_column(df, records.record_level()) == ["nino", "mujer", "hogar"]


def test_pack_unpack_round_trip_matches_clean_text(spark):
    # Synthetic edge cases, not taken from real data.
    values = [
        None,
        "",
        " ",
        " 07 ",
        "1 2",
        " 1  -2 ",
        "NA",
        "a,b",
        ",",
        "%",
        "%c",
        "%p,%%c",
        "\u00a0ñ\t",
        "x\ny",
        '"',
    ]
    df = make_df(
        spark,
        [(a, b, a) for a in values for b in values],
        "a string, `b.c` string, d string",
    )
    packed_df = cleaning.pack_columns(df, df.columns, "packed").select("packed")
    assert (
        cleaning.unpack_columns(packed_df).collect()
        == cleaning.clean_text(df).collect()
    )


def test_packing_overhead_is_one_byte_per_value(spark):
    df = make_df(
        spark, [(" 1", None, "-20 ", " ")], "a string, b string, c string, d string"
    )
    assert collect_column(
        cleaning.pack_columns(df, df.columns, "packed"), "packed"
    ) == ["1,,-20,"]


def test_packing_uses_one_regex_per_row(spark):
    df = spark.range(1).selectExpr("string(id) AS a", "string(-id) AS b")
    plan = physical_plan(cleaning.pack_columns(df, df.columns, "packed"))
    assert len(re.findall("RLIKE|regexp_", plan)) == 1


def test_packing_handles_very_wide_rows(spark):
    df = make_df(
        spark, [([" 1"] * 20_000,), ([" 1"] * 19_999 + ["2,3"],)], "cell array<string>"
    )
    assert collect_column(df, cells.cleaned_line("cell", 20_000)) == [
        "1," * 19_999 + last for last in ("1", "2%c3")
    ]
