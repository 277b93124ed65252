"""Example-based and property-based tests for column expressions. All malformed strings are synthetic."""

import sys

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fitgrade import VEHICLES
from fitgrade.functions import cohorts, stats
from fitgrade.functions.documents import is_json_object
from fitgrade.functions.numbers import to_number
from fitgrade.functions.rules import rule_level, rule_token
from fitgrade.functions.text import (
    WHITE_SPACE,
    WHITE_SPACE_CLASS,
    canonical_label,
    fingerprint,
    first_integer,
    is_filled,
    normalize_code,
    strip,
    trigrams,
)
from fitgrade.sources.tables import create_small_dataframe
from tests.helpers import apply_column_function, assert_rows_equal, collect_rows

TEXT_FRAGMENTS = [
    *WHITE_SPACE,
    *VEHICLES.rule_levels,
    "STD",
    "No",
    "(",
    ")",
    "[",
    "]",
    "(5%)",
    "\u200b",
    "é",
    "😀",
    "4x4",
]
messy_texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=5).map("".join),
    min_size=200,
    max_size=200,
)


def drive_train(text):
    return normalize_code(text, VEHICLES.code_fixes["drive_train"])


def body_frame(text):
    return canonical_label(text, VEHICLES.spellings["body_frame"])


def level(text):
    return rule_level(text, VEHICLES.rule_levels)


def assert_maps(spark, column_fn, expected):
    assert (
        dict(
            zip(
                expected,
                apply_column_function(spark, column_fn, list(expected)),
                strict=True,
            )
        )
        == expected
    )


def test_drive_train_corrections_match_whole_values_only(spark):
    mapped = {"ADW": "AWD", "\tawd\xa0": "AWD", "4x4": "4WD", "4x2": "2WD"}
    unmapped = {"rwd/4x4": "RWD/4X4", "intégrale": "INTÉGRALE", "straße": "STRASSE"}
    assert_maps(
        spark, drive_train, mapped | unmapped | dict.fromkeys(["", "\u3000 ", None])
    )


def test_unmapped_body_frames_preserve_case(spark):
    mapped = {
        "UNI BODY": "Uni-Body",
        " uni-body ": "Uni-Body",
        "Frame-Based": "Body-on-Frame",
    }
    unmapped = {
        " Space Frame ": "Space Frame",
        "Unibody": "Unibody",
        "Uni  Body": "Uni  Body",
    }
    assert_maps(spark, body_frame, mapped | unmapped | dict.fromkeys(["\t", None]))


def test_first_integer_parses_ascii_and_unicode_digits(spark):
    numbers = {
        "7 or 5": 7,
        "up to 12": 12,
        "-2": 2,
        "5.0": 5,
        "５": 5,
        "٣4": 34,
        "𝟕": 7,
        "0" * 30 + "7": 7,
    }
    assert_maps(
        spark, first_integer, numbers | dict.fromkeys(["five", "²", "9" * 19, "", None])
    )


def test_rules_match_whole_keywords_with_at_most_one_qualifier(spark):
    unmatched = [
        "A",
        "S2",
        "Yes",
        "opt.",
        "s (a) (b)",
        "s ((a))",
        "(57%)",
        "not  available",
        "S\u200b",
        "",
        None,
    ]
    expected = {
        **dict.fromkeys(
            ["Standard", " std. ", "Std [23%]", "s (a]", "\x1fS", "S(left\nright] "], 2
        ),
        **dict.fromkeys(["O", "avl", "Avail (57%)", "Opt\u2003"], 1),
        **dict.fromkeys(["No\n", "NONE", "Not Available"], 0),
        **dict.fromkeys(unmatched),
    }
    assert_maps(spark, level, expected)


@pytest.mark.parametrize("keyword", ["", "Std", " s", "s (all)"])
def test_rule_level_rejects_unmatchable_keywords(spark, keyword):
    with pytest.raises(ValueError, match="keyword"):
        rule_level(F.col("text"), {keyword: 2})


@given(texts=messy_texts)
def test_rule_level_matches_token_lookup(spark, texts):
    tokens = apply_column_function(spark, rule_token, texts)
    assert apply_column_function(spark, level, texts) == [
        VEHICLES.rule_levels.get(token) for token in tokens
    ]


@given(texts=messy_texts)
def test_strip_and_is_filled_match_python_strip(spark, texts):
    assert apply_column_function(spark, strip, texts) == [
        text.strip() for text in texts
    ]
    assert apply_column_function(spark, is_filled, texts) == [
        bool(text.strip()) for text in texts
    ]


@pytest.mark.parametrize("repair", [drive_train, body_frame])
@given(texts=messy_texts)
def test_normalization_is_idempotent(spark, repair, texts):
    normalized = apply_column_function(spark, repair, texts)
    assert apply_column_function(spark, repair, normalized) == normalized


def test_whitespace_constant_and_regex_match_python_isspace(spark):
    all_chars = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    (matched,) = apply_column_function(
        spark,
        lambda text: F.regexp_extract_all(text, F.lit(WHITE_SPACE_CLASS), 0),
        [all_chars],
    )
    assert "".join(matched) == WHITE_SPACE == "".join(filter(str.isspace, all_chars))


def test_to_number_parses_only_plain_numeric_strings(spark):
    non_numeric = dict.fromkeys(
        ["1d", "inf", "0x10", "1,200", "\t4", "４", ".", "1e", " ", "4\n"]
    )
    doubles = {" +4 ": 4.0, "4.": 4.0, "-.5": -0.5, "1E3": 1000.0, "9" * 20: 1e20}
    integers = {" +4 ": 4, "-07": -7, "4.0": None, "9" * 20: None}
    assert_maps(spark, lambda text: to_number(text, "double"), doubles | non_numeric)
    assert_maps(spark, lambda text: to_number(text, "bigint"), integers | non_numeric)


def test_trigrams_split_on_code_points(spark):
    assert_maps(
        spark,
        trigrams,
        {"ab": [], "aaaa": ["aaa"], "😀a\n😀b": ["😀a\n", "a\n😀", "\n😀b"]},
    )


def test_is_json_object_requires_single_well_formed_object(spark):
    invalid = [
        '{"a": 1} x',
        '{"a": 1},{}',
        '{"a": 1}]',
        "[{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '"{}"',
        "",
        None,
    ]
    assert_maps(
        spark,
        is_json_object,
        {"{}": True, ' \n{"a": [1, {}]}\n': True} | dict.fromkeys(invalid, False),
    )


def test_fingerprint_distinguishes_swapped_values_and_ignores_column_order(spark):
    rows = [("x", None), (None, "x"), ("x", ""), ("", "x"), (None, None), ("x", None)]
    df = create_small_dataframe(spark, rows, "a string, `b.c` string")
    digests = collect_rows(
        df.select(F.hex(fingerprint(["a", "b.c"])), F.hex(fingerprint(["b.c", "a"])))
    )
    assert all(original == reordered for original, reordered in digests)
    assert len(set(digests)) == 5


def test_year_bin_and_protocol_era(spark):
    years_df = create_small_dataframe(
        spark, [[2010], [2011], [2015], [-1], [None]], "model_yr bigint"
    )
    pre_2011 = "Pre-2011 protocol"
    post_2011 = "Post-2011 protocol"
    expected = [
        (2010, pre_2011),
        (2010, post_2011),
        (2015, post_2011),
        (-5, pre_2011),
        (None, pre_2011),
    ]
    assert (
        collect_rows(years_df.select(cohorts.year_bin(), cohorts.protocol_era()))
        == expected
    )


def test_constant_column_statistics_are_null_across_partitions(spark):
    constant = F.col("constant")
    varying = F.col("id").cast("double")
    df = spark.range(0, 21, 1, 7).withColumn("constant", F.lit(0.1))
    aggregates = [
        stats.pearson(constant, varying),
        stats.slope(constant, varying),
        stats.r_squared(constant, varying),
    ]
    assert collect_rows(df.agg(*aggregates)) == [(None, None, None)]


def test_correlation_is_null_for_infinite_input(spark):
    df = create_small_dataframe(
        spark, [(1.0, 2.0), (2.0, float("inf")), (3.0, 1.0)], "x double, y double"
    )
    assert collect_rows(df.agg(stats.pearson(F.col("x"), F.col("y")))) == [(None,)]


def test_correlation_skips_rows_with_nulls(spark):
    df = create_small_dataframe(
        spark,
        [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (None, 9.0, 6.0)],
        "x double, y double, z double",
    )
    x, y, z = map(F.col, "xyz")
    assert_rows_equal(
        df.agg(stats.pearson(x, y), stats.slope(x, y), stats.pearson(x, z)),
        [(1.0, 2.0, None)],
    )
