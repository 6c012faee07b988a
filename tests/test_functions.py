"""Tests for column functions on hand-computed edge cases. All contacts and names are synthetic."""

import random
from datetime import date
from urllib.parse import quote_plus

import pytest
from pyspark.sql import functions as F

from garimpo.functions import bands, contacts, geography, numbers, registry, text
from tests.support import assert_column_mapping, table


def test_parse_capital_returns_finite_number_or_null(spark):
    valid = {
        "1500,50": 1500.5,
        " 0012,0 ": 12.0,
        "-500,00": -500.0,
        "7.5": 7.5,
        ",5": 0.5,
        "2e3": 2000.0,
    }
    invalid = [
        "1.500,50",
        "1,2,3",
        "N/D",
        "NaN",
        "Infinity",
        "1e999",
        "5d",
        "0x1p3",
        "1 000",
        "١٢",
        "",
        None,
    ]
    assert_column_mapping(spark, registry.parse_capital, valid | dict.fromkeys(invalid))


def test_parse_date_accepts_only_valid_yyyymmdd(spark):
    valid = {
        "20240229": date(2024, 2, 29),
        "15821010": date(1582, 10, 10),
        "99991231": date(9999, 12, 31),
    }
    invalid = [
        "20230229",
        "20231301",
        "00000000",
        "00000101",
        "2021-05-04",
        "2021054",
        "20210504\n",
        "0",
        None,
    ]
    assert_column_mapping(spark, registry.parse_date, valid | dict.fromkeys(invalid))


def test_special_purpose_names_follow_unicode_word_boundaries(spark):
    matching = [
        "ALFA SPE",
        "spe-1",
        "torre ii",
        "TORRE VIII",
        "TORRE IV",
        "X EMPREENDIMENTOS",
    ]
    non_matching = [
        "TORRE V",
        "TORRE IX",
        "PROSPERA",
        "OBRAS IÇARA",
        "ÉSPE",
        "II TORRES",
        "",
        None,
    ]
    assert_column_mapping(
        spark,
        registry.looks_special_purpose,
        dict.fromkeys(matching, True) | dict.fromkeys(non_matching, False),
    )


def test_age_is_rounded_and_never_negative_zero(spark):
    ages = {
        date(2025, 9, 18): "0.4",
        date(2025, 9, 17): "0.5",
        date(2025, 3, 19): "1.0",
        date(2026, 3, 5): "0.0",
    }
    expected = {**ages, date(2027, 3, 1): "-1.0", None: None}
    assert_column_mapping(
        spark,
        lambda start: bands.age_in_years(start, date(2026, 3, 1)).cast("string"),
        expected,
        "date",
    )


def test_bands_exclude_lower_bound_and_include_upper_bound(spark):
    expected = {
        -1.0: None,
        -0.5: "micro (<100k)",
        1e5: "micro (<100k)",
        100000.01: "pequena (100k-1M)",
    }
    expected |= {1e7: "media (1M-10M)", 1e15: "grande (>10M)", 2e15: None, None: None}
    assert_column_mapping(
        spark,
        lambda capital: bands.band_label(capital, bands.capital_bands()),
        expected,
        "double",
    )


def test_every_state_has_one_region(spark):
    assert (
        len({state for states in geography.REGIONS.values() for state in states}) == 27
    )
    assert_column_mapping(
        spark,
        geography.region,
        {"TO": "Norte", "DF": "Centro-Oeste", "sp": "Outro", None: "Outro"},
    )


def test_email_is_validated_without_trimming(spark):
    valid = ["a_b@X.EXAMPLE", "a+b%c@x-y.z.example", "a@x.example\n"]
    invalid = [
        " a@x.example",
        "a@x.example\r\n",
        "a@x.example\n\n",
        "a@@x.example",
        "ç@x.example",
        "a@x",
        "",
        None,
    ]
    assert_column_mapping(
        spark,
        contacts.is_valid_email,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_email_domain_is_the_text_after_the_last_at_sign(spark):
    assert_column_mapping(
        spark,
        contacts.email_domain,
        {"a@b@X.Example ": "x.example ", "SEM": "sem", "a@": "", None: ""},
    )


def test_phone_validation_and_cleaning_are_independent(spark):
    assert_column_mapping(
        spark,
        contacts.is_valid_phone,
        {"3333-4444": False, "1133334444": True, "3333444": False, None: False},
    )
    cleaned = {
        "3333-4444": "1133334444",
        "1133334444": "",
        "333444": "11333444",
        "٣٣٣٣٤٤٤٤": "",
        None: "",
    }
    assert_column_mapping(
        spark, lambda number: contacts.clean_phone(F.lit("(11)"), number), cleaned
    )


def test_phone_formats_are_empty_for_empty_phone(spark):
    assert_column_mapping(
        spark, contacts.international_phone, {"1133334444": "+551133334444", "": ""}
    )
    assert_column_mapping(
        spark,
        contacts.whatsapp_url,
        {"1133334444": "https://wa.me/551133334444", "": ""},
    )


def test_form_encoding_matches_the_standard_library(spark):
    names = [
        "".join(map(chr, range(1, 128))),
        "AÇÃO & CIA *~",
        "%7E %2A",
        "漢字 🙂",
        "",
    ]
    assert_column_mapping(
        spark, text.form_encode, {name: quote_plus(name) for name in names}
    )


def test_strip_matches_python_str_strip(spark):
    padded = [
        f"{chr(code)}a b{chr(code)}"
        for code in [*range(1, 256), 0x2003, 0x200B, 0x2028, 0x3000]
    ]
    assert_column_mapping(spark, text.strip, {value: value.strip() for value in padded})


def test_ascii_upper_preserves_non_ascii_characters(spark):
    assert_column_mapping(
        spark, text.ascii_upper, {"lima": "LIMA", "joão ß": "JOãO ß", None: None}
    )


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_number_formats_round_the_exact_binary_value(spark, decimals):
    values = [step / 200 for step in range(2000)] + [1250000.5, 2e10 + 0.125, -500.0]
    expected_fixed_point = {value: f"{value:.{decimals}f}" for value in values}
    expected_currency = {value: f"R$ {value:,.{decimals}f}" for value in values}
    assert_column_mapping(
        spark,
        lambda value: numbers.format_fixed_point(value, decimals),
        expected_fixed_point,
        "double",
    )
    assert_column_mapping(
        spark,
        lambda value: numbers.format_currency(value, decimals),
        expected_currency,
        "double",
    )


def test_abbreviated_money_switches_to_billions_at_one_billion(spark):
    assert_column_mapping(
        spark,
        numbers.money_abbreviated,
        {999_999_999.0: "R$ 1000.0M", 1e9: "R$ 1.00B"},
        "double",
    )


def test_deterministic_sum_avoids_floating_point_error(spark):
    cents = random.Random(0).choices(range(10**11), k=2000)
    amounts_df = table(spark, "amount double", [(cent / 100,) for cent in cents])
    assert (
        amounts_df.agg(numbers.deterministic_sum("amount")).first()[0]
        == sum(cents) / 100
    )


@pytest.mark.parametrize(
    ("amounts", "mean"),
    [
        ([0.1, 0.2], 0.2),
        ([-0.1, -0.2], -0.2),
        ([56.3, 56.4], 56.4),
        ([0.0], 0.0),
        ([1e30, 3e30], 2e30),
    ],
)
def test_mean_rounds_half_away_from_zero(spark, amounts, mean):
    amounts_df = table(spark, "amount double", [(amount,) for amount in amounts])
    assert amounts_df.agg(
        F.expr(numbers.rounded_sum_ratio_sql("amount", "count(*)", 1))
    ).first()[0] == pytest.approx(mean)
