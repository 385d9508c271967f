"""Tests for file name parsing, line parsing, monetary sums and parameter validation."""

import random
import re
from contextlib import suppress
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from celltally import parameters
from celltally.functions import file_names, lines, measures, periods
from tests.odd_tables import INVALID_NAMES
from tests.support import to_multiset, make_df


def make_file_names_df(spark, names):
    return make_df(spark, [(name,) for name in names], {"file_name": "string"})


def test_file_name_validity_matches_calendar_date_validity(spark):
    years = [*range(1896, 2105), *range(2200, 10000, 100), 9996, 9999]
    date_parts = [(year, 2, day) for year in years for day in (28, 29, 30)]
    date_parts += [(2023, month, day) for month in range(14) for day in range(33)]
    expected = {}
    for year, month, day in date_parts:
        try:
            expected_date = date(year, month, day) if year >= 1900 else None
        except ValueError:
            expected_date = None
        expected[f"Telecom-ALL-{year}{month:02}{day:02}.csv"] = expected_date
        expected[f"Telecom-5-{year}{month:02}{day:02}-07.csv"] = expected_date
    classified = file_names.classify_file_names(
        make_file_names_df(spark, expected)
    ).collect()
    assert {row.file_name: row.event_date for row in classified} == expected
    assert all(
        (row.grain == "invalid") == (row.event_date is None) for row in classified
    )


def test_parses_hourly_and_daily_file_names(spark):
    names_df = make_file_names_df(
        spark,
        [
            "Telecom-000000042-20250109-23.csv",
            "Telecom-ALL-20241231.csv",
            *INVALID_NAMES,
        ],
    )
    assert to_multiset(
        file_names.parse_file_names(names_df).drop("file_name")
    ) == to_multiset(
        [
            ("2025", "01", "2025-01", date(2025, 1, 9), 23, 42),
            ("2024", "12", "2024-12", date(2024, 12, 31), None, None),
        ]
    )
    assert to_multiset(
        file_names.parse_hourly_file_names(names_df).select(
            file_names.daily_file_name()
        )
    ) == to_multiset([("Telecom-ALL-20250109.csv",)])


def test_hour_in_session_time_zone_dst_gap_is_not_shifted(spark):
    hourly_df = file_names.parse_hourly_file_names(
        make_file_names_df(spark, ["Telecom-1-20250309-02.csv"])
    )
    timestamps = hourly_df.select(
        file_names.hour_start(), periods.delivery_deadline()
    ).first()
    assert timestamps == (datetime(2025, 3, 9, 2), datetime(2025, 3, 9, 4))


def test_each_line_is_parsed_or_rejected_with_first_error(spark):
    # Synthetic lines, most of them intentionally malformed.
    expected_errors = {
        '007, 08,"09,-2147483648,Call ,-01.250,': None,
        ",,,,,,": None,
        " ": "field_count",
        "1,2,3,x,Call,x,BTS-001,": "field_count",
        "1,2,3,2147483648,Call,x,BTS-001": "duration",
        "1,2,3,+5,Call,1,BTS-001": "duration",
        "1,2,3,５,Call,1,BTS-001": "duration",
        "1,2,3,5,Call,1e3,BTS-001": "cost",
        "1,2,3,5,Call,1 ,BTS-001": "cost",
    }
    lines_df = make_df(
        spark,
        [("f", line) for line in expected_errors],
        {"file_name": "string", "line": "string"},
    )
    assert to_multiset(lines.get_malformed_lines(lines_df)) == to_multiset(
        [("f", line, error) for line, error in expected_errors.items() if error]
    )
    assert to_multiset(lines.parse_records(lines_df).drop("file_name")) == to_multiset(
        [("007", " 08", '"09', -(2**31), "Call ", -1.25, None), (None,) * 7]
    )


def test_sum_money_is_exact_and_preserves_fractional_cents(spark):
    amounts = [("cents", 0.1)] * 1000 + [
        ("cents", -100.0),
        ("fine", 0.125),
        ("fine", 1.0),
        ("none", None),
    ]
    sums_df = (
        make_df(spark, amounts, {"kind": "string", "cost": "double"})
        .groupBy("kind")
        .agg(measures.sum_money())
    )
    assert dict(sums_df.collect()) == {"cents": 0.0, "fine": 1.125, "none": None}


def test_large_sums_are_independent_of_partitioning(spark):
    rng = random.Random(0)
    cents = [rng.randrange(2 * 10**13) for _ in range(10_000)]
    costs_df = make_df(spark, [(amount / 100,) for amount in cents], {"cost": "double"})
    assert {
        costs_df.repartition(num_partitions).agg(measures.sum_money()).first()[0]
        for num_partitions in (1, 4, 13)
    } == {sum(cents) / 100}


def test_sum_money_includes_values_that_overflow_decimal(spark):
    assert (
        make_df(spark, [(1e40,), (1.0,)], {"cost": "double"})
        .agg(measures.sum_money())
        .first()[0]
        == 1e40
    )


def test_month_index_rolls_over_year_boundary(spark):
    next_month = periods.format_month_index(
        periods.to_month_index(F.lit("2024-12")) + 1
    )
    assert spark.range(1).select(next_month).first()[0] == "2025-01"


@pytest.mark.parametrize(
    "month",
    ["2025-6", "202506", "2025-13", "2025-06\n", "２０２５-06", "2025-06-01", None],
)
def test_rejects_malformed_month(month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        parameters.validate_month(month)


@pytest.mark.parametrize("year", ["25", "20255", "2025 ", 2025])
def test_rejects_malformed_year(year):
    with pytest.raises(ValueError, match="YYYY"):
        parameters.validate_year(year)


@pytest.mark.parametrize("k", [0, -1, 1.5, "3", True])
def test_k_must_be_positive_integer(k):
    with pytest.raises(ValueError, match="k must be"):
        parameters.validate_positive_int(k, "k")


def generate_mutations(text, alphabet, count=4000):
    """Yield fuzzed copies of the text with up to three characters inserted, deleted or replaced."""
    rng = random.Random(0)
    for _ in range(count):
        chars = list(text)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                alphabet, k=rng.choice([0, 1, 1, 1])
            )
        yield "".join(chars)


def test_fuzzed_file_name_parsing_matches_reference_parser(spark):
    def parse_event_date(name):
        match = re.fullmatch(
            r"Telecom-(?:\d{1,9}-(\d{8})-(\d\d)|ALL-(\d{8}))\.csv", name, re.ASCII
        )
        with suppress(ValueError):
            if (
                match
                and int(match[2] or 0) < 24
                and (day := date.fromisoformat(match[1] or match[3])).year >= 1900
            ):
                return day

    alphabet = "0123456789" * 3 + "-. +\né５😀"
    fuzzed_names = {
        *generate_mutations("Telecom-12-20240229-13.csv", alphabet),
        *generate_mutations("Telecom-ALL-20250131.csv", alphabet),
    }
    parsed_df = file_names.parse_file_names(
        make_file_names_df(spark, fuzzed_names | {"", "é"}),
        F.col("event_date").isNotNull(),
    )
    expected = {name: day for name in fuzzed_names if (day := parse_event_date(name))}
    assert (
        len(expected) > 50
        and dict(parsed_df.select("file_name", "event_date").collect()) == expected
    )


def test_fuzzed_line_parsing_matches_reference_parser(spark):
    def parse_record(line):
        if re.fullmatch(
            r"([^,]*,){3}(-?\d+)?,[^,]*,(-?\d+(\.\d+)?)?,[^,]*", line, re.ASCII
        ):
            field_types = (str, str, str, int, str, float, str)
            fields = tuple(
                field_type(text) if text else None
                for field_type, text in zip(field_types, line.split(","))
            )
            return fields if -(2**31) <= (fields[3] or 0) < 2**31 else None

    fuzzed_lines = list(
        generate_mutations("1,02,3,214748364,C,7.5,S", '089,,-.+ e"\t５ ')
    )
    parsed_df = lines.parse_records(
        make_df(spark, [(line,) for line in fuzzed_lines], {"line": "string"})
    )
    assert to_multiset(parsed_df) == to_multiset(
        list(filter(None, map(parse_record, fuzzed_lines)))
    )
