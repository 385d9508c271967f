"""Tests for drift detection between the raw and curated tables. All rows are synthetic."""

from unittest import mock

from celltally import schema
from celltally.quality import records
from tests.support import to_multiset, make_df, make_record


def of(month, year="2025", **overrides):
    return make_record(year=year, month=month, **overrides)


def compute_drift(spark, raw_rows, curated_rows):
    return to_multiset(
        records.detect_curated_drift(
            *(
                make_df(spark, rows, schema.CURATED_RECORD)
                for rows in (raw_rows, curated_rows)
            )
        )
    )


def test_only_months_in_both_tables_are_shuffled_for_matching(spark):
    with mock.patch.object(
        records, "match_copies", wraps=records.match_copies
    ) as match_copies_spy:
        actual = compute_drift(
            spark, [of("02"), of("03"), of("03")], [of("02", year="2024"), of("02")]
        )
    assert to_multiset(
        match_copies_spy.call_args.args[0].select("year", "month")
    ) == to_multiset([("2025", "02")] * 2)
    assert actual == to_multiset(
        [
            ("2024", "02", "BTS-001", 0, 1, None, 200, 0, 1, False),
            ("2025", "02", "BTS-001", 1, 1, 200, 200, 0, 0, True),
            ("2025", "03", "BTS-001", 2, 0, 400, None, 2, 0, False),
        ]
    )


def test_matching_is_null_safe_and_pairs_duplicates_one_to_one(spark):
    null_fields = dict.fromkeys(schema.RECORD)
    raw_rows = [of("01", **null_fields)] * 3 + [
        of("02", **null_fields),
        of("01", station_id="raw only", cost=None),
    ]
    raw_rows += [of("01", cost=cost) for cost in (0.0, 0.1, 0.1, 0.1)]
    curated_rows = [
        of("01", **null_fields),
        of("01", cost=-0.0),
        of("01", cost=0.1),
        of("01", cost=0.1, call_id=None),
    ]
    assert compute_drift(spark, raw_rows, curated_rows) == to_multiset(
        [
            ("2025", "01", None, 3, 1, None, None, 2, 0, False),
            ("2025", "02", None, 1, 0, None, None, 1, 0, False),
            ("2025", "01", "raw only", 1, 0, None, None, 1, 0, False),
            ("2025", "01", "BTS-001", 4, 3, 0.3, 0.2, 2, 1, False),
        ]
    )


def test_groups_malformed_months_separately_and_excludes_null_months(spark):
    malformed_months = [("2025", "1"), ("2025", "01 "), ("2025-01", ""), ("", "")]
    curated_rows = [
        of(month, year)
        for year, month in [*malformed_months, ("2025", None), (None, "01")]
    ]
    assert compute_drift(spark, [of("01")], curated_rows) == to_multiset(
        [("2025", "01", "BTS-001", 1, 0, 200, None, 1, 0, False)]
        + [
            (year, month, "BTS-001", 0, 1, None, 200, 0, 1, False)
            for year, month in malformed_months
        ]
    )


def test_handles_empty_tables(spark):
    assert compute_drift(spark, [of("01")], []) == to_multiset(
        [("2025", "01", "BTS-001", 1, 0, 200, None, 1, 0, False)]
    )
    assert compute_drift(spark, [], [of("01")]) == to_multiset(
        [("2025", "01", "BTS-001", 0, 1, None, 200, 0, 1, False)]
    )
    assert not compute_drift(spark, [], [])
