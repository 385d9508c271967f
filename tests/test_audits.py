"""Tests for audits and station analytics, using small synthetic inputs with hand-computed results."""

from datetime import date, datetime

from celltally import schema
from celltally.analytics import stations, subscribers
from celltally.functions.file_names import parse_file_names
from celltally.quality import numbers, reports, tariffs
from tests.support import to_multiset, make_df, make_record

RATE_CARD = [
    (1, "Call", 60, 150.0, 400.0),
    (2, "SMS", None, 250.0, 250.0),
    (3, "SMS", None, 350.0, 350.0),
]


def make_record_on(month_day, **overrides):
    return make_record(file_name=f"Telecom-ALL-2025{month_day}.csv", **overrides)


def test_billing_corrections_use_nearest_allowed_price(spark):
    rows = [
        make_record(caller_prefix="call", cost=cost)
        for cost in (500.0, 500.0, 400.5, 100.25, None)
    ]
    rows += [
        make_record(caller_prefix="sms", service_type="SMS", cost=cost)
        for cost in (300.0, 340.0)
    ]
    rows += [
        make_record(caller_prefix="backwards", duration=-60),
        make_record(caller_prefix="other", service_type="MMS"),
    ]
    corrections_df = tariffs.compute_billing_corrections(
        parse_file_names(make_df(spark, rows)), make_df(spark, RATE_CARD, schema.TARIFF)
    )
    assert to_multiset(corrections_df.drop("report_month")) == to_multiset(
        [("call", 3, 200, 49.75), ("sms", 2, 50, 10), ("backwards", 1, 200, 0)]
    )


def test_flags_violations_when_rate_card_is_too_large_to_broadcast(spark):
    large_rate_card = RATE_CARD + [
        (n, f"service {n}", 1, 1.0, 2.0) for n in range(4, 10_004)
    ]
    records_df = make_df(
        spark, [make_record(), make_record(cost=1.0), make_record(service_type="MMS")]
    )
    flagged_df = tariffs.with_violation_flag(
        records_df, make_df(spark, large_rate_card, schema.TARIFF)
    )
    assert to_multiset(flagged_df.select("violation")) == to_multiset(
        [(False,), (True,), (None,)]
    )


def test_repair_map_normalizes_number_formats_and_flags_unparseable_values(spark):
    expected_faults = {
        "100000001": "lost_zero",
        "+999100000001": "country_code",
        " 0100000001 ": "spaces",
        "010 000 0001": "spaces",
        "00999 100 000 001": "country_code",
        "０１０００００００１": "full_width",
        "sip:0100000001@gw.invalid": "address",
    }
    unparseable = ["", "anonymous", "sip:01000000012@gw.invalid", "0100000001\n"]
    rows = [
        make_record(receiver_prefix=number)
        for number in [*expected_faults, *unparseable, None]
    ]
    assert to_multiset(
        numbers.build_number_repair_map(make_df(spark, rows))
    ) == to_multiset(
        [
            (number, fault, "0100000001", 1, len(rows))
            for number, fault in expected_faults.items()
        ]
        + [(number, "unreadable", None, 1, 0) for number in unparseable]
    )


def test_repair_map_strips_only_home_country_code(spark):
    raw_numbers = ("+33100000001", "+14155550100", "+999100000001")
    records_df = make_df(
        spark, [make_record(receiver_prefix=number) for number in raw_numbers]
    )
    repairs_df = numbers.build_number_repair_map(records_df, home_code=33).select(
        "written_number", "fault", "repaired_number"
    )
    foreign_rows = [
        (number, "foreign", None) for number in ("+14155550100", "+999100000001")
    ]
    assert to_multiset(repairs_df) == to_multiset(
        [("+33100000001", "country_code", "0100000001"), *foreign_rows]
    )


def test_month_close_curve_accumulates_late_arriving_files(spark):
    load_times = [
        datetime(2025, 6, 2),
        datetime(2025, 6, 30, 23, 59),
        datetime(2025, 7, 1),
        datetime(2025, 7, 9),
    ]
    curve_df = reports.compute_month_close_curve(
        parse_file_names(
            make_df(spark, [make_record(loaded_at=ts) for ts in load_times])
        )
    )
    assert to_multiset(curve_df.drop("report_month")) == to_multiset(
        [(0, 2, 2, 400, 0.5), (1, 1, 3, 600, 0.75), (9, 1, 4, 800, 1)]
    )


def test_station_report_audit_assigns_each_verdict(spark):
    report_rows = [
        ("2025-06", station_id, 200.0, 1)
        for station_id in ("right", "repeated", "repeated", "orphan")
    ]
    report_rows += [("2025-06", "wrong", 200.01, 1), (None, "unverifiable", 200.0, 1)]
    rows = [
        make_record(station_id=station_id)
        for station_id in ("right", "repeated", "wrong", "missing")
    ]
    audit_df = reports.audit_station_reports(
        make_df(spark, report_rows, schema.STATION_REPORT),
        parse_file_names(make_df(spark, rows)),
    )
    verdicts = audit_df.select("station_id", "verdict").collect()
    assert len(verdicts) == 6 and all(
        station_id == verdict for station_id, verdict in verdicts
    )


def test_outage_loss_uses_mean_revenue_of_recent_active_days(spark):
    rows = [
        make_record_on("0601", cost=900.0),
        make_record_on("0602", cost=100.0),
        make_record_on("0604", cost=300.0),
        make_record_on("0608", station_id=None),
    ]
    losses_df = stations.estimate_outage_losses(
        parse_file_names(make_df(spark, rows)), baseline_days=3
    )
    assert to_multiset(
        losses_df.drop("station_id", "last_date", "sends_files")
    ) == to_multiset(
        [(date(2025, 6, 3), 1, False, 500, 500), (date(2025, 6, 5), 4, True, 200, 800)]
    )


def test_outage_loss_flags_station_ids_that_never_sent_files(spark):
    rows = [
        make_record(station_id=station_id)
        for station_id in ("BTS-001", "BTS-002", "bts-001 ")
    ]
    losses_df = stations.estimate_outage_losses(
        parse_file_names(
            make_df(spark, [*rows, make_record_on("0608", station_id=None)])
        )
    )
    flags = dict(losses_df.select("station_id", "sends_files").collect())
    assert flags == {"BTS-001": True, "BTS-002": False, "bts-001 ": False}


def test_home_station_change_requires_unambiguous_home_in_consecutive_months(spark):
    visits_by_caller = {
        "mover": {"0501": "AAB", "0601": "BB"},
        "stayer": {"0501": "AA", "0601": "AA"},
        "paused": {"0401": "AA", "0601": "BB"},
        "torn": {"0501": "AA", "0601": "BC"},
        "rare": {"0501": "AA", "0601": "B"},
    }
    rows = [
        make_record_on(day, caller_prefix=caller, station_id=station_id)
        for caller, stations_by_day in visits_by_caller.items()
        for day, station_ids in stations_by_day.items()
        for station_id in station_ids
    ]
    assert to_multiset(
        subscribers.count_home_station_changes(
            parse_file_names(make_df(spark, rows)), min_records=2
        )
    ) == to_multiset([("2025-06", "A", "B", 1, 2)])
