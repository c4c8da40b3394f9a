"""Edge-case tests for the trade, generation and load reports, with hand-computed results."""

from datetime import date, timedelta

from gridlake.plans.analytics import generation, load, trade
from gridlake.plans.models.patterns import marginal_source_regression
from tests.rows import DAY, NEXT_DAY, at
from tests.rows import flow_reading as flow
from tests.rows import mix_reading as mix

DECEMBER = date(2024, 12, 1)
JANUARY = date(2025, 1, 1)


def test_daily_net_balance(answer):
    flows = [
        flow("A", 0, 5, "import", "B", 99.0),
        flow("A", 0, 6, "import", "B", 10.0),
        flow("A", 23, 30, "export", "B", 4.0),
        flow("A", 24, 30, "export", "B", 7.0),
    ]
    assert answer(
        trade.daily_net_balance, flow_readings=flows, zone_lookup=[("B", "Bee")]
    ) == [
        ("A", "B", DAY, 10.0, 4.0, 6.0, 6.0, None, "Bee"),
        ("A", "B", NEXT_DAY, 0.0, 7.0, -7.0, -1.0, None, "Bee"),
    ]


def test_top_trade_partners_break_ties_by_code_point(answer):
    imports = {
        -1: {"B": 4, "C": 3, "D": 2, "a": 1},
        0: {"a": 3, "Z": 3, "C": 2, "D": 2, "B": -5},
    }
    flows = [
        flow("A", h, 9, "import", partner, mw)
        for h in imports
        for partner, mw in imports[h].items()
    ]
    actual = answer(
        trade.top_trade_partners, flow_readings=flows, zone_lookup=[("Z", "Zed")]
    )
    assert [row[3:] for row in actual if row[1] == JANUARY] == [
        (1, "Z", "Zed", 3.0, 0.3, None),
        (2, "a", None, 3.0, 0.3, 4),
        (3, "C", None, 2.0, 0.2, 2),
    ]
    assert [row[4] for row in actual if row[1] == DECEMBER] == ["B", "C", "D"]


def test_country_trade_matrix_prefers_exporter_readings(answer):
    flows = [
        flow("A-N", 0, 9, "export", "B_X", 0.0),
        flow("B_X", 0, 9, "import", "A-N", 99.0),
        flow("B_X", 0, 9, "import", "A-S-1", 5.0),
        flow("A-N", 0, 9, "export", "A", 99.0),
        flow("A", -1, 9, "export", "B_X", 2.0),
    ]
    assert answer(trade.country_trade_matrix, flow_readings=flows) == [
        (DECEMBER, "A", "B_X", 2.0, 1, 0),
        (JANUARY, "A", "B_X", 5.0, 2, 1),
    ]


def test_border_utilisation_window_spans_month_boundary(answer):
    net_mw = {-1: 100.0, 0: -90.0, 1: 0.0, 2: 89.0, 4: -21.0}
    flows = [
        flow("A", h, 9, "export" if mw > 0 else "import", "B", abs(mw))
        for h, mw in net_mw.items()
    ]
    assert answer(trade.border_utilisation, flow_readings=flows) == [
        ("A", "B", DECEMBER, 1, 100.0, 1.0, 1, 0),
        ("A", "B", JANUARY, 4, 100.0, 0.5, 1, 1),
    ]


def test_transit_energy_nets_each_border_first(answer):
    flows = [
        flow("A", 0, 9, "import", "B", 10.0),
        flow("A", 0, 9, "export", "B", 3.0),
        flow("A", 0, 9, "export", "C", 4.0),
        flow("A", 1, 9, "export", "C", 20.0),
    ]
    assert answer(trade.transit_energy, flow_readings=flows) == [
        ("A", DAY, 7.0, 24.0, 4.0, 1)
    ]


def test_import_dependency_uses_only_hours_with_both_signals(answer):
    mixes = [mix("A", hour, 9, wind=30.0) for hour in (-1, 0, 1, 2)]
    imports = [(0, "B", 30.0), (0, "C", 10.0), (0, "D", -5.0), (3, "B", 99.0)]
    flows = [flow("A", hour, 9, "import", partner, mw) for hour, partner, mw in imports]
    flows += [flow("A", hour, 9, "export", "B", 99.0) for hour in (-1, 1)]
    assert answer(trade.import_dependency, mix_readings=mixes, flow_readings=flows) == [
        ("A", DECEMBER, 1, 30.0, 0.0, 0, 0.0, None),
        ("A", JANUARY, 2, 60.0, 40.0, 2, 0.4, 0.75**2 + 0.25**2),
    ]


def test_generation_rollup(answer):
    mixes = [
        mix("A-N", 0, 9, wind=6.0, gas=-1.0),
        mix("A-S", 0, 9, gas=5.0),
        mix("B", 0, 9, wind=10.0),
        mix("B", -1, 9),
    ]
    actual = answer(generation.generation_rollup, mix_readings=mixes)
    assert len(actual) == 90
    assert [row[:4] + row[5:] for row in actual if row[4] == "wind"] == [
        ("all", None, None, DECEMBER, 0.0, None),
        ("all", None, None, JANUARY, 16.0, 0.8),
        ("country", "A", None, JANUARY, 6.0, 0.6),
        ("country", "B", None, DECEMBER, 0.0, None),
        ("country", "B", None, JANUARY, 10.0, 1.0),
        ("zone", "A", "A-N", JANUARY, 6.0, 1.2),
        ("zone", "A", "A-S", JANUARY, 0.0, 0.0),
        ("zone", "B", "B", DECEMBER, 0.0, None),
        ("zone", "B", "B", JANUARY, 10.0, 1.0),
    ]


def test_renewable_share_rolling_window_uses_calendar_days(answer):
    days = {0: (10.0, 0.0), 6: (0.0, 30.0), 7: (5.0, 15.0), 20: (0.0, 0.0)}
    mixes = [
        mix("A", 24 * n, 999, hydro=hydro, nuclear=nuclear)
        for n, (hydro, nuclear) in days.items()
    ]
    actual = answer(generation.renewable_share_rolling, mix_readings=mixes)
    assert [row[1] for row in actual] == [DAY + timedelta(days=n) for n in days]
    assert [row[2:] for row in actual] == [
        (10.0, 10.0, 1.0, 1.0, 1, None),
        (0.0, 30.0, 0.0, 0.25, 2, None),
        (5.0, 20.0, 0.25, 0.1, 2, 1.0),
        (0.0, 0.0, None, None, 1, None),
    ]


def test_storage_daily_includes_initial_level(answer):
    mixes = [
        mix("A", 0, 30, hydro_storage_charge=8.0, battery_storage_discharge=3.0),
        mix("A", 1, 30, hydro_storage_discharge=5.0),
        mix("A", 2, 30, hydro_storage_charge=2.0),
        mix("A", 24, 30, wind=1.0),
    ]
    assert answer(generation.storage_daily, mix_readings=mixes) == [
        ("A", DAY, "battery", 0.0, 3.0, None, 3.0),
        ("A", DAY, "hydro", 10.0, 5.0, 0.5, 8.0),
    ]


def test_hourly_generation_profile(answer):
    # One reading per day, Wednesday through Sunday.
    wind_mw = [-2.0, 0.0, 2.0, 7.0, None]
    mixes = [mix("A", 24 * day + 23, 999, wind=mw) for day, mw in enumerate(wind_mw)]
    assert answer(generation.hourly_generation_profile, mix_readings=mixes) == [
        ("A", "wind", "weekday", 23, 3, 0.0, 2.0, -2.0, 2.0),
        ("A", "wind", "weekend", 23, 1, 7.0, None, 7.0, 7.0),
    ]


def test_low_wind_solar_spells_require_12_hours_strictly_below_10_percent(answer):
    defaults = {
        "wind": 5.0,
        "solar": 4.0,
        "gas": 61.0,
        "nuclear": 30.0,
        "flows_exports": 2.0,
    }
    overrides = {12: {"nuclear": 20.0}, 24: {"wind": None}}
    mixes = [
        mix("A", hour, 99, **defaults | overrides.get(hour, {})) for hour in range(30)
    ]
    actual = answer(generation.low_wind_solar_spells, mix_readings=mixes)
    assert actual == [("A", at(0), at(11), 12, 1_200.0, 732.0, -24.0)]


def test_neighbour_wind_correlation_requires_24_hours(answer):
    wind_mw = {"A": range(24), "B": range(48, 0, -2), "C": range(23), "a": [5] * 24}
    mixes = [
        mix(zone, h, 99, wind=mw)
        for zone in wind_mw
        for h, mw in enumerate(wind_mw[zone])
    ]
    flows = [
        flow(zone, None, 9, "import", "A", 0.0) for zone in ("A", "B", "C", "D", "a")
    ]
    query = generation.neighbour_wind_correlation
    assert answer(query, mix_readings=mixes, flow_readings=flows) == [
        ("A", "B", 24, -1.0),
        ("A", "C", 23, None),
        ("A", "D", 0, None),
        ("A", "a", 24, None),
    ]


def test_hourly_energy_balance_prefers_border_flows_over_totals(answer):
    values = {
        "wind": 10.0,
        "gas": 50.0,
        "hydro_storage_charge": 4.0,
        "flows_imports": 7.0,
    }
    mixes = [
        mix("A", hour, 9, battery_storage_discharge=1.0, **values) for hour in (0, 1)
    ]
    flows = [flow("A", hour, 9, "export", "B", 2.0) for hour in (1, 2)]
    assert answer(
        load.hourly_energy_balance, mix_readings=mixes, flow_readings=flows
    ) == [
        ("A", at(0), 60.0, -3.0, 7.0, "totals", 64.0, 54.0),
        ("A", at(1), 60.0, -3.0, -2.0, "borders", 55.0, 45.0),
        ("A", at(2), None, None, -2.0, "borders", None, None),
    ]


def test_daily_peak_and_ramp_breaks_ties_by_earliest_hour(answer):
    gas_by_hour = {21: 10.0, 22: None, 23: 10.0, 24: 15.0, 25: 20.0}
    mixes = [mix("A", hour, 99, gas=mw) for hour, mw in gas_by_hour.items()]
    mixes.append(mix("A", 26, 99, gas=1.0, wind=90.0))
    assert answer(load.daily_peak_and_ramp, mix_readings=mixes) == [
        ("A", DAY, 10.0, at(21), None, None),
        ("A", NEXT_DAY, 91.0, at(26), 5.0, at(24)),
    ]


def test_load_duration_curve_rounds_ranks_up(answer):
    mixes = [
        mix("A", hour, 9, gas=mw)
        for hour, mw in enumerate([20.0, 10.0, 40.0, None, 20.0])
    ]
    steps = [
        (range(0, 30, 5), 40, 0),
        (range(30, 80, 5), 20, 20),
        (range(80, 105, 5), 10, 50),
    ]
    assert answer(load.load_duration_curve, mix_readings=mixes) == [
        ("A", percent, 4, mw, mwh_above)
        for percents, mw, mwh_above in steps
        for percent in percents
    ]


def test_marginal_source_regression_requires_24_samples(answer):
    mixes = [
        mix(
            zone,
            h,
            99,
            gas=3.0 * h**2,
            hydro=1.0 * h**2,
            nuclear=9.0,
            isEstimated=h == estimated_hour,
        )
        for zone, estimated_hour in {"A": None, "B": 0}.items()
        for h in range(25)
    ]
    actual = {
        row[:2]: row[2:]
        for row in answer(marginal_source_regression, mix_readings=mixes)
    }
    assert len(actual) == 10
    assert actual["A", "gas"] == (24, 0.75, 1.0)
    assert actual["A", "hydro"] == (24, 0.25, 1.0)
    assert actual["A", "nuclear"] == actual["A", "oil"] == (24, 0.0, None)
