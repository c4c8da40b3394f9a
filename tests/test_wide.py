"""Tests for pivoting flows to wide format and unpivoting them to long format."""

from gridlake.operators.wide import to_long, to_wide
from gridlake.schemas import FLOW_READING, FLOWS
from tests.rows import at, flow_reading, frame, records, tuples


def test_to_wide_creates_column_per_border_at_high_cardinality(spark):
    borders = [
        (direction, f"Z{zone_idx:03d}")
        for direction in ("export", "import")
        for zone_idx in range(300)
    ]
    readings = [
        flow_reading("FR", 0, 5, *border, float(mw))
        for mw, border in enumerate(borders)
    ]
    readings.append(flow_reading("FR", 1, 5, "import", "Z299", 0.5))
    wide_df = to_wide(frame(spark, FLOW_READING, readings))

    border_columns = ["_".join(border) for border in borders]
    first_row, second_row = records(wide_df.orderBy("datetime"))
    assert wide_df.columns == ["zone", "datetime", *border_columns]
    assert list(first_row.values()) == ["FR", at(0), *range(600)]
    assert list(second_row.values()) == ["FR", at(1), *[None] * 599, 0.5]


def test_nonstandard_zone_codes_get_distinct_columns_and_round_trip(spark):
    readings = [
        flow_reading("FR", hour, 5, direction, code, float(mw))
        for hour, direction in ((0, "import"), (0, "export"), (None, "import"))
        for mw, code in enumerate(("DE", "de", "A_B", "a.b`%41", "é", ""))
    ]
    flows_df = frame(spark, FLOW_READING, readings)
    wide_df = to_wide(flows_df)
    assert tuples(wide_df, "import_DE", "import_%64%65", "export_A_B") == [
        (0, 1, None),
        (0, 1, 2),
    ]
    assert tuples(to_long(wide_df)) == tuples(flows_df, *FLOWS.key, "power_mw")
