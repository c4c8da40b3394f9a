"""Energy metrics derived from the measure columns. Null measures are treated as zero."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlake.schemas import SOURCES


def null_to_zero(value: Column | str) -> Column:
    """Replace nulls in `value` with zero."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum `value` over a group, returning zero if the group has no non-null values."""
    return null_to_zero(F.sum(value))


def row_total(columns: Sequence[str]) -> Column:
    """Sum `columns` row-wise, always adding them in the given order."""
    return F.expr(" + ".join(f"coalesce(`{name}`, 0D)" for name in columns))


def clip_negatives(columns: Sequence[str]) -> dict[str, Column]:
    """Return expressions that replace null and negative values in `columns` with zero."""
    return {name: F.expr(f"greatest(`{name}`, 0D)") for name in columns}


def generation() -> Column:
    """Return total generation across all ten sources, excluding storage and trade."""
    return row_total(SOURCES)


def has_generation() -> Column:
    """Return whether at least one source is non-null."""
    return F.coalesce(*SOURCES).isNotNull()


def storage_net() -> Column:
    """Return storage discharge minus charge."""
    discharge = row_total(["hydro_storage_discharge", "battery_storage_discharge"])
    return discharge - row_total(["hydro_storage_charge", "battery_storage_charge"])


def net_import() -> Column:
    """Return imports minus exports, using the totals reported with the generation mix."""
    return null_to_zero("flows_imports") - null_to_zero("flows_exports")


def load() -> Column:
    """Return the consumption implied by generation, storage and trade."""
    return generation() + storage_net() + net_import()


def wind_and_solar_output() -> Column:
    """Return variable renewable generation (wind plus solar)."""
    return row_total(["wind", "solar"])


def is_metered() -> Column:
    """Return whether a reading is measured. The provider often omits `isEstimated` for these."""
    return ~F.col("isEstimated").eqNullSafe(True)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or null unless `denominator` is positive."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a percentage rounded half-even to two decimals, or null if `denominator` is zero."""
    return F.rint(F.try_divide(numerator, denominator) * 100 * 100) / 100


def main_source() -> Column:
    """Return the name of the source with the highest output, breaking ties alphabetically."""
    candidates = ", ".join(
        f"struct(-`{name}` AS rank, '{name}' AS name)" for name in SOURCES
    )
    return F.expr(f"least({candidates}).name")


def unpivot_sources(**columns: Callable[[str], Column]) -> Column:
    """Return a generator that unpivots each row into ten, with `source` and the given columns.

    Each keyword argument maps a source name to the value for its row, e.g. `mwh=F.col`.
    """
    names = F.expr(f"array{SOURCES} AS source")
    values = (
        F.array(*map(func, SOURCES)).alias(name) for name, func in columns.items()
    )
    return F.inline(F.arrays_zip(names, *values))


def country(zone: Column | str) -> Column:
    """Extract the country code: the part of a zone code before the first hyphen."""
    return F.substring_index(zone, "-", 1)
