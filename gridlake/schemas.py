"""Schemas for every layer: API responses, Bronze payloads, Silver and Gold."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
BYTE = ByteType()
INT = IntegerType()
LONG = LongType()
DATE, TIMESTAMP = DateType(), TimestampType()

# The generation sources that the provider reports, in column order.
SOURCES = (
    "nuclear",
    "geothermal",
    "biomass",
    "coal",
    "wind",
    "solar",
    "hydro",
    "gas",
    "oil",
    "unknown",
)
RENEWABLE_SOURCES = ("geothermal", "biomass", "wind", "solar", "hydro")
FOSSIL_SOURCES = ("coal", "gas", "oil")

# Maps each measure column to its field path in an entry's `mix` object.
MEASURE_PATHS = {
    **{source: (source,) for source in SOURCES},
    "hydro_storage_charge": ("hydro storage", "charge"),
    "hydro_storage_discharge": ("hydro storage", "discharge"),
    "battery_storage_charge": ("battery storage", "charge"),
    "battery_storage_discharge": ("battery storage", "discharge"),
    "flows_imports": ("flows", "imports"),
    "flows_exports": ("flows", "exports"),
}
MEASURES = tuple(MEASURE_PATHS)
FLAGS = {"isEstimated": BOOLEAN, "estimationMethod": STRING, "breakdownType": STRING}
DIRECTIONS = ("import", "export")
DATE_PARTS = ("year", "month", "day")


def struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend(schema: StructType, **fields: DataType) -> StructType:
    """Return `schema` with `fields` appended. Existing fields are retyped but keep their position."""
    return struct(**{field.name: field.dataType for field in schema} | fields)


RESPONSE = struct(
    response_id=LONG,
    signal=STRING,
    zone=STRING,
    source_url=STRING,
    fetched_at=TIMESTAMP,
    duration_ms=INT,
    status=INT,
    body=STRING,
)
REJECT = extend(RESPONSE, reason=STRING, ingestion_date=DATE)

# Fields linking a Bronze document to its response, prefixed to avoid clashing with provider fields.
RESPONSE_ID_FIELD = "gridlake_response_id"
REQUESTED_ZONE_FIELD = "gridlake_requested_zone"

_STORAGE = struct(charge=DOUBLE, discharge=DOUBLE)
MIX_VALUES = struct(
    **dict.fromkeys(SOURCES, DOUBLE),
    **{"hydro storage": _STORAGE, "battery storage": _STORAGE},
    flows=struct(exports=DOUBLE, imports=DOUBLE),
    **FLAGS,
)
MIX_ENTRY = struct(datetime=STRING, updatedAt=STRING, **FLAGS, mix=MIX_VALUES)
FLOW_ENTRY = struct(
    datetime=STRING,
    updatedAt=STRING,
    **dict.fromkeys(DIRECTIONS, MapType(STRING, DOUBLE)),
)


def _payload(entry_schema: StructType) -> StructType:
    return struct(
        payload_id=LONG,
        zone=STRING,
        temporalGranularity=STRING,
        unit=STRING,
        history=ArrayType(entry_schema),
        ingestion_timestamp=STRING,
        source_url=STRING,
    )


MIX_PAYLOAD = _payload(MIX_ENTRY)
FLOW_PAYLOAD = _payload(FLOW_ENTRY)

_READING = {
    "zone": STRING,
    "datetime": TIMESTAMP,
    "updatedAt": TIMESTAMP,
    "ingestion_timestamp": TIMESTAMP,
    "temporalGranularity": STRING,
}
_MIX = FLAGS | dict.fromkeys(MEASURES, DOUBLE)
_FLOW = {"direction": STRING, "flow_zone": STRING, "power_mw": DOUBLE}

MIX_READING = struct(**_READING, **_MIX)
FLOW_READING = struct(**_READING, **_FLOW)
SILVER_MIX = struct(**_MIX, **_READING, year=INT, month=BYTE, day=BYTE)
SILVER_FLOWS = struct(**_FLOW, **_READING, year=INT, month=BYTE, day=BYTE)

# An entry's position in Bronze, used to break ties between equal ingestion timestamps.
ARRIVAL = struct(file=STRING, payload_id=LONG, position=INT)
QUARANTINE = struct(
    zone=STRING,
    ingestion_timestamp=TIMESTAMP,
    arrival=ARRIVAL,
    reason=STRING,
    entry=STRING,
    ingestion_date=DATE,
)

ZONE_NAME = struct(zone=STRING, zoneName=STRING)
LISTED_ZONE_NAME = extend(ZONE_NAME, fetched_at=TIMESTAMP, response_id=LONG)

# The neighbour and amount column names in each direction's Gold table.
GOLD_FLOW_COLUMNS = {
    "import": ("source_zone", "imports_mwh"),
    "export": ("destination_zone", "exports_mwh"),
}
GOLD_FLOWS = {
    direction: struct(
        zone=STRING,
        date=DATE,
        **{neighbour: STRING, amount: DOUBLE},
        ingestion_timestamp=TIMESTAMP,
        **{f"{neighbour}_name": STRING},
        zone_name=STRING,
    )
    for direction, (neighbour, amount) in GOLD_FLOW_COLUMNS.items()
}
GOLD_RELATIVE_MIX = struct(
    zone=STRING,
    **{f"{source}_pct": DOUBLE for source in SOURCES},
    zone_name=STRING,
    date=DATE,
    ingestion_timestamp=TIMESTAMP,
)


@dataclass(frozen=True)
class Signal:
    """One of the two time series that the provider offers for every zone."""

    name: str
    payload: StructType
    silver: StructType
    key: tuple[str, ...]

    @property
    def dataset(self) -> str:
        """The signal's folder name in Bronze and Silver."""
        return f"electricity_{self.name}"

    @property
    def entry(self) -> StructType:
        """The schema of one element of a payload's history."""
        return self.payload["history"].dataType.elementType


MIX = Signal("mix", MIX_PAYLOAD, SILVER_MIX, ("zone", "datetime"))
FLOWS = Signal(
    "flows", FLOW_PAYLOAD, SILVER_FLOWS, ("zone", "datetime", "direction", "flow_zone")
)
SIGNALS = (MIX, FLOWS)

# The third request type returns the list of zones instead of a time series.
ZONE_LISTING = "zones"
