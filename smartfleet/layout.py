"""The fixed 95-column layout of a daily S.M.A.R.T. snapshot and the mined attributes.

Every snapshot table, CSV file and cohort shares this positional layout: five key
columns followed by a normalized and a raw reading for each of 45 attribute ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Attribute ids carried by a snapshot row, in column order.
SMART_IDS = (
    1, 2, 3, 4, 5, 7, 8, 9, 10, 11, 12, 13, 15, 22, 183, 184, 187, 188, 189, 190, 191, 192,
    193, 194, 195, 196, 197, 198, 199, 200, 201, 220, 222, 223, 224, 225, 226, 240, 241, 242,
    250, 251, 252, 254, 255,
)

#: The stored table of daily snapshots.
SNAPSHOTS = "smart_daily"

KEY_COLUMNS = ("date", "serial_number", "model", "capacity_bytes", "failure")
READING_COLUMNS = tuple(
    f"smart_{i}_{kind}" for i in SMART_IDS for kind in ("normalized", "raw")
)
LAYOUT = KEY_COLUMNS + READING_COLUMNS
NUMERIC_COLUMNS = ("capacity_bytes", "failure") + READING_COLUMNS
HEADER_LINE = ",".join(LAYOUT)

TEMPERATURE_COLUMN = "smart_194_raw"
# A missing temperature reading counts as this many degrees in the daily mean and deviation.
DEFAULT_TEMPERATURE = 25

# Positions 6..94 hold smart_1_raw and every later reading; a row with none of them is "short".
READINGS_FROM_RAW = LAYOUT[6:]


def snapshot_schema() -> T.StructType:
    """Spark schema of the 95-column layout, every field nullable."""
    fields = [
        T.StructField("date", T.DateType()),
        T.StructField("serial_number", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("capacity_bytes", T.LongType()),
        T.StructField("failure", T.IntegerType()),
    ]
    fields += [T.StructField(c, T.LongType()) for c in READING_COLUMNS]
    return T.StructType(fields)


@dataclass(frozen=True)
class Attribute:
    """A mined reading: its label, raw column and the default cuts between its bins."""

    label: str
    column: str
    cuts: tuple[int, ...]


# Mined attributes and their default cuts c1..c4. Each attribute has five bins closed at both
# ends, [1,c1] [c1,c2] [c2,c3] [c3,c4] [c4,inf), labelled <label>_0 .. <label>_4.
DEFAULT_ATTRIBUTES = (
    Attribute("R_ERR", "smart_1_raw", (111631401, 665349234, 2161913152, 3523312379)),
    Attribute("SPIN-UP", "smart_3_raw", (2077, 4248, 5664, 7568)),
    Attribute("S&S", "smart_4_raw", (28, 80, 572, 9401)),
    Attribute("REALLOC", "smart_5_raw", (1676, 8583, 24423, 48796)),
    Attribute("HOURS", "smart_9_raw", (7452, 16354, 26375, 39619)),
    Attribute("SPIN_ERR", "smart_10_raw", (4, 131078, 262150, 327685)),
    Attribute("POWER-CYCL", "smart_12_raw", (17, 51, 174, 663)),
    Attribute("RETRACT", "smart_192_raw", (646, 6710, 22851, 49391)),
    Attribute("LOAD&UNL", "smart_193_raw", (134124, 718022, 2911961, 5225821)),
    Attribute("UNST-SEC", "smart_197_raw", (670, 3980, 11585, 30764)),
    Attribute("ABS-ERR", "smart_198_raw", (1542, 6482, 11906, 29444)),
)

MINED_COLUMNS = tuple(a.column for a in DEFAULT_ATTRIBUTES)


@dataclass(frozen=True)
class Bin:
    """One labelled value range of an attribute; ``upper`` None means unbounded."""

    attribute: str
    column: str
    bin: int
    item: str
    lower: int
    upper: int | None


def default_bins(attributes=DEFAULT_ATTRIBUTES) -> list[Bin]:
    """Expand each attribute's cuts into closed ranges, the first from 1, the last unbounded."""
    out = []
    for a in attributes:
        bounds = (1,) + tuple(a.cuts)
        for b, lower in enumerate(bounds):
            upper = a.cuts[b] if b < len(a.cuts) else None
            out.append(Bin(a.label, a.column, b, f"{a.label}_{b}", lower, upper))
    return out


BIN_TABLE_SCHEMA = T.StructType([
    T.StructField("attribute", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("bin", T.IntegerType()),
    T.StructField("item", T.StringType()),
    T.StructField("lower", T.LongType()),
    T.StructField("upper", T.LongType()),
])
