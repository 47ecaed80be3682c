"""Column names, field positions and schemas of the meter data model.

A reading is one supply point (``cups``) in one month (``periodo``, YYYYMM)
holding one representative day: 24 hourly active values (Wh) and 24 hourly
reactive values (VARh).  Column names are those of the stored table.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

HOURS = 24

# Dimension columns, in line order (token positions 0-4).
DIMENSIONS = ["cups", "periodo", "tarifa", "provincia", "municipio"]
# A meter group as the reports see it: a meter that changes tariff or place forms several groups.
METER_GROUP = ["cups", "tarifa", "provincia", "municipio"]

ACTIVE_HOURS = [f"h{i}" for i in range(1, HOURS + 1)]
REACTIVE_HOURS = [f"r{i}" for i in range(1, HOURS + 1)]

# Token positions in a 55-field export line.
ACTIVE_FIRST_TOKEN = 5  # h1 .. h24 are tokens 5-28; token 29 is an ignored separator
REACTIVE_FIRST_TOKEN = 30  # r1 .. r24 are tokens 30-53; token 54 is an ignored separator
LINE_FIELDS = 55

ACTIVE_TOTAL = "consumo_activo_total_wh"
REACTIVE_TOTAL = "consumo_reactivo_total_varh"
YEAR = "anyo"
MONTH = "mes"
PARTITION_KEYS = [YEAR, MONTH]

PARSED_COLUMNS = DIMENSIONS + ACTIVE_HOURS + REACTIVE_HOURS
READING_COLUMNS = PARSED_COLUMNS + [ACTIVE_TOTAL, REACTIVE_TOTAL, YEAR, MONTH]

_MEASURES = [StructField(c, DoubleType()) for c in ACTIVE_HOURS + REACTIVE_HOURS]
_DIMS = [StructField(c, StringType()) for c in DIMENSIONS]
_TOTALS = [StructField(ACTIVE_TOTAL, DoubleType()), StructField(REACTIVE_TOTAL, DoubleType())]

# The stored readings table as reports read it back (partition keys as integers).
READINGS_SCHEMA = StructType(
    _DIMS + _MEASURES + _TOTALS + [StructField(YEAR, IntegerType()), StructField(MONTH, IntegerType())]
)

# The same table with partition keys as text, which is how it is written and how the
# partition directories are read back safely (a stray non-numeric key cannot break the read).
STORED_SCHEMA = StructType(
    _DIMS + _MEASURES + _TOTALS + [StructField(YEAR, StringType()), StructField(MONTH, StringType())]
)

# Raw export file: one row per physical line.
LINES_SCHEMA = StructType([StructField("line_no", LongType()), StructField("value", StringType())])

# Broker envelope, as a Kafka source delivers it.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

DEFAULT_TOPIC = "consumo_streaming"
DEFAULT_VIEW = "consumo"
