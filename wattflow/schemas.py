"""Column lists and schemas shared by every job."""

from pyspark.sql import types as T

# The ten generation sources, in the order of the keyed-table DDL (solar before wind).
SOURCES = ["nuclear", "geothermal", "biomass", "coal", "solar", "wind", "hydro", "gas", "oil", "unknown"]

# Renewable sources used by the renewable share; fossil-free adds nuclear.
RENEWABLE_SOURCES = ["geothermal", "biomass", "solar", "wind", "hydro"]

CONS_COLUMNS = [f"cons_{s}" for s in SOURCES]
PROD_COLUMNS = [f"prod_{s}" for s in SOURCES]
TOTAL_COLUMNS = ["consumption_total", "production_total", "import_total", "export_total"]
COUNT_COLUMNS = CONS_COLUMNS + PROD_COLUMNS + TOTAL_COLUMNS

# Flat reading: 28 columns in DDL order.
FLAT_COLUMNS = ["id", "zoneid", "zone", "getdatadatetime"] + COUNT_COLUMNS

# Message field names of the four totals, paired with their flat names.
TOTAL_FIELDS = {
    "powerConsumptionTotal": "consumption_total",
    "powerProductionTotal": "production_total",
    "powerImportTotal": "import_total",
    "powerExportTotal": "export_total",
}

MW_MAP = T.MapType(T.StringType(), T.IntegerType(), valueContainsNull=True)

# The 19 declared message fields.  zoneid is declared as text and converted
# afterwards, because producers send it both as a JSON number and as a quoted one.
MESSAGE_FIELDS = [
    ("zone", T.StringType()),
    ("datetime", T.StringType()),
    ("updatedAt", T.StringType()),
    ("createdAt", T.StringType()),
    ("powerConsumptionBreakdown", MW_MAP),
    ("powerProductionBreakdown", MW_MAP),
    ("powerImportBreakdown", MW_MAP),
    ("powerExportBreakdown", MW_MAP),
    ("fossilFreePercentage", T.IntegerType()),
    ("renewablePercentage", T.IntegerType()),
    ("powerConsumptionTotal", T.IntegerType()),
    ("powerProductionTotal", T.IntegerType()),
    ("powerImportTotal", T.IntegerType()),
    ("powerExportTotal", T.IntegerType()),
    ("isEstimated", T.BooleanType()),
    ("estimationMethod", T.StringType()),
    ("GetDataDateTime", T.StringType()),
    ("id", T.StringType()),
    ("zoneid", T.StringType()),
]
MESSAGE_FIELD_NAMES = [n for n, _ in MESSAGE_FIELDS]


def message_schema(fields=None) -> T.StructType:
    """Parse schema holding the named message fields (all 19 by default)."""
    wanted = set(fields) if fields is not None else None
    return T.StructType(
        [T.StructField(n, t, True) for n, t in MESSAGE_FIELDS if wanted is None or n in wanted]
    )


# Fields the flat reading needs; parsing only these keeps the JSON parse lean.
FLAT_MESSAGE_FIELDS = [
    "zone", "powerConsumptionBreakdown", "powerProductionBreakdown",
    "powerConsumptionTotal", "powerProductionTotal", "powerImportTotal", "powerExportTotal",
    "GetDataDateTime", "id", "zoneid",
]

# Columns of a topic as a Kafka source returns it.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
TOPIC_POSITION = ["topic", "partition", "offset"]

MANIFEST_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("headers", T.StructType([T.StructField("zone", T.StringType())])),
    T.StructField("params", T.StructType([T.StructField("auth-token", T.StringType())])),
])

API_RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("sweep", T.LongType()),
    T.StructField("manifest_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

# Keyed live table: id is the UUID text, counts are 32-bit, time is a timestamp.
KEYED_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("zoneid", T.IntegerType()),
     T.StructField("zone", T.StringType()), T.StructField("getdatadatetime", T.TimestampType())]
    + [T.StructField(c, T.IntegerType()) for c in COUNT_COLUMNS]
)

# Warehouse table: every integer is 64-bit.
WAREHOUSE_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("zoneid", T.LongType()),
     T.StructField("zone", T.StringType()), T.StructField("getdatadatetime", T.TimestampType())]
    + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
)

# Archive rows keep the fetch time as the text the producer sent.
ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("zoneid", T.IntegerType()),
     T.StructField("zone", T.StringType()), T.StructField("getdatadatetime", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in COUNT_COLUMNS]
)
