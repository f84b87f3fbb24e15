"""Schema of the unified ten-column case table and the identifiers of its two sources."""

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# Values of the `source` and `jurisdiction` columns.
FEDERAL_SOURCE = "courtlistener"
STATE_SOURCE = "cap"
FEDERAL_JURISDICTION = "federal"
STATE_JURISDICTION = "state"

SOURCES = (FEDERAL_SOURCE, STATE_SOURCE)
JURISDICTIONS = (FEDERAL_JURISDICTION, STATE_JURISDICTION)

CASE_TABLE = "court_metadata"

# Dates are stored as strings because the state archive contains partial dates such as "1846-11".
CASE_SCHEMA = StructType(
    [
        StructField("case_id", StringType()),
        StructField("court", StringType()),
        StructField("jurisdiction", StringType()),
        StructField("filing_date", StringType()),
        StructField("decision_date", StringType()),
        StructField("case_name", StringType()),
        StructField("document_count", LongType()),
        StructField("source", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
    ]
)

CASE_COLUMNS = tuple(CASE_SCHEMA.fieldNames())
DATE_COLUMNS = ("filing_date", "decision_date")
REQUIRED_COLUMNS = ("case_id", "court", "filing_date", "source")
PARTITION_COLUMNS = ("source", "year", "month")

# Composite key: each source assigns its own IDs, so `case_id` can collide across sources.
CASE_KEY = ("source", "case_id")
