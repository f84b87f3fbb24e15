"""Read and write spreadsheet-compatible CSV that round-trips unchanged.

Quoting follows RFC 4180: embedded quotes are doubled, and a backslash is a literal character.
Null and '' are both written as an empty field, and both are read back as null.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from docketry.storage.files import Folder

_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_WRITE_OPTIONS = {
    "emptyValue": "",
    # Multiline CSV is not splittable, so each file is read by a single task.
    "maxRecordsPerFile": "1000000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: Folder) -> None:
    """Write CSV files with headers to a new folder. File names sort in row order."""
    df.write.options(**_CSV_OPTIONS, **_WRITE_OPTIONS).csv(folder.path)


def read_csv(folder: Folder, schema: StructType) -> DataFrame:
    """Recursively read the files that `write_csv` wrote under `folder`."""
    reader = folder.spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(folder.pattern, multiLine=True, recursiveFileLookup=True)
