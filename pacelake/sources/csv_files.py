"""Read and write CSV files that round-trip losslessly.

Quoting follows RFC 4180. An empty field is null and `""` is the empty string, as in PostgreSQL's
COPY, so no null sentinel is needed.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pacelake.sources.folders import list_names, replacing

# Multiline CSV files aren't splittable, so this bounds the work of a single read task.
ROWS_PER_FILE = 1_000_000

_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Export a DataFrame as CSV, replacing any previous export. Raise if the folder contains other files."""
    if len(df.columns) == 1 and df.schema[0].nullable:
        raise ValueError(
            "A null in the only column would be a blank line, which readers skip."
        )
    unexpected_files = [
        name
        for name in list_names(df.sparkSession, folder)
        if not _is_export_file(name)
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{folder} holds {unexpected_files[0]}, which is not part of an export."
        )
    with replacing(df.sparkSession, folder) as staging_path:
        df.write.options(**_FORMAT, maxRecordsPerFile=ROWS_PER_FILE).csv(staging_path)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV export, failing on any header or value that doesn't match the schema."""
    # Spark reads any string equal to `nullValue` as null, even if quoted, so it must never match the data.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(
        **_FORMAT, multiLine=True, nullValue=null_sentinel
    )
    return reader.csv(folder, mode="FAILFAST", enforceSchema=False)


def _is_export_file(name: str) -> bool:
    return name == "_SUCCESS" or (name.startswith("part-") and name.endswith(".csv"))
