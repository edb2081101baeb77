"""Read and write response bodies as JSON text files.

A file contains either one body or a JSON text sequence (RFC 7464) delimited by the ASCII record
separator, which valid JSON never contains. Bodies may span lines, and large files are split
across tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, replace

from pacelake.payloads import HTTP_OK, Payload
from pacelake.sources.folders import list_empty_files

RECORD_SEPARATOR = "\x1e"
_SUBSTITUTE = "\x1a"


def read_bodies(spark: SparkSession, folder: str, payload: Payload) -> DataFrame:
    """Read a folder's bodies as responses from one endpoint, with `file_name`. An empty file yields an empty body."""
    text_df = spark.read.text(
        folder, lineSep=RECORD_SEPARATOR, recursiveFileLookup=True
    )
    bodies = text_df.filter(col("value") != "").select(
        col("_metadata.file_path").alias("file_name"), "value"
    )
    if empty_files := list_empty_files(spark, folder):
        bodies = bodies.union(
            spark.createDataFrame([(file, "") for file in empty_files], bodies.schema)
        )
    return bodies.select(
        "file_name",
        lit(payload.endpoint).alias("endpoint"),
        lit(HTTP_OK).alias("status"),
        col("value").alias("body"),
    )


def write_bodies(responses: DataFrame, folder: str) -> None:
    """Write every non-null `body` to a new folder, with multiple bodies per file on separate lines.

    A body that contains the record separator is already invalid JSON. The separator is replaced with
    another control character so that the body reads back as a single malformed record.
    """
    body = replace("body", lit(RECORD_SEPARATOR), lit(_SUBSTITUTE))
    text_df = responses.filter(col("body").isNotNull()).select(
        concat(lit("\n"), body, lit("\n"))
    )
    text_df.write.text(folder, lineSep=RECORD_SEPARATOR)
