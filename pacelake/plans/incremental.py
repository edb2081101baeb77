"""Incrementally load responses that previous runs have not processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from pacelake.operators import screening
from pacelake.operators.archive import select_responses
from pacelake.payloads import ACTIVITY, Payload
from pacelake.schemas import RESPONSES
from pacelake.sources.batch_folders import AppendTable


class IncrementalLoad:
    """An incremental load of one endpoint's records into an append-only table.

    Each run commits its valid records, rejected rows and processed response ids as a single
    batch, so data, quarantine and progress are always consistent. Progress is tracked by response
    id rather than a timestamp watermark, so late-arriving responses are not missed.
    """

    def __init__(self, spark: SparkSession, folder: str, payload: Payload = ACTIVITY):
        self.payload = payload
        validated_schema = screening.get_validated_schema(RESPONSES, payload)
        schema = StructType(
            [*validated_schema.fields, StructField("run_number", IntegerType())]
        )
        self._runs = AppendTable(spark, folder, schema)

    def run(self, responses: DataFrame) -> int:
        """Load the unprocessed responses and return the 1-based run number.

        A failed run commits nothing, and the next run reuses its number.
        """
        batch_id = self._runs.next_batch()
        processed_ids_df = (
            self._runs.read().filter(screening.opens_response()).select("response_id")
        )
        endpoint_df = responses.filter(col("endpoint") == self.payload.endpoint)
        unprocessed_df = endpoint_df.select("response_id", "fetched_at").join(
            processed_ids_df, "response_id", "left_anti"
        )
        validated_df = screening.validate_responses(
            select_responses(endpoint_df, unprocessed_df), self.payload
        )
        self._runs.commit(
            validated_df.withColumn("run_number", lit(batch_id + 1)), batch_id
        )
        return batch_id + 1

    def records(self) -> DataFrame:
        """Return all valid records loaded so far, with their response id, record index and run number."""
        return screening.get_valid_records(
            self._runs.read(), self.payload, "response_id", "record_index", "run_number"
        )

    def quarantine(self) -> DataFrame:
        """Return all bad responses and invalid records, each exactly once."""
        return screening.refused(self._runs.read(), self.payload)
