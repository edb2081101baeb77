import pyarrow as pa
from pyspark.sql.functions import lit, unhex

from pacelake.llm.chunks import BATCH_BYTES_SETTING, iter_chunks, map_chunks
from tests.support import collect_sorted_rows


def test_chunks_by_byte_size_without_splitting_rows():
    texts = ["a" * 400] * 5 + [None, "b" * 5000, "c"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], 1000)
    ]
    assert chunks == [texts[:3], texts[3:5], texts[5:7], texts[7:]]


def test_replaces_invalid_utf8_and_preserves_configured_batch_size(spark, configure):
    configure({BATCH_BYTES_SETTING: 999})
    corrupted_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert collect_sorted_rows(
        map_chunks(corrupted_df, pa.RecordBatch.to_pydict, "text string")
    ) == [("a�b",)]
    assert spark.conf.get(BATCH_BYTES_SETTING) == "999"
