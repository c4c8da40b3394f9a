"""Test that size-based batching bounds the data a task holds without changing results."""

from pyspark.sql import functions as F

from gridlake.llm.columns import apply_text_udf
from gridlake.llm.portions import MAX_BATCH_BYTES, batch_by_size
from tests.rows import tuples


def test_batch_ends_with_item_that_reaches_size_limit():
    half_size = (MAX_BATCH_BYTES // 2,)
    oversized = (MAX_BATCH_BYTES * 3,)
    batches = batch_by_size(
        [half_size, half_size, oversized, half_size], lambda item: item[0]
    )
    assert list(batches) == [[half_size, half_size], [oversized], [half_size]]
    assert len(list(batch_by_size([()] * 100_000, len))) > 1


def test_udf_results_stay_aligned_with_rows_across_sub_batches(spark):
    step = MAX_BATCH_BYTES // 10
    texts_df = spark.range(0, 14, 1, 1).withColumn(
        "text", F.expr(f"repeat('x', id * {step})")
    )
    sizes_df = texts_df.select("id", apply_text_udf(len, "long").alias("size"))
    assert tuples(sizes_df) == [(n, n * step) for n in range(14)]
