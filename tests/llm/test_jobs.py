import pyarrow as pa

from wardbook.llm.jobs import (
    CHUNK_BYTES,
    buffer_batches,
    map_batches,
    limit_arrow_batch_bytes,
    materialize,
)

BATCHES = [
    pa.record_batch({"text": pa.array(texts, pa.binary())})
    for texts in ([b"one", None], [], [b"long " * 1000, b""], [b"last"])
]


def test_buffer_batches_yields_batches_unchanged():
    assert list(buffer_batches(iter(BATCHES))) == BATCHES
    assert list(buffer_batches(iter([]))) == []


def test_buffer_batches_consumes_all_input_before_yielding():
    source = iter(BATCHES)
    next(buffer_batches(source))
    assert list(source) == []


def test_limits_arrow_batch_size_and_restores_config(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})

    def get_config():
        keys = (
            "execution.arrow.maxBytesPerBatch",
            "classic.shuffleDependency.fileCleanup.enabled",
        )
        return [spark.conf.get(f"spark.sql.{key}") for key in keys]

    original_config = get_config()
    texts = spark.range(2000, numPartitions=1).selectExpr("repeat('word ', 1000)")
    with limit_arrow_batch_bytes(spark):
        batch_sizes = materialize(
            map_batches(texts, measure_batches, "n_rows long, n_bytes long")
        ).collect()
    assert sum(batch.n_rows for batch in batch_sizes) == 2000
    assert max(batch.n_bytes for batch in batch_sizes) <= CHUNK_BYTES
    assert get_config() == original_config
