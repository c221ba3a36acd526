"""Write a stream to a warehouse with exactly-once semantics for each micro-batch.

Billing records can arrive months late and must still be processed, so these streams use no watermark.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tieout.runtime.scratch import scratch_scope
from tieout.sources.warehouse import Draft, Warehouse

# State is never evicted, so keep it on disk in RocksDB rather than on the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = Lock()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store options while a query starts and copies the session config."""
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _last_batch_key(stream_name: str) -> str:
    return f"last batch of {stream_name}"


def apply_batch_once(
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[Draft, DataFrame], None],
    batch: DataFrame,
    epoch_id: int,
) -> None:
    """Apply a micro-batch idempotently by committing its epoch id with the output and skipping replays."""
    draft = warehouse.draft()
    last_epoch_id = draft.marks.get(_last_batch_key(stream_name))
    if last_epoch_id is None or epoch_id > last_epoch_id:
        with scratch_scope():
            process_batch(draft, batch)
        draft.marks[_last_batch_key(stream_name)] = epoch_id
        draft.publish()
    elif epoch_id == last_epoch_id:
        # A replayed batch must still be evaluated so that Spark commits its state store updates.
        batch.write.format("noop").mode("overwrite").save()
    else:
        raise RuntimeError(
            f"the saved progress of {stream_name} is older than its tables"
        )


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[Draft, DataFrame], None],
    trigger_interval: str | None = None,
) -> None:
    """Pass new or updated rows to ``process_batch(draft, batch)``, resuming from the checkpoint in the warehouse.

    ``process_batch`` should materialize the batch before reusing it, since each action recomputes it.
    By default, the query stops after processing all available files. With a ``trigger_interval``, such as
    ``"30 minutes"``, it keeps polling for new files at that interval.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root.path}/_progress/{stream_name}")
        .foreachBatch(
            lambda batch, epoch_id: apply_batch_once(
                warehouse, stream_name, process_batch, batch, epoch_id
            )
        )
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
    )
    with _use_state_store_defaults(warehouse.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if _last_batch_key(stream_name) not in warehouse.current().marks:
        # No files have arrived yet. Publish empty tables so that readers do not fail on missing ones.
        apply_batch_once(
            warehouse,
            stream_name,
            process_batch,
            warehouse.spark.createDataFrame([], stream_df.schema),
            -1,
        )
