"""Run streaming queries until all available input has been processed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.streaming.upserts import UpsertTable

BATCHES_PER_COMPACTION = 100
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def process_available_batches(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    tables: Sequence[UpsertTable],
) -> None:
    """Pass all available input to ``write_batch`` in micro-batches, periodically compacting ``tables``.

    Progress and state are checkpointed under ``folder``, so the next call resumes from there, even after a failure.
    There is no watermark, so late data is never dropped and state is never evicted. State is stored off-heap in RocksDB
    unless the session configures another provider.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in tables:
                table.compact()

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    conf = stream_df.sparkSession.conf
    is_provider_unset = conf.get(STATE_STORE_SETTING, None) is None
    if is_provider_unset:
        conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    try:
        query = writer.option("checkpointLocation", f"{folder}/progress").start()
    finally:
        if is_provider_unset:
            conf.unset(STATE_STORE_SETTING)
    query.awaitTermination()


def upsert_streaming_aggregate(
    agg_df: DataFrame, keys: Sequence[str], folder: str
) -> DataFrame:
    """Upsert a streaming aggregate into a table and return the table's current rows.

    Each micro-batch emits the new totals for its updated keys rather than deltas, so replaying a batch is idempotent.
    """

    def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", F.lit(batch_id).cast("long"))

    table = UpsertTable(
        agg_df.sparkSession,
        f"{folder}/table",
        add_batch_id(agg_df, 0).schema,
        keys,
        "batch_id",
    )
    process_available_batches(
        agg_df,
        folder,
        lambda batch_df, batch_id: table.upsert(add_batch_id(batch_df, batch_id)),
        [table],
    )
    return table.read().drop("batch_id")
