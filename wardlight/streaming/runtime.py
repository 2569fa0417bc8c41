"""Starting a stream whose batches are merged into warehouse tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlight.schemas import TableSpec
from wardlight.sinks.tables import Warehouse


def start_merge_stream(
    name: str,
    stream_df: DataFrame,
    merge_batch: Callable[[DataFrame, int], object],
    warehouse: Warehouse,
    output_specs: Iterable[TableSpec],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or changed rows and ID to ``merge_batch``.

    With a trigger interval in ``every``, such as ``"1 minute"``, it runs until stopped; otherwise
    it stops once caught up. Checkpoints are stored alongside the tables, so a restart resumes.
    Missing tables in ``output_specs`` are created up front so they can be read immediately.
    """
    view_name = f"{name}_{uuid.uuid4().hex}"

    def merge_in_warehouse_session(batch_df: DataFrame, batch_id: int) -> None:
        # Merges rely on adaptive query execution, which is disabled in a stateful stream's session.
        batch_df.createOrReplaceGlobalTempView(view_name)
        database = warehouse.spark.conf.get("spark.sql.globalTempDatabase")
        try:
            merge_batch(warehouse.spark.table(f"{database}.{view_name}"), batch_id)
        finally:
            warehouse.spark.catalog.dropGlobalTempView(view_name)

    for spec in output_specs:
        warehouse.table(spec).create_if_absent()
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(merge_in_warehouse_session)
        .start()
    )
