"""Micro-batch stream processing and incrementally maintained summary tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from milkshed.operators.joins import materialize_lookup, join_null_safe
from milkshed.operators.upserts import append_new_rows, upsert_table
from milkshed.session import run_concurrently, create_literal_df
from milkshed.sources.folders import materialize
from milkshed.sources.inputs import stream_input
from milkshed.sources.tables import Transform, Layout
from milkshed.sources.warehouse import Warehouse

STREAMS_LAYER = "streams"
FILES_PER_BATCH_SETTING = "spark.milkshed.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 1000
POLL_INTERVAL_SETTING = "spark.milkshed.pollInterval"


def consume_stream(
    warehouse: Warehouse,
    name: str,
    data_dir: str,
    input_table: str,
    process_batch: Callable[[DataFrame], None],
) -> DataFrame:
    """Call ``process_batch`` on each micro-batch of new input files, and return the table ``name`` that it writes.

    The stream resumes from its checkpoint and stops once all available data is processed. If the session sets
    a poll interval, such as ``5 minutes``, it instead runs until it is stopped.
    """
    spark = warehouse.spark
    files_per_batch = int(
        spark.conf.get(FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH))
    )
    poll_interval = spark.conf.get(POLL_INTERVAL_SETTING, None)
    stream_df = stream_input(spark, data_dir, input_table, files_per_batch)
    writer = stream_df.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
    writer = (
        writer.trigger(processingTime=poll_interval)
        if poll_interval
        else writer.trigger(availableNow=True)
    )
    query = writer.start(
        checkpointLocation=f"{warehouse.root}/{STREAMS_LAYER}/_checkpoints/{name}"
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

    output_table = warehouse.table(STREAMS_LAYER, name)
    if not output_table.exists():
        # No data has arrived yet, so process an empty batch to create the tables.
        process_batch(create_literal_df(spark, [], stream_df.schema.toDDL()))
    return output_table.read()


@dataclass(frozen=True)
class IncrementalSummary:
    """A summary table keyed by ``keys`` and updated incrementally from the revision stream.

    ``facts`` extracts fact rows from a micro-batch. They are appended to a fact log, deduplicated by revision
    ID. ``summarise`` is then rerun on the logged facts of only the keys present in the batch.
    The log is partitioned by key, so unaffected partitions are skipped and a batch's cost depends on the data it
    affects, not on the length of the history. Without ``partition_by``, the log is hash-partitioned on the first key,
    with a partition count sized from the initial facts. The summary shares the log's layout unless ``calendar_sized``
    marks its size as bounded by the date range. ``prune`` may drop obsolete facts when a partition is compacted.
    """

    name: str
    keys: Sequence[str]
    facts: Transform
    summarise: Transform
    partition_by: str | None = None
    calendar_sized: bool = False
    prune: Transform = lambda facts_df: facts_df

    def catch_up(
        self, warehouse: Warehouse, data_dir: str, seed_df: DataFrame | None = None
    ) -> DataFrame:
        """Process all new revisions and return the summary. ``seed_df`` holds facts that predate the stream."""
        fact_log = warehouse.table(STREAMS_LAYER, f"{self.name}_facts")
        summary_table = warehouse.table(STREAMS_LAYER, self.name)
        if seed_df is not None and not fact_log.exists():
            seed_df = (
                self.prune(seed_df)
                if self.partition_by
                else materialize(self.prune(seed_df))
            )
            fact_log.store(seed_df, self._layout(seed_df))

        def init_summary(facts_df: DataFrame, layout: Layout) -> None:
            summary_table.store(
                self.summarise(facts_df), Layout() if self.calendar_sized else layout
            )

        def process_batch(batch: DataFrame) -> None:
            facts_df = self.facts(batch).distinct()
            if not fact_log.exists():
                # The first batch is the full history. If either write is interrupted, a replay creates the missing table.
                layout = self._layout(facts_df)
                run_concurrently(
                    warehouse.spark,
                    lambda init_table: init_table(facts_df, layout),
                    [fact_log.store, init_summary],
                )
                return
            append_new_rows(fact_log, facts_df, "revision_id", prune=self.prune)
            if summary_table.exists():
                keys_df = materialize_lookup(facts_df.select(*self.keys).distinct())
                affected_df = join_null_safe(
                    fact_log.read(fact_log.partitions_of(keys_df)),
                    keys_df,
                    self.keys,
                    "left_semi",
                )
                upsert_table(summary_table, keys_df, self.summarise(affected_df))
            else:
                init_summary(fact_log.read(), fact_log.version())

        return consume_stream(
            warehouse, self.name, data_dir, "revisions", process_batch
        )

    def _layout(self, initial_facts_df: DataFrame) -> Layout:
        return (
            Layout(self.partition_by)
            if self.partition_by
            else Layout.hashed(self.keys[0], initial_facts_df.count())
        )
