"""Incrementally ingest files whose schemas are not known in advance.

A streaming query needs its schema before it starts, so this module streams file paths instead of
rows. Each micro-batch reads the headers of its files and merges them as a batch job would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from formcast.sources.journal import Journal
from formcast.sources.layouts import PARQUET
from formcast.sources.merging import merge_files, merged_schema_ddl
from formcast.sources.scratch import scratch_scope
from formcast.sources.tables import create_local_table
from formcast.streaming.live_table import create_checkpointed_writer

FILES_PER_BATCH = 1000
_SKIPPED_FILES_SCHEMA = "source_file string"


class FileIngestTable:
    """Ingest each incoming file exactly once into table ``table_name``, stored in ``folder``.

    Batch *n* is stored as journal entry *n + 1*, so batches replayed after a restart are detected.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table_name: str, kind: str = PARQUET
    ):
        self._spark = spark
        self._folder = folder
        self._name = table_name
        self._kind = kind
        self._rows = Journal(spark, f"{folder}/rows", merged_schema_ddl(table_name))
        self._skipped = Journal(spark, f"{folder}/skipped", _SKIPPED_FILES_SCHEMA)

    def start(
        self,
        source_path: str,
        trigger_interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start or resume ingesting files from ``source_path``.

        See ``create_checkpointed_writer`` for the trigger interval.
        """
        files_df = (
            self._spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length long, content binary"
            )
            .option("maxFilesPerTrigger", files_per_batch)
            .load(source_path)
            .select("path")
        )
        return (
            create_checkpointed_writer(files_df, self._folder, trigger_interval)
            .foreachBatch(self.apply)
            .start()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest the files in the batch's ``path`` column, unless the batch is already committed."""
        if batch_id < self._rows.last_number:
            return
        with scratch_scope(self._spark):
            files = [row.path for row in batch_df.collect()]
            merged_df, skipped = merge_files(self._spark, files, self._name, self._kind)
            if skipped:
                skipped_df = create_local_table(
                    self._spark, _SKIPPED_FILES_SCHEMA, list(zip(skipped))
                )
                self._skipped.append(batch_id + 1, skipped_df)
            self._rows.append(batch_id + 1, merged_df)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches, including their ``source_file``."""
        return self._rows.read()

    def skipped(self) -> DataFrame:
        """Return each ``source_file`` that was skipped for lacking the subject column."""
        return self._skipped.read()
