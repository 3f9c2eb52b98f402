"""Keep the dashboard aggregate current from fact files arriving in a folder.

The folder is read as a file stream.  Structured Streaming's checkpoint
records which files each micro-batch took, so after a stop the query
resumes with the first unprocessed file.  Each micro-batch is folded into
the stored aggregate by :class:`DashboardAggregate`, which records the batch
id and ignores a batch id it has already applied; a batch replayed after a
failure therefore never counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..plans.dashboard import DashboardAggregate


def refresh_from_folder(spark: SparkSession, watched: str, schema: T.StructType, aggregate: DashboardAggregate,
                        checkpoint: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Process every file now in ``watched`` and return the stored aggregate.

    Uses an available-now trigger, so the query stops once the folder is
    drained; running it again later picks up only files added since.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    stream = reader.parquet(watched)

    def fold(batch: DataFrame, batch_id: int) -> None:
        aggregate.refresh(batch, batch_id)

    query = (stream.writeStream.foreachBatch(fold)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return aggregate.table()
