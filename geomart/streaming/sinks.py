"""An upsert table fed by Structured Streaming micro-batches.

Each micro-batch writes the rows it changed into its own folder named after
the batch id. A batch that is retried after a failure overwrites exactly its
own folder, so the sink is idempotent, and the stream's checkpoint decides
which batches count. Reading the table keeps, per key, the row of the latest
batch: an aggregate of ``max(struct(batch, ...))`` with partial aggregation.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "_batch"


def upsert_writer(root: str):
    """A ``foreachBatch`` function writing each micro-batch's changed rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id}"))
    return write


def read_upserts(spark: SparkSession, root: str, keys: list[str], columns: list[str],
                 schema: str | None = None) -> DataFrame:
    """The current table: for every key, the row written by the latest batch."""
    try:
        rows = spark.read.parquet(root)
    except AnalysisException as error:
        # Only a table to which no batch has written yet is empty.
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    others = [c for c in columns if c not in keys]
    latest = F.max(F.struct(F.col("batch").alias(BATCH_COL), *[F.col(c) for c in others]))
    return (rows.groupBy(*keys).agg(latest.alias("_last"))
            .select(*[F.col(k) for k in keys], *[F.col(f"_last.{c}").alias(c) for c in others])
            .select(*columns))
