"""Documents on their way to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 2 << 20


def texts_of(docs: DataFrame) -> DataFrame:
    """doc_id (long) and text (string) of every row.

    Also sets the session to hand rows to Python in batches of about 2 MB, so a worker's
    memory does not grow with the length of the texts.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
