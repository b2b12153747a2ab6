"""Spark session defaults and the shared scratch area for materialised layers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Python's json keeps the last of repeated keys; parse the same way.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on (idempotent, runtime-settable ones only)."""
    for k in (
        "spark.sql.session.timeZone",
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
        "spark.sql.variant.allowDuplicateKeys",
    ):
        spark.conf.set(k, DEFAULT_CONF[k])
    return spark


def build_session(master: str = "local[*]", app: str = "vitrine", **conf: str) -> SparkSession:
    b = SparkSession.builder.master(master).appName(app)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        b = b.config(k, v)
    return configure(b.getOrCreate())


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (spark.checkpoint.dir).

    Only a single-machine session (local master) without the setting gets a fresh
    temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def durable_path(spark: SparkSession, name: str) -> str:
    """A folder that later sessions find again: `name` below the configured spark.checkpoint.dir, if there is one."""
    return f"{(spark.conf.get('spark.checkpoint.dir', None) or scratch_root(spark)).rstrip('/')}/vitrine-{name}"


class Stash:
    """Writes intermediate layers as Parquet under one run folder and reads them back.

    Reading a written table cuts the lineage, so a lost executor recomputes at most
    the stage after the last written layer, and every later job reuses the layer.
    `compression` is the codec of the files; None leaves it to the session.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, compression: str | None = None):
        self.spark = spark
        self.root = root or f"{scratch_root(spark)}/vitrine-{uuid.uuid4().hex[:12]}"
        self._options = {"compression": compression} if compression else {}
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def put(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        if partition_by:  # few files for each partition, and more for a large one
            df = df.hint("rebalance", *partition_by)
        w = df.write.mode("overwrite").options(**self._options)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        self._written.add(name)
        return self.spark.read.parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Delete tables that `put` wrote here and that nothing will read again."""
        for name in self._written.intersection(names):
            p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
            p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
            self._written.discard(name)
