"""Streaming ingest of landing lines into the listings table and the quarantine.

Each micro-batch drops lines already staged by earlier batches, then writes
three outputs into folders named by its batch id: the new records with their
parsed bodies, their rejects and their cleaned listing rows.  A replayed batch (after a restart)
overwrites exactly its own folders, and the checkpoint records which landing
files were consumed, so nothing is lost or written twice.  Once the input is
drained, the brand map, file-order index and duplicate flags -- which depend on
the whole input -- are settled in one batch step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import brands as brand_ops
from vitrine.operators import clean as clean_ops
from vitrine.operators import products as product_ops
from vitrine.operators import validate as validate_ops
from vitrine.rules import Rules
from vitrine.sources import landing, sinks
from vitrine.sources.sinks import path_exists

KEY = landing.FILE_ORDER
BYTES_PER_BATCH = 1 << 30  # a batch has a fixed cost, so many small landing files share one


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _staged_keys_before(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame | None:
    path = f"{out_dir}/staged_raw"
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col("batch") < batch_id).select(*KEY)


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str, rules: Rules) -> None:
    recs = landing.distinct_records(batch)
    seen = _staged_keys_before(spark, out_dir, batch_id)
    if seen is not None:
        recs = recs.join(seen, KEY, "left_anti")
    staged_path = f"{out_dir}/staged_raw/batch={batch_id}"
    sinks.write_parquet(landing.parse_bodies(recs), staged_path)
    new = spark.read.parquet(staged_path).withColumn("src_index", F.lit(None).cast("long"))
    validated = validate_ops.add_validation(new)
    sinks.write_json_lines(validate_ops.rejects(validated), f"{out_dir}/quarantine/batch={batch_id}")
    core = clean_ops.listing_frame(validated.filter(F.col("accepted")), rules).drop("src_index")
    sinks.write_parquet(core, f"{out_dir}/listings_stream/batch={batch_id}")


def run_stream(spark: SparkSession, landing_path: str, out_dir: str, rules: Rules, bytes_per_batch: int = BYTES_PER_BATCH) -> None:
    """Consume every landing file available now (resuming from the checkpoint), then stop."""
    reader = spark.readStream.schema(landing.LANDING_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch)
    if _is_dir(spark, landing_path):
        stream = reader.parquet(landing_path)
    else:  # a single landing file: watch its folder, admitting only that file name
        folder, _, name = landing_path.rstrip("/").rpartition("/")
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    q = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(spark, df, bid, out_dir, rules))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def settle(spark: SparkSession, out_dir: str, rules: Rules, n_parts: int, stash) -> DataFrame:
    """Brand map, src_index and duplicate flags over everything staged; writes the listings table."""
    from vitrine.plans.catalog import LISTING_COLUMNS

    staged = spark.read.parquet(f"{out_dir}/staged_raw").drop("batch")
    positions = landing.attach_dense_index(stash.put("stream_positions", landing.range_sorted(staged.select(*KEY), KEY, n_parts)))
    objects = staged.filter(F.col("json_type") == "object").withColumn("position", F.struct(*KEY))
    vocab = brand_ops.brand_seller_vocabulary(objects, "position")
    bmap = brand_ops.build_brand_map(vocab, rules.brand_overrides)
    core = spark.read.parquet(f"{out_dir}/listings_stream").drop("batch").join(positions, KEY)
    core = stash.put("stream_listings_core", brand_ops.apply_brand_map(core, bmap))
    listings = product_ops.flag_duplicates(core, product_ops.first_positions(core)).select(*LISTING_COLUMNS)
    sinks.write_parquet(listings, f"{out_dir}/listings")
    return spark.read.parquet(f"{out_dir}/listings")


QUARANTINE_SCHEMA = "src_file string, line_no long, reason string, record string"


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).json(f"{out_dir}/quarantine").select("src_file", "line_no", "reason", "record")
