"""A Parquet table that holds one row per key and takes upserts from micro-batches.

Rows are dealt over hash buckets of their key. A batch writes new versions of
the buckets it changes into a fresh folder and then commits a list that names
the current folder of every bucket. Readers follow the newest committed list,
so they see a batch whole or not at all. A batch that is run again after a
stop finds its own commit and changes nothing; one that stopped before its
commit left only files that no list names.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.plans.workspace import materialize, remove_tables

DEFAULT_BUCKETS = 64


def _newest_commit(spark: SparkSession, table: str) -> tuple[int, list]:
    """The last committed batch and its list of (bucket, buckets, folder); -1 and nothing for a new table."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/commits/*/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    complete = [status.getPath().getParent() for status in found]
    if not complete:
        return -1, []
    newest = max(complete, key=lambda path: int(path.getParent().getName()))
    return int(newest.getParent().getName()), spark.read.parquet(newest.toString()).collect()


def read_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The current rows of the table at ``table``; empty if no batch was committed yet."""
    _, current = _newest_commit(spark, table)
    if not current:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/{c['folder']}/bucket={c['bucket']}" for c in current])


def upserts(table: str, key: str, buckets: int = DEFAULT_BUCKETS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that puts each row of a batch in place of the stored row of its key.

    ``key`` must be unique within a batch. An existing table keeps the number of buckets it was made with. Bucket
    versions that this run wrote are removed once neither the newest list nor the one before it names them.
    """
    written: list[str] = []

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last, current = _newest_commit(spark, table)
        if batch_id <= last:
            return
        count = current[0]["buckets"] if current else buckets
        folders = {c["bucket"]: c["folder"] for c in current}
        attempt = uuid.uuid4().hex
        # The batch is written first: reading it twice would run its stateful plan twice.
        changed = materialize(
            batch.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(count)).cast("int")), f"{table}/changes/{attempt}")
        touched = [r["bucket"] for r in changed.select("bucket").distinct().collect()]
        merged = changed
        stored = [f"{table}/{folders[b]}/bucket={b}" for b in touched if b in folders]
        if stored:
            kept = spark.read.schema(batch.schema).parquet(*stored).join(changed.select(key), key, "left_anti")
            merged = changed.unionByName(kept.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(count)).cast("int")))
        folder = f"rows/{attempt}"
        merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{table}/{folder}")
        newest = folders | dict.fromkeys(touched, folder)
        if newest:
            spark.createDataFrame([(b, count, f) for b, f in sorted(newest.items())], "bucket int, buckets int, folder string") \
                .coalesce(1).write.parquet(f"{table}/commits/{batch_id}/{attempt}")
        remove_tables(spark, f"{table}/changes/{attempt}")
        written.append(folder)
        for old in set(written) - set(newest.values()) - set(folders.values()) - {folder}:
            remove_tables(spark, f"{table}/{old}")
            written.remove(old)

    return upsert
