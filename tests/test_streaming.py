"""Streams give the batch result, and a restart neither loses nor repeats lines."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartlens.operators import features
from cartlens.plans.purchase import purchase_lines_from
from cartlens.sources import read_raw, scan_raw_order_lines
from cartlens.plans import jobs
from cartlens.streaming import jobs as streams
from cartlens.streaming import keyed_table
from compare import spark_rows


def _split_lines(src_root: str, parts: int) -> tuple[str, list[str]]:
    """Copy the order-line file as ``parts`` smaller files into a fresh folder."""
    table = pq.read_table(f"{src_root}/order_products.parquet")
    folder = tempfile.mkdtemp(prefix="cartlens-lines-")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return folder, files


def _staged(sf0001):
    _, files = _split_lines(sf0001, 4)
    live = tempfile.mkdtemp(prefix="cartlens-arrivals-")
    return files, live


def _arrive(files, live, upto):
    for f in files[:upto]:
        target = os.path.join(live, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)


def _run(kind: str) -> streams.StreamRun:
    folder = tempfile.mkdtemp(prefix=f"cartlens-{kind}-")
    return streams.StreamRun(output=f"{folder}/out", checkpoint=f"{folder}/ckpt")


def test_purchase_lines_stream_restarts_exactly_once(spark, sf0001):
    files, live = _staged(sf0001)
    run = _run("lines")
    _arrive(files, live, 2)
    first = streams.stream_purchase_lines(spark, live, sf0001, run).count()
    _arrive(files, live, 4)
    final = streams.stream_purchase_lines(spark, live, sf0001, run)
    again = streams.stream_purchase_lines(spark, live, sf0001, run)
    batch = purchase_lines_from(spark, sf0001)
    assert 0 < first < batch.count()
    assert spark_rows(final) == spark_rows(batch)
    assert again.count() == batch.count()


def test_health_counts_stream_restarts_without_double_counting(spark, sf0001):
    files, live = _staged(sf0001)
    run = _run("health")
    _arrive(files, live, 1)
    streams.stream_health_counts(spark, live, run)
    _arrive(files, live, 4)
    row = streams.stream_health_counts(spark, live, run).first()
    raw = scan_raw_order_lines(read_raw(spark, f"{sf0001}/order_products.parquet"))
    assert row["line_count"] == raw.count()
    distinct = raw.select("order_id", "product_id").distinct().count()
    assert row["surplus_duplicates"] == raw.count() - distinct
    assert row["passed"] is False


def test_health_counts_keep_no_pairs_in_state_memory(spark, tmp_path):
    run = _run("health")
    # Made-up lines; the second file repeats two pairs of the first, one of them with a null product.
    for name, rows in (("a", [(1, 1, 1, 0), (1, None, 2, 1), (2, 1, 1, None)]), ("b", [(1, 1, 9, 1), (1, None, 9, 3), (3, 1, 1, 0)])):
        spark.createDataFrame(rows, streams.LINE_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/live/{name}")
        row = streams.stream_health_counts(spark, f"{tmp_path}/live/*", run).first()
    assert row.asDict() == {"line_count": 6, "null_order_id": 0, "null_product_id": 2, "null_reordered": 1,
                            "bad_reordered": 1, "surplus_duplicates": 2, "passed": False}
    assert not Path(f"{run.checkpoint}/state").exists()


def test_customer_features_stream_matches_batch(spark, sf0001):
    files, live = _staged(sf0001)
    run = _run("features")
    _arrive(files, live, 3)
    streams.stream_customer_features(spark, live, sf0001, run)
    _arrive(files, live, 4)
    table = streams.stream_customer_features(spark, live, sf0001, run)
    batch = features.customer_features(purchase_lines_from(spark, sf0001))
    assert table.count() == table.select("user_id").distinct().count()
    assert spark_rows(table) == spark_rows(batch)


def test_both_health_numbers_come_from_the_same_files(spark, sf0001):
    files, live = _staged(sf0001)
    run = _run("health")
    _arrive(files, live, 4)
    streams.stream_health_counts(spark, live, run, max_files_per_trigger=1)
    # The offset log holds a version, the metadata and one line per source.
    assert len(Path(f"{run.checkpoint}/offsets/0").read_text().splitlines()) == 3
    added = spark.read.parquet(run.output).orderBy("batch").collect()
    assert len(added) == 4
    assert all(0 < r["distinct_pairs"] <= r["line_count"] for r in added)
    pairs = spark.read.parquet(live).select("order_id", "product_id").distinct().count()
    assert sum(r["distinct_pairs"] for r in added) == pairs


def test_feature_table_survives_a_stop_in_the_middle_of_a_batch(spark, sf0001, monkeypatch):
    files, live = _staged(sf0001)
    run = _run("features")
    _arrive(files, live, 2)
    before = spark_rows(streams.stream_customer_features(spark, live, sf0001, run))
    _arrive(files, live, 4)

    def stop_before_commit(table, key):
        put = keyed_table.upserts(table, key)

        def upsert(batch, batch_id):
            with monkeypatch.context() as patched:
                patched.setattr(type(spark), "createDataFrame", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
                put(batch, batch_id)

        return upsert

    with monkeypatch.context() as patched:
        patched.setattr(streams, "upserts", stop_before_commit)
        with pytest.raises(StreamingQueryException):
            streams.stream_customer_features(spark, live, sf0001, run)
    schema = features.customer_features(purchase_lines_from(spark, sf0001)).schema
    assert spark_rows(keyed_table.read_table(spark, run.output, schema)) == before
    table = streams.stream_customer_features(spark, live, sf0001, run)
    assert spark_rows(table) == spark_rows(features.customer_features(purchase_lines_from(spark, sf0001)))


def test_upserts_replace_rows_once(spark, tmp_path):
    table = str(tmp_path / "table")
    put = keyed_table.upserts(table, "id", buckets=4)
    schema = "id long, value string"
    batches = [[(i, "old") for i in range(20)], [(3, "new"), (50, "new")], [], [(3, "newest")]]
    for number, rows in enumerate(batches):
        put(spark.createDataFrame(rows, schema), number)
    put(spark.createDataFrame([(3, "repeated")], schema), 3)
    # A later run may ask for another number of buckets; the table keeps its own.
    keyed_table.upserts(table, "id", buckets=7)(spark.createDataFrame([(4, "new")], schema), 4)
    stored = keyed_table.read_table(spark, table, spark.createDataFrame([], schema).schema)
    want = {i: "old" for i in range(20)} | {3: "newest", 4: "new", 50: "new"}
    assert sorted(tuple(r) for r in stored.collect()) == sorted(want.items())


def test_stream_jobs_read_a_table_that_is_a_folder(spark, sf0001, tmp_path):
    for table in Path(sf0001).glob("*.parquet"):
        if table.stem != "order_products":
            (tmp_path / table.name).symlink_to(table)
    spark.read.parquet(f"{sf0001}/order_products.parquet").repartition(3).write.parquet(f"{tmp_path}/order_products.parquet")
    for name in ("stream_purchase_lines", "stream_health_counts"):
        job = getattr(jobs, name)
        assert spark_rows(job(spark, str(tmp_path))) == spark_rows(job(spark, sf0001))
