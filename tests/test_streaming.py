"""Streaming jobs equal their batch results, across batches and restarts."""

from __future__ import annotations

import shutil
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_rows import spark_rows
from sparkmine.plans import load, mail
from sparkmine.streaming import jobs


def split_table(spark, src_dir, name, dest_dir, parts):
    """Copy table ``name`` into ``parts`` files under ``dest_dir/name.parquet`` in row order."""
    df = spark.read.parquet(f"{src_dir}/{name}.parquet").withColumn(
        "_i", F.col("_metadata.row_index"))
    n = df.count()
    size = -(-n // parts)
    out = f"{dest_dir}/{name}.parquet"
    written = []
    for i in range(parts):
        chunk = df.filter((F.col("_i") >= i * size) & (F.col("_i") < (i + 1) * size)).drop("_i")
        path = f"{dest_dir}/_parts/{name}-{i}"
        chunk.coalesce(1).orderBy(F.monotonically_increasing_id()).write.parquet(path)
        written.append(path)
    return out, written


def publish(paths, out, upto):
    import glob
    import os
    os.makedirs(out, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in sorted(glob.glob(f"{p}/part-*.parquet")):
            target = f"{out}/part-{i:05d}.parquet"
            if not os.path.exists(target):
                shutil.copy(f, target)
                time.sleep(0.02)


@pytest.fixture
def staged(spark, sf0001, tmp_path):
    def make(*names, parts=3):
        base = str(tmp_path / "data")
        staged_parts = {}
        for name in names:
            out, paths = split_table(spark, sf0001, name, base, parts)
            staged_parts[name] = (out, paths)
        return base, staged_parts
    return make


def test_latest_readings_stream(spark, sf0001, staged, tmp_path):
    base, parts = staged("load_readings", parts=3)
    out, paths = parts["load_readings"]
    publish(paths, out, 3)
    got = jobs.load_readings_latest_stream(spark, base, str(tmp_path / "s"), files_per_batch=1)
    assert spark_rows(got) == spark_rows(load.load_readings_latest(spark, sf0001))


def test_high_load_patterns_stream(spark, sf0001, staged, tmp_path):
    base, parts = staged("load_readings", parts=2)
    out, paths = parts["load_readings"]
    state = str(tmp_path / "s")
    publish(paths, out, 1)
    jobs.high_load_patterns_stream(spark, base, state, files_per_batch=1)
    publish(paths, out, 2)
    got = jobs.high_load_patterns_stream(spark, base, state, files_per_batch=1)
    assert spark_rows(got) == spark_rows(load.high_load_patterns(spark, sf0001))


def test_spam_scoring_stream(spark, sf0001, staged, tmp_path):
    base, parts = staged("mail_subjects", parts=3)
    out, paths = parts["mail_subjects"]
    state = str(tmp_path / "s")
    publish(paths, out, 2)
    jobs.spam_scoring_stream(spark, base, state, files_per_batch=1, training_dir=sf0001)
    publish(paths, out, 3)
    got = jobs.spam_scoring_stream(spark, base, state, files_per_batch=1)
    assert spark_rows(got) == spark_rows(mail.spam_scoring(spark, sf0001))


def test_a_rewritten_file_gives_the_new_result(spark, tmp_path):
    out = tmp_path / "mail_subjects.parquet"
    out.mkdir()

    def put(name, *rows):
        # Made-up subjects, written over the file of that name.
        table = pa.Table.from_pylist([{"msg_id": i, "subject": s, "label": l} for i, s, l in rows],
                                     pa.schema([("msg_id", pa.int64()), ("subject", pa.string()), ("label", pa.string())]))
        pq.write_table(table, out / name)

    def scored():
        return sorted(r.msg_id for r in jobs.spam_scoring_stream(spark, str(tmp_path), str(tmp_path / "s")).collect())

    put("a.parquet", (1, "cheap watches", "spam"), (2, "lunch meeting", "ham"))
    assert scored() == [1, 2]
    put("b.parquet", (3, "cheap lunch", "ham"))
    assert scored() == [1, 2, 3]
    put("a.parquet", (1, "cheap watches", "spam"), (2, "lunch meeting", "ham"), (4, "project plan", "ham"))
    assert scored() == [1, 2, 3, 4]
    assert spark_rows(jobs.spam_scoring_stream(spark, str(tmp_path), str(tmp_path / "s"))) == spark_rows(
        mail.spam_scoring(spark, str(tmp_path)))
