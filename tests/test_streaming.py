"""Streams equal their batch jobs, across batch splits, restarts and reruns."""

import os
import shutil

from tests.split_tables import split_by
from txclock.functions.hashes import pack_hashes, unpack_hashes
from txclock.streaming.common import BatchState

FEEDS = ["mempool_sightings", "block_heads", "block_bodies"]


def _split(spark, src, dst, names, parts, col="seq"):
    for n in names:
        split_by(spark, src, dst, n, col, parts)


def _copy_parts(src_dir, dst_dir, names, keep):
    for n in names:
        os.makedirs(os.path.join(dst_dir, n + ".parquet"), exist_ok=True)
        for f in sorted(os.listdir(os.path.join(src_dir, n + ".parquet"))):
            if f.endswith(".parquet") and keep(f):
                shutil.copy(os.path.join(src_dir, n + ".parquet", f), os.path.join(dst_dir, n + ".parquet", f))


def test_state_takes_its_stored_form_where_it_is_written(spark, scratch_dir):
    rows = pack_hashes(spark.createDataFrame([("0x" + "ab" * 32, 3)], "hash string, bucket int"))
    BatchState(spark, scratch_dir).write("known", rows, 0, "bucket", unpack_hashes)
    assert spark.read.parquet(f"{scratch_dir}/known").first()["hash"] == "0x" + "ab" * 32
