"""The streaming rollups end equal to the batch rollups, across a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from shelfrank.operators.rollups import CONTENT_CTR, USER_CONTENT_FUNNEL, build_signal
from shelfrank.streaming.rollups import read_rollup_table, start_rollup_stream
from tests.conftest import data_root
from tests.oracle import assert_same_rows


def _split_into_files(src: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _run(spark, spec, incoming, table, ck, max_files=1):
    query = start_rollup_stream(spark, spec, incoming, table, ck, max_files_per_trigger=max_files)
    query.awaitTermination()


def test_stream_restart_matches_batch(spark):
    for spec, name in ((CONTENT_CTR, "content_search_log"), (USER_CONTENT_FUNNEL, "user_content_sitewide_log")):
        src = os.path.join(data_root("odd"), f"{name}.parquet")
        work = tempfile.mkdtemp(prefix="stream-test-")
        staging, incoming = os.path.join(work, "staging"), os.path.join(work, "incoming")
        os.makedirs(staging)
        os.makedirs(incoming)
        files = _split_into_files(src, staging, 3)
        table, ck = os.path.join(work, "table"), os.path.join(work, "ck")
        for f in files[:2]:
            os.link(f, os.path.join(incoming, os.path.basename(f)))
        _run(spark, spec, incoming, table, ck)
        os.link(files[2], os.path.join(incoming, os.path.basename(files[2])))
        _run(spark, spec, incoming, table, ck)
        _run(spark, spec, incoming, table, ck)
        got = read_rollup_table(spark, spec, table)
        expect = build_signal(spec, spark.read.parquet(src))
        assert_same_rows(got.columns, got.collect(), expect.columns, expect.collect(), spec.name)
