"""Streaming jobs: equal to their batch definitions, whatever the batching,
and resumable after a stop."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from orderstar.operators import analytics as A
from orderstar.sources.tables import SourceTables
from orderstar.streaming.sales import latest_result, quarterly_sales_stream
from tests.oracle import reference_sql


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split(src: str, out_dir: str, parts: int, sort_by: str | None = None) -> list[str]:
    """Write the rows of one Parquet file as ``parts`` files (input layout for the test)."""
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by(sort_by)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _split_by_half_hour(src: str, out_dir: str, parts: int) -> list[str]:
    """Write whole half hours of CDCProcessedAt into ``parts`` files, in time order."""
    import pyarrow as pa
    import pyarrow.compute as pc

    table = pq.read_table(src).sort_by("CDCProcessedAt")
    ts = table.column("CDCProcessedAt").cast(pa.int64())
    slot = pc.divide(ts, pa.scalar(30 * 60 * 1_000_000, pa.int64()))
    slots = sorted(set(slot.to_pylist()))
    bounds = [slots[i * len(slots) // parts] for i in range(parts)] + [slots[-1] + 1]
    paths = []
    for i in range(parts):
        mask = pc.and_(pc.greater_equal(slot, bounds[i]), pc.less(slot, bounds[i + 1]))
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.filter(mask), path)
        paths.append(path)
    return paths


def _land(files: list[str], folder: str, start: int) -> None:
    """Copy files into ``folder`` with increasing modification times."""
    for i, f in enumerate(files):
        dest = os.path.join(folder, os.path.basename(f))
        shutil.copy(f, dest)
        os.utime(dest, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


def test_streaming_sales_resume_after_stop(spark, small):
    work = tempfile.mkdtemp(prefix="stream-sales-")
    staged, live = os.path.join(work, "staged"), os.path.join(work, "lines")
    os.makedirs(staged)
    os.makedirs(live)
    files = _split(os.path.join(small, "order_details.parquet"), staged, 4)
    headers = SourceTables(spark, small).order_headers
    schema = spark.read.parquet(files[0]).schema
    for f in files[:2]:
        shutil.copy(f, live)
    q = quarterly_sales_stream(spark, live, headers, f"{work}/ck", f"{work}/out", schema=schema)
    q.awaitTermination()
    for f in files[2:]:
        shutil.copy(f, live)
    q = quarterly_sales_stream(spark, live, headers, f"{work}/ck", f"{work}/out", schema=schema)
    q.awaitTermination()
    t = SourceTables(spark, small)
    assert _rows(latest_result(spark, f"{work}/out")) == _rows(A.sales_by_quarter(t.order_headers, t.order_details))


def _split_at_position(src: str, out_dir: str, lsn: str) -> list[str]:
    """Two files of one feed: positions up to ``lsn``, then the rest (test input layout)."""
    import pyarrow.compute as pc

    table = pq.read_table(src)
    first = pc.less_equal(table.column("StartLSN"), lsn)
    paths = []
    for i, mask in enumerate((first, pc.invert(first))):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.filter(mask), path)
        paths.append(path)
    return paths
