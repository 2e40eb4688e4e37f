"""Raw files are read once, also after a load that stopped midway."""

import datetime as dt
import json
import os

import pytest

from stratum import schemas
from stratum.plans import bronze
from stratum.sources import landing, storage
from stratum.sources.commits import Change
from stratum.streaming import bronze_stream

CLOCK = dt.datetime(2026, 4, 8, 10, tzinfo=dt.timezone.utc)


def land(root, name, *order_ids):
    path = f"{root}/raw/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.writelines(json.dumps({"order_id": i, "quantity": 1}) + "\n" for i in order_ids)


@pytest.fixture()
def load(spark, workdir):
    def run(**options):
        bronze.ingest(spark, f"{workdir}/raw", f"{workdir}/orders", "orders", "run", CLOCK, **options)
        rows = storage.read_layer(spark, f"{workdir}/orders", schemas.BRONZE_ORDERS)
        return sorted(r.order_id for r in rows.select("order_id").collect())

    return run


def test_only_new_files_are_read(spark, workdir, load, monkeypatch):
    land(workdir, "load_date=2026-01-01/a [1]+%20.json", "1", "2")
    land(workdir, "undated.json", "3")
    assert load() == ["1", "2", "3"]
    land(workdir, "load_date=2026-01-02/a [1]+%20.json", "4")
    read, tables = [], []
    read_files, read_layer = landing.read_files, storage.read_layer
    monkeypatch.setattr(landing, "read_files", lambda s, root, paths: read.extend(paths) or read_files(s, root, paths))
    monkeypatch.setattr(storage, "read_layer", lambda s, path, *a, **k: tables.append(path) or read_layer(s, path, *a, **k))
    assert load() == ["1", "2", "3", "4"]
    assert [os.path.basename(os.path.dirname(p)) for p in read] == ["load_date=2026-01-02"]
    assert tables.count(f"{workdir}/orders") == 1  # the test's own look at the result
    assert load() == ["1", "2", "3", "4"]


def test_a_load_that_stops_midway_is_completed_by_the_next(spark, workdir, load, monkeypatch):
    land(workdir, "load_date=2026-01-01/a.json", *"0123456789")
    lines = landing.read_lines(spark, f"{workdir}/raw")
    some = bronze.bronze_orders_from_lines(lines, "stopped", CLOCK).where("order_id < '4'")
    Change(spark).append(some, f"{workdir}/orders", "load_date")  # what a load leaves that dies after 4 of 10 rows
    assert storage.read_layer(spark, f"{workdir}/orders", schemas.BRONZE_ORDERS).isEmpty()
    with monkeypatch.context() as stop, pytest.raises(InterruptedError):
        stop.setattr(Change, "commit", lambda self: (_ for _ in ()).throw(InterruptedError))
        load()
    assert load() == list("0123456789")
    assert load() == list("0123456789")


def test_a_file_is_loaded_once_whatever_its_rows_are_stamped_with(spark, workdir):
    land(workdir, "load_date=2026-01-01/a.json", "1")
    land(workdir, "load_date=2026-01-02/a.json", "2")
    for day in range(3):
        bronze.ingest(spark, f"{workdir}/raw", f"{workdir}/orders", "orders", "run", CLOCK + dt.timedelta(days=day), bronze.CURRENT_DATE)
        rows = storage.read_layer(spark, f"{workdir}/orders", schemas.BRONZE_ORDERS).collect()
        assert sorted((r.order_id, r.load_date) for r in rows) == [("1", "2026-04-08"), ("2", "2026-04-08")]


def test_table_filled_without_a_log(spark, workdir, load):
    land(workdir, "load_date=2026-01-01/a.json", "1")
    lines = landing.read_lines(spark, f"{workdir}/raw")
    storage.append_partitioned(bronze.bronze_orders_from_lines(lines, "run", CLOCK), f"{workdir}/orders", "load_date")
    assert load() == ["1"]
    land(workdir, "load_date=2026-01-02/b.json", "2")
    assert load() == ["1", "2"]


def test_a_stream_reads_each_file_once(spark, workdir):
    for i in range(3):
        land(workdir, f"load_date=2026-01-0{i + 1}/{i}.json", *(f"{i}-{n}" for n in range(5)))
    query = bronze_stream.start_order_ingest(spark, f"{workdir}/raw", f"{workdir}/orders", f"{workdir}/checkpoint", "run", files_per_batch=2)
    query.awaitTermination()
    assert sorted(p["numInputRows"] for p in query.recentProgress if p["numInputRows"]) == [5, 10]
    assert storage.read_layer(spark, f"{workdir}/orders", schemas.BRONZE_ORDERS).count() == 15
