"""Library connectors: JDBC tables, id-mark increments, key-value hashes, JSON folders, counters."""

import json
import sqlite3
import sys
import uuid
from pathlib import Path

from pyspark import cloudpickle
from railscope.sinks.counters import VersionedTable


def derby(name):
    """A new in-memory database inside the Spark JVM, made for one test."""
    return f"jdbc:derby:memory:{name}_{uuid.uuid4().hex[:8]};create=true"


class FileHash:
    """A hash store in a SQLite file, standing in for a key-value server in tests."""

    def __init__(self, path):
        self.conn = sqlite3.connect(path, timeout=60)
        self.conn.execute("CREATE TABLE IF NOT EXISTS h (name TEXT, field TEXT, value TEXT, PRIMARY KEY (name, field))")

    def hset(self, name, field, value):
        self.conn.execute("INSERT OR REPLACE INTO h VALUES (?, ?, ?)", (name, field, str(value)))

    def hscan(self, name):
        yield from self.conn.execute("SELECT field, value FROM h WHERE name = ?", (name,))

    def close(self):
        self.conn.commit()
        self.conn.close()


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_versioned_table_keeps_latest_and_survives_replays(spark, tmp_path):
    store = VersionedTable(str(tmp_path / "t"), ["k"])
    store.upsert(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long"), 0)
    store.upsert(spark.createDataFrame([("a", 3)], "k string, v long"), 1)
    store.upsert(spark.createDataFrame([("a", 3)], "k string, v long"), 1)
    assert sorted((r.k, r.v) for r in store.read(spark).collect()) == [("a", 3), ("b", 1)]


def test_compaction_keeps_values_and_later_epochs(spark, tmp_path):
    store = VersionedTable(str(tmp_path / "t"), ["k"])
    store.upsert(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long"), 0)
    store.upsert(spark.createDataFrame([("a", 2)], "k string, v long"), 1)
    assert store.compact(spark) == 1
    store.upsert(spark.createDataFrame([("b", 5), ("c", 1)], "k string, v long"), 2)
    assert sorted((r.k, r.v) for r in store.read(spark).collect()) == [("a", 2), ("b", 5), ("c", 1)]
    assert store.compact(spark) == 2
    assert sorted((r.k, r.v) for r in store.read(spark).collect()) == [("a", 2), ("b", 5), ("c", 1)]


def test_reads_open_only_the_newest_snapshot_and_later_batches(spark, tmp_path):
    store = VersionedTable(str(tmp_path / "t"), ["k"], block_batches=4)
    expected = {}
    for epoch in range(11):
        rows = [("all", epoch), (f"k{epoch}", epoch)]
        store.upsert(spark.createDataFrame(rows, "k string, v long").coalesce(1), epoch)
        expected |= dict(rows)
        if epoch == 8:  # made to look cut off, as by a lost driver, then replayed
            next((tmp_path / "t" / "from=8" / "_whole").glob("part-*")).parent.rename(tmp_path / "t" / "from=8" / "_cut")
            store.upsert(spark.createDataFrame(rows, "k string, v long").coalesce(1), epoch)
        assert dict(store.read(spark).collect()) == expected
    opened = {name.split("/")[-2] for name in store.read(spark).inputFiles()}
    assert opened == {"epoch=7", "epoch=8", "epoch=9", "epoch=10"}
    assert {path.name for path in (tmp_path / "t").glob("epoch=*")} == {"epoch=0", "epoch=1", "epoch=2", "epoch=3"}
