"""Stored tables and stream buckets stay whole when a write ends half-way."""

import os

import pytest

from wayfare.plans.manifest import Versions
from wayfare.plans.warehouse import Warehouse
from wayfare.streaming.buckets import BucketedTable, bucket_of


class Stopped(BaseException):
    """Stands for the end of the process: nothing cleans up after it."""


class StoppingFiles:
    """A file system that ends the process before its n-th change."""

    CHANGES = ("create", "rename", "delete", "mkdirs")

    def __init__(self, files, after):
        self.files, self.left = files, after

    def __getattr__(self, name):
        if name in self.CHANGES:
            if not self.left:
                raise Stopped
            self.left -= 1
        return getattr(self.files, name)


def stops(versions, monkeypatch, action):
    """Run ``action`` again and again, stopped before its first change, its second and so on."""
    files = versions._fs
    for after in range(20):
        monkeypatch.setattr(versions, "_fs", StoppingFiles(files, after))
        try:
            action()
            return
        except Stopped:
            yield
        finally:
            monkeypatch.setattr(versions, "_fs", files)
    raise AssertionError("the action never ends")


def test_tables_hold_old_or_new_rows(spark, scratch_dir, monkeypatch):
    def ids(df):
        return sorted(row.id for row in df.collect())

    store = Warehouse(spark, scratch_dir)
    store.replace(spark.range(3), "a", "t")
    for _ in stops(store.versions("a", "t"), monkeypatch, lambda: store.replace(spark.range(5), "a", "t")):
        assert ids(Warehouse(spark, scratch_dir).read("a", "t")) in ([0, 1, 2], [0, 1, 2, 3, 4])
    assert ids(Warehouse(spark, scratch_dir).read("a", "t")) == [0, 1, 2, 3, 4]

    batch = spark.range(10, 12)
    for _ in stops(store.versions("a", "t"), monkeypatch, lambda: store.append_unique(batch, "a", "t", ["id"])):
        assert ids(Warehouse(spark, scratch_dir).read("a", "t")) == [0, 1, 2, 3, 4]
    assert ids(Warehouse(spark, scratch_dir).read("a", "t")) == [0, 1, 2, 3, 4, 10, 11]


def test_every_clashing_key_is_stored(spark, scratch_dir):
    store = Warehouse(spark, scratch_dir)
    store.replace(spark.range(100), "a", "t")
    table, clashes = store.append_unique(spark.range(50, 150), "a", "t", ["id"])
    assert (table.count(), clashes.count(), store.read("a", "t_clashes").count()) == (100, 50, 50)


def test_buckets_change_together(spark, scratch_dir, monkeypatch):
    def rows(first, last):
        return spark.range(first, last).withColumn("bucket", bucket_of("id", 4))

    def table():
        return BucketedTable(spark, f"{scratch_dir}/b", spark.range(1).schema, 4)

    stream = table()
    stream.replace_all(rows(0, 40))
    for _ in stops(stream.versions, monkeypatch, lambda: stream.replace_buckets(rows(100, 140), [0, 1, 2])):
        found = {row.id for row in table().rows().collect()}
        assert found == set(range(40)) or not any(b < 3 for b in [r.bucket for r in table().read([0, 1, 2]).where("id < 40").collect()])
    assert {row.id < 100 for row in table().read([0, 1, 2]).collect()} == {False}
    assert {row.id < 100 for row in table().read([3]).collect()} == {True}
    with pytest.raises(ValueError):
        BucketedTable(spark, f"{scratch_dir}/b", spark.range(1).schema, 8)


def test_a_published_number_is_never_overwritten(spark, scratch_dir):
    one, other = Versions(spark, scratch_dir), Versions(spark, scratch_dir)
    one.publish({"n": 1})
    other._latest = lambda: 0
    with pytest.raises(OSError):
        other.publish({"n": 2})
    assert one.current() == {"n": 1}


def test_versions_expire_once_unneeded(spark, scratch_dir):
    """Versions current within the retention time stay; a reader of one keeps its files."""
    table = Warehouse(spark, scratch_dir, keep_seconds=100)
    for start in (0, 50, 90, 240):
        table.replace(spark.range(start, start + 3), "a", "t", committed_at=1000 + start)
    left = {at: sorted(r.id for r in rows.collect()) for at, rows in table.history("a", "t")}
    assert left == {1090: [90, 91, 92], 1240: [240, 241, 242]}
    versions = table.versions("a", "t")
    assert versions.expire(100, now=1240) == []
    folders = {name for _, contents in versions.history() for name in contents["folders"]}
    assert {entry.name for entry in os.scandir(versions.path) if entry.name.startswith("v-")} == folders


def test_versions_of_earlier_runs_are_named_not_deleted(spark, scratch_dir):
    first = Warehouse(spark, scratch_dir, keep_seconds=10)
    first.replace(spark.range(1), "a", "t", committed_at=0)
    old = first.versions("a", "t").current()["folders"]
    later = Warehouse(spark, scratch_dir, keep_seconds=10)
    later.replace(spark.range(2), "a", "t", committed_at=100)
    versions = later.versions("a", "t")
    assert versions.expire(10, now=200) == old and versions.has(old[0])


def test_a_stop_while_versions_expire_loses_nothing(spark, scratch_dir, monkeypatch):
    table = Warehouse(spark, scratch_dir, keep_seconds=1000)
    for at in (0, 10, 20):
        table.replace(spark.range(at, at + 2), "a", "t", committed_at=at)
    versions = table.versions("a", "t")

    def stopped(folder):
        raise KeyboardInterrupt

    monkeypatch.setattr(versions, "discard", stopped)
    with pytest.raises(KeyboardInterrupt):
        versions.expire(5, now=20)
    assert [(at, rows.count()) for at, rows in table.history("a", "t")] == [(10, 2), (20, 2)]
