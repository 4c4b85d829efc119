"""Failure paths: storage that a cluster cannot share, database loads, repeated users."""

import pytest

from wayfare.operators.features import custom_sql_features
from wayfare.session import default_shared_dir
from wayfare.sources import jdbc


def test_cluster_needs_shared_storage():
    assert default_shared_dir("local[4]", "/tmp/w/") == "/tmp/w/_checkpoints"
    assert default_shared_dir("yarn", "hdfs://n/w") == "hdfs://n/w/_checkpoints"
    for warehouse in ("/tmp/w", "file:/tmp/w"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            default_shared_dir("spark://host:7077", warehouse)


class Connection:
    """A made-up database connection that refuses to roll back while it commits by itself."""

    def __init__(self):
        self.automatic, self.tables, self.log = True, set(), []

    def createStatement(self):
        return self

    def executeUpdate(self, text):
        self.log.append(text)
        words = text.split()
        if words[:2] == ["CREATE", "TABLE"]:
            self.tables.add(words[2])
        if words[:2] == ["DROP", "TABLE"]:
            self.tables.remove(words[2])

    def setAutoCommit(self, value):
        self.automatic = value

    def getAutoCommit(self):
        return self.automatic

    def rollback(self):
        if self.automatic:
            raise RuntimeError("rollback while committing automatically")

    def commit(self):
        pass

    def close(self):
        self.log.append("close")


def test_failed_load_drops_the_new_table(spark, monkeypatch):
    connection = Connection()
    monkeypatch.setattr(jdbc, "_connection", lambda *_: connection)
    monkeypatch.setattr(jdbc, "_table_exists", lambda conn, table: table in conn.tables)
    with pytest.raises(Exception, match="(?i)driver"):  # no driver serves this address
        jdbc.load_table(spark.range(1).toDF("userid"), "jdbc:none:x", "users", "userid", "userid BIGINT")
    assert connection.tables == set()
    assert connection.log[-1] == "close"


def test_custom_query_must_not_repeat_users(spark):
    users = spark.range(3).toDF("userid")
    right = "SELECT id AS userid, id AS n FROM range(2)"
    assert custom_sql_features(spark, users, [right]).count() == 3
    with pytest.raises(ValueError, match="more than once"):
        custom_sql_features(spark, users, [right, "SELECT id % 2 AS userid, id AS n2 FROM range(3)"])
