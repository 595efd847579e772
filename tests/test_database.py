"""Tests for round-tripping tables over JDBC, using an embedded database."""

from dataclasses import replace

import pytest
from tillhouse.sources.database import Database
from tillhouse.sources.tables import read_table


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


def test_connection_uses_session_config_and_repr_hides_password(spark):
    session = spark.newSession()
    assert Database.from_session(session) is None
    # The URL and password are dummy test values.
    jdbc_conf = {
        "url": "jdbc:postgresql://db.example.com/sales",
        "password": "not-a-real-password",
        "connections": "32",
        "name.stage_typed": "raw.till_rows",
    }
    for key, value in jdbc_conf.items():
        session.conf.set(f"spark.tillhouse.jdbc.{key}", value)
    actual = Database.from_session(session)
    assert actual == Database(
        jdbc_conf["url"],
        {"password": jdbc_conf["password"]},
        32,
        {"stage_typed": "raw.till_rows"},
    )
    assert jdbc_conf["password"] not in repr(actual)


def test_embedded_database_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.tillhouse.jdbc.url"):
        Database.embedded(spark)
