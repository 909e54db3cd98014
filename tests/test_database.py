"""Tests for the database loaders, using a temporary database embedded in the test JVM."""

from dataclasses import replace

import pytest
from bookwright.book.history import rebuild_history
from bookwright.operators.frames import union_by_name
from bookwright.sources.database import SETTINGS_PREFIX, Database, SqlTable
from tests.rows import update, values

# Dummy credential for tests.
PASSWORD = "not-a-real-password"


@pytest.fixture
def database(spark) -> Database:
    return replace(Database.embedded(spark), properties={"password": PASSWORD})


def test_insert_recovers_from_task_failure_after_commit(spark, database, monkeypatch):
    table = SqlTable("numbers", {"id": "BIGINT"}, ("id",), "id")
    original_append = Database.append

    def append_with_duplicate_commit(self, table, df):
        monkeypatch.undo()
        original_append(self, table, df.filter("id < 5"))
        original_append(self, table, df.filter("id = 0"))

    database.create_missing(table)
    monkeypatch.setattr(Database, "append", append_with_duplicate_commit)
    database.insert_missing(table, spark.range(20))
    assert values(database.read_table(table)) == [(n,) for n in range(20)]


def test_settings_are_read_from_session_and_omitted_from_repr(spark):
    session = spark.newSession()
    assert Database.from_session(session) is None
    for key, value in {
        "url": "jdbc:example:books",
        "password": PASSWORD,
        "maxConnections": "3",
    }.items():
        session.conf.set(SETTINGS_PREFIX + key, value)
    database = Database.from_session(session)
    assert database == Database(
        session, "jdbc:example:books", {"password": PASSWORD}, 3
    )
    assert PASSWORD not in repr(database) and "jdbc" not in repr(database)


@pytest.mark.parametrize(
    "url",
    [
        f"jdbc:example://me:{PASSWORD}@host/books",
        f"jdbc:example:books?password={PASSWORD}",
    ],
)
def test_password_from_url_is_redacted_when_it_appears_alone(spark, url):
    assert (
        Database(spark, url).redact(f"Login with {PASSWORD} refused")
        == "Login with *** refused"
    )
