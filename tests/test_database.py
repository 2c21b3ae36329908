"""The result database gets whole batches, each once. All messages are made up for the test."""

import pytest

from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir
from tests.test_edges import messages
from tillstream.functions.ordering import TOPIC_ORDER
from tillstream.operators.decode import topic_sales_lines
from tillstream.plans import database as D
from tillstream.session import new_work_dir
from tillstream.sources.store import FolderDatabase, may_pass, with_retries
from tillstream.streaming.writers import DatabaseWriter


def state(database):
    return sorted(map(str, D.all_rows(database).collect()))


@pytest.fixture
def database(spark):
    made = FolderDatabase(spark, new_work_dir(spark, "database"))
    made.ensure_tables()
    return made


@pytest.mark.parametrize("folder,batches", [("sf0.001", 3), ("odd", 2)])
def test_tables_equal_the_archive(spark, folder, batches):
    found = D.jdbc_result_sink(spark, data_dir(folder), batches=batches)
    assert found.where("transaction_time IS NULL").count() == 0
    assert_same_rows(found.drop("transaction_time"), duck(data_dir(folder)), D.RESULT_TABLES_SQL)


def test_lasting_errors_are_not_retried(spark):
    class Refused(Exception):
        """What a database driver raises through the JVM gateway, made up for the test."""

        def __init__(self, state):
            super().__init__("refused")
            self.java_exception = type("SQLException", (), {"getSQLState": lambda _: state, "getCause": lambda _: None})()

    assert may_pass(Refused("08006")) and may_pass(Refused("40001")) and may_pass(OSError("busy"))
    assert not may_pass(Refused("23505")) and not may_pass(Refused("22003"))
    calls = []

    def overflow():
        calls.append(1)
        spark.sql("SELECT CAST('many' AS INT)").collect()

    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        with_retries(overflow, wait_seconds=0)
    assert len(calls) == 1


@pytest.mark.parametrize("count", [0, 1, 57, 100])
def test_the_first_rows_are_cut_exactly(spark, count):
    rows = messages(spark, [str(i) for i in range(100)])
    first, rest = D.first_rows(rows, TOPIC_ORDER, count)
    assert sorted(r["offset"] for r in first.collect()) == list(range(count))
    assert sorted(r["offset"] for r in rest.collect()) == list(range(count, 100))


def test_a_restart_gives_what_one_run_gives(spark):
    folder = data_dir("sf0.001")
    found = D.stream_restart_resume(spark, folder)
    topic = spark.read.parquet(f"{folder}/txn_messages.parquet")
    whole = FolderDatabase(spark, new_work_dir(spark, "whole"))
    whole.ensure_tables()
    DatabaseWriter(whole)(topic_sales_lines(topic), 0)
    columns = ["result", "key_id", "product_name", "quantity", "revenue"]
    rows = lambda df: {(r[0], r[1]): (r[2], r[3], round(r[4], 4)) for r in df.select(columns).collect()}
    assert rows(found) == rows(D.all_rows(whole))
    first, second = (topic_sales_lines(part) for part in D.first_rows(topic, TOPIC_ORDER, topic.count() // 2))
    run = {(r["result"], r["key_id"]): r["run"] for r in found.collect()}
    early = first.count()
    assert all(run["total", str(i)] == (1 if i <= early else 2) for i in range(1, early + second.count() + 1))
    for result, key in (("product", "product_id"), ("store", "store_id")):
        sold = {r[0] for r in second.select(key).distinct().collect()}
        assert {k for (kind, k), n in run.items() if kind == result and n == 2} == sold
