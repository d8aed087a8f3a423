"""Tests for the table store: atomic writes, upserts that preserve unmatched rows, and partition pruning on lookup."""

from __future__ import annotations

import re

import pytest
from pyspark.errors import PySparkException

from fenscope.sources import store as store_module
from fenscope.sources.store import Store
from tests.builders import collect_sorted_rows

_SCHEMA = "region string, n int"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "out folder"))


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_edge_case_keys_round_trip_and_support_lookup(spark, store, file_format):
    keys = ["a", "A", "a ", "", None, "007", 'x/y="z",\nü']
    rows = [(key, n) for key in keys for n in (2, 1)] + [("b", None)]
    stored_df = store.write(
        "t", spark.createDataFrame(rows, _SCHEMA), ("region", "n"), file_format
    )
    assert set(collect_sorted_rows(stored_df)) == set(rows)
    assert [tuple(row) for row in store.lookup("t", "a ").collect()] == [
        ("a ", 1),
        ("a ", 2),
    ]


def test_lookup_prunes_to_one_bucket(spark, store, capsys):
    store.write("t", spark.range(100).selectExpr("string(id) AS region"), by=["region"])
    store.lookup("t", "42").explain("formatted")
    assert re.search(
        r"PartitionFilters: \[bucket#\w+ IN \(\d+,-1\)\]", capsys.readouterr().out
    )


def test_upsert_updates_inserts_and_deletes_by_key(spark, store):
    def to_df(*rows):
        return spark.createDataFrame(list(rows), _SCHEMA)

    initial_df = to_df(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1))
    first_version_df = store.upsert(
        "t", to_df(("c", 2)), ["region"], by=["region"], start=initial_df
    )
    store.upsert("t", to_df(("a", 3), (None, 2), ("d", 1), ("d", 2)), ["region"])
    store.upsert("t", to_df(), to_df(("b", 1), ("d", 2)))
    latest_version_df = store.upsert("t", to_df(("a", 3)), ["region"])
    assert collect_sorted_rows(latest_version_df) == [
        ("a", 3),
        ("c", 2),
        ("d", 1),
        (None, 2),
    ]
    assert collect_sorted_rows(store.lookup("t", "d")) == [("d", 1)]
    assert first_version_df.count() == 5
    with pytest.raises(ValueError, match="columns"):
        store.upsert("t", to_df().drop("n"), ["region"])


def test_failed_write_leaves_table_unchanged(spark, store):
    store.write("t", spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "IF(id = 99, bigint(raise_error('stop')), id) AS id"
    )
    with pytest.raises(PySparkException):
        store.write("t", failing_df)
    with pytest.raises(PySparkException):
        store.upsert("t", spark.range(50), failing_df)
    assert store.read("t").count() == 3
    assert store.write("t", spark.range(7)).count() == 7


def test_table_is_compacted_when_patch_limit_is_reached(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
    for n in range(3):
        table_df = store.upsert("t", spark.range(n, n + 2), ["id"])
    assert collect_sorted_rows(table_df) == [(0,), (1,), (2,), (3,)]
    assert all("/rows/version=4/" in path for path in table_df.inputFiles())


def test_reading_missing_table_raises(store):
    assert not store.exists("t")
    with pytest.raises(FileNotFoundError):
        store.read("t")


def test_transaction_commits_tables_atomically(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write("old", spark.range(1))
    with pytest.raises(RuntimeError), store.transaction() as txn:
        txn.upsert("old", spark.range(5, 6), ["id"])
        raise RuntimeError("stopped")
    with store.transaction() as txn:
        txn.write("new", spark.range(2))
        assert txn.upsert("old", spark.range(7, 8), ["id"]).count() == 2
        assert not store.exists("new") and store.read("old").count() == 1
    assert (
        collect_sorted_rows(store.read("old")) == [(0,), (7,)]
        and store.read("new").count() == 2
    )
