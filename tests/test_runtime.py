"""Test the scratch table lifecycle."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from fenscope.runtime import run_concurrently, path_exists, scratch_scope, scratch_table


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def create_scratch_file() -> str:
        return scratch_table(spark.range(1, numPartitions=1)).inputFiles()[0]

    preexisting_file = create_scratch_file()
    with scratch_scope(spark), ThreadPoolExecutor(1) as pool:
        outer_file = create_scratch_file()
        with pytest.raises(RuntimeError), scratch_scope(spark):
            inner_file = create_scratch_file()
            raise RuntimeError("stopped")
        assert path_exists(spark, outer_file) and not path_exists(spark, inner_file)
        (concurrent_file,), unrelated_file = (
            run_concurrently(spark, create_scratch_file),
            pool.submit(create_scratch_file).result(),
        )
    exists = [
        path_exists(spark, file)
        for file in (
            preexisting_file,
            unrelated_file,
            create_scratch_file(),
            outer_file,
            concurrent_file,
        )
    ]
    assert exists == [True, True, True, False, False]
