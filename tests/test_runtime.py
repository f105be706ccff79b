"""Test scratch directory selection and cleanup."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from trailmart.runtime import (
    materialize,
    run_concurrently,
    new_scratch_path,
    temporary_scratch,
)


def session_without_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_file = first_input_file(materialize(spark.range(3)))
    assert materialized_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert new_scratch_path(session_without_shared_folder("local[2]"), "x").startswith(
        "file://"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session_without_shared_folder("yarn"), "x")


def test_temporary_scratch_removes_only_its_own_tables(spark):
    outer_file = first_input_file(materialize(spark.range(3)))
    with temporary_scratch(spark):
        (inner_file,) = run_concurrently(
            spark, [lambda: first_input_file(materialize(spark.range(3)))]
        )
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()
