"""Expired customers leave no personal data in any stored file; their sales stay."""

import datetime as dt
import glob

import pytest
from starloom.sources import store

BEFORE = dt.date(2021, 3, 1)


def test_versions_of_other_processes_are_named_not_removed(spark, scratch, monkeypatch):
    store.publish(spark.range(1), scratch, "t")
    monkeypatch.setattr(store, "_written", set())
    store.publish(spark.range(2), scratch, "t")
    [left] = store.drop_earlier_versions(spark, scratch, ["t"])
    assert spark.read.parquet(left).count() == 1
