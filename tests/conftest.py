"""Shared fixtures: one local Spark session and the test data folder.

``TEST_DATA_DIR`` names the folder holding the sf0.001, sf0.01 and sf0.1
table folders (and the ``odd`` folder of deliberately awkward rows).
"""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]").appName("millrace-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="millrace-tests-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="millrace-test-")


def lines_frame(spark, lines, src_file="f1.txt"):
    """A raw-lines table (``src_file, loaded_at, line``) built from strings."""
    at = datetime.datetime(2020, 1, 1)
    return spark.createDataFrame([(src_file, at, ln) for ln in lines],
                                 "src_file string, loaded_at timestamp_ntz, line string")


def words_frame(spark, words):
    return spark.createDataFrame([(w,) for w in words], "word string")
