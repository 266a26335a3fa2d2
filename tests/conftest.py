from __future__ import annotations

import os
from pathlib import Path

import pytest

from ebbtide.operators.slices import HOT_KEY_ROWS_SETTING
from ebbtide.session import get_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST and a large UTC offset: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # The tests run thousands of tiny jobs, so query planning and file creation dominate the runtime.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.leafNodeDefaultParallelism": "3",
    }
    session = get_session("ebbtide tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def sliced(spark):
    """Lower the hot-key threshold to 48 rows."""
    spark.conf.set(HOT_KEY_ROWS_SETTING, "48")
    yield
    spark.conf.unset(HOT_KEY_ROWS_SETTING)


@pytest.fixture(params=["whole", "sliced"])
def whole_and_sliced(request):
    """Run a test both with and without hot-key slicing."""
    if request.param == "sliced":
        request.getfixturevalue("sliced")
