import os
import tempfile
from pathlib import Path

import pytest

from marketlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="marketlake-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4",
              "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="marketlake-test-lake-")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="marketlake-test-"))


def row_key(t):
    """Sort key for result tuples that may hold NULLs (None sorts last)."""
    return tuple((x is None, x) for x in t)


def rows(df, *cols):
    """Sorted tuples of a DataFrame's rows (optionally of some columns)."""
    selected = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in selected.collect()), key=row_key)
