"""Shared fixtures: one local Spark session and the folder of test tables.

The tables' folder comes from ``TEST_DATA_DIR``; it holds ``sf0.001``,
``sf0.01`` and ``sf0.1`` and, beside them, ``odd``, a small copy with nulls,
repeated rows and repeated keys. Tests that need it are skipped when unset.
"""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
os.environ.setdefault("TZ", "UTC")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from taxonspark.session import build_session

    session = build_session(
        "local[*]",
        "taxonspark-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # A test session names no shared checkpoint folder, so it gets its own.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = data_root / "odd"
    if not path.exists():
        pytest.skip("no odd tables beside the scale folders")
    return str(path)
