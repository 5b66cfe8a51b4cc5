from __future__ import annotations

from contextlib import nullcontext

import pytest

from starkeep import Warehouse, build_session
from tests.awkward import generate_edge_case_tables
from tests.support import as_if_huge, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=0)
    )


@pytest.fixture(params=["small", "as if huge"])
def any_size(request, spark):
    """Run a test against both the small-table and large-table code paths."""
    with nullcontext() if request.param == "small" else as_if_huge(spark):
        yield
