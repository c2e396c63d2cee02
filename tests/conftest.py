import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barcast.session import build_session
from tests.awkward import generate_edge_case_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "barcast tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def collected_bytes(spark, monkeypatch):
    """Record the size in bytes of each table collected with `toArrow` during a test."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def make_dir(tmp_path_factory, small_dir):
    """Return a factory that writes rows, keyed by table name, to an input directory. Missing fields are null."""

    def write_tables(**tables) -> str:
        data_dir = tmp_path_factory.mktemp("tables")
        for name, rows in tables.items():
            schema = pq.read_schema(f"{small_dir}/{name}.parquet")
            pq.write_table(
                pa.Table.from_pylist(list(rows), schema), data_dir / f"{name}.parquet"
            )
        return str(data_dir)

    return write_tables


@pytest.fixture(scope="session")
def awkward_dir(make_dir):
    return make_dir(**generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(make_dir):
    """Return an input directory where all tables are empty except model layers and scaler ranges."""
    model_tables = ("model_layers", "scaler_ranges")
    return make_dir(
        **{
            name: rows if name in model_tables else []
            for name, rows in generate_edge_case_tables().items()
        }
    )
