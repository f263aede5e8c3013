import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from carecorpus.frames import create_local_df
from carecorpus.policy import SitePolicy
from carecorpus.protected_names import InlineProtectedNames
from carecorpus.session import build_session
from carecorpus.sources.schemas import TABLE_SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[list[tuple], str], DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema or standard table name."""
    return lambda rows, schema: create_local_df(
        spark, rows, TABLE_SCHEMAS.get(schema, schema)
    )


@pytest.fixture(scope="session")
def pairs_of(table: Callable) -> Callable[[list[tuple]], DataFrame]:
    return partial(
        table, schema="source string, row_id bigint, question string, answer string"
    )


@pytest.fixture
def folder_of(table: Callable, data_dir: str, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that builds a data directory from rows keyed by table name.

    All other tables are symlinked from `data_dir`.
    """

    def build_data_dir(**rows_by_table: list[tuple]) -> str:
        tables_dir = tmp_path_factory.mktemp("tables")
        for name in TABLE_SCHEMAS:
            path = tables_dir / f"{name}.parquet"
            if name in rows_by_table:
                table(rows_by_table[name], name).coalesce(1).write.parquet(str(path))
            else:
                path.symlink_to(Path(data_dir, path.name).resolve())
        return str(tables_dir)

    return build_data_dir


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins, so joins are planned as if both sides were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def policy() -> SitePolicy:
    # All text is synthetic test data; the helpline does not exist.
    return SitePolicy(
        instructions={"mental_health": "Be kind.", "medical": "Be exact."},
        openers={"mental_health": ("Hm. ", "Oh. "), "medical": ("So: ", "")},
        no_links="No links.",
        referral="Talk to someone.",
        reminder="Ask a clinician.",
        helpline="Ring the test line.",
        crisis_message="Stay safe. Ring the test line.",
        crisis_resources=("Text the test line.",),
        disclaimers=("Not advice.", "Get checked.", "See a nurse."),
        rubric="Q: {question} A: {response} 100%",
        protected=InlineProtectedNames(("prozac",), ("nih",), ("boston",)),
    )
