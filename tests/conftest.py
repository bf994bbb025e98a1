from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from threading import Event, Thread

import pytest

from blotter.plans.reporting.jobs import publish_crime_report
from blotter.session import build_session
from blotter.sources.store import Store
from tests.odd_city import write_edge_case_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with DST exposes any calculation that depends on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_city() -> str:
    """Return the directory of the shared sample inputs."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample_store(spark, sample_city, tmp_path_factory) -> str:
    """Build a shared store with the sample warehouse and model. Tests must not publish to it."""
    store_dir = str(tmp_path_factory.mktemp("sample_store"))
    publish_crime_report(spark, sample_city, store_dir)
    return store_dir


@pytest.fixture(scope="session")
def odd_city(tmp_path_factory) -> str:
    """Return a directory of small input datasets that cover edge cases."""
    return write_edge_case_inputs(tmp_path_factory.mktemp("odd_city"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def uncoalesced(spark):
    """Return a session without auto-broadcast or AQE coalescing, to mimic plans for large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def rows_read(spark) -> Callable[[], int]:
    """Return a callable that reports the rows Spark has read from files since its last call."""
    return _track_stage_metric(spark, lambda stage: stage.inputRecords())


@pytest.fixture
def bytes_shuffled(spark) -> Callable[[], int]:
    """Return a callable that reports the bytes Spark has shuffled since its last call."""
    return _track_stage_metric(spark, lambda stage: stage.shuffleWriteBytes())


@pytest.fixture
def bytes_written(spark) -> Callable[[], int]:
    """Return a callable that reports the bytes Spark has written to tables since its last call."""
    return _track_stage_metric(spark, lambda stage: stage.outputBytes())


def _track_stage_metric(spark, get_metric: Callable[..., int]) -> Callable[[], int]:
    context, latest_stage_id = spark.sparkContext._jsc.sc(), None

    def get_metric_delta() -> int:
        nonlocal latest_stage_id
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_desc = context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        prev_stage_id, latest_stage_id = latest_stage_id, (
            stages_desc.head().stageId() if stages_desc.nonEmpty() else -1
        )
        stages, total = stages_desc.iterator(), 0
        while (
            prev_stage_id is not None
            and stages.hasNext()
            and (stage := stages.next()).stageId() > prev_stage_id
        ):
            total += get_metric(stage)
        return total

    get_metric_delta()
    return get_metric_delta


@pytest.fixture
def vanishing_shuffles(spark):
    """Simulate executor loss by unregistering all shuffle map outputs every second."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def remove_map_outputs() -> None:
        while not stop_event.wait(1):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = Thread(target=remove_map_outputs)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()
