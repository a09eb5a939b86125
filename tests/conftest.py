import os

import pytest

from pointfold.session import build_session
from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # On tables this small, compiling takes longer than running.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # A zone with daylight saving, so that any dependence on the session's zone shows.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session(3, settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, sample_dir):
    return tables.write_tables(
        tmp_path_factory.mktemp("odd"), sample_dir, tables.edge_case_rows()
    )


@pytest.fixture(scope="session")
def uniform_dir(tmp_path_factory, sample_dir):
    return tables.write_tables(
        tmp_path_factory.mktemp("uniform"), sample_dir, tables.identical_point_rows()
    )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def small_models(monkeypatch):
    """Lowers the size limit of models to 100 centres of two values."""
    for module in ("pointfold.model", "pointfold.operators.assign"):
        monkeypatch.setattr(f"{module}.MAX_MODEL_VALUES", 200)


@pytest.fixture
def losses(spark, monkeypatch):
    """After every action, drop all that an executor takes with it. Returns the list of those actions."""
    services, actions = spark._jsc.sc().env(), []

    def then_lose_everything(action):
        def run(*args, **options):
            result = action(*args, **options)
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                services.blockManager().master().removeRdd(rdd_id, True)
            services.mapOutputTracker().removeOutputsOnExecutor(services.executorId())
            actions.append(action.__name__)
            return result

        return run

    frame = type(spark.range(0))
    for name in ("collect", "toArrow", "checkpoint"):
        monkeypatch.setattr(frame, name, then_lose_everything(getattr(frame, name)))
    return actions
