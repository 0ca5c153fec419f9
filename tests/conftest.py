import pytest

from formcast.features import PRE_RACE_FEATURES
from formcast.learning.bundle import save_bundle
from formcast.learning.splits import BENCHMARK_SPLITS
from formcast.learning.training import train
from formcast.learning.training_sets import TrainingSets, materialize_features
from formcast.season.queries import open_season
from formcast.session import build_session
from formcast.sources import scratch
from formcast.sources.tables import ParquetTables
from tests.made_up_tables import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Return a directory of synthetic tables with dirty and skewed data."""
    return write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd_tables(spark, odd_dir):
    return ParquetTables(spark, odd_dir)


@pytest.fixture(scope="session")
def odd_season(spark, odd_dir):
    return open_season(spark, odd_dir)


@pytest.fixture(scope="session")
def feature_table(odd_tables):
    return materialize_features(odd_tables)


@pytest.fixture(scope="session")
def sets(feature_table):
    return TrainingSets(feature_table, BENCHMARK_SPLITS, PRE_RACE_FEATURES)


@pytest.fixture(scope="session")
def forest(sets):
    return train(sets, oversample=True, numTrees=30)


@pytest.fixture(scope="session")
def model_dir(forest, tmp_path_factory):
    """Return a model directory containing only the random forest bundle."""
    output_dir = str(tmp_path_factory.mktemp("models"))
    save_bundle(forest, output_dir)
    return output_dir


@pytest.fixture
def stored_rows(monkeypatch):
    """Record the row count of each intermediate table materialized during the test."""
    row_counts, original_store = [], scratch._store

    def store_and_count(*args, **kwargs):
        stored_df = original_store(*args, **kwargs)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_and_count)
    return row_counts
