"""Check every catalog query end to end against its reference SQL or the brute-force model."""

import sys
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from kinfold.operators import cohesion, pricing, repair
from kinfold.plans import joins, lookups, salting, snapshots
from kinfold.queries import catalog
from tests.datasets import Dataset, edge_case_tables, get_dataset_folder
from tests.expectations import CHECKS, EXACT_ROWS

QUERIES = catalog()

# Dataset name suffix that forces the large-data code paths (broadcasts disabled, salted joins, etc.).
LARGE_VARIANT_SUFFIX = "+large"


def pytest_generate_tests(metafunc):
    datasets = metafunc.config.getoption("--dataset") or [
        "sf0.001",
        "awkward",
        "empty",
        f"awkward{LARGE_VARIANT_SUFFIX}",
    ]
    if metafunc.config.getoption("--as-if-large"):
        datasets = list(
            dict.fromkeys(
                name.removesuffix(LARGE_VARIANT_SUFFIX) + LARGE_VARIANT_SUFFIX
                for name in datasets
            )
        )
    metafunc.parametrize("dataset_name", datasets, scope="module")


@pytest.fixture(scope="module")
def data(dataset_name, tmp_path_factory):
    name, *seed = dataset_name.removesuffix(LARGE_VARIANT_SUFFIX).split(":")
    if name == "awkward":
        return Dataset.write(
            tmp_path_factory.mktemp("awkward"), edge_case_tables(*map(int, seed))
        )
    if name == "empty":
        return Dataset.write(tmp_path_factory.mktemp("empty"), {})
    return Dataset(get_dataset_folder(name))


@pytest.fixture(scope="module")
def session(dataset_name, spark):
    if not dataset_name.endswith(LARGE_VARIANT_SUFFIX):
        yield spark
        return
    large_session = spark.newSession()
    large_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    large_session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(salting, "MIN_SKEWED_BYTES", 0)
        patch.setattr(salting, "SAMPLED_ONE_IN", 2)
        patch.setattr(salting, "ROWS_PER_SALT", 4)
        patch.setattr(snapshots, "SMALL_TABLE_ROWS", -1)
        patch.setattr(joins, "STRIPE_WIDTH", 3)
        patch.setattr(cohesion, "MAX_CANDIDATES_IN_ROW", 4)
        patch.setattr(lookups, "ROWS_PER_PAGE", 1)
        patch.setattr(pricing, "SMALL_GRAPH_CONTACTS", 0)
        patch.setattr(pricing, "NEIGHBORS_PER_ROW", 4)
        patch.setattr(repair, "STEPS_BEFORE_SPLIT", 1)
        yield large_session


@pytest.fixture(scope="module")
def results(request, session, data):
    """Run the selected queries concurrently, since a single query on small data leaves most cores idle."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(
            lambda query: query(session, str(data.folder)).toArrow(), query
        )
        for name, query in QUERIES.items()
        if name in selected
    }
    pool.shutdown(cancel_futures=True)


def arrow_to_rows(table):
    return list(zip(*table.to_pydict().values()))


@pytest.mark.parametrize("name", QUERIES)
def test_query(name, data, results):
    result = results[name].result()
    reference_sql = getattr(
        sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None
    )
    if reference_sql is not None:
        expected = data.sql(reference_sql)
        assert (result.schema.names, result.schema.types) == (
            expected.schema.names,
            expected.schema.types,
        )
        assert Counter(arrow_to_rows(result)) == Counter(arrow_to_rows(expected))
    elif name in EXACT_ROWS:
        assert Counter(arrow_to_rows(result)) == Counter(EXACT_ROWS[name](data))
    else:
        CHECKS[name](data, arrow_to_rows(result))
