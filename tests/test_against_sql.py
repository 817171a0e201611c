"""Check that every query with a `<NAME>_SQL` constant matches the result of running that SQL in DuckDB."""

import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.odd_data import write_dirty_data_folder
from tests.support import assert_tables_equal, run_sql, write_data_folder
from tillsift import queries
from tillsift.queries import silver
from tillsift.schema import AUDIT_TIMESTAMP_COLUMN


def discover_sql_queries():
    sql_queries = {
        query.__name__: (query, silver.SILVER_WITHOUT_AUDIT_SQL)
        for query in (silver.silver_build, silver.silver_rebuild)
    }
    for module_info in pkgutil.iter_modules(queries.__path__):
        members = vars(import_module(f"{queries.__name__}.{module_info.name}"))
        for name, member in members.items():
            if callable(member) and f"{name.upper()}_SQL" in members:
                sql_queries[name] = (member, members[f"{name.upper()}_SQL"])
    return sql_queries


QUERIES = discover_sql_queries()


@pytest.fixture(scope="module")
def settings(spark, strained_spark, sample_data, tmp_path_factory):
    dirty_data_dir = write_dirty_data_folder(tmp_path_factory.mktemp("odd"))
    return {
        "sample": (spark, str(sample_data / "sf0.001")),
        "odd": (spark, dirty_data_dir),
        "strained": (strained_spark, dirty_data_dir),
        "empty": (spark, write_data_folder(tmp_path_factory.mktemp("empty"))),
    }


@pytest.fixture(scope="module")
def results(request, settings):
    """Run the selected cases concurrently, since one query cannot saturate the cores on inputs this small."""

    def run_query(name, setting):
        # The sessions share one catalog, so concurrent cases need separate namespaces to avoid name collisions.
        options = {"namespace": f"retail_{setting}"} if name == "named_tables" else {}
        return (
            QUERIES[name][0](*settings[setting], **options)
            .drop(AUDIT_TIMESTAMP_COLUMN)
            .toArrow()
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["setting"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setting", ["sample", "odd", "strained", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, setting, settings, results):
    expected = run_sql(settings[setting][1], QUERIES[name][1])
    assert_tables_equal(results[name, setting].result(), expected)
