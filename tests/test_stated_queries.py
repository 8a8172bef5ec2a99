"""Tests that compare each query expressible in SQL with its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.stated_queries import QUERY_SQL_CASES
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    require_data_folder,
    run_sql,
)
from wickline.queries.sql import build_statement

DATASETS = ("sample", "odd_as_if_large", "empty")


@pytest.fixture(scope="module")
def folders(odd_folder, empty_folder):
    generated_folders = {"odd_as_if_large": odd_folder, "empty": empty_folder}
    return lambda dataset: generated_folders.get(dataset) or require_data_folder(
        "sf0.01"
    )


@pytest.fixture(scope="module")
def results(spark, request, folders):
    """Return futures for the selected queries, run concurrently since each mostly waits."""
    sessions = {**dict.fromkeys(DATASETS, spark), "odd_as_if_large": spark.newSession()}
    for key, value in LARGE_DATA_SETTINGS.items():
        sessions["odd_as_if_large"].conf.set(key, value)

    def run_query(query, dataset):
        return query(sessions[dataset], folders(dataset)).drop("processed_at").toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [(params["query"], params["market"]) for params in selected_params]
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(run_query, *case) for case in cases}


@pytest.mark.parametrize("market", DATASETS)
@pytest.mark.parametrize(
    ("query", "name"),
    QUERY_SQL_CASES,
    ids=[query.__name__ for query, _ in QUERY_SQL_CASES],
)
def test_query_matches_reference_sql(results, folders, query, name, market):
    assert_same_rows(
        results[query, market].result(), run_sql(build_statement(name), folders(market))
    )
