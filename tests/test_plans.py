"""Compare each plan with its reference SQL on sample, edge-case (with skewed keys split) and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from bookwright.plans import catalogue, sql
from tests.compare import assert_matches_sql
from tests.rows import write_tables

PLANS = catalogue()
GUIDE = (Path(__file__).parents[1] / "docs" / "plans.md").read_text()


@pytest.fixture(scope="module")
def results(request, spark, splitting_spark, sample_dir, awkward_dir, tmp_path_factory):
    """Map each selected test case to its input directory and result future.

    Small queries spend most of their time waiting, so several run concurrently.
    """
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (splitting_spark, awkward_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_plan(name: str, tables: str):
        return PLANS[name](*inputs[tables]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): (
            inputs[case["tables"]][1],
            pool.submit(run_plan, **case),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_reference_sql(results, name, tables):
    data_dir, future = results[name, tables]
    result = future.result()
    assert f"**`{name}`**" in GUIDE and f"`{', '.join(result.column_names)}`" in GUIDE
    if tables == "empty":
        assert len(result) == 0
    elif sql.has_statement(name):
        assert len(result) > 0
        assert_matches_sql(result, data_dir, name)
