"""Job results match hand-computed expected rows for small inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimdesk.registry import all_jobs
from tests.tables import as_multiset, write_tables
from tests.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, since a single job would leave most cores idle."""
    jobs = all_jobs()
    examples_dir = tmp_path_factory.mktemp("examples")

    def run_example(name):
        example = EXAMPLES[name]
        return as_multiset(
            jobs[name](
                spark, write_tables(examples_dir / name, **example.tables)
            ).selectExpr(example.columns)
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_example, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == as_multiset(EXAMPLES[name].rows)
