"""Check that the brute-force reference model covers every job with an exact result."""

import pytest

from tallywire.cli import discover_jobs
from tests.model import EXPECTED
from tests.support import collect_tuples

JOBS = discover_jobs()

# These jobs return estimates, so they are tested against error bounds instead.
JOBS_WITHOUT_MODEL = {
    "approx_kpi_percentiles",
    "approx_reporting_entities",
    "kpi_traffic_forecast",
}


@pytest.fixture(
    scope="module", params=["awkward_network", "sample_network", "empty_network"]
)
def network(request):
    return request.getfixturevalue(request.param)


def test_every_job_has_a_reference_model_or_is_exempt():
    assert JOBS.keys() == EXPECTED.keys() | JOBS_WITHOUT_MODEL
