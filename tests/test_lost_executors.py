"""Check that jobs match their reference SQL when shuffle output is repeatedly lost."""

from __future__ import annotations

import pytest

from blotter.registry import discover_jobs
from tests.support import assert_rows_equal, run_reference_sql


@pytest.mark.parametrize("name", ["merge_report_updates", "street_spelling_groups"])
def test_stage_recomputation_preserves_results(
    spark, odd_city, vanishing_shuffles, name
):
    assert_rows_equal(
        discover_jobs()[name](spark, odd_city),
        run_reference_sql(odd_city, name).fetchall(),
    )
