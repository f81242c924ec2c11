"""The raw profile counts all values by hashing; only the commonest ones may be sorted."""

from __future__ import annotations

from stratum.operators.profile import profile_columns
from tests.helpers import golden_raw


def test_totals_are_hashed_not_sorted(spark):
    plan = profile_columns(golden_raw(spark))._jdf.queryExecution().executedPlan().toString()
    sorted_steps = [line for line in plan.splitlines() if "SortAggregate" in line]
    assert not [line for line in sorted_steps if "sum(" in line]
