import pytest

from courtform.storage import scratch


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every intermediate table written during the test."""
    plans, original_write = [], scratch._written

    def capture_plan_and_write(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "_written", capture_plan_and_write)
    return plans
