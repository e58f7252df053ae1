"""Tests that peak Python worker memory does not grow with the size of the inbox."""

from cardwatch.sources import workbooks
from cardwatch.sources.drops import FileLandingSource
from cardwatch.sources.inbox import Inbox
from tests.support.compare import to_multiset
from tests.support.workbooks import build_workbook


def test_workbook_is_read_and_parsed_by_one_python_worker(spark, tmp_path, monkeypatch):
    (tmp_path / "passport.xlsx").write_bytes(
        build_workbook("blacklist", [("date", "passport"), (None, "made up")])
    )
    inbox, plans = Inbox(spark, str(tmp_path)), []

    def capture_plan(df, purpose):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    monkeypatch.setattr(workbooks, "materialize", capture_plan)
    assert "made up" in to_multiset(
        FileLandingSource(inbox, inbox.listing()).blacklist().valid, "passport_num"
    )
    assert [plan.count("MapInArrow") for plan in plans] == [1]
