"""The overdue watch reports while it runs, clears late and survives broken batches. All
trades are made up."""

import datetime as dt

import pytest

from ledgermatch.streaming import overdue
from tests.helpers import D, empty_exchange_ledger, exchange_rows, fill_ledger_rows, write_csv
from tests.test_streams import _message_files, _row

DAY = dt.datetime(2025, 1, 14, 8)


def at(days, row):
    """An exchange message (see ``exchange_rows``) that arrives five minutes past its time."""
    uid, counterparty = row
    return (uid, "GAS", "BUY", "2", "3", counterparty, str(DAY + dt.timedelta(days=days)))



def run(spark, folder):
    stored = fill_ledger_rows(spark, [("S1", 1, "GAS", "BUY", "1", "1", "EARLY", "2025-01-14")])
    query = overdue.start_overdue_watch(
        spark, f"{folder}/fills", f"{folder}/messages", stored, empty_exchange_ledger(spark), f"{folder}/state",
        max_files_per_batch=1, max_message_files_per_batch=1,
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return {r.unique_id: (r.trade_value, r.due_at, r.cleared_at) for r in overdue.overdue_trades(spark, f"{folder}/state").collect()}


def test_reported_then_cleared(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    (tmp_path / "messages").mkdir()
    line = lambda number, day: _row(number, 1, "2", "3", day=day)
    write_csv(f"{folder}/fills", "a.csv", [line("T1", "1/1/2025")], DAY)
    _message_files(spark, f"{folder}/messages", [[at(0, ("late", "ACME")), at(0, ("stored", "EARLY")), at(0, ("never", None))]])
    assert run(spark, folder) == {}
    _message_files(spark, f"{folder}/messages", [[at(4, ("new", "ACME")), at(4, ("late", "ACME"))]], start=1)
    due = DAY + dt.timedelta(days=3, minutes=5)
    open_ = {"late": (D("6"), due, None), "never": (D("6"), due, None)}
    assert run(spark, folder) == open_ == run(spark, folder)

    # The batch with the late fill breaks after two of its three stores have it.
    arrives = DAY + dt.timedelta(days=5)
    write_csv(f"{folder}/fills", "b.csv", [line("T2", "14/1/2025"), line("T3", "18/1/2025")], arrives)
    with monkeypatch.context() as m:
        m.setattr(overdue, "_watched", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            run(spark, folder)
    assert run(spark, folder) == open_ | {"late": (D("6"), due, arrives)}


def test_lines_are_bound_once_a_batch(spark, tmp_path, monkeypatch):
    folder, calls, bind = str(tmp_path), [], overdue.lines_of_batch
    (tmp_path / "messages").mkdir()
    write_csv(f"{folder}/fills", "a.csv", [_row("T1", 1, "2", "3", day="1/1/2025"), "no fill"], DAY + dt.timedelta(days=9))
    _message_files(spark, f"{folder}/messages", [[at(0, ("open", "ACME"))]])
    monkeypatch.setattr(overdue, "lines_of_batch", lambda batch: calls.append(1) or bind(batch))
    assert list(run(spark, folder)) == ["open"]
    assert len(calls) == 1
