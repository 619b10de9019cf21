"""Queries without an exact SQL statement, checked against brute force, and the
shape of the physical plans."""

import contextlib
import io
import math
from collections import Counter, defaultdict

import pytest

from ledgermatch.operators import analysis
from ledgermatch.plans import reports
from ledgermatch.plans.common import stored_report


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_break_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    report = stored_report(spark, data_dir, with_refs=False)
    diffs = defaultdict(list)
    for r in report.where("recon_status <> 'MATCHED'").select("product", "value_diff").collect():
        diffs[r["product"]].append(abs(r["value_diff"]))
    got = reports.approx_break_quantiles(spark, data_dir).collect()
    assert {r["product"] for r in got} == set(diffs)
    for r in got:
        values = sorted(diffs[r["product"]])
        n = len(values)
        assert r["breaks"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks, f"{col} {r[col]} is not a value of the product's rows"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_counterparties_estimate(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = defaultdict(set)
    trades = Counter()
    for r in spark.read.parquet(f"{data_dir}/exchange_ledger.parquet").select("product", "counterparty", "trade_date_utc").collect():
        key = (r["product"], r["trade_date_utc"].date().replace(day=1))
        trades[key] += 1
        if r["counterparty"] is not None:
            exact[key].add(r["counterparty"])
    got = reports.approx_distinct_counterparties(spark, data_dir).collect()
    assert len(got) == len(trades)
    for r in got:
        key = (r["product"], r["month"])
        truth = len(exact[key])
        assert r["trades"] == trades[key]
        if truth < 20:
            assert abs(r["counterparties"] - truth) <= 1
        else:
            assert abs(r["counterparties"] - truth) <= 0.05 * truth


def test_audit_sample_counts_and_membership(spark, data_root):
    data_dir = f"{data_root}/odd"
    report = stored_report(spark, data_dir)
    rows = {tuple(r) for r in report.select(
        "product", "counterparty", "trade_date", "direction", "bank_quantity", "exchange_quantity",
        "value_diff", "bank_refs", "exch_refs", "recon_status").collect()}
    per_status = Counter(r[-1] for r in rows)
    sample = [tuple(r) for r in reports.audit_sample(spark, data_dir, k=25, seed=7).collect()]
    assert len(sample) == len(set(sample))
    assert set(sample) <= rows
    got = Counter(r[-1] for r in sample)
    assert got == Counter({s: min(25, n) for s, n in per_status.items()})


def test_audit_sample_is_uniform(spark):
    # 40 made-up report rows of one status; a 5-row sample over many seeds should
    # hit every row about equally often.
    data = [("P", f"C{i}", None, "BUY", None, None, None, None, None, "MATCHED") for i in range(40)]
    schema = (
        "product string, counterparty string, trade_date date, direction string, bank_quantity decimal(25,4), "
        "exchange_quantity decimal(25,4), value_diff decimal(38,8), bank_refs string, exch_refs string, recon_status string"
    )
    report = spark.createDataFrame(data, schema)
    hits = Counter()
    seeds = 120
    for seed in range(seeds):
        picked = analysis.audit_sample(report, k=5, seed=seed).collect()
        assert len(picked) == 5
        hits.update(r["counterparty"] for r in picked)
    expected = seeds * 5 / 40
    chi2 = sum((hits[f"C{i}"] - expected) ** 2 / expected for i in range(40))
    assert chi2 < 80  # 39 degrees of freedom; 80 is far in the upper tail


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_two_shuffles_and_no_python(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(reports.ledger_break_report(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_daily_report_filters_reach_the_scans(spark, data_root):
    plan = _formatted(reports.daily_ledger_break_report(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(trade_date_aest), EqualTo(trade_date_aest,2025-01-31)]" in plan
    assert "GreaterThanOrEqual(trade_date_utc,2025-01-31T00:00), LessThan(trade_date_utc,2025-02-01T00:00)" in plan


def test_report_reads_only_needed_columns(spark, data_root):
    plan = _formatted(reports.status_counts(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<product:string,direction:string,quantity:decimal(15,4),counterparty:string,trade_date_aest:date,total_value:decimal(15,4)>" in plan
    assert "trade_number" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_no_query_uses_python_udfs(spark, data_root):
    from tests.test_oracle import JOBS

    data_dir = f"{data_root}/sf0.001"
    for name, job in JOBS.items():
        if name in ("alert_feed", "ledger_break_alert_run", "exchange_feed_load", "fill_ledger_after_load", "end_to_end_ledger_match"):
            continue
        plan = _plan(job(spark, data_dir))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, name
