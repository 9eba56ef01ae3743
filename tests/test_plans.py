"""Physical plans: no Python in batch jobs, no whole-table single task, pruned scans."""

import os
import re

import pytest

from txclock.operators.timing import startup_backlog
from txclock.plans import archive_jobs, bundle_jobs, report_jobs, timing_jobs
from txclock.plans.context import Captures

FACT_JOBS = [timing_jobs.capture_to_timing, timing_jobs.arrival_numbering, timing_jobs.inclusion_numbering,
             timing_jobs.head_changes, timing_jobs.most_announced_hashes, timing_jobs.late_announced_dark,
             bundle_jobs.refresh_bundles, bundle_jobs.browse_sandwiches, bundle_jobs.top_bundle_targets,
             report_jobs.delay_distribution, archive_jobs.import_timing_archive]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", FACT_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_single_task(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.01")))
    assert not re.search(r"EvalPython|InPandas", plan)
    assert "SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(timing_jobs.missed_heads(spark, os.path.join(data_dir, "sf0.01")))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*?/(\w+)\.parquet\]", plan)
    bodies = [cols for cols, table in scans if table == "block_bodies"]
    heads = [cols for cols, table in scans if table == "block_heads"]
    assert bodies and all(not re.search(r"(^|,)number#", c) for c in bodies)
    assert heads and all("seen_at" not in c for c in heads)


def _nodes(node):
    """All nodes of an executed plan, those of finished stages included."""
    yield node
    name = node.getClass().getSimpleName()
    inner = [node.executedPlan()] if name == "AdaptiveSparkPlanExec" else [node.plan()] if name.endswith("QueryStageExec") else []
    children = node.children()
    for child in inner + [children.apply(i) for i in range(children.size())]:
        yield from _nodes(child)


def test_no_run_travels_whole_to_one_task(spark, data_dir):
    captures = Captures(spark, os.path.join(data_dir, "sf0.1"))
    for frame in (captures.timing_plan(), startup_backlog(captures.arrivals, captures.heads, captures.few_runs)):
        frame.collect()
        moved = [(n.outputPartitioning().toString(), n.metrics().apply("shuffleRecordsWritten").value())
                 for n in _nodes(frame._jdf.queryExecution().executedPlan())
                 if n.getClass().getSimpleName() == "ShuffleExchangeExec"]
        assert moved
        by_run = [rows for keys, rows in moved if re.fullmatch(r"hashpartitioning\(run_id#\d+, \d+\)", keys)]
        assert all(rows < 1000 for rows in by_run)


def test_timing_scans_the_sightings_once_and_moves_hashes_only(spark, data_dir):
    captures = Captures(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(captures.arrivals)
    assert len(set(re.findall(r"FileScan[^\n]*mempool_sightings", plan))) == 1
    assert not re.search(r"hashpartitioning\(run_id#\d+, seq#\d+", plan)


def test_timing_steps_move_hashes_as_bytes(spark, data_dir):
    captures = Captures(spark, os.path.join(data_dir, "sf0.01"))
    for frame in (captures.kept, captures.timing_plan(), captures.bundles(1)):
        frame.collect()
        moved = [a for n in _nodes(frame._jdf.queryExecution().executedPlan())
                 if n.getClass().getSimpleName() == "ShuffleExchangeExec"
                 for a in re.findall(r"StructField\(hash,(\w+)", n.schema().toString())]
        assert set(moved) <= {"BinaryType"}
    assert captures.kept.first()["hash"].startswith("0x")


@pytest.mark.parametrize("job", [bundle_jobs.bundle_within_n], ids=lambda j: j.__name__)
def test_whole_timing_rows_travel_twice(spark, data_dir, monkeypatch, job):
    plans = []
    planned = Captures._packed_timing_plan
    monkeypatch.setattr(Captures, "_packed_timing_plan", lambda self, **k: plans.append(planned(self, **k)) or plans[-1])
    job(spark, os.path.join(data_dir, "sf0.01"))
    for frame in plans:
        frame.collect()
        moved = [n for n in _nodes(frame._jdf.queryExecution().executedPlan())
                 if n.getClass().getSimpleName() == "ShuffleExchangeExec" and "StructField(hash," in n.schema().toString()]
        assert 0 < len(moved) <= 2
    assert plans
