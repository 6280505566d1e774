"""Invariants: results do not depend on partitioning, and plans stay JVM-side without Cartesian products."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import plan_text, rows_of
from txlake.functions.phones import normalize_msisdn
from txlake.plans import fraud, profiling, silver


def test_repartitioning_input_never_changes_flagged_rows(spark, sample_dir):
    lake = silver.SilverInputs(spark, sample_dir)
    base = silver.flag_transactions(lake.bronze("transactions"), lake.agents(), lake.operators())
    shuffled = silver.flag_transactions(lake.bronze("transactions").repartition(7), lake.agents().repartition(3),
                                        lake.operators())
    cols = [c for c in base.columns if c != "_rejection_reasons"] + ["_rejection_reasons"]
    assert rows_of(base, cols) == rows_of(shuffled, cols)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+ \t\nO-", max_size=24), min_size=1, max_size=20))
def test_normalising_twice_changes_nothing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    once = df.select(normalize_msisdn("s").alias("n"))
    twice = once.select(normalize_msisdn("n").alias("n"))
    assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]


JOBS = {
    "silver_transactions": silver.transaction_rules_report,
    "superseded_rows": silver.superseded_rows,
    "mirror_transfers": fraud.mirror_transfers,
    "velocity_suspects": fraud.velocity_suspects,
    "duplicate_rows": profiling.duplicate_rows,
    "duplicate_conflicts": profiling.duplicate_conflicts,
    "null_profile": profiling.null_profile,
    "amount_anomalies": profiling.amount_anomalies,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plans_have_no_python_udf_or_cartesian_product(spark, sample_dir, name):
    plan = plan_text(JOBS[name](spark, sample_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scans_prune_columns(spark, sample_dir):
    plan = plan_text(profiling.orphan_rows(spark, sample_dir))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan and all("amount" not in line for line in scan)
