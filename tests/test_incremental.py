from pyspark.sql import functions as F

from tests.helpers import bronze_tx
from tests.test_silver import agents, operators
from txlake.model import REASONS_COLUMN
from txlake.plans import incremental, silver
from txlake.session import scratch_dir


def rows(df):
    return sorted(((r["transaction_id"] or "", r["transaction_id"] is None), r["amount"], tuple(r[REASONS_COLUMN]))
                  for r in df.collect())


def test_landings_merge_to_the_batch_result_and_replays_change_nothing(spark):
    first = [{"transaction_id": "T1", "amount": "10", "sender_msisdn": "+221770000001", "initiated_at": "2026-01-05 10:00:00",
              "_ingested_at": "2026-01-08T02:00:00+00:00"},
             {"transaction_id": "T2", "amount": "-5", "sender_msisdn": "+221770000002", "initiated_at": "2026-01-06 10:00:00",
              "_ingested_at": "2026-01-08T02:00:00+00:00"},
             {"transaction_id": None, "amount": "1", "sender_msisdn": "+221770000003", "initiated_at": None,
              "_ingested_at": "2026-01-08T02:00:00+00:00"}]
    # T1 moves to a later day (its old day becomes empty); T2 is corrected and leaves the quarantine.
    second = [{"transaction_id": "T1", "amount": "12", "sender_msisdn": "+221770000001", "initiated_at": "2026-01-09 10:00:00",
               "_ingested_at": "2026-01-15T02:00:00+00:00"},
              {"transaction_id": "T2", "amount": "5", "sender_msisdn": "+221770000002", "initiated_at": "2026-01-06 11:00:00",
               "_ingested_at": "2026-01-15T02:00:00+00:00"},
              {"transaction_id": "T3", "amount": "7", "sender_msisdn": "+221770000004", "initiated_at": "2026-01-10 10:00:00",
               "_ingested_at": "2026-01-15T02:00:00+00:00"}]
    ag = silver.build_silver_agents(agents(spark, [("AGT-1", "1.0", "2025-01-01")]))
    ops = silver.build_silver_operators(operators(spark, [("OP1", "100", "2025-12-31T23:00:00+00:00")]))
    store = incremental.IncrementalSilver(spark, scratch_dir(spark, "test-incremental"))
    b1, b2 = bronze_tx(spark, first), bronze_tx(spark, second)
    store.apply("L1", b1, ag, ops)
    store.apply("L2", b2, ag, ops)
    once = rows(store.current())
    store.apply("L2", b2, ag, ops)
    fresh = incremental.IncrementalSilver(spark, store.root)
    fresh.apply("L2", b2, ag, ops)
    again = rows(fresh.current())
    batch = silver.flag_transactions(b1.unionByName(b2), ag, ops)
    expected = rows(batch)
    assert once == again == expected
    assert (("T1", False), 12.0, ()) in once and (("T2", False), 5.0, ()) in once
    assert fresh.current().where(F.col("transaction_id") == "T1").count() == 1
    assert fresh.quarantine().count() == 0 and REASONS_COLUMN not in fresh.silver().columns
    assert fresh.silver().count() == len(expected)


def test_new_limits_and_agents_move_rows_between_silver_and_quarantine(spark):
    row = {"sender_msisdn": "+221770000001", "initiated_at": "2026-01-05 10:00:00", "operator_code": "OP1"}
    rows_in = bronze_tx(spark, [dict(row, transaction_id="T1", amount="150"), dict(row, transaction_id="T2", amount="500"),
                                dict(row, transaction_id="T3", amount="5", agent_id="AGT-2"), dict(row, transaction_id="T4", amount="5")])
    one = [("AGT-1", "1.0", "2025-01-01")]
    before = (silver.build_silver_agents(agents(spark, one)),
              silver.build_silver_operators(operators(spark, [("OP1", "100", "2025-12-31T23:00:00+00:00")])))
    after = (silver.build_silver_agents(agents(spark, [*one, ("AGT-2", "1.0", "2026-01-01")])),
             silver.build_silver_operators(operators(spark, [("OP1", "200", "2026-02-28T23:00:00+00:00")])))
    store = incremental.IncrementalSilver(spark, scratch_dir(spark, "test-judge"))
    store.apply("L1", rows_in, *before)
    assert {r["transaction_id"] for r in store.quarantine().collect()} == {"T1", "T2", "T3"}
    moved = {r["transaction_id"]: (r["change"], len(r["reasons_before"]), r["reasons_after"])
             for r in store.judge_again(*after).collect()}
    assert moved == {"T1": ("RELEASED", 1, []), "T3": ("RELEASED", 1, [])}
    assert {r["transaction_id"] for r in store.silver().collect()} == {"T1", "T3", "T4"}
    assert [(r["transaction_id"], r["transaction_limit_daily"]) for r in store.quarantine().collect()] == [("T2", 200.0)]
    assert store.judge_again(*after).count() == 0
    assert {r["transaction_id"]: r["change"] for r in store.judge_again(*before).collect()} == {
        "T1": "QUARANTINED", "T3": "QUARANTINED"}


def test_a_landing_writes_its_own_ids_only(spark):
    row = {"sender_msisdn": "+221770000001", "initiated_at": "2026-01-05 10:00:00"}
    ag = silver.build_silver_agents(agents(spark, [("AGT-1", "1.0", "2025-01-01")]))
    ops = silver.build_silver_operators(operators(spark, [("OP1", "100", "2025-12-31T23:00:00+00:00")]))
    store = incremental.IncrementalSilver(spark, scratch_dir(spark, "test-landing-size"))
    store.apply("L1", bronze_tx(spark, [dict(row, transaction_id=f"T{i}", amount="5") for i in range(50)]), ag, ops)
    before = set(store.current().inputFiles())
    store.apply("L2", bronze_tx(spark, [dict(row, transaction_id="T7", amount="9", initiated_at="2026-01-05 11:00:00")]), ag, ops)
    added = sorted(set(store.current().inputFiles()) - before)
    assert before <= set(store.current().inputFiles())
    assert spark.read.parquet(*[f for f in added if "/rows/" in f]).count() == 1
    assert store.current().count() == 50 and store.current().where("amount = 9").count() == 1
