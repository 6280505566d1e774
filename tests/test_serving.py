import datetime as dt
import uuid

from txlake.operators import checks
from txlake.plans import gold


def test_assertions_fire_on_damaged_input(spark):
    fact = spark.createDataFrame([("T1", 1, None), ("T1", 1, None), ("T2", 9, 1), (None, None, 1)],
                                 "transaction_id string, customer_key bigint, agent_key bigint")
    dim = spark.createDataFrame([(1,), (2,)], "customer_key bigint")
    assert checks.unique_violations(fact, "transaction_id").collect()[0]["n"] == 2
    assert checks.not_null_violations(fact, "transaction_id").count() == 1
    assert [r["customer_key"] for r in checks.relationship_violations(fact, "customer_key", dim, "customer_key").collect()] == [9]
    assert checks.composite_key_violations(fact, ["transaction_id", "customer_key", "agent_key"]).count() == 1
    s = checks.summary("x", checks.not_null_violations(fact, "transaction_id")).first()
    assert (s["failures"], s["should_warn"], s["should_error"]) == (1, True, True)
    ok = checks.summary("y", checks.not_null_violations(dim, "customer_key")).first()
    assert (ok["failures"], ok["should_warn"]) == (0, False)


def test_gold_build_and_assertion_suite_on_sample(spark, sample_dir):
    counts = {r["table_name"]: r["row_count"] for r in gold.gold_build(spark, sample_dir).collect()}
    assert set(counts) == {"customers_snapshot", "dim_customer", "dim_agent", "dim_operator", "dim_date", "fact_transaction"}
    assert counts["dim_date"] == 102 and counts["customers_snapshot"] == counts["dim_customer"]
    suite = gold.assertion_suite(spark, sample_dir).collect()
    assert len(suite) == 20
    assert {r["assertion"]: r["failures"] for r in suite}["relationships_fact_transaction_customer_key"] == 0


def star(spark, fact):
    """A small star schema with two customers, one agent and one operator; customer key 2 occurs twice."""
    day = dt.date(2026, 1, 5)
    return {
        "dim_customer": spark.createDataFrame([(1, "C1", "KYC_1"), (2, "C1", "KYC_2"), (2, "C2", "KYC_2")],
                                              "customer_key bigint, customer_id string, kyc_level string"),
        "dim_agent": spark.createDataFrame([(1, None)], "agent_key bigint, agent_id string"),
        "dim_operator": spark.createDataFrame([(1, "OP1")], "operator_key bigint, operator_code string"),
        "dim_date": spark.createDataFrame([(day,)], "full_date date"),
        "fact_transaction": spark.createDataFrame(
            [(d, c, a, 1, t, 10.0, "XOF", "SUCCESS") for d, c, a, t in fact],
            "transaction_date date, customer_key bigint, agent_key bigint, operator_key bigint, transaction_id string, "
            "amount double, currency string, transaction_status string"),
    }


def test_violations_name_each_value_and_the_summary_counts_them(spark):
    day, late = dt.date(2026, 1, 5), dt.date(2027, 1, 1)
    t = star(spark, [(day, 1, None, "T1"), (day, 1, None, "T1"), (late, 9, 1, "T2"), (late, 9, 1, "T3"), (None, 1, 7, None)])
    found = {(r["assertion"], r["violating_value"]): (r["row_count"], r["failures"])
             for r in gold.assertion_violations(t).collect()}
    assert found == {
        ("unique_dim_customer_customer_key", "2"): (2, 1),
        ("not_null_dim_agent_agent_id", None): (1, 1),
        ("unique_fact_transaction_transaction_id", "T1"): (2, 1),
        ("composite_key_fact_transaction", "T1"): (2, 1),
        ("not_null_fact_transaction_transaction_id", None): (1, 1),
        ("not_null_fact_transaction_transaction_date", None): (1, 1),
        ("relationships_fact_transaction_transaction_date", "2027-01-01"): (2, 2),
        ("relationships_fact_transaction_customer_key", "9"): (2, 2),
        ("relationships_fact_transaction_agent_key", "7"): (1, 1),
    }
    summary = {r["assertion"]: r["failures"] for r in gold.assertion_results(t).collect()}
    assert len(summary) == 20 and summary["relationships_fact_transaction_customer_key"] == 2
    assert summary["unique_dim_operator_operator_code"] == 0 and sum(v > 0 for v in summary.values()) == 9


def test_activity_counts_a_transaction_once_per_group(spark):
    day = dt.date(2026, 1, 5)
    t = star(spark, [(day, 1, None, "T1"), (day, 1, None, "T1"), (day, None, None, "T2")])
    rows = {r["kyc_level"]: (r["year"], r["month"], r["operator_code"], r["transactions"], r["amount_total"], r["customers"])
            for r in gold.monthly_activity(t).collect()}
    assert rows == {"KYC_1": (2026, 1, "OP1", 1, 10.0, 1), None: (2026, 1, "OP1", 1, 10.0, 0)}


def test_audit_reads_the_published_build_and_a_new_build_replaces_it(spark, sample_dir, tmp_path):
    out = str(tmp_path / "gold")
    first = gold.published_star(spark, sample_dir, out)
    files = set(first["fact_transaction"].inputFiles())
    audit = sorted(map(str, gold.published_gold_audit(spark, sample_dir, out).collect()))
    assert audit == sorted(map(str, gold.published_gold_audit(spark, sample_dir, out).collect()))
    assert set(gold.published_tables(spark, out)["fact_transaction"].inputFiles()) == files
    gold.gold_build(spark, sample_dir, out)
    assert not files & set(gold.published_tables(spark, out)["fact_transaction"].inputFiles())
