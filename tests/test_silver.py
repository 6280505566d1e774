import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import bronze_tx
from txlake.model import REASONS_COLUMN
from txlake.operators import dedup
from txlake.plans import silver

AGENTS_SCHEMA = ("agent_id string, agent_name string, operator_code string, country_code string, region string, "
                 "city string, latitude string, longitude string, onboarding_date string, agent_status string, "
                 "commission_tier string, _ingested_at string, _source_file string, _batch_id string, ingestion_date string")
OPS_SCHEMA = ("operator_code string, operator_name string, country_code string, license_number string, "
              "transaction_limit_daily string, transaction_limit_monthly string, service_start_date string, "
              "_ingested_at string, _source_file string, _batch_id string, ingestion_date string")


def agents(spark, rows):
    return spark.createDataFrame(
        [(a, "n", "OP1", "SN", "r", "c", lat, "1.0", d, "ACTIVE", "T", "2025-12-31T23:00:00+00:00", "a.csv", "b", "2025-12-31")
         for a, lat, d in rows], AGENTS_SCHEMA)


def operators(spark, rows):
    return spark.createDataFrame(
        [(code, "name", "SN", "L", lim, "n/a", "2012-04-01", ing, "o.csv", "b", ing[:10]) for code, lim, ing in rows], OPS_SCHEMA)


def flags(spark, tx_rows, limit="2000000.00"):
    ag = silver.build_silver_agents(agents(spark, [("AGT-1", "1.0", "2025-01-01")]))
    ops = silver.build_silver_operators(operators(spark, [("OP1", limit, "2025-12-31T23:00:00+00:00")]))
    out = silver.flag_transactions(bronze_tx(spark, tx_rows), ag, ops)
    return {r["transaction_id"]: list(r[REASONS_COLUMN]) for r in out.collect()}


def tx(i, **kw):
    base = {"transaction_id": i, "transaction_type": "DEPOSIT", "sender_msisdn": "+221770000001", "agent_id": "AGT-1",
            "amount": "100.00", "operator_code": "OP1", "initiated_at": "2026-01-05 10:00:00"}
    base.update(kw)
    return base


def test_each_rule_and_their_order(spark):
    got = flags(spark, [
        tx("ok"), tx("neg", amount="-100"), tx("zero", amount="0"), tx("over", amount="5000000"),
        tx("at", amount="2000000.00"), tx("orphan", agent_id="AGT-9"), tx("noagent", agent_id=None),
        tx("badphone", sender_msisdn="+2217"), tx("nullphone", sender_msisdn=None), tx("nullamt", amount=None),
        tx("unknownop", operator_code="OPXX99", amount="9999999"),
        tx("all", amount="-1", agent_id="AGT-9", sender_msisdn="12"),
    ])
    assert got["ok"] == [] and got["zero"] == [] and got["at"] == [] and got["noagent"] == []
    assert got["neg"] == ["MONTANT_NEGATIF"]
    assert got["over"] == ["MONTANT_HORS_PLAFOND"]
    assert got["orphan"] == ["AGENT_ID_ORPHELIN"]
    assert got["badphone"] == ["MSISDN_EMETTEUR_INVALIDE"]
    assert got["nullphone"] == [] and got["nullamt"] == [] and got["unknownop"] == []
    assert got["all"] == ["MONTANT_NEGATIF", "AGENT_ID_ORPHELIN", "MSISDN_EMETTEUR_INVALIDE"]


def test_negative_amount_over_a_negative_limit_gets_both_codes(spark):
    assert flags(spark, [tx("x", amount="-5")], limit="-10")["x"] == ["MONTANT_NEGATIF", "MONTANT_HORS_PLAFOND"]


def test_latest_version_wins_and_is_validated(spark):
    rows = [tx("T1", amount="500", initiated_at="2026-01-05 10:00:00"),
            tx("T1", amount="999", initiated_at="2026-01-05 12:00:00"),
            tx("T2", amount="10", initiated_at="2026-01-05 12:00:00"),
            tx("T2", amount="-10", initiated_at="2026-01-05 13:00:00")]
    ag = silver.build_silver_agents(agents(spark, [("AGT-1", "1.0", "2025-01-01")]))
    ops = silver.build_silver_operators(operators(spark, [("OP1", "2000000", "2025-12-31T23:00:00+00:00")]))
    out = {r["transaction_id"]: r for r in silver.flag_transactions(bronze_tx(spark, rows), ag, ops).collect()}
    assert out["T1"]["amount"] == 999.0
    assert list(out["T2"][REASONS_COLUMN]) == ["MONTANT_NEGATIF"]


def test_ties_break_on_landing_time_then_columns_and_null_keys_collapse(spark):
    rows = [tx("T", amount="1", _ingested_at="2026-01-08T02:00:00+00:00"),
            tx("T", amount="2", _ingested_at="2026-01-15T02:00:00+00:00"),
            tx("U", amount="3"), tx("U", amount="4"),
            tx(None, amount="5", initiated_at=None), tx(None, amount="6", initiated_at="2026-01-01 00:00:00")]
    kept = silver.dedup_transactions(silver.typed_transactions(bronze_tx(spark, rows)))
    got = {r["transaction_id"]: r["amount"] for r in kept.collect()}
    assert got == {"T": 2.0, "U": 4.0, None: 6.0}


def test_superseded_returns_n_minus_one_rows_even_for_identical_copies(spark):
    rows = [tx("A", amount="1"), tx("A", amount="1"), tx("A", amount="1"), tx("B", amount="2"),
            tx("C", amount="1", initiated_at="2026-01-01 00:00:00"), tx("C", amount="9", initiated_at="2026-01-02 00:00:00"),
            tx(None), tx(None)]
    b = bronze_tx(spark, rows)
    others = [c for c in b.columns if c not in ("transaction_id", "initiated_at", "_ingested_at")]
    kept = dedup.keep_latest(b, "transaction_id", dedup.latest_ordering(["initiated_at", "_ingested_at"], others))
    sup = dedup.superseded(b, kept, "transaction_id", carry={"_ingested_at": "kept_ingested_at"})
    counts = {r["transaction_id"]: r["count"] for r in sup.groupBy("transaction_id").count().collect()}
    assert counts == {"A": 2, "C": 1, None: 1}
    assert sup.where(F.col("transaction_id") == "C").first()["amount"] == "1"
    assert b.count() == kept.count() + sup.count()


def test_operators_keep_latest_landing(spark):
    ops = operators(spark, [("OPSN02", "1500000.00", "2025-12-31T23:10:59+00:00"),
                            ("OPSN02", "1750000.00", "2026-02-28T23:12:35+00:00"),
                            ("OPSN02", "1500000.00", "2025-12-31T23:10:59+00:00"),
                            ("OPBF01", None, "2026-02-28T23:12:35+00:00")])
    got = {r["operator_code"]: r["transaction_limit_daily"] for r in silver.build_silver_operators(ops).collect()}
    assert got == {"OPSN02": 1750000.0, "OPBF01": None}


CUSTOMER_SCHEMA = ("customer_id string, msisdn string, first_name string, last_name string, birth_date string, "
                   "kyc_level string, registration_date string, country_code string, region string, "
                   "customer_status string, account_balance string, _ingested_at string, _source_file string, "
                   "_batch_id string, ingestion_date string")


def test_birth_date_rules_at_their_bounds(spark):
    # Invented customers for the test.
    births = {"C1": "1990-05-12", "C2": "1850-01-01", "C3": "invalid-date", "C4": None, "C5": "1919-12-31",
              "C6": "1920-01-01", "C7": "2026-04-01", "C8": "2026-04-02", "C9": "0000-00-00", "C10": "9999-12-31"}
    rows = [(k, "00221773234567", "A", "B", v, "KYC_1", "2024-01-01", "SN", "R", "ACTIVE", "10",
             "2025-12-31T23:00:00+00:00", "c.csv", "b", "2025-12-31") for k, v in births.items()]
    out = {r["customer_id"]: (list(r[REASONS_COLUMN]), r["msisdn"])
           for r in silver.flag_customers(spark.createDataFrame(rows, CUSTOMER_SCHEMA), dt.date(2026, 4, 1)).collect()}
    assert out["C1"] == ([], "+221773234567")
    assert out["C2"][0] == ["DATE_NAISSANCE_TROP_ANCIENNE"]
    assert out["C3"][0] == out["C4"][0] == out["C9"][0] == ["DATE_NAISSANCE_INVALIDE"]
    assert out["C5"][0] == ["DATE_NAISSANCE_TROP_ANCIENNE"] and out["C6"][0] == []
    assert out["C7"][0] == [] and out["C8"][0] == ["DATE_NAISSANCE_FUTURE"] and out["C10"][0] == ["DATE_NAISSANCE_FUTURE"]


def test_reconciliation_balances_on_sample(spark, sample_dir):
    rows = silver.layer_reconciliation(spark, sample_dir).collect()
    assert {r["dataset"] for r in rows} == {"transactions", "customers"}
    assert all(r["balanced"] for r in rows)


def test_refresh_writes_seven_outputs_and_reruns_identically(spark, sample_dir):
    first = {r["output"]: r["row_count"] for r in silver.silver_refresh(spark, sample_dir).collect()}
    second = {r["output"]: r["row_count"] for r in silver.silver_refresh(spark, sample_dir).collect()}
    assert len(first) == 7 and first == second
    assert first["silver_transactions"] + first["quarantine_transactions"] == \
        silver.SilverInputs(spark, sample_dir).flagged_transactions().count()


def test_second_run_into_a_folder_replaces_both_outputs(spark, sample_dir, tmp_path):
    out = str(tmp_path)
    rows = silver.silver_transactions(spark, sample_dir, out).count()
    silver.silver_transactions(spark, sample_dir, out)
    accepted, rejected = spark.read.parquet(f"{out}/silver_transactions"), spark.read.parquet(f"{out}/quarantine_transactions")
    assert accepted.count() + rejected.count() == rows
    assert not {REASONS_COLUMN, "transaction_limit_daily"} & set(accepted.columns)
    assert rejected.where(F.size(REASONS_COLUMN) == 0).count() == 0 and "transaction_limit_daily" in rejected.columns
