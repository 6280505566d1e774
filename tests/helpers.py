import contextlib
import datetime as dt
import io
import math


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=_key)


BRONZE_TX_COLUMNS = (
    "transaction_id", "transaction_ref", "transaction_type", "sender_msisdn", "receiver_msisdn", "agent_id", "amount",
    "currency", "fees", "operator_code", "country_code", "transaction_status", "initiated_at", "completed_at", "channel",
    "device_imei_hash", "error_code", "partner_merchant_id", "_ingested_at", "_source_file", "_batch_id", "ingestion_date",
)


def bronze_tx(spark, rows):
    """Bronze transaction rows from dicts; unspecified columns are NULL, lineage gets a default."""
    full = []
    for r in rows:
        d = {c: None for c in BRONZE_TX_COLUMNS}
        d.update({"_ingested_at": "2026-01-08T02:00:00+00:00", "_source_file": "t.csv", "_batch_id": "b1",
                  "ingestion_date": "2026-01-08"})
        d.update(r)
        full.append(tuple(d[c] for c in BRONZE_TX_COLUMNS))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in BRONZE_TX_COLUMNS))


def plan_text(df) -> str:
    """The physical plan as printed by ``explain``."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
