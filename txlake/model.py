"""The payment data model: datasets, their source columns, lineage and rule codes."""

from __future__ import annotations

# Source columns of each delivered dataset, in file order.
TRANSACTION_COLUMNS = (
    "transaction_id", "transaction_ref", "transaction_type", "sender_msisdn",
    "receiver_msisdn", "agent_id", "amount", "currency", "fees", "operator_code",
    "country_code", "transaction_status", "initiated_at", "completed_at", "channel",
    "device_imei_hash", "error_code", "partner_merchant_id",
)
CUSTOMER_COLUMNS = (
    "customer_id", "msisdn", "first_name", "last_name", "birth_date", "kyc_level",
    "registration_date", "country_code", "region", "customer_status", "account_balance",
)
AGENT_COLUMNS = (
    "agent_id", "agent_name", "operator_code", "country_code", "region", "city",
    "latitude", "longitude", "onboarding_date", "agent_status", "commission_tier",
)
OPERATOR_COLUMNS = (
    "operator_code", "operator_name", "country_code", "license_number",
    "transaction_limit_daily", "transaction_limit_monthly", "service_start_date",
)
FX_RATE_COLUMNS = ("rate_date", "base_currency", "quote_currency", "exchange_rate", "rate_source")

SOURCE_COLUMNS = {
    "transactions": TRANSACTION_COLUMNS,
    "customers": CUSTOMER_COLUMNS,
    "agents": AGENT_COLUMNS,
    "operators": OPERATOR_COLUMNS,
    "fx_rates": FX_RATE_COLUMNS,
}
DATASETS = tuple(SOURCE_COLUMNS)

# Lineage added at landing; ingestion_date is also the first partition level.
LINEAGE_COLUMNS = ("_ingested_at", "_source_file", "_batch_id", "ingestion_date")

# Natural key of each dataset (None: no key).
KEYS = {
    "transactions": "transaction_id",
    "customers": "customer_id",
    "agents": "agent_id",
    "operators": "operator_code",
    "fx_rates": None,
}


def bronze_table(dataset: str) -> str:
    return f"bronze_{dataset}"


# Text values read as NULL when landing CSV, matching the pandas default NA list.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Rejection reason codes; they are data values and stay as delivered to analysts.
NEGATIVE_AMOUNT = "MONTANT_NEGATIF"
OVER_DAILY_LIMIT = "MONTANT_HORS_PLAFOND"
ORPHAN_AGENT = "AGENT_ID_ORPHELIN"
INVALID_SENDER = "MSISDN_EMETTEUR_INVALIDE"
TRANSACTION_REASONS = (NEGATIVE_AMOUNT, OVER_DAILY_LIMIT, ORPHAN_AGENT, INVALID_SENDER)

INVALID_BIRTH_DATE = "DATE_NAISSANCE_INVALIDE"
BIRTH_DATE_TOO_OLD = "DATE_NAISSANCE_TROP_ANCIENNE"
BIRTH_DATE_FUTURE = "DATE_NAISSANCE_FUTURE"
CUSTOMER_REASONS = (INVALID_BIRTH_DATE, BIRTH_DATE_TOO_OLD, BIRTH_DATE_FUTURE)

REASONS_COLUMN = "_rejection_reasons"

# Customer attributes whose change opens a new history version.
TRACKED_CUSTOMER_COLUMNS = ("kyc_level", "customer_status", "account_balance", "region")
