"""Schema definitions for the claims office's tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BASE_COLUMN_COUNT = 111

# Named claim columns by sheet position. The others default to c003, c004 and so on.
COLUMN_NAMES_BY_POSITION = {
    0: "claim_no",
    1: "filed_date",
    2: "case_no",
    6: "policy_no",
    11: "line_code",
    12: "line_name",
    15: "holder",
    16: "holder_doc",
    17: "insured_name",
    18: "insured_doc",
    21: "notice_date",
    23: "kyc_case_no",
    24: "assigned_date",
    25: "assigned_month",
    27: "loss_date",
    32: "cover",
    34: "reserve",
    35: "concept",
    39: "closing_note",
    42: "issue_type",
    43: "movement_month",
    44: "movement_date",
    45: "amount",
    47: "coinsurer",
    48: "own_share",
    49: "own_value",
    50: "coinsurer_share",
    51: "coinsurer_value",
    55: "beneficiary",
    58: "phone",
    62: "remarks",
    64: "bank_code",
    65: "bank_name",
    72: "finance_date",
    73: "payment_no",
    74: "agreement_days",
    75: "payment_ident",
    77: "erp_code",
    85: "kyc_form",
    86: "kyc_filled",
    89: "kyc_exempt",
    92: "doc_type",
    97: "expiry",
    98: "credit_no",
    99: "jobless_proof",
    103: "other_docs",
    110: "event_five",
}

BASE_COLUMNS = tuple(
    COLUMN_NAMES_BY_POSITION.get(position, f"c{position:03d}")
    for position in range(BASE_COLUMN_COUNT)
)

# Composite key that identifies an intake register record across months.
RECORD_KEY = ("claim_no", "case_no", "cover")

# The tables maintained by the four desks.
DESK_TABLES = (
    "claim_intake",
    "claim_payments",
    "claim_objections",
    "network_proposals",
)

# Data types of the non-string columns, shared by all tables.
_TYPES: dict[str, DataType] = {
    "row_no": LongType(),
    "line_no": LongType(),
    "payment_no": LongType(),
    "paid_year": IntegerType(),
    "issued_on": DateType(),
    "assigned_on": DateType(),
}


def _build_schema(*names: str) -> StructType:
    return StructType(
        [StructField(name, _TYPES.get(name, StringType())) for name in names]
    )


SCHEMAS = {
    "claim_intake": _build_schema("row_no", "sheet", *BASE_COLUMNS),
    "claim_payments": _build_schema("row_no", "sheet", *BASE_COLUMNS),
    "claim_objections": _build_schema("row_no", "sheet", *BASE_COLUMNS),
    "claim_archive": _build_schema("row_no", "book", *BASE_COLUMNS),
    "network_proposals": _build_schema("row_no", "file_name", *BASE_COLUMNS),
    "invoice_report": _build_schema(
        "file_name", "line_no", *(f"col_{letter}" for letter in "abcdefgh")
    ),
    "network_history": _build_schema("paid_year", "case_no", "amount", "pay_key"),
    "payment_ledger": _build_schema("row_no", "issued_on", "payment_no", "category"),
    "bank_claims": _build_schema(
        "row_no", "bank", "sheet", "claim_no", "assigned_on", "insured_doc", "balance"
    ),
    "policy_master": _build_schema(
        "policy_no", "holder", "holder_doc", "own_share", "coinsurer", "issue_type"
    ),
    "filing_rows": _build_schema(
        "file_name",
        "line_no",
        "client_tax_id",
        "role_code",
        "person_name",
        "tax_id",
        "phone",
        "office",
        "batch_code",
        "status",
    ),
    "rule_lists": _build_schema("list_name", "entry", "paired"),
}


def get_sheet_columns(columns: list[str]) -> list[str]:
    """Return a claim table's data columns, skipping the leading row number and source columns."""
    return columns[2:]
