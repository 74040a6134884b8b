"""Small synthetic inputs and hand-computed expected rows for each job.

Each example lists the output columns to check, or SQL expressions over them. Omitted input tables are empty.
"""

from decimal import Decimal
from typing import NamedTuple

from tests.tables import lists, sheet

CASE = "2024 01 003 007030"


class Example(NamedTuple):
    columns: list[str]
    rows: list[tuple]
    tables: dict[str, list[dict]]


EXAMPLES: dict[str, Example] = {}


def register_example(job, columns, expected_rows, **tables):
    EXAMPLES[job] = Example(columns.split(), expected_rows, tables)


def cells(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def register_validation_example(job, table, valid_row, address_column, cases, **tables):
    """Register a valid row, then one row per ``(overrides, *findings)``; a finding is a rule and its column letters."""
    expected_rows = [
        (rule, ",".join(f"{column}{row_no}" for column in column_letters))
        for row_no, (_, *findings) in enumerate(cases, start=3)
        for rule, *column_letters in map(str.split, findings)
    ]
    register_example(
        job,
        f"rule {address_column}",
        expected_rows,
        **{table: sheet({}, *(case[0] for case in cases), **valid_row)},
        **tables,
    )


def audit(*lines):
    """Build an audit export from ``(account, prefix, invoice, approved, settled)`` tuples."""
    header = (
        "id cuenta",
        "prefijo factura",
        "factura",
        "valor aprobado",
        "Valor Liquidado",
    )
    rows = cells("col_b col_c col_d col_e col_f", header, *lines)
    return [
        {"file_name": "audit", "line_no": line_no, **row}
        for line_no, row in enumerate(rows, start=5)
    ]


register_example(
    "intake_conflicting_claim_rows",
    "row_no first_doc differs",
    [
        (2, None, False),
        (3, None, True),
        (4, "8", False),
        (5, "8", True),
        (6, "8", False),
    ],
    claim_intake=sheet(
        *cells(
            "claim_no insured_doc",
            ("1", None),
            ("1", "7"),
            (None, "8"),
            (None, "8 "),
            (None, "8"),
        ),
        *cells(
            "claim_no insured_doc",
            ("excused", "1"),
            ("excused", "2"),
            ("3", None),
            ("3", None),
        ),
    ),
    rule_lists=lists(x_claim=["excused", None]),
)

# Rows 2 and 3 are duplicates on all seven keys, since a missing loan number defaults to "0". Row 4 has a different
# loss date. Row 5 matches only row 7 on loss date, but their reserves differ. Row 6 has no match.
register_example(
    "intake_duplicate_registers",
    "row_no key_3 copies",
    [(2, "1-c-v-5", 3), (3, "1-c-v-5", 3), (5, "2-c-v-5", 2)],
    claim_intake=sheet(
        *cells(
            "claim_no reserve loss_date credit_no",
            ("1", "5", "a"),
            ("1", "5", "a", "0"),
            ("1", "5", "b"),
        ),
        *cells(
            "claim_no reserve loss_date",
            ("2", "5", "a"),
            ("2", "5", "b"),
            ("2", "6", "a"),
            ("3",),
            ("3",),
        ),
        case_no="c",
        cover="v",
    ),
    rule_lists=lists(x_dup3=["3-c-v-nan"], x_dup2=["1-c"]),
)

register_example(
    "intake_prior_year_repeats",
    "row_no key_3",
    [(2, "1-2023a-nan-5")],
    claim_intake=sheet(
        *cells("case_no reserve", ("2023a", "5"), ("2023a", "6"), ("2022a", "5")),
        claim_no="1",
    ),
    claim_archive=sheet(
        *cells("case_no", ("2023a",), ("2022a",)),
        claim_no="1",
        reserve="5",
        book="intake_2023_12",
    ),
    rule_lists=lists(x_year1=["1-2023a"]),
)

register_example(
    "intake_snapshot_diff",
    "side diff_key cells",
    [
        ("ARCHIVO ACTUAL", "2-nan-nan-6", "A4,C4,AG4,AI4"),
        ("ARCHIVO ANTERIOR", "2-nan-nan-5", "A3,C3,AG3,AI3"),
    ],
    claim_intake=sheet(
        *cells(
            "claim_no reserve assigned_date",
            ("1",),
            ("1",),
            ("2", "6"),
            ("3", "5", "2024-11-30"),
        ),
        {"claim_no": "4", "assigned_date": "01/01/2024"},
        assigned_date="2024-11-29",
    ),
    claim_archive=sheet(
        *cells("claim_no reserve", ("1",), ("2", "5")),
        assigned_date="2024-01-02",
        book="intake_2024_11",
    ),
)

register_example(
    "snapshot_cell_changes",
    "cell old_row_no old_text new_text",
    [("AI3", 2, "5", None)],
    claim_intake=sheet(
        {"phone": "superseded"},
        {"assigned_date": "05/03/2024"},
        claim_no="1",
        case_no="c",
        cover="v",
    ),
    claim_archive=sheet(
        {"reserve": "5", "assigned_date": "2024-03-05"},
        claim_no="1",
        case_no="c",
        cover="v",
        book="intake_2024_11",
    ),
)

_RECORD = {
    "case_no": "c",
    "cover": "v",
    "notice_date": "2024-01-01",
    "assigned_date": "2024-01-01",
}
register_example(
    "findings_carryover",
    "claim_no failing_before failing_now status",
    [
        ("1", 1, 2, "open"),
        ("2", 1, 0, "fixed"),
        ("3", 0, 1, "new"),
        ("4", 1, 0, "gone"),
    ],
    claim_intake=sheet(
        *cells("claim_no reserve", ("1",), ("1", "x"), ("2", "5"), ("3",), (None,)),
        **_RECORD,
    ),
    claim_archive=sheet(
        *cells("claim_no", ("1",), ("2",), ("4",)), book="intake_2024_11", **_RECORD
    ),
)

register_example(
    "claim_lifecycle_reconcile",
    "claim_no reserved paid status",
    [
        ("1", 5, 6, "overpaid"),
        ("2", 5, 5, "paid_and_objected"),
        ("3", 0, 0, "open"),
        ("4", 9, 1, "paid"),
    ]
    + [("5", 0, 0, "unregistered")],
    claim_intake=sheet(*cells("claim_no reserve", ("1", "5"), ("2", "5"), ("3", "x"))),
    claim_archive=sheet(
        *cells("claim_no reserve", ("1", "100"), ("4", "9")), book="intake_2023_12"
    ),
    claim_payments=sheet(
        *cells("claim_no amount", ("1", "3"), ("1", "3"), ("2", "5"), ("4", "1"))
    ),
    claim_objections=sheet(*cells("claim_no", ("2",), ("5",))),
)

register_example(
    "exception_usage_audit",
    "entry times_listed matching_rows excused_rows status",
    [("1", 2, 2, 1, "used"), ("2", 1, 1, 0, "unneeded"), ("3", 1, 0, 0, "unknown")],
    claim_payments=sheet(
        *cells("case_no payment_ident", ("1", None), ("1", "A"), ("2", None))
    ),
    rule_lists=lists(x_ident=["1", "1", None], x_overdue=["2"], x_prescription=["3"]),
)

register_example(
    "coinsurance_terms_check",
    "cell own_ratio listed_ratio",
    [
        ("AV3", 1, None),
        *[("AW4", 0.5, 1)] * 2,
        ("AV5", None, None),
        ("AW5", None, None),
    ],
    claim_payments=sheet(
        *cells(
            "policy_no own_share coinsurer",
            ("P", "1.0"),
            ("P", "1", "A"),
            ("P", "0.5", "A"),
            ("Q",),
        )
    ),
    policy_master=cells("policy_no own_share", ("P", "1"), ("P", "1")),
    rule_lists=lists(coinsurers=["A"]),
)

# 0.25 * 0.5 is 0.125, which rounds half-even to 0.12, so the two parties' amounts sum to 0.245.
register_example(
    "coinsurance_value_checks",
    "rule row_no computed booked",
    [
        ("ValorCienPorcientoCalculado", 3, Decimal("0.245"), Decimal("0.25")),
        ("ValidacionPropioCalculado", 4, 65, 60),
        ("ValidacionCoaseguroCalculado", 4, 3500, 35),
        ("ValorCienPorcientoCalculado", 4, 3565, 100),
    ],
    claim_payments=sheet(
        *cells(
            "amount own_share own_value coinsurer_share coinsurer_value",
            ("100", "0.5", "50", "35%;15%", "50"),
            ("0.25", "0.5", "0.12", "0.5", "0.12"),
            ("100", "0.65", "60", "35%", "35"),
        ),
        issue_type="COASEGURO",
    ),
)

register_example(
    "policy_share_reconcile",
    "policy_no terms payment_rows booked difference",
    [
        ("1", "known", 2, 11, 1),
        ("2", "conflicting", 0, 0, None),
        ("3", "missing", 1, 4, None),
    ],
    claim_payments=sheet(
        *cells("policy_no own_value", ("1", "5"), ("1", "6"), ("2", "x"), ("3", "4")),
        amount="10",
    ),
    policy_master=cells(
        "policy_no own_share",
        ("1", "0.5"),
        ("1", "0.50"),
        ("2", "1"),
        ("2", "0.9"),
        ("3", "?"),
    ),
)

register_example(
    "policy_master_conflicts",
    "policy_no master_rows conflicting_terms",
    [("1", 2, ""), ("2", 2, "holder,own_share")],
    policy_master=cells(
        "policy_no own_share holder",
        ("1", "1"),
        ("1", "1.0"),
        ("2", "1", "A"),
        ("2", "0.5"),
        ("3",),
    ),
)

register_example(
    "rule_list_hygiene",
    "distinct_entries null_rows repeated_rows untidy_entries",
    [(2, 1, 2, 1)],
    rule_lists=lists(lines=["A", "A", "A", "A ", None]),
)

_BILLS = sheet(
    *cells(
        "case_no amount remarks",
        ("2024001", "1.000", "F01"),
        ("2025002", "$5", None),
        ("2024-3", None, ""),
        (),
    ),
    file_name="P (09-01-2025) (2)",
)
_AUDIT = audit(
    ("2024001", "F", "01", "1,000", "900"), ("2024001", None, "01", "700", None)
)
_HISTORY = cells(
    "paid_year case_no pay_key",
    (2024, "2024001 -", "2024001 - 1.000"),
    (2023, "2024001"),
    (2025, "2025002"),
)

register_example(
    "network_value_reconcile",
    "row_no amount difference values_equal case_count key_count case_ok amount_ok file_date",
    [
        (2, 1000, 100, True, 3, 3, True, True, "09/01/2025"),
        (2, 1000, 700, False, 3, 3, True, True, "09/01/2025"),
        (3, 0, 0, True, 1, 1, True, False, "09/01/2025"),
        (4, 0, 0, True, 1, None, False, False, "09/01/2025"),
    ],
    network_proposals=_BILLS,
    invoice_report=_AUDIT,
    network_history=_HISTORY,
)

register_example(
    "network_duplicate_payments",
    "rule checked in_batch in_history",
    [("ValidacionKeyDuplicados", "2024001 1.000", 2, 1)] * 2,
    network_proposals=_BILLS,
    invoice_report=_AUDIT,
    network_history=_HISTORY,
    rule_lists=lists(x_repeat_case=["2024001"]),
)

register_example(
    "network_value_findings",
    "rule row_no approved",
    [
        ("ValidacionValores", 2, 700),
        ("ValidacionRadicadoFormato", 4, 0),
        ("ValidacionValor100Formato", 4, 0),
    ],
    network_proposals=_BILLS,
    invoice_report=_AUDIT,
    rule_lists=lists(x_amount_format=["$5"]),
)

register_example(
    "history_value_frequency",
    "case_no times_paid first_year last_year",
    [
        ("2024001", 2, 2023, 2024),
        ("2025002", 1, 2025, 2025),
        ("2024-3", None, None, None),
    ],
    network_proposals=_BILLS,
    network_history=_HISTORY,
)

register_example(
    "unproposed_invoices",
    "account_id invoice_lines approved reason",
    [
        ("77", 2, 12, "unproposed"),
        ("7?", 1, 0, "unreadable_account"),
        (None, 1, 3, "unreadable_account"),
    ],
    network_proposals=_BILLS,
    invoice_report=audit(
        ("2024001 ",),
        (" 77", "F", "2", "5"),
        ("77", "F", "3", "7"),
        ("7?", "F", "4"),
        (" ", "F", "5", "3"),
        (),
    ),
)

register_example(
    "network_earliest_case_year",
    "file_name earliest_year unreadable",
    [("A", 2023, 1), ("B", None, 0)],
    network_proposals=sheet(
        *cells(
            "file_name case_no",
            ("A", "20241"),
            ("A", "2023"),
            ("A", " 2020"),
            ("B", None),
        )
    ),
)

# There are 730 days between 1 January 2022 and 1 January 2024.
_TERMS = [
    ("2024-01-01", "1"),
    ("2024-01-02", None),
    ("2021-12-31", None),
    ("2030-01-01", "excused"),
    (None, None),
]

register_example(
    "policy_first_seen_conflicts",
    "row_no first_doc first_row_no",
    [(3, "odd", 2), (4, "odd", 2), (6, None, 5)],
    claim_payments=sheet(
        *cells(
            "policy_no holder_doc",
            ("1", "odd"),
            ("1", "7"),
            ("1", "7"),
            (None, None),
            (None, ""),
        )
    ),
)

register_example(
    "repeated_payments_within_days",
    "row_no previous_row_no days_since earlier_rows same_voucher",
    [(2, 3, 30, 1, True), (4, 2, 0, 2, False), (5, 4, 1, 2, False)],
    claim_payments=sheet(
        *cells(
            "finance_date payment_no amount",
            ("2024-01-31", 1),
            ("2024-01-01", 1),
            ("2024-01-31", None, "5.0"),
        ),
        *cells("finance_date", ("01/02/2024",), ("2024-03-03",)),
        insured_doc="7",
        cover="v",
        amount="5",
    ),
)

register_example(
    "payments_consolidate",
    "row_no sheet_row",
    [(4, 2), (3, 3), (2, 4)],
    claim_payments=sheet(
        *cells(
            "sheet claim_no filed_date",
            ("OGDS", "1"),
            ("OTROS RAMOS", ""),
            ("DESEMPLEO", None, "?"),
        ),
        *cells(
            "sheet claim_no finance_date",
            ("DESEMPLEO", "1"),
            ("OTRA", "1"),
            ("OGDS", "1", "2024-11-30"),
        ),
        finance_date="29/11/2024",
    ),
)

_REFUSALS = sheet(
    *cells(
        "movement_date reserve",
        ("2024-11-01", "x"),
        ("31/10/2024", None),
        ("2023-01-05", "5"),
        ("2024-01-01", "5"),
    ),
    line_name="VIDA",
)
register_example(
    "objections_snapshot",
    "row_no sheet_row",
    [(3, 2), (5, 3)],
    claim_objections=_REFUSALS,
)
register_example(
    "objections_count_pivot",
    "line_name enero octubre noviembre",
    [("VIDA", 2, 0, 1), ("TOTAL_ACTUAL", 2, 0, 1)],
    claim_objections=_REFUSALS,
)

_MONEY = sheet(
    *cells(
        "line_name amount own_value",
        ("VIDA", "1.75", "1.5"),
        ("VIDA", "1.75", "-0.25"),
        ("VIDA", "x"),
        (None, "9", "9"),
    ),
    finance_date="2024-01-05",
)
register_example(
    "payments_month_pivots",
    "report enero febrero",
    [
        ("VALOR MOVIMIENTO", 3, 0),
        ("CANTIDAD REGISTROS", 3, 0),
        ("VALOR PROPIO", 1.25, 0),
        ("VALOR COASEGURADORA", 0, 0),
    ]
    * 2,
    claim_payments=_MONEY,
)
register_example(
    "payments_share_totals",
    "line_name own_total coinsurer_total",
    [("VIDA", 1.25, 0), ("TOTAL_ACTUAL", 1.25, 0)],
    claim_payments=_MONEY,
)
register_example(
    "payments_column_profile",
    "count(*) sum(null_rows) sum(distinct_values) sum(digit_rows) max(max_length)",
    [(111, 111 * 4 - 14, 8, 2, 10)],
    claim_payments=_MONEY,
)

register_example(
    "payments_quality_scorecard",
    "row_count bad_case bad_concept bad_amount bad_rows amount_at_risk pass_rate",
    [(4, 1, 2, 1, 3, 7, 0.25)] * 4,
    claim_payments=sheet(
        *cells(
            "case_no concept amount",
            (CASE, "A", "1"),
            (None, "B", "-3"),
            (CASE, None, "4"),
            (CASE, "A", "x"),
        )
    ),
    rule_lists=lists(concepts=["A"]),
)

register_example(
    "ledger_gap_ranges",
    "series gap_start gap_end paid_numbers",
    [(0, 6, 8, 2), (1, 1_000_002, 1_000_002, 0)],
    payment_ledger=sheet(
        *cells(
            "payment_no", (9,), (5,), (5,), (10,), (None,), (1_000_001,), (1_000_003,)
        )
    ),
    claim_payments=sheet(*cells("payment_no", (6,), (6,), (8,), (9,), (11,))),
)

register_example(
    "pending_number_settlement",
    "payment_no status payment_rows",
    [(1, "settled", 2), (1, "settled", 2), (2, "open", 0), (3, "new", 1)],
    claim_payments=sheet(
        *cells("payment_no finance_date", (1,), (1,), (3,), (2, "2024-12-01")),
        finance_date="2024-11-30",
    ),
    rule_lists=lists(seq_pending=["1", "01", "2", "x", None]),
)

register_example(
    "filing_fill_down",
    "file_name line_no office batch_code",
    [
        ("A", 2, "NORTE", ""),
        ("A", 3, "NORTE", "7"),
        ("B", 1, None, " "),
        ("B", 2, "SUR", " "),
    ],
    filing_rows=cells(
        "file_name line_no office batch_code",
        ("A", 2, "NORTE", ""),
        ("A", 3, "SUR", "7"),
        ("B", 1, None, " "),
        ("B", 2, "SUR"),
    ),
)
