"""Small test tables with mostly edge-case values and key skew: a third of the rows share the same keys.

All names, identity documents and malformed strings are synthetic.
"""

import datetime as dt
import random

from claimdesk.jobs.intake.duplicates import DUPLICATE_KEYS

NBSP = "\N{NO-BREAK SPACE}"
JUNK = [
    None,
    None,
    "",
    " ",
    "nan",
    "\t",
    "x\n",
    "²",
    "-",
    "\N{GRINNING FACE}",
    "it's",
    "a\\b",
]

DAYS = [
    *(
        "2023-12-31",
        "2024-01-01",
        "01/01/2024",
        "2024-01-02",
        "2024-02-29",
        "29/02/2024",
        "2024-03-15",
    ),
    *(
        "2024-07-31",
        "2024-08-01",
        "2024-09-29",
        "2024-09-30",
        "2024-10-31",
        "2024-11-01",
        "15/11/2024",
    ),
    *(
        "2024-11-15",
        "2024-11-29",
        "2024-11-30",
        "2024-12-01",
        "2024-12-15",
        "2024-12-30",
        "2024-12-31",
    ),
    *("2025-01-15", "2022-11-15", "2022-11-16", "2022-03-15", "2022-03-16"),
]
DATES = [
    *DAYS * 3,
    *(
        "2023-02-29",
        "31/04/2024",
        "0000-01-01",
        "01/01/0000",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
    ),
    *(
        "2024-1-05",
        "2024-01-5 ",
        "2024-01-05\n",
        " 2024-01-05",
        "2024-01-05T00",
        "5/3/2024",
        "45412",
        "٢٠٢٤-01-05",
    ),
]
MONEY = [
    *(
        "100",
        "100.0",
        "100.00",
        "50",
        "0.5",
        "0.05",
        "0.15",
        "0.25",
        "-0.25",
        "-100",
        "35",
        "65",
        "0",
        "-0",
    ),
    *(
        "1234567.5",
        "-0.4",
        "9999999999999.99",
        "99999999999999",
        "1.000",
        "1,000",
        "1;0",
        "100 ",
        "+5",
        "007",
    ),
    *("1e3", "100\n", ".5", "5.", "NO APLICA", f"{NBSP}12", "1234567890123456"),
]
RATIOS = [
    "1",
    "1",
    "1.0",
    "01",
    "0001",
    "1.00000",
    "0.5",
    "0.5",
    "0.65",
    "0.35",
    "0",
    "0.655",
    "0,5",
    "1 ",
    "100",
]
SHARES = [
    *RATIOS,
    "35%;15%",
    "35% ; 15%",
    "20%;10%;5%",
    "35%",
    "5%;",
    ";",
    "0.2;0.15",
    "1000%;1%",
    "35%;x",
]
CLAIMS = [
    "3401",
    "3402",
    "3501",
    "0034",
    "34-1",
    "34",
    "77",
    "3403 ",
    "ñ1",
    "77" + "15112024",
    "7715032024",
]
CASES = [
    *(
        "2024 01 001 000001",
        "2024 01 001 000002",
        "2023 12 001 000003",
        "2023 12 001 000004",
        "1-2023",
    ),
    *(
        f"2024{NBSP}01\t001\x85000005",
        "2024 01 001 000006\n",
        "2024\x1c01 001 000007",
        "2023",
    ),
]
BILL_CASES = [
    "2022001",
    "2023001",
    "2024001",
    "2024002",
    "2025001",
    "2026001",
    "0000001",
    "202",
    "2.024",
    "2024001 5",
]
POLICIES = [
    "3400000001",
    "3400000002",
    "3500000001",
    "3100000001",
    "0310000001",
    "03100000001",
    "34",
    "34😀0000001",
]
HOLDERS = [
    "BANCO UNO",
    "Banco Uno",
    "BANCO  UNO",
    "BANCO UNA",
    "CAJA ÑANDÚ",
    "caja ñandú",
    "BANCO DOS",
    "AB",
]
DOCUMENTS = ["77", "077", "78", "3401", "0", "000", " 77", "+77", "7.7", "1" * 25]
LINES = [
    "DESEMPLEO",
    "DESEMPLEO",
    "OTROS GASTOS",
    "VIDA",
    "vida",
    "TOTAL_ACTUAL",
    "(none)",
]
MONTHS = [
    "ENERO",
    "FEBRERO",
    "MARZO",
    "NOVIEMBRE",
    "NOVIEMBRE",
    "DICIEMBRE",
    f" MAR{NBSP}ZO",
    "enero",
]
COMPANIES = [
    "ALFA",
    "ALFA",
    "BETA",
    "ALFA;BETA",
    "ALFA ; BETA",
    "ALFA;",
    "ALFA;BETA;GAMA",
    None,
    None,
]
FLAGS = ["SI", "SI", "NO", "NA", "si", None, None]
QUOTING_EDGE_CASES = [
    'a|"b"',
    '"',
    '""',
    "\\",
    '\\"',
    " a ",
    "a\r\nb",
    "\r",
    "a\n",
    "\n",
    "#",
    "\\N",
]
MARKS = ["X", "X", "x", None, None]
NUMBERS = [
    *range(1_000_005, 1_000_030),
    *range(1_999_990, 2_000_012),
    3_000_001,
    5,
    -1,
    -1_000_000,
    -999_990,
    None,
]

CELLS = {
    "claim_no": CLAIMS,
    "case_no": CASES,
    "kyc_case_no": CASES,
    "policy_no": POLICIES,
    "line_code": ["334", "334", "335", "34", "4"],
    "line_name": LINES,
    "holder": HOLDERS,
    "holder_doc": DOCUMENTS,
    "insured_doc": DOCUMENTS,
    "insured_name": [
        "ANA PEÑA",
        " ANA",
        "ANA ",
        "ANA  PAZ",
        f"ANA{NBSP} PAZ",
        "ANA\t",
        "JOSÉ",
        "ANA\u200b",
        "A\x1f",
    ],
    "beneficiary": [
        "ANA PAZ",
        "ANA  PAZ",
        f"ANA {NBSP}PAZ",
        " ANA",
        "A\u2028\u3000B",
        "A\x1c\x1dB",
    ],
    "doc_type": ["CC", "cc", "TI"],
    **dict.fromkeys(["loss_date", "notice_date", "filed_date", "assigned_date"], DATES),
    **dict.fromkeys(["movement_date", "finance_date"], DATES),
    **dict.fromkeys(["assigned_month", "movement_month"], MONTHS),
    **dict.fromkeys(
        ["reserve", "amount", "own_value", "coinsurer_value", "erp_code"], MONEY
    ),
    "cover": ["MUERTE", "MUERTE", "GASTOS", "MUERTE-100", "2023-MUERTE"],
    "concept": ["PRESCRIPCION", "PRESCRIPCION", "AJUSTE", "OTRO", None],
    "closing_note": [None, None, None, "ver"],
    "c004": [None] * 20,
    "issue_type": ["COASEGURO", "COASEGURO", "DIRECTO", "Coaseguro"],
    "coinsurer": COMPANIES,
    "own_share": RATIOS,
    "coinsurer_share": SHARES,
    "phone": ["5550100", "555 0100", "SIN DATO"],
    "remarks": ["FE1", "FE01", "1", "FE", *QUOTING_EDGE_CASES],
    "bank_code": ["801", "802", "0801", "803", "000"],
    "bank_name": HOLDERS,
    "agreement_days": [
        "1",
        "30",
        "30.000000001",
        "0.999999999",
        "0",
        "31",
        "015",
        "1.0000000000",
        "-5",
        "5 ",
    ],
    "payment_ident": ["OP 1", "OP  1", " OP", f"OP{NBSP}", "OP\n", None],
    **dict.fromkeys(["kyc_form", "jobless_proof", "other_docs", "event_five"], FLAGS),
    **dict.fromkeys(["kyc_filled", "kyc_exempt"], MARKS),
    "expiry": [
        "01/03/2024;12",
        "99/99/9999;1",
        "01/03/2024;",
        "01/03/2024;" + "1" * 13,
        "SIN CUOTA",
        None,
    ],
    "credit_no": [
        "123",
        "0",
        f" 123{NBSP}",
        "Ñ12",
        "漢字",
        "A-1",
        "1 2",
        "١٢",
        None,
        None,
    ],
}

FILE_NAMES = [
    *(
        "P1 (02-01-2025).xlsx",
        "P2 (02-01-2025) (2).xlsx",
        "P3 (31-12-2024).xlsx",
        "P4.xlsx",
        "P5 (30-02-2025)",
    ),
    *(
        "P6 ()",
        "P7 (03-01-2025",
        "P8 ) (04-01-2025)",
        "P9 ((05-01-2025))",
        "P10 (06/01/2025)",
    ),
]
HEADERS = [
    "id cuenta",
    "prefijo factura",
    "factura",
    "valor aprobado",
    "Valor Liquidado",
    "estado",
    "nota",
]


def generate_edge_case_tables(seed, num_rows=300):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def random_value(values):
        return rng.choice(JUNK if rng.random() < 0.1 else values)

    def sample_entries(values):
        return [*rng.sample(values, len(values) // 3 + 1) * 2, None]

    def make_claims(count, source_col, sources, **overrides):
        pools = {**CELLS, **overrides}
        hot_keys = {
            name: pools[name][0]
            for name in (
                "claim_no",
                "case_no",
                "policy_no",
                "insured_doc",
                "cover",
                "amount",
            )
        }
        row_numbers = rng.sample(
            [*range(2, count), *range(4090, 4100), 2**40, 2**40 + 1, 2**52, -3], count
        )
        return [
            {
                "row_no": row_no,
                source_col: rng.choice(sources),
                "payment_no": rng.choice(NUMBERS),
                **{name: random_value(values) for name, values in pools.items()},
                **(hot_keys if rng.random() < 1 / 3 else {}),
            }
            for row_no in row_numbers
        ]

    def make_rows(count, **pools):
        return [
            {name: random_value(values) for name, values in pools.items()}
            for _ in range(count)
        ]

    def random_date():
        return rng.choice(
            [None, *(dt.date.fromisoformat(day) for day in DAYS if "-" in day)]
        )

    def inject_near_duplicates(rows, originals):
        """Overwrite every other row in place with a near-duplicate of a row from ``originals``."""
        for row in rows[::2]:
            original, excluded_col = rng.choice(originals), rng.choice(list(CELLS))
            row.update({name: original[name] for name in CELLS if name != excluded_col})
        return rows

    def make_invoice_lines(file_name, headers):
        accounts = [*BILL_CASES[:-4], "2019001", "2019002"]
        pools = {
            "id cuenta": accounts,
            "prefijo factura": ["FE", None],
            "factura": ["1", "01", None],
        }
        lines = [dict(zip("bcdefgh", headers))] * 5
        lines += [
            dict(
                zip(
                    "bcdefgh",
                    (random_value(pools.get(header, MONEY)) for header in headers),
                )
            )
            for _ in range(5)
        ] * 2
        return [
            {
                "file_name": file_name,
                "line_no": line_no,
                **{f"col_{letter}": text for letter, text in line.items()},
            }
            for line_no, line in enumerate(lines, start=1)
        ]

    def build_duplicate_key(row, key_cols):
        return "-".join(
            (
                row[name]
                if row[name] is not None
                else "0" if name == "credit_no" else "nan"
            )
            for name in key_cols
        )

    intake = make_claims(
        num_rows, "sheet", ["CASOS NUEVOS", "CASOS NUEVOS", "OGDS", "OTRA"]
    )
    inject_near_duplicates(intake, intake[1::2])
    objections = make_claims(num_rows, "sheet", ["OBJECIONES"])
    archive = make_claims(
        2 * num_rows,
        "book",
        ["intake_2024_11", "intake_2023_12", "objections_2024_09", "other"],
    )
    pay_keys = [f"{case} {amount}" for case in BILL_CASES for amount in MONEY[:12]]
    list_pools = {
        **dict.fromkeys(
            ["x_kyc", "x_dates", "x_month", "x_ident", "x_overdue", "x_prescription"],
            [*CASES[1:], "old"],
        ),
        **dict.fromkeys(
            ["x_holder", "x_credit", "x_net_policy", "docs_policies"], POLICIES[1:]
        ),
        **dict.fromkeys(["credit_required", "credit_alnum", "proof_holders"], HOLDERS),
        **dict.fromkeys(["x_value", "x_case_format", "x_repeat_key"], pay_keys),
        **dict.fromkeys(["x_net_case", "x_repeat_case"], BILL_CASES[1:]),
        **dict.fromkeys(["x_claim", "x_net_claim"], CLAIMS[1:]),
        **dict.fromkeys(["erp_texts", "x_amount_format"], [*MONEY, *JUNK]),
        **dict.fromkeys(["concepts", "objection_concepts"], CELLS["concept"]),
        "x_expiry": [*CASES[1:], *LINES],
        "lines": LINES,
        "covers": CELLS["cover"],
        "coinsurers": COMPANIES,
        "doc_types": CELLS["doc_type"],
        "phone_texts": CELLS["phone"],
        "expiry_texts": CELLS["expiry"],
        "x_bank": ["000"],
        "x_name": CELLS["insured_name"],
    }
    entries = {name: sample_entries(values) for name, values in list_pools.items()}
    entries["seq_last"] = [
        "1000008",
        "01000010",
        "1000010",
        "2000003",
        "4000000",
        "2",
        "3000001 ",
        "9" * 19,
        None,
    ]
    entries["seq_pending"] = [
        *sample_entries([str(number) for number in NUMBERS]),
        "0001000012",
        "1000001",
    ]
    exempt_rows = rng.sample(intake, num_rows // 4)
    non_hot_key_rows = [row for row in intake if row["cover"] == "GASTOS"]
    for key_no, key_cols in enumerate(DUPLICATE_KEYS, start=1):
        entries[f"x_dup{key_no}"] = [
            build_duplicate_key(rng.choice(non_hot_key_rows), key_cols)
        ]
        entries[f"x_year{key_no}"] = [
            build_duplicate_key(row, key_cols) for row in exempt_rows
        ]
    banks = [
        ("801", "BANCO UNO"),
        ("802", "BANCO DOS"),
        ("802", "AB"),
        ("803", None),
        (None, "AB"),
    ] * 2

    return {
        "claim_intake": intake,
        "claim_payments": make_claims(
            2 * num_rows, "sheet", ["DESEMPLEO", "OTROS RAMOS", "OGDS", "OTRA"]
        ),
        "claim_objections": objections,
        "claim_archive": inject_near_duplicates(archive, intake),
        "network_proposals": make_claims(
            num_rows,
            "file_name",
            FILE_NAMES,
            case_no=BILL_CASES,
            amount=[*MONEY, "5 100"],
        ),
        "invoice_report": [
            *make_invoice_lines("plain", HEADERS),
            *make_invoice_lines("shuffled", rng.sample(HEADERS, 7)),
            *make_invoice_lines(
                "doubled",
                [
                    None,
                    "factura",
                    "id cuenta",
                    "factura",
                    "id cuenta",
                    "Valor aprobado",
                    "",
                ],
            ),
            *(
                line
                for line in make_invoice_lines("headless", HEADERS)
                if line["line_no"] != 5
            ),
        ],
        "network_history": [
            {**row, "paid_year": rng.randrange(2021, 2027)}
            for row in make_rows(
                num_rows,
                case_no=[*BILL_CASES[1:], "2022001 -", "20 -24001"],
                amount=MONEY,
                pay_key=[*pay_keys, *(key.replace(" ", " - ") for key in pay_keys)],
            )
        ],
        "payment_ledger": [
            {
                **row,
                "row_no": row_no,
                "issued_on": random_date(),
                "payment_no": rng.choice(NUMBERS[2:]),
            }
            for row_no, row in enumerate(
                make_rows(num_rows // 3, category=["VIDA", "RED ASISTENCIAL"])
            )
        ],
        "bank_claims": [
            {
                **row,
                "row_no": row_no,
                "bank": rng.choice(
                    ["BANCO UNO", "BANCO/UNO", "CAJA ÑANDÚ", "", "B" * 300]
                ),
                "sheet": rng.choice(["RECLAMOS", "DEUDORES", "RESUMEN"]),
                "assigned_on": random_date(),
            }
            for row_no, row in enumerate(
                make_rows(num_rows, claim_no=[*CLAIMS, "999", "0999", "034"])
            )
        ],
        "policy_master": [
            *make_rows(
                8,
                policy_no=POLICIES[:5],
                holder=HOLDERS,
                holder_doc=DOCUMENTS,
                own_share=RATIOS,
            )
            * 2,
            *make_rows(
                12,
                policy_no=["34"],
                holder=HOLDERS[:1],
                holder_doc=DOCUMENTS,
                issue_type=CELLS["issue_type"],
            ),
            {
                "policy_no": None,
                "holder": "BANCO UNO",
                "holder_doc": "77",
                "own_share": "1",
            },
        ],
        "filing_rows": [
            {
                **row,
                "file_name": rng.choice(
                    ["large", f"small {rng.randrange(40)}", f"{line_no}"]
                ),
                "line_no": line_no,
            }
            for line_no, row in enumerate(
                make_rows(
                    num_rows,
                    client_tax_id=[*DOCUMENTS, f"7{NBSP}7"],
                    role_code=["9", f"{NBSP}9\t", " 9 ", "09", "1", "9\n"],
                    person_name=CELLS["insured_name"],
                    tax_id=[*DOCUMENTS, "\t77"],
                    phone=CELLS["phone"],
                    office=["SUR", "NORTE", None, ""],
                    batch_code=["L1", " ", None],
                    status=[
                        "Procesado",
                        "No PROCESADO ",
                        "pendiente",
                        "proceſado",
                        "proce sado",
                    ],
                )
            )
        ],
        "rule_lists": [
            *(
                {"list_name": name, "entry": entry}
                for name, values in entries.items()
                for entry in values
            ),
            *(
                {"list_name": "banks", "entry": code, "paired": name}
                for code, name in banks
            ),
        ],
    }
