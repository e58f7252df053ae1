"""Generate small random tables with many nulls, duplicates, ties and boundary values for the rules.

All names, passports, phones and cards are synthetic. Malformed lines and corrupt files are intentional.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support.rows import HEADER, write_tables
from tests.support.workbooks import build_workbook

OVERLENGTH_TEXT = "x" * 101
MAX_LENGTH_TEXT = "😀" * 100

CARDS = [None, "", "007 ", "007\t", "it's", *[f"{number:03d}" for number in range(25)]]
ACCOUNTS = [None, "", *[f"a{number}" for number in range(18)]]
CLIENTS = [None, "", "Ж", "😀", "～", *[f"c{number}" for number in range(12)]]
PASSPORTS = [None, "", "p 1", "P-2", *[f"p{number}" for number in range(10)]]
TERMINAL_IDS = [None, "", *[f"T{number}" for number in range(7)]]
CITIES = [None, "", "Alba", "alba", "Alba", "Бора", "😀", "～"]
NAMES = [None, "", "Ash", "ash ", "Asch", "Ёж", MAX_LENGTH_TEXT]
DAYS = [date(2024, 3, 18) + timedelta(days=offset) for offset in range(11)]
DATES = [
    None,
    None,
    *DAYS[::2],
    date(2024, 4, 1),
    date(2024, 5, 1),
    date(2024, 5, 2),
    date(9999, 12, 31),
]
EXTREME_DATES = [date(1582, 10, 10), date(1969, 12, 31), date(9999, 11, 1)]
GAP_SECONDS = [
    0,
    0,
    1,
    300,
    600,
    600,
    600.000001,
    1200,
    1200.5,
    3600,
    3600.000001,
    86400,
    86400.25,
]
AMOUNTS = [
    None,
    "0",
    "-5",
    "10",
    "10",
    "12.5",
    "20",
    "20",
    "30",
    "300.01",
    "9999999999999999.99",
]
RESULTS = [
    None,
    "success",
    "REJECT ",
    "SUCCESS",
    "SUCCESS",
    "SUCCESS",
    "REJECT",
    "REJECT",
    "REJECT",
]

MALFORMED_LINES = [
    "",
    HEADER,
    "1;2;3",
    "1;;;;;;;",
    ";;;;;;",
    f"1;;;{OVERLENGTH_TEXT};;;",
    "1;2024-02-30 00:00:00;;;;;",
    "1;2024-03-01 24:00:00;;;;;",
    "1;;1.5;;;;",
    "1;;1,234;;;;",
]


def write_messy_tables(tables_dir: Path, seed: int) -> str:
    rng = random.Random(seed)

    def generate_rows(count: int, *column_choices) -> list[tuple]:
        rows = [
            tuple(rng.choice(values) for values in column_choices) for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 8)

    def generate_dim_and_source_rows(count: int, *column_choices) -> tuple[list, list]:
        dim_rows = generate_rows(count, *column_choices, DATES, DATES)
        changed_rows = generate_rows(count // 2, *column_choices, DATES, DATES)
        return dim_rows, [
            *rng.sample(dim_rows, count // 2),
            *changed_rows,
            (OVERLENGTH_TEXT, *changed_rows[0][1:]),
        ]

    phones = [None, "", "p1", *map(str, range(30))]
    clients = generate_dim_and_source_rows(
        24, CLIENTS, NAMES, NAMES, NAMES, DATES[1:4], PASSPORTS, DATES, phones
    )
    accounts = generate_dim_and_source_rows(28, ACCOUNTS, DATES, CLIENTS)
    cards = generate_dim_and_source_rows(40, CARDS, ACCOUNTS)
    terminal_choices = (
        TERMINAL_IDS,
        [None, "ATM", "ATM"],
        CITIES,
        ["street"] * 9 + [None],
    )
    watermarks = [
        None,
        datetime(1900, 1, 1),
        datetime(2024, 3, 22),
        datetime(2024, 3, 23, 23, 0, 7),
    ]

    fixed_terminals = [
        ("T1", "POS", "Alba", 12),
        ("T9", None, None, None),
        ("T8", OVERLENGTH_TEXT),
        (),
    ]
    workbooks = {
        f"terminals_{day}.xlsx": build_workbook(
            "terminals",
            generate_rows(8, *terminal_choices)
            + fixed_terminals[: 1 if day == "24032024" else 4],
        )
        for day in ["20032024", "22032024", "24032024", "01042024", "31022024", "draft"]
    }
    blacklist_rows = generate_rows(
        16,
        [*DATES, "2024-03-19", "2024-02-30", "soon", 45000],
        [*PASSPORTS, 1234, OVERLENGTH_TEXT],
    )
    workbooks["passport_new.xlsx"] = workbooks["terminals_wrong_25032024.xlsx"] = (
        build_workbook("blacklist", blacklist_rows)
    )
    workbooks["passport_empty.xlsx"] = b""
    workbooks["Terminals_26032024.xlsx"] = build_workbook("terminals", fixed_terminals)
    workbooks["terminals_cut_26032024.xlsx"] = build_workbook(
        "terminals", fixed_terminals
    )[:300]

    transactions = _generate_transactions(rng, "t")
    lines = [
        _format_transaction_line(row)
        for row in rng.sample(transactions, 20)
        + rng.sample(_generate_transactions(rng, "0"), 150)
    ]
    file_names = [
        "transactions_29032024.txt",
        "transac +%_30032024.txt",
        "transactions_31022024.txt",
        "notes_29032024.txt",
    ]
    return write_tables(
        tables_dir,
        fact_transactions=transactions,
        fact_blacklist=generate_rows(8, PASSPORTS, DATES),
        dim_clients=clients[0],
        src_clients=clients[1],
        dim_accounts=accounts[0],
        src_accounts=accounts[1],
        dim_cards=cards[0],
        src_cards=[
            (card and card + " " * rng.randrange(3), *rest) for card, *rest in cards[1]
        ],
        dim_terminals=generate_rows(14, *terminal_choices, DATES, DATES),
        load_marks=generate_rows(
            12,
            [None, "dwh"],
            [None, "src_clients", "src_accounts", "terminals"],
            watermarks,
        ),
        inbox_lines=[
            (file_name, line_number, line)
            for file_name in file_names
            for line_number, line in enumerate(
                [HEADER, *rng.choices(lines, k=90), *MALFORMED_LINES], 1
            )
        ],
        inbox_workbooks=list(workbooks.items()),
        corrected_lines=_generate_corrections(rng, file_names, lines),
    )


def _generate_corrections(
    rng: random.Random, file_names: list[str], existing_lines: list[str]
) -> list[tuple]:
    """Generate corrections for random lines, with new, existing, malformed or null text. Includes duplicates."""
    replacements = [
        *(f"new{number};;{number},5;;;;" for number in range(30)),
        *existing_lines[:9],
        *MALFORMED_LINES,
        None,
    ]
    line_keys = [
        (rng.choice([*file_names, None]), rng.choice([None, 1, *range(85, 110)]))
        for _ in range(150)
    ]
    rows = [
        (number, rng.choice(DAYS), *line_key, rng.choice(replacements))
        for number, line_key in enumerate(line_keys)
    ]
    return rows + rows[:20]


def _generate_transactions(rng: random.Random, id_prefix: str) -> list[tuple]:
    """Generate transactions per card with time gaps around the rule thresholds.

    The data is skewed: two cards, one of them null, account for half of all rows.
    """
    rows = []
    bursts = [
        (card, rng.choice(DAYS[:-2])) for card in [*CARDS, *["001"] * 20, *[None] * 8]
    ]
    for card, day in [*bursts, *zip(["001", "002", None], EXTREME_DATES)]:
        event_time = datetime.combine(day, datetime.min.time()) + timedelta(
            hours=rng.choice([2, 23])
        )
        attempts = []
        for _ in range(rng.randrange(2, 12)):
            if rng.random() < 0.25:
                attempts += [
                    ("REJECT", amount)
                    for amount in ["50", "40", "30", "20"][rng.randrange(3) :]
                ]
                attempts.append(("SUCCESS", "10"))
            else:
                attempts.append((rng.choice(RESULTS), rng.choice(AMOUNTS)))
        for result, amount in attempts:
            event_time += timedelta(
                seconds=rng.choice(
                    GAP_SECONDS if rng.random() < 0.4 else GAP_SECONDS[:7]
                )
            )
            load_date = min(
                event_time.date() + timedelta(days=rng.choice([-1, 0, 0, 0, 2, 9])),
                DAYS[-1],
            )
            values = [
                rng.choice([None, "PAYMENT", "WITHDRAW"]),
                amount and Decimal(amount),
                result,
            ]
            trans_id = f"{id_prefix}{rng.randrange(100)}-{len(rows)}"
            row = (
                trans_id,
                event_time if rng.random() < 0.95 else None,
                card,
                *values,
                rng.choice(TERMINAL_IDS),
                load_date,
            )
            rows += [row] * rng.choice([1] * 20 + [2, 2, 5])
    rows += [rng.choice(rows)] * 70
    rng.shuffle(rows)
    return rows


def _format_transaction_line(row: tuple) -> str:
    trans_id, event_time, card, operation_type, amount, result, terminal, _ = [
        "" if value is None else str(value) for value in row
    ]
    return ";".join(
        [
            trans_id,
            event_time,
            amount.replace(".", ","),
            card,
            operation_type,
            result,
            terminal,
        ]
    )
