"""Test datasets. All people, names and malformed values are synthetic."""

import csv
import io
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tillbook.sources.schema import DECLARED_TABLES

_SMALL_ROTA = [
    (1, "R1", date(2024, 2, 12), "H1", "S1"),
    (2, "R1", date(2024, 2, 12), "H1", "S2"),
    (3, "R1", date(2024, 2, 12), "H2", "S1"),
    (4, "R2", date(2024, 2, 17), "H3", "S3"),
    (5, "R3", date(2024, 2, 18), "H1", "S1"),
]

SMALL_SHOP = {
    "staff": [
        ("S1", "Ana", "Roy", "Server", Decimal("10.00")),
        ("S2", "Ben", "Ito", "Server", Decimal("10.00")),
        ("S3", "Cy", None, "Lead", Decimal("12.50")),
        ("S4", "Dee", "Oz", "Server", Decimal("10.00")),
    ],
    "shifts": [
        ("H1", "Monday", "07:00:00", "13:00:00"),
        ("H2", "Monday", "13:00:00", "17:30:00"),
        ("H3", "Saturday", "22:00:00", "06:00:00"),
    ],
    "rota": _SMALL_ROTA,
    "assignments": [
        (row_id, rota_id, str(day), *rest)
        for row_id, rota_id, day, *rest in _SMALL_ROTA
    ],
    "menu_items": [
        ("M1", "K1", "Latte", "Hot", "Small", Decimal("3.00")),
        ("M2", "K2", "Latte", "Hot", "Large", Decimal("4.00")),
        ("M3", "K3", "Muffin", "Bakery", "One", Decimal("2.50")),
        ("M4", "K4", "Cake", "Bakery", "One", Decimal("9.00")),
    ],
    "order_lines": [
        (1, "N1", "2024-02-12 07:00:00", "M1", 1, "Kim", "in"),
        (2, "N1", "2024-02-12 07:00:00", "M1", 1, "Kim", "in"),
        (3, "N1", "2024-02-12 07:00:00", "M2", 1, "Kim", "in"),
        (4, "N1", "2024-02-12 07:00:00", "M3", 5, "Kim", "in"),
        (5, "N2", "2024-02-12 11:30:00", "M9", 1, "Lou", None),
        (6, "N3", "2024-02-12 13:00:00", "M2", 1, "Lou", "out"),
        (7, "N4", "2024-02-12 16:00:00", "M4", 5, None, "out"),
        (8, "N5", "2023-02-01 18:00:00", "M1", 2, "Max", "OUT"),
    ],
    "ingredients": [
        ("G1", "Beans", 1000, "grams", Decimal("20.00")),
        ("G2", "Milk", 1000, "ml", Decimal("1.00")),
        ("G3", "Sugar", 500, "grams", Decimal("1.50")),
    ],
    "inventory": [("V1", "G1", 2), ("V2", "G1", 2), ("V3", "G2", 5)],
    "recipes": [(1, "K1", "G1", 10), (2, "K1", "G2", 200)],
}


def make_order_line(
    order_id: str | None = "N1",
    at: str | None = "2024-02-12 09:00:00",
    item: str | None = "M1",
    quantity: int | None = 1,
    name: str | None = "Kim",
    service_type: str | None = "in",
) -> tuple:
    """Build an order line without a row id."""
    return (order_id, at, item, quantity, name, service_type)


def with_row_ids(records: list[tuple], start: int = 1) -> list[tuple]:
    """Prepend a sequential id to each row."""
    return [(row_id, *row) for row_id, row in enumerate(records, start)]


# Date ranges around year boundaries, a leap day, both DST transitions and the default cutoffs.
_DATES = [
    start_date + timedelta(offset)
    for start_date, num_days in [
        (date(2023, 1, 1), 2),
        (date(2023, 12, 29), 5),
        (date(2024, 2, 28), 3),
        (date(2024, 3, 9), 3),
        (date(2024, 9, 29), 4),
        (date(2024, 11, 2), 2),
        (date(2024, 11, 25), 12),
        (date(2024, 12, 29), 5),
    ]
    for offset in range(num_days)
]
_TIMES = [
    *(
        "00:00:00",
        "00:10:00",
        "01:30:00",
        "02:30:00",
        "04:59:59",
        "05:00:00",
        "07:00:00",
    ),
    *(
        "07:30:00",
        "08:00:01",
        "10:59:59",
        "11:00:00",
        "13:00:00",
        "13:00:01",
        "14:00:00",
    ),
    *("16:00:00", "17:30:00", "20:59:59", "23:50:00", "23:59:59"),
]
_EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        " ",
        "soon",
        "2023-02-29 08:00:00",
        "2024-1-05 08:00:00",
        "2024-01-05T08:00:00",
    ),
    *(
        "2024-01-05 08:00:00 ",
        "2024-01-05 08:00:00\n",
        "2024-01-05 08:00:00.5",
        "2024-01-05",
    ),
    *(
        "2024-01-05 24:00:00",
        "2024-01-05 08:00:0Z",
        "0000-01-05 08:00:00",
        "10/03/2024 02:30",
    ),
    *("31/04/2024 08:00", "5/01/2024 08:00", "٢٠٢٤-01-05 08:00:00"),
]
_EDGE_CASE_DATES = [
    None,
    "",
    "tbc",
    "2024-02-30",
    "2024-3-9",
    "09/03/2024",
    "31/02/2024",
    "2024-03",
]
_NAMES = [
    *(
        None,
        "",
        " ",
        "Zoë Marlow",
        "Zoë Marlow",
        "ZOE  MARLOW ",
        "Zoe Marlo",
        "Zoe Marlaw",
    ),
    *(
        "Oe Marlaw",
        "Ida Lee",
        "Ida Lea",
        "Ida Leed",
        'Al "Bo", Jr',
        "Жанна Орлова",
        "жанна орлова",
    ),
    *("Sprout 🌱", "Sprout ～", "back\\slash", "́"),
]
_MARKS = [
    "in",
    "in",
    "out",
    "out",
    "IN",
    "Out",
    " in",
    "",
    None,
    "terrace",
    'out\r\n"no lid", ok',
]
_SHIFT_TIMES = [
    *(("07:00:00", "13:00:00"), ("13:00:00", "17:30:00"), ("07:00:00", "13:00:00")),
    *(("08:00:00", "16:20:30"), ("22:00:00", "06:00:00"), ("23:30:00", "23:00:30")),
    *(("14:00:00", "14:00:00"), ("12:59:45", "13:00:15"), ("00:00:00", "04:00:00")),
    *(
        ("15:00:00", "23:59:59"),
        ("18:00:00", "00:00:00"),
        (None, "12:00:00"),
        ("09:00:00", None),
    ),
    *(("9:00:00", "12:00:00"), ("20:00:00", "24:00:00"), ("05:00:00", "19:00:00")),
]
_WEEKDAYS = [
    "Monday",
    "TUESDAY",
    "friday",
    "Saturday",
    "Sunday",
    " Monday",
    "Mon",
    None,
]
_EDGE_CASE_FIELDS = [
    *(
        "",
        " 1",
        "1 ",
        "+1",
        "-1",
        "0",
        "-0",
        "007",
        "1.",
        ".5",
        "1.5",
        "1.555",
        "-0.01",
        "999.99",
    ),
    *(
        "1000",
        "2147483648",
        "9223372036854775808",
        "1e3",
        "١",
        "x" * 51,
        "é" * 10,
        "🌱" * 11,
    ),
    *(
        "2024-02-30",
        "2024-02-29",
        "24:00:00",
        "06:00:00",
        'a"b',
        "a,b",
        "a\nb",
        "#",
        "\\N",
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small tables that satisfy only the declared schema constraints.

    The data is skewed: about a third of the rows share one order id, name, date, employee or key.
    """
    rng = Random(seed)
    choice = rng.choice

    def skewed_choice(hot_value: object, other_values: list) -> object:
        return hot_value if rng.random() < 1 / 3 else choice(other_values)

    def random_price(*choices: str | None) -> Decimal | None:
        chosen = choice(choices)
        return None if chosen is None else Decimal(chosen)

    item_ids = [*(f"I{n}" for n in range(12)), "i1", "I1 ", "🌱", "～", ""]
    skus = [f"K{n}" for n in range(10)]
    ing_ids = [f"G{n}" for n in range(9)]
    staff_ids = [f"S{n}" for n in range(14)]
    shift_ids = [f"H{n}" for n in range(len(_SHIFT_TIMES))]
    names = [*_NAMES, *(f"Customer {n}" for n in range(30))]

    def generate_order() -> list[tuple]:
        order_id = skewed_choice(
            "till-default", [None, "", *(f"N{n}" for n in range(400))]
        )
        name, lines = skewed_choice("Guest", names), []
        timestamp = f"{skewed_choice(date(2024, 3, 10), _DATES)} {choice(_TIMES)}"
        for _ in range(choice([1, 1, 2, 3, 6])):
            timestamp = choice([timestamp] * 8 + [f"{timestamp[:10]} {choice(_TIMES)}"])
            raw_timestamp = (
                choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.08 else timestamp
            )
            item_id = choice([*item_ids[:4] * 12, *item_ids[5:], None, "gone"])
            quantity = 2**31 - 1 if rng.random() < 0.003 else choice([1, 1, 1, 2])
            line = (order_id, raw_timestamp, item_id, quantity, name, choice(_MARKS))
            lines += [line] * choice([1] * 9 + [3])
        return lines

    def generate_assignment() -> tuple:
        staff_id = skewed_choice(
            "S0", [*staff_ids[:8] * 8, *staff_ids[8:13], None, "left"]
        )
        shift_id = choice([*shift_ids[:4] * 4, *shift_ids, None, "gone"])
        return ("R1", choice([*_DATES, None]), shift_id, staff_id)

    order_lines = [line for _ in range(330) for line in generate_order()]
    row_ids = rng.sample(range(-50, 5_000), len(order_lines))
    rota = [generate_assignment() for _ in range(500)]
    assignments = [*rota[:400], *rota[:30], *(generate_assignment() for _ in range(60))]
    tables = {
        "order_lines": [(row_id, *line) for row_id, line in zip(row_ids, order_lines)],
        "menu_items": [
            (
                item_id,
                choice(skus),
                choice(["Tea", "tea", "Bun", "Tea->Bun", "Açaí", ""]),
            )
            + (
                choice(["Hot", "Cold", "hot", "Ünique"]),
                "One",
                random_price("0", "2.50", "3.35", "999.99"),
            )
            for item_id in item_ids
        ],
        "recipes": with_row_ids(
            [
                (
                    choice([*skus[1:], "old"]),
                    choice([*ing_ids * 3, "old"]),
                    choice([1, 7]),
                )
                for _ in range(22)
            ]
        ),
        "ingredients": [
            (
                ing_id,
                "Stuff",
                choice([3, 7, 16, 1000] * 3 + [0, -5]),
                choice(["ml", "", None]),
            )
            + (random_price("0.01", "1.99", "20.00", "20.00", "-1.01", None),)
            for ing_id in ing_ids
        ],
        "inventory": [
            (f"V{n}", choice([*ing_ids[1:], "old"]), choice([0, 2, 5, 40]))
            for n in range(14)
        ],
        "staff": [
            (
                staff_id,
                choice(["Ana", "Éva", "ana", "", None]),
                choice(["Roy", "Oz", "Roy", None]),
                None,
            )
            + (random_price("9.99", "10.15", "0", "-3.33", None),)
            for staff_id in staff_ids
        ],
        "shifts": [
            (shift_id, choice(_WEEKDAYS), *times)
            for shift_id, times in zip(shift_ids, _SHIFT_TIMES)
        ],
        "rota": with_row_ids(rota),
        "assignments": with_row_ids(
            [
                (
                    rota_id,
                    choice(_EDGE_CASE_DATES) if rng.random() < 0.07 else str(day),
                    *rest,
                )
                for rota_id, day, *rest in assignments
            ]
        ),
    }

    def random_timestamp() -> datetime:
        day = choice([*_DATES[::3], date(2024, 3, 15), date(2024, 11, 15)])
        return datetime.fromisoformat(f"{day} {choice(['00:00:00', '13:00:00'])}")

    def generate_change_event() -> tuple:
        line = list(choice(order_lines))
        if rng.random() < 0.15:
            position, value = choice(
                [(3, None), (3, 0), (2, "x" * 11), (4, "é" * 51), (4, "🌱" * 50)]
            )
            line[position] = value
        operation = choice(["upsert"] * 6 + ["delete"] * 3 + ["UPSERT", None])
        return (
            random_timestamp(),
            operation,
            skewed_choice(row_ids[0], [*row_ids[:40], 2**62, 9_001, None]),
            *line,
        )

    def generate_import_record() -> tuple:
        target_table = choice(list(DECLARED_TABLES))
        fields = [
            "" if value is None else str(value)
            for value in choice(tables[target_table][:40])
        ]
        if rng.random() < 0.5:
            fields[rng.randrange(len(fields))] = choice(_EDGE_CASE_FIELDS)
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=choice([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL])
        ).writerow(fields)
        csv_line = buffer.getvalue().removesuffix("\r\n")
        malformed_lines = [
            csv_line + ",",
            csv_line.rpartition(",")[0] + ',"open',
            fields[0],
            "",
        ]
        return (
            choice([target_table] * 30 + ["Staff"]),
            "export.csv",
            choice([csv_line] * 30 + malformed_lines),
        )

    def simulate_redelivery(records: list[tuple]) -> list[tuple]:
        with_duplicates = [*records, *records[::9], *[records[3]] * 40]
        return rng.sample(with_duplicates, len(with_duplicates))

    price_history = [
        (
            choice([*item_ids[:6], "gone"]),
            random_timestamp(),
            random_price("0", "2.00", "2.50", "2.50", "4.10", None),
        )
        for _ in range(90)
    ]
    return tables | {
        "menu_prices": with_row_ids(price_history),
        "order_changes": simulate_redelivery(
            with_row_ids([generate_change_event() for _ in range(200)])
        ),
        "import_records": simulate_redelivery(
            with_row_ids([generate_import_record() for _ in range(1_500)])
        ),
    }


EDGE_CASE_TABLES = generate_edge_case_tables(seed=7)
