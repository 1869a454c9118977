"""Small edge-case feeds with nulls, ties, duplicates, extreme values and key collisions.

All people, products and corrupted lines are synthetic test data.
"""

import random
from datetime import date, datetime

from starmill import schemas

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

CUSTOMER_IDS = [None, -7, 0, 2**40, *range(1, 22)]
CUSTOMER_NUMBERS = [f"KD0000000{n}" for n in range(9)]
CRM_CUSTOMER_NUMBERS = [
    *CUSTOMER_NUMBERS,
    None,
    "",
    "  ",
    "kd00000001",
    "KD00000002  ",
    " KD00000003",
]
FIRST_NAMES = ["Ana", "ana ", " ANA", "Ana", "Éva", "\tEva", "  ", None]
LAST_NAMES = [
    "Berg",
    "Borg",
    "Börge",
    "Bergen ",
    "Lind",
    " Lind",
    "L",
    "😀ind",
    "x" * 51,
    "",
    None,
]
CODES = ["M", "S", "F", " m", "f ", "s", "Male", "R ", "t", "\tM", "", None]
DATES = [None, date(2020, 2, 29), date(2024, 1, 1), date(2024, 1, 1), date(2025, 2, 1)]

PRODUCT_IDS = [None, None, 2**40, *range(1, 25)]
PRODUCT_KEYS = [
    *(f"SH-TN-P-{n}" for n in range(6)),
    *(
        "GA-ST-P-1",
        "GA_ST-P-1",
        "ga-st-p-2 ",
        "ZZ-ZZ-P-6",
        " SH-TN-P-7",
        "SH-TN",
        "SH",
        "",
        None,
    ),
]
START_TIMES = [
    None,
    datetime(2021, 3, 1),
    datetime(2023, 3, 1),
    datetime(2023, 3, 1, 9, 30),
    datetime(2023, 3, 2),
    datetime(2024, 3, 1),
]

ORDER_NUMBERS = [None, "", "so1", "SO1 ", *(f"SO{n}" for n in range(30))]
SALES_PRODUCT_NUMBERS = [
    *(f"P-{n}" for n in range(9)),
    "P-0",
    "P-1",
    "p-1",
    "P-2  ",
    " P-3",
    "",
    None,
]
INT_DATES = [
    *(
        20210301,
        20230228,
        20230301,
        20230302,
        20230615,
        20231231,
        20240229,
        20240301,
        20240615,
        20240701,
        20241231,
    ),
    *(
        20201231,
        20250101,
        20250102,
        20500101,
        20500102,
        19000101,
        15821010,
        10000101,
        99991231,
    ),
    *(20230229, 20241301, 20240100, 2024011, 202401011, 0, -20240101, None),
]
DELIVERY_TIMES = [datetime(2025, 1, day, 2) for day in (2, 3, 4, 9, 10, 11)]

_CSV_VALUES = {
    schemas.TEXT: [
        "",
        "",
        " ",
        '"quoted"',
        "a\\",
        "#x",
        "\0",
        "é" * 50,
        "é" * 51,
        "😀" * 50,
        "a ",
        "x,y",
    ],
    schemas.INT: [
        "",
        "+5",
        "-0",
        "007",
        str(INT_MIN),
        str(INT_MAX + 1),
        " 5",
        "5 ",
        "1.0",
        "1e3",
        "-",
        "٣",
        "5\x85",
    ],
    schemas.BIGINT: [
        "",
        "+5",
        str(2**63 - 1),
        str(2**63),
        "0" * 30 + "1",
        "5L",
        "0x1F",
    ],
    schemas.DATE: [
        "",
        "0001-01-01",
        "0000-01-01",
        "1582-10-10",
        "2023-02-29",
        "2023-2-3",
        "2023-02-03 00:00:00",
    ],
    schemas.TIMESTAMP: [
        "",
        "2023-03-26",
        "2023-03-26 02:30:00",
        "2023-03-26 24:00:00",
        "2023-03-26 23:59:60",
    ],
}
_CSV_EDGE_CASE_LINES = ["", "   ", "\t", ",", "only one field"]
_FILE_NAMES = [
    "plain.csv",
    "with space+plus%41.csv",
    "_hidden=1.txt",
    "sub/folder.csv.gz",
    "größe.csv",
    "",
]


def generate_edge_case_feeds(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every table, sampling from small value pools so that keys collide frequently."""
    rng = random.Random(seed)
    amounts = [None, 0, -25, 3, 25, 25, 25, 25, 50, 100]
    value_pools = {
        schemas.CUSTOMERS: [
            CUSTOMER_IDS,
            CRM_CUSTOMER_NUMBERS,
            FIRST_NAMES,
            LAST_NAMES,
            CODES,
            CODES,
            DATES,
        ],
        schemas.PRODUCTS: [
            *(PRODUCT_IDS, PRODUCT_KEYS, ["Tent 1", " Tent 2", "Stove ", "  ", None]),
            *([None, -5, 0, 10, 12, INT_MAX], CODES, START_TIMES, START_TIMES),
        ],
        schemas.SALES: [
            *(
                ORDER_NUMBERS,
                SALES_PRODUCT_NUMBERS,
                [*CUSTOMER_IDS, 30, 99],
                INT_DATES,
                INT_DATES,
                INT_DATES,
            ),
            *(
                [*amounts, INT_MIN],
                [None, 0, -1, 1, 2, 2, 3, 99999],
                [*amounts, INT_MIN, INT_MAX],
            ),
        ],
        schemas.LOCATIONS: [
            [
                *CRM_CUSTOMER_NUMBERS,
                *(f"KD-{number[2:]}" for number in CUSTOMER_NUMBERS),
                "-",
                "KD-9",
            ],
            [
                "US",
                "usa\r",
                " de ",
                "Ger\rmany",
                "France",
                "CANADA",
                "UK",
                "\tCanada",
                "",
                None,
            ],
        ],
        schemas.DEMOGRAPHICS: [
            [
                *CRM_CUSTOMER_NUMBERS,
                *(f"QZX{number}" for number in CUSTOMER_NUMBERS),
                " QZXKD00000004 ",
                "QZXKD00000099",
            ],
            [
                None,
                date(1900, 1, 1),
                date(1924, 1, 1),
                *[date(1980, 2, 29)] * 4,
                date(2025, 1, 1),
                date(2025, 1, 2),
            ],
            ["F", "female\r", " M\r", "MALE", "\r", "x", None],
        ],
        schemas.CATEGORIES: [
            ["SH_TN", "SH_TN", "sh_tn ", "GA_ST", "GA_ST", " GA_ST", "NO_NE", "", None],
            ["Shelter", "Galley", " Galley", None],
            ["Tents", " Stoves", "Pegs ", None],
            ["Yes\r", "No", " Yes\r", "\r", None],
        ],
    }

    def sample_rows(column_pools: list[list], count: int) -> list[tuple]:
        rows = [tuple(map(rng.choice, column_pools)) for _ in range(count)]
        return rows + rng.choices(rows, k=count // 4)

    row_counts = dict(zip(schemas.RAW_SCHEMAS, (60, 50, 300, 16, 16, 7), strict=True))
    feeds = {
        feed: sample_rows(value_pools[feed], count)
        for feed, count in row_counts.items()
    }

    new_keys = {
        schemas.CUSTOMERS: [[-9, 30, 31, 32], []],
        schemas.PRODUCTS: [[40, 41, 42], ["SH-TN-P-8", "GA-ST-P-8"]],
        schemas.SALES: [["SO90", "SO91"], []],
    }
    for feed, table in schemas.DELIVERY_TABLES.items():
        id_pool, key_pool, *other_pools = value_pools[feed]
        extra_ids, extra_keys = new_keys[feed]
        feeds[table] = sample_rows(
            [
                id_pool[::2] + extra_ids,
                key_pool + extra_keys,
                *other_pools,
                DELIVERY_TIMES,
            ],
            50,
        )

    feeds[schemas.EXPORT_TABLE] = [
        ("another_feed", "plain.csv", 1, "a"),
        ("another_feed", "plain.csv", 2, "b,c"),
    ]
    for feed, schema in schemas.RAW_SCHEMAS.items():
        for file_index, file_name in enumerate(_FILE_NAMES):
            lines = [
                _format_csv_line(row)
                for row in sample_rows(value_pools[feed], row_counts[feed] // 7)
            ]
            lines += [
                _corrupt_line(rng, rng.choice(lines), schema) for _ in range(3)
            ] + rng.sample(_CSV_EDGE_CASE_LINES, 2)
            rng.shuffle(lines)
            header = [",".join(schema.names), "", lines[0]][file_index % 3]
            numbered_lines = enumerate([header, *lines], start=file_index)
            feeds[schemas.EXPORT_TABLE] += [
                (feed, file_name, 2 * number, line) for number, line in numbered_lines
            ]
        feeds[schemas.EXPORT_TABLE].append(
            (feed, "header_only.csv", 1, ",".join(schema.names))
        )
    rng.shuffle(feeds[schemas.EXPORT_TABLE])
    return feeds


def _format_csv_line(row: tuple) -> str:
    return ",".join(
        "" if value is None else str(value).replace("\r", "") for value in row
    )


def _corrupt_line(rng: random.Random, line: str, schema) -> str:
    fields = line.split(",")
    field_index = rng.randrange(len(fields))
    fields[field_index] = rng.choice(_CSV_VALUES[schema[field_index].dataType])
    return ",".join(fields)
