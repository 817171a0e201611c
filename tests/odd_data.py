"""Generators for a small dataset that is far dirtier than real data. All values, even corrupted text, are synthetic.

Values are sampled from short lists so that ties, boundary values and duplicate payloads are common. One placeholder
ID is a skewed key on a quarter of the rows. The dates span a month boundary and a DST transition in New York.
"""

import csv
import io
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import Sale, write_data_folder

PLACEHOLDER_ID = "00000000-0000-0000-0000-000000000000"
BLANKS = [None, "", " ", "\t", "\u00a0", "\u3000 "]

STORES = ["STR-007"] * 6 + ["STR-001", "STR-001", "STR-002", "STR-003", "STR-004"]
STORES += [" str-001\u2003", "STR-999", "", None]
PRODUCTS = ["PRD-1"] * 12 + ["PRD-2"] * 6 + ["PRD-3"]
PRODUCTS += ["prd-2", 'PRD-4, 12" \\', "\u200b", "ß\U0001f6d2", "\uffee", "", None]
QUANTITIES = ["1"] * 16 + [
    "2",
    "+2",
    " 002 ",
    "150",
    "0",
    "-3",
    "2.0",
    "1e2",
    "\uff12",
    "\t1",
    str(2**63),
    "",
    None,
]
PRICES = ["9.99"] * 16 + ["10", "12.", ".5", " 1.2e+02 ", "999.0", "49.95"]
PRICES += ["0.00", "-0.0", "-1.00", "N/A", "12,50", "1.5d"]
RARE_PRICES = [
    "NaN",
    "-nan",
    "Infinity",
    "+INF",
    "-inf",
    "1e999",
    "0x1p3",
    "NULL",
    "",
    None,
]
BATCHES = [
    "batch_9.csv",
    "batch_10.csv",
    "batch_99.csv",
    "batch_100.csv",
    "Batch [1]/x=%20",
    "é" * 150,
    "",
    None,
]

DAYS = [
    datetime(2024, 2, 28),
    datetime(2024, 2, 29),
    *(datetime(2024, 3, day) for day in (1, 6, 10, 11, 17, 18)),
]
TIMES_OF_DAY = [
    timedelta(seconds=seconds)
    for seconds in (0, 60, 120.000001, 5400, 9000, 43200.5, 86370)
]
DELAYS = [
    timedelta(seconds=seconds)
    for seconds in (0, 30, 1859.999999, 1860, 3600, 7200, 7259.999999)
] * 4 + [
    timedelta(seconds=seconds)
    for seconds in (-90, 7260, 86459.999999, 86460, 93600, 93600.000001, 259200)
]

HEADER = "transaction_id,store_id,product_id,quantity,unit_price,transaction_time,ingestion_time,source_batch"
MALFORMED_LINES = [
    HEADER,
    " ",
    "cut,off",
    "," * 30_000,
    "a,b,c,1,2,,,batch,",
    "a,b,c,1,2,2024-02-30 10:00:00,,batch",
    "a,b,c,1,2,2024-03-01T10:00:00,pending,batch",
    "a,b,c,1,2,,2024-03-01 24:00:00,batch",
    "a,b,c,1,2,,2024-03-01 10:00:60,batch",
    "a,b,c,1,2,,2024-03-01 10:00:00.1234567,batch",
    "a,b,c,1,2,, 2024-03-01 10:00:00,batch",
]


def generate_dirty_sales(count: int, seed: int) -> list[Sale]:
    rng = Random(seed)

    def maybe_inject(rare_value, default_value):
        return rare_value if rng.random() < 0.04 else default_value

    def generate_sale() -> Sale:
        sold_at = rng.choice(DAYS) + rng.choice(TIMES_OF_DAY)
        return Sale(
            maybe_inject(
                rng.choice(BLANKS),
                PLACEHOLDER_ID if rng.random() < 0.25 else f"t{rng.randrange(900)}",
            ),
            rng.choice(STORES),
            rng.choice(PRODUCTS),
            rng.choice(QUANTITIES),
            maybe_inject(rng.choice(RARE_PRICES), rng.choice(PRICES)),
            maybe_inject(
                rng.choice(
                    [None, datetime(1969, 12, 31, 23, 59, 59, 5), datetime(2031, 6, 1)]
                ),
                sold_at,
            ),
            maybe_inject(None, sold_at + rng.choice(DELAYS)),
            rng.choice(BATCHES),
        )

    sales = [generate_sale()]
    while len(sales) < count:
        sale = generate_sale()
        if rng.random() < 0.3:
            changed_fields = rng.sample(Sale._fields, rng.randrange(3))
            sale = rng.choice(sales)._replace(
                **{field: getattr(sale, field) for field in changed_fields}
            )
        sales.append(sale)
    return sales


def generate_clean_sales(count: int) -> list[Sale]:
    """Generate valid sales in three equal batches ingested an hour apart."""
    sales = []
    for i in range(count):
        batch = 3 * i // count + 1
        ingested_at = datetime(2024, 3, 10, batch, 5)
        sold_at = ingested_at - timedelta(minutes=1 + i % 90)
        store = f"STR-{i % 5}"
        sales.append(
            Sale(
                f"p{i}",
                store,
                "PRD-1",
                "2",
                "9.99",
                sold_at,
                ingested_at,
                f"batch_0{batch}.csv",
            )
        )
    return sales


def csv_line(sale: Sale, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(sale)
    return buffer.getvalue()


def generate_file_lines() -> list[tuple[str, int, str]]:
    def make_csv_lines(seed: int, quoting: int = csv.QUOTE_MINIMAL) -> list[str]:
        return [csv_line(sale, quoting) for sale in generate_dirty_sales(30, seed)]

    files = {
        "plain.csv": [
            HEADER,
            *make_csv_lines(11),
            "",
            ",,,,,,,",
            "#1,b,c,1,2,,,NULL",
            f'a,b,"{"," * 30_000}",1,2,,,b',
        ],
        "quoted 50% [a+b].csv": [HEADER.upper(), *make_csv_lines(12, csv.QUOTE_ALL)],
        "empty header.csv": ["", *make_csv_lines(13)],
        "_record as header.csv": make_csv_lines(14),
        "only header.csv": [HEADER],
        "malformed.csv": [HEADER, *make_csv_lines(15), *MALFORMED_LINES],
        "white space only é.csv": [HEADER, *make_csv_lines(16), "  "],
    }
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ][::-1]


def write_dirty_data_folder(folder: Path) -> str:
    line_break_sales = [
        Sale(f"break{i}", product=text)
        for i, text in enumerate(["a\nb", "a\r\nb", "a\rb", "\n"])
    ]
    max_quantity_sales = [
        Sale(f"huge{i}", "STR-HUGE", "PRD-HUGE", str(2**63 - 1), "1") for i in range(2)
    ]
    replayed_sales = [
        Sale(f"again{i}", batch=batch) for i in range(6) for batch in ("r1", "r1", "r2")
    ]
    nan_price_sales = [Sale("no amount", "STR-NAN", price="nan")]
    return write_data_folder(
        folder,
        bronze_transactions=generate_dirty_sales(700, seed=1)
        + max_quantity_sales
        + replayed_sales
        + nan_price_sales,
        incoming_transactions=generate_dirty_sales(200, seed=2)
        + generate_dirty_sales(20, seed=1)
        + line_break_sales
        + generate_clean_sales(9),
        pos_transactions=generate_clean_sales(900),
        batch_file_lines=generate_file_lines(),
        stores=[
            ("STR-001", "One", "Coast"),
            ("STR-002", "Two", None),
            ("STR-003", None, "Unknown"),
            ("STR-004", "Four", "Coast"),
            ("STR-005", "Never open", "Hills"),
            ("STR-007", "Web", "Online"),
        ],
        products=[
            ("PRD-1", "Kettle", "Kitchen", 9.99),
            ("PRD-2", None, None, None),
            ("PRD-3", "Towel", "Bed, Bath", float("nan")),
            ("PRD-5", "Never sold", "Toys", -1.0),
            ("SS\U0001f6d2", "Not the upper case of anything", "Toys", float("inf")),
        ],
    )
