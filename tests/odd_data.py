"""A small synthetic marketplace dataset that covers edge cases.

The data is skewed: a single order, seller, product, buyer and duplicate row each account for about
a third of their table. It includes nulls in nullable columns, ties, empty and whitespace-padded
IDs, text that needs quoting, and timestamps inside a daylight saving gap.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cartwheel.sources import schemas

EXTRACT_SCHEMAS = {
    **{f"raw_{name}": schema for name, schema in schemas.SOURCES.items()},
    "order_updates": schemas.ORDER_UPDATES,
    "landing_files": schemas.LANDING_FILES,
    "category_translations": schemas.CATEGORY_TRANSLATIONS,
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "windows\r\nlines",
    "lone\rreturn",
    "\nleading break",
    "tab\there",
    "#hash",
    "null",
    "no\u00a0break",
    "\uff5e",
    "\U0001f4e6",
]
CITIES = ["são brás", "São Brás", "sao  bras ", "sa\u0303o bra\u0301s", "\tSAO BRAS"]
CITIES += ["vila", "Vila"]
STATES = ["QR", "QR", "XE", "ZN", "qr", ""]
CATEGORIES = [
    "velas",
    "velas",
    "redes",
    "piões",
    "VELAS",
    "velas ",
    "uncategorized",
    "cestos",
]
STATUSES = (
    ["delivered"] * 8
    + ["shipped"] * 2
    + ["canceled", "approved", "Delivered", "shipped "]
)
UNPARSEABLE_DATES = [
    "",
    "sem data",
    "2023-02-30 10:00:00",
    "0000-00-00 00:00:00",
    "05/03/2023 10:00",
]
WORDS = "ótimo ÓTIMO o\u0301timo otimo péssimo não veio de quebrado a1b2".split()

# Deliberately malformed CSV files.
_ITEM_HEADER = ",".join(schemas.ORDER_ITEMS.names)
_REVIEW_HEADER = ",".join(schemas.REVIEWS.names)
_ITEM_ROW = "o1,1,p1,s1,2024-03-10 02:30:00,10.50,-1.5"
LANDING_FILES = [
    ("order_items", f"{_ITEM_HEADER}\n{_ITEM_ROW}\n{_ITEM_ROW}\n"),
    ("order_items", f"{_ITEM_HEADER}\n{_ITEM_ROW}\n{_ITEM_ROW}\n"),
    (
        "order_items",
        f"\ufeff\r\n\n{_ITEM_HEADER}\r\n\r\n{_ITEM_ROW}\r\n,,,,,,\r\n{_ITEM_ROW}",
    ),
    (
        "order_items",
        f'{_ITEM_HEADER}\n{_ITEM_ROW},more\no1,1\n \n""\n"o2","","","","","",""\n',
    ),
    (
        "order_items",
        'price,order_item_id\n"1,50",1\n1.505,1\n 1,1\n1.,1\n1,-1\n1,um\n"1\n",1\n1,\u0663\n',
    ),
    (
        "order_items",
        "price,order_item_id\n9999999999.99,999999999\n12345678901,1\n1,1234567890\n",
    ),
    (
        "order_items",
        "shipping_limit_date\n2024-02-30 00:00:00\n2024-02-29 24:00:00\n2024-02-29\n",
    ),
    ("order_items", '\ufeff"price",extra,price\n1,007,x\n'),
    ("order_items", f'{_ITEM_HEADER}\n{_ITEM_ROW}\n"cut off'),
    ("order_items", f'{_ITEM_HEADER}\no"1",1,,,,,\n'),
    ("order_items", f'{_ITEM_HEADER}\n"o1"x,1,,,,,\n'),
    ("order_items", _ITEM_HEADER),
    ("order_items", ""),
    ("order_items", "\ufeff\n\r\n"),
    (
        "reviews",
        f'{_REVIEW_HEADER}\nr1,o1,5,"""","a,b\r\n\n""c"" \\",2024-03-01 00:00:00,soon\n',
    ),
    (
        "reviews",
        f"{_REVIEW_HEADER}\nr2,o1,-3, x ,lone\rreturn,2024-03-01T00:00:00,\nr3,o1, 5,,,,\n",
    ),
    (
        "reviews",
        f'{_REVIEW_HEADER}\nr4,o2,1,,"' + 'long, ""text""\n' * 5_000 + '",,\nr5,o2\n',
    ),
    ("reviews", ",".join(reversed(schemas.REVIEWS.names)) + "\n,,text,,4,o3,r6\n"),
    ("reviews", f'{_REVIEW_HEADER}\nr7,o1,5,,"never closed\n'),
    ("customers", "customer_zip_code_prefix,,ratio,blank\n01001,-01,1,\n0,9,-2.50,\n"),
    ("payments", ""),
    ("returns", 'reason,"when"\nbroken,2024-03-01 10:00:00\ntoo,many,fields\n'),
]


class _RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def hot(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def money(self):
        amounts = (1000, 1000, 1001, 3000, 9999, 1, 0, -250)
        return self.pick([Decimal(cents) / 100 for cents in amounts])

    def moment(self, *start_dates: str) -> datetime:
        days = self.choice([0, 0, 1, 2, 7, 14, 30])
        minutes = self.choice([0, 0, 30, 31, 60, 150])
        return datetime.fromisoformat(self.choice(start_dates)) + timedelta(
            days=days, minutes=minutes
        )

    def spelled(self, timestamp: datetime):
        standard = timestamp.isoformat(" ")
        variants = [
            timestamp.isoformat(),
            f" {standard} ",
            standard[:10],
            self.choice(UNPARSEABLE_DATES),
        ]
        return self.pick([standard] * 12 + variants)

    def order(self, order_id, customers, statuses, *start_dates: str) -> tuple:
        purchased_at = self.moment(*start_dates)
        event_times = (
            purchased_at + timedelta(hours=self.choice([-30, 0, 5, 48, 170, 400]))
            for _ in range(4)
        )
        dates = map(self.spelled, (purchased_at, *event_times))
        return order_id, self.maybe(self.hot(customers)), self.pick(statuses), *dates

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.sample(rows, len(rows) // 10) + rows[-1:] * (len(rows) // 2)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every extract, keyed by table name."""
    rng = _RandomDataGenerator(seed)

    def make_ids(prefix: str, count: int) -> list[str]:
        return [f"{prefix}{n}" for n in range(count)] + [
            "",
            f" {prefix}1",
            "\uff5e",
            "\U0001f4e6",
        ]

    orders = make_ids("o", 240)
    customers = make_ids("c", 90)
    buyers = make_ids("b", 30)
    products = make_ids("p", 30)
    sellers = make_ids("s", 8)
    start_dates = (
        "2021-12-30",
        "2022-03-13",
        "2022-11-06",
        "2023-03-12",
        "2023-07-01",
        "2023-12-02",
    )

    def make_location():
        return (
            rng.pick(["01001", "1001"]),
            rng.pick(CITIES + EDGE_CASE_TEXTS),
            rng.pick(STATES),
        )

    def make_order_update(index: int) -> tuple:
        statuses = [
            "approved",
            "approved",
            "delivered",
            "delivered",
            *STATUSES[7:],
            "unavailable",
        ]
        order = rng.order(
            rng.hot(orders[:40] + orders[-60:]), customers, statuses, "2024-01-01"
        )
        changed_at = rng.moment("2023-12-30", "2024-01-08", "2024-02-05", "2024-03-10")
        delay = timedelta(hours=rng.choice([-1, 0, 1, 24, 48, 400]))
        delay += timedelta(microseconds=rng.choice([0, 1]))
        return index, *order, changed_at, changed_at + delay

    def make_order_item() -> tuple:
        shipping_limit = rng.maybe(
            rng.moment(*start_dates).replace(microsecond=rng.choice([0, 999_999]))
        )
        product_and_seller = rng.maybe(rng.hot(products)), rng.maybe(rng.hot(sellers))
        return (
            rng.hot(orders),
            rng.pick([1, 2, 10]),
            *product_and_seller,
            shipping_limit,
            rng.money(),
            rng.money(),
        )

    def make_payment() -> tuple:
        payment_type = rng.pick(
            ["credit_card", "credit_card", "voucher", "bank_slip", "VOUCHER", ""]
        )
        return (
            rng.hot(orders),
            rng.pick([1, 2]),
            payment_type,
            rng.pick([0, 1, 6]),
            rng.money(),
        )

    def make_review(index: int) -> tuple:
        message = rng.choice(EDGE_CASE_TEXTS).join(
            rng.choices(WORDS, k=rng.randrange(4))
        )
        created_at = rng.moment("2023-03-12", "2023-11-30", "2024-01-08", "2024-03-10")
        texts = rng.pick(EDGE_CASE_TEXTS), rng.maybe(message)
        score = rng.pick([1, 2, 3, 4, 5, 5, 0, 10])
        order_id = rng.maybe(rng.hot(orders))
        return (
            f"r{index // 2}",
            order_id,
            score,
            *texts,
            rng.maybe(created_at),
            rng.maybe(created_at),
        )

    raw_orders = [
        rng.order(o, customers, STATUSES, *start_dates)
        for o in orders[1:200] + orders[-4:]
    ]
    for _ in range(40):
        raw_orders.append(
            rng.order(rng.pick(orders[1:60]), customers, STATUSES, *start_dates)
        )
    raw_orders.append(
        (orders[0], customers[1], "delivered", *["2023-03-12 02:30:00"] * 5)
    )
    measurements = [0, 1, 7, 30, 200, 5_000]
    return {
        "raw_orders": rng.with_copies(raw_orders),
        "raw_order_items": rng.with_copies([make_order_item() for _ in range(800)]),
        "raw_customers": [
            (c, rng.hot(buyers), *make_location()) for c in customers if c != "c7"
        ],
        "raw_products": [
            (p, rng.pick(CATEGORIES), *(rng.pick(measurements) for _ in range(7)))
            for p in products
            if p != "p7"
        ],
        "raw_sellers": [(s, *make_location()) for s in sellers if s != "s7"],
        "raw_payments": rng.with_copies([make_payment() for _ in range(400)]),
        "raw_reviews": rng.with_copies([make_review(index) for index in range(360)]),
        "order_updates": rng.with_copies(
            [make_order_update(index) for index in range(400)]
        ),
        "landing_files": [
            (f"file{99 - index}.csv", source, rng.moment("2024-04-01"), text)
            for index, (source, text) in enumerate(LANDING_FILES)
        ],
        "category_translations": [
            ("velas", "candles"),
            ("redes", "candles"),
            ("piões", None),
            ("VELAS", "cestos"),
            ("unsold", "never"),
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every extract to ``output_dir`` as Parquet; those not in ``tables`` are empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in EXTRACT_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
