"""Small test tables sampled from the edge-case values most likely to break a query.

The data satisfies only the source contracts: required keys and timestamps are non-null, and rows
that share a unique key are exact duplicates. The larger tables are skewed: one hot key and one
group of duplicates each account for about a third of the rows. All names, contact details and
malformed strings are synthetic.
"""

import random
from datetime import date, datetime, timedelta

from ordermill.sources import schemas
from ordermill.sources.schemas import Source
from tests.support import rows
from tests.support.rows import CSV_HEADER, amount

CUSTOMER_KEYS = [-5, 0, 2**40, *range(1, 40)]
ORDER_KEYS = [-1, 0, 2**62, *range(1, 150)]
TEXTS = [None, "", " ", "größe 13×18", "two\nlines", "x" * 3000]
STATUSES = ["O", "O", "F", "F", "P", "o", "O ", "", None]
MAX_PRICE = "9999999999.99"
PRICES = [
    None,
    0,
    "-20.50",
    "0.01",
    100,
    100,
    "49999.99",
    50_000,
    100_000,
    500_000,
    MAX_PRICE,
]
PRIORITIES = ["1-URGENT", "5-LOW", "", None]
DAYS = [
    None,
    date(1969, 12, 31),
    date(2023, 3, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2024, 6, 30),
    date(2024, 7, 1),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 2, 1),
    date(2025, 5, 31),
    date(2025, 6, 1),
    date(2025, 6, 30),
    date(2025, 7, 1),
    date(2031, 1, 5),
]
LOAD_TIMES = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 5, 31, 23, 59, 59, 999_999),
    datetime(2025, 6, 1),
    datetime(2025, 6, 16),
    datetime(2025, 6, 24, 6),
]
PAYLOADS = [
    None,
    "",
    "[]",
    "{}",
    "null",
    '"text"',
    '{"channel": "web"',
    '{"channel": "web"} trailing',
    '{"channel": "a", "channel": "b"}',
    '{"channel": "web", "photos": 12}',
    ' {"channel": "caf\\u00e9", "photos": -9223372036854775808}\n',
    '{"channel": 7, "photos": "7"}',
    '{"Channel": "web", "photos": 4.0}',
    '{"channel": null, "photos": 9223372036854775808}',
    '{"inner": {"channel": "app"}, "photos": 1e2}',
]
CONTACT_CHANGES = [
    *PAYLOADS[:6],
    '{"c_name": "Cut',
    '{"c_name": "A", "c_name": "B"}',
    '{"c_name": "Atelier \\"Nord\\"", "c_email": "desk@example.invalid"}',
    '{"c_name": "", "c_phone": null, "meta": {"c_address": "not this one"}}',
    '{"c_phone": "+000 555 0100", "c_mktsegment": 7, "C_NAME": "not this one"}',
    '{"c_address": "null", "c_mktsegment": "HOUSEHOLD", "c_email": null}',
]
HEADERS = [
    *[CSV_HEADER, f"{CSV_HEADER},o_comment"] * 3,
    'o_comment,"o_orderdate",o_totalprice,o_orderstatus,o_custkey,o_orderkey',
    f"{CSV_HEADER},o_custkey",
    CSV_HEADER.replace("o_orderkey", "order_no").replace(",o_totalprice", ""),
    CSV_HEADER.upper(),
]
VALID_FIELDS = {
    "o_orderkey": [
        "1",
        "1",
        "007",
        "7",
        '"12"',
        "30",
        "500",
        "501",
        "999999999999999999",
    ],
    "o_custkey": ["1", "2", "3", "77"],
    "o_orderstatus": ["O", "F", '"P"'],
    "o_totalprice": ["100000.00", "-0.01", "0.00", MAX_PRICE],
    "o_orderdate": ["2024-02-29", "2025-06-30", "1500-01-01"],
    "o_comment": ["", "plain", '"a, b"', '"say ""hi"""', '6" print'],
}
INVALID_FIELDS = [
    "",
    " 1",
    "1.5",
    "1,2",
    "٣",
    "1" * 19,
    "2025-02-29",
    "2025-1-1",
    "o",
    '"open',
    '"a"b',
]

# The second source system uses floating-point amounts, timestamps for dates, and fewer columns.
SECOND_SOURCE_SCHEMAS = {
    "orders": """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
        l_quantity double, l_extendedprice double, l_discount double, l_tax double,
        l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz""",
    "customer": """c_custkey bigint, c_name string, c_nationkey int, c_acctbal double,
        c_mktsegment string""",
    "part": "p_partkey bigint, p_retailprice double",
    "supplier": "S_SUPPKEY int, s_rating int",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}
DOUBLES = [
    None,
    float("nan"),
    float("inf"),
    1e10,
    9999999999.994,
    1.005,
    2.675,
    -0.125,
    -0.0,
    0.1,
]


def make_edge_case_tables(seed: int = 0) -> dict[Source, list[dict]]:
    gen = _RowGenerator(seed)
    regions = [
        rows.region(0),
        rows.region(1, "SOUTH"),
        rows.region(2, None),
        rows.region(-3),
    ]
    nation_specs = [
        (0, "NORLAND"),
        (0, "VESTA"),
        (1, "VESTA"),
        (2, None),
        (None, "ISLE"),
        (9, "FAR"),
    ]
    nations = [
        rows.nation(key, *spec)
        for key, spec in enumerate([*nation_specs, (-3, "NORLAND")])
    ]
    return {
        schemas.REGIONS: regions,
        schemas.NATIONS: nations,
        schemas.CUSTOMERS: [gen.customer(key) for key in CUSTOMER_KEYS],
        schemas.PARTS: [gen.product(key) for key in range(1, 9)],
        schemas.SUPPLIERS: [gen.supplier(key) for key in range(1, 12)],
        schemas.ORDERS: gen.with_copies([gen.order(key) for key in ORDER_KEYS]),
        schemas.LINEITEMS: gen.with_copies([gen.line() for _ in range(400)]),
        schemas.ORDER_EXTRACTS: gen.with_copies(gen.extracts()),
        schemas.ORDER_CHANGES: gen.with_copies([gen.change(i) for i in range(150)]),
        schemas.ORDER_EVENTS: gen.with_copies([gen.event(i) for i in range(400)]),
        schemas.ORDER_UPLOADS: [gen.upload(i) for i in range(40)],
        schemas.CUSTOMER_PULLS: gen.with_copies([gen.pull(i) for i in range(150)]),
        **gen.second_system(nations, regions),
    }


class _RowGenerator(random.Random):
    def key(self, keys: list, *orphan_keys: int | None) -> int | None:
        """Return hot key 1 a third of the time, else sample ``keys`` or, rarely, ``orphan_keys``."""
        if self.random() < 1 / 3:
            return 1
        return self.choice(
            orphan_keys if orphan_keys and self.random() < 0.15 else keys
        )

    def customer_key(self) -> int | None:
        return self.key(CUSTOMER_KEYS[:-4], None, 900, 901)

    def load_time(self) -> datetime:
        return self.choices(LOAD_TIMES, weights=[40, 40, 2, 1, 1])[0]

    def moment(self, days: int) -> datetime:
        """Sample a timestamp from a coarse grid so many gaps fall on or just past a threshold."""
        return datetime(2025, 6, 1, 6) + timedelta(
            days=self.randrange(0, days, 5),
            minutes=self.choice([0, 0, 30, 60, 75, 120, 1080]),
            microseconds=self.choice([0, 0, 0, 1]),
        )

    def state(self) -> dict:
        return {
            "status": self.choice(STATUSES),
            "price": self.choice(PRICES),
            "day": self.choice(DAYS),
            "priority": self.choice(PRIORITIES),
        }

    def with_copies(self, table: list[dict]) -> list[dict]:
        all_rows = (
            table
            + self.sample(table, len(table) // 10)
            + [table[7]] * (len(table) // 2)
        )
        self.shuffle(all_rows)
        return all_rows

    def customer(self, key: int) -> dict:
        phone_suffix = self.randrange(25)
        street_number = self.randrange(12)
        phones = [
            None,
            "n/a",
            "123456",
            f"+000-555-{phone_suffix:04}",
            f"000 555 {phone_suffix:04}",
        ]
        addresses = [
            None,
            " ",
            f"{street_number} Öl Row",
            f" {street_number} Öl ROW ",
            f"{street_number} öl row",
        ]
        return rows.customer(
            key,
            c_name=self.choice([*TEXTS, "Studio", "studio"]),
            c_address=self.choice(addresses),
            c_nationkey=self.choice([None, 99, *range(7)]),
            c_phone=self.choice(phones),
            c_acctbal=amount(self.choice(PRICES)),
            c_mktsegment=self.choice(
                ["BUILDING", "BUILDING", "building", " BUILDING", None]
            ),
            c_comment=self.choice(TEXTS),
            loaded_at=self.choice([self.load_time(), self.moment(10)]),
        )

    def product(self, key: int) -> dict:
        price = self.choice([None, "0.01", 10, "33.33"])
        brand = self.choice(["A", "a", None])
        return rows.product(
            key, price, p_brand=brand, p_type=self.choice(["PRINT", None])
        )

    def supplier(self, key: int) -> dict:
        nation_key = self.choice([None, 0, 0, 1, 2, 3])
        return rows.supplier(
            key, s_nationkey=nation_key, loaded_at=datetime(2025, 6, 24, 6)
        )

    def order(self, key: int) -> dict:
        order_row = rows.order(
            key, self.customer_key(), self.load_time(), **self.state()
        )
        return {**order_row, "o_comment": self.choice(TEXTS)}

    def line(self) -> dict:
        return rows.line(
            self.key(ORDER_KEYS, 700, 701),
            gross=self.choice([None, 0, "0.05", "-0.05", "10.01", 100, MAX_PRICE]),
            discount=self.choice([None, 0, 0, "0.10", "0.50", 1, "1.01", "-0.01"]),
            tax=self.choice([None, 0, 0, "0.19"]),
            l_partkey=self.key(list(range(1, 9)), None, 99),
            l_suppkey=self.key(list(range(1, 12)), None, 99),
            l_linenumber=self.choice([None, 1, 2, 3]),
            l_quantity=amount(self.choice([None, 0, 1, 2, 3, -2, "0.07"])),
            l_returnflag=self.choice(["R", "R", "A", "N", "r", "", None]),
            l_shipdate=self.choice(DAYS),
            l_commitdate=self.choice(DAYS),
            l_receiptdate=self.choice(DAYS),
            l_shipmode=self.choice(["AIR", "air", None]),
            l_comment=self.choice(TEXTS),
            loaded_at=self.load_time(),
        )

    def extracts(self) -> list[dict]:
        run_times = [rows.run(day) for day in (1, 2, 3, 6, 14, 15, 16, 17, 18, 29, 30)]
        run_times = sorted([*run_times, rows.run(29, hour=18)])
        extract_rows = []
        for key in ORDER_KEYS[:25]:
            state = self.state()
            for run_at in run_times[self.randrange(8) :]:
                changed_field = self.choice(list(state))
                state = {**state, changed_field: self.state()[changed_field]}
                if self.random() < (0.2 if run_at.day == 16 else 0.85):
                    extract_rows.append(
                        rows.extract(key, run_at, self.customer_key(), **state)
                    )
        return extract_rows

    def change(self, change_id: int) -> dict:
        state = self.state() | {
            "status": self.choice(["O", None]),
            "price": self.choice([1, None]),
        }
        op = self.choice("ccuuuuuddUx")
        return rows.change(
            change_id, self.key(ORDER_KEYS[:30]), self.moment(40), op
        ) | {
            "o_custkey": self.customer_key(),
            "new_row": rows.state(**state) if self.random() < 0.85 else None,
            "received_at": self.moment(40),
        }

    def event(self, event_id: int) -> dict:
        event_types = ["order_placed", "photo_uploaded"] * 3 + [
            "order_shipped",
            "order_cancelled",
        ]
        event_time = (
            self.moment(30) if self.random() < 0.97 else datetime(1969, 12, 31, 23, 45)
        )
        delay = timedelta(
            hours=self.choice([-2, 0, 24, 24, 90]), seconds=self.choice([0, 0, 1])
        )
        return rows.event(
            event_id,
            self.choice([*event_types, "ORDER_PLACED", None]),
            event_time if self.random() < 0.9 else None,
            order_id=self.key(ORDER_KEYS[:60], None),
            customer_id=self.customer_key(),
            amount=amount(self.choice(PRICES)),
            payload=self.choice(PAYLOADS),
            received_at=event_time + delay,
        )

    def upload(self, upload_id: int) -> dict:
        header = self.choice(HEADERS)
        records = [self.record(header) for _ in range(self.randrange(8))]
        lines = [
            *self.choice([[], [""]]),
            header,
            *records,
            *self.choice([[], [""], ["", " "]]),
        ]
        content = self.choice(["\n", "\r\n"]).join(lines)
        empty_content_by_id = {0: None, 1: "", 2: "\r\n\n"}
        return rows.upload(
            upload_id, empty_content_by_id.get(upload_id, content), self.moment(5)
        )

    def record(self, header: str) -> str:
        choices = [
            VALID_FIELDS.get(name.strip('"'), ["x"]) for name in header.split(",")
        ]
        fields = [
            self.choice(values if self.random() < 0.9 else INVALID_FIELDS)
            for values in choices
        ]
        return ",".join(fields)

    def pull(self, pull_id: int) -> dict:
        return rows.pull(
            pull_id, self.customer_key(), self.choice(CONTACT_CHANGES), self.moment(10)
        )

    def second_system(
        self, nations: list[dict], regions: list[dict]
    ) -> dict[Source, list[dict]]:
        tables = {
            "orders": [
                {
                    "o_orderkey": key,
                    "o_custkey": self.customer_key(),
                    "o_totalprice": self.choice(DOUBLES),
                    "o_orderdate": self.choice(
                        [None, datetime(2025, 5, 31, 23), self.moment(60)]
                    ),
                }
                for key in range(60)
            ],
            "lineitem": [
                {
                    "l_orderkey": self.key(list(range(70))),
                    "l_extendedprice": self.choice(DOUBLES),
                    "l_discount": self.choice([None, -0.0, 0.045, 0.1]),
                    "l_returnflag": self.choice(["R", "r", None]),
                }
                for _ in range(120)
            ],
            "customer": [
                {"c_custkey": key, "c_nationkey": self.choice([None, 0, 2, 4])}
                for key in range(30)
            ],
            "nation": nations,
            "region": regions,
        }
        return {
            Source(name, name, schema_ddl): tables.get(name, [])
            for name, schema_ddl in SECOND_SOURCE_SCHEMAS.items()
        }
