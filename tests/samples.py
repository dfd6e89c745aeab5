"""Sample feeds for tests. All names, prices and intentionally corrupt values are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_TEXT = pa.string()
_TIME = pa.timestamp("us")
_PRICE = pa.float64()
_PRODUCT = {
    "product_id": _TEXT,
    "product_name": _TEXT,
    "category": _TEXT,
    "brand": _TEXT,
    "current_price": _PRICE,
    "created_at": _TIME,
}
_CUSTOMER = {
    "customer_id": _TEXT,
    "customer_name": _TEXT,
    "state": _TEXT,
    "country": _TEXT,
    "registered_at": _TIME,
}
_SALE = {
    "sale_id": _TEXT,
    "sold_at": _TIME,
    "customer_id": _TEXT,
    "product_id": _TEXT,
    "channel": _TEXT,
    "quantity": pa.int64(),
    "unit_price": _PRICE,
}
_QUOTE = {
    "product_id": _TEXT,
    "competitor": _TEXT,
    "competitor_price": _PRICE,
    "collected_at": _TEXT,
}
_CATALOG = {
    "table_schema": _TEXT,
    "table_name": _TEXT,
    "column_name": _TEXT,
    "comment": _TEXT,
}
_ARRIVAL = {"arrived_at": _TIME}
_COLUMNS = {
    "raw_products": _PRODUCT,
    "raw_customers": _CUSTOMER,
    "raw_sales": _SALE,
    "raw_quotes": _QUOTE,
    "product_updates": _PRODUCT | _ARRIVAL,
    "customer_updates": _CUSTOMER | _ARRIVAL,
    "sale_updates": _SALE | _ARRIVAL,
    "quote_updates": _QUOTE | _ARRIVAL,
    "column_catalog": _CATALOG,
}

# Force salting, disable broadcast joins and keep many partitions, even for small inputs.
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

at = datetime.fromisoformat


def product(product_id="P1", **changes) -> dict:
    """Build a valid raw product row with optional column overrides."""
    values = (product_id, "Mesa", "Casa", "Alfa", 100.0, at("2024-01-01"))
    return dict(zip(_PRODUCT, values, strict=True)) | changes


def customer(customer_id="C1", **changes) -> dict:
    """Build a valid raw customer row with optional column overrides."""
    values = (customer_id, "Ana Lima", "SP", "Brasil", at("2024-01-01"))
    return dict(zip(_CUSTOMER, values, strict=True)) | changes


def sale(sale_id="S1", **changes) -> dict:
    """Build a valid raw sale row with optional column overrides."""
    values = (sale_id, at("2025-06-02 10:00"), "C1", "P1", "ecommerce", 1, 100.0)
    return dict(zip(_SALE, values, strict=True)) | changes


def quote(product_id="P1", **changes) -> dict:
    """Build a valid raw quote row with optional column overrides."""
    values = (product_id, "Loja A", 100.0, "2025-06-02 08:00:00")
    return dict(zip(_QUOTE, values, strict=True)) | changes


def arrow_table(feed_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given feed's schema."""
    return pa.Table.from_pylist(rows, pa.schema(_COLUMNS[feed_name]))


def make_feed_df(spark: SparkSession, feed_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the schema Spark would read from the given feed file."""
    spark_types = {
        _TEXT: "string",
        _TIME: "timestamp_ntz",
        _PRICE: "double",
        pa.int64(): "bigint",
    }
    schema = ", ".join(
        f"{column} {spark_types[dtype]}"
        for column, dtype in _COLUMNS[feed_name].items()
    )
    return spark.createDataFrame(arrow_table(feed_name, rows), schema)


def write_feeds(folder: Path, **rows_by_feed: list[dict]) -> str:
    """Write one Parquet file per feed and return the folder path. Omitted feeds are empty."""
    folder.mkdir(exist_ok=True)
    for name in _COLUMNS:
        pq.write_table(
            arrow_table(name, rows_by_feed.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def valid_feed_rows() -> dict[str, list[dict]]:
    """Return a minimal export that passes all data quality rules and checks."""
    return {
        "raw_products": [
            product("P1"),
            product("P2", category="Jardim", current_price=23000.0),
        ],
        "raw_customers": [customer("C1"), customer("C2", state="ba"), customer("C3")],
        "raw_sales": [
            sale("S1", sold_at=at("2025-04-07 09:00")),
            sale("S2", sold_at=at("2025-05-05 10:00"), quantity=2),
            sale(
                "S3",
                customer_id="C2",
                product_id="P2",
                channel="loja_fisica",
                unit_price=23000,
            ),
        ],
        "raw_quotes": [
            quote("P1", competitor_price=90.0),
            quote("P2", competitor_price=24000.0),
        ],
    }


def edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate low-cardinality feeds with duplicate keys, ties and edge cases in every column."""
    generator = _EdgeCaseRowGenerator(random.Random(seed))
    catalog = [
        {
            "table_schema": schema,
            "table_name": table,
            "column_name": f"c{n}",
            "comment": comment,
        }
        for schema in ("gold", "Gold", "silver")
        for table in (
            "t",
            "__materialization_1",
            "x__materialization",
            "abmaterialization",
        )
        for n, comment in enumerate((None, "", " ", "Documented"))
    ]
    sales = [row for _ in range(260) for row in generator.checkout()]
    # Add a checkout too large to collect into an array and a sale whose revenue overflows.
    sales += [sale(f"B{n}", product_id=f"P{n % 14}") for n in range(80)]
    sales += [sale("HUGE", quantity=10**11, unit_price=99_999_999.99)]
    return {
        "raw_products": generator.with_copies([generator.product() for _ in range(70)]),
        "raw_customers": generator.with_copies(
            [generator.customer() for _ in range(60)]
        ),
        "raw_sales": generator.with_copies(sales),
        "raw_quotes": generator.with_copies([generator.quote() for _ in range(400)]),
        "product_updates": generator.as_loads([generator.product() for _ in range(60)]),
        "customer_updates": generator.as_loads(
            [generator.customer() for _ in range(40)]
        ),
        "sale_updates": generator.as_loads(
            [row for _ in range(60) for row in generator.checkout()]
        ),
        "quote_updates": generator.as_loads([generator.quote() for _ in range(100)]),
        "column_catalog": catalog,
    }


class _EdgeCaseRowGenerator:
    PRICES = (
        3.08,
        3.09,
        5.15,
        10.0,
        10.01,
        499.995,
        500.01,
        1000.004,
        1000.005,
        4250.0,
        8500.0,
    )
    ODD_PRICES = (None, math.nan, math.inf, 0.0, -5.0, 0.004, 1.005, 1e12)
    ODD_IDS = (None, "", "p1", "P1 ", "é", "\U0001f600", "\uffee")
    # The first timestamp falls in a DST gap in the test session's time zone.
    ODD_TIMES = (
        at("2025-03-09 02:30"),
        at("2025-11-02 01:30"),
        at("2025-12-31 23:59:59.5"),
        None,
    )
    NAMES = (
        "Sra. maria DA conceição",
        "Dr.Ana",
        "dr. ana",
        "Sr. Dr. ana",
        " Dr. ana",
        "Srta.\t bia  d'ávila-luz ",
        "Dra.\u00a0eva",
        "jose\u0301",
        "Sr. ",
        "",
        None,
    )

    def __init__(self, rng: random.Random):
        self.chance = rng
        start = at("2025-08-01")
        self.times = [start + timedelta(days=rng.randrange(170)) for _ in range(30)]

    def pick(self, typical_values, edge_values=(None,), odd_share=0.06):
        return self.chance.choice(
            edge_values if self.chance.random() < odd_share else typical_values
        )

    def key(self, prefix: str, cardinality: int):
        return self.pick(
            [f"{prefix}{self.chance.randrange(cardinality)}"], self.ODD_IDS
        )

    def time(self):
        offset = timedelta(hours=self.chance.choice((0, 9, 9.5, 24, 33)))
        return self.pick([self.chance.choice(self.times) + offset], self.ODD_TIMES)

    def product(self) -> dict:
        return product(
            self.key("P", 28),
            product_name=self.pick(
                ("Mesa", "  Mesa ", "Vaso\t", "Kit 限定 " * 400), ("", None)
            ),
            category=self.pick(
                ("Casa", "Jardim", "Som"), ("CASA", "Casa ", "", None), 0.3
            ),
            brand=self.pick(("Alfa", "Beta", "alfa")),
            current_price=self.pick(self.PRICES, self.ODD_PRICES, 0.15),
            created_at=self.pick(
                [at("2024-01-01")] * 6 + self.times[:2], odd_share=0.15
            ),
        )

    def customer(self) -> dict:
        return customer(
            self.key("C", 24),
            customer_name=self.chance.choice(self.NAMES),
            state=self.pick(
                ("SP", "sp", "Ba", "RS", "am", "DF"), ("XX", "SP ", "", None), 0.2
            ),
            country=self.pick(("Brasil", "brasil", "BR")),
            registered_at=self.pick(self.times[:2], odd_share=0.2),
        )

    def checkout(self) -> list[dict]:
        checkout_fields = {
            "sold_at": self.time(),
            "customer_id": self.pick([self.key("C", 26)], ["C0"], 0.3),
            "channel": self.pick(
                ("ecommerce", "loja_fisica"), ("Ecommerce", "loja_física", None)
            ),
        }
        product_pool = self.chance.choice((range(5), range(30)))
        return [
            sale(
                self.key("S", 2000),
                product_id=self.pick([f"P{product_number}"], self.ODD_IDS),
                quantity=self.pick((1, 1, 2, 3), (0, -1, None)),
                unit_price=self.pick(self.PRICES, self.ODD_PRICES),
                **checkout_fields,
            )
            for product_number in self.chance.sample(
                product_pool, self.chance.randint(1, 5)
            )
        ]

    def quote(self) -> dict:
        ts = self.time() or self.times[0]
        valid_timestamps = (f"{ts}", ts.isoformat(), f" {ts:%F} ", f"{ts}-03:00")
        invalid_timestamps = (
            f"{ts:%d/%m/%Y}",
            "2025-02-30 10:00:00",
            "2025",
            "now",
            "",
            None,
        )
        return quote(
            self.key("P", 30),
            competitor=self.pick(
                ("Loja A", "Loja B", "Loja C"), ("LOJA A", "Loja B ", None), 0.15
            ),
            competitor_price=self.pick(self.PRICES, self.ODD_PRICES, 0.15),
            collected_at=self.pick(valid_timestamps, invalid_timestamps, 0.15),
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.chance.choices(rows, k=len(rows) // 8)
        return self.chance.sample(rows_with_duplicates, len(rows_with_duplicates))

    def as_loads(self, rows: list[dict]) -> list[dict]:
        arrival_times = [at(f"2026-02-0{day} 03:00") for day in (2, 3, 4)]
        timestamped_rows = [
            row | {"arrived_at": self.chance.choice(arrival_times)} for row in rows
        ]
        return self.with_copies(timestamped_rows)
