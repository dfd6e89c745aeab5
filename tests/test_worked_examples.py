"""Test queries against hand-calculated results on small feeds with ties, nulls and boundary values.

These tests catch bugs shared by a query and its equivalent SQL statement. All data is synthetic.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

import pytest

from balcao.queries import all_queries
from tests.compare import sorted_rows
from tests.samples import at, customer, product, quote, sale, write_feeds

DEAREST = "MAIS_CARO_QUE_TODOS"
CHEAPEST = "MAIS_BARATO_QUE_TODOS"
ABOVE, AT_MEAN = "ACIMA_DA_MEDIA", "NA_MEDIA"


@dataclass(frozen=True, eq=False)
class Example:
    """A query's input feeds and expected rows, with an optional projection and row filter."""

    query: str
    feeds: dict
    rows: list[tuple]
    columns: str = "*"
    where: str = "true"


def make_sale(
    sale_id, sold_at, customer_id="C1", product_id="P1", price=100.0, **overrides
):
    ids = {"customer_id": customer_id, "product_id": product_id}
    return sale(
        sale_id, sold_at=sold_at and at(sold_at), unit_price=price, **ids, **overrides
    )


def make_quote(product_id, competitor, price, collected_at="2025-06-02 08:00:00"):
    return quote(
        product_id,
        competitor=competitor,
        competitor_price=price,
        collected_at=collected_at,
    )


SHOP_FEEDS = {
    "raw_products": [
        product("P1"),
        product("P2", category="Jardim"),
        product("P3", category=None),
    ],
    "raw_customers": [
        customer("C1"),
        customer("C2", customer_name="Sra. bia luz", state="ba"),
        customer("C3", state="RS"),
        customer("C4", state="XX"),
    ],
    "raw_sales": [
        *[make_sale("S1", "2025-11-01 00:00", price=17000.0)] * 2,
        make_sale("S2", "2025-12-31 23:59:59", price=5000.0),
        make_sale(
            "S3",
            "2026-01-01 00:00",
            "C2",
            "P2",
            11000.0,
            quantity=2,
            channel="loja_fisica",
        ),
        make_sale("S4", None, "C4", "P3", 10.0, channel="Ecommerce"),
        make_sale("S5", "2025-11-01 00:30", "stranger", "unlisted", 1.0),
        make_sale("S6", "2025-11-01 09:00", "C4", "P3", quantity=None, channel=None),
    ],
}

# Twenty-two products and customers tied on every metric.
IDS = [f"{number:02}" for number in range(1, 23)]
TIE_FEEDS = {
    "raw_products": [
        product(n, category="Casa" if n <= "15" else "Jardim") for n in IDS
    ],
    "raw_customers": [customer(n) for n in IDS],
    "raw_sales": [make_sale(n, "2025-06-02", n, n) for n in reversed(IDS)],
    "raw_quotes": [make_quote(n, "A", 90.0) for n in IDS],
}
LATER_MONTHS = [
    make_sale("J", "2025-07-31", "01", "22"),
    make_sale("S", "2025-09-01", "01", "22"),
]

MARKET_FEEDS = {
    "raw_products": [
        *map(product, ("P1", "P2", "unquoted")),
        product("P3", category=None),
        product("P4", category="casa"),
    ],
    "raw_quotes": [
        *(make_quote("P1", "A", 90.0), make_quote("P1", "B", 59.99)),
        *(make_quote("P2", "A", 100.0), make_quote("P2", "B", 60.0)),
        *(make_quote("P3", "A", 110.0), make_quote("P3", "A", 10.0, "2025-06-01")),
        *(make_quote("P4", "A", 100.0), make_quote("P4", None, 100.0)),
        make_quote("unlisted", "A", 1.0),
    ],
}

VISIT_DAYS = {"C1": (1, 1, 3, 8), "C2": (5, 9), "C3": (13,), "C4": (1, 2)}
VISIT_FEEDS = {
    "raw_sales": [
        make_sale(f"{customer_id}-{index}", f"2025-06-{day:02}", customer_id)
        for customer_id, days in VISIT_DAYS.items()
        for index, day in enumerate(days)
    ]
}

# Halving the price quadruples the quantity sold, except for the third product, whose price is constant.
OFFER_FEEDS = {
    "raw_products": [
        product(name, category=name) for name in ("enough", "few", "flat")
    ],
    "raw_sales": [
        make_sale(
            f"{name}{n}",
            "2025-06-02",
            "C1",
            name,
            low_price if n % 2 else 100.0,
            quantity=2 + n % 2 * 6,
        )
        for name, count, low_price in (
            ("enough", 30, 50.0),
            ("few", 29, 50.0),
            ("flat", 30, 100.0),
        )
        for n in range(count)
    ],
}

# Each sale fits in the amount data type, but the sum of the two overflows it.
EXTREME_VALUE_FEEDS = {
    "raw_products": [product("P1"), product("P2")],
    "raw_customers": [customer("C1"), customer("C2")],
    "raw_sales": [
        make_sale(n, "2025-06-02", "C2", "P2", 9e7, quantity=10**8)
        for n in ("S1", "S2")
    ],
    "raw_quotes": [quote("P1"), quote("P2")],
}

EXAMPLES = [
    Example("sales_kpis", SHOP_FEEDS, [(44011, 6, 3, 1)]),
    Example("sales_kpis", {}, [(None, None, None, None)]),
    Example(
        "revenue_by_channel",
        SHOP_FEEDS,
        [("ecommerce", 22001), ("loja_fisica", 22000), ("Ecommerce", 10), (None, None)],
    ),
    Example(
        "revenue_by_weekday",
        SHOP_FEEDS,
        [
            (7, "Sábado", 17001),
            (4, "Quarta", 5000),
            (5, "Quinta", 22000),
            (None, None, 10),
        ],
    ),
    Example(
        "revenue_by_date",
        SHOP_FEEDS,
        [
            ("2025-11-01", 17001),
            ("2025-12-31", 5000),
            ("2026-01-01", 22000),
            (None, 10),
        ],
    ),
    Example(
        "revenue_by_hour", SHOP_FEEDS, [(0, 39001), (9, None), (23, 5000), (None, 10)]
    ),
    Example(
        "commercial_report_filtered",
        SHOP_FEEDS,
        [("channel", "ecommerce", 22001), ("hour", "0", 17001), ("hour", "23", 5000)],
        where="chart IN ('channel', 'hour')",
    ),
    Example(
        "filter_facet_counts",
        SHOP_FEEDS,
        [
            *(("channel", "ecommerce", 2), ("channel", "loja_fisica", 0)),
            *(("channel", "Ecommerce", 0), ("channel", None, 1)),
            *(("date", "2025-11-01", 1), ("date", "2025-12-31", 1)),
            *(("date", "2026-01-01", 0), ("date", None, 0)),
        ],
    ),
    Example("customer_kpis", SHOP_FEEDS, [(4, 2, 8802, "C1", "Ana Lima", 22000)]),
    Example("segment_distribution", SHOP_FEEDS, [("VIP", 2), ("REGULAR", 2)]),
    Example(
        "revenue_by_region",
        SHOP_FEEDS,
        [("Sudeste", 22000), ("Nordeste", 22000), ("Sul", 0), (None, 10)],
    ),
    Example(
        "customer_detail",
        SHOP_FEEDS,
        [
            (
                "C2",
                "Bia Luz",
                "Bahia",
                "Nordeste",
                "VIP",
                1,
                22000,
                22000,
                "2026-01-01 00:00:00",
            ),
            ("C3", "Ana Lima", "Rio Grande do Sul", "Sul", "REGULAR", 0, 0, 0, None),
            ("C4", "Ana Lima", None, None, "REGULAR", 2, 10, 10, "2025-11-01 09:00:00"),
        ],
        where="customer_id > 'C1'",
    ),
    Example(
        "segment_upgrade_times",
        SHOP_FEEDS,
        [
            ("C1", "TOP_TIER", "S1", 1, 17000),
            ("C1", "VIP", "S2", 2, 22000),
            ("C2", "TOP_TIER", "S3", 1, 22000),
            ("C2", "VIP", "S3", 1, 22000),
        ],
        "* EXCEPT (reached_at)",
    ),
    Example(
        "sales_cube",
        SHOP_FEEDS,
        [
            (5, "Sudeste", None, "Casa", None, 2, 2, 22000, 1),
            (5, "Nordeste", None, "Jardim", None, 1, 2, 22000, 1),
            (5, None, None, "Não cadastrado", None, 1, 1, 1, 1),
            (15, None, None, None, None, 4, 5, 44001, 3),
        ],
        where="rolled_up IN (5, 15)",
    ),
    Example(
        "cohort_retention",
        SHOP_FEEDS,
        [
            ("2025-11-01", 0, 2, 2, 17001, 1),
            ("2025-11-01", 1, 2, 1, 5000, 0.5),
            ("2026-01-01", 0, 1, 1, 22000, 1),
        ],
    ),
    Example(
        "top_products",
        TIE_FEEDS,
        [(n, int(n)) for n in IDS[:15]],
        "product_id, revenue_rank",
    ),
    Example(
        "top_customers",
        TIE_FEEDS,
        [(n, int(n)) for n in IDS[:10]],
        "customer_id, revenue_rank",
    ),
    Example(
        "most_overpriced",
        TIE_FEEDS,
        [(n, int(n)) for n in IDS[:20]],
        "product_id, gap_rank",
    ),
    Example("revenue_by_category", TIE_FEEDS, [("Casa", 1500)]),
    Example(
        "top_products_by_region",
        TIE_FEEDS | {"raw_sales": TIE_FEEDS["raw_sales"] + LATER_MONTHS},
        [
            ("2025-06-01", "15", 15, None),
            ("2025-07-01", "22", 1, 22),
            ("2025-09-01", "22", 1, None),
        ],
        "sale_month, product_id, revenue_rank, previous_rank",
        where="product_id >= '15'",
    ),
    Example("pricing_kpis", MARKET_FEEDS, [(4, 1, 1, 1)]),
    Example(
        "position_distribution",
        MARKET_FEEDS,
        [(DEAREST, 1), (ABOVE, 1), (CHEAPEST, 1), (AT_MEAN, 1)],
    ),
    Example(
        "gap_by_category",
        MARKET_FEEDS,
        [("Casa", 2, 29.17), (None, 1, -9.09), ("casa", 1, 0)],
    ),
    Example(
        "position_by_category",
        MARKET_FEEDS,
        [
            ("Casa", DEAREST, 1),
            ("Casa", ABOVE, 1),
            (None, CHEAPEST, 1),
            ("casa", AT_MEAN, 1),
        ],
    ),
    Example(
        "most_overpriced",
        MARKET_FEEDS,
        [("P1", "Mesa", "Casa", 100, 75, 90, 33.33, True, 1)],
    ),
    Example(
        "suspect_products",
        MARKET_FEEDS,
        [("P1", "Mesa", "Casa", 100, 59.99, 75, 66.69, DEAREST)],
    ),
    Example(
        "competitor_scorecard",
        MARKET_FEEDS,
        [("A", 4, 1, 2, 0, 1), ("B", 2, 2, 2, 1, 0.59995), (None, 1, 0, 1, 0, 1)],
    ),
    Example(
        "positions_without_suspects",
        {
            "raw_products": [product("P1"), product("P2"), product("P3")],
            "raw_quotes": [
                *(make_quote("P1", "A", 110.0), make_quote("P3", "A", 90.0)),
                *(
                    make_quote(product_id, "B", 10.0)
                    for product_id in ("P1", "P2", "P3")
                ),
            ],
        },
        [
            ("P1", 100, 1, 60, ABOVE, 110, CHEAPEST),
            ("P2", 100, 1, 10, DEAREST, None, None),
        ],
    ),
    Example(
        "market_price_at_sale",
        {
            "raw_sales": [
                make_sale("S1", "2025-06-02 10:00"),
                make_sale("S2", "2025-06-02 07:59"),
            ],
            "raw_quotes": [
                *(
                    make_quote("P1", "A", 90.0),
                    make_quote("P1", "A", 120.0, "2025-06-02 10:00:00"),
                ),
                *(
                    make_quote("P1", "B", 100.01),
                    make_quote("P1", "B", 1.0, "2025-06-02 10:00:01"),
                ),
            ],
        },
        [("S1", 2, 100.01, 110.01, 120, CHEAPEST), ("S2", 0, None, None, None, None)],
        "sale_id, competitor_count, market_min, market_avg, market_max, price_position",
    ),
    Example(
        "purchase_intervals",
        VISIT_FEEDS,
        [
            ("C1", 3, 3.5, 5, 5, False),
            ("C2", 2, 4, 4, 4, False),
            ("C4", 2, 1, 1, 11, True),
        ],
    ),
    Example(
        "customer_rfm_scores",
        VISIT_FEEDS,
        [
            ("C1", 5, 3, 400, 2, 4, 4),
            ("C2", 4, 2, 200, 3, 2, 2),
            ("C3", 0, 1, 100, 4, 1, 1),
            ("C4", 11, 2, 200, 1, 2, 2),
        ],
    ),
    Example(
        "revenue_trend",
        {
            "raw_sales": [
                make_sale(day, f"2025-{day}", price=price)
                for day, price in {
                    "05-30": 100,
                    "06-01": 30,
                    "06-06": 150,
                    "06-08": 10,
                }.items()
            ]
        },
        [
            ("2025-05-30", 100, 100, 100, None),
            ("2025-05-31", 0, 100, 100, None),
            ("2025-06-01", 30, 130, 30, None),
            *((f"2025-06-0{day}", 0, 130, 30, None) for day in (2, 3, 4, 5)),
            ("2025-06-06", 150, 180, 180, 50),
            ("2025-06-07", 0, 180, 180, None),
            ("2025-06-08", 10, 160, 190, -66.67),
        ],
        "* EXCEPT (category)",
    ),
    Example(
        "product_abc_classes",
        {
            "raw_sales": [
                make_sale(product_id, "2025-06-02", "C1", product_id, price)
                for product_id, price in {
                    "P2": 40.0,
                    "P1": 40.0,
                    "P3": 15.0,
                    "P4": 5.0,
                }.items()
            ]
        },
        [
            ("P1", 40, 1, 40, "A"),
            ("P2", 40, 2, 80, "A"),
            ("P3", 15, 3, 95, "B"),
            ("P4", 5, 4, 100, "C"),
        ],
    ),
    Example(
        "price_elasticity",
        OFFER_FEEDS,
        [
            ("enough", 30, -2, math.log(2)),
            ("few", 29, None, None),
            ("flat", 30, None, None),
        ],
    ),
    Example(
        "revenue_bridge",
        {
            "raw_sales": [
                *(
                    make_sale("S1", "2025-05-31", quantity=2),
                    make_sale("S2", "2025-05-01", "C1", "P2", 50.0),
                ),
                make_sale("S3", "2025-06-01", price=90.0, quantity=3),
                make_sale("S4", "2025-06-30", "C1", "P3", 20.0),
            ]
        },
        [("Não cadastrado", "2025-06-01", 250, 100, -30, 20, -50, 290)],
    ),
    Example(
        "dormant_products",
        {
            "raw_products": [
                *map(product, ("06-02", "03-04", "03-05")),
                product("undated", created_at=None),
                product("new", created_at=at("2025-06-01")),
                product("old", created_at=at("2025-01-01")),
            ],
            "raw_sales": [
                make_sale(day, f"2025-{day}", "C1", day)
                for day in ("06-02", "03-04", "03-05")
            ],
        },
        [("03-04", 90, 100), ("undated", None, 0), ("old", 152, 0)],
        "product_id, idle_days, revenue",
    ),
    Example(
        "label_variants",
        {
            "raw_products": [
                product(brand=name) for name in ("Luz", "Luz", "LUZ\u00a0", "Lu\u0301z")
            ],
            "raw_customers": [
                customer(country=name) for name in ("BR", "BR", "Brazil", "Brasil")
            ],
            "raw_sales": [
                sale(channel=name) for name in ("loja_física", "telefone", None)
            ],
        },
        [
            *(("LUZ\u00a0", 1, "Luz", 2), ("Lu\u0301z", 1, "Luz", 2)),
            *(("BR", 2, "Brasil", 1), ("Brazil", 1, "Brasil", 1)),
            *(("loja_física", 1, "loja_fisica", 0), ("telefone", 1, None, 0)),
        ],
        "label, row_count, usual_label, usual_row_count",
    ),
    Example(
        "unreadable_quote_times",
        {
            "raw_quotes": [
                make_quote("P1", "A", 1.0, collected_at)
                for collected_at in (
                    "13/12/2025",
                    "01/02/2025",
                    "2025-02-30",
                    "2025-02-28",
                    None,
                )
            ]
        },
        [
            ("A", "99/99/9999", 2, "01/02/2025"),
            ("A", "9999-99-99", 1, "2025-02-30"),
            ("A", None, 1, None),
        ],
    ),
    Example(
        "customer_segments",
        EXTREME_VALUE_FEEDS,
        [("C2", None, "VIP", 1), ("C1", 0, "REGULAR", 2)],
        "customer_id, revenue, segment, revenue_rank",
    ),
    Example(
        "price_competitiveness",
        EXTREME_VALUE_FEEDS,
        [("P1", 0), ("P2", None)],
        "product_id, revenue",
    ),
]


def normalize_rows(rows):
    """Return sorted rows with dates and timestamps as strings and numbers as rounded floats."""

    def normalize_value(value):
        if isinstance(value, int | float | Decimal):
            return round(float(value), 9)
        return str(value) if isinstance(value, date) else value

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=repr)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Map each selected example to a future of its rows. Run concurrently to improve CPU utilization."""
    queries = all_queries()
    selected = [
        item.callspec.params["example"]
        for item in request.session.items
        if item.function is test_the_query_gives_the_rows_worked_out_by_hand
    ]

    def run_example(example, data_dir):
        df = queries[example.query](spark, write_feeds(data_dir, **example.feeds))
        return sorted_rows(
            df.filter(example.where).selectExpr(*example.columns.split(", "))
        )

    with ThreadPoolExecutor(6) as pool:
        yield {
            e: pool.submit(run_example, e, tmp_path_factory.mktemp(e.query))
            for e in selected
        }


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example.query)
def test_the_query_gives_the_rows_worked_out_by_hand(results, example):
    assert normalize_rows(results[example].result()) == normalize_rows(example.rows)
