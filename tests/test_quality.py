"""Tests that fail rules and audit checks detect and report violations."""

import math

import pytest
from balcao.quality import checks
from balcao.quality.gate import expect_or_fail, materialize
from balcao.quality.quarantine import quarantine, rejected_rows
from balcao.quality.rules import WARN, QualityError
from balcao.silver.competitor_prices import QUOTES
from balcao.silver.customers import CUSTOMERS
from balcao.silver.products import PRODUCTS
from balcao.silver.sales import SALES
from balcao.sources.feeds import FEEDS
from tests.compare import sorted_rows
from tests.samples import (
    at,
    customer,
    make_feed_df,
    product,
    quote,
    sale,
    valid_feed_rows,
    write_feeds,
)

# Deliberately invalid synthetic rows, each paired with the rules it violates.
INVALID_ROWS = {
    PRODUCTS: [
        (product(None), "id_produto_preenchido"),
        (product(current_price=0.004), "preco_atual_positivo"),
        (product(current_price=None), "preco_atual_positivo"),
    ],
    CUSTOMERS: [
        (customer(None), "id_cliente_preenchido"),
        (customer(state="XX"), "regiao_preenchida"),
        (customer(state="SP "), "regiao_preenchida"),
    ],
    QUOTES: [
        (quote(None), "id_produto_preenchido"),
        (quote(competitor_price=-1.0), "preco_positivo"),
    ],
    SALES: [
        (sale(None), "id_venda_preenchido"),
        (sale(sold_at=None), "data_venda_preenchida"),
        (sale(customer_id=None), "id_cliente_preenchido"),
        (sale(product_id=None), "id_produto_preenchido"),
        (sale(quantity=0), "quantidade_positiva"),
        (sale(quantity=None), "quantidade_positiva,quantidade_preenchida"),
        (sale(unit_price=0.004), "preco_unitario_positivo"),
        (
            sale(unit_price=math.nan),
            "preco_unitario_positivo,preco_unitario_preenchido",
        ),
        (sale(channel=None), "canal_venda_valido"),
        (sale(channel="loja_física"), "canal_venda_valido"),
    ],
}


@pytest.mark.parametrize("entity", INVALID_ROWS, ids=lambda entity: entity.name)
def test_fail_rules_reject_invalid_rows(spark, entity):
    rows, rules = zip(*INVALID_ROWS[entity], strict=True)
    rejected_df = rejected_rows(
        entity, make_feed_df(spark, FEEDS[entity.name].export_name, list(rows))
    )
    assert sorted(row.broken_rules for row in rejected_df.collect()) == sorted(rules)


def test_fail_rule_violation_preserves_previous_table(spark, warehouse):
    def refresh(*rows):
        products = PRODUCTS.build(make_feed_df(spark, "raw_products", list(rows)))
        return materialize(warehouse, PRODUCTS.table, products, PRODUCTS.rules)

    superseded = product("P1", current_price=0.0, created_at=at("2020-01-01"))
    expect_or_fail([refresh(product("P1"), superseded)])
    failed_refresh = refresh(product("P2"), product("P3", current_price=0.0))

    assert failed_refresh.rows.count() == 2
    assert sorted_rows(warehouse.read(PRODUCTS.table).select("product_id")) == [("P1",)]
    with pytest.raises(
        QualityError, match=r"products breaks preco_atual_positivo \(1 of 2 rows\)"
    ):
        expect_or_fail([failed_refresh])


def test_warn_rules_count_violations_without_dropping_rows(spark, warehouse):
    raw_products = [product("P1"), product("P2", created_at=None)]
    products = PRODUCTS.build(make_feed_df(spark, "raw_products", raw_products))
    raw_sales = [
        sale("fine"),
        sale("unlisted", product_id="P9"),
        sale("undated product", product_id="P2"),
        sale("early", sold_at=at("2023-01-01")),
    ]
    sales = SALES.build(make_feed_df(spark, "raw_sales", raw_sales), products)
    validation = materialize(warehouse, SALES.table, sales, SALES.rules).verdict
    assert (validation.failed_rows, validation.warned_rows) == (0, 3)
    assert validation.broken(WARN) == (
        "produto_cadastrado (2 of 4 rows), venda_depois_do_cadastro (1 of 4 rows)"
    )
    assert warehouse.read(SALES.table).count() == 4


def test_quarantine_is_idempotent_and_preserves_raw_values_and_duplicates(
    spark, warehouse
):
    invalid_sale = sale(unit_price=0.004, customer_id=None, arrived_at=at("2026-02-02"))
    batch_df = make_feed_df(
        spark,
        "sale_updates",
        [invalid_sale, invalid_sale, sale(arrived_at=at("2026-02-02"))],
    )
    for _ in range(2):
        with warehouse.begin() as release:
            quarantine(release, SALES, batch_df)
    quarantined_rows = [
        row.asDict() for row in warehouse.read("quarantine.sales").collect()
    ]
    violations = {
        "broken_rules": "id_cliente_preenchido,preco_unitario_positivo",
        "broken_count": 2,
    }
    assert quarantined_rows == [invalid_sale | violations] * 2


@pytest.mark.parametrize(
    ("rows", "status"), [(101, "PASS"), (100, "FAIL"), (0, "FAIL")]
)
def test_rate_check_passes_only_strictly_below_threshold(spark, rows, status):
    check = checks.check_rate("rate", "numbers", "id = 0", max_pct=1)
    report = checks.quality_report(lambda _: spark.range(rows), [check])
    assert sorted_rows(report) == [("rate", min(rows, 1), status)]


def test_checks_and_extra_measures_share_one_scan(spark):
    scanned_tables = []

    def read_table(table):
        scanned_tables.append(table)
        return spark.range(4)

    measures = [checks.Measure("numbers", "sum(id)"), checks.Measure("numbers")]
    report = checks.quality_report(
        read_table, [checks.check_empty("no_numbers", "numbers")], measures
    )
    assert tuple(report.first()) == ("no_numbers", 4.0, checks.FAIL, 6, 4)
    assert scanned_tables == ["numbers"]
