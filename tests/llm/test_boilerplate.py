"""Test that lines are removed only when they exceed the per-site frequency threshold."""

from pyspark.sql.functions import lit, spark_partition_id

from balcao.llm.boilerplate import remove_boilerplate
from balcao.session import literal_table
from tests.llm.corpus import documents, collect_ordered


def test_max_ratio_is_applied_per_site(spark, as_if_large):
    # (site, input text, expected text)
    pages = [
        ("a", "menu\none\n\nhalf\nmenu", "one\n\nhalf"),
        ("a", " menu\r\ntwo\n\nhalf", "two\n\nhalf"),
        (
            "a",
            "menu\nhalf\n\ntwice\ntwice\ntwice\ntwice",
            "half\n\ntwice\ntwice\ntwice\ntwice",
        ),
        ("a", "menu", ""),
        ("a", "Menu", "Menu"),
        ("a", None, None),
        *[("small", "menu\nsame", "menu\nsame")] * 2,
        *[(None, "half\nhalf", "")] * 3,
        ("", "half", "half"),
        ("", "", ""),
    ]
    rows = [(n, site, text) for n, (site, text, _) in enumerate(pages)]
    docs = literal_table(spark, rows, "doc_id long, host string, text string")
    actual = sorted(remove_boilerplate(docs, "host", max_ratio=0.5).collect())
    assert [row.text for row in actual] == [text for *_, text in pages]
    assert [(row.n_lines, row.n_removed) for row in actual[:6:5]] == [(5, 2), (1, 0)]


def test_long_pages_with_many_repeated_lines(spark):
    shared_lines = [f"line {n}" for n in range(30_000)]
    docs = documents(spark, ["\n".join([*shared_lines, f"own {n}"]) for n in range(3)])
    assert collect_ordered(remove_boilerplate(docs), "text") == [
        "own 0",
        "own 1",
        "own 2",
    ]


def test_skewed_site_is_spread_across_partitions(spark, as_if_large):
    pages = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'large', string(id % 999)) AS source",
        "concat('menu\n', id) AS text",
    )
    totals = (
        remove_boilerplate(pages)
        .groupBy(spark_partition_id())
        .sum("n_removed")
        .collect()
    )
    assert sum(removed for _, removed in totals) == 60_000
    assert max(removed for _, removed in totals) < 20_000


def test_handles_column_collisions_and_empty_input_without_python_udfs(spark, capsys):
    extra_cols = {
        name: lit(7) for name in ("lines", "_site_hash", "_boilerplate", "n_removed")
    }
    docs = documents(spark, ["a\nb"] * 3).withColumns(extra_cols | {"_spread": lit(7)})
    cleaned_df = remove_boilerplate(docs)
    assert set(cleaned_df.select(*extra_cols, "_spread").collect()) == {(7, 7, 7, 2, 7)}
    cleaned_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert remove_boilerplate(docs.limit(0)).collect() == []
