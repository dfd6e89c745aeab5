"""Test that each pipeline stage handles its injected defects and preserves clean documents."""

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from balcao.llm.tokenizing import read_tokenizer
from balcao.session import literal_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    paragraphs,
    prose,
)

PASSAGE = " ".join(f"question{n}" for n in range(20))


def write_tables(spark, data_dir, docs, labels=()):
    tables = {
        "documents": docs,
        "labels": literal_table(spark, labels, "doc_id long, quality int"),
        "benchmark": literal_table(spark, [(1, PASSAGE)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    clean_texts = [paragraphs(n, 100 + 4 * n) for n in range(100)]
    long_text = paragraphs(200, 450)
    short_text = paragraphs(201, 120)
    texts = [
        *(
            f"{text}\nSubscribe today." if n % 2 else text
            for n, text in enumerate(clean_texts)
        ),
        f"{long_text} {PASSAGE}",
        f"{short_text} {PASSAGE}",
        clean_texts[10],
        f"{clean_texts[20]} {' '.join(prose(300, 3))}",
        *(junk(n, 150) for n in range(45)),
    ]
    labels = [(n, int(n < 104)) for n in range(len(texts)) if n % 4 < 3]
    data_dir = write_tables(spark, tmp_path, documents(spark, texts), labels)

    corpus_pipeline.main([data_dir, f"{data_dir}/ids"])
    tokenizer = Tokenizer.from_str(read_tokenizer())
    actual = sorted(
        spark.read.parquet(f"{data_dir}/ids").select("doc_id", "token_ids").collect()
    )
    assert actual == [
        (n, tokenizer.encode(text, add_special_tokens=False).ids)
        for n, text in enumerate([*clean_texts, long_text])
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_and_column_collisions(
    spark, tmp_path, name, stage
):
    rows = [
        (n or None, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    colliding_cols = (
        "score",
        "predicted",
        "n_removed",
        "row_key",
        "clean_text",
        "token_ids",
        "n_tokens",
    )
    docs = literal_table(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(colliding_cols, lit("?"))
    )
    result = stage(spark, docs.coalesce(1), write_tables(spark, tmp_path, docs))

    # Null and empty text count as duplicates, and one other text appears twice.
    assert len(result.collect()) == (
        len(EDGE_CASE_TEXTS) - 2 if name == "near_dedup" else len(rows)
    )
    assert name == "bpe_encoding" or result.columns == docs.columns[:5]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, []))
    ).isEmpty()
