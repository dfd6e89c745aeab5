"""Test queries on the sample tables against SQL, the tokenizers library and held-out labels."""

import hashlib
import html
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from balcao.llm import queries, sql
from balcao.llm.tokenizing import read_tokenizer
from tests.compare import assert_tables_equal, connect


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
        (queries.site_line_dedup, sql.SITE_LINE_DEDUP),
        (queries.quality_outliers, sql.BASE_QUALITY_COUNTS),
    ],
    ids=["contamination", "lines", "counts"],
)
def test_query_matches_reference_sql(spark, medium_feeds, query, statement):
    with connect(medium_feeds) as connection:
        expected = connection.sql(statement).to_arrow_table()
    assert_tables_equal(
        query(spark, medium_feeds).select(expected.column_names), expected
    )


def test_round_trip_checksums_match_reference_tokenizer(spark, small_feeds):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in table(small_feeds, "documents")
    )
    encoded = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in docs
    }

    def sha256(content):
        return hashlib.sha256(content).hexdigest()

    assert sorted(queries.bpe_round_trip(spark, small_feeds).collect()) == [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")),
            sha256(tokenizer.decode(ids, False).encode()),
        )
        for doc_id, ids in encoded.items()
    ]
    offsets = accumulate((len(ids) + 1 for ids in encoded.values()), initial=0)
    assert sorted(queries.token_file_round_trip(spark, small_feeds).collect()) == [
        (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        for (doc_id, ids), offset in zip(encoded.items(), offsets)
    ]


def test_predicts_held_out_labels(spark, medium_feeds):
    labels = {row["doc_id"]: row["quality"] for row in table(medium_feeds, "labels")}
    actual = queries.quality_scores(spark, medium_feeds).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in actual
    )
    held_out = [row for row in actual if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.95


def test_page_texts_match_article_blocks(spark, medium_feeds):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        return "\n\n".join(
            " ".join(html.unescape(text).split()) for text in blocks if text.strip()
        )

    assert sorted(queries.page_texts(spark, medium_feeds).collect()) == sorted(
        (
            page["page_id"],
            page["url"],
            extract_article(page),
            len(extract_article(page)),
        )
        for page in table(medium_feeds, "pages")
    )
