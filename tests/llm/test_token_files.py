"""Test that token files round-trip when read by document and by fixed-length sequence."""

from itertools import accumulate, chain

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, size, xxhash64
from tokenizers import Tokenizer

from balcao.llm.token_files import TokenSequences, read_documents, write_token_files
from balcao.llm.tokenizing import read_tokenizer
from balcao.session import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, paragraphs

EOS_TOKEN_ID = 2


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]


@pytest.mark.parametrize("length", [1, 64])
def test_shards_contain_all_token_ids_in_order(spark, tmp_path, as_if_large, length):
    texts = [
        *EDGE_CASE_TEXTS,
        "## an end id in the text",
        *(paragraphs(n, n) for n in range(30)),
    ]
    docs = (
        documents(spark, texts).orderBy(xxhash64("doc_id")).withColumn("start", lit(-1))
    )
    write_token_files(docs, str(tmp_path), EOS_TOKEN_ID, sequence_length=length)

    expected = reference_token_ids(texts)
    offsets = accumulate(map(len, expected), initial=0)
    actual = sorted(map(tuple, read_documents(spark, str(tmp_path)).collect()))
    assert actual == list(zip(range(len(texts)), offsets, expected))

    sequences = list(TokenSequences(str(tmp_path)))
    assert len(list(tmp_path.glob("*.arrow"))) > 1
    assert {(len(ids), len(mask), ids.flags.owndata) for ids, mask in sequences} == {
        (length, length, False)
    }
    unpadded = (pa.array(ids).filter(mask).to_pylist() for ids, mask in sequences)
    assert list(chain(*unpadded)) == list(chain(*expected))


def test_document_can_span_multiple_batches(spark, tmp_path):
    n_words = 2_200_000
    write_token_files(
        documents(spark, ["b", "a " * n_words, "b"]), str(tmp_path), EOS_TOKEN_ID
    )
    sizes_df = read_documents(spark, str(tmp_path)).select("start", size("token_ids"))
    assert sorted(map(tuple, sizes_df.collect())) == [
        (0, 2),
        (2, n_words + 1),
        (n_words + 3, 2),
    ]
    ids, mask = TokenSequences(str(tmp_path))[1000]
    assert (set(ids.tolist()), mask.false_count) == (
        {reference_token_ids(["a"])[0][0]},
        0,
    )


def test_writes_null_and_duplicate_doc_ids_and_large_token_ids(spark, tmp_path):
    rows = [(5, "a"), (None, "b"), (5, "a"), (-1, None)]
    write_token_files(
        literal_table(spark, rows, "doc_id long, text string"), str(tmp_path), 70_000
    )
    actual = read_documents(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, row.token_ids) for row in actual] == [
        (None, [321, 70_000]),
        (-1, [70_000]),
        *[(5, [320, 70_000])] * 2,
    ]


def test_reads_only_committed_shards_and_rejects_overwrite(spark, tmp_path):
    docs = documents(spark, ["a"])
    write_token_files(docs, str(tmp_path), EOS_TOKEN_ID)
    # Simulate a partial shard left behind by a task on a lost executor.
    (tmp_path / "shard-000000-lost.arrow").write_bytes(b"ARROW1 cut short")
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, str(tmp_path), EOS_TOKEN_ID)
    assert read_documents(spark, str(tmp_path)).count() == 1


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), EOS_TOKEN_ID)
    assert read_documents(spark, str(tmp_path)).collect() == []
    assert len(TokenSequences(str(tmp_path))) == 0
