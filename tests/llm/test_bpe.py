"""Test the prefix encoder against naive BPE, and the codec against the tokenizers library."""

import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from balcao.llm import bpe, tokenizing
from balcao.llm.prefix_encoder import PrefixEncoder
from balcao.llm.tokenizing import read_tokenizer
from balcao.session import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_ordered, paragraphs

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\u00a0\u2003.,!'sate1Σİ\u0301<|", "<|endoftext|>", "'ll", "the"]
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    tokenizer_json = read_tokenizer(
        str(Path(os.environ["TOKENIZER_DIR"], request.param))
    )
    return bpe.BpeCodec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_matches_reference(codec, tokenizer, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        tokenizer.decode(seq, False) for seq in expected
    ]


def reference_bpe_merge(word, merges):
    parts = list(word)
    while candidates := [
        (merges.index(p), n) for n, p in enumerate(zip(parts, parts[1:])) if p in merges
    ]:
        _, pos = min(candidates)
        parts[pos : pos + 2] = ["".join(parts[pos : pos + 2])]
    return parts


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_handles_overlapping_and_unreachable_merges(seed):
    rng, tokens, merges = random.Random(seed), ["a", "b"], []
    for _ in range(40):
        # As in BPE training, only merge tokens that are reachable through earlier merges.
        reachable = [
            token for token in tokens if reference_bpe_merge(token, merges) == [token]
        ]
        pair = rng.choice(reachable), rng.choice(reachable[:8])
        merges += [pair] * (pair not in merges)
        tokens += ["".join(pair)] * ("".join(pair) not in tokens)
    encoder = PrefixEncoder({token: n for n, token in enumerate(tokens)}, merges)
    for _ in range(200):
        word = "".join(rng.choices("aab", k=rng.randint(1, 16)))
        assert [tokens[n] for n in encoder.encode(word)] == reference_bpe_merge(
            word, merges
        )


def test_rejects_out_of_order_merges():
    vocabulary = {token: n for n, token in enumerate(["a", "b", "ab", "aba"])}
    with pytest.raises(ValueError, match="an earlier merge uses"):
        PrefixEncoder(vocabulary, [("ab", "a"), ("a", "b")])


def test_edge_case_texts_match_reference_tokenizer(both):
    assert_matches_reference(
        *both, [*filter(None, EDGE_CASE_TEXTS), "", paragraphs(1, 2000)]
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.lists(EDGE_CASE_FRAGMENTS).map("".join), max_size=4))
def test_arbitrary_texts_match_reference_tokenizer(both, texts):
    assert_matches_reference(*both, texts)


def test_cache_eviction_does_not_change_output(both, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 500)
    for seed in range(3):
        assert_matches_reference(*both, [paragraphs(seed, 300)])


def test_rejects_unsupported_tokenizers():
    spec = json.loads(read_tokenizer())
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.BpeCodec(json.dumps(spec))


def test_encodes_without_truncation_and_preserves_other_columns(spark):
    texts = [*EDGE_CASE_TEXTS, paragraphs(2, 60_000)]
    tokenizer = Tokenizer.from_str(read_tokenizer())
    docs = documents(spark, texts).withColumns(
        {"token_ids": lit("old"), "decoded": lit(1)}
    )
    actual = sorted(bpe.decode(bpe.encode(docs)).collect())
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [row.text for row in actual] == texts
    assert [row.token_ids for row in actual] == expected
    assert [row.decoded for row in actual] == [
        tokenizer.decode(ids, False) for ids in expected
    ]
    assert bpe.decode(bpe.encode(docs.limit(0))).collect() == []


def test_null_and_unknown_ids_are_skipped(spark):
    rows = [(0, None), (1, []), (2, [320, None, -1, 10**6, 321])]
    decoded_df = bpe.decode(
        literal_table(spark, rows, "doc_id long, token_ids array<int>").coalesce(1)
    )
    assert collect_ordered(decoded_df, "decoded") == ["", "", "a</w> b</w>"]


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    docs = spark.sql(
        "VALUES (0, string(X'61FF')), (1, 'a\ufffd') AS docs (doc_id, text)"
    )
    actual, expected = collect_ordered(
        bpe.encode(docs.coalesce(1)).drop("text"), "token_ids"
    )
    assert actual == expected
