"""Test suffix automaton contamination detection against brute-force n-gram matching."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from balcao.llm.decontamination import find_contamination
from balcao.llm.suffix_automaton import SuffixAutomaton
from balcao.session import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_ordered, prose


def benchmark(spark, items):
    return literal_table(spark, items, "item_id long, text string").coalesce(1)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def overlap_by_brute_force(text, items, ngram_size):
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in ((item_id, split_words(item)) for item_id, item in items):
        size = min(ngram_size, len(item))
        ngrams = [item[n : n + size] for n in range(len(item) - size + 1) if item]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add("" if item_id is None else str(item_id))
    return len(words), hit_positions, sorted(item_ids)


@pytest.mark.parametrize("seed", range(10))
def test_suffix_automaton_finds_longest_matches(seed):
    rng = random.Random(seed)
    *items, text = (bytes(rng.choices(b"abc", k=rng.randrange(40))) for _ in range(6))
    for end, (_, length) in enumerate(SuffixAutomaton(items).longest_matches(text), 1):
        lengths = [
            n
            for n in range(end + 1)
            if any(text[end - n : end] in item for item in items)
        ]
        assert length == max(lengths)


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_hits_match_brute_force_across_block_sizes(spark, block_bytes):
    rng = random.Random(1)

    def generate_text(length):
        return " ".join(rng.choices(["a", "B", "b,", "é", "É", "7"], k=length))

    items = [(n, generate_text(rng.randint(2, 12))) for n in range(14)]
    items += [
        (3, generate_text(7)),
        (20, items[0][1]),
        (21, None),
        (22, "?!"),
        (None, "word"),
    ]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(length) for length in range(60))]
    actual = find_contamination(
        documents(spark, texts), benchmark(spark, items), 4, 5, block_bytes
    )
    for row in actual.collect():
        n_words, hit_positions, item_ids = overlap_by_brute_force(row.text, items, 4)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert {n for span in row.hit_spans for n in range(*span)} == hit_positions
        assert split_words(row.clean_text) == [
            w for n, w in enumerate(split_words(row.text)) if n not in hit_positions
        ]


def test_default_thresholds_are_13_words_and_5_percent(spark):
    item = [f"q{n}" for n in range(20)]
    texts = [
        item[:12],
        item[3:16] + prose(1, 247),
        item[3:16] + prose(1, 248),
        prose(2, 300_000) + item + ["The", "end."],
    ]
    docs = documents(spark, [" ".join(words) for words in texts])
    actual = sorted(
        find_contamination(docs, benchmark(spark, [(1, " ".join(item))])).collect()
    )
    assert [(row.n_hit, row.longest_match, row.contaminated) for row in actual] == [
        (0, 0, False),
        (13, 13, True),
        (13, 13, False),
        (20, 20, False),
    ]
    assert actual[0].clean_text == actual[0].text
    assert actual[3].clean_text == " ".join(prose(2, 300_000)) + " \n The end."


def test_handles_empty_inputs_and_column_collisions(spark):
    docs = documents(spark, [None, "a"]).withColumns(
        {"n_hit": lit("?"), "_findings": lit(7)}
    )
    actual = find_contamination(docs, benchmark(spark, []))
    assert [
        tuple(row) for row in sorted(actual.select(docs.columns).drop("text").collect())
    ] == [
        (0, "pt", "web", 0, 0, 7),
        (1, "pt", "web", 1, 0, 7),
    ]
    assert collect_ordered(actual, "clean_text") == [None, "a"]
    assert (
        find_contamination(docs.limit(0), benchmark(spark, [(1, "a")])).collect() == []
    )
