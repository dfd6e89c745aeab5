"""Detection and removal of benchmark passages in training documents.

Benchmark items are broadcast to the executors and indexed in a word-level suffix automaton.
Documents are scanned within their partitions, so the corpus is never shuffled. The time per word is
independent of both the number of items and how often a passage repeats.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from balcao.llm.columns import sanitized_text, unique_column_name, expand_struct
from balcao.llm.suffix_automaton import ROOT, SuffixAutomaton
from balcao.llm.tasks import make_arrow_udf
from balcao.llm.words import (
    PUNCTUATION_AND_SPACE,
    EncodedWords,
    find_runs,
    split_words,
    word_bounds,
)
from balcao.sources.scratch import stash

_CONTAMINATION_SCHEMA = (
    "struct<n_words: long, n_hit: long, longest_match: long, item_ids: array<string>, "
    "hit_spans: array<struct<start: long, stop: long>>, clean_text: string>"
)
_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))

Span = tuple[int, int]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    coverage_percent: int = 5,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with a benchmark of `item_id` and `text` rows.

    Text is split into words on non-alphanumeric ASCII characters, and ASCII letters are lowercased.
    An n-gram is `ngram_size` consecutive words of an item, or the whole item if it is shorter. A
    document word is a hit if a matching n-gram covers it. Adds these columns:

    * `n_words`, `n_hit`, and `hit_spans`: runs of hits as half-open [`start`, `stop`) word ranges;
    * `longest_match`: word count of the longest single-item passage ending in a matching n-gram;
    * `item_ids`: the distinct ids, as sorted strings, of the items with an n-gram in the document;
    * `clean_text`: the text with each run of hits replaced by a newline;
    * `contaminated`: whether there are hits and they cover at least `coverage_percent` of words.

    Null and empty texts have no words in either input. Texts are never truncated. Duplicate
    documents are each checked, items sharing an id count as one, and a null item id becomes "".

    Each automaton indexes at most `block_bytes` of items, or a single larger item, and uses about
    100 times that in memory. Larger benchmarks take one pass per block, with the same result.
    """
    if ngram_size < 1:
        raise ValueError("A window must hold at least one word.")
    results_col = unique_column_name(docs, "findings")
    df = docs.withColumn(results_col, lit(None).cast(_CONTAMINATION_SCHEMA))
    for block_index, items in enumerate(_blocks(benchmark, block_bytes)):
        if block_index:
            df = stash(df)
        results = _scan(docs.sparkSession, _Block(items, ngram_size), col(results_col))
        df = df.withColumn(results_col, results)

    n_hit, n_words = col("n_hit"), col("n_words")
    derived_columns = {
        "clean_text": coalesce("clean_text", "text"),
        "contaminated": (n_hit > 0) & (100 * n_hit >= coverage_percent * n_words),
    }
    return (
        expand_struct(df, col(results_col))
        .drop(results_col)
        .withColumns(derived_columns)
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """Yield one or more blocks of items, fetching only one block and one partition at a time."""
    item_id_expr = coalesce(col("item_id").cast("string"), lit(""))
    block, size = [], 0
    for item_id, text in benchmark.select(
        item_id_expr, sanitized_text()
    ).toLocalIterator():
        item_bytes = len(item_id) + len(text.encode()) + 1
        if block and size + item_bytes > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += item_bytes
    yield block


def _scan(spark: SparkSession, block: "_Block", prior_results: Column) -> Column:
    broadcast_block = spark.sparkContext.broadcast(block)
    scan_udf = make_arrow_udf(
        spark,
        lambda texts, prior: broadcast_block.value.scan(texts, prior),
        _CONTAMINATION_SCHEMA,
    )
    return scan_udf(sanitized_text(), prior_results)


@dataclass
class _DocumentMatches:
    """Benchmark matches accumulated for one document."""

    spans: list[Span] = field(default_factory=list)
    item_ids: set[str] = field(default_factory=set)
    longest: int = 0


class _Block:
    """A block of benchmark items, broadcast as text. Each worker builds the automaton once."""

    def __init__(self, items: list[tuple[str, str]], ngram_size: int):
        self._items = items
        self._window = ngram_size

    def scan(self, texts: pa.Array, prior_results: pa.StructArray) -> pa.StructArray:
        """Scan a batch of texts and merge the matches with the results of previous blocks."""
        matches_by_row: dict[int, _DocumentMatches] = defaultdict(_DocumentMatches)
        for row, prior in enumerate(prior_results.to_pylist()):
            if prior and prior["n_hit"]:
                spans = [(span["start"], span["stop"]) for span in prior["hit_spans"]]
                matches_by_row[row] = _DocumentMatches(
                    spans, set(prior["item_ids"]), prior["longest_match"]
                )
        words = split_words(texts, PUNCTUATION_AND_SPACE)
        for row, start, symbols in self._windows.stretches(words):
            self._windows.match(symbols, start, matches_by_row[row])

        matches = [matches_by_row[row] for row in range(len(texts))]
        spans = [_merge_spans(doc.spans) for doc in matches]
        clean_texts = [
            _remove_spans(text.as_py(), doc_spans) if doc_spans else None
            for text, doc_spans in zip(texts, spans)
        ]
        columns = {
            "n_words": pa.array(np.diff(words.offsets)),
            "n_hit": pa.array(
                [sum(stop - start for start, stop in doc_spans) for doc_spans in spans]
            ),
            "longest_match": pa.array([doc.longest for doc in matches]),
            "item_ids": pa.array(
                [sorted(doc.item_ids) for doc in matches], pa.list_(pa.string())
            ),
            "hit_spans": pa.array(spans, _SPAN_LIST_TYPE),
            "clean_text": pa.array(clean_texts, pa.string()),
        }
        return pa.record_batch(columns).to_struct_array()

    @cached_property
    def _windows(self) -> "_Windows":
        return _Windows(self._items, self._window)


class _Windows:
    """An n-gram index: a suffix automaton whose accepting states map to benchmark item ids."""

    def __init__(self, items: list[tuple[str, str]], ngram_size: int):
        texts = pa.array([text for _, text in items], pa.string())
        words = split_words(texts, PUNCTUATION_AND_SPACE)
        sequences = [
            codes.tolist() for codes in np.split(words.codes, words.offsets[1:-1])
        ]
        self._vocabulary = words.vocabulary
        self._shortest = min(
            [ngram_size, *(len(sequence) for sequence in sequences if sequence)]
        )
        self._automaton = SuffixAutomaton(sequences)
        lengths = self._automaton.lengths
        links = self._automaton.links

        # State -> n-gram length in words -> ids of the items containing that n-gram.
        self._owners: dict[int, dict[int, set[str]]] = {}
        ngram_states = self._nearest(
            {
                s
                for s in range(1, len(links))
                if lengths[links[s]] < ngram_size <= lengths[s]
            }
        )
        for (item_id, _), sequence in zip(items, sequences):
            size = min(ngram_size, len(sequence))
            for state, length in self._automaton.longest_matches(sequence):
                if length >= size:
                    accept_state = ngram_states[state] if size == ngram_size else state
                    self._owners.setdefault(accept_state, {}).setdefault(
                        size, set()
                    ).add(item_id)
        self._nearest_holder = self._nearest(set(self._owners))

    def stretches(self, words: EncodedWords) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (row, start, symbols) for each in-vocabulary run long enough to hold an n-gram.

        An out-of-vocabulary word resets the automaton to its root, so only these runs can match.
        """
        code_to_symbol = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        symbols = code_to_symbol[words.codes]
        starts, stops = find_runs(symbols >= 0, words.offsets)
        long_enough = stops - starts >= self._shortest
        starts = starts[long_enough]
        stops = stops[long_enough]
        rows = np.searchsorted(words.offsets, starts, side="right") - 1
        for row, start, stop in zip(rows.tolist(), starts.tolist(), stops.tolist()):
            yield row, start - int(words.offsets[row]), symbols[start:stop].tolist()

    def match(
        self, symbols: list[int], start: int, doc_matches: _DocumentMatches
    ) -> None:
        """Record the n-gram matches in a run that begins at word offset `start` of its document."""
        nearest = self._nearest_holder
        links = self._automaton.links
        matches = self._automaton.longest_matches(symbols)
        for stop, (state, length) in enumerate(matches, start + 1):
            accept_state = nearest[state]
            while accept_state != ROOT:
                for size, item_ids in self._owners[accept_state].items():
                    if size <= length:
                        doc_matches.spans.append((stop - size, stop))
                        doc_matches.item_ids |= item_ids
                        doc_matches.longest = max(doc_matches.longest, length)
                accept_state = nearest[links[accept_state]]

    def _nearest(self, marked_states: set[int]) -> list[int]:
        """Map each state to the first marked state on its suffix-link path (inclusive), or ROOT."""
        lengths = self._automaton.lengths
        links = self._automaton.links
        nearest = [ROOT] * len(links)
        for state in sorted(range(1, len(links)), key=lengths.__getitem__):
            nearest[state] = state if state in marked_states else nearest[links[state]]
        return nearest


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def _remove_spans(text: str, spans: list[Span]) -> str:
    content = text.encode()
    starts, stops = word_bounds(
        content, np.array([0, len(content)]), PUNCTUATION_AND_SPACE
    )
    clean_starts = [0, *(stops[stop - 1] for _, stop in spans)]
    clean_stops = [*(starts[start] for start, _ in spans), len(content)]
    return b"\n".join(
        content[begin:end] for begin, end in zip(clean_starts, clean_stops)
    ).decode()
