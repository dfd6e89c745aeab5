"""BPE encoding and decoding that matches the output of the `tokenizers` library.

The library supplies only the normaliser and pre-tokenizer defined in the tokenizer file; token ids
come from `prefix_encoder`. All operators work row by row, without a shuffle.
"""

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from balcao.llm.arrays import from_lists, lengths_to_offsets, row_sums, to_lists
from balcao.llm.columns import sanitized_text, expand_struct
from balcao.llm.prefix_encoder import PrefixEncoder
from balcao.llm.tasks import make_arrow_udf
from balcao.llm.tokenizing import ID_LIST_TYPE, ChunkCache, pack_ids, read_tokenizer

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `token_ids` by encoding `text` without truncation, padding or extra special tokens.

    Null or empty text yields no ids. Special tokens that appear in the text map to their own ids.
    Time and memory are linear in the text length. Duplicate rows are each encoded.
    """
    spark = docs.sparkSession
    codec = spark.sparkContext.broadcast(BpeCodec(read_tokenizer(tokenizer_path)))
    encode_udf = make_arrow_udf(
        spark, lambda texts: codec.value.encode(texts), "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(sanitized_text()))


def decode(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, keeping special tokens.

    Null arrays are treated as empty, and null or unknown ids are skipped. If the tokenizer file
    defines no decoder, the raw vocabulary tokens are joined with spaces.
    """
    spark = df.sparkSession
    codec = spark.sparkContext.broadcast(BpeCodec(read_tokenizer(tokenizer_path)))
    decode_udf = make_arrow_udf(spark, lambda ids: codec.value.decode(ids), "string")
    return df.withColumn("decoded", decode_udf(col("token_ids")))


def round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode each text in one step to show what the tokenizer preserves.

    Adds `decoded` and `token_bytes`, the ids packed as little-endian unsigned 32-bit integers.
    """
    spark = docs.sparkSession
    codec = spark.sparkContext.broadcast(BpeCodec(read_tokenizer(tokenizer_path)))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        columns = {"token_bytes": pack_ids(ids), "decoded": codec.value.decode(ids)}
        return pa.record_batch(columns).to_struct_array()

    round_trip_udf = make_arrow_udf(
        spark, encode_and_decode, "struct<token_bytes: binary, decoded: string>"
    )
    return expand_struct(docs, round_trip_udf(sanitized_text()))


class BpeCodec:
    """A byte-level BPE tokenizer that is serialised as JSON and builds its lookup tables lazily."""

    def __init__(self, definition: str):
        _check_supported(json.loads(definition))
        self._definition = definition

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of non-null texts as token ids."""
        return self._cache.encode(texts)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        id_to_bytes, separator = self._spellings
        ids, offsets = from_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        tokens = id_to_bytes.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(id_to_bytes)))
        )
        n_valid = row_sums(tokens.is_valid().to_numpy(zero_copy_only=False), offsets)
        joined = pc.binary_join(
            to_lists(tokens.drop_null(), lengths_to_offsets(n_valid)), separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    @cached_property
    def _cache(self) -> ChunkCache:
        spec = json.loads(self._definition)
        return ChunkCache(_ChunkEncoder(spec), _get_added_tokens(spec))

    @cached_property
    def _spellings(self) -> tuple[pa.Array, bytes]:
        """The id-to-bytes lookup table and the separator used to join tokens."""
        spec = json.loads(self._definition)
        vocab = spec["model"]["vocab"] | _get_added_tokens(spec)
        alphabet = _build_byte_alphabet() if spec["decoder"] else {}
        id_to_bytes = np.full(max(vocab.values()) + 1, None)
        for token, token_id in vocab.items():
            is_byte_level = all(char in alphabet for char in token)
            id_to_bytes[token_id] = (
                bytes(map(alphabet.get, token)) if is_byte_level else token.encode()
            )
        return pa.array(id_to_bytes, pa.binary()), b"" if spec["decoder"] else b" "


class _ChunkEncoder:
    """Splits on special tokens, normalises and pre-tokenizes the rest, and encodes each word."""

    def __init__(self, spec: dict):
        model = spec["model"]
        merges = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._words = PrefixEncoder(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        empty_vocab_spec = spec | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(empty_vocab_spec))
        self._normalise = (
            tokenizer.normalizer.normalize_str if spec["normalizer"] else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special_ids = _get_added_tokens(spec)
        tokens_by_length = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, tokens_by_length)) or '(?!)'})"
        )

    def __call__(self, chunks: list[str]) -> pa.ListArray:
        return pa.array([self._encode(chunk) for chunk in chunks], ID_LIST_TYPE)

    def _encode(self, chunk: str) -> list[int]:
        ids = []
        for part in self._special.split(chunk):
            if part in self._special_ids:
                ids.append(self._special_ids[part])
            else:
                for word, _ in self._split(self._normalise(part)):
                    ids += self._words.encode(word)
        return ids


def _get_added_tokens(spec: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in spec["added_tokens"]}


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 maps to itself; others use U+0100 up."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped_bytes = sorted(set(range(256)).difference(visible_bytes))
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + index): byte for index, byte in enumerate(remapped_bytes)
    }


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    for token in spec["added_tokens"]:
        unsupported += [name for name in _UNSUPPORTED_TOKEN_OPTIONS if token.get(name)]
    step_types = [
        step.get("type") for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ]
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    base_tokens = {
        char + suffix for char in _build_byte_alphabet() for suffix in suffixes
    }
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in step_types
        or base_tokens - model["vocab"].keys()
    ):
        unsupported.append("a model other than BPE over all bytes")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"a {spec['decoder']['type']} decoder")
    if unsupported:
        raise ValueError(
            f"The tokenizer uses what is not supported: {', '.join(unsupported)}."
        )
