"""Byte-level BPE using dynamic programming over prefixes instead of applying merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is
*compatible*, meaning that the pair's text encodes to that same pair (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). Each prefix of a text therefore has a unique last token:
the suffix token that is compatible with the last token of the preceding text. An Aho-Corasick
automaton enumerates the suffix tokens, and backtracking through the stored last tokens recovers
the encoding.

Token ids match the ``tokenizers`` library with ``add_special_tokens=False`` and no truncation or
padding. ``tokenizer_file`` is a ``tokenizers`` JSON file and must be available on every executor.
"""

import json
import re
import sys
from array import array
from functools import lru_cache, partial
from itertools import accumulate, groupby
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from tapeworks.llm.columns import wrap_row, text_or_empty, unwrap_row
from tapeworks.llm.workers import BoundedCache, WorkerResource, apply_to_batches

# Byte-level pre-tokenization pattern; L, N and S are the letter, number and whitespace classes.
_PRE_TOKEN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# Bytes that map to their own code point in a vocabulary; the rest map sequentially from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Model and added-token options that are unsupported because they would change the token ids.
_MODEL_EXTRAS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_EXTRAS = ("single_word", "lstrip", "rstrip")

_WORD_CACHE_SIZE = 330_000
_PAIR_CACHE_SIZE = 160_000


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``. Null or empty text yields an empty array.

    Rows are encoded independently, in time linear in the text length even for a single long word.
    Special token strings are encoded as their token ids.
    """
    _read_tokenizer(tokenizer_file)
    ids = apply_to_batches(
        partial(_encode, tokenizer_file), "array<int>", text_or_empty().cast("binary")
    )
    return docs.withColumn("ids", ids)


def decode_ids(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text decoded from each row's ``ids``, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    _read_tokenizer(tokenizer_file)
    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array())
    decoded = apply_to_batches(partial(_decode, tokenizer_file), "string", ids)
    return df.withColumn("decoded", decoded)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids``, using one Python worker per task instead of two."""
    _read_tokenizer(tokenizer_file)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = _encode(tokenizer_file, texts)
        return pa.StructArray.from_arrays(
            [ids, _decode(tokenizer_file, ids)], ["ids", "decoded"]
        )

    return_type = "struct<ids: array<int>, decoded: string>"
    wrapped_df = wrap_row(
        docs,
        coded=apply_to_batches(round_trip, return_type, text_or_empty().cast("binary")),
    )
    return unwrap_row(
        wrapped_df, ids=F.col("coded.ids"), decoded=F.col("coded.decoded")
    )


def _encode(tokenizer_file: str, texts: pa.Array) -> pa.Array:
    with _ENCODER.use(tokenizer_file) as encoder:
        ids = [
            encoder.encode(text.decode(errors="replace")) for text in texts.to_pylist()
        ]
    offsets = pa.array(
        accumulate((len(packed) // 4 for packed in ids), initial=0), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), np.int32))


def _decode(tokenizer_file: str, ids: pa.Array) -> pa.Array:
    token_bytes = _load_token_bytes(tokenizer_file)
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    indices = np.where(
        (flat_ids >= 0) & (flat_ids < len(token_bytes)), flat_ids, len(token_bytes) - 1
    )
    offsets = pc.subtract(ids.offsets, ids.offsets[0])
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes.take(indices)), b""
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


class _Encoder:
    def __init__(self, tokenizer_file: str):
        tokenizer = _read_tokenizer(tokenizer_file)
        vocabulary = tokenizer["model"]["vocab"]
        self._size = {token_id: len(token) for token, token_id in vocabulary.items()}
        # A merged token has the rank of the merge that creates it; single bytes precede all merges.
        self._rank = {vocabulary[char]: -1 for char in _unicode_to_bytes()}
        self._halves: dict[int, tuple[int, int]] = {}
        self._merge_rank: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(_parse_merges(tokenizer)):
            pair, merged_id = (vocabulary[left], vocabulary[right]), vocabulary[
                left + right
            ]
            # Skip merges whose inputs can never be adjacent, since their tokens are unreachable.
            if all(
                token_id in self._rank for token_id in pair
            ) and self._are_compatible(pair, rank):
                (
                    self._rank[merged_id],
                    self._halves[merged_id],
                    self._merge_rank[pair],
                ) = (rank, pair, rank)

        self._suffixes = ahocorasick.Automaton()
        for token, token_id in vocabulary.items():
            if token_id in self._rank:
                pattern = _token_to_bytes(token).decode("latin-1")
                self._suffixes.add_word(pattern, (token_id, len(pattern)))
        self._suffixes.make_automaton()

        char_classes = {
            "L": _expand_character_class(r"\p{L}"),
            "N": _expand_character_class(r"\p{N}"),
            "S": _expand_character_class(r"\s"),
        }
        self._pre_tokens = re.compile(_PRE_TOKEN.format(**char_classes)).findall
        # A pre-token never spans a word and its trailing whitespace, so ids can be cached per word.
        self._words = re.compile("[{S}]*+[^{S}]+|[{S}]+".format(**char_classes)).findall
        self._special = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._ids_of_word = BoundedCache(self._encode_word, _WORD_CACHE_SIZE)
        self._compatible = BoundedCache(self._are_compatible, _PAIR_CACHE_SIZE)

    def encode(self, text: str) -> bytes:
        """Return the token ids of ``text``, packed as 32-bit integers."""
        packed = []
        for i, segment in enumerate(self._around_special.split(text)):
            if i % 2:
                packed.append(array("i", [self._special[segment]]).tobytes())
            else:
                packed += map(self._ids_of_word.__getitem__, self._words(segment))
        return b"".join(packed)

    def _encode_word(self, word: str) -> bytes:
        pre_tokens = self._pre_tokens(word)
        if len(pre_tokens) > 1:
            return b"".join(map(self._ids_of_word.__getitem__, pre_tokens))

        last_token_ids = []
        prefix_len = 0
        compatible = self._compatible
        for end, (token_id, size) in self._suffixes.iter(
            word.encode().decode("latin-1")
        ):
            if end == prefix_len and (
                size > end or compatible[last_token_ids[end - size], token_id]
            ):
                last_token_ids.append(token_id)
                prefix_len += 1

        ids = array("i")
        while prefix_len:
            ids.append(token_id := last_token_ids[prefix_len - 1])
            prefix_len -= self._size[token_id]
        ids.reverse()
        return ids.tobytes()

    def _are_compatible(
        self, pair: tuple[int, int], rank_limit: int = sys.maxsize
    ) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the pair's token boundary.

        The tokens' own merges are undone in reverse order. At each step, the two tokens at the
        boundary must have no merge that precedes the one just undone. Ties go to the leftmost merge.
        """
        left, right = pair
        while self._merge_rank.get((left, right), rank_limit) >= rank_limit:
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            if left_rank > right_rank:
                rank_limit = left_rank
                left = self._halves[left][1]
            elif right_rank >= 0:
                rank_limit = right_rank + 1
                right = self._halves[right][0]
            else:
                return True
        return False


_ENCODER = WorkerResource(_Encoder, idle_seconds=20)


@lru_cache(maxsize=1)
def _load_token_bytes(tokenizer_file: str) -> pa.Array:
    """Return token bytes indexed by id, with a trailing empty entry for unknown ids."""
    tokenizer = _read_tokenizer(tokenizer_file)
    bytes_by_id = {
        token_id: _token_to_bytes(token)
        for token, token_id in tokenizer["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: _token_to_bytes(token["content"])
        for token in tokenizer["added_tokens"]
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)],
        pa.binary(),
    )


def _read_tokenizer(tokenizer_file: str) -> dict:
    """Load a tokenizer config, raising ``ValueError`` unless it is plain byte-level BPE."""
    tokenizer = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, _MODEL_EXTRAS),
        *(token[flag] for token in tokenizer["added_tokens"] for flag in _TOKEN_EXTRAS),
    ]
    is_supported = (model.get("type"), pre_tokenizer.get("type")) == (
        "BPE",
        "ByteLevel",
    ) and not any(unsupported_options)
    if not is_supported or not _unicode_to_bytes().keys() <= model["vocab"].keys():
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    known_tokens = set(_unicode_to_bytes())
    for left, right in _parse_merges(tokenizer):
        if (
            left not in known_tokens
            or right not in known_tokens
            or left + right in known_tokens
        ):
            raise ValueError(
                f"the merges of {tokenizer_file} are not in the order of training"
            )
        known_tokens.add(left + right)
    return tokenizer


def _parse_merges(tokenizer: dict) -> list[list[str]]:
    merges = tokenizer["model"]["merges"]
    return [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]


@lru_cache(maxsize=1)
def _unicode_to_bytes() -> dict[str, int]:
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    remapped = {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | remapped


def _token_to_bytes(token: str) -> bytes:
    byte_values = list(map(_unicode_to_bytes().get, token))
    return token.encode() if None in byte_values else bytes(byte_values)


def _expand_character_class(character_class: str) -> str:
    """Expand a regex character class into the code point ranges that ``tokenizers`` matches.

    The library's Unicode version may differ from Python's.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    class_filter = normalizers.Replace(Regex(f"[^{character_class}]+"), "")
    chunks = (
        chunk.tobytes().decode("utf-32-le") for chunk in np.array_split(code_points, 17)
    )
    members = map(ord, "".join(map(class_filter.normalize_str, chunks)))
    runs = (
        list(run)
        for _, run in groupby(enumerate(members), lambda pair: pair[1] - pair[0])
    )
    return "".join(f"\\U{run[0][1]:08x}-\\U{run[-1][1]:08x}" for run in runs)
