"""Fast encoding that produces the same token IDs as the ``tokenizers`` library.

The library spends most of its time on normalization, pre-tokenization and offset tracking. A
tokenizer that discards whitespace encodes each word independently, so results can be cached per
distinct word. Purely alphabetic words also need no pre-tokenization: they are normalized with a
per-character lookup table and passed directly to the tokenizer's model.
"""

import re
from array import array
from collections.abc import Callable

from tokenizers import Tokenizer

from tapeworks.llm.workers import BoundedCache

_WORD_CACHE_SIZE = 600_000

_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_MARKS = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_MARKS}]*)")

# The fast path is only used if it exactly reproduces the tokenizer's IDs for this text.
_PROBE_TEXT = " ".join(
    [
        " It's  1 2 , . a\tb\nc\x0bd\x0ce\r\n",
        _LETTERS,
        *(f"theRe{m} Once{m}{m}" for m in _MARKS),
    ]
).encode()


def load_encoder(tokenizer_file: str) -> Callable[[bytes], bytes]:
    """Return an encoder from UTF-8 text to packed uint32 token IDs that adds no special tokens."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> bytes:
        encoding = tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    has_preprocessing = (
        tokenizer.normalizer is not None and tokenizer.pre_tokenizer is not None
    )
    if not has_preprocessing or any(map(_PLAIN_WORD.match, added_tokens)):
        return encode
    encode_cached = _make_cached_word_encoder(tokenizer, encode)
    return (
        encode_cached if encode_cached(_PROBE_TEXT) == encode(_PROBE_TEXT) else encode
    )


def _make_cached_word_encoder(
    tokenizer: Tokenizer, encode: Callable
) -> Callable[[bytes], bytes]:
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    char_map = {
        ord(c): "".join(piece for piece, _ in pre_tokenize(normalize(c)))
        for c in _LETTERS
    }
    tokenize = tokenizer.model.tokenize

    def encode_word(word: bytes) -> bytes:
        word_match = _PLAIN_WORD.fullmatch(word.decode(errors="replace"))
        if not word_match:
            return encode(word)
        letters, punctuation = word_match.groups()
        if punctuation:
            return word_cache[letters.encode()] + word_cache[punctuation.encode()]
        return array(
            "I", [token.id for token in tokenize(letters.translate(char_map))]
        ).tobytes()

    word_cache = BoundedCache(encode_word, _WORD_CACHE_SIZE)
    return lambda text: b"".join(map(word_cache.__getitem__, text.split()))
