"""Encode text as token ids (little-endian uint32) using a Hugging Face ``tokenizers`` tokenizer."""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wattshed.llm.batches import release_memory
from wattshed.llm.words import encode_utf8

ID_BYTES = 4
MAX_CACHED_WORDS = 450_000

# Preprocessing config of tokenizers that lowercase the text, drop whitespace and encode each word independently.
WORDWISE_PIPELINE_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PUNCTUATION_AFTER_LETTER = re.compile(
    rb"[!#$%&*,.:;?](?:(?<=[a-z].)|(?<=\xc3[^\x97\xb7].))"
)
# Byte-level tokenizers map printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_UNPRINTABLE = [
    code for code in range(256) if code == 0x20 or not chr(code).isprintable()
]
_BYTE_TO_UNICODE = {code: code for code in range(256)}
_BYTE_TO_UNICODE |= {
    code: 0x100 + offset for offset, code in enumerate(_UNPRINTABLE) if code >= 0x80
}


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], list[bytes]]:
    """Return a function that encodes texts as packed token ids, with no added special tokens, truncation or padding."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _supports_wordwise_encoding(tokenizer):
        return _WordwiseEncoder(tokenizer)
    return lambda texts: [_encode(tokenizer, text or "") for text in texts.to_pylist()]


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    stages = {name: getattr(tokenizer, name) for name in WORDWISE_PIPELINE_CONFIG}
    config = {
        name: json.loads(stage.__getstate__())
        for name, stage in stages.items()
        if stage is not None
    }
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return config == WORDWISE_PIPELINE_CONFIG and all(
        re.fullmatch(r"<[\w|/]+>", token.content) for token in added_tokens
    )


class _WordwiseEncoder:
    """Encodes and caches each distinct word. Gives the same ids as encoding whole texts, several times faster."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(
            pa.array(map(_prenormalize_text, encode_utf8(texts)), pa.string())
        )
        num_cached = min(len(self._words), MAX_CACHED_WORDS)
        dict_encoded = pa.concat_arrays(
            [self._words[:num_cached], words.flatten()]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids[:num_cached], self._encode_words(self._words[num_cached:])]
        )
        ids = pa.ListArray.from_arrays(
            words.offsets, self._ids.take(dict_encoded.indices[num_cached:])
        )
        release_memory()
        return pc.binary_join(ids, b"").to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. Latin words only need lowercasing and byte mapping, so they bypass the full pipeline."""
        is_latin = pc.match_substring_regex(words, _LATIN_WORD)
        tokenize = self._tokenizer.model.tokenize
        latin_bytes = b" ".join(encode_utf8(pc.utf8_lower(words.filter(is_latin))))
        mapped_words = latin_bytes.decode("latin-1").translate(_BYTE_TO_UNICODE).split()
        latin_ids = pa.array(
            (pack_ids([token.id for token in tokenize(word)]) for word in mapped_words),
            pa.binary(),
        )
        other_ids = (
            _encode(self._tokenizer, word)
            for word in words.filter(pc.invert(is_latin)).to_pylist()
        )
        combined_ids = pa.concat_arrays([pa.array(other_ids, pa.binary()), latin_ids])
        return combined_ids.take(pc.sort_indices(pc.sort_indices(is_latin)))


def _prenormalize_text(text: bytes) -> bytes:
    """Apply the preprocessing steps that are cheap in bulk and reduce the number of distinct words.

    Skip lowercasing if the text may contain a special token or a combining mark that composes with only one case.
    """
    if not (b"<" in text or b"\xcc" in text or b"\xcd" in text):
        text = text.lower()
    return _PUNCTUATION_AFTER_LETTER.sub(rb" \g<0>", text)
