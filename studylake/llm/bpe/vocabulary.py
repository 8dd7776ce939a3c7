"""A byte-level BPE tokenizer loaded from a JSON file in the ``tokenizers`` library format."""

import hashlib
import json
import os
import re
import struct
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

from studylake.llm.bpe.automaton import TokenAutomaton

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Byte-level pre-tokenization regex, with placeholders for letters, numbers and whitespace.
_SPLIT_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 64


class _WordEncodingCache(dict[str, bytes]):
    """Cache of token ids by word. When full, it evicts the newest half of its entries, because
    the most frequent words tend to be seen first."""

    def __init__(self, automaton: TokenAutomaton) -> None:
        self._automaton = automaton

    def __missing__(self, word: str) -> bytes:
        token_ids = self._automaton.encode(word.encode())
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        if len(self) >= _MAX_CACHED_WORDS:
            for _ in range(_MAX_CACHED_WORDS // 2):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed_ids
        return packed_ids


@dataclass(frozen=True)
class Tokenizer:
    """A compiled BPE tokenizer. ``version`` combines the file name and content hash. ``added``
    holds the added tokens, such as end-of-text, that are matched before pre-tokenization.
    """

    version: str
    automaton: TokenAutomaton
    added: dict[str, int]
    split: re.Pattern
    split_basic_plane: re.Pattern

    def encode(self, text: str) -> bytes:
        """Return the token ids of ``text``, packed as little-endian 32-bit integers."""
        packed_ids: list[bytes] = []
        for index, segment in enumerate(self._added_pattern.split(text)):
            if index % 2:
                packed_ids.append(struct.pack("<I", self.added[segment]))
                continue
            # BMP-only character classes compile to bitmaps, which match several times faster.
            is_bmp_only = segment.isascii() or not _NON_BMP_PATTERN.search(segment)
            words = (self.split_basic_plane if is_bmp_only else self.split).findall(
                segment
            )
            packed_ids.append(b"".join(map(self._words.__getitem__, words)))
        return b"".join(packed_ids)

    @cached_property
    def _words(self) -> _WordEncodingCache:
        return _WordEncodingCache(self.automaton)

    @cached_property
    def _added_pattern(self) -> re.Pattern:
        longest_first = sorted(self.added, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a local tokenizer file, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.

    Raises unless it is a plain byte-level BPE. Truncation and padding settings are ignored.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    return _compile_tokenizer(file.stem, file.read_bytes())


@lru_cache(maxsize=2)
def _compile_tokenizer(name: str, content: bytes) -> Tokenizer:
    config = json.loads(content)
    _require_byte_level(config)
    vocab = config["model"]["vocab"]
    char_to_byte = _build_char_to_byte_map()
    if not char_to_byte.keys() <= vocab.keys():
        raise ValueError("the vocabulary lacks a token for some byte")
    added = {token["content"]: token["id"] for token in config["added_tokens"]}
    token_bytes = [b""] * (max(*vocab.values(), *added.values()) + 1)
    for token, token_id in (vocab | added).items():
        token_bytes[token_id] = (
            token.encode() if token in added else bytes(map(char_to_byte.get, token))
        )

    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    merges = ((vocab[left], vocab[right], vocab[left + right]) for left, right in pairs)
    return Tokenizer(
        version=f"{name}@{hashlib.sha256(content).hexdigest()[:12]}",
        automaton=TokenAutomaton.compile(token_bytes, merges),
        added=added,
        split=_compile_split_pattern(0x110000),
        split_basic_plane=_compile_split_pattern(0x10000),
    )


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or any(map(model.get, model_options))
        or config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalizer, prefix or dropout is supported"
        )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map each token character to the byte it encodes. Printable Latin-1 characters map to their
    own code points, and the remaining bytes are assigned code points starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(code_point): byte
        for code_point, byte in enumerate(non_printable, start=0x100)
    }


def _compile_split_pattern(code_point_limit: int) -> re.Pattern:
    """Compile the pre-tokenization regex. Character classes vary by Unicode version, so they are
    taken from the ``tokenizers`` library to match its token ids for every code point.
    """
    from tokenizers import Regex, normalizers

    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, code_point_limit)]))

    def build_ranges(char_class: str) -> str:
        runs = normalizers.Replace(Regex(f"[^{char_class}]+"), "\0").normalize_str(
            all_chars
        )
        return "".join(f"{run[0]}-{run[-1]}" for run in runs.split("\0") if run)

    return re.compile(
        _SPLIT_PATTERN_TEMPLATE.format(
            **{
                name: build_ranges(char_class)
                for name, char_class in _CHARACTER_CLASSES.items()
            }
        )
    )
