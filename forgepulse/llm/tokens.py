"""Encode text to token ids using a Hugging Face ``tokenizers`` definition file."""

import hashlib
import json
import os
import re
import zlib
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

from forgepulse.llm.batches import lengths_to_offsets

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Pre-tokenization regex that byte-level BPE applies before merging.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_END_PATTERN = re.compile(r"\S\s")
LONG_RUN_THRESHOLD = 4096


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer that is serialised with each task, so only the driver needs its file.

    ``version`` combines the file name with a digest of its contents.
    """

    version: str
    packed_definition: bytes

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Load a ``tokenizers`` file, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        definition = file.read_bytes()
        digest = hashlib.sha256(definition).hexdigest()[:12]
        return cls(f"{file.stem}@{digest}", zlib.compress(definition, 1))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. No special tokens are added."""
        ids = list(map(_load_encoder(self.packed_definition).encode, texts.to_pylist()))
        return np.concatenate(ids, dtype="<u4"), lengths_to_offsets(
            [len(row) for row in ids]
        )


class _Encoder:
    """Encodes plain byte-level BPE with ``tiktoken``, which produces the same ids much faster.

    Falls back to ``tokenizers`` for other tokenizer types, texts that contain a special token,
    and texts with a very long unbroken run, on which ``tiktoken`` takes quadratic time.
    """

    def __init__(self, definition: str) -> None:
        self._general = tokenizers.Tokenizer.from_str(definition)
        self._general.no_truncation()
        self._general.no_padding()
        config = json.loads(self._general.to_str())
        self._specials = [token["content"] for token in config["added_tokens"]]
        self._fast = _to_tiktoken_encoding(config)

    def encode(self, text: str) -> np.ndarray:
        chunk_starts = range(0, len(text) - LONG_RUN_THRESHOLD, LONG_RUN_THRESHOLD)
        if (
            self._fast
            and all(
                WORD_END_PATTERN.search(text, start, start + LONG_RUN_THRESHOLD)
                for start in chunk_starts
            )
            and not any(special in text for special in self._specials)
        ):
            return self._fast.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert plain byte-level BPE with ids in merge order to ``tiktoken``, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
        or any(model.get(option) for option in unsupported)
    ):
        return None
    # In the vocabulary, printable bytes map to themselves and the rest to code points from U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {
        chr(code_point): byte
        for code_point, byte in (
            *zip(printable, printable),
            *enumerate(non_printable, 256),
        )
    }
    vocabulary = model["vocab"]
    merged = ["".join(pair) for pair in model["merges"]]
    if not char_to_byte.keys() <= vocabulary.keys() or merged != sorted(
        set(merged), key=vocabulary.get
    ):
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): vocabulary[token]
        for token in (*char_to_byte, *merged)
    }
    return tiktoken.Encoding(
        "", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@lru_cache(maxsize=1)
def _load_encoder(packed_definition: bytes) -> _Encoder:
    return _Encoder(zlib.decompress(packed_definition).decode())
