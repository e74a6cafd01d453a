"""Tokenize documents using a published tokenizer file."""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from skyledger.llm.corpus import split_batches

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Byte-level BPE uses this regex to split text into words before applying merges.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``tokenizers`` JSON file and the end-of-document token id.

    It is serialized with the tasks, so executors do not need access to the file.
    """

    definition: str
    end_id: int = 0

    @classmethod
    def from_file(cls, path: str | None = None, end_id: int = 0) -> "Vocabulary":
        """Load the vocabulary from ``path``, defaulting to the byte-level BPE file in ``TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        return cls(Path(path).read_text(encoding="utf-8"), end_id)


class Encoder:
    """Encodes text as ``tokenizers`` does without adding special tokens, then appends the end-of-document token.

    Plain byte-level BPE uses ``tiktoken``, which produces the same ids in a quarter of the time.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._end = np.array([vocabulary.end_id], np.uint32)
        self._general: Tokenizer | None = None
        definition = json.loads(vocabulary.definition)
        self._byte_level = (
            _build_byte_level_encoding(definition)
            if _is_plain_byte_level(definition)
            else None
        )

    @property
    def largest_id(self) -> int:
        max_vocab_id = (
            self._byte_level.max_token_value
            if self._byte_level
            else max(self._tokenizer().get_vocab().values())
        )
        return max(max_vocab_id, self._vocabulary.end_id)

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate([self._text_ids(text), self._end])

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[list[tuple[int | None, np.ndarray]]]:
        """Encode batches from ``corpus.select_content_bytes``, yielding small lists of (doc_id, ids)."""
        for batch in split_batches(batches):
            texts = (
                content.decode(errors="replace")
                for content in batch["content"].to_pylist()
            )
            yield list(zip(batch["doc_id"].to_pylist(), map(self.encode, texts)))

    def _text_ids(self, text: str) -> np.ndarray:
        if self._byte_level:
            try:
                return self._byte_level.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                # tiktoken's regex engine fails on runs of about a million similar characters; fall back to tokenizers.
                pass
        return np.array(
            self._tokenizer()
            .encode_batch_fast([text], add_special_tokens=False)[0]
            .ids,
            np.uint32,
        )

    def _tokenizer(self) -> Tokenizer:
        if self._general is None:
            self._general = Tokenizer.from_str(self._vocabulary.definition)
            self._general.no_truncation()
            self._general.no_padding()
        return self._general


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer only merges bytes within words and assigns token ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(not token["special"] for token in definition["added_tokens"]),
        *(
            token[name]
            for token in definition["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _build_byte_level_encoding(definition: dict) -> tiktoken.Encoding:
    # A byte-level vocabulary maps visible Latin-1 bytes to themselves and all others to code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    code_point_to_byte = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    special_tokens = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in definition["model"]["vocab"].items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
