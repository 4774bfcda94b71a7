"""Encode text as token IDs using the vocabulary from a ``tokenizers`` JSON file."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern that a byte-level BPE tokenizer uses to split text into words before merging bytes.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level BPE vocabulary. The rest map to code points starting at 256.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """A serializable tokenizer definition that can be broadcast, so executors do not need the tokenizer file.

    For plain byte-level BPE, ``ranks`` maps each token's bytes to its ID, which lets tiktoken compute the same
    IDs about five times as fast as ``tokenizers``. Special token strings in the text are encoded as special tokens.
    """

    definition: str
    ranks: dict[bytes, int] | None
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a tokenizer file from the driver's local filesystem."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(Tokenizer.from_str(definition).to_str())
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        if not _is_plain_byte_bpe(config):
            return cls(definition, None, special)
        remapped_bytes = sorted(set(range(256)).difference(_VISIBLE_BYTES))
        to_bytes = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
        tokens = {
            token: rank
            for token, rank in config["model"]["vocab"].items()
            if token not in special
        }
        return cls(
            definition,
            {
                t.translate(to_bytes).encode("latin-1"): rank
                for t, rank in tokens.items()
            },
            special,
        )

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function that encodes text as uint32 token IDs, without truncation, padding or BOS/EOS tokens."""
        if self.ranks is None:
            return self._general_encoder()
        encoding = tiktoken.Encoding(
            "bpe",
            pat_str=_WORD_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special,
        )

        def encode(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                # tiktoken's regex engine fails on about a million consecutive whitespace characters.
                return self._general_encoder()(text)

        return encode

    def _general_encoder(self) -> Callable[[str], np.ndarray]:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer is byte-level BPE with no extra processing and merges ordered by token ID."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer["use_regex"]
    ):
        return False
    options = [config["normalizer"], pre_tokenizer["add_prefix_space"]]
    options += [
        model[name]
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    has_every_byte = sum(len(token) == 1 for token in model["vocab"]) == 256
    return not any(options) and has_every_byte and merged_ids == sorted(set(merged_ids))
