"""Public tokeniser vocabularies, loaded once per Python process from a folder of files."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import tiktoken

#: How the byte-level vocabularies split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 300_000


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A file of ``folder``, which defaults to the one that TOKENIZER_DIR names where the task runs."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letters by which JSON vocabularies write bytes: visible Latin-1 letters as they are, the rest from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + at): byte for at, byte in enumerate(hidden)}


@lru_cache(maxsize=4)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """Byte-level encoding of a file of base64 tokens and ranks, or of a JSON file whose tokens are numbered by rank."""
    with open(path, "rb") as lines:
        if path.endswith(".json"):
            model, letters = json.load(lines), byte_letters()
            special = {token["content"] for token in model["added_tokens"]}
            ranks = {bytes(map(letters.__getitem__, token)): rank
                     for token, rank in model["model"]["vocab"].items() if token not in special}
        else:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class TokenCounter:
    """Counts tokens of texts, remembering the counts of words seen before.

    Without runs of three or more spaces no token crosses a single space, so a
    text has as many tokens as its space-led words; other texts are encoded whole.
    """

    def __init__(self, encoding: tiktoken.Encoding):
        self.encode = encoding.encode_ordinary
        self.known: dict[str, int] = {}

    def __call__(self, text: str) -> int:
        if "   " in text:
            return len(self.encode(text))
        first, *words = text.split(" ")
        known, total = self.known, len(self.encode(first))
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in words:
            count = known.get(word)
            if count is None:
                count = known[word] = len(self.encode(" " + word))
            total += count
        return total
