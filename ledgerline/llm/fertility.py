"""Quality rules on texts, with tokeniser fertility as the last word.

A vocabulary made from real text covers real text with few tokens.  Texts that
need many tokens for their length, fall back to single bytes often, or use very
few different tokens are rejected, by limits for the script they are mostly in.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from ledgerline.llm.batches import append_columns
from ledgerline.llm.tokens import byte_encoding, vocabulary_path

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
MIN_WORDS, MAX_REPEATED_PERCENT, RUN_WORDS = 10, 20, 5
SYMBOLS, BLANKS = "#*$%&|<>", " \t\n\r\x0b\x0c"
#: Per script: lowest and highest characters per token, highest share of tokens that are fallback bytes, lowest
#: token entropy as a share of the highest possible for the length.
LIMITS = {
    "latin": (1.3, 9.0, 0.10, 0.35),
    "cyrillic": (0.9, 9.0, 0.10, 0.35),
    "han": (0.35, 4.0, 0.60, 0.35),
    "other": (0.3, 9.0, 0.80, 0.35),
}
SCRIPTS = {"cyrillic": re.compile("[Ѐ-ԯ]"), "han": re.compile("[぀-ヿ㐀-鿿가-힯]"),
           "other": re.compile("[԰-᷿ꀀ-꯿]")}


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word runs that the text has twice or more, the first included."""
    runs = list(zip(*[words[at:] for at in range(RUN_WORDS)]))
    if len(set(runs)) == len(runs):
        return 0
    seen, total, covered = Counter(runs), 0, 0
    for at, run in enumerate(runs):
        if seen[run] > 1:
            total += at + RUN_WORDS - max(covered, at)
            covered = at + RUN_WORDS
    return total


def repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


@lru_cache(maxsize=2)
def known_characters(path: str) -> frozenset[str]:
    """Characters with a piece of their own; all others are written as fallback bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return frozenset(piece for piece in map(model.id_to_piece, range(model.vocab_size())) if len(piece) == 1) | set(" \n")


def script_of(text: str) -> str:
    """The script that over a third of the text is in; Latin if there is none."""
    if text.isascii():
        return "latin"
    counts = {name: len(pattern.findall(text)) for name, pattern in SCRIPTS.items()}
    name = max(counts, key=counts.get)
    return name if 3 * counts[name] > len(text) else "latin"


def fertility(text: str, encoding, known: frozenset[str]) -> tuple[float, float, float]:
    """Characters per token, share of fallback bytes among tokens, and token entropy as a share of its maximum."""
    tokens = np.sort(np.array(encoding.encode_ordinary(text), np.int32))
    if not len(tokens):
        return 0.0, 0.0, 0.0
    unknown = set(text) - known
    fallback = sum(text.count(letter) * len(letter.encode()) for letter in unknown)
    counts = np.diff(np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1], [True]])))
    share = counts / len(tokens)
    most = math.log2(min(len(tokens), 1024)) or 1.0
    return len(text) / len(tokens), fallback / (fallback + len(tokens)), float(-(share * np.log2(share)).sum() / most)


def within_limits(text: str, measured: tuple[float, float, float]) -> bool:
    least, most, fallback, entropy = LIMITS[script_of(text)]
    return least <= measured[0] <= most and measured[1] <= fallback and measured[2] >= entropy


def check_quality(docs: DataFrame, text: str = "text", tokenizers: str | None = None) -> DataFrame:
    """``docs`` with the figures and the verdict of the quality rules.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``chars_per_token``, ``fallback_share``,
    ``token_entropy``, ``base_failed`` (under ten words, or over a fifth of them in
    repeated runs) and ``kept``.  Texts that fail the base rules are not
    tokenised and have null fertility; null texts count as empty and fail.
    """

    def start():
        encoding = byte_encoding(vocabulary_path(BYTE_VOCABULARY, tokenizers))
        known = known_characters(vocabulary_path(PIECE_VOCABULARY, tokenizers))

        def judge(text: str) -> tuple:
            raw = text.encode()
            words = raw.split()
            repeated = repeated_words(words)
            failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
            measured = (None,) * 3 if failed else fertility(text, encoding, known)
            return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
                    repeated_lines(raw), repeated, *measured, failed, not failed and within_limits(text, measured))

        return lambda values: [*zip(*[judge(value or "") for value in values.to_pylist()])] if len(values) else [()] * 10

    return append_columns(docs, text, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                      "n_repeat_words long, chars_per_token double, fallback_share double, "
                                      "token_entropy double, base_failed boolean, kept boolean", start)
