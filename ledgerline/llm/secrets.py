"""Secrets in texts: fixed patterns, and strings that a tokeniser cannot compress.

Words and identifiers cost few tokens for their length; random strings cost many.
A long run of key characters that yields few characters per token is therefore
taken for a secret, unless it has the form of a known kind of digest or identifier.
"""

from __future__ import annotations

import hashlib
import re
from itertools import takewhile

from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.batches import append_columns
from ledgerline.llm.tokens import byte_encoding, vocabulary_path

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

LONG = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: UUIDs, digests by length in hex digits (MD5, SHA-1, SHA-2), and names made of words and numbers.
KNOWN_FORM = re.compile(r"""(?<![0-9a-z])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}
                        |[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})(?![0-9a-z])""",
                        re.IGNORECASE | re.VERBOSE)
IDENTIFIER = re.compile(r"[_/+=-]*(?:(?:[A-Za-z]{3,}\d{0,4}|[A-Za-z]{1,2}|\d+)(?:[_/+=-]+|$))+")
WORD, PART, SEPARATORS = re.compile(r"[A-Za-z]{3,}"), re.compile(r"[A-Za-z0-9]+"), "_/+=-"
#: Characters that words may save on tokens before they end a random string among them.
WORDS_BETWEEN = 8
MIN_CHARS_PER_TOKEN = 2.0
VOCABULARY = "byte_bpe_50k.tiktoken"
MASK = "[secret]"


def find_secrets(text: str, encoding, min_chars_per_token: float = MIN_CHARS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """``(start, end, kind number)`` of every secret, in code points, by start and kind.

    The patterns match leftmost and without overlap within their kind.  A value
    assigned to a secret's name counts from 6 characters.  Random strings are
    looked for in what the patterns leave, also among the words of a path.
    """
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(*m.span(), 0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in ACCESS.finditer(text)]
    if any(len(word) >= LONG for word in text.split()):
        found += [(*m.span(), 2) for m in HEX.finditer(text)]
        known, passed = _united(span[:2] for span in found), 0
        for match in CANDIDATE.finditer(text):
            while passed < len(known) and known[passed][1] <= match.start():
                passed += 1
            for start, end in _left_over(match, known, passed):
                found += [(start + a, start + b, 3) for a, b in _random_strings(text[start:end], encoding, min_chars_per_token)]
    found.sort(key=lambda span: (span[0], span[2]))
    return found


def _united(spans) -> list[tuple[int, int]]:
    """The spans in order, those that overlap as one."""
    united = []
    for start, end in sorted(spans):
        if united and start < united[-1][1]:
            united[-1] = united[-1][0], max(end, united[-1][1])
        else:
            united.append((start, end))
    return united


def _left_over(run: re.Match, known: list[tuple[int, int]], passed: int) -> list[tuple[int, int]]:
    """Long pieces of a run outside ``known`` spans, UUIDs and digests, without separators in front.

    The first ``passed`` spans end before the run.
    """
    at, last = run.span()
    forms = [(at + m.start(), at + m.end()) for m in KNOWN_FORM.finditer(run.group())]
    inside = sorted([*takewhile(lambda span: span[0] < last, map(known.__getitem__, range(passed, len(known)))), *forms])
    pieces = []
    for start, end in [*inside, (last, last)]:
        piece = run.string[at:start].lstrip(SEPARATORS)
        if len(piece) >= LONG:
            pieces.append((start - len(piece), start))
        at = max(at, end)
    return pieces


def _random_strings(piece: str, encoding, min_chars_per_token: float) -> list[tuple[int, int]]:
    """The whole piece if it looks random, or else the stretches of its parts that do."""
    if _looks_random(piece, encoding, min_chars_per_token):
        return [(0, len(piece))]
    parts = [match.span() for match in PART.finditer(piece)]
    excess = [min_chars_per_token * len(encoding.encode_ordinary(piece[a:b])) - (b - a) for a, b in parts]
    found, at = [], 0
    while at < len(parts):
        total, most, after = 0.0, 0.0, at
        for place in range(at, len(parts)):
            total += excess[place]
            if total > most:
                most, after = total, place + 1
            if total <= max(0.0, most - WORDS_BETWEEN):
                break
        if after > at:
            start, end = parts[at][0], parts[after - 1][1]
            if end - start >= LONG and _looks_random(piece[start:end], encoding, min_chars_per_token):
                found.append((start, end))
        at = max(after, at + 1)
    return found


def _looks_random(piece: str, encoding, min_chars_per_token: float) -> bool:
    """Whether a piece yields few characters per token; of a name, only its words count."""
    if not any(map(str.isalpha, piece)):
        return False
    words = WORD.findall(piece) if IDENTIFIER.fullmatch(piece) else [piece]
    tokens = sum(len(encoding.encode_ordinary(word.lower() if word.isupper() else word)) for word in words)
    return sum(map(len, words)) < min_chars_per_token * tokens


def _listed(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame, text: str = "text", tokenizers: str | None = None,
                 min_chars_per_token: float = MIN_CHARS_PER_TOKEN) -> DataFrame:
    """``docs`` with the secrets of each text.

    Adds ``n_assign``, ``n_access``, ``n_hex``, ``n_random``, ``spans`` (every
    secret as ``kind:start:end`` in code points, by start) and ``base_sha256``, the digest of
    the spans that the patterns alone found.  A null text counts as empty and
    has none; all other rows and columns pass through, repeated rows too.
    """

    def start():
        encoding = byte_encoding(vocabulary_path(VOCABULARY, tokenizers))

        def work(values):
            found = [find_secrets(value or "", encoding, min_chars_per_token) for value in values.to_pylist()]
            counts = [[sum(1 for span in spans if span[2] == kind) for spans in found] for kind in range(4)]
            digests = [hashlib.sha256(_listed(s for s in spans if s[2] < 3).encode()).hexdigest() for spans in found]
            return [*counts, digests, [_listed(spans) for spans in found]]
        return work

    return append_columns(docs, text, "n_assign long, n_access long, n_hex long, n_random long, "
                                      "base_sha256 string, spans string", start)


def mask_secrets(docs: DataFrame, text: str = "text", length: str = "n_chars", tokenizers: str | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``.

    Overlapping secrets leave one mark.  ``length`` follows the new text where
    that column exists; texts without secrets, null texts and all other columns stay as they are.
    """
    columns = docs.columns

    def start():
        encoding = byte_encoding(vocabulary_path(VOCABULARY, tokenizers))

        def work(values):
            return [[value and masked(value, find_secrets(value, encoding)) for value in values.to_pylist()]]
        return work

    kept = append_columns(docs, text, f"`{text}` string", start)
    if length in columns:
        kind = docs.schema[length].dataType
        kept = kept.withColumn(length, F.when(F.col(length).isNotNull(), F.length(text)).cast(kind))
    return kept.select(*columns)


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join(parts) + text[at:]
