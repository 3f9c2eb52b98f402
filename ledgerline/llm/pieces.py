"""SentencePiece encoding that knows which bytes of the text each piece stands for.

A model first rewrites a text by its compiled character map: from each place on,
the longest sequence that the map knows is replaced.  This is done here, and the
source of every written byte is recorded.  The rewritten text is then cut into
pieces, and each piece is projected back to a span of bytes of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from ledgerline.llm.batches import append_columns
from ledgerline.llm.tokens import vocabulary_path

MODEL = "piece_bpe_32k.model"
#: How a model writes a space inside its pieces.
SPACE = "▁"
#: White space as byte-level vocabularies know it.
WHITE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: Normaliser settings, added to a model, that make it take texts as they are: no map, no space in front, all spaces kept.
AS_IT_IS = bytes([3 << 3 | 2, 6, 2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0])
#: Characters after which a long text is cut at the next word, and texts encoded at a time.
PART_CHARS, BATCH_ROWS = 1 << 16, 500


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a serialised protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            yield tag >> 3, message[at:at + size]
            at += size


def read_character_map(compiled: bytes) -> dict[str, str]:
    """Sequences and their replacements, from a double-array trie followed by the replacements' texts."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled, "<u4", size // 4, 4), compiled[4 + size:]
    shift = (units & 512) >> 6
    offset = (units >> 10) << shift
    letters = np.arange(1, 256, dtype=np.uint32)
    rules, waiting = {}, [(b"", int(offset[0]))]
    while waiting:
        prefix, place = waiting.pop()
        near = place ^ letters
        near_units = units[np.minimum(near, len(units) - 1)]
        for letter in letters[(near < len(units)) & (near_units & 0x800000FF == letters)].tolist():
            node = place ^ letter
            key, after = prefix + bytes([letter]), node ^ int(offset[node])
            if units[node] >> 8 & 1:
                start = int(units[after]) & 0x7FFFFFFF
                rules[key.decode()] = texts[start:texts.index(b"\0", start)].decode()
            waiting.append((key, after))
    return rules


class Normaliser:
    """Rewrites a text as a model does before cutting it, and records where each byte comes from.

    Models with white space at the end of words or with user-defined symbols are refused.
    """

    def __init__(self, model: bytes):
        settings = {}
        for part, value in fields(model):
            values = dict(fields(value)) if part < 4 else {}
            if part == 1 and values.get(3) == 4 or part == 2 and values.get(24):
                raise ValueError("models with user-defined symbols or white space at the end of words are not supported")
            if part == 3:
                settings = values
        self.rules = read_character_map(settings.get(2, b""))
        self.leading_space, self.single_spaces = bool(settings.get(3, 1)), bool(settings.get(4, 1))
        self.longest: dict[str, int] = {}
        for key in self.rules:
            self.longest[key[0]] = max(len(key), self.longest.get(key[0], 0))

    def rewritten(self, text: str) -> tuple[str, np.ndarray | None]:
        """The text after the longest known prefix at each place was replaced, and the source of its bytes if it changed."""
        if self.longest.keys().isdisjoint(text):
            return text, None
        parts, sources, at, byte = [], [], 0, 0
        while at < len(text):
            for size in range(self.longest.get(text[at], 0), 0, -1):
                if text[at:at + size] in self.rules:
                    written = self.rules[text[at:at + size]]
                    sources.append(np.full(len(written.encode()), byte))
                    break
            else:
                size, written = 1, text[at]
                sources.append(np.arange(byte, byte + len(written.encode())))
            parts.append(written)
            byte += len(text[at:at + size].encode())
            at += size
        return "".join(parts), np.append(np.concatenate(sources), byte)

    def __call__(self, text: str) -> tuple[str, np.ndarray | None]:
        """Rewritten text, spaces included, and for each of its bytes and its end the place in the original.

        No places are given if they are the same, but for a space that was put in front.
        """
        written, source = self.rewritten(text)
        if self.single_spaces and (written[:1] == " " or written[-1:] == " " or "  " in written):
            data = np.frombuffer(written.encode(), np.uint8)
            source = np.arange(len(data) + 1) if source is None else source
            blank, end = data == 32, source[-1]
            kept = np.flatnonzero(~blank | ~np.append(True, blank[:-1]))
            if len(kept) and blank[kept[-1]]:
                kept, end = kept[:-1], source[kept[-1]]
            source, written = np.append(source[kept], end), data[kept].tobytes().decode()
        if self.leading_space and written:
            written = " " + written
            source = source if source is None else np.append(source[:1], source)
        return written, source


def word_breaks(names: Iterable[str]) -> str:
    """White space that no piece has after a letter: texts can be cut in front of it without changing their pieces."""
    pairs, breaks = {pair for name in names for pair in zip(name, name[1:]) if pair[1] in WHITE}, set(WHITE)
    while joined := {white for before, white in pairs if white in breaks and before not in breaks}:
        breaks -= joined
    return "".join(sorted(breaks))


class PieceEncoder:
    """Cuts texts into the pieces of a model and finds the bytes of each piece."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = file.read()
        self.normalise = Normaliser(model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.cutter = sentencepiece.SentencePieceProcessor(model_proto=model + AS_IT_IS)
        #: What each piece spells; the unknown piece spells whatever it stands for.
        self.spelt = [bytes([int(name[3:5], 16)]) if self.cutter.is_byte(number) else name.replace(SPACE, " ").encode()
                      for number, name in enumerate(map(self.cutter.id_to_piece, range(self.cutter.vocab_size())))]
        self.sizes = np.array(list(map(len, self.spelt)))
        breaks = re.escape(word_breaks(name.decode(errors="replace") for name in self.spelt))
        self.next_word = re.compile(f"(?<=[^{breaks}])(?=[{breaks}])" if breaks else r"\Z")

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces, and where in the UTF-8 bytes of ``text`` each ends; the next one starts there."""
        written, source = self.normalise(text)
        ids = self.cut(written)
        if SPACE in written or (ids == self.cutter.unk_id()).any():
            sizes = np.array([size for part in self._parts(written) for size in self._measured(part)])
        else:
            sizes = self.sizes[ids]
        ends = np.cumsum(sizes, dtype=np.int64)
        return ids, source[ends] if source is not None else np.maximum(ends - self.normalise.leading_space, 0)

    def cut(self, written: str) -> np.ndarray:
        """Ids of the pieces of a text that is normalised already."""
        return np.concatenate([np.zeros(0, np.int32), *map(self.cutter.encode_as_numpy, self._parts(written))])

    def _parts(self, text: str) -> Iterator[str]:
        """The text in parts of bounded size, cut between words, where no piece reaches across."""
        at = 0
        while at < len(text):
            cut = self.next_word.search(text, at + PART_CHARS) if len(text) - at > PART_CHARS else None
            end = cut.start() if cut else len(text)
            yield text[at:end]
            at = end

    def _measured(self, text: str) -> Iterator[int]:
        """Sizes where they depend on the text: of unknown letters, and of a letter that looks like the mark of a space."""
        data, at = text.encode(), 0
        for number, name in zip(self.cutter.encode(text), self.cutter.encode(text, out_type=str), strict=True):
            start = at
            for letter in "." if self.cutter.is_byte(number) else name:
                at += 1 if letter == SPACE and data[at] == 32 else len(letter.encode())
            yield at - start


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    """A list column whose values are kept as one array."""
    ends = np.cumsum([0] + [len(part) for part in parts])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*parts, []]).astype(np.int32)))


def encode_pieces(docs: DataFrame, text: str = "text", tokenizers: str | None = None, model: str = MODEL,
                  with_end: bool = True) -> DataFrame:
    """``docs`` with the SentencePiece pieces of each text and the bytes they stand for.

    Adds ``piece_ids`` and ``piece_ends``: a piece covers the bytes from the end
    of the one before (0 for the first) to its own, in the UTF-8 form of the
    text.  ``with_end`` adds the end mark, which covers nothing.  Bytes of an
    unchanged letter that has no piece are pieces of one byte each.  Null texts
    count as empty and have no piece but the end mark.  All other rows and
    columns pass through, repeated rows too; columns named like the new ones are replaced.
    """

    def start():
        encode = piece_encoder(vocabulary_path(model, tokenizers))
        last = [encode.library.eos_id()] * with_end

        def work(values):
            ids, ends = [], []
            for value in values.to_pylist():
                found, until = encode(value or "")
                ids.append(np.append(found, last))
                ends.append(np.append(until, until[-1:] if len(until) else [0])[:len(ids[-1])])
            return [_lists(ids), _lists(ends)]
        return work

    return append_columns(docs, text, "piece_ids array<int>, piece_ends array<int>", start, rows=BATCH_ROWS)


def _read_back(frame: DataFrame, ids: str, tokenizers: str | None, model: str, fields: str, describe) -> DataFrame:
    """``frame`` with what ``describe`` makes of each list of ids and the text that it spells."""

    def start():
        library = piece_encoder(vocabulary_path(model, tokenizers)).library

        def work(values):
            bounds, numbers = values.offsets.to_numpy(), values.values.to_numpy()
            lists = [numbers[begin:end].tolist() for begin, end in zip(bounds, bounds[1:])]
            return [*zip(*[describe(listed, library.decode(listed) if listed else "") for listed in lists])]
        return work

    return append_columns(frame, ids, fields, start, rows=BATCH_ROWS)


def decode_pieces(frame: DataFrame, ids: str = "piece_ids", tokenizers: str | None = None, model: str = MODEL) -> DataFrame:
    """``frame`` with ``decoded``, the text that the pieces in ``ids`` spell; null and empty lists spell an empty one."""
    return _read_back(frame, ids, tokenizers, model, "decoded string", lambda listed, text: (text,))


def digest_pieces(frame: DataFrame, ids: str = "piece_ids", tokenizers: str | None = None, model: str = MODEL) -> DataFrame:
    """``frame`` with ``n_tokens`` and digests of the ids, joined by spaces, and of the text that they spell."""
    def digests(listed: list[int], text: str) -> tuple[int, str, str]:
        return len(listed), sha256(" ".join(map(str, listed)).encode()).hexdigest(), sha256(text.encode()).hexdigest()

    return _read_back(frame, ids, tokenizers, model, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)
