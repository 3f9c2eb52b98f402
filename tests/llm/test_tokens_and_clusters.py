"""Clustering, piece encoding and token alignment against brute force and the tokeniser libraries, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerline.llm import alignment, centroids, pieces
from ledgerline.llm.tokens import byte_letters, vocabulary_path

TEXTS = ["", None, " ", "one two", "one two", "  two  spaces\n\n  and lines ", "odd▁mark ▁", "nul\x00 and </s> <0x41> <unk>",
         "crlf\r\nline  x", "中文字符 и кириллица \U0001F600", "it's 3,141 'll  don't", "tab\tand　wide\xa0space",
         "<|endoftext|> stays", "word " * 3000, "字" * 500, "é \x1c! \x85 end"]


def made_vectors(spark):
    draw = random.Random(4)
    rows = [(number, [draw.uniform(-1, 1) + number % 5 for _ in range(64)]) for number in range(300)]
    rows += [rows[3], (900, None), (901, [0.5] * 63), (902, [math.nan] + [0.5] * 63), (903, [math.inf] + [0.5] * 63),
             (904, [None] + [0.5] * 63), (None, [0.25] * 64)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(centroids, "BLOCK_COLUMNS", 24)  # the last block is narrower
    rows, frame = made_vectors(spark)
    kept = [(name, [math.floor(64 * float(np.float32(x))) for x in vector]) for name, vector in rows
            if vector and len(vector) == 64 and None not in vector and all(map(math.isfinite, vector))]
    named = sorted((row for row in kept if row[0] is not None), key=lambda row: hashlib.sha256(f"1:{row[0]}".encode()).hexdigest())
    centres = [vector for _, vector in named[:16]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, centre)), number) for number, centre in enumerate(centres))[::-1]
    for _ in range(3):
        groups = defaultdict(list)
        for _, vector in kept:
            groups[nearest(vector)[0]].append(vector)
        for number, members in groups.items():
            centres[number] = [sum(column) // len(members) for column in zip(*members)]
    found, made = centroids.cluster_vectors(frame.repartition(3))
    assert made.tolist() == centres
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((name, *nearest(vector)) for name, vector in kept), key=str)
    report = centroids.cluster_report(found, made).collect()
    assert {row.inertia for row in report} == {sum(nearest(vector)[1] for _, vector in kept)}
    assert {row.cluster: row.centroid_sha256 for row in report} == {
        number: hashlib.sha256(",".join(map(str, centres[number])).encode()).hexdigest() for number in {row.cluster for row in report}}


def test_few_and_no_vectors(spark):
    _, frame = made_vectors(spark)
    assert centroids.cluster_report(*centroids.cluster_vectors(frame.where("false"))).count() == 0
    found, made = centroids.cluster_vectors(frame.where("vec_id < 3"))
    assert len(made) == 3 and found.where("distance = 0").count() == 3
    with pytest.raises(ValueError):
        centroids.on_grid(np.array([1e30]), 64)


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(pieces, "PART_CHARS", 7)
    encode = pieces.PieceEncoder(vocabulary_path(pieces.MODEL))
    for text in filter(None, TEXTS):
        assert encode(text)[0].tolist() == encode.library.encode(text)


def test_pieces_equal_the_library_and_cover_the_text(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(pieces.MODEL))
    docs = spark.createDataFrame([(text, "kept", "old") for text in TEXTS], "text string, source string, piece_ids string")
    rows = pieces.decode_pieces(pieces.encode_pieces(docs)).collect()
    assert len(rows) == len(TEXTS) and {row.source for row in rows} == {"kept"}
    for row in rows:
        text = row.text or ""
        ids = library.encode(text, add_eos=True)
        assert (row.piece_ids, row.decoded) == (ids, library.decode(ids))
        data, begins = text.encode(), [0, *row.piece_ends]
        assert row.piece_ends[-1] == len(data)
        for number, begin, end in zip(ids, begins, row.piece_ends):
            if library.is_byte(number):
                assert library.id_to_piece(number) == f"<0x{data[begin]:02X}>" and end == begin + 1
            elif "▁" not in text:
                assert data[begin:end].decode().replace(" ", "▁") in (library.id_to_piece(number), library.id_to_piece(number)[1:], "")
    digests = pieces.digest_pieces(pieces.encode_pieces(docs.where("text is null"))).first()
    assert (digests.n_tokens, digests.ids_sha256) == (1, hashlib.sha256(b"2").hexdigest())
    assert pieces.decode_pieces(pieces.encode_pieces(docs.where("false"))).count() == 0


def test_character_map_rewrites_like_the_library():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    own, draw = pieces.Normaliser(library.serialized_model_proto()), random.Random(1)
    letters = "ab   é éﬁ ｱ ﾞ　\t\x01가각①™"
    for _ in range(1500):
        text = "".join(draw.choices(letters, k=draw.randrange(12)))
        written, source = own(text)
        expected, places = library.normalize(text, with_offsets=True)
        assert written.replace(" ", "▁") == expected
        if source is not None and written:  # the library counts letters; the space in front stands for nothing
            heads = np.cumsum([0] + [len(letter.encode()) for letter in written])
            assert [len(text.encode()[:source[head]].decode()) for head in heads][1:] == list(places)[1:]


def brute_force_alignment(texts):
    first = Tokenizer.from_file(vocabulary_path(alignment.BYTE_MODEL))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(pieces.MODEL))
    letters, counts, made = byte_letters(), Counter(), []
    for text in texts:
        data = (" " + (text or "")).encode()
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        spelt_a = [bytes(letters[letter] for letter in first.id_to_token(number)) for number in a]
        spelt_b = [bytes([int(second.id_to_piece(n)[3:5], 16)]) if second.is_byte(n)
                   else second.id_to_piece(n).replace("▁", " ").encode() for n in b]
        if not text or b"".join(spelt_a) != data or b"".join(spelt_b) != data:
            made.append((0, 0, "", None, []))
            continue
        ends_a, ends_b = ({sum(map(len, side[:at + 1])): at for at in range(len(side))} for side in (spelt_a, spelt_b))
        groups, links, at, to = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            groups.append(",".join(map(str, a[at:ends_a[end] + 1])) + "|" + ",".join(map(str, b[to:ends_b[end] + 1])))
            at, to = ends_a[end] + 1, ends_b[end] + 1
            links.append((b[to - 1], a[at - 1]))
        counts.update(links)
        groups = ";".join(groups)
        made.append((len(a), len(b), hashlib.sha256(groups.encode()).hexdigest(), groups, links))
    best = defaultdict(int)
    for (token, _), count in counts.items():
        best[token] = max(best[token], count)
    return [(a, b, len(links), len(links), sum(counts[link] == best[link[0]] for link in links),
             sum(counts[link] for link in links), digest, groups) for a, b, digest, groups, links in made]


@pytest.mark.parametrize("run_links, fan_in", [(1 << 20, 32), (50, 2)])
def test_alignment_matches_brute_force(spark, monkeypatch, run_links, fan_in):
    monkeypatch.setattr(alignment, "RUN_LINKS", run_links)  # many small runs, merged in several steps
    monkeypatch.setattr(alignment, "FAN_IN", fan_in)
    texts = [text and text[:600] for text in TEXTS]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    monkeypatch.setattr(alignment, "SLICE_CHARS", run_links)
    found = alignment.align_tokens(docs, with_groups=True).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in found] == brute_force_alignment(texts)
    assert alignment.align_tokens(docs.where("false")).count() == 0
