"""Token correspondence against a token-by-token computation."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from jobtide.llm.token_alignment import align_tokens
from jobtide.session import run_folder

# Texts made up for the test: repeats, runs of spaces, marks that a side cannot give back, special names.
TEXTS = {
    1: "the cat and the hat",
    2: "the cat and the hat",
    3: "  two  spaces \n and\ttabs ",
    4: "Étion ngữ 漢字 🙂 naïve",
    5: "a▁b is not a b",
    6: "",
    7: None,
    8: "text with <|endoftext|> and <s> or <unk> in it",
    9: " ",
    10: "unbelievable hyperparameterisation of the cat's tokenisation, 12345!",
    11: "line\n\n \n of the　cat x\x00y",
    12: "tail ",
    13: "a\nb the\n cat \nand the",
}


def _pieces(tokenizer, model, text):
    """``(bytes, id)`` of both sides' tokens."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    tokenizer.encode_special_tokens = True
    encoded = tokenizer.encode(" " + text, add_special_tokens=False)
    a = [(bytes(letter[c] for c in t), i) for t, i in zip(encoded.tokens, encoded.ids)]
    b = []
    for i in model.encode(text):
        piece = model.id_to_piece(i)
        b.append((bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode(), i))
    return a, b


def _expected(files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizer, model = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    found, holders = {}, defaultdict(set)
    for doc_id, text in TEXTS.items():
        groups, links = [], Counter()
        if text:
            a, b = _pieces(tokenizer, model, text)
            whole = (" " + text).encode()
            if b"".join(x for x, _ in a) == whole == b"".join(x for x, _ in b):
                ends = [{sum(len(x) for x, _ in side[: k + 1]) for k in range(len(side))} for side in (a, b)]
                start = 0
                for end in sorted(ends[0] & ends[1]):
                    sides = []
                    for side in (a, b):
                        at, ids = 0, []
                        for data, i in side:
                            if start <= at < end:
                                ids.append(i)
                            at += len(data)
                        sides.append(ids)
                    groups.append(sides)
                    links.update((x, y) for x in sides[0] for y in sides[1])
                    start = end
        for pair in links:
            holders[pair].add(doc_id)
        found[doc_id] = groups, links
    highest = defaultdict(int)
    for (a, _), docs in holders.items():
        highest[a] = max(highest[a], len(docs))
    rows = []
    for doc_id, (groups, links) in found.items():
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append(
            (
                doc_id,
                sum(len(a) for a, _ in groups),
                sum(len(b) for _, b in groups),
                len(groups),
                sum(links.values()),
                sum(n for pair, n in links.items() if len(holders[pair]) == highest[pair[0]]),
                sum(n * len(holders[pair]) for pair, n in links.items()),
                hashlib.sha256(text.encode()).hexdigest() if groups else "",
            )
        )
    return sorted(rows)


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.mark.parametrize("slice_bytes", [1, 60, 1 << 20])
def test_equals_token_by_token_computation(spark, files, slice_bytes):
    rows = [(i, text, "clash", 5) for i, text in TEXTS.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, n long").repartition(3)
    found = align_tokens(spark, docs, run_folder(spark, "align"), *files, slice_bytes=slice_bytes)
    assert sorted(tuple(r) for r in found.collect()) == _expected(files)


def test_repeated_ids_and_empty_table(spark, files):
    docs = spark.createDataFrame([(1, "one row"), (1, "another one row"), (None, "no id")], "doc_id long, text string")
    found = align_tokens(spark, docs, run_folder(spark, "align"), *files).collect()
    assert sorted((r.doc_id is None, r.n_a) for r in found) == [(False, 2), (False, 3), (True, 2)]
    assert align_tokens(spark, docs.where("doc_id = 2"), run_folder(spark, "align"), *files).count() == 0
