"""Token alignment against a plain version that compares every pair of tokens. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from driftcast.llm.bpe import byte_letters
from driftcast.llm.token_alignment import align_tokenizers

TEXTS = [None, "", " ", "One", "The quick brown fox.", "The quick brown fox.", "Zwölf große Bäume\n\n  stehen\tda", "日本語 😀 naïve",
         "a▁b", "x" * 3000, "if <|endoftext|> </s> <0x41> then", "1234567 + 89 = ?!?!", "\u0085 \x00 é"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    if not all(map(os.path.exists, paths)):
        pytest.skip("TOKENIZER_DIR holds no vocabulary files")
    return paths


def plain(texts, paths):
    a_side, b_side = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a_side.encode_special_tokens = True
    byte_of = {c: b for b, c in enumerate(byte_letters())}

    def b_bytes(i):
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()

    def spans(ids, raw_of):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at + len(raw_of(i))))
            at = out[-1][2]
        return out

    a_bytes = lambda i: bytes(byte_of[c] for c in a_side.id_to_token(i))
    rows, counts = [], Counter()
    for text in texts:
        raw = (" " + (text or "")).encode()
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        if b"".join(map(a_bytes, a)) != raw or b"".join(map(b_bytes, b)) != raw:
            a, b = [], []
        a, b = spans(a, a_bytes), spans(b, b_bytes)
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        counts.update(links)
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        written = ";".join("|".join(",".join(str(t[0]) for t in side if low < t[2] <= high) for side in (a, b))
                           for low, high in zip([0, *cuts], cuts))
        rows.append((len(a), len(b), len(cuts), links, hashlib.sha256(written.encode()).hexdigest() if a else ""))
    top = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    return [(n_a, n_b, groups, len(links), sum(counts[k] == top[k[1]] for k in links), sum(counts[k] for k in links), sha)
            for n_a, n_b, groups, links, sha in rows]


@pytest.mark.parametrize("most_pairs", [10 ** 6, 0])
def test_alignment_equals_a_comparison_of_all_tokens(spark, files, most_pairs):
    with open(files[0], encoding="utf-8") as f, open(files[1], "rb") as g:
        definition, model = f.read(), g.read()
    docs = spark.createDataFrame([(i + 2 ** 60, t, 1) for i, t in enumerate(TEXTS)] + [(None, "One", 1)],
                                 "doc_id long, text string, n_a int").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in align_tokenizers(docs, definition, model, most_pairs=most_pairs).collect()}
    expected = plain(TEXTS + ["One"], files)
    assert [got[i + 2 ** 60] for i in range(len(TEXTS))] + [got[None]] == expected
    assert align_tokenizers(docs.limit(0), definition, model, most_pairs=most_pairs).count() == 0
