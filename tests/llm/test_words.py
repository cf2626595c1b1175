from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from clickstar.llm import words
from clickstar.llm.words import PUNCTUATION, Words


def test_spans_and_hashes_equal_a_plain_split():
    rng = random.Random(1)
    texts = [None, "", " ", "a", *("".join(rng.choices(["é", "A", "b", " ", "\n", "-", "日", "\x1c"], k=rng.randrange(40)))
                                 for _ in range(300))]
    for breaks, lower, pattern in ((words.WHITE_SPACE, False, rb"[^ \t-\r]+"), (PUNCTUATION, True, rb"[0-9a-z\x80-\xff]+")):
        column = pa.array(["skipped", *texts])[1:]
        got = Words.of(column, breaks, lower)
        want = [re.findall(pattern, (t or "").encode().lower() if lower else (t or "").encode()) for t in texts]
        cut = [[got.data[a:b].tobytes() for a, b in zip(got.start[i:j], got.end[i:j])] for i, j in zip(got.first, got.first[1:])]
        assert cut == want
        flat, hashes = [w for ws in want for w in ws], got.hashes()
        assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(np.unique(hashes))
        texts_of = [i for i, ws in enumerate(want) for _ in ws]
        assert got.whole(3).tolist() == [texts_of[i] == texts_of[i + 2] for i in range(len(texts_of) - 2)]


def test_blocks_cover_every_text_once(monkeypatch):
    monkeypatch.setattr(words, "BYTES_AT_ONCE", 10)
    column = pa.array(["x" * n for n in (3, 0, 50, 9, 1, 1)] + [None])
    assert [i for part in words.blocks(column) for i in range(7)[part]] == list(range(7))
    assert list(words.blocks(pa.array([], pa.string()))) == []


def test_spaced_words_and_sliding_minimum():
    got, at = Words.of(pa.array(["a  bb", "", "ccc\nd"])).spaced()
    assert (got.tobytes(), at.tolist()) == (b"a bb ccc d ", [0, 2, 5, 9, 11])
    values = np.array([5, 3, 9, 4, 7, 8, 1, 6])
    for width in range(1, 9):
        assert words.sliding_min(values, width).tolist() == [min(values[i:i + width]) for i in range(9 - width)]
