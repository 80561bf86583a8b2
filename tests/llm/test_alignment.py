"""Aligned tokens against a plain version that looks at every token's end."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from lakeforge.llm import alignment


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def aligner(files):
    return alignment.Aligner(*files)


def plain_alignment(aligner, text):
    """(n_a, n_b, digest, links) of a text, token by token."""
    whole = f" {text}".encode()
    a = aligner.a.plain.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = aligner.b.encode(text) if text else []
    a_bytes, b_bytes = ([table.joined(np.array([i]))[0] for i in ids] for table, ids in ((aligner.a_table, a), (aligner.b_table, b)))
    if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
        return 0, 0, "", []
    groups, links, own, other, a_end, b_end = [], [], [], [], 0, 0
    rest = list(zip(b, b_bytes))
    for i, token in zip(a, a_bytes):
        own.append(i)
        a_end += len(token)
        while b_end < a_end:
            j, piece = rest.pop(0)
            other.append(j)
            b_end += len(piece)
        if a_end == b_end:
            groups.append(f"{','.join(map(str, own))}|{','.join(map(str, other))}")
            links.append((own[-1], other[-1]))
            own, other = [], []
    return len(a), len(b), hashlib.sha256(";".join(groups).encode()).hexdigest(), links


# Made-up pieces of text: white space of all kinds, control strings, signs that a tokenizer may change.
PIECES = [*"aabcdeé ,.!'\n\t  019<>\0\x1c", " ", "▁", "<0x41>", "<s>", "<|endoftext|>", "　", "漢", "\r\n", " the", "ing", "﻿", "é", "ﬁ"]


def test_random_texts(aligner):
    rng = random.Random(3)
    for _ in range(300):
        texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 14))) for _ in range(rng.randint(1, 60))]
        found = aligner.align(texts)
        links = [Counter() for _ in texts]
        for text, a, b, times in zip(*(x.tolist() for x in (found.text, found.a, found.b, found.times))):
            links[text][a, b] = times
        plain = [plain_alignment(aligner, text) for text in texts]
        assert [*zip(found.n_a, found.n_b, found.digests, links)] == [(a, b, digest, Counter(pairs)) for a, b, digest, pairs in plain]
        assert found.n_groups.tolist() == [len(pairs) for *_, pairs in plain]


def test_long_white_space_and_words(aligner):
    texts = [" " * 200_000 + "x", "\n" * 1_000_000, "a" * 200_000]
    assert aligner.align(texts).n_a.tolist() == [len(aligner.a.plain.encode(f" {t}", add_special_tokens=False).ids) for t in texts]


def test_counts_over_a_corpus_with_copies(spark, files, aligner):
    texts = ["The cat sat. The cat ran.", "A cat!", "A cat!", "A cat!", None, "", "▁ is lost", "café cat"]
    rows = [(n, text, 0, "x") for n, text in enumerate(texts)] + [(1, "repeated id", 0, "x"), (None, "no id", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copies int, links string")
    plain = [plain_alignment(aligner, text) for _, text, *_ in rows]
    counts = Counter(link for p in plain for link in p[3])
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    expected = [
        (row[0], n_a, n_b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest)
        for row, (n_a, n_b, digest, links) in zip(rows, plain)
    ]
    found = [tuple(r) for r in alignment.align_tokenizers(docs, *files).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert alignment.align_tokenizers(docs.limit(0), *files).count() == 0
