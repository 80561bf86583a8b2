"""The operators as applied to whole tables, and the corpus pipeline."""

import hashlib
import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from lakeforge.llm import queries

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))) % 10 == 0


def plain_personal_data(text):
    """Spans (start, kind, end) by the plain patterns."""
    kept = (
        lambda m: True,
        lambda m: all(int(part) <= 255 for part in m[0].split(".")),
        lambda m: 14 <= len(re.sub(r"\D", "", m[0])) <= 19 and luhn(re.sub(r"\D", "", m[0])),
        lambda m: 10 <= len(re.sub(r"\D", "", m[0])) <= 15,
    )
    return sorted((m.start(), kind, m.end()) for kind, pattern in enumerate((EMAIL, IP, CARD, PHONE)) for m in pattern.finditer(text) if kept[kind](m))


def texts_of(folder):
    docs = pd.read_parquet(os.path.join(folder, "documents.parquet"))
    return [(None if pd.isna(i) else int(i), t if isinstance(t, str) else "") for i, t in zip(docs.doc_id, docs.text)]


def test_personal_data_counts_and_digest(spark, sf_dir, odd_dir):
    kinds = ("email", "ip", "card", "phone")
    for folder in (sf_dir, odd_dir):
        expected = []
        for i, text in texts_of(folder):
            spans = plain_personal_data(text)
            counts = tuple(sum(k == kind for _, k, _ in spans) for kind in range(4))
            digest = ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in spans)
            expected.append((i, *counts, hashlib.sha256(digest.encode()).hexdigest()))
        found = [tuple(r)[:6] for r in queries.personal_data(spark, folder).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)
        assert sum(sum(row[1:5]) for row in found) > 50


def test_token_files_hold_every_text(spark, odd_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, start = [], 0
    for i, text in sorted(texts_of(odd_dir), key=lambda row: (row[0] is not None, row)):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.token_files(spark, odd_dir).collect()), key=lambda r: r[1]) == expected


def test_pipeline_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    final = corpus_pipeline.run(spark, small_dir).collect()
    known = {r.doc_id for r in docs.select("doc_id").collect()}
    assert 0 < len({r.doc_id for r in final}) <= len(known) and {r.doc_id for r in final} <= known
    ordered = sorted(final, key=lambda r: r.start)
    assert [r.start for r in ordered] == [0, *np.cumsum([r.n_tokens for r in ordered])[:-1]]
    leaked = {r.doc_id for r in queries.benchmark_leaks(spark, small_dir).collect()}
    assert not leaked & {r.doc_id for r in final}
