"""The ready-made corpus jobs on a small made-up corpus, held against brute force and the named libraries."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from shopvigil.llm import jobs
from shopvigil.llm.byte_bpe import SPLIT_PATTERN

WORDS = {"en": "the of and to in is that was it for with on as are this river stone window letter garden",
         "de": "der die das und ist nicht von mit den ein eine auf für sich Fluss Stein Fenster Brief Garten"}


def _text(rng: random.Random, lang: str, n: int) -> str:
    words = [rng.choice(WORDS[lang].split()) for _ in range(n)]
    return "".join(w + rng.choice([" ", " ", " ", ", ", ".\n"]) for w in words)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, dict[int, tuple]]:
    """Folder with small tables, and the documents as (text, lang) by id."""
    rng, docs = random.Random(9), {}
    shared = _text(rng, "en", 70)
    for i in range(120):
        lang = rng.choice(["en", "de"])
        text = _text(rng, lang, rng.choice([0, 3, 60, 90, 400]))
        docs[i] = (text + shared if i % 9 == 0 else text, lang if i % 5 else None)
    docs |= {200: (docs[4][0], None), 201: (None, None), 202: ("", "en"), 203: ("12 %% 34", None),
             204: ("MIT License " + _text(rng, "en", 5000), "en"), 205: (docs[7][0] + " x", None)}
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, (t, lang) in docs.items()],
                          "doc_id long, text string, lang string, source string, n_chars long"
                          ).repartition(3).write.parquet(f"{folder}/documents.parquet")
    html = ["<p>x</p>" * 200, None, "", "short", "<p>x</p>" * 200, "short", "é" * 600, "<p>x</p>" * 200]
    spark.createDataFrame([(i, f"https://Example.org/es/{i}", h) for i, h in enumerate(html)],
                          "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    vectors = [([float(x) for x in np.random.default_rng(i % 40).normal(size=32)], i % 3 or None) for i in range(90)]
    spark.createDataFrame(
        [(i, v, label) for i, (v, label) in enumerate([*vectors, (None, 1)])],
        "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder, docs


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(spark, corpus):
    folder, docs = corpus
    first = defaultdict(lambda: 10**9)
    texts = {i: _words(text) for i, (text, _) in docs.items()}
    runs = {i: [tuple(w[j:j + 13]) for j in range(len(w) - 12)] for i, w in texts.items()}
    for i, found in runs.items():
        for run in found:
            first[run] = min(first[run], i)
    for row in jobs.repeated_passages(spark, folder).collect():
        words = _words(docs[row.doc_id][0])
        gone = {k for j, run in enumerate(runs[row.doc_id]) if first[run] < row.doc_id for k in range(j, j + 13)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert tuple(row)[:4] == (row.doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_archived_pages(spark, corpus):
    rows = {r.page_id: r for r in jobs.archived_pages(spark, corpus[0]).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        i: ("revisit", 7) if i in (0, 4) else ("response", None) for i in range(8)}
    assert rows[6].payload_bytes == 1200 and rows[6].payload_digest == hashlib.sha1(("é" * 600).encode()).hexdigest()


def test_packed_sequences(spark, corpus):
    folder, docs = corpus
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, (t, _) in docs.items()}
    rows, filled = jobs.packed_sequences(spark, folder).collect(), defaultdict(list)
    for r in rows:
        piece = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes()
        assert (zlib.crc32(piece), len(ids[r.doc_id])) == (r.ids_crc32, r.doc_tokens)
        filled[r.sequence_id].append((r.offset, r.length))
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.length))
    for spans, total in [*((sorted(p), len(ids[i])) for i, p in pieces.items()),
                         *((sorted(f), sum(n for _, n in f)) for f in filled.values())]:
        assert [start for start, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))]
        assert sum(n for _, n in spans) == total
    assert set(pieces) == set(ids) and max(sum(n for _, n in f) for f in filled.values()) <= 4096


def test_token_lengths(spark, corpus):
    folder, docs = corpus
    model = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))
    for r in jobs.token_lengths(spark, folder).collect():
        text = docs[r.doc_id][0] or ""
        n = len(model.encode(text))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 4096)


def test_encoded_documents(spark, corpus):
    folder, docs = corpus
    with open(jobs.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    model = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in jobs.encoded_documents(spark, folder).collect():
        text = docs[r.doc_id][0] or ""
        ids = np.array(model.encode_ordinary(text), "<u4").tobytes()
        assert (r.n_tokens * 4, r.ids_sha256) == (len(ids), hashlib.sha256(ids).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_document_languages(spark, corpus):
    folder, docs = corpus
    rows = jobs.document_languages(spark, folder).collect()
    assert len(rows) == len(docs)
    for r in rows:
        text = docs[r.doc_id][0]
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        if not re.search(r"[^\W\d_]", text or ""):
            assert r.lang_pred == "und"
        elif len(_words(text)) > 50 and r.doc_id % 9:  # not mixed
            votes = Counter({lang: sum(w.strip(",.") in known.split() for w in _words(text))
                             for lang, known in WORDS.items()})
            assert r.lang_pred == votes.most_common(1)[0][0]


def test_coded_vectors(spark, corpus):
    rows = jobs.coded_vectors(spark, corpus[0]).collect()
    assert {r.vec_id for r in rows} == set(range(90)) and len({r.codebooks_sha256 for r in rows}) == 1
    total = Counter()
    for r in rows:
        assert re.fullmatch("[0-9a-f]{32}", r.code)
        total[r.vec_id % 3] += r.error
    assert all(r.label_error == total[r.vec_id % 3] for r in rows)


def test_license_labels(spark, corpus):
    rows = {r.doc_id: r for r in jobs.license_labels(spark, corpus[0]).collect()}
    assert (rows[204].n_base, rows[204].first_word, rows[204].base_labels, rows[204].labels) == (1, 0, "mit", "mit")
    assert {r.labels for i, r in rows.items() if i != 204} == {""}


def test_pipeline_keeps_clean_texts_once(spark, corpus):
    folder, docs = corpus
    given = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, given, folder)
        assert kept.columns == given.columns
        spark.createDataFrame(kept.collect(), given.schema).write.parquet(f"{folder}/{name.replace(' ', '-')}")
        given = spark.read.parquet(f"{folder}/{name.replace(' ', '-')}")
    left = {r.doc_id: r.text for r in given.collect()}
    assert not {200, 201, 202, 203, 205} & set(left)  # copies, and texts without content
    assert 204 in left and os.path.isdir(folder)
    packed = corpus_pipeline.pack_sequences(spark, given, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(left)
