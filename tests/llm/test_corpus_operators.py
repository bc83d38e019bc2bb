"""Corpus operators against plain Python on small rows, odd ones included."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopvigil.llm import jobs, packing
from shopvigil.llm.byte_bpe import SPLIT_PATTERN, decode_texts, encode_texts, read_ranks
from shopvigil.llm.embedding_dedup import grid_side, near_vectors
from shopvigil.llm.language_id import identify_languages, path, train
from shopvigil.llm.minhash_dedup import near_duplicates
from shopvigil.llm.packing import _Encoder, pack, pack_documents
from shopvigil.llm.quality_rules import judge_quality
from shopvigil.llm.substring_dedup import drop_repeated_passages
from shopvigil.llm.token_counts import count_tokens
from shopvigil.llm.url_filters import judge_urls
from shopvigil.llm.warc import assemble_captures, read_warc, write_warc
from tests.conftest import data_dir

DOCS = "doc_id long, text string, n_removed string, block string"


def _docs(seed: int, n: int = 60) -> list[tuple]:
    """Made-up texts that share passages, with odd rows and clashing columns."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "the", "Élan", "x1", "oo"]) + rng.choice(["", "", "s", "é"])
    shared = [[word() for _ in range(rng.randint(5, 40))] for _ in range(6)]
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice(shared)
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(words)))
    rows += [(n, None), (n + 1, ""), (n + 2, " \n "), (n + 3, "a " * 300), (n + 4, "a " * 40),
             (None, rows[3][1]), (5, rows[5][1]), (n + 5, rows[7][1]), (n + 6, "   b")]
    return [(i, text, "clash", "clash") for i, text in rows]


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("window", [1, 5, 13, 30])
def test_repeated_passages(spark, window):
    rows = _docs(window)
    first: dict[tuple, float] = {}
    runs = [[tuple(w[j:j + window]) for j in range(len(w) - window + 1)]
            for w in (_words(r[1]) for r in rows)]
    order = [float("inf") if r[0] is None else r[0] for r in rows]
    for i, found in zip(order, runs, strict=True):
        for run in found:
            first[run] = min(first.get(run, i), i)
    want = []
    for row, i, found in zip(rows, order, runs, strict=True):
        gone = {k for j, run in enumerate(found) if first[run] < i for k in range(j, j + window)}
        kept = [w for k, w in enumerate(_words(row[1])) if k not in gone]
        want.append((row[0], len(kept) + len(gone), len(gone), kept, row[1] is None, "clash"))
    got = drop_repeated_passages(spark.createDataFrame(rows, DOCS), window).collect()
    assert sorted(want, key=str) == sorted(
        ((r.doc_id, r.n_words, r.n_removed, _words(r.text), r.text is None, r.block) for r in got), key=str)


def test_archives_round_trip(spark, tmp_path):
    long = "<p>same</p>" * 200
    tricky = "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nWARC/1." + long
    pages = [(1, "http://a.org/x?q=1#f", long), (2, "https://b.org", long), (3, None, None), (4, "no url\n", ""),
             (5, "http://c.org/é", "short"), (6, "http://c.org", "short"), (7, "http://d.org", tricky),
             (9, "http://e.org", long), (9, "http://e.org", long), (None, "http://f.org", long), (8, "u", "WARC/1.")]
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3),
               str(tmp_path / "archive"), "2026-03-02T00:00:00Z")
    records = read_warc(spark, str(tmp_path / "archive"))
    captures = assemble_captures(records).collect()
    got = [(int(p) if (p := c.metadata.fields.get("page-id")) else None, c.response.record_type,
            c.response.payload_bytes, c.response.payload_digest) for c in captures]
    want = [(i, "revisit" if html == long and i in (1, 2) else "response", len((html or "").encode()),
             hashlib.sha1((html or "").encode()).hexdigest()) for i, _, html in pages]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert all(c.request.http_header.startswith("GET ") for c in captures)
    original = {c.response.record_id for c in captures if c.metadata.fields.get("page-id") == "9"}
    assert {c.response.refers_to for c in captures if c.response.record_type == "revisit"} <= original


def test_pages_of_their_own_are_archived_where_they_are_read(spark, tmp_path):
    pages = spark.range(0, 40, 1, 4).selectExpr(
        "id page_id", "concat('http://a.org/', id) url",
        "if(id in (3, 33), repeat('same', 300), repeat(concat('page ', id), 300)) html")
    write_warc(pages, str(tmp_path / "archive"), "2026-03-02T00:00:00Z")
    archives = [{int(i) for i in re.findall(rb"page-id: (\d+)", gzip.decompress(file.read_bytes()))}
                for file in (tmp_path / "archive").glob("*.gz")]
    assert sorted(i for ids in archives for i in ids) == list(range(40))
    for first in range(0, 40, 10):
        assert set(range(first, first + 10)) - {3, 33} in archives


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = (centres[rng.integers(0, 30, 400)] + rng.normal(size=(400, 16)) * 0.2).astype(np.float32)
    vectors[50:90] = vectors[50]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)] + [(None, rows[0][1])]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    label = np.arange(400)
    for _ in range(400):
        label = np.where(near, label, 400).min(1)
    want = {i: (near[i].sum() - 1, label[i], label[i] == i) for i in range(400)}
    want |= {1000 + i: (0, 1000 + i, True) for i in range(len(odd))} | {None: (0, None, False)}
    # Vectors of other lengths are compared with each other.
    short = {2000: [1.0, 2.0], 2001: [2.0, 4.0], 2002: [1.0, 2.0], 2003: [-1.0, 2.0], 2004: [1.0, 2.0, 3.0]}
    rows += list(short.items())
    want |= {i: (2, 2000, i == 2000) for i in (2000, 2001, 2002)} | {i: (0, i, True) for i in (2003, 2004)}
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want and len(got) == len(rows)


def test_blocks_are_copied_with_the_root_of_their_number():
    assert 2.9 < grid_side(1000) / grid_side(100) < 3.4 and grid_side(0) == 1


def test_near_documents(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randint(0, 5000)}" for _ in range(rng.randint(20, 200))] for _ in range(30)]
    texts = []
    for words in base:
        for edits in (0, 0, 1, 3, 8):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "EDIT"
            texts.append(" ".join(copy))
    rows = list(enumerate([*texts, None, "", "one Two", "ONE two", "one"]))
    sets = [{tuple(w[j:j + 3]) for j in range(len(w) - 2)} or ({tuple(w)} if w else set())
            for w in ((text or "").lower().split() for _, text in rows)]
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    got = near_duplicates(spark.createDataFrame([*rows, (None, texts[0])], "doc_id long, text string"), 3, 85)
    want = {i: (len(sets[i]), label[i], label[i] == i) for i in range(len(rows))}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got.collect()}
    assert got.pop(None)[1:] == (None, False)
    assert got == want


def _changed(rng: random.Random, words: list[str], n: int) -> list[str]:
    """``words`` with ``n`` of them replaced, each of which changes three 3-word shingles."""
    words = list(words)
    for at in rng.sample([k for k in range(4, 196, 4) if words[k].startswith("w")], n):
        words[at] = f"x{rng.getrandbits(60)}"
    return words


def test_near_documents_linked_through_one_original(spark):
    rng, original = random.Random(5), [f"w{k}" for k in range(200)]
    # The original shares 86 % with each copy; two copies share about 74 %.
    rows = [(i, " ".join(original if i == 500 else _changed(rng, original, 5))) for i in range(1001)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert len(got) == 1001 and {r.component_id for r in got} == {0}


def test_near_documents_among_pages_of_one_template(spark):
    rng, template = random.Random(6), [f"w{k}" for k in range(200)]
    # A page shares 89 % with its own copy and at most 83 % with the others.
    pages = [_changed(rng, template, 6) for _ in range(500)]
    rows = [(i, " ".join(p)) for i, p in enumerate([*pages, *[_changed(rng, p, 4) for p in pages]])]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 500 for i in range(1000)}


def test_near_documents_in_many_partitions(spark):
    rng = random.Random(7)
    page = [f"w{rng.getrandbits(60)}" for _ in range(200)]
    rows = [(1, " ".join(page)), (2, " ".join(_changed(rng, page, 4)))]
    conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "48"}
    before = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 1}


def test_packing(spark):
    sizes = [random.Random(4).randint(1, 3000) for _ in range(200)]
    packed = pack(sizes, 1024)
    assert all(n == 1024 or n & (n - 1) == 0 for n in (sum(p[2] for p in s) for s in packed))
    pieces = sorted(piece for sequence in packed for piece in sequence)
    assert [(row, at) for row, size in enumerate(sizes) for at in range(size)] == [
        (row, at) for row, start, size in pieces for at in range(start, start + size)]
    path = jobs.tokenizer_file("word_bpe_49k.json")
    rows = [(r[0], r[1]) for r in _docs(9) if r[0] not in (None, 5)] + [(99, "0 10 <|endoftext|> Á ΑΣ 0")]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), path, 2, 64).collect()
    tokenizer, ids = Tokenizer.from_file(path), {}
    for r in sorted(got, key=lambda r: r.start):
        ids[r.doc_id] = ids.get(r.doc_id, b"") + r.ids
    assert ids == {i: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
                   for i, text in rows}


ODD_TEXTS = [None, "", " ", "it's  a\n\n test ", "<s> </s> <|endoftext|>", "▁▁ a ▁b", "漢字 かな 한글",
             "😀" * 50, "word " * 9000, "x" * 30000, "a\tb\r\nc d", "1234 5,678.90 $$$"]


def test_encoder_forgets_words():
    """Workers live on between tasks, so they must not keep every word of a large corpus."""
    encoder = _Encoder(jobs.tokenizer_file("word_bpe_49k.json"))
    for start in range(0, 400_000, 20_000):  # words made up for the test
        texts = [" ".join(f"w{i}" for i in range(start, start + 20_000)), f"w0 w{start}"]
        first, again = encoder(texts), encoder(texts)
        assert first == again
    assert len(encoder._known) <= 300_000


def test_encoder_learns_each_word_once(monkeypatch):
    """Case and punctuation make no new words, and common words outlast rare ones."""
    monkeypatch.setattr(packing, "REMEMBERED", 50)
    encoder, learned = _Encoder(jobs.tokenizer_file("word_bpe_49k.json")), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: learned.extend(words) or learn(words))
    for start in range(0, 200, 10):  # rare words made up for the test
        rare = " ".join("".join(chr(97 + int(digit)) for digit in str(i)) + "zq" for i in range(start, start + 10))
        encoder([f"Stone, stone. STONE! (stone) {rare}", "été; été"])
    assert [learned.count(word) for word in ("stone", "été", "Stone,", "été;")] == [1, 1, 0, 0]


def test_encoder_equals_library():
    """Texts made up for the test, of marks that join letters, letters with odd lower case and special tokens."""
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    rng = random.Random(3)
    some = [*"aAsStTéÉßİıſKжЖΣσ漢か01'’.,!?<|>_-\u0338\u0301\u030c\x85\x1c\x0b\n\t    ",
            "<|endoftext|>", "<|ENDOFTEXT|>", "'s"]
    texts = ["".join(rng.choices(some, k=rng.randint(0, 30))) for _ in range(5000)]
    got = _Encoder(jobs.tokenizer_file("word_bpe_49k.json"))(texts).to_pylist()
    assert got == [np.array(x.ids, "<u2").tobytes() for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts(spark, name):
    path = jobs.tokenizer_file(name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        count = lambda text: len(SentencePieceProcessor(model_file=path).encode(text))
    else:
        from tokenizers import Tokenizer
        count = lambda text: len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
    got = count_tokens(spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string"), path)
    assert sorted(got.collect()) == [(i, len((t or "").encode()), count(t or "")) for i, t in enumerate(ODD_TEXTS)]


def test_byte_bpe(spark):
    import tiktoken
    path = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    encoded = encode_texts(spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string"), path)
    for row in decode_texts(encoded, path).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded == text.encode() and row.n_tokens == len(row.ids) // 4


def test_languages(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    held_out = F.col("doc_id") % 4 == 0
    model = train(docs.where(~held_out))
    judged = identify_languages(docs.where(held_out), model)
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(None, "clash"), ("", ""), ("12 $$ --", ""), ("漢字", "")], "text string, score string")
    assert [r.lang_pred for r in identify_languages(odd, model).collect()][:3] == ["und"] * 3
    mixed = " ".join(docs.where(f"lang = '{x}' and n_chars > 900").orderBy("doc_id").first().text for x in ("en", "de"))
    spans = identify_languages(spark.createDataFrame([(mixed,)], "text string"), model).first().spans
    assert {"en", "de"} <= {s.lang for s in spans} and sum(s.n_words for s in spans) == len(mixed.split())


def test_languages_change_where_a_third_is_second_best():
    # Staying in the third costs 14, changing from the first to the second 12.
    assert path(np.array([[0.0, -100, -7], [-100, 0, -7]])).tolist() == [0, 1]


def test_url_rules(spark):
    rules = [*jobs.URL_RULES, ("b.example.org", "/es/x/", "allow"), ("example.org", "/es/x/y", "block")]
    hosts = ["org", "example.org", "b.example.org", "a.b.EXAMPLE.org", "badexample.org", "x.com", "com", "a..com", "",
             "org,example", "example,org.org"]
    paths = ["", "/", "/es", "/es/", "/es/x/y", "/es/x/?/q", "/en/12#/", "/fr/a", "/de/", "?/es/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "example.org/es/", "://org/"]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
                     spark.createDataFrame(rules, "host string, path string, verdict string"))
    for row in got.collect():
        found = re.match(r"[^:]*://([^/?#]*)([^?#]*)", urls[row.page_id] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert row[1:] == (host, path, *(max(fits)[1:] if fits else (None, "allow"))), urls[row.page_id]
    assert got.count() == len(urls)


def test_quality_counts(spark):
    rows = _docs(10) + [(200, "a b c a b c\n \nx\nx\n# $1 <b>", "", "")]
    for row in judge_quality(spark.createDataFrame(rows, DOCS).withColumn("kept", F.lit("clash"))).collect():
        words = _words(row.text)
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(i, i + 3)}
        lines = [line for line in (row.text or "").split("\n") if _words(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", row.text or "")),
            len(lines) - len(set(lines)), len(again))
        assert row.base_failed == (len(words) < 50 or 2 * len(again) > len(words))
        assert not (row.kept and row.base_failed)


JOBS = [jobs.repeated_passages, jobs.archived_pages, jobs.near_embeddings, jobs.near_documents, jobs.packed_sequences,
        jobs.token_lengths, jobs.document_languages, jobs.encoded_documents, jobs.judged_urls, jobs.judged_documents]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "pages", "embeddings"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).limit(0).write.parquet(
            f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []


def test_pipeline(spark, empty_tables):
    import corpus_pipeline
    assert corpus_pipeline.run(spark, empty_tables).count() == 0
    docs = spark.read.parquet(os.path.join(data_dir("odd"), "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
