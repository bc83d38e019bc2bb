"""Token counts of whole texts, without keeping any token.

Each task hands its texts to the tokenizer in batches of about the same number
of characters.  Long texts are cut where no token can span the cut, so one long
text is neither a batch of its own size nor slow to encode.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters in a batch, and in a piece of a text before it's cut.
BATCH_CHARS, PIECE_CHARS = 1_000_000, 20_000

#: A single space between two other characters; U+2581 stands for a space in some vocabularies.
_CUT = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


def pieces(text: str, keep_space: bool) -> Iterator[str]:
    """Cut a text into pieces that give the same tokens as the whole.

    The space at a cut starts the next piece, or is left out if the tokenizer
    itself puts one before each text.
    """
    start = 0
    while len(text) - start > PIECE_CHARS:
        cut = _CUT.search(text, start + PIECE_CHARS)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start() if keep_space else cut.end()
    yield text[start:] if start else text


@lru_cache(maxsize=2)
def _counter(name: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """Counts the tokens of each text; whether pieces keep their leading space."""
    path = SparkFiles.get(name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        processor = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(x) for x in processor.encode(texts, num_threads=1)], False
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(x.ids) for x in tokenizer.encode_batch_fast(
        texts, add_special_tokens=False)], True


def _balanced(texts: list[str], keep_space: bool) -> Iterator[tuple[list[int], list[str]]]:
    """Batches of pieces, with the text that each piece belongs to."""
    owners, batch, size = [], [], 0
    for owner, text in enumerate(texts):
        for piece in pieces(text, keep_space):
            owners.append(owner)
            batch.append(piece)
            size += len(piece)
            if size >= BATCH_CHARS:
                yield owners, batch
                owners, batch, size = [], [], 0
    if batch:
        yield owners, batch


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of each text: id, ``n_bytes`` and ``n_tokens``.

    ``tokenizer_path`` names a ``.model`` file for sentencepiece or a ``.json``
    file for tokenizers on the machine that starts the job; Spark sends it to
    the executors.  No begin, end or other special token is added, and text
    that spells one is handled as the library does by default.  A null text
    counts as empty.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rsplit("/", 1)[-1]

    def rows(batches):
        count, keep_space = _counter(name)
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            total = np.zeros(len(texts), np.int64)
            for owners, batch_texts in _balanced(texts, keep_space):
                np.add.at(total, owners, count(batch_texts))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["n_bytes"], pa.array(total)], [id_col, "n_bytes", "n_tokens"])

    given = docs.select(F.col(id_col).alias("id"),
                        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                        F.col(text_col).alias("text"))
    id_type = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(rows, f"`{id_col}` {id_type}, n_bytes long, n_tokens long")
