"""Token counts of whole texts, with very long texts encoded in overlapping chunks.

The time and memory of an encoder grow with the length of one call, so a text above
``chunk_chars`` is cut into chunks that overlap. Two neighbouring encodings are joined at a
boundary in the overlap where both have the same token before it and the same token after
it. Such a boundary is stable: pair merging to its left and to its right runs alike in the
chunks and in the whole text, and the two tokens, which are the only ones that could have
merged across it, did not merge in either chunk. When an overlap holds no such boundary it
is widened, up to the whole rest of the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from workpulse.functions.shipping import ship_by_value
from workpulse.llm.tables import read_table

ship_by_value(__name__)

CHUNK_CHARS = 20_000
OVERLAP_CHARS = 200
TOKEN_LIMIT = 4096


class PieceEncoder:
    """A sentence-piece model with the width, in characters, of each of its tokens."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        self.widths = np.array([self._width(i) for i in ids], dtype=np.int64)

    def _width(self, token: int) -> int:
        piece = self.model.id_to_piece(token)
        if not self.model.is_byte(token):
            return len(piece)
        # A character outside the vocabulary becomes its UTF-8 bytes; the first byte stands for it.
        return int(not 0x80 <= int(piece[3:5], 16) < 0xC0)

    def encode(self, text: str) -> np.ndarray:
        return np.asarray(self.model.encode(text, num_threads=1), dtype=np.int64)

    def starts(self, tokens: np.ndarray, at: int) -> np.ndarray:
        """Character positions at which the tokens of a chunk starting at ``at`` begin.

        The model puts one space before every text it encodes, hence the shift by one.
        """
        return at - 1 + np.concatenate(([0], np.cumsum(self.widths[tokens])[:-1])) if len(tokens) else np.empty(0, np.int64)


def stable_boundary(left: np.ndarray, left_starts: np.ndarray, right: np.ndarray, right_starts: np.ndarray) -> tuple[int, int] | None:
    """Indexes of the first token after a common stable boundary in both encodings.

    The boundary closest to the middle of the overlap is taken.
    """
    if len(left) < 2 or len(right) < 2:
        return None
    # Byte tokens can share a start, so a token is known by its start and its place among them.
    place = lambda starts: np.arange(len(starts)) - np.searchsorted(starts, starts)
    pair = lambda starts: starts * 4 + np.minimum(place(starts), 3)
    _, i, j = np.intersect1d(pair(left_starts), pair(right_starts), assume_unique=False, return_indices=True)
    same = left[i] == right[j]
    i, j = i[same], j[same]
    follows = (np.diff(i) == 1) & (np.diff(j) == 1) & (np.diff(left_starts[i]) > 0)
    found = np.flatnonzero(follows) + 1
    if not len(found):
        return None
    best = found[len(found) // 2]
    return int(i[best]), int(j[best])


def count_tokens(encoder: PieceEncoder, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of the whole text, without special tokens."""
    if len(text) <= chunk:
        return len(encoder.encode(text))
    counted, start, end = 0, 0, chunk
    tokens = encoder.encode(text[:end])
    starts = encoder.starts(tokens, 0)
    while end < len(text):
        joint, width = None, overlap
        while joint is None and width <= chunk:
            start, until = end - width, min(len(text), end - width + chunk + overlap)
            following = encoder.encode(text[start:until])
            following_starts = encoder.starts(following, start)
            tail, head = np.searchsorted(starts, start), np.searchsorted(following_starts, end)
            joint = stable_boundary(tokens[tail:], starts[tail:], following[:head], following_starts[:head])
            width *= 4
        if joint is None:
            # Not even an overlap of a whole chunk holds a stable boundary: use longer chunks.
            return count_tokens(encoder, text, 2 * chunk, 2 * overlap)
        counted += int(tail) + joint[0]
        tokens, starts, end = following[joint[1] :], following_starts[joint[1] :], until
    return counted + len(tokens)


def add_token_counts(documents: DataFrame, model: bytes, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text under the sentence-piece model given as bytes.

    The model travels with the task, so executors need no file. Null and empty texts count 0
    tokens. Rows are handled one by one: repeated rows give repeated counts, and other
    columns pass through, except that one already named ``into`` is replaced.
    """
    @pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        loaded = PieceEncoder(model)
        for texts in batches:
            yield pd.Series([count_tokens(loaded, t) if t else 0 for t in texts], dtype="int64")

    return documents.withColumn(into, counts(F.col(text)))


def count_document_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """How many tokens does each document take, and which ones exceed the context length?

    ``model_file`` defaults to the 32,000-piece model in the folder named by TOKENIZER_DIR.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    texts = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return add_token_counts(texts, model).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
