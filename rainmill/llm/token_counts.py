"""Token counts with a sentence-piece model, also for huge documents.

The library tokenizes a text as one sequence, whose cost and memory grow with
its length.  Long texts are therefore cut into overlapping chunks.  Inside an
overlap, a space after a non-space character is a boundary in both chunks'
tokens if no vocabulary piece joins those two characters, because then no merge
can cross it.  Counts are spliced there; where an overlap holds no such boundary
it is widened, up to the rest of the text.
"""

from __future__ import annotations

import os
import re

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StructField

from rainmill.llm.rows import map_texts, stored

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # how the model writes a space
CHUNK_CHARS = 20_000
OVERLAP_CHARS = 200
TOKEN_LIMIT = 4096

#: A space whose predecessor is not a space.
_BOUNDARY = re.compile(f"(?<=[^ {SPACE}])[ {SPACE}]")


class ChunkedCounter:
    """Counts the tokens of texts of any length with one model."""

    def __init__(self, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.model, self.chunk, self.overlap = model, chunk, overlap
        self._library = None

    def __getstate__(self):
        return {"model": self.model, "chunk": self.chunk, "overlap": self.overlap,
                "_library": None}

    def _prepare(self) -> None:
        library = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        self._opens = np.array([p.startswith(SPACE) for p in pieces])
        self._closes = np.array([p.endswith(SPACE) for p in pieces])
        # A cut before a space is proven stable if no piece joins it to what
        # stands before, and if the model changes nothing in a text but to write
        # spaces its own way and put one in front.
        probe = "a  b\t\u00a0\ufb01 c "
        self._stable = library.normalize(probe) == SPACE + probe.replace(" ", SPACE) and not any(
            a != SPACE and b == SPACE for p in pieces for a, b in zip(p, p[1:]))
        self._library = library

    def _tokens_before(self, ids: list[int], chunk: str, cut: int) -> int | None:
        """How many tokens of a chunk precede the boundary at ``cut``; None if
        the tokens do not show the boundaries that the text has."""
        array = np.asarray(ids)
        starts = np.flatnonzero(self._opens[array[1:]] & ~self._closes[array[:-1]]) + 1
        cuts = [m.start() for m in _BOUNDARY.finditer(chunk)]
        return int(starts[cuts.index(cut)]) if len(starts) == len(cuts) else None

    def count(self, text: str) -> int:
        """Tokens of a text, without begin, end or other special tokens."""
        if self._library is None:
            self._prepare()
        encode = self._library.encode
        if len(text) <= self.chunk or not self._stable:
            return len(encode(text))
        total, begin, end = 0, 0, self.chunk
        ids, counted = encode(text[:end]), 0  # tokens of this chunk counted before
        while end < len(text):
            spliced, width = False, self.overlap
            while not spliced and width < 2 * (end - begin):
                following = max(begin + 1, end - width)
                cut = max((m.start() for m in _BOUNDARY.finditer(text, following + 1, end)),
                          default=None)
                if cut is not None:
                    stop = max(following + self.chunk, end + self.overlap)
                    rest = text[following:stop]
                    more = encode(rest)
                    left = self._tokens_before(ids, text[begin:end], cut - begin)
                    right = self._tokens_before(more, rest, cut - following)
                    spliced = left is not None and right is not None and left >= counted
                width *= 2
            if spliced:
                total += left - counted
                begin, end, ids, counted = following, min(stop, len(text)), more, right
            else:  # no boundary after the last splice: make the chunk itself longer
                end = min(begin + 2 * (end - begin), len(text))
                ids = encode(text[begin:end])
        return total + len(ids) - counted


def count_tokens(docs: DataFrame, counter: ChunkedCounter, limit: int = TOKEN_LIMIT,
                 id_col: str = "doc_id", text_col: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """UTF-8 bytes, tokens, and whether the tokens exceed a context limit.

    A null or empty text has no bytes and no tokens.  Rows are independent.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counter)  # as large as the model file

    def start():
        count = shared.value.count

        def measure(text: str) -> tuple:
            tokens = count(text)
            return len(text.encode("utf-8")), tokens, tokens > limit
        return measure

    return map_texts(docs, [StructField("n_bytes", LongType(), False),
                            StructField("n_tokens", LongType(), False),
                            StructField("over_limit", BooleanType(), False)],
                     start, id_col, text_col, keep)


def document_token_counts(spark: SparkSession, base_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all stored documents, to plan context lengths and budgets."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, MODEL), "rb") as model:
        return count_tokens(stored(spark, base_dir, "documents"), ChunkedCounter(model.read()))
