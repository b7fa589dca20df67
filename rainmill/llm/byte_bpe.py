"""Byte-level BPE encoding and decoding in linear time.

Merging pairs by rank costs more than linear time on long pieces.  Here a piece
is cut greedily into its longest vocabulary matches (found by an Aho-Corasick
automaton over the bytes, mapped one to one to Latin-1 characters), and a cut is
taken back only where two neighbours could not stand side by side in the merge
result.  A sequence is the merge result exactly when all its neighbours are
compatible, so this reproduces the merges.  Compatibility is memoised, and so
are whole pieces, which repeat a lot in natural text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import unicodedata
from functools import cache

import ahocorasick
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField

from rainmill.llm.rows import map_texts, stored

#: The split pattern that the published rank files were made with.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

#: Memoised pieces and pairs are forgotten beyond this many.
MEMO_SIZE = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def newer_letters() -> str:
    """Letters and digits of this Unicode version that tiktoken does not know yet.

    Only characters that Python's own, older tables leave unassigned can be new.  Each is
    put behind an "a"; the two stay together if the library takes both for one kind.
    """
    recent = [c for c in map(chr, range(0x80, 0x110000))
              if unicodedata.category(c) == "Cn" and regex.match(r"[\p{L}\p{N}]", c)]
    pairs = {b"a" + bytes([b]): 256 + b for b in range(256)}
    library = tiktoken.Encoding("kinds", pat_str=r"[\p{L}\p{N}]+|[^\p{L}\p{N}]", special_tokens={},
                                mergeable_ranks={bytes([b]): b for b in range(256)} | pairs)
    return "".join(c for c in recent if library.encode_ordinary("a" + c)[0] < 256)


class ByteBpe:
    """Encoder and decoder for one vocabulary; it travels to tasks as its ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        self.newer = newer_letters()
        self._ready = False

    def __getstate__(self):
        return {"ranks": self.ranks, "pattern": self.pattern, "newer": self.newer, "_ready": False}

    def _split(self, text: str) -> list[str]:
        """The pieces of a text.  Letters that are too new count as symbols: another
        character without a kind stands for them while the text is split."""
        if not self._newer or self._newer.isdisjoint(text):
            return self._split_wide(text)
        pieces, at = [], 0
        for piece in self._split_wide(text.translate(self._symbols)):
            pieces.append(text[at:at + len(piece)])
            at += len(piece)
        return pieces

    def _prepare(self) -> None:
        self._split_wide = regex.compile(self.pattern).findall
        self._newer = frozenset(self.newer)
        self._symbols = dict.fromkeys(map(ord, self.newer), "\ue000")
        # The standard library's engine is faster, but only for single-byte classes.
        letters, digits = (
            "".join(re.escape(chr(c)) for c in range(256) if regex.match(kind, chr(c)))
            for kind in (r"\p{L}", r"\p{N}"))
        spaces = "".join(re.escape(chr(c)) for c in range(256) if regex.match(r"\s", chr(c)))
        narrow = self.pattern.replace(r"[^\s\p{L}\p{N}]", f"[^{spaces}{letters}{digits}]")
        for name, members in ((r"\p{L}", letters), (r"\p{N}", digits), (r"\s", spaces)):
            narrow = narrow.replace(name, f"[{members}]")
        narrow = narrow.replace(r"\S", f"[^{spaces}]")
        self._split_narrow = re.compile(narrow).findall
        self._tokens = {rank: token for token, rank in self.ranks.items()}
        self._automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self._automaton.add_word(token.decode("latin-1"), rank)
        self._automaton.make_automaton()
        self._pieces: dict[str, tuple[int, ...]] = {}
        self._size = {rank: len(token) for rank, token in self._tokens.items()}
        self._choices: dict[tuple[int, int], int] = {}
        self._ready = True

    def merged(self, data: bytes) -> list[int]:
        """The merge result by definition: join the lowest-ranked pair, the
        leftmost first, until none is left.  Only for short strings."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, 1 << 62), i)
                          for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 62:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def _fits(self, left: int, right: int) -> bool:
        """Whether the merges of the two tokens' bytes leave exactly these two;
        for left = -1, whether the merges build the right one at all."""
        pair = [right] if left < 0 else [left, right]
        return self.merged(b"".join(self._tokens[t] for t in pair)) == pair

    def _choose(self, left: int, token: int) -> int:
        """The longest prefix of a token (itself included) that is a vocabulary
        entry and can follow ``left``; -1 if there is none."""
        found = token
        while found >= 0 and not self._fits(left, found):
            found = self._shorter(found)
        if len(self._choices) >= MEMO_SIZE:
            self._choices.clear()
        self._choices[left, token] = found
        return found

    def _shorter(self, token: int) -> int:
        """The longest vocabulary entry that is a proper prefix of a token, or -1."""
        data = self._tokens[token]
        return next((self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1)
                     if data[:n] in self.ranks), -1)

    def encode_piece(self, data: bytes) -> list[int]:
        """Tokens of one piece of the split."""
        if data in self.ranks:
            return [self.ranks[data]]
        text, size, end = data.decode("latin-1"), self._size, len(data)
        choices, longest = self._choices.get, self._automaton.iter_long
        tokens: list[int] = []
        dead: set[int] = set()  # ends from which no compatible rest exists
        position, last = 0, -1
        ahead = longest(text)  # goes on as long as its matches are taken
        token = next(ahead)[1]
        while True:
            chosen = choices((last, token))
            if chosen is None:
                chosen = self._choose(last, token)
            if chosen < 0:  # take the last token back and try a shorter one
                dead.add(position)
                token = tokens.pop()
                position -= size[token]
                last = tokens[-1] if tokens else -1
                token, ahead = self._shorter(token), None
            elif dead and position + size[chosen] in dead:
                token, ahead = self._shorter(chosen), None
            else:
                tokens.append(chosen)
                position += size[chosen]
                if position == end:
                    return tokens
                if chosen != token or ahead is None:
                    ahead = longest(text, position)
                last = chosen
                token = next(ahead)[1]

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, without special tokens."""
        if not self._ready:
            self._prepare()
        ids: list[int] = []
        memo = self._pieces
        try:
            text.encode("latin-1")
            pieces = self._split_narrow(text)
        except UnicodeEncodeError:
            pieces = self._split(text)
        for piece in pieces:
            tokens = memo.get(piece)
            if tokens is None:
                if len(memo) >= MEMO_SIZE:
                    memo.clear()
                tokens = tuple(self.encode_piece(piece.encode("utf-8")))
                if len(piece) < 64:
                    memo[piece] = tokens
            ids += tokens
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of token ids; ids outside the vocabulary raise KeyError."""
        if not self._ready:
            self._prepare()
        return b"".join(map(self._tokens.__getitem__, ids))


def _shared(spark: SparkSession, bpe: ByteBpe):
    """The vocabulary goes to each executor once: its size is that of its file."""
    return spark.sparkContext.broadcast(bpe)


def encode_texts(docs: DataFrame, bpe: ByteBpe, id_col: str = "doc_id", text_col: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``tokens`` (array of int) to each document's id and kept columns.

    A null or empty text has no tokens.  Rows are independent of each other.
    """
    shared = _shared(docs.sparkSession, bpe)
    return map_texts(docs, [StructField("tokens", ArrayType(IntegerType(), False), False)],
                     lambda: lambda text: (shared.value.encode(text),), id_col, text_col, keep)


def decode_tokens(encoded: DataFrame, bpe: ByteBpe, tokens_col: str = "tokens") -> DataFrame:
    """Add ``decoded`` (binary) to rows that carry token ids; null ids give null."""
    from pyspark.sql import functions as F

    shared = _shared(encoded.sparkSession, bpe)

    @F.udf(BinaryType())
    def decode(ids):
        return None if ids is None else shared.value.decode(ids)

    return encoded.withColumn("decoded", decode(tokens_col))


def token_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return the token count
    with digests of both, so that two corpora or encoders can be compared."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    bpe = ByteBpe(read_ranks(os.path.join(folder, VOCABULARY)))
    shared = _shared(spark, bpe)

    def start():
        bpe = shared.value
        names = {rank: str(rank) for rank in bpe.ranks.values()}

        def digest(text: str) -> tuple:
            ids = bpe.encode(text)
            listed = ",".join(map(names.__getitem__, ids))
            return (len(ids), hashlib.sha256(listed.encode()).hexdigest(),
                    hashlib.sha256(bpe.decode(ids)).hexdigest())
        return digest

    return map_texts(stored(spark, base_dir, "documents"), [
        StructField("n_tokens", LongType(), False), StructField("ids_sha256", StringType(), False),
        StructField("decoded_sha256", StringType(), False)], start)
