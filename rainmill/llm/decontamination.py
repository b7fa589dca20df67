"""Removing benchmark passages from training documents.

The test items are normalised to words and indexed in one generalised suffix
automaton.  Each training document streams through it word by word; the automaton
always knows the longest run of words ending here that occurs in some item, so a
document is matched against all items in one linear pass.  Items are indexed in
blocks of bounded size, so a test set of any size fits: each block is one more
pass over the documents, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType)

from rainmill.llm.rows import map_texts, stored

WINDOW = 13
#: A document is contaminated when test items cover at least one word in this many.
COVERAGE = 20
#: Words of test items in one automaton (a few hundred bytes each).
BLOCK_WORDS = 100_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def lowered(text: str) -> str:
    """ASCII letters in lower case; every offset stays."""
    return text.translate(_LOWER) if not text.isascii() else text.lower()


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters, digits and non-ASCII characters."""
    return _WORD.findall(lowered(text or ""))


class ItemIndex:
    """A suffix automaton over the words of test items.

    Items are joined by separators that no document holds, so no match crosses
    from one item into the next.
    """

    def __init__(self, items: list[tuple[str, list[str]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[str, int] = {}
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        last = 0
        for k, (_, words) in enumerate(items):
            for word in words:
                last = self._extend(last, self.vocabulary.setdefault(word, len(self.vocabulary)))
            last = self._extend(last, -1 - k)
        self._mark_items(items)

    def _extend(self, last: int, symbol: int) -> int:
        following, link, length = self._next, self._link, self._length
        new = len(length)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = following[at][symbol]
            if length[target] > length[at] + 1:  # split off the part that ends here
                copy = len(length)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and following[at].get(symbol) == target:
                    following[at][symbol] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[new] = target
        return new

    def _mark_items(self, items: list[tuple[str, list[str]]]) -> None:
        """Note per state which items own the windows that end in it."""
        window, link, length = self.window, self._link, self._length
        # The state that stands for the last ``window`` words of a longer match.
        self._cut = list(range(len(length)))
        for state in sorted(range(len(length)), key=length.__getitem__):
            if link[state] >= 0 and length[link[state]] >= window:
                self._cut[state] = self._cut[link[state]]
        self._owners: dict[int, set[str]] = {}
        short: dict[int, dict[int, set[str]]] = {}  # items below a window, by state and length
        for item, words in items:
            state = 0
            for n, word in enumerate(words, 1):
                state = self._next[state][self.vocabulary[word]]
                if n >= window:
                    self._owners.setdefault(self._cut[state], set()).add(item)
            if 0 < len(words) < window:
                short.setdefault(state, {}).setdefault(len(words), set()).add(item)
        # A state's suffixes include those of the states that it links to.
        self._short: dict[int, list[tuple[int, set[str]]]] = {}
        for state in sorted(range(1, len(length)), key=length.__getitem__):
            found = [*short.get(state, {}).items(), *self._short.get(link[state], [])]
            if found:
                self._short[state] = found

    def match(self, words: list[str]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans (start, end) inside which test items occur, merged, and the
        items found."""
        spans: list[list[int]] = []
        found: set[str] = set()
        state, matched, window = 0, 0, self.window
        following, link, length, short = self._next, self._link, self._length, self._short
        known = self.vocabulary.get
        for end, symbol in enumerate(map(known, words), 1):
            if symbol is None:
                state = matched = 0
                continue
            step = following[state].get(symbol)
            while step is None and state:
                state = link[state]
                matched = length[state]
                step = following[state].get(symbol)
            if step is None:
                continue
            state, matched = step, matched + 1
            hit = 0
            if matched >= window:
                hit = window
                found |= self._owners[self._cut[state]]
            if state in short:
                for size, items in short[state]:
                    if size <= matched:
                        hit = max(hit, size)
                        found |= items
            if hit:
                start = end - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, end])
        return [(a, b) for a, b in spans], found


def item_blocks(items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS,
                id_col: str = "item_id", text_col: str = "text") -> Iterator[ItemIndex]:
    """Index the test items block by block; only one block is in memory at a time.
    An item longer than a block is cut into parts that overlap by a window."""
    block, size = [], 0
    rows = items.select(items[id_col].cast("string").alias("id"), items[text_col].alias("text"))
    for row in rows.toLocalIterator():
        words = words_of(row["text"])
        for start in range(0, max(len(words) - window, 0) + 1, block_words):
            part = words[start:start + block_words + window - 1]
            if part:
                block.append((row["id"] or "", part))
                size += len(part)
            if size >= block_words:
                yield ItemIndex(block, window)
                block, size = [], 0
    if block:
        yield ItemIndex(block, window)


_SPANS = ArrayType(StructType([StructField("start", IntegerType(), False),
                               StructField("end", IntegerType(), False)]), False)
_MATCHES = [StructField("n_words", LongType(), False), StructField("spans", _SPANS, False),
            StructField("items", ArrayType(StringType(), False), False)]


def _union(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, end = merged[-1][0], max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def _matcher(index, earlier: bool):
    """The function for one pass: the matches of one block, joined to ``earlier`` ones."""
    def start():
        def scan(text: str, spans: Iterable[dict] = (), items: Iterable[str] = ()) -> tuple:
            words = words_of(text)
            if index is None:
                return len(words), [], []
            more, found = index.value.match(words)
            if earlier:
                more = _union([*more, *((s["start"], s["end"]) for s in spans)])
            return len(words), [{"start": a, "end": b} for a, b in more], sorted(found | {*items})
        return scan
    return start


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                  block_words: int = BLOCK_WORDS, id_col: str = "doc_id",
                  text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Match every document against all test items.

    Two texts match where ``window`` consecutive words are equal; an item with
    fewer words, but not none, must occur whole.  Returns ``id_col``, the columns
    in ``keep``, n_words, spans (start and end in words, merged), items (their
    ids as text, sorted) and n_hit (words inside spans).  Null or empty texts
    have no words; items with equal ids count as one; documents are judged row
    by row, so repeated rows and ids are fine.
    """
    context = docs.sparkSession.sparkContext
    found = None
    for block in item_blocks(items, window, block_words):
        index = context.broadcast(block)  # bounded by block_words
        if found is None:
            found = map_texts(docs, _MATCHES, _matcher(index, False), id_col, text_col,
                              [*(keep or []), text_col])
        else:
            found = map_texts(found, _MATCHES, _matcher(index, True), id_col, text_col,
                              [*(keep or []), text_col], ["spans", "items"])
    if found is None:
        found = map_texts(docs, _MATCHES, _matcher(None, False), id_col, text_col, keep)
    return found.select(id_col, *(keep or []), *(f.name for f in _MATCHES), F.aggregate(
        "spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_hit"))


def contaminated(n_hit: Column, n_words: Column, coverage: int = COVERAGE) -> Column:
    """Whether test items cover too much of a document."""
    return (n_hit > 0) & (coverage * n_hit >= n_words)


def decontaminate(docs: DataFrame, items: DataFrame, longest: int | None = None,
                  coverage: int = COVERAGE, window: int = WINDOW) -> DataFrame:
    """The documents that test items do not contaminate, with the same columns.

    A document goes when it exceeds the coverage limit.  With ``longest``, single
    matched spans of more words than that are also cut out of the documents that
    stay, and ``n_chars`` follows; otherwise their texts stay as they are.
    """
    packed = docs.select(docs["text"], F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    found = find_passages(packed, items, window, id_col="row")
    clean = found.where(~contaminated(F.col("n_hit"), F.col("n_words"), coverage))
    if longest is None:
        return clean.select("row.*")

    @F.udf(StringType())
    def cut(text, spans):
        if text is None or all(s["end"] - s["start"] <= longest for s in spans):
            return text
        places = [m.span() for m in _WORD.finditer(lowered(text))]
        parts, at = [], 0
        for s in spans:
            if s["end"] - s["start"] > longest:
                parts.append(text[at:places[s["start"]][0]])
                at = places[s["end"] - 1][1]
        return "".join(parts) + text[at:]

    rest = clean.withColumn("row", F.col("row").withField("text", cut("row.text", "spans")))
    if "n_chars" in docs.columns:
        rest = rest.withColumn("row", F.when(F.size("spans") == 0, F.col("row")).otherwise(
            F.col("row").withField("n_chars", F.length("row.text").cast(
                docs.schema["n_chars"].dataType))))
    return rest.select("row.*")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each stored document consists of benchmark passages, and whether
    that spoils it for training."""
    found = find_passages(stored(spark, base_dir, "documents"), stored(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), "spans")
