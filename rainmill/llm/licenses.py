"""Licence notices found by Dice similarity of word bigrams.

Every line and paragraph is normalised and compared with licence templates, and so is
every run of words, since notices also stand amid other words or behind comment marks.
Two bounds, both exact, spare nearly all of the work.  Sets of a and b bigrams can only
reach a similarity t if a and b differ by a factor of (2 - t) / t at most, which
rules out templates by size.  And at most b (2 - 2t) / (2 - t) bigrams of a template
may be missing, so a passage must hold one of any words that touch more than those:
its cue words.  By the same bound a text must hold t / (2 - t) of a template's bigrams
before its runs are looked at.  Everything is plain column expressions within a row, so nothing is
shuffled.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rainmill.llm.license_templates import TEMPLATES
from rainmill.llm.rows import stored

SIMILARITY = 0.8
_RUN = "struct<dice: double, shared: int, license: string, start: int, end: int>"
_NOTICES = "array<struct<license: string, dice: double, passage: string>>"


def template_bigrams(text: str) -> list[str]:
    """The distinct word bigrams of a template, normalised like the documents."""
    words = re.sub(r"[^0-9a-z]+", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def cue_words(text: str, similarity: float) -> set[str]:
    """Words of a template of which every similar passage holds at least one; long
    words first, since they are rare elsewhere."""
    grams = template_bigrams(text)
    may_miss = len(grams) * (2 - 2 * similarity) / (2 - similarity)
    cues: set[str] = set()
    for word in sorted({w for g in grams for w in g.split()}, key=lambda w: (-len(w), w)):
        if sum(not cues.isdisjoint(g.split()) for g in grams) > may_miss + 1e-9:
            break
        cues.add(word)
    return cues


def _known(templates: tuple[tuple[str, str], ...]) -> tuple[Column, int, int]:
    """The templates as one constant, and the smallest and largest bigram count."""
    sets = [(name, template_bigrams(text)) for name, text in templates]
    sets = [(name, grams) for name, grams in sets if grams]
    column = F.array(*(F.struct(
        F.lit(name).alias("license"), F.lit(len(grams)).alias("size"),
        F.array(*map(F.lit, grams)).alias("grams")) for name, grams in sets))
    sizes = [len(grams) for _, grams in sets]
    return column, min(sizes), max(sizes)


def _let(value: Column, use) -> Column:
    """``use`` of a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def _resolved(runs: Column, better) -> Column:
    """Runs that do not overlap, from runs in order of their start: of neighbours that
    do, the better one stays."""
    def step(kept: Column, run: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        return (F.when(last.isNull() | (last["end"] < run["start"]), F.concat(kept, F.array(run)))
                .when(better(run) > better(last),
                      F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(run)))
                .otherwise(kept))
    return F.aggregate(runs, F.array().cast(f"array<{_RUN}>"), step)


def _runs(words: Column, grams: Column, known: Column, every: Column, similarity: float) -> Column:
    """The runs of words that are similar to a template, without overlaps.

    The best run from a place on ends with the first occurrence of some bigram of the
    template; the r-th such end shares r bigrams.
    """
    least = similarity / (2 - similarity) - 1e-9

    def of_template(t: Column) -> Column:
        reach = F.floor(t["size"] / least).cast("int")
        hits = F.filter(F.transform(grams, lambda g, i: F.struct(
            i.alias("at"), F.array_position(t["grams"], g).alias("gram"))), lambda h: h["gram"] > 0)

        def from_hit(near: Column) -> Column:
            start = near[0]["at"]
            ends = F.filter(near, lambda h, r: F.array_position(near["gram"], h["gram"]) == r + 1)
            return F.array_max(F.transform(ends, lambda h, r: F.struct(
                (2 * (r + 1) / (t["size"] + h["at"] - start + 1)).alias("dice"),
                (r + 1).alias("shared"), t["license"].alias("license"),
                start.alias("start"), (h["at"] + 1).alias("end"))))

        def from_hits(hits: Column) -> Column:
            near = F.transform(hits, lambda first, i: F.filter(
                F.slice(hits, i + 1, reach), lambda h: h["at"] < first["at"] + reach))
            full = F.filter(near, lambda n: F.size(F.array_distinct(n["gram"])) >= t["size"] * least)
            return F.filter(F.transform(full, from_hit), lambda r: r["dice"] >= similarity)

        return _resolved(_let(hits, from_hits), lambda r: r["dice"])

    def among(present: Column) -> Column:
        return F.filter(known, lambda t: F.size(F.array_intersect(t["grams"], present))
                        >= t["size"] * least)

    found = F.flatten(F.transform(_let(F.array_intersect(every, grams), among), of_template))
    ordered = F.array_sort(found, lambda a, b: (a["start"] - b["start"]).cast("int"))
    return F.transform(
        _resolved(ordered, lambda r: F.struct(r["shared"], r["dice"], r["license"])),
        lambda r: F.struct(r["license"].alias("license"), r["dice"].alias("dice"), F.array_join(
            F.slice(words, r["start"] + 1, r["end"] - r["start"] + 1), " ").alias("passage")))


def find_licenses(docs: DataFrame, similarity: float = SIMILARITY,
                  templates: tuple[tuple[str, str], ...] = TEMPLATES, id_col: str = "doc_id",
                  text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``notices``: array of (license, dice, passage) for every passage whose best
    template reaches ``similarity``.

    Passages are lines, paragraphs between blank lines, and the whole text; then runs
    of words anywhere, unless a passage with the same licence has them already.  Of
    runs that overlap the one that shares most bigrams with its template counts.  Words
    are lower-case runs of ASCII letters and digits.  ``dice`` is 2 |A and B| / (a + b)
    with b distinct bigrams in the template and a bigrams in the passage, repeats
    included.  Of equally similar templates the last by name counts.  Null and empty
    texts have no notices; equal passages of a text are listed once; rows are
    independent.  At least one template must have two words.
    """
    known, least, most = _known(templates)
    factor = (2 - similarity) / similarity
    fewest, largest = math.ceil(least / factor) + 1, math.floor(most * factor) + 1  # words

    cues = "|".join(sorted({w for _, text in templates for w in cue_words(text, similarity)}))
    cued = f"(?<![0-9a-z])(?:{cues})(?![0-9a-z])"

    def words(passage: Column) -> Column:
        return F.regexp_extract_all(passage, F.lit("[0-9a-z]+"), F.lit(0))

    def paired(passage: Column) -> Column:
        # The last word pairs with nothing, which gives a null that no template has.
        return F.struct(passage.alias("words"), F.zip_with(
            passage, F.slice(passage, 2, F.size(passage)),
            lambda a, b: F.concat(a, F.lit(" "), b)).alias("grams"))

    def best(passage: Column) -> Column:
        size = F.size(passage["words"]) - 1
        near = F.filter(known, lambda t: (t["size"] <= size * factor) & (size <= t["size"] * factor))
        scored = F.transform(near, lambda t: F.struct(
            (2 * F.size(F.array_intersect(t["grams"], passage["grams"])) / (t["size"] + size)).alias("dice"),
            t["license"].alias("license")))
        return F.struct(F.array_max(scored).alias("best"), passage["words"].alias("words"))

    none = F.array().cast("array<string>")
    text = F.lower(F.coalesce(docs[text_col].cast("string"), F.lit("")))
    texts = docs.select(*(docs[c] for c in [id_col, *(keep or [])]), text.alias("_text"))
    # Nearly all texts end here, without any passage.
    split = F.when(F.col("_text").rlike(cued), F.concat(
        F.split("_text", "\n"),
        F.filter(F.split("_text", r"\n[ \t\r]*\n"), lambda p: F.contains(p, F.lit("\n"))),
        F.when(F.contains("_text", F.lit("\n")), F.array("_text")).otherwise(none)))
    passages = F.transform(F.filter(F.array_distinct(split), lambda p: p.rlike(cued)), words)
    found = (texts
             .withColumn("_passages", F.filter(F.coalesce(passages, F.array().cast(
                 "array<array<string>>")), lambda p: F.size(p).between(fewest, largest)))
             .withColumn("_pairs", F.transform("_passages", paired))
             .withColumn("_best", F.filter(F.transform("_pairs", best),
                                           lambda b: b["best"]["dice"] >= similarity)))
    whole = F.transform("_best", lambda b: F.struct(
        b["best"]["license"].alias("license"), b["best"]["dice"].alias("dice"),
        F.array_join(b["words"], " ").alias("passage")))
    every = F.array(*map(F.lit, sorted({g for _, text in templates for g in template_bigrams(text)})))
    runs = F.when(F.col("_text").rlike(cued), _let(words(F.col("_text")), lambda w: _let(
        paired(w), lambda p: _runs(p["words"], p["grams"], known, every, similarity))))

    def joined(whole: Column) -> Column:
        def inside(run: Column) -> Column:
            return F.exists(whole, lambda n: (n["license"] == run["license"]) & F.contains(
                F.concat(F.lit(" "), n["passage"], F.lit(" ")),
                F.concat(F.lit(" "), run["passage"], F.lit(" "))))
        return F.concat(whole, F.array_distinct(F.filter(
            F.coalesce(runs, F.array().cast(_NOTICES)), lambda r: ~inside(r))))

    return found.select(id_col, *(keep or []), _let(whole, joined).alias("notices"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that each stored document names, to keep restricted texts out."""
    found = find_licenses(stored(spark, base_dir, "documents"))
    return found.select(
        "doc_id", F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["license"])))
        .alias("licenses"), F.size("notices").cast("long").alias("n_notices"), "notices")
