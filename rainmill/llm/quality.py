"""Quality rules with a bitmask ledger.

Every rule is evaluated once per document.  The ledger stores the measurements
and one failure bit per rule; which failures reject a document is decided later
by a versioned policy (a set of rules), so a new policy, or an ablation of one,
needs no second pass over the texts.  Everything is plain column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from rainmill.llm.rows import stored

SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """``fails`` is a SQL condition over the measurements."""

    name: str
    fails: str


#: The position of a rule is its bit in ``failures``: append, never reorder.
RULES = (
    Rule("too_short", "n_words < 20"),
    Rule("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    Rule("many_symbols", "5 * n_symbols > n_words"),
    Rule("odd_word_length", "word_chars > 20 * n_words or word_chars < 2 * n_words"),
    Rule("mostly_capitals", "2 * n_capitals > word_chars"),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
)

#: Rules whose failure rejects a document, by policy version.
POLICIES = {
    "base": ("too_short", "repeated_windows"),
    "v1": ("too_short", "repeated_windows", "many_symbols", "odd_word_length",
           "mostly_capitals"),
}
CURRENT_POLICY = "v1"


def policy_mask(policy: str) -> int:
    """The failure bits that reject a document under a policy."""
    names = [r.name for r in RULES]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def _with_windows(df: DataFrame) -> DataFrame:
    """Add ``_windows``, a hash per window of eight consecutive words.

    Hashes of 2, 4 and 8 words are built by doubling.  Each step is a column of
    its own, so that it is computed once however often the next one uses it.
    """
    df = df.withColumn("_hash1", F.transform("_words", lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):
        # The last ``step`` entries pair with nothing; they are cut off below.
        df = df.withColumn(f"_hash{2 * step}", F.zip_with(
            F.col(f"_hash{step}"), F.slice(f"_hash{step}", step + 1, F.size("_words")),
            lambda a, b: F.xxhash64(a, b)))
    return df.withColumn("_windows", F.slice(
        "_hash8", 1, F.greatest(F.size("_words") - (REPEAT_WINDOW - 1), F.lit(0))))


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in windows whose hash occurs more than once.

    The sort runs only for texts in which some window repeats.
    """
    has_repeat = F.size(F.array_distinct("_windows")) < F.size("_windows")
    df = df.withColumn("_order", F.when(has_repeat, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    # Both members of each equal neighbour pair start a repeated window.
    pairs = F.zip_with("_order", F.slice("_order", 2, F.size("_order")), lambda a, b: F.when(
        a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
    df = df.withColumn("_starts", F.sort_array(F.array_distinct(F.flatten(pairs))))
    covered = F.zip_with("_starts", F.slice("_starts", 2, F.size("_starts")), lambda a, b: F.least(
        F.coalesce(b - a, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)))
    return df.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long"))


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Measure every document once and note which rules it fails.

    Returns ``id_col``, the columns in ``keep``, the measurements (n_words,
    word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words, n_capitals)
    and ``failures``, a long with bit k set when rule k fails.  A null text
    counts as empty (no words, so it is too short); repeated rows are judged
    one by one; other columns of ``docs`` do not matter.
    """
    kept = [id_col, *(keep or [])]
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    lines = F.filter(F.split(F.col("_text"), "\n"), lambda x: x.rlike(NOT_SPACE))
    split = (docs.select(*(docs[c] for c in kept), text.alias("_text"))
             .withColumn("_words", F.array_remove(F.split("_text", SPACES), ""))
             .withColumn("_lines", lines))
    measured = (
        _with_repeat_words(_with_windows(split))
        .select(
            *kept,
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")
            .alias("n_dup_lines"),
            "n_repeat_words",
            F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals")))
    bits = [F.when(F.expr(rule.fails), F.lit(1 << k)).otherwise(F.lit(0)).cast("long")
            for k, rule in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def apply_policy(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Add ``kept``: whether the document fails none of the policy's rules."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(
        F.lit(policy_mask(policy)).cast("long")) == 0)


def ablation(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only it
    rejects (what dropping the rule would bring back).  Reads the bits alone."""
    mask = policy_mask(policy)
    counts = []
    for name in POLICIES[policy]:
        bit = 1 << [r.name for r in RULES].index(name)
        rejected = F.col("failures").bitwiseAND(F.lit(mask).cast("long"))
        counts.append(F.struct(
            F.lit(policy).alias("policy"), F.lit(name).alias("rule"),
            F.count_if(rejected.bitwiseAND(F.lit(bit).cast("long")) != 0).alias("n_failed"),
            F.count_if(rejected == bit).alias("n_only")))
    return ledger.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def filter_documents(docs: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """The documents a policy keeps, with their columns unchanged."""
    packed = docs.select(docs["text"].alias("text"), F.struct(*(docs[c] for c in docs.columns))
                         .alias("row"))
    judged = apply_policy(quality_ledger(packed, id_col="row"), policy)
    # A plain filter would be pushed below the measurements and repeat each of them
    # for every use; a filter on what a generator returns stays above it.
    rows = judged.select(F.explode_outer(F.when(F.col("kept"), F.array("row"))).alias("row"))
    return rows.where("row is not null").select("row.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements, failure bits and the current policy's verdict per document."""
    ledger = quality_ledger(stored(spark, base_dir, "documents"))
    base = F.lit(policy_mask("base")).cast("long")
    return apply_policy(ledger).withColumn(
        "base_failed", F.col("failures").bitwiseAND(base) != 0)
