"""Quality rules for documents, evaluated once and applied by policy.

``evaluate`` measures every text and records which rules it breaks as bits of
one integer. Policies are versioned lists of rules; applying one is a bitwise
test on the stored ledger, so a new policy, or a study of what each rule
rejects, never reads the texts again. Everything runs as native expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """``broken`` is a SQL condition over the measurements; ``bit`` never changes once stored."""

    name: str
    bit: int
    broken: str


RULES = (
    Rule("too_short", 0, "n_words < 20"),
    Rule("repeated_passages", 1, "100 * n_repeat_words > 30 * n_words"),
    Rule("symbols", 2, "20 * n_symbols > n_words"),
    Rule("shouting", 3, "10 * n_exclamations > n_words"),
    Rule("repeated_lines", 4, "10 * n_dup_lines > 8 * n_lines"),
    Rule("word_length", 5, "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule("repeated_word", 6, "8 * n_stutters > n_words"),
)

# Each policy names the rules that reject a document. Published versions stay as they are.
POLICIES = {
    "base": ("too_short", "repeated_passages"),
    "v1": tuple(rule.name for rule in RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of the rules in a policy."""
    return sum(1 << rule.bit for rule in RULES if rule.name in POLICIES[policy])


def _count_of(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements of every text, one row per input row.

    Words are runs of characters other than space and tab to carriage return;
    a null text has none. ``n_repeat_words`` counts words inside 8-word windows
    that occur at least twice in the text, the first occurrence included;
    windows are compared by a 64-bit hash. ``n_dup_lines`` counts lines with a
    word that equal an earlier line, and ``n_stutters`` words equal to the one
    before them. Other columns of the input are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col).alias("doc_id"), text.alias("text"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    hashed = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _count_of(F.col("text"), "!").cast("long").alias("n_exclamations"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    n_windows = F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))
    windows = hashed.select(
        "*",
        F.slice(F.transform("hashes", lambda h, i: F.xxhash64(
            h, *(F.get(F.col("hashes"), i + k) for k in range(1, WINDOW)))), F.lit(1), n_windows).alias("windows"),
        F.size(F.filter("hashes", lambda h, i: h == F.get(F.col("hashes"), i - 1))).cast("long").alias("n_stutters"),
    ).drop("hashes")
    # Most texts repeat no window; only the others are sorted to find which positions repeat.
    ordered = windows.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("windows")
    near = lambda i: F.get(F.col("ordered"), i)["h"]
    starts = ordered.withColumn("starts", F.sort_array(F.transform(
        F.filter("ordered", lambda x, i: F.coalesce(x["h"] == near(i - 1), F.lit(False))
                 | F.coalesce(x["h"] == near(i + 1), F.lit(False))),
        lambda x: x["i"]))).drop("ordered")
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda seen, start: F.struct(
            (seen["words"] + F.least(F.lit(WINDOW), start - seen["last"])).alias("words"), start.alias("last")),
        lambda seen: seen["words"])
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")


def evaluate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ledger: measurements plus ``failed_bits``, with one bit per broken rule."""
    bits = None
    for rule in RULES:
        bit = F.when(F.expr(rule.broken), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("long")
        bits = bit if bits is None else bits.bitwiseOR(bit)
    return measure(docs, id_col, text_col).withColumn("failed_bits", bits)


def passes(policy: str, failed_bits: str = "failed_bits") -> Column:
    """True for ledger rows that break no rule of the policy."""
    return F.col(failed_bits).bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: how many documents break it, and how many break no other
    rule of the policy, which are those that dropping the rule would bring back."""
    mask = policy_mask(policy)
    patterns = (ledger.groupBy(F.col("failed_bits").bitwiseAND(F.lit(mask).cast("long")).alias("bits"))
                .agg(F.count(F.lit(1)).alias("n")))
    rules = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit"))
                      for r in RULES if r.name in POLICIES[policy]))
    return (patterns.select("bits", "n", F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_broken"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this")))


def filter_documents(docs: DataFrame, policy: str = "v1", id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The rows whose text breaks no rule of the policy, with all their columns.

    The measurements are taken beside each row, so no join by id is needed and
    rows that share an id are judged one by one.
    """
    names = docs.columns
    packed = docs.select(F.struct(*(F.col(f"`{n}`") for n in names)).alias("row"), F.col(text_col).alias("text"))
    # The row number keeps Spark from moving the filter below the measurements, which
    # would copy their expressions into the condition again and again.
    judged = (evaluate(packed, "row", "text").withColumn("row_number", F.monotonically_increasing_id())
              .where(passes(policy) & (F.col("row_number") >= 0)))
    return judged.select(*(F.col("doc_id").getField(n).alias(n) for n in names))
