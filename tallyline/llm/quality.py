"""Quality rules as a ledger: measure every text once, keep the failed rules as bits.

``ledger`` measures each document and sets one bit for every rule it fails. A policy is a named,
versioned set of rules, so judging a corpus under another policy, or asking what dropping one rule
would bring back (``ablation``), reads the ledger's bits and never the texts again.

Toxic text is found by words in any language: ``toxic_words`` learns them from labelled documents, and
``ledger`` counts them. Ledgers to be compared need the same words.

Everything is built from Spark's own functions. A text is split into words once; the word array is
bound to a lambda variable, so no measurement repeats the split.

Defined cases: a null or blank text has no words and fails ``few_words``; repeated rows are judged
alike; other columns stay as they are, and a column named like a new one is replaced.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
LETTER_RUNS = "split(lower({}), '[^\\\\p{{L}}\\\\p{{M}}]+')"
MIN_TOXIC_DOCS = 3  # toxic documents that must hold a word before it counts as toxic
TOXIC_TO_CLEAN = 10  # and how many of them there must be for each clean document that holds it
LABELLED_DOCS = 100_000  # labelled documents to learn from; of more, a fixed random choice

# One text in; all measurements that need its words or lines out. Windows are compared by hash.
_MEASURES = f"""
transform(array(coalesce(text, '')), t -> transform(
  array(filter(split(t, '[ \\\\x09-\\\\x0D]+'), w -> w != '')), w -> transform(
    array(if(size(w) < {WINDOW}, array(), transform(slice(w, 1, greatest(size(w) - {WINDOW - 1}, 0)),
      (x, i) -> xxhash64({", ".join(f"get(w, i + {k})" for k in range(WINDOW))})))), g -> named_struct(
        'n_words', cast(size(w) as bigint),
        'word_chars', cast(length(array_join(w, '')) as bigint),
        'n_symbols', cast(regexp_count(t, '{SYMBOLS}') as bigint),
        'n_capitals', cast(regexp_count(t, '\\\\p{{Lu}}') as bigint),
        'n_toxic_words', <toxic>,
        'lines', filter(split(t, '\\n'), l -> l rlike '[^ \\\\x09-\\\\x0D]'),
        'windows', if(size(array_distinct(g)) = size(g), array(), g)))[0])[0])[0]
"""

# Positions of windows found twice or more, in order: sort by hash, then compare neighbours.
_REPEATS = """
transform(array(sort_array(transform(windows, (h, i) -> struct(h as h, i as i)))), s ->
  sort_array(filter(transform(s, (x, k) ->
    if(x.h = get(s, k - 1).h or x.h = get(s, k + 1).h, x.i, null)), p -> p is not null)))[0]
"""

# Words covered by those windows: each adds the words up to the next one's start.
_COVERED = f"""
transform(array(repeats), p -> aggregate(transform(p, (x, k) ->
  least({WINDOW}, coalesce(get(p, k + 1) - x, {WINDOW}))), 0L, (sum, n) -> sum + n))[0]
"""

MEASUREMENTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_toxic_words",
)


@dataclass(frozen=True)
class Rule:
    """A rule's name and the SQL condition, over the measurements, under which a text fails it."""

    name: str
    fails: str


# The position of a rule is its bit; new rules go to the end, so that stored ledgers stay valid.
RULES = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("capitals", "2 * n_capitals > word_chars"),
    Rule("retired", "false"),  # keeps the bits of the rules behind it
    Rule("toxic_words", "n_toxic_words >= 2 and 500 * n_toxic_words > n_words"),
)

# Policies never change once used; a new version gets a new name.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "prose-1": tuple(rule.name for rule in RULES[:6]),
    "prose-4": (*(rule.name for rule in RULES[:6]), "toxic_words"),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule.name in POLICIES[policy])


def toxic_words(docs: DataFrame, labels: DataFrame) -> list[str]:
    """All words typical of toxic documents, from ``docs`` and ``labels`` of ``(doc_id, toxic)``, 1 or 0.

    At most ``LABELLED_DOCS`` labelled documents are read, which bounds the words that can be found.

    Languages (``lang``) with more toxic than clean labels teach nothing, as their everyday words would
    look toxic. A document labelled both ways counts as toxic.
    """
    chosen = (
        labels.where("toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(LABELLED_DOCS)
    )
    # The choice is small enough to broadcast, so no text is shuffled.
    known = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id")
    taught = known.groupBy(F.col("lang").alias("taught")).agg(F.avg("toxic").alias("share")).where("share <= 0.5")
    words = F.explode(F.array_distinct(F.expr(LETTER_RUNS.format("text")))).alias("word")
    found = (
        known.join(F.broadcast(taught), F.col("lang").eqNullSafe(F.col("taught")), "left_semi")
        .select("toxic", words)
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("docs"))
        .where((F.col("toxic") >= MIN_TOXIC_DOCS) & (F.col("toxic") >= TOXIC_TO_CLEAN * (F.col("docs") - F.col("toxic"))))
        .where("word != ''")
    )
    return sorted(row.word for row in found.collect())


def _measures(words: Iterable[str]) -> str:
    """The measurements, with ``words`` (of letters only) as the toxic ones."""
    listed = ", ".join(f"'{word}'" for word in words)
    count = f"cast(size(filter({LETTER_RUNS.format('t')}, x -> x in ({listed}))) as bigint)" if listed else "0L"
    return _MEASURES.replace("<toxic>", count)


def ledger(docs: DataFrame, toxic: Iterable[str] = ()) -> DataFrame:
    """``docs`` with all measurements and ``failed``, the bits of the rules each text fails.

    ``toxic`` are the words that count as toxic, as ``toxic_words`` returns them.
    """
    given = [c for c in docs.columns if c not in (*MEASUREMENTS, "failed")]
    row = F.struct(*(F.col(c) for c in given)).alias("given")  # out of the way of the names used below
    measured = (
        # As a generator, the measurements are made once, whatever filter follows.
        docs.select(row, F.inline(F.array(F.expr(_measures(toxic)))))
        .withColumn("repeats", F.expr(_REPEATS))
        .withColumn("n_repeat_words", F.expr(_COVERED))
        .withColumn("n_lines", F.size("lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    )
    bits = " + ".join(f"if({rule.fails}, {1 << bit}L, 0L)" for bit, rule in enumerate(RULES))
    return measured.select("given.*", *MEASUREMENTS, F.expr(bits).alias("failed"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """``(rule, failing, only_failing)`` for a policy's rules over a ledger.

    ``only_failing`` counts the documents that the policy would keep without that rule.
    """
    mask = policy_mask(policy)
    named = [(rule.name, 1 << bit) for bit, rule in enumerate(RULES) if mask >> bit & 1]
    counts = rows.select(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).groupBy("bits").count()
    rules = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(b).alias("bit")) for n, b in named)))
    return (
        counts.select("bits", "count", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_failing"),
        )
    )
