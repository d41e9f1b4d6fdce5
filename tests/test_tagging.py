"""The rule search agrees with Spark's LIKE, whatever the patterns, and tests a rule on few texts."""

from itertools import product

import pyarrow as pa
from pyspark.sql import functions as F

from tallyline.operators import rule_search, tagging
from tallyline.operators.rule_search import Rule, RuleSearch

# Made up: patterns with wildcards, backslashes and signs that regular expressions use.
PATTERNS = ["%COFFEE%", "ATM %", "%FEE", "RENT", "%PAY%DEP%", "%CAF_ %", "A_M%", "%A.B*(%", r"%C\_D%", r"%\E.%", "%ÜBER%", "_", "%_LATE_%", "", "%"]
TEXTS = [
    "COFFEE", "A COFFEE BAR", "ATM 12", "AN ATM 12", "LATE FEE", "FEES", "RENT", "RENTAL", "PAYROLL DEP", "DEP PAY", "CAFÉ X", "CAF X",
    "A😀M", "XA.B*(Y", "XAAB(", r"C\XD", "C_D", r"\E.", "E.", "AN ÜBER", "Ü", "", None, " LATE\n", "COFF", "EE",
]


def test_search_agrees_with_like(spark):
    entries = spark.createDataFrame(list(product(TEXTS, [-1.0, 0.0, 1.0, None])), "description string, amount double").coalesce(1)
    signs = ["neg", "pos", "any", "none"]
    chains = [[Rule(n, str(n), p, "any")] for n, p in enumerate(PATTERNS)]
    ordered = [Rule(n, str(n), p, signs[n % 4]) for n, p in enumerate(PATTERNS[:-1])]
    text, amount = F.col("description"), F.col("amount")
    columns = []
    for rules in [*chains, ordered, ordered[::-1]]:
        like = F.coalesce(*[F.when(tagging.rule_matches(r, text, amount), r.priority) for r in rules])
        columns.append(F.struct(tagging.winner_of(rules, text, amount).alias("found"), like.alias("like")))
    for row in entries.select("*", F.array(*columns).alias("winners")).collect():
        assert [w.found for w in row.winners] == [w.like for w in row.winners], row.description


def test_rules_are_tested_only_where_they_may_match(monkeypatch):
    tested = []

    def counting(pattern, test=rule_search.like_test):
        return lambda texts: tested.append(len(texts)) or test(pattern)(texts)

    monkeypatch.setattr(rule_search, "like_test", counting)
    rules = [Rule(n, "shop", f"%SHOP {n:04d}%", "any") for n in range(200)]
    texts = pa.array([f"CARD SHOP {n:04d}" for n in range(1000)])
    found = RuleSearch(rules).priorities(texts.slice(100), pa.array([0] * 900))
    assert found.to_pylist() == [n if n < 200 else None for n in range(100, 1000)]
    assert sum(tested) < 200 * 900 / 20


def test_batches_are_searched_together():
    searched = []

    class Counted(RuleSearch):
        def priorities(self, texts, signs):
            searched.append(len(texts))
            return super().priorities(texts, signs)

    batches = [(pa.array([f"SHOP {n}", None]), pa.array([-1, 0], pa.int32())) for n in range(20)]
    found = tagging.search_batches(Counted([Rule(7, "shop", "%SHOP 1%", "neg")]), iter(batches))
    assert [p for part in found for p in part.to_pylist()] == [p for n in range(20) for p in (7 if str(n)[0] == "1" else None, None)]
    assert len(searched) <= 3 and sum(searched) == 40
