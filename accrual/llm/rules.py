"""Quality rules whose votes are weighed by how reliable they turn out to be.

Each rule looks at a few counts of a text and votes good, bad or not at all. No labels are
needed: expectation-maximisation finds how accurate each rule is on good and on bad texts from how
the rules agree over the whole table, and Bayes' rule turns the votes on a text into the
probability that it is good. So a weak sign no longer throws a text out by itself, as it does
where all rules must pass.

Only Spark functions are used. The estimate reads a table with one row per combination of votes,
at most three to the power of the number of rules, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import log
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accrual.session import stored

#: ASCII white space.
BLANKS = " \t\n\x0b\x0c\r"
#: Characters that rarely stand in prose.
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Rules are written to fault at most one good text in a hundred; more faults than that speak for bad texts.
LEAST_ON_GOOD = 0.99
#: Words in a window that counts as repeated where it occurs twice.
WINDOW = 5


def _held(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and deep inside lambdas it is used."""
    return F.transform(F.array(value), use)[0]


def _number_of(characters: str, text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur more than once among ``words``."""
    places = F.sequence(F.lit(0), F.size(words) - WINDOW)
    windows = _held(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: F.transform(
        places, lambda at: F.xxhash64(*(F.get(hashes, at + step) for step in range(WINDOW)))))

    def covered(hashes: Column) -> Column:
        sorted_windows = F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))

        def repeated(found: Column) -> Column:
            def again(window: Column, at: Column) -> Column:
                return ((window["hash"] == F.get(found, at - 1)["hash"]) | (window["hash"] == F.get(found, at + 1)["hash"]))
            return F.sort_array(F.transform(F.filter(found, again), lambda window: window["at"]))

        # each window adds its words up to the start of the next one
        steps = _held(_held(sorted_windows, repeated), lambda starts: F.transform(
            starts, lambda start, at: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, at + 1) - start, F.lit(WINDOW)))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                      F.aggregate(steps, F.lit(0), lambda total, step: total + step)).otherwise(0)

    return F.when(F.size(words) > WINDOW, _held(windows, covered)).otherwise(0)


def text_counts(text: Column) -> dict[str, Column]:
    """What the rules look at, by name; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.rtrim(line, F.lit(BLANKS)) != "")
    of_words = _held(words, lambda w: F.struct(F.size(w).alias("all"), _repeated_words(w).alias("repeated")))
    of_lines = _held(lines, lambda rows: F.struct(F.size(rows).alias("all"), F.size(F.array_distinct(rows)).alias("distinct")))
    return {"words": of_words, "lines": of_lines, "word_chars": F.length(F.translate(text, BLANKS, "")),
            "n_symbols": _number_of(SYMBOLS, text), "n_capitals": _number_of(CAPITALS, text),
            "n_closings": _number_of(".!?", text), "n_digits": _number_of("0123456789", text)}


def vote(value: Column, good: tuple[float, float], bad: tuple[float, float]) -> Column:
    """1 where ``value`` lies within ``good``, -1 where it lies outside ``bad``, else 0 (no vote)."""
    return (F.when(value.between(*good), 1).when(~value.between(*bad), -1).otherwise(0)).cast("tinyint")


def rule_votes() -> dict[str, Column]:
    """The vote of each rule on the columns of :func:`counted`; a text without words gets none but for its length."""
    n_words, chars = F.nullif(F.col("n_words"), F.lit(0)), F.nullif(F.col("word_chars"), F.lit(0))
    most = float("inf")
    votes = {
        "length": vote(F.col("n_words"), (50, most), (10, most)),
        "word_length": vote(chars / n_words, (3, 10), (2, 14)),
        "symbols": vote(F.col("n_symbols") / n_words, (0, 0.05), (0, 0.2)),
        "capitals": vote(F.col("n_capitals") / chars, (0, 0.15), (0, 0.4)),
        "closings": vote(F.col("n_closings") / n_words, (0.02, 0.3), (0.005, 0.6)),
        "digits": vote(F.col("n_digits") / chars, (0, 0.1), (0, 0.3)),
        "lines": vote(F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0)), (0, 0.1), (0, 0.5)),
        "repetition": vote(F.col("n_repeat_words") / n_words, (0, 0.05), (0, 0.15)),
    }
    return {f"votes_{name}": F.coalesce(v, F.lit(0).cast("tinyint")) for name, v in votes.items()}


def counted(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with the counts that the rules look at (columns of their names are replaced)."""
    kept = docs.withColumns({f"count_{name}": value for name, value in text_counts(F.col(text)).items()})
    counts = {"n_words": "count_words.all", "word_chars": "count_word_chars", "n_symbols": "count_n_symbols",
              "n_dup_lines": F.col("count_lines.all") - F.col("count_lines.distinct"),
              "n_repeat_words": "count_words.repeated", "n_lines": "count_lines.all",
              **{name: f"count_{name}" for name in ("n_capitals", "n_closings", "n_digits")}}
    own = [c for c in docs.columns if c != text and c not in counts]
    return kept.select(*own, *((F.col(c) if isinstance(c, str) else c).cast("bigint").alias(name)
                               for name, c in counts.items()))


def posterior(prior: float, accuracy: dict[str, tuple[float, float]]) -> Column:
    """The probability of a good text given the votes in the columns that ``accuracy`` names.

    A rule's accuracy is the share of right votes on good and on bad texts. No vote says nothing.
    """
    weights = (F.when(F.col(rule) > 0, log(good / (1 - bad))).when(F.col(rule) < 0, log((1 - good) / bad)).otherwise(0)
               for rule, (good, bad) in accuracy.items())
    return 1 / (1 + F.exp(-reduce(add, weights, F.lit(log(prior / (1 - prior))))))


def estimated(votes: DataFrame, rules: list[str], rounds: int = 40) -> tuple[float, dict[str, tuple[float, float]]]:
    """The share of good texts and the accuracy of each rule, by expectation-maximisation.

    ``votes`` has the columns ``rules`` and ``n``, the texts with these votes. The search starts
    from rules that seldom fault a good text and find a fifth of the bad ones each. Ten imagined
    texts of either kind keep the estimates off 0 and 1. No rule may fault more good texts than it
    is written for, or do worse than chance.
    """
    prior, accuracy = 0.7, dict.fromkeys(rules, (LEAST_ON_GOOD, 0.2))
    for _ in range(rounds):
        good = posterior(prior, accuracy)
        n, sums = F.col("n"), []
        for rule in rules:
            for share, right in ((good, F.col(rule) > 0), (1 - good, F.col(rule) < 0)):
                sums += [F.sum(F.when(right, n * share)), F.sum(F.when(F.col(rule) != 0, n * share))]
        total, of_good, *found = (v or 0.0 for v in votes.agg(F.sum("n"), F.sum(n * good), *sums).first())
        before = [prior, *(a for pair in accuracy.values() for a in pair)]
        prior = (of_good + 7) / (total + 10)
        for i, rule in enumerate(rules):
            right_good, all_good, right_bad, all_bad = found[4 * i:4 * i + 4]
            on_good = max((right_good + 9.9) / (all_good + 10), LEAST_ON_GOOD)
            accuracy[rule] = on_good, max((right_bad + 2) / (all_bad + 10), 1 - on_good)
        if max(abs(a - b) for a, b in zip(before, [prior, *(a for pair in accuracy.values() for a in pair)])) < 1e-3:
            break
    return prior, accuracy


def judged(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with the counts, ``base_failed``, ``probability`` and ``kept``.

    Two plain limits come first: a text of under ten words, or with over a fifth of its words in
    repeated windows, has ``base_failed`` and is not kept. The rules are weighed on the others, which
    are kept when that makes them likelier good than not. NULL texts count as empty; equal rows are judged alike, each on
    its own; an empty table gives an empty one.
    """
    counts = stored(counted(docs, text), "rules")
    rules = rule_votes()
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    votes = stored(counts.where(~failed).select(*(v.alias(name) for name, v in rules.items())).groupBy(*rules).agg(F.count("*").alias("n")),
                   "rules")
    probability = posterior(*estimated(votes, list(rules)))
    return (counts.withColumns(rules).withColumns({"base_failed": failed, "probability": probability})
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= 0.5)).drop(*rules))


def rule_report(spark, source_dir: str) -> DataFrame:
    """The counts and the verdict on every one of the ``documents``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return judged(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                               "base_failed", "kept", "probability")
