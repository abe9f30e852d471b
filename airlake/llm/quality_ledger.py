"""Quality rules for documents, kept as a ledger of failure bits.

Each rule is evaluated once per document. The ledger keeps the measurements and
one bit per failed rule. A policy is a named, versioned set of rules, so a new
policy, or the question what one rule costs, reads the ledger and not the texts.
All work is done by built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.sources.tables import stored

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WORDS = 8

#: Name of each rule and the SQL condition under which a document fails it. The
#: place in this list is the rule's bit, so rules are only ever added at the end.
RULES = (
    ("too_few_words", "n_words < 20"),
    ("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 15 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A named set of rules that a kept document must pass."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(rule) for rule in set(self.rules))


BASE = Policy("base", ("too_few_words", "repeated_words"))
CLEAN_TEXT_1 = Policy("clean_text_1", tuple(name for name, _ in RULES))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, though ``body`` uses it many times."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """Number of words inside an 8-word window that occurs twice or more in ``words``.

    Windows are compared by their 64-bit hash. Most texts repeat none and stop
    after the first test; for the others, equal windows are found by sorting
    (hash, place) pairs, and the covered words are summed from place to place.
    """

    def covered(hashes: Column) -> Column:
        def places(ordered: Column) -> Column:
            def repeated(x: Column, i: Column) -> Column:
                before = F.get(ordered, i - 1)["hash"]
                after = F.get(ordered, i + 1)["hash"]
                return F.coalesce(x["hash"] == before, F.lit(False)) | F.coalesce(x["hash"] == after, F.lit(False))

            return F.array_sort(F.transform(F.filter(ordered, repeated), lambda x: x["place"]))

        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        total = F.aggregate(
            _let(ordered, places),
            F.struct(F.lit(0).alias("sum"), F.lit(-REPEAT_WORDS).alias("last")),
            lambda done, place: F.struct(
                (done["sum"] + F.least(F.lit(REPEAT_WORDS), place - done["last"])).alias("sum"), place.alias("last")
            ),
            lambda done: done["sum"],
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(total)

    def widened(width: int):
        """Turn hashes of runs of ``width`` words into those of twice as many."""

        def double(hashes: Column) -> Column:
            later = F.slice(hashes, width + 1, F.greatest(F.size(hashes) - width, F.lit(0)))
            return F.zip_with(hashes, later, lambda x, y: F.xxhash64(x, y))

        return double

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for width in (1, 2, 4):
        hashes = _let(hashes, widened(width))
    whole = _let(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (REPEAT_WORDS - 1), F.lit(0))))
    return _let(whole, covered).cast("long")


def quality_ledger(docs: DataFrame) -> DataFrame:
    """One ledger row for each row of ``docs`` (``doc_id``, ``text``).

    Columns: ``doc_id``; ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal
    to an earlier line), ``n_repeat_words``; ``failures``, the bits of the
    failed rules. A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    trimmed = F.btrim(text, F.lit(SPACE_CHARACTERS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    measured = docs.select(
        "doc_id",
        _let(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
                repeated_words(w).alias("n_repeat_words"),
            ),
        ).alias("of_words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(
            lines,
            lambda x: F.struct(
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            ),
        ).alias("of_lines"),
    ).select("doc_id", "of_words.*", "n_symbols", "of_lines.*")
    bits = [F.when(F.expr(rule), 1 << i).otherwise(0) for i, (_, rule) in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of ``policy`` costs: ``rule``, ``failed`` documents, and
    those ``failed_alone``, which dropping the rule would bring back."""
    counts = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask).cast("long")).alias("failures")).count()
    bits = F.explode(
        F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                  for i, (n, _) in enumerate(RULES) if n in policy.rules])
    )
    return (
        counts.select("failures", "count", bits.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("failures").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_alone"),
        )
    )


def only_failure(policy: Policy) -> Column:
    """Name of the one rule of ``policy`` that a ledger row fails, null if none or several."""
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask).cast("long"))
    return F.coalesce(*[F.when(failed == 1 << i, name) for i, (name, _) in enumerate(RULES)])


def quality_decisions(docs: DataFrame, policy: Policy = CLEAN_TEXT_1) -> DataFrame:
    """Measurements and verdict of every document, from a stored ledger.

    Returns the ledger's columns with ``base_failed`` (too short or too repetitive),
    ``kept`` (the verdict of ``policy``), ``only_failure`` (the rule that alone keeps the
    document out) and ``regained`` (how many documents dropping that rule would bring
    back). Texts are read once, for the ledger; all else reads the ledger.
    """
    ledger = stored(quality_ledger(docs), "quality-ledger")
    # One row for each rule.
    costs = F.broadcast(ablation(ledger, policy).select(F.col("rule").alias("only_failure"), F.col("failed_alone").alias("regained")))
    return ledger.withColumn("only_failure", only_failure(policy)).join(costs, "only_failure", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"),
        (passes(BASE) & passes(policy)).alias("kept"),
        "n_lines", "failures", "only_failure", "regained",
    )
