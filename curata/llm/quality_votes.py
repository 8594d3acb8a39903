"""Quality by weak supervision: rules vote or abstain, and a label model weighs the votes.

No rule decides alone.  Expectation-maximisation over the counts of vote patterns estimates
how each rule votes on good and on bad documents, without any labels; a document stays when the posterior
probability that it is good reaches one half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.llm.frames import stored

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 8
#: Each rule is SQL over the counts of a document: 1 votes good, 0 bad, null abstains.
RULES = {
    "repetition": "case when n_repeat_words > 0.2 * n_words then 0 end",
    "symbols": "case when n_symbols > 0.1 * n_words then 0 end",
    "capitals": "case when n_capitals > 0.3 * word_chars then 0 end",
    "same_lines": "case when n_dup_lines > 0.3 * n_lines then 0 end",
    "word_length": "case when word_chars between 3.5 * n_words and 6.8 * n_words then 1 else 0 end",
    "sentences": "case when n_words < 40 then null when n_ends between 0.04 * n_words and 0.35 * n_words then 1 else 0 end",
}
#: Where the estimation begins: the share of good documents, and the chances of a vote for
#: bad or good on a good document and on a bad one.  The rest of the chance is to abstain.
START_SHARE, START_CHANCES, ROUNDS = 0.9, {"good": (0.02, 0.5), "bad": (0.4, 0.2)}, 12
#: The estimation ends early when the share changes by less.
SETTLED = 0.002
#: No chance is taken as smaller, so that no single vote is taken as proof.
LEAST_CHANCE = 0.005


def repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur more than once.  windows: their hashes in order."""
    pair = lambda h, i: F.struct(h.alias("h"), i.alias("i"))

    def places(found: Column) -> Column:
        same = lambda x, k: (x["h"] == F.get(found, k - 1)["h"]) | (x["h"] == F.get(found, k + 1)["h"])
        return F.sort_array(F.transform(F.filter(found, lambda x, k: F.coalesce(same(x, k), F.lit(False))), lambda x: x["i"]))

    # a one-element array binds the sorted windows to a name, so that they are sorted once
    starts = F.flatten(F.transform(F.array(F.sort_array(F.transform(windows, pair))), places))
    nothing = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    step = lambda s, i: F.struct((s["words"] + F.least(F.lit(WINDOW), i - s["last"])).alias("words"), i.alias("last"))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        F.aggregate(starts, nothing, step, lambda s: s["words"]))


def count_features(docs: DataFrame, carry: list[str]) -> DataFrame:
    """The counts that the rules read, and the ``carry`` columns as the struct ``document``."""
    removed = lambda pattern: F.length(F.regexp_replace("text", pattern, "")).cast("long")
    blank = F.lit(" \t\n\x0b\x0c\r")
    text = docs.select(F.struct(*carry).alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    words = text.withColumn("trimmed", F.btrim("text", blank)).withColumn(
        "words", F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", SPACE + "+")))
    lines = words.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.btrim(line, blank) != ""))
    window = lambda i: F.xxhash64(F.slice("words", i, WINDOW))
    windows = lines.withColumn("windows", F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), window)).otherwise(F.array().cast("array<bigint>")))
    return windows.select(
        "document", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        removed(r"[^#*$%&|<>]+").alias("n_symbols"), removed(r"[^A-Z]+").alias("n_capitals"),
        removed(r"[^.?!]+").alias("n_ends"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"))


def posterior(share: float, chances: dict[str, dict]) -> Column:
    """Probability that a document with these votes is good, the rules taken as independent."""
    odds = F.lit(share / (1 - share))
    for rule, of in chances.items():
        (good_0, good_1), (bad_0, bad_1) = of["good"], of["bad"]
        odds *= (F.when(F.col(rule) == 0, good_0 / bad_0).when(F.col(rule) == 1, good_1 / bad_1)
                 .otherwise((1 - good_0 - good_1) / (1 - bad_0 - bad_1)))
    return odds / (1 + odds)


def fit_label_model(votes: DataFrame) -> tuple[float, dict[str, dict]]:
    """The share of good documents and each rule's chances of its votes, from all votes.

    Works on the counts of vote patterns, of which there are 3 ** rules at most.
    """
    patterns = stored(votes.groupBy(*RULES).agg(F.count("*").alias("n")).coalesce(1))
    share, chances = START_SHARE, dict.fromkeys(RULES, START_CHANCES)
    for _ in range(ROUNDS):
        weighed = patterns.withColumn("good", F.col("n") * posterior(share, chances)).withColumn("bad", F.col("n") - F.col("good"))
        part = lambda rule, vote, kind: F.sum(F.when(F.col(rule) == vote, F.col(kind)).otherwise(0.0)) / F.sum(kind)
        now = weighed.agg((F.sum("good") / F.sum("n")).alias("share"), *[
            part(rule, vote, kind).alias(f"{rule}_{kind}_{vote}")
            for rule in RULES for kind in START_CHANCES for vote in (0, 1)]).first()
        if now["share"] is None:  # no documents
            break
        settled = abs(share - now["share"]) < SETTLED
        share = min(max(now["share"], 0.05), 0.95)
        bounded = lambda x: min(max(x or 0.0, LEAST_CHANCE), 1 - 2 * LEAST_CHANCE)
        for rule in RULES:
            of = {kind: [bounded(now[f"{rule}_{kind}_{vote}"]) for vote in (0, 1)] for kind in START_CHANCES}
            of["bad"][0] = max(of["bad"][0], of["good"][0])  # a vote for bad never speaks for good
            chances = chances | {rule: {kind: [x / max(1, sum(p) + LEAST_CHANCE) for x in p] for kind, p in of.items()}}
        if settled:
            break
    return share, chances


def judge_quality(docs: DataFrame, carry: list[str]) -> DataFrame:
    """One row per row of ``docs`` with its counts, votes, ``quality`` (0 to 1) and ``kept``.

    docs: ``text`` and the columns to ``carry``, which come back in the struct ``document``, so
    that their names cannot clash.  Words are runs of other than ASCII white space; a null text
    has none.  Documents under 20 words, or with over 30 % of their words in repeated 8-word
    windows, have ``base_failed`` and are never kept.  Repeated rows are judged alike.
    """
    counts = count_features(docs, carry)
    votes = stored(counts.select("*", *[F.expr(sql).cast("int").alias(rule) for rule, sql in RULES.items()]))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (votes.withColumn("quality", posterior(*fit_label_model(votes))).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def quality_table(docs: DataFrame) -> DataFrame:
    """The verdict and counts of every document."""
    return judge_quality(docs, ["doc_id"]).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality")
