"""Quality rules whose cut-offs keep false rejections below a stated risk.

Each rule rejects texts whose rate of something (symbols, repeated words, ...)
exceeds a cut-off. For every language and rule, the labelled good documents
show how many of them each cut-off would reject. A cut-off qualifies if an exact
binomial test, corrected for all tests made, rules out a false rejection rate
above the allowed risk; the strictest one that qualifies is used. Where labels
are too few to prove anything, the rule stays silent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.expressions import SPACE, bind
from marketlake.llm.staging import stage

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
FALSE_REJECTIONS = 0.02
CONFIDENCE = 0.95
CUTOFFS = (0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7)
BLANKS = " \t\n\x0b\f\r"

#: What each rule measures: a rate of the text's words, characters or lines.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated words": ("n_repeat_words", "n_words"),
    "repeated lines": ("n_dup_lines", "n_lines"),
}


def repeated_words(words: Column) -> Column:
    """Number of ``words`` inside windows of five words that occur more than once."""

    def windows(coded: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(coded) - WINDOW_WORDS),
            lambda i: F.xxhash64(*[F.get(coded, i + k) for k in range(WINDOW_WORDS)]),
        )

    def places(hashes: Column) -> Column:
        """Starts of the windows that occur again, in order."""
        numbered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = bind(
            numbered,
            lambda o: F.transform(
                o, lambda x, i: F.when((x.h == F.get(o, i - 1).h) | (x.h == F.get(o, i + 1).h), x.i)
            ),
        )
        return F.array_sort(F.array_compact(again))

    def covered(starts: Column) -> Column:
        first = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last"))
        return F.aggregate(
            starts,
            first,
            lambda s, p: F.struct((s.n + F.least(F.lit(WINDOW_WORDS), p - s.last)).alias("n"), p.alias("last")),
            lambda s: s.n,
        )

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(places(hashes)))

    coded = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW_WORDS, bind(coded, lambda c: bind(windows(c), count))).otherwise(0)


def measure(df: DataFrame) -> DataFrame:
    """Counts that the rules use, for ``doc_id``, ``lang`` and ``text`` of ``df``.

    Words are runs of characters other than ASCII white space; a null text has
    none. ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    split = df.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), text.alias("text"), words.alias("words"), lines.alias("lines"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length("text") - F.length(F.translate("text", "#*$%&|<>", "")),
        "n_capitals": F.regexp_count("text", F.lit("[A-Z]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_words(F.col("words")),
    }
    return split.select("doc_id", "lang", *[c.cast("long").alias(name) for name, c in counts.items()])


def base_failed() -> Column:
    """The fixed rules: too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def rate(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """Probability of at most ``k`` hits in ``n`` draws at rate ``p``; 1 where ``k`` is at least the mean."""
    odds = F.log(F.lit(p / (1 - p)))
    start = F.struct((n * F.log(F.lit(1 - p))).alias("log"), F.lit(0.0).alias("sum"))
    step = lambda s, i: F.struct(
        (s.log + F.log((n - i) / (i + 1)) + odds).alias("log"), (s.sum + F.exp(s.log)).alias("sum")
    )
    return F.when(k >= n * p, 1.0).otherwise(F.aggregate(F.sequence(F.lit(0).cast("long"), k), start, step, lambda s: s.sum))


def choose_cutoffs(measures: DataFrame, labels: DataFrame, risk: float = FALSE_REJECTIONS) -> DataFrame:
    """Cut-offs by ``lang`` as a map from rule to rate; rules without proof are missing.

    ``labels`` holds ``doc_id`` and ``quality`` (1: good). A language appears
    only if its labels prove a cut-off, which takes hundreds of good documents,
    so the result is far smaller than the labels.
    """
    good = measures.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    hits = [F.count(F.when(rate(rule) > cut, 1)).alias(f"{r}_{c}") for r, rule in enumerate(RULES) for c, cut in enumerate(CUTOFFS)]
    counted = good.groupBy("lang").agg(F.count("*").alias("n"), *hits)
    tests = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.lit(cut).alias("cut"), F.col(f"{r}_{c}").alias("k"))
            for r, rule in enumerate(RULES)
            for c, cut in enumerate(CUTOFFS)
        ]
    )
    strata = counted.agg(F.count("*").alias("strata"))
    chance = binomial_tail(F.col("n"), F.col("t.k"), risk / len(RULES))
    proven = counted.select("lang", "n", F.explode(tests).alias("t")).crossJoin(F.broadcast(strata)).where(
        chance * F.col("strata") * len(RULES) * len(CUTOFFS) <= 1 - CONFIDENCE
    )
    strictest = proven.groupBy("lang", "t.rule").agg(F.min("t.cut").alias("cut"))
    return strictest.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cut"))).alias("cutoffs"))


def judge(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict for every row of ``df`` (``doc_id``, ``lang``, ``text``).

    ``base_failed`` is the verdict of the fixed rules. ``kept`` is true if
    neither they nor a learned cut-off reject the text. Null and blank texts
    have no words and fail. Repeated rows each get a verdict; an empty table
    gives no rows; without labels only the fixed rules apply.
    """
    measures = stage(measure(df), "text-measures")
    cutoffs = F.broadcast(choose_cutoffs(measures, labels))
    passes = [~F.coalesce(rate(rule) > F.try_element_at("cutoffs", F.lit(rule)), F.lit(False)) for rule in RULES]
    verdict = ~base_failed()
    for ok in passes:
        verdict = verdict & ok
    return measures.join(cutoffs, "lang", "left").select(
        "doc_id", *[c for c in measures.columns if c not in ("doc_id",)], base_failed().alias("base_failed"), verdict.alias("kept")
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents with cut-offs proven on the labelled ones."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return judge(documents, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang"
    )
