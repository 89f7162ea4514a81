"""Documents whose text statistics lie far from those of their language and source.

For each language and source, a minimum covariance determinant estimate describes the
three quarters of documents that lie closest together, so junk cannot widen what counts as
usual.  A document is rejected by its Mahalanobis distance from that centre.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.tables import written

WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 20

#: Share of documents that an estimate rests on.
CORE = 0.75
#: Concentration steps; the estimate hardly moves after the first few.
STEPS = 4
#: Smaller groups of one language are taken together.
LEAST_GROUP = 200
#: Least standard deviation of each statistic, for those that most documents agree in.  The cut is
#: about six of them, so a price, one repeated line or one repeated phrase in a short text stays
#: below it.  Tables and lists have other word lengths than prose, and borders take up to a fifth of
#: a table, hence the wider first and last ones.
SPREADS = {"x1": 0.05, "x2": 0.003, "x3": 0.003, "x4": 0.025, "x5": 0.04}
STATISTICS = list(SPREADS)
#: An estimate from so many documents doubles the least variances, one from fewer raises them more.
FEW = 100
#: The covariance of the central 75 % of a normal distribution in five dimensions, times this, is
#: that of the whole.
CORE_SCALE = 1.412
#: Squared distance that one in a million normal vectors in five dimensions exceeds.
CUT = 35.9

SYMBOLS = "#*$%&|<>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, also where lambdas refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside windows of WINDOW words that come at least twice in the list."""

    def windows(h: Column) -> Column:
        at = F.when(F.size(h) >= WINDOW, F.sequence(F.lit(0), F.size(h) - WINDOW)).otherwise(F.array().cast("array<int>"))
        return F.transform(at, lambda i: F.xxhash64(*(F.get(h, i + j) for j in range(WINDOW))))

    def covered(w: Column) -> Column:
        in_order = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("w"), i.alias("i"))))
        twice = _let(in_order, lambda s: F.filter(s, lambda x, k: F.coalesce(F.get(s, k + 1)["w"] == x["w"], F.lit(False)) | F.coalesce(F.when(k > 0, F.get(s, k - 1)["w"] == x["w"]), F.lit(False))))
        places = F.sort_array(F.transform(twice, lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        add = lambda acc, i: F.struct((acc["n"] + i + WINDOW - F.greatest(acc["end"], i)).alias("n"), (i + WINDOW).alias("end"))
        return F.aggregate(places, start, add, lambda acc: acc["n"])

    some = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)
    return _let(_let(F.transform(words, lambda w: F.xxhash64(w)), windows), some)


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts over the whole text, and whether they fail the plain rules.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of SYMBOLS),
    ``n_lone_symbols`` (those that are a word of their own, such as the borders of a table),
    ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words`` (words
    in five-word windows that come twice or more) and ``base_failed`` (under 10 words, or
    over 20 % of them repeated).  A null text has no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    gap = r"[\x20\x09-\x0D]"
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    counts = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words"), F.size(F.filter(w, lambda x: x.isin(*SYMBOLS))).cast("long").alias("n_lone_symbols")))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, gap + "+", "")) > 0)
    out = docs.select(
        "*",
        counts.alias("counts_"),
        F.length(F.regexp_replace(text, gap + "+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("*", "counts_.n_words", "counts_.n_repeat_words", "counts_.n_lone_symbols").drop("counts_")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return out.withColumn("base_failed", failed)


def _vector() -> dict[str, Column]:
    """The logarithm of the mean word length, and the shares of symbols in or at words, repeated
    lines, repeated words and symbols that stand alone.

    Shares and means of few words vary widely, so 50 plain words of five letters are added.
    """
    words, chars = F.col("n_words") + 50, F.col("word_chars") + 250
    shares = [(F.col("n_symbols") - F.col("n_lone_symbols")) / chars, F.col("n_dup_lines") / words, F.col("n_repeat_words") / words]
    lone = F.col("n_lone_symbols") / F.greatest("word_chars", F.lit(1))
    return dict(zip(STATISTICS, [F.log(chars / words), *shares, lone]))


def _distance() -> Column:
    """Squared Mahalanobis distance, solved with the Cholesky factor l11 to l55 of the covariance."""
    solved: list[Column] = []
    for i, x in enumerate(STATISTICS, 1):
        rest = F.col(x) - F.col(f"m{i}")
        for j, y in enumerate(solved, 1):
            rest = rest - F.col(f"l{i}{j}") * y
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _estimates(core: DataFrame, scale: float) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group's rows."""
    k = range(1, len(STATISTICS) + 1)
    means = [F.avg(f"x{i}").alias(f"m{i}") for i in k]
    covariances = [F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in k for j in k if j <= i]
    out = core.groupBy("group").agg(F.count("*").alias("n"), *means, *covariances)
    for i in k:
        for j in range(1, i + 1):
            value = F.col(f"c{i}{j}") * scale + (SPREADS[f"x{i}"] ** 2 * (1 + FEW / F.col("n")) if i == j else 0)
            for n in range(1, j):
                value = value - F.col(f"l{i}{n}") * F.col(f"l{j}{n}")
            out = out.withColumn(f"l{i}{j}", F.sqrt(value) if i == j else value / F.col(f"l{j}{j}"))
    return out.drop("n", *(f"c{i}{j}" for i in k for j in k if j <= i))


def _core(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """The CORE of each group's rows that lie nearest to its centre, by exact counts of distances."""
    far = rows.join(estimates, "group").withColumn("ring", F.floor(F.log2(_distance() + 1e-6) * 16))
    rings = far.groupBy("group", "ring").agg(F.count("*").alias("n"))
    inner = F.sum("n").over(Window.partitionBy("group").orderBy("ring")) - F.col("n")
    rings = rings.withColumn("inner", inner).withColumn("all", F.sum("n").over(Window.partitionBy("group")))
    last = rings.where(F.col("inner") < CORE * F.col("all")).groupBy("group").agg(F.max("ring").alias("last"))
    return far.join(last, "group").where("ring <= last").select("group", *STATISTICS)


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Judge every document by plain rules and by its distance from its language and source.

    Returns one row per document: ``id_col``, the columns of ``text_statistics``, ``distance``
    (squared) and ``kept``, which is false if the plain rules fail or the distance is over CUT.
    Documents that fail the rules take no part in the estimates and have no distance.  A null
    language or source is one of its own.  Groups of one language with few documents are judged
    together; the least spread keeps even a group of one from rejecting what is near it.
    """
    named = docs.select(F.col(id_col), F.col(text_col).alias("text"), F.struct(F.col(lang_col).alias("lang"), F.col(source_col).alias("source")).alias("both"))
    counted = text_statistics(named, "text").drop("text")
    counted = written(counted.select("*", *(x.alias(n) for n, x in _vector().items())), "text_statistics")

    good = counted.where("not base_failed")
    large = good.groupBy("both").agg((F.count("*") >= LEAST_GROUP).alias("large"))
    group = F.when(F.col("large"), F.to_json("both")).otherwise(F.to_json(F.struct("both.lang")))
    large = large.select(F.to_json("both").alias("name"), group.alias("group"))
    rows = written(good.withColumn("name", F.to_json("both")).join(large, "name").select(id_col, "group", *STATISTICS), "text_vectors")

    # The first centre is the median of each statistic, which junk does not move.
    k = range(1, len(STATISTICS) + 1)
    estimates = rows.groupBy("group").agg(*(F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m{i}") for i in k), *(F.lit(SPREADS[f"x{i}"] if i == j else 0.0).alias(f"l{i}{j}") for i in k for j in k if j <= i))
    for _ in range(STEPS):
        estimates = written(_estimates(_core(rows, estimates), CORE_SCALE), "estimates")

    judged = counted.withColumn("name", F.to_json("both")).join(large, "name", "left").join(estimates, "group", "left")
    judged = judged.withColumn("distance", F.when(~F.col("base_failed"), _distance()))
    kept = ~F.col("base_failed") & (F.col("distance") <= CUT)
    return judged.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", kept.alias("kept"))
