"""Document quality rules whose cutoffs come with a bound on wrong rejections.

Every text is measured with Spark expressions. A document is rejected if one of its
measures exceeds the cutoff of its stratum (for example its language). Cutoffs are tried
from lenient to strict on labelled documents set aside for that: a cutoff may be used only
while an exact binomial test shows that fewer than ``risk`` of the good documents are
rejected. The error allowance is divided among the strata, and testing of a stratum ends
at its first failure, so all guarantees hold together with probability ``1 - error``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.llm.storage import stored

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5  # words of a run that counts as repeated
# Cutoffs from lenient to strict, for measures that are all rates per word or character.
CUTOFFS = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("symbols", "shouting", "repeated_lines", "stuttering")


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` as a struct ``document``, with the counts of their whole texts.

    Each step is a column of its own, so that functions over array elements read finished
    arrays. Repeated runs are found by sorting hashes, in rows that have any.
    """
    whole = F.coalesce(F.col(f"document.{text}"), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    step = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    step = step.select("document", F.array_remove(F.split(whole, SPACES), "").alias("words"), lines.alias("lines"))
    step = step.select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(whole, r"[^!\p{Lu}]+", "")).cast("long").alias("n_loud"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    run = F.transform(
        F.sequence(F.lit(0), F.size("hashes") - WINDOW),
        lambda k: F.xxhash64(*[F.get("hashes", k + j) for j in range(WINDOW)]),
    )
    step = step.withColumn("n_stutters", F.expr("size(filter(hashes, (one, k) -> get(hashes, k - 1) <=> one))").cast("long"))
    step = step.withColumn("runs", F.when(F.size("hashes") >= WINDOW, run).otherwise(F.array().cast("array<long>"))).drop("hashes")
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    pairs = F.sort_array(F.transform("runs", lambda value, k: F.struct(value.alias("run"), k.alias("at"))))
    step = step.withColumn("sorted", F.when(repeats, pairs)).drop("runs")
    twin = F.expr("filter(sorted, (one, k) -> get(sorted, k - 1).run <=> one.run or get(sorted, k + 1).run <=> one.run)")
    covered = F.aggregate(
        F.array_sort(F.transform(twin, lambda one: one["at"])),
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW).alias("last")),
        lambda seen, at: F.struct((seen["words"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("words"), at.alias("last")),
        lambda seen: seen["words"],
    )
    return step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("sorted")


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of them in repeated runs."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def measures() -> dict[str, Column]:
    """Rates that the cutoffs apply to, 0 for texts without words."""
    def rate(part: str, whole: str) -> Column:
        return F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))

    return {"symbols": rate("n_symbols", "n_words"), "shouting": rate("n_loud", "word_chars"), "repeated_lines": rate("n_dup_lines", "n_lines"),
            "stuttering": rate("n_stutters", "n_words")}


def binomial_tail(hits: Column, trials: Column, rate: float) -> Column:
    """Probability of at most ``hits`` successes in ``trials`` at ``rate``, summed in logarithms."""
    first = trials * F.log(F.lit(1 - rate))
    odds = F.log(F.lit(rate / (1 - rate)))

    def add(state: Column, k: Column) -> Column:
        term = state["term"] + F.log((trials - k + 1) / k) + odds
        top = F.greatest(term, state["sum"])
        return F.struct(term.alias("term"), (top + F.log(F.exp(term - top) + F.exp(state["sum"] - top))).alias("sum"))

    counts = F.when(hits > 0, F.sequence(F.lit(1).cast("long"), hits.cast("long"))).otherwise(F.array().cast("array<long>"))
    total = F.aggregate(counts, F.struct(first.alias("term"), first.alias("sum")), add, lambda state: F.exp(state["sum"]))
    # More hits than the rate itself gives can't show a lower rate; there is nothing to sum.
    return F.when(hits > trials * rate, F.lit(1.0)).otherwise(total)


def risk_controlled_cutoffs(labelled: DataFrame, *, risk: float, error: float) -> DataFrame:
    """``stratum, cutoff``: for labelled rows (``stratum, key, good`` and the measures).

    Half of the rows test the risk. The other half choose among the cutoffs that pass: the
    one that rejects the most bad documents less good ones, and the most lenient of equals.
    Strata in which no cutoff passes have no row.
    """
    worst = F.greatest(*MEASURES)
    tested = F.pmod(F.xxhash64("key"), F.lit(2)) == 0
    tries = labelled.select("stratum", "good", tested.alias("tested"), worst.alias("worst")).groupBy("stratum").agg(
        F.count(F.when(F.col("good") & F.col("tested"), 1)).alias("trials"),
        *[F.count(F.when(F.col("good") & F.col("tested") & (F.col("worst") > cut), 1)).alias(f"wrong_{k}") for k, cut in enumerate(CUTOFFS)],
        *[F.sum(F.when(~F.col("tested") & (F.col("worst") > cut), F.when(F.col("good"), -1).otherwise(1)).otherwise(0)).alias(f"gain_{k}") for k, cut in enumerate(CUTOFFS)],
    )
    strata = tries.select(F.count(F.lit(1)).alias("strata"))
    options = F.array(*[
        F.struct(F.lit(k).alias("place"), F.lit(cut).alias("cutoff"), F.col(f"wrong_{k}").alias("wrong"), F.col(f"gain_{k}").alias("gain"))
        for k, cut in enumerate(CUTOFFS)
    ])
    options = tries.select("stratum", "trials", F.explode(options).alias("option")).select("stratum", "trials", "option.*")
    options = options.crossJoin(F.broadcast(strata))  # one row
    passed = binomial_tail(F.col("wrong"), F.col("trials"), risk) <= error / F.col("strata")
    so_far = Window.partitionBy("stratum").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        options.withColumn("allowed", F.min(passed).over(so_far)).where("allowed")
        .groupBy("stratum").agg(F.max_by("cutoff", F.struct("gain", -F.col("place"))).alias("cutoff"))
    )


def judge_quality(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang",
                  quality: str = "quality", carry: list[str] | None = None, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """``document`` (a struct of the columns ``carry``, all by default), the counts of its
    text, ``base_failed`` and ``kept``: one row for each row of ``docs``.

    ``labels`` marks known documents as good (``quality`` 1) or bad (0); other labels and
    null ids are ignored. Null texts count as empty and fail. Documents of a null stratum
    form a stratum. Rows that repeat an id are judged alone.
    """
    carried = F.struct(*[F.col(f"document.`{c}`") for c in carry or docs.columns])
    counted = text_counts(docs, text).select(
        carried.alias("document"), F.col(f"document.{doc_id}").alias("key"), F.coalesce(f"document.{stratum}", F.lit("")).alias("stratum"), *COUNTS, "n_loud", "n_lines", "n_stutters"
    )
    measured = stored(counted.withColumns(measures()), "quality-measures")
    known = labels.where(F.col(quality).isin(0, 1)).groupBy(F.col(doc_id).alias("key")).agg((F.min(quality) == 1).alias("good"))
    labelled = measured.select("key", "stratum", *MEASURES).join(known, "key")
    cutoffs = stored(risk_controlled_cutoffs(labelled, risk=risk, error=error), "quality-cutoffs")
    over = F.coalesce(F.greatest(*MEASURES) > F.col("cutoff"), F.lit(False))
    return measured.join(cutoffs, "stratum", "left").select("document", *COUNTS, base_failed().alias("base_failed"), (~base_failed() & ~over).alias("kept"))
