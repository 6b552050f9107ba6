"""Personal data in texts: fixed formats, and identifiers learned from their context.

E-mail addresses, IP addresses, payment cards and phone numbers are found by format.
They then serve as seeds. The two words before a seed and the two after it form patterns,
as does a single word between it and the start or end of its line, such as a label.
Patterns and the identifiers they stand beside form a graph. Trust flows through it in rounds: a pattern is
trusted as far as its identifiers are, and an identifier as far as one of its patterns is.
Identifiers of no known format beside a highly trusted pattern are reported too.
Everything is Spark expressions, joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.llm.storage import stored

# The formats, written so that each character is tried a bounded number of times and long
# runs need no recursion. They find the same leftmost matches as the plain formats:
#   email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip     [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card   [0-9]([ -]?[0-9])+ with 14 to 19 digits
#   phone  \+[0-9][ ().0-9-]+[0-9]
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@(?=[A-Za-z0-9-]++\.[A-Za-z0-9-])[A-Za-z0-9.-]*?(?=\.?(?![A-Za-z0-9.-])|\.\.)",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*FORMATS, "context")
# A run of letters, digits, dots and hyphens with four digits or more, of no fixed format.
IDENTIFIER = r"(?<![A-Za-z0-9.-])(?=[A-Za-z.-]{0,20}+[0-9][A-Za-z.-]{0,20}+[0-9][A-Za-z.-]{0,20}+[0-9][A-Za-z.-]{0,20}+[0-9])[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9]"
ROUNDS = 3
BLOCK = 256  # characters of text in which spans are compared
TRUSTED = 0.8  # least trust of a pattern that reveals identifiers: four seeds and no other


def _valid(kind: str) -> Column:
    """The spans of a format's column that are real ones."""
    return F.filter(kind, lambda one: _is_valid(kind, one["value"]))


def _is_valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _running(items: Column, add: Callable[[Column, Column], Column]) -> Column:
    """A running total, from 0, as it stands before each item of an array."""
    begun = F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<bigint>").alias("before"))

    def step(state: Column, item: Column) -> Column:
        return F.struct(add(state["total"], item).cast("long").alias("total"), F.concat(state["before"], F.array(state["total"])).alias("before"))

    return F.aggregate(items, begun, step, lambda state: state["before"])


def _located(text: str, pattern: str, found: str) -> Column:
    """``start, end, value, patterns`` of every match in the array column ``found``.

    Splitting at the same pattern gives the gaps between the matches, so positions are
    running sums of lengths, in code points.
    """
    gaps = F.split(F.col(text), F.lit(pattern), -1)
    # Line feeds stand for the start and the end of the text.
    gaps_after = F.concat(F.slice(gaps, 2, F.greatest(F.size(gaps) - 2, F.lit(0))), F.array(F.concat(F.left(F.element_at(gaps, -1), F.lit(80)), F.lit("\n"))))
    both = F.arrays_zip(gaps.alias("gap"), F.col(found).alias("value"), gaps_after.alias("next"))
    begun = _running(both, lambda total, one: total + F.length(one["gap"]) + F.coalesce(F.length(one["value"]), F.lit(0)))

    def span(placed: Column, at: Column) -> Column:
        one = placed["one"]
        start = placed["begun"] + F.length(one["gap"])
        before = F.right(F.concat(F.when(at == 0, "\n").otherwise(""), one["gap"]), F.lit(80))
        after = F.left(one["next"], F.lit(80))
        patterns = F.array(
            F.regexp_extract(before, r"([^\s]+[\x20\t]+[^\s]+)[\x20\t]*$", 1),
            F.regexp_extract(before, r"([\r\n][\x20\t]*[^\s]+)[\x20\t]*$", 1),
            F.regexp_replace(F.regexp_extract(after, r"^[\x20\t]*([^\s]+(?:[\x20\t]+[^\s]+|[\x20\t]*[\r\n]))", 1), "^(?=.)", "> "),
        )
        patterns = F.transform(F.filter(patterns, lambda words: words != ""), lambda words: F.lower(F.regexp_replace(words, r"[\r\n][\x20\t]*", "\n")))
        end = start + F.length(one["value"])
        return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"), one["value"].alias("value"), patterns.alias("patterns"))

    # Behind the last match there is one more gap.
    placed = F.slice(F.arrays_zip(both.alias("one"), begun.alias("begun")), F.lit(1), F.size(found))
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string,patterns:array<string>>>")
    return F.when(F.size(found) > 0, F.transform(placed, span)).otherwise(none)


def _format_spans(docs: DataFrame, text: str, carry: list[str]) -> DataFrame:
    """One array column of spans per kind beside the carried columns."""
    step = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("document"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    patterns = FORMATS | {"context": IDENTIFIER}
    needed = {"email": "@", "phone": "+"}
    for kind, pattern in patterns.items():
        found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        if kind in needed:
            found = F.when(F.contains("text", F.lit(needed[kind])), found).otherwise(F.array().cast("array<string>"))
        step = step.withColumn(f"found_{kind}", found)
    step = step.select("document", *[_located("text", pattern, f"found_{kind}").alias(kind) for kind, pattern in patterns.items()])
    return step.withColumns({kind: _valid(kind) for kind in FORMATS})


def _tagged(kind: str) -> Column:
    return F.transform(kind, lambda one: F.struct(one["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), one["end"].alias("end")))


def trusted_patterns(graph: DataFrame) -> DataFrame:
    """``pattern, trust`` of patterns, from links ``pattern, value, seed`` (distinct).

    A pattern's trust is the sum of its identifiers' over their number plus one, so that
    few or mixed identifiers give little. Seeds keep full trust. Others get the chance that
    at least one of their patterns is right.
    """
    links = graph.withColumn("weight", F.col("seed").cast("double"))
    for turn in range(ROUNDS):
        patterns = links.groupBy("pattern").agg((F.sum("weight") / (F.count(F.lit(1)) + 1)).alias("trust"))
        if turn == ROUNDS - 1:
            break
        patterns = patterns.where("trust > 0")
        reached = graph.where("not seed").join(patterns, "pattern").groupBy("value").agg((1 - F.exp(F.sum(F.log(1 - F.col("trust"))))).alias("reached"))
        links = stored(
            graph.join(reached, "value", "left").select("pattern", "value", "seed", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("reached", F.lit(0.0))).alias("weight")),
            "pattern-graph",
        )
    return patterns


def _untouched(found: DataFrame) -> DataFrame:
    """``row, one`` of the identifiers that touch no known format; others are part of it.

    Spans meet in the blocks of text that they cover, so that a text with many of both isn't
    searched for each.
    """
    def covered(spans: str) -> DataFrame:
        blocks = F.sequence(F.floor(F.col("one.start") / BLOCK), F.floor((F.col("one.end") - 1) / BLOCK))
        return found.select("row", F.explode(spans).alias("one")).select("row", F.explode(blocks).alias("block"), "one.start", "one.end")

    known = covered("base").select("row", "block", F.col("start").alias("known_start"), F.col("end").alias("known_end"))
    touching = covered("context").join(known, ["row", "block"]).where("known_start < end and start < known_end").select("row", "start").distinct()
    identifiers = found.select("row", F.explode("context").alias("one")).withColumn("start", F.col("one.start"))
    return identifiers.join(touching, ["row", "start"], "left_anti").select("row", "one")


def find_personal_data(docs: DataFrame, *, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``document`` (a struct of the columns ``carry``, all by default), ``base`` and
    ``spans``: one row for each row of ``docs``.

    Both are arrays of ``start, kind, end`` in code points, end exclusive, by start and kind;
    ``kind`` counts in ``KINDS``. ``base`` has what the fixed formats find, ``spans`` also
    what was learned from context. Null texts count as empty. Ids play no part, so they may
    be null or repeated; equal texts give equal spans.
    """
    found = _format_spans(docs, text, carry or docs.columns)
    base = F.sort_array(F.concat(*[_tagged(kind) for kind in FORMATS]))
    found = stored(found.select("document", base.alias("base"), *KINDS).withColumn("row", F.monotonically_increasing_id()), "formats")
    free = stored(_untouched(found), "identifiers")
    seeds = found.select(F.explode(F.flatten(F.array(*[F.col(kind) for kind in FORMATS]))).alias("one"))
    links = reduce(DataFrame.unionByName, [
        spans.select(F.explode("one.patterns").alias("pattern"), "one.value", F.lit(seed).alias("seed")) for spans, seed in ((seeds, True), (free, False))
    ])
    graph = stored(links.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "pattern-graph")
    trusted = trusted_patterns(graph).where(F.col("trust") >= TRUSTED)
    learned = (
        free.select("row", "one.start", "one.end", F.explode("one.patterns").alias("pattern")).join(trusted, "pattern")
        .groupBy("row").agg(F.collect_set(F.struct("start", F.lit(KINDS.index("context")).alias("kind"), "end")).alias("learned"))
    )
    everything = F.when(F.col("learned").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", "learned")))
    # Only texts with identifiers can gain spans, so the others are never shuffled.
    gaining = found.where(F.size("context") > 0).join(learned, "row", "left").select("document", "base", everything.alias("spans"))
    return found.where(F.size("context") == 0).select("document", "base", F.col("base").alias("spans")).unionByName(gaining)


def span_list(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda one: F.concat_ws(":", F.get(names, one["kind"]), one["start"], one["end"])), ",")


def redacted(text: Column, spans: str) -> Column:
    """The text with every span replaced by its kind in brackets; where spans overlap,
    the first one names the whole."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    spans = F.col(spans)
    reached = _running(spans, lambda end, one: F.greatest(end, one["end"]))

    def piece(placed: Column) -> Column:
        one, at = placed["one"], placed["reached"]
        gap = F.substring(text, (at + 1).cast("int"), F.greatest(one["start"] - at, F.lit(0)).cast("int"))
        return F.when(one["start"] >= at, F.concat(gap, F.get(names, one["kind"]))).otherwise("")

    pieces = F.transform(F.arrays_zip(spans.alias("one"), reached.alias("reached")), piece)
    rest = F.substring(text, (F.array_max(F.transform(spans, lambda one: one["end"])) + 1).cast("int"), F.lit(2**31 - 1))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(pieces, ""), rest)).otherwise(text)
