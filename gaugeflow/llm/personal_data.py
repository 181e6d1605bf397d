"""Personal data in texts: fixed patterns, and identifiers found by their context.

E-mail and IP addresses, card and phone numbers are found by their form. They
are the seeds of a bootstrap: the words beside them become patterns, and Spark
scores the graph of patterns and instances in a few rounds. A pattern is as good
as the share of its instances that are known, an instance as good as its
patterns together. Tokens with digits that only good patterns point to are
identifiers of a form that the fixed patterns miss. All of it is column
expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.common import NOT_SPACES, checkpointed, documents, let

KINDS = ("email", "ip", "card", "phone")
# Quantifiers that never give back keep matching linear; a match starts where a run of its characters does, or the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Words with a digit or an at sign may be identifiers; shorter ones and those with fewer digits aren't tried.
TOKEN = rf"(?<!{NOT_SPACES})[^\x20\x09-\x0D0-9@]*+[0-9@]{NOT_SPACES}*+"
LEAST_LENGTH, LEAST_DIGITS = 6, 4
ROUNDS = 3
# A pattern needs so many known instances; its share of known ones is lowered as if it had so many others.
LEAST_SUPPORT, OTHERS = 10, 2
LEAST_PATTERN, LEAST_INSTANCE = 0.5, 0.9
_CONTEXT = 60
_SPANS = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def find_spans(text: Column, pattern: str) -> Column:
    """Matches of a pattern with their places in code points and the text beside them.

    Spark returns matches without places; the text between matches has the lengths that give them.
    """

    def place(matches: Column) -> Column:
        def walk(gaps: Column) -> Column:
            def step(done: Column, i: Column) -> Column:
                start = done["at"] + F.length(F.get(gaps, i))
                end = start + F.length(F.get(matches, i))
                before = F.substring(F.get(gaps, i), -_CONTEXT, _CONTEXT)
                after = F.substring(F.get(gaps, i + 1), 1, _CONTEXT)
                span = F.struct(start.alias("start"), end.alias("end"), F.get(matches, i).alias("value"), before.alias("before"), after.alias("after"))
                return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found")).cast(f"struct<at:int,found:{_SPANS}>")

            nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found")).cast(f"struct<at:int,found:{_SPANS}>")
            return F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), nothing, step, lambda done: done["found"])

        return F.when(F.size(matches) == 0, F.array().cast(_SPANS)).otherwise(let(F.split(text, pattern, -1), walk))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def passes_luhn(digits: Column) -> Column:
    """True if every second digit from the right, doubled, and the others add up to a multiple of ten."""

    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _is_valid(kind: str):
    return lambda span: _valid(kind, span["value"])


def _has_kind(kind: str):
    return lambda span: span["kind"] == kind


def _with_kind(kind: str | None):
    return lambda span: span.withField("kind", F.lit(kind).cast("string"))


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _beside(span: Column) -> Column:
    """The lower-case words right before and after a span, as patterns."""
    left = F.lower(F.regexp_extract(span["before"], rf"({NOT_SPACES}+)[\x20\x09-\x0D]*$", 1))
    right = F.lower(F.regexp_extract(span["after"], rf"^[\x20\x09-\x0D]*({NOT_SPACES}+)", 1))
    return F.filter(F.array(F.when(left != "", F.concat(F.lit("<"), left)), F.when(right != "", F.concat(F.lit(">"), right))), lambda p: p.isNotNull())


def discover(instances: DataFrame) -> DataFrame:
    """Values that good patterns mark as identifiers: ``value, kind``.

    ``instances`` has ``value``, ``kind`` (null if unknown) and ``patterns``.
    """
    edges = checkpointed(instances.select("value", "kind", F.explode("patterns").alias("pattern")).distinct())
    unknown = edges.where("kind is null").select("value", "pattern")
    seeds = edges.where("kind is not null").groupBy("pattern", "kind").agg(F.count("*").cast("double").alias("known"), F.count("*").alias("seeds"))
    sizes = edges.groupBy("pattern").agg(F.countDistinct("value").alias("size"))
    sizes = checkpointed(sizes.join(seeds.where(F.col("seeds") >= LEAST_SUPPORT).select("pattern").distinct(), "pattern"))
    scored = None
    for _ in range(ROUNDS):
        mass = seeds
        if scored is not None:
            found = unknown.join(scored, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("known"), F.lit(0).cast("long").alias("seeds"))
            mass = seeds.unionByName(found).groupBy("pattern", "kind").agg(F.sum("known").alias("known"), F.sum("seeds").alias("seeds"))
        share = F.col("known") / (F.col("size") + OTHERS)
        patterns = mass.where(F.col("seeds") >= LEAST_SUPPORT).join(sizes, "pattern").select("pattern", "kind", share.alias("share")).where(F.col("share") >= LEAST_PATTERN)
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("share"), F.lit(1e-6)))))
        scored = checkpointed(unknown.join(patterns, "pattern").groupBy("value", "kind").agg((1 - doubt).alias("score")))
    best = scored.groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best"))
    return best.where(F.col("best.score") >= LEAST_INSTANCE).select("value", F.col("best.kind").alias("kind"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of each row of ``doc_id, text``: ``doc_id, base, added``, arrays of ``kind, start, end``.

    ``base`` has those of a fixed form, by kind and place, ``added`` those found by
    context. Ends are exclusive. Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(
        *(
            F.transform(F.filter(find_spans(text, PATTERNS[kind]), _is_valid(kind)), _with_kind(kind))
            for kind in KINDS
        )
    )
    tokens = F.filter(
        find_spans(text, TOKEN),
        lambda s: (F.length(s["value"]) >= LEAST_LENGTH) & (s["value"].contains("@") | (F.regexp_count(s["value"], F.lit("[0-9]")) >= LEAST_DIGITS)),
    )
    found = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), base.alias("base"), tokens.alias("tokens"))
    free = F.filter("tokens", lambda t: ~F.exists("base", lambda b: _overlaps(t, b)))
    found = checkpointed(found.select("doc_id", "row", "base", F.transform(free, _with_kind(None)).alias("free")))
    spans = found.select("row", F.explode(F.concat("base", "free")).alias("span"))
    new = discover(spans.select("span.value", "span.kind", _beside(F.col("span")).alias("patterns")))
    place = F.struct(F.col("kind"), F.col("span.start").alias("start"), F.col("span.end").alias("end"))
    free_spans = found.select("row", F.explode("free").alias("span")).withColumn("value", F.col("span.value"))
    added = free_spans.join(new, "value").groupBy("row").agg(F.sort_array(F.collect_set(place)).alias("added"))
    short = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.join(added, "row", "left").select(
        "doc_id", short.alias("base"), F.coalesce("added", F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("added")
    )


def span_list(spans: Column) -> Column:
    """``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document; counts and digest are of the fixed forms, ``spans`` of all."""
    found = find_personal_data(documents(spark, tables_dir).select("doc_id", "text"))

    def of_kind(kind: str) -> Column:
        both = F.concat("base", "added")
        return F.array_sort(F.filter(both, _has_kind(kind)), lambda a, b: (a["start"] - b["start"]).cast("int"))

    counts = (F.size(F.filter("base", _has_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS)
    return found.select(
        "doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.concat(*map(of_kind, KINDS))).alias("spans")
    )
