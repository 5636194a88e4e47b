"""Finding personal data with patterns and weak supervision.

Fixed patterns find e-mail addresses, IP addresses, payment cards and
international phone numbers. Looser patterns find further candidates, such as
national phone numbers or written-out addresses. Three labelers vote on every
candidate: its format, a gazetteer and the word before it. No one has labelled
the candidates; expectation-maximisation over the vote combinations estimates
how reliable each labeler is, and a naive Bayes span classifier learns from
the resulting beliefs. Only built-in column functions touch the texts.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import corpus_table, keep

KINDS = ["email", "ip", "card", "phone"]

# Each pattern finds the leftmost longest matches. A match may start inside a run of its first
# characters only where the previous match ended, which keeps long runs linear.
_LOCAL = r"[A-Za-z0-9._%+-]"
BASE_PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE_PATTERNS = {
    "email": (
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:\(at\)|\[at\]|\{at\}|@) ?[A-Za-z0-9-]{1,63}+"
        r"(?: ?(?:\(dot\)|\[dot\]|\{dot\}|\.) ?[A-Za-z0-9-]{2,63}+)++"
    ),
    "phone": r"(?<![A-Za-z0-9=+.-])\(?[0-9]{2,5}+\)?[ ./-]{1,2}[0-9]{2,5}+(?:[ .-][0-9]{2,5}+){1,3}(?![A-Za-z0-9.-])",
}
# Top-level domains seen in most personal addresses, and words that announce personal data or plain numbers.
COMMON_DOMAINS = ["com", "org", "net", "edu", "de", "fr", "es", "uk", "it", "eu"]
CUES = ["mail", "email", "contact", "write", "tel", "phone", "telephone", "call", "fax", "mobile", "cell", "telefon", "correo"]
NUMBER_CUES = ["version", "page", "chapter", "section", "isbn", "price", "total", "usd", "eur", "no", "nr", "fig"]

LABELERS = ["format", "gazetteer", "context"]
HASHED_WORDS = 1024
SHAPES = 256
FOUND = "array<struct<start:int,end:int,text:string,before:string>>"


def _located(text: Column, pattern: str) -> Column:
    """All matches with their code-point positions and the text shortly before each."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    empty = F.array().cast(FOUND)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("text"), F.right(pair["gap"], F.lit(24)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).cast(FOUND).alias("spans"))

    pairs = F.arrays_zip(gaps.alias("gap"), matches.alias("match"))
    walked = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)["spans"]
    return F.when(F.regexp_like(text, F.lit(pattern)), walked).otherwise(empty)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The check-sum rule of payment cards."""
    places = F.sequence(F.lit(1), F.length(digits))
    digit = lambda i: F.substr(F.reverse(digits), i, F.lit(1)).cast("int")
    total = F.aggregate(places, F.lit(0), lambda s, i: s + F.when(i % 2 == 1, digit(i)).otherwise(digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0)))
    return total % 10 == 0


def _valid(kind: str, text: Column) -> Column:
    digits = _digits(text)
    if kind == "ip":
        small = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return F.regexp_like(text, F.lit(rf"^{small}(?:\.{small}){{3}}$"))
    if kind == "card":
        return F.length(digits).between(14, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _spans(kind: str, found: Column) -> Column:
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))


def base_spans(text: Column) -> Column:
    """Spans of the fixed patterns as (start, kind number, end), ordered by start, then kind."""
    each = lambda kind: _spans(kind, F.filter(_located(text, BASE_PATTERNS[kind]), lambda s: _valid(kind, s["text"])))
    return F.array_sort(F.concat(*map(each, KINDS)))


def _word_before(span: Column) -> Column:
    return F.lower(F.regexp_extract(span["before"], r"([\p{L}]+)[^\p{L}0-9]*$", 1))


def _described(kind: str, span: Column) -> Column:
    """A candidate with the votes of the three labelers (1 for, 0 none, -1 against) and its features."""
    text, word, digits = span["text"], _word_before(span), F.length(_digits(span["text"]))
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    if kind == "email":
        form = vote(F.regexp_like(text, F.lit("^[^ ]+@[^ ]+$")), F.regexp_like(text, F.lit(r"^[0-9. ]+")))
        listed = vote(F.regexp_extract(F.lower(text), "([a-z]+)$", 1).isin(COMMON_DOMAINS), F.lit(True))
    else:
        form = vote(digits.between(9, 12), (digits < 7) | (digits > 15))
        listed = vote(F.regexp_like(text, F.lit(r"^(?:\([2-9][0-9]{2}\)|[2-9][0-9]{2}|0[0-9]{2,4})[ ./-]")), F.regexp_like(text, F.lit(r"^(?:19|20)[0-9]{2}[ ./-]|^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$")))
    shape = F.regexp_replace(F.regexp_replace(text, "[0-9]+", "9"), r"\p{L}+", "a")
    return F.struct(
        span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), span["end"].alias("end"),
        form.alias("format"), listed.alias("gazetteer"), vote(word.isin(CUES), word.isin(NUMBER_CUES)).alias("context"),
        F.pmod(F.xxhash64(word), F.lit(HASHED_WORDS)).cast("int").alias("word"),
        (F.pmod(F.xxhash64(shape), F.lit(SHAPES)) + HASHED_WORDS).cast("int").alias("shape"),
        (F.least(digits, F.lit(31)) + HASHED_WORDS + SHAPES + 32 * KINDS.index(kind)).cast("int").alias("length"),
    )


def candidate_spans(text: Column) -> Column:
    each = lambda kind: F.transform(_located(text, LOOSE_PATTERNS[kind]), lambda s: _described(kind, s))
    return F.concat(*map(each, LOOSE_PATTERNS))


@dataclass(frozen=True)
class SpanClassifier:
    """Log-odds of each feature value and of the whole; a span above ``bar`` is personal data."""

    prior: float
    weights: tuple[float, ...]
    bar: float = math.log(9)

    def accepts(self, span: Column) -> Column:
        table = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        return F.lit(self.prior) + sum(F.get(table, span[f]) for f in ("word", "shape", "length")) > self.bar


def vote_beliefs(patterns: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Belief that a candidate is personal data, for each (kind, votes...) combination.

    Expectation-maximisation with one reliability table per labeler and kind;
    a labeler that often disagrees with the others loses weight.
    """
    belief = {p: 1 / (1 + math.exp(-2 * sum(p[1:]))) for p in patterns}
    for _ in range(rounds):
        updated = {}
        for kind in {p[0] for p in patterns}:
            own = {p: n for p, n in patterns.items() if p[0] == kind}
            yes = 1 + sum(n * belief[p] for p, n in own.items())
            no = 1 + sum(n * (1 - belief[p]) for p, n in own.items())
            for p in own:
                odds = math.log(yes / no)
                for k in range(1, len(p)):
                    for_it = 0.5 * (1 + p[k]) + 0.1 + sum(n * belief[q] for q, n in own.items() if q[k] == p[k])
                    against = 0.5 * (1 - p[k]) + 0.1 + sum(n * (1 - belief[q]) for q, n in own.items() if q[k] == p[k])
                    odds += math.log(for_it / (yes + 1)) - math.log(against / (no + 1))
                updated[p] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        belief = updated
    return belief


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Learn from all candidates in the texts; what reaches the driver is bounded by the vote and feature tables."""
    spark = docs.sparkSession
    candidates = keep(docs.select(F.explode(candidate_spans(F.col("text"))).alias("c")).select("c.*"), "candidates")
    counts = candidates.groupBy("kind", *LABELERS).count().collect()
    beliefs = vote_beliefs({tuple(r)[:-1]: r["count"] for r in counts})
    if not beliefs:
        return SpanClassifier(-100.0, (0.0,) * (HASHED_WORDS + SHAPES + 128))
    believed = spark.createDataFrame([(*p, b) for p, b in beliefs.items()], ", ".join(f"{c} int" for c in ["kind", *LABELERS]) + ", belief double")
    judged = candidates.join(F.broadcast(believed), ["kind", *LABELERS])
    sums = judged.select(F.explode(F.array("word", "shape", "length")).alias("feature"), "belief").groupBy("feature").agg(
        F.sum("belief").alias("yes"), F.sum(1 - F.col("belief")).alias("no")
    ).collect()
    yes = 1 + sum(r["yes"] for r in sums) / 3
    no = 1 + sum(r["no"] for r in sums) / 3
    weights = [0.0] * (HASHED_WORDS + SHAPES + 128)
    for r in sums:
        weights[r["feature"]] = math.log((r["yes"] + yes / (yes + no)) / yes) - math.log((r["no"] + no / (yes + no)) / no)
    return SpanClassifier(math.log(yes / no), tuple(round(w, 6) for w in weights))


def with_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``docs`` with arrays of (start, kind, end): base_spans, and all_spans with the classifier's additions.

    A null or empty text has no spans. Additions never overlap a base span or
    each other's start; positions are code points, ends exclusive.
    """
    plain = lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end"))
    apart = lambda c: ~F.exists("base_spans", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
    text = F.coalesce(F.col("text"), F.lit(""))
    added = F.transform(F.filter(candidate_spans(text), lambda c: classifier.accepts(c) & apart(c)), plain)
    return docs.withColumn("base_spans", base_spans(text)).withColumn("all_spans", F.array_sort(F.concat("base_spans", added)))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans are cut once."""
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def step(s: Column, span: Column) -> Column:
        gap = F.substr(text, s["at"] + 1, F.greatest(span["start"] - s["at"], F.lit(0)))
        new = F.when(span["start"] >= s["at"], F.array(gap, F.get(names, span["kind"]))).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"), F.concat(s["parts"], new).alias("parts"))

    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(text, s["at"] + 1))
    return F.when(F.size(spans) > 0, F.aggregate(spans, state, step, rest)).otherwise(text)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where personal data stands in every document, with counts per kind and a digest of the pattern matches."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_personal_data(docs, train_span_classifier(docs))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in KINDS),
        F.sha2(_listed(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"), _listed(F.col("all_spans")).alias("spans"),
    )
