"""Find personal data, and the words that would give it away after it is gone.

Addresses, numbers and cards have shapes that regexes find.  Taking them out is
not enough where other words of the text point to the same person: a rare name
that always stands beside one e-mail address reveals that address.  How much a
term t reveals of a value e is the share of e's information that t carries,

    disclosure(e, t) = pmi(e, t) / information(e)
                     = log(N * n(e, t) / (n(e) * n(t))) / log(N / n(e)),

with counts of different texts over the whole corpus: 1 for a term that only
occurs together with the value, 0 for one that is independent of it.  In
documents that hold the value, terms above one threshold are generalised and
terms above a higher one removed.  Documents without personal data are left as
they are.

Every term counts from its first text on.  But most words are rare, and some
stand in the text of a value by chance.  So n(t) is smoothed while few texts
hold both: as if the term stood in some further texts, more of them the farther
it is from the value.

A text may hold thousands of values and words.  So each word is only held
against the nearest value of each kind on either side of it, and the work grows
with the length of a text, not with its square.

Everything is made of built-in functions, joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipaudit.operators import bounded_broadcast
from shipaudit.session import materialize

#: Kinds in the order in which spans are listed.  Possessive repeats and the
#: look-behinds keep the search linear on long runs of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_GATES = {"email": "@", "phone": "+"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

GENERALISE_FROM = 0.8
REMOVE_FROM = 0.95
#: From so many different texts with both a value and a term on, chance is ruled out and counts are not smoothed.
SURE_FROM = 3
#: Further texts that a term is taken to stand in when one text holds it beside the value, and words of distance that add one more.
UNSEEN_TEXTS = 2
WORDS_PER_UNSEEN = 10
#: Further texts, at any count, for words of one or two ASCII characters that no text writes with a capital ("to", "14"; not "Li").
UNSEEN_SHORT = 5

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LETTER = r"0-9A-Za-z\x{80}-\x{10FFFF}"
_SPAN = "struct<kind: string, start: bigint, end: bigint, value: string>"


def _matches(text: Column, pattern: Column, kind: str) -> Column:
    """All matches of a pattern, left to right, with their places in code points."""
    found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["between"])
        end = begin + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(
        found, F.slice(between, 1, F.size(found)), lambda v, b: F.struct(v.alias("value"), b.alias("between"))
    )
    return F.aggregate(pairs, start, step, lambda state: state["spans"])


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    if kind == "ip":
        return F.regexp_like(value, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
    if kind == "phone":
        return size.between(9, 15)
    if kind == "card":
        backwards = F.reverse(digits)
        doubled = F.transform(
            F.sequence(F.lit(0), size - 1), lambda i: F.substring(backwards, i + 1, F.lit(1)).cast("int") * (1 + i % 2)
        )
        total = F.aggregate(doubled, F.lit(0), lambda a, x: a + F.when(x > 9, x - 9).otherwise(x))
        return size.between(13, 19) & (total % 10 == 0)
    return F.lit(True)


def personal_data(text: Column) -> Column:
    """Spans of e-mail addresses, IP addresses, card and phone numbers, in this order, then by place."""
    none = F.array().cast(f"array<{_SPAN}>")
    digits = F.regexp_like(text, F.lit("[0-9]"))
    kinds = []
    for kind, pattern in PATTERNS.items():
        possible = F.contains(text, F.lit(_GATES[kind])) if kind in _GATES else digits
        spans = F.filter(_matches(text, F.lit(pattern), kind), lambda s: _valid(kind, s["value"]))
        kinds.append(F.when(possible, spans).otherwise(none))
    return F.concat(*kinds)


def _replaced(
    text: Column,
    spans: Column,
    mark: Callable[[Column, Column], Column],
    change: Callable[[Column], Column] = lambda between: between,
) -> Column:
    """The text with ``mark(span, overlaps)`` in place of each span; ``overlaps`` tells that an earlier one reaches into it.

    ``change`` is applied to the texts between the spans.  ``text`` has to be a
    plain column, as it is read again for every span.
    """
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    by_place = F.array_sort(
        F.transform(
            spans,
            lambda s, i: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), i.alias("i")),
        )
    )

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        parts = F.concat(state["parts"], F.array(change(before), mark(span, span["start"] < state["at"])))
        return F.struct(F.greatest(span["end"], state["at"]).alias("at"), parts.alias("parts"))

    rest = lambda state: F.concat(
        F.array_join(state["parts"], ""), change(F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))
    )
    return F.when(F.size(spans) > 0, F.aggregate(by_place, start, step, rest)).otherwise(change(text))


def _words(text: Column, spans: Column) -> Column:
    """The words outside the spans in order, with A-Z lower-cased, and ``V<i>`` where the span ``i`` stands."""
    mark = lambda span, overlaps: F.concat(F.lit(" V"), span["i"].cast("string"), F.lit(" "))
    marked = _replaced(text, spans, mark, lambda between: F.translate(between, _UPPER, _UPPER.lower()))
    return F.filter(F.split(marked, f"[^{_LETTER}]+"), lambda w: w != "")


def _is_value(word: Column) -> Column:
    return F.startswith(word, F.lit("V"))


def revealing_terms(
    texts: DataFrame, private: DataFrame, generalise_from: float = GENERALISE_FROM, sure_from: int = SURE_FROM
) -> DataFrame:
    """``key, value, term, disclosure`` for terms that reveal a personal value of the text with this key.

    Both tables have ``key`` (equal for equal texts), ``text`` and ``spans``:
    ``texts`` of the whole corpus, ``private`` of the documents with personal data.
    """
    copies = materialize(texts.groupBy("key").agg(F.count(F.lit(1)).alias("copies")))
    total = F.lit(float(max(copies.count(), 2)))
    # Each of n copies adds 1/n, so that together they count as one text.
    terms = F.array_distinct(F.filter(_words(F.col("text"), F.col("spans")), lambda w: ~_is_value(w)))
    spread = (
        texts.join(bounded_broadcast(copies.where("copies > 1")), "key", "left")
        .select((1 / F.coalesce("copies", F.lit(1))).alias("share"), F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.round(F.sum("share")).alias("n_term"))
    )
    once = private.select("key", "text", "spans").dropDuplicates(["key"])
    short_names = F.regexp_extract_all("text", F.lit(f"(?<![{_LETTER}])(?:[A-Z][0-9A-Za-z]?|[0-9a-z][A-Z])(?![{_LETTER}])"), F.lit(0))
    once = materialize(
        once.select(
            "key",
            F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["value"].alias("value"))).alias("values"),
            _words(F.col("text"), F.col("spans")).alias("words"),
            F.transform(F.array_distinct(short_names), F.lower).alias("names"),
        )
    )
    marks = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda m: _is_value(m["word"]))
    value = lambda m: F.get("values", F.substring(m["word"], 2, 9).cast("int"))
    values = once.select("key", F.explode(F.transform(marks, lambda m: F.struct(m["at"].alias("at"), value(m).alias("of")))).alias("m"))
    values = values.select("key", "m.at", "m.of.kind", "m.of.value")
    values = values.join(values.groupBy("value").agg(F.count_distinct("key").alias("n_value")), "value")
    vague = lambda w: (F.octet_length(w) <= 2) & ~F.array_contains("names", w)
    words = once.select(
        "key", F.inline(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("term"), vague(w).alias("vague"))))
    ).where(~_is_value(F.col("term")))
    # A term in more texts than this stays below the threshold even if all texts of the value hold it.
    most = lambda n_value: n_value * F.pow(total / n_value, F.lit(1 - generalise_from)) + 1e-6
    commonest = values.groupBy("key").agg(F.max("n_value").alias("n_commonest"))
    rare = words.join(spread, "term").join(commonest, "key").where(F.col("n_term") <= most(F.col("n_commonest")))
    mention = F.struct("at", "value", "n_value")
    row = rare.select("key", "at", "term", "vague", "n_term").unionByName(
        values.select("key", "at", *[F.when(F.col("kind") == kind, mention).alias(kind) for kind in PATTERNS]),
        allowMissingColumns=True,
    )
    text = Window.partitionBy("key")
    nearest = [
        F.last(kind, ignorenulls=True).over(text.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
        for order in (F.asc("at"), F.desc("at"))
        for kind in PATTERNS
    ]
    near = row.select("key", "at", "term", "vague", "n_term", F.array(*nearest).alias("near")).where("term is not null")
    near = near.withColumn("near", F.explode(F.filter("near", lambda m: m.isNotNull())))
    pairs = materialize(
        near.where(F.col("n_term") <= most(F.col("near.n_value")))
        .groupBy("key", F.col("near.value").alias("value"), "term")
        .agg(
            F.min(F.abs(F.col("at") - F.col("near.at"))).alias("distance"),
            F.first("near.n_value").alias("n_value"),
            F.first("n_term").alias("n_term"),
            F.min("vague").alias("vague"),
        )
    )
    both = pairs.groupBy("value", "term").agg(
        F.count(F.lit(1)).alias("n_both"), *[F.min(c).alias(c) for c in ("distance", "n_value", "n_term", "vague")]
    )
    doubt = F.greatest(sure_from - F.col("n_both"), F.lit(0)) / max(sure_from - 1, 1)
    n_term = F.col("n_term") + doubt * (UNSEEN_TEXTS + F.col("distance") / WORDS_PER_UNSEEN)
    n_term += F.when(F.col("vague"), UNSEEN_SHORT).otherwise(0)
    pmi = F.log(total * F.col("n_both") / (F.col("n_value") * n_term))
    information = F.log(total / F.col("n_value"))
    scored = both.select("value", "term", F.when(information > 0, pmi / information).otherwise(0.0).alias("disclosure"))
    return pairs.select("key", "value", "term").join(scored.where(F.col("disclosure") >= generalise_from), ["value", "term"])


def find_private(
    docs: DataFrame,
    text_column: str = "text",
    generalise_from: float = GENERALISE_FROM,
    remove_from: float = REMOVE_FROM,
    sure_from: int = SURE_FROM,
) -> DataFrame:
    """``record`` (the columns of ``docs``), ``text`` and ``spans`` of every row.

    Spans have ``kind`` (email, ip, card, phone; then term for words to be
    generalised and removed for words to be taken out), ``start`` and ``end``
    in code points, and ``value``.  Null and empty texts have no spans, and
    repeated rows get the same ones.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    rows = docs.select(F.struct(*[docs[c].alias(c) for c in docs.columns]).alias("record"), text.alias("text"))
    rows = rows.withColumn("key", F.xxhash64("text")).withColumn("spans", personal_data(F.col("text")))
    clean = rows.where(F.size("spans") == 0).drop("key")
    private = materialize(rows.where(F.size("spans") > 0))
    told = (
        revealing_terms(rows.select("key", "text", "spans"), private, generalise_from, sure_from)
        .groupBy("key", "term")
        .agg(F.max("disclosure").alias("disclosure"))
        .groupBy("key")
        .agg(
            F.collect_set(F.when(F.col("disclosure") < remove_from, F.col("term"))).alias("generalise"),
            F.collect_set(F.when(F.col("disclosure") >= remove_from, F.col("term"))).alias("remove"),
        )
    )

    def places(terms: str, kind: str) -> Column:
        anywhere = F.concat(
            F.lit(f"(?i)(?<![{_LETTER}])(?:"), F.array_join(terms, "|"), F.lit(f")(?![{_LETTER}])")
        )
        found = F.filter(
            _matches(F.col("text"), anywhere, kind),
            lambda s: ~F.exists("spans", lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"])),
        )
        return F.when(F.size(terms) > 0, found).otherwise(F.array().cast(f"array<{_SPAN}>"))

    more = F.concat("spans", places("generalise", "term"), places("remove", "removed"))
    private = private.join(materialize(told), "key", "left").select("record", "text", more.alias("spans"))
    return clean.unionByName(private)


def redact(text: Column, spans: Column) -> Column:
    """The text with its spans replaced by their kind in brackets, and removed terms left out."""

    def mark(span: Column, overlaps: Column) -> Column:
        hidden = overlaps | (span["kind"] == "removed")
        return F.when(hidden, "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))

    return _replaced(text, spans, mark)
