"""Scan texts for licences with ordered signature rules.

A text is first reduced to its words with single spaces between them, so the
rules need not care for line breaks, comment marks and punctuation.  A rule's
regex runs only where its keyword occurs.  A detection that lies inside another
of a stronger level, or inside a longer one of its own level, is dropped: the
Lesser General Public License is not the General Public License.

Everything is one projection of built-in functions: no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipaudit.llm.signatures import ALWAYS, signatures, triggers

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DETECTION = "struct<first: bigint, last: bigint, level: int, weight: double, label: string, always: boolean>"
_BETWEEN_WORDS = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it in a loop."""
    return F.transform(F.array(value), use)[0]


def _rules() -> Column:
    """The signatures as an array literal."""
    return F.array(
        *[
            F.struct(
                F.lit(r.level).alias("level"),
                F.lit(r.weight).alias("weight"),
                F.lit(r.keyword).alias("keyword"),
                F.lit(r.label).alias("label"),
                F.lit(f"(?<= )(?:{r.pattern})(?= )").alias("pattern"),
                F.lit(ALWAYS.get(r.label) == r.pattern).alias("always"),
            )
            for r in signatures()
        ]
    )


def _places(text: Column, rule: Column) -> Column:
    """First and last word of every match of a rule."""
    marked = F.split(F.regexp_replace(text, rule["pattern"], F.lit("\n$0\t")), " ")
    numbered = F.transform(marked, lambda word, i: F.struct((i - 1).alias("at"), word.alias("word")))
    firsts = F.filter(numbered, lambda x: F.startswith(x["word"], F.lit("\n")))
    lasts = F.filter(numbered, lambda x: F.endswith(x["word"], F.lit("\t")))
    return F.zip_with(
        firsts,
        lasts,
        lambda a, b: F.struct(
            a["at"].cast("long").alias("first"),
            b["at"].cast("long").alias("last"),
            rule["level"].alias("level"),
            rule["weight"].alias("weight"),
            rule["label"].alias("label"),
            rule["always"].alias("always"),
        ),
    )


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence detections of every row, one row each.

    Returns ``id_column``, ``n_words`` and ``detections``: an array of ``first``
    and ``last`` (words, from 0), ``level``, ``weight`` (confidence), ``label``
    and ``always`` (one of the phrases that are reported at every place).
    Words are runs of ASCII letters and digits and of characters beyond ASCII;
    A-Z match a-z.  Null and empty texts have no words and no detections.
    """
    plain = F.trim(F.regexp_replace(F.coalesce(docs[text_column], F.lit("")), _BETWEEN_WORDS, " "))
    rows = docs.select(docs[id_column].alias(id_column), plain.alias("plain"))
    spaces = F.octet_length("plain") - F.octet_length(F.replace(F.col("plain"), F.lit(" "), F.lit("")))
    n_words = F.when(F.col("plain") == "", F.lit(0)).otherwise(spaces + 1).cast("long").alias("n_words")
    # lower() also changes letters beyond ASCII; for this first filter that does no harm.
    words = F.array(*[F.lit(t) for t in triggers()])
    possible = _with(F.lower("plain"), lambda text: F.exists(words, lambda t: F.contains(text, t)))
    text = F.concat(F.lit(" "), F.translate("plain", _UPPER, _UPPER.lower()), F.lit(" "))
    none = F.array().cast(f"array<{_DETECTION}>")
    return rows.select(id_column, n_words, F.when(possible, _with(text, _detections)).otherwise(none).alias("detections"))


def _detections(text: Column) -> Column:
    """All matches of all rules in one text, without those inside a stronger one."""
    tried = F.filter(
        _rules(), lambda r: F.contains(text, r["keyword"]) & F.regexp_like(text, r["pattern"])
    )

    strength = lambda d: F.struct(d["level"], d["last"] - d["first"])

    def outranked(found: Column) -> Column:
        inside = lambda a: F.exists(
            found, lambda b: (strength(b) > strength(a)) & (b["first"] <= a["first"]) & (b["last"] >= a["last"])
        )
        return F.filter(found, lambda a: a["always"] | ~inside(a))

    return _with(F.flatten(F.transform(tried, lambda r: _places(text, r))), outranked)
