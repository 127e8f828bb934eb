"""Group spelling variants: words that differ by one letter from a much more frequent word.

The words are held as two tries, one over the words and one over the reversed
words, whose nodes are numbered.  A word that leaves out one place is then a
pair of integers: the node of the letters before the place and the node of
those after it.  Words with an equal pair differ in that letter only, and the
word that has the same two nodes side by side lacks it.  Such a group holds
one word per letter of the alphabet at most, however many words there are.

A trie is numbered in sorted parts: a word shares the nodes of its common
prefix with the word before it, and takes new numbers for the rest.  Where a
part begins, the nodes that its first word shares with the part before are
known from the ends of the parts alone.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipaudit.operators import bounded_broadcast
from shipaudit.session import materialize

MIN_LETTERS = 7
MIN_COUNT = 2
#: A near word that is so many times as frequent is what was meant.
TIMES = 10

#: Different words that a task counts before it hands the counts on.
_COUNTED = 200_000
#: monotonically_increasing_id() has the part in the bits above these.
_PART_BITS = 33
_ROOT = -1


def count_words(docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word`` and its number ``n`` in all texts: runs of Latin letters, A-Z in lower case; null texts have none."""
    run = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        flush = lambda: pa.RecordBatch.from_pydict({"word": pa.array([*found], pa.string()), "n": pa.array([*found.values()], pa.int64())})
        for rows in batches:
            for text in rows["text"].cast(pa.binary()):
                found.update(run.findall((text.as_py() or b"").lower().decode()))
                if len(found) > _COUNTED:
                    yield flush()
                    found.clear()
        yield flush()

    counts = docs.select(docs[text_column].alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the trie nodes on the way to each word, numbered from 0 in this part; the words are sorted."""
    before, nodes, free = "", [], 0
    for rows in batches:
        found = []
        for word in rows["_letters"].to_pylist():
            shared = len(os.path.commonprefix((before, word)))
            new = len(word) - shared
            nodes = nodes[:shared] + [*range(free, free + new)]
            before, free = word, free + new
            found.append(nodes)
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, pa.list_(pa.int64()))], [*rows.schema.names, "_nodes"])


def number_nodes(words: DataFrame, letters: Column, name: str) -> DataFrame:
    """Add ``name``: the numbers of the trie nodes on the way to ``letters``, which differ from row to row.

    Also adds ``<name>_place``, which rises in the order of ``letters``.
    """
    place = f"{name}_place"
    ordered = words.withColumn("_letters", letters).repartitionByRange("_letters").sortWithinPartitions("_letters")
    ordered = ordered.withColumn(place, F.monotonically_increasing_id())
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema)
    walked = materialize(ordered.mapInArrow(_walk, f"{fields}, _nodes array<long>"))
    part = F.shiftright(place, _PART_BITS)
    ends = walked.groupBy(part.alias("part")).agg(
        F.min("_letters").alias("first"), F.max(F.struct("_letters", "_nodes")).alias("last")
    )
    seams, before, path = [], "", []
    for row in sorted(ends.collect(), key=lambda r: r["part"]):  # a row for each part
        shared = path[: len(os.path.commonprefix((before, row["first"])))]
        seams.append((row["part"], shared))
        # The first word's nodes are 0, 1, ...; those it shares keep the numbers they have.
        base = row["part"] << _PART_BITS
        path = [shared[node] if node < len(shared) else base + node for node in row["last"]["_nodes"]]
        before = row["last"]["_letters"]
    known = words.sparkSession.createDataFrame(seams, "_part long, _shared array<long>")
    numbered = walked.join(F.broadcast(known), part == known["_part"])
    number = lambda node: F.coalesce(F.get("_shared", node.cast("int")), F.shiftleft("_part", _PART_BITS) + node)
    return numbered.withColumn(name, F.transform("_nodes", number)).drop("_letters", "_nodes", "_part", "_shared")


def _near(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and the ``best`` near word (count, minus id) of words that have near ones."""
    heads = F.concat(F.array(F.lit(_ROOT)), "heads")
    tails = F.reverse(F.concat(F.array(F.lit(_ROOT)), "tails"))
    sides = words.select("id", "n", heads.alias("heads"), tails.alias("tails"), F.split("word", "").alias("letters"))
    # Leaving out any of several equal letters gives the same word, so only the first of them counts as missing.
    first = lambda i: (i == 0) | (F.get("letters", i) != F.get("letters", i - 1))
    node = lambda side, i: F.get(side, i).cast("long")
    skipped = F.transform(
        F.sequence(F.lit(0), F.size("heads") - 2),
        lambda i: F.struct(node("heads", i).alias("head"), node("tails", i + 1).alias("tail"), F.when(first(i), 1).otherwise(0).alias("kind")),
    )
    whole = F.zip_with("heads", "tails", lambda h, t: F.struct(h.alias("head"), t.alias("tail"), F.lit(2).alias("kind")))
    pairs = sides.select("n", (-F.col("id")).alias("rank"), F.inline(F.concat(skipped, whole)))
    members = F.collect_list(F.struct("n", "rank", "kind"))
    groups = pairs.groupBy("head", "tail").agg(members.alias("members")).where(F.size("members") > 1)
    # A letter's alternatives are all near each other; the word without the letter is near those with it.
    ranked = lambda test: F.sort_array(F.filter("members", test), asc=False)
    groups = groups.select(
        ranked(lambda m: m["kind"] < 2).alias("others"),
        ranked(lambda m: m["kind"] == 1).alias("longer"),
        F.get(F.filter("members", lambda m: m["kind"] == 2), F.lit(0)).alias("shorter"),
    )
    word = lambda m: F.struct(m["n"].alias("n"), m["rank"].alias("rank"))
    near = lambda m, count, best: F.struct(m["rank"].alias("rank"), count.cast("long").alias("n_near"), best.alias("best"))
    without = lambda m: F.when((m["kind"] == 1) & F.col("shorter").isNotNull(), word(F.col("shorter")))
    of_others = F.transform(
        "others",
        lambda m, k: near(
            m,
            F.size("others") - 1 + F.when(without(m).isNotNull(), 1).otherwise(0),
            F.greatest(F.when(F.size("others") > 1, word(F.get("others", F.when(k == 0, 1).otherwise(0)))), without(m)),
        ),
    )
    of_shorter = F.when(F.col("shorter").isNotNull() & (F.size("longer") > 0), F.array(near(F.col("shorter"), F.size("longer"), word(F.get("longer", F.lit(0))))))
    found = groups.select(F.inline(F.concat(of_others, F.coalesce(of_shorter, F.slice(of_others, 1, 0)))))
    return found.groupBy((-F.col("rank")).alias("id")).agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))


def group_variants(words: DataFrame, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """The usual form of each word, from rows of different words ``word`` and their number ``n``.

    A near word differs by one inserted, deleted or replaced code point.
    Returns ``word``, ``n``, ``n_near``, ``form``, the near word of largest
    ``n`` (the smallest in code-point order among equals) if that is at least
    ``times`` that of ``word``, its number ``form_n``, and ``root``, where the
    forms of forms end: the word itself if it has none.  Words that occur less
    than ``min_count`` times are left out, and so are nulls.
    """
    words = materialize(words.where(F.col("word").isNotNull() & (F.col("n") >= min_count)).select("word", "n"))
    words = number_nodes(words, F.col("word"), "heads").withColumnRenamed("heads_place", "id")
    words = materialize(number_nodes(words, F.reverse("word"), "tails"))
    rated = words.select("id", "word", "n").join(_near(words), "id", "left")
    usual = F.when(F.col("best.n") >= times * F.col("n"), F.col("best"))
    rated = materialize(rated.withColumn("usual", usual))
    # A form is at least ``times`` as frequent as its variant, so a few doublings reach every root.
    roots = materialize(rated.where("usual IS NOT NULL").select("id", (-F.col("usual.rank")).alias("root")))
    while True:
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("_next"))
        longer = materialize(roots.join(onward, "root", "left").select("id", "root", "_next"))
        if longer.where("_next IS NOT NULL").isEmpty():
            break
        roots = longer.select("id", F.coalesce("_next", "root").alias("root"))
    names = lambda name: rated.select(F.col("id").alias(f"_{name}"), F.col("word").alias(name))
    forms = rated.where("usual IS NOT NULL").select("id", (-F.col("usual.rank")).alias("_form"))
    forms = forms.join(roots.withColumnRenamed("root", "_root"), "id").join(names("form"), "_form").join(names("root"), "_root")
    return rated.join(forms, "id", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.col("usual.n").alias("form_n"),
    )
