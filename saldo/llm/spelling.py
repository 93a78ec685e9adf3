"""Group spelling variants: words that differ from a far more frequent word by one edit.

An edit inserts, deletes or replaces one character.  Whatever stands before
or after it is the same in both words, so each word is dealt to a group of
words with the same beginning and to one with the same end, and all near words
meet in exactly one group.  Groups that are too large are dealt again by more
characters, until only a character or two are open.

Within a group the words are sorted, and the edit matrix of a word is filled
row by row along the list.  Only the three cells next to the diagonal matter.
Rows are kept for the beginning that a word shares with the one before it, and
once all three cells of a row exceed one edit, all words with that beginning
are skipped.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


SHORTEST = 6
FEWEST = 5
TIMES = 5
#: Words compared in one group; larger groups are dealt by more characters.
GROUP_WORDS = 4096
#: At most this many groups are ever too large, since the limit grows with the number of words.
MOST_LARGE = 10_000
#: Sorts behind all other characters.
LAST = "\U0010ffff"
GROUP = ["shorter", "head", "tail", "below", "shared"]


def letter_runs(documents: DataFrame) -> DataFrame:
    """doc_id and word for every run of Latin letters in the texts, with A-Z in lower case.  A null text has none."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = F.translate("text", capitals, capitals.lower())
    return documents.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit("([a-z\\u00C0-\\u00FF]+)"), 1)).alias("word"))


def near_words(words: list[str], word: str) -> Iterator[str]:
    """Those in the sorted list ``words`` that are exactly one edit from ``word``."""
    width, letters = len(word), word + "\0\0\0"
    # rows[d]: edits between the first d characters of the current word and the first d - 1, d and d + 1 of ``word``.
    rows = [(2, 0, 1)]
    at, before = 0, ""
    while at < len(words):
        other = words[at]
        depth, kept = 0, min(len(rows) - 1, len(other))
        while depth < kept and other[depth] == before[depth]:
            depth += 1
        del rows[depth + 1 :]
        low, same, high = rows[depth]
        while depth < len(other) and (low < 2 or same < 2 or high < 2):
            letter = other[depth]
            low = min(low + (letter != letters[depth - 1]), same + 1)
            same = min(same + (letter != letters[depth]), high + 1, low + 1)
            high = min(high + (letter != letters[depth + 1]), same + 1)
            rows.append((low, same, high))
            depth += 1
        before = other
        if low > 1 and same > 1 and high > 1:
            at = bisect_left(words, other[:depth] + LAST, at + 1)
            continue
        if -1 <= width - len(other) <= 1 and (low, same, high)[width - len(other) + 1] == 1:
            yield other
        at += 1


def _shared(a: str, b: str) -> int:
    """How many first characters two different words share."""
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _dealt(posts: DataFrame) -> DataFrame:
    """Deal each group's words to one group that also shares half of the open characters and one that shares the other half.

    One edit leaves one of the halves alone.  ``below`` keeps pairs that share
    both out of the second group.
    """
    half = F.expr("cast(ceil((shorter - head - tail) / 2) as int)")
    first = F.struct((F.col("head") + half).alias("head"), F.col("tail"), F.col("below"))
    second = F.struct(F.col("head"), (F.col("shorter") - F.col("head") - half).alias("tail"), F.least("below", F.col("head") + half).alias("below"))
    return (
        posts.select("word", "n", "shorter", F.explode(F.array(first, second)).alias("_to"))
        .select("word", "n", "shorter", "_to.*")
        .withColumn("shared", F.expr("concat(substring(word, 1, head), right(word, tail))"))
    )


def _groups(words: DataFrame, shortest: int, group_words: int) -> DataFrame:
    """word, n and the columns of `GROUP`: each word among those of its own length and one more, and among those of one less and its own."""
    length = F.length("word")
    posts = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter")).filter(F.col("shorter") >= shortest)
    start = {"head": F.lit(0), "tail": F.lit(0), "below": F.col("shorter") + 2}
    posts = _dealt(posts.withColumns(start)).checkpoint(eager=True)
    while True:
        limit = max(group_words, posts.count() // MOST_LARGE)
        large = (
            posts.filter("shorter - head - tail > 1").groupBy(*GROUP).count().filter(F.col("count") > limit).drop("count").checkpoint(eager=True)
        )
        if not large.limit(1).count():
            return posts
        few = F.broadcast(large)
        posts = posts.join(few, GROUP, "left_anti").unionByName(_dealt(posts.join(few, GROUP, "left_semi"))).checkpoint(eager=True)


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The near words of each word in a group: how many, and the most frequent one.  Rows come sorted by group and word."""

    def results(group: tuple, rows: list[tuple[str, int]]) -> list[tuple[str, int, int, str]]:
        shorter, below = group[:2]
        counts, words, found = dict(rows), [word for word, _ in rows], []
        for word in words if len(words) > 1 else ():
            if len(word) == shorter:
                for other in near_words(words, word):
                    if _shared(word, other) < below:
                        found.append((word, 1, counts[other], other))
                        if len(other) > shorter:
                            found.append((other, 1, counts[word], word))
        return found

    now, rows = None, []
    for batch in batches:
        done = []
        columns = [batch[c] for c in ("shorter", "below", "head", "tail", "shared")]
        for group, members in groupby(zip(zip(*columns, strict=True), batch["word"], batch["n"], strict=True), key=itemgetter(0)):
            if group != now:
                done += results(now, rows) if now else []
                now, rows = group, []
            rows += [(word, n) for _, word, n in members]
        yield pd.DataFrame(done, columns=["word", "n_near", "form_n", "form"])
    if now:
        yield pd.DataFrame(results(now, rows), columns=["word", "n_near", "form_n", "form"])


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: where the forms (word, form) lead in the end.  Each round doubles the steps taken."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint(eager=True)
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint(eager=True)
        if not links.filter("next is not null").limit(1).count():
            return links.drop("next")
        links = links.drop("next")


def spelling_variants(
    occurrences: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST, times: int = TIMES, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Count the words in ``occurrences`` (one row each time a word occurs) and find the word that each is a variant of.

    Words have at least ``shortest`` characters and occur at least ``fewest``
    times.  Columns: word, form (of the words one edit away, the most frequent,
    or the first of several; null unless it occurs ``times`` as often), root
    (where forms lead in the end; the word itself without one), n, n_near
    (words one edit away) and form_n.  Null words don't count.  ``times`` must exceed 1.
    """
    words = (
        occurrences.filter(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= fewest).checkpoint(eager=True)
    )
    near = (
        _groups(words, shortest, group_words)
        .repartition(*GROUP)
        .sortWithinPartitions(*GROUP, "word")
        .mapInPandas(_compared, "word string, n_near long, form_n long, form string")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    )
    known = F.col("best.less") * -1 >= F.col("n") * times
    named = words.join(near, "word", "left").select(
        "word", F.when(known, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(known, -F.col("best.less")).alias("form_n"),
    ).checkpoint(eager=True)
    roots = _roots(named.filter("form is not null"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
