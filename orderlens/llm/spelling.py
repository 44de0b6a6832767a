"""Group spelling variants: words of a corpus that differ by one letter.

A word is seen as the set of its numbered letters (``a1 a2 n1 n2 s1`` for
``ananas``), a binary vector.  One inserted, deleted or replaced letter changes
at most two of its positions.  All positions are dealt into ``PARTS`` parts, so
that two such words agree on all parts but two at most.  A word therefore gets one
signature for each pair of parts left out, and near words always share one.  Words
that share a signature are joined and compared exactly.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import documents, stored

PARTS = 7
LETTER_RUN = "[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column) -> Column:
    """All runs of Latin letters in a text, A-Z in lower case; null has none."""
    return F.regexp_extract_all(F.translate(text, UPPER, UPPER.lower()), F.lit(f"({LETTER_RUN})"), F.lit(1))


def word_counts(words: DataFrame, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """(word, n) for the words of at least ``shortest`` letters that occur ``rarest`` times or more."""
    found = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    return found.where(F.col("n") >= rarest)


def signatures(word: Column) -> Column:
    """One hash for each pair of parts left out, over the numbered letters in all other parts."""

    def bound(value: Column, use) -> Column:
        """``use`` applied to ``value``, which is computed once however often it is named."""
        return F.transform(F.array(value), use)[0]

    def numbered(letters: Column) -> Column:
        return F.transform(letters, lambda c, i: F.concat(c, (i - F.array_position(letters, c)).cast("string")))

    def dealt(held: Column) -> Column:
        part = F.transform(held, lambda x: F.pmod(F.xxhash64(x), F.lit(PARTS)))
        both = F.arrays_zip(held.alias("letter"), part.alias("part"))
        return bound(both, lambda z: F.array(*[one_part(z, p) for p in range(PARTS)]))

    def one_part(zipped: Column, p: int) -> Column:
        return F.xxhash64(F.array_join(F.transform(F.filter(zipped, lambda x: x["part"] == p), lambda x: x["letter"]), " "))

    def signed(parts: Column) -> Column:
        left_out = combinations(range(PARTS), 2)
        return F.array(*[F.xxhash64(F.lit(i), F.lit(j), *[parts[p] for p in range(PARTS) if p not in (i, j)]) for i, j in left_out])

    letters = F.array_sort(F.split(word, ""))
    return bound(bound(bound(letters, numbered), dealt), signed)


def near_words(counted: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every ordered pair of words one letter apart."""
    keyed = stored(counted.select("word", "n", F.explode(signatures(F.col("word"))).alias("signature")), "spelling")
    other = keyed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "signature")
    close = (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    pairs = keyed.join(other, "signature").where(close).select("word", "n", "near", "near_n").distinct()
    pairs = stored(pairs, "spelling")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every row of (word, form): the last word when forms are followed.

    Every pass doubles the steps that are followed at once.  Forms are at least
    twice as frequent as their words, so no path is longer than the logarithm
    of the largest count.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = links.join(further, "root", "left")
        moved = stored(stepped.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def spelling_variants(counted: DataFrame, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of (word, n).

    ``n_near`` counts the words one letter apart.  ``form`` is the most frequent
    of them (ties: the first in code-point order) if it occurs at least
    ``ratio`` times as often, else null.  ``root`` is where following forms
    ends, the word itself without a form.  Words are distinct and not null; an
    empty table gives an empty result.
    """
    best = F.min(F.struct(-F.col("near_n"), F.col("near").alias("near")))
    told = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    told = counted.join(told, "word", "left").select("word", "n", "n_near", "best.near", (-F.col("best.col1")).alias("near_n"))
    stands = F.col("near_n") >= ratio * F.col("n")
    told = stored(told.select(
        "word", F.when(stands, F.col("near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(stands, F.col("near_n")).alias("form_n"),
    ), "spelling")
    ends = roots(told.where("form is not null"))
    return told.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def variant_report(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among all words of the corpus, with typing slips added.

    One in 97 pairs of document and word loses a letter, chosen by its hash, so
    that the corpus holds misspellings whose right form is known.
    """
    docs = documents(spark, root).select("doc_id", F.explode(letter_runs(F.col("text"))).alias("run"))
    slip = F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), "run").cast("binary"))
    at = F.pmod(F.col("slip"), F.length("run")).cast("int")
    short = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    words = docs.withColumn("slip", slip).select(F.when(F.col("slip") % 97 == 0, short).otherwise(F.col("run")).alias("word"))
    return spelling_variants(stored(word_counts(words), "spelling"))
