"""Document fingerprints from spot signatures.

Common words (articles, conjunctions, prepositions) stand in running text but
hardly in menus and lists. Each of them anchors a chain: the content words that
follow it. The set of a text's chains is its fingerprint; two texts are as alike
as their sets' Jaccard index. All of it is DataFrame functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
ANCHORS = tuple("""
a an and are as at be by for from in is it of on or that the this to was with
als auf das dem den der des die ein eine für ist mit nicht sich und von zu
au ce dans du elle en est et il la le les ne pas pour que qui sur un une
con como de del el es esta las lo los no para por se su una y
""".split())
CHAIN = 2
# A content word stands for itself if neither it nor so many content words before it follow an anchor.
LONE = 7
# Marks a content word that follows an anchor.
MARK = "\u0001"


def spot_signatures(text: Column, anchors: tuple[str, ...] = ANCHORS, chain: int = CHAIN) -> Column:
    """The sorted distinct hashes of a text's anchored chains.

    Case and punctuation don't count. In menus and lists, far from any anchor, words
    stand for themselves; a text of anchors alone is described by them. Null, empty
    and wordless texts get an empty array.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def content(word: Column, at: Column, all_words: Column) -> Column:
        after_anchor = F.coalesce(F.get(all_words, at - 1).isin(*anchors), F.lit(False))
        return F.when(~word.isin(*anchors), F.when(after_anchor, F.concat(F.lit(MARK), word)).otherwise(word))

    def with_words(array: Column, then) -> Column:
        """Name an array, so that it is made once though `then` uses it often."""
        return F.element_at(F.transform(F.array(array), then), 1)

    def chains(kept: Column) -> Column:
        def lone(at: Column) -> Column:
            anchored = [F.coalesce(F.get(kept, at - k).startswith(MARK), F.lit(False)) for k in range(1, LONE + 1)]
            return reduce(Column.__and__, [~a for a in anchored])

        return F.array_compact(F.transform(kept, lambda w, i: F.when(
            w.startswith(MARK), F.hash(w, *[F.get(kept, i + k) for k in range(1, chain)])).when(lone(i), F.hash(w))))

    return with_words(words, lambda all_words: with_words(
        with_words(F.array_compact(F.transform(all_words, lambda w, i: content(w, i, all_words))), chains),
        lambda found: F.array_sort(F.array_distinct(
            F.when(F.size(found) > 0, found).otherwise(F.transform(all_words, lambda w: F.hash(w)))))))


def fingerprint(signatures: Column) -> Column:
    """A signature set as text: its size, and the hashes in hexadecimal."""
    return F.concat(F.size(signatures).cast("string"), F.lit(":"),
                    F.array_join(F.transform(signatures, lambda s: F.lower(F.hex(s))), ","))


def length_band(signatures: Column, least: float) -> Column:
    """The partition of a set by its size; sets as alike as `least` are in the same or the next one."""
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1))) / F.lit(-math.log(least))).cast("int")


def likeness(a: Column, b: Column, least: float = 0.02) -> Column:
    """The Jaccard index of two signature sets, 0 where it is under `least`.

    Sets whose partitions or sizes are too far apart to reach `least` aren't
    compared. Two empty sets are equal.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    near = (F.abs(length_band(a, least) - length_band(b, least)) <= 1) & (small >= large * F.lit(least))
    shared = F.size(F.array_intersect(a, b))
    index = shared / (small + large - shared)
    return F.when(large == 0, 1.0).when(a == b, 1.0).when(near, F.when(index >= least, index).otherwise(0.0)).otherwise(0.0)


def add_fingerprints(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add `signatures` and `fingerprint`; all rows and other columns stay."""
    return documents.withColumn("signatures", spot_signatures(F.col(text_column))).withColumn(
        "fingerprint", fingerprint(F.col("signatures")))
