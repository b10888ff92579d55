"""How far sources differ in their words, language by language.

Each source of a language gives each term a share of its words, smoothed so that none
is zero. Two groups are compared by the sum, over all terms, of the squared difference of
their shares relative to the second one's, in whole billionths, so results are exact.

Counts stay sparse and distributed: tasks add up the terms of the documents they hold, and
sums of those give each group's count vector, one row for each term it has. Most terms
are missing from most groups, and a missing term has the same share for all. So a pair is
worked out from the terms that both groups have and from how often each count occurs in
either group; terms that neither has are one product.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calllists.llm.terms import words
from calllists.workspace import stored

#: Documents of a language that a term must occur in to be kept.
LEAST_DOCUMENTS = 3
#: Shares are whole numbers of this part of one.
WHOLE = 1_000_000_000
#: Terms reported for a group, at most.
REPORTED_TERMS = 200
#: Entries that a task adds up before it hands them on.
HELD_TERMS = 500_000
_COUNTS = "lang string, source string, term string, uses long, documents long"


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses and documents of each term in the groups of a task's documents."""
    uses, documents, entries = defaultdict(Counter), defaultdict(Counter), 0

    def held() -> pa.RecordBatch:
        groups = [(lang, source, len(terms)) for (lang, source), terms in uses.items()]
        columns = [
            pa.array([lang for lang, _, n in groups for _ in range(n)], pa.string()),
            pa.array([source for _, source, n in groups for _ in range(n)], pa.string()),
            pa.array([term for terms in uses.values() for term in terms], pa.binary()).cast(pa.string()),
            pa.array([n for terms in uses.values() for n in terms.values()], pa.int64()),
            pa.array([documents[group][term] for group, terms in uses.items() for term in terms], pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "uses", "documents"])

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            found, own = words(text), uses[lang, source]
            entries -= len(own)
            own.update(found)
            entries += len(own)
            documents[lang, source].update(set(found))
            if entries >= HELD_TERMS:
                yield held()
                uses.clear()
                documents.clear()
                entries = 0
    yield held()


def group_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, uses, lang_uses, is_first) of the terms that each language keeps.

    ``is_first`` marks one row for each term of a language. Rows are dealt by language and
    term once; the sums over sources need no further shuffle.
    """
    partial = documents.mapInArrow(_add_up, _COUNTS).repartition("lang", "term")
    sums = partial.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
    term = Window.partitionBy("lang", "term")
    known = sums.select(
        "lang", "source", "term", "uses", F.sum("uses").over(term).alias("lang_uses"),
        F.sum("documents").over(term).alias("lang_documents"), (F.col("source") == F.min("source").over(term)).alias("is_first"),
    )
    return known.where(F.col("lang_documents") >= LEAST_DOCUMENTS).drop("lang_documents")


def group_sizes(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """Each (lang, source) with its kept ``words`` and ``terms``, and ``lang_words`` and ``lang_terms``."""
    sums = counts.groupBy("lang", "source").agg(
        F.sum("uses").alias("words"), F.count(F.lit(1)).alias("terms"), F.count_if("is_first").alias("firsts")
    )
    known = documents.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").fillna(0)
    lang = Window.partitionBy("lang")
    return known.select(
        "lang", "source", "words", "terms", F.sum("words").over(lang).alias("lang_words"), F.sum("firsts").over(lang).alias("lang_terms")
    )


def _divided(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(uses: str, total: str) -> Column:
    """The smoothed share of a term used ``uses`` of ``total`` times, in billionths and at least 1."""
    whole = F.lit(WHOLE).cast("long") * (F.expr(uses) + F.lit(1))
    return F.lit(1) + _divided(whole, F.nullif(F.col(total) + F.col("lang_terms"), F.lit(0)))


def _gap(p: str, q: str) -> Column:
    """The squared difference of two shares relative to the second."""
    return _divided((F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), F.col(q))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(documents: DataFrame) -> DataFrame:
    """How each source of a language differs from each other one, and by which terms from the whole.

    ``documents`` has text, lang and source, where null is ''. Returns (lang, source, part,
    item, value, rank). Part ``pair``: the item is another source of the language, the value the
    sum over all kept terms. Part ``term``: the item is a term that the source uses more than its
    language does, the value that term's own, for the highest 200. Ranks go by value, then item.
    """
    named = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(group_counts(named), "source-terms")
    groups = stored(group_sizes(named, counts).withColumn("none", _share("0L", "words")), "source-sizes")
    used = counts.join(groups, ["lang", "source"]).withColumn("share", _share("uses", "words"))

    against_lang = used.withColumn("lang_share", _share("lang_uses", "lang_words")).where("share > lang_share")
    terms = _ranked(against_lang.select("lang", "source", F.col("term").alias("item"), _gap("share", "lang_share").alias("value")), "term")

    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"), F.col("terms").alias("other_terms"))
    different = F.col("source") != F.col("item")
    # Every term as if neither had it; those that one has are taken off here and added below.
    neither = groups.join(other, "lang").where(different).select(
        "lang", "source", "item", ((F.col("lang_terms") - F.col("terms") - F.col("other_terms")) * _gap("none", "other_none")).alias("value")
    )
    alike = used.groupBy("lang", "source", "none", "share").agg(F.count(F.lit(1)).alias("n"))
    either = alike.join(other, "lang").where(different)
    one = either.select("lang", "source", "item", (F.col("n") * _gap("share", "other_none")).alias("value"))
    two = either.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), (F.col("n") * _gap("other_none", "share")).alias("value"))
    second = used.select("lang", "term", F.col("source").alias("item"), F.col("share").alias("other_share"), F.col("none").alias("other_none"))
    correction = _gap("share", "other_share") - _gap("share", "other_none") - _gap("none", "other_share") + _gap("none", "other_none")
    both = used.select("lang", "term", "source", "share", "none").join(second, ["lang", "term"]).where(different).select(
        "lang", "source", "item", correction.alias("value")
    )
    sums = neither.union(one).union(two).union(both).groupBy("lang", "source", "item").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value"))
    return _ranked(sums, "pair").union(terms.where(F.col("rank") <= REPORTED_TERMS))
