"""Reports on how words relate: spelling variants, phrases, printed forms and keywords of a collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.functions import text as T
from lexiflow.operators.counts import count_words, sum_counts
from lexiflow.operators.tokens import drop_short_words, drop_stop_words, fold_case, strip_patterns, tokenize
from lexiflow.plans import sql_common as S
from lexiflow.plans.corpus import MIN_LEN, Corpus
from lexiflow.plans.reports import corpus_counts
from lexiflow.session import materialize

VARIANT_RATIO = 10
MIN_PHRASE_COUNT = 5
KEYNESS = 15.13  # chance below 1 in 10,000


# ---------------------------------------------------------------- spelling variants

def variants(counts: DataFrame, ratio: int = VARIANT_RATIO) -> DataFrame:
    """Words with a neighbour at least ``ratio`` times as frequent, and the most frequent such neighbour.

    Neighbours differ by one inserted, deleted or replaced code point.  Every
    word meets its neighbours at the forms it has without one of its code
    points: two words that differ in one place are alike without that place,
    and a word is what a longer neighbour becomes.  Each form passes on only its
    most frequent word, so no pairs are formed; a form has at most as many words
    as an alphabet has letters for each place.
    """
    best = lambda rows: F.min(rows).over(Window.partitionBy("form", "place"))
    word = F.struct((-F.col("cnt")).alias("order"), F.col("word"))
    without = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.struct(
        F.concat(F.substr("word", F.lit(1), i - 1), F.substr("word", i + 1)).alias("form"), i.alias("place")))
    # Place 0 is where words meet their longer neighbours.
    shorter = F.transform(without, lambda s: F.struct(s["form"], F.lit(0).alias("place"), F.lit(True).alias("cut")))
    same = F.transform(without, lambda s: F.struct(s["form"], s["place"], F.lit(None).cast("boolean").alias("cut")))
    whole = F.array(F.struct(F.col("word").alias("form"), F.lit(0).alias("place"), F.lit(False).alias("cut")))
    forms = counts.select("word", "cnt", F.explode(F.concat(same, shorter, whole)).alias("at")).select("word", "cnt", "at.*")
    cut, uncut = (best(F.when(F.col("cut") == flag, word)) for flag in (True, False))
    near = F.when(F.col("cut").isNull(), best(word)).when(F.col("cut"), uncut).otherwise(cut)
    return (forms.select("word", "cnt", near.alias("near")).where(-F.col("near.order") >= ratio * F.col("cnt"))
            .groupBy("word", "cnt").agg(F.min("near").alias("near"))
            .select("word", "cnt", F.col("near.word").alias("variant_of"), (-F.col("near.order")).alias("variant_of_cnt")))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Corpus words one letter away from a word at least ten times as frequent."""
    return variants(corpus_counts(Corpus(spark, root)).select("word", "cnt"))


# ---------------------------------------------------------------- phrases

def phrases(pairs: DataFrame, min_count: int = MIN_PHRASE_COUNT) -> DataFrame:
    """``first, second, cnt, lift`` of ``first, second`` occurrences.

    ``lift`` is how many times more often the pair occurs than it would if its
    words met by chance.  Rare pairs count for the totals of their words.
    """
    counts = materialize(pairs.groupBy("first", "second").agg(F.count("*").alias("cnt")), "phrase-counts")
    total = counts.agg(F.sum("cnt")).first()[0] or 0
    firsts = counts.groupBy("first").agg(F.sum("cnt").alias("with_first"))
    seconds = counts.groupBy("second").agg(F.sum("cnt").alias("with_second"))
    lift = F.col("cnt").cast("double") * total / (F.col("with_first").cast("double") * F.col("with_second"))
    return (counts.where(F.col("cnt") >= min_count).join(firsts, "first").join(seconds, "second")
            .select("first", "second", "cnt", lift.alias("lift")))


def neighbours(c: Corpus) -> DataFrame:
    """``first, second``: kept words next to each other in a piece; a dropped token still separates its neighbours."""
    pieces = strip_patterns(fold_case(c.pieces().select("text")), c.patterns())
    tokens = pieces.select(T.token_array(F.col("text")).alias("tokens")).where(F.size("tokens") > 1)
    pairs = tokens.select(F.explode(F.arrays_zip(F.expr("slice(tokens, 1, size(tokens) - 1)").alias("first"),
                                                 F.expr("slice(tokens, 2, size(tokens) - 1)").alias("second"))).alias("pair"))
    pairs = pairs.select("pair.first", "pair.second")
    for word in ("first", "second"):
        pairs = drop_stop_words(drop_short_words(pairs, MIN_LEN, word), c.stop(), word)
    return pairs


def corpus_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Two-word phrases that occur at least five times, with their lift."""
    return phrases(neighbours(Corpus(spark, root)))


# ---------------------------------------------------------------- printed forms

def word_display_forms(spark: SparkSession, root: str) -> DataFrame:
    """For every corpus word its most frequent spelling, upper case and all."""
    c = Corpus(spark, root)
    tokens = tokenize(strip_patterns(c.pieces().select("text"), c.patterns()), out="form", position=None)
    forms = tokens.groupBy("form").agg(F.count("*").alias("form_cnt")).withColumn("word", T.fold_case(F.col("form")))
    kept = drop_stop_words(drop_short_words(forms, MIN_LEN, "word"), c.stop(), "word")
    first = F.min(F.struct((-F.col("form_cnt")).alias("order"), "form"))
    return (kept.groupBy("word").agg(F.sum("form_cnt").alias("cnt"), F.count("*").alias("forms"), first.alias("first"))
            .select("word", "cnt", "forms", "first.form", (-F.col("first.order")).alias("form_cnt")))


# ---------------------------------------------------------------- keywords

def keywords(counts: DataFrame, by: str, least: float = KEYNESS) -> DataFrame:
    """Words used significantly more or less in a group than elsewhere, by log-likelihood.

    ``counts`` has ``by, word, cnt``.  Words that a group lacks are judged too;
    of them only the significant ones are formed.
    """
    counts = materialize(counts, "group-counts")
    words = sum_counts(counts).withColumnRenamed("cnt", "all_cnt")
    sizes = {r[by]: r.size for r in counts.groupBy(by).agg(F.sum("cnt").alias("size")).collect()}
    whole = sum(sizes.values())
    groups = F.array(*(F.struct(F.lit(name).cast("string").alias(by), F.lit(size).cast("bigint").alias("size"))
                       for name, size in sizes.items() if size < whole))
    if len(sizes) < 2:
        return counts.select(by, "word", "cnt", F.col("cnt").alias("other_cnt"), F.lit(0.0).alias("keyness"),
                             F.lit(False).alias("overused")).limit(0)
    # Without an occurrence in a group, keyness is -2 n ln(1 - the group's share).
    lacking = F.filter(groups, lambda g: -2 * F.col("all_cnt") * F.log(1 - g["size"] / F.lit(float(whole))) >= least)
    absent = words.select("word", F.explode(lacking).alias("g")).select("g.*", "word", F.lit(0).cast("bigint").alias("cnt"))
    size = F.element_at(F.filter(groups, lambda g: g[by].eqNullSafe(F.col(by))), 1)["size"]
    present = counts.select(by, size.alias("size"), "word", "cnt")
    rows = (present.union(absent).groupBy(by, "size", "word").agg(F.sum("cnt").alias("cnt")).join(words, "word")
            .withColumn("other_cnt", F.col("all_cnt") - F.col("cnt")))

    def term(n: Column, size: Column) -> Column:
        expected = size.cast("double") * F.col("all_cnt") / whole
        return F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)

    keyness = 2 * (term(F.col("cnt"), F.col("size")) + term(F.col("other_cnt"), whole - F.col("size")))
    more = F.col("cnt").cast("double") / F.col("size") > F.col("other_cnt").cast("double") / (whole - F.col("size"))
    return (rows.select(by, "word", "cnt", "other_cnt", keyness.alias("keyness"), more.alias("overused"))
            .where(F.col("keyness") >= least))


def collection_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Words that set each collection apart from the rest of the corpus."""
    return keywords(count_words(Corpus(spark, root).words(attrs=("collection",)), by=("collection",)), "collection")


# ---------------------------------------------------------------- reference SQL (DuckDB)

CORPUS_PHRASES_SQL = S.WORDS_CTE + """,
pairs AS (
  SELECT a.word AS first, b.word AS second, count(*)::BIGINT AS cnt
  FROM kept a JOIN kept b ON a.file_id = b.file_id AND a.line_no = b.line_no AND a.piece_no = b.piece_no
    AND b.token_no = a.token_no + 1
  GROUP BY ALL
),
totals AS (
  SELECT *, sum(cnt) OVER () AS n, sum(cnt) OVER (PARTITION BY first) AS f, sum(cnt) OVER (PARTITION BY second) AS s FROM pairs
)
SELECT first, second, cnt, cnt::DOUBLE * n / (f::DOUBLE * s) AS lift FROM totals WHERE cnt >= 5"""
COLLECTION_KEYWORDS_SQL = S.WORDS_CTE + """,
g AS (SELECT coalesce(c.collection, chr(0)) AS grp, k.word, count(*) AS cnt FROM kept k JOIN c USING (file_id) GROUP BY ALL),
sizes AS (SELECT grp, sum(cnt)::DOUBLE AS c, (SELECT sum(cnt) FROM g)::DOUBLE AS n FROM g GROUP BY grp),
words AS (SELECT word, sum(cnt)::BIGINT AS w FROM g GROUP BY word),
rows AS (
  SELECT s.grp, w.word, coalesce(g.cnt, 0)::BIGINT AS a, w.w - coalesce(g.cnt, 0)::BIGINT AS b, s.c, s.n - s.c AS d, w.w, s.n
  FROM sizes s CROSS JOIN words w LEFT JOIN g ON g.grp = s.grp AND g.word = w.word WHERE s.c < s.n
),
judged AS (
  SELECT *, 2 * (CASE WHEN a > 0 THEN a * ln(a / (c * w / n)) ELSE 0 END
               + CASE WHEN b > 0 THEN b * ln(b / (d * w / n)) ELSE 0 END) AS keyness FROM rows
)
SELECT nullif(grp, chr(0)) AS collection, word, a AS cnt, b AS other_cnt, keyness, a / c > b / d AS overused
FROM judged WHERE keyness >= 15.13"""
