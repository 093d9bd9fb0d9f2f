"""Secrets in texts: three fixed rules, and random-looking strings beside them.

The rules find assignments to password-like names, access keys and long hex
strings.  For every other long token two character Markov models are compared:
one of random strings, one of ordinary identifiers.  A token whose
log-likelihood ratio favours the first by enough is reported too.

Everything is a built-in column expression; only the counts of character
pairs, at most one row per pair of alphabet characters and label, reach the
driver when the models are fitted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?:(?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
MIN_VALUE_CHARS = 6
KINDS = ("assign", "access", "hex", "random")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
TOKEN = "[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = "[A-Za-z0-9+/_=-]{6,}"
MIN_LOG_RATIO = 12.0
SAMPLE_DOCS = 2_000
SAMPLE_STRINGS = 4_000
SPANS = "array<struct<start:int,end:int,match:string>>"
BLOCK = 256


@dataclass(frozen=True)
class StringModel:
    """Log-likelihood ratio of each character pair, row by row of the alphabet."""

    ratios: tuple[float, ...]

    def log_ratio(self, token: Column) -> Column:
        """How much likelier the token's transitions are in a random string."""
        # One literal; thousands take seconds to plan.
        ratios, size = F.split(F.lit(",".join(map(repr, self.ratios))), ",").cast("array<double>"), len(ALPHABET)
        codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))
        # Each state holds the sum so far and the character before.
        return F.aggregate(codes, F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("last")), lambda done, code: F.struct(
            (done["sum"] + F.when(done["last"] == 0, 0.0).otherwise(F.get(ratios, (done["last"] - 1) * size + code - 1))).alias("sum"),
            code.alias("last")), lambda done: done["sum"])


def random_strings(spark: SparkSession, n: int = SAMPLE_STRINGS) -> DataFrame:
    """``token``: digests written in hex (either case) and base64, as samples of random strings."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    return spark.range(n).select(F.explode(F.array(
        digest, F.upper(digest), F.base64(F.unhex(digest)), F.base64(F.unhex(F.reverse(digest))))).alias("token"))


def ordinary_identifiers(docs: DataFrame, text_col: str = "text", max_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``token``: tokens of at most ``max_docs`` texts, picked by their hash, without what the rules find."""
    text = F.regexp_replace(F.col("text"), f"{ASSIGNMENT}|{ACCESS_KEY}|{HEX}", " ")
    docs = docs.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("pick")).where("text is not null")
    picked = docs.select("pick").distinct().orderBy("pick").limit(max_docs)
    return (docs.join(F.broadcast(picked), "pick").groupBy("pick").agg(F.first("text").alias("text"))
            .select(F.explode(F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0))).alias("token")))


def fit_string_model(random: DataFrame, ordinary: DataFrame) -> StringModel:
    """Fit both models to labelled samples, two tables with a ``token`` column.

    Tokens that are null or hold other characters than the alphabet's count for
    the pairs they have inside it.  Without samples a model takes all pairs as
    equally likely.
    """
    labelled = random.select("token", F.lit(1).alias("label")).union(ordinary.select("token", F.lit(0)))
    pairs = (labelled.where("length(token) > 1")
             .select("label", F.explode(F.expr("transform(sequence(1, length(token) - 1), i -> substring(token, i, 2))"))
                     .alias("pair"))
             .where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).groupBy("label", "pair").count())
    counts = {(row.label, row.pair): row["count"] for row in pairs.collect()}

    def log_share(label: int, first: str, second: str) -> float:
        row = sum(counts.get((label, first + c), 0) for c in ALPHABET)
        return log((counts.get((label, first + second), 0) + 0.5) / (row + 0.5 * len(ALPHABET)))

    return StringModel(tuple(log_share(1, a, b) - log_share(0, a, b) for a in ALPHABET for b in ALPHABET))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    return _bound(items, lambda all_items: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(BLOCK)), lambda i: F.slice(all_items, i, BLOCK)))


def _running(items: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The integers that ``step`` gives from 0 on, one for each item.

    Appending copies an array, so results gather in blocks.
    """
    none = F.array().cast("array<int>")

    def through(done: Column, block: Column) -> Column:
        state = F.struct(done["last"].alias("last"), none.alias("all"))
        after = F.aggregate(block, state, lambda d, item: _bound(step(d["last"], item), lambda value: F.struct(
            value.alias("last"), F.array_append(d["all"], value).alias("all"))))
        return _bound(after, lambda d: F.struct(d["last"].alias("last"), F.array_append(done["all"], d["all"]).alias("all")))

    start = F.struct(F.lit(0).alias("last"), F.array().cast("array<array<int>>").alias("all"))
    return F.aggregate(_blocks(items), start, through, lambda done: F.flatten(done["all"]))


def match_spans(text: Column, pattern: str) -> Column:
    """Start and end (exclusive, in code points) of each match, and the match, as an array.

    The texts between and inside matches are measured, as no built-in function
    gives the position of every match.
    """
    found = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    spans = _bound(F.filter(found, lambda m: m["match"].isNotNull()), lambda matches: F.transform(
        F.arrays_zip(_running(matches, lambda at, m: at + m["gap"] + F.length(m["match"])).alias("end"),
                     matches.alias("m")),
        lambda s: F.struct((s["end"] - F.length(s["m"]["match"])).alias("start"), s["end"].alias("end"),
                           s["m"]["match"].alias("match"))))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def _apart(spans: Column, others: Column) -> Column:
    """The spans, in order of start, that overlap none of the others."""
    row = lambda own: lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s["end"].alias("end"),
                                         s["match"].alias("match"))
    # Others that begin before a span reach into it, or those behind it begin inside.
    reach = lambda rows: _running(rows, lambda last, s: F.when(s["own"], last).otherwise(F.greatest(last, s["end"])))
    room = lambda rows: F.reverse(_running(F.reverse(rows), lambda last, s: F.when(s["own"], last).otherwise(-s["start"] - 1)))
    judged = lambda rows: F.arrays_zip(rows.alias("s"), reach(rows).alias("reach"), room(rows).alias("room"))
    free = _bound(F.array_sort(F.concat(F.transform(spans, row(True)), F.transform(others, row(False)))), lambda rows: F.filter(
        judged(rows), lambda r: r["s"]["own"] & (r["reach"] <= r["s"]["start"]) & (
            (r["room"] == 0) | (r["s"]["end"] <= -r["room"] - 1))))
    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(F.transform(free, lambda r: F.struct(
        r["s"]["start"].alias("start"), r["s"]["end"].alias("end"), r["s"]["match"].alias("match"))))


def _ranked(rank: int):
    return lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"))


def find_secrets(docs: DataFrame, model: StringModel, text_col: str = "text", secrets_col: str = "secrets",
                 min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """Add an array of ``start, end, kind`` spans in order of start, then kind as in ``KINDS``.

    Spans of one rule don't overlap; those of different rules may.  A random
    string is reported where no rule has a span.  A null or empty text has no
    secrets.  All rows and columns are kept; a column already named
    ``secrets_col`` is replaced.
    """
    text = F.col("_text")
    docs = docs.drop(secrets_col).select(F.struct("*").alias("row"), F.coalesce(text_col, F.lit("")).alias("_text"))
    docs = docs.withColumns({f"_{kind}": match_spans(text, pattern) for kind, pattern in
                             zip(KINDS, (ASSIGNMENT, ACCESS_KEY, HEX, TOKEN))})
    docs = docs.withColumns({
        "_assign": F.filter("_assign", lambda s: F.length(F.regexp_extract(s["match"], ASSIGNMENT, 1)) >= MIN_VALUE_CHARS),
        "_random": F.filter("_random", lambda s: model.log_ratio(s["match"]) >= min_log_ratio)})
    docs = docs.withColumn("_random", _apart(F.col("_random"), F.concat("_assign", "_access", "_hex")))
    spans_by_rank = F.flatten(F.array(*(
        F.transform(f"_{kind}", _ranked(rank)) for rank, kind in enumerate(KINDS))))
    kinds = F.array(*map(F.lit, KINDS))
    secrets = F.transform(F.array_sort(spans_by_rank), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                     F.get(kinds, s["rank"]).alias("kind")))
    return docs.select("row.*", secrets.alias(secrets_col))


def redact(text: Column, secrets: Column, mask: str = "<secret>") -> Column:
    """The text with each secret, or run of overlapping ones, replaced by ``mask``.

    Each block of secrets cuts its own part of the text, as a cut costs the way to its place.
    """
    reach = F.concat(F.array(F.lit(0)), _running(secrets, lambda last, s: F.greatest(last, s["end"])))
    cuts = F.arrays_zip(reach.alias("at"), F.transform(secrets, lambda s: s["start"]).alias("to"))

    def pieces(block: Column) -> Column:
        first = F.get(block, F.lit(0))["at"]
        size = F.when(F.exists(block, lambda c: c["to"].isNull()), F.length(text)).otherwise(
            F.array_max(F.transform(block, lambda c: c["to"]))) - first
        return _bound(F.struct(first.alias("first"), F.substring(text, first + 1, size).alias("text")), lambda part: F.transform(
            block, lambda c: F.when(c["to"].isNull(), F.substr(part["text"], c["at"] - part["first"] + 1))
            .when(c["to"] < c["at"], "").otherwise(F.concat(
                F.substring(part["text"], c["at"] - part["first"] + 1, c["to"] - c["at"]), F.lit(mask)))))

    return F.when(F.size(secrets) == 0, text).otherwise(F.array_join(F.flatten(F.transform(_blocks(cuts), pieces)), ""))
