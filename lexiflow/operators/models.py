"""Learning on word counts with joins and aggregations.

Models here are tables: a naive Bayes model is one row per (label, word), a
k-means centroid one row per (cluster, word), a word's centrality one row
per word.  Training and scoring are equi-joins on ``word`` plus grouped
sums, so they partition like the counts themselves and never build a
per-document vector in one place.  Iterative algorithms cut their lineage
by writing each step as a table in the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.session import materialize

# Members of groups that one task packs into a block and holds at a time.
BLOCK_MEMBERS = 2_000_000


def train_naive_bayes(doc_counts: DataFrame, doc_labels: DataFrame, alpha: float = 1.0
                      ) -> tuple[DataFrame, DataFrame]:
    """Multinomial naive Bayes from (doc, word, cnt) and (doc, label).

    Returns ``(words, priors)``: per (label, word) the log-probability gain
    over an unseen word, and per label the log prior and the log-probability
    of an unseen word (Laplace smoothing ``alpha``).  The counts are read once:
    what is learned from them is written and read back by every prediction.
    """
    labelled = doc_counts.join(doc_labels, "doc")
    per_word = materialize(labelled.groupBy("label", "word").agg(F.sum("cnt").alias("n")), "label_words")
    vocab = per_word.select(F.count_distinct("word")).scalar()
    all_docs = doc_labels.select(F.count(F.lit(1))).scalar()
    docs = doc_labels.groupBy("label").agg(F.count(F.lit(1)).alias("docs"))
    totals = per_word.groupBy("label").agg(F.sum("n").alias("total"))
    denom = F.col("total") + F.lit(alpha) * vocab
    priors = materialize(docs.join(totals, "label")
                         .select("label",
                                 F.log(F.col("docs") / all_docs).alias("log_prior"),
                                 F.log(F.lit(alpha) / denom).alias("log_unseen"),
                                 denom.alias("_denom")), "label_priors")
    words = (per_word.join(priors.select("label", "_denom", "log_unseen"), "label")
             .select("label", "word",
                     (F.log((F.col("n") + F.lit(alpha)) / F.col("_denom")) - F.col("log_unseen")).alias("gain")))
    return words, priors.drop("_denom")


def predict_naive_bayes(doc_counts: DataFrame, model: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Most probable label per doc: ``doc, label, score``; ties go to the smaller label.

    A label competes for a doc when they share a word.  A doc that shares no
    word with any label gets the most frequent one.
    """
    words, priors = model
    # All gains of a word stand in one row, with one of no label that counts the known words of a doc.
    of_word = words.groupBy("word").agg(F.collect_list(F.struct("label", "gain")).alias("gains"))
    total = F.struct(F.lit(None).alias("label"), F.lit(0.0).alias("gain"))
    gains = (doc_counts.join(of_word, "word").select("doc", "cnt", F.inline(F.array_append("gains", total)))
             .groupBy("doc", "label").agg(F.sum(F.col("cnt") * F.col("gain")).alias("gain"), F.sum("cnt").alias("n"))
             .withColumn("total", F.max("n").over(Window.partitionBy("doc"))))
    scored = gains.join(priors, "label").withColumn(
        "score", F.col("log_prior") + F.col("total") * F.col("log_unseen") + F.col("gain"))
    best = scored.groupBy("doc").agg(F.min(F.struct((-F.col("score")).alias("cost"), "label")).alias("best"))
    usual = priors.orderBy(F.desc("log_prior"), "label").first()
    if usual is None:
        raise ValueError("no labelled documents to learn from")
    return doc_counts.select("doc").distinct().join(best, "doc", "left").select(
        "doc", F.coalesce("best.label", F.lit(usual.label)).alias("label"),
        F.coalesce(-F.col("best.cost"), F.lit(usual.log_prior)).alias("score"))


def tfidf_vectors(doc_counts: DataFrame) -> DataFrame:
    """Unit-length tf-idf vectors: ``doc, word, w``."""
    n_docs = doc_counts.select(F.count_distinct("doc")).scalar()
    df = doc_counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    raw = doc_counts.join(df, "word").withColumn(
        "w", F.col("cnt") * F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))))
    norm = raw.groupBy("doc").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return (raw.join(norm, "doc").where(F.col("norm") > 0)
            .select("doc", "word", (F.col("w") / F.col("norm")).alias("w")))


def spherical_kmeans(vectors: DataFrame, k: int, seed: int = 17) -> DataFrame:
    """Cluster unit vectors by cosine similarity: ``doc, cluster, similarity``.

    Initial centroids are the k docs with the smallest seeded hash; each
    round assigns every doc to its most similar centroid (ties to the
    smaller cluster id) and recomputes centroids as normalized means, until
    no doc changes its cluster.  A doc unlike all centroids is in cluster 0.
    """
    vectors = materialize(vectors, "kmeans_vectors")
    docs = vectors.select("doc").distinct()
    seeds = (docs.withColumn("_h", F.xxhash64("doc", F.lit(seed))).orderBy("_h", "doc").limit(k)
             .withColumn("cluster", (F.row_number().over(Window.orderBy("_h", "doc")) - 1).cast("int"))
             .select("doc", "cluster"))
    centroids = vectors.join(seeds, "doc").select("cluster", "word", F.col("w").alias("c"))
    before = None
    while True:
        sims = (vectors.join(centroids, "word").groupBy("doc", "cluster")
                .agg(F.sum(F.col("w") * F.col("c")).alias("similarity")))
        best = Window.partitionBy("doc").orderBy(F.col("similarity").desc(), F.col("cluster").asc())
        assigned = materialize(sims.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
                               .select("doc", "cluster", "similarity"), "kmeans_clusters")
        # Rounded sums of similarity never fall, so the rounds end even if two assignments alternate.
        now = assigned.agg(F.bit_xor(F.xxhash64("doc", "cluster")).alias("key"), F.sum("similarity").alias("fit")).first()
        if before is not None and (now.key == before.key or now.fit <= before.fit * (1 + 1e-9)):
            break
        before = now
        members = vectors.join(assigned.select("doc", "cluster"), "doc")
        summed = members.groupBy("cluster", "word").agg(F.sum("w").alias("c"))
        norm = summed.groupBy("cluster").agg(F.sqrt(F.sum(F.col("c") * F.col("c"))).alias("norm"))
        centroids = materialize(summed.join(norm, "cluster")
                                .select("cluster", "word", (F.col("c") / F.col("norm")).alias("c")),
                                "kmeans_centroids")
    unmatched = docs.join(assigned, "doc", "left_anti").select(
        "doc", F.lit(0).alias("cluster"), F.lit(0.0).alias("similarity"))
    return assigned.unionByName(unmatched)


def page_rank(members: DataFrame, tolerance: float = 1e-3, damping: float = 0.85,
              by: tuple[str, ...] = ("group",)) -> DataFrame:
    """PageRank of nodes that occur together in groups: ``node, n, score``.

    ``members`` has ``*by, node, n``: how often a node occurs in a group; rows of
    the same node and group add up, and all of a node to its ``n``.  Two nodes are linked by every pair of
    their occurrences in one group.  No pair is ever built: rank flows from
    nodes to their groups and back, less what a node would get from itself.
    Nodes that never meet another one are left out; scores sum to 1.  Rounds go
    on until all scores together change by less than ``tolerance``.

    Whole groups are packed into blocks once, so a round joins and sums one row
    for each node of each block, not one for each member of each group.
    """
    node = members.schema["node"].dataType.simpleString()
    groups = members.groupBy(*by).agg(F.collect_list(F.struct("node", F.col("n").cast("long").alias("n"))).alias("members"))
    blocks = materialize(groups.select("members").mapInArrow(
        _pack_groups, f"nodes array<struct<node:{node},n:bigint,links:bigint>>, sizes binary, codes binary, counts binary")
        .withColumn("block", F.monotonically_increasing_id()), "rank_blocks")
    nodes = materialize(blocks.select(F.inline("nodes")).groupBy("node").agg(
        F.sum("n").alias("n"), F.sum("links").alias("links")).where("links > 0"), "rank_nodes")
    count = nodes.count()
    if not count:
        return nodes.select("node", "n", F.lit(0.0).alias("score"))
    block_nodes = blocks.select("block", F.posexplode("nodes.node").alias("code", "node"))
    packed = blocks.select(F.col("block").alias("packed"), "sizes", "codes", "counts").groupBy("packed")
    ranks, change = nodes.withColumn("score", F.lit(1.0 / count)), 1.0
    while change >= tolerance:
        gifts = block_nodes.join(ranks.select("node", (F.col("score") / F.col("links")).alias("gift")), "node", "left")
        inflow = (gifts.fillna(0.0, "gift").groupBy("block").cogroup(packed).applyInArrow(_block_inflow, f"node {node}, inflow double")
                  .groupBy("node").agg(F.sum("inflow").alias("inflow")))
        ranks = materialize(ranks.withColumnRenamed("score", "before").join(inflow, "node").select(
            "node", "n", "links", "before", ((1 - damping) / count + damping * F.col("inflow")).alias("score")), "ranks")
        change = ranks.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0]
        ranks = ranks.drop("before")
    return ranks.select("node", "n", "score")


def _pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of whole groups, each of about ``BLOCK_MEMBERS`` members."""
    held, size = [], 0
    for batch in batches:
        held.append(batch.column(0))
        size += len(held[-1].flatten())
        if size >= BLOCK_MEMBERS:
            yield _block(pa.concat_arrays(held))
            held, size = [], 0
    if size:
        yield _block(pa.concat_arrays(held))


def _block(groups: pa.ListArray) -> pa.RecordBatch:
    """One row: the nodes of the groups, and the groups as positions in that list, less those of a single node."""
    members = groups.flatten()
    coded = members.field("node").dictionary_encode()
    width = len(coded.dictionary)
    group = np.repeat(np.arange(len(groups)), groups.value_lengths().to_numpy())
    keys, row = np.unique(group * width + coded.indices.to_numpy(), return_inverse=True)
    n = np.bincount(row, members.field("n").to_numpy()).astype(np.int64)
    group, codes = np.divmod(keys, width)
    links = n * (np.bincount(group, n).astype(np.int64)[group] - n)
    sums = [pa.array(np.bincount(codes, x, width).astype(np.int64)) for x in (n, links)]
    nodes = pa.StructArray.from_arrays([coded.dictionary, *sums], ["node", "n", "links"])
    met = links > 0
    sizes = np.bincount(group[met])
    return pa.RecordBatch.from_pydict({
        "nodes": pa.ListArray.from_arrays([0, width], nodes), "sizes": [sizes[sizes > 0].astype(np.int32).tobytes()],
        "codes": [codes[met].astype(np.min_scalar_type(width)).tobytes()], "counts": [n[met].tobytes()]})


def _block_inflow(gifts: pa.Table, packed: pa.Table) -> pa.Table:
    """What each node of a block gets from the nodes it meets there; ``gifts`` has a row for each of them."""
    code = gifts["code"].to_numpy()
    gift = np.empty(len(code))
    gift[code] = gifts["gift"].to_numpy()
    sizes = np.frombuffer(packed["sizes"][0].as_py(), np.int32)
    n = np.frombuffer(packed["counts"][0].as_py(), np.int64)
    codes = np.frombuffer(packed["codes"][0].as_py(), np.min_scalar_type(len(gift)))
    group = np.repeat(np.arange(len(sizes)), sizes)
    given = n * gift[codes]
    inflow = np.bincount(codes, n * (np.bincount(group, given)[group] - given), len(gift))
    return pa.table({"node": gifts["node"], "inflow": inflow[code].astype(np.float64)})
