"""Toxicity scores from the nearest labelled examples.

Texts are compared by the exact cosine of TF-IDF vectors.  Terms are words and
their first 4 to 6 bytes, which catches inflected and compound forms; those that
the labels show to depend on toxicity are kept.  Examples lie in an inverted
index of blocks, with the largest weight of each term in each block; blocks that
cannot hold a nearer example than those found are skipped.  The nearest
examples vote by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.words import Words, byte_table, hash_words, mix, text_bytes, text_chunks
from chartlake.session import materialize

#: At most so many labelled documents of either label are examples.
MAX_EXAMPLES = 5_000
#: At most so many terms, those that tell most.
MAX_TERMS = 4_096
PREFIXES = (4, 5, 6)
NEIGHBOURS = 15
BLOCK_EXAMPLES = 64
#: Blocks searched before the others are held against what they gave.
FIRST_BLOCKS = 8
#: Similarity that the share of toxic examples without known terms brings in.
PRIOR_WEIGHT = 0.3

_SEPARATORS = bytes(i for i in range(128) if not chr(i).isalnum())


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term occurrence, and the index of its text."""
    table = byte_table(_SEPARATORS, lower=True)
    words: Words = hash_words(texts, table)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    data, _ = text_bytes(texts)
    terms, owners = [words.hashes], [owner]
    at, begun = np.arange(len(words.starts)), np.zeros(len(words.starts), dtype=np.uint64)
    for i in range(max(PREFIXES) + 1):
        place = words.starts[at] + i
        at = at[place < len(data)]
        value = table[data[words.starts[at] + i]]
        at, value = at[value != 0], value[value != 0]
        if i in PREFIXES:  # the word goes on after its first i bytes
            terms.append(mix(begun[at] + np.uint64(i)))
            owners.append(owner[at])
        begun[at] = mix(begun[at] ^ value)
    return np.concatenate(terms), np.concatenate(owners)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each term the examples that hold it, and the toxic ones among them."""
    for batch in batches:
        for part in text_chunks(batch, "text"):
            terms, owner = text_terms(part.column("text"))
            order = np.lexsort((owner, terms))
            terms, owner = terms[order], owner[order]
            new = np.ones(len(terms), dtype=bool)
            new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)[owner[new]]
            found, at, n = np.unique(terms[new], return_index=True, return_counts=True)
            if len(found):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(n), pa.array(np.add.reduceat(toxic.astype(np.int64), at))],
                    ["term", "n", "toxic"])


def _known_terms(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, vocabulary index and count of each known term in each text."""
    terms, owner = text_terms(texts)
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    known = vocabulary[at] == terms
    pairs, counts = np.unique(owner[known] * len(vocabulary) + at[known], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), counts


class ExampleIndex:
    """TF-IDF vectors of labelled examples in a block-max inverted index."""

    def __init__(self, idf: np.ndarray, example: np.ndarray, term: np.ndarray, count: np.ndarray, ids: np.ndarray, toxic: np.ndarray):
        self.idf, self.ids, self.toxic = idf, ids, toxic
        self.blocks = -(-len(ids) // BLOCK_EXAMPLES)
        weight = (1 + np.log(count)) * idf[term]
        weight /= np.sqrt(np.bincount(example, weight * weight, len(ids)))[example]
        order = np.lexsort((example, term))
        self.example, self.weight, term = example[order], weight[order], term[order]
        cell = term * self.blocks + self.example // BLOCK_EXAMPLES
        self.cells = np.searchsorted(cell, np.arange(len(idf) * self.blocks + 1))
        self.most = np.zeros(len(idf) * self.blocks)
        np.maximum.at(self.most, cell, self.weight)
        self.most = self.most.reshape(len(idf), self.blocks)

    def _scores(self, terms: np.ndarray, query: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Cosine of the query with every example of some blocks, 0 elsewhere."""
        cell = (terms[:, None] * self.blocks + blocks[None, :]).ravel()
        begin, size = self.cells[cell], self.cells[cell + 1] - self.cells[cell]
        at = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        weight = np.repeat(np.repeat(query, len(blocks)), size) * self.weight[at]
        return np.bincount(self.example[at], weight, len(self.ids))

    def nearest(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples and their cosine; equal ones in order of id."""
        query = (1 + np.log(counts)) * self.idf[terms]
        query /= np.sqrt((query * query).sum())
        bound = query @ self.most[terms]
        order = np.argsort(-bound, kind="stable")
        score = self._scores(terms, query, order[:FIRST_BLOCKS])
        least = np.partition(score, -NEIGHBOURS)[-NEIGHBOURS] if len(score) > NEIGHBOURS else 0.0
        rest = order[FIRST_BLOCKS:]
        rest = rest[(bound[rest] > 0) & (bound[rest] >= least - 1e-9)]
        if len(rest):
            score += self._scores(terms, query, rest)
        best = np.flatnonzero(score)
        best = best[np.lexsort((best, -score[best].round(9)))[:NEIGHBOURS]]
        return best, score[best]


def _document_counts(vocabulary):
    """Documents that hold each known term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for part in text_chunks(batch, "text"):
                total += np.bincount(_known_terms(part.column("text"), vocabulary)[1], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "n"])

    return run


def _example_rows(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, "text"):
                owner, term, count = _known_terms(part.column("text"), vocabulary)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(owner)), part.column("toxic").take(pa.array(owner)), pa.array(term), pa.array(count)],
                    ["doc_id", "toxic", "term", "n"])

    return run


class ToxicityModel:
    """Labelled examples, ready to score texts."""

    def __init__(self, vocabulary: np.ndarray, index: ExampleIndex | None, prior: float):
        self.vocabulary, self.index, self.prior = vocabulary, index, prior

    def score(self, texts: pa.Array) -> pa.Array:
        """Score from 0 to 1 and the nearest examples of every text."""
        scores, evidence = np.full(len(texts), self.prior), [[] for _ in range(len(texts))]
        if self.index is not None:
            owner, term, count = _known_terms(texts, self.vocabulary)
            cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
            for i in np.unique(owner):
                near, cosine = self.index.nearest(term[cuts[i]:cuts[i + 1]], count[cuts[i]:cuts[i + 1]])
                votes = (cosine * self.index.toxic[near]).sum() + PRIOR_WEIGHT * self.prior
                scores[i] = votes / (cosine.sum() + PRIOR_WEIGHT)
                evidence[i] = self.index.ids[near].tolist()
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], ["score", "nearest"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null are ignored
    and a document with both labels is toxic.  At most :data:`MAX_EXAMPLES`
    documents of either label, chosen by a hash of their ids, are examples; how
    rare a term is, is counted over all of ``docs``.  Without examples of both
    labels every text gets the share of toxic examples (0.5 without any).
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
             .dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    rate = counts.get(1, 0) / max(1, sum(counts.values()))
    chosen = [row for label in (0, 1) for row in known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES).collect()]
    if len(counts) < 2:
        return ToxicityModel(np.zeros(0, dtype=np.uint64), None, rate if counts else 0.5)
    examples = materialize(texts.join(F.broadcast(spark.createDataFrame(chosen, "doc_id long, toxic int")), "doc_id")
                           .dropDuplicates(["doc_id"]), "examples")
    terms = materialize(examples.mapInArrow(_term_counts, "term long, n long, toxic long").groupBy("term")
                        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")), "example-terms")
    share = sum(r["toxic"] for r in chosen) / len(chosen)
    gain = (F.when(F.col("toxic") > 0, F.col("toxic") * F.ln(F.col("toxic") / (F.col("n") * share))).otherwise(0.0)
            + F.when(F.col("toxic") < F.col("n"), (F.col("n") - F.col("toxic"))
                     * F.ln((F.col("n") - F.col("toxic")) / (F.col("n") * (1 - share)))).otherwise(0.0))
    distinct = terms.count()
    # By chance about one of all terms would gain the logarithm of their number.
    telling = (terms.withColumn("gain", gain).where((F.col("gain") > float(np.log(max(distinct, 2)))) & (F.col("toxic") > F.col("n") * share))
               .orderBy(F.desc("gain"), "term").limit(MAX_TERMS).select("term").collect())
    vocabulary = np.sort(np.array([r["term"] for r in telling], dtype=np.int64).view(np.uint64))
    if not len(vocabulary):
        return ToxicityModel(vocabulary, None, rate)
    holders = np.ones(len(vocabulary))
    found = texts.mapInArrow(_document_counts(vocabulary), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    for row in found.collect():
        holders[row["term"]] += row["n"]
    total = 1 + texts.count()
    rows = examples.mapInArrow(_example_rows(vocabulary), "doc_id long, toxic int, term long, n long").toPandas()
    ids, example = np.unique(rows["doc_id"].to_numpy(), return_inverse=True)
    toxic = np.zeros(len(ids))
    toxic[example] = rows["toxic"]
    index = ExampleIndex(np.log(total / holders) + 1, example, rows["term"].to_numpy().astype(np.int64), rows["n"].to_numpy(), ids, toxic)
    # Weigh the sample's labels as all labels: a document without known terms.
    silent = {y: 1 - (toxic == y).sum() / sum(r["toxic"] == y for r in chosen) for y in (0, 1)}
    prior = rate * silent[1] / max(rate * silent[1] + (1 - rate) * silent[0], 1e-9)
    return ToxicityModel(vocabulary, index, float(prior))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``score`` (0 to 1, higher is likelier
    toxic) and ``nearest``, the ids of the examples that voted, which replace
    columns of these names.  A text without known terms, empty or null, gets the
    share of toxic ones among examples without them."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("score double, nearest array<long>")
    def scored(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.concat_arrays([shared.value.score(part.column("text")) for part in text_chunks(batch, "text")])

    return (docs.withColumn("__scored", scored(F.col(text_col)))
            .withColumns({"score": F.col("__scored.score"), "nearest": F.col("__scored.nearest")}).drop("__scored"))
