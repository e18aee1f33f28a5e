"""Ranked lexical search of a whole corpus by no-random-access (NRA) reads.

Documents are searched in blocks of bounded size, each by one task. A block keeps, for every term that some query
asks for, the documents that hold it in order of the term's impact on their score. A query reads the lists of its
terms side by side from the highest impact down. What it has read of a document is the lower end of its score; the
upper end adds, for the other lists, the impact that each has come down to. Reading goes on until the highest
scores, their order and their exact values are settled. The best documents of all blocks are then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seaframe.llm.tasks import text_chunks
from seaframe.llm.words import NOT_ALNUM, split_words

#: Occurrences of query terms, and documents, that a block holds at most before it is searched.
BLOCK_POSTINGS, BLOCK_DOCUMENTS = 2_000_000, 50_000
#: Bytes of query texts held in memory at once. Scores don't depend on it.
QUERY_BYTES = 4 << 20
#: Entries read from each list at first; each further read goes four times as deep.
FIRST_READ = 256


class Queries:
    """Queries as (term, repeats) over one sorted vocabulary of term hashes."""

    def __init__(self, ids: list, texts: list[bytes]):
        self.ids = ids
        words = split_words(texts, NOT_ALNUM)
        self.vocabulary, term = np.unique(words.hashes, return_inverse=True)
        self.terms = [np.unique(term[a:b], return_counts=True) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        self.weights = np.zeros(len(self.vocabulary), np.int64)
        self.present = np.zeros(1 << 20, bool)
        self.present[self.vocabulary >> np.uint64(44)] = True

    def postings(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, occurrences) for every query term of each text, and the texts' numbers of terms."""
        words = split_words(texts, NOT_ALNUM)
        at = np.flatnonzero(self.present[words.hashes >> np.uint64(44)])
        term = np.searchsorted(self.vocabulary, words.hashes[at])
        same = term < len(self.vocabulary)
        same[same] = self.vocabulary[term[same]] == words.hashes[at[same]]
        pairs, times = np.unique(words.doc[at[same]] * len(self.vocabulary) + term[same], return_counts=True)
        return *np.divmod(pairs, max(1, len(self.vocabulary))), times, np.diff(words.bounds)


def best_of_lists(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int,
                  order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sums over ``lists``, and the sums; equal ones by ``order``.

    Each list holds different documents and their scores, which are positive and fall. Documents are numbers below
    ``documents``; those with no score are left out.
    """
    lower = np.zeros(documents, np.int64)
    unread = np.ones((len(lists), documents), bool)
    start, end = 0, FIRST_READ
    while True:
        reached = np.zeros(len(lists), np.int64)
        for row, (docs, scores) in enumerate(lists):
            new = docs[start:end]
            lower[new] += scores[start:end]
            unread[row, new] = False
            if end < len(docs):
                reached[row] = scores[end]
        seen = np.flatnonzero(lower)
        least = np.partition(lower[seen], -k)[-k] if len(seen) >= k else 0
        possible = seen[lower[seen] + reached.sum() >= least]  # all others are out whatever follows
        open_ends = reached @ unread[:, possible]
        in_reach = lower[possible] + open_ends >= least
        if not reached.any() or (reached.sum() < least and not open_ends[in_reach].any()):
            best = possible[in_reach]
            best = best[np.lexsort((order[best], -lower[best]))][:k]
            return best, lower[best]
        start, end = end, end * 4


def _impacts(times: np.ndarray, terms: np.ndarray, count: int, total: int) -> np.ndarray:
    """Each occurrence count as a saturating score that long documents reach later; in whole numbers."""
    # Python's own integers, as the product can pass 64 bits for very long documents of a very large corpus.
    m = (75 + 25 * terms.astype(object) * count // total).astype(np.int64)
    return 1_000_000_000 * times // (1000 * times + 12 * m)


def _search_block(queries: Queries, parts: list, order: np.ndarray, count: int, total: int, k: int):
    """(query, document's place in the block, score) of each query's best documents."""
    sizes = np.array([len(p[3]) for p in parts])
    first = np.cumsum(sizes) - sizes
    doc = np.concatenate([p[0] + f for p, f in zip(parts, first)])
    term, times, terms = (np.concatenate([p[i] for p in parts]) for i in (1, 2, 3))
    scores = queries.weights[term] * _impacts(times, terms[doc], count, total)
    sort = np.lexsort((-scores, term))
    sort = sort[scores[sort] > 0]
    doc, term, scores = doc[sort], term[sort], scores[sort]
    edges = np.searchsorted(term, np.arange(len(queries.vocabulary) + 1))
    for number, (own, repeats) in enumerate(queries.terms):
        lists = [(doc[edges[t]:edges[t + 1]], r * scores[edges[t]:edges[t + 1]])
                 for t, r in zip(own, repeats) if edges[t] < edges[t + 1]]
        if lists:
            best, sums = best_of_lists(lists, len(terms), k, order)
            yield from zip([number] * len(best), best.tolist(), sums.tolist())


def _count_terms(df: DataFrame, shared) -> tuple[int, int, Counter]:
    """Documents with a term, all their terms, and the documents that hold each query term."""

    def count(batches):
        queries, held = shared.value, Counter()
        for _, texts in text_chunks(batches, "_text"):
            _, term, _, terms = queries.postings(texts)
            held.update({-1: int((terms > 0).sum()), -2: int(terms.sum())})
            found, n = np.unique(term, return_counts=True)
            held.update(dict(zip(found.tolist(), n.tolist())))
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.int64()), pa.array(held.values(), pa.int64())],
                                         ["term", "n"])

    # One row for each different query term, so the result is as small as the queries.
    rows = df.select("_text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = Counter({r["term"]: r["n"] for r in rows.collect()})
    return found.pop(-1, 0), found.pop(-2, 0), found


def _best_documents(df: DataFrame, rows: list, k: int, kinds: list[str]) -> DataFrame:
    """The best documents of every block for each query: query, item, doc, score."""
    context = df.sparkSession.sparkContext
    queries = Queries([r["_item"] for r in rows], [r["_query"].encode() for r in rows])
    count, total, held = _count_terms(df, context.broadcast(queries))
    for term, n in held.items():
        queries.weights[term] = math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1)))
    shared = context.broadcast(queries)

    def results(parts, ids):
        known = pa.concat_arrays(ids)
        order = np.asarray(pc.rank(known, sort_keys="ascending", null_placement="at_end", tiebreaker="first"))
        found = list(_search_block(shared.value, parts, order, count, total, k))
        if found:
            query, doc, score = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query, pa.int64()), pa.array([shared.value.ids[q] for q in query]),
                 known.take(pa.array(doc)), pa.array(score, pa.int64())], ["query", "item", "doc", "score"])

    def search(batches):
        parts, ids = [], []
        for batch, texts in text_chunks(batches, "_text"):
            parts.append(shared.value.postings(texts))
            ids.append(batch.column(0))
            if sum(len(p[0]) for p in parts) >= BLOCK_POSTINGS or sum(map(len, ids)) >= BLOCK_DOCUMENTS:
                yield from results(parts, ids)
                parts, ids = [], []
        if parts:
            yield from results(parts, ids)

    return df.mapInArrow(search, f"query long, item {kinds[0]}, doc {kinds[1]}, score long")


def rank_texts(df: DataFrame, id_column: str, text_column: str, queries: DataFrame, query_id: str,
               query_text: str, k: int = 20) -> DataFrame:
    """The ``k`` best documents for every query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and all other characters above ASCII; A-Z count as a-z. A term scores
    more the rarer it is among all documents and the more often a document holds it, less so in long ones. Equal
    scores rank by ascending id, nulls last. Documents without a term of the query, and null or empty texts on
    either side, rank nowhere. Repeated documents each take a rank. Queries that repeat both id and text count
    once; those that share only the id are ranked apart. Texts are searched whole.
    """
    kinds = [queries.schema[query_id].dataType.simpleString(), df.schema[id_column].dataType.simpleString()]
    texts = df.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    asked = queries.select(F.col(query_id).alias("_item"), F.col(query_text).alias("_query")).where(
        "_query is not null").distinct()
    blocks = max(1, -(-(asked.agg(F.sum(F.octet_length("_query"))).first()[0] or 0) // QUERY_BYTES))
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("_query"), F.lit(blocks)) == block).collect()
        best = _best_documents(texts, rows, k, kinds).withColumn("block", F.lit(block))
        found = best if found is None else found.unionByName(best)
    first = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return (found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
            .select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that rank highest for each item of the benchmark."""
    documents, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_texts(documents, "doc_id", "text", items, "item_id", "text")
