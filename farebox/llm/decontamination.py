"""Search for benchmark texts in a training corpus, through a positional inverted index.

The index is stored in segments of neighbouring documents. A segment lists, for each of its
terms, the places where it stands. A test window is looked up from its rarest term on:
the places of that term, moved back by the term's place in the window, are intersected
with those of the next rarest, until all terms have agreed or no place is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.scratch import discard, scratch, stored
from farebox.llm.text import blocks, frugal, identified, mapped, word_hashes

#: Bytes of text in a segment, and of test items that are searched for in one pass over the index.
SEGMENT_BYTES = 4 << 20
PASS_BYTES = 4 << 20
#: Places of rarest terms that are followed up at once.
ANCHORS = 1 << 19

SEGMENT = "doc_ids array<long>, n_words binary, terms binary, ends binary, places binary"
MATCH = "segment long, doc int, doc_id long, n_words long, items array<long>, near_items array<long>, hits array<struct<first: int, last: int>>"


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per segment: its documents with their word counts, and sorted term hashes with all their places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", SEGMENT_BYTES):
            words, rows = word_hashes(batch.column("text"))
            order = np.argsort(words, kind="stable")
            terms, first = np.unique(words[order], return_index=True)
            gaps = np.diff(order, prepend=0).astype(np.int32)  # small numbers pack better than places
            parts = (np.bincount(rows, minlength=batch.num_rows).astype(np.int32), terms, np.r_[first[1:], len(words)].astype(np.int32)[: len(terms)], gaps)
            yield pa.RecordBatch.from_arrays([pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())), *(pa.array([x.tobytes()]) for x in parts)], names=names)

    names = ["doc_ids", "n_words", "terms", "ends", "places"]
    return mapped(docs, identified(docs, id_column, text_column), run, SEGMENT)


class Windows:
    """Runs of ``size`` consecutive words of test items; a shorter item is one window of its own length."""

    def __init__(self, items: pa.Table, size: int):
        words, rows = word_hashes(items.column("text").combine_chunks())
        counts = np.bincount(rows, minlength=items.num_rows)
        begins = np.cumsum(counts) - counts
        by_length: dict[int, list[tuple[int, int]]] = {}
        for item, (begin, count) in enumerate(zip(begins, counts, strict=True)):
            width = min(size, count)
            by_length.setdefault(int(width), []).extend((item, begin + i) for i in range(count - width + 1) if width)
        self.ids = items.column("item_id").to_pylist()
        self.groups = []
        for width, found in by_length.items():
            if found:
                item, begin = np.array(found).T
                self.groups.append((item, words[begin[:, None] + np.arange(width)]))


def search_segment(windows: np.ndarray, terms: np.ndarray, ends: np.ndarray, places: np.ndarray, stops: np.ndarray, reach: int) -> tuple[np.ndarray, ...]:
    """Exact matches (window and place of its first word), and windows whose words all stand within ``reach`` words of their rarest (window, its place).

    Places count on from document to document, which end at ``stops``; no match crosses documents.
    """
    nothing = np.zeros(0, np.int64)
    if not len(terms):
        return nothing, nothing, nothing, nothing
    term = np.minimum(np.searchsorted(terms, windows), len(terms) - 1)
    whole = np.flatnonzero((terms[term] == windows).all(1))
    term, begins = term[whole], np.r_[0, ends[:-1]]
    sizes = (ends - begins)[term]
    rarest = np.argsort(sizes, axis=1, kind="stable")
    postings = (np.repeat(np.arange(len(terms)), ends - begins) << 32) | places
    n = np.take_along_axis(sizes, rarest[:, :1], 1)[:, 0]
    parts = np.split(np.arange(len(whole)), np.flatnonzero(np.diff(np.cumsum(n) // ANCHORS)) + 1)
    found = [_intersect(whole[part], term[part], rarest[part], n[part], begins, places, postings, stops, reach) for part in parts]
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _intersect(whole: np.ndarray, term: np.ndarray, rarest: np.ndarray, n: np.ndarray, begins: np.ndarray, places: np.ndarray, postings: np.ndarray, stops: np.ndarray, reach: int) -> tuple[np.ndarray, ...]:
    """Follow all ``n`` places of each window's rarest term through the lists of its other terms."""
    window = np.repeat(np.arange(len(whole)), n)
    start = np.take_along_axis(term, rarest[:, :1], 1)[:, 0]
    anchor = places[np.repeat(begins[start] - np.cumsum(n) + n, n) + np.arange(n.sum())]
    doc = np.searchsorted(stops, anchor, side="right")
    least, most = np.maximum(anchor - reach, np.r_[0, stops[:-1]][doc]), np.minimum(anchor + reach, stops[doc] - 1)
    exact, near = np.ones(len(window), bool), np.ones(len(window), bool)
    for step in range(1, term.shape[1]):
        left = np.flatnonzero(near)
        w, at = window[left], anchor[left]
        column = rarest[w, step]
        list_ = term[w, column] << 32
        low = np.minimum(np.searchsorted(postings, list_ | least[left]), len(postings) - 1)
        near[left] = (postings[low] >= list_) & (postings[low] <= (list_ | most[left]))
        wanted = at - rarest[w, 0] + column
        found = np.minimum(np.searchsorted(postings, list_ | np.maximum(wanted, 0)), len(postings) - 1)
        exact[left] &= (postings[found] == (list_ | np.maximum(wanted, 0))) & (wanted >= 0)
    exact &= near & (anchor >= rarest[window, 0])
    near &= ~exact
    return whole[window[exact]], (anchor - rarest[window, 0])[exact], whole[window[near]], anchor[near]


def find_items(index: DataFrame, items: pa.Table, size: int, reach: int) -> DataFrame:
    """What of ``items`` stands in each indexed document; ``index`` has a ``segment`` number besides its own columns."""
    sent = index.sparkSession.sparkContext.broadcast(Windows(items, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = sent.value.ids
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                n_words, ends, gaps = (np.frombuffer(row[c], np.int32).astype(np.int64) for c in ("n_words", "ends", "places"))
                stops, terms = np.cumsum(n_words), np.frombuffer(row["terms"], np.uint64)
                hits, items, near_items = ([set() for _ in n_words] for _ in range(3))
                for item, windows in sent.value.groups:
                    width = windows.shape[1]
                    window, at, close, anchor = search_segment(windows, terms, ends, np.cumsum(gaps), stops, reach)
                    doc = np.searchsorted(stops, at, side="right")
                    inside = at + width <= stops[np.minimum(doc, len(stops) - 1)]
                    for d, i, a in zip(doc[inside].tolist(), item[window[inside]].tolist(), at[inside].tolist(), strict=True):
                        hits[d].add((a, a + width))
                        items[d].add(ids[i])
                    for d, i in set(zip(np.searchsorted(stops, anchor, side="right").tolist(), item[close].tolist(), strict=True)):
                        near_items[d].add(ids[i])
                yield pa.RecordBatch.from_pylist(
                    [
                        {"segment": row["segment"], "doc": d, "doc_id": doc_id, "n_words": n, "items": list(items[d]), "near_items": list(near_items[d] - items[d]), "hits": [{"first": a, "last": b} for a, b in joined(hits[d])]}
                        for d, (doc_id, n) in enumerate(zip(row["doc_ids"], n_words.tolist(), strict=True))
                    ],
                    schema=schema,
                )

    spans = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), spans)
    schema = pa.schema(list(zip(("segment", "doc", "doc_id", "n_words", "items", "near_items", "hits"), kinds, strict=True)))
    return index.mapInArrow(frugal(run), MATCH)


def joined(spans: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def passes(benchmark: DataFrame, limit: int) -> Iterator[pa.Table]:
    """The test items in tables of about ``limit`` bytes of text."""
    schema, rows, held = pa.schema([("item_id", pa.int64()), ("text", pa.string())]), [], 0
    for row in benchmark.toLocalIterator():
        rows.append({"item_id": row["item_id"], "text": row["text"]})
        held += len(row["text"])
        if held >= limit:
            yield pa.Table.from_pylist(rows, schema=schema)
            rows, held = [], 0
    yield pa.Table.from_pylist(rows, schema=schema)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, size: int = 10, slack: int = 2, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: how many of its words stand in copied windows, and of which items.

    ``items`` lists the items with a window of ``size`` consecutive words in the document,
    ``near_items`` further ones of which all words of a window stand within ``size + slack``
    words of its rarest. Null texts have no words and match nothing; null item ids are left
    out of the lists but their texts count; repeated rows are reported each. Empty tables
    give no rows, or documents without hits. Other columns are ignored.
    """
    wanted = benchmark.select(F.col(item_column).cast("long").alias("item_id"), F.col(item_text).alias("text")).where("text is not null")
    folder = scratch(docs.sparkSession, "index")
    index = stored(build_index(docs, id_column, text_column).withColumn("segment", F.monotonically_increasing_id()), folder, "segments")
    found = None
    for items in passes(wanted, PASS_BYTES):
        matches = find_items(index, items, size, size + slack)
        found = matches if found is None else found.union(matches)
    merged = found.groupBy("segment", "doc").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        *(F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("items", "near_items", "hits")),
    )
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))
    add = lambda acc, x: F.struct(F.greatest(acc.upto, x.last).alias("upto"), (acc.n + F.greatest(F.lit(0), x.last - F.greatest(acc.upto, x.first))).alias("n"))
    known = lambda c: F.filter(c, lambda x: x.isNotNull())
    result = merged.select(
        "doc_id", "n_words", F.aggregate("hits", start, add).n.alias("n_hit"), known("items").alias("items"), F.array_except(known("near_items"), "items").alias("near_items")
    ).checkpoint()
    discard(docs.sparkSession, folder)
    return result


def contamination_report(found: DataFrame) -> DataFrame:
    """Counts and a digest of the items of each document, and whether any of its words is copied."""
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"),
    )
