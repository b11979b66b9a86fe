"""Removal of long strings that repeat anywhere in a corpus, with a run-length index.

A string of ``length`` bytes that stands in two places holds the same *anchor* in both:
the seed in it with the least hash. Anchors bring together the stretches of text around
them, each distinct stretch once. Whole groups of stretches are then indexed: their
Burrows-Wheeler transform is split into runs of equal letters, and how far a suffix
matches its neighbours in sorted order is measured only where a run begins or ends. All
other matches follow from these samples, since going one letter on shortens a match by one.
Every start whose match reaches ``length`` is a repeat.

A string may also count once it holds a number of whole words. Where it ends then depends on
nothing but its own bytes, so that equal strings still hold the same anchor. Several such strings
can share an end, so a stretch may hold strings of the next anchor too; it tells how many of its
starts are its own, and only those count, or one place would be taken for two.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.scratch import discard, scratch, stored
from farebox.llm.text import BASE, BLOCK_BYTES, INVERSE, blocks, flat, frugal, identified, mixed, powers, spans_hash

#: Bytes indexed together, and distinct stretches of one anchor that are not dealt out anew.
INDEX_BYTES = 1 << 18
GROUP = 512

PLACES = 0xFFFFFFF

#: Byte table that turns ASCII white space into blanks.
BLANKS = bytes(32 if chr(b).isspace() and b < 128 else b for b in range(256))


def string_ends(data: np.ndarray, length: int, words: int | None) -> np.ndarray:
    """Where the string from each byte on ends: after ``length`` bytes or, if sooner, behind the blank after ``words`` whole words.

    A word is whole if the string holds a blank on both sides of it. An end beyond the text means that the text has no such string.
    """
    ends = np.arange(length, len(data) + length)
    if words and len(data):
        blank = data == 32
        begins = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
        behind = np.flatnonzero(~blank[:-1] & blank[1:])[int(not blank[0]) :] + 2
        behind = np.r_[behind, np.full(words + 1, len(data) + length)][words - 1 : words + len(begins)]
        np.minimum(ends, np.repeat(behind, np.diff(np.r_[0, begins, len(data)])), out=ends)
    return ends


def anchors(data: np.ndarray, offsets: np.ndarray, length: int, seed: int, words: int | None = None, own: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """All anchors of the texts that ``offsets`` cuts out of ``data``, for strings that begin at the first ``own`` places of each.

    ``row`` is the text's number, ``first`` and ``n`` tell the strings that share the anchor
    by their starts, ``anchor`` is its hash and ``stretch`` that of all the text they cover.
    A string shorter than the seed is its own anchor.
    """
    n, ends = max(0, len(data) - seed + 1), string_ends(data, length, words)
    starts = np.flatnonzero(ends <= np.repeat(offsets[1:], np.diff(offsets)))
    if own is not None:
        starts = starts[starts < np.repeat(offsets[:-1] + own, np.diff(offsets))[starts]]
    ends = ends[starts]
    if not len(starts):
        return {k: np.zeros(0, t) for k, t in (("row", int), ("first", int), ("n", int), ("anchor", "u8"), ("stretch", "u8"))}
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    inverse = powers(INVERSE, len(data))
    hashes = mixed((sums[seed:] - sums[:-seed]) * inverse[:n])
    # The hash stands above the place, so that of equal hashes the leftmost is least.
    least, width = (hashes & ~np.uint64(PLACES)) | np.arange(n, dtype=np.uint64), 1
    seeds, place = ends - starts - seed + 1, starts.copy()
    fewest, most = seeds.min(), seeds.max()
    while width <= most:  # least of 1, 2, 4... seeds from each on; two such runs cover a string's seeds
        if fewest < 2 * width:
            at = np.flatnonzero((seeds >= width) & (seeds < 2 * width))
            place[at] = np.minimum(least[starts[at]], least[ends[at] - seed - width + 1]) & np.uint64(PLACES)
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    short = seeds < 1
    new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1) | short[1:] | short[:-1]])
    first, count = starts[new], np.diff(np.r_[new, len(starts)])
    row = np.searchsorted(offsets, first, side="right") - 1
    stretch = mixed((sums[ends[new + count - 1]] - sums[first]) * inverse[first])
    anchor = stretch.copy()
    anchor[~short[new]] = hashes[place[new][~short[new]]]
    return {"row": row, "first": first - offsets[row], "n": count, "anchor": anchor, "stretch": stretch}


def by_key(key: np.ndarray) -> np.ndarray:
    """Places of the keys in ascending order, of equal ones the first place first."""
    bits = len(key).bit_length()
    if int(key.max(initial=0)) >> (64 - bits):
        return np.argsort(key, kind="stable")
    packed = np.sort((key << np.uint64(bits)) | np.arange(len(key), dtype=np.uint64))
    return (packed & np.uint64((1 << bits) - 1)).astype(np.int64)


def ranks(key: np.ndarray, stops: np.ndarray, known: int) -> np.ndarray:
    """Rank of each sequence that runs from a place to its stop; equal sequences share one.

    ``key`` sorts them by their first ``known`` symbols, and none may begin with the whole of another. Prefixes of doubling
    length are sorted until all sequences differ or have ended; those that already do are left alone.
    """
    rank, active, bits = np.zeros(len(key), np.int64), np.arange(len(key)), np.uint64(len(key).bit_length())
    while len(active):
        by = by_key(key)
        key, active = key[by], active[by]
        new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        some, sizes = active[new], np.diff(np.r_[new, len(key)])
        old = rank[some]
        first = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], new, 0))
        rank[active] = np.repeat(old + new - first, sizes)
        active = active[np.repeat((sizes > 1) & (some + known <= stops[some]), sizes)]
        key = (rank[active].astype(np.uint64) << bits) | rank[active + known].astype(np.uint64)
        known *= 2
    return rank


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffixes of texts in sorted order; ``symbols`` is 0 at each text's end, else a byte and 1.

    Ends sort before letters and by place. A suffix is what is left of a word, with the blank or end behind it, and the words
    that follow. So only the suffixes that begin with a word are sorted at length, as sequences of words; any other
    takes its place by the rest of its word and the rank of the next one.
    """
    n = len(symbols)
    last = np.flatnonzero((symbols == 0) | (symbols == 33))
    sizes = np.diff(np.r_[-1, last])
    final = np.flatnonzero(symbols[last] == 0)

    def next_word(values: np.ndarray) -> np.ndarray:
        values = np.r_[values[1:], 0].astype(np.uint64)
        values[final] = 0
        return values

    codes = np.cumsum(np.bincount(symbols) > 0).astype(np.uint64) - np.uint64(1)
    width = max(1, int(codes[-1]).bit_length())
    known = (64 - n.bit_length()) // width  # letters that fit in a key beside its place
    letters = np.r_[codes[symbols], np.zeros(known, np.uint64)]
    key = letters[:n].copy()
    for i in range(1, known):
        key = (key << np.uint64(width)) | letters[i : n + i]
    beyond = np.maximum(np.arange(n) + known - 1 - np.repeat(last, sizes), 0).astype(np.uint64) * np.uint64(width)
    rests = ranks((key >> beyond) << beyond, np.repeat(last, sizes), known).astype(np.uint64)
    words, bits = rests[last - sizes + 1], np.uint64(n.bit_length())
    words = ranks((words << bits) | next_word(words), np.repeat(final, np.diff(np.r_[-1, final])), 2)
    return by_key((rests << np.uint64(len(words).bit_length())) | np.repeat(next_word(words), sizes))


def common_prefix(data: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Equal bytes from ``a`` and ``b`` on, at most ``most``."""
    words = np.ndarray((len(data),), np.uint64, np.r_[data, np.zeros(8, np.uint8)].tobytes(), strides=(1,))
    found, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(open_):
        at = found[open_]
        apart = words[a[open_] + at] ^ words[b[open_] + at]
        found[open_] += np.bitwise_count((apart & (~apart + np.uint64(1))) - np.uint64(1)) >> 3
        open_ = open_[(apart == 0) & (found[open_] < most[open_])]
    return np.minimum(found, most)


def longest_matches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the joined texts, how far the text from there on also stands elsewhere; and where each text begins."""
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    stops = np.cumsum(sizes) - 1
    ends = np.repeat(stops, sizes)
    symbols = data.astype(np.int64) + 1
    symbols[stops] = 0
    begins = stops - sizes + 1
    order = suffix_order(symbols)
    before = np.r_[0, symbols[:-1]]
    before[begins] = -begins - 1  # a text's begin equals nothing
    before = before[order]  # the transform
    edge = np.flatnonzero(before[1:] != before[:-1]) + 1
    a, b = order[edge - 1], order[edge]  # ends of one run and begins of the next
    match = common_prefix(data, a, b, np.minimum(ends[a] - a, ends[b] - b))
    longest = np.zeros(len(data), np.int64)
    for sample, outer in ((b, order[0]), (a, order[-1])):
        reach, last = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
        reach[sample] = sample + match
        last[sample] = sample
        reach[outer], last[outer] = outer, outer
        np.maximum.accumulate(last, out=last)
        np.maximum(longest, reach[last] - np.arange(len(data)), out=longest)
    return longest, begins


def runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of each run of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, marks, False]))
    return edges[::2], edges[1::2] - edges[::2]


def squeezed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with ``text`` compressed, as texts are stored and shuffled, and its ``size`` before."""
    squeeze = zstandard.ZstdCompressor(level=3)
    for batch in blocks(batches, "text"):
        texts = batch.column("text").to_pylist()
        batch = batch.set_column(batch.schema.names.index("text"), "text", pa.array(map(squeeze.compress, texts), pa.binary()))
        yield batch.append_column("size", pa.array(map(len, texts), pa.int64()))


def unsqueezed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with ``text`` as it was, in runs of rows of about a block's bytes."""
    inflate = zstandard.ZstdDecompressor()
    for batch in batches:
        block = np.cumsum(batch.column("size").to_numpy()) // BLOCK_BYTES
        for a, n in zip(*runs_of(block), strict=True):
            part = batch.slice(a, n)
            texts = pa.array(map(inflate.decompress, part.column("text").to_pylist()), pa.binary())
            yield part.set_column(part.schema.names.index("text"), "text", texts)


def spaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """As :func:`unsqueezed`, with blanks for all white space and around each text, so that words have the same edges everywhere."""
    for batch in unsqueezed(batches):
        texts = [b" " + text.translate(BLANKS) + b" " for text in batch.column("text").to_pylist()]
        yield batch.set_column(batch.schema.names.index("text"), "text", pa.array(texts, pa.binary()))


def runs_of(values: np.ndarray) -> tuple[list[int], list[int]]:
    """Begin and length of each run of equal values."""
    begins = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])
    return begins.tolist(), np.diff(np.r_[begins, len(values)]).tolist()


def repeated_starts(texts: DataFrame, folder: str, length: int, seed: int, words: int | None = None, read: Callable = unsqueezed) -> DataFrame:
    """Runs of starts (``row``, ``first``, ``n``) of strings that also start elsewhere.

    ``texts`` has ``row``, ``text`` and ``size`` as :func:`squeezed` gives them, and ``copies``, 2 if the whole text stands elsewhere too.
    Where it has ``own``, only strings that begin at so many first places of the text count.
    ``read`` gives the texts to search.
    """

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in read(batches):
            own = batch.column("own").to_numpy() if "own" in batch.schema.names else None
            found = anchors(*flat(batch.column("text")), length, seed, words, own)
            row, copies = (batch.column(c).to_numpy()[found["row"]] for c in ("row", "copies"))
            columns = [row, found["first"].astype(np.int32), found["n"].astype(np.int32), found["anchor"].view(np.int64), found["stretch"].view(np.int64), copies]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["row", "first", "n", "anchor", "stretch", "copies"])

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in read(batches):
            out = []
            for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist(), strict=True):
                ends = string_ends(np.frombuffer(text, np.uint8), length, words)
                out += [{**w, "own": w["n"], "text": text[w["first"] : ends[w["first"] + w["n"] - 1]]} for w in wanted]
            yield pa.RecordBatch.from_pylist(out, schema=stretch_schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size >= INDEX_BYTES and row["anchor"] != held[-1]["anchor"]:
                    yield search(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["text"])
        if held:
            yield search(held)

    def search(held: list[dict]) -> pa.RecordBatch:
        texts = [row["text"] for row in held]
        longest, begins = longest_matches(texts)
        data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
        ends = string_ends(data, length, words)
        marks = longest >= ends - np.arange(len(ends))
        if words:  # the match may be the same place in another stretch, so equal strings are counted by their own starts
            last = begins + np.array([row["own"] for row in held])
            at = np.flatnonzero(marks & (np.arange(len(data)) < np.repeat(last, np.diff(np.r_[begins, len(data)]))))
            _, which, times = np.unique(spans_hash(data, at, ends[at]), return_inverse=True, return_counts=True)
            marks[:] = False
            marks[at[times[which] > 1]] = True
        first, n = runs(marks)
        text = np.searchsorted(begins, first, side="right") - 1
        once = np.array([row["copies"] for row in held])[text] == 1
        first, n, text = first[once], n[once], text[once]
        return pa.RecordBatch.from_arrays([pa.array(np.array([row["row"] for row in held])[text]), pa.array((first - begins[text]).astype(np.int32)), pa.array(n.astype(np.int32))], names=["row", "first", "n"])

    stretch_schema = pa.schema([("anchor", pa.int64()), ("stretch", pa.int64()), ("copies", pa.int32()), ("many", pa.bool_()), ("own", pa.int32()), ("text", pa.binary())])
    found = stored(texts.mapInArrow(frugal(find_anchors), "row long, first int, n int, anchor long, stretch long, copies int"), folder, f"anchors-{seed}")
    distinct = found.groupBy("anchor", "stretch").agg(F.least(F.sum("copies"), F.lit(2)).cast("int").alias("copies"), F.min(F.struct("row", "first", "n")).alias("at"))
    distinct = stored(distinct, folder, f"distinct-{seed}")
    # All strings of a stretch that stands in two places are repeats; only the others need their text searched.
    whole = stored(distinct.where("copies > 1").select("anchor", "stretch", F.lit(0).alias("on"), F.col("at.n").alias("run")), folder, f"whole-{seed}")
    groups = distinct.groupBy("anchor").agg(F.min("copies").alias("least"), F.count("*").alias("size")).where("least = 1 and size > 1").select("anchor", (F.col("size") > GROUP).alias("many"))
    wanted = (
        distinct.join(stored(groups, folder, f"groups-{seed}"), "anchor")
        .groupBy("at.row").agg(F.collect_list(F.struct("anchor", "stretch", "copies", "many", "at.first", "at.n")).alias("wanted"))
    )
    stretches = texts.select("row", "text", "size").join(wanted, "row").select("text", "size", "wanted").mapInArrow(frugal(cut_out), "anchor long, stretch long, copies int, many boolean, own int, text binary")
    stretches = stored(stretches.withColumn("row", F.monotonically_increasing_id()), folder, f"stretches-{seed}")
    discard(texts.sparkSession, folder, f"distinct-{seed}", f"groups-{seed}")
    repeats = stretches.where("not many").select("anchor", "row", "copies", "own", "text").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(frugal(index), "row long, first int, n int")
    many = stretches.where("many").select("row", "text", "copies", "own").mapInArrow(squeezed, "row long, text binary, copies int, own int, size long")
    if not many.isEmpty():  # a longer seed tells these stretches apart; at the full length none are left
        # Strings of whole words can be far shorter than ``length``, and one shorter than the seed costs a row of its own.
        longer = min(length, seed + max(1, length // 4)) if words else length - (length - seed) // 4
        repeats = repeats.union(repeated_starts(many, folder, length, longer, words))
    repeats = stretches.where("copies = 1").select("row", "anchor", "stretch").join(repeats, "row").select("anchor", "stretch", F.col("first").alias("on"), F.col("n").alias("run"))
    repeats = stored(repeats.union(whole), folder, f"repeats-{seed}")
    return found.join(repeats, ["anchor", "stretch"]).select("row", (F.col("first") + F.col("on")).alias("first"), F.col("run").alias("n"))


#: What may stand between the last word string of a longer one and its end.
REST = re.compile(rb" *[^ ]*")


def covered(spans: list[dict], ends: np.ndarray) -> list[list[int]]:
    """Begin and end of each stretch that strings starting in ``spans`` cover; strings that touch make one stretch."""
    found: list[list[int]] = []
    for first, n in sorted((s["first"], s["n"]) for s in spans):
        end = int(ends[first + n - 1])
        if found and first <= found[-1][1]:
            found[-1][1] = max(found[-1][1], end)
        else:
            found.append([first, end])
    return found


def shared_passages(texts: DataFrame, folder: str, length: int, words: int) -> DataFrame:
    """Pieces of the texts in which all strings of ``length`` bytes lie that also start elsewhere.

    ``of`` is the text's ``row`` and ``at`` the piece's place there; ``passages`` counts the passages in it of ``words`` words
    or ``length`` bytes, white space alike, that stand elsewhere too. ``row`` numbers the pieces, and ``text`` and ``size`` are
    as :func:`squeezed` gives them.
    """

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spaced(batches):
            out = []
            for row, text, plain, spans in zip(*(batch.column(c).to_pylist() for c in ("row", "own", "text", "spans")), strict=True):
                text = zstandard.decompress(text)
                pieces: list[list[int]] = []
                for first, end in covered(spans, string_ends(np.frombuffer(plain, np.uint8), length, words)):
                    # Begin and end move by the blank before the text.
                    first, end = max(first - 1, 0), min(REST.match(plain, end).end(), end + length, len(plain) - 1) - 1
                    if pieces and first < pieces[-1][1]:
                        pieces[-1][1:] = max(end, pieces[-1][1]), pieces[-1][2] + 1
                    else:
                        pieces.append([first, end, 1])
                out += [{"of": row, "at": first, "passages": n, "text": text[first:end]} for first, end, n in pieces]
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("of", pa.int64()), ("at", pa.int32()), ("passages", pa.int32()), ("text", pa.binary())]))

    starts = repeated_starts(texts, f"{folder}/passages", length, max(1, length // 4), words, spaced)
    spans = starts.groupBy("row").agg(F.collect_list(F.struct("first", "n")).alias("spans"))
    pieces = texts.join(spans, "row").select("row", "text", F.col("text").alias("own"), "size", "spans")
    pieces = pieces.mapInArrow(frugal(lambda batches: squeezed(cut_out(batches))), "of long, at int, passages int, text binary, size long")
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), folder, "pieces")
    discard(texts.sparkSession, folder, "passages")
    return pieces


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 400, carry: tuple = (), words: int | None = None, count_words: int | None = None
) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``, ``n_passages`` and the ``kept`` text of every row.

    Removed is each byte of a ``length``-byte string that also starts anywhere else in the
    table, in the same text or another, as the texts stand before any removal. The digest is of
    the bytes left; ``kept`` drops what is left of characters that a cut has parted. ``carried``
    holds the columns named in ``carry``. With ``words``, shorter strings that hold so many whole
    words are removed too; all white space then counts as alike, each text as standing between
    blanks, and the blank that ends a passage stays where two words would otherwise join. Null texts are empty; every row of a repeated text
    loses all repeats, so that none of its copies stays; null and repeated ids are no matter;
    an empty table gives an empty result, and other columns are ignored.

    With ``count_words``, ``n_passages`` tells how many passages the text shares with other places
    by the rule of ``words``, whether removed or too short for that; otherwise it is null.
    """
    folder = scratch(docs.sparkSession, "repeats")
    carried = F.struct(*carry or [F.lit(None).cast("int").alias("none")]).alias("carried")
    own = docs.select(*identified(docs, id_column, text_column), carried).withColumn("text", F.coalesce("text", F.lit("")).cast("binary"))
    kept_type = own.schema["carried"].dataType.simpleString()
    own = own.mapInArrow(squeezed, f"doc_id long, text binary, carried {kept_type}, size long")
    own = stored(own.withColumn("row", F.monotonically_increasing_id()), folder, "texts")
    texts = own.select("row", "text", "size", F.lit(1).alias("copies"))
    if count_words and not words:  # a long string that repeats lies in a shared passage, so only those are searched for it
        pieces = shared_passages(texts, folder, length, count_words)
        long = pieces.where(F.col("size") >= length).select("row", "text", "size", F.lit(1).alias("copies"))
        starts = repeated_starts(long, f"{folder}/index", length, max(1, length // 3)).groupBy("row").agg(F.collect_list(F.struct("first", "n")).alias("starts"))
        moved = F.transform("starts", lambda s: F.struct((s["first"] + F.col("at")).alias("first"), s["n"].alias("n")))
        spans = pieces.select("row", "of", "at", "passages").join(starts, "row", "left").groupBy(F.col("of").alias("row"))
        spans = spans.agg(F.flatten(F.collect_list(moved)).alias("spans"), F.sum("passages").alias("passages"))
    else:
        starts = repeated_starts(texts, f"{folder}/index", length, max(1, length // (4 if words else 3)), words, spaced if words else unsqueezed)
        spans = starts.groupBy("row").agg(F.collect_list(F.struct("first", "n")).alias("spans"), F.lit(None).cast("long").alias("passages"))
    spans = stored(spans, folder, "spans")
    discard(docs.sparkSession, folder, "index")
    passages = F.coalesce("passages", F.lit(0 if count_words and not words else None).cast("long")).alias("passages")
    marked = own.join(spans, "row", "left").select("doc_id", "carried", "text", "size", "spans", passages)
    return marked.mapInArrow(frugal(lambda batches: _cut(batches, length, words)), f"{KEPT}, n_passages long, carried {kept_type}")


KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"


def _cut(batches: Iterator[pa.RecordBatch], length: int, words: int | None) -> Iterator[pa.RecordBatch]:
    for batch in unsqueezed(batches):
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            plain = b" " + text.translate(BLANKS) + b" " if words else text
            cuts = covered(spans, string_ends(np.frombuffer(plain, np.uint8), length, words)) if spans else []
            if words:
                apart = lambda a, b: b < len(plain) - 1 and plain[b - 1] == 32 and 32 not in (plain[a - 1 : a] or b" ") + plain[b : b + 1]
                cuts = [[max(a - 1, 0), min(b - 1 - apart(a, b), len(text))] for a, b in cuts]
            kept = b"".join(text[a:b] for a, b in zip([0, *(c[1] for c in cuts)], [*(c[0] for c in cuts), len(text)], strict=True))
            rows.append((len(text), len(text) - len(kept), len(cuts), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
        names = [*(field.split()[0] for field in KEPT.split(", ")), "n_passages", "carried"]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows, strict=True)), batch.column("passages"), batch.column("carried")], names=names)
