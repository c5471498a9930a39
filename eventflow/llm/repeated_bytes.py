"""Remove byte strings that occurred before, anywhere in the corpus.

Sorting every suffix of a corpus would move several times its size, so strings
are brought together by their contents, and only where two can be equal:

1. Each 100-byte string is assigned to its anchor, the 32 bytes in it with the
   smallest hash.  Equal strings have equal anchors at equal distance.
2. Neighbouring strings with one anchor form a span.  Of spans equal as a
   whole, all but the first are repeats; unique anchors need no more work.
3. Where one anchor stands in different surroundings, its strings share a bucket
   with those of equal surroundings and are grouped there by their bytes, most of
   them through ranks given to every 25th byte from the anchor.
4. An anchor with very many spans, such as one at the edge of a passage that
   much of the corpus shares, would fill one bucket without end.  Its strings
   are dealt one by one, by a hash of all their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.common import read, saved, small_or_plain
from eventflow.llm.groups import whole_piles
from eventflow.llm.ngram_join import _mix, _power_tables
from eventflow.llm.pieces import slices

LENGTH = 100
ANCHOR = 32
#: Distance of the cover sample positions; four steps make up one string.
STEP = LENGTH // 4
_REACH = LENGTH - ANCHOR  #: the furthest that a string extends on either side of its anchor
#: Spans that an anchor may have for its strings to share buckets; no bucket holds more.
BUCKET = 8192
#: Strings dealt one by one that a task compares among themselves before they travel.
_TOGETHER = 1 << 20
#: A place packs a start (40 bits), 16 bits of the text's hash and a count (7 bits), so places sort by start.
_START, _TEXT = 23, 7


def _spans(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans of the texts in ``flat``: start, number of strings, anchor position, anchor hash, span hash."""
    none = np.zeros(0, np.int64)
    size, strings = len(flat), len(flat) - LENGTH + 1
    if strings < 1:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    power, inverse = _power_tables(size + 1)
    sums = np.append(
        np.uint64(0), np.cumsum((flat.astype(np.uint64) + np.uint64(1)) * power[:size], dtype=np.uint64)
    )
    hashes = _mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: size - ANCHOR + 1])
    low_bits = np.uint64((1 << 32) - 1)  # always the same, so that equal strings choose alike everywhere
    keys = (hashes & ~low_bits) | np.arange(len(hashes), dtype=np.uint64)
    # The minimum of every run of `width` keys, from running minima of fixed blocks in both directions.
    width = _REACH + 1
    blocks = np.append(keys, np.full(-len(keys) % width + width, ~np.uint64(0))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:strings], ahead[width - 1 :][:strings]) & low_bits).astype(np.int64)
    # Strings must lie inside one text.
    first, stop = offsets[:-1], offsets[1:] - LENGTH + 1
    long = stop > first
    inside = np.zeros(strings + 1, np.int64)
    np.add.at(inside, first[long], 1)
    np.add.at(inside, stop[long], -1)
    inside = np.cumsum(inside[:-1]) > 0
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]))
    new[first[long]] = True
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, strings))
    at, count = at[inside[at]], count[inside[at]]
    middle = anchor[at]
    span = (sums[at + count + LENGTH - 1] - sums[at]) * inverse[at]
    span = _mix(span + _mix((count * 128 + middle - at).astype(np.uint64)))
    return at, count, middle, hashes[middle], span


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``texts`` (null: none) and each text's start in them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, offsets - offsets[0]


def _place(start: np.ndarray, mark: np.ndarray, count: np.ndarray) -> np.ndarray:
    return (start << _START) | (mark << _TEXT) | count


_RANGES = "pile long, span long, doc long, place long, kind int"
_NAMES = ["pile", "span", "doc", "place", "kind"]
_SPAN, _REPEAT, _MIXED = 0, 1, 2


def _found(docs: DataFrame) -> DataFrame:
    """Spans to compare across the corpus, and repeats that a batch already shows.

    Within a batch only the earliest of equal spans travels on, so a passage
    that very many documents share does not pile up in one task.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for begin, end in slices(batch.column("text")):
                part = batch.slice(begin, end - begin)
                flat, offsets = _flat(part.column("text"))
                at, count, _, anchor, span = _spans(flat, offsets)
                owner = np.searchsorted(offsets, at, side="right") - 1
                doc = part.column("doc").to_numpy()[owner]
                mark = part.column("mark").to_numpy()[owner].astype(np.int64)
                place = _place(at - offsets[owner], mark, count)
                order = np.lexsort((place, doc, span))
                again = np.zeros(len(at), bool)
                again[order[1:]] = (span[order[1:]] == span[order[:-1]]) & (anchor[order[1:]] == anchor[order[:-1]])
                pile = np.where(again, _mix(doc.astype(np.uint64)), anchor).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (pile, span.view(np.int64), doc, place, again.astype(np.int32))], names=_NAMES
                )

    return docs.mapInArrow(batches, _RANGES)


def _sorted_out(spans: DataFrame) -> DataFrame:
    """Repeats among the spans of each anchor, and the first of each kind where an anchor has several."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the current anchor's first span, until a different one shows up
        last = None
        for batch in rows:
            if not batch.num_rows:
                continue
            pile, span, doc, place, kind = (batch.column(n).to_numpy() for n in _NAMES)
            before = last or (~pile[0], 0)
            new_pile = pile != np.append(before[0], pile[:-1])
            new_span = new_pile | (span != np.append(before[1], span[:-1]))
            last = int(pile[-1]), int(span[-1])
            out = np.where((kind == _REPEAT) | ~new_span, _REPEAT, _MIXED).astype(np.int32)
            out[(kind != _REPEAT) & new_pile] = _SPAN
            # An anchor's first span matters once a second one follows it.
            seconds = np.flatnonzero(out == _MIXED)
            starts = np.maximum.accumulate(np.where(new_pile, np.arange(len(pile)), -1))[seconds]
            inside = np.unique(starts[starts >= 0])
            out[inside] = np.where(out[inside] == _SPAN, _MIXED, out[inside])
            columns = [pile, span, doc, place, out]
            keep = out != _SPAN
            parts = [x[keep] for x in columns]
            if held is not None and (starts < 0).any():
                parts = [np.append(x, np.array([v], x.dtype)) for x, v in zip(parts, held)]
                held = None
            openers = np.flatnonzero(new_pile)
            if len(openers):
                row = openers[-1]
                held = [x[row] for x in columns[:4]] + [_MIXED] if out[row] == _SPAN else None
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in parts], names=_NAMES)

    dealt = spans.repartition("pile").sortWithinPartitions("pile", "span", "doc", "place")
    return dealt.mapInArrow(batches, _RANGES)


def _later(pile: np.ndarray, check: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which strings start later than the first with the same two hashes."""
    start = place >> _START
    order = np.lexsort((start, doc, check, pile))
    new = np.ones(len(order), bool)
    new[1:] = (pile[order[1:]] != pile[order[:-1]]) | (check[order[1:]] != check[order[:-1]])
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    out = np.empty(len(order), bool)
    out[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return out


def _strings(
    flat: np.ndarray, sums: np.ndarray, start: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every string of the given spans: its span, its start, and two hashes of its bytes, the second below zero."""
    span = np.repeat(np.arange(len(start)), count)
    at = start[span] + np.arange(len(span)) - np.repeat(np.cumsum(count) - count, count)
    power, inverse = _power_tables(len(flat) + 1)
    values = _mix(np.arange(1, 257, dtype=np.uint64))
    others = np.append(np.uint64(0), np.cumsum(values[flat] * power[: len(flat)], dtype=np.uint64))
    pile, check = (_mix((x[at + LENGTH] - x[at]) * inverse[at]) for x in (sums, others))
    return span, at, pile.view(np.int64), ~(check >> np.uint64(1)).view(np.int64)


def _combined(strings: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Of equal strings only the first travels on as one; the others are known repeats, joined to ranges."""
    pile, doc, place, check = (np.concatenate(x) for x in zip(*strings))
    again = _later(pile, check, doc, place)
    some = np.flatnonzero(again)
    some = some[np.lexsort((place[some] >> _START, place[some] & ((1 << _START) - 1), doc[some]))]
    owner, start = doc[some], place[some] >> _START
    new = np.ones(len(some), bool)
    # A count has 7 bits, so ranges also end at multiples of LENGTH.
    new[1:] = (
        (owner[1:] != owner[:-1])
        | (place[some[1:]] - place[some[:-1]] != 1 << _START)
        | (start[1:] % LENGTH == 0)
    )
    head = np.flatnonzero(new)
    ranges = place[some[head]] - 1 + np.diff(np.append(head, len(some)))
    known = owner[head]
    columns = [
        np.append(pile[~again], _mix(known.astype(np.uint64)).view(np.int64)),
        np.append(doc[~again], known),
        np.append(place[~again], ranges),
        np.append(check[~again], np.zeros(len(head), np.int64)),
    ]
    return pa.RecordBatch.from_arrays(
        [*map(pa.array, columns), pa.nulls(len(columns[0]), pa.binary())], names=_AROUND
    )


_AROUND = ["pile", "doc", "place", "ahead", "data"]


def _surroundings(texts: DataFrame) -> DataFrame:
    """The bytes around each listed span, once for every bucket that its strings belong to.

    A string reaches at least 34 bytes beyond its anchor on one side.  Those
    bytes and the anchor name its bucket, so an anchor with very many
    different surroundings is split into small buckets.

    Spans listed with a negative place are given string by string instead: the
    bucket is a hash of the whole string, ``ahead`` a second one (below zero),
    and ``data`` null.  Null data and ``ahead`` 0 mark ranges known to repeat.
    """
    half = _REACH // 2

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings: list[tuple[np.ndarray, ...]] = []
        for batch in rows:
            for begin, end in slices(batch.column("text"), 1 << 20):
                part = batch.slice(begin, end - begin)
                flat, offsets = _flat(part.column("text"))
                lists = part.column("places")
                place = lists.flatten().to_numpy()
                single, place = place < 0, np.abs(place)
                owner = np.repeat(np.arange(len(part)), pc.list_value_length(lists).to_numpy())
                start, count = (place >> _START) + offsets[owner], place & 127
                at, _, middle, _, _ = _spans(flat, offsets)
                middle = middle[np.searchsorted(at, start)]
                sums = np.append(np.uint64(0), np.cumsum((flat.astype(np.uint64) + np.uint64(1)) * _power_tables(len(flat) + 1)[0][: len(flat)], dtype=np.uint64))
                inverse = _power_tables(len(flat) + 1)[1]
                doc = part.column("doc").to_numpy()[owner]
                raw = flat.tobytes()
                if single.any():
                    some = np.flatnonzero(single)
                    span, a, pile, check = _strings(flat, sums, start[some], count[some])
                    some = some[span]
                    moved = _place(a - offsets[owner[some]], (place[some] >> _TEXT) & 0xFFFF, 1)
                    strings.append((pile, doc[some], moved, check))
                    if sum(len(x[0]) for x in strings) >= _TOGETHER:
                        yield _combined(strings)
                        strings = []
                for left in (False, True):
                    # Strings that start more than `half` before the anchor belong to the bucket on the left.
                    turn = middle - half
                    a = start if left else np.maximum(start, turn)
                    b = np.minimum(start + count, turn) if left else start + count
                    some = np.flatnonzero((b > a) & ~single)
                    if not len(some):
                        continue
                    a, b, m = a[some], b[some], middle[some]
                    low, high = (m - half, m + ANCHOR) if left else (m, m + ANCHOR + half)
                    pile = _mix((sums[high] - sums[low]) * inverse[low] + np.uint64(left))
                    moved = _place(a - offsets[owner[some]], (place[some] >> _TEXT) & 0xFFFF, b - a)
                    data = pa.array([raw[x:y] for x, y in zip(a.tolist(), (b + LENGTH - 1).tolist())], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(pile.view(np.int64)), pa.array(doc[some]), pa.array(moved), pa.array(m - a), data],
                        names=_AROUND,
                    )
        if strings:
            yield _combined(strings)

    return texts.mapInArrow(batches, "pile long, doc long, place long, ahead long, data binary")


def _names(rows: np.ndarray) -> np.ndarray:
    """A number for each row of bytes, equal for equal rows, rising in sort order."""
    rows = np.ascontiguousarray(rows)
    return np.unique(rows.view(f"V{rows.shape[1]}").ravel(), return_inverse=True)[1]


def first_strings(data: list[bytes], count: np.ndarray, ahead: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every string of every entry: its entry, its number there, and the first equal string's index.

    Entry i holds ``count[i]`` strings, starting at its bytes 0, 1, ..; its
    anchor is at byte ``ahead[i]``.  Sample positions lie at multiples of STEP
    from the anchor, so equal strings meet their first one after equal steps.
    """
    sizes = np.array([len(x) for x in data])
    flat = np.frombuffer(b"".join(data) + bytes(2 * LENGTH), np.uint8)
    begin = np.cumsum(sizes) - sizes
    entry = np.repeat(np.arange(len(data)), count)
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = begin[entry] + number
    head = (ahead[entry] - number) % STEP
    sample, back = np.unique(start + head, return_inverse=True)
    steps = np.arange(STEP)
    # Ranks of 25 bytes at each sample position, then of three such pieces in a row.
    pieces = np.unique(np.concatenate([sample, sample + STEP, sample + 2 * STEP]))
    rank = _names(flat[pieces[:, None] + steps])
    three = np.stack([rank[np.searchsorted(pieces, sample + k * STEP)] for k in range(3)], axis=1)
    rank = _names(three.astype(">u4").view(np.uint8).reshape(len(sample), 12))[back]
    # What the sample leaves open: `head` bytes before it and the rest behind it.
    rest = np.where(steps < head[:, None], 0, 3 * STEP) + steps
    key = np.empty((len(start), STEP + 5), np.uint8)
    key[:, :STEP] = flat[start[:, None] + rest]
    key[:, STEP] = head
    key[:, STEP + 1 :] = rank.astype(">u4").view(np.uint8).reshape(-1, 4)
    _, first, back = np.unique(key.view(f"V{STEP + 5}").ravel(), return_index=True, return_inverse=True)
    return entry, number, first[back]


def _compared(buckets: DataFrame) -> DataFrame:
    """Repeats among the strings of each bucket: ``doc`` and ``place``."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_piles(rows, BUCKET):
            single = table.filter(pc.is_null(table.column("data")))
            if len(single):
                pile, doc, place, check = (single.column(n).to_numpy() for n in _AROUND[:4])
                again = check == 0
                some = np.flatnonzero(~again)
                again[some] = _later(pile[some], check[some], doc[some], place[some])
                yield pa.RecordBatch.from_arrays([pa.array(doc[again]), pa.array(place[again])], names=["doc", "place"])
                table = table.filter(pc.is_valid(table.column("data")))
                if not len(table):
                    continue
            table = table.sort_by([("doc", "ascending"), ("place", "ascending")])
            doc, place = table.column("doc").to_numpy(), table.column("place").to_numpy()
            entry, number, first = first_strings(
                table.column("data").to_pylist(), place & 127, table.column("ahead").to_numpy()
            )
            start = (place[entry] >> _START) + number
            again = (doc[entry] != doc[entry[first]]) | (start != start[first])
            at = np.flatnonzero(again)
            run = np.append(True, (np.diff(at) != 1) | (entry[at[1:]] != entry[at[:-1]])) if len(at) else np.zeros(0, bool)
            head = np.flatnonzero(run)
            length = np.diff(np.append(head, len(at)))
            at = at[head]
            made = _place(start[at], (place[entry[at]] >> _TEXT) & 0xFFFF, length)
            yield pa.RecordBatch.from_arrays([pa.array(doc[entry[at]]), pa.array(made)], names=["doc", "place"])

    return buckets.repartition("pile").sortWithinPartitions("pile").mapInArrow(batches, "doc long, place long")


def _listed(ranges: DataFrame) -> DataFrame:
    """The spans to compare string by string; those of anchors with more than BUCKET of them have a negative place."""
    mixed = ranges.where(F.col("kind") == _MIXED)
    many = saved(mixed.groupBy("pile").count().where(F.col("count") > BUCKET), "many")
    return mixed.join(small_or_plain(many, 16), "pile", "left").select(
        "doc", F.when(F.col("count").isNull(), F.col("place")).otherwise(-F.col("place")).alias("place")
    )


def _by_document(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("doc", F.expr(f"(abs(place) >> {_TEXT}) & 65535").cast("int").alias("mark")).agg(
        F.sort_array(F.collect_list("place")).alias("places")
    )


def without_repeats(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per row of ``df`` (columns ``key``, an integer, and text): ``key``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``.

    A byte goes if a 100-byte string covers it that also starts earlier: in a
    document with a smaller key, or before in the same one.  Strings are judged
    on the full texts, never reach across documents and may overlap.  ``kept``
    holds the remaining bytes, which may cut a character in two.  Null text is
    empty text, a null key comes first, and equal rows are one document.
    """
    docs = df.select(
        F.col(key).alias("_key"),
        F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("doc"),
        F.pmod(F.xxhash64("text"), F.lit(1 << 16)).cast("int").alias("mark"),
        "text",
    )
    anchor = F.when(F.col("kind") == _MIXED, F.col("pile")).alias("pile")  # of no use for the others
    ranges = saved(_sorted_out(_found(docs.select("doc", "mark", "text"))).select(anchor, "doc", "place", "kind"), "spans")
    around = docs.join(_by_document(_listed(ranges)), ["doc", "mark"]).select("doc", "text", "places")
    repeats = ranges.where(F.col("kind") == _REPEAT).select("doc", "place").union(_compared(_surroundings(around)))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for text, places in zip(batch.column("text"), batch.column("places")):
                data = text.as_buffer() if text.is_valid else b""
                flat = np.frombuffer(data, np.uint8) if text.is_valid and len(data) else np.zeros(0, np.uint8)
                if not places.is_valid:
                    out.append((len(flat), 0, 0, flat.tobytes()))
                    continue
                place = places.values.to_numpy()
                start, count = place >> _START, place & 127
                edge = np.bincount(start, minlength=len(flat) + 1) - np.bincount(
                    start + count + LENGTH - 1, minlength=len(flat) + 1
                )
                gone = np.cumsum(edge[:-1]) > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((len(flat), int(gone.sum()), spans, flat[~gone].tobytes()))
            columns = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_key"), *columns], names=[key, "n_bytes", "n_removed", "n_spans", "kept"]
                )

    kind = df.schema[key].dataType.simpleString()
    return (
        docs.join(_by_document(repeats), ["doc", "mark"], "left")
        .select("_key", "text", "places")
        .mapInArrow(batches, f"{key} {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def remove_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its bytes, how many repeat earlier ones, in how many runs, and the rest's SHA-256."""
    return without_repeats(read(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
