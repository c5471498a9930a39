"""SentencePiece encoding and decoding of whole columns in numpy.

All distinct words of a batch lie in one flat array of symbols.  In each round
every word finds its best-ranked pair of neighbours and merges it wherever it
stands, from the left; the array is then compacted, and words without a pair
left drop out.  Ids are the same as the reference library gives for a BPE model
with byte fallback.
"""

from __future__ import annotations

import codecs
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.llm.common import read

SPACE = "▁"
_NORMAL, _BYTE = 1, 6
_NONE = np.int64(1) << 62
#: Texts are encoded in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 4 << 20


def _one_by_one(error: UnicodeDecodeError):
    return "�", error.start + 1


codecs.register_error("one_by_one", _one_by_one)


class Pieces:
    """The tables of one model: pairs that merge, and the bytes of each piece."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte fallback are supported")
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError("only models that leave the text as it is are supported")
        self.begin, self.end = proto.trainer_spec.bos_id, proto.trainer_spec.eos_id
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.bytes_at = next(i for i, p in enumerate(proto.pieces) if p.type == _BYTE)
        surface = [
            p.piece.replace(SPACE, " ").encode() if p.type == _NORMAL
            else bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE
            else b""
            for p in proto.pieces
        ]
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_len = np.array([len(x) for x in surface], np.int64)
        self.surface_at = np.cumsum(self.surface_len) - self.surface_len

        # Symbols are piece ids; characters without a piece are numbered from `size` on and never merge.
        self.size = len(proto.pieces)
        self.of_char = np.full(0x110000, -1, np.int32)
        for piece, i in normal.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        self.of_char[ord(" ")] = self.of_char[ord(SPACE)]

        # Pieces of one score merge strictly one after the other, so only the leftmost may go in a round.
        scores = np.array([p.score for p in proto.pieces], np.float64)
        order, rank_of = np.unique(-scores, return_inverse=True)
        shared = np.bincount(rank_of[list(normal.values())], minlength=len(order)) > 1
        keys, ranks, merged = [], [], []
        for piece, i in normal.items():
            for cut in range(1, len(piece)):
                left = normal.get(piece[:cut])
                right = normal.get(piece[cut:]) if left is not None else None
                if right is not None:
                    keys.append(left * self.size + right)
                    ranks.append(rank_of[i])
                    merged.append(i)
        self.alone = shared
        self.rank = np.append(np.array(ranks, np.int64), _NONE)
        self.merged = np.array(merged + [0], np.int64)
        self._index(np.array(keys, np.int64))

    def _index(self, keys: np.ndarray) -> None:
        """An open-addressing table from pair keys to their row in ``rank`` and ``merged``."""
        self.bits = max(10, int(np.ceil(np.log2(len(keys) * 4 + 1))))
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.rows = np.full(1 << self.bits, len(keys), np.int32)
        todo = np.arange(len(keys))
        at = self._slot(keys)
        while len(todo):
            free = self.keys[at] == -1
            _, first = np.unique(at[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self.keys[at[placed]] = keys[todo[placed]]
            self.rows[at[placed]] = todo[placed]
            left = np.ones(len(todo), bool)
            left[placed] = False
            todo, at = todo[left], (at[left] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The table row of each pair; the last row stands for pairs that never merge."""
        keys = left * self.size + right
        keys[(left >= self.size) | (right >= self.size)] = -2
        at = self._slot(keys)
        held = self.keys[at]
        rows = np.where(held == keys, self.rows[at], len(self.rank) - 1)
        todo = np.flatnonzero((held != keys) & (held != -1))
        at = at[todo]
        while len(todo):
            at = (at + 1) & ((1 << self.bits) - 1)
            held = self.keys[at]
            hit = held == keys[todo]
            rows[todo[hit]] = self.rows[at[hit]]
            more = ~hit & (held != -1)
            todo, at = todo[more], at[more]
        return rows

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no pair is left.  ``word`` numbers each symbol's word, rising; returns both, compacted."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        inner = np.append(word[1:] == word[:-1], False)
        row = np.full(len(symbols), len(self.rank) - 1)
        at = np.flatnonzero(inner)
        row[at] = self.pairs(symbols[at], symbols[at + 1])
        while len(symbols):
            rank = self.rank[row]
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            ended = best == _NONE
            if ended.any():
                out = np.repeat(ended, lengths)
                done.append((symbols[out], word[out]))
                keep = ~out
                symbols, word, row, rank = symbols[keep], word[keep], row[keep], rank[keep]
                best, lengths = best[~ended], lengths[~ended]
                if not len(symbols):
                    break
            chosen = rank == np.repeat(best, lengths)
            at = np.flatnonzero(chosen)
            # In a run of overlapping pairs every second one merges; with a shared score only a word's first.
            new_run = np.append(True, (np.diff(at) != 1) | (word[at[1:]] != word[at[:-1]]))
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            take = (np.arange(len(at)) - run_start) % 2 == 0
            single = self.alone[rank[at]]
            if single.any():
                first = np.append(True, word[at[1:]] != word[at[:-1]])
                take &= ~single | first
            at = at[take]
            symbols[at] = self.merged[row[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            symbols, word, row = symbols[keep], word[keep], row[keep]
            at = place[at]
            # Only pairs that touch a merged symbol have changed.
            touched = np.zeros(len(symbols) + 1, bool)
            touched[at] = touched[at - 1] = True
            changed = np.flatnonzero(touched[:-1])
            last = changed == len(symbols) - 1
            row[changed[last]] = len(self.rank) - 1
            changed = changed[~last]
            within = word[changed] == word[changed + 1]
            row[changed[~within]] = len(self.rank) - 1
            changed = changed[within]
            row[changed] = self.pairs(symbols[changed], symbols[changed + 1])
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words``, flat, and the number of ids of each."""
        count = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        data = np.frombuffer(words.buffers()[2], np.uint8)
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
        chars = np.frombuffer(data[offsets[0] : offsets[-1]].tobytes().decode().encode("utf-32-le"), np.uint32)
        symbols = self.of_char[chars].astype(np.int64)
        unknown = symbols < 0
        symbols[unknown] = self.size + chars[unknown]
        symbols, word = self.merge(symbols, np.repeat(np.arange(len(words)), count))
        unknown = np.flatnonzero(symbols >= self.size)
        if len(unknown):
            raw = [chr(c - self.size).encode() for c in symbols[unknown].tolist()]
            widths = np.ones(len(symbols), np.int64)
            widths[unknown] = [len(x) for x in raw]
            at = np.cumsum(widths) - widths
            symbols, word = np.repeat(symbols, widths), np.repeat(word, widths)
            spots = np.repeat(at[unknown], widths[unknown]) + _within(widths[unknown])
            symbols[spots] = np.frombuffer(b"".join(raw), np.uint8) + self.bytes_at
        return symbols.astype(np.uint32), np.bincount(word, minlength=len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``texts`` (null: empty) with begin and end ids: one flat array, and each text's start in it."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
        padded = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
        offsets = np.frombuffer(padded.buffers()[1], np.int64)[padded.offset : padded.offset + len(padded) + 1]
        data = padded.buffers()[2]
        flat = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        # No piece has a space after another character, so words start where a space follows one.
        space = flat == 32
        starts = space.copy()
        starts[1:] &= ~space[:-1]
        starts[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
        at = np.flatnonzero(starts)
        words = pa.Array.from_buffers(
            pa.large_string(), len(at), [None, pa.py_buffer(np.append(at, len(flat)).astype(np.int64)), pa.py_buffer(flat)]
        ).dictionary_encode()
        ids, counts = self._words(words.dictionary.cast(pa.string()))
        which = words.indices.to_numpy()
        begins = np.cumsum(counts) - counts
        lengths = counts[which]
        body = ids[np.repeat(begins[which] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())]
        text_of = np.searchsorted(offsets, at, side="right") - 1
        sizes = np.bincount(text_of, weights=lengths, minlength=len(texts)).astype(np.int64) + 2
        ends = np.cumsum(sizes)
        out = np.empty(ends[-1] if len(ends) else 0, np.uint32)
        edge = np.ones(len(out), bool)
        edge[ends - 1] = edge[ends - sizes] = False
        out[edge] = body
        out[ends - sizes], out[ends - 1] = self.begin, self.end
        return out, np.append(0, ends)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The UTF-8 text of each run of ids between ``bounds``; bytes that are not UTF-8 become U+FFFD."""
        lengths = self.surface_len[ids]
        ends = np.append(0, np.cumsum(lengths))
        spots = np.repeat(self.surface_at[ids] - ends[:-1], lengths) + np.arange(ends[-1])
        raw = self.surface[spots].tobytes()
        cuts = ends[bounds]
        out = []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            text = raw[a + 1 : b] if raw[a : a + 1] == b" " else raw[a:b]
            out.append(text.decode("utf-8", "one_by_one").encode())
        return out


def _within(lengths: np.ndarray) -> np.ndarray:
    """0, 1, .. length - 1 for each length."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


_loaded: dict[bytes, Pieces] = {}


def pieces(model: bytes) -> Pieces:
    """The tables of ``model``, built once per process."""
    name = hashlib.sha256(model).digest()
    if name not in _loaded:
        _loaded[name] = Pieces(model)
    return _loaded[name]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``limit`` bytes of text; a longer text stands alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        base = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, base + limit, side="right")))
        yield start, stop
        start = stop


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(df: DataFrame, model: bytes, column: str = "text", out: str = "ids") -> DataFrame:
    """Add array ``out``: the ids of ``column`` with begin and end ids.  Null text encodes like empty text."""
    df = df.drop(out)
    schema = T.StructType([*df.schema, T.StructField(out, T.ArrayType(T.IntegerType()))])

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = pieces(model)
        for batch in rows:
            texts = batch.column(column)
            for start, stop in slices(texts):
                ids, bounds = tables.encode(texts.slice(start, stop - start))
                part = batch.slice(start, stop - start)
                made = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=[*batch.schema.names, out])

    return df.mapInArrow(batches, schema)


def decode(df: DataFrame, model: bytes, column: str = "ids", out: str = "decoded") -> DataFrame:
    """Add text ``out``: the ids of array ``column`` turned back into text.  Null ids give empty text."""
    df = df.drop(out)
    schema = T.StructType([*df.schema, T.StructField(out, T.StringType())])

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = pieces(model)
        for batch in rows:
            lists = batch.column(column)
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            made = pa.array([x.decode() for x in tables.decode(ids, np.append(0, np.cumsum(sizes)))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, made], names=[*batch.schema.names, out])

    return df.mapInArrow(batches, schema)


def encode_documents(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document: number of ids, and SHA-256 of the ids (32-bit little-endian) and of the decoded text."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return encoded_digests(docs, read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def encoded_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every row, encoded and decoded in one pass."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = pieces(model)
        for batch in rows:
            texts = batch.column("text")
            for start, stop in slices(texts):
                ids, bounds = tables.encode(texts.slice(start, stop - start))
                raw = memoryview(ids.astype("<u4").view(np.uint8))
                cuts = (bounds * 4).tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, stop - start),
                        pa.array(np.diff(bounds)),
                        pa.array([hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(cuts[:-1], cuts[1:])], pa.string()),
                        pa.array([hashlib.sha256(x).hexdigest() for x in tables.decode(ids, bounds)], pa.string()),
                    ],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.col("doc_id"), F.col("text")).mapInArrow(
        batches, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
