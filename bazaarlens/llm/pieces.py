"""SentencePiece encoding that keeps track of the original bytes.

The model's normaliser rewrites a text before it is cut into pieces: the
longest match in the compiled character map is replaced, spaces may be
dropped, and the rest become the visible mark U+2581. `Normaliser` repeats
these steps and records for every normalised byte which source bytes it came
from. A piece covers a run of normalised bytes, so its first and last byte
give its span in the source. The sentencepiece library chooses the pieces
and decodes them.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from bazaarlens.llm.textbytes import chunks

SPACE, MARK = 32, "▁".encode()


class CharacterMap:
    """The compiled map: a double-array trie of byte strings and their replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self._units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self._texts = compiled[4 + size :]

    def __bool__(self) -> bool:
        return bool(self._units)

    def longest(self, text: bytes, start: int) -> tuple[int, bytes]:
        """Length of the longest entry at `start` and its replacement; length 0 if none."""
        length, found, node = 0, b"", self._child_base(0, 0)
        for at in range(start, len(text)):
            node ^= text[at]
            unit = self._units[node]
            if unit & 0x800000FF != text[at]:
                break
            node = self._child_base(node, unit)
            if unit >> 8 & 1:
                first = self._units[node] & 0x7FFFFFFF
                length, found = at + 1 - start, self._texts[first : self._texts.index(b"\0", first)]
        return length, found

    def _child_base(self, node: int, unit: int) -> int:
        unit = unit or self._units[node]
        return node ^ (unit >> 10 << ((unit & 512) >> 6))


class Normaliser:
    """The model's normalisation of a text, with the source of every byte."""

    def __init__(self, spec: model_format.NormalizerSpec, mark_after: bool = False):
        self._map = CharacterMap(spec.precompiled_charsmap)
        self._spec = spec
        self._mark_after = mark_after

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The normalised text, and the source span (start, end) of each of its bytes."""
        data, starts, ends = self._replaced(text)
        if self._spec.remove_extra_whitespaces:
            full = np.flatnonzero(data != SPACE)
            keep = data != SPACE
            keep[1:] |= keep[:-1]
            keep[full[-1] + 1 if len(full) else 0 :] = False
            data, starts, ends = data[keep], starts[keep], ends[keep]
        if self._spec.add_dummy_prefix and len(data):
            edge = np.array([len(text) if self._mark_after else 0], np.int32)
            order = -1 if self._mark_after else 1
            data, starts, ends = (
                np.concatenate([new, old][::order])
                for new, old in ((np.array([SPACE], np.uint8), data), (edge, starts), (edge, ends))
            )
        if not self._spec.escape_whitespaces:
            return data.tobytes(), starts, ends
        times = np.ones(len(data), np.int8)
        times[data == SPACE] = len(MARK)
        return data.tobytes().replace(b" ", MARK), np.repeat(starts, times), np.repeat(ends, times)

    def _replaced(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self._map:
            at = np.arange(len(text), dtype=np.int32)
            return np.frombuffer(text, np.uint8), at, at + 1
        out, starts, ends, at = bytearray(), [], [], 0
        while at < len(text):
            length, new = self._map.longest(text, at)
            if length:
                starts += [at] * len(new)
                ends += [at + length] * len(new)
            else:
                length = 1
                while at + length < len(text) and text[at + length] & 0xC0 == 0x80:
                    length += 1
                new = text[at : at + length]
                starts += range(at, at + length)
                ends += range(at + 1, at + length + 1)
            out += new
            at += length
        return np.frombuffer(bytes(out), np.uint8), np.array(starts, np.int32), np.array(ends, np.int32)


class Codec:
    """Encoder and decoder of one model."""

    def __init__(self, model: bytes):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = model_format.ModelProto.FromString(model)
        self._normalise = Normaliser(proto.normalizer_spec, proto.trainer_spec.treat_whitespace_as_suffix)
        kinds = model_format.ModelProto.SentencePiece
        fixed = {kinds.BYTE: 1, kinds.CONTROL: 0, kinds.UNKNOWN: -1}
        self._lengths = np.array([fixed.get(p.type, len(p.piece.encode())) for p in proto.pieces])

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with an end id, and the source bytes (start, end) of each piece."""
        said = text.decode()
        ids = np.asarray(self._pieces.encode(said, out_type="numpy", add_eos=True), np.int32)
        lengths = self._lengths[ids]
        if lengths.min() < 0:
            surfaces = self._pieces.encode(said, out_type=str)
            lengths = np.array([*(len(s.encode()) if n < 0 else n for s, n in zip(surfaces, lengths)), 0])
        _, starts, ends = self._normalise(text)
        to = np.cumsum(lengths)
        empty = lengths == 0
        starts = np.append(starts, np.int32(len(text)))
        return ids, starts[to - lengths], np.where(empty, np.int32(len(text)), ends[to - 1] if len(ends) else len(text))

    def decode(self, ids: np.ndarray) -> str:
        return self._pieces.decode(ids.tolist())


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    return Codec(model)


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Every text of `docs` (doc_id, text) as pieces of the SentencePiece `model`.

    Returns doc_id, ids (with an end id) and the byte span of each piece in
    the UTF-8 text: starts and ends (exclusive). A mark that the model puts
    before the text has an empty span, and so has the end id. Null counts as
    an empty text, which has the end id alone. Other columns are ignored,
    repeated rows are encoded each, and no rows give none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            for first, data, offsets in chunks(batch.column(1)):
                found = [own.encode(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
                to = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in found)]), pa.int32())
                columns = [pa.ListArray.from_arrays(to, pa.array(np.concatenate(x), pa.int32())) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(found)), *columns], ["doc_id", "ids", "starts", "ends"]
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """The text of each row's ids: (doc_id, ids, text). Null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            texts = [own.decode(x.values.to_numpy()) if x.is_valid else "" for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def digests(encoded: DataFrame, model: bytes) -> DataFrame:
    """Fingerprints of an encoding and of the text it decodes to.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by a
    space), decoded_sha256 (of the decoded text in UTF-8) and spans_sha256 (of
    the starts, then the ends of all pieces, as 32-bit little-endian numbers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        names = [str(i) for i in range(len(own._lengths))]
        for batch in batches:
            rows = [x.values.to_numpy() for x in batch.column(1)]
            sums = [hashlib.sha256(" ".join(map(names.__getitem__, ids.tolist())).encode()).hexdigest() for ids in rows]
            texts = [hashlib.sha256(own.decode(ids).encode()).hexdigest() for ids in rows]
            spans = [
                hashlib.sha256(b"".join(x.values.to_numpy().astype("<i4").tobytes() for x in pair)).hexdigest()
                for pair in zip(batch.column(2), batch.column(3))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, rows), pa.int64()), *map(pa.array, (sums, texts, spans))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "spans_sha256"],
            )

    return encoded.select("doc_id", "ids", "starts", "ends").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, spans_sha256 string"
    )
