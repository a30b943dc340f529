"""SentencePiece models on the tokenizers library: encoding, decoding and their parity.

The model file is parsed and rebuilt as a tokenizers model: its normaliser, the marker that
stands for a space, merges in the order of the piece scores (or the scores themselves for a
unigram model), and bytes for characters without a piece. Units of text are encoded in
batches on several threads. Each distinct unit is also encoded by SentencePiece itself, which
verifies the rebuilt model: every text is reported with the number of its units that differ.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_pb2
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

from tastelake.llm import textbytes as tb
from tastelake.llm.columns import per_batch
from tastelake.llm.units import UnitEncoder

MARK = "▁"
_NORMAL, _CONTROL, _USER, _BYTE = 1, 3, 4, 6
#: A space belongs to the word after it. No piece has a letter before a marker or a line feed
#: beside another character, so ids never reach across the borders of these units.
_UNIT = re.compile(r" *[^ \n]+|\n| +")
#: If no piece has a letter before a full stop or comma either, these start a unit as well.
_LETTER = r"[^\W\d_\u00B2\u00B3\u00B9]"
_SHORT_UNIT = re.compile(rf" *{_LETTER}+(?=[.,])| *[^ \n]+|\n| +")


def parse(path: str) -> model_pb2.ModelProto:
    proto = model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    return proto


def rebuild(proto: model_pb2.ModelProto) -> Tokenizer:
    """A tokenizers Tokenizer with the ids of a SentencePiece BPE or unigram model."""
    pieces = list(proto.pieces)
    spec, kind = proto.normalizer_spec, proto.trainer_spec.model_type
    byte_fallback = any(p.type == _BYTE for p in pieces)
    unknown = next(i for i, p in enumerate(pieces) if p.type == 2)
    if kind == 1:
        model = models.Unigram([(p.piece, p.score) for p in pieces], unknown, byte_fallback)
    elif kind == 2:
        ids = {p.piece: i for i, p in enumerate(pieces)}
        whole = {p.piece: p.score for p in pieces if p.type == _NORMAL}
        merges = [(-score, ids[piece], cut, piece) for piece, score in whole.items()
                  for cut in range(1, len(piece)) if piece[:cut] in whole and piece[cut:] in whole]
        model = models.BPE(ids, [(piece[:cut], piece[cut:]) for _, _, cut, piece in sorted(merges)],
                           unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=byte_fallback)
    else:
        raise ValueError("only BPE and unigram models can be rebuilt")
    tokenizer = Tokenizer(model)
    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
                                          + [decoders.Strip(" ", 1, 0)] * spec.add_dummy_prefix)
    tokenizer.add_tokens([AddedToken(p.piece, normalized=False) for p in pieces if p.type == _USER])
    return tokenizer


class PieceCodec:
    """Encodes and decodes many texts with the model of a file."""

    def __init__(self, path: str, threads: int = 2):
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        proto = parse(path)
        self.proto, self.tokenizer = proto, rebuild(proto)
        self.reference = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.threads = threads
        self.differing: set[str] = set()  # units, or whole texts, that SentencePiece encodes otherwise
        # A unit lies within a text, so it gets no space before it.
        inner = model_pb2.ModelProto()
        inner.CopyFrom(proto)
        inner.normalizer_spec.add_dummy_prefix = False
        self._inner_reference = SentencePieceProcessor(model_proto=inner.SerializeToString())
        self._inner = rebuild(inner)
        self._inner.normalizer = None  # all that is left to do for a unit is to put the markers
        # A model that rewrites characters or spaces is given whole texts instead of units.
        self.by_unit = not (proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces
                            or any(MARK in p.piece.lstrip(MARK) or ("\n" in p.piece and p.piece != "\n") for p in proto.pieces))
        joined = any(re.search(_LETTER + "[.,]", p.piece) for p in proto.pieces)
        self.units = UnitEncoder((_UNIT if joined else _SHORT_UNIT).findall, self._checked)
        surfaces = [bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else b"" if p.type == _CONTROL
                    else " ⁇ ".encode() if p.type == 2 else p.piece.replace(MARK, " ").encode() for p in proto.pieces]
        self._bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        self._ends = np.cumsum([0, *map(len, surfaces)])

    def _checked(self, units: list[str], inner: bool = True) -> list[list[int]]:
        tokenizer, given = (self._inner, [u.replace(" ", MARK) for u in units]) if inner else (self.tokenizer, units)
        ours = [e.ids for e in tokenizer.encode_batch_fast(given, add_special_tokens=False)]
        theirs = (self._inner_reference if inner else self.reference).encode(units, num_threads=self.threads)
        self.differing.update(u for u, a, b in zip(units, ours, theirs) if a != b)
        return ours

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the n + 1 offsets of the texts in it."""
        if self.by_unit:
            prefix = " " * self.proto.normalizer_spec.add_dummy_prefix
            return self.units([prefix + t if t else t for t in texts])
        ids = self._checked(texts, inner=False)
        return np.array([i for x in ids for i in x], np.uint32), np.cumsum([0, *map(len, ids)])

    def differences(self, texts: list[str]) -> list[int]:
        """For each text that was encoded, how many of its units SentencePiece encodes otherwise."""
        if not self.differing:
            return [0] * len(texts)
        prefix = " " * self.proto.normalizer_spec.add_dummy_prefix
        units = (lambda t: self.units.split(prefix + t if t else t)) if self.by_unit else (lambda t: [t])
        return [sum(u in self.differing for u in units(t)) for t in texts]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The UTF-8 text of each run of ids."""
        start = self._ends[ids.astype(np.int64)]
        length = self._ends[ids.astype(np.int64) + 1] - start
        total = np.concatenate(([0], np.cumsum(length)))
        data = self._bytes[np.arange(total[-1]) + np.repeat(start - total[:-1], length)].tobytes()
        cut = int(self.proto.normalizer_spec.add_dummy_prefix)
        return [data[a + cut * (b > a):b] for a, b in zip(total[ends[:-1]], total[ends[1:]])]


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """The codec of a file, kept by a Python worker with what it has encoded."""
    return PieceCodec(path)


def piece_report(df: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row for each row of ``df``: ``id_col``, n_ids, ids_crc32, round_trip, n_differing and,
    with ``with_ids``, the ids of the text.

    The ids are those of the rebuilt tokenizer. round_trip is true if they decode to exactly the
    text; n_differing counts the units of the text for which SentencePiece has other ids. A null text is empty and has
    no ids. Repeated rows and null ids are kept; other columns are ignored."""
    def report(texts: pa.Array) -> pa.Array:
        model = codec(model_file)
        counts, sums, same, differing, all_ids = [], [], [], [], []
        for part in tb.groups(texts):
            part = [t or "" for t in part.to_pylist()]
            ids, ends = model.encode(part)
            differing += model.differences(part)
            for text, back, a, b in zip(part, model.decode(ids, ends), ends[:-1], ends[1:]):
                counts.append(int(b - a))
                sums.append(zlib.crc32(ids[a:b].astype("<u4").tobytes()))
                same.append(back == text.encode())
                if with_ids:
                    all_ids.append(ids[a:b].astype(np.int64))
        columns = {"n_ids": pa.array(counts, pa.int64()), "ids_crc32": pa.array(sums, pa.int64()), "round_trip": pa.array(same, pa.bool_()),
                   "n_differing": pa.array(differing, pa.int64())}
        if with_ids:
            columns["ids"] = pa.array(all_ids, pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    kind = "struct<n_ids:bigint,ids_crc32:bigint,round_trip:boolean,n_differing:bigint" + ",ids:array<bigint>" * with_ids + ">"
    return (df.select(F.col(id_col), per_batch(report, kind)(F.col(text_col)).alias("_found")).select(id_col, "_found.*"))
