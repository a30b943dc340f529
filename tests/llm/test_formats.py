import base64
import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tastelake.llm import packing, pieces, queries, warc
from tastelake.sources.lake import scratch_path

TEXTS = ["", None, " ", "a  b   c", " lead\n\n x  \n", "emoji 😀 é́ \t tab", "It's. 'Tis, they'll!.. 12.5", "İ Σας ß",
         "<|endoftext|> <|ENDOFTEXT|> <s>", "x\x00y 中文 字", "word " * 30_000, "z" * 5000, "Thon, ereth. Éa, ñó. x.y,z"]


def test_packing_holds_every_id_once(documents, tokenizers):
    path = os.path.join(tokenizers, queries.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(documents(enumerate(TEXTS)), path, with_ids=True).toPandas()
    for i, text in enumerate(TEXTS):
        own = rows[rows.doc_id == i].sort_values("start")
        assert [x for ids in own.ids for x in ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= packing.SEQUENCE_TOKENS
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]]
    assert packing.pack_documents(documents([]), path).count() == 0


def test_windows_are_filled_and_differencing_is_balanced():
    rng = random.Random(2)
    lengths = [rng.randrange(1, 900) for _ in range(300)] + [5000]
    windows = packing.pack(lengths, 1000)
    assert len(windows) == -(-sum(lengths) // 1000) and max(sum(p[2] for p in w) for w in windows) <= 1000
    covered = sorted((d, s, n) for w in windows for d, s, n in w)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(covered, covered[1:]))
    sums = [sum(p[2] for p in w) for w in packing.spread([(i, 0, n) for i, n in enumerate(lengths[:200])], 20)]
    assert max(sums) - min(sums) < 40


def test_piece_codec_agrees_with_sentencepiece(documents, tokenizers):
    path = os.path.join(tokenizers, queries.PIECE_FILE)
    codec, reference = pieces.PieceCodec(path), SentencePieceProcessor(model_file=path)
    texts = [t or "" for t in TEXTS]
    ids, ends = codec.encode(texts)
    assert not codec.differing
    for i, (text, back) in enumerate(zip(texts, codec.decode(ids, ends))):
        assert ids[ends[i]:ends[i + 1]].tolist() == reference.encode(text) and back.decode() == text
    assert codec.tokenizer.encode(texts[3], add_special_tokens=False).ids == reference.encode(texts[3])
    assert codec.tokenizer.decode(reference.encode(texts[5])) == texts[5]
    assert pieces.piece_report(documents(enumerate(TEXTS)), path).where("not round_trip").count() == 0


def test_a_wrong_rebuild_shows_in_the_ids_and_is_counted(tokenizers):
    codec = pieces.PieceCodec(os.path.join(tokenizers, queries.PIECE_FILE))
    right, _ = codec.encode(["the river was high"])
    wrong = pieces.PieceCodec(os.path.join(tokenizers, queries.PIECE_FILE))
    wrong._inner.model = type(wrong._inner.model)(vocab={p.piece: i for i, p in enumerate(wrong.proto.pieces)}, merges=[], byte_fallback=True)
    ids, _ = wrong.encode(["the river was high", "."])
    assert len(ids) > len(right) and wrong.differences(["the river was high", ""]) == [4, 0]


def test_unigram_models_are_rebuilt_from_their_scores(tmp_path):
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    for piece, score, kind in [("<unk>", 0, 2), ("▁", -3, 1), ("a", -2, 1), ("b", -2.5, 1), ("ab", -3, 1), ("▁a", -4.2, 1), ("ba", -6, 1)]:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type = 1
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = False
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    codec, reference = pieces.PieceCodec(str(path)), SentencePieceProcessor(model_file=str(path))
    texts = ["abba ab", "bab a b", "aabb"]
    ids, ends = codec.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == reference.encode(texts) and not codec.differing


def test_archives_round_trip(spark):
    rows = [(5, "http://a/ b\r\n", "same"), (3, "http://b", "same"), (9, None, "same"), (1, "u", None), (2, "u", ""), (7, "u", "a\r\n\r\nWARC/1.0\r\n\r\né"),
            (8, "u", "y" * 400_000), (None, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    path = scratch_path(spark, "test-archives")
    warc.write_archives(pages, path)
    found = {r.id: r for r in warc.resolve_revisits(warc.read_archives(spark, path)).collect()}
    assert len(found) == len(rows)
    for i, _, html in rows:
        data, own = (html or "").encode(), found["" if i is None else str(i)]
        assert (bytes(own.payload), own.payload_bytes) == (data, len(data))
        assert own.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {"5": "3", "9": "3", "": "3", "2": "1"}


def test_a_cut_archive_is_an_error():
    import io
    with pytest.raises(ValueError, match="cut off"):
        list(warc.records(io.BytesIO(b"WARC/1.0\r\nContent-Length: 9\r\n\r\nshort")))


def test_pipeline_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf001)
        assert kept.columns == docs.columns, name
    good = spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1").join(docs, "doc_id")
    texts = good.select("text").distinct().count()
    assert kept.join(good.select("doc_id"), "doc_id", "left_semi").count() > 0.8 * texts
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.select("doc_id").distinct().count() == kept.count()
