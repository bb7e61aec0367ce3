"""Words of any length are coded as the reference encoder does, in time that grows with them."""

from __future__ import annotations

import random
import time

from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2 as pb

from tickframe.llm import pieces


def _model() -> bytes:
    rng = random.Random(4)
    proto = pb.ModelProto()
    proto.trainer_spec.model_type = pb.TrainerSpec.BPE
    proto.normalizer_spec.remove_extra_whitespaces = False
    known = ["▁", *"abcd"]
    while len(known) < 200:
        piece = rng.choice(known) + rng.choice(known)
        if piece not in known and "▁" not in piece[1:]:
            known.append(piece)
    merged = known[5:]
    for piece, kind in [("<unk>", 2), ("<s>", 3), ("</s>", 3)]:
        proto.pieces.add(piece=piece, score=0, type=kind)
    for rank, piece in enumerate(merged + known[:5]):
        # Some scores are equal, so that ties count as well.
        proto.pieces.add(piece=piece, score=-(rank // 2), type=1)
    return proto.SerializeToString()


def test_long_words_equal_the_reference_encoder():
    data = _model()
    encoder, reference = pieces.Encoder(pieces.PieceModel(data)), SentencePieceProcessor(model_proto=data)
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdx", weights=[5, 4, 3, 2, 1], k=n)) for n in (999, 1000, 1001, 5000, 20_000)]
    texts += ["a" * 3001, "ab " * 900 + "abcd" * 1200 + " dc"]
    assert [x.tolist() for x in encoder.encode(texts)] == reference.encode(texts)


def test_a_word_of_a_million_characters_takes_seconds():
    data = _model()
    encoder, reference = pieces.Encoder(pieces.PieceModel(data)), SentencePieceProcessor(model_proto=data)
    word = "".join(random.Random(6).choices("abcd", k=1_000_000))
    begun = time.monotonic()
    found = encoder.encode([word])[0].tolist()
    assert time.monotonic() - begun < 60
    assert found == reference.encode(word)
