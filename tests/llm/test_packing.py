import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tally.llm.packing import Encoder, pack_documents, plan_sequences


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_round_trip(spark):
    random.seed(2)
    texts = [None, "", "<|endoftext|> is text", "é😀\n\n  x", "word " * 3000]
    texts += [" ".join(random.choices(["one", "Two,", "three3"], k=random.randrange(1, 900))) for _ in range(200)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id bigint, text string, piece int")
    rows = pack_documents(docs.repartition(5), _vocabulary("byte_bpe_50k.json")).collect()
    tokenizer = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json"))
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], dtype="<u4")
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)])]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 1024
    for k, found in pieces.items():
        assert sum(length for *_, length in found) == len(ids[k]) and [p for p, *_ in sorted(found)] == list(range(len(found)))
        assert len(found) == -(-len(ids[k]) // 1024)
    assert len(pieces) == len(texts) and len(sequences) <= 1.03 * sum(map(len, ids)) / 1024 + 1
    assert pack_documents(docs.limit(0), _vocabulary("byte_bpe_50k.json")).count() == 0


def test_very_long_white_space(spark):
    texts = ["a" + " " * 2_000_000 + "b", "\n\t " * 20_000, "a\u00a0" * 3 + "\u2003" * 30_000 + "é"]
    docs = spark.createDataFrame([(None, t) for t in [*texts, texts[1]]], "doc_id bigint, text string")
    tokenizer = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json"))
    expected = sum(len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for t in [*texts, texts[1]])
    rows = pack_documents(docs, _vocabulary("byte_bpe_50k.json")).collect()
    assert sum(r.length for r in rows) == expected
    encoder = Encoder(open(_vocabulary("byte_bpe_50k.json"), encoding="utf-8").read())
    for text in (*texts, "x" + " " * 9_999 + "y  <|endoftext|> ñ"):
        assert encoder.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_plan_places_every_piece_once():
    counts = np.zeros(1025, np.int64)
    for length, number in ((1024, 7), (700, 50_000), (324, 20_000), (300, 3), (1, 90_000), (512, 3)):
        counts[length] = number
    plan = plan_sequences(counts)
    assert set(plan[:, 0]) == set(np.flatnonzero(counts))
    assert plan[:, 2].max() < 50_100
