"""SentencePiece ids against the library's own for whole texts. All texts are made up."""
import collections
import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from lakeload.llm import word_pieces
from lakeload.llm.tables import ship_library

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BITS = [" ", "  ", "   ", "▁", "▁ ", "a", "the", "House", "\n", "\t", "é", "漢字", "\0", "😀", "</s>", "<0x41>", "ﬁ", "　", "x" * 50]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    mixed = ["".join(rng.choice(BITS) for _ in range(rng.randint(0, 25))) for _ in range(600)]
    return [None, "", " ", "  ", "a", "a ", *mixed, mixed[5], " ".join(mixed) * 20, "y" * 30_000]


def test_ids_and_decoded_texts_are_the_library_s(spark, texts):
    ship_library(spark)
    rows = [(i if i != 8 else None, t, "clash", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, ids string, n_tokens int").repartition(3)
    model = SentencePieceProcessor(model_file=MODEL)
    want = collections.Counter()
    for number, text, *_ in rows + rows[:1]:
        ids = model.encode(text or "", add_eos=True)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), model.decode(ids))]
        want[(number, len(ids), *digests)] += 1
    assert collections.Counter(map(tuple, word_pieces.token_digests(docs, MODEL).collect())) == want
    assert word_pieces.token_digests(docs.limit(0), MODEL).count() == 0


def test_a_full_table_starts_anew(monkeypatch, texts):
    import pyarrow as pa

    monkeypatch.setattr(word_pieces, "REMEMBERED", 3)
    monkeypatch.setattr(word_pieces, "CHUNK", 50)
    model = SentencePieceProcessor(model_file=MODEL)
    table, some = word_pieces.WordTable(model), [t or "" for t in texts[:300]]
    found = []
    for part in word_pieces._slices(pa.array(some)):
        count, ids = word_pieces._from_table(part, table)
        ids = iter(ids.tolist())
        found += [[next(ids) for _ in range(n)] for n in count.tolist()]
    assert found == model.encode(some)
