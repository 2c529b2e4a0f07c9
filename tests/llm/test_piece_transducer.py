import os
from itertools import product

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tessera.llm.piece_transducer import MARK, MODEL_FILE, Transducer, Vocabulary, decode, encode_documents
from tests.llm.rows import documents, prose

ODD = ["", " ", "a", " a  b ", "Hello  world", "\n\n\t x\ny", " " * 50, "ﬁ ① é é", "日本語 𠮷", "<s> </s><0x41><unk>", "=" * 40 + "/" * 33,
       "a" * 300, "12345 3.14", "🙂🙂 ok", "Ünïcödé straße ñandú ÇA", " nbsp​", prose(1, 3000)]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


def test_ids_equal_the_merging_encoder(spark, vocabulary):
    reference = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    texts = ODD + [prose(i, 50) for i in range(60)] + [None]
    encoded = encode_documents(documents(spark, texts, clashing=True), vocabulary)
    got = encoded.select("doc_id", "piece_ids", decode(F.col("piece_ids"), vocabulary).alias("back")).orderBy("doc_id").collect()
    assert got[-1].piece_ids is None and got[-1].back is None
    for text, row in zip(texts[:-1], got):
        assert row.piece_ids == reference.encode(text), text
        assert row.back == text
    assert encode_documents(documents(spark, []), vocabulary).isEmpty()


def test_unigram_path_is_the_cheapest():
    """All ways to cut short words, with made-up piece scores."""
    scores = {"a": -2.0, "b": -2.5, "ab": -3.1, "ba": -1.7, "aba": -4.0, "bb": -6.0, MARK: -1.0, MARK + "a": -2.2}
    vocabulary = Vocabulary({p: (i, s) for i, (p, s) in enumerate(scores.items())}, [], 99, merges=False)
    machine = Transducer(vocabulary)

    def cuts(word):
        return [[]] if not word else [[word[:n], *rest] for n in range(1, len(word) + 1) if word[:n] in scores for rest in cuts(word[n:])]

    for n in range(1, 8):
        for letters in product("ab", repeat=n):
            word = MARK + "".join(letters)
            best = max(sum(scores[p] for p in cut) for cut in cuts(word))
            assert sum(scores[p] for p in machine.shortest_path(word)) == pytest.approx(best)
    assert np.frombuffer(machine.encode(["aé"])[0], np.int32).tolist() == [vocabulary.pieces[MARK + "a"][0], 99]
