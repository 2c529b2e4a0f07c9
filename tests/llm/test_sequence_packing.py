import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.sequence_packing import (CAPACITY, VOCABULARY_FILE, TokenEncoder, cut_documents, pack_documents_job, packed_sequences,
                                          place_pieces, plan_sequences, read_definition)
from tests.llm.rows import documents, prose


@pytest.mark.parametrize("seed", range(12))
def test_plans_use_every_piece_and_few_sequences(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 64, 500, CAPACITY])
    lengths = [max(1, min(capacity, int(rng.lognormvariate(rng.choice([1, 4, 6]), 1.2)))) for _ in range(rng.randint(1, 5000))]
    counts = {n: lengths.count(n) for n in set(lengths)}
    used, sequences = dict.fromkeys(counts, 0), 0
    for sizes, times in plan_sequences(counts, capacity):
        assert sum(size * n for size, n in sizes.items()) <= capacity and times > 0
        sequences += times
        for size, n in sizes.items():
            used[size] += n * times
    assert used == counts
    fewest = max(-(-sum(lengths) // capacity), sum(n > capacity / 2 for n in lengths))
    assert sequences <= 1.01 * fewest + 2


def test_complements_are_found_where_best_fit_alone_fails():
    # Longest first would join 5 and 4 and leave a gap of 1 twice.
    assert sum(times for _, times in plan_sequences({5: 2, 4: 1, 3: 2, 2: 2}, 10)) == 3
    assert sum(times for _, times in plan_sequences({6: 1000, 5: 1, 4: 1000, 3: 1, 2: 1}, 10)) == 1001


def test_one_short_length_may_be_very_frequent():
    plan = plan_sequences({1: 10**12, 2048: 3})
    assert len(plan) < 5 and sum(times for _, times in plan) == 3 + -(-10**12 // 2048)


def test_fast_ids_equal_the_vocabulary():
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    encoder = TokenEncoder(read_definition())
    for text in [prose(1, 300), "", " a  b\n\n c'll 12", "été 中文 \x00　x", "a<|endoftext|>b", "x" + " " * 1_200_000 + "y"]:
        assert encoder.ids(text).tolist() == exact.encode(text, add_special_tokens=False).ids


def test_sequences_give_the_documents_back(spark):
    texts = ["", None, "a", "a", "a", prose(3, 9000)] + [prose(i, 5 + 37 * i % 900) for i in range(60)]
    docs = documents(spark, texts, clashing=True)
    placed = place_pieces(cut_documents(docs)).cache()
    sequences = {r.sequence_id: np.frombuffer(r.tokens, "<u4") for r in packed_sequences(placed).collect()}
    encoder, got = TokenEncoder(read_definition()), {}
    for r in placed.orderBy("doc_id", "piece").collect():
        assert r.start == len(got.get(r.doc_id, [])) and (r.piece == 0 or r.length == CAPACITY)
        got.setdefault(r.doc_id, []).extend(sequences[r.sequence_id][r.offset:r.offset + r.length].tolist())
    assert got == {i: [*encoder.ids(t or "").tolist(), 0] for i, t in enumerate(texts)}
    total = sum(map(len, got.values()))
    assert sum(map(len, sequences.values())) == total and len(sequences) <= total // CAPACITY + 2
    assert place_pieces(cut_documents(documents(spark, []))).isEmpty()


def test_job_reads_odd_tables(spark, odd):
    placed = pack_documents_job(spark, odd)
    assert placed.count() >= spark.read.parquet(f"{odd}/documents.parquet").count()
