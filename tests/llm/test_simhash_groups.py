import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import simhash_groups
from tessera.llm.simhash_groups import as_hex, group_documents, keep_one_per_group
from tests.llm.rows import documents, prose


def expected_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_groups(fingerprints):
    """Smallest id reachable, by comparing all with all."""
    name = {i: i for i in fingerprints}
    changed = True
    while changed:
        changed = False
        for a, x in fingerprints.items():
            for b, y in fingerprints.items():
                if (x ^ y).bit_count() <= 4 and name[a] < name[b]:
                    name[b], changed = name[a], True
    return name


@pytest.fixture(scope="module")
def texts():
    base = prose(3, 400).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 400, 8)]
    return near + [prose(i, 30) for i in range(60)] + [None, "", " \n", "One two", "one TWO", "İ É b c d", " ".join(base), prose(5, 30)]


@pytest.mark.parametrize("block", [4096, 7])
def test_groups_match_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(simhash_groups, "LIST_BLOCK", block)
    got = group_documents(documents(spark, texts)).withColumn("fp", as_hex(F.col("value"))).collect()
    fingerprints = {i: expected_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fp for r in got} == {i: f"{f:016x}" for i, f in fingerprints.items()}
    assert {r.doc_id: r.component_id for r in got} == expected_groups(fingerprints)


def test_one_of_each_group_stays(spark, texts):
    rows = [(i, t, "a") for i, t in enumerate(texts)]
    docs = documents(spark, rows + [rows[60], rows[60], (60, prose(900, 30), "a"), (None, prose(901, 30), "a")], clashing=True)
    kept = keep_one_per_group(docs)
    groups = {r.component_id for r in group_documents(docs).collect()}
    assert kept.columns == docs.columns
    assert kept.count() == len(groups)
    assert keep_one_per_group(docs.limit(0)).isEmpty()


def test_lists_are_never_broadcast(spark):
    """Each fingerprint stands in 70 lists, so few fingerprints make a large table."""
    links = simhash_groups.fingerprint_links(spark.range(100).select(F.col("id").alias("value")))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
