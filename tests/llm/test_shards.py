"""Shards: balanced bytes, equal texts together, and few moves when the map is edited."""

import os
import random
import tempfile
import zlib
from collections import defaultdict

from kestrel.llm import shards
from odd_rows import ODD, docs


def _placed(documents, shard_map):
    return [(r.document.doc_id, r.document.text, r.shard) for r in shards.assign_shards(documents, shard_map).collect()]


def _loads(placed, count):
    loads = [0] * count
    for _, text, shard in placed:
        loads[shard] += len((text or "").encode()) + 1
    return loads


def _documents(rng, first, count):
    return [(first + k, "".join(rng.choice("abc é") for _ in range(rng.randrange(1, 200)))) for k in range(count)]


def test_rebalancing_edits_the_map(docs):
    rng, path = random.Random(7), tempfile.mkdtemp() + "/map"
    rows = _documents(rng, 100, 3000)
    before = _placed(docs(rows), shards.edit_map(docs(rows), path, 8))
    loads = _loads(before, 8)
    assert max(loads) - min(loads) <= 0.01 * sum(loads) / 8

    after = _placed(docs(rows), shards.edit_map(docs(rows), path, 9))
    loads = _loads(after, 9)
    assert max(loads) - min(loads) <= 0.01 * sum(loads) / 9
    old, new = dict((i, s) for i, _, s in before), dict((i, s) for i, _, s in after)
    moved = [i for i in old if old[i] != new[i]]
    assert len(moved) < len(rows) / 8 and {new[i] for i in moved} == {8}

    grown = rows + _documents(rng, 10_000, 200)
    last = _placed(docs(grown), shards.edit_map(docs(grown), path, 9))
    assert sum(new.get(i, s) != s for i, _, s in last) < len(rows) / 20
    shrunk = _placed(docs(grown), shards.edit_map(docs(grown), path, 3))
    assert {s for _, _, s in shrunk} == {0, 1, 2}
    spark = docs(rows).sparkSession
    assert sorted(_placed(docs(rows), shards.read_map(spark, path, 1))) == sorted(before)
    assert shards.read_map(spark, path).first().version == 4


def test_equal_texts_stay_together_unless_too_heavy(docs):
    rng, path = random.Random(8), tempfile.mkdtemp() + "/map"
    rows = _documents(rng, 0, 500) * 2 + [(5000 + k, "the same text in a third of all rows " * 4) for k in range(1000)]
    placed = _placed(docs(rows), shards.edit_map(docs(rows), path, 8))
    homes = defaultdict(set)
    for _, text, shard in placed:
        homes[text].add(shard)
    assert len(homes[rows[-1][1]]) > 1 and sum(len(h) > 1 for h in homes.values()) == 1
    loads = _loads(placed, 8)
    assert max(loads) - min(loads) < 0.05 * sum(loads) / 8


def test_odd_rows_are_written_and_read_back(spark, docs):
    folder = tempfile.mkdtemp()
    table = docs(ODD)
    stored = shards.write_shards(table, shards.edit_map(table, folder + "/map", 4), folder + "/shards", 1000)
    assert sorted(map(repr, (r.document for r in stored.collect()))) == sorted(map(repr, table.collect()))
    none = docs([])
    assert shards.write_shards(none, shards.edit_map(none, folder + "/none", 4), folder + "/empty").count() == 0


def test_every_document_has_one_place(spark, docs):
    base = tempfile.mkdtemp()
    docs(ODD).write.parquet(os.path.join(base, "documents.parquet"))
    rows = shards.shard_documents(spark, base, 3).collect()
    wanted = [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in ODD]
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in rows), key=repr) == sorted(wanted, key=repr)
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
