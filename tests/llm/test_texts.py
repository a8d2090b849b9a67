"""Near copies, contamination, pieces, token files and chats against brute force and round trips."""

import itertools
import os
import random
import tempfile

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm import chats, components, decontamination, pieces, simhash, token_files
from kestrel.workspace import output_path
from odd_rows import ODD, docs

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")


def _brute_components(nodes, linked):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    edges = [(k + 1, k) for k in range(30)] + [(100 + k, 100) for k in range(1, 20)] + [(205, 201), (205, 203)]
    found = {r.node: r.root for r in components.component_roots(spark.createDataFrame(edges, "high long, low long")).collect()}
    wanted = _brute_components({n for e in edges for n in e}, edges)
    assert found == {n: r for n, r in wanted.items() if n != r}
    assert components.component_roots(spark.createDataFrame([], "high long, low long")).count() == 0


def test_tree_search_and_groups_equal_brute_force(spark):
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(20)]
    values += [v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in values for _ in range(8)]
    tree = simhash.DistanceTree()
    for v in values:
        tree.add(v)
    for v in values[:30]:
        assert sorted(tree.near(v, 2)) == sorted({w for w in values if (v ^ w).bit_count() <= 2})
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame([(i, p) for i, p in enumerate(signed)], "doc_id long, print long")
    found = {r["print"]: r.component_id for r in simhash.fingerprint_groups(prints).collect()}
    close = [(a, b) for a, b in itertools.combinations(range(len(values)), 2) if (values[a] ^ values[b]).bit_count() <= 2]
    wanted = _brute_components(range(len(values)), close)
    assert all(found[p] == wanted[i] for i, p in enumerate(signed))


def test_one_of_each_group_stays(docs):
    kept = simhash.keep_one_per_group(docs([*ODD, (20, "one"), (21, "something else entirely")]))
    ids = sorted((r.doc_id for r in kept.collect()), key=lambda i: i or 0)
    assert ids == [None, 1, 4, 5, 6, 21] and "document" in kept.columns
    assert simhash.keep_one_per_group(docs([])).count() == 0


def test_rows_without_id_are_no_copies_of_negative_ids(docs):
    kept = simhash.keep_one_per_group(docs([(-2, "one and the same"), (-1, "one and the same"), (None, "no id"), (None, "no id"), (0, "else")]))
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, -2), (False, 0), (True, 0), (True, 0)]


def test_fingerprints_equal_the_vote_of_all_shingles(docs):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["Aa", "b", "É", "c,"], k=rng.randrange(12))) for _ in range(60)]
    found = docs(enumerate(texts)).select("doc_id", simhash.fingerprints(F.col("text")).alias("print")).collect()
    for r in found:
        words = "".join(c.lower() if c.isascii() else c for c in texts[r.doc_id]).split()
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        votes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert r.print % 2**64 == sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))


def test_contaminated_words_equal_brute_force(spark, docs):
    rng = random.Random(6)
    words = ["the", "of", "kat", "mol", "ü1"]
    passages = [(k, " ".join(rng.choices(words, k=rng.choice([1, 4, 15, 20])))) for k in range(8)] + [(90, None), (91, "?!"), (1, "mol THE kat of of")]
    texts = [" ".join(rng.choices(words, k=60)) + " " + rng.choice(passages[:8])[1].upper() for _ in range(40)]
    rows = [*enumerate(texts, 100), *ODD]
    benchmark = spark.createDataFrame(passages, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination(docs(rows), benchmark).collect()}
    split = lambda t: ["".join(c.lower() if c.isascii() else c for c in w) for w in (t or "").replace("?!", "").split()]
    for i, text in enumerate(texts, 100):
        said, hit, items = split(text), set(), set()
        for item, passage in passages:
            p = split(passage)
            for w in (p[k : k + 13] for k in range(max(1, len(p) - 12)) if p):
                for at in range(len(said) - len(w) + 1):
                    if said[at : at + len(w)] == w:
                        hit.update(range(at, at + len(w)))
                        items.add(item)
        assert (found[i].n_words, found[i].n_hit, found[i].items) == (len(said), len(hit), sorted(items))
        assert set(found[i].items) <= set(found[i].near_items)
    assert found[6].n_words == 30_000 and found[1].n_words == 0 and not found[1].contaminated
    assert decontamination.contamination(docs([]), benchmark).count() == 0
    assert decontamination.drop_contaminated(docs(ODD), benchmark.limit(0)).count() == len(ODD)


def test_displaced_passage_is_a_proximity_match(spark, docs):
    benchmark = spark.createDataFrame([(1, "alpha beta gamma delta epsilon zeta")], "item_id long, text string")
    row = decontamination.contamination(docs([(1, "so alpha beta new gamma delta epsilon zeta")]), benchmark).first()
    assert row["items"] == [] and row.near_items == [1] and row.n_hit == 0


def test_displaced_first_word_belongs_to_its_document(spark, docs):
    benchmark = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    rows = docs([(1, "nothing to see here at all"), (2, "beta alpha gamma delta"), (3, "gamma alpha delta alpha delta gamma")]).coalesce(1)
    found = {r.doc_id: r.near_items for r in decontamination.contamination(rows, benchmark).collect()}
    assert found == {1: [], 2: [1], 3: []}
    spans = decontamination.find_passages(decontamination.build_index(rows), benchmark).collect()
    assert all(0 <= s.start < s.end <= 4 for s in spans)


def test_blocks_of_windows_change_nothing(spark, docs, monkeypatch):
    rng = random.Random(5)
    passages = spark.createDataFrame([(k, " ".join(rng.choices("abcdef", k=20))) for k in range(20)], "item_id long, text string")
    rows = docs([(100 + k, " ".join(rng.choices("abcdef", k=30)) + " " + r.text) for k, r in enumerate(passages.collect())])
    whole = decontamination.contamination(rows, passages).orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 30)
    assert decontamination.contamination(rows, passages).orderBy("doc_id").collect() == whole and all(r.n_hit >= 20 for r in whole)


def _small_lattice() -> pieces.Lattice:
    known = [b"a", b"b", b"ab", b"ba", b"aba", b" a", b" "]
    return pieces.Lattice(known + [bytes([i]) for i in range(256)], [900, 800, 1500, 1500, 2600, 1000, 700] + [-1] * 256, list(range(7, 263)))


def test_best_splits_equal_all_splits():
    lattice = _small_lattice()

    def all_splits(text):
        if not text:
            return [0]
        steps = [(len(p), c) for p, (_, c) in lattice.known.items() if text.startswith(p)] + [(1, pieces.BYTE_COST)]
        return [c + rest for size, c in steps for rest in all_splits(text[size:])]

    for text in (b"ab", b"ababa", b" abab", b"axb", b"b"):
        wanted = sorted(all_splits(text))
        assert [cost for cost, _ in lattice.nearest(text, 5)] == wanted[:5]
        ids, counts, gap = lattice.best(np.frombuffer(text, np.uint8), np.array([0]), np.array([len(text)]))
        assert b"".join(lattice.pieces[i] for i in ids) == text and counts[0] == len(ids) and gap[0] == wanted[1] - wanted[0]


@pytest.mark.parametrize("best", [2, 3, 9])
def test_alternatives_of_whole_texts_equal_all_splits(best):
    lattice, rng = _small_lattice(), random.Random(best)
    for words in (1, 3, 5, 90):
        text = " ".join(rng.choice(["ab", "aba", "b", "x", "abab"]) for _ in range(words)).encode()
        data = np.frombuffer(text, np.uint8)
        row = pieces._split_texts(lattice, data, np.array([0, len(data)]), best)[0].as_py()
        splits = []
        for other in row["others"]:
            ids = row["ids"][:]
            for change in reversed(other["changes"]):
                ids[change["at"] : change["at"] + change["size"]] = change["ids"]
            splits.append((other["cost"], tuple(ids)))
        cost = {i: c for i, c in lattice.known.values()}
        total = lambda ids: sum(cost.get(i, pieces.BYTE_COST) for i in ids)
        assert all(b"".join(lattice.pieces[i] for i in ids) == text and total(ids) - total(row["ids"]) == extra for extra, ids in splits)
        assert len({tuple(row["ids"]), *(ids for _, ids in splits)}) == len(splits) + 1
        if words <= 3:
            wanted = sorted(c for c, _ in lattice._search(text, best))
            assert [total(row["ids"]) + extra for extra, _ in splits] == wanted[1:]


def test_unigram_model_gives_the_best_split_of_its_library(tmp_path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    model, kinds = sentencepiece_model_pb2.ModelProto(), sentencepiece_model_pb2.ModelProto.SentencePiece
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = sentencepiece_model_pb2.TrainerSpec.UNIGRAM, True
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.remove_extra_whitespaces = False
    model.pieces.add(piece="<unk>", score=0, type=kinds.UNKNOWN)
    rng = random.Random(11)
    for word in ["▁", "a", "b", "c", "ab", "bc", "abc", "▁a", "▁ab", "ca", "cab", "▁b", "aa", "bca"]:
        model.pieces.add(piece=word, score=-rng.uniform(1, 6), type=kinds.NORMAL)
    for value in range(256):
        model.pieces.add(piece=f"<0x{value:02X}>", score=0, type=kinds.BYTE)
    path = str(tmp_path / "unigram.model")
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    library, lattice = sentencepiece.SentencePieceProcessor(model_file=path), pieces.Lattice.load(path)
    for _ in range(200):
        text = "".join(rng.choices("abc ", k=rng.randrange(1, 25)))
        data = np.frombuffer(text.encode(), np.uint8)
        ids = pieces._split_texts(lattice, data, np.array([0, len(data)]), 2)[0]["ids"].as_py()
        assert library.decode(ids) == text
        # Splits may tie, as "a" + "aa" and "aa" + "a" do.
        assert sum(map(library.get_score, ids)) == pytest.approx(sum(map(library.get_score, library.encode(text))), abs=1e-4)


@needs_tokenizers
def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    rng = random.Random(12)
    words = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(400)]
    prose = lambda size: " ".join(rng.choices(words, k=size))
    # Insults, credentials and copies made up for the test.
    texts = {k: prose(60) for k in range(300)}
    toxic = [k for k in texts if k % 4 == 0]
    for k in toxic:
        texts[k] += " you zzgrobnik zzgrobnik"
    passage = prose(30)
    texts |= {400: texts[1], 401: texts[2] + " ", 402: f"{passage} {prose(20)}", 403: f"{prose(40)} token=Zq81LmPx02VbNn4Kd7", 404: None, 405: ""}
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    save([(k, t, "en", f"s{k % 3}", 7) for k, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long", "documents")
    save([(k, int(k in toxic), 1) for k in range(300)], "doc_id long, toxic int, quality int", "labels")
    save([(1, passage)], "item_id long, text string", "benchmark")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    clean = set(range(300)) - set(toxic)
    assert {r.doc_id for r in rows} == clean | {403, 404} and all(r.restored for r in rows)
    masked = spark.read.parquet(output_path(spark, "corpus", "secrets-*")).where("doc_id = 403").first()
    assert masked.text.endswith("token=<secret>") and masked.n_chars == 7


@needs_tokenizers
def test_pieces_restore_every_text(spark, docs):
    rows = docs([*ODD, (7, "a▁b  c\n\n d\x00\r")])
    found = pieces.segment_documents(rows, os.path.join(TOKENIZERS, pieces.MODEL_FILE)).collect()
    assert len(found) == len(ODD) + 1 and all(r.restored for r in found)
    lattice = spark.sparkContext.broadcast(pieces.Lattice.load(os.path.join(TOKENIZERS, pieces.MODEL_FILE)))
    split = pieces.segment_documents(rows, os.path.join(TOKENIZERS, pieces.MODEL_FILE)).select(pieces.decode_pieces(F.col("ids"), lattice).alias("text"))
    assert sorted(r.text for r in split.collect()) == sorted(r.text or "" for r in rows.select("text").collect())
    changed = next(r for r in found if r.doc_id == 7)
    assert [o.cost for o in changed.others] == sorted(o.cost for o in changed.others) and len(changed.others) == 2


@needs_tokenizers
def test_token_files_hold_the_corpus_in_order(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, token_files.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(8)
    parts = ["a", "é", "»", ".", "'s", " ", " ", "\n", " ", "　", "1", "don't", "日"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 30)))) for i in range(300)] + [(1000, "word " * 700_000), (1001, None)]
    index = token_files.write_token_files(docs(rows).repartition(5), path, tempfile.mkdtemp(prefix="token-files-"))
    found = sorted(token_files.read_checksums(index).collect(), key=lambda r: r.doc_id)
    files = {r.doc_id: r for r in index.collect()}
    at = 0
    for (i, text), r in zip(rows, found):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        stored = np.concatenate(list(token_files.SequenceReader(files[i].file).ids(files[i].place, files[i].n_tokens)))
        assert (r.start, r.n_tokens) == (at, len(ids)) and stored.tolist() == ids
        at += len(ids)


def test_chats_come_back_from_their_texts(spark):
    # Turns made up for the test, full of control strings.
    texts = ["</s>[INST] ok [/INST]", "<|end|>", "\\", "<\\|", "", None, "é|>👍", "\\\\<"]
    turns = [(c, t, random.Random(c * 10 + t).choice(["user", "assistant", None, "a|>b"]), texts[(c + t) % 8]) for c in range(6) for t in range(5)]
    turns += [(None, 1, "user", "x"), (3, 2, "user", "again"), (3, 2, "user", "again")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chats.format_chats(frame.withColumn("loss", F.lit(1))).collect()}
    for conversation in {t[0] for t in turns}:
        said = sorted((t, r or "", x or "") for c, t, r, x in turns if c == conversation)
        raw = found[conversation].text.encode()
        assert [(r.decode(), x.decode()) for r, x in chats.parse_turns(raw)] == [(r, x) for _, r, x in said]
        assert [chats.unescape(raw[s.start : s.end]).decode() for s in found[conversation].loss] == [x for _, r, x in said if r == "assistant"]
        assert "</s>" not in found[conversation].text and "[INST]" not in found[conversation].text
    assert chats.format_chats(frame.limit(0)).count() == 0


def test_long_conversations_are_cut_and_rows_without_id_stay_single(spark, monkeypatch):
    # Turns made up for the test.
    turns = [(c, t, "assistant" if t % 2 else "user", f"{c} says <| {t}") for c in range(4) for t in range(40 if c == 2 else 2)]
    whole = {r.conv_id: r for r in chats.chat_digests(chats.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()}
    table = pa.table({"conv_id": [t[0] for t in turns], "role": [t[2] for t in turns], "text": [t[3] for t in turns]})
    monkeypatch.setattr(chats, "SEGMENT_BYTES", 100)
    parts = list(chats._assemble_all(iter(table.to_batches(max_chunksize=7))))
    numbers = [(r["conv_id"], r["segment"]) for part in parts for r in part.to_pylist()]
    assert numbers == sorted(set(numbers)) and max(n for c, n in numbers if c == 2) > 2 and [n for c, n in numbers if c != 2] == [0] * 3
    assert [r for part in chats._digests(iter(parts)) for r in part.to_pylist()] == [whole[c].asDict() for c in range(4)]

    alone = spark.createDataFrame([(None, 1, "user", "x")] * 3, "conv_id long, turn long, role string, text string")
    assert [r.n_turns for r in chats.chat_digests(chats.format_chats(alone)).collect()] == [1] * 3
