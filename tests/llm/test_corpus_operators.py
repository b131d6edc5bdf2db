"""Corpus operators on small made-up rows, against brute force, round trips and held-out labels."""

from __future__ import annotations

import base64
import io
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm import exact, fingerprints, jaccard, links, packing, paragraphs, quality, sharding, tokens, toxicity, warc

SCHEMA = "doc_id bigint, text string, _low string"  # one clashing extra column


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 120)
    rows = [(1, " ".join(base)), (2, " ".join(base)), (2, " ".join(base)), (3, " ".join([*base[:-1], "Changed"])),
            (4, "  ".join(base)), (5, None), (6, ""), (None, "few words"), (7, "\n".join([" ".join(words(2, 30)), "own line"])),
            (8, "\n".join(["another start", " ".join(words(2, 30))])), (9, " ".join(words(3, 5000))), (10, "x" * 9000)]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)


def test_encoding_equals_the_library_on_odd_and_long_texts():
    path = tokens.default_tokenizer()
    library, encoder = Tokenizer.from_file(path), tokens.text_encoder(path)
    rng = random.Random(4)
    texts = [None, "", "a<|endoftext|>b don't 'S", "ΑΣ ½ x² 中文 İ", "abc" * 4000, "!?'" * 2000, "a\x00b\x85c\xa0d",
             *("".join(rng.choice("ab'st re!1²\n\té<|>Σ中́ivmld") for _ in range(rng.randint(0, 60))) for _ in range(200))]
    for array in (pa.array(texts), pa.array(["skipped", *texts]).slice(1)):
        ids, bounds = encoder.encode(array)
        decoded = encoder.decoded(ids, bounds).to_pylist()
        for text, a, b, back in zip(texts, bounds, bounds[1:], decoded):
            expected = library.encode(text or "", add_special_tokens=False).ids
            assert ids[a:b].tolist() == expected
            assert back == library.decode(expected, skip_special_tokens=False)


def test_encoder_works_on_small_pieces_and_keeps_nothing_after_a_task(monkeypatch):
    encoder = tokens.TextEncoder(tokens.default_tokenizer())
    texts = [" ".join(words(seed, 200)) for seed in range(9)]
    whole = encoder.encode(pa.array(texts))
    sizes, inner = [], encoder._encode_piece
    monkeypatch.setattr(tokens, "PIECE", 3000)
    monkeypatch.setattr(encoder, "_encode_piece", lambda piece: sizes.append(sum(map(len, piece.to_pylist()))) or inner(piece))
    for batch in encoder.one_task(iter([pa.record_batch([pa.array(texts)], ["text"])])):
        for once, again in zip(whole, encoder.encode(batch.column("text"))):
            assert once.tolist() == again.tolist()
        assert len(encoder.known) > 1000
    assert len(sizes) > 1 and max(sizes) <= 3000
    assert len(encoder.known) == 1


def test_packing_keeps_every_token_in_full_sequences(docs):
    pieces = packing.pack_documents(docs, capacity=256).toPandas()
    encoder = tokens.text_encoder(tokens.default_tokenizer())
    ids, _ = encoder.encode(pa.array([r.text for r in docs.where("doc_id = 9").collect()]))
    own = pieces[pieces.doc_id == 9].sort_values("start")
    assert b"".join(own.token_bytes) == ids.astype("<u4").tobytes() + (1).to_bytes(4, "little")
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 256
    assert len(pieces.sequence_id.unique()) * 256 < 1.2 * pieces.length.sum() + 4 * 256


def test_one_more_shard_takes_rows_only_into_itself(docs):
    rows = sharding.shard_documents(docs, shards=5).collect()
    assert len(rows) == docs.count()
    assert all(r.grown_shard in (r.shard, 5) for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_exact_copies_keep_the_longest_original(docs):
    rows = {(r.doc_id, r.kept): r for r in exact.exact_duplicates(docs).collect()}
    assert rows[4, True].group_size == 4 and rows[1, False].keep_id == rows[2, False].keep_id == 4
    assert rows[5, True].group_size == 2 and rows[6, False].keep_id == 5
    assert rows[None, True].group_size == 1


def test_patricia_trie_counts_every_string():
    rng, trie, expected = random.Random(2), exact.PatriciaTrie(), {}
    for i in range(2000):
        key = bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 8)))
        owner, n = expected.get(key, (i, 0))
        expected[key] = (min(owner, i), n + 1)
        assert trie.insert(key, i) == list(expected[key])


def test_similarity_join_equals_brute_force(spark):
    rng, rows = random.Random(6), []
    for group in range(12):
        base = words(group, 60)
        for _ in range(5):
            text = [w if rng.random() > 0.02 else "edit" for w in base]
            rows.append((len(rows), " ".join(text), None))
    rows += [(100, None, None), (101, "", None), (102, "two words", None), (103, "Two WORDS", None)]
    found = {r.doc_id: r for r in jaccard.jaccard_components(spark.createDataFrame(rows, SCHEMA), 4, 85).collect()}
    sets = {}
    for i, text, _ in rows:
        w = re.findall(r"\S+", (text or "").lower())
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    component = {i: i for i in sets}
    for _ in range(len(sets)):
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    assert {i: r.component_id for i, r in found.items()} == component
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_repeated_passage_is_cut_from_the_later_document(docs):
    some = docs.where("doc_id IN (5, 6, 7, 8)")
    removed = paragraphs.repeated_paragraphs(some)
    assert [(r.doc_id, r.paragraph, r.keep_doc_id) for r in removed.collect()] == [(8, 1, 7)]
    texts = {r.doc_id: r.text for r in paragraphs.without_paragraphs(some, removed).collect()}
    assert texts[8] == "another start" and texts[7].endswith("own line") and texts[5] is None and texts[6] == ""


def test_passage_inside_other_text_is_cut_however_it_is_wrapped(spark):
    shared, lone = words(21, 50), [words(30 + i, 150) for i in range(4)]
    wrapped = "\n".join(" ".join(shared[i:i + 9]) for i in range(0, 50, 9))
    rows = [(1, " ".join(["é", *lone[0], *shared, *lone[1]])), (2, " ".join(["ü", *lone[2], *shared, *lone[3]])), (3, wrapped),
            (4, " ".join(["same"] * 60))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    removed = paragraphs.repeated_passages(docs, lossless=False)
    assert {(r.doc_id, r.keep_doc_id) for r in removed.collect()} == {(2, 1), (3, 1), (4, 4)}
    texts = {r.doc_id: r.text.split() for r in paragraphs.without_paragraphs(docs, removed).collect()}
    assert texts[1] == rows[0][1].split() and 20 <= len(texts[4]) < 60
    for doc_id, before, after in ((2, ["ü", *lone[2]], lone[3]), (3, [], [])):
        left = texts[doc_id][len(before):len(texts[doc_id]) - len(after)]
        assert texts[doc_id] == [*before, *left, *after] and len(left) <= 2 * (paragraphs.NEAR_RUNS - 1)


def test_archives_give_back_every_payload(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.example/ b", "same"), (2, None, "same"), (3, "http://c.example", None),
                                   (4, "http://d.example", "é" * 300_000)], "page_id bigint, url string, html string")
    path = f"{tmp_path}/archives"
    warc.write_archives(warc.with_references(pages), path)
    rows = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert (rows[1].record_type, rows[1].refers_to, rows[1].payload_bytes) == ("revisit", 2, 4)
    assert rows[4].payload.decode() == "é" * 300_000 and rows[3].payload_bytes == 0
    with open(rows[2].archive.removeprefix("file:"), "rb") as file:
        assert warc.read_record(io.BytesIO(file.read()), rows[2].frame, rows[2].frame_offset).endswith(b"same")


def test_fingerprints_survive_an_insertion():
    text = " ".join(words(8, 2000))
    marks = fingerprints.fingerprints(pa.array([text, "new start " + text, text, None, ""])).to_pylist()
    assert marks[0] == marks[2] != marks[1] and marks[3] == marks[4] == ""


def test_short_texts_share_chunks_with_copies_that_keep_half():
    texts = [" ".join(words(i, 80))[:8 + i] for i in range(290)]
    edited = [t[:len(t) - len(t) // 2] + o[:len(t) // 2] for t, o in zip(texts, texts[1:] + texts[:1])]
    chunks = [[{mark[i:i + 8] for i in range(0, len(mark), 8)} for mark in map(base64.b64decode, marks.to_pylist())]
              for marks in map(fingerprints.fingerprints, (pa.array(texts), pa.array(edited)))]
    assert all(a & b for a, b in zip(*chunks))
    assert fingerprints.fingerprints(pa.array(texts[7:8])) == fingerprints.fingerprints(pa.array(texts))[7:8]


def test_quotations_are_found_wherever_they_stand(spark):
    long = [words(1000 + i, 1500) for i in range(40)]
    places = [0, 1, 700, 1439, 1440]
    rows = [(" ".join(text[at:at + 60]), " ".join(text), " ".join([*text[:5], *other]))
            for text, other in zip(long, long[1:] + long[:1]) for at in places]
    table = spark.createDataFrame(rows, "quote string, source string, other string")
    marked = fingerprints.with_fingerprints(table, {"quote": "q", "source": "s", "other": "o"}, [])
    likeness = marked.select(*(fingerprints.containment(F.col(a), F.col(b)) for a, b in ("qs", "so"))).toPandas().to_numpy()
    assert likeness[:, 0].mean() > 0.8 and (likeness[:, 0] >= 0.7).mean() > 0.95
    assert likeness[:, 1].max() < 0.05  # equal first words only


def test_fingerprints_do_not_depend_on_neighbouring_texts():
    texts = [None, "", "é", *(" ".join(words(i, 60))[:i * 3] for i in range(1, 120)), "a" * 5000]
    together = fingerprints.fingerprints(pa.array(texts)).to_pylist()
    assert together == [fingerprints.fingerprints(pa.array([t], pa.string()))[0].as_py() for t in texts]
    assert fingerprints.fingerprints(pa.array(["x", *texts]).slice(1)).to_pylist() == together


def test_classifier_finds_a_single_toxic_word_in_held_out_texts():
    # made-up words stand for toxic language
    texts = [" ".join([*words(i, 80), *(["vilething", "nastyword"] if i % 4 == 0 else [])]) for i in range(400)]
    labels = pa.array([int(i % 4 == 0) for i in range(400)]).to_numpy()
    model = toxicity.train(pa.array(texts[:300]), labels[:300])
    scores = model.scores(pa.array([*texts[300:], None, ""]))
    assert ((scores[:100] >= 0.7) == (labels[300:] == 1)).mean() > 0.95 and (scores[100:] < 0.7).all()


def test_resampling_rejects_debris_and_keeps_prose(spark):
    rows = [(i, " ".join(words(i, 60)) if i % 5 else "### ".join(words(i, 60)), None) for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id for r in quality.resample(docs, docs.where("doc_id % 5 = 1")).collect()}
    assert kept == {i for i in range(200) if i % 5}
    assert quality.resample(docs, docs.where("doc_id % 5 = 1"), k=10).count() == 10


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (packing.pack_documents(empty), sharding.shard_documents(empty, 4), exact.exact_duplicates(empty),
                   jaccard.jaccard_components(empty), paragraphs.repeated_paragraphs(empty),
                   quality.resample(empty, empty), tokens.token_digests(empty),
                   fingerprints.with_fingerprints(empty, {"text": "mark"}, ["doc_id"])):
        assert result.count() == 0


def test_large_groups_of_variants_equal_brute_force(spark, monkeypatch):
    """Variants of one passage, many of them similar to some others only, over several blocks."""
    monkeypatch.setattr(links, "BLOCK_ITEMS", 16)
    rng, base, texts = random.Random(6), words(11, 60), []
    for _ in range(90):
        changed = rng.choice(texts).split() if texts and rng.random() < 0.7 else list(base)
        for _ in range(rng.randint(1, 2)):
            changed[rng.randrange(60)] = "".join(rng.choices("xyz", k=6))
        texts.append(" ".join(changed))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(56)} for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert 1 < len(set(group)) < len(texts)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    removed = {r.doc_id: r.keep_doc_id for r in paragraphs.repeated_paragraphs(table, lossless=False).collect()}
    assert removed == {i: g for i, g in enumerate(group) if i != g}


def test_removal_loses_no_run_of_words_that_several_documents_have(spark):
    a, b, c, d = (words(40 + i, 45) for i in range(4))
    changed = [*a[:20], "other", *a[21:]]
    texts = [[*a, *b], [*b, *c], [*c, *a], [*d[:9], *a, *b, *c], ["\n", *a[5:], *d], [*changed, "\n", *d], ["x", "\n", *changed],
             ["y", *changed[:-1], "z"], [*b[20:], *c[:25]], [*b[20:], *c[:25], "w"]]  # chains of copies, made up for this test
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    left = paragraphs.without_paragraphs(docs, paragraphs.repeated_passages(docs)).collect()
    runs = lambda text: {tuple(line[i:i + 8]) for line in map(str.split, text.split("\n")) for i in range(len(line) - 7)}
    before = [runs(" ".join(t)) for t in texts]
    several = {run for i, own in enumerate(before) for run in own if any(run in other for other in before[:i])}
    assert len(several) > 100 and several <= set().union(*(runs(r.text) for r in left))
    assert sum(len(r.text) for r in left) < 0.7 * sum(len(" ".join(t)) for t in texts)
