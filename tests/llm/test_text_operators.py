"""Text operators against brute force on small rows; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from cropscope.llm import chat, components, decontamination, fixity, packing, repetition, similarity, token_counts, token_files, tokens, toxicity, url_filter
from cropscope.llm.tokens import byte_level_encoder, word_encoder

DRAW = random.Random(4)
WORDS = [f"w{k}" for k in range(400)]
ODD = [None, "", "  \n\t ", "one", "a  b", " x \n y ", "tab\tand\x1cmark", "<|endoftext|> é É", "end ", "q" * 5000]


def prose(n: int) -> str:
    return " ".join(DRAW.choices(WORDS, k=n))


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repetition_counts_and_verdict(spark):
    clean, repeated = prose(80), "\n".join(["same old line of some seven words"] * 20)
    docs = docs_of(spark, [clean, repeated, "a b c\n\na b c # $", *ODD]).withColumn("r", repetition.repetition("text"))
    rows = [r["r"] for r in docs.orderBy("doc_id").collect()]
    assert (rows[0]["n_words"], rows[0]["kept"]) == (80, True)
    assert (rows[1]["n_dup_lines"], rows[1]["n_repeat_words"], rows[1]["kept"]) == (19, 140, False)
    assert [rows[2][m] for m in repetition.MEASURES] == [8, 8, 2, 0, 6]
    assert [r["n_words"] for r in rows[3:7]] == [0, 0, 0, 1]
    assert repetition.keep_unrepetitive(docs_of(spark, [clean, repeated])).count() == 1


@pytest.mark.parametrize("name,encoder", [("word_bpe_49k.json", word_encoder), ("byte_bpe_50k.json", byte_level_encoder)])
def test_remembered_words_give_the_ids_of_the_whole_text(name, encoder):
    whole, encode = Tokenizer.from_file(tokenizer_file(name)), encoder(tokenizer_file(name))
    for text in [*ODD, "don't  stop.\n\n  Now", "a \n b", "x\n \nb", prose(50)]:
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_short_western_words_need_only_the_merges_of_the_vocabulary():
    path = tokenizer_file("word_bpe_49k.json")
    whole, ids_of, draw = Tokenizer.from_file(path), tokens._IdsOf(path), random.Random(5)
    letters = "'s'StTrReEvV'lLdDmM09$,.<|>ÀßÿÝ"
    # Words made up for the test.
    words = ["Don't", "x's'S", "Straße,", "ÉTÉ2024", "a_b", *("".join(draw.choices(letters, k=k % 12 + 1)) for k in range(500))]
    ids_of.tokenizer = None
    found = [np.frombuffer(ids_of[word], "<u4").tolist() for word in words]
    assert found == [whole.encode(word, add_special_tokens=False).ids for word in words]
    ids_of.tokenizer = whole
    for word in ("a<|endoftext|>b", "<|STARTOFTEXT|>", "e\u0301t\u00e9", "x²", "ª", "İ", "ΣΑΣ", "a\tb", "w" * 300):
        assert np.frombuffer(ids_of[word], "<u4").tolist() == whole.encode(word, add_special_tokens=False).ids


def test_token_payload_round_trip_and_damage():
    for ids in ([2], [0, 0, 2], [7] * 9000, DRAW.choices(range(49408), k=5000)):
        payload = token_files.encode_ids(np.array(ids))
        assert token_files.decode_ids(payload).tolist() == ids
    with pytest.raises(ValueError, match="65536"):
        token_files.encode_ids(np.array([1, 65536]))
    broken = bytearray(payload)
    broken[-9] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        token_files.decode_ids(bytes(broken))


def test_token_files_keep_document_order(spark, tmp_path):
    texts = [prose(30), *ODD]
    token_files.write_token_ids(docs_of(spark, texts).repartition(3), str(tmp_path / "ids"), tokenizer_file("word_bpe_49k.json"), 2)
    rows = token_files.read_token_ids(spark.read.parquet(str(tmp_path / "ids"))).orderBy("doc_id").collect()
    whole, start = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), 0
    for row, text in zip(rows, texts, strict=True):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_packing_places_every_piece_without_gaps(spark):
    texts = [prose(n) for n in (1, 5, 9, 30, 31, 60, 200, 7, 7, 7)] + ODD
    rows = packing.pack_documents(docs_of(spark, texts).repartition(3), tokenizer_file("byte_bpe_50k.json"), 0, 64).collect()
    sequences, encode = {}, byte_level_encoder(tokenizer_file("byte_bpe_50k.json"))
    for r in rows:
        ids = encode(texts[r["doc_id"]]) + bytes(4)
        assert r["ids_crc32"] == zlib.crc32(ids[4 * r["start"] : 4 * (r["start"] + r["length"])])
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(len(encode(t)) // 4 + 1 for t in texts)
    assert sum(r["length"] for r in rows) == total and len(sequences) <= -(-total // 64) + 2


def test_unigram_counts_match_a_plain_search():
    scores = token_counts.load_scores(tokenizer_file("piece_bpe_32k.model"))
    plain, counter = models.Unigram([("<unk>", 0.0), *scores.items()], 0, False), token_counts.WordCounter(scores)
    words = {"the", "there", "theories", "reading", "readable", "Straße", "w17", "unbelievable", "".join(DRAW.choices(["the", "read", "ing", "x"], k=900))}
    counter.add(words)
    assert {w: counter[w] for w in words} == {w: len(plain.tokenize(token_counts.SPACE_MARK + w)) for w in words}


def test_a_word_of_many_characters_takes_time_in_proportion():
    counter = token_counts.WordCounter({"▁": -3.0, "ab": -1.0, "a": -2.0, "b": -2.0})
    counter.add({"ab" * 150_000})
    assert counter["ab" * 150_000] == 150_001


def test_near_duplicates_match_all_pairs(spark):
    base = [prose(n).split() for n in (4, 12, 40, 90, 300, 700)]
    texts = [" ".join(b) for b in base] * 2 + ODD
    for words in base * 4:
        edited = list(words)
        for _ in range(DRAW.randint(1, max(1, len(words) // 25))):
            edited[DRAW.randrange(len(words))] = "new" + DRAW.choice(WORDS)
        texts.append(" ".join(edited).upper())
    sets = []
    for text in texts:
        w = (text or "").lower().replace("\t", " ").replace("\n", " ").split(" ")
        w = [x for x in w if x]
        sets.append({tuple(w)} if 0 < len(w) < 5 else {tuple(w[k : k + 5]) for k in range(len(w) - 4)})
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 4 * len(sets[i] & sets[j]) >= 3 * len(sets[i] | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity.near_duplicates(docs_of(spark, texts).repartition(4)).collect()}
    assert found == {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group))}


def test_later_links_join_groups_and_count_once_between_two(spark, monkeypatch):
    first = [(1, 2), (2, 3), (10, 11), (20, 21)]
    later = [(a, b) for a in (1, 2, 3) for b in (10, 11)] + [(1, 3), (30, 21), (40, 41)]
    frames = [spark.createDataFrame(links, "a long, b long") for links in (first, later, first + later)]
    groups, whole = components.connected_components(frames[0]), components.connected_components(frames[2])
    real, followed = components.connected_components, []

    def counted(links):
        followed.append(links.where("a <> b").distinct().count())
        return real(links)

    monkeypatch.setattr(components, "connected_components", counted)
    joined = components.join_components(groups, frames[1])
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, whole.collect()))
    assert followed == [3]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["id"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100}


def test_items_are_found_inside_long_documents(spark):
    items = [prose(n) for n in (6, 12, 40, 120)] + ["too short", None]
    texts = [prose(3000) + " " + item + " " + prose(2000) for item in items[:4]] + [prose(4000), *ODD]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = docs_of(spark, texts)
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_items(docs, bench).collect()} == {(k, k) for k in range(4)}
    assert decontamination.drop_contaminated(docs, bench).count() == len(texts) - 4
    assert decontamination.drop_contaminated(docs, bench.where("false")).count() == len(texts)


def test_toxicity_learns_words_that_mark_toxic_texts(spark):
    # "vexon..." stands for an insult with many endings.
    toxic = [prose(30) + " vexon" + DRAW.choice(WORDS) + " " + prose(DRAW.randint(0, 60)) for _ in range(150)]
    clean = [prose(DRAW.randint(30, 90)) for _ in range(150)]
    net = toxicity.fit(toxic[:110] + clean[:110], [1] * 110 + [0] * 110)
    held = docs_of(spark, toxic[110:] + clean[110:] + [None, "", " "])
    scores = [r[0] for r in held.orderBy("doc_id").select(toxicity.toxicity(held["text"], net)).collect()]
    right = sum(s >= 0.3 for s in scores[:40]) + sum(s < 0.3 for s in scores[40:80])
    assert right >= 70 and scores[80:] == [0, 0, 0]


def test_url_rules_and_parts(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    urls = ["http://A.Example.com/en/1?x", "https://www.example.com/en/2#t", "http://b.com", "http://c.com/", "no url", None, "http://x.org/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [r["url_verdict"] for r in url_filter.filter_urls(pages, rules).orderBy("page_id").collect()]
    assert [(v["host"], v["path"], v["rule"]) for v in found] == [
        ("a.example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/2", "www.example.com/en/"), ("b.com", "", None),
        ("c.com", "/", "com/"), ("", "", None), ("", "", None), ("x.org", "/en/", None)]
    assert [v["verdict"] for v in found[:2]] == ["block", "allow"] and {v["verdict"] for v in found} == {"allow", "block"}


def test_snapshots_collapse_into_the_longest_conversation(spark):
    log = ["hi", "hello", "more", "sure"]
    turns = [(conv, k, "user" if k % 2 == 0 else "assistant", text) for conv, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for k, text in enumerate(log[:n])]
    turns += [(5, 0, "user", "hi"), (5, 1, "assistant", "other"), (6, 0, None, None)]
    rows = {r["conv_id"]: r for r in chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert set(rows) == {2, 5, 6} and rows[2]["n_copies"] == 2
    assert rows[5]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n"


def test_audit_finds_changed_missing_and_added_records(spark):
    rows = [("a", k * 300_000, bytes([k])) for k in range(60)] + [("b", 0, b"x"), ("b", 5, None)]
    other = [r for r in rows if r[1] != 900_000] + [("c", 0, b"new")]
    other[10] = (*other[10][:2], b"changed")
    frame = lambda r: spark.createDataFrame(r, "file string, offset long, payload binary")
    found = {tuple(r) for r in fixity.audit_records(frame(rows), frame(other)).collect()}
    assert found == {("a", 900_000, "missing"), (*other[10][:2], "changed"), ("c", 0, "added")}
    assert fixity.audit_records(frame(rows), frame(rows)).count() == 0


def test_items_of_a_few_words_are_found_whole(spark):
    bench = spark.createDataFrame([(1, "Red fox"), (2, "fox"), (3, "red fox runs far"), (4, None), (5, " ")], "item_id long, text string")
    docs = docs_of(spark, ["the red FOX sat", "a foxglove", "red\nfox runs far away fox", "red", "fox red", None, ""])
    found = decontamination.find_items(docs, bench).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 1), (0, 2), (2, 1), (2, 2), (2, 3), (4, 2)]


def test_toxicity_sample_ignores_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(k, f"{prose(40)} {'vexonal' if k % 2 else ''}", 7, "x", 3) for k in range(40)],
                                 "doc_id long, text string, label int, _id string, toxic int")
    labels = spark.createDataFrame([(k, k % 2, 5) for k in range(40)] + [(None, 1, 5), (3, None, 5)], "doc_id long, toxic int, label int")
    net = toxicity.train(docs, labels)
    assert toxicity.drop_toxic(docs, net).columns == docs.columns
    assert toxicity.drop_toxic(docs, toxicity.train(docs.where("false"), labels)).count() >= 0


def test_near_duplicates_equal_brute_force_with_a_shared_passage(spark):
    # Many texts consist mostly of one passage; only some of them link, at sizes on both sides of a band's edge.
    passage = prose(60)
    texts = [f"{passage} {prose(DRAW.randint(3, 30))}" for _ in range(150)]
    texts += [" ".join(w if DRAW.random() > 0.02 else "typo" for w in t.split(" ")) for t in texts[:60]]
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)})
    smallest = list(range(len(texts)))

    def root(k):
        while smallest[k] != k:
            k = smallest[k]
        return k

    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                smallest[y] = x
    rows = similarity.near_duplicates(docs_of(spark, texts).repartition(3)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {k: root(k) for k in range(len(texts))}
