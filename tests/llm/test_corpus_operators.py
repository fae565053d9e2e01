"""Corpus operators against brute force, exact round trips and held-out rows, on small invented texts."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import string
import tempfile

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from logloom.llm import byte_bpe, decontaminate, language_id, ngram_join, order_minhash, secret_scan, shards, token_files, transcripts, warc

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = [f"w{i}" for i in range(400)]


def some_text(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def odd_texts() -> list[str | None]:
    return [None, "", "  \n", "one", "one two three four", "One two three four", some_text(1), some_text(1), some_text(2, 5000), "é 日本 \U0001f600\x85 x"]


def frame(spark, texts, name="doc_id"):
    # A column of the operators' own output names must not get in the way.
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], f"{name} long, text string, node string")


def test_near_duplicate_classes_match_all_pairs(spark):
    texts = odd_texts()
    for base in range(5):
        words = some_text(100 + base, 120).split(" ")
        for copy in range(12):
            changed = list(words)
            for place in random.Random(copy).sample(range(120), copy % 5):
                changed[place] = f"new{base}-{copy}-{place}"
            texts.append(" ".join(changed))
    sets = []
    for text in texts:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, s in enumerate(sets):
            for j, t in enumerate(sets[:i]):
                if s and t and 100 * len(s & t) >= 80 * len(s | t):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_classes(frame(spark, texts)).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert ngram_join.near_duplicate_classes(frame(spark, texts).limit(0)).count() == 0


def test_benchmark_windows_match_a_plain_search(spark):
    items = [some_text(1, 30), "one two three", None, "", some_text(7, 12), some_text(1, 30)]
    texts = [*odd_texts(), "zero ONE, two; three four", some_text(3, 20) + " " + some_text(7, 12) + " end", " ".join(some_text(7, 12).split()[:9])]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for i, text in enumerate(items):
        w = word.findall((text or "").lower())
        for at in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[at : at + 10]), set()).add(str(i))
    found = decontaminate.find_benchmark_passages(frame(spark, texts), frame(spark, items, "item_id"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    for i, text in enumerate(texts):
        w = word.findall((text or "").lower())
        hits = [(range(at, at + len(x)), ids) for x, ids in windows.items() for at in range(len(w)) if tuple(w[at : at + len(x)]) == x]
        assert got[i] == (len(w), len({p for places, _ in hits for p in places}), sorted({k for _, ids in hits for k in ids}))
    assert any(hit for _, hit, _ in got.values())


def test_tokens_equal_the_rank_library_and_decode_again(spark):
    plain = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(VOCABULARY), special_tokens={})
    letters = [" ", " ", "\n", "\t", "a", "B", "é", "'", "s", "1", ".", " ", "日", "́", "\U0001f600", "<|endoftext|>"]
    texts = [*odd_texts(), *("".join(random.Random(i).choices(letters, k=i % 30)) for i in range(500))]
    from pyspark.sql import functions as F

    rows = frame(spark, texts).withColumn("ids", byte_bpe.encode(F.col("text"), VOCABULARY)).withColumn("back", byte_bpe.decode(F.col("ids"), VOCABULARY))
    for row in rows.collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")


def test_document_tokens_encode_each_text_once(spark, tmp_path):
    texts = odd_texts()
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    tokens = byte_bpe.document_tokens(spark, str(tmp_path), VOCABULARY)
    python = [x for x in tokens._jdf.queryExecution().optimizedPlan().toString().splitlines() if "ArrowEvalPython" in x]
    assert len(python) == 1 and python[0].count("encoded(") == 1
    encoding, got = byte_bpe.load_tokenizer(VOCABULARY), {r.doc_id: r[1:] for r in tokens.collect()}
    for i, text in enumerate(texts):
        ids = encoding.encode(text or "").ids
        digests = (hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), (text or "").encode()))
        assert got[i] == (len(ids), *digests)


def test_token_offsets_equal_the_library(spark):
    from pyspark.sql import functions as F

    texts = [*odd_texts(), "a\u0301 日本語 \U0001f600\U0001f9ff ꙮ  end"]
    rows = frame(spark, texts).withColumn("ids", F.when(F.col("text").isNotNull(), byte_bpe.encode(F.col("text"), VOCABULARY)))
    for row in rows.withColumn("places", byte_bpe.offsets(F.col("ids"), VOCABULARY)).collect():
        expected = None if row.text is None else byte_bpe.load_tokenizer(VOCABULARY).encode(row.text).offsets
        assert (row.places and [tuple(p) for p in row.places]) == expected


def test_token_files_give_back_all_ids(spark):
    documents = [np.array(ids, np.uint32) for ids in ([0], [5, 5, 70_000, 0], list(range(300)) * 3, [1 << 24])]
    doc_ids, sizes, ids = token_files.unpack(token_files.pack([3, 4, 9, 11], documents) + b"\n")
    assert doc_ids.tolist() == [3, 4, 9, 11] and sizes.tolist() == [1, 4, 900, 1]
    assert ids.tolist() == np.concatenate(documents).tolist()
    path = tempfile.mkdtemp(prefix="run-") + "/tokens"
    token_files.write_token_files(frame(spark, odd_texts()), path, VOCABULARY)
    rows = sorted(token_files.read_token_files(spark, path).collect())
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))] and len(rows) == len(odd_texts())


def test_archives_are_read_alike_in_any_ranges(spark):
    long = "<p>" + "long page " * 200
    pages = [(1, "http://a.example/ x", long), (2, None, long), (3, "u", None), (4, "u", "short"), (5, "u", "short"), (6, "u", long + "é")]
    path = tempfile.mkdtemp(prefix="run-") + "/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), path)
    whole, parts = (sorted(map(tuple, warc.read_archives(spark, path, size).collect()), key=str) for size in (1 << 25, 97))
    assert whole == parts and len(whole) == len(pages)
    kinds = {r[0]: (r[1], r[5], r[4]) for r in whole}
    assert kinds["urn:page:1"] == ("revisit", "urn:page:2", len(long)) and kinds["urn:page:4"][0] == kinds["urn:page:2"][0] == "response"
    assert {r[0]: bytes(r[6]).decode() for r in whole}["urn:page:6"] == long + "é"
    archives = [os.path.join(path, f) for f in os.listdir(path) if f.startswith("part")]
    assert sum(gzip.open(f).read().count(b"WARC/1.1") for f in archives) == len(pages)


def test_smallest_capacity_and_cuts_match_brute_force():
    for seed in range(200):
        rng = random.Random(seed)
        sizes, count = np.array([rng.randint(0, 9) for _ in range(rng.randint(1, 12))]), rng.randint(1, 5)

        def fits(capacity, sizes=sizes, count=count):
            shard, used = 1, 0
            for size in sizes:
                shard, used = (shard, used + size) if used + size <= capacity else (shard + 1, size)
            return shard <= count

        least = next(c for c in range(max(sizes), sum(sizes) + 1) if fits(c))
        cuts = shards.cut(sizes, count)
        assert shards.smallest_capacity(sizes, count) == least
        assert cuts[0] == 0 and cuts[-1] == len(sizes) and len(cuts) == count + 1
        assert max(sizes[a:b].sum() for a, b in zip(cuts[:-1], cuts[1:], strict=True)) <= least


def test_shards_keep_equal_texts_together_and_number_rows_without_gaps(spark):
    rows = shards.with_shards(frame(spark, odd_texts() * 5), shards=4).collect()
    for shard in range(4):
        slots = sorted(r["_slot"] for r in rows if r["_shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len(rows) == 50 and all(len({r["_shard"] for r in rows if r.doc_id % 10 == k}) == 1 for k in range(10))
    assert shards.with_shards(frame(spark, odd_texts()).limit(0)).count() == 0


def test_shards_are_cut_between_single_groups(spark, monkeypatch):
    # Two first ranges hold all groups, so every cut falls within one.
    monkeypatch.setattr(shards, "RANGES", 2)
    monkeypatch.setattr(shards, "PIECES", 4)
    texts = [some_text(i % 90, 5 + i % 7) for i in range(300)] + ["x" * 400] * 40
    docs = frame(spark, texts).withColumn("_place", F.lit("kept"))
    rows = shards.with_shards(docs, shards=5)
    assert rows.columns == ["doc_id", "node", "_place", "_size", "_shard", "_slot"]
    of, groups = {}, {}
    for r in rows.collect():
        assert r["_place"] == "kept" and of.setdefault(texts[r.doc_id], r["_shard"]) == r["_shard"]
        groups[texts[r.doc_id]] = groups.get(texts[r.doc_id], 0) + r["_size"]
    hashes = docs.select("text", F.xxhash64("text").alias("h")).distinct().orderBy("h").collect()
    got = [sum(groups[t] for t in groups if of[t] == shard) for shard in range(5)]
    assert [of[r.text] for r in hashes] == sorted(of[r.text] for r in hashes)
    # The large group fills a shard of its own, and no cut could make the fullest one smaller.
    assert max(got) == shards.smallest_capacity(np.array([groups[r.text] for r in hashes]), 5)


def test_languages_of_held_out_texts(spark):
    from pyspark.sql import functions as F

    parts = {"aa": ["kato", "mira", "sol", "vena"], "bb": ["schrof", "zwelt", "grun", "pfad"], "cc": ["ñandu", "él", "corrió", "así"]}
    rows = [(i, " ".join(random.Random(i).choices(parts[lang], k=20)), lang) for i, lang in enumerate(list(parts) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "", None), (902, "12 !?", "bb")], "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id % 4 <> 2"))
    found = docs.withColumn("p", language_id.predict(F.col("text"), model)).collect()
    assert all(r.p.lang == r.lang and 0.5 < r.p.score <= 1 for r in found if r.doc_id < 900 and r.doc_id % 4 == 2)
    assert {(r.p.lang, r.p.score) for r in found if r.doc_id >= 900} == {("und", 0.0)}
    assert not language_id.train(docs.limit(0)).languages


def test_secret_spans():
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    # All credentials here are made up for the test.
    key, digest = "AKIA" + "Z7QX" * 4, hashlib.md5(b"x").hexdigest()
    text = f"é API_KEY: 'abcdefghijkl' and {key} {digest} token=short qZ8vK2xP9wLm4TbN7c internationalization2internationalization"
    spans = secret_scan.find_spans(text, ranks)
    assert [(k, text[a:b]) for a, b, k in spans if k != "random"] == [("assign", "API_KEY: 'abcdefghijkl"), ("access", key), ("hex", digest)]
    assert {text[a:b] for a, b, k in spans if k == "random"} == {key, "qZ8vK2xP9wLm4TbN7c"}
    assert key not in secret_scan._without(text, spans, "[secret]") and secret_scan.find_spans("", ranks) == []


def test_random_strings_without_digits_are_secrets():
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    # Random letters made up for the test, in place of real keys.
    keys = ["".join(random.Random(i).choices(string.ascii_letters, k=20)) for i in range(500)]
    assert sum(secret_scan.find_spans(f"use {key} here", ranks) == [(4, 24, "random")] for key in keys) >= 495
    words = "internationalization Donaudampfschifffahrtsgesellschaft getElementsByClassName one-word-after-another VIRTUAL_WIDTH_CHARS ----------------"
    assert secret_scan.find_spans(words, ranks) == []


def test_random_strings_beside_words_are_secrets():
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    # Random strings made up for the test, in place of real keys.
    plain = ["".join(random.Random(i).choices(string.ascii_letters + string.digits, k=20)) for i in range(200)]
    words, digest = "/home/project/network/service/customer/storage/archive/library/template/report/" * 2, hashlib.sha1(b"x").hexdigest()
    for key in [*plain, "qZ8vK2xP9w/Lm4TbN7cR3+hJ5sYq0Wd", "+Lm4TbN7cR3hJ5sY"]:
        assert secret_scan.find_spans(f"{words}{key}/original", ranks) == [(len(words), len(words) + len(key), "random")]
    harmless = f"{words}9c5b94b1-35ad-49bb-b118-8e8fc24abf80/original {words}2024-01-15-10-30-22/original"
    assert secret_scan.find_spans(harmless, ranks) == []
    assert [k for *_, k in secret_scan.find_spans(f"{words}{digest}{words}", ranks)] == ["hex"]


def test_fingerprints_follow_edits_and_order(spark):
    from pyspark.sql import functions as F

    text = some_text(5, 500)
    half = len(text) // 2
    texts = [text, text, text[:-40] + "changed at the very end of the text....", text[half:] + text[:half], some_text(6, 500), "", None, "ab"]
    marks = [r[0] for r in frame(spark, texts).orderBy("doc_id").select(order_minhash.fingerprint(F.col("text"))).collect()]
    pairs = spark.createDataFrame([(marks[0], m) for m in marks], "a string, b string")
    same, equal, edited, moved, other, *short = (r[0] for r in pairs.select(order_minhash.likeness(F.col("a"), F.col("b"))).collect())
    assert same == equal == 1 and edited > 0.7 > moved > 0.2 and other < 0.1 and max(short) < 0.1
    assert marks[5] == marks[6] != marks[7]


def test_every_slot_records_order_in_short_texts():
    def share(a: str, b: str) -> float:
        x, y = (re.findall("." * order_minhash.DIGITS, order_minhash.fingerprint_text(t)) for t in (a, b))
        return float(np.mean([s == t for s, t in zip(x, y, strict=True)]))

    for length in (43, 100):
        texts = ["".join(random.Random(i).choices(string.ascii_lowercase, k=length)) for i in range(200)]
        kmers = length - order_minhash.KMER + 1
        # Moving one half behind the other keeps the order within each half only, and replaces the k-mers at the cut.
        halves = [length // 2 - order_minhash.KMER + 1, length - length // 2 - order_minhash.KMER + 1]
        either = kmers + order_minhash.KMER - 1
        kept = sum(n * (n - 1) for n in halves) / (either * (either - 1))
        moved = np.mean([share(t, t[length // 2 :] + t[: length // 2]) for t in texts])
        assert abs(moved - kept) < 0.03
        # A pair of k-mers agrees with the longer text if it is also first there, whatever the lengths.
        longer = np.mean([share(t, t + "".join(random.Random(-i - 1).choices(string.ascii_lowercase, k=9 * length))) for i, t in enumerate(texts)])
        both = kmers * (kmers - 1) / ((10 * length - 7) * (10 * length - 8))
        assert abs(longer - both) < 0.01


def test_roles_are_recovered_without_markers(spark):
    # Invented chat turns.
    said = [("user", "User: how far is it?"), ("assistant", "Assistant: It is about ten miles.\nTake the train."), ("user", "User: is it late?"), ("assistant", "Assistant: No, it runs on time today.")]
    rows = [(said[i - 1][0] if i else None, *turn) for i, turn in enumerate(said)] * 20
    model = transcripts.learn_turns(spark.createDataFrame(rows, "previous_role string, role string, text string"))
    turns = transcripts.decode_turns("\n".join(text for _, text in said), model)
    assert [t["role"] for t in turns] == [role for role, _ in said] and turns[1]["text"] == "It is about ten miles.\nTake the train."
    assert transcripts.decode_turns(" \n", model) == []


def test_stretches_of_a_transcript_are_decoded_as_the_whole(spark):
    # Invented chat lines, some without a marker.
    rng = random.Random(5)
    kinds = {"user": ["User: how far is it?", "and when?", "User: thanks"], "assistant": ["Assistant: It is ten miles.", "Take the train.\n\nIt is quick.", "Bot: yes"]}
    rows = [(rng.choice([None, *kinds]), role, rng.choice(texts)) for role, texts in kinds.items() for _ in range(60)]
    model = transcripts.learn_turns(spark.createDataFrame(rows, "previous_role string, role string, text string"))
    lines = [[x for _ in range(rng.randint(1, 60)) for x in rng.choice(kinds[rng.choice([*kinds])]).split("\n")] for _ in range(30)]
    stretches = []
    for number, transcript in enumerate(lines):
        cuts = sorted({0, len(transcript), *(rng.randint(0, len(transcript)) for _ in range(number % 6))})
        stretches += [(number, i, "\n".join(transcript[a:b]), 7) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
    stretches += [(None, 0, None, 7), (None, 1, " ", 7), (99, 0, "", 7)]
    table = spark.createDataFrame(stretches, "conv_id int, part int, text string, goes_on int")
    parsed = transcripts.parse_stretches(table, model)
    whole = transcripts.parse_turns(F.col("text"), model)
    texts = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(lines)], "conv_id int, text string")
    want = {r[0]: r[1] for r in texts.select("conv_id", transcripts.render_turns(whole)).collect()} | {None: "", 99: ""}
    got: dict = {}
    for r in parsed.select("conv_id", "part", transcripts.render_turns(F.col("turns"), F.col("goes_on"), F.col("gone_on"))).orderBy("conv_id", "part").collect():
        got[r[0]] = got.get(r[0], "") + r[2]
    assert {k: re.sub(r"\n+", "\n", v) for k, v in got.items()} == {k: re.sub(r"\n+", "\n", v) for k, v in want.items()}
    assert parsed.where("goes_on").count() > 3
    assert transcripts.parse_stretches(table.limit(0), model).count() == 0


@pytest.mark.parametrize("size", [1, 5, 8, 10])
def test_window_hashes_depend_on_words_and_order(size):
    from logloom.llm.words import window_hashes

    words = np.arange(40, dtype=np.uint64) % np.uint64(13)
    hashes = window_hashes(words, size).tolist()
    assert len(hashes) == 41 - size and len(set(hashes)) == 13 and hashes[0] == hashes[13]


def test_a_passage_that_all_texts_share_brings_few_pairs(spark, monkeypatch):
    rng = random.Random(0)
    many, shared, texts = [f"v{i}" for i in range(5000)], some_text(11, 100), []
    for _ in range(150):
        words = rng.choices(many, k=200)
        for copy in range(2):
            words[rng.randrange(200)] = f"changed{copy}"
            texts.append(" ".join(words) + " " + shared)
    compared, measured = [], ngram_join._measured
    monkeypatch.setattr(ngram_join, "_measured", lambda pairs, *more: compared.append(pairs.count()) or measured(pairs, *more))
    found = {r.doc_id: r.component_id for r in ngram_join.near_duplicate_classes(frame(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))} and sum(compared) < 2 * len(texts)


def test_fingerprints_are_compared_with_the_edited_and_the_next_text(spark):
    def edit(text: str, following: str) -> str:
        return text[: len(text) // 2] + following[:5]

    texts = [*odd_texts(), *(some_text(i, 30) for i in range(60))]
    rows = [(None if i == 4 else 3 * i, t, "x") for i, t in enumerate(texts)]
    found = order_minhash.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string, place string").repartition(6), edit).collect()
    ordered = [(i, t or "") for i, t, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0]))]
    want = {}
    for (i, text), (_, following) in zip(ordered, [*ordered[1:], ordered[0]], strict=True):
        own, edited, other = map(order_minhash.fingerprint_text, (text, edit(text, following), following))
        digest = hashlib.sha256(edit(text, following).encode()).hexdigest()
        want[i] = (len(text), digest, own, edited, order_minhash.alike(own, edited), order_minhash.alike(own, other))
    assert {r[0]: tuple(r[1:]) for r in found} == want and len(found) == len(rows)
    schema = "doc_id long, text string"
    assert order_minhash.compare_with_edits(spark.createDataFrame([], schema), edit).count() == 0
    assert order_minhash.compare_with_edits(spark.createDataFrame([(7, "alone")], schema), edit).first().near_next == 1


def test_several_tasks_read_the_archives(spark):
    from pyspark.sql import functions as F

    path = tempfile.mkdtemp(prefix="run-") + "/archives"
    pages = [(i, "u", some_text(i, 300)) for i in range(60)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path)
    records = warc.read_archives(spark, path, 1 << 12)
    assert records.count() == 60 and records.select(F.spark_partition_id()).distinct().count() > 5
    none = tempfile.mkdtemp(prefix="run-") + "/archives"
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), none)
    assert warc.read_archives(spark, none).count() == 0


def test_a_language_of_any_size_is_sampled():
    for texts in (1, 10**6, 10**10, 10**13):
        drawn = texts * language_id.sample_share(texts, 10) / language_id._STEPS
        assert abs(drawn - min(texts, language_id.TRAINING_ROWS / 10)) < 1
