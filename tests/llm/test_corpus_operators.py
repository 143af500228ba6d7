"""Every corpus operator against a brute-force statement of its result."""

import base64
import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobshore.llm import (decontamination, line_dedup, near_duplicates, quality_rules, secrets,
                          sentencepiece_codec, sharding, suffix_tree, token_files, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")


def invented(seed, sizes, vocabulary=400):
    """Random made-up sentences."""
    rng = random.Random(seed)
    return [". ".join(" ".join(f"w{int(rng.paretovariate(0.6)) % vocabulary}" for _ in range(12))
                      for _ in range(n)) for n in sizes]


def test_quality_signals_and_votes(spark, odd_docs):
    rng = random.Random(1)
    words = [a + b for a in ("mark", "train", "river", "stone", "cloud") for b in ("ed", "ing", "er", "s", "let", "ward")]
    good = ["\n".join("The " + " ".join(rng.choice(words + ["of the", "and", "to a", "in"]) for _ in range(12)) + "."
                      for _ in range(8)) for _ in range(40)]
    bad = ["$$$ ### " * 40, "SPAM SPAM " * 50] * 4
    rows = {r.doc_id: r for r in quality_rules.label_quality(texts(spark, good + bad)).collect()}
    for i, text in enumerate(good + bad):
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        count = Counter(windows)
        covered = {p for k, w in enumerate(windows) if count[w] > 1 for p in range(k, k + 8)}
        assert (rows[i].n_words, rows[i].n_repeat_words) == (len(words), len(covered))
        assert (rows[i].quality >= 0.5) == (i < len(good))
    odd = quality_rules.label_quality(odd_docs).collect()
    assert len(odd) == 10 and all(0 <= r.quality <= 1 for r in odd)
    assert quality_rules.label_quality(odd_docs.limit(0)).count() == 0


def test_shards_are_even_and_slots_gapless(spark, odd_docs):
    values = invented(2, [1 + i % 9 for i in range(1500)]) + ["copy of one text " * 5] * 700
    placed = sharding.shard_by_bytes(texts(spark, values), 6).collect()
    size, slots = Counter(), defaultdict(list)
    for r in placed:
        assert r.size == len(r.text.encode()) + 8
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(placed) == len(values) and max(size.values()) - min(size.values()) < 0.02 * sum(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    odd = sharding.shard_by_bytes(odd_docs, 3)
    assert odd.count() == 10 and sorted(odd.columns) == ["Quality", "doc_id", "shard", "size", "slot", "text"]
    assert sharding.shard_by_bytes(odd_docs.limit(0), 3).count() == 0


def test_repeated_passages_go_and_first_ones_stay(spark, odd_docs):
    own = invented(3, [5, 6, 7])
    passage = "\n".join(invented(4, [1, 1, 1, 1, 1], 9000)) + "\n"
    values = [own[0] + "\n" + passage + "end of one\n", passage + own[1], own[2], passage]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(texts(spark, values)).collect()}
    assert got[0].text == values[0] and got[2].text == values[2]
    assert got[1].text == own[1] and got[3].text == ""
    odd = line_dedup.remove_repeated_lines(odd_docs).collect()
    assert len(odd) == 10 and {r.text for r in odd if r.doc_id == 3} == {None}


def test_passages_of_51_words_go_wherever_they_stand(spark):
    rng = random.Random(5)

    def words(n):
        return " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))

    passages = [words(51) for _ in range(60)]
    firsts = [f"{words(rng.randrange(1, 40))} {p} {words(rng.randrange(1, 40))}" for p in passages]
    alone = [f"{words(30)}.\n{p}\n{words(30)}." for p in passages[:30]]  # a paragraph of its own
    within = [f"{words(rng.randrange(1, 40))} {p} {words(rng.randrange(1, 40))}" for p in passages[30:]]
    values = firsts + alone + within
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(texts(spark, values)).collect()}
    assert all(got[i].text == t for i, t in enumerate(firsts))
    for i, passage in enumerate(passages, 60):
        inner, left = set(passage.split()), got[i].text.split()
        # At most a piece's length stays at either end, and nothing else goes.
        assert sum(w in inner for w in left) <= 23 and got[i].n_removed_lines >= 3
        assert [w for w in left if w not in inner] == [w for w in values[i].split() if w not in inner]


def test_lines_are_cut_where_word_hashes_are_smallest(spark):
    rng = random.Random(6)

    def words(n, gaps=(" ",)):
        return "".join(f"w{rng.randrange(50)}{rng.choice(gaps)}" for _ in range(n)).strip()

    # Made-up lines of all lengths, with equal words near each other, wide gaps, blank lines and line ends.
    lines = [[words(n) for n in (1, 11, 12, 13, 14, 40, 200)], [words(60, (" ", "  ", "\t")), "", words(30), ""],
             ["", ""], [" " + words(30) + " ", words(25) + "\r", ""], [words(3)], [""]]
    hashes = {r.w: r.h for r in spark.range(50).select(F.concat(F.lit("w"), "id").alias("w")).select(
        "w", F.xxhash64("w").alias("h")).collect()}

    def pieces(line):
        codes = [hashes[w] >> 24 for w in line.split()]
        return len({min(range(i, i + 12), key=lambda k: (codes[k], -k)) for i in range(len(codes) - 11)} | {0}) if len(
            codes) > 12 else 1

    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(texts(spark, ["\n".join(x) for x in lines])).collect()}
    for i, x in enumerate(lines):
        assert got[i].text == "\n".join(x) and got[i].n_removed_lines == 0
        assert got[i].n_lines == sum(map(pieces, x if x[-1] else x[:-1]))


def test_rows_are_neither_sorted_inside_nor_copied_for_names(spark):
    passage = " ".join(f"p{i}" for i in range(80))
    cut = line_dedup.remove_repeated_lines(texts(spark, [passage, "before it " + passage]))
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert "array_sort" not in plan and "element_at(transform(array(" not in plan


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    rng = random.Random(5)
    values = invented(6, [6] * 30, 5000)
    for _ in range(120):  # copies with some words changed
        words = rng.choice(values[:10]).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        values.append(" ".join(words))
    sets = []
    for v in values:
        w = WORD.findall(v.translate(ASCII_LOWER))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)})
    label = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = {r.id: (r.n_shingles, r.component_id) for r in
           near_duplicates.near_duplicate_groups(texts(spark, values)).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in range(len(values))}
    odd = [(r.id, r.component_id) for r in near_duplicates.near_duplicate_groups(odd_docs).collect()]
    assert sorted(odd, key=str) == sorted([(1, 1), (2, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 6), (None, None),
                                           (7, 7), (8, 8)], key=str)


def test_benchmark_passages(spark, odd_docs):
    item, short = invented(7, [3], 9000)[0], "only four words here"
    values = [f"before {item} after", item.upper(), "unrelated words " * 9, f"x {short} y",
              item.replace(" ", " so ", 1), None]
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "")], "item_id long, text string")
    got = {r.id: r for r in decontamination.contamination(texts(spark, values), items, gap=1).collect()}
    assert [(got[i].n_hit, got[i].items) for i in range(6)] == [
        (36, ["1"]), (36, ["1"]), (0, []), (4, ["2"]), (35, ["1"]), (0, [])]
    assert got[4].n_near > 0 and got[0].contaminated and not got[2].contaminated
    assert decontamination.contamination(odd_docs, items).count() == 10
    assert decontamination.contamination(odd_docs, items.limit(0)).filter("contaminated").count() == 0


def test_pieces_equal_the_library(spark, odd_docs, tokenizers):
    from sentencepiece import SentencePieceProcessor
    model = f"{tokenizers}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=model)
    codec = sentencepiece_codec.Codec(sentencepiece_codec.Vocabulary(model))
    rng = random.Random(8)
    letters = [" "] * 5 + list("aeinorstTH\n\t\r;{}()1.▁中é😀\x00")
    for _ in range(5000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 40)))
        ids = [*library.encode(text), 2]
        assert codec.encode(text) == (" ".join(map(str, ids)), library.decode(ids))
    rows = sentencepiece_codec.encode_texts(odd_docs, model).collect()
    assert len(rows) == 10 and {r.token_ids for r in rows if r.id in (3, 4)} == {"2"}


def test_token_blocks_round_trip():
    rng = np.random.default_rng(9)
    for n in (1, 1023, 1024, 5000):
        ids = rng.integers(0, 300, n).astype(np.uint32)
        ids[rng.random(n) < 0.05] = 2**32 - 1
        data = token_files.file_bytes(ids, np.array([(7, n, 1)], dtype=token_files.DOC_INDEX))
        file = token_files.TokenFile(data)
        assert (file.read(0, n) == ids).all() and (file.read(n // 3, n // 2) == ids[n // 3:n // 2]).all()
    assert (token_files.TokenFile(token_files.file_bytes(
        np.full(9, 5, np.uint32), np.zeros(0, token_files.DOC_INDEX))).read(0, 9) == 5).all()


def test_token_files_equal_the_library(odd_docs, tokenizers, scratch, spark):
    from tokenizers import Tokenizer
    path = f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    files = token_files.write_token_files(odd_docs, path, f"{scratch}/ids", end_id=1)
    rows = sorted(token_files.read_token_files(files, f"{scratch}/ids").collect(), key=lambda r: r.start)
    known = [r.id for r in rows if r.id is not None]
    assert len(rows) == 10 and rows[0].id is None and known == sorted(known)
    start, text = 0, {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for r in rows:
        ids = [*library.encode(text[r.id], add_special_tokens=False).ids, 1]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_forgotten_words_are_learned_again(tokenizers, monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_WORDS", 3)
    with open(f"{tokenizers}/word_bpe_49k.json", encoding="utf-8") as f:
        coder = token_files.WordTokenizer(f.read())
    values = [b"one two three", b"four five", b"two six one", b"seven one", b"four two"]
    whole = [coder.tokenizer.encode(v.decode(), add_special_tokens=False).ids for v in values]
    assert [np.frombuffer(coder.encode([v])[0], coder.kind).tolist() for v in values] == whole


def test_new_words_are_encoded_together(tokenizers):
    with open(f"{tokenizers}/word_bpe_49k.json", encoding="utf-8") as f:
        coder = token_files.WordTokenizer(f.read())
    library, sent = coder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return library.encode_batch_fast(texts, **options)

    coder.tokenizer = Counting()
    # The second text is made up to hold the character that parts joined words.
    for value in (" ".join(f"word{i}, it's" for i in range(999)), "a\x01b \x01 c\x01\x01 d \u0301e"):
        sent.clear()
        ids = np.frombuffer(coder.encode([value.encode()])[0], coder.kind).tolist()
        assert ids == library.encode(value, add_special_tokens=False).ids
        assert len(sent) < 10


def test_secret_formats_and_random_strings(spark, odd_docs):
    # All made up for the test: no real credentials.
    rng = random.Random(10)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"

    def key():
        return "".join(rng.choices(alphabet, k=32))

    words = ["customer", "account", "number", "delivery", "address", "invoice", "payment", "default", "handler"]
    samples = spark.createDataFrame(
        [(key(), True) for _ in range(600)] + [("_".join(rng.choices(words, k=3)), False) for _ in range(600)],
        "value string, random boolean")
    model = secrets.train(samples)
    hits = [model.margin(key()) >= 0.5 for _ in range(200)]
    false = [model.margin("_".join(rng.choices(words, k=4))) >= 0.5 for _ in range(200)]
    assert sum(hits) >= 195 and sum(false) <= 2  # on strings not trained on
    secret = key()
    text = f'API_Key = "abc123xyz" then AKIA{"Q" * 16} and {"0f" * 12} or {secret} but payment_invoice_number'
    row = secrets.find_secrets(texts(spark, [text]), samples=samples).first()
    assert [(secrets.KINDS[s.kind], text[s.start:s.end]) for s in row.secrets] == [
        ("assign", 'API_Key = "abc123xyz'), ("access", "AKIA" + "Q" * 16), ("hex", "0f" * 12), ("random", secret)]
    assert secrets.find_secrets(odd_docs).count() == 10


def test_captures_round_trip(spark, scratch):
    # Made-up pages; 2, 4 and 5 have one payload, 6 and 7 are empty.
    html = {1: "<p>é</p>", 2: "same", 3: "HTTP\r\n\r\nWARC/1.1\r\n", 4: "same", 5: "same", 6: None, 7: ""}
    pages = spark.createDataFrame([(i, f"http://x.test/{i}", h) for i, h in html.items()],
                                  "page_id long, url string, html string")
    warc.write_captures(pages, f"{scratch}/warc")
    rows = {int(r.record_id.split(":")[-1]): r for r in warc.read_captures(spark, f"{scratch}/warc").collect()}
    refers = {2: 5, 4: 5, 6: 7}
    assert set(rows) == set(html)
    for i, h in html.items():
        payload, r = (h or "").encode(), rows[i]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload_bytes == len(payload) and r.uri == f"http://x.test/{i}"
        assert r.type == ("revisit" if i in refers else "response")
        assert r.refers_to == (f"urn:capture:{refers[i]}" if i in refers else None)
        assert r.request.http_head.startswith("GET ") and len(r.metadata) == 1
        if i not in refers:
            assert bytes(r.payload) == payload


def test_scores(spark, odd_docs):
    values = invented(11, [5] * 60)
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    rows = {r.id: r for r in suffix_tree.score_texts(texts(spark, values), held).collect()}
    tokens = {i: [*WORD.findall(v), None] for i, v in enumerate(values)}
    out = {i for i in tokens if zlib.crc32(str(i).encode()) % 5 == 1}
    count = Counter(t for i, ts in tokens.items() if i not in out for t in ts)
    total = sum(count.values())
    for i, ts in tokens.items():
        expected = sum(np.log10((count[t] + 0.5) / (total + 0.5 * (len(count) + 1))) for t in ts)
        assert rows[i].held_out == (i in out) and rows[i].n_tokens == len(ts)
        assert rows[i].base_score == pytest.approx(expected)
    # Text like the corpus is likelier than text of the same length unlike it.
    strange = values[:40] + ["qzx vkj " * 30]
    scored = {r.id: r.score / r.n_tokens for r in suffix_tree.score_texts(texts(spark, strange), F.col("doc_id") >= 39).collect()}
    assert scored[39] > scored[40] + 1
    assert suffix_tree.score_texts(odd_docs, F.lit(False)).count() == 10
    assert suffix_tree.score_texts(odd_docs.limit(0), F.lit(False)).count() == 0


def test_scores_do_not_depend_on_partitions(spark):
    docs = texts(spark, invented(12, [6] * 80))
    held = F.col("doc_id") % 5 == 1
    one, many = [{r.id: r.score for r in suffix_tree.score_texts(docs.repartition(n), held).collect()} for n in (1, 7)]
    assert one == pytest.approx(many)


def test_stored_blocks_are_smaller_than_their_texts():
    values = pa.array(invented(13, [400] * 40))
    batch = pa.RecordBatch.from_arrays([pa.array(range(40)), pa.array([False] * 40), values],
                                       names=["id", "held_out", "text"])
    block, = suffix_tree._blocks(iter([batch]))
    assert block.column("tokens").nbytes < 2 * len(" ".join(values.to_pylist()).split())
    parts = list(suffix_tree._count_contexts(3)(iter([block])))
    codes = [suffix_tree._context_codes(p.column("codes")[0].as_py(), p.column("counts")[0].as_py()) for p in parts]
    assert sum(p.column("codes").nbytes for p in parts) < 5 * sum(len(c) for c, _ in codes)
    assert sum(int(n.sum()) for _, n in codes) == sum(len(v) + 2 for v in values.to_pylist())  # a space and an end


def test_scores_depend_on_the_order_of_words(spark):
    ordered = "one two three four five six seven eight nine ten"
    mixed = "four one nine three ten two eight five seven six"
    docs = texts(spark, [ordered] * 300 + [mixed])
    rows = {r.id: r for r in suffix_tree.score_texts(docs, F.col("doc_id") >= 299).collect()}
    assert rows[299].base_score == pytest.approx(rows[300].base_score)
    assert rows[299].score > rows[300].score + 5


def test_rare_contexts_are_learned_from_large_corpora(spark):
    common = " ".join(f"w{i % 997}" for i in range(20_000))
    docs = texts(spark, [common] * 35 + ["xqzjk"] * 20 + ["xqzjk", "xzqjk"])
    rows = {r.id: r for r in suffix_tree.score_texts(docs, F.col("doc_id") >= 55).collect()}
    assert rows[55].score > rows[56].score + 2


def test_random_keys_are_found_without_samples(spark):
    # All made up for the test: no real credentials.
    rng = random.Random(21)
    upper, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    alphabets = [upper + upper.lower() + digits, upper + upper.lower() + digits + "+/", upper + "234567",
                 upper + digits, digits + "ABCDEF"]
    keys = ["".join(rng.choices(a, k=32)) for a in alphabets for _ in range(100)]
    names = ["getCustomerAccountNumber", "MAX_CONNECTION_POOL_SIZE", "internationalization", "src/main/java/org/apache"]
    found = {r.id: len(r.secrets) for r in secrets.find_secrets(texts(spark, [f"see {v} there" for v in keys + names])).collect()}
    for i in range(0, len(keys), 100):
        assert sum(found[k] > 0 for k in range(i, i + 100)) >= 97
    assert not any(found[i] for i in range(len(keys), len(keys) + len(names)))


def test_passages_near_repeated_words(spark):
    items = spark.createDataFrame([(1, "aa bb cc")], "item_id long, text string")
    docs = texts(spark, ["aa bb x bb y z cc", "cc aa bb bb x x x cc", "aa bb cc"] + ["bb cc bb cc"] * 3)
    got = {r.id: r for r in decontamination.contamination(docs.coalesce(1), items, gap=2).collect()}
    assert [(got[i].n_near, got[i].n_hit) for i in range(4)] == [(1, 0), (0, 0), (0, 3), (0, 0)]


def test_vocabulary_is_judged_alike_at_every_length(spark):
    rng = random.Random(5)
    docs = [" ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))
            for vocabulary in (40, 3000) for n in (450, 1000, 20_000)]
    found = quality_rules.add_signals(texts(spark, [*docs, "a b a", "", None])).collect()
    vocabulary = next(r for r in quality_rules.RULES if r.name == "vocabulary")
    for text, row in zip([*docs, "a b a", "", ""], sorted(found, key=lambda r: r.doc_id)):
        words = text.split()
        assert row.n_fresh_words == sum(len(set(words[i:i + 500])) for i in range(0, len(words), 500))
    votes = spark.createDataFrame(found).orderBy("doc_id").select(vocabulary.vote()).collect()
    assert [v[0] for v in votes[:6]] == [-1] * 3 + [1] * 3


def test_short_texts_do_not_pass_the_quality_stage(spark):
    rng = random.Random(2)
    words = ["marked", "training", "rivers", "stone", "clouds", "of the", "and", "to a", "in", "that", "with"]
    good = ["\n".join("The " + " ".join(rng.choices(words, k=12)) + "." for _ in range(8)) for _ in range(40)]
    short = "The river and the stone of the cloud were marked with a word that we have to know."
    docs = texts(spark, good + [short])
    assert quality_rules.label_quality(docs).filter("doc_id = 40").first().quality >= 0.5
    assert {r.doc_id for r in corpus_pipeline.keep_good_texts(spark, docs, "").collect()} == set(range(40))


def test_remnants_of_copies_go(spark):
    """Of made-up near copies only the first stays whole; little is left of the others, so they go."""
    (base,) = invented(9, [40])
    other, short = invented(10, [40, 1])
    docs = spark.createDataFrame([(1, base), (2, base + "\nOne more line here."), (3, other), (4, short), (5, None),
                                  (6, base + "\n" + " ".join(f"new{i}" for i in range(30)))],
                                 "doc_id long, text string").withColumn("n_chars", F.length("text"))
    left = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert set(left) == {1, 3, 4, 5, 6} and left[1].text == base
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in left.values())
