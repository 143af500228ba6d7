"""The corpus queries on whole tables: their digests on made-up odd rows, and empty tables."""

import base64
import re
import zlib
from hashlib import sha1, sha256

import pytest

from jobshore.llm import queries, warc

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = " ".join(f"passage{i}" for i in range(60))


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    """A folder with small made-up tables, and one with empty ones."""
    base = "The quick brown fox jumps over the lazy dog while seven wizards brew a potion of old red wine."
    docs = [(1, base), (2, base), (3, None), (4, ""), (5, f"start {PASSAGE} end"), (6, " \n\t "), (7, "a b c"),
            (8, "Ünïcode 中文 😀 text\x00with odd\x1ccharacters, password: hunter22"), (-9, PASSAGE.upper())]
    pages = [(1, "u", "<p>one</p>"), (-2, "u", "<p>one</p>"), (None, None, "<p>lost</p>"), (4, "u v", None),
             (5, "u", ""), (6, "u", "é" * 200_000)]
    folders = []
    for n in (None, 0):
        folder = str(tmp_path_factory.mktemp("tables"))
        for name, rows, schema in (
                ("documents", [(i, t, "en", "web", 0) for i, t in docs], DOCUMENTS),
                ("pages", pages, "page_id long, url string, html string"),
                ("benchmark", [(7, PASSAGE), (8, None), (9, "a b c"), (10, "")], "item_id long, text string")):
            spark.createDataFrame(rows[:n], schema).write.parquet(f"{folder}/{name}.parquet")
        folders.append(folder)
    return *folders, dict(docs), {i: h or "" for i, _, h in pages}


def test_archived_pages(spark, odd_tables):
    folder, _, _, pages = odd_tables
    found = {r.page_id: r for r in queries.archived_pages(spark, folder).collect()}
    assert set(found) == set(pages)
    for page, html in pages.items():
        last = max((p for p, h in pages.items() if h == html and p is not None), default=None)
        r = found[page]
        assert r.payload_digest == base64.b32encode(sha1(html.encode()).digest()).decode()
        assert r.payload_bytes == len(html.encode())
        assert (r.record_type, r.refers_to) == (("response", None) if page in (last, None) else ("revisit", last))


def test_many_records_are_read_in_time_that_grows_with_them():
    """Members of one large archive, packed and plain, whole and cut off."""
    one = [warc.capture_records(str(i), "u", b"x" * 50 * i, None) for i in range(300)]
    data = b"".join(one)
    blocks = [block for _, block in warc._records(memoryview(data))]
    assert len(blocks) == 900 and max(map(len, blocks)) > 50 * 299
    plain = b"".join(warc._members(memoryview(data)))
    assert [b for _, b in warc._records(memoryview(plain))] == blocks
    assert len(list(warc._records(memoryview(data[:-5])))) in (899, 900)


def test_contamination_and_shards(spark, odd_tables):
    folder, _, docs, _ = odd_tables
    found = {r.doc_id: r for r in queries.benchmark_contamination(spark, folder).collect()}
    assert {i: (r.n_hit, r.n_items, r.contaminated) for i, r in found.items() if r.n_hit} == {
        5: (60, 1, True), -9: (60, 1, True), 7: (3, 1, True)}
    assert found[5].items_sha256 == sha256(b"7").hexdigest() and found[1].items_sha256 == sha256(b"").hexdigest()
    shards = {r.doc_id: r for r in queries.byte_shards(spark, folder, shards=3).collect()}
    for i, text in docs.items():
        assert (shards[i].size, shards[i].text_crc32) == (len((text or "").encode()) + 8, zlib.crc32((text or "").encode()))
    slots = sorted((r.shard, r.slot) for r in shards.values())
    assert all(slot == 0 or (shard, slot - 1) in slots for shard, slot in slots)


def test_codes_and_secrets(spark, odd_tables, tokenizers):
    import sentencepiece
    from tokenizers import Tokenizer
    folder, _, docs, _ = odd_tables
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")
    for r in queries.sentencepiece_round_trip(spark, folder, tokenizers).collect():
        ids = pieces.encode(docs[r.doc_id] or "", add_eos=True)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == sha256(pieces.decode(ids).encode()).hexdigest()
    words, start = Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json"), 0
    for r in sorted(queries.token_id_files(spark, folder, tokenizers).collect()):
        ids = [*words.encode(docs[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens) == (start, len(ids))
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)
    secrets = {r.doc_id: r for r in queries.secret_spans(spark, folder).collect()}
    span = re.search("password: hunter22", docs[8]).span()
    assert secrets[8].n_assign == 1 and secrets[8].base_sha256 == sha256(f"assign:{span[0]}:{span[1]}".encode()).hexdigest()


@pytest.mark.parametrize("name", ["quality_labels", "byte_shards", "repeated_lines_removed", "near_duplicates",
                                  "benchmark_contamination", "sentencepiece_round_trip", "token_id_files",
                                  "secret_spans", "archived_pages", "text_scores"])
def test_empty_tables(spark, odd_tables, name):
    assert getattr(queries, name)(spark, odd_tables[1]).count() == 0
