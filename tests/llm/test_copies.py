"""Exact copies, near-copies, repeated passages and shards against brute force."""

import hashlib
import tracemalloc
import zlib
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import xxhash

from salesdeck.llm import components, exact, passages, sharding, simhash

SCHEMA = "doc_id bigint, text string, size int, shard string, component_id string"
PROSE = " ".join(f"word{i} and{i % 7} more{i % 11}" for i in range(60))
# made up for the tests: nulls, blanks, repeats, a long text, letters outside ASCII
TEXTS = ["a b", " a  b", "a\tb", "a b ", None, "", "Ünï cödé", "x" * 70_000, PROSE, PROSE + " end", PROSE, "A b", "one"]
ROWS = [(i, t, 1, "s", None) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_match_the_sql_statement(spark, sf001, odd):
    for folder in (sf001, odd):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
        expected = sorted(con.execute(exact.EXACT_COPY_REPORT_SQL).fetchall())
        assert sorted(map(tuple, exact.exact_copy_report(spark, folder).collect())) == expected


def test_exact_copies_of_odd_rows(docs, empty):
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact.exact_copies(docs).collect()}
    assert found[2] == (0, 2, False) and found[0] == (0, 2, True)  # one tab is one space; a leading space counts
    assert found[5] == (4, 2, False) and found[10] == (8, 2, False) and found[11] == (11, 1, True)
    assert len(found) == len(TEXTS) and exact.exact_copies(empty).count() == 0


def test_exact_copies_without_ids(spark):
    rows = [(None, "a"), (None, "a"), (None, "b"), (3, "b"), (5, "b")]
    found = exact.exact_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["kept"]) for r in found) == [
        (0, 0, True), (0, 0, True), (0, 3, False), (3, 3, True), (5, 3, False)]


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0


def slow_components(nodes, linked):
    smallest = {n: n for n in nodes}
    while True:
        new = {a: min(smallest[b] for b in nodes if a == b or linked(a, b)) for a in nodes}
        if new == smallest:
            return new
        smallest = new


def test_near_copies_match_brute_force(docs, empty):
    rows = simhash.near_copies(docs).collect()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    assert prints == {i: slow_fingerprint(t) for i, t in enumerate(TEXTS)}
    expected = slow_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected
    assert simhash.near_copies(empty).count() == 0


def test_fingerprints_up_to_three_bits_apart_share_a_key():
    draw = np.random.default_rng(5)
    prints = draw.integers(0, 1 << 63, 3000, dtype=np.uint64)
    others = prints.copy()
    for i in range(len(others)):
        for bit in draw.choice(64, i % 4, replace=False):
            others[i] ^= np.uint64(1 << int(bit))
    keys = lambda values: set(zip(*(x.tolist() for x in simhash.candidate_keys(values))))
    assert {row for row, _ in keys(prints) & keys(others)} == set(range(len(prints)))


def test_spanning_links_connect_what_all_pairs_connect():
    draw = np.random.default_rng(6)
    members = np.unique(draw.integers(0, 1 << 12, 300, dtype=np.uint64))
    left, right = simhash.spanning_links(members, 1)
    assert len(left) < len(members)
    pairs = {frozenset(p) for p in zip(left.tolist(), right.tolist())}
    nodes = members.tolist()
    assert slow_components(nodes, lambda a, b: frozenset((a, b)) in pairs) == slow_components(
        nodes, lambda a, b: (a ^ b).bit_count() <= 1)


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = dict(components.smallest_reachable(spark.createDataFrame(edges, "x bigint, y bigint")).collect())
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 120)}, 201: 200}


def test_passages_repeat_across_documents(spark, empty):
    sentences = lambda name, n: " ".join(f"{name}{i} has eight words in every one sentence." for i in range(n))
    shared = sentences("Shared", 6)
    rows = [(1, sentences("A", 3) + " " + shared, "x"), (2, shared.upper() + "\n" + sentences("B", 4), "y"),
            (3, sentences("C", 9), None), (4, None, None), (5, "Short. Short.", None), (6, sentences("D", 2) + shared + shared, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start string")
    found = sorted(map(tuple, passages.repeated_passages(docs).collect()))
    texts = {r[0]: r[1] for r in rows}
    assert [i for i, _, _ in found] == [2, 6]
    assert texts[2][found[0][1]:found[0][2]].strip() == shared.upper()
    cleaned = {r["doc_id"]: r["text"] for r in passages.without_repeated_passages(docs).collect()}
    assert cleaned[2].strip() == sentences("B", 4) and [cleaned[i] for i in (1, 3, 4, 5)] == [texts[i] for i in (1, 3, 4, 5)]
    assert passages.repeated_passages(empty).count() == 0


def test_cut_documents_keep_their_columns_whatever_their_names(spark):
    passage = " ".join(f"word{i}" for i in range(55))
    docs = spark.createDataFrame([(1, f"first {passage}", 7, "a"), (2, f"second {passage}", 8, None), (None, None, 9, "c")],
                                 "doc_id bigint, text string, _cut_id bigint, _cuts string")
    cut = passages.without_repeated_passages(docs)
    assert cut.columns == docs.columns
    assert {(r[0], (r[1] or "").strip(), r[2], r[3]) for r in cut.collect()} == {
        (1, f"first {passage}", 7, "a"), (2, "second", 8, None), (None, "", 9, "c")}


def test_a_passage_may_follow_text_without_a_full_stop(spark):
    passage = "A passage that opens with quite a long first sentence of some twenty words, " + "one clause after another " * 8 + "and ends. " + "It goes on for a while. " * 3
    rows = [(1, "Some text that breaks off, " + passage), (2, "Another | unfinished | table " + passage + "Own words.")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [(r["doc_id"], rows[1][1][r["start"]:r["end"]].strip()) for r in found] == [(2, passage.strip())]


def test_a_passage_is_found_wherever_it_is_cut(spark):
    passage = " ".join(f"word{i}" for i in range(55))
    rows = [(1, f"one long sentence before {passage} and after it"), (2, f"other words {passage} without any full stop"),
            (3, "again " * 100)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: rows[r["doc_id"] - 1][1][r["start"]:r["end"]].strip() for r in found} == {
        2: passage, 3: ("again " * 70).strip()}


def check_shards(rows, shards, slack):
    sizes, slots = {}, {}
    for r in rows:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(sizes.values()) / shards
    assert len(sizes) == shards and max(abs(s - mean) for s in sizes.values()) <= 0.02 * mean + slack


def test_chunks_of_texts_are_unpacked_one_at_a_time(monkeypatch):
    monkeypatch.setattr(passages, "CHUNK_CHARS", 100_000)
    monkeypatch.setattr(passages, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    texts = [" ".join(f"w{i * j % 997}" for j in range(4000)) for i in range(400)]
    docs = pa.record_batch({"doc_id": pa.array(range(400)), "text": pa.array(texts)})
    chunks = pa.Table.from_batches(passages._chunks([docs])).combine_chunks()

    def peak(count: int) -> int:
        (batch,) = chunks.slice(0, count).to_batches()
        tracemalloc.start()
        for _ in passages._asked([batch], 30, 6):
            pass
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    peak(1)
    assert chunks.num_rows > 60 and peak(chunks.num_rows) < 1.3 * peak(3)


def test_shards_have_near_equal_bytes(spark, sf01, sf001):
    for folder in (sf01, sf001):
        rows = sharding.document_shards(spark, folder).collect()
        texts = dict(duckdb.sql(f"SELECT doc_id, text FROM '{folder}/documents.parquet'").fetchall())
        assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
            i: (len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in texts.items()}
        check_shards(rows, 24, max(r["size"] for r in rows))


def test_one_text_on_most_rows_is_split_between_shards(spark, docs, empty):
    copies = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, concat('own ', id), 'the same text') as text")
    check_shards(sharding.shard_by_bytes(copies, 7).collect(), 7, 30)
    assert sharding.shard_by_bytes(docs, 3).count() == len(TEXTS) and sharding.shard_by_bytes(empty, 3).count() == 0


def test_digest_is_that_of_the_normalised_text(spark, sf001):
    row = exact.exact_copy_report(spark, sf001).where("doc_id = 5").first()
    text = duckdb.sql(f"SELECT text FROM '{sf001}/documents.parquet' WHERE doc_id = 5").fetchall()[0][0]
    assert row["text_sha256"] == hashlib.sha256(" ".join(text.split()).encode()).hexdigest()
