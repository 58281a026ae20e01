"""Packing, chat formatting, decontamination and the trained models."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from salesdeck.llm import chat, decontaminate, language, packing, quality, scoring

SCHEMA = "doc_id bigint, text string, item_id string, score string, lang string"
# made up for the tests: nulls, blanks, control strings of the tokenizer, a long text
TEXTS = [None, "", "One two, three.", "<|endoftext|> and <|ENDOFTEXT|>", "Don't\x1cstop", "long words " * 9000, "12345 ***", "é"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "x", None) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_plans_place_every_piece_once():
    draw = random.Random(1)
    for _ in range(200):
        capacity = draw.choice([10, 50, 4096])
        counts = {draw.randint(1, capacity): draw.randint(1, 60) for _ in range(draw.randint(0, 50))}
        filled, seen = {}, Counter()
        for length, start, stop, sequence, each, offset in packing.plan_sequences(counts, capacity):
            for rank in range(start, stop):
                seen[length] += 1
                filled.setdefault(sequence + (rank - start) // each, []).append((offset + (rank - start) % each * length, length))
        assert seen == Counter(counts)
        for pieces in filled.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= capacity


def test_packed_documents_hold_their_tokens(spark, docs, empty, sf001):
    from tokenizers import Tokenizer

    path = packing.word_tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    more = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(80)
    for table in (docs.select("doc_id", "text"), more):
        texts = dict(table.collect())
        pieces = packing.pack_documents(table, path, capacity=512).collect()
        ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in texts.items()}
        lengths = Counter()
        for p in pieces:
            lengths[p["doc_id"]] += p["length"]
            part = ids[p["doc_id"]][p["start"]:p["start"] + p["length"]]
            assert p["start"] == 512 * p["piece"] and p["ids_crc32"] == zlib.crc32(part.tobytes())
        assert lengths == Counter({i: len(x) for i, x in ids.items()})
        assert len({p["sequence_id"] for p in pieces}) <= 1.1 * sum(lengths.values()) / 512 + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_conversations_read_back(spark):
    # made-up turns that contain control strings, this template's own included
    said = ["<|end|><|turn|>", "</s>[INST] ok [/INST]", "<~|a<", "|", "", None, "Zwei\nZeilen é 😀 ", " x"]
    rows = [(1, i, "assistant" if i % 2 else "us|er", t) for i, t in enumerate(said)]
    rows += [(2, 0, "user", "only"), (2, 0, "user", "only"), (None, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = {r["conv_id"]: r for r in chat.format_conversations(table, path).collect()}
    assert chat.read_turns(found[1]["formatted"]) == [(r[2], r[3] or "") for r in rows[:8]]
    learned = chat.masked_texts(chat.chat_tokenizer(path), np.array(found[1]["input_ids"]), np.array(found[1]["loss_mask"]))
    assert learned == [t for t in said[1::2] if t]
    assert chat.read_turns(found[2]["formatted"]) == [("user", "only")] * 2 and chat.read_turns(found[None]["formatted"]) == [("", "")]
    assert chat.conversation_digests(table.limit(0), path).count() == 0


def test_digests_of_conversations_match_plain_python(spark):
    """The conversations are made up for the test."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    chats = {1: [("user", "Hi </s> there"), ("assistant", "Hello <|im_end|>\n"), ("user", ""), ("assistant", "ça va ? 🙂")],
             2: [("assistant", "[INST] only [/INST]")], 3: [("user", "no answer")]}
    rows = [(i, n, role, text) for i, turns in chats.items() for n, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "lost"), (None, 1, "assistant", "found")]
    table = spark.createDataFrame(rows[::-1], "conv_id bigint, turn bigint, role string, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def digests(turns):
        learned = "".join(text for role, text in turns if role == "assistant")
        return len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned), sha(learned)

    found = sorted((tuple(r)[:5] for r in chat.conversation_digests(table, path).collect()), key=str)
    alone = [(None, *digests([(role, text)])) for _, _, role, text in rows[-2:]]
    assert found == sorted([*alone, *((i, *digests(turns)) for i, turns in chats.items())], key=str)


def slow_closest(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row), row.index(min(row))


def test_bit_parallel_distance_matches_the_table():
    draw = random.Random(2)
    for _ in range(500):
        item, text = ("".join(draw.choices("abc", k=draw.randint(low, 25))) for low in (1, 0))
        assert decontaminate.closest_end(item, text) == slow_closest(item, text)


def test_edited_benchmark_items_are_found(spark, docs, empty):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch from a quiet hill"
    bench = spark.createDataFrame([(9, item), (8, None), (7, "a fox")], "item_id bigint, text string")
    edited = "Intro.  " + item.upper().replace("BROWN", "BRWN").replace(" ", "\n ") + " after"
    rows = [(1, edited), (2, item[:60]), (3, item.replace("quick", "slow").replace("lazy", "big")), (4, None), (5, "It was (A  fox)."), (6, item * 2), (7, "a foxglove, pizza fox")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = decontaminate.benchmark_hits(table, bench).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found) == [(1, 9, 1), (5, 7, 0), (6, 9, 0), (6, 9, 0)]
    span = next(r for r in found if r["doc_id"] == 1)
    assert edited[span["start"]:span["end"]].startswith("THE") and edited[span["start"]:span["end"]].endswith("HILL")
    assert {r["doc_id"] for r in decontaminate.without_benchmark(table, bench).collect()} == {2, 3, 4, 7}
    assert decontaminate.without_benchmark(docs, bench).columns == docs.columns
    assert decontaminate.benchmark_hits(empty, bench).count() == 0 and decontaminate.benchmark_hits(docs, bench.limit(0)).count() == 0


def test_languages_on_held_out_documents(spark, sf01, docs, empty):
    found = {r["doc_id"]: r for r in language.document_languages(spark, sf01).collect()}
    truth = dict(duckdb.sql(f"SELECT doc_id, lang FROM '{sf01}/documents.parquet'").fetchall())
    held = [i for i in truth if zlib.crc32(str(i).encode()) % 3 == 1]
    assert sum(found[i]["lang_pred"] == truth[i] for i in held) > 0.99 * len(held)
    assert sum(r["rejected"] for r in found.values()) < 0.01 * len(found)
    models = language.learn_languages(spark.read.parquet(f"{sf01}/documents.parquet"), sample_docs=50)
    odd = {r["doc_id"]: r for r in language.identify_languages(docs, models).collect()}
    assert [i for i, r in odd.items() if r["lang_pred"] == "und"] == [0, 1, 6] and all(odd[i]["rejected"] for i in (0, 1, 6))
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    assert language.in_known_languages(docs, models).columns == docs.columns and language.identify_languages(empty, models).count() == 0


def test_few_labels_still_reject_other_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang = 'en' and length(text) > 200")
    odd = [(-i, "Qx", "en") for i in range(1, 12)]  # made up: short labelled texts unlike any other
    few = docs.orderBy("doc_id").limit(50).select("doc_id", "text", "lang")
    limit = language.learn_languages(few).limit
    models = language.learn_languages(few.unionByName(spark.createDataFrame(odd, few.schema)))
    assert 1 < limit < 4 and abs(models.limit - limit) < 0.2
    other = "Съешь же ещё этих мягких французских булок, да выпей чаю. " * 3
    table = spark.createDataFrame([(-1, other)], "doc_id bigint, text string").unionByName(docs.select("doc_id", "text"))
    kept = {r["doc_id"] for r in language.in_known_languages(table, models).collect()}
    assert -1 not in kept and len(kept) > 0.95 * docs.count()


def test_character_models_are_distributions():
    text = "abracadabraabbacabradab" * 3
    models = language.fit({"x": np.unique(language.grams(text), return_counts=True)})
    for context in ("bra", "zzz", "aab"):
        chance = [math.exp(-4 * models.cross_entropies(context + c)[0] + 3 * models.cross_entropies(context)[0]) for c in "abcdr"]
        assert 0.8 < sum(chance) < 1.0001


def test_quality_on_held_out_labels(spark, sf01, docs, empty):
    found = {r["doc_id"]: r for r in quality.document_quality(spark, sf01).collect()}
    labels = dict(duckdb.sql(f"SELECT doc_id, quality FROM '{sf01}/labels.parquet'").fetchall())
    held = [i for i in labels if i in found and found[i]["held_out"]]
    assert sum(found[i]["predicted"] == labels[i] for i in held) > 0.97 * len(held)
    assert len(found) == 10_000 and all(0 <= r["score"] <= 1 for r in found.values())
    table = spark.read.parquet(f"{sf01}/documents.parquet")
    model = quality.learn_quality(table, spark.read.parquet(f"{sf01}/labels.parquet"), sample_docs=500)
    assert quality.score_quality(docs, model).where("score is not null").count() == len(TEXTS)
    assert quality.score_quality(empty, model).count() == 0
    unlearned = quality.learn_quality(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {r["score"] for r in quality.score_quality(docs, unlearned).collect()} == {0.5}


def test_scores_against_exact_counts(spark, sf001, docs, empty):
    found = {r["doc_id"]: r for r in scoring.document_scores(spark, sf001).collect()}
    texts = duckdb.sql(f"SELECT doc_id, text FROM '{sf001}/documents.parquet'").fetchall()
    tokens = {i: [*t.encode().lower().split(), None] for i, t in texts}
    counts = Counter(w for i, ws in tokens.items() if not found[i]["held_out"] for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["n_known"] == sum(counts[w] > 0 for w in words)
        assert (found[i]["n_tokens"], found[i]["train_tokens"]) == (len(words), total) and found[i]["score"] <= 0
    held = [r for r in found.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    for learned in (F.lit(True), F.lit(False)):
        assert scoring.score_texts(docs, learned).where("score <= 0 and base_score <= 0").count() == len(TEXTS)
        assert scoring.score_texts(empty, learned).count() == 0


def test_filter_reads_back_levels():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 20_000, dtype=np.uint64)
    levels = np.arange(len(keys)) % 5
    read = scoring.filled_filter(keys, levels).level(keys)
    assert (read >= levels).all() and (read == levels).mean() > 0.999


def test_levels_are_close_to_their_counts():
    counts = np.concatenate([np.arange(100_000), 3 ** np.arange(38)])
    read = scoring.LEVEL_COUNTS[scoring.levels_of(counts)]
    assert (read[:16] == counts[:16]).all() and (np.abs(read - counts) <= 0.05 * counts).all()


def test_scores_match_a_model_of_plain_counts(spark, sf001):
    """Pairs and words counted in dictionaries; and the chances of all next words add to 1."""
    found = {r["doc_id"]: r for r in scoring.document_scores(spark, sf001).collect()}
    texts = duckdb.sql(f"SELECT doc_id, text FROM '{sf001}/documents.parquet'").fetchall()
    tokens = {i: [None, *t.encode().lower().split(), None] for i, t in texts}
    learned = [words for i, words in tokens.items() if not found[i]["held_out"]]
    words, pairs = Counter(w for ws in learned for w in ws[1:]), Counter(p for ws in learned for p in zip(ws, ws[1:]))
    total, prior = sum(words.values()) + 0.5 * (len(words) + 1), scoring.PRIOR * math.sqrt(len(words) + 1)
    near = 0
    for i, ws in tokens.items():
        score = sum(math.log10((pairs[v, w] + prior * (words[w] + 0.5) / total) / (words[v] + prior)) for v, w in zip(ws, ws[1:]))
        near += found[i]["score"] == pytest.approx(score, rel=0.005)
    assert near >= 0.99 * len(tokens)
    sums = Counter()
    for (v, _), n in pairs.items():
        sums[v] += scoring.LEVEL_COUNTS[scoring.levels_of(np.array([n]))][0]
    off = [abs((sums[v] + prior) / (n + prior) - 1) for v, n in words.items()]
    assert max(off) < 0.05 and sum(x < 0.01 for x in off) > 0.99 * len(off)


def test_filters_grow_with_their_keys():
    keys = np.random.default_rng(4).integers(0, 1 << 63, 600_000, dtype=np.uint64)
    for count in (0, 1000, 300_000):
        filled = scoring.filled_filter(keys[:count], np.ones(count, np.int64))
        assert (filled.level(keys[:count]) >= 1).all() and (filled.level(keys[300_000:]) > 0).mean() < 0.01


def test_a_pair_seen_once_counts(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [(0, " ".join(words)), (1, " ".join(words[::-1])), (2, "w3 w4 w5 w6"), (3, "w3 w5 w9 w6")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    score = {r["doc_id"]: r["score"] for r in scoring.score_texts(docs, F.col("doc_id") < 2).collect()}
    assert score[2] > score[3] + 0.5
