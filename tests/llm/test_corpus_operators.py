"""Corpus operators against brute force, on made-up rows that include odd ones."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airlake.llm import (
    decontaminate, packing, quality_ledger, quotations, shard_table, simhash, suffix_dedup, token_counts, toxicity, warc,
)
from airlake.operators.components import connected_components

DOC = "doc_id long, text string, fingerprint string, row int"


def make(spark, texts):
    """Documents with two extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in texts.items()], DOC)


@pytest.fixture(scope="module")
def texts():
    g = random.Random(3)
    words = ["".join(g.choices("abcdefgé", k=g.randint(2, 9))) for _ in range(2000)]

    def some(n):
        return " ".join(g.choices(words, k=n))

    shared = [some(n) for n in (36, 40, 60, 200)]
    docs = {i: some(g.randint(0, 60)) + g.choice(shared)[g.randint(0, 20):] + some(g.randint(0, 9)) for i in range(80)}
    near = docs[7].split()
    near[3] = "changed"
    return docs | {
        100: None, 101: "", 102: "a" * 450, 103: "ab" * 300, 104: docs[5], 105: " ".join(near), 106: " \n\t ",
        107: "É x² <|endoftext|> DON'T  \n\n 12,5 日本語 $$ &", 108: some(5000), 109: docs[5],
    }


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def brute_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)) if words else 0


def grouped(marks, radius=4):
    root = {i: i for i in marks}

    def top(i):
        return i if root[i] == i else top(root[i])

    for i in marks:
        for j in marks:
            if (marks[i] ^ marks[j]).bit_count() <= radius:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in marks}


def test_near_duplicates(spark, texts):
    marks = {i: brute_fingerprint(t) for i, t in texts.items()}
    want = {i: (f"{marks[i]:016x}", c) for i, c in grouped(marks).items()}
    assert {r[0]: (r[1], r[2]) for r in simhash.near_duplicates(make(spark, texts)).collect()} == want
    kept = simhash.drop_near_duplicates(make(spark, texts))
    assert kept.columns == ["doc_id", "text", "fingerprint", "row"]
    assert {r["doc_id"] for r in kept.collect()} == {c for _, c in want.values()}


def test_one_row_stays_of_repeated_rows_and_rows_without_id(spark):
    rows = [(1, "a b c d e", "x", 7)] * 3 + [(None, "a b c d e", "x", 7), (2, "other words stand here", "x", 7), (2, "not at all alike, this one", "y", 7)]
    rows += [(None, "no row of this text has an id", "x", 7)] * 2
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, DOC)).collect()
    assert Counter(map(tuple, kept)) == Counter(set(rows) - {rows[3]})


def test_midpoints_link_what_buckets_link(spark):
    g = random.Random(1)
    values = [v ^ (1 << g.randrange(60)) ^ (1 << g.randrange(60)) for v in (5, 1 << 40) for _ in range(30)]
    values = sorted(set(values) | {g.getrandbits(62) for _ in range(30)})
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    want = grouped({v: v for v in values})
    for limit in (1_000_000, 3):
        found = dict(connected_components(simhash.fingerprint_links(frame, 4, limit)).collect())
        assert {v: found.get(v, v) for v in values} == want


def test_quality_measurements(spark, texts):
    got = {r[0]: tuple(r[1:6]) for r in quality_ledger.quality_decisions(make(spark, texts)).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {p for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for p in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        assert got[i] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))


def test_verdicts_and_costs_of_rules_come_from_the_ledger(spark):
    words = " ".join(f"word{i}" for i in range(25))
    docs = {1: words, 2: "too short", 3: words + " # # #", 4: words + " $ $ $ $", 5: "# # # # #", 6: None, 7: f"{words} {words}"}
    got = {r["doc_id"]: (r["base_failed"], r["kept"], r["only_failure"], r["regained"]) for r in quality_ledger.quality_decisions(make(spark, docs)).collect()}
    assert got == {
        1: (False, True, None, None), 2: (True, False, "too_few_words", 2), 3: (False, False, "many_symbols", 2), 4: (False, False, "many_symbols", 2),
        5: (True, False, None, None), 6: (True, False, "too_few_words", 2), 7: (True, False, "repeated_words", 1),
    }


def test_ablation_counts_documents_of_each_rule(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failures long")
    got = {r["rule"]: (r["failed"], r["failed_alone"]) for r in quality_ledger.ablation(rows, quality_ledger.BASE).collect()}
    assert got == {"too_few_words": (3, 2), "repeated_words": (1, 0)}


def test_shards_share_slots_and_stay_put(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = shard_table.fill_slots(names, 10_007), shard_table.fill_slots(names[:-1], 10_007)
    assert set(Counter(before).values()) <= {1000, 1001}
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 9)
    assert moved < 0.1 * 10_007
    rows = spark.createDataFrame([(1,), (1,), (None,)], "k long")
    placed = shard_table.place_rows(rows, ["k"], names).collect()
    assert len(placed) == 3 and len({r["shard"] for r in placed if r["k"] == 1}) == 1


def test_token_counts_match_the_tokenizer(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.token_counts(make(spark, texts), path).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}


def test_packing(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, room = Tokenizer.from_file(path), 512
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(make(spark, texts), path, room).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        cut = [ids[k : k + room] for k in range(0, len(ids), room)]
        assert sorted(pieces[i]) == [(k, k * room, len(c), zlib.crc32(c.tobytes())) for k, c in enumerate(cut)]
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= room
    empty = make(spark, texts).where("doc_id < 0")
    assert packing.pack_documents(empty, path).count() == 0


def test_plan_is_best_fit_decreasing():
    g = random.Random(5)
    lengths = sorted((g.randint(1, 100) for _ in range(500)), reverse=True)
    rooms = []
    for n in lengths:
        fit = min((r for r in rooms if r >= n), default=None)
        if fit is not None:
            rooms.remove(fit)
        rooms.append((100 if fit is None else fit) - n)
    steps = packing.plan_best_fit(Counter(lengths), 100)
    counts, last = Counter(lengths), 0
    for k, (length, rank, first, each, _) in enumerate(steps):
        after = steps[k + 1][1] if k + 1 < len(steps) and steps[k + 1][0] == length else counts[length]
        last = max(last, first + (after - rank - 1) // each)
    assert last + 1 == len(rooms)


@pytest.fixture()
def many_partitions(spark):
    """Shuffles keep 40 partitions, so that equal suffixes lie on both sides of their edges."""
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("limit", [20_000, 5])
def test_repeated_strings(spark, texts, limit, many_partitions):
    data, seen, want = {i: (t or "").encode() for i, t in texts.items()}, Counter(), {}
    for b in data.values():
        seen.update(b[i : i + 200] for i in range(len(b) - 199))
    for i, b in data.items():
        gone = bytearray(len(b))
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        runs = len(re.findall(rb"\x01+", gone))
        want[i] = (sum(gone), runs, bytes(c for c, g in zip(b, gone, strict=True) if not g))
    done = suffix_dedup.remove_repeats(make(spark, texts), limit).select("doc.doc_id", "cut.*").collect()
    assert {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in done} == want


def test_report_and_texts_without_repeats(spark):
    # Made-up texts; two share a passage of 300 bytes.
    passage = "".join(random.Random(4).choices("abcdefg ", k=300))
    docs = make(spark, {1: f"one{passage}", 2: f"{passage}two", 3: "three", 4: None}).withColumn("a.b", F.lit(1))
    report = {r["doc_id"]: r for r in suffix_dedup.repeat_report(docs).collect()}
    assert {i: (r["n_bytes"], r["n_removed"], r["n_spans"]) for i, r in report.items()} == {
        1: (303, 300, 1), 2: (303, 300, 1), 3: (5, 0, 0), 4: (0, 0, 0)
    }
    assert all(report[i]["kept_sha256"] == hashlib.sha256(t).hexdigest() for i, t in {1: b"one", 2: b"two", 3: b"three", 4: b""}.items())
    left = suffix_dedup.without_repeats(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {1: "one", 2: "two", 3: "three", 4: None}
    assert suffix_dedup.without_repeats(docs.where("doc_id < 0")).count() == 0


def test_benchmark_copies(spark):
    # Made-up benchmark item, an edited copy of it and an unrelated text.
    item = "the quick brown fox jumps over the lazy dog while seven small owls watch from an old tree"
    edited = item.replace("lazy", "sleepy").replace("small ", "").upper()
    texts = {1: f"before it. {item}, after it", 2: f"so {edited}", 3: "the quick brown cat sleeps", 4: None, 5: ""}
    items = spark.createDataFrame([(9, item), (10, None), (11, "two words")], "item_id long, text string")
    got = {r["doc_id"]: r["score"] for r in decontaminate.benchmark_copies(make(spark, texts), items).collect()}
    assert set(got) == {1, 2} and got[1] == 1.0 > got[2] >= 0.6
    assert {r["doc_id"] for r in decontaminate.drop_contaminated(make(spark, texts), items).collect()} == {3, 4, 5}


def test_a_widespread_edited_copy_is_found(spark):
    # Made-up benchmark item; every fifth word of the copy is changed.
    item = [f"word{i}" for i in range(40)]
    copy = " ".join("changed" if i % 5 == 4 else w for i, w in enumerate(item))
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontaminate.benchmark_copies(make(spark, {i: f"{i} {copy}" for i in range(1000)}), items).collect()
    assert {(r["doc_id"], r["score"]) for r in found} == {(i, 0.625) for i in range(1000)}


def test_seeds_miss_no_copy():
    # Made-up copies with random edits.
    g = random.Random(2)
    words = [b"w%d" % i for i in range(60)]
    items = [(i, b" ".join(g.choices(words, k=g.randint(11, 50)))) for i in range(20)]
    seeds = decontaminate.Seeds(items)
    for _ in range(300):
        copy = [w for w in g.choice(items)[1].split() for w in g.choices([[w], [], [b"new"], [w, b"new"]], [17, 1, 1, 1])[0]]
        text = b" ".join(g.choices(words, k=g.randint(0, 30)) + copy + g.choices(words, k=g.randint(0, 30)))
        numbers = seeds.find(text)[0]
        scores = {i: decontaminate.align(item, numbers) / len(item) for i, item in seeds.items}
        assert dict(decontaminate.matches(text, seeds, 0.6)) == {i: s for i, s in scores.items() if s >= 0.6}


def test_toxicity_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.toxicity(docs, labels).where("held_out").join(labels, "doc_id")
    n = {(r["toxic"], r["predicted"]): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > 0.85
    assert n[1, 1] / (n[1, 1] + n.get((0, 1), 0)) > 0.85
    none = toxicity.toxicity(make(spark, {1: None, 2: "x"}), labels.where("doc_id < 0"))
    assert [r["score"] for r in none.collect()] == [0.0, 0.0]


def test_each_word_has_its_own_counts(spark):
    # Made-up texts; the CRC-32 of the two telling words ends in the same 18 bits.
    assert (zlib.crc32(b"venom") ^ zlib.crc32(b"flower302750")) % (1 << 18) == 0
    docs = make(spark, {i: f"the {('flower302750', 'venom')[i % 2]} stands here" for i in range(400)})
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    assert all(r["predicted"] == r["doc_id"] % 2 for r in toxicity.toxicity(docs, labels).collect())


def test_archives_round_trip(spark, scratch):
    # Made-up pages in archives of both versions.
    pages = [(5, b"<p>a\r\n\r\nb</p>"), (3, b"<p>a\r\n\r\nb</p>"), (8, b""), (-2, b""), (9, "é".encode())]
    files = []
    for version, tail, part in ((b"1", b"", pages[:2]), (b"2", b"200 - - 0 f.arc ", pages[2:])):
        block = version + b" 0 made\nnames\n\n"
        file = b"filedesc://f.arc 0.0.0.0 20250101000000 text/plain " + tail + b"%d\n" % len(block) + block
        for key, payload in part:
            body = b"HTTP/1.1 200 OK\r\nX-Key: %d\r\n\r\n" % key + payload
            file += b"http://a.invalid/x y 192.0.2.1 20250102030405 text/html " + tail + b"%d\n" % len(body) + body + b"\n"
        files.append((file,))
    warc.convert_archives(spark.createDataFrame(files, "content binary"), "X-Key", f"{scratch}/warc")
    rows = {r["key"]: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    assert {k: r["refers_to"] for k, r in rows.items()} == {5: 3, 3: None, 8: -2, -2: None, 9: None}
    for key, payload in pages:
        assert rows[key]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[key]["payload_bytes"] == len(payload)
        assert rows[key]["payload"] == (payload if rows[key]["record_type"] == "response" else None)


def test_quotations_name_the_first_speaker(spark):
    # Made-up chat turns.
    turns = [(1, 0, "user", "Hello there!"), (1, 1, "assistant", "Hi.\nHow are you?"), (1, 2, "user", ">> hello THERE\n> how are you\nFine."),
             (1, 3, "assistant", None), (2, 0, "user", "> how are you?\nNot said here"), (None, 1, None, "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {(r["conv_id"], r["turn"]): (r["text"], r["quotes"], r["reply_to"], r["quoted"]) for r in quotations.link_quotations(frame).collect()}
    assert got[1, 2] == ("Fine.", 2, 1, True)
    assert got[1, 3] == ("", 0, 2, False)
    assert got[2, 0] == ("Not said here", 1, None, False)
    assert len(got) == 6


def test_branches_of_a_conversation_stand_in_reply_order(spark):
    # Made-up chat turns: 3 and 5 answer 0, 4 answers 1, and turn 7 is missing.
    texts = {0: "First question", 1: "One answer", 2: "Thanks", 3: "> first question\nAnother answer", 4: "> one answer\nWhy?",
             5: "> First question\nA third", 6: "Good", 8: "New start"}
    frame = spark.createDataFrame([(1, t, "user", x) for t, x in texts.items()], "conv_id long, turn long, role string, text string")
    rows = sorted(quotations.link_quotations(frame).collect(), key=lambda r: r["position"])
    assert [(r["position"], r["turn"], r["thread"], r["depth"]) for r in rows] == [
        (0, 0, 0, 0), (1, 1, 0, 1), (2, 2, 0, 2), (3, 4, 0, 2), (4, 3, 0, 1), (5, 5, 0, 1), (6, 6, 0, 2), (7, 8, 8, 0)
    ]


def test_wrapped_and_nested_quotations_find_their_turn(spark):
    # Made-up chat turns.
    turns = [
        (0, "The boat leaves at nine. Bring warm clothes\nand enough water for two days."),
        (1, "Who else comes along?"),
        (2, "> Bring warm clothes and enough\n> water for two\n> days.\nI will."),
        (3, ">> the boat leaves at nine bring\n>> warm clothes\n> I will\nGood."),
        (4, "> warm clothes and enough\nA part of a sentence names nobody."),
        (5, "> The boat leaves at nine.\n> Who else comes along?\nTwo turns at once."),
        (6, ">> Bring warm clothes\n>\n> Good.\n\n> who else comes along\nAgain."),
    ]
    frame = spark.createDataFrame([(1, t, "user", x) for t, x in turns], "conv_id long, turn long, role string, text string")
    got = {r["turn"]: (r["reply_to"], r["quoted"]) for r in quotations.link_quotations(frame).collect()}
    assert got == {0: (None, False), 1: (0, False), 2: (0, True), 3: (2, True), 4: (3, False), 5: (1, True), 6: (3, True)}


def test_first_speakers_match_a_search_through_all_turns(spark):
    g = random.Random(5)
    said = [(c, t, [" ".join(g.choices("abc", k=g.randint(1, 4))) for _ in range(g.randint(1, 6))]) for c in range(4) for t in range(12)]
    asked = {(c, " ".join(g.choices("abc", k=g.randint(1, 9)))) for c in range(5) for _ in range(60)}
    asked |= {(c, " ".join(units[i:])) for c, _, units in said for i in range(len(units))}
    expected = {}
    for c, t, units in said:
        runs = {" ".join(units[i:j]) for i in range(len(units)) for j in range(i + 1, len(units) + 1)}
        for passage in runs:
            if (c, passage) in asked:
                expected.setdefault((c, passage), t)
    found = quotations.first_speakers(
        spark.createDataFrame(said, "conv_id long, turn long, units array<string>"), spark.createDataFrame(sorted(asked), "conv_id long, passage string")
    )
    assert {(r["conv_id"], r["passage"]): r["source"] for r in found.collect()} == expected


def test_reply_order_matches_a_walk_through_each_conversation(spark):
    g = random.Random(8)
    parents = {(0, t): t - 1 for t in range(40)} | {(c, t): g.randint(-1, t - 1) for c in range(1, 6) for t in range(25) if g.random() < 0.9}
    parents |= {(7, 0): None}
    expected = {}

    def walk(c, turn, thread, depth):
        expected[c, turn] = (thread, depth, sum(k[0] == c for k in expected))
        for below in sorted(t for (conv, t), up in parents.items() if conv == c and up == turn):
            walk(c, below, thread, depth + 1)

    for c, turn in sorted(parents):
        if (c, parents[c, turn]) not in parents:
            walk(c, turn, turn, 0)
    links = spark.createDataFrame([(*k, up) for k, up in parents.items()], "conv_id long, turn long, reply_to long")
    assert {(r["conv_id"], r["turn"]): (r["thread"], r["depth"], r["position"]) for r in quotations.reply_order(links).collect()} == expected
    assert quotations.reply_order(links.limit(0)).count() == 0
