"""Text scores, importance resampling and conversation repair against brute force."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlake.llm import class_model, dialogue_repair, importance, simhash

DOC = "doc_id long, text string, score int, place string"


def make(spark, texts):
    """Documents with two extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in texts.items()], DOC)


def test_values_that_differ_in_the_top_bit_are_linked(spark):
    base = 0x799105063924CC8B
    values = [base, base ^ (1 << 63) ^ 8, base ^ (1 << 63) ^ 0b11110000, 5, 5 ^ (1 << 63) ^ 0b111]
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), 4).collect()
    together = {frozenset((r["a"] % 2**64, r["b"] % 2**64)) for r in links}
    assert frozenset(values[:2]) in together and frozenset(values[3:]) in together
    assert not any(values[2] in pair and (values[0] in pair) for pair in together)


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts of two languages, with odd ones among them."""
    g = random.Random(5)
    words = [[a + b for a in first for b in last] for first, last in (("kamo", ["st", "nd", "ng"]), ("bipe", ["a", "o", "ii"]))]
    texts = {i: " ".join(g.choices(words[i % 2], k=g.randint(1, 40)) + [f"rare{g.randint(0, 400)}"]) for i in range(300)}
    return texts | {1000: None, 1001: "", 1002: " \n\t ", 1003: "KST kst\x0bKsT", 1004: texts[3], 1005: "É 日本 " * 3000}


def words_of(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))


def test_text_scores_equal_counts_and_beat_single_words(spark, corpus):
    held = F.col("doc_id") % 5 == 2
    rows = {r["doc_id"]: r for r in class_model.text_scores(make(spark, corpus), held).collect()}
    assert rows.keys() == corpus.keys()
    uses = Counter()
    for i, text in corpus.items():
        if i % 5 != 2:
            uses.update([*words_of(text), b" end"])
    total, distinct = sum(uses.values()), len(uses)
    for i, text in corpus.items():
        tokens = [*words_of(text), b" end"]
        base = sum(math.log10((uses[t] + 1) / (total + distinct + 1)) for t in tokens)
        r = rows[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (i % 5 == 2, len(tokens), sum(t in uses for t in tokens), total)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)
    unseen = [r for i, r in rows.items() if i % 5 == 2 and i < 300]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen) + 0.1 * sum(r["n_tokens"] for r in unseen)


def test_words_beyond_the_broadcast_ones_score_the_same(spark, corpus, monkeypatch):
    def scores():
        return {r["doc_id"]: r for r in class_model.text_scores(make(spark, corpus), F.col("doc_id") % 5 == 2).collect()}

    whole, read = scores(), class_model.read_vocabulary
    monkeypatch.setattr(class_model, "read_vocabulary", lambda counts: read(counts, near_words=12))
    for i, r in scores().items():
        assert r["n_known"] == whole[i]["n_known"] and r["base_score"] == pytest.approx(whole[i]["base_score"])


def test_model_shares_out_all_probability(spark, corpus):
    docs = make(spark, corpus).select("text")
    counts = docs.mapInArrow(class_model._count_words, "word long, ending int, uses long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("uses").alias("uses"))
    model = class_model.train(docs, counts)
    v = model.vocabulary
    assert np.allclose((10**model.transitions).sum(axis=1), 1)
    shared = v.units <= class_model.ENDINGS
    mass = np.zeros(len(model.transitions))
    in_ending = np.zeros(class_model.ENDINGS)
    word = (v.words != class_model.END) & shared
    np.add.at(in_ending, v.units[word] - 1, v.uses[word] - v.discount)
    parts = np.concatenate(([1.0], in_ending + v.discount * v.ending_words + 1, np.ones(len(v.unit_uses) - 1 - class_model.ENDINGS)))
    np.add.at(mass, model.classes, parts * 10**model.emissions)
    assert np.allclose(mass[np.unique(model.classes)], 1)


def test_exchange_raises_the_likelihood(spark, corpus):
    docs = make(spark, corpus).select("text")
    counts = docs.mapInArrow(class_model._count_words, "word long, ending int, uses long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("uses").alias("uses"))
    v = class_model.read_vocabulary(counts)
    sent = spark.sparkContext.broadcast(v)
    near = class_model.neighbour_table(docs.mapInArrow(class_model._count_pairs(sent), "unit int, next int, n long"))
    first = (1 + np.arange(len(v.unit_uses)) % 3).astype(np.int32)
    first[0] = 0
    before = class_model.likelihood(class_model.class_pairs(near, first, 4))
    classes, pairs = class_model.exchange_classes(near, first, 4)
    assert class_model.likelihood(pairs) > before and classes[0] == 0 and (classes[1:] > 0).all()


def test_text_scores_of_empty_tables(spark):
    assert class_model.text_scores(make(spark, {1: "a b"}).limit(0), F.lit(False)).count() == 0
    only = class_model.text_scores(make(spark, {1: "a b", 2: None}), F.lit(True)).collect()
    assert all(r["n_known"] == 0 and r["train_tokens"] == 0 and math.isfinite(r["score"]) for r in only)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_brute_force(spark, corpus, longest):
    target = {1: "kst kst bii", 2: None, 3: "mnd an,d ÉÉ", 4: "rare7 kst"}

    def features(text):
        words = [w for w in re.split(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())) if w]
        return len(words), [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    source, wanted = Counter(), Counter()
    for table, counts in ((corpus, source), (target, wanted)):
        for text in table.values():
            counts.update(crc32(f) % 10000 for f in features(text)[1])
    s, t = sum(source.values()), sum(wanted.values())
    rows, able = {}, []
    for i, text in corpus.items():
        n, found = features(text)
        gains = (math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((source[b] + 1) * (t + 10000)))) for b in (crc32(f) % 10000 for f in found))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(found), weight, score, None]
        if n >= 20:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[: len(able) // 10], 1):
        rows[i][3] = rank
    got = importance.resample(make(spark, corpus), make(spark, target), longest=longest)
    assert {r["doc_id"]: list(r)[1:] for r in got.collect()} == rows


def test_resampling_of_empty_tables(spark, corpus):
    nothing = make(spark, corpus).limit(0)
    assert importance.resample(nothing, nothing).count() == 0
    assert importance.resample(make(spark, corpus), nothing).count() == len(corpus)


TURN = "conv_id long, turn long, role string, text string, place int"


def cheapest(turns):
    """All edits tried one after the other, keeping the best text of edits for each last role."""
    seen, faults = set(), []
    for role, text in turns:
        blank = not re.search(r"[^\x20\x09-\x0D]", text)
        whole = re.search(r"[.!?][\x20\x09-\x0D]*\Z", text)
        faults.append("blank" if blank else "duplicate" if (role, text) in seen else None if whole else "truncated")
        seen.add((role, text))

    def fits(last, role):
        return last == "" if role == "s" else last in ("", "s", "a") if role == "u" else last == "u"

    def put(table, last, entry):
        if last not in table or entry[:2] < table[last][:2]:
            table[last] = entry

    def inserted(table):
        for _ in range(4):
            for last, (cost, audit, out) in list(table.items()):
                for role, name in (("u", "user"), ("a", "assistant")):
                    if fits(last, role):
                        put(table, role, (cost + 2, audit + "I", [*out, (name, "")]))
        return table

    table = inserted({"": (0, "", [])})
    for (role, text), fault in zip(turns, faults, strict=True):
        after = {}
        for last, (cost, audit, out) in table.items():
            put(after, last, (cost + 3, audit + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            more = cost + (fault == "truncated")
            if role[:1] in ("s", "u", "a") and fits(last, role[:1]):
                put(after, role[:1], (more, audit + "K", [*out, (role, text)]))
            for new, name in (("u", "user"), ("a", "assistant")):
                if fits(last, new):
                    put(after, new, (more + 2, audit + "R", [*out, (name, text)]))
        table = inserted(after)
    cost, audit, out = min((table[last] for last in ("", "a") if last in table), key=lambda e: e[:2])
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    return [*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit], out


def test_repairs_equal_brute_force(spark):
    # Made-up chat turns, most of them broken; conversation 1 is long enough to be parsed in several pieces.
    g = random.Random(9)
    texts = ["Yes.", "No", "", " \t", "Why?\n", "ok!", None, "fine. "]
    rows = [(c, g.choice([None, *range(6)]), g.choice(["user", "assistant", "system", "tool", "", None]), g.choice(texts), 3) for c in range(60) for _ in range(g.randint(1, 7))]
    rows += [(1, i, g.choice(["user", "assistant"]), g.choice(["Yes.", f"Turn {i}.", f"cut {i}"]), 3) for i in range(700)]
    rows += [(None, 1, "user", "Hi.", 3), (None, 1, "user", "Hi.", 3)]
    table = spark.createDataFrame(rows, TURN).repartition(5)
    report, repaired = dialogue_repair.repair_conversations(table)
    found = {r["conv_id"]: r for r in report.collect()}
    turns = defaultdict(list)
    for r in repaired.orderBy("conversation", "place").collect():
        turns[r["conversation"]].append((r["role"], r["text"]))
    groups = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        groups[conv].append((turn is not None, turn or 0, role if role is not None else " ", text if text is not None else " "))
    assert found.keys() == groups.keys()
    for conv, group in groups.items():
        group.sort(key=lambda t: (t[0], t[1], t[2].encode(), t[3].encode()))
        numbers = {t[1] for t in group if t[0]}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        want, out = cheapest([t[2:] for t in group])
        r = found[conv]
        assert [r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [gaps, *want]
        assert turns[r["conversation"]] == out


def test_no_turns_give_no_repairs(spark):
    report, repaired = dialogue_repair.repair_conversations(spark.createDataFrame([], TURN))
    assert report.count() == repaired.count() == 0
