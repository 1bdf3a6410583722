"""The prefix trie, the quality rules and importance resampling against brute-force versions, with odd rows.

All turns and texts are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from heartscope.llm import resampling, rules, trie

TURNS = "conv_id long, turn long, role string, text string"
TEXTS = "doc_id long, text string, lang string, score double"


def trie_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def subtree(node):
        return [node] + [n for child in children[node] for n in subtree(child)]

    out = []
    for node, convs in members.items():
        below = subtree(node)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                    sum(not children[n] for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("bounds", [{}, {"branch": 3, "shard_nodes": 20}])
def test_trie_matches_brute_force(spark, bounds):
    deal = random.Random(5)
    choices = [("user", "hi"), ("user", ""), ("", "hi"), ("assistant", "héllo"), ("user", "x:y"), ("user:", "y")]
    made = {c: deal.choices(choices, [9, 1, 1, 3, 1, 1], k=deal.randrange(7)) for c in range(-5, 120)}
    made |= {c: [("user", "hi")] * 4 for c in range(10_000, 10_060)}  # copies spread over several id ranges
    rows = [(c, t if t else None, role or None, text or None) for c, turns in made.items()
            for t, (role, text) in enumerate(turns)]
    given = spark.createDataFrame(rows, TURNS).repartition(5)
    found = trie.prefix_trie(given, spark.createDataFrame([(c,) for c in made], "conv_id long"), **bounds)
    assert sorted(map(tuple, found.collect()), key=str) == trie_by_hand(made)


def test_trie_of_repeated_rows_and_no_rows(spark):
    twice = spark.createDataFrame([(1, 0, "user", "a", 7)] * 2 + [(None, 0, "user", "a", 7)], TURNS + ", digest int")
    assert [(r.depth, r.n_convs) for r in trie.prefix_trie(twice).orderBy("depth").collect()] == [(0, 1), (1, 1), (2, 1)]
    assert trie.prefix_trie(twice.limit(0)).count() == 0


@pytest.mark.parametrize("keys", [np.zeros((0, 2)), [[0, 0], [4, 0], [8, 0], [0, 4]], None])
def test_slots_are_a_bijection_that_knows_its_keys(keys):
    keys = np.random.default_rng(3).integers(0, 2**63, (5000, 2)) if keys is None else np.array(keys)
    table = trie.SlotTable(keys.astype(np.uint64))
    assert sorted(table.slot) == list(range(len(keys)))
    assert (table.find(keys.astype(np.uint64)) == table.slot).all()
    assert (table.find(keys.astype(np.uint64) + np.uint64(1)) == -1).all()


def prose(deal: random.Random, words: int) -> str:
    return " ".join("".join(deal.choices("etaoinshrdlu", [12, 9, 8, 8, 7, 7, 6, 6, 6, 4, 4, 3], k=deal.randrange(2, 9)))
                    for _ in range(words))


def test_rules_count_like_plain_loops_and_keep_prose(spark):
    deal = random.Random(2)
    clean = {i: prose(deal, deal.randrange(60, 1500)) for i in range(80)}
    noise = "".join(chr(deal.randrange(0x4E00, 0x9FA5)) for _ in range(2000))
    bad = {100: "spam ham " * 300, 101: " ".join(noise[i:i + 5] for i in range(0, 2000, 5)), 102: "", 103: None,
           104: "a b c\n\na b c\n a b c\na b c\n \t\n#5 <$>| é\x0b\x0cé", 105: "too short"}
    texts = clean | bad
    rows = [(i, t, "n_words", 1.0) for i, t in texts.items()]
    found = {r.doc_id: r for r in rules.quality_rules(spark.createDataFrame(rows + rows[:1], TEXTS)).collect()}
    for doc_id, text in texts.items():
        text, r = text or "", found[doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated)), doc_id
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert all(found[i].kept for i in clean)
    assert not any(found[i].kept for i in bad)
    assert not found[101].base_failed  # only its compression gives it away


def test_rules_find_a_repetitive_stretch(spark):
    deal = random.Random(4)
    rows = [(i, prose(deal, 1600), None, None) for i in range(40)]
    stretch = " ".join("".join(deal.choices("ab", k=4)) for _ in range(900))  # few different words, hardly a repeated run
    rows.append((99, rows[0][1] + " " + stretch, None, None))
    found = {r.doc_id: r for r in rules.quality_rules(spark.createDataFrame(rows, TEXTS), max_repeated=100).collect()}
    assert found[99].odd_chunks > 0.25 and not found[99].kept and found[0].kept


def test_rules_without_rows(spark):
    assert rules.quality_rules(spark.createDataFrame([], TEXTS)).count() == 0


def drawn_by_hand(docs, target, buckets, words):
    def grams(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(found), [zlib.crc32(" ".join(found[i:i + n]).encode()) % buckets
                            for n in range(1, words + 1) for i in range(len(found) - n + 1)]

    corpus, wanted = (Counter(b for _, t in rows for b in grams(t)[1]) for rows in (docs, target))
    s_all, t_all = corpus.total() + buckets, wanted.total() + buckets
    out = {}
    for doc_id, text in docs:
        n_words, found = grams(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in found)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out[doc_id] = (n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((-v[3], doc_id) for doc_id, v in out.items() if v[0] >= 20)
    ranks = {doc_id: i + 1 for i, (_, doc_id) in enumerate(able[:30 * len(able) // 100])}
    return sorted((doc_id, *v[1:], ranks.get(doc_id)) for doc_id, v in out.items())


@pytest.mark.parametrize("words", [1, 3])
def test_resampling_matches_brute_force(spark, words):
    deal = random.Random(8)
    vocabulary = ["Maß", "the", "The", "heart", "İx", "42", "a_b", "x y", "rate", "日本"]
    docs = [(i, " ".join(deal.choices(vocabulary, k=deal.randrange(60)))) for i in range(150)]
    docs += [(900, None), (901, ""), (902, " ,.!"), (903, "heart rate, " * 5000), (904, "\x00heart\x7frate")]
    target = [(1, "The heart rate"), (2, None), (3, "heart-rate 42")]
    made = spark.createDataFrame([(i, t, "rank", 0.5) for i, t in docs], TEXTS).repartition(4)
    found = resampling.resampled(made, spark.createDataFrame(target, "item_id long, text string"), percent=30, words=words,
                                 buckets=300)
    assert sorted(map(tuple, found.collect())) == drawn_by_hand(docs, target, 300, words)


def test_resampling_of_repeated_null_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "a " * 30, None, None)] * 3 + [(1, "a " * 30, None, None)] * 2, TEXTS)
    none = rows.limit(0)
    assert sorted(r.rank or 0 for r in resampling.resampled(rows, none, percent=100).collect()) == [1, 2, 3, 4, 5]
    assert resampling.resampled(none, rows).count() == 0
