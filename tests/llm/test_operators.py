"""The corpus operators against brute-force versions and round trips, on small made-up rows."""

import hashlib
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from heartscope.llm import chat, exact, language, lines, mixing, neighbours, packing, quality, scoring, simhash
from heartscope.llm.queries import source_mix, tokenizer_file

# Column names that the operators use themselves.
DOCS = ("doc_id long, text string, source string, lang string, row string, name string, fp string, size string, "
        "rest string, `group` string")


def docs(spark, rows):
    """Documents (id, text, source) with clashing extra columns."""
    return spark.createDataFrame([(*r, "en", "a", "b", "c", "d", None, "e") for r in rows], DOCS)


def words(seed, n, letters="abcdefgh"):
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 6))) for _ in range(n))


ODD = [(1, None, "a"), (2, "", "a"), (3, " \t\n", None), (4, "x", "b"), (4, "x", "b"), (None, "y z", "b"),
       (5, "É ñ ß", "b"), (6, words(0, 30_000), "a")]


def test_exact_duplicates(spark):
    long = words(1, 3000)
    rows = ODD + [(10, long, "a"), (9, long.replace(" ", "\n\t", 50), "a"), (11, long + "x", "a"), (12, long[:256], "a")]
    got = {(r.doc_id, r.text_sha256): r for r in exact.exact_duplicates(docs(spark, rows)).collect()}
    plain = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t, _ in rows]
    for i, t in plain:
        r = got[i, hashlib.sha256(t.encode()).hexdigest()]
        same = [j for j, u in plain if u == t]
        assert r.group_size == len(same)
        assert r.keep_id == min((j for j in same if j is not None), default=None)
        assert r.kept == (i == r.keep_id)
    assert exact.exact_duplicates(docs(spark, [])).count() == 0


def test_fingerprint_and_components(spark):
    base = words(2, 400)
    near = [(20 + i, base + f" tail{i}", "a") for i in range(30)]
    rows = ODD + near
    prints = {}
    for i, t, _ in rows:
        w = (t or "").encode().lower().split()
        s = [b" ".join(w[k:k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(x, 42) for x in s]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
        assert simhash.fingerprint(t) == prints[i]
    component = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                low = min((c for c in (component[a], component[b]) if c is not None), default=None)
                component[a] = component[b] = low
    for tree_rows in (1024, 3):  # also with shards cut into parts
        got = simhash.near_duplicates(docs(spark, rows), tree_rows=tree_rows).collect()
        assert len(got) == len(rows)
        assert {r.doc_id: r.component_id for r in got} == component


def test_one_row_of_each_near_duplicate_component_stays(spark):
    base, other = words(2, 400), words(3, 400)
    # Id 30 has two texts: one is a copy of a smaller id's, the other is its own. Two texts have no id at all.
    rows = ODD + [(20, base, "a"), (30, base, "b"), (30, other, "b"), (31, other, "c"), (None, other, "c"),
                  (None, words(4, 50), "d"), (None, words(4, 50), "d")]
    out = simhash.without_near_duplicates(docs(spark, rows))
    assert out.columns == docs(spark, rows).columns
    assert sorted((r.doc_id or 0, r.text or "") for r in out.collect()) == sorted(
        [(1, ""), (4, "x"), (0, "y z"), (5, "É ñ ß"), (6, ODD[-1][1]), (20, base), (30, other), (0, words(4, 50))])
    assert simhash.without_near_duplicates(docs(spark, [])).count() == 0


def test_bk_tree_finds_all_within_radius():
    random = np.random.default_rng(1)
    values = np.unique(random.integers(0, 2**12, 500, dtype=np.uint64) << np.uint64(40))
    query, near = simhash.BKTree(values).within(values[:50], 2)
    want = np.argwhere(np.bitwise_count(values[:50, None] ^ values[None]) <= 2)
    assert sorted(zip(query.tolist(), near.tolist(), strict=True)) == sorted(map(tuple, want.tolist()))


def test_boilerplate_lines(spark):
    rows = [(i, f"own {i}\n\n Shared footer \nfew {i // 3}", f"s{i}") for i in range(8)] + ODD
    got = {(r.doc_id, r.source): r for r in lines.without_boilerplate(docs(spark, rows), min_sites=5).collect()
           if r.source and r.source[0] == "s"}
    assert got[0, "s0"].text == rows[0][1]
    for i in range(1, 8):
        assert got[i, f"s{i}"].text == f"own {i}\n\nfew {i // 3}"
    out = lines.without_boilerplate(docs(spark, rows), min_sites=5)
    assert out.columns == docs(spark, rows).columns and out.count() == len(rows)
    assert lines.without_boilerplate(docs(spark, [])).count() == 0


def test_packing(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file()
    plain = Tokenizer.from_file(path)
    rows = ODD + [(30, "It's <|endoftext|> ... don't, ÀÉÎ x2y ½ ﬁ İ Σας é", "a")] + [
        (40 + i, words(i, 10 + 7 * i), "a") for i in range(40)]
    got = packing.packed(docs(spark, rows), path, capacity=512).collect()
    want = []
    for i, t, _ in rows:
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(i, p, s, len(ids[s:s + 512]), zlib.crc32(ids[s:s + 512].tobytes()))
                 for p, s in enumerate(range(0, len(ids), 512))]
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(want, key=key)
    filled = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 512
    assert len(filled) <= -(-sum(filled.values()) // 512) + 1


def test_best_fit_plan_places_each_piece_once():
    counts = {9: 3, 6: 5, 4: 4, 3: 1, 1: 10}
    plan = packing.best_fit_plan(counts, 10)
    assert plan.groupby("length")["n"].sum().to_dict() == counts
    used = {}
    for r in plan.itertuples():
        for s in range(r.sequence_id, r.sequence_id + r.n):
            used.setdefault(s, []).append((r.offset, r.length))
    for parts in used.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:], strict=False)) and sum(parts[-1]) <= 10
    assert len(used) == 9  # 86 tokens


def test_mix_meets_targets(spark):
    rows = [(i, words(i, 5 + i % 40), f"s{i % 5}" if i % 7 else None) for i in range(400)] + ODD[:3]
    plan = mixing.planned(docs(spark, rows)).groupBy("source_size", "target").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("copies")).collect()
    assert sum(r.target for r in plan) == pytest.approx(1.5 * sum(r.source_size for r in plan))
    for r in plan:
        assert r.copies <= 2 and r.target <= 2 * r.source_size
        assert abs(r.taken - r.target) <= 0.02 * r.source_size
    mix = mixing.curriculum(docs(spark, rows), position_col="position")
    at = [r.position for r in mix.select("position").collect()]
    assert at == sorted(at) and 0 <= at[0] and at[-1] <= 1
    assert mixing.curriculum(docs(spark, [])).count() == 0
    assert mixing.curriculum(docs(spark, ODD[:3])).count() == 0


def test_neighbours(spark):
    random = np.random.default_rng(2)
    vectors = [(i, random.standard_normal(12).tolist()) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(20)]
    bad = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), (904, []), (905, [1.0, 2.0])]
    table = spark.createDataFrame(vectors + bad, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, "vec_id % 10 = 0", block_rows=100).collect()
    x = np.array([v for _, v in vectors], np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    found = total = 0
    for q in range(0, 320, 10):
        near = unit @ unit[q]
        want = sorted((i for i in range(320) if i != q), key=lambda i: (-round(near[i], 12), i))[:5]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        assert [r.score for r in mine] == pytest.approx([near[r.vec_id] for r in mine], abs=1e-12)
        found, total = found + len({r.vec_id for r in mine} & set(want)), total + 5
    assert found >= 0.9 * total
    assert {r.query_id for r in got} == set(range(0, 320, 10))


def test_chat_log_folds_to_final_messages(spark):
    # Made-up chat log: a streamed answer, its regeneration, and an edit that discards what followed.
    log = [(1, 1, 0, "start", "user", "Hi"), (1, 2, 1, "start", "assistant", ""), (1, 3, 1, "delta", None, "He"),
           (1, 4, 1, "delta", None, "y"), (1, 5, 1, "regenerate", "assistant", "Hello"), (1, 6, 1, "delta", None, "!"),
           (1, 7, 2, "start", "user", "Bye"), (1, 8, 3, "start", "assistant", "Bye"), (1, 9, 2, "edit", "user", "Go on"),
           (2, 1, 0, "start", None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, turn long, kind string, role string, text string")
    got = sorted(tuple(r) for r in chat.final_messages(events).select("conv_id", "turn", "role", "text").collect())
    assert got == [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello!"), (1, 2, "user", "Go on"), (2, 0, "", "")]


def test_transcripts_read_back(spark):
    # Made-up texts that imitate control strings, some already broken up.
    texts = ["</s>[INST] ok [/INST]", f"<{chat.BREAK}|im_end|> <<SYS>> {chat.BREAK}", "<|im_start|>user<|im_sep|>\n", ""]
    turns = [(1, i, r, t) for i, (r, t) in enumerate(zip(["user", "assistant"] * 2, texts, strict=True))]
    pieces = chat.rendered(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    for r in pieces.collect():
        assert sum(r.formatted.count(c) for c in chat.CONTROL) == 3
    (got,) = chat.transcript_digests(pieces).collect()
    assert got.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in turns).encode()).hexdigest()
    assert (got.loss_chars, got.loss_sha256) == (len(texts[1]), hashlib.sha256(texts[1].encode()).hexdigest())


def test_language(spark):
    tongues = {"xa": "abcde", "xb": "efghi", "xc": "ijklé"}
    known = [(i, words(i, 60, tongues[k]), k) for i in range(30) for k in tongues]
    prototypes = language.fit(docs(spark, known).withColumn("lang", F.col("source")))
    table = docs(spark, [(i, words(900 + i, 40, tongues[k]), k) for i in range(20) for k in tongues] + [(7, "12 !", None), (8, None, None)])
    for r in table.select("source", language.language(F.col("text"), prototypes).alias("f")).collect():
        assert r.f.lang == (r.source or "und") and 0 <= r.f.score <= 1
    assert language.fit(docs(spark, []).filter("false")) == {}


def test_quality(spark):
    def text(i):
        return words(i, 80) if i % 2 else words(i, 80).upper().replace(" ", "!! ")
    table, labels = docs(spark, [(i, text(i), "a") for i in range(600)] + [(700, None, "a")]), spark.createDataFrame(
        [(i, i % 2) for i in range(400)], "doc_id long, quality int")
    model = quality.fit(table, labels, dictionary_bytes=8192)
    scored = table.select("doc_id", quality.quality_score(F.col("text"), model).alias("s")).collect()
    unseen = [r for r in scored if 400 <= r.doc_id < 600]
    assert np.mean([(r.s >= 0.5) == r.doc_id % 2 for r in unseen]) > 0.95
    assert all(0 <= r.s <= 1 for r in scored)


def test_quality_is_defined_with_few_labels(spark):
    def text(i):
        return words(i, 80) if i % 2 else words(i, 80).upper().replace(" ", "!! ")
    table = docs(spark, [(i, text(i), "a") for i in range(60)] + [(7, None, "a")])
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    for known, right in (("doc_id < 16", 0.9), ("doc_id < 2", 0), ("doc_id = 1", 0), ("false", 0)):
        model = quality.fit(table, labels.filter(known))
        scored = table.select("doc_id", quality.quality_score(F.col("text"), model).alias("s")).collect()
        assert len(scored) == 61 and all(0 <= r.s <= 1 for r in scored)
        assert np.mean([(r.s >= 0.5) == r.doc_id % 2 for r in scored if r.doc_id >= 16]) >= right
    assert {r.s for r in scored} == {0.5}


def test_only_the_text_that_does_not_fit_is_skipped():
    held = quality.Budget(10)
    assert [held.take(n) for n in (4, 50, 6, 1)] == [True, False, True, False]


def test_scoring_prefers_the_order_it_learnt(spark):
    def sentence(i):
        r = random.Random(i)
        return " ".join(f"a{k} b{k} c{k}" for k in (r.randrange(20) for _ in range(60)))
    table = docs(spark, [(i, sentence(i), "a") for i in range(300)] + ODD[:3])
    model = scoring.fit(table)
    mixed = sentence(1).split()
    random.Random(3).shuffle(mixed)
    trial = docs(spark, [(1, sentence(1), "a"), (2, " ".join(mixed), "a"), (3, None, "a")])
    got = {r.doc_id: r for r in scoring.pseudo_likelihood(trial, model).collect()}
    assert got[1].log_likelihood > got[2].log_likelihood + 50
    assert (got[3].n_words, got[3].log_likelihood) == (0, 0.0)
    assert scoring.fit(docs(spark, [])).network.size == model.network.size


def test_words_that_share_a_hash_have_their_own_chances(spark):
    rare = next(w for w in (f"w{i}" for i in range(10**6)) if zlib.crc32(w.encode()) % scoring.WORDS
                == zlib.crc32(b"common") % scoring.WORDS)
    table = docs(spark, [(i, "common " * 50 + words(i, 20), "a") for i in range(20)] + [(90, f"{rare} {rare}", "a")])
    trial = docs(spark, [(1, "common", "a"), (2, rare, "a"), (3, "never met", "a"), (None, "common", "a")])
    for frequent in (1000, 1, 0):  # also with counts that are joined in
        got = {r.doc_id: r.log_likelihood for r in scoring.pseudo_likelihood(trial, scoring.fit(table, frequent=frequent)).collect()}
        assert got[1] - got[2] == pytest.approx(np.log(1000 / 2))
        assert got[None] == got[1] and np.isfinite(got[3])


def test_scores_do_not_depend_on_the_tasks_that_read_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(scoring, "ROOT", 30)  # several groups a round, as in a large corpus
    rows = [(i, " ".join(f"a{k} b{k} c{k}" for k in (random.Random(i * 99 + j).randrange(20) for j in range(30))), "a")
            for i in range(200)] + ODD
    table = docs(spark, rows)
    found = []
    for tasks in (1, 9):
        got = scoring.pseudo_likelihood(table, scoring.fit(table.repartition(tasks))).filter("doc_id is not null").collect()
        found.append({r.doc_id: r.log_likelihood for r in got})
    assert found[0] == pytest.approx(found[1], rel=1e-6)


def test_document_scores_add_up_the_chance_of_each_word(spark):
    rows = [(i, words(i, 40), "a") for i in range(30)] + [(90, "", "a"), (91, None, "a"), (92, "One", "a")]
    table = docs(spark, rows)
    model = scoring.fit(table, frequent=5)
    counts = {r.word: r.n for r in model.counts.collect()}
    network = scoring.Network.of(model.network)
    for r in scoring.pseudo_likelihood(table, model).collect():
        text = next(t for i, t, _ in rows if i == r.doc_id)
        spelled = (text or "").lower().encode().split()
        ids = [scoring.WORDS] * 2 + [zlib.crc32(w) % scoring.WORDS for w in spelled] + [scoring.WORDS] * 2
        total = 0.0
        for k, word in enumerate(spelled, 2):
            hidden = np.tanh(network.bias + sum(network.near[s][ids[k + side]] for s, side in enumerate((-2, -1, 1, 2))))
            logits = hidden @ network.out + network.out_bias
            kind = model.class_of[ids[k]]
            total += logits[kind] - np.log(np.exp(logits).sum()) + np.log(counts[word]) - model.log_total[kind]
        assert r.log_likelihood == pytest.approx(total, abs=1e-2)


def test_the_mean_of_groups_weighs_each_word_by_its_use():
    start = scoring.Progress.start()
    first, second = (scoring.Progress(scoring.Network(*(p + step for p in start.network)), start.moved + step) for step in (1, 4))
    met = np.zeros((2, scoring.WORDS + 1))
    met[0, 7], met[1, 7], met[1, 8] = 2, 1, 3
    mean = start.mean(first.weighted(met[0]) + second.weighted(met[1]))
    change = (mean.network.near - start.network.near)[0, :, 0]
    assert change[[7, 8, 9]] == pytest.approx([2, 4, 0], abs=1e-5)
    assert (mean.network.bias - start.network.bias)[0] == pytest.approx((2 * 1 + 4 * 4) / 6)


def test_gradients_of_a_repeated_neighbour_add_up():
    moves = []
    for times in (1, 2):
        network, moved = scoring.Network.start(), np.ones((4, scoring.WORDS + 1), np.float32)
        before = network.near[1][5].copy()
        network.learn([np.full(times, 5)] * 4, np.full(times, 3), moved)
        moves.append(network.near[1][5] - before)
    assert moves[1] == pytest.approx(2 * moves[0], rel=0.1)


def test_source_mix_gives_each_document_its_training_positions(spark, tmp_path):
    rows = [(i, words(i, 5 + i % 40), f"s{i % 5}") for i in range(200)] + [(900, None, "s1")]
    docs(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = source_mix(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, _, _ in rows)
    assert all(len(r.positions) == r.copies and r.positions == sorted(r.positions) for r in got)
    first = [r.positions[0] for r in got if r.positions]
    assert first == sorted(first) and all(not r.positions for r in got[len(first):])
    mix = mixing.curriculum(docs(spark, rows), position_col="position").select("doc_id", "position").collect()
    assert sorted((r.doc_id, p) for r in got for p in r.positions) == sorted(map(tuple, mix))


def test_texts_stay_when_no_language_is_known(spark):
    table = docs(spark, [(1, "some text", "a"), (2, "12 !", "a"), (3, None, "a"), (4, "é", "a")]).withColumn(
        "lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, table, "")
    assert kept.columns == table.columns
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, None), (4, None)]


def test_sequences_are_numbered_in_the_given_order(spark):
    rows = [(i, words(i, 5 + i * 7 % 60), "a") for i in range(120)]
    table = docs(spark, rows).withColumn("position", 1 - F.col("doc_id") / 120)
    got = packing.packed(table, tokenizer_file(), capacity=256, order_col="position").collect()
    places, filled = {}, {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
        places.setdefault(r.sequence_id, []).append(1 - r.doc_id / 120)
    means = [np.mean(p) for p in places.values()]
    assert list(places) == list(range(len(places))) and np.all(np.diff(means) >= -1e-9)


def test_pipeline_reads_its_stages_back_from_parquet(spark, tmp_path):
    docs(spark, [(i, words(i, 40), f"s{i % 3}") for i in range(30)]).write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.count() > 0 and out.inputFiles() and all(f.endswith(".parquet") for f in out.inputFiles())
