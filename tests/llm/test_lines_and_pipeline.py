"""Line dedup against a brute-force version, and the whole pipeline on odd rows. All texts are made up for the tests."""

import random
from collections import defaultdict

import corpus_pipeline
from heartscope.llm import lines, packing
from heartscope.llm.queries import tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def cleaned_by_hand(rows, min_sites):
    at = defaultdict(list)
    for doc_id, text, _, source, _ in rows:
        for place, line in enumerate((text or "").split("\n")):
            at[line.strip(" \t\r")].append((doc_id, place, source))
    drop = {(d, p) for line, seen in at.items() if line and len({s for _, _, s in seen if s}) >= min_sites
            for d, p, _ in sorted(seen)[1:]}
    return {r[0]: r[1] if r[1] is None else "\n".join(
        line for p, line in enumerate(r[1].split("\n")) if (r[0], p) not in drop) for r in rows}


def test_boilerplate_matches_brute_force(spark):
    deal = random.Random(6)
    choices = ["Share", " Share\t", "a\tb", "a b", "", "  ", "é", "Terms\r", "own words"]
    rows = []
    for i in range(200):
        text = "\n".join(deal.choices(choices, k=deal.randrange(5)) + [f"line {i}"] * deal.randrange(3))
        rows.append((i, deal.choice([text, text, None]), None, deal.choice([None, *"stuvwxyz"[:3 + i % 6]]), 1))
    for min_sites in (3, 7):
        found = lines.without_boilerplate(spark.createDataFrame(rows, DOCS), min_sites)
        assert {r.doc_id: r.text for r in found.collect()} == cleaned_by_hand(rows, min_sites)


def test_lines_that_differ_inside_are_not_one_line(spark):
    rows = [(i, "a\tb" if i % 2 else "a b", None, f"s{i}", 3) for i in range(6)]
    found = lines.without_boilerplate(spark.createDataFrame(rows, DOCS), 5)
    assert {r.doc_id: r.text for r in found.collect()} == {r[0]: r[1] for r in rows}


def test_pipeline_takes_odd_rows_and_clashing_columns(spark, tmp_path):
    deal = random.Random(9)
    words = ["heart", "rate", "of", "the", "calm", "walker", "river", "stone", "seven", "lamps", "green", "old"]
    rows = [(i, " ".join(deal.choices(words, k=40)), "en" if i % 3 else None, f"s{i % 4}", 1) for i in range(40)]
    rows += [rows[0], rows[0], (90, None, "en", "s1", 0), (91, "", None, None, 0), (92, "12 34 ++", None, "s2", 8),
             (93, "river " * 5000, "en", None, 9)]
    extra = [(*r, "kept", 0.5) for r in rows]
    for name, given in (("odd", extra), ("empty", [])):
        docs = spark.createDataFrame(given, DOCS + ", Position string, position_ double").coalesce(2)
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found = corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect()
        assert {r.doc_id for r in found} <= {r[0] for r in given} - {90, 91, 92}
        assert bool(found) == bool(given)


def test_word_ids_are_forgotten_between_tasks_and_stay_right():
    known = packing.WordIds(tokenizer_file())
    first = known("heart rate heart").tolist()
    assert known.ids and known.held > 0
    known.forget()
    assert not known.ids and known.held == 0
    assert known("heart rate heart").tolist() == first
