import random
from itertools import combinations

import numpy as np
from texts import ODD, documents, prose

from calorflow.llm import near_dedup
from calorflow.llm.components import components
from calorflow.llm.near_dedup import alignment_similarity, drop_near_duplicates, labelled_runs, near_duplicate_groups


def edited(text, seed, changes):
    r, words = random.Random(seed), text.split()
    for _ in range(changes):
        at = r.randrange(len(words))
        words[at : at + r.randint(0, 1)] = [f"w{r.randrange(10**6)}"] * r.randint(0, 1)
    return " ".join(words)


def runs(text):
    words, seen, out = (text or "").split(), {}, set()
    for i in range(len(words) - 4):
        run = tuple(words[i : i + 5])
        seen[run] = seen.get(run, 0) + 1
        out.add((*run, seen[run]))
    return out


def plain_groups(rows):
    """Components over all pairs, for texts whose common runs are in the same order."""
    root, sets = {d: d for d, _ in rows}, {d: runs(t) for d, t in rows}
    find = lambda d: d if root[d] == d else find(root[d])
    for (a, s), (b, t) in combinations(rows, 2):
        x, y = sets[a], sets[b]
        if (s or "").split() == (t or "").split() or (x and y and len(x & y) >= 0.8 * len(x | y)):
            root[max(find(a), find(b))] = min(find(a), find(b))
    return {d: find(d) for d, _ in rows}


def test_groups_match_all_pairs(spark):
    base = [prose(500 + i, 150) for i in range(6)]
    texts = [*ODD, *base] + [edited(b, 31 * i + j, 1 + j % 7) for i, b in enumerate(base) for j in range(25)]
    texts += [base[0]] * 5 + [prose(i, 120) for i in range(40)] + [f"{base[1][:300]} {prose(900 + i, 90)}" for i in range(20)]
    docs = documents(spark, texts, bands=1, words="w", doc=3, GROUP_ID=1)
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(docs.repartition(6)).collect()}
    want = plain_groups([(r.doc_id, r.text) for r in docs.collect()])
    assert got == want and 60 < len(set(want.values())) < len(want) - 60
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())


def test_near_copies_among_strangers_with_the_same_passage(spark):
    r = random.Random(3)
    fresh = lambda n: [f"w{r.randrange(10**9)}" for _ in range(n)]
    passage, texts = fresh(174), []
    for i in range(1500):
        words = fresh(26) + passage
        texts.append(" ".join(words))
        if i < 300:
            texts.append(" ".join(fresh(19) + words[19:]))
    want = {i: i - i % 2 if i < 600 else i for i in range(len(texts))}
    got = {d.doc_id: d.group_id for d in near_duplicate_groups(documents(spark, texts).repartition(6)).collect()}
    assert got == want


def test_copies_of_one_text_are_paired_a_few_times_each(spark, monkeypatch):
    looked_at, joined = [], near_dedup.joined_groups

    def counted(groups, pairs, texts, similarity):
        looked_at.append(pairs.count())
        return joined(groups, pairs, texts, similarity)

    monkeypatch.setattr(near_dedup, "joined_groups", counted)
    base = prose(77, 200)
    docs = documents(spark, [base] + [edited(base, i, 1 + i % 3) for i in range(400)])
    groups = near_duplicate_groups(docs).collect()
    assert {r.group_id for r in groups} == {min(r.doc_id for r in groups)}
    assert sum(looked_at) < 4 * len(groups)


def test_no_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([(5, "a b"), (5, "a b"), (None, "a b"), (None, "c"), (7, "a  b")], "doc_id long, text string")
    assert near_duplicate_groups(docs.limit(0)).collect() == []
    assert sorted(map(str, ((r.doc_id, r.group_id) for r in near_duplicate_groups(docs).collect()))) == ["(5, 5)", "(5, 5)", "(7, 5)", "(None, 5)", "(None, None)"]


def test_alignment_counts_runs_in_order():
    words = np.random.default_rng(1).integers(0, 2**63, 400, np.uint64)
    a = labelled_runs(words)
    assert alignment_similarity(a, a) == 1
    swapped = labelled_runs(np.concatenate([words[200:], words[:200]]))
    assert alignment_similarity(a, swapped) < 0.5
    assert abs(alignment_similarity(a, a[:-40]) - 0.9) < 0.01 and alignment_similarity(a, a[:200]) == 0
    assert len(np.unique(labelled_runs(np.zeros(50, np.uint64)))) == 46


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 300)] + [(500, 400), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 1) for i in range(2, 301)} | {(500, 400)}
