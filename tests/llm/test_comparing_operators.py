"""Operators that compare rows with each other, against brute force on small rows."""

import random

import numpy as np
import pytest

from encore.llm import blocks, chat, components, embedding_dedup, near_dedup, substring_dedup


def smallest_reachable(ids, links):
    part = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(part[a], part[b])
            changed |= part[a] != low or part[b] != low
            part[a] = part[b] = low
    return part


def test_components_of_random_links(spark):
    pick = random.Random(1)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(200)] + [(7, i) for i in range(300, 400)]
    links += [(i, i + 1) for i in range(500, 560)]
    frame = spark.createDataFrame([*links, (3, 3), (None, 4)], "a long, b long")
    got = {r.id: r.component for r in components.connected_components(frame).collect()}
    expected = smallest_reachable({x for l in links for x in l}, links)
    assert got == {i: p for i, p in expected.items() if any(i in l and l[0] != l[1] for l in links)}
    assert components.connected_components(frame.where("false")).count() == 0


def test_links_added_later_give_the_components_of_all_links(spark):
    pick = random.Random(2)
    first, later = ([(pick.randrange(200), pick.randrange(200)) for _ in range(80)] for _ in range(2))
    frames = [spark.createDataFrame(links, "a long, b long") for links in (first, later)]
    found = components.with_more_links(components.connected_components(frames[0]), frames[1])
    expected = components.connected_components(frames[0].union(frames[1]))
    assert sorted(found.collect()) == sorted(expected.collect())
    assert sorted(components.with_more_links(found, frames[0].where("false")).collect()) == sorted(expected.collect())


def test_chosen_rows_meet_all_rows_of_their_group_once(spark):
    rows = spark.range(60).selectExpr("id", "IF(id < 45, 'hot', 'small') AS g", "id % 5 = 0 AS chosen")
    dealt = blocks.dealt_to_blocks(rows, ["g"], "id", "chosen", block_rows=4)
    at = ["g", "block_a", "block_b"]
    met = dealt.where("side = 'a'").selectExpr("id AS x", *at).join(dealt.where("side = 'b'"), at).groupBy("x", "id").count()
    assert met.count() == 9 * 45 + 3 * 15 and met.where("count != 1").count() == 0


WORDS = [a + b for a in "bcdfghklmnprst" for b in ("a", "e", "ino", "or", "ut")]


def near_copies(seed, words):
    """Made-up texts with copies, chains of small edits, case changes and odd rows."""
    pick = random.Random(seed)
    texts = []
    for _ in range(25):
        text = pick.choices(WORDS, k=pick.choice([1, 2, 3, 5, 12, 40, 90]))
        texts.append(" ".join(text))
        for _ in range(pick.randint(0, 6)):
            for _ in range(pick.randint(0, 1 + len(text) // 15)):
                text = list(text)
                text[pick.randrange(len(text))] = pick.choice(WORDS)
            texts.append(pick.choice([" ", "\n", "  "]).join(text).upper() if pick.random() < 0.3 else " ".join(text))
    texts += [None, "", " \n", "É é", "é é", "x" * 3000, "x" * 3000, None]
    pick.shuffle(texts)
    return texts


def sets_of_shingles(text, k):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [w for w in (text or "").translate(lower).replace("\n", " ").split(" ") if w]
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_brute_force(spark, words):
    texts = near_copies(words, words)
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, digest int")
    sets = [sets_of_shingles(t, words) for t in texts]
    links = [
        (i, j)
        for i in range(len(sets)) for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    part = smallest_reachable(range(len(texts)), links)
    got = near_dedup.find_near_duplicates(frame, words=words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), part[i], part[i] == i) for i, s in enumerate(sets)
    }


def test_sets_linked_only_past_the_pivot_are_joined(spark):
    """A chain of edits whose ends are far apart stays one component whichever text is the pivot."""
    base = [f"w{i}" for i in range(60)]
    chain = [" ".join([f"n{i}" for i in range(n)] + base[n:]) for n in range(0, 48, 2)]
    frame = spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string")
    assert {r.component_id for r in near_dedup.find_near_duplicates(frame, words=2).collect()} == {0}


def test_sketches_of_linked_sets_stay_within_the_bound():
    pick = np.random.default_rng(1)

    def excess(common, own):
        """By how many bits the sketches of two sets with common and own items pass the bound."""
        items = pick.integers(0, 2**64, common + 2 * own, dtype=np.uint64)
        a, b = (near_dedup.odd_sketch(np.sort(x)) for x in (items[: common + own], items[own:]))
        return near_dedup.differing_bits(a[None], b)[0] - near_dedup.most_differing_bits(common + own, common + own, 80)

    for common, own in ((4, 0), (8, 1), (80, 10), (480, 60), (8000, 1000)):
        assert max(excess(common, own) for _ in range(1000)) <= 0
    assert all(excess(common, common // 3) > 0 for common in (120, 1200) for _ in range(100))


def test_repeated_rows_and_empty_tables_of_near_duplicates(spark):
    text = " ".join(WORDS[:30])
    frame = spark.createDataFrame([(5, text), (5, text), (9, text), (None, "other text without an id")], "doc_id long, text string")
    got = sorted(near_dedup.find_near_duplicates(frame).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [(5, 5, True), (5, 5, True), (9, 5, False), (None, None, True)]
    assert near_dedup.find_near_duplicates(frame.where("false")).count() == 0


def made_up_prose(pick, n):
    return " ".join("".join(pick.choices(WORDS, k=pick.randint(1, 3))) for _ in range(n))


def test_shared_passages_are_cut_from_later_documents(spark):
    pick = random.Random(8)
    passages = [made_up_prose(pick, 60) for _ in range(20)]
    common = "A short line that many pages share."
    rows, holds = [], {}
    for i in range(120):
        own = [made_up_prose(pick, pick.randint(30, 80)), common, made_up_prose(pick, 40)]
        if i % 2:
            holds[i] = i // 2 % 20
            own.insert(1, passages[holds[i]])
        rows.append((i, "\n".join(own), "x"))
    frame = spark.createDataFrame([*rows, (500, None, "x"), (501, "", "x"), (None, rows[1][1], "x")], "doc_id long, text string, first string")
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(frame).collect()}
    first = {p: min(i for i in holds if holds[i] == p) for p in set(holds.values())}
    for i, text, _ in rows:
        r = got[i]
        if i in holds and first[holds[i]] != i:
            (span,) = r.repeats
            passage = text.index(passages[holds[i]])
            assert span.first_id == first[holds[i]] and 20 <= span.words <= 75
            assert span.start < passage + 250 and span.end > passage + 150
            assert r.deduplicated == text[: span.start] + text[span.end :]
        else:
            assert r.repeats == [] and r.deduplicated == text
        assert r.first == "x"
    assert got[500].deduplicated is None and got[501].deduplicated == "" and got[None].repeats == []
    assert substring_dedup.remove_repeats(frame.where("false")).count() == 0


def test_only_passages_that_one_document_holds_are_cut(spark):
    """Earlier texts hold every 16 words of a made-up text, but none holds 20 of them; a whole copy of it goes."""
    pick = random.Random(4)
    words = made_up_prose(pick, 200).split()
    parts = [" ".join(words[i : i + 16]) for i in range(0, 200, 2)]
    rows = [(i, f"{made_up_prose(pick, 15)} {p} {made_up_prose(pick, 15)}") for i, p in enumerate(parts)]
    stitched = " ".join(words)
    unspaced = "".join(pick.choices("abcdefgh語", k=900))
    rows += [(200, stitched), (201, stitched), (202, unspaced), (203, "xyz" + unspaced)]
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].deduplicated == text for i, text in rows if i not in (201, 203))
    assert got[201].deduplicated == "" and [(r.words, r.first_id) for r in got[201].repeats] == [(200, 200)]
    assert len(got[203].deduplicated) < 200


def test_chunk_borders_move_with_the_text():
    pick = random.Random(3)
    text, before = made_up_prose(pick, 400), "inserted words in front "
    own, moved = substring_dedup.chunks(text)[2], substring_dedup.chunks(before + text)[2]
    assert own[3:] == moved[-len(own[3:]) :]
    long = "".join(pick.choices("abcdefgh語", k=5000))
    own, moved = substring_dedup.chunks(long)[2], substring_dedup.chunks("xyz" + long)[2]
    assert len(own) > 50 and len(set(own) & set(moved)) >= 0.9 * len(own)


def test_vector_links_equal_brute_force(spark):
    pick = np.random.default_rng(7)
    centres = pick.normal(size=(12, 16))
    vectors = [(centres[i % 12] + pick.normal(size=16) * pick.choice([0.05, 0.25, 0.6])).astype(np.float32) for i in range(360)]
    vectors[50] = vectors[38]
    rows = [(i, v.tolist(), None if i % 40 == 0 else i % 3) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumnRenamed("x", "y")
    links = [(1006, 1007)]
    unit = [v.astype(float) / np.linalg.norm(v.astype(float)) for v in vectors]
    for i in range(360):
        links += [(i, j) for j in range(i) if i % 40 and j % 40 and i % 3 == j % 3 and unit[i] @ unit[j] >= 0.93]
    part = smallest_reachable([r[0] for r in rows], links)
    degree = {i: sum(i in l for l in links) for i, _, _ in rows}
    got = embedding_dedup.link_vectors(frame).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (degree[i], part[i], part[i] == i) for i in part}
    assert len(links) > 500 and embedding_dedup.link_vectors(frame.where("false")).count() == 0


def test_snapshots_of_conversations_collapse(spark):
    pick = random.Random(6)
    made = []  # made-up turns, many of them equal, so that conversations extend and repeat each other
    for i in range(150):
        made.append([("user" if t % 2 == 0 else "assistant", pick.choice(["hi", "yes", None])) for t in range(pick.randint(1, 4))])
    rows = [(i, t, role, text, i) for i, turns in enumerate(made) for t, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame([*rows, rows[0], (None, 0, "user", "lost", 0)], "conv_id long, turn long, role string, text string, hash long")
    keys = [tuple(t) for t in made]
    kept = {
        min(j for j, other in enumerate(keys) if other == k): keys.count(k)
        for k in keys if not any(len(o) > len(k) and o[: len(k)] == k for o in keys)
    }
    got = chat.format_conversations(frame).collect()
    assert {r.conv_id: r.n_copies for r in got} == kept
    for r in got:
        assert r.text == "\n".join(f"<|{role}|>\n{text or ''}\n<|end|>" for role, text in made[r.conv_id])
    assert chat.format_conversations(frame.where("false")).count() == 0
