"""Conversation tries, spelling variants and the quality classifier against brute force and held-out texts."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from gridlens.llm.prefix_trie import prefix_trie
from gridlens.llm.quality import score_quality, train_quality_model
from gridlens.llm.spelling import count_words, spelling_variants

TURNS = "conv_id bigint, turn int, role string, text string, key string"


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for path in members:
        if path:
            children[path[:-1]].add(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
    return {
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)).encode()).hexdigest())
        for p, m in members.items()
    }


@pytest.mark.parametrize("shard_turns", [1, 7, 100_000])
def test_trie_equals_brute_force(spark, shard_turns):
    rng = random.Random(shard_turns)
    # Made-up turns of few distinct texts, so that many conversations share starts; a third is one conversation.
    made = {c: [(rng.choice("ua"), rng.choice(["", "é", "yes", "no 😀"])) for _ in range(rng.randrange(6))] for c in range(1, 160)}
    made |= {c: [("u", "yes"), ("a", "no 😀"), ("u", "é")] for c in range(1000, 1080)}
    made[-5] = [("u", "yes")] * 60
    rows = [(c, i or None, r or None, t or None, "x") for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "u", "lost", "x")], TURNS)
    ids = spark.createDataFrame([(c, "x") for c in [*made, 1000]], "conv_id bigint, path string")
    found = prefix_trie(turns, ids, shard_turns).collect()
    assert len(found) == len(expected_nodes(made)) and {tuple(r) for r in found} == expected_nodes(made)


def test_trie_without_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def expected_variants(counts: Counter) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    others = {w: [v for v in words if near(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in others.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 10 * words[w]}

    def root(word: str) -> str:
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(others[w]), words.get(form.get(w))) for w, n in words.items()}


def test_spelling_variants_equal_brute_force(spark):
    # Made-up words: a chain of forms, ties, doubled letters, accents, a very long word and its misspelling.
    counts = Counter({"received": 2000, "recieved": 5, "receivedd": 150, "receiveddd": 3, "réceived": 7, "Übergang": 30, "übergang": 2,
                      "aaaaaaa": 40, "aaaaaaaa": 4, "baaaaaa": 40, "caaaaaa": 4, "x" * 30_000: 20, "x" * 29_999 + "y": 2,
                      "singles": 1, "single": 50})
    texts = [" ".join([w] * n) for w, n in counts.items()] + [None, "", "1234567 !!"]
    docs = spark.createDataFrame([(t, "w") for t in texts], "text string, word string")
    found = spelling_variants(count_words(docs)).collect()
    assert {tuple(r) for r in found} == expected_variants(counts) and len(found) == len({r["word"] for r in found})
    assert {r["word"]: r["root"] for r in found}["receiveddd"] == "received"


def test_words_are_counted_over_parts(spark):
    docs = spark.createDataFrame([("Alphabet ALPHABET alphabétique9alphabet",)] * 50, "text string").repartition(5)
    counts = {r["word"]: r["n"] for r in count_words(docs, most=1).collect()}
    assert counts == {"alphabet": 150, "alphabétique": 50}
    assert spelling_variants(count_words(docs.limit(0))).count() == 0


def prose(rng: random.Random, good: bool) -> str:
    words = ["river", "stone", "walked", "morning", "because", "and", "the", "a", "under", "light", "answer", "slowly"]
    # Made-up texts: sentences, and runs of signs and capitals as careless scraping leaves them.
    if good:
        return " ".join(" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(rng.randrange(1, 12)))
    return " ".join(rng.choice(words).upper() + rng.choice(["!!!", "$$", " |", "###"]) for _ in range(rng.randrange(5, 90)))


def test_quality_of_held_out_texts_and_of_odd_ones(spark):
    rng = random.Random(1)
    texts = [(i, i % 4 > 0, prose(rng, i % 4 > 0)) for i in range(1200)]
    docs = spark.createDataFrame([*texts, *[(5000 + i, False, "COPY $$ COPY $$") for i in range(400)]], "doc_id bigint, good boolean, text string")
    train = docs.where("doc_id % 3 != 0")
    model = train_quality_model(train.where("good and doc_id % 2 = 0"), train)
    assert abs(model.prior - 0.75) < 0.08  # copies count once
    odd = spark.createDataFrame([(-1, None, None), (-2, None, ""), (-3, None, "x" * 2_000_000)], docs.schema)
    held_out = docs.where("doc_id % 3 = 0").unionByName(odd).withColumn("score", docs.doc_id)
    rows = score_quality(held_out, model).collect()
    assert all(0 <= r["score"] <= 1 for r in rows) and len(rows) == held_out.count()
    right = {r["text"]: (r["score"] >= 0.5) == r["good"] for r in rows if r["good"] is not None}
    assert len(right) > 390 and sum(right.values()) / len(right) > 0.97


def test_quality_without_texts_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string")
    model = train_quality_model(empty, empty)
    assert [r["score"] for r in score_quality(spark.createDataFrame([("a",)], "text string"), model).collect()] == [0.5]
    assert score_quality(empty, model).count() == 0
