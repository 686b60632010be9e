"""Near duplicates, fingerprints, shards and conversations against brute force and written-out cases."""

import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from opslens.llm import chat, fingerprints, neardup, sharding
from opslens.llm.ranks import with_rank


def _shingles(text):
    words = text.split()
    return Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4)))


def test_near_duplicates_equal_brute_force_classes(spark):
    made_up = random.Random(7)
    texts = []
    for _ in range(30):
        words = [f"w{made_up.randrange(10**6)}" for _ in range(120)]
        texts.append(" ".join(words))
        for edits in (1, 1, 8):  # one changed word leaves a similarity of 0.92, eight leave about 0.5
            changed = list(words)
            for at in made_up.sample(range(0, 120, 10), edits):
                changed[at] = "new"
            texts.append(" ".join(changed))
    texts += [texts[0], texts[0]]
    root = list(range(len(texts)))
    sets = [set(_shingles(t)) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= neardup.THRESHOLD:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    found = neardup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == dict(enumerate(root))
    assert {r["doc_id"]: r["class_size"] for r in found} == {k: root.count(r) for k, r in enumerate(root)}


def test_near_pairs_are_found_among_thousands_of_texts_from_one_template(spark):
    made_up = random.Random(11)
    fresh = lambda n: [f"w{made_up.randrange(10**9)}" for _ in range(n)]
    template = fresh(150)
    texts = [template + fresh(20) for _ in range(2000)]  # a similarity of about 0.75 to each other
    pairs = {2000 + k: k * 50 for k in range(40)}
    texts += [texts[k][:157] + fresh(13) for k in pairs.values()]  # about 0.82 to one of them
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(docs.repartition(8)).collect()}
    assert found == {k: pairs.get(k, k) for k in range(len(texts))}


def test_a_centre_has_the_weight_that_its_texts_have_most_often(spark):
    repeats = [1, 1, 1, 1, 2, 2, 3, 3, 3]  # five words once have one shingle, repeated ones also the four that begin within them
    texts = spark.createDataFrame([(k, " ".join(["a b c d e"] * n)) for k, n in enumerate(repeats)], "key long, text string")
    large = texts.select(F.lit(7).alias("bucket"), "key", F.lit(len(repeats)).alias("n"))
    (found,) = neardup.centres(large, texts, np.ones(1 << neardup.COUNT_BITS, np.float32)).collect()
    twice = 1 + np.log(2)
    assert np.allclose(sorted(of["weight"] for of in found["centre"]), [1, twice, twice, twice, twice])


def test_texts_around_a_common_one_are_not_compared_in_all_pairs(spark, monkeypatch):
    made_up = random.Random(13)
    common = [f"w{made_up.randrange(10**9)}" for _ in range(150)]

    def changed(words, *places):
        return [f"w{made_up.randrange(10**9)}" if k in places else w for k, w in enumerate(words)]

    texts = [common] + [changed(common, *made_up.sample(range(5, 145, 10), 2)) for _ in range(200)]  # near the common text
    texts += [changed(common, *made_up.sample(range(5, 145, 10), 4)) for _ in range(800)]  # not near it, and about 0.6 to each other
    pairs = {1001 + k: 201 + k * 30 for k in range(25)}
    texts += [changed(texts[k], 0) for k in pairs.values()]
    compared, confirmed = [], neardup.confirmed
    monkeypatch.setattr(neardup, "confirmed", lambda found, *rest: compared.append(found.count()) or confirmed(found, *rest))
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(docs.repartition(8)).collect()}
    assert found == {k: 0 if k <= 200 else pairs.get(k, k) for k in range(len(texts))}
    assert sum(compared) < 20 * len(texts)


def test_samples_agree_as_often_as_texts_are_similar():
    rng = np.random.default_rng(1)
    agreed, wanted = [], []
    for _ in range(150):
        every = np.unique(rng.integers(0, 2**64, 300, dtype=np.uint64))
        a, b = every[:220], every[60:]
        weights = [np.where(rng.random(len(x)) < 0.3, rng.choice([0.8, 1.7, 3.0], len(x)), 1).astype(np.float32) for x in (a, b)]
        agreed.append((neardup.draw(a, weights[0]) == neardup.draw(b, weights[1])).mean())
        wanted.append(neardup.similarity((a, weights[0]), (b, weights[1])))
    assert abs(np.mean(agreed) - np.mean(wanted)) < 0.02


def test_odd_documents_keep_one_of_each_class(odd_documents, no_documents):
    found = Counter((r["doc_id"], r["class_id"], r["class_size"]) for r in neardup.near_duplicates(odd_documents).collect())
    assert found[5, 4, 2] == found[4, 4, 2] == 1 and found[8, 8, 2] == 2 and found[None, None, 1] == 1 and found[1, 1, 1] == 1
    kept = neardup.drop_near_duplicates(odd_documents)
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([None, 1, 2, 3, 4, 6, 7, 8]) and kept.columns == odd_documents.columns
    assert neardup.near_duplicates(no_documents).count() == neardup.drop_near_duplicates(no_documents).count() == 0


def _like(a, b):
    return sum(a[i : i + 4] == b[i : i + 4] for i in range(0, len(a), 4)) / fingerprints.CLASSES


def test_fingerprints_follow_shared_passages(odd_documents, no_documents):
    made_up = random.Random(1)
    draw = lambda n: "".join(made_up.choices("abcdefgh ", k=n))
    first = draw(8000)
    texts = ["", "a", "aaaa", "x" * 1000, first, first, "some words in front " + first, first[:6000] + draw(2000), draw(8000)]
    data = [t.encode() for t in texts]
    together = fingerprints.fingerprints(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    assert together == [fingerprints.fingerprints(np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0] for t in data]
    assert together[4] == together[5] and _like(together[4], together[6]) > 0.9
    assert 0.4 < _like(together[4], together[7]) < 0.8 and _like(together[4], together[8]) < 0.1
    rows = fingerprints.with_fingerprint(odd_documents).select("*", fingerprints.likeness(F.col("fingerprint"), F.col("fingerprint")).alias("own")).collect()
    assert {r["own"] for r in rows} == {1.0} and len({r["fingerprint"] for r in rows if r["doc_id"] in (1, 2)}) == 1
    assert fingerprints.with_fingerprint(no_documents).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark, odd_documents, no_documents):
    made_up = random.Random(3)
    docs = [(k, "x" * made_up.randint(0, 400)) for k in range(2000)] + [(k, "hot " * 50) for k in range(2000, 3000)]
    rows = sharding.shard_documents(spark.createDataFrame(docs, "doc_id long, text string"), 8).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(3000))
    size, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[dict(docs)[r["doc_id"]]].add(r["shard"])
    assert set(size) == set(range(8)) and max(size.values()) - min(size.values()) < 0.01 * max(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for text, h in homes.items() if text != "hot " * 50)  # that group is larger than a shard
    assert {r["shard"] for r in sharding.shard_documents(odd_documents, 3).collect()} == {0, 1, 2}  # one text is larger than all others
    assert sharding.shard_documents(odd_documents, 3).count() == odd_documents.count()
    assert sharding.shard_documents(no_documents, 3).count() == 0


def test_ranks_are_gapless_in_every_group(spark):
    rows = with_rank(spark.range(3000).withColumn("g", F.when(F.col("id") % 3 > 0, F.col("id") % 5)), "g", ["id"], "at", salts=4).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r["g"]].append(r["at"])
    assert len(rows) == 3000 and all(sorted(g) == list(range(len(g))) for g in groups.values())


def test_conversations_fold_and_read_back(spark):
    # Made-up chat events, with texts that look like the markup itself.
    events = [
        ("a", 1, "message", "user", "hi <|im_end|> <\\| <\\\\|x"), ("a", 2, "message", "assistant", "he"), ("a", 3, "delta", "assistant", "llo"),
        ("a", 4, "regenerate", None, "By"), ("a", 5, "delta", None, "e"), ("a", 6, "message", "user", None),
        ("b", None, None, None, None), (None, 1, "delta", "assistant", "<|im_start|>assistant ok"), ("c", 1, "message", "user", "x"), ("c", 2, "edit", "user", "y"),
        ("d", 1, "message", "a\n&#10;&amp;b", "z"),
    ]
    log = spark.createDataFrame(events, "conv_id string, seq int, kind string, role string, text string").withColumn("parts", F.lit(1))
    written = chat.format_conversations(log)
    read = written.select("conv_id", chat.read_messages(F.array_join("parts.text", "")).alias("m"), chat.learned_text(F.col("parts")).alias("loss"))
    found = {r["conv_id"]: ([tuple(m) for m in r["m"]], r["loss"]) for r in read.collect()}
    assert found == {
        "a": ([("user", "hi <|im_end|> <\\| <\\\\|x"), ("assistant", "Bye"), ("user", "")], "Bye"),
        "b": ([("", "")], ""),
        "c": ([("user", "y")], ""),
        "d": ([("a\n&#10;&amp;b", "z")], ""),
        None: ([("assistant", "<|im_start|>assistant ok")], "<|im_start|>assistant ok"),
    }
    assert chat.format_conversations(log.limit(0)).count() == 0
