"""Linked vectors, aligned tokenizers and the audit of sources against brute force."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from opslens.llm import alignment, divergence, jobs, tokens, vectors


def _expected_links(rows, threshold):
    good = [(i, np.array(v, float)) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links, root = Counter(), {i: i for i, _ in rows}
    for k, (i, v) in enumerate(good):
        for j, w in good[:k]:
            if len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= threshold:
                links[i] += 1
                links[j] += 1
                a, b = sorted((root[i], root[j]))
                root = {x: a if r == b else r for x, r in root.items()}
    return {(i, links[i], root[i]) for i, _ in rows}


def test_linked_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 40)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    made = [(c + rng.normal(size=24) * scale).tolist() for c in centres for scale in (0.02, 0.1, 0.17, 0.2, 0.3) for _ in range(4)]
    made += [made[0]] * 5 + [[x * 3 for x in made[1]], [0.0] * 24, None, [], [1.0] * 23 + [None], [1.0] * 23 + [float("nan")], [1.0] * 23 + [float("inf")]]
    made += [[1.0, 2.0], [2.0, 4.0], [1e300] * 24, [1e-300] * 24]
    rows = [(1000 - k, v) for k, v in enumerate(made)]
    expected = _expected_links([(i, [x / 1e150 for x in v] if v and v[0] and v[0] > 1e200 else [x * 1e150 for x in v] if v and v[0] and 0 < v[0] < 1e-200 else v) for i, v in rows], 0.95)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("key", F.lit("x"))
    found = vectors.link_vectors(table)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(rows)
    assert vectors.link_vectors(table.limit(0)).count() == 0
    without_id = vectors.link_vectors(table.withColumn("vec_id", F.when(F.col("vec_id") < 950, F.col("vec_id"))))
    assert without_id.count() == len(rows)


def test_all_links_of_the_odd_vectors_are_found(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()
    found = jobs.linked_embeddings(spark, odd).collect()
    assert {(r["vec_id"], r["n_links"], r["component_id"]) for r in found} == _expected_links([tuple(r) for r in rows], 0.95)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def _expected_alignment(rows):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    size = lambda k: 1 if second.is_byte(k) else len(second.id_to_piece(k).replace("▁", " ").encode())
    documents, counts = [], Counter()
    for name, text in rows:
        a = b = groups = links = []
        if text and "▁" not in text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            # a byte-level token has a visible character for each of its bytes
            ends = dict(zip(np.cumsum([len(first.id_to_token(k)) for k in a]).tolist(), range(len(a)), strict=True))
            groups, links, i, j = [], [], 0, 0
            for k, end in enumerate(np.cumsum([size(x) for x in b]).tolist()):
                if end in ends:
                    upto = ends[end] + 1
                    groups.append(",".join(map(str, a[i:upto])) + "|" + ",".join(map(str, b[j : k + 1])))
                    links.append((a[upto - 1], b[k]))
                    i, j = upto, k + 1
        counts.update(links)
        documents.append((name, len(a), len(b), groups, links))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return Counter(
        (name, a, b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for name, a, b, groups, links in documents
    )


def test_aligned_tokens_equal_those_of_whole_texts(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    assert Counter(map(tuple, jobs.tokenizer_alignment(spark, odd).collect())) == _expected_alignment(rows)


def test_odd_texts_are_aligned(spark, odd_documents, no_documents):
    model = open(tokens.default_path("piece_bpe_32k.model"), "rb").read()
    settings = tokens.tokenizer_json(tokens.default_path("byte_bpe_50k.json"))
    tricky = ["<|endoftext|> <s> <0x41>", " a  b \n\n c\t", "a▁b", "x" * 5000, "\x00 é é", "don't 1234567 !!??"]  # made up: control strings, blanks and marks of either tokenizer
    table = odd_documents.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(tricky, 100)), "doc_id long, text string"))
    found = alignment.align_documents(table.withColumn("key", F.lit(1)), settings, model)
    got = Counter((*r[:7], hashlib.sha256(r[7].encode()).hexdigest() if r[7] else "") for r in found.collect())
    assert got == _expected_alignment([tuple(r) for r in table.collect()])
    assert alignment.align_documents(no_documents, settings, model).count() == 0


def _expected_audit(rows, top):
    word, lower = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), {k: k + 32 for k in range(65, 91)}
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [w.translate(lower) for w in word.findall(text or "")]
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = set()
    for lang, having in documents.items():
        kept, own = [t for t, n in having.items() if n >= 3], {s: c for (g, s), c in counts.items() if g == lang}

        def share(c, kept=kept):
            total = sum(c[x] for x in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        shares, whole = {s: share(c) for s, c in own.items()}, share(sum(own.values(), Counter()))
        for source, p in shares.items():
            depart = lambda q, t: (p[t] - q[t]) ** 2 // q[t]
            pairs = sorted((-sum(depart(q, t) for t in kept), s.encode()) for s, q in shares.items() if s != source)
            terms = sorted((-depart(whole, t), t.encode()) for t in kept if own[source][t] and p[t] > whole[t])[:top]
            out |= {(lang, source, part, item.decode(), -v, k) for part, found in (("pair", pairs), ("term", terms)) for k, (v, item) in enumerate(found, 1)}
    return out


def test_source_audit_equals_plain_counting(spark, odd, odd_documents, no_documents):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("text", "lang", "source").collect()
    found = jobs.source_audit(spark, odd).collect()
    assert {tuple(r) for r in found} == _expected_audit(rows, 200) and len({tuple(r) for r in found}) == len(found)
    own = divergence.audit_sources(odd_documents, top=3, source="piece")
    assert {tuple(r) for r in own.collect()} == _expected_audit([tuple(r) for r in odd_documents.select("text", "lang", "piece").collect()], 3)
    assert divergence.audit_sources(no_documents, source="piece").count() == 0


def test_words_of_any_length_are_sorted():
    made = [b"a", b"ab", b"abcdefgh", b"abcdefghi", b"abcdefgh" * 3, b"abcdefgh" * 3 + b"x", b"b", b"abcdefgh", b"a", b"abcdefgh" * 3]
    ends = np.cumsum([len(w) + 1 for w in made]) - 1
    starts = ends - [len(w) for w in made]
    order, first = divergence.sort_words(np.frombuffer(b" ".join(made), np.uint8), starts, ends)
    assert [made[k] for k in order] == sorted(made) and len(first) == len(set(made))
    assert [made[order[k]] for k in first] == sorted(set(made))
