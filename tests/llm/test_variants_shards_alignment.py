"""Sharding, spelling variants and tokenizer alignment against brute-force versions on small made-up rows."""

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.llm import alignment, sharding, spelling, surrogates

ODD = [None, "", " ", "a", "naïve  café\n", "x" * 5000, "▁ mark", "tab\there <|endoftext|> <s>", "日本語 text", "twice twice", "twice twice", "a closing space ", "two  "]


def test_shards_are_contiguous_balanced_and_gapless(spark):
    draw = random.Random(3)
    rows = [(i if i % 9 else None, "é" * draw.choice([0, 1, 5, 60]), i, "kept") for i in range(300)] + [(7, "same", 1, "kept")] * 80
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot long, part string")
    got = sharding.balanced_shards(docs, 4, ["doc_id"], sharding.text_size(F.col("text"))).collect()
    assert len(got) == len(rows) and got[0].asDict().keys() == {"doc_id", "text", "part", "shard", "slot"}
    held = {k: sorted((r for r in got if r.shard == k), key=lambda r: r.slot) for k in range(4)}
    sizes = [sum(len((r.text or "").encode()) + 1 for r in shard) for shard in held.values()]
    assert max(sizes) - min(sizes) <= 2 * 121
    assert all([r.slot for r in shard] == list(range(len(shard))) for shard in held.values())
    ids = [-1 if r.doc_id is None else r.doc_id for shard in held.values() for r in shard]
    assert ids == sorted(ids)
    assert sharding.balanced_shards(docs.limit(0), 4, ["doc_id"], F.lit(1)).isEmpty()


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_a_comparison_of_all_words(spark):
    draw = random.Random(5)
    counts = {"".join(draw.choice("abé") for _ in range(draw.choice([5, 6, 7]))): draw.choice([3, 4, 9, 20, 90]) for _ in range(150)}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(held, key=lambda v: (-counts[v], v)) for w, held in near.items() if held}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    want = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    runs = spark.createDataFrame([("ÀB-cd×e 1f",), (None,), ("",)], "text string").select(spelling.letter_runs(F.col("text")).alias("r"))
    assert [r.r for r in runs.collect()] == [["Àb", "cd×e", "f"], None, []]


def plain_alignment(text, align):
    """Groups and links of one text from both libraries' encodings of the whole of it."""
    content = (" " + text).encode()
    a, b = align.a.encode(" " + text, add_special_tokens=False).ids, align.b.encode(text)
    if b"".join(align.a_bytes[i] for i in a) != content or b"".join(align.b_bytes[i] for i in b) != content:
        return None
    owner_a = [k for k, i in enumerate(a) for _ in align.a_bytes[i]]
    owner_b = [k for k, i in enumerate(b) for _ in align.b_bytes[i]]
    links = sorted(set(zip(owner_a, owner_b)))
    groups, start = [], 0
    for end in range(1, len(content) + 1):
        if end == len(content) or owner_a[end] != owner_a[end - 1] and owner_b[end] != owner_b[end - 1]:
            ids = [sorted(set(owner[start:end])) for owner in (owner_a, owner_b)]
            groups.append("|".join(",".join(str(held[k]) for k in part) for held, part in zip((a, b), ids)))
            start = end
    return len(a), len(b), ";".join(groups), [(a[i], b[j]) for i, j in links]


def test_alignment_equals_whole_text_encodings(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no tokenizer files")
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(ODD)], "doc_id long, text string, digest string")
    got = {r.doc_id: r for r in alignment.align_corpus(docs, *paths).measures.collect()}
    align = alignment.Aligner(*paths)
    plain = {i: plain_alignment(text, align) if text else None for i, text in enumerate(ODD)}
    held = Counter(pair for found in plain.values() if found for pair in set(found[3]))
    most = {a: max(n for (other, _), n in held.items() if other == a) for a, _ in held}
    for i, found in plain.items():
        row = tuple(got[i])[1:]
        if found is None:
            assert row == (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, groups, links = found
        best = sum(held[pair] == most[pair[0]] for pair in links)
        assert row == (n_a, n_b, groups.count(";") + 1, len(links), best, sum(held[pair] for pair in links), hashlib.sha256(groups.encode()).hexdigest())
    assert plain[6] is None and plain[7] is not None


def test_masked_secrets_get_letters(spark):
    # Made-up credentials: a masked one has no letter or digit that could change.
    docs = spark.createDataFrame([(1, "password=****** here"), (2, "password=hunter77")], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in surrogates.with_surrogates(docs, "k").collect()}
    secret = texts[1].removeprefix("password=").removesuffix(" here")
    assert len(secret) == 6 and secret.isalpha() and texts[2] != "password=hunter77"
