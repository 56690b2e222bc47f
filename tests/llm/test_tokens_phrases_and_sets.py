"""Token alignment, phrases and shingle sets, checked against brute force on made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from test_documents import odd_documents, prose, table
from tokenizers import Tokenizer

from surveystar.llm import alignment, minhash

LOWER = {i: i + 32 for i in range(65, 91)}


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def random_texts(count: int) -> list[str]:
    rng = random.Random(12)
    parts = ["a", "the", "ing", " ", "  ", "\n", "\t", "é", "é", "中", "😀", "ﬁ", " ", "　", "\x00", "\x85", "12", "!!", "'s",
             "▁", "<s>", "</s>", "<0x0A>", "<|endoftext|>", "﻿"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(count)]


def test_both_vocabularies_encode_as_their_own_libraries(paths):
    left, right = alignment.byte_level(paths[0]), alignment.pieces(paths[1])
    own = Tokenizer.from_file(paths[0])
    own.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    for text in filter(None, random_texts(5000)):
        assert list(left.encode(f" {text}")) == own.encode(f" {text}", add_special_tokens=False).ids
        if "▁" not in text:
            assert right.encode(f" {text}") == model.encode(text)


def slow_alignment(text, left, right):
    """Groups, links and number of overlaps of one text, by comparing all tokens."""
    own = f" {text or ''}"
    a, b = left.encode(own), right.encode(own)
    if not text or b"".join(right.tokens[i] for i in b) != own.encode():
        return "", [], 0
    def spans(ids, tokens):
        at, out = 0, []
        for i in ids:
            out.append((i, at, at := at + len(tokens[i])))
        return out
    a, b = spans(a, left.tokens), spans(b, right.tokens)
    cuts = sorted({e for *_, e in a} & {e for *_, e in b})
    groups = ["|".join(",".join(str(i) for i, s, e in side if lo <= s and e <= hi) for side in (a, b)) for lo, hi in zip([0, *cuts], cuts)]
    links = [(i, j) for i, _, e in a for j, _, f in b if e == f]
    return ";".join(groups), links, sum(s < f and t < e for _, s, e in a for _, t, f in b)


def test_alignment_matches_comparing_all_tokens(spark, paths):
    texts = [*random_texts(150), None, "", prose(random.Random(1), 3), prose(random.Random(1), 3)]
    docs = table(spark, texts).withColumn("links", F.lit("x"))
    left, right = alignment.byte_level(paths[0]), alignment.pieces(paths[1])
    want = [slow_alignment(t, left, right) for t in texts]
    aligned = alignment.align(docs, *paths)
    rows = {r.doc_id: r for r in aligned.collect()}
    for i, (groups, links, overlaps) in enumerate(want):
        assert (rows[i].groups, [(x >> 32, x & 0xFFFFFFFF) for x in rows[i].links]) == (groups, links)
        assert rows[i].n_overlaps == overlaps and rows[i].n_groups == len(links) == groups.count("|")

    counts = Counter(link for _, links, _ in want for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    got = {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in alignment.link_support(aligned.drop("groups")).collect()}
    assert got == {i: (len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
                   for i, (_, links, _) in enumerate(want)}


def test_alignment_of_odd_tables(spark, paths):
    docs = odd_documents(spark)
    got = alignment.link_support(alignment.align(docs, *paths).drop("groups")).collect()
    assert len(got) == 8 and all((r.n_links > 0) == (r.doc_id not in (0, 1)) for r in got)
    assert alignment.link_support(alignment.align(docs.limit(0), *paths).drop("groups")).count() == 0


def slow_collocations(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= min_count}
    covered = {(lang, part) for (lang, p), a in found.items() if len(p) == 3 for part in (p[:2], p[1:]) if 2 * a >= counts[lang, part]}
    scored = defaultdict(list)
    for (lang, p), a in found.items():
        if (lang, p) not in covered:
            value, cut = min((10**6 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p)))
            scored[lang].append((-value, -a, " ".join(p).encode(), counts[lang, p[:cut]], counts[lang, p[cut:]]))
    return {(lang, i + 1, p.decode(), -a, l, r, totals[lang], -value)
            for lang, own in scored.items() for i, (value, a, p, l, r) in enumerate(sorted(own)[:top])}


def slow_components(texts: dict[int, str | None], percent: int) -> dict[int, tuple[int, int]]:
    """Number of shingles and smallest reachable id of each text, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if before == label:
            break
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("most_outside", [500, 2])
def test_shingle_components_match_comparing_all_pairs(spark, most_outside):
    rng = random.Random(14)
    texts = []
    for _ in range(6):
        words = prose(rng, 8).split()
        for _ in range(25):
            # Edits pile up, so the ends of a chain are only linked through its middle.
            if rng.random() < 0.7:
                words[rng.randrange(len(words))] = f"new{rng.random()}"
            texts.append(" ".join(words).upper() if rng.random() < 0.1 else " ".join(words))
    shared = prose(rng, 4)
    texts += [f"{shared} {prose(rng, 3)}" for _ in range(40)] + ["one two", "One  two", "one", "", None, " \n"]
    rng.shuffle(texts)
    got = minhash.near_duplicates(table(spark, texts), percent=85, most_outside=most_outside).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == slow_components(dict(enumerate(texts)), 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def edits_of_one_text() -> list[str]:
    """Made-up texts of 300 words: two of them share about 68 % of their shingles."""
    rng = random.Random(15)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for i in range(120):
        places = rng.sample(range(300), 6)
        texts.append(" ".join(f"x{i}" if at in places else word for at, word in enumerate(words)))
    return texts


def test_edits_just_below_the_limit_are_not_compared_in_full(spark, monkeypatch):
    texts = edits_of_one_text()
    compared, confirmed = [], minhash._confirmed

    def watched(pairs, *args):
        compared.append(pairs.distinct().count())
        return confirmed(pairs, *args)

    monkeypatch.setattr(minhash, "_confirmed", watched)
    got = minhash.near_duplicates(table(spark, texts), percent=85, most_outside=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == slow_components(dict(enumerate(texts)), 85)
    assert compared[-1] < 300


def test_crowded_lists_do_not_take_a_row_per_shingle(spark, monkeypatch):
    texts = edits_of_one_text()
    written, stored = {}, minhash.stored

    def watched(df, name):
        table = stored(df, name)
        written[name] = max(written.get(name, 0), table.count())
        return table

    monkeypatch.setattr(minhash, "stored", watched)
    minhash.near_duplicates(table(spark, texts), percent=85, most_outside=2)
    # The texts have 296 shingles each.
    assert written["crowded"] == len(texts) and max(written.values()) < 296 * len(texts) / 2


def test_shingle_components_of_odd_tables(spark):
    docs = odd_documents(spark).withColumn("component_id", F.lit("x"))
    nameless = spark.createDataFrame([(None, "one two", "en", "a", 1, "x")], docs.schema)
    got = minhash.near_duplicates(docs.union(nameless)).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in got if r.doc_id is not None) == sorted((r.doc_id, r.doc_id, True) for r in docs.collect())
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0
