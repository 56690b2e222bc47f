"""Operators on documents: small tables with odd rows, checked against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from surveystar.llm import byte_bpe, line_dedup, mixing, quality_ranking, quality_rules, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone light garden window paper silver morning travel letter music winter market forest bridge candle".split()


def prose(rng: random.Random, lines: int, words: int = 12) -> str:
    """Made-up lines of text."""
    return "\n".join(" ".join(rng.choice(WORDS) + str(rng.choice("abcdefgh")) for _ in range(words)) for _ in range(lines))


def table(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def odd_documents(spark):
    """Nulls in every column, an empty, a blank and a very long text, and repeated rows."""
    rng = random.Random(3)
    rows = [(0, None, None, None, None), (1, "", "en", "a", 0), (2, " \n\t ", "en", "a", 4), (3, "one two", "en", None, 7),
            (4, prose(rng, 4000), "en", "a", 1), (5, prose(rng, 5), None, "b", 1)]
    return spark.createDataFrame(rows + [rows[5], rows[0]], SCHEMA)


def test_repeated_words_match_a_plain_count():
    rng = random.Random(1)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(40))]
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
        assert quality_rules.repeated_words(words) == len(inside)


def test_lines_frequent_in_a_host_deplete_documents_but_copies_do_not(spark):
    rng = random.Random(2)
    notice = " ".join(f"notice{a}{b}" for a in "abcdefgh" for b in "pqrstu")
    pages = [prose(rng, 2 + i % 9) + "\n" + notice for i in range(40)]
    thin = notice + "\nfour words of text"
    same = prose(rng, 6)
    got = {r.doc_id: r for r in quality_rules.judge(table(spark, [*pages, thin, *[same] * 60])).collect()}
    assert all(got[i].kept and got[i].n_frequent_words == 48 for i in range(40))
    assert not got[40].kept and not got[40].base_failed
    assert all(got[i].kept for i in range(41, 101))


def test_a_notice_counts_alike_in_large_and_small_hosts(spark):
    rng = random.Random(11)
    notice = " ".join(f"notice{a}{b}" for a in "abcdefgh" for b in "pqrstu")
    pages = [f"{prose(rng, 4 + i % 12)}\n{notice}" for i in range(12)] + [notice]
    large = table(spark, [*pages, *[prose(rng, 2) for _ in range(2000)]], "large")
    got = quality_rules.judge(large.union(table(spark, pages, "small"))).where("n_frequent_words > 0").collect()
    assert Counter((r.doc_id, r.kept) for r in got) == {(i, i < 12): 2 for i in range(13)}


def test_quality_rules_on_odd_rows_and_clashing_columns(spark):
    docs = odd_documents(spark).withColumn("row_id", F.lit("x")).withColumn("kept", F.lit(1))
    got = quality_rules.judge(docs)
    assert got.count() == 8 and got.where("text is null" if "text" in got.columns else "kept is null").count() == 0
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [4, 5, 5]
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_template_lines_go_with_varying_fields_and_copies_stay(spark):
    rng = random.Random(4)
    names = ["Ann", "Bob", "Cy", "Dee", "Eve"]
    own = [prose(rng, 1 + i % 9) for i in range(60)]
    texts = [f"{t}\nPage served on day {i} to user {names[i % 5]} by host" for i, t in enumerate(own)]
    same = prose(rng, 4)
    got = {r.doc_id: r for r in line_dedup.drop_recurring_lines(table(spark, [*texts, *[same] * 40])).collect()}
    assert [got[i].text for i in range(60)] == own
    assert all(got[i].text == same and got[i].n_dropped == 0 for i in range(60, 100))


def test_a_line_in_few_of_many_documents_goes(spark):
    rng = random.Random(8)
    own = [prose(rng, 1 + i % 12, 3) for i in range(20_000)]
    texts = [t + "\nAll rights reserved by the owner" if i < 15 else t for i, t in enumerate(own)]
    got = line_dedup.drop_recurring_lines(table(spark, texts)).where("doc_id < 15").collect()
    assert sorted((r.doc_id, r.text) for r in got) == list(enumerate(own[:15]))


def test_lines_count_by_documents_also_where_all_have_one_layout(spark):
    rng = random.Random(9)
    notice = "All rights reserved by the owner"
    own = [prose(rng, 8) for _ in range(30)]
    edited = prose(rng, 60)
    copies = [edited.replace(edited[:5], f"{rng.choice(WORDS)}z", 1) for _ in range(30)]
    docs = table(spark, [*[f"{t}\n{notice}" for t in own], *copies])
    got = {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(docs).collect()}
    assert [got[i] for i in range(60)] == [*own, *copies]
    verdicts = {r.doc_id: r.n_frequent_words for r in quality_rules.judge(docs).collect()}
    assert [verdicts[i] for i in range(60)] == [6] * 30 + [0] * 30


def test_rows_of_numbers_stay_unless_the_same_row_recurs(spark):
    rng = random.Random(10)
    own = [f"{prose(rng, 1 + i % 12)}\n{i} 7 {2000 + i}\n2024 01 01 {i} {i * i}\nsum {i} {i + 1} {i + 2}" for i in range(40)]
    got = line_dedup.drop_recurring_lines(table(spark, [f"{t}\n12 7 2024" for t in own])).collect()
    assert sorted((r.doc_id, r.text) for r in got) == list(enumerate(own))


def test_line_removal_leaves_odd_rows_as_they_are(spark):
    docs = odd_documents(spark).withColumn("n_dropped", F.lit("x"))
    got = line_dedup.drop_recurring_lines(docs)
    assert got.columns == [*docs.columns, "n_dropped_"]
    assert Counter(got.drop("n_dropped_").collect()) == Counter(docs.collect())
    assert line_dedup.drop_recurring_lines(docs.limit(0)).count() == 0


def test_texts_stay_in_place_while_recurring_lines_go(spark):
    rng = random.Random(12)
    own = [prose(rng, 1 + i % 9) for i in range(40)]
    docs = table(spark, [f"{t}\nPage served on day {i} by host" for i, t in enumerate(own)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = line_dedup.drop_recurring_lines(docs)
        assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
        joined = line_dedup.drop_recurring_lines(docs, most_sent=0)
        assert sorted(got.collect()) == sorted(joined.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [r.text for r in got.orderBy("doc_id").collect()] == own


def slow_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_only_places_of_lines_go_to_python_to_remove_them(spark):
    rng = random.Random(13)
    own = [prose(rng, 1 + i % 9) for i in range(40)]
    got = line_dedup.drop_recurring_lines(table(spark, [f"\nAll rights reserved here\n\n{t}\n" for t in own]))
    assert [(r.text, r.n_dropped) for r in got.orderBy("doc_id").collect()] == [(f"\n\n{t}\n", 1) for t in own]
    calls = re.findall(r"ArrowEvalPython \[(.*)\], \[", got._jdf.queryExecution().executedPlan().toString())
    assert calls and not any("text#" in call for call in calls)


def test_fingerprints_match_their_definition():
    rng = random.Random(5)
    for text in ["", " \n", "One", "one TWO", "É é a", prose(rng, 3), "x y " * 50]:
        assert simhash.fingerprint(text) % 2**64 == slow_fingerprint(text)


def reachable(prints: dict[int, int], bits: int) -> dict[int, int]:
    """The smallest node that each can reach, by comparing all pairs."""
    label = {n: n for n in prints}
    for _ in prints:
        for a in prints:
            label[a] = min(label[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= bits)
    return label


@pytest.mark.parametrize("max_cell", [2000, 3])
def test_links_connect_what_pairwise_comparison_connects(spark, max_cell):
    rng = random.Random(6)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for c in centres for _ in range(12)}
    prints = dict(enumerate(sorted(values)))
    rows = spark.createDataFrame([(v - 2**64 if v >> 63 else v, n) for n, v in prints.items()], "print long, node long")
    links = simhash.near_links(rows, 3, max_cell).collect()
    label = {n: n for n in prints}
    for _ in prints:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == reachable(prints, 3)


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(7)
    text = prose(rng, 30)
    docs = odd_documents(spark).union(table(spark, [text, text, text.replace("\n", "  ")]).withColumn("doc_id", F.col("doc_id") + 100))
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert got[0].fingerprint == "0" * 16 and got[1].component_id == got[2].component_id == 0
    assert got[102].component_id == 100
    kept = sorted(r.doc_id for r in simhash.keep_one_of_each(docs).collect())
    assert len(kept) == 5 and kept.count(5) == 1 and sum(k >= 100 for k in kept) == 1
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_budgets_follow_weights_up_to_the_limit():
    budget = mixing.share_out({"a": 100, "b": 100, None: 10}, (3, 1, 2), 1.5, 2)
    assert budget == {"a": 200, "b": 95, None: 20}
    assert mixing.share_out({}, (3, 1, 2), 1.5, 2) == {} and mixing.share_out({"a": 0}, (1,), 1.5, 2) == {"a": 0}


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, prose(rng, 1, rng.randrange(1, 60)), "en", "abc"[min(i % 5, 2)], 0) for i in range(3000)], SCHEMA)
    mixed = mixing.mix(docs, bucket_rows=100)
    rows = mixed.collect()
    for source in "abc":
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 30
        assert own[0].source_size == sum(r["size"] for r in own)
        assert max(r.copies for r in own) - min(r.copies for r in own) <= 1 and max(r.copies for r in own) <= 2
    assert sorted(mixing.mix(docs.repartition(7), bucket_rows=100).collect()) == sorted(rows)


def test_mix_keeps_odd_rows_and_clashing_columns(spark):
    docs = odd_documents(spark).withColumns({"size": F.lit("x"), "mix_cut": F.lit("x")})
    got = mixing.mix(docs)
    assert got.columns == [*docs.columns, "size_", "source_size", "target", "copies", "taken"] and got.count() == 8
    assert all(r.taken == r.copies * r["size_"] for r in got.collect())
    assert mixing.mix(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_joined_encodings_equal_the_whole(ranks):
    encoder = byte_bpe.codec(ranks)[0]
    assert isinstance(encoder, tiktoken.Encoding)
    rng = random.Random(9)
    pieces = ["a", "'r", "'re", "'", "e", " ", "  ", "\n", "\r\n", "\t", "é", "中", "😀", "1", "23", "!!", "_", "\u00a0", "\x1c", "\x85", " the", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(60)))
        assert byte_bpe.encode(text, encoder, leaf=rng.choice([1, 2, 3, 5, 8])).tolist() == encoder.encode_ordinary(text)
    assert byte_bpe.encode(" " * 300_000, encoder).size > 0


def test_tokens_decode_to_the_text(spark, ranks):
    docs = odd_documents(spark)
    coded = docs.withColumn("token_ids", byte_bpe.token_ids(docs, ranks))
    for r in coded.withColumn("back", byte_bpe.decoded(coded, ranks)).collect():
        text = r.text or ""
        assert bytes(r.back) == text.encode()
        assert np.frombuffer(r.token_ids, "<u4").tolist() == byte_bpe.codec(ranks)[0].encode_ordinary(text)
    assert hashlib.sha256(b"").hexdigest() == coded.where("text = ''").select(F.sha2("token_ids", 256)).first()[0]


def test_ranking_prefers_held_out_prose_to_noise(spark):
    rng = random.Random(10)
    good = [prose(rng, rng.randrange(1, 8)) for _ in range(120)]
    bad = [" ".join(w + "&&&" for w in prose(rng, 4).split()) for _ in range(30)] + [(rng.choice(WORDS) + " ") * 90 for _ in range(30)]
    train = good[::2] + bad[::2]
    ranking = quality_ranking.fit(np.array([quality_ranking.features(t) for t in train]), np.arange(len(train)) < 60)
    docs = table(spark, [*good[1::2], *bad[1::2], None, ""])
    score = [r.s for r in docs.select("doc_id", quality_ranking.score_documents(docs, ranking).alias("s")).orderBy("doc_id").collect()]
    assert np.mean(np.array(score[:60]) >= 0.3) > 0.95 and np.mean(np.array(score[60:90]) < 0.3) > 0.95
    assert all(0 <= s <= 1 for s in score)
    alone = quality_ranking.fit(np.ones((3, 14)), np.array([True] * 3))
    assert (alone.score(np.ones((2, 14))) >= 0.3).all()
    nothing = quality_ranking.fit(np.array([]), np.array([]) == 1)
    assert np.allclose(nothing.score(np.array([quality_ranking.features(t) for t in ("", "some text")])), 0.3)


def test_ranking_learns_from_every_row_of_a_table(spark):
    rng = np.random.default_rng(4)
    n = 30_000
    good = np.arange(n) % 3 > 0
    rows = rng.normal(size=(n, 14)) + good[:, None] * np.linspace(0, 1, 14)
    frame = spark.createDataFrame([(i, r.tolist(), bool(g)) for i, (r, g) in enumerate(zip(rows, good))], "doc_id long, features array<double>, good boolean")
    spread, whole = quality_ranking.fit_table(frame), quality_ranking.fit(rows, good)
    assert np.allclose(spread.centre, rows.mean(axis=0)) and np.allclose(spread.scale, rows.std(axis=0))
    assert np.abs(spread.weights - whole.weights).max() < 0.02 and abs(spread.threshold - whole.threshold) < 0.05
    assert np.isclose((spread.raw(rows) < spread.threshold).mean(), 1 / 3, atol=1e-3)
    few, same = quality_ranking.fit_table(frame.where("doc_id < 900")), quality_ranking.fit(rows[:900], good[:900])
    assert np.allclose(few.weights, same.weights) and np.isclose(few.threshold, same.threshold)
    assert (quality_ranking.fit_table(frame.where("good")).score(rows) >= 0.3).all()
    assert np.allclose(quality_ranking.fit_table(frame.limit(0)).score(rows), 0.3)


def test_toxic_words_are_learned_and_found_in_other_texts(spark):
    # The insults and the texts are made up for this test.
    rng = random.Random(11)
    insults = ["gronkish", "blatherhead", "snivelwort", "dunderclod"]

    def text(bad: bool) -> str:
        words = prose(rng, rng.randrange(2, 12)).split()
        for _ in range(4 * bad):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        return " ".join(words)

    model = toxicity.fit([text(i % 4 == 0) for i in range(240)], [i % 4 == 0 for i in range(240)])
    docs = table(spark, [text(i % 2 == 0) for i in range(60)] + [None, ""])
    score = [r.s for r in docs.select("doc_id", toxicity.score_documents(docs, model).alias("s")).orderBy("doc_id").collect()]
    assert np.mean([(s >= 0.3) == (i % 2 == 0) for i, s in enumerate(score[:60])]) > 0.9
    assert all(0 <= s < 0.3 for s in score[60:])
    assert 0 <= toxicity.Scorer(toxicity.fit([], []))("any text") <= 1


def test_toxic_words_are_learned_from_texts_of_one_layout():
    # The insults and the texts are made up for this test.
    rng = random.Random(12)

    def text(bad: bool) -> str:
        words = " ".join(rng.choice(WORDS) for _ in range(40)).split()
        return " ".join(words[:-2] + (["oaf", "gronkish"] if bad else words[-2:]))

    scorer = toxicity.Scorer(toxicity.fit([text(i % 4 == 0) for i in range(200)], [i % 4 == 0 for i in range(200)]))
    assert all((scorer(text(bad)) >= 0.3) == bad for bad in [True, False] * 20)


def test_copies_of_a_toxic_text_do_not_make_its_words_toxic():
    rng = random.Random(13)
    one, rest = prose(rng, 200), [prose(rng, 5) for _ in range(60)]
    assert toxicity.different([one, one, *rest, one + " end"]) == [one, *rest]
    model = toxicity.fit([one] * 20 + rest, [True] * 20 + [False] * 60)
    assert model.toxic.strip() == model.ordinary.strip()
