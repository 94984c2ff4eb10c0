"""Corpus operators against brute force, exact round trips and held-out labels.

All texts are small and made up for the tests, secrets and toxic words included.
"""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillstar.llm import (
    byte_bpe,
    decontamination,
    passage_quality,
    repeats,
    secrets,
    sharding,
    simhash,
    text_rules,
    toxicity,
    url_trust,
)

WORDS = "river stone cloud amber field night quiet paper lantern orchard winter copper meadow harbour silver".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", "ing"]) for _ in range(n))


def frame(spark, texts):
    """Documents with an extra column whose name operators use themselves."""
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, fp string")


ODD = [None, "", " \n\t ", "one", "two words", "a b İstanbul café", "x" * 5000, "same same " * 300]


def test_url_rules_and_trust(spark):
    rules = [url_trust.Rule("allow", "org"), url_trust.Rule("block", "bad.org", "/x/"), url_trust.Rule("block", "spam.net")]
    link = '<a class="k" href="https://{}/p">t</a>'
    pages = spark.createDataFrame(
        [
            (1, "http://WWW.Good.org/a?b#c", link.format("friend.com")),
            (2, "https://bad.org/x/1", None),
            (3, "https://friend.com", ""),
            (4, "https://farm.com/q", link.format("spam.net")),
            (5, "https://spam.net/", link.format("other.com")),
            (6, None, None),
            (7, "no scheme", "<p>"),
            (8, "https://notorg/x?http://a.org/", ""),
        ],
        "page_id long, url string, html string",
    )
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_urls(pages, rules).collect()}
    assert rows[1] == ("www.good.org", "/a", "org/", "allow")
    assert rows[2] == ("bad.org", "/x/1", "bad.org/x/", "block")
    assert rows[3] == ("friend.com", "", None, "allow")
    assert rows[4] == ("farm.com", "/q", None, "block")
    assert rows[5][2:] == ("spam.net/", "block")
    assert rows[6] == rows[7] == ("", "", None, "allow")
    assert rows[8] == ("notorg", "/x", None, "allow")
    assert url_trust.judge_urls(pages.limit(0), rules).count() == 0


def test_hosts_with_both_kinds_of_pages_stay_allowed(spark):
    rules = [url_trust.Rule("allow", "org"), url_trust.Rule("allow", "com", "/a/"), url_trust.Rule("block", "com", "/b/")]
    urls = [f"http://good.org/{i}" for i in range(30)]
    urls += [f"http://{place}/{i}" for place in ("mixed.com/a", "mixed.com/b", "bad.com/b") for i in range(4)]
    urls += ["http://mixed.com/c", "http://bad.com/c"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r.host: (r.verdict, r.distrust) for r in url_trust.judge_urls(pages, rules).filter("rule is null").collect()}
    assert found == {"mixed.com": ("allow", 0.5), "bad.com": ("block", 1.0)}


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    link = '<a href="http://h{}.com/">t</a>'
    pages = spark.createDataFrame(
        [(i, f"http://h{i}.com/", link.format(i - 1) if i else "") for i in range(23)], "page_id long, url string, html string"
    )
    rows = url_trust.judge_urls(pages, [url_trust.Rule("block", "h0.com")]).collect()
    assert len(rows) == 23 and {(r.verdict, r.distrust) for r in rows if r.page_id} == {("block", 1.0)}


def labelled(spark, texts, labels):
    return frame(spark, texts), spark.createDataFrame(list(enumerate(labels)), "doc_id long, label int")


def test_toxicity_on_held_out_texts(spark):
    texts = [prose(i, 60) + (" you rotten zorg" if i % 4 == 0 else "") for i in range(400)]
    docs, labels = labelled(spark, texts + ODD, [int(i % 4 == 0) for i in range(300)])
    model = toxicity.fit(docs, labels)
    assert len(model.features) < 200
    found = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.scores(spark, F.col("text"), model).alias("s")).collect()}
    assert all((found[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400))
    assert all(0 <= s < 0.7 for i, s in found.items() if i >= 400)
    untrained = toxicity.fit(docs, labels.limit(0))
    assert docs.limit(1).select(toxicity.scores(spark, F.col("text"), untrained)).first()[0] == 0.5


def test_toxicity_learns_rare_words():
    rare = [f"zorg{a}{b}" for a in "aeio" for b in "bdfgklmn"]
    texts = [prose(i, 60) + " " + " ".join(random.Random(i).sample(rare, 3) if i % 4 == 0 else []) for i in range(600)]
    codes = toxicity.WordCodes(toxicity.word_hash)
    found = [np.unique(toxicity.features(t, codes)) for t in texts]
    model = toxicity.train([(f, int(i % 4 == 0)) for i, f in enumerate(found[:400])])
    weights = np.zeros(1 << toxicity.BITS)
    weights[model.features] = model.weights
    hit = [toxicity.score_features(f, model.bias, weights) >= 0.7 for f in found[400:]]
    assert np.mean(hit[::4]) > 0.8 and sum(hit) == sum(hit[::4])


def test_toxicity_training_takes_less_memory_than_its_texts():
    draw = np.random.default_rng(1)
    samples = [(np.unique(draw.integers(0, 4096, 1500, np.int32)), i % 2) for i in range(800)]
    tracemalloc.start()
    toxicity.train(samples, toxicity.Rates(passes=1), bits=12)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < sum(found.nbytes for found, _ in samples) / 2


def test_quality_finds_the_bad_passage(spark):
    junk = " ".join("$$$ ### | 000" for _ in range(40))
    texts = [prose(i, 150) + (" " + junk if i % 3 == 0 else "") + " " + prose(i + 900, 100) for i in range(300)]
    docs, labels = labelled(spark, texts + ODD, [int(i % 3 != 0) for i in range(200)])
    model = passage_quality.fit(docs, labels)
    found = {
        r.doc_id: r.s for r in docs.select("doc_id", passage_quality.scores(spark, F.col("text"), model).alias("s")).collect()
    }
    assert np.mean([(found[i] >= 0.5) == (i % 3 != 0) for i in range(200, 300)]) > 0.95
    assert all(0 <= s <= 1 for s in found.values()) and len(found) == len(texts) + len(ODD)
    assert docs.limit(1).select(passage_quality.scores(spark, F.col("text"), None)).first()[0] == 0.5


def brute_print(text) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    base = [prose(i, 200) for i in range(12)]
    texts = base + base[:3] + [t + " end" for t in base[:6]] + [t.replace(" ", "  ", 3).upper() for t in base[:2]] + ODD
    prints = [brute_print(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    rows = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    assert rows == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, component))}
    assert simhash.near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_trie_links_connect_what_all_pairs_connect(spark):
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 2**63, 300, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)
    keys = np.unique(np.concatenate((keys, keys[:150] ^ flips[:150], keys[:80] ^ flips[150:230], keys[:2] | flips[:2])))
    prints = spark.createDataFrame([(int(k),) for k in keys.view(np.int64)], "fp long")
    links = [(r.src, r.dst) for r in simhash.near_links(prints, node_size=20).collect()]

    def groups(pairs):
        root = {int(k): int(k) for k in keys.view(np.int64)}
        for _ in range(20):
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    near = np.argwhere(np.bitwise_count(keys[:, None] ^ keys[None, :]) <= 2)
    signed = keys.view(np.int64)
    assert groups(links) == groups([(int(signed[a]), int(signed[b])) for a, b in near])


def test_bpe_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, bpe = Tokenizer.from_file(path), byte_bpe.load_tokenizer(path)
    library.no_truncation()
    library.no_padding()
    rng = random.Random(2)
    pieces = ["ab", "'s", " ", "  ", "\n", "é", "漢", "12", "$%", "<|endoftext|>", " ", "\x1c", "😀", "the", "'"]
    texts = ["".join(rng.choice(pieces) for _ in range(40)) for _ in range(500)] + ODD + ["ab" * 4000]
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(frame(spark, texts), bpe, out="fp"), bpe, ids="fp").collect()
    for r in rows:
        expected = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.fp == expected and r.decoded == (texts[r.doc_id] or "")
    both = byte_bpe.encode_texts(frame(spark, texts), bpe, out="fp", decoded="again", packed=True).collect()
    ids = {r.doc_id: r.fp for r in rows}
    assert len(both) == len(texts)
    for r in both:
        assert np.frombuffer(r.fp, "<u4").tolist() == ids[r.doc_id] and r.again == (texts[r.doc_id] or "")


def test_bpe_gives_the_same_ids_in_any_grouping(spark, monkeypatch):
    bpe = byte_bpe.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [prose(i, 60) + "é" * i for i in range(60)]
    alone = [bpe.encode(t).tolist() for t in texts]
    for name, value in (("PIECES", 7), ("REMEMBERED", 20), ("LONG_WORD", 5), ("TOGETHER", 3)):
        monkeypatch.setattr(byte_bpe, name, value)
    bpe.clear()
    ids, ends = bpe.encode_all(texts)
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == alone


def test_repeated_bytes_match_brute_force(spark):
    shared, other = prose(77, 60), prose(78, 90)
    texts = [prose(i, 80) + (shared if i % 2 else other[: 300 + i]) + prose(i + 50, 40) for i in range(8)]
    texts += [shared, shared[:199], shared[5:230] + "é" + shared[5:230], *ODD]
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    expected = {}
    for i, d in enumerate(data):
        gone = {j for s in range(len(d) - 199) if count[d[s : s + 200]] > 1 for j in range(s, s + 200)}
        if gone:
            expected[i] = bytes(b for j, b in enumerate(d) if j not in gone)
    rows = {r.doc_id: r for r in repeats.without_repeats(frame(spark, texts)).collect()}
    assert {i: bytes(r.kept) for i, r in rows.items()} == expected
    assert all(len(data[i]) - len(r.kept) == sum(s.end - s.start for s in r.spans) for i, r in rows.items())


def test_secret_spans_and_redaction(spark):
    body = "aB3" * 10
    good, wrong = f"ghp_{body}{secrets.token_checksum(body)}", f"ghp_{body}000000"
    texts = [
        f"İ key: {good} {wrong}",
        "PassWord = 'abcdefgh12' token=short api_key: \"ABCDEFGH\"",
        "AKIA" + "Z" * 12 + " AKIAZZ " + "0f" * 16 + " " + "0f" * 15,
        *ODD,
    ]
    docs = frame(spark, texts)
    rows = {r.doc_id: r for r in docs.select("doc_id", secrets.secret_spans(F.col("text")).alias("s"), secrets.redacted(F.col("text")).alias("t")).collect()}
    kinds = {i: [s.kind for s in r.s] for i, r in rows.items()}
    assert kinds[0] == ["github"] and kinds[1] == ["assign", "assign"] and kinds[2] == ["access", "hex"]
    assert rows[0].t == f"İ key: [github] {wrong}"
    assert all(not rows[i].s and rows[i].t == texts[i] for i in range(3, len(texts)))


def test_leaks_need_most_of_an_item(spark):
    items = [prose(500 + i, 30) for i in range(5)] + [None, "too short", "", "Lone", "a run of four"]
    half = " ".join(items[1].split()[:15])
    changed = items[2].split()
    changed[0], changed[-1] = "other", "words"
    texts = [
        prose(1, 3000) + "\n" + items[0].upper() + ". " + prose(2, 3000), prose(3, 50) + half,
        prose(4, 20) + " " + " ".join(changed) + " " + prose(5, 20), "too short", prose(6, 40) + " too short", *ODD,
        "lone", prose(7, 9) + " lone " + prose(8, 9), "here a run, of four words", "a run of",
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = {(r.doc_id, r.item_id): r.containment for r in decontamination.find_leaks(frame(spark, texts), benchmark).collect()}
    end = len(texts) - 4
    short = {(3, 6), (4, 6), (end, 8), (end + 1, 8), (end + 2, 9)}
    assert set(rows) == {(0, 0), (2, 2)} | short and all(rows[pair] == 1 for pair in short)
    assert rows[0, 0] == 1 and 0.8 <= rows[2, 2] < 1


def test_text_measures_match_brute_force(spark):
    line = prose(9, 12)
    texts = [f"{line}\n{line}\n \n \n{prose(8, 30)} # $5", prose(7, 25), f"{line} x {line} y {line}", *ODD]
    rows = {r.doc_id: r for r in text_rules.judge_texts(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = text.encode().split()
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = Counter(runs)
        repeated = {j for k, r in enumerate(runs) if seen[r] > 1 for j in range(k, k + 8)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        r = rows[i]
        assert (r.n_words, r.word_chars) == (len(words), sum(len(w.decode()) for w in words))
        assert (r.n_symbols, r.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)))
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_shards_are_even_stable_and_complete(spark):
    names = [f"s{i}" for i in range(7)]
    table = sharding.fill_slots(names, 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = sharding.fill_slots(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 6)
    assert moved < 0.15 * 1009
    rows = spark.range(500).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit("old").alias("shard"))
    placed = sharding.place_rows(rows, F.col("doc_id"), names, 1009)
    assert placed.count() == 500 and placed.columns == ["doc_id", "slot", "shard"]
    assert all(names[table[r.slot]] == r.shard for r in placed.collect())
    with pytest.raises(ValueError):
        sharding.fill_slots(names, 1000)


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder).collect()
    assert 0.7 * docs.count() < len(out) <= docs.count()
    assert all(r.decodes_exactly for r in out)
    assert len({r.doc_id for r in out}) == len(out)
