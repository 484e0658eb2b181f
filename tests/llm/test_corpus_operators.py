"""Corpus operators against plain Python versions on small made-up rows."""

import base64
import collections
import hashlib
import os
import re

import numpy as np
import pytest
import sentencepiece
import tiktoken
import xxhash
from pyspark.sql import functions as F

from tabletalk.llm import (
    byte_pairs,
    decontamination,
    golay,
    language,
    personal_data,
    quality_model,
    quality_rules,
    queries,
    simhash,
    token_counts,
    toxicity,
    warc,
)

WORDS = "the of and river stone light garden winter music letter window harbour bridge paper silver morning".split()
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


# Made-up personal data and odd texts for the tests.
ODD = ["", " \n\t ", "a", prose(1, 80), prose(1, 80), prose(2, 30) + "\n" + prose(2, 30), "é" * 300 + "  ü ", "x" * 5000,
       "Write to ann.b@mail.example.org or +1 (555) 123-4567, card 4111 1111 1111 1111, from 10.0.0.255 or 1.2.3.999",
       "a@b.c_x@y.z 1.2.3.4.5.6.7.8 +49 30 1234567..", "It's 12345 ''s 你好世界 😀\r\n\r\n end "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept", 1, "x") for i, t in enumerate(ODD)] + [(None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, fp int, measures string").repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def text_of(i):
    return "" if i is None else ODD[i]


def test_quality_counts(docs):
    found = by_id(quality_rules.judge(docs).select("doc.doc_id", "measures.*", "base_failed", "kept"))
    for i, row in found.items():
        text = text_of(i)
        words = [w for w in re.split("[ \t-\r]+", text) if w]
        windows = collections.Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}


def test_close_fingerprints_share_a_key():
    random = np.random.default_rng(5)
    one = random.integers(0, 2 ** 64, 500, dtype=np.uint64)
    other = one.copy()
    for i in range(len(other)):
        for bit in random.choice(64, i % 4, replace=False):
            other[i] ^= np.uint64(1) << np.uint64(bit)
    keys = [collections.defaultdict(set), collections.defaultdict(set)]
    for store, prints in zip(keys, (one, other)):
        for row, key in zip(*golay.keys(prints)):
            store[row].add(key)
    assert all(keys[0][i] & keys[1][i] for i in range(len(one)))


def test_near_duplicate_groups(spark, docs):
    groups = by_id(simhash.grouped(spark, docs))
    prints = {i: simhash.text_fingerprint(text_of(i)) % 2 ** 64 for i in groups}
    group = {i: {i} for i in groups}
    for i in groups:
        for j in groups:
            if bin(prints[i] ^ prints[j]).count("1") <= 3 and group[i] is not group[j]:
                group[i] |= group[j]
                for k in group[i]:
                    group[k] = group[i]
    for i, row in groups.items():
        assert row.component_id == min((k for k in group[i] if k is not None), default=None)
    kept = simhash.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns and kept.count() == len({id(g) for g in group.values()})


def test_token_counts_equal_the_library(docs):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for i, row in by_id(token_counts.with_token_counts(docs, PIECES).select("doc.doc_id", "n_bytes", "n_tokens")).items():
        assert (row.n_bytes, row.n_tokens) == (len(text_of(i).encode()), len(model.encode(text_of(i))))


def test_tokens_equal_the_library_and_decode(docs):
    ranks = {base64.b64decode(a): int(b) for a, b in (x.split() for x in open(RANKS, "rb"))}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, row in by_id(byte_pairs.encode(docs, RANKS)).items():
        assert list(row.ids) == library.encode_ordinary(text_of(i))
        assert bytes(row.decoded) == text_of(i).encode()


def test_archive_round_trip(spark):
    # Pages 3 and 5 have equal payloads, and two pages an empty one.
    rows = [(5, "http://www.example.org/a", "same"), (3, "http://example.org:80/b?x=1", "same"), (7, "https://b.example.org", "é"),
            (9, None, None), (2, "", ""), (None, "http://www.example.org/a", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = warc.write_archives(spark, pages)
    folder, files = warc.build_index(spark, manifest)
    found = {r.page_id: r for r in warc.read_records(folder, warc.find_captures(folder, files, manifest)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        5: ("revisit", 3), 3: ("response", None), 7: ("response", None), 9: ("revisit", 2), 2: ("response", None),
        None: ("response", None)}
    for page, _, html in rows:
        body = (html or "").encode()
        assert found[page].payload_bytes == len(body)
        assert found[page].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
    one = spark.createDataFrame([("org,example,b)",), ("org,nowhere)/",)], "url_key string")
    assert [r.page_id for r in warc.find_captures(folder, files, one).collect()] == [7]


@pytest.mark.parametrize("block_words", [1, 500_000])
def test_benchmark_leaks_also_when_reordered(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    item = "one two three four five six seven eight nine ten eleven twelve"
    half = item.split()
    texts = [f"{prose(3, 40)} {item}. {prose(4, 9)}", " ".join(half[6:] + ["so"] + half[:6]), prose(5, 300), "one two three", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, prose(9, 20))], "item_id long, text string")
    assert {r.doc_id for r in decontamination.drop_contaminated(spark, docs, bench).collect()} == {2, 3, 4, 5}
    assert decontamination.drop_contaminated(spark, docs, bench.limit(0)).count() == len(texts)
    leaks = decontamination.find_leaks(spark, docs, bench).collect()
    assert {(r.doc_id, r.item_id, r.matched, r.coverage) for r in leaks} == {(0, "1", 12, 1.0), (1, "1", 12, 1.0)}
    assert decontamination.find_leaks(spark, docs, bench.limit(0)).count() == 0


def plain_tiling(item: list[int], doc: list[int], least: int) -> int:
    """Mark the longest common run of unmarked words until none is left that is long enough."""
    item, doc, covered = list(item), list(doc), 0
    while True:
        runs = []
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n] and item[i + n] is not None:
                    n += 1
                runs.append((-n, i, d))
        n, i, d = min(runs)
        if -n < least:
            return covered
        item[i:i - n], doc[d:d - n] = [None] * -n, [f"used {k}" for k in range(-n)]
        covered -= n


@pytest.mark.parametrize("seed", range(40))
def test_tiling_equals_a_plain_version(seed):
    random = np.random.default_rng(seed)
    item = random.permutation(30) + 1
    doc = np.concatenate([item[a:a + random.integers(2, 12)] if random.random() < 0.7 else random.integers(0, 60, 4)
                          for a in random.integers(0, 28, 8)])
    doc = np.where(doc > 30, 0, doc)
    assert decontamination.tile(item, doc) == plain_tiling(item.tolist(), doc.tolist(), decontamination.MIN_MATCH)


def test_personal_data_positions(docs):
    found = by_id(docs.select("doc_id", personal_data.as_text(personal_data.all_spans(F.col("text"), None)["base"]).alias("s")))
    assert found[8].s == "email:9:31,phone:35:52,card:59:78,ip:85:95"
    assert found[9].s.startswith("email:0:5,email:5:11,ip:12:19,ip:20:27,phone:28:")
    assert found[None].s == found[0].s == ""
    clean = by_id(personal_data.redact(docs))
    assert clean[8].text == "Write to [EMAIL] or [PHONE], card [CARD], from [IP] or 1.2.3.999"
    assert clean[3].text == ODD[3] and clean[None].text is None and clean[3].kept == "kept"


@pytest.mark.parametrize("n", [1, 127, 128, 129, 1000])
def test_many_spans_in_one_text(spark, n):
    # Made-up addresses; each overlaps a longer or shorter span that starts inside it.
    text = "".join(f"é {i} to a{i}@mail.example, " for i in range(n)) + "end"
    base = [(m.start(), m.end()) for m in re.finditer(r"a[0-9]+@[a-z.]+", text)]
    found = spark.createDataFrame([(text,)], "text string").select(
        "text", personal_data.all_spans(F.col("text"), None)["base"].alias("spans")).first().spans
    assert [(s.start, s.end) for s in found] == base
    spans = sorted([(start, 0, end) for start, end in base] + [(start + 2, 4, end + i % 9) for i, (start, end) in enumerate(base)])
    want, at = "", 0
    for start, kind, end in spans:
        if start >= at:
            want += text[at:start] + f"[{personal_data.KINDS[kind].upper()}]"
        at = max(at, end)
    rows = spark.createDataFrame([(text, spans)], f"text string, spans {personal_data.SPAN}")
    assert rows.select(personal_data.redacted(F.col("text"), F.col("spans"))).first()[0] == want + text[at:]


def test_personal_data_counts(spark, scratch):
    text = "+1 (555) 123-4567 and +1 (555) 123-4568, a@b.c"  # made up
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = by_id(queries.document_personal_data(spark, scratch))
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in (found[1], found[2])] == [(1, 0, 0, 2), (0, 0, 0, 0)]
    assert found[1].base_sha256 == hashlib.sha256(b"phone:0:17,phone:22:39,email:41:46").hexdigest()


def test_languages_on_held_out_rows(spark):
    english, german = "the of and with this from are was".split(), "der die und nicht auch für mit über".split()
    rows = [(i, " ".join(np.random.default_rng(i).choice(german if i % 2 else english, 20)), "de" if i % 2 else "en")
            for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.filter("doc_id < 150"))
    seen = docs.select("doc_id", "lang", language.predicted(F.col("text"), model).alias("p")).filter("doc_id >= 150")
    assert seen.filter("lang = p.lang_pred AND p.score > 0.5").count() == 50
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {tuple(r.p) for r in odd.select(language.predicted(F.col("text"), model).alias("p")).collect()} == {("und", 0.0)}
    assert language.train(docs.limit(0)) is None


def test_toxic_words_are_learned(spark):
    insults = ["blorgface", "snotwump"]  # made up for the test
    rows = [(i, prose(i, 30) + (f" {insults[i // 4 % 2]} " + prose(i + 999, 9) if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(spark, docs, docs.filter("doc_id < 300"))
    seen = docs.filter("doc_id >= 300").select("toxic", toxicity.scores(F.col("text"), model).alias("s"))
    assert seen.filter("(s >= 0.5) = (toxic = 1)").count() == 100
    assert toxicity.train(spark, docs, docs.filter("toxic = 0")) is None


def test_quality_from_good_and_unlabelled_texts():
    good = np.array([quality_model.features(prose(i, 60)) for i in range(600)])
    bad = np.array([quality_model.features("### " + "$%& BUY!! " * 30) for _ in range(150)])
    model = quality_model.fit(good[:300], np.concatenate([good[300:], bad]))
    assert 0.5 < model.prior < 0.9
    assert (model.score(good) >= 0.3).mean() > 0.95 and (model.score(bad) < 0.3).all()


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    assert simhash.grouped(spark, empty).count() == quality_rules.keep_good(empty).count() == 0
    assert personal_data.redact(empty).count() == byte_pairs.encode(empty, RANKS).count() == 0


def plain_fingerprint(text: str) -> int:
    words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_version():
    for text in [*ODD, "A b", "Ünï CODE À la carte", "a\x1cb c d", "one two three"]:
        assert simhash.text_fingerprint(text) % 2 ** 64 == plain_fingerprint(text)


@pytest.mark.parametrize("seed", range(3))
def test_links_connect_what_all_close_pairs_connect(spark, seed):
    """Dense clouds around a few centres, and chains that only lead from one to the next."""
    random = np.random.default_rng(seed)
    prints = {0, 2 ** 63}
    for _ in range(4):
        centre = int(random.integers(0, 2 ** 63)) * 2
        prints |= {centre ^ sum(1 << int(b) for b in random.choice(64, random.integers(0, 4), replace=False)) for _ in range(60)}
        for step in range(5):
            centre ^= 7 << (3 * step)
            prints.add(centre)
    signed = sorted(p - 2 ** 64 if p >= 2 ** 63 else p for p in prints)
    links = simhash.connecting_pairs(spark.createDataFrame([(p,) for p in signed], "fp long").repartition(4)).collect()
    assert all(bin((r.a ^ r.b) % 2 ** 64).count("1") <= 3 for r in links)

    def groups(pairs):
        root = {p: p for p in signed}
        def find(p):
            while root[p] != p:
                p = root[p]
            return p
        for a, b in pairs:
            root[find(a)] = find(b)
        together = collections.defaultdict(set)
        for p in signed:
            together[find(p)].add(p)
        return {frozenset(g) for g in together.values()}

    close = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if bin((a ^ b) % 2 ** 64).count("1") <= 3]
    assert groups((r.a, r.b) for r in links) == groups(close)
