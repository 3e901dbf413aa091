"""Corpus operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from campusledger.llm import bpe, components, exact_dedup, near_dup, packing, quality, sharding, token_files, url_filter, vector_join, warc

WORDS = "river stone market window yellow garden silver planet winter bridge copper letter island candle forest".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "."]) for _ in range(n))


ODD = [None, "", " ", "a  b", "\n \tx", "don't <|endoftext|> stop", "żółć 漢字 🙂 12½", prose(1, 30_000), "same", "same"]
ODD += [f"{prose(2, 900)}  \n {prose(3, 900)} 漢字 {prose(4, 900)}\u00a0 it's", " ".join("漢字 x\n" for _ in range(3000))]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + [prose(k, 5 + k * 7) for k in range(60)]
    # more columns than the operators need, some named like their results
    rows = [(k * 3, text, "x", k) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept string, start int").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected_ids(docs, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect()}


def test_token_files_round_trip(spark, docs, empty, tokenizer_file, expected_ids, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer_file)
    start = 0
    for row in sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect()):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (ids, row.start, row.n_tokens) == (expected_ids[row.doc_id], start, len(ids))
        start += len(ids)
    assert start == sum(map(len, expected_ids.values()))
    token_files.write_token_files(empty, str(tmp_path / "none"), tokenizer_file)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("counts", [[0, 5, 0], [1, 1], [2**k for k in range(30)], [3, 0, 1, 1, 9, 9, 2]])
def test_code_is_complete_and_limited(counts):
    lengths = token_files.code_lengths(np.array(counts), 8 if len(counts) < 30 else 16)
    used = lengths[lengths > 0].astype(float)
    assert len(used) == np.count_nonzero(counts) and used.max() <= 16
    assert len(used) == 1 or (2.0**-used).sum() == 1
    code = token_files.HuffmanCode(lengths)
    ids = np.random.default_rng(1).choice(np.flatnonzero(counts), 2000)
    payload, offsets = code.encode(ids)
    assert (code.decode(payload, offsets, len(ids)) == ids).all()


def test_packing_places_every_id_once(docs, empty, tokenizer_file, expected_ids):
    pieces = packing.pack(docs, tokenizer_file, capacity=256).collect()
    found, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found.setdefault(p.doc_id, [])) and p.doc_tokens == len(expected_ids[p.doc_id])
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert found == expected_ids
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
        padding += 0 if end & (end - 1) == 0 else 256 - end
    assert padding < 0.02 * sum(map(len, expected_ids.values()))
    assert packing.pack(empty, tokenizer_file).count() == 0


@pytest.mark.parametrize("blank", [" ", "\n", "\u3000", " \n"])
def test_bpe_of_very_long_white_space(monkeypatch, blank):
    ranks = bpe.encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    for text in ("a" + blank * 1_000_000 + "b c", blank * 1_000_000, "x." + blank * 1_000_000):
        assert ranks.decode(bpe.encode_text(ranks, text)) == text
    monkeypatch.setattr(bpe, "_BLANK", regex.compile(r"\p{White_Space}{3,}"))  # short enough for the library
    for text in ("a" + blank * 9 + "b c", blank * 5 + "b", "a" + blank * 7, f"it's {blank * 4}{blank * 3}12 {blank * 3}"):
        assert bpe.encode_text(ranks, text) == ranks.encode_ordinary(text)


def test_bpe_decodes_to_the_same_bytes(docs):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in bpe.encode_texts(docs, rank_file).collect():
        assert bytes(row.decoded) == texts[row.doc_id].encode()
        assert row.ids == bpe.encoding(rank_file).encode_ordinary(texts[row.doc_id])


def test_exact_copies(docs, empty):
    marked = {r.doc_id: r for r in exact_dedup.mark_copies(docs).collect()}
    groups = {}
    for r in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or ""), []).append(r.doc_id)
    for text, ids in groups.items():
        for i in ids:
            row = marked.pop(i)
            assert (row.keep_id, row.group_size, row.kept) == (min(ids), len(ids), i == min(ids))
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert not marked and exact_dedup.mark_copies(empty).count() == 0


def test_full_filter_changes_nothing(spark, docs, monkeypatch):
    expected = sorted(exact_dedup.mark_copies(docs).select("doc_id", "keep_id", "group_size").collect())
    monkeypatch.setattr(exact_dedup, "MOST_BITS", 64)
    assert sorted(exact_dedup.mark_copies(docs).select("doc_id", "keep_id", "group_size").collect()) == expected


def reachable(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_paths_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(200, 200), (302, 301), (301, 302)]
    found = {r.id: r.component_id for r in components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    ids = {i for link in links for i in link}
    assert {i: found.get(i, i) for i in ids} == reachable(ids, links)


def test_near_copies_match_brute_force(spark, empty):
    rng = random.Random(4)
    texts = [None, "", "  ", "one two", "One  TWO", "a b c d e"]
    for k in range(6):
        base = [f"{rng.choice(WORDS)}{rng.randrange(99)}" for _ in range(rng.choice([40, 120, 400]))]
        for edits in (0, 0, 1, 1, 2, 4, 8, 16):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [
        (a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = near_dup.mark_near_copies(table, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == reachable(range(len(texts)), links)
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_dup.mark_near_copies(empty).count() == 0


@pytest.mark.parametrize("percent", [60, 70])
def test_less_similar_texts_are_linked(spark, percent):
    """Pairs just above the limit, each of texts that share nothing with the others."""
    rows, words = [], 300
    for k in range(0, 300, 2):
        base = [f"w{k}x{n}" for n in range(words)]
        same = round(2 * (words - 4) * (percent + 1) / (100 + percent + 1)) + 5  # words of the common beginning
        rows += [(k, " ".join(base)), (k + 1, " ".join(base[:same] + [f"v{k}x{n}" for n in range(words - same)]))]
    found = near_dup.mark_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4), percent=percent)
    assert {r.doc_id: r.component_id for r in found.collect()} == {k: k - k % 2 for k, _ in rows}


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK", 40)  # several pivots and blocks
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = [(centres[k % 12] + rng.normal(size=8) * rng.choice([0.05, 0.3, 1.0])).tolist() for k in range(200)]
    rows += [rows[0], rows[0], [2 * x for x in rows[0]], None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1e300] * 8, [1.0] * 3]
    units = np.zeros((len(rows), 8))
    for k, v in enumerate(rows):
        if v and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v):
            units[k] = np.array(v) / max(v, key=abs)
            units[k] *= np.sign(v[int(np.argmax(np.abs(v)))]) / np.linalg.norm(units[k])
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    component = reachable(range(len(rows)), list(zip(*np.nonzero(near))))
    found = vector_join.link_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<double>")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_links, r.component_id) == (near[r.vec_id].sum(), component[r.vec_id])


def test_comparing_vectors_shuffles_no_copies_of_them(spark, monkeypatch):
    plans, stored = {}, vector_join.stored

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(vector_join, "BLOCK", 10)
    monkeypatch.setattr(vector_join, "stored", noted)
    rows = [(k, np.random.default_rng(k // 2).normal(size=8).tolist()) for k in range(60)]
    found = vector_join.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert sum(r.kept for r in found) <= 30
    assert "hashpartitioning" not in plans["near"]


def test_archives_follow_declared_lengths(spark, tmp_path):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    html = {1: None, 2: "", 3: "<p>é</p>", 4: f"x{fake}y{fake}", 5: "WARC/1.1\r\n", 6: "<p>é</p>", 7: fake, 8: "z" * 200_000, 9: "\r\n\r\n"}
    rows = [(k, None if k == 3 else f"http://a b/\r\n{k}", v) for k, v in html.items()]
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2), str(tmp_path / "w"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for split in (old, "1000b"):  # also with splits that begin inside records
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            records = {int(re.search(r"\d+", r.record_id)[0]): r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        assert records.keys() == html.keys()
        for k, v in html.items():
            data = (v or "").encode()
            last = max(j for j, other in html.items() if (other or "") == (v or ""))
            assert records[k].payload_bytes == len(data)
            assert records[k].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
            assert (records[k].record_type, records[k].refers_to) == (("response", None) if k == last else ("revisit", f"urn:page:{last}"))


def test_revisits_name_their_profile(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "x"), (2, "http://b/", "x")], "page_id bigint, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"))
    heads = [r.value for r in spark.read.option("lineSep", warc.MAGIC).text(str(tmp_path / "w")).collect() if r.value]
    assert len(heads) == 2
    assert all(("WARC-Type: revisit" in head) == (f"\r\nWARC-Profile: {warc.SAME_PAYLOAD}\r\n" in head) for head in heads)


def test_urls(spark):
    expected = {
        None: ("", "", None, "allow"),
        "no scheme/casino": ("", "", None, "allow"),
        "http://A.Example.ORG/es/1?q": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://myexample.org": ("myexample.org", "", None, "allow"),
        "x://casino.net?u=http://b.org/": ("casino.net", "", None, "block"),
        "http://casinos.net/#casino": ("casinos.net", "/", None, "allow"),
        "http://free.net/free": ("free.net", "/free", None, "allow"),
        "http://free.net/bets": ("free.net", "/bets", None, "block"),
    }
    pages = spark.createDataFrame([(u, 1) for u in expected], "url string, host int")
    for r in url_filter.judge_urls(pages).collect():
        assert (r.host, r.path, r.rule, r.verdict) == expected[r.url]


def test_url_terms_of_a_table(spark):
    rows = [("Casino", True), ("casino", None), ("odds", False), ("tips", None), ("", True), (None, True)] + [(f"term{k}", None) for k in range(5000)]
    strict, soft = url_filter.read_terms(spark.createDataFrame(rows, "term string, strict boolean"))
    assert strict == ("casino",) and len(soft) == 5002
    urls = {"http://casino.a": "block", "http://odds.a": "allow", "http://odds.a/tips": "block", "http://a/term7-term4999": "block"}
    pages = spark.createDataFrame([(u, "h", "p") for u in urls], "url string, _host string, __path string")
    judged = url_filter.judge_urls(pages, rules=(), strict=strict, soft=soft).collect()
    assert {r.url: r.verdict for r in judged} == urls and {(r["_host"], r["__path"]) for r in judged} == {("h", "p")}
    with pytest.raises(ValueError):
        url_filter.read_terms(spark.createDataFrame(rows, "term string, strict boolean"), most=100)


def test_columns_named_like_helpers_keep_their_values(spark):
    rows = spark.createDataFrame([(k, prose(k, 9), "own", "own", "own") for k in range(20)], "doc_id int, text string, _part string, _digits string, _measured string")
    model = quality.RuleModel(0.5, [(1.0, (quality.Condition("digits", False, 0.5),))])
    for found in (sharding.assign_shards(rows, 3), quality.score_quality(rows, model)):
        assert found.columns[:5] == rows.columns
        assert {(r["_part"], r["_digits"], r["_measured"]) for r in found.collect()} == {("own",) * 3} and found.count() == 20


def scalar_jump_hash(key: int, shards: int) -> int:
    """Jump consistent hash as published, for one key."""
    at, draw = -1, 0
    while draw < shards:
        at = draw
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        draw = int((at + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return at


def test_shards_equal_the_scalar_hash():
    keys = np.random.default_rng(5).integers(0, 1 << 64, 3000, np.uint64)
    for shards in (1, 2, 8, 1000):
        assert sharding.jump_shards(keys, shards).tolist() == [scalar_jump_hash(int(k), shards) for k in keys]


def test_new_shard_takes_rows_only_into_itself(spark):
    table = spark.range(5000).withColumn("shard", F.lit("old"))
    rows = sharding.assign_shards(table, 8, key="id").collect()
    assert all(r.shard == r.grown_shard or r.grown_shard == 8 for r in rows)
    assert 0.08 < sum(r.grown_shard == 8 for r in rows) / 5000 < 0.15
    for shard in range(8):
        own = sorted((r for r in rows if r.shard == shard), key=lambda r: r.id)
        assert [r.slot for r in own] == list(range(len(own))) and 500 < len(own) < 750


def test_quality_rules_on_held_out_texts(spark, empty):
    rows = []
    for k in range(240):
        text, good = prose(k, 60), k % 3 > 0
        rows.append((k, text if good else " ".join(w.upper() + "!!" for w in text.split()), int(good)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int").repartition(2)
    model = quality.fit_rules(table.select("doc_id", "text"), table.where("doc_id < 160").select("doc_id", "quality"))
    scored = quality.score_quality(table, model).where("doc_id >= 160").collect()
    assert all((r.score >= 0.7) == bool(r.quality) for r in scored)
    odd = spark.createDataFrame([(None,), ("",), ("  ",)], "text string")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    nothing = quality.fit_rules(table, table.where("false"))
    assert {r.score for r in quality.score_quality(table, nothing).collect()} == {0.5}
