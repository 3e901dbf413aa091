"""Table operators checked against brute-force Python versions on small rows."""

from __future__ import annotations

import datetime as dt
import difflib
import random

from campusledger.operators import dedup, fuzzy, keys, scd2

D0 = dt.date(2025, 7, 1)


def _staged(spark, rows):
    return spark.createDataFrame(
        rows, "k string, v string, load_date date, file_mtime timestamp, source_file string, line_no int"
    )


def _random_rows(seed=7, n=300):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        k = rnd.choice(["a", "b", "c", None, "hot", "hot", "hot"])
        day = D0 + dt.timedelta(days=rnd.randrange(4))
        mtime = dt.datetime(2025, 7, 1) + dt.timedelta(hours=rnd.randrange(5))
        out.append((k, rnd.choice(["x", "y", None]), day, mtime, f"f{rnd.randrange(3)}", i))
    return out


def test_keep_first_and_last_match_sorted_python(spark):
    rows = _random_rows()
    df = _staged(spark, rows)
    def order(r):
        return (r[2], r[3], r[4], r[5])

    expect_first, expect_last = {}, {}
    for r in sorted(rows, key=order):
        expect_first.setdefault(r[0], r[1])
        expect_last[r[0]] = r[1]
    got_first = {r.k: r.v for r in dedup.keep_first(df, ["k"]).collect()}
    got_last = {r.k: r.v for r in dedup.keep_last(df, ["k"]).collect()}
    assert got_first == expect_first
    assert got_last == expect_last


def _brute_canonical(counts, cutoff):
    out = {}
    for v, n in counts.items():
        best = None
        for c in counts:
            if c == v:
                continue
            s = difflib.SequenceMatcher(None, c, v).ratio()
            if s >= cutoff and (best is None or (s, c) > best):
                best = (s, c)
        out[v] = best[1] if best and counts[best[1]] > n else v
    return out


def test_canonicalize_matches_all_pairs(spark):
    counts = {
        "Прикладная информатика": 9,
        "Прикладная информатикa": 2,
        "Прикладная  информатика": 1,
        "Юриспруденция": 5,
        "Юриспруденцыя": 5,
        "Экономика": 3,
        "Экономика ": 4,
        "A": 1,
        "B": 2,
        "Менеджмент": 1,
    }
    df = spark.createDataFrame(list(counts.items()), "value string, rows long")
    got = {r.value: r.canonical for r in fuzzy.canonicalize(df, cutoff=0.88).collect()}
    assert got == _brute_canonical(counts, 0.88)


def test_candidate_pairs_are_lossless(spark):
    rnd = random.Random(3)
    alphabet = "абвгде"
    values = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randrange(3, 9))) for _ in range(80)})
    df = spark.createDataFrame([(v,) for v in values], "v string")
    pairs = {(r.value, r.candidate) for r in fuzzy.candidate_pairs(df, "v", 0.75).collect()}
    for a in values:
        for b in values:
            if a != b and difflib.SequenceMatcher(None, b, a).ratio() >= 0.75:
                assert (a, b) in pairs


def test_history_from_states_matches_replay(spark):
    states = [
        ("k1", "x", D0), ("k1", "x", D0 + dt.timedelta(1)), ("k1", "y", D0 + dt.timedelta(2)),
        ("k1", None, D0 + dt.timedelta(3)), ("k1", None, D0 + dt.timedelta(4)), ("k2", None, D0),
    ]
    df = spark.createDataFrame(states, "k string, v string, day date")
    got = sorted(
        ((r.k, r.v, r.valid_from, r.valid_to, r.is_current) for r in scd2.history_from_states(df, ["k"], ["v"]).collect()),
        key=lambda r: (r[0], r[2]),
    )
    # replay the daily merge one day at a time
    current, versions = {}, []
    for k, v, day in sorted(states, key=lambda s: s[2]):
        if k in current and current[k][1] == v:
            continue
        if k in current:
            versions.remove(current[k])
            versions.append(current[k][:3] + (day, False))
        current[k] = (k, v, day, None, True)
        versions.append(current[k])
    assert got == sorted(versions, key=lambda r: (r[0], r[2]))


def test_sequential_ids_follow_order(spark):
    rows = [(f"c{i:03d}", random.Random(i).randrange(100)) for i in range(200)]
    df = spark.createDataFrame(rows, "code string, first_seen int")
    got = {r.code: r.sid for r in keys.sequential_ids(df, ["first_seen", "code"], "sid", partitions=5).collect()}
    expected = {code: i for i, (code, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), 1)}
    assert got == expected


def test_numbered_within_groups_with_a_hot_group(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["hot"] * 6 + ["a", "b"]), rnd.randrange(50), f"p{i:04d}") for i in range(400)]
    df = spark.createDataFrame(rows, "g string, t int, p string")
    got = {(r.g, r.p): r.n for r in keys.numbered_within(df, ["g"], ["t", "p"], "n", partitions=7).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        expected.update({(g, r[2]): i for i, r in enumerate(ordered, 1)})
    assert got == expected


def test_ids_outlive_later_runs(spark, tmp_path):
    path = str(tmp_path / "ids")

    def run(*names):
        rows = spark.createDataFrame([(0, *n, "x") for n in names], "id bigint, program string, city string, note string")
        out = keys.remembered_ids(rows, path, ["program", "city"], "id")
        assert out.columns == rows.columns
        return {(r.program, r.city): r.id for r in out.collect()}

    assert run() == {}
    first = run(("m", None), ("p", "a"), (None, None))
    assert sorted(first.values()) == [1, 2, 3]
    assert run(("m", None), ("p", "a"), (None, None)) == first
    # new keys that sort before the others, while one is missing
    later = run(("a", "a"), ("m", None), ("m", "b"), (None, None))
    assert later == {k: v for k, v in first.items() if k != ("p", "a")} | {("a", "a"): 4, ("m", "b"): 5}
    assert run(("p", "a")) == {("p", "a"): first["p", "a"]}
