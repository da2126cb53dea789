"""Corpus operators on small made-up tables with odd rows, against brute force where it applies."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillroll.llm import (boilerplate_lines, chat_snapshots, decontaminate, mixing_model, near_duplicates, quality_rules,
                          source_mix, url_reputation, warc_fixity)
from tillroll.llm.components import connected_components
from tillroll.llm.text import word_count

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 60) -> list[str]:
    """Made-up words, the same for the same seed."""
    pick = random.Random(seed)
    return ["".join(pick.choices("abdeiklmnorstu", k=pick.randint(2, 8))) for _ in range(words)]


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents: copies, near copies, shared lines, odd blanks, empty and NULL texts and sources."""
    base = prose(1, 120)
    near = base[:60] + ["changed"] + base[61:]
    far = base[:30] + prose(2, 60) + base[90:]
    shared = "this invented line stands on every site"
    texts = [" ".join(base), " ".join(near), " ".join(far), " ".join(base).upper(), None, "", " \t\n", "one two", "One\x0btwo",
             "a b c", "x" * 50_000, "\n".join([" ".join(prose(3)), shared, " ".join(prose(4))])]
    texts += ["\n".join([" ".join(prose(10 + i, 30)), shared]) for i in range(8)]
    texts += ["same words again and again here now then " * 9]
    rows = [(i * 3, t, "en", None if i % 7 == 3 else f"site{i % 6}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(text, lower=False):
    return ((text or "").encode().lower() if lower else (text or "").encode()).split()


def test_word_count(docs):
    for row in docs.withColumn("n", word_count(F.col("text"))).collect():
        assert row.n == len(words(row.text))


def test_near_duplicates_equal_brute_force(docs):
    rows = {r.doc_id: words(r.text, True) for r in docs.collect()}
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in rows.items()}
    for percent in (60, 80, 99):
        component = {i: i for i in sets}
        for i in sets:
            for j in sets:
                if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    old, new = max(component[i], component[j]), min(component[i], component[j])
                    component = {k: new if c == old else c for k, c in component.items()}
        found = near_duplicates.near_duplicates(docs.withColumn("component", F.lit("clash")), percent).collect()
        assert {r.doc_id: r.component_id for r in found} == component
        assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_groups_cut_into_pieces_keep_their_links(spark, docs, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_duplicates, "PIECE_WORDS", 50)
    monkeypatch.setattr(near_duplicates, "BROADCAST_ROWS", 0)
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()} == whole


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80), (90, 80)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 80: 80, 90: 80}


def test_quality_measures(docs):
    for row in quality_rules.apply_policy(quality_rules.rule_ledger(docs)).join(docs, "doc_id").collect():
        w = words(row.text)
        runs = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        covered = {i + k for i in range(len(w) - 7) if runs[tuple(w[i:i + 8])] > 1 for k in range(8)}
        assert (row.n_words, row.n_repeat_words) == (len(w), len(covered))
        assert row.word_chars == sum(len(x.decode()) for x in w)
        assert not row.kept or len(w) >= 20


def test_rule_effects_equal_counting(docs):
    ledger = quality_rules.rule_ledger(docs)
    masks = [r.failures for r in ledger.collect()]
    for row in quality_rules.rule_effects(ledger).collect():
        policy, bit = quality_rules.rule_mask(quality_rules.POLICIES[row.policy]), quality_rules.rule_mask((row.rule,))
        assert row.n_failed == sum(m & bit != 0 for m in masks)
        assert row.n_only_this_rule == sum(m & policy == bit for m in masks)


def test_shared_lines_stay_once(docs):
    shared = "this invented line stands on every site"
    before = {r.doc_id: r.text for r in docs.collect()}
    after = {r.doc_id: r for r in boilerplate_lines.remove_shared_lines(docs, min_sites=5).collect()}
    assert sum(shared in (r.text or "") for r in after.values()) == 1
    for i, row in after.items():
        assert row.text == (before[i] if not row.n_removed else "\n".join(x for x in before[i].split("\n") if x != shared))
    # Six sites hold the line, so a threshold of seven leaves everything.
    assert {r.doc_id: r.text for r in boilerplate_lines.remove_shared_lines(docs, min_sites=7).collect()} == before


def test_sites_needed_depend_on_the_length(spark):
    # Invented pages: a paragraph on two sites, a menu entry and a bracket on ten, a sentence on four.
    paragraph, sentence = " ".join(prose(50, 80)), "an invented sentence of some length"
    rows = [(i, "\n".join(["Contact", "}", "", f"page {i} has its own words", *[paragraph] * (i in (3, 8)),
                           *[sentence] * (i < 4)]), f"site{i}") for i in range(10)]
    # The same paragraph on two pages of one site is no sign of a shared one.
    own = " ".join(prose(51, 80))
    rows += [(i, own, "site0") for i in (20, 21)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    after = {r.doc_id: r.text.split("\n") for r in boilerplate_lines.remove_shared_lines(docs).collect()}
    for i, text, _ in rows:
        gone = ({"Contact"} if 0 < i < 10 else set()) | ({paragraph} if i == 8 else set())
        assert after[i] == [x for x in text.split("\n") if x not in gone]


def test_benchmark_windows_equal_brute_force(spark, docs, tmp_path):
    passage = prose(1, 120)
    items = [(1, " ".join(passage[5:40])), (2, "One, TWO"), (10, " ".join(prose(99))), (3, None), (4, "..."),
             (5, " ".join(passage[20:29] + ["other"])), (6, "same words again and again here now then same words")]
    # Ids may be missing or repeated: every row has its own result.
    docs = docs.select(F.when(F.col("doc_id") % 4 > 0, F.col("doc_id") % 10).alias("doc_id"), "text", F.lit("clash").alias("places"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    windows = defaultdict(set)
    for item, text in items:
        w = decontaminate.plain_words((text or "").encode())
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(str(item))
    expected, clean = [], []
    for row in docs.collect():
        w = decontaminate.plain_words((row.text or "").encode())
        hit, ids = set(), set()
        for window, of in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    ids |= of
        digest = sha256(",".join(sorted(ids)).encode()).hexdigest()
        expected.append((row.doc_id, len(w), len(hit), len(ids), digest, bool(hit)))
        clean += [tuple(row)] * (not hit)
    found = decontaminate.contaminated_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert 3 <= len(clean) <= len(expected) - 3
    kept = decontaminate.without_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(clean, key=str)
    assert decontaminate.without_benchmark(docs, kept.select(F.lit(1).alias("item_id"), "text").limit(0)).count() == len(expected)


def test_shared_lines_leave_long_texts_and_all_columns(spark):
    # Invented: one page of 40,000 lines of which every second is also on nine other sites.
    shared = [f"an invented shared line number {i}" for i in range(20_000)]
    own = [f"the long page's own line {i}" for i in range(20_000)]
    rows = [(i, "\n".join(shared), f"s{i}", i) for i in range(9)] + [(9, "\n".join(x for p in zip(own, shared) for x in p), "s9", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _removed int").withColumn("places", F.lit("clash"))
    found = {r.doc_id: r for r in boilerplate_lines.remove_shared_lines(docs).collect()}
    assert found[9].text == "\n".join(own) and found[9].n_removed == 20_000 and found[0].text == rows[0][1]
    assert all((r._removed, r.places) == (i, "clash") for i, r in found.items())


def test_mix_keeps_columns_and_cuts_few_documents(spark):
    rows = [(i, f"s{i % 3}", 50 + i % 200, i, -i) for i in range(6000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long, start long, target long")
    mix = source_mix.mix_sources(sizes, shard_words=50_000)
    assert mix.columns == ["doc_id", "source", "size", "start", "source_size", "target", "taken", "whole", "passages"]
    found = mix.collect()
    assert all(r.start == r.doc_id for r in found)
    assert 0 < sum(len(r.passages) for r in found) < 0.02 * sum(r.whole for r in found)


def test_mix_meets_targets_and_limits(spark):
    pick = random.Random(5)
    rows = [(i, None if i % 9 == 0 else f"s{i % 4}", pick.choice([0, 3, 250, 900, 4000])) for i in range(900)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix = source_mix.mix_sources(sizes, shard_words=50_000).collect()
    assert sorted(tuple(r) for r in mix) == sorted(
        tuple(r) for r in source_mix.mix_sources(sizes.repartition(5), shard_words=50_000).collect())
    taken, target = Counter(), {}
    for r in mix:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in target)


def test_mixed_corpus_holds_the_target_words(spark):
    # Invented texts of numbered words, so that every passage can be placed.
    pick = random.Random(6)
    rows = [(i, "  ".join(f"{i}:{k}" for k in range(pick.choice([0, 3, 250, 900]))), f"s{i % 3}", 0) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    mix = source_mix.mix_sources(source_mix.document_sizes(docs)).collect()
    made, texts, seen = Counter(), {r[0]: r[1] for r in rows}, Counter()
    for r in source_mix.mixed_documents(docs).collect():
        assert r.text in texts[r.doc_id] and r.taken == len(r.text.split())
        made[r.source] += r.taken
        seen.update(r.text.split())
    target = {r.source: r.target for r in mix}
    assert all(abs(made[s] - target[s]) <= 0.01 * target[s] for s in target)
    assert max(seen.values()) == 2
    for r in mix:
        assert r.taken == r.whole * r.size + sum(p.words for p in r.passages)
        assert all(0 <= p.first and p.first + p.words <= r.size for p in r.passages)


def test_highest_quotients_equal_the_sequential_rule(spark):
    votes = {"a": 53_000, "b": 24_000, "c": 23_000, "d": 800, "e": 0}
    for seats in (1, 7, 50):
        won = Counter()
        for _ in range(seats):
            won[max(votes, key=lambda k: (votes[k] / (2 * won[k] + 1), -ord(k)))] += 1
        parties = spark.createDataFrame([(1, *v) for v in votes.items()], "g int, party string, votes long")
        found = source_mix.highest_quotients(parties, "votes", F.lit(seats), ["party"], ["g"])
        assert {r.party: r.seats for r in found.collect() if r.seats} == {k: n for k, n in won.items() if n}


def test_url_rules_and_reputation(spark):
    bad = [(i, f"http://bad.site.org/{i}") for i in range(40)]
    urls = [(100, "HTTP://WWW.Example.com/en/x?q#f"), (101, "http://a.example.com/en/"), (102, "http://x.net/fr/a"),
            (103, None), (104, "no scheme"), (105, "http://x.com"), (106, "http://new.site.org?x"), (107, "http://fine.info/")]
    pages = spark.createDataFrame(bad + urls, "page_id long, url string").withColumn("good", F.lit("clash"))
    outcomes = spark.createDataFrame([(i, 0) for i in range(40)] + [(107, 1), (106, None)], "page_id long, good int")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(pages, outcomes).collect()}
    assert found[100] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert found[101] == ("a.example.com", "/en/", "example.com/en/", "block")
    assert found[102] == ("x.net", "/fr/a", "net/fr/", "block")
    assert found[103][:3] == found[104][:3] == ("", "", None)
    assert found[105][:3] == ("x.com", "", None)
    assert found[0][3] == "block" and found[107][3] == "allow"


def shrunk_rates(labels, z=1.645):
    """(rate, upper bound) by host for labels (host, good) under two-label domains, and the strength of a host's prior."""
    def counts(part):
        found = defaultdict(lambda: [0, 0])
        for host, good in labels:
            found[part(host)][0] += 1
            found[part(host)][1] += good
        return found

    rates, strength = {"": (sum(g for _, g in labels) + 1) / (len(labels) + 2)}, 0
    for depth in (1, 2, 9):
        groups = counts(lambda h, depth=depth: ".".join(h.split(".")[-depth:]))
        prior = {g: rates["" if depth == 1 else ".".join(g.split(".")[-(1 if depth == 2 else 2):])] for g in groups}
        within = sum(p * (1 - p) for p in prior.values())
        seen = sum(n * (good / n - prior[g]) ** 2 for g, (n, good) in groups.items())
        pairs = sum(prior[g] * (1 - prior[g]) * (n - 1) for g, (n, _) in groups.items())
        same = (seen - within) / pairs if pairs else 1 / 11
        strength = min(1e4, max(1.0, 1 / same - 1)) if same > 0 else 1e4
        hosts = {g: ((good + strength * prior[g]) / (n + strength), n + strength) for g, (n, good) in groups.items()}
        if depth < 9:
            rates |= {g: rate for g, (rate, _) in hosts.items()}

    def bound(rate, n):
        return min(1.0, rate + z * math.sqrt(rate * (1 - rate) / (n + 1)))

    return {h: (rate, bound(rate, n)) for h, (rate, n) in hosts.items()}, rates, lambda rate: bound(rate, strength)


def test_rates_and_bounds_equal_brute_force(spark):
    # Invented labels: in one domain two hosts in five are good; one host has a single bad label, one has none.
    pick = random.Random(8)
    labels = [(f"h{i}.mixed.org", int(i % 5 < 2)) for i in range(40) for _ in range(6)] + [("one.mixed.org", 0)]
    labels += [(f"w{i % 9}.fine.net", int(pick.random() < 0.9)) for i in range(80)]
    pages = [(i, f"http://{h}/x", g) for i, (h, g) in enumerate(labels)] + [(900, "http://none.mixed.org/", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, good int")
    found = {r.host: r for r in url_reputation.judge_urls(table, table.select("page_id", "good"), rules=()).collect()}
    expected, rates, unlabelled = shrunk_rates(labels)
    for host, (rate, upper) in expected.items():
        assert (found[host].good_rate, found[host].good_rate_upper) == (pytest.approx(rate), pytest.approx(upper))
    none = found["none.mixed.org"]
    assert none.good_rate == pytest.approx(rates["mixed.org"])
    assert none.good_rate_upper == pytest.approx(unlabelled(none.good_rate)) and none.verdict == "allow"
    assert none.good_rate_upper >= found["one.mixed.org"].good_rate_upper


def test_addresses_are_their_own_domains(spark):
    hosts = [("10.1.2.3:80", "10.1.2.3"), ("99.1.2.3", "99.1.2.3"), ("[::1]:8080", "[::1]"), ("a.b.1.2", "1.2")]
    found = url_reputation.with_site_levels(spark.createDataFrame(hosts, "host string, expected string")).collect()
    assert all(r.domain == r.expected for r in found)


def test_domains_under_suffixes_of_several_labels(spark):
    # Invented hosts: one domain with good pages, another with bad ones, and a new host of each.
    hosts = ["a.good.co.uk"] * 40 + ["a.bad.co.uk"] * 40 + ["new.good.co.uk", "new.bad.co.uk"]
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    good = spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "page_id long, good int")
    rate = {r.host: r.good_rate for r in url_reputation.judge_urls(pages, good, rules=()).collect()}
    assert rate["new.good.co.uk"] > 0.8 and rate["new.bad.co.uk"] < 0.2
    sites = spark.createDataFrame([("x.y.co.uk:80",), ("co.uk",), ("x.y.com",), ("a.b.c.d",), ("",)], "host string")
    assert [(r.domain, r.suffix) for r in url_reputation.with_site_levels(sites, ("co.uk", "b.c.d")).collect()] == [
        ("y.co.uk", "co.uk"), ("co.uk", "co.uk"), ("y.com", "com"), ("a.b.c.d", "b.c.d"), ("", "")]


def test_turns_without_a_conversation_id_are_kept(spark):
    # Invented turns.
    rows = [(None, 0, "user", "hello"), (None, 1, "assistant", "hi"), (1, 0, "user", "hello"), (2, 0, "user", "other")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.turn, r.n_turns) for r in chat_snapshots.format_conversations(turns).collect()}
    assert found == {(None, 0, 2), (None, 1, 2), (2, 0, 1)}


def test_snapshots_collapse_to_the_longest(spark):
    # Invented chat turns: conversation 2 continues 1, 3 repeats 2, 4 differs in its last turn.
    talk = ["hi", "hello", None, "bye <|im_end|>"]
    rows = [(1, t, "user", talk[t]) for t in range(2)] + [(c, t, "user", talk[t]) for c in (2, 3) for t in range(4)]
    rows += [(4, t, "user", talk[t]) for t in range(3)] + [(4, 3, "user", "no")] + [(5, None, None, None)] * 2
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat_snapshots.format_conversations(turns).collect()
    assert Counter(r.conv_id for r in found) == {2: 4, 4: 4, 5: 1}
    assert all(r.rendered.count("<|im_end|>") == 1 for r in found)


def test_long_conversations_are_hashed_by_blocks(spark, monkeypatch):
    turns = spark.createDataFrame([(c, t, "user", str(t)) for c, n in ((1, 25), (2, 30)) for t in range(n)],
                                  "conv_id long, turn long, role string, text string")
    whole = {tuple(r) for r in chat_snapshots.turn_prefixes(turns).collect()}
    monkeypatch.setattr(chat_snapshots, "TURN_BLOCK", 4)
    assert {tuple(r) for r in chat_snapshots.turn_prefixes(turns).collect()} == whole


def test_fixity_audit_finds_every_difference(spark, monkeypatch):
    monkeypatch.setattr(warc_fixity, "RANGE_BYTES", 2000)
    pages = spark.createDataFrame([(i, f"http://x/{i}", "page" * (i % 90)) for i in range(600)] + [(600, None, None)],
                                  "page_id long, url string, html string")
    records = warc_fixity.archive_records(pages, 300)
    rows = {(r.file, r.offset): bytes(r.content) for r in records.collect()}
    places = sorted(rows)
    # The replica is deliberately corrupted here.
    copy = dict(rows)
    del copy[places[7]]
    copy[places[200]] += b"!"
    copy[("other.warc", 0)] = b"x"
    replica = spark.createDataFrame([(*k, v) for k, v in copy.items()], records.schema)
    found = {(r.file, r.offset): r.status for r in warc_fixity.differing_records(records, replica).collect()}
    assert found == {places[7]: "missing", places[200]: "damaged", ("other.warc", 0): "surplus"}
    assert warc_fixity.differing_records(records, records).count() == 0


def test_fixity_audit_finds_damage_without_name_or_offset(spark):
    # Made-up records, three of them changed on purpose.
    rows = [("a", 0, b"x"), ("a", None, b"x"), (None, 5, b"x"), (None, None, b"x"), ("", 1, b"x")]
    changed = [r if i in (0, 4) else (*r[:2], b"damaged") for i, r in enumerate(rows)]
    sides = [spark.createDataFrame(side, "file string, offset long, content binary") for side in (rows, changed)]
    found = warc_fixity.differing_records(*sides).collect()
    assert {(r.file, r.offset, r.status) for r in found} == {(*r[:2], "damaged") for r in rows[1:4]}


@pytest.mark.parametrize("most", [5, 100_000])
def test_model_counts_and_probabilities(docs, monkeypatch, most):
    # A short dictionary leaves most words to their joined counts.
    frequent = mixing_model.frequent_words
    monkeypatch.setattr(mixing_model, "frequent_words", lambda counts: frequent(counts, most))
    held_out = F.col("doc_id") % 2 == 0
    rows = docs.collect()
    counts = Counter(w for r in rows if r.doc_id % 2 for w in mixing_model.tokens((r.text or "").encode()))
    n, v = sum(counts.values()), len(counts)
    scored = {r.doc_id: r for r in mixing_model.score_texts(docs, ~held_out).collect()}
    for r in rows:
        w, found = mixing_model.tokens((r.text or "").encode()), scored[r.doc_id]
        assert (found.held_out, found.n_tokens, found.train_tokens) == (r.doc_id % 2 == 0, len(w), n)
        assert found.n_known == sum(counts[x] > 0 for x in w)
        assert found.base_score == pytest.approx(sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in w))
        assert -math.inf < found.score < 0


def test_rare_words_share_their_probability(spark):
    # Ten rare words seen 1 to 10 times; their counts and the chance of a new word make up one.
    rows = spark.createDataFrame([(-400.0, n) for n in range(1, 11)] + [(-400.0, None), (0.0, None)], "s double, c long")
    score = mixing_model.rare_word_score(F.col("s"), F.col("c"), 55, 11)
    found = [r[0] for r in rows.select(score).collect()]
    assert sum(10**x for x in found[:10]) == pytest.approx(0.8)
    assert found[10] == pytest.approx(-400 + math.log10(0.2)) and found[11] == pytest.approx(math.log10(0.2))


def test_rows_without_or_with_repeated_ids(spark):
    good, other = " ".join(prose(7)), " ".join(prose(8))
    rows = [(None, good), (None, other), (4, good), (4, good), (5, good + " end"), (6, other), (None, None)]
    docs = (spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("s"))
            .withColumn("n_chars", F.length("text")).withColumn("n_words", F.lit("clash")).withColumn("kept", F.lit(False))
            .withColumn("n_removed", F.lit(3)).withColumn("spans", F.lit(None).cast("string")))
    items = spark.createDataFrame([(1, " ".join(prose(8)[5:20]))], "item_id long, text string")

    def left(result):
        assert result.columns == docs.columns
        return Counter((r.doc_id, r.text) for r in result.collect())

    assert left(quality_rules.keep_good_documents(docs)) == Counter(rows[:-1])
    assert left(boilerplate_lines.drop_shared_lines(docs)) == Counter(rows)
    assert left(near_duplicates.one_of_each_group(docs)) == Counter([*rows[:3], rows[5], rows[6]])
    assert left(decontaminate.without_benchmark(docs, items)) == Counter(
        r for r in rows if r[1] != other)
    # Half as many words again as the rows have, give or take a block; each text keeps its own id.
    mixed = source_mix.mixed_documents(docs).collect()
    assert abs(sum(r.taken for r in mixed) - 1.5 * sum(len(words(t)) for _, t in rows)) <= 64
    assert all(any(r.doc_id == i and r.text in (t or "") for i, t in rows) for r in mixed)
    assert sum(r.doc_id is None for r in mixed) >= 2
    scores = mixing_model.score_texts(docs, F.col("doc_id") > 4).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in scores) == Counter((i, len(words(t)) + 1) for i, t in rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert quality_rules.keep_good_documents(none).count() == 0
    assert boilerplate_lines.drop_shared_lines(none).count() == 0
    assert decontaminate.benchmark_hits(none, items).count() == 0
    assert source_mix.mix_sources(source_mix.document_sizes(none)).count() == 0
    assert mixing_model.score_texts(none, F.lit(True)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_reputation.judge_urls(pages, spark.createDataFrame([], "page_id long, good int")).count() == 0
    records = warc_fixity.archive_records(pages)
    assert warc_fixity.differing_records(records, records).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_snapshots.format_conversations(turns).count() == 0
