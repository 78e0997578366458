"""Operators on whole tables, with nulls, ties, repeated rows and clashing column names.

All rows are made up for the tests.
"""

import hashlib
import math
import random
import time
from collections import Counter
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from fleetcast.llm import mixing, near_duplicates, nearest, quality, web_archive
from fleetcast.llm.common import saved
from fleetcast.llm.lines import remove_repeated_lines

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=80):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(n))


def corpus(spark):
    base = prose(0)
    near = base.split()
    near[40] = "changed"
    texts = [base, base, " ".join(near), prose(1), None, "", prose(2) + "\n" + prose(3), prose(3) + "\n" + prose(4), "a b"]
    rows = [(i, t, "en", None if i == 3 else f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_near_duplicates_link_copies_and_small_changes(spark):
    docs = corpus(spark).withColumnRenamed("lang", "component_id")
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs.union(docs.limit(1))).collect()}
    assert got[0] == (0, True) and got[1] == got[2] == (0, False)
    assert all(got[i] == (i, True) for i in range(3, 9))
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_groups_equal_a_search_of_all_pairs(spark):
    draw = random.Random(17)
    texts = [prose(200 + k, draw.choice([3, 30, 90, 300])) for k in range(25)]
    for _ in range(95):
        words = draw.choice(texts).split()
        for _ in range(draw.choice([0, 1, 2, 4])):
            words[draw.randrange(len(words))] = draw.choice(["new", "x", "Y"])
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], DOCS)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == dict(enumerate(group))
    assert 25 < len(set(group)) < 100


def test_block_links_equal_pairwise_comparison():
    draw = np.random.default_rng(0)
    sets = [np.unique(draw.integers(0, 40, 30)) for _ in range(40)]
    ids = np.arange(40)
    got = set(near_duplicates.block_links((ids[:20], ids[:20], sets[:20]), (ids[20:], ids[20:], sets[20:]), 50))
    assert got == {(i, j) for i in range(20) for j in range(20, 40)
                   if 2 * len(np.intersect1d(sets[i], sets[j])) >= len(np.union1d(sets[i], sets[j]))} and got


def test_repeated_lines_go_from_all_but_the_first_document(spark):
    docs = corpus(spark).withColumnRenamed("lang", "lines_removed")
    got = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert got[0].text == prose(0) and got[1].text == "" and got[2].text == ""
    assert got[4].text is None and got[5].text == ""
    assert got[6].lines_removed == 0 and got[7].text == prose(4) and got[7].lines_removed == 1
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_lines_with_one_changed_character_are_repeats_in_any_script(spark):
    draw = random.Random(6)
    han = "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(200))
    spaced = [prose(100 + k, 12) for k in range(20)]
    changed = [line[:30] + "z" + line[31:] for line in spaced]
    texts = [han, han[:3] + "x" + han[3:], "\n".join(spaced), "\n".join(changed)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], DOCS)
    assert {r.doc_id: r.lines_removed for r in remove_repeated_lines(docs).collect()} == {0: 0, 1: 1, 2: 0, 3: 20}


def test_mix_meets_targets_and_blocks_are_disjoint(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "if(id % 5 = 0, null, concat('s', id % 3)) AS source",
                                        "id % 50 AS size", "id AS shard")
    plan = {r.source: r for r in mixing.source_plan(docs, shards=5).collect()}
    mixed = mixing.mix(docs, shards=5).collect()
    taken, times = {}, {}
    for r in mixed:
        taken[r.source] = taken.get(r.source, 0) + r["size"]
        times[r.doc_id] = times.get(r.doc_id, 0) + 1
    assert {r.shard for r in mixed} == set(range(5)) and max(times.values()) <= 3
    for source, row in plan.items():
        assert abs(taken.get(source, 0) - row.target) <= 50
    assert abs(sum(r.target for r in plan.values()) - sum(r.source_size for r in plan.values())) < 1e-6
    assert sorted(mixed) == sorted(mixing.mix(docs.repartition(3), shards=5).collect())
    assert mixing.mix(docs.limit(0), shards=5).count() == 0


def test_targets_equal_sharing_out_step_by_step(spark):
    draw = random.Random(12)
    for n in (1, 2, 5, 14):
        sizes = {name: draw.choice([0, 3, 40, 900, 20_000]) for name in draw.sample("abcdefghijKLMNOPé", n)} | {None: 50}
        names = sorted(filter(None, sizes)) + [None]
        weight = {name: (5, 2, 1)[k % 3] for k, name in enumerate(names)}
        target, left, open_to = dict.fromkeys(names, Fraction(0)), Fraction(sum(sizes.values())), set(names)
        while left and open_to:
            share, left = left / sum(weight[x] for x in open_to), Fraction(0)
            for x in open_to:
                target[x] += share * weight[x]
            for x in [x for x in open_to if target[x] >= 3 * sizes[x]]:
                left += target[x] - 3 * sizes[x]
                target[x] = Fraction(3 * sizes[x])
                open_to.discard(x)
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in mixing.source_targets(table).collect()}
        assert got == {x: pytest.approx(float(t), abs=1e-6) for x, t in target.items()}


def test_log_ratios_equal_plain_counts(spark):
    texts = [(" ".join(random.Random(k).choices(["one", "two", "three", "four", "five"], k=9)), 1024 * (1 + 6 * (k % 3))) for k in range(12)]
    grams = lambda text: (w := text.split()) + list(zip(w, w[1:]))
    corpus_counts, trusted_counts = Counter(), Counter()
    for text, weight in texts:
        for gram in grams(text):
            corpus_counts[gram] += quality.UNIT
            trusted_counts[gram] += weight
    ratios = quality.log_ratios(spark.createDataFrame(texts, "text string, weight long"), 1_000_003)
    scores = quality.judge(pa.array([t for t, _ in texts], pa.large_string()), ratios)["score"].to_pylist()
    for (text, _), score in zip(texts, scores):
        each = [math.log(trusted_counts[g] / corpus_counts[g]) for g in grams(text)]
        assert score == pytest.approx(sum(each) / len(each), abs=1e-5)


def test_sources_without_words_leave_the_others_mixed(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "concat('s', id % 3) AS source", "if(id % 3 = 1, 0, 10) AS size")
    plan = {r.source: r for r in mixing.source_plan(docs, shards=4).collect()}
    assert (plan["s1"].target, plan["s1"].reach, plan["s1"].blocks) == (0, 0, 0)
    mixed = mixing.mix(docs, shards=4).collect()
    assert {r.source for r in mixed} == {"s0", "s2"} and abs(sum(r["size"] for r in mixed) - 2000) <= 20
    assert mixing.mix(docs.where("size = 0"), shards=4).count() == 0


def test_shard_quotas_add_up(spark):
    plan = spark.createDataFrame([(1, 7), (2, 0), (3, 30)], "source_no int, blocks int")
    quotas = [r.quota for r in mixing.shard_quotas(plan, 6).collect()]
    assert len(quotas) == 6 and [sum(q) for q in zip(*quotas)] == [7, 0, 30]
    assert {sum(q) for q in quotas} <= {5, 6, 7} and min(map(min, quotas)) >= 0


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = [v.tolist() for v in draw.normal(size=(60, 8))]
    odd = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [1.0], [None] + [1.0] * 7, vectors[0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in [*enumerate(vectors), (65, vectors[0])]}
    rows = nearest.nearest_neighbours(table, "vec_id % 10 = 0").collect()
    for q in range(0, 60, 10):
        want = sorted((i for i in unit if i != q), key=lambda i: (-round(float(unit[i] @ unit[q]), 12), i))[:5]
        assert [r.vec_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] == want
    assert {r.query_id for r in rows} == set(range(0, 60, 10))
    assert nearest.nearest_neighbours(table.limit(0), "true").count() == 0


def test_neighbours_are_found_across_many_lists(spark):
    draw = np.random.default_rng(8)
    groups = draw.normal(size=(150, 24))
    vectors = groups[draw.integers(0, 150, 9000)] + 0.4 * draw.normal(size=(9000, 24))
    vectors[6000:] = vectors[5]  # a third of the rows are copies of one vector
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    centres, probed = nearest.choose_lists(unit, 10_000_000, 5)
    assert len(centres) >= 64 and probed < len(centres) / 4
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.nearest_neighbours(table, "vec_id % 50 = 0").collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = 0
    for q in range(0, 9000, 50):
        cosines = unit @ unit[q]
        cosines[q] = -2
        least = np.sort(cosines)[-5]
        assert len(found[q]) == 5 and all(abs(cosines[i] - score) < 1e-9 for i, score in found[q].items())
        hits += sum(score >= least - 1e-9 for score in found[q].values())
    assert hits >= 0.9 * 5 * 180


def test_archives_store_equal_payloads_once(spark, scratch):
    big = "é" * 700
    rows = [(1, "http://a.example.com/x", big), (2, None, big), (3, "http://a.example.com/x", "small"), (4, "u\n", "small"), (5, "v", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archive.write_archives(pages, f"{scratch}/warc")
    index = web_archive.build_index(spark, f"{scratch}/warc")
    got = {r.page_id: r for r in web_archive.read_records(web_archive.look_up(index, pages.select("url"))).collect()}
    assert got[1].record_type == "revisit" and got[1].refers_to == 2 and got[2].payload == big.encode()
    for page, _, html in rows:
        data = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    one = web_archive.look_up(index, pages.where("page_id = 1").select("url"))
    assert {r.page_id for r in web_archive.read_records(one).collect()} == {1, 3}


def test_captures_are_found_across_blocks_and_directory_pages(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_CAPTURES", 3)
    monkeypatch.setattr(web_archive, "PAGE_BLOCKS", 4)
    urls = [f"http://s{i % 7}.example.com/{'same' if i % 3 else i}" for i in range(400)]
    pages = spark.createDataFrame([(i, u, f"page {i}") for i, u in enumerate(urls)], "page_id long, url string, html string")
    web_archive.write_archives(pages, f"{scratch}/warc")
    index = web_archive.build_index(spark, f"{scratch}/warc")
    assert index.count() > 130
    asked = [urls[1], urls[3], "http://a.first/", "http://s3.example.com/none", "zz"]
    places = web_archive.look_up(index, spark.createDataFrame([(u,) for u in asked * 2], "url string"))
    found = sorted(r.page_id for r in web_archive.read_records(places).collect())
    assert found == [i for i, u in enumerate(urls) if u in asked]


def test_a_record_is_read_without_the_rest_of_its_file(spark, scratch):
    pages = spark.createDataFrame([(i, f"u{i}", prose(i, 300)) for i in range(40)], "page_id long, url string, html string").coalesce(1)
    web_archive.write_archives(pages, f"{scratch}/warc")
    place = web_archive.look_up(web_archive.build_index(spark, f"{scratch}/warc"), pages.where("page_id = 20").select("url")).first()
    name = place.path.removeprefix("file:")
    with open(name, "rb") as file:
        data = file.read()
    # Everything but the wanted record is overwritten, in a copy made for this test.
    with open(f"{scratch}/blank", "wb") as file:
        file.write(bytes(place.offset) + data[place.offset: place.offset + place.length] + bytes(len(data)))
    copy = spark.createDataFrame([(f"{scratch}/blank", place.offset, place.length)], web_archive.CAPTURE)
    assert [r.payload.decode() for r in web_archive.read_records(copy).collect()] == [prose(20, 300)]


def test_rules_without_trusted_text_rest_on_counts(spark):
    got = {r.doc_id: r.kept for r in quality.quality_rules(corpus(spark), corpus(spark).limit(0)).collect()}
    assert got == {i: i in (0, 1, 2, 3, 6, 7) for i in range(9)}


def test_good_text_passes_however_few_of_its_language_are_trusted(spark):
    draw = random.Random(5)
    letters = {"en": "abcdefgh", "de": "ijklmnop", "junk": "qrstuvwx"}
    words = {k: ["".join(draw.choices(v, k=5)) for _ in range(2000)] for k, v in letters.items()}
    kinds = [("en", "en"), ("en", "en"), ("de", "de"), ("en", "junk"), ("de", "junk")]
    rows = [(i, " ".join(draw.choices(words[kinds[i % 5][1]], k=120)), kinds[i % 5][0], "s", 0) for i in range(1500)]
    docs = spark.createDataFrame(rows, DOCS)
    labelled = docs.where("doc_id % 5 < 2 AND doc_id % 3 = 0 OR doc_id % 5 = 2 AND doc_id % 15 = 2 AND doc_id % 4 = 0")
    kept = {r.doc_id for r in quality.quality_rules(docs, labelled).where("kept").collect()}
    share = lambda place: sum(i in kept for i in range(place, 1500, 5)) / 300
    assert min(share(0), share(1), share(2)) > 0.9 and max(share(3), share(4)) < 0.1


def test_shuffled_data_goes_when_a_scratch_table_is_written(spark):
    def shuffled():
        return spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles() \
            .mkString(" ").count("/shuffle_")

    before = shuffled()
    table = saved(spark.range(5000).groupBy((F.col("id") % 4000).alias("k")).count(), "counts")
    # Spark removes the files in the background.
    end = time.monotonic() + 10
    while shuffled() > before and time.monotonic() < end:
        time.sleep(0.1)
    assert shuffled() <= before and table.count() == 4000
