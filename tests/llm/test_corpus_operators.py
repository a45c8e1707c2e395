"""Near duplicates, contamination, shards, fixity and URL verdicts against brute force on small made-up rows."""

import collections

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from wayline.llm import decontamination, queries, sharding, simhash, url_filter
from wayline.llm.components import connected_components
from wayline.llm.decontamination import with_contained_items
from wayline.llm.warc_fixity import differing_records, merkle_tree, record_index, warc_records


def _components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == _components({n for e in edges for n in e}, edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_equal_all_pairs_also_when_families_are_split(spark):
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 2**63, 6, dtype=np.uint64)[rng.integers(0, 6, 500)]
    for _ in range(5):
        codes = codes ^ (np.uint64(1) << rng.integers(0, 64, 500).astype(np.uint64))
    codes = np.unique(codes).view(np.int64).tolist()
    pairs = [(a, b) for i, a in enumerate(codes) for b in codes[:i] if ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    expected = _components(codes, pairs)
    frame = spark.createDataFrame([(c,) for c in codes], "code long")
    for limit in (1000, 20):
        edges = [(r.a, r.b) for r in simhash.linked(frame, max_family=limit).collect()]
        assert _components(codes, edges) == expected


def test_near_duplicates_of_odd_rows(spark):
    rows = [(5, None), (3, ""), (9, "One two"), (8, "one TWO "), (7, "one two three four"), (None, "one two"), (7, "one two three four")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("code", F.lit("clash"))
    found = collections.Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == {(5, 3): 1, (3, 3): 1, (9, 8): 1, (8, 8): 1, (None, 8): 1, (7, 7): 2}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_also_with_shared_or_missing_ids(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(40)) for name in ("one", "two", "three", "four"))
    rows = [(1, one), (5, one), (5, two), (5, two), (7, three), (7, two), (None, one), (None, four), (None, four)]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert collections.Counter(map(tuple, kept)) == collections.Counter([(1, one), (5, two), (7, three), (None, four)])


def test_items_are_found_anywhere_in_long_documents(spark):
    rng = np.random.default_rng(4)
    word = [f"w{i}" for i in range(5000)]
    items = [(i, " ".join(rng.choice(word, n))) for i, n in enumerate([5, 9, 20, 33, 64, 150])] + [(90, None), (91, "")]
    rows = [(i, " ".join(rng.choice(word, 3000)) + " " + text.upper() + "! " + " ".join(rng.choice(word, at)))
            for at in (0, 7, 500) for i, text in items[:6]]
    rows += [(50, " ".join(rng.choice(word, 3000))), (51, None), (52, ""), (53, items[4][1][: len(items[4][1]) // 2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for row in with_contained_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect():
        assert [h.item for h in row.hits] == ([row.doc_id] if row.doc_id < 50 else [])


def test_items_are_found_between_any_punctuation_and_in_any_script(spark):
    rng = np.random.default_rng(5)
    filler = " ".join(f"w{i}" for i in rng.integers(0, 5000, 400))
    items = ["What is the boiling point of water at sea level", "水的沸点在海平面上是多少度", "日本で一番高い山は何ですか", "น้ำเดือดที่อุณหภูมิเท่าไร",
             "हिन्दी में पानी का क्वथनांक कितना है", "capital of France", "Göteborg"]
    docs = [f"{filler} “{items[0]}”—{filler}", f"{filler}。我们想知道{items[1]}，请回答。{filler}", f"{filler}問題：{items[2]}…と聞いた。",
            f"{filler}ถามว่า{items[3]}ครับ {filler}", f"«{items[4]}»\u00a0{filler}", f"{filler} the ‘Capital of\u00a0France’… {filler}",
            f"{filler} (GÖTEBORG) {filler}", f"{filler} capital of old France, Göteborgs"]
    found = with_contained_items(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                 spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    hits = {r.doc_id: [(h.item, h.containment) for h in r.hits] for r in found.collect()}
    assert hits == {i: [(i, 1.0)] if i < len(items) else [] for i in range(len(docs))}


def test_repetitive_items_are_always_found(spark):
    rng = np.random.default_rng(6)
    items = [(i, " ".join([f"a{i}", f"b{i}", "c", "d", "e"][k % 5] for k in range(69))) for i in range(200)]
    rows = [(i, " ".join(f"w{n}" for n in rng.integers(0, 5000, 300)) + f" {text} " + " ".join(f"w{n}" for n in rng.integers(0, 5000, 300)))
            for i, text in items]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    hits = with_contained_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [r.doc_id for r in hits if [h.item for h in r.hits] != [r.doc_id]] == []


def test_many_items_are_searched_for_block_by_block(spark, monkeypatch):
    items = spark.createDataFrame([(i, f"one two three four five number{i}") for i in range(9)], "item_id long, text string")
    texts = ["", None, "nothing", "so one two three four five number4 one two three four five number7", "one two three four five number1"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts[3:])], "doc_id long, text string")
    together = with_contained_items(docs, items, threshold=1.0)
    made, search = [], decontamination.ItemSearch
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 3)
    monkeypatch.setattr(decontamination, "ItemSearch", lambda keys, *rest: made.append(len(keys)) or search(keys, *rest))
    blocks = with_contained_items(docs, items, threshold=1.0)
    assert len(made) == 3 and sum(made) == 9
    assert "ArrowEvalPython" not in blocks._jdf.queryExecution().toString()
    assert sorted(blocks.collect()) == sorted(together.collect())
    assert {r.doc_id: [h.item for h in r.hits] for r in blocks.collect()} == {0: [], 1: [], 2: [], 3: [4, 7], 4: [1], 5: [4, 7], 6: [1]}


def test_shards_are_even_gapless_and_move_few_slots(spark, sf001, tmp_path):
    found = queries.document_shards(spark, sf001).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 0.01 * sizes.mean()
    for _, rows in found.groupby("shard"):
        assert sorted(rows.slot) == list(range(len(rows)))
    before = sharding.SlotMap.first(4, 64)
    sizes = {slot: 100 + slot for slot in range(64)}
    after = before.rebalanced(sizes, 5)
    moved = sum(a != b for a, b in zip(before.shards, after.shards))
    assert moved < 30 and set(after.shards) == set(range(5))
    for version in (before, after):
        version.save(spark, f"{tmp_path}/map")
    assert sharding.SlotMap.load(spark, f"{tmp_path}/map") == after
    assert sharding.SlotMap.load(spark, f"{tmp_path}/map", 1) == before


def test_shards_follow_the_saved_map(spark, sf001, tmp_path):
    maps = f"{tmp_path}/maps"
    uneven = sharding.SlotMap(tuple(7 - slot % 8 for slot in range(sharding.SLOTS)), 8)
    uneven.save(spark, maps)
    found = queries.document_shards(spark, sf001, maps).select("virtual_slot", "shard").distinct().collect()
    saved = sharding.SlotMap.load(spark, maps)
    assert saved.version == 2 and all(saved.shards[r.virtual_slot] == r.shard for r in found)
    assert sum(a != b for a, b in zip(uneven.shards, saved.shards)) < sharding.SLOTS / 10
    queries.document_shards(spark, sf001, f"{tmp_path}/new")
    assert sharding.SlotMap.load(spark, f"{tmp_path}/new").count == 8


def test_audit_finds_exactly_what_differs(spark):
    pages = spark.createDataFrame([(i, f"http://a/{i}", "x" * (i * 700)) for i in range(120)] + [(None, None, None)],
                                  "page_id long, url string, html string")
    records = warc_records(pages, pages_per_file=50)
    index = record_index(records)
    sizes = index.orderBy("file", "offset").collect()
    for a, b in zip(sizes, sizes[1:]):
        assert b.offset == (a.offset + a.length if a.file == b.file else 0)
    lengths = {r.key: len(r.record) for r in records.collect()}
    assert {r.key: r.length for r in sizes} == lengths
    kept = merkle_tree(index)
    assert differing_records(kept, merkle_tree(index.repartition(5))).count() == 0
    damaged = index.where("key IS NULL OR key != 60").withColumn("digest", F.expr("CASE WHEN key = 99 THEN 'other' ELSE digest END"))
    assert {(r.key, r.problem) for r in differing_records(kept, merkle_tree(damaged)).collect()} == {(60, "missing"), (99, "changed")}
    nothing = merkle_tree(index.limit(0))
    assert differing_records(nothing, nothing).count() == 0
    assert {r.problem for r in differing_records(nothing, kept).collect()} == {"extra"}


def test_rules_come_first_and_distrust_flows_back_to_linking_hosts(spark):
    link = '<a href="http://{}/x">y</a>'.format
    pages = [(1, "http://Bad.net/a?b", ""), (2, "http://farm.io/", link("bad.net")), (3, "https://good.org/fr/", link("fine.io")),
             (4, "http://fine.io/#x", ""), (5, None, None), (6, "nonsense", ""), (7, "http://x.example.net/en/1", "")]
    rules = spark.createDataFrame(queries.URL_RULES, "rule string, verdict string")
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {
        1: ("bad.net", "/a", "net/", "block"), 2: ("farm.io", "/", None, "block"), 3: ("good.org", "/fr/", "org/fr/", "allow"),
        4: ("fine.io", "/", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("x.example.net", "/en/1", "example.net/en/", "allow")}


def test_whole_link_farms_are_blocked_whatever_their_size(spark):
    link = '<a href="http://{}/x">y</a>'.format
    pages = [("http://bad.net/", "")] + [(f"http://farm{i}.io/", link("bad.net") + link(f"farm{(i + 1) % 100}.io")) for i in range(100)]
    pages += [(f"http://outer{i}.io/", link(f"farm{i}.io")) for i in range(100)] + [(f"http://good{i}.org/fr/", "") for i in range(300)]
    pages += [("http://fine.io/", link("good1.org"))]
    rules = spark.createDataFrame(queries.URL_RULES, "rule string, verdict string")
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id string, html string").withColumn("url", F.col("page_id")), rules)
    assert {r.page_id for r in found.where("verdict = 'block'").collect()} == {url for url, _ in pages[:201]}


def test_a_stray_link_to_a_blocked_host_blocks_nobody(spark):
    link = '<a class="x" href="http://{}/x">y</a>'.format
    clean = "".join(link(f"other{i}.io") for i in range(9))
    pages = [("http://bad.net/", ""), ("http://good.org/fr/", clean + link("mixed.io")), ("http://mixed.io/", clean + link("bad.net")),
             ("http://images.io/", '<img src="http://bad.net/1.png"><script src="//bad.net/1.js"></script>'), ("http://half.io/", link("bad.net") + link("other1.io"))]
    rules = spark.createDataFrame(queries.URL_RULES, "rule string, verdict string")
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id string, html string").withColumn("url", F.col("page_id")), rules)
    assert {r.page_id for r in found.where("verdict = 'block'").collect()} == {"http://bad.net/", "http://half.io/"}
    assert url_filter.judge_urls(found.select("page_id", F.col("page_id").alias("url"), F.lit("").alias("html")).limit(0), rules).count() == 0


def test_flow_equals_a_dense_computation(spark):
    rng = np.random.default_rng(9)
    links = np.where(rng.random((12, 12)) < 0.25, rng.integers(1, 5, (12, 12)), 0) * (1 - np.eye(12, dtype=int))
    walk = 0.85 * links / np.maximum(links.sum(axis=1, keepdims=True), 1)
    kinds = {"trust": [0, 1], "distrust": [5, 7], "visits": range(12)}
    frame = spark.createDataFrame([(str(i), str(j), int(links[i, j])) for i, j in zip(*np.nonzero(links))], "source string, target string, links long")
    seeds = spark.createDataFrame([(kind, str(h), 1.0) for kind, hosts in kinds.items() for h in hosts], "kind string, host string, flow double")
    found = {(r.kind, int(r.host)): r.flow for r in url_filter.propagated(seeds, frame, negligible=1e-7).groupBy("kind", "host").agg(F.sum("flow").alias("flow")).collect()}
    back = walk.copy()
    back[[5, 7]] = 0
    for kind, hosts in kinds.items():
        start = np.isin(np.arange(12), list(hosts)).astype(float)
        expected = np.linalg.solve(np.eye(12) - (back if kind == "distrust" else walk.T), start)
        assert np.allclose([found.get((kind, h), 0.0) for h in range(12)], expected, atol=1e-5)
