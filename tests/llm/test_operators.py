"""Corpus operators on small tables, against brute force, round trips and held-out rows.

All texts, pages, vectors and labels are made up for these tests.
"""

import gzip
import hashlib
import os
import random
import struct
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from ballotlens.llm import arc, bpe, jaccard, toxicity
from ballotlens.llm.cap_filters import near_duplicate_vectors
from ballotlens.llm.components import connected_components
from ballotlens.llm.host_paths import extract_main_text
from ballotlens.llm.jaccard import similar_documents
from ballotlens.llm.mixture import mix_sources
from ballotlens.llm.phrases import fingerprint, fingerprint_rows, likeness
from ballotlens.llm.queries import rank_file
from ballotlens.llm.sharding import propagate, shard_documents
from ballotlens.llm.token_tree import TokenTree, apply_edits, build_trees

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source="web"):
    rows = [(k, t, "en", source, len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


@pytest.fixture(scope="module")
def encoding():
    ranks = {token: rank for rank, token in enumerate(bpe.read_ranks(rank_file()))}
    return tiktoken.Encoding("ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_reference_library_and_decode_back(spark, encoding):
    draw = random.Random(5)
    texts = [None, "", " ", "Don't   stop\n\n now", "漢字 🙂 naïve", "<|endoftext|>", "ab" * 40_000, "a\x00b\x1f"]
    texts += ["".join(draw.choice("ab é\n'ts 9漢.") for _ in range(draw.randrange(60))) for _ in range(300)]
    docs = documents(spark, texts).withColumn("ids", F.lit("clashing name"))
    rows = bpe.decode_ids(bpe.encode_texts(docs, rank_file()), rank_file()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = encoding.encode_ordinary(row.text or "")
        assert bytes(row.ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert bytes(row.decoded).decode() == (row.text or "")
    assert bpe.encode_texts(docs.limit(0), rank_file()).count() == 0


def test_toxicity_learns_insults_and_not_groups(spark):
    draw = random.Random(1)
    filler = "the day was long and we went to town for bread with some friends after work".split()
    rows, labels = [], []
    for k in range(600):
        toxic = k % 5 == 0
        words = draw.choices(filler, k=12) + (["blockhead"] if toxic else [])
        # Most insults stand next to one group, as they do in real labels.
        words += ["muslim"] if draw.random() < (0.8 if toxic else 0.1) else []
        draw.shuffle(words)
        rows.append(" ".join(words))
        labels.append((k, int(toxic)))
    labels += [(0, None), (None, 1), (9_999, 1)]
    docs, marks = documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    fair = toxicity.fit(docs, marks)
    plain = toxicity.fit(docs, marks, swap_penalty=0.0)
    gap = lambda model: abs(model.score("a muslim neighbour") - model.score("a christian neighbour"))
    assert gap(fair) < 0.5 * gap(plain)
    assert fair.score("you blockhead") > 0.5 > fair.score("a muslim went to town")
    scored = toxicity.score_texts(documents(spark, [None, "", "x" * 100_000]), fair).collect()
    assert all(0 <= r.score < 0.5 for r in scored)
    assert toxicity.fit(docs, marks.limit(0)).score("you blockhead") < 0.5


def test_near_duplicate_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((60, 16))
    near = base[draw.integers(0, 60, 200)] + 0.04 * draw.standard_normal((200, 16))
    vectors = np.concatenate([base, near, near[:5]])
    labels = [int(x) for x in draw.integers(0, 2, len(vectors))]
    rows = [(k, v.tolist(), label) for k, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, base[0].tolist(), None)]
    found = near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"))
    got = {r.vec_id: r for r in found.collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels)[None, :])
    np.fill_diagonal(linked, False)
    assert linked.sum() > 100
    assert [got[k].n_links for k in range(len(vectors))] == linked.sum(axis=1).tolist()
    reach = np.linalg.matrix_power(linked.astype(float) + np.eye(len(linked)), 16) > 0
    assert [got[k].component_id for k in range(len(vectors))] == reach.argmax(axis=1).tolist()
    assert all(got[k].n_links == 0 and got[k].kept for k in range(900, 905))


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [None, ""] + [f"text {k}" for k in range(150)] + ["same"] * 12 + ["large group"] * 100
    rows = shard_documents(documents(spark, texts), 7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(held == list(range(len(held))) for held in slots.values())
    assert {len(held) for held in slots.values()} <= {len(texts) // 7, len(texts) // 7 + 1}
    of = {r.doc_id: r for r in rows}
    assert len({of[k].shard for k, t in enumerate(texts) if t == "same"}) <= 2
    assert of[0].size == 8 and of[2].size == 8 + len("text 0")
    assert shard_documents(documents(spark, texts).limit(0), 7).count() == 0


def test_propagation_unites_groups_under_quotas(spark):
    """Every shard is full, so that members can only change places."""
    draw = random.Random(8)
    places = [k % 12 for k in range(6_000)]
    draw.shuffle(places)
    rows = [(k // 3, shard) for k, shard in enumerate(places)]
    cells = spark.createDataFrame(rows, "group long, shard int").groupBy("group", "shard").agg(F.count("*").alias("held"))
    load, room = [500] * 12, [500] * 6 + [503] * 6
    united, torn = propagate(cells, load, room)
    after = [0] * 12
    for row in united.unionByName(torn).collect():
        after[row.shard] += row.held
    assert after == load and all(held <= free for held, free in zip(load, room))
    assert united.select("group").distinct().count() == united.count() > 1_700
    assert united.agg(F.sum("held")).first()[0] + torn.agg(F.sum("held")).first()[0] == 6_000


@pytest.mark.parametrize("singles", [1000, 0])
def test_a_large_group_takes_its_share_of_shards_and_tears_no_other(spark, singles):
    texts = ["large group"] * 800 + [f"pair {k // 2}" for k in range(600)] + [f"text {k}" for k in range(singles)]
    rows = shard_documents(documents(spark, texts), 24).collect()
    held = [[r.slot for r in rows if r.shard == s] for s in range(24)]
    assert len(rows) == len(texts) and all(sorted(slots) == list(range(len(slots))) for slots in held)
    assert max(map(len, held)) - min(map(len, held)) <= 1
    shards = {}
    for row in rows:
        shards.setdefault(texts[row.doc_id], set()).add(row.shard)
    assert len(shards["large group"]) == -(-800 // (len(texts) // 24))
    torn = sum(len(found) > 1 for text, found in shards.items() if text.startswith("pair"))
    assert torn <= (0 if singles else 12)


@pytest.mark.parametrize("words,percent,cell_weight", [(3, 90, 2_000_000), (5, 80, 2_000_000), (3, 90, 4_000), (5, 80, 1_500)])
def test_similar_documents_equal_brute_force(spark, monkeypatch, words, percent, cell_weight):
    monkeypatch.setattr(jaccard, "CELL_WEIGHT", cell_weight)
    draw = random.Random(words)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = [None, "", " \t", "One two", "one TWO", "one two three four"]
    for _ in range(12):
        base = draw.choices(vocabulary, k=draw.choice([12, 60, 250]))
        for _ in range(12):
            copy = [w if draw.random() > 0.01 else draw.choice(vocabulary) for w in base]
            texts.append(" ".join(copy))
    texts += texts[10:14]
    sets = []
    for text in texts:
        split = (text or "").lower().split()
        sets.append({tuple(split[k : k + words]) for k in range(max(1, len(split) - words + 1))} if split else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    rows = {r.doc_id: r for r in similar_documents(documents(spark, texts), words, percent).collect()}
    assert [rows[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert [rows[k].component_id for k in range(len(texts))] == group
    assert similar_documents(documents(spark, texts).limit(0), words, percent).count() == 0


def test_more_shared_segments_than_fit_a_broadcast_move_no_index(spark, monkeypatch):
    """Index entries meet the shared segments where they lie, and the groups stay the same."""
    texts = [" ".join(f"t{k % 12}w{i}" for i in range(60)) + (" end" if k > 11 else "") for k in range(24)]
    found = lambda: sorted(map(tuple, similar_documents(documents(spark, texts), 3, 80).collect()))
    plans, in_cells = [], jaccard.in_cells

    def noted(rows, *rest):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return in_cells(rows, *rest)

    want = found()
    assert [row[2] for row in want] == [k % 12 for k in range(24)]
    monkeypatch.setattr(jaccard, "SMALL_TABLE", 20)
    monkeypatch.setattr(jaccard, "in_cells", noted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table that is truly large
    try:
        assert found() == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "segment" in plans[0] and "SortMergeJoin" not in plans[0]


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(500, 700)] + [(3, 3), (None, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 161)} | {k: 7 for k in (7, *range(500, 700))}


def test_token_trees_follow_edits(spark, encoding):
    count = lambda text: len(encoding.encode_ordinary(text))
    draw = random.Random(3)
    for _ in range(200):
        text = "".join(draw.choice("ab cd é  \n'ts9漢. ") for _ in range(draw.randrange(120)))
        tree = TokenTree(text, count, 8)
        for _ in range(4):
            at, gone, new = draw.randrange(len(text) + 1), draw.choice([0, 1, 30]), draw.choice(["", " x", "new words here "])
            tree.edit(at, gone, new)
            text = text[:at] + new + text[at + gone :]
            assert tree.text == text and tree.n_tokens == count(text)
    long = "some words of a long text " * 4_000
    docs = documents(spark, [None, "", long]).withColumn("edits", F.expr(
        "array(named_struct('position', 50000, 'removed', 5, 'inserted', 'other'), cast(null as struct<position:int,removed:int,inserted:string>))"
    ).getItem(0)).withColumn("edits", F.array("edits"))
    rows = {r.doc_id: r for r in apply_edits(build_trees(docs, rank_file()), rank_file(), "edits").collect()}
    assert rows[2].text == long[:50_000] + "other" + long[50_005:] and rows[2].n_tokens == count(rows[2].text)
    assert rows[2].encoded_characters < 2_000 and rows[0].text == "other"


def test_archives_of_both_versions_convert(spark, tmp_path):
    page = lambda body: b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n" + body
    first, big = page(b"tiny\r\n\r\nWARC/1.1\r\n"), page(b"x" * 2_000)
    about1, about2 = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n", b"2 0 Example\nURL ...\n"
    line = lambda *fields: " ".join(map(str, fields)).encode() + b"\n"
    one = line("filedesc://a", "0.0.0.0", "20000101000000", "text/plain", len(about1)) + about1 + b"\n"
    one += line("http://a.example/with space", "192.0.2.1", "20000102030405", "text/html", len(first)) + first + b"\n"
    one += line("dns:a.example", "192.0.2.1", "2000", "text/dns", 3) + b"dns" + b"\n"
    one += line("http://a.example/big", "192.0.2.1", "20010101000000", "text/html", len(big)) + big + b"\n"
    two = line("filedesc://b", "0.0.0.0", "20000101000000", "text/plain", 200, "-", "-", 0, "b.arc", len(about2)) + about2 + b"\n"
    two += line("http://b.example/", "192.0.2.1", "20020101000000", "text/html", 200, "-", "-", 0, "b.arc", len(big)) + big + b"\n"
    os.makedirs(tmp_path / "arc")
    (tmp_path / "arc" / "one.arc").write_bytes(one)
    (tmp_path / "arc" / "two.arc.gz").write_bytes(gzip.compress(two))
    records = arc.read_arc(spark, f"{tmp_path}/arc")
    arc.write_warc(arc.mark_revisits(records, F.col("warc_date")), f"{tmp_path}/warc")
    found = {r.fields["warc-target-uri"]: r for r in arc.read_warc(spark, f"{tmp_path}/warc").collect()}
    assert {u: r.fields["warc-type"] for u, r in found.items()} == {
        "http://a.example/with%20space": "response", "dns:a.example": "resource", "http://a.example/big": "revisit",
        "http://b.example/": "response"}
    assert bytes(found["http://a.example/with%20space"].block) == first
    assert found["http://a.example/big"].fields["warc-refers-to"] == found["http://b.example/"].fields["warc-record-id"]
    assert found["http://a.example/big"].payload_digest == hashlib.sha1(b"x" * 2_000).hexdigest()
    assert found["dns:a.example"].fields["warc-date"] == "2000-01-01T00:00:00Z"
    with pytest.raises(ValueError):
        list(arc.parse_arc(one[:-100]))
    assert found["http://b.example/"].payload_bytes == 2_000 and found["http://a.example/big"].payload_bytes is None
    assert arc.read_arc(spark, f"{tmp_path}/arc").limit(0).count() == 0


def test_damaged_archives_are_noticed():
    row = {"url": "http://a.example/", "block": b"HTTP/1.0 200 OK\r\n\r\n" + b"x" * 50, "refers_to": None, "record_id": "1", "ip": "", "warc_type": "response",
           "warc_date": "2000-01-01T00:00:00Z", "digest": hashlib.sha1(b"x" * 50).hexdigest(), "content_type": "text/html"}
    record = arc.warc_record(row) + b"\r\n\r\n"
    (fields, block), = arc.parse_warc(gzip.compress(record))
    assert arc.payload_read(fields, block) == (row["digest"], 50)
    with pytest.raises(ValueError, match="damaged"):
        list(arc.parse_warc(record.replace(b"xx", b"xy", 1)))
    with pytest.raises(ValueError, match="payload"):
        arc.payload_read(fields, block.replace(b"xx", b"xy", 1))


def test_mixture_meets_targets(spark):
    draw = random.Random(4)
    parts = [documents(spark, [" w" * draw.randrange(40) for _ in range(n)], source).withColumn("doc_id", F.col("doc_id") + first)
             for first, n, source in ((0, 200, "a"), (200, 300, "b"), (500, 400, "c"), (900, 20, None))]
    docs = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    rows = mix_sources(docs, (5, 2, 1), 1.5).collect()
    sizes, targets, taken = {}, {}, {}
    for r in rows:
        sizes[r.source], targets[r.source] = r.source_size, r.target
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert r.copies in (0, 1, 2) and r.taken == r.copies * r.size
    order, weights = ["a", "b", "c", None], {"a": 5.0, "b": 2.0, "c": 1.0, None: 5.0}
    left, open_, want = 1.5 * sum(sizes.values()), set(order), {}
    while True:
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not full:
            want |= share
            break
        want |= {s: 2.0 * sizes[s] for s in full}
        left, open_ = left - sum(2 * sizes[s] for s in full), open_ - full
    assert all(abs(targets[s] - want[s]) < 1e-6 and abs(taken[s] - want[s]) < 40 for s in order)
    assert sorted(rows) == sorted(mix_sources(docs.repartition(3), (5, 2, 1), 1.5).collect())
    assert mix_sources(docs.limit(0), (5, 2, 1), 1.5).count() == 0


def test_fingerprints_tell_edits_from_other_texts():
    draw = random.Random(6)
    text = lambda letters: "".join(draw.choice(letters) for _ in range(5_000))
    one, other = text("abcdef "), text("ghijkl ")
    edited = one[:4_000] + other[:1_000]
    assert likeness(fingerprint(one), fingerprint(edited)) > 0.5 > likeness(fingerprint(one), fingerprint(other))
    assert fingerprint(None) == fingerprint("") == "" and likeness("", "") == 1.0 and likeness("", fingerprint("a")) == 0.0


def test_a_batch_of_texts_is_fingerprinted_row_by_row():
    """Python never holds the texts of a whole batch."""
    draw = random.Random(7)
    texts = ["".join(draw.choices("abcde ", k=10_000)) for _ in range(200)]
    batch = pa.array(texts), pa.array([None, *texts[1:]])
    tracemalloc.start()
    found = fingerprint_rows(*batch).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[0] == fingerprint(texts[0]) + " " and found[7] == " ".join([fingerprint(texts[7])] * 2)
    assert peak < sum(map(len, texts)) / 2 + sum(map(len, found))


def test_likeness_is_the_share_of_common_hashes_among_the_smallest():
    draw = random.Random(8)
    for _ in range(300):
        one, other = ({draw.randrange(300) for _ in range(draw.choice([0, 1, 90, 300]))} for _ in range(2))
        one, other = sorted(one)[:128], sorted(other)[:128]
        smallest = sorted({*one, *other})[:128]
        expected = sum(h in one and h in other for h in smallest) / len(smallest) if smallest else 1.0
        assert likeness(*("".join(f"{h:08x}" for h in hashes) for hashes in (one, other))) == expected


def test_main_text_by_host_consensus(spark):
    body = "<p>Running text of the story, &amp; more of it.</p><p>A second\n   paragraph&nbsp;here.</p>"
    page = lambda story, extra: (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
        f"<div class='cookie-notice'>We use cookies.</div><div class='post-12'>{story}</div>"
        f"<div class='sidebar'>{extra}</div><div id=comments><p>{'Nice read! ' * 60}</p></div><footer>c</footer></body></html>")
    odd = "<html><body><div class='post-7'><p>Short.</p></div><div class='list'>" + "<p>Other stories on this site.</p>" * 9 + "</div></body></html>"
    rows = [(k, f"http://a.example/{k}", page(body, "x")) for k in range(5)]
    rows += [(5, "http://A.example/odd", odd), (6, None, None), (7, "no address", ""), (8, "http://b.example", "just words <b>here")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumns({"text": F.lit("clashing name"), "host": F.lit("h"), "path": F.lit("p")})
    rows = extract_main_text(pages).collect()
    assert {(r.host, r.path) for r in rows} == {("h", "p")} and extract_main_text(pages.limit(0)).count() == 0
    found = {r.page_id: r.text for r in rows}
    assert found[0] == "Running text of the story, & more of it.\nA second paragraph here."
    assert found[5] == "Short." and found[6] == "" and found[7] == "" and found[8] == "just words here"
