"""Corpus operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cellnest.llm import byte_pairs, chats, curve_shards, exact_copies, fingerprints, language, mixture, near_copies, quality, web_archives
from cellnest.session import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, size int, _order string, root int, block string"
LONG = "all work and no play makes a long text " * 4_000


def random_text(rng, words=60, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def odd_rows():
    """Nulls in every column, empty, blank and very long texts, copies, near copies and repeated rows."""
    rng = random.Random(3)
    base = [random_text(rng, rng.randrange(1, 200)) for _ in range(40)]
    texts = [None, "", "   \n\t ", "!!! 123", LONG, LONG, "É", "one", "one two", "One TWO", *base, *base[:8]]
    texts += [edited(rng, base[i % 40], rng.randrange(1, 5)) for i in range(60)]
    rows = [(i, t, ["en", "fr", None][i % 3], ["a", "b", None, "ü"][i % 4], 1, "x", None, "y") for i, t in enumerate(texts)]
    return rows + [rows[4], rows[12], rows[12]]


@pytest.fixture(scope="module")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_keep_the_largest_id(odd, odd_rows):
    want = defaultdict(list)
    for row in odd_rows:
        want[row[1] or ""].append(row[0])
    got = exact_copies.exact_copies(odd, blocks=2).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in odd_rows)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in want.items()}
    for r in got:
        assert (r.keep_id, r.group_size) == (max(by_hash[r.text_sha256]), len(by_hash[r.text_sha256]))
        assert not r.kept or r.doc_id == r.keep_id
    assert sum(r.kept for r in got) == len(want)


def test_exact_copies_equal_their_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf001}/documents.parquet'")
    want = Counter(con.sql(exact_copies.EXACT_COPY_DECISIONS_SQL).fetchall())
    assert Counter(map(tuple, exact_copies.exact_copy_decisions(spark, sf001).collect())) == want


def test_filtering_exact_copies_keeps_one_whole_row_per_text(odd, odd_rows):
    kept = exact_copies.without_copies(odd)
    assert kept.columns == odd.columns
    assert Counter(r.text or "" for r in kept.collect()) == Counter({r[1] or "": 1 for r in odd_rows})


def brute_components(rows, like):
    sets = {}
    for doc_id, text, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[doc_id] = {tuple(words[i : i + like.width]) for i in range(max(1, len(words) - like.width + 1))} if words else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= like.percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(s), find(d)) for d, s in sets.items()}


@pytest.mark.parametrize("like", [near_copies.Likeness(3, 90), near_copies.Likeness(5, 80), near_copies.Likeness(1, 60)])
def test_near_copies_equal_all_pairs(odd, odd_rows, like):
    got = near_copies.near_copies(odd, like).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(odd_rows, like)
    assert len(got) == len(odd_rows)


def test_large_family_of_near_copies(spark, monkeypatch):
    """Many siblings of one text, most of them too different from one another, over several tile blocks."""
    monkeypatch.setattr(near_copies, "TILE_ROWS", 20)
    rng = random.Random(5)
    base = random_text(rng, 170, 10**6)
    rows = [(i, edited(rng, base, rng.randrange(1, 5))) for i in range(300)]
    like = near_copies.Likeness(3, 90)
    got = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(8), like).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(rows, like)


def test_main_group_of_a_tile_is_its_most_frequent(spark):
    roots = {tile: [f"{tile}-{i}".encode() for i in range(5)] for tile in range(40)}
    rows = [(tile, root) for tile, found in roots.items() for root in [*found, found[3], found[3], found[1], found[1]]]
    got = near_copies._main_groups(spark.createDataFrame(rows, "tile long, root binary").repartition(6)).collect()
    assert {r.tile: bytes(r.main) for r in got} == {tile: found[1] for tile, found in roots.items()}


def test_connected_groups_of_long_chains_take_few_rounds(spark, monkeypatch):
    rng = random.Random(4)
    ids = rng.sample(range(10**6), 400)
    links = [*zip(ids[:200], ids[1:200]), *((ids[200], i) for i in ids[201:300]), *(rng.sample(ids[300:], 2) for _ in range(60))]
    smallest = {i: i for link in links for i in link}
    for _ in smallest:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    steps, store = [], near_copies.stored
    monkeypatch.setattr(near_copies, "stored", lambda df, name: steps.append(name) or store(df, name))
    got = near_copies.connected(spark.createDataFrame([tuple(link) for link in links], "a long, b long")).collect()
    assert {r.node: r.root for r in got} == smallest and len(got) == len(smallest)
    assert len(steps) < 15


def test_linked_sets_share_a_tile():
    rng = np.random.default_rng(1)
    like = near_copies.Likeness(3, 90)
    for n in [*range(5, 60), 200, 900]:
        a = np.unique(rng.integers(0, 2**64, n, np.uint64))
        for _ in range(20):
            b = np.unique(np.concatenate((a[rng.random(n) > 0.04], rng.integers(0, 2**64, rng.integers(0, n // 20 + 2), np.uint64))))
            keys = [{k for _, _, found in like.tile_keys(s) for k in found.tolist()} for s in (a, b)]
            assert not like.linked(a, b) or np.array_equal(a, b) or keys[0] & keys[1]


def test_languages_of_held_out_texts(spark, sf001):
    predicted = language.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    held = predicted.where("held_out").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("rejected").cast("int"))).first()
    assert held[0] > 0.98 and held[1] < 0.01


def test_language_of_odd_texts(odd, empty):
    model = language.train(odd)
    rows = language.identify(odd, model).collect()
    for r in rows:
        has_letter = any(c.isalpha() for c in r.text or "")
        assert (r._lang_pred in ("en", "fr")) if has_letter else (r._lang_pred, r._rejected) == ("und", True)
        assert 0 <= r._score <= 1
    untaught = language.train(empty)
    assert {r._lang_pred for r in language.identify(odd, untaught).collect()} == {"und"}


def test_next_characters_sum_to_one():
    model = language.fit({"en": ["the cat sat on the mat and that was that"] * 3})
    letters = "".join(sorted(set("the cat sat on the mat and that was that")))
    codes = lambda text: np.array([32, *map(ord, text)], np.uint64)
    for context in ("t", "th", "tha", "ca"):
        known = sum(np.exp(model.log_likelihood(codes(context + c)) - model.log_likelihood(codes(context)))[0] for c in letters)
        assert known == pytest.approx(1, abs=0.05)


def library_tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.TOKENIZER))


def test_encoding_equals_the_tokenizers_library(odd, odd_rows):
    library = library_tokenizer()
    texts = {r[0]: r[1] or "" for r in odd_rows}
    for r in byte_pairs.encode_documents(odd).collect():
        assert r.ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
        assert (r.n_tokens, r.ids_sha256) == (len(r.ids), hashlib.sha256(",".join(map(str, r.ids)).encode()).hexdigest())


def test_unsplit_text_is_encoded_as_a_tree(monkeypatch):
    monkeypatch.setattr(byte_pairs, "LONG_TEXT", 300)
    rng = random.Random(2)
    library, bpe = library_tokenizer(), byte_pairs.ByteBpe.from_file(byte_pairs.tokenizer_path())
    parts = ["the ", "ing", "'s", "'", "\n", " ", "9", "é", "<|endoftext|>", "好"]
    texts = ["a" * 5_000, " " * 3_000, "don't" * 400, "é好" * 900, *("".join(rng.choices(parts, k=3_000)) for _ in range(5))]
    for text in texts:
        assert bpe.encode(text) == library.encode(text, add_special_tokens=False).ids
    for _ in range(100):
        word = "".join(rng.choices("abcdeth in", k=rng.randrange(1, 500))).encode()
        assert bpe.encode_word(word, threads=2, part=rng.randrange(3, 50)) == bpe.encode_word(word, part=10**6)


def test_mix_meets_targets_and_repeats(spark, sf001):
    rows = mixture.document_mix(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source"), "doc_id").collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r["size"]
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))


def test_targets_are_capped_and_shared_anew(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 3, None: 400}
    got = {r.source: r.target for r in mixture.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2], strict=True))
    left, total, want = set(sizes), sum(sizes.values()), {}
    while True:
        share = {s: (total - sum(want.values())) * weights[s] / sum(weights[x] for x in left) for s in left}
        over = {s for s in left if share[s] > 3 * sizes[s]}
        if not over:
            break
        want |= {s: 3 * sizes[s] for s in over}
        left -= over
    assert got == pytest.approx(want | share)


def test_mix_of_odd_rows_is_repeatable(odd, odd_rows):
    one, two = ([tuple(r) for r in mixture.words_taken(df).orderBy("doc_id").collect()] for df in (odd, odd.repartition(5)))
    assert one == two and len(one) == len(odd_rows)
    assert mixture.mixed_documents(odd).columns == odd.columns


def test_mix_keeps_a_source_of_one_long_document(spark):
    rows = [(0, "word " * 3000, "long"), *((i, "word " * 100, "short") for i in range(1, 31))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for weights in ([1, 9], [9, 1]):
        ids = Counter(r.doc_id for r in mixture.mixed_documents(docs, weights=weights).collect())
        assert ids[0] >= 1 and len(ids) > 1


def test_curve_visits_neighbours():
    cells = {curve_shards.hilbert_index((x, y, z)): (x, y, z) for x in range(16) for y in range(16) for z in range(16)}
    assert sorted(cells) == list(range(4096))
    assert all(sum(abs(a - b) for a, b in zip(cells[i], cells[i + 1], strict=True)) == 1 for i in range(4095))


def test_shards_are_even_whole_and_gapless(spark, odd_rows):
    rng = random.Random(8)
    rows = [(i, random_text(rng, 30) if i % 3 else "the same text", "en", f"s{i % 7}") for i in range(3_000)]
    got = curve_shards.curve_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    size, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shards[r.text_crc32].add(r.shard)
    assert len(size) == 16 and max(size.values()) < 1.15 * sum(size.values()) / 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Only the text that fills several shards is spread.
    assert sum(len(s) > 1 for s in shards.values()) <= 1


def test_equal_texts_stay_together_if_a_shard_can_hold_them(spark):
    rng = random.Random(9)
    # Four texts that fill 0.9, 0.8, 0.6 and 0.3 of a shard, among many small ones.
    copies = [f"text {i} " * 10 for i, n in enumerate((900, 800, 600, 300)) for _ in range(n)]
    texts = copies + [random_text(rng, 20) for _ in range(9_000)]
    rest = sum(len(t.encode()) + 1 for t in texts[2_600:])
    filler = (16_000 * 81 - 2_600 * 81 - rest) // 81
    texts += [f"{i:080d}" for i in range(max(filler, 0))]
    rows = [(i, t, None, f"s{i % 5}") for i, t in enumerate(texts)]
    got = curve_shards.curve_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    shards, size = defaultdict(set), Counter()
    for r in got:
        shards[texts[r.doc_id]].add(r.shard)
        size[r.shard] += r.size
    assert len(got) == len(rows) and all(len(s) == 1 for s in shards.values())
    assert len(size) == 16 and max(size.values()) < 1.05 * min(size.values())


def test_a_reader_of_one_source_skips_most_shards(spark):
    rng = random.Random(10)
    rows = [(i, random_text(rng, rng.choice((3, 30, 300))), rng.choice(("de", "en", "fr")), f"site{rng.randrange(40):02}") for i in range(6_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    shards = curve_shards.curve_shards(docs).join(docs, "doc_id").groupBy("shard").agg(F.min("source").alias("low"), F.max("source").alias("high")).collect()
    opened = [sum(r.low <= f"site{i:02}" <= r.high for r in shards) for i in range(40)]
    assert sum(opened) / len(opened) < 8


def test_written_shards_hold_every_document_once(spark, odd):
    unique = odd.dropDuplicates(["doc_id"])
    folder = run_folder(spark, "test-shards")
    curve_shards.write_shards(unique, folder, shards=4)
    assert Counter(r.doc_id for r in spark.read.parquet(folder).collect()) == Counter(r.doc_id for r in unique.collect())


def test_fingerprints_recover_the_difference():
    rng = random.Random(4)
    old = [". ".join(random_text(rng, 5) for _ in range(rng.randrange(0, 200))) for _ in range(80)]
    new = [t if i % 5 == 0 else t + "\n" + random_text(rng, 9) if i % 2 else random_text(rng, 50) for i, t in enumerate(old)]
    a, b = ([fingerprints.passage_digests(t) for t in texts] for texts in (old, new))
    for x, y, (gone, added) in zip(a, b, fingerprints.differences(a, b), strict=True):
        assert set(gone.tolist()) == set(x.tolist()) - set(y.tolist())
        assert set(added.tolist()) == set(y.tolist()) - set(x.tolist())


def test_short_passages_repeated_thousands_of_times_peel():
    old = fingerprints.passage_digests("A! B! C.\nIS!! ON!! THE!! " * 3_000)
    assert len(np.unique(old)) == len(old) == 18_001
    [(gone, added)] = fingerprints.differences([old], [old[:5]])
    assert (len(gone), len(added)) == (17_996, 0)


def test_fingerprints_cover_every_character_and_stay_small():
    texts = ["", ".", "...", "abc.", "?!\nabc.", "abc. ", "abc.\n", " abc.", "a\nb", "a b", "\n", "\n\n", "x" * 240, "x" * 241]
    prints = fingerprints.fingerprint_texts([fingerprints.passage_digests(t) for t in texts])
    assert len(set(prints)) == len(texts)
    assert all("".join(fingerprints.PASSAGE.findall(t)) == t for t in texts)
    long = "".join(f"Sentence {i}. " for i in range(20_000))
    assert len(fingerprints.fingerprint_texts([fingerprints.passage_digests(long)])[0]) < 2_000


def test_fingerprints_of_odd_texts(odd):
    rows = fingerprints.compare_versions(odd.withColumn("other", F.reverse("text")), "text", ["other"], keep=["doc_id", "text"]).collect()
    prints = defaultdict(set)
    for r in rows:
        prints[r.text or ""].add(r.fingerprint)
        assert 0 <= r.near_other <= 1
    assert all(len(p) == 1 for p in prints.values())


def test_archives_round_trip_and_captures(spark):
    """One capture whose response names its request, one the other way round, and a payload that looks like a record."""
    tricky = "HTTP/1.1 200 OK\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\r\n\r\nüé\n"
    columns = "record_id string, record_type string, concurrent_to array<string>, block string"
    rows = [
        ("<r1>", "request", [], "GET / HTTP/1.1\r\n\r\n"),
        ("<p1>", "response", ["<r1>"], tricky),
        ("<m1>", "metadata", ["<r1>"], "fetched: yes\r"),
        ("<p2>", "revisit", [], None),
        ("<r2>", "request", ["<p2>"], "GET /2 HTTP/1.1\r\n\r\n"),
        ("<x>", "warcinfo", [], "software: none"),
    ]
    records = spark.createDataFrame(rows, columns)
    for column in web_archives.HEADERS.values():
        if column not in records.columns:
            records = records.withColumn(column, F.lit("application/http") if column == "content_type" else F.lit(None).cast("string"))
    folder = run_folder(spark, "test-archives")
    web_archives.write_archives(records.coalesce(2), folder)
    read = web_archives.read_archives(spark, folder)
    assert {r.record_id: bytes(r.block).decode() for r in read.collect()} == {r[0]: r[3] or "" for r in rows}
    assert not any(r.truncated for r in read.collect())
    found = {r.record_id: r for r in web_archives.captures(read).collect()}
    assert set(found) == {"<p1>", "<p2>"}
    assert found["<p1>"].response.payload_bytes == len(tricky.encode()) - 19
    assert [x.record_id for x in found["<p1>"].requests] == ["<r1>"] and [x.record_id for x in found["<p1>"].metadata] == ["<m1>"]
    assert [x.record_id for x in found["<p2>"].requests] == ["<r2>"]


def test_chats_equal_their_sql(spark, sf001):
    """The stored conversations and made-up snapshots of them, some with null roles and texts."""
    turns = spark.read.parquet(f"{sf001}/conversations.parquet")
    short = turns.where("turn < conv_id % 5").withColumn("conv_id", F.col("conv_id") + 100_000)
    extra = spark.createDataFrame([(7_000_000, 0, None, "a"), (7_000_000, 1, "user", None), (7_000_001, 0, None, "a"), (None, 0, "user", "b")], turns.schema)
    both = turns.union(short).union(extra)
    con = duckdb.connect()
    con.register("conversations", both.toArrow())
    want = Counter(con.sql(chats.CONVERSATION_TEXTS_SQL).fetchall())
    assert Counter(map(tuple, chats.chat_texts(both).collect())) == want


def test_quality_of_documents_without_seen_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    unseen = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(3)) == 0
    scored = quality.score(docs, quality.train(docs, labels.where(~unseen))).join(labels.where(unseen), "doc_id").collect()
    good, bad = ([r.score for r in scored if r.label == label] for label in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95


def test_quality_views_teach_each_other_about_a_rare_source(spark):
    rng = random.Random(5)
    plain = [f"w{i}" for i in range(80)]
    # Texts made up for this test: upper-case words mark bad ones, and only "rare" uses the words R0 to R9.
    text = lambda upper: " ".join(w.upper() if rng.random() < upper else w for w in rng.choices(plain, k=12))
    rows = [(i, text(0.9 * (i % 2)), "common", "en") for i in range(60)]
    rows += [(i, text(rng.random() * 0.6), "common", "en") for i in range(60, 20_000)]
    rare = " ".join(f"R{i}" for i in range(10))
    rows += [(i, rare, "rare", "en") for i in range(20_000, 20_003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").repartition(4)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)], "doc_id long, label int")
    words = quality.train(docs, labels)[0]
    assert (words.weights[quality.text_features(rare)[0]] < 0).all()


def test_quality_without_labels_or_texts(spark, odd, odd_rows):
    none = spark.createDataFrame([], "doc_id long, label int")
    assert {r.score for r in quality.score(odd, quality.train(odd, none)).collect()} == {None}
    some = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, label int")
    assert sum(0 <= r.score <= 1 for r in quality.score(odd, quality.train(odd, some)).collect()) == len(odd_rows)


def test_empty_tables_give_empty_results(empty):
    results = [
        exact_copies.exact_copies(empty),
        exact_copies.without_copies(empty),
        near_copies.near_copies(empty),
        near_copies.without_near_copies(empty),
        language.without_unknown_languages(empty),
        byte_pairs.encode_documents(empty),
        mixture.words_taken(empty),
        mixture.mixed_documents(empty),
        curve_shards.curve_shards(empty),
        fingerprints.compare_versions(empty, "text", ["source"], keep=["doc_id"]),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_texts_of_a_language_not_learned_are_rejected(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'").orderBy("doc_id").select("lang", "text").collect()
    texts = defaultdict(list)
    for r in rows:
        texts[r.lang].append(r.text)
    for missing in texts:
        model = language.fit({k: v[::2][:300] for k, v in texts.items() if k != missing})
        rejected = {k: np.mean([model.rejects(*model.entropies(t)) for t in v[1::2][:100]]) for k, v in texts.items()}
        assert rejected.pop(missing) >= 0.9 and max(rejected.values()) <= 0.03


def test_captures_follow_links_of_any_length(spark):
    kinds = ["response", "request", "metadata", "metadata", "metadata"]
    rows = [(f"{c}{i}", kind, [f"{c}{i - 1}"] if i else []) for c in "ab" for i, kind in enumerate(kinds)] + [("x", "metadata", ["y"])]
    found = web_archives.captures(spark.createDataFrame(rows, "record_id string, record_type string, concurrent_to array<string>")).collect()
    got = {r.record_id: ([q.record_id for q in r.requests], [m.record_id for m in r.metadata]) for r in found}
    assert got == {f"{c}0": ([f"{c}1"], [f"{c}2", f"{c}3", f"{c}4"]) for c in "ab"}
