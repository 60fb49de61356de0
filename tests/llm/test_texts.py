"""Operators on texts against brute force, over made-up rows with odd ones among them."""

import random
import re
import string
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm import decontaminate, language, pii, repeats, secrets, similar, toxicity

WORDS = [a + b for a in ("ka", "to", "mi", "ré", "su") for b in ("lo", "ne", "ba", "ti", "ör", "da")]


def made_up_texts():
    """Random words, copies, near-copies, a shared passage, and odd rows."""
    draw = random.Random(5)
    text = lambda n: [draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n)]
    shared, base = text(45), text(150)
    rows = [text(draw.choice((1, 2, 5, 9, 30, 120))) for _ in range(40)]
    rows += [text(30) + shared + text(20) for _ in range(5)]
    for _ in range(12):
        near = list(base)
        for _ in range(draw.randrange(6)):
            near[draw.randrange(len(near))] = "changed"
        rows.append(near)
    rows += [["same"] * 80, text(6000), rows[3], rows[3], [w.upper() for w in rows[44]]]
    return [" ".join(r) for r in rows] + [None, "", " \n\t ", "x\x00y  z"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # columns with names that the operators use themselves
    rows = [(i, t, 1, "a") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, words string").repartition(3).cache()


def split(text):
    return (text or "").encode().split()


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (1, 85)])
def test_near_duplicates_are_exact(docs, texts, width, percent):
    sets = {}
    for i, t in texts.items():
        w = split(fold(t))
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    root, before = {i: i for i in sets}, None
    while root != before:
        before = dict(root)
        for i in sets:
            for j in sets:
                shared = len(sets[i] & sets[j])
                if shared and 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                    root[i] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.near_duplicates(docs, width=width, percent=percent).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_linked_sets_without_a_common_sampled_shingle(spark):
    names = [f"w{k}" for k in range(200)]
    _, hashes = similar.shingle_sets(pa.array(names), 1)
    outside = [w for w, h in zip(names, hashes.tolist()) if h % 4][:71]
    table = spark.createDataFrame([(1, " ".join(outside[:61])), (2, " ".join(outside))], "doc_id long, text string")
    assert {r.component_id for r in similar.near_duplicates(table, width=1, percent=85).collect()} == {1}


@pytest.mark.parametrize("width", [35, 50])
def test_repeats_are_removed_exactly(docs, texts, width):
    words = {i: split(t) for i, t in texts.items()}
    windows = lambda w: [tuple(w[k : k + width]) for k in range(len(w) - width + 1)]
    seen = Counter(x for w in words.values() for x in windows(w))
    expected = {}
    for i, w in words.items():
        gone = {k + d for k, x in enumerate(windows(w)) if seen[x] > 1 for d in range(width)}
        expected[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(docs, width=width).collect()}
    assert got == expected


def test_contamination_counts_every_hit(spark, docs, texts):
    items = [("a", texts[44][100:330]), ("b", "same SAME same"), ("c", None), ("d", "..."), (None, "same"), ("a", texts[44][100:330]), ("e", "never seen")]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, t in items:
        w = pattern.findall(fold(t))
        for k in range(max(1, len(w) - 9) if w and item else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item)
    expected = {}
    for i, t in texts.items():
        w, hit, found = pattern.findall(fold(t)), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if names := windows.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= names
        expected[i] = (len(w), len(hit), sorted(found))
    table = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_contamination(docs, table).collect()}
    assert got == expected and any(hit for _, hit, _ in got.values())
    assert {(r.n_hit, len(r["items"])) for r in decontaminate.find_contamination(docs, table.limit(0)).collect()} == {(0, 0)}


def test_short_benchmark_items_drop_no_documents(spark, scratch):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([("a", "Paris"), ("b", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "a day in Paris"), (2, f"so {passage} it is")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, scratch).collect()] == [1]


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert similar.near_duplicates(none).count() == repeats.remove_repeats(none).count() == secrets.find_secrets(none).count() == 0
    assert pii.find_pii(none).count() == 0


# Made-up personal data, plain and disguised.
PERSONAL = [
    ("write to jo.doe@mail.example.org, now", ["jo.doe@mail.example.org"]),
    ("jo (at) example [dot] org or jo at example dot org", ["jo (at) example [dot] org", "jo at example dot org"]),
    ("look at example.org", []),
    ("host 10.0.0.255 not 10.0.0.256", ["10.0.0.255"]),
    ("é 4111 1111 1111 1111.", ["4111 1111 1111 1111"]),
    ("plus one two zero two five five five zero one zero zero", ["plus one two zero two five five five zero one zero zero"]),
    ("jо@еxample.org", ["jо@еxample.org"]),
    (None, []), ("", []), ("a@b", []),
]


def test_personal_data_maps_back_to_the_source(spark):
    df = spark.createDataFrame([(i, t, 0) for i, (t, _) in enumerate(PERSONAL)], "id long, text string, pii_spans int")
    for r in pii.find_pii(df).collect():
        assert [r.text[s.start : s.end] for s in r.pii_spans if s.kind != "card" or "4111" in r.text] == PERSONAL[r.id][1]
    assert pii.redact("mail a@b.org or +1 202 555 0100") == "mail <EMAIL> or <PHONE>"
    assert [r.text for r in pii.redact_pii(df).filter("id >= 7").orderBy("id").collect()] == [None, "", "a@b"]


def test_secrets_and_random_strings(spark):
    # made-up credentials
    drawn = "".join(random.Random(4).choices(string.ascii_letters + string.digits, k=40))
    rows = [
        (1, "é Password: 'hunter22', token=abc"), (2, "key AKIA" + "Z9" * 8), (3, "0123456789abcdef01234567 and 0123456789abcdef"),
        (4, f"x {drawn} y"), (5, None), (6, ""), (7, "z" * 36 + "1"),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(table).collect()}
    assert got == {
        1: [("assign", 2, 21)], 2: [("access", 4, 24)], 3: [("hex", 0, 24)], 4: [("random", 2, 42)], 5: [], 6: [], 7: [],
    }


def test_few_random_strings_are_lost_among_structured_ones(spark):
    # made-up keys and slugs
    draw, mixed = random.Random(6), string.ascii_letters + string.digits
    kinds = [(14, mixed), (20, mixed), (40, mixed), (88, mixed), (17, string.ascii_uppercase + "234567"), (24, string.ascii_letters)]
    keys = [(n, "".join(draw.choices(letters, k=n))) for n, letters in kinds for _ in range(300)]
    names = "red green paper stone river cloud market winter garden letter number window".split()
    slugs = [(0, "-".join(draw.choices(names, k=6)) + f"-{draw.randrange(100)}") for _ in range(4000)]
    table = spark.createDataFrame([(i, n, t) for i, (n, t) in enumerate(keys + slugs)], "doc_id long, n int, text string")
    found = secrets.find_secrets(table).join(table, "doc_id").groupBy("n").agg(F.avg(F.size("secrets")).alias("share"))
    shares = {r.n: r.share for r in found.collect()}
    assert shares.pop(0) < 0.1
    assert min(shares.values()) > 0.97


def test_maximal_segments_equal_their_definition():
    draw = random.Random(1)
    for _ in range(200):
        scores = [draw.choice((-2.0, -1.0, 1.0, 3.0)) for _ in range(12)]

        def split_up(a, b):
            """The best segment, and those left and right of it."""
            best = max(((sum(scores[i : j + 1]), -(j - i), -i) for i in range(a, b) for j in range(i, b)), default=(0, 0, 0))
            if best[0] <= 0:
                return []
            i = -best[2]
            j = i - best[1]
            return [*split_up(a, i), (best[0], i, j), *split_up(j + 1, b)]

        found = toxicity.maximal_segments(list(enumerate(scores)), 0.5)
        assert sum(s for s, _, _ in found) == sum(s for s, _, _ in split_up(0, 12))
        assert max((s for s, _, _ in found), default=0) == max((s for s, _, _ in split_up(0, 12)), default=0)


def labelled(spark, small, table, *columns):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    return docs if table == "documents" else docs.join(spark.read.parquet(f"{small}/{table}.parquet"), "doc_id")


def test_toxicity_on_held_out_rows(spark, data_dir):
    rows = labelled(spark, f"{data_dir}/sf0.1", "labels")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(rows.filter(~held))
    scored = toxicity.score_toxicity(rows.filter(held), model, passages=True)
    right = scored.select(F.avg(((F.col("toxicity") >= 0.5).cast("int") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.95
    assert toxicity.fit_toxicity(rows.limit(0)).score(0, []) < 0.5


def test_language_on_held_out_rows(spark, data_dir):
    rows = labelled(spark, f"{data_dir}/sf0.01", "documents")
    held = F.col("doc_id") % 4 == 0
    model = language.fit_language(rows.filter(~held))
    found = language.identify_language(rows.filter(held), model)
    assert found.select(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0] > 0.97
    odd = language.identify_language(spark.createDataFrame([(None,), ("",), ("12 !",)], "text string"), model)
    assert {(r.language, r.language_score) for r in odd.collect()} == {("und", 0.0)}


def test_hashes_agree_across_slices():
    from tablewright.llm.text import word_hashes

    one, at = word_hashes(pa.array(["a b", None, " b\ta ", "ab"]))
    assert at.tolist() == [0, 2, 2, 4, 5] and one[0] == one[3] and one[1] == one[2] and len(set(one.tolist())) == 3
    assert word_hashes(pa.array(["zz", "b a"]).slice(1))[0].tolist() == one[2:4].tolist()
    assert zlib.crc32(one.tobytes()) == zlib.crc32(word_hashes(pa.array(["a b  b a", "ab"]))[0].tobytes())


def test_common_words_dont_make_long_texts_toxic(spark):
    # made-up labelled texts: "slur" marks the toxic ones, "and" is a little more frequent there
    draw = random.Random(1)
    def text(toxic):
        words = ["and"] * 5 * (draw.random() < (0.6 if toxic else 0.4)) + [draw.choice(WORDS) for _ in range(30)]
        return " ".join(words + ["slur"] * toxic)
    rows = [(i, text(i % 10 == 0), int(i % 10 == 0)) for i in range(6000)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    score = lambda text: model.score(*(lambda n, found: (n, [s for s, _, _ in found]))(*model.segments(text)))
    assert score("and " * 2000) < 0.5 < score("mine and slur yours")
